"""String and time expressions with exactly specified semantics.

Each helper returns a Column built from Spark built-ins, so it stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A link: the letters href in any case, '=', a double-quoted non-empty value.
HREF_PATTERN = r'(?i)href="([^"]+)"'

# A word: a maximal run of Unicode letters, Unicode numbers or '_'.
WORD_PATTERN = r"[\p{L}\p{N}_]+"

# Leading or trailing Unicode white space (tabs, line breaks, NBSP, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+\z"

# An integer: optional white space, optional sign, ASCII digits, white space.
_INTEGER = r"(?U)^\s*([+-]?[0-9]+)\s*\z"

# Markup that carries no page text: comments, script and style blocks, any
# other tag, and character references (named, decimal or hex).
_COMMENT = r"(?s)<!--.*?(-->|\z)"
_SCRIPT_STYLE = r"(?is)<script\b[^>]*>.*?(</script\s*>|\z)|<style\b[^>]*>.*?(</style\s*>|\z)"
_TAG = r"<[^>]*>"
_CHAR_REF = r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);"


def strip_unicode_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def strip_markup(col: Column) -> Column:
    """Page text without markup: every comment, script or style block, tag and
    character reference becomes one space.

    An unclosed comment or block runs to the end of the text. Line breaks
    outside tags are kept, so text can still be read line by line; a tag
    that spans lines is removed with its line breaks.
    """
    out = F.regexp_replace(col, _COMMENT, " ")
    out = F.regexp_replace(out, _SCRIPT_STYLE, " ")
    out = F.regexp_replace(out, _TAG, " ")
    return F.regexp_replace(out, _CHAR_REF, " ")


def parse_int64(col: Column) -> Column:
    """Read header text as a signed 64-bit integer; anything else gives 0.

    Accepts surrounding white space and one optional sign before ASCII digits.
    Fractions, ranges, separators, non-ASCII digits, overflow and null give 0.
    """
    digits = F.regexp_extract(col, _INTEGER, 1)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


def lower_simple(col: Column) -> Column:
    """Lower-case with the Unicode simple mapping.

    The JVM applies the full mapping, which turns a final capital sigma into
    the final form and the dotted capital I into two characters. Mapping those
    two letters first makes the result equal to the simple mapping.
    """
    return F.lower(F.translate(col, "Σİ", "σi"))


def iso_micros(ts: Column) -> Column:
    """Format a wall-clock timestamp as ISO text with exactly six fraction digits, in any session time zone."""
    text = ts.cast("string")
    fraction = F.rpad(F.substring(text, 21, 6), 6, "0")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."), fraction)
