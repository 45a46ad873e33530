"""Column-expression helpers shared by the operators (all JVM-side built-ins)."""

from webloom.functions.text import (
    HREF_PATTERN,
    WORD_PATTERN,
    iso_micros,
    lower_simple,
    parse_int64,
    strip_markup,
    strip_unicode_space,
)

__all__ = [
    "HREF_PATTERN",
    "WORD_PATTERN",
    "iso_micros",
    "lower_simple",
    "parse_int64",
    "strip_markup",
    "strip_unicode_space",
]
