"""HTML page corpora: from an object table or from files, and their lines."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class EmptyCorpusError(ValueError):
    """Raised when no object qualifies as a page of the corpus."""


def scan_corpus(objects: DataFrame, prefix: str = "graph/", suffix: str = ".html",
                check: bool = True) -> DataFrame:
    """One row ``(name, html)`` per stored object under ``prefix`` ending in ``suffix``.

    Both tests are case-sensitive. A failed fetch (null content) is an empty
    page that still counts as a page. The prefix test is a ``StartsWith``
    filter that Parquet can push down. With ``check`` an empty result raises
    ``EmptyCorpusError``; the check reads at most one row.
    """
    corpus = (
        objects.where(F.col("name").startswith(prefix) & F.col("name").endswith(suffix))
        .select("name", F.coalesce(F.col("content"), F.lit("")).alias("html"))
    )
    if check and corpus.isEmpty():
        raise EmptyCorpusError(f"no object under {prefix!r} ends with {suffix!r}")
    return corpus


def scan_corpus_files(spark: SparkSession, root: str, prefix: str = "",
                      suffix: str = ".html") -> DataFrame:
    """Read every ``*suffix`` file below ``root/prefix`` whole, one row per file.

    ``name`` is the path relative to ``root`` (prefix included), decoded from
    the percent-encoded file path Spark reports. Spark's text reader skips
    empty files and names starting with ``_`` or ``.``; ``scan_listed_files``
    reads those too.
    """
    base = (root if ":" in root.split("/", 1)[0] else os.path.abspath(root)).rstrip("/") + "/"
    pages = (
        spark.read.option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", f"*{suffix}")
        .text(base + prefix)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("html"))
    )
    # file_path is a percent-encoded URI; a literal '+' must survive decoding.
    decoded = F.url_decode(F.regexp_replace("path", r"\+", "%2B"))
    local_base = base.split(":", 1)[1] if ":" in base.split("/", 1)[0] else base
    rel = F.substr(decoded, F.locate(local_base, decoded) + len(local_base))
    corpus = pages.select(rel.alias("name"), "html").where(F.col("name").endswith(suffix))
    if corpus.isEmpty():
        raise EmptyCorpusError(f"no file below {base + prefix!r} ends with {suffix!r}")
    return corpus


def scan_listed_files(names: DataFrame, root: str, prefix: str = "graph/", suffix: str = ".html") -> DataFrame:
    """One row ``(name, html)`` per name in ``names`` that starts with ``prefix`` and ends with ``suffix``.

    ``html`` is the whole text of the file ``root/name``, line breaks
    unchanged; an empty or missing file is an empty page. Tasks open the files
    by name, so no folder is listed. ``root`` is a folder or a URI that all
    executors can read. Raises ``EmptyCorpusError`` when no name qualifies.
    """
    listed = names.where(F.col("name").startswith(prefix) & F.col("name").endswith(suffix)).select("name")
    if listed.isEmpty():
        raise EmptyCorpusError(f"no listed name under {prefix!r} ends with {suffix!r}")
    uri = root if ":" in root.split("/", 1)[0] else None
    folder = os.path.abspath(root)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(uri or "file:///")
        base = base if uri else folder
        for batch in batches:
            # A batch per page, as pages have no size limit.
            for name in batch.column(0).to_pylist():
                try:
                    with files.open_input_stream(f"{base.rstrip('/')}/{name}", compression=None) as file:
                        html = file.read().decode("utf-8", "replace")
                except FileNotFoundError:
                    html = ""
                yield pa.RecordBatch.from_pydict({"name": [name], "html": [html]})

    return listed.repartition("name").mapInArrow(read, "name string, html string")


def scan_lines(corpus: DataFrame, text_col: str = "html") -> DataFrame:
    """Split pages into ``(name, line_no, line)``, numbering lines from 1.

    Lines end at ``\\n``; one ``\\r`` before it is dropped, a ``\\r`` elsewhere
    stays. A final ``\\n`` adds no empty line, and an empty page has no lines.
    """
    # Split once into an array column: an expression over the text next to
    # the generator would be re-evaluated for every generated line.
    split = corpus.select("name", F.split(F.col(text_col), "\n", -1).alias("_parts"))
    return (
        split.select("name", F.size("_parts").alias("_n"), F.posexplode("_parts").alias("pos", "line"))
        .where(~((F.col("pos") == F.col("_n") - 1) & (F.col("line") == "")))
        .select(
            "name",
            (F.col("pos") + 1).cast("int").alias("line_no"),
            F.regexp_replace("line", r"\r\z", "").alias("line"),
        )
    )


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(name, line)``, splitting only at ``\\n``.

    Spark's default reader also splits at a lone ``\\r``; a fixed line
    separator keeps such characters inside the line, as the corpus reader does.
    """
    return (
        spark.read.option("lineSep", "\n").text(path)
        .select(F.col("_metadata.file_path").alias("name"),
                F.regexp_replace("value", r"\r\z", "").alias("line"))
    )
