"""Writers: idempotent table appends, CSV and tab-separated text outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a Parquet table; false when nothing is there.

    A first write that was cut short leaves a folder without data files, which
    counts as nothing. Damaged files still raise an error.
    """
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False
    return True


def append_new_rows(df: DataFrame, path: str, key: str = "request_id") -> DataFrame:
    """Append the rows of ``df`` (one per ``key``) whose key the Parquet table at ``path`` lacks.

    Reruns and replayed input therefore add nothing. Only the slice of the
    existing table between the smallest and largest new key is compared: the
    range filter is pushed into the scan, so row groups outside it are skipped
    by their statistics. Write errors propagate. Returns the table as read back.
    """
    spark = df.sparkSession
    new = df.distinct()
    if table_exists(spark, path):
        bounds = new.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
        if bounds["lo"] is None:
            return spark.read.parquet(path)
        existing = (
            spark.read.parquet(path).select(key)
            .where(F.col(key).between(bounds["lo"], bounds["hi"]))
        )
        new = new.join(existing, key, "left_anti")
    new.write.mode("append").parquet(path)
    return spark.read.parquet(path)


# Text comes back as it was: outer white space, quotes, backslashes, line breaks and
# empty text included. A null is written as \N, so that text itself can't be stored.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "nullValue": "\\N",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header row and no index, replacing ``path``.

    Returns the written rows read back with their header and original types.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return df.sparkSession.read.options(**CSV_OPTIONS, multiLine=True).schema(df.schema).csv(path)


def write_text(df: DataFrame, path: str, key: str, count: str) -> None:
    """Write one ``key<TAB>count`` line per row under ``path``, replacing it."""
    (df.select(F.concat_ws("\t", F.col(key).cast("string"), F.col(count).cast("string")).alias("value"))
     .write.mode("overwrite").text(path))


def read_text_pairs(spark: SparkSession, path: str, key: str = "key", count: str = "n") -> DataFrame:
    """Read a folder written by ``write_text`` back as ``(key, count)`` rows."""
    parts = F.split(F.col("value"), "\t", -1)
    n = F.size(parts)
    key_col = F.array_join(F.slice(parts, 1, n - 1), "\t")
    return spark.read.option("lineSep", "\n").text(path).select(
        key_col.alias(key), F.element_at(parts, -1).cast("bigint").alias(count))


def overwrite_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to ``path/batch_id=<id>``, replacing that folder.

    A replayed batch (after a restart, or run twice) rewrites the same folder,
    so each batch lands exactly once however often it is delivered.
    """
    target = f"{path.rstrip('/')}/batch_id={batch_id}"
    df.write.mode("overwrite").format(fmt).save(target)
