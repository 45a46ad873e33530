"""A table of visits that follows the request stream, late and replayed requests included.

The table lies in buckets of addresses. A batch merges its requests into the
visits of the buckets that it touches and writes those anew, below its own
``batch_id``; then it lists each bucket's newest version. Readers see only
listed versions, so a batch counts as a whole or not at all, and one that is
run again after a crash replaces what it left. Older versions stay for readers
that still use them; once no reader does, folders that the newest list doesn't
name may be deleted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from webloom.operators import visits as vi
from webloom.sources.sinks import overwrite_batch, table_exists
from webloom.streaming.requests import dedupe_stream

BUCKETS = 64
_REQUEST = "struct<ts timestamp_ntz, request_id long, path string>"
_SCHEMA = ("client_ip string, started_at timestamp_ntz, ended_at timestamp_ntz, requests long, "
           f"first {_REQUEST}, last {_REQUEST}")


def _versions(spark: SparkSession, out: str, before: int | None = None) -> dict[int, int]:
    """For each bucket the batch that wrote it last, as of the newest list (of a batch lower than ``before``)."""
    path = os.path.join(out, "versions")
    if not table_exists(spark, path):
        return {}
    lists = spark.read.parquet(path)
    if before is not None:
        lists = lists.where(F.col("batch_id") < before)
    newest = lists.agg(F.max("batch_id")).first()[0]
    # One row per bucket.
    return {row.bucket: row.version for row in lists.where(F.col("batch_id") == newest).collect()}


def _stored(spark: SparkSession, out: str, versions: dict[int, int]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], _SCHEMA)
    path = os.path.join(out, "visits")
    return spark.read.schema(_SCHEMA).parquet(
        *(os.path.join(path, f"batch_id={version}", f"bucket={bucket}") for bucket, version in versions.items()))


def visit_stream(records: DataFrame, out: str, checkpoint: str, idle_minutes: int = vi.IDLE_MINUTES,
                 buckets: int = BUCKETS, available_now: bool = True) -> StreamingQuery:
    """Keep the visits below ``out`` up to date with the streamed request ``records``.

    A request counts at its ``ts`` however late it comes, and once however
    often it is replayed. ``buckets`` must stay the same for a table.
    """
    requests = dedupe_stream(records.select("request_id", "ts", "client_ip", "path"))
    bucket = F.pmod(F.xxhash64("client_ip"), F.lit(buckets)).cast("int")

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            touched = {row[0] for row in batch.where("client_ip is not null").select(bucket).distinct().collect()}
            if not touched:
                return
            versions = _versions(spark, out, before=batch_id)
            earlier = _stored(spark, out, {b: v for b, v in versions.items() if b in touched})
            merged = vi.merge_visits(earlier.unionByName(vi.mergeable_visits(batch, idle_minutes)), idle_minutes)
            # Rebalanced, a bucket makes few files, and a large one is still written by several tasks.
            (merged.withColumn("bucket", bucket).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket")
             .parquet(os.path.join(out, "visits", f"batch_id={batch_id}")))
        finally:
            batch.unpersist()
        listed = spark.createDataFrame(sorted((versions | dict.fromkeys(touched, batch_id)).items()),
                                       "bucket int, version long")
        overwrite_batch(listed.coalesce(1), os.path.join(out, "versions"), batch_id)

    writer = requests.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_visits(spark: SparkSession, out: str) -> DataFrame:
    """The visits as of the last whole batch: address, first and last time, requests, first and last path."""
    return _stored(spark, out, _versions(spark, out)).select(
        "client_ip", "started_at", "ended_at", "requests",
        F.col("first.path").alias("first_path"), F.col("last.path").alias("last_path"))
