"""Continuous request ingestion and running status counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from webloom.operators import requests as rq
from webloom.sources.sinks import overwrite_batch


def dedupe_stream(records: DataFrame) -> DataFrame:
    """Drop replayed records across micro-batches, however late they arrive.

    The state keeps one key per request id. A watermark would bound it but
    drop late records; for long-running streams use the RocksDB state store.
    """
    return records.dropDuplicates(["request_id"])


def ingest_stream(records: DataFrame, objects: DataFrame, denied: DataFrame | None, out: str,
                  checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Classify arriving requests (logged profile) and fan out to three outputs.

    Per micro-batch: ``request_log``, ``failed_requests`` and ``alerts``
    under ``out``, each batch replacing its own ``batch_id`` folder so a
    replayed batch is written once. Objects and the deny-list are static.
    """
    deduped = dedupe_stream(records)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = rq.classify(rq.request_facts(batch, objects, denied, ("logged",)), "logged").persist()
        try:
            overwrite_batch(rq.request_log_rows(classified), os.path.join(out, "request_log"), batch_id)
            overwrite_batch(rq.failed_request_rows(classified), os.path.join(out, "failed_requests"), batch_id)
            overwrite_batch(rq.forbidden_alerts(classified, "logged"), os.path.join(out, "alerts"), batch_id)
        finally:
            classified.unpersist()

    writer = deduped.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def status_counts_stream(records: DataFrame, objects: DataFrame, denied: DataFrame | None, out: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running count of distinct requests per logged-profile status.

    De-duplication and counting are streaming state; the small complete
    result replaces ``out`` each batch.
    """
    classified = rq.classify(rq.request_facts(dedupe_stream(records), objects, denied, ("logged",)), "logged")
    counts = classified.groupBy("status").agg(F.count(F.lit(1)).alias("n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
