"""The alert subscriber as Structured Streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from webloom.operators import alerts as al
from webloom.sources.sinks import overwrite_batch


def audit_log_stream(messages: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Decode each micro-batch, append audit lines and quarantine invalid messages.

    Writes three outputs per batch under ``out``: ``audit_log`` (text, one
    line per valid delivery), ``audit_rows`` (the same lines with their
    message ids) and ``dead_letters`` (invalid deliveries, bytes unchanged).
    Each batch replaces its own ``batch_id`` folder, so a batch replayed after
    a restart lands once; the checkpoint records which batches are done.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = al.decode_alerts(batch).persist()
        try:
            lines = al.audit_lines(decoded)
            overwrite_batch(lines.select("line"), os.path.join(out, "audit_log"), batch_id, fmt="text")
            overwrite_batch(lines, os.path.join(out, "audit_rows"), batch_id)
            overwrite_batch(al.dead_letters(decoded), os.path.join(out, "dead_letters"), batch_id)
        finally:
            decoded.unpersist()

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def country_counts_stream(messages: DataFrame, out: str, checkpoint: str,
                          available_now: bool = True) -> list[StreamingQuery]:
    """Running per-country counts of valid alerts, kept in streaming state.

    Two stateful queries: deliveries with first and last publish time per
    country, and distinct messages per country (a streaming de-duplication
    on ``message_id``, whose state holds one key per message). Both emit the
    full (small) table each batch, which replaces the previous one.

    The de-duplication has no watermark on purpose: a message delivered for
    the first time long after newer ones must still count, and a watermark
    would drop it. Its state therefore grows with the number of messages; a
    long-running subscriber should use the RocksDB state store provider,
    which keeps that state on local disk with checkpointed snapshots.
    """
    valid = al.decode_alerts(messages).where(F.col("is_valid")).select("message_id", "publish_ts", "country")
    deliveries = valid.groupBy("country").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("publish_ts").alias("first_ts"),
        F.max("publish_ts").alias("last_ts"))
    messages_per_country = valid.dropDuplicates(["message_id"]).groupBy("country").agg(
        F.count(F.lit(1)).alias("messages"))

    def sink(name: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(os.path.join(out, name))
        return write

    queries = []
    for name, df in (("deliveries", deliveries), ("messages", messages_per_country)):
        w = (df.writeStream.outputMode("complete").foreachBatch(sink(name))
             .option("checkpointLocation", os.path.join(checkpoint, name)))
        w = w.trigger(availableNow=True) if available_now else w
        queries.append(w.start())
    return queries
