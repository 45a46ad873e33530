"""Streaming queries run to completion over the tables read as streams.

Each function starts its stream with an ``availableNow`` trigger, waits for
it to drain the input, and returns the written output read back as a batch.
Rerunning with the same ``out`` resumes from the checkpoint under it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.session import work_dir
from webloom.sources.sinks import table_exists
from webloom.sources.tables import read_table
from webloom.streaming import alerts as sa
from webloom.streaming import requests as sr
from webloom.streaming import visits as sv
from webloom.streaming.sources import stream_table


def _ckpt(out: str, name: str) -> str:
    return os.path.join(out, "_checkpoints", name)


def run_audit(spark: SparkSession, root: str, out: str) -> None:
    """Drain the alert topic through the audit subscriber into ``out``."""
    sa.audit_log_stream(stream_table(spark, root, "alert_feed"), out, _ckpt(out, "audit")).awaitTermination()


def _read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id")


def write_audit_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Audit lines of every valid delivery, appended by the streaming subscriber."""
    out = out or work_dir(spark, "write_audit_log")
    run_audit(spark, root, out)
    return _read_parts(spark, os.path.join(out, "audit_rows"),
                       "message_id string, delivery_attempt int, line string")


def alert_audit_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The subscriber: audit lines and dead letters from the alert stream."""
    return write_audit_log(spark, root, out or work_dir(spark, "alert_audit_stream"))


def alerts_per_country(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running per-country alert counts over the alert stream."""
    out = out or work_dir(spark, "alerts_per_country")
    for q in sa.country_counts_stream(stream_table(spark, root, "alert_feed"), out, _ckpt(out, "counts")):
        q.awaitTermination()
    deliveries = spark.read.parquet(os.path.join(out, "deliveries"))
    messages = spark.read.parquet(os.path.join(out, "messages"))
    return deliveries.join(messages, deliveries["country"].eqNullSafe(messages["country"])).select(
        deliveries["country"], F.col("messages").cast("long"), F.col("deliveries").cast("long"),
        "first_ts", "last_ts")


def request_stream_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Requests classified as they stream in, fanned out to log, failures and alerts."""
    out = out or work_dir(spark, "request_stream_ingest")
    q = sr.ingest_stream(stream_table(spark, root, "request_records"), read_table(spark, root, "site_objects"),
                         read_table(spark, root, "denied_countries"), out, _ckpt(out, "ingest"))
    q.awaitTermination()
    return _read_parts(spark, os.path.join(out, "request_log"),
                       "request_id long, country string, client_ip string, gender string, age long, income long, "
                       "is_banned boolean, time_of_day timestamp_ntz, requested_file string")


def status_counts_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running logged-profile status counts over the request stream."""
    out = out or work_dir(spark, "status_counts_stream")
    q = sr.status_counts_stream(stream_table(spark, root, "request_records"), read_table(spark, root, "site_objects"),
                                read_table(spark, root, "denied_countries"), os.path.join(out, "counts"),
                                _ckpt(out, "counts"))
    q.awaitTermination()
    return spark.read.parquet(os.path.join(out, "counts")).select(F.col("status").cast("int"), F.col("n").cast("long"))


def visit_stream_job(spark: SparkSession, root: str, out: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The visits of all requests, kept up to date as request records stream in."""
    out = out or work_dir(spark, "visit_stream_job")
    records = stream_table(spark, root, "request_records", max_files_per_trigger)
    sv.visit_stream(records, out, _ckpt(out, "visits")).awaitTermination()
    return sv.read_visits(spark, out)
