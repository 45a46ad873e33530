"""Batch views of the alert topic."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from webloom.operators import alerts as al
from webloom.session import work_dir
from webloom.sources.tables import read_table


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery decoded, with ``is_valid``."""
    return al.read_alerts(read_table(spark, root, "alert_feed"))


def alert_dead_letters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write deliveries that cannot be decoded to ``out``, unchanged; returns them as read there."""
    out = out or os.path.join(work_dir(spark, "alert_dead_letters"), "dead_letters")
    al.dead_letters(al.decode_alerts(read_table(spark, root, "alert_feed"))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def alert_delivery_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per country and day: how long alerts took to be published, and how many were late."""
    return al.delivery_lag(al.decode_alerts(read_table(spark, root, "alert_feed")))
