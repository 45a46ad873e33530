"""Visits: the requests of one client address without a long pause, and the moves between pages in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IDLE_MINUTES = 30


def with_previous(rows: DataFrame, by: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the ``value`` of the row before, by ``ts`` and ``request_id``, among rows equal in ``by``.

    Rows are ordered hour by hour, and an hour's first row looks up the last
    one before it. One address with very many requests is so spread over tasks.
    """
    hourly = [*by, "hour"]
    rows = rows.withColumn("hour", F.substring(F.col("ts").cast("string"), 1, 13))
    last = rows.groupBy(*hourly).agg(F.max_by(value, F.struct("ts", "request_id")).alias("_last"))
    earlier = last.select(*hourly, F.lag("_last").over(Window.partitionBy(*by).orderBy("hour")).alias("_earlier"))
    within = Window.partitionBy(*hourly).orderBy("ts", "request_id")
    return rows.withColumn(name, F.lag(value).over(within)).join(earlier, hourly).withColumn(
        name, F.coalesce(name, "_earlier")).drop("hour", "_earlier")


def with_visit_start(requests: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Add ``started_at``, the first ``ts`` of the visit that each request belongs to.

    A visit starts with an address's first request and with every one that
    comes more than ``idle_minutes`` after the one before.
    """
    pause = F.expr(f"INTERVAL {int(idle_minutes)} MINUTES")
    rows = with_previous(requests, ["client_ip"], "ts", "_before")
    opens = F.when(F.col("_before").isNull() | (F.col("ts") > F.col("_before") + pause), F.col("ts"))
    # The latest start so far is the visit's; pauses make all starts of an address differ.
    rows = rows.withColumns({"_opens": opens, "hour": F.substring(F.col("ts").cast("string"), 1, 13)})
    hours = rows.groupBy("client_ip", "hour").agg(F.max("_opens").alias("_latest"))
    until = Window.partitionBy("client_ip").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("client_ip", "hour", F.max("_latest").over(until).alias("_carried"))
    so_far = Window.partitionBy("client_ip", "hour").orderBy("ts", "request_id").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("_latest", F.max("_opens").over(so_far)).join(hours, ["client_ip", "hour"])
            .withColumn("started_at", F.coalesce("_latest", "_carried"))
            .drop("_before", "_opens", "_latest", "_carried", "hour"))


def visit_sessions(requests: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """One row per visit: address, first and last time, number of requests, first and last path."""
    order = F.struct("ts", "request_id")
    return with_visit_start(requests, idle_minutes).groupBy("client_ip", "started_at").agg(
        F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("requests"),
        F.min_by("path", order).alias("first_path"), F.max_by("path", order).alias("last_path"))


def mergeable_visits(requests: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Visits as ``merge_visits`` takes them: with their first and last request as ``(ts, request_id, path)``."""
    request = F.struct("ts", "request_id", "path")
    return with_visit_start(requests, idle_minutes).groupBy("client_ip", "started_at").agg(
        F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("requests"),
        F.min(request).alias("first"), F.max(request).alias("last"))


def merge_visits(visits: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Join visits of one address that overlap or lie at most ``idle_minutes`` apart.

    Visits found in separate parts of the requests become those of all requests.
    An address is one window here: pauses limit its visits to 48 a day, however many requests it makes.
    """
    pause = F.expr(f"INTERVAL {int(idle_minutes)} MINUTES")
    by_start = Window.partitionBy("client_ip").orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached.isNull() | (F.col("started_at") > reached + pause), F.col("started_at"))
    so_far = by_start.rowsBetween(Window.unboundedPreceding, 0)
    return (visits.withColumn("_opens", opens).withColumn("_visit", F.max("_opens").over(so_far))
            .groupBy("client_ip", F.col("_visit").alias("started_at"))
            .agg(F.max("ended_at").alias("ended_at"), F.sum("requests").alias("requests"),
                 F.min("first").alias("first"), F.max("last").alias("last")))


def link_clicks(edges: DataFrame, views: DataFrame) -> DataFrame:
    """``(src, dst, clicks, src_views)`` for every edge, from page views in visits.

    ``views`` has ``client_ip``, ``started_at``, ``ts``, ``request_id`` and
    ``page``. A click is a view of ``src`` whose next view in the visit is ``dst``.
    """
    moves = with_previous(views, ["client_ip", "started_at"], "page", "src").where("src is not null")
    clicks = moves.groupBy("src", F.col("page").alias("dst")).agg(F.count(F.lit(1)).alias("clicks"))
    seen = views.groupBy(F.col("page").alias("src")).agg(F.count(F.lit(1)).alias("src_views"))
    return edges.join(clicks, ["src", "dst"], "left").join(seen, "src", "left").select(
        "src", "dst", F.coalesce("clicks", F.lit(0)).alias("clicks"), F.coalesce("src_views", F.lit(0)).alias("src_views"))


def latency_by_stage(timings: DataFrame, statuses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Handling times per status and stage, with a stage ``total`` for whole requests.

    A stage that occurs repeatedly in a request counts with its sum. A stage
    with an unfinished part has no time, nor has that request's total. Median
    and 95th percentile come from a sketch with a rank error of 1/``accuracy``.
    """
    entries = F.filter("stages", lambda e: e["stage"].isNotNull() & (e["stage"] != "total"))

    def time_in(name):
        parts = F.filter("_entries", lambda e: (name == "total") | (e["stage"] == name))
        return F.struct(name.alias("stage"), F.aggregate(
            parts, F.lit(0).cast("long"), lambda total, e: total + e["elapsed_us"]).alias("us"))

    names = F.array_distinct(F.concat(F.transform("_entries", lambda e: e["stage"]), F.array(F.lit("total"))))
    times = (timings.select("request_id", entries.alias("_entries")).where("size(_entries) > 0")
             .select("request_id", F.inline(F.transform(names, time_in))).where("us is not null"))
    summary = times.join(statuses, "request_id").groupBy("status", "stage").agg(
        F.count(F.lit(1)).alias("requests"), F.min("us").alias("min_us"), F.avg("us").alias("mean_us"),
        F.max("us").alias("max_us"), F.percentile_approx("us", [0.5, 0.95], accuracy).alias("_q"))
    return summary.select("status", "stage", "requests", "min_us", "mean_us", "max_us",
                          F.col("_q")[0].alias("median_us"), F.col("_q")[1].alias("p95_us"))
