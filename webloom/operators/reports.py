"""Traffic reports over classified requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webloom.operators.ranking import top_k
from webloom.operators.requests import header_country, with_day_part, zone_of

# Groups whose sketch estimate is at most this are recounted exactly.
EXACT_DISTINCT_BELOW = 1_000

# A record or message that arrives more than this many seconds after its own
# time is late.
LATE_AFTER_SECONDS = 3600.0


def lag_summary(rows: DataFrame, by: list[str], lag_col: str, prefix: str, late_after: float = LATE_AFTER_SECONDS,
                quantiles: tuple[float, ...] = (0.5, 0.95), accuracy: int = 10_000) -> DataFrame:
    """Delay figures per group: ``(*by, <prefix>s, timed, min_lag_s, avg_lag_s, max_lag_s, pNN_lag_s..., late)``.

    ``lag_col`` holds seconds (null when unknown). ``<prefix>s`` counts all
    rows, ``timed`` those with a delay. Every aggregate combines partial
    results map-side, and the quantiles come from a mergeable sketch (rank
    error at most n/accuracy), so a group holding most rows costs a bounded
    summary per partition rather than a sorted list.
    """
    lag = F.col(lag_col)
    names = [f"p{round(q * 100)}_lag_s" for q in quantiles]
    summary = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias(f"{prefix}s"),
        F.count(lag).alias("timed"),
        F.min(lag).alias("min_lag_s"),
        F.avg(lag).alias("avg_lag_s"),
        F.max(lag).alias("max_lag_s"),
        F.percentile_approx(lag, list(quantiles), accuracy).alias("_q"),
        F.count(F.when(lag > late_after, True)).alias("late"),
    )
    return summary.select(*by, f"{prefix}s", "timed", "min_lag_s", "avg_lag_s", "max_lag_s",
                          *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "late")


def seconds_between(start: str, end: str):
    """``end - start`` in seconds with microsecond precision; null if either is null."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(1_000_000.0)


def landing_lag(records: DataFrame, late_after: float = LATE_AFTER_SECONDS) -> DataFrame:
    """How late request records land, per arrival day.

    ``(day, records, timed, min_lag_s, avg_lag_s, max_lag_s, p50_lag_s,
    p99_lag_s, late)`` where the lag is ``ingest_ts - ts``. Replayed copies
    are identical rows and count once. The largest lag is the watermark a
    streaming ingest needs to keep every late record; ``late`` counts those
    more than ``late_after`` seconds behind.
    """
    per_request = records.select("request_id", "ts", "ingest_ts").distinct()
    rows = per_request.select(F.to_date("ts").alias("day"), seconds_between("ts", "ingest_ts").alias("_lag"))
    return lag_summary(rows, ["day"], "_lag", "record", late_after, quantiles=(0.5, 0.99))


def status_counts(classified: DataFrame, by: tuple[str, ...] = ("profile",)) -> DataFrame:
    """``(*by, status, n)``: requests per status (input has one row per request and profile)."""
    return classified.groupBy(*by, "status").agg(F.count(F.lit(1)).alias("n"))


def zone_traffic(classified_zoned: DataFrame) -> DataFrame:
    """``(zone, status, n)`` under the zoned profile."""
    return classified_zoned.groupBy(zone_of().alias("zone"), "status").agg(F.count(F.lit(1)).alias("n"))


def forbidden_by_country_day(classified_logged: DataFrame) -> DataFrame:
    """``(day, country, n, distinct_ips)`` over requests denied for their country."""
    denied = classified_logged.where(F.col("outcome") == "forbidden")
    return denied.groupBy(F.to_date("ts").alias("day"), F.col("country")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("client_ip").alias("distinct_ips"))


def failures_by_file(failed: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, requested_file, n, n_not_found)``: the k files with most failures."""
    per_file = failed.groupBy("requested_file").agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("error_code") == 404).cast("long")).alias("n_not_found"))
    return top_k(per_file, k, [F.desc("n"), F.asc("requested_file")]).select(
        "rank", "requested_file", "n", "n_not_found")


def requests_by_day_part(classified_logged: DataFrame) -> DataFrame:
    """``(day_part, status, n)``."""
    return with_day_part(classified_logged).groupBy("day_part", "status").agg(F.count(F.lit(1)).alias("n"))


def hourly_traffic(classified_logged: DataFrame) -> DataFrame:
    """``(hour, requests, forbidden, errors, not_found)`` by arrival hour."""
    # Cut from the text, as truncation would go through the session's time zone.
    hour = F.concat(F.substring(F.col("ts").cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")
    return classified_logged.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum((F.col("outcome") == "forbidden").cast("long")).alias("forbidden"),
        F.sum((F.col("status") == 500).cast("long")).alias("errors"),
        F.sum((F.col("status") == 404).cast("long")).alias("not_found"),
    ).select("hour", "requests", "forbidden", "errors", "not_found")


def approx_distinct_ips_per_country(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(country, approx_ips)``: HyperLogLog++ estimates, exact for small groups.

    The sketch is merged map-side, so memory stays fixed per group however
    many requests it has. Groups whose estimate is small are recounted
    exactly on (country, client_ip) pairs restricted to those groups, which
    keeps small counts exact at a cost bounded by the small groups' sizes.
    """
    keyed = requests.select(header_country("logged").alias("country"), "client_ip")
    est = keyed.groupBy("country").agg(F.approx_count_distinct("client_ip", rsd).alias("_est"))
    small = est.where(F.col("_est") <= EXACT_DISTINCT_BELOW).select("country")
    exact = keyed.join(small, "country", "left_semi").groupBy("country").agg(
        F.countDistinct("client_ip").alias("_exact"))
    return est.join(exact, "country", "left").select(
        "country", F.coalesce("_exact", "_est").cast("long").alias("approx_ips"))


def unusual_hours(requests: DataFrame, limit: float = 3.5) -> DataFrame:
    """``(hour_start, requests, expected, score, is_unusual)`` for every hour from the first request to the last.

    ``expected`` is the median over the same hour of all weeks. ``score`` is the
    distance from it in robust standard deviations: 0.6745 times the difference
    over the median of all differences. Hours beyond ``limit`` are unusual, and
    if most hours are as expected, all others are.
    """
    hour = F.to_timestamp_ntz(F.concat(F.substring(F.col("ts").cast("string"), 1, 13), F.lit(":00:00")))
    counted = requests.groupBy(hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("n"))
    span = counted.agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last")).where("first is not null")
    hours = span.select(F.explode(F.expr("sequence(first, last, interval 1 hour)")).alias("hour_start"))
    hours = hours.join(counted, "hour_start", "left").select("hour_start", F.coalesce("n", F.lit(0)).alias("requests"))
    weekly = [F.dayofweek("hour_start").alias("day"), F.hour("hour_start").alias("hour")]
    usual = hours.groupBy(*weekly).agg(F.median("requests").alias("expected"))
    hours = hours.select("*", *weekly).join(usual, ["day", "hour"])
    away = F.col("requests") - F.col("expected")
    spread = hours.agg(F.median(F.abs(away)).alias("spread"))
    score = F.when(F.col("spread") != 0, 0.6745 * away / F.col("spread"))
    return hours.crossJoin(F.broadcast(spread)).select(
        "hour_start", "requests", "expected", score.alias("score"),
        F.when(F.col("spread") != 0, F.abs(score) > limit).otherwise(away != 0).alias("is_unusual"))
