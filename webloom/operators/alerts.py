"""Alert topic messages: decoding, validation, dead letters and audit lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webloom.functions import iso_micros
from webloom.operators.reports import LATE_AFTER_SECONDS, lag_summary, seconds_between

ALERT_FIELDS = ("country", "path", "method", "timestamp")


def _string_member(v: Column, name: str) -> Column:
    """The object member ``name`` when it is a JSON string, else null."""
    member = F.variant_get(v, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(member) == "STRING", F.variant_get(v, f"$.{name}", "string"))


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Decode every message; invalid ones keep their row with null fields.

    ``raw`` is the payload as UTF-8 text (null when the bytes are not valid
    UTF-8). A message is valid when ``raw`` is exactly one strict JSON value
    (double quotes only, nothing after it) and that value is an object.
    ``try_parse_json`` rejects single quotes and truncation but tolerates
    trailing text. The text is therefore put into an array before a hash of
    itself; with anything after the value, the hash isn't the second element.
    Of repeated keys the last one counts.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    raw = F.try_validate_utf8(F.col("data").cast("string"))
    df = messages.withColumn("raw", raw).withColumn("_v", F.try_parse_json(F.col("raw")))
    mark = F.sha2("raw", 256)
    array = F.concat(F.lit("["), F.col("raw"), F.lit(',"'), mark, F.lit('"]'))
    single = (F.json_array_length(array) == 2) & (F.get_json_object(array, "$[1]") == mark)
    is_object = F.schema_of_variant(F.col("_v")).startswith("OBJECT")
    valid = F.coalesce(F.col("_v").isNotNull() & single & is_object, F.lit(False))
    df = df.withColumn("is_valid", valid)
    fields = [F.when(F.col("is_valid"), _string_member(F.col("_v"), f)).alias(f) for f in ALERT_FIELDS]
    return df.select("message_id", "delivery_attempt", "publish_ts", *fields, "raw", "is_valid", "data")


def read_alerts(messages: DataFrame) -> DataFrame:
    """Typed alert rows, one per delivery, with ``is_valid``."""
    return decode_alerts(messages).drop("data")


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Invalid deliveries, with the payload bytes exactly as received."""
    return decoded.where(~F.col("is_valid")).select("message_id", "delivery_attempt", "publish_ts", "data")


def alert_time(text: Column) -> Column:
    """``text`` as a wall-clock time; null unless it is a full ISO date-time without a zone."""
    full = text.rlike(r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d{1,6})?)?$")
    return F.when(full, text.try_cast("timestamp_ntz"))


def audit_lines(decoded: DataFrame) -> DataFrame:
    """``(message_id, delivery_attempt, line)``: ``<time> - FORBIDDEN: <raw>`` per valid delivery.

    The time is the alert's own ``timestamp`` read as an ISO date-time, or the
    publish time when that member is missing or unreadable, always written
    with six fraction digits.
    """
    when = F.coalesce(alert_time(F.col("timestamp")), F.col("publish_ts"))
    line = F.concat(iso_micros(when), F.lit(" - FORBIDDEN: "), F.col("raw"))
    return decoded.where(F.col("is_valid")).select("message_id", "delivery_attempt", line.alias("line"))


def delivery_lag(decoded: DataFrame, late_after: float = LATE_AFTER_SECONDS) -> DataFrame:
    """Publish delay of valid alerts per ``(country, day)``.

    Columns: ``country, day, alerts, timed, min_lag_s, avg_lag_s, max_lag_s,
    p50_lag_s, p95_lag_s, late``. A message counts once however often it was
    redelivered (its earliest valid delivery). The delay is ``publish_ts``
    minus the alert's own ``timestamp`` in seconds; alerts whose timestamp
    cannot be read count in ``alerts`` but not in ``timed`` or the delay
    figures. ``day`` is the alert's own date, else its publish date.
    """
    first = (decoded.where(F.col("is_valid"))
             .groupBy("message_id")
             .agg(F.min_by(F.struct("country", "timestamp", "publish_ts"),
                           F.coalesce("delivery_attempt", F.lit(2**31 - 1))).alias("_m"))
             .select("_m.*"))
    timed = first.withColumn("_at", alert_time(F.col("timestamp")))
    rows = timed.select("country", F.to_date(F.coalesce("_at", "publish_ts")).alias("day"),
                        seconds_between("_at", "publish_ts").alias("_lag"))
    return lag_summary(rows, ["country", "day"], "_lag", "alert", late_after)
