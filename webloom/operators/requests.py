"""Request logs: the four request handlers' rules applied to recorded requests.

A recorded request is classified the way each handler profile would have
answered it:

* ``function`` - the serverless handler (path before '?', ``webdir/<file>``
  fallback, an event log, alerts carrying the method);
* ``basic``    - the plain file server (storage failures went unhandled);
* ``logged``   - the server that writes request and failure tables (headers
  stripped of white space);
* ``zoned``    - the load-balanced server (health checks, 403, serving zone).

Everything is computed per request in one projection after two lookups (deny
list and stored-object names), so one pass serves all four profiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webloom.functions import iso_micros, parse_int64, strip_unicode_space

PROFILES = ("function", "basic", "logged", "zoned")

# Methods the logging server has a handler for; others (HEAD, ...) get 501 and no row.
LOGGED_METHODS = ("GET", "POST", "PUT", "DELETE", "PATCH", "OPTIONS", "CONNECT", "TRACE")

# The default deny-list of the handlers, used when no table is given.
DEFAULT_DENIED = ("North Korea", "Iran", "Cuba", "Myanmar", "Syria", "Iraq", "Libya", "Zimbabwe", "Sudan")

# A deny-list up to this size is inlined as an IN list; a larger one is joined.
MAX_INLINE_DENY_LIST = 10_000

# Status per outcome; ``zoned`` answers 403 to denied countries and ``basic``
# never answered a storage failure (null status).
_STATUS = {"bad_method": 501, "health": 200, "forbidden": 400, "no_file": 400,
           "error": 500, "not_found": 404, "served": 200}


def _check_profile(profile: str) -> None:
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}, not {profile!r}")


# Columns the status rules read; the header fields beyond the country are
# only needed for request-log rows.
DECISION_COLUMNS = ("request_id", "ts", "method", "path", "file_arg", "x_country", "client_ip", "zone_path",
                    "storage_error")
# Those of them that decide which object a request gets.
SERVED_COLUMNS = ("request_id", "method", "path", "file_arg", "x_country", "storage_error")
LOG_COLUMNS = DECISION_COLUMNS + ("x_gender", "x_age", "x_income")


def dedupe_requests(records: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``request_id``, keeping ``columns`` (all by default).

    Replays are identical copies, so distinct rows over any projection are
    one per request. Projecting first keeps the Parquet scan and the shuffle
    to the columns a job reads, and a distinct over the projected columns
    runs as a hash aggregation with map-side combining, where a per-key
    "keep the first copy" would sort the whole table.
    """
    return records.select(*(columns or records.columns)).distinct()


def header_country(profile: str, col: str = "x_country") -> Column:
    """The country header as ``profile`` reads it: '' when absent, stripped under logged."""
    raw = F.coalesce(F.col(col), F.lit(""))
    return strip_unicode_space(raw) if profile == "logged" else raw


def zone_of(col: str = "zone_path") -> Column:
    """Last '/' segment of the serving machine's zone path, 'unknown' when null."""
    return F.when(F.col(col).isNull(), F.lit("unknown")).otherwise(F.substring_index(F.col(col), "/", -1))


def normalize_requests(requests: DataFrame, profile: str = "logged") -> DataFrame:
    """Typed, defaulted header fields and the serving zone of every request."""
    _check_profile(profile)
    return requests.select(
        "request_id", "ts", "method", "path", "file_arg",
        header_country(profile).alias("country"),
        header_country(profile, "x_gender").alias("gender"),
        parse_int64(F.col("x_age")).alias("age"),
        parse_int64(F.col("x_income")).alias("income"),
        "client_ip",
        zone_of().alias("zone"),
        "storage_error",
    )


def with_day_part(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add ``day_part``: morning before 12h, afternoon before 18h, else evening."""
    h = F.hour(F.col(ts_col))
    part = F.when(h < 12, "morning").when(h < 18, "afternoon").otherwise("evening")
    return df.withColumn("day_part", part)


def denied_list(denied: DataFrame | None) -> list[str] | None:
    """The deny-list as a Python list when it is small enough to inline, else None."""
    if denied is None:
        return list(DEFAULT_DENIED)
    head = denied.select("country").where(F.col("country").isNotNull()).distinct().limit(MAX_INLINE_DENY_LIST + 1)
    rows = [r[0] for r in head.collect()]
    return rows if len(rows) <= MAX_INLINE_DENY_LIST else None


def _flag_denied(df: DataFrame, country: Column, out_col: str, denied: DataFrame | None,
                 inline: list[str] | None) -> DataFrame:
    if inline is not None:
        return df.withColumn(out_col, country.isin(inline) if inline else F.lit(False))
    keyed = denied.select(F.col("country").alias(f"_{out_col}_key")).distinct().withColumn(f"_{out_col}_hit", F.lit(True))
    joined = df.withColumn(f"_{out_col}_c", country).join(
        keyed, F.col(f"_{out_col}_c") == F.col(f"_{out_col}_key"), "left")
    return joined.withColumn(out_col, F.coalesce(F.col(f"_{out_col}_hit"), F.lit(False))).drop(
        f"_{out_col}_c", f"_{out_col}_key", f"_{out_col}_hit")


def function_path(col: str = "path") -> Column:
    """The path up to its first '?', as the serverless handler sees it."""
    return F.substring_index(F.col(col), "?", 1)


def object_key(profile: str) -> Column:
    """The stored-object key a request asks for under ``profile``.

    All leading '/' are removed. Only ``function`` cuts the query string and
    falls back to ``webdir/<file>`` for the root path (null without a file).
    """
    _check_profile(profile)
    if profile != "function":
        return _strip_slashes(F.col("path"))
    p = function_path()
    has_file = F.col("file_arg").isNotNull() & (F.col("file_arg") != "")
    fallback = F.when(has_file, F.concat(F.lit("webdir/"), F.col("file_arg")))
    return F.when(p.isin("", "/"), fallback).otherwise(_strip_slashes(p))


def _strip_slashes(c: Column) -> Column:
    return F.regexp_replace(c, r"^/+", "")


def _lookup_exists(df: DataFrame, key_col: str, names: DataFrame, out_col: str) -> DataFrame:
    """Add ``out_col``: whether ``key_col`` names a stored object.

    Keys that cannot match (null or '') are replaced by a per-request value
    that no object name can equal, so the many root-path requests do not all
    hash into one join partition.
    """
    probe = F.when(F.col(key_col).isNull() | (F.col(key_col) == ""),
                   F.concat(F.lit("\u0000"), F.col("request_id").cast("string"))).otherwise(F.col(key_col))
    known = names.select(F.col("name").alias(f"_{out_col}_name")).distinct().withColumn(f"_{out_col}_hit", F.lit(True))
    joined = df.withColumn(f"_{out_col}_probe", probe).join(
        known, F.col(f"_{out_col}_probe") == F.col(f"_{out_col}_name"), "left")
    return joined.withColumn(out_col, F.coalesce(F.col(f"_{out_col}_hit"), F.lit(False))).drop(
        f"_{out_col}_probe", f"_{out_col}_name", f"_{out_col}_hit")


def request_facts(requests: DataFrame, objects: DataFrame | None, denied: DataFrame | None,
                  profiles: tuple[str, ...] = PROFILES) -> DataFrame:
    """Per request, every input the ``profiles`` need to decide a status.

    Adds ``country_raw``/``country_strip``, their deny flags, and for each key
    variant (``key_plain`` for basic/logged/zoned, ``key_function``) whether
    it names an object. Only the variants the profiles use are computed. Without
    ``objects``, every key counts as naming one.
    """
    for p in profiles:
        _check_profile(p)
    inline = denied_list(denied)
    df = requests
    need_raw = any(p != "logged" for p in profiles)
    need_strip = "logged" in profiles
    if need_raw:
        df = df.withColumn("country_raw", header_country("basic"))
        df = _flag_denied(df, F.col("country_raw"), "forbidden_raw", denied, inline)
    if need_strip:
        df = df.withColumn("country_strip", header_country("logged"))
        df = _flag_denied(df, F.col("country_strip"), "forbidden_strip", denied, inline)
    if any(p != "function" for p in profiles):
        df = _with_key(df, "plain", object_key("basic"), objects)
    if "function" in profiles:
        df = _with_key(df, "function", object_key("function"), objects)
    return df


def _with_key(df: DataFrame, variant: str, key: Column, objects: DataFrame | None) -> DataFrame:
    df = df.withColumn(f"key_{variant}", key)
    if objects is None:
        return df.withColumn(f"exists_{variant}", F.lit(True))
    return _lookup_exists(df, f"key_{variant}", objects.select("name"), f"exists_{variant}")


def _decide(profile: str) -> tuple[Column, Column, Column, Column, Column]:
    """(country, is_forbidden, object_key, outcome, status) columns for ``profile``."""
    if profile == "logged":
        country, forbidden = F.col("country_strip"), F.col("forbidden_strip")
    else:
        country, forbidden = F.col("country_raw"), F.col("forbidden_raw")
    if profile == "function":
        key, exists = F.col("key_function"), F.col("exists_function")
    else:
        key, exists = F.col("key_plain"), F.col("exists_plain")
    outcome = F.when(F.col("method") != "GET", F.lit("bad_method"))
    if profile == "zoned":
        outcome = outcome.when(F.col("path").isin("/", ""), F.lit("health"))
    outcome = outcome.when(forbidden, F.lit("forbidden"))
    if profile == "function":
        outcome = outcome.when(key.isNull(), F.lit("no_file"))
    outcome = outcome.when(F.coalesce(F.col("storage_error"), F.lit(False)), F.lit("error"))
    outcome = outcome.when((key == "") | ~exists, F.lit("not_found")).otherwise(F.lit("served"))
    status = _status_of(profile, outcome)
    return country, forbidden, key, outcome, status


def classify(facts: DataFrame, profile: str) -> DataFrame:
    """Facts plus ``country, is_forbidden, object_key, outcome, status`` under one profile."""
    _check_profile(profile)
    country, forbidden, key, outcome, status = _decide(profile)
    return facts.select("*", F.lit(profile).alias("profile"), country.alias("country"),
                        forbidden.alias("is_forbidden"), key.alias("object_key"),
                        outcome.alias("outcome"), status.alias("status"))


def _status_of(profile: str, outcome: Column) -> Column:
    """HTTP status of ``outcome`` under ``profile``."""
    status = None
    for name, code in _STATUS.items():
        if profile == "zoned" and name == "forbidden":
            code = 403
        value = F.lit(None).cast("int") if (profile == "basic" and name == "error") else F.lit(code)
        cond = outcome == name
        status = F.when(cond, value) if status is None else status.when(cond, value)
    return status.cast("int")


def classify_all(facts: DataFrame, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """One row per request and profile: ``keep`` columns plus the decision columns."""
    structs = []
    for p in PROFILES:
        country, forbidden, key, outcome, status = _decide(p)
        structs.append(F.struct(
            F.lit(p).alias("profile"), country.alias("country"), forbidden.alias("is_forbidden"),
            key.alias("object_key"), outcome.alias("outcome"), status.alias("status")))
    return facts.select(*keep, F.inline(F.array(*structs)))


def flag_forbidden_all(requests: DataFrame, denied: DataFrame | None) -> DataFrame:
    """``(request_id, profile, country, is_forbidden)`` for every request and profile."""
    inline = denied_list(denied)
    df = requests.select("request_id", header_country("basic").alias("country_raw"),
                         header_country("logged").alias("country_strip"))
    df = _flag_denied(df, F.col("country_raw"), "forbidden_raw", denied, inline)
    df = _flag_denied(df, F.col("country_strip"), "forbidden_strip", denied, inline)
    rows = []
    for p in PROFILES:
        c, f = ("country_strip", "forbidden_strip") if p == "logged" else ("country_raw", "forbidden_raw")
        rows.append(F.struct(F.lit(p).alias("profile"), F.col(c).alias("country"), F.col(f).alias("is_forbidden")))
    return df.select("request_id", F.inline(F.array(*rows)))


def resolve_keys_all(requests: DataFrame) -> DataFrame:
    """``(request_id, profile, object_key)`` for every request and profile."""
    rows = [F.struct(F.lit(p).alias("profile"), object_key(p).alias("object_key")) for p in PROFILES]
    return requests.select("request_id", F.inline(F.array(*rows)))


def alert_value(profile: str) -> Column:
    """The JSON alert a handler publishes for a denied request."""
    fields = [F.col("country").alias("country")]
    if profile == "function":
        fields.append(function_path().alias("path"))
        fields.append(iso_micros(F.col("ts")).alias("timestamp"))
        fields.append(F.col("method").alias("method"))
    else:
        fields.append(F.col("path").alias("path"))
        fields.append(iso_micros(F.col("ts")).alias("timestamp"))
    return F.to_json(F.struct(*fields))


def forbidden_alerts(classified: DataFrame, profile: str) -> DataFrame:
    """``(request_id, value)``: one JSON alert per request denied for its country."""
    return classified.where(F.col("outcome") == "forbidden").select("request_id", alert_value(profile).alias("value"))


def attach_content(classified: DataFrame, objects: DataFrame) -> DataFrame:
    """``(request_id, profile, object_key, content)`` for every served request.

    Only keys that name an object find a content, so ``classified`` need not
    have looked them up. Rows with equal content come out side by side, so that
    files compress well.
    """
    served = classified.where(F.col("outcome") == "served").select("request_id", "profile", "object_key")
    content = objects.select(F.col("name").alias("object_key"), "content").hint("merge")
    return served.join(content, "object_key").select("request_id", "profile", "object_key", "content")


def request_log_rows(classified_logged: DataFrame) -> DataFrame:
    """Rows of the ``request_log`` table: one per request with a method handler."""
    return classified_logged.where(F.col("method").isin(*LOGGED_METHODS)).select(
        "request_id",
        F.col("country_strip").alias("country"),
        "client_ip",
        header_country("logged", "x_gender").alias("gender"),
        parse_int64(F.col("x_age")).alias("age"),
        parse_int64(F.col("x_income")).alias("income"),
        ((F.col("method") == "GET") & (F.col("outcome") == "forbidden")).alias("is_banned"),
        F.col("ts").alias("time_of_day"),
        F.col("path").alias("requested_file"),
    )


def failed_request_rows(classified_logged: DataFrame) -> DataFrame:
    """Rows of the ``failed_requests`` table: logged requests whose status is not 200."""
    return classified_logged.where(F.col("method").isin(*LOGGED_METHODS) & (F.col("status") != 200)).select(
        "request_id",
        F.col("ts").alias("time_of_request"),
        F.col("path").alias("requested_file"),
        F.col("status").cast("int").alias("error_code"),
    )


def event_log(classified_function: DataFrame) -> DataFrame:
    """``(request_id, seq, event, ts, details)``: the serverless handler's events.

    Every request logs ``request_received``; a second event follows except for
    a root request without a file argument.
    """
    args = F.when(F.col("file_arg").isNotNull(), F.create_map(F.lit("file"), F.col("file_arg"))).otherwise(
        F.create_map().cast("map<string,string>"))
    first = F.struct(F.lit(1).alias("seq"), F.lit("request_received").alias("event"),
                     F.to_json(F.struct(F.col("method").alias("method"), function_path().alias("path"),
                                        args.alias("args"))).alias("details"))
    o = F.col("outcome")
    file_json = F.to_json(F.struct(F.col("object_key").alias("file")))
    second_event = (F.when(o == "bad_method", "501_error").when(o == "forbidden", "forbidden_country")
                    .when(o == "not_found", "404_error").when(o == "served", "200_success")
                    .when(o == "error", "500_error"))
    second_details = (F.when(o == "bad_method", F.to_json(F.struct(F.col("method").alias("method"))))
                      .when(o == "forbidden", alert_value("function"))
                      .when(o.isin("not_found", "served"), file_json)
                      .when(o == "error", F.to_json(F.struct(F.lit("storage backend failure").alias("error")))))
    second = F.when(second_event.isNotNull(), F.struct(F.lit(2).alias("seq"), second_event.alias("event"),
                                                        second_details.alias("details")))
    events = F.filter(F.array(first, second), lambda e: e.isNotNull())
    return classified_function.select("request_id", "ts", F.explode(events).alias("e")).select(
        "request_id", F.col("e.seq").cast("int").alias("seq"), F.col("e.event").alias("event"), "ts",
        F.col("e.details").alias("details"))
