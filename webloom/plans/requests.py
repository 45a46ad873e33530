"""Request-log queries and the four handler jobs over recorded requests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.functions import iso_micros
from webloom.operators import client_tables as ct
from webloom.operators import graph as g
from webloom.operators import logins as lo
from webloom.operators import page_paths as pp
from webloom.operators import reports as rep
from webloom.operators import requests as rq
from webloom.operators import similar_names as sn
from webloom.operators import visits as vi
from webloom.session import ensure_checkpoint_dir, work_dir
from webloom.sources.corpus import scan_corpus
from webloom.sources.sinks import append_new_rows
from webloom.sources.tables import read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "request_records")


def _requests(spark: SparkSession, root: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    return rq.dedupe_requests(_records(spark, root), columns)


def _objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_objects")


def _denied(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "denied_countries")


def _facts(spark: SparkSession, root: str, profiles: tuple[str, ...] = rq.PROFILES,
           columns: tuple[str, ...] = rq.DECISION_COLUMNS) -> DataFrame:
    return rq.request_facts(_requests(spark, root, columns), _objects(spark, root), _denied(spark, root), profiles)


def _classified(spark: SparkSession, root: str, profile: str,
                columns: tuple[str, ...] = rq.DECISION_COLUMNS) -> DataFrame:
    return rq.classify(_facts(spark, root, (profile,), columns), profile)


def dedupe_request_records(spark: SparkSession, root: str) -> DataFrame:
    """Each recorded request once, all columns unchanged."""
    return _requests(spark, root)


def normalize_requests(spark: SparkSession, root: str) -> DataFrame:
    """Typed header fields and serving zone (logged profile)."""
    return rq.normalize_requests(_requests(spark, root, rq.LOG_COLUMNS), "logged")


def day_part(spark: SparkSession, root: str) -> DataFrame:
    """Morning, afternoon or evening of each request's arrival."""
    return rq.with_day_part(_requests(spark, root, ("request_id", "ts"))).select("request_id", "ts", "day_part")


def flag_forbidden(spark: SparkSession, root: str) -> DataFrame:
    """Deny-list flag per request and profile."""
    return rq.flag_forbidden_all(_requests(spark, root, ("request_id", "x_country")), _denied(spark, root))


def resolve_object_key(spark: SparkSession, root: str) -> DataFrame:
    """Object key per request and profile."""
    return rq.resolve_keys_all(_requests(spark, root, ("request_id", "path", "file_arg")))


def classify_requests(spark: SparkSession, root: str) -> DataFrame:
    """Outcome and status per request under each of the four profiles."""
    return rq.classify_all(_facts(spark, root)).select("request_id", "profile", "outcome", "status")


def attach_content(spark: SparkSession, root: str) -> DataFrame:
    """The stored object served to each successful request, per profile."""
    facts = rq.request_facts(_requests(spark, root, rq.SERVED_COLUMNS), None, _denied(spark, root))
    return rq.attach_content(rq.classify_all(facts), _objects(spark, root))


def request_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the request log table."""
    return rq.request_log_rows(_classified(spark, root, "logged", rq.LOG_COLUMNS))


def failed_request_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the failure table."""
    return rq.failed_request_rows(_classified(spark, root, "logged"))


def request_event_log(spark: SparkSession, root: str) -> DataFrame:
    """The serverless handler's structured events."""
    return rq.event_log(_classified(spark, root, "function"))


def forbidden_alerts(spark: SparkSession, root: str, profile: str = "logged", out: str | None = None) -> DataFrame:
    """Publish one JSON alert per request denied for its country to ``out``; returns them as read there."""
    out = out or os.path.join(work_dir(spark, "forbidden_alerts"), "alerts")
    rq.forbidden_alerts(_classified(spark, root, profile), profile).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def status_counts_by_profile(spark: SparkSession, root: str) -> DataFrame:
    """Requests per profile and status."""
    return rep.status_counts(rq.classify_all(_facts(spark, root)))


def zone_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Requests per serving zone and status (zoned profile)."""
    return rep.zone_traffic(_classified(spark, root, "zoned"))


def forbidden_by_country_day(spark: SparkSession, root: str) -> DataFrame:
    """Denied requests and distinct senders per day and country."""
    return rep.forbidden_by_country_day(_classified(spark, root, "logged"))


def failures_by_file(spark: SparkSession, root: str) -> DataFrame:
    """The ten files with most logged failures."""
    return rep.failures_by_file(rq.failed_request_rows(_classified(spark, root, "logged")))


def requests_by_day_part(spark: SparkSession, root: str) -> DataFrame:
    """Requests per part of the day and status."""
    return rep.requests_by_day_part(_classified(spark, root, "logged"))


def hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Requests, denials, errors and misses per arrival hour."""
    return rep.hourly_traffic(_classified(spark, root, "logged"))


def unusual_traffic_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours with unusually much or little traffic against the usual week, silent hours included."""
    return rep.unusual_hours(_requests(spark, root, ("request_id", "ts")))


def approx_distinct_clients_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct client addresses per country header."""
    return rep.approx_distinct_ips_per_country(_records(spark, root))


def request_landing_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: how long records took to land, and how many were over an hour late."""
    return rep.landing_lag(_records(spark, root))


def visit_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits per client address, split where it paused for over 30 minutes."""
    return vi.visit_sessions(_requests(spark, root, ("request_id", "ts", "client_ip", "path")))


def request_latency_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """Handling time per answer status and stage."""
    statuses = _classified(spark, root, "logged").select("request_id", "status")
    return vi.latency_by_stage(read_table(spark, root, "request_timings"), statuses)


def _page_views(spark: SparkSession, root: str) -> DataFrame:
    """Requests that a corpus page answered, with their page and the start of their visit."""
    pages = scan_corpus(_objects(spark, root)).select("name")
    visits = vi.with_visit_start(_requests(spark, root, ("request_id", "ts", "client_ip")))
    served = _classified(spark, root, "logged").where("outcome = 'served'").select(
        "request_id", F.col("object_key").alias("page"))
    return visits.join(served.join(pages, F.col("page") == F.col("name"), "left_semi"), "request_id")


def link_click_job(spark: SparkSession, root: str) -> DataFrame:
    """How often visitors follow each link between pages, from the order of their page views."""
    pages = scan_corpus(_objects(spark, root)).select("name")
    edges = g.build_edges(g.extract_links(scan_corpus(_objects(spark, root))), pages)
    ensure_checkpoint_dir(spark)
    return vi.link_clicks(edges, _page_views(spark, root).checkpoint())


def common_page_paths(spark: SparkSession, root: str) -> DataFrame:
    """Page sequences that at least one visit in a thousand shares, with the number of visits."""
    return pp.common_paths(_page_views(spark, root))


def broken_link_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Missing pages that the site links to, with the failed visits each one draws.

    Writes ``out/repairs``: each linking page with each missing page it names,
    and how often.
    """
    out = os.path.join(out or work_dir(spark, "broken_link_job"), "repairs")
    links = g.extract_links(scan_corpus(_objects(spark, root))).where(F.col("href").startswith("graph/"))
    names = _objects(spark, root).select(F.col("name").alias("href"))
    links.join(names, "href", "left_anti").groupBy("name", "href").agg(
        F.count(F.lit(1)).alias("links")).write.mode("overwrite").parquet(out)
    missing = spark.read.parquet(out).groupBy("href").agg(
        F.sum("links").alias("links"), F.count(F.lit(1)).alias("linking_pages"))
    failed = _classified(spark, root, "logged").where("outcome = 'not_found'").groupBy(
        F.col("object_key").alias("href")).agg(F.count(F.lit(1)).alias("failed_requests"), F.max("ts").alias("last_failed_ts"))
    return missing.join(failed, "href", "left").select(
        "href", "links", "linking_pages", F.coalesce("failed_requests", F.lit(0)).alias("failed_requests"), "last_failed_ts")


def missing_path_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """For every missing path that visitors asked for, the stored names most like it."""
    missing = _classified(spark, root, "logged").where("outcome = 'not_found'").groupBy("object_key").agg(
        F.count(F.lit(1)).alias("requests"))
    return sn.suggest_names(missing, _objects(spark, root).select("name"))


def client_database_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Turn the request log into the client database that the models read.

    Writes the tables ``ips``, ``clients`` and ``requests`` below ``out``,
    replacing earlier ones. Ids follow from what they stand for, so a rerun
    gives the same tables. Returns every logged request with its client.
    """
    out = out or work_dir(spark, "client_database_job")
    log = request_log_rows(spark, root).persist()
    try:
        _write(ct.address_rows(log), out, "ips")
        ips = spark.read.parquet(os.path.join(out, "ips"))
        _write(ct.client_rows(log, ips), out, "clients")
        clients = spark.read.parquet(os.path.join(out, "clients"))
        _write(ct.client_request_rows(log, clients), out, "requests")
    finally:
        log.unpersist()
    requests = spark.read.parquet(os.path.join(out, "requests"))
    return requests.join(clients, "client_id").join(ips.select("ip_id", "country"), "ip_id").select(
        "request_id", "client_id", "ip_id", "client_ip", "country", "gender", "age", "income_range_id")


def attribute_requests_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write ``out/client_requests``: every logged request with the client who was logged in at its address.

    The table replaces an earlier one and has the columns that the models read.
    """
    out = out or work_dir(spark, "attribute_requests_job")
    log = request_log_rows(spark, root).withColumnRenamed("time_of_day", "ts")
    _write(lo.attribute_requests(log, read_table(spark, root, "client_logins")), out, "client_requests")
    return spark.read.parquet(os.path.join(out, "client_requests"))


def write_log_tables(classified_logged: DataFrame, out: str) -> DataFrame:
    """Append new request-log and failure rows to ``out/request_log`` and ``out/failed_requests``.

    Request ids already in a table are skipped. The classified rows are
    cached so both tables come from one classification pass. Returns the
    request log as read back.
    """
    classified_logged = classified_logged.persist()
    try:
        log = append_new_rows(rq.request_log_rows(classified_logged), os.path.join(out, "request_log"))
        append_new_rows(rq.failed_request_rows(classified_logged), os.path.join(out, "failed_requests"))
    finally:
        classified_logged.unpersist()
    return log


def append_log_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the log and failure rows to their tables; reruns add nothing."""
    out = out or work_dir(spark, "append_log_rows")
    return write_log_tables(_classified(spark, root, "logged", rq.LOG_COLUMNS), out)


def publish_alerts(alerts: DataFrame, out: str) -> DataFrame:
    """Add alert messages to the ``out/alerts`` output, once per request id."""
    return append_new_rows(alerts, os.path.join(out, "alerts"))


def logged_request_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The logging server over a batch: classify, append both tables, publish alerts.

    Returns ``(request_id, status, outcome, logged)``.
    """
    out = out or work_dir(spark, "logged_request_batch")
    classified = _classified(spark, root, "logged", rq.LOG_COLUMNS).persist()
    try:
        write_log_tables(classified, out)
        publish_alerts(rq.forbidden_alerts(classified, "logged"), out)
        result = classified.select(
            "request_id", "status", "outcome", F.col("method").isin(*rq.LOGGED_METHODS).alias("logged"))
        result.write.mode("overwrite").parquet(os.path.join(out, "decisions"))
    finally:
        classified.unpersist()
    return spark.read.parquet(os.path.join(out, "decisions"))


def _write(df: DataFrame, out: str, name: str) -> None:
    df.write.mode("overwrite").parquet(os.path.join(out, name))


def function_request_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The serverless handler: status, event log, alerts with method, served content."""
    out = out or work_dir(spark, "function_request_job")
    classified = _classified(spark, root, "function").persist()
    try:
        _write(rq.event_log(classified), out, "event_log")
        publish_alerts(rq.forbidden_alerts(classified, "function"), out)
        served = rq.attach_content(classified, _objects(spark, root))
        _write(served, out, "served_content")
        _write(classified.select("request_id", "object_key", "status", "outcome"), out, "decisions")
    finally:
        classified.unpersist()
    return spark.read.parquet(os.path.join(out, "decisions"))


def zoned_request_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The load-balanced server: health checks, 403s, status and zone per request."""
    out = out or work_dir(spark, "zoned_request_job")
    classified = _classified(spark, root, "zoned").persist()
    try:
        publish_alerts(rq.forbidden_alerts(classified, "zoned"), out)
        _write(classified.select("request_id", rq.zone_of().alias("zone"), "status", "outcome"), out, "decisions")
    finally:
        classified.unpersist()
    return spark.read.parquet(os.path.join(out, "decisions"))


def alert_audit_line(alerts: DataFrame) -> DataFrame:
    """``(request_id, line)``: the audit line the subscriber appends for a published alert."""
    ts = F.get_json_object("value", "$.timestamp").try_cast("timestamp_ntz")
    return alerts.select("request_id", F.concat(iso_micros(ts), F.lit(" - FORBIDDEN: "), F.col("value")).alias("line"))


def basic_request_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The basic file server and its subscriber: status, alerts, audit lines."""
    out = out or work_dir(spark, "basic_request_job")
    classified = _classified(spark, root, "basic").persist()
    try:
        alerts = publish_alerts(rq.forbidden_alerts(classified, "basic"), out)
        _write(alert_audit_line(alerts), out, "audit_log")
        _write(classified.select("request_id", "object_key", "status", "outcome"), out, "decisions")
    finally:
        classified.unpersist()
    return spark.read.parquet(os.path.join(out, "decisions"))
