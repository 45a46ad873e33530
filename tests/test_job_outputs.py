"""What the request and client jobs write beside their results."""

import datetime as dt
import json
import os
from collections import Counter

import pytest

from webloom.operators import requests as rq
from webloom.plans import clients, requests
from webloom.sources.sinks import append_new_rows

TS = dt.datetime(2026, 3, 2, 9, 30)
RECORD = "request_id long, ts timestamp_ntz, method string, path string, file_arg string, x_country string, storage_error boolean"


def test_each_outcome_has_its_event(spark):
    # Made-up requests, one for each outcome of the serverless handler.
    rows = [(1, TS, "POST", "/a.html", None, "Peru", None), (2, TS, "GET", "/a.html?x=1", None, "Iran", None),
            (3, TS, "GET", "/", None, "Peru", None), (4, TS, "GET", "/a.html", None, "Peru", True),
            (5, TS, "GET", "/", "b.html", None, False), (6, TS, "GET", "//a.html", None, "Peru", None)]
    facts = rq.request_facts(spark.createDataFrame(rows, RECORD), spark.createDataFrame([("a.html",)], "name string"), None, ("function",))
    events = {}
    for row in rq.event_log(rq.classify(facts, "function")).collect():
        assert row.ts == TS
        events.setdefault(row.request_id, {})[row.seq] = (row.event, json.loads(row.details))
    assert {key: value[1] for key, value in events.items()} == {
        i: ("request_received", {"method": method, "path": path.split("?")[0], "args": {"file": file} if file else {}})
        for i, _, method, path, file, _, _ in rows}
    alert = {"country": "Iran", "path": "/a.html", "timestamp": "2026-03-02T09:30:00.000000", "method": "GET"}
    assert {key: value.get(2) for key, value in events.items()} == {
        1: ("501_error", {"method": "POST"}), 2: ("forbidden_country", alert), 3: None,
        4: ("500_error", {"error": "storage backend failure"}), 5: ("404_error", {"file": "webdir/b.html"}),
        6: ("200_success", {"file": "a.html"})}


def test_a_first_append_that_was_cut_short_can_be_repeated(spark, scratch):
    path = os.path.join(scratch, "log")
    os.makedirs(os.path.join(path, "_temporary", "0", "task"))
    frame = spark.createDataFrame([(1, "a"), (2, "b")], "request_id long, v string")
    assert append_new_rows(frame, path).count() == append_new_rows(frame, path).count() == 2
    damaged = os.path.join(scratch, "damaged")
    os.makedirs(damaged)
    with open(os.path.join(damaged, "part-0.parquet"), "w", encoding="utf-8") as file:
        file.write("not a table")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        append_new_rows(frame, damaged)


def test_logged_batch_writes_its_tables_once(spark, sf001, scratch):
    first = requests.logged_request_batch(spark, sf001, scratch).collect()
    tables = {name: spark.read.parquet(os.path.join(scratch, name)).count() for name in ("request_log", "failed_requests", "alerts")}
    assert tables["request_log"] == sum(r.logged for r in first)
    assert tables["failed_requests"] == sum(r.logged and r.status != 200 for r in first)
    assert tables["alerts"] == sum(r.outcome == "forbidden" for r in first)
    assert sorted(map(tuple, requests.logged_request_batch(spark, sf001, scratch).collect())) == sorted(map(tuple, first))
    assert {name: spark.read.parquet(os.path.join(scratch, name)).count() for name in tables} == tables


def test_function_and_basic_jobs_write_events_content_and_audit_lines(spark, sf001, scratch):
    found = requests.function_request_job(spark, sf001, scratch + "/function").collect()
    events = Counter(r.event for r in spark.read.parquet(scratch + "/function/event_log").collect())
    outcomes = Counter(r.outcome for r in found)
    names = {"bad_method": "501_error", "forbidden": "forbidden_country", "not_found": "404_error", "served": "200_success", "error": "500_error"}
    assert events == {"request_received": len(found)} | {name: outcomes[o] for o, name in names.items() if outcomes[o]}
    stored = {r.name: r.content for r in spark.read.parquet(f"{sf001}/site_objects.parquet").collect()}
    served = {r.request_id: (r.object_key, r.content) for r in spark.read.parquet(scratch + "/function/served_content").collect()}
    assert served == {r.request_id: (r.object_key, stored[r.object_key]) for r in found if r.outcome == "served"}

    denied = {r.request_id for r in requests.basic_request_job(spark, sf001, scratch + "/basic").collect() if r.outcome == "forbidden"}
    lines = {r.request_id: r.line for r in spark.read.parquet(scratch + "/basic/audit_log").collect()}
    assert lines.keys() == denied
    for line in lines.values():
        time, payload = line.split(" - FORBIDDEN: ", 1)
        assert json.loads(payload)["timestamp"] == time and json.loads(payload).keys() == {"country", "path", "timestamp"}


def test_broken_links_count_links_and_failed_requests(spark, sf001, scratch):
    found = {r.href: r for r in requests.broken_link_job(spark, sf001, scratch).collect()}
    repairs = spark.read.parquet(scratch + "/repairs").collect()
    names = {r.name for r in spark.read.parquet(f"{sf001}/site_objects.parquet").select("name").collect()}
    failed = Counter(r.object_key for r in requests.basic_request_job(spark, sf001, scratch + "/basic").collect() if r.outcome == "not_found")
    assert found and not names & found.keys() and {r.href for r in repairs} == found.keys()
    for href, row in found.items():
        own = [r for r in repairs if r.href == href]
        assert (row.links, row.linking_pages) == (sum(r.links for r in own), len(own))
        # The profiles differ only for denied countries written with white space around them.
        assert abs(row.failed_requests - failed[href]) <= 1 and (row.last_failed_ts is None) == (row.failed_requests == 0)


def test_every_client_of_unknown_income_gets_a_class(spark, sf001, scratch):
    found = {r.client_id: r.pred_income_range_id for r in clients.unknown_income_job(spark, sf001, scratch).collect()}
    rows = spark.read.parquet(f"{sf001}/client_accounts.parquet").collect()
    assert found.keys() == {r.client_id for r in rows if r.income_range_id is None}
    assert set(found.values()) <= {r.income_range_id for r in rows} - {None}


def test_estimated_distinct_clients_are_close(spark, sf001):
    exact = {}
    for row in spark.read.parquet(f"{sf001}/request_records.parquet").select("x_country", "client_ip").collect():
        exact.setdefault(rq_country(row.x_country), set()).add(row.client_ip)
    got = {r[0]: r[1] for r in requests.approx_distinct_clients_per_country(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[key] - len(ips)) <= 1 + 0.15 * len(ips) for key, ips in exact.items())


def rq_country(text):
    return (text or "").strip()
