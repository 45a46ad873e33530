import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from webloom.functions import parse_int64
from webloom.operators import requests as rq

SCHEMA = ("request_id long, ts timestamp_ntz, method string, path string, file_arg string, x_country string, "
          "x_gender string, x_age string, x_income string, client_ip string, zone_path string, storage_error boolean")
TS = dt.datetime(2026, 3, 4, 10, 0, 0)


def requests(spark, rows):
    full = [(i, TS, m, p, f, c, None, None, None, "10.0.0.1", None, None) for i, (m, p, f, c) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


def decide(spark, rows, objects, profile):
    objs = spark.createDataFrame([(o, "<html>") for o in objects], "name string, content string")
    facts = rq.request_facts(requests(spark, rows), objs, None, (profile,))
    return [(r["status"], r["outcome"]) for r in rq.classify(facts, profile).orderBy("request_id").collect()]


def test_six_serverless_cases(spark):
    rows = [("GET", "/", "2.html", "USA"), ("GET", "/webdir/2.html", None, "USA"), ("GET", "/", "99999.html", "USA"),
            ("GET", "/", "2.html", "North Korea"), ("POST", "/", "2.html", "USA"), ("GET", "/", "2.html", "Iran")]
    got = [s for s, _ in decide(spark, rows, ["webdir/2.html"], "function")]
    assert got == [200, 200, 404, 400, 501, 400]


def test_root_request_per_profile(spark):
    rows = [("GET", "/", None, "USA"), ("GET", "/", None, "Iran")]
    assert [s for s, _ in decide(spark, rows, [], "function")] == [400, 400]
    assert [s for s, _ in decide(spark, rows, [], "zoned")] == [200, 200]
    assert [s for s, _ in decide(spark, rows, [], "basic")] == [404, 400]
    assert [s for s, _ in decide(spark, rows, [], "logged")] == [404, 400]


def test_zoned_denies_with_403_and_basic_leaves_storage_errors_unanswered(spark):
    objs = spark.createDataFrame([("a.html", "x")], "name string, content string")
    df = requests(spark, [("GET", "/a.html", None, "Iran"), ("GET", "/a.html", None, "USA")]).withColumn(
        "storage_error", F.lit(True))
    zoned = rq.classify(rq.request_facts(df, objs, None, ("zoned",)), "zoned").orderBy("request_id").collect()
    basic = rq.classify(rq.request_facts(df, objs, None, ("basic",)), "basic").orderBy("request_id").collect()
    assert [r["status"] for r in zoned] == [403, 500]
    assert [(r["status"], r["outcome"]) for r in basic] == [(400, "forbidden"), (None, "error")]


def test_country_stripping_only_under_logged(spark):
    rows = [("GET", "/x", None, " Cuba "), ("GET", "/x", None, "iran"), ("GET", "/x", None, None)]
    assert [o for _, o in decide(spark, rows, ["x"], "logged")] == ["forbidden", "served", "served"]
    assert [o for _, o in decide(spark, rows, ["x"], "basic")] == ["served", "served", "served"]


def test_integer_headers(spark):
    vals = [" 12 ", "+5", "12.5", "17-25", None, "1_000", "١٢", "99999999999999999999", "-7", "\t3\n"]
    df = spark.createDataFrame([(v,) for v in vals], "x string")
    assert [r[0] for r in df.select(parse_int64(F.col("x"))).collect()] == [12, 5, 0, 0, 0, 0, 0, 0, -7, 3]


def test_day_parts(spark):
    times = [dt.datetime(2026, 3, 2, h, m) for h, m in [(11, 59), (12, 0), (17, 59), (18, 0)]]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    assert [r["day_part"] for r in rq.with_day_part(df).collect()] == ["morning", "afternoon", "afternoon", "evening"]


def test_log_rows_ban_flag_and_unhandled_methods(spark):
    rows = [("POST", "/x", None, "Iran"), ("HEAD", "/x", None, "USA"), ("GET", "/x", None, "Iran")]
    objs = spark.createDataFrame([("x", "y")], "name string, content string")
    cl = rq.classify(rq.request_facts(requests(spark, rows), objs, None, ("logged",)), "logged")
    log = {r["request_id"]: r["is_banned"] for r in rq.request_log_rows(cl).collect()}
    assert log == {0: False, 2: True}
    failed = {r["request_id"]: r["error_code"] for r in rq.failed_request_rows(cl).collect()}
    assert failed == {0: 501, 2: 400}


def test_object_keys(spark):
    df = spark.createDataFrame([(0, "//graph/5.html?a=1", None), (1, "/", "2.html"), (2, "/?file=3", ""), (3, "", None)],
                               "request_id long, path string, file_arg string")
    keys = {(r["request_id"], r["profile"]): r["object_key"] for r in rq.resolve_keys_all(df).collect()}
    assert keys[(0, "function")] == "graph/5.html" and keys[(0, "logged")] == "graph/5.html?a=1"
    assert keys[(1, "function")] == "webdir/2.html" and keys[(1, "basic")] == ""
    assert keys[(2, "function")] is None and keys[(3, "zoned")] == ""


def test_unknown_profile_rejected():
    with pytest.raises(ValueError):
        rq.object_key("other")


def test_landing_lag_per_arrival_day(spark):
    from webloom.operators import reports as rep

    t0 = dt.datetime(2026, 3, 2, 23, 0, 0)
    # Made-up records: one replayed copy, one landing two hours late, one with no landing time.
    rows = [(1, t0, t0 + dt.timedelta(seconds=1)), (1, t0, t0 + dt.timedelta(seconds=1)),
            (2, t0, t0 + dt.timedelta(hours=2)), (3, t0 + dt.timedelta(hours=2), None),
            (4, t0 + dt.timedelta(hours=2), t0 + dt.timedelta(hours=2, microseconds=250))]
    records = spark.createDataFrame(rows, "request_id long, ts timestamp_ntz, ingest_ts timestamp_ntz")
    out = {r["day"]: r for r in rep.landing_lag(records).collect()}
    first, second = out[dt.date(2026, 3, 2)], out[dt.date(2026, 3, 3)]
    assert (first["records"], first["timed"], first["late"]) == (2, 2, 1)
    assert (first["min_lag_s"], first["max_lag_s"], first["avg_lag_s"]) == (1.0, 7200.0, 3600.5)
    assert first["p50_lag_s"] == 1.0 and first["p99_lag_s"] == 7200.0
    assert (second["records"], second["timed"], second["late"], second["max_lag_s"]) == (2, 1, 0, 0.00025)


def test_landing_lag_matches_brute_force_on_tables(spark, sf001):
    import os

    import duckdb

    from webloom.operators import reports as rep

    path = os.path.join(sf001, "request_records.parquet")
    got = {r["day"]: r for r in rep.landing_lag(spark.read.parquet(path)).collect()}
    con = duckdb.connect()
    rows = con.execute(
        "SELECT CAST(ts AS DATE) AS day, epoch_us(ingest_ts) - epoch_us(ts) AS lag_us "
        f"FROM (SELECT DISTINCT request_id, ts, ingest_ts FROM read_parquet('{path}'))").fetchall()
    by_day = {}
    for day, lag_us in rows:
        by_day.setdefault(day, []).append(None if lag_us is None else lag_us / 1e6)
    assert set(got) == set(by_day)
    for day, lags in by_day.items():
        r, timed = got[day], sorted(x for x in lags if x is not None)
        assert (r["records"], r["timed"]) == (len(lags), len(timed))
        assert r["late"] == sum(x > 3600.0 for x in timed)
        assert (r["min_lag_s"], r["max_lag_s"]) == (timed[0], timed[-1])
        assert abs(r["avg_lag_s"] - sum(timed) / len(timed)) < 1e-6
        for q, col in ((0.5, "p50_lag_s"), (0.99, "p99_lag_s")):
            at_or_below = sum(x <= r[col] for x in timed)
            assert abs(at_or_below - q * len(timed)) <= len(timed) / 10_000 + 1


def test_landing_lag_reads_only_its_columns(spark, sf001):
    import os

    from webloom.operators import reports as rep

    df = rep.landing_lag(spark.read.parquet(os.path.join(sf001, "request_records.parquet")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<request_id:bigint,ts:timestamp_ntz,ingest_ts:timestamp_ntz>" in plan


def test_equal_contents_come_out_side_by_side(spark):
    rnd = random.Random(8)
    contents = {f"{i}.html": f"<p>{i}</p>" for i in range(50)}
    objects = spark.createDataFrame(list(contents.items()), "name string, content string")
    paths = [f"/{rnd.choice([*contents, 'missing.html', ''])}" for _ in range(500)]
    records = spark.createDataFrame([(i, "GET", path, None, None, False) for i, path in enumerate(paths)], (
        "request_id long, method string, path string, file_arg string, x_country string, storage_error boolean"))
    served = rq.attach_content(rq.classify_all(rq.request_facts(records, None, None)), objects).collect()
    assert sorted((r.request_id, r.content) for r in served if r.profile == "basic") == [
        (i, contents[p[1:]]) for i, p in enumerate(paths) if p[1:] in contents]
    assert len(list(groupby(served, lambda row: row.object_key))) == len({p[1:] for p in paths} & contents.keys())
