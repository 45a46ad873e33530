import datetime as dt
import json

import pytest

from webloom.operators import alerts as al

PUB = dt.datetime(2026, 3, 5, 8, 0, 0)


def feed(spark, payloads):
    rows = [(f"m{i}", 1, PUB, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "message_id string, delivery_attempt int, publish_ts timestamp_ntz, data binary")


def python_valid(b):
    try:
        text = b.decode("utf-8")
        return isinstance(json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c))), dict)
    except ValueError:
        return False


# Made-up topic payloads: valid, malformed, and edge cases of strictness.
PAYLOADS = [b'{"country":"Iran"}', b"{bad", b"{'country':'x'}", b"[1, 2]", b'"Iran"', b"null", b"",
            b"\xff\xfe", b'{"country": "Iran"', b'{"a":1} x', b' {"country":null} ', b'{"path":"/a","extra":{"n":[1]}}',
            b'{"country":"C\\u00f4te"}', b'{"country":5}']


def test_validity_matches_strict_json(spark):
    rows = {r["message_id"]: r for r in al.read_alerts(feed(spark, PAYLOADS)).collect()}
    for i, p in enumerate(PAYLOADS):
        assert rows[f"m{i}"]["is_valid"] == python_valid(p), p


def test_fields_and_dead_letters(spark):
    decoded = al.decode_alerts(feed(spark, PAYLOADS))
    rows = {r["message_id"]: r for r in decoded.collect()}
    assert rows["m0"]["country"] == "Iran"
    assert rows["m12"]["country"] == "Côte"
    assert rows["m13"]["is_valid"] and rows["m13"]["country"] is None
    assert rows["m7"]["raw"] is None
    dead = {r["message_id"]: bytes(r["data"]) for r in al.dead_letters(decoded).collect()}
    assert dead["m7"] == b"\xff\xfe" and "m0" not in dead
    valid = sum(1 for r in rows.values() if r["is_valid"])
    assert valid + len(dead) == len(PAYLOADS)


def test_audit_line_time(spark):
    payloads = [b'{"country":"Iran","timestamp":"2026-03-04T10:00:00"}', b'{"country":"Iran","timestamp":"later"}',
                b'{"country":"Iran","timestamp":"2026-03-04T10:00:00.5"}']
    lines = {r["message_id"]: r["line"] for r in al.audit_lines(al.decode_alerts(feed(spark, payloads))).collect()}
    assert lines["m0"] == "2026-03-04T10:00:00.000000 - FORBIDDEN: " + payloads[0].decode()
    assert lines["m1"].startswith("2026-03-05T08:00:00.000000 - FORBIDDEN: ")
    assert lines["m2"].startswith("2026-03-04T10:00:00.500000 - ")


def test_delivery_lag_counts_each_message_once(spark):
    # Made-up topic deliveries: a redelivered message, an unreadable time, a late alert.
    t0 = dt.datetime(2026, 3, 5, 8, 0, 0)
    rows = [
        ("a", 1, t0 + dt.timedelta(seconds=2), b'{"country":"Iran","timestamp":"2026-03-05T08:00:00"}'),
        ("a", 2, t0 + dt.timedelta(seconds=90), b'{"country":"Iran","timestamp":"2026-03-05T08:00:00"}'),
        ("b", 1, t0 + dt.timedelta(hours=3), b'{"country":"Iran","timestamp":"2026-03-05T08:00:00.500000"}'),
        ("c", 1, t0, b'{"country":"Iran","timestamp":"soon"}'),
        ("d", 1, t0, b"{bad"),
        ("e", 1, t0 + dt.timedelta(days=1), b'{"timestamp":"2026-03-05T23:59:59"}'),
    ]
    feed_df = spark.createDataFrame(rows, "message_id string, delivery_attempt int, publish_ts timestamp_ntz, data binary")
    out = {(r["country"], r["day"]): r for r in al.delivery_lag(al.decode_alerts(feed_df)).collect()}
    assert set(out) == {("Iran", dt.date(2026, 3, 5)), (None, dt.date(2026, 3, 5))}
    iran = out[("Iran", dt.date(2026, 3, 5))]
    lags = [2.0, 3 * 3600 - 0.5]
    assert (iran["alerts"], iran["timed"], iran["late"]) == (3, 2, 1)
    assert iran["min_lag_s"] == min(lags) and iran["max_lag_s"] == max(lags)
    assert abs(iran["avg_lag_s"] - sum(lags) / 2) < 1e-9
    assert iran["p50_lag_s"] in lags and iran["p95_lag_s"] == max(lags)
    nameless = out[(None, dt.date(2026, 3, 5))]
    assert (nameless["alerts"], nameless["timed"], nameless["late"]) == (1, 1, 1)
    assert nameless["max_lag_s"] == 8 * 3600 + 1.0


def strict_object(payload):
    """The payload as a dict when it is one strict JSON object, else None."""
    try:
        value = json.loads(payload.decode("utf-8"), parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, UnicodeDecodeError):
        return None
    return value if isinstance(value, dict) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delivery_lag_matches_brute_force_on_tables(spark, data_dir, scale):
    import collections
    import os

    import pyarrow.parquet as pq

    path = os.path.join(data_dir, scale, "alert_feed.parquet")
    got = {(r["country"], r["day"]): r for r in al.delivery_lag(al.decode_alerts(spark.read.parquet(path))).collect()}
    first = {}
    for row in pq.read_table(path).to_pylist():
        value = strict_object(row["data"])
        seen = first.get(row["message_id"])
        if value is not None and (seen is None or row["delivery_attempt"] < seen[0]):
            first[row["message_id"]] = (row["delivery_attempt"], value, row["publish_ts"])
    groups = collections.defaultdict(list)
    for _, value, published in first.values():
        country = value.get("country") if isinstance(value.get("country"), str) else None
        at = None
        if isinstance(value.get("timestamp"), str):
            try:
                at = dt.datetime.fromisoformat(value["timestamp"])
            except ValueError:
                at = None
        at = at if at is None or at.tzinfo is None else None
        groups[(country, (at or published).date())].append(None if at is None else (published - at).total_seconds())
    assert set(groups) == set(got)
    for key, lags in groups.items():
        r, timed = got[key], sorted(x for x in lags if x is not None)
        assert (r["alerts"], r["timed"], r["late"]) == (len(lags), len(timed), sum(x > 3600 for x in timed))
        if timed:
            assert abs(r["min_lag_s"] - timed[0]) < 1e-6 and abs(r["max_lag_s"] - timed[-1]) < 1e-6


def test_only_whole_strict_objects_are_valid_and_only_full_times_count(spark):
    # Payloads made up for the test, some of them deliberately broken.
    cases = {'{"a":1}]': False, '{"a":1}] x': False, '{"a":1},2': False, '{"a":1} x': False, "{'a':1}": False,
             '{"country":"Cuba","country":"Iran"}': True, ' {"a":1} ': True, "[]": False, "": False}
    rows = [(str(i), 1, dt.datetime(2026, 3, 5), text.encode()) for i, text in enumerate(cases)]
    frame = spark.createDataFrame(rows, "message_id string, delivery_attempt int, publish_ts timestamp_ntz, data binary")
    got = {int(r["message_id"]): r for r in al.read_alerts(frame).collect()}
    assert [got[i]["is_valid"] for i in range(len(cases))] == list(cases.values())
    assert got[5]["country"] == "Iran"
    rows = [("m", 1, dt.datetime(2026, 3, 5), b'{"timestamp":"2026"}')]
    assert al.audit_lines(al.decode_alerts(spark.createDataFrame(rows, frame.schema))).first()["line"].startswith(
        "2026-03-05T00:00:00.000000 - ")
