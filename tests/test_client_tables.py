"""The client database and name suggestions against plain versions."""

import datetime as dt
import os
import random
from collections import Counter
from urllib.parse import unquote_to_bytes

from webloom.operators import client_tables as ct
from webloom.operators import similar_names as sn
from webloom.plans import requests

LOG = ("request_id long, country string, client_ip string, gender string, age long, income long, is_banned boolean, "
       "time_of_day timestamp_ntz, requested_file string")


def made_up_log(n=400):
    rnd, start = random.Random(3), dt.datetime(2026, 3, 2)
    return [(i, rnd.choice(["", "Peru", "Chad", "Mali"]), f"10.0.0.{rnd.randint(0, 30)}", rnd.choice(["", "Male"]),
             rnd.choice([0, 30]), rnd.choice([0, 0, -5, 10, 10, 20, 30, 40]), False, start, "/a") for i in range(n)]


def test_clients_and_addresses_match_a_plain_count(spark):
    rows = made_up_log()
    log = spark.createDataFrame(rows, LOG)
    addresses = {r.client_ip: r for r in ct.address_rows(log).collect()}
    for ip, row in addresses.items():
        named = Counter(r[1] for r in rows if r[2] == ip and r[1])
        assert row.country == min(named, key=lambda c: (-named[c], c), default=None)
    clients = {tuple(r[c] for c in ct.CLIENT): r for r in ct.client_rows(log, ct.address_rows(log)).collect()}
    assert clients.keys() == {(r[2], *r[3:6]) for r in rows}
    known = [key[3] for key in clients if key[3]]
    for key, row in clients.items():
        rank = sum(income <= key[3] for income in known)
        assert row.income_range_id == (-(-5 * rank // len(known)) if key[3] else None)
        assert row.ip_id == addresses[key[0]].ip_id
    assert len({r.client_id for r in clients.values()}) == len(clients)
    # Ids don't depend on the order of rows or on other rows.
    some = spark.createDataFrame(random.Random(1).sample(rows, 100), LOG)
    again = {tuple(r[c] for c in ct.CLIENT): r.client_id for r in ct.client_rows(some, ct.address_rows(some)).collect()}
    assert all(clients[key].client_id == value for key, value in again.items())


def test_colliding_ids_are_told_apart(spark, monkeypatch):
    real = ct.F.xxhash64
    monkeypatch.setattr(ct.F, "xxhash64", lambda *cols: real(*cols) if "_place" in cols else ct.F.lit(7).cast("long"))
    rows = ct.with_content_id(spark.range(5).select(ct.F.col("id").alias("a")), ["a"], "key").collect()
    assert len({row.key for row in rows}) == 5


def test_client_database_has_every_logged_request_and_reruns_alike(spark, sf001, scratch):
    got = requests.client_database_job(spark, sf001, scratch)
    first = {r.request_id: tuple(r) for r in got.collect()}
    tables = {name: sorted(map(str, spark.read.parquet(os.path.join(scratch, name)).collect())) for name in ("ips", "clients", "requests")}
    log = {r.request_id: r for r in requests.request_log_rows(spark, sf001).collect()}
    assert first.keys() == log.keys() and len(tables["requests"]) == len(log)
    assert all(row[3] == log[i].client_ip and row[5:7] == (log[i].gender, log[i].age) for i, row in first.items())
    assert {r.request_id: tuple(r) for r in requests.client_database_job(spark, sf001, scratch).collect()} == first
    for name, rows in tables.items():
        assert sorted(map(str, spark.read.parquet(os.path.join(scratch, name)).collect())) == rows


def edits(one, other):
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def as_compared(key):
    cut = key.split("?")[0]
    bad = any(cut[i] == "%" and not all(c in "0123456789abcdefABCDEF" for c in cut[i + 1:i + 3].ljust(2, "-")) for i in range(len(cut)))
    try:
        return (cut if bad else unquote_to_bytes(cut).decode()).lower()
    except UnicodeDecodeError:
        return cut.lower()


def test_suggestions_never_send_all_name_parts_to_every_task(spark, monkeypatch):
    plans, keep = [], type(spark.range(1)).checkpoint

    def checkpoint(frame, *args):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return keep(frame, *args)

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", checkpoint)
    found = sn.nearest_names(spark.createDataFrame([("abcd",), ("axyd",)], "text string"), spark.createDataFrame([("abce",), ("abyz",)], "name string"))
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert {tuple(r) for r in found.collect()} == {("abcd", "abce", 1), ("axyd", "abyz", 2)}
    joins = [line for plan in plans for line in plan.splitlines() if "Join [meeting" in line]
    assert joins and not any("Broadcast" in line for line in joins)


def test_suggestions_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(sn, "SHORT", 9)
    rnd = random.Random(6)
    names = {"".join(rnd.choices("abÁ", k=rnd.randint(1, 14))) for _ in range(80)} | {"a b", "A+b", "x�y", ""}
    keys = {"".join(rnd.choices("abÁc", k=rnd.randint(0, 15))) for _ in range(150)}
    keys |= {"a%20b?x=1", "a+B", "%C3%81ab", "%C3ab", "%zzab", "x%EF%BF%BDy", "ab%", "b" * 3000}
    got = sn.suggest_names(spark.createDataFrame([(k, len(k)) for k in keys], "object_key string, requests long"),
                           spark.createDataFrame([(n,) for n in names], "name string")).collect()
    want = []
    for key in keys:
        away = {name: edits(as_compared(key), name.lower()) for name in names if abs(len(name) - len(as_compared(key))) < 3}
        least = min(away.values(), default=3)
        want += [(key, name, least, len(key)) for name, distance in away.items() if distance == least <= 2]
    assert sorted(map(tuple, got)) == sorted(want)
