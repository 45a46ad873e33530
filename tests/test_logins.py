"""Requests attributed to logged-in clients, against a plain search of all logins."""

import datetime as dt
import os
import random

from webloom.operators import logins as lo
from webloom.plans import requests

START = dt.datetime(2026, 3, 2, 8)
LOGINS = "login_id long, client_id long, client_ip string, login_ts timestamp_ntz, logout_ts timestamp_ntz"
LOG = "request_id long, client_ip string, requested_file string, ts timestamp_ntz"


def client_at(logins, ip, ts):
    covering = [(start, i, client) for i, client, address, start, end in logins
                if address == ip and start <= ts and (end is None or end > ts)]
    return max(covering)[2] if covering else None


def attributed(spark, logins, log):
    got = lo.attribute_requests(spark.createDataFrame(log, LOG), spark.createDataFrame(logins, LOGINS)).collect()
    assert len(got) == len(log)
    return {r.request_id: r.client_id for r in got}


def test_earlier_login_counts_again_after_a_later_one_ends(spark):
    hour = lambda h, m=0: dt.datetime(2026, 3, 2, h, m)
    logins = [(1, 1, "a", hour(9), hour(12)), (2, 2, "a", hour(10), hour(11))]
    log = [(1, "a", "/", hour(9, 30)), (2, "a", "/", hour(11, 30)), (3, "a", "/", hour(10, 30)), (4, "a", "/", hour(12)),
           (5, "b", "/", hour(10))]
    assert attributed(spark, logins, log) == {1: 1, 2: 1, 3: 2, 4: None, 5: None}
    assert attributed(spark, [], log) == dict.fromkeys(range(1, 6))


def test_crowded_addresses_match_a_plain_search(spark):
    rnd = random.Random(5)
    at = lambda: START + dt.timedelta(minutes=rnd.randint(0, 600))
    logins = [(i, rnd.randint(1, 60), rnd.choice("aaaab"), at(), rnd.choice([None, at(), at(), at()])) for i in range(400)]
    logins += [(1000 + i, i, "c", at(), at()) for i in range(3)]
    log = [(i, rnd.choice("abcd"), f"/{i}", at()) for i in range(1500)]
    want = {i: client_at(logins, ip, ts) for i, ip, _, ts in log}
    assert len(set(want.values())) > 20
    assert attributed(spark, logins, log) == want
    assert attributed(spark, rnd.sample(logins, len(logins)), rnd.sample(log, len(log))) == want


def test_rerun_leaves_the_same_table(spark, sf001, scratch):
    first = sorted(map(str, requests.attribute_requests_job(spark, sf001, scratch).collect()))
    requests.attribute_requests_job(spark, sf001, scratch)
    assert sorted(map(str, spark.read.parquet(os.path.join(scratch, "client_requests")).collect())) == first
