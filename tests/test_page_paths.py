import datetime as dt
import random
from collections import Counter
from itertools import combinations, groupby

from webloom.operators import page_paths as pp
from webloom.plans import requests

VIEWS = "client_ip string, started_at timestamp_ntz, ts timestamp_ntz, request_id long, page string"
START = dt.datetime(2026, 3, 2, 22, 40)


def frame(spark, visits):
    """Views of ``visits``, each a text whose letters are pages, in no order."""
    rows = [(f"10.0.0.{n % 7}", START + dt.timedelta(days=n), START + dt.timedelta(days=n, minutes=i // 2), 100 * n + i, page)
            for n, visit in enumerate(visits) for i, page in enumerate(visit)]
    return spark.createDataFrame(random.Random(1).sample(rows, len(rows)), VIEWS)


def plain_paths(visits, min_visits, one_in):
    visits = [[page for page, _ in groupby(visit)] for visit in visits]
    visits = [visit for visit in visits if len(visit) > 1]
    counts = Counter(path for visit in visits
                     for path in {c for size in range(2, len(visit) + 1) for c in combinations(visit, size)})
    return {path: n for path, n in counts.items() if n >= min_visits and n * one_in >= len(visits)}


def test_paths_match_all_subsequences_of_short_visits(spark):
    rnd = random.Random(8)
    visits = ["aabc", "aba", "a", "aaa"] + ["".join(rnd.choices("abcde", [5, 4, 3, 1, 1], k=rnd.randint(1, 6))) for _ in range(40)]
    for one_in in (1000, 4):
        got = {tuple(r.pages): r.visits for r in pp.common_paths(frame(spark, visits), one_in=one_in).collect()}
        assert got == plain_paths(visits, 2, one_in)


def test_without_shared_paths_there_are_none(spark):
    for visits in ([], ["ab"], ["aa", "aa"]):
        assert pp.common_paths(frame(spark, visits)).collect() == []


def test_paths_of_the_request_log(spark, sf001):
    got = {tuple(r.pages): r.visits for r in requests.common_page_paths(spark, sf001).collect()}
    assert got
    # Whoever views a sequence also views it with any page left out, even if that leaves one page twice in a row.
    shorter = [(path, path[:i] + path[i + 1:]) for path in got if len(path) > 2 for i in range(len(path))]
    assert all(got[part] >= got[path] for path, part in shorter)
