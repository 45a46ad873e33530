import datetime as dt
import math
import random

from webloom.operators import counts
from webloom.operators import visits as vi

START = dt.datetime(2026, 3, 2, 22, 40)


def made_up_requests(n=300):
    rnd = random.Random(5)
    return [(i, START + dt.timedelta(minutes=rnd.choice([0, 1, 29, 30, 31]) + rnd.randint(0, 60) * 30),
             rnd.choice(["10.0.0.1"] * 3 + ["::1", "10.0.0.2"]), rnd.choice("abc")) for i in range(n)]


def split_visits(rows):
    """The visits, each a list of its requests in order, by a plain walk through them."""
    visits = []
    for row in sorted(rows, key=lambda r: (r[2], r[1], r[0])):
        last = visits[-1][-1] if visits else None
        if last and last[2] == row[2] and row[1] - last[1] <= dt.timedelta(minutes=30):
            visits[-1].append(row)
        else:
            visits.append([row])
    return visits


def test_visits_match_a_plain_walk(spark):
    rows = random.Random(1).sample(made_up_requests(60), 60) + [(900, START + dt.timedelta(days=3), "::1", "a")]
    got = vi.visit_sessions(spark.createDataFrame(rows, "request_id long, ts timestamp_ntz, client_ip string, path string"))
    assert sorted(map(tuple, got.collect())) == sorted(
        (v[0][2], v[0][1], v[-1][1], len(v), v[0][3], v[-1][3]) for v in split_visits(rows))


def test_clicks_are_moves_between_successive_views_of_one_visit(spark):
    rows = made_up_requests()
    views = vi.with_visit_start(spark.createDataFrame(rows, "request_id long, ts timestamp_ntz, client_ip string, page string"))
    edges = [("a", "b"), ("b", "a"), ("c", "a"), ("d", "a")]
    got = vi.link_clicks(spark.createDataFrame(edges, "src string, dst string"), views).collect()
    moves = [(x[3], y[3]) for v in split_visits(rows) for x, y in zip(v, v[1:], strict=False)]
    assert sorted(map(tuple, got)) == sorted((s, d, moves.count((s, d)), sum(r[3] == s for r in rows)) for s, d in edges)


def test_latency_sums_repeated_stages_and_skips_unfinished_ones(spark):
    timings = spark.createDataFrame(
        [(1, [("send", 5), ("send", 7), ("storage", 1)]), (2, [("send", None), ("storage", 3), None, (None, 9), ("total", 9)]),
         (3, None), (4, []), (9, [("send", 1)])], "request_id long, stages array<struct<stage string, elapsed_us long>>")
    statuses = spark.createDataFrame([(i, 200) for i in range(1, 5)], "request_id long, status int")
    got = {r["stage"]: tuple(r)[2:] for r in vi.latency_by_stage(timings, statuses).collect()}
    assert got == {"send": (1, 12, 12.0, 12, 12, 12), "storage": (2, 1, 2.0, 3, 1, 3), "total": (1, 13, 13.0, 13, 13, 13)}


def test_keywords_ignore_closed_markup_only(spark):
    pages = [("a", "<p>Red red&amp;blue<!-- x > y --><SCRIPT>var z</script> < open"), ("b", "blue"), ("c", "")]
    got = counts.page_keywords(spark.createDataFrame(pages, "name string, html string"), 2).collect()
    assert [tuple(r)[:5] for r in sorted(got)] == [("a", 1, "red", 2, 1), ("a", 2, "open", 1, 1), ("b", 1, "blue", 1, 2)]
    assert math.isclose(max(r["weight"] for r in got), 2 * math.log(3))
