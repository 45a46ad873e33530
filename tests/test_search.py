"""Page search, click depth and unusual hours against plain versions."""

import datetime as dt
import math
import random
import re

from webloom.operators import reports, search


def test_search_scores_match_a_plain_count(spark, scratch):
    rnd = random.Random(1)
    words = ["žou", "klä", "x2", "東風", "re", "use", "dog", "cat"]
    pages = {f"graph/{i}.html": " ".join(rnd.choices(words, k=rnd.randint(0, 30))) for i in range(60)} | {"graph/e.html": ""}
    corpus = spark.createDataFrame([(n, f"<p class='žou'>{t.upper()}</p>") for n, t in pages.items()], "name string, html string")
    search.write_index(corpus, scratch)
    searches = ["ŽOU žou", "re-use 東風", "none", "", "x2 klä cat"]
    found = search.search_index(spark, scratch, [*searches, "ŽOU žou"]).collect()
    split = {n: t.split() for n, t in pages.items()}
    mean = sum(map(len, split.values())) / len(split)
    want = {}
    for text in searches:
        scores = {}
        for word in set(re.findall(r"\w+", text.lower())):
            p = sum(word in own for own in split.values())
            for name, own in split.items():
                if n := own.count(word):
                    scores[name] = scores.get(name, 0) + math.log(1 + (len(pages) - p + 0.5) / (p + 0.5)) * 2.2 * n / (
                        n + 1.2 * (0.25 + 0.75 * len(own) / mean))
        best = sorted(scores, key=lambda name: (-round(scores[name], 9), name))[:10]
        want |= {(text, rank, name): scores[name] for rank, name in enumerate(best, 1)}
    assert {(r.search, r.rank, r["name"]) for r in found} == want.keys()
    assert all(math.isclose(r.score, want[r.search, r.rank, r["name"]]) for r in found)


def test_a_search_reads_only_its_own_words(spark, scratch):
    search.write_index(spark.createDataFrame([("a", "one two")], "name string, html string"), scratch)
    plan = search.search_index(spark, scratch, ["two"])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^]]*(EqualTo\(word,two\)|In\(word, \[two\]\))", plan)


def test_peaks_and_silent_hours_are_unusual(spark):
    start, rnd, rows = dt.datetime(2026, 3, 2, 5), random.Random(7), []
    counts = {h: 10 + h % 24 + rnd.randint(-2, 2) for h in range(24 * 28)} | {100: 90, 300: 0}
    for hour, n in counts.items():
        rows += [(start + dt.timedelta(hours=hour, minutes=rnd.randint(0, 59)),) for _ in range(n)]
    found = {r.hour_start: r for r in reports.unusual_hours(spark.createDataFrame(rows, "ts timestamp_ntz")).collect()}
    assert len(found) == len(counts)
    for hour, planted in ((100, 90), (300, 0)):
        row = found[start + dt.timedelta(hours=hour)]
        assert row.requests == planted and row.is_unusual
    assert sum(r.is_unusual for r in found.values()) < 0.05 * len(found)
    assert reports.unusual_hours(spark.createDataFrame([], "ts timestamp_ntz")).count() == 0
