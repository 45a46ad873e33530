"""The boosted trees of the URL filter: held-out verdicts, and suffixes that the sample lacks."""

import random

from webloom.llm.url_filter import fit_url_model, judge_urls


def made_up_urls(n, seed):
    """URLs under two suffixes; those with a query of many digits, or under ``bad``, count as blocked."""
    rnd = random.Random(seed)
    for _ in range(n):
        suffix, digits = rnd.choice(["net", "net", "net", "bad"]), rnd.random() < 0.3
        path = "/".join("".join(rnd.choices("abcdefgh", k=6)) for _ in range(rnd.randint(1, 4)))
        query = f"?id={rnd.randint(10**11, 10**12)}&s={rnd.randint(10**7, 10**8)}" if digits else ""
        yield f"http://{''.join(rnd.choices('abcdefgh', k=8))}.{suffix}/{path}{query}", int(digits or suffix == "bad")


def test_trees_judge_held_out_urls(spark):
    labelled = spark.createDataFrame(list(made_up_urls(1500, 1)), "url string, blocked int")
    truth = list(made_up_urls(600, 2))
    pages = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(truth)], "page_id long, url string")
    rows = judge_urls(pages, labelled=labelled).collect()
    right = sum((row.verdict == "block") == bool(truth[row.page_id][1]) for row in rows)
    assert len(rows) == 600 and all(row.rule is None for row in rows)
    assert right / 600 > 0.95


def test_suffixes_are_counted_beyond_the_sample(spark):
    urls = list(made_up_urls(300, 3)) + [("http://a.rare/x", 1), ("http://b.rare/y", 1), ("http://b.rare/y", 1)]
    model = fit_url_model(spark.createDataFrame(urls, "url string, blocked int"), max_urls=20)
    blocked = {row.suffix: row.suffix_blocked for row in model.suffixes.collect()}
    assert blocked.keys() == {"net", "bad", "rare"}
    assert blocked["rare"] == 3 / 4
