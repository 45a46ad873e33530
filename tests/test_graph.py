import numpy as np
import pytest
from pyspark.sql import functions as F


def frames(spark, names, edges):
    v = spark.createDataFrame([(n,) for n in names], "name string")
    e = spark.createDataFrame(edges, "src string, dst string")
    return v, e


def ranks(result):
    return {r["name"]: r["rank"] for r in result.ranks.collect()}


def numpy_pagerank(names, edges, d=0.85, tol=0.005):
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    old = np.full(n, 1.0 / n)
    steps = 0
    while True:
        new = np.full(n, (1 - d) / n)
        for s, t in edges:
            new[idx[t]] += d * old[idx[s]] / out[idx[s]]
        steps += 1
        if np.abs(new - old).sum() < tol:
            return dict(zip(names, new)), steps
        old = new


def test_empty_corpus_fails(spark):
    from webloom.sources.corpus import EmptyCorpusError, scan_corpus

    objects = spark.createDataFrame([("graph/a.HTML", "x"), ("other/b.html", "y")], "name string, content string")
    with pytest.raises(EmptyCorpusError):
        scan_corpus(objects, "graph/")


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
