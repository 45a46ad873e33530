import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from webloom.operators import requests as rq
from webloom.compare import diff_rows
from webloom.plans import corpus, requests, streams
from webloom.sources.corpus import EmptyCorpusError, scan_corpus_files, scan_listed_files
from webloom.sources.sinks import append_new_rows, read_text_pairs, write_csv, write_text


def split_table(src, dst_dir, name, parts):
    """Copy a table into ``parts`` files ordered by the file order of the source."""
    table = pq.read_table(src)
    os.makedirs(os.path.join(dst_dir, f"{name}.parquet"), exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dst_dir, f"{name}.parquet", f"part-{i:03d}.parquet"))


def link(src_root, dst_root, names):
    for n in names:
        os.symlink(os.path.join(src_root, f"{n}.parquet"), os.path.join(dst_root, f"{n}.parquet"))


def test_request_stream_equals_batch_and_restart_adds_nothing(spark, sf001, scratch):
    root = os.path.join(scratch, "tables")
    os.makedirs(root)
    split_table(os.path.join(sf001, "request_records.parquet"), root, "request_records", 4)
    link(sf001, root, ["site_objects", "denied_countries"])
    out = os.path.join(scratch, "out")
    first = streams.request_stream_ingest(spark, root, out)
    expected = requests.request_log_rows(spark, sf001)
    assert diff_rows(first.collect(), expected.collect()) is None
    again = streams.request_stream_ingest(spark, root, out)
    assert again.count() == expected.count()
    failed = spark.read.parquet(os.path.join(out, "failed_requests")).drop("batch_id")
    assert diff_rows(failed.collect(), requests.failed_request_rows(spark, sf001).collect()) is None


def test_status_stream_counts_replays_once(spark, sf001, scratch):
    root = os.path.join(scratch, "tables")
    os.makedirs(root)
    split_table(os.path.join(sf001, "request_records.parquet"), root, "request_records", 3)
    link(sf001, root, ["site_objects", "denied_countries"])
    got = streams.status_counts_stream(spark, root, os.path.join(scratch, "out")).collect()
    want = requests.status_counts_by_profile(spark, sf001).where("profile = 'logged'").select("status", "n").collect()
    assert diff_rows(got, want) is None


def test_audit_stream_restart(spark, sf001, scratch):
    out = os.path.join(scratch, "out")
    first = streams.write_audit_log(spark, sf001, out).collect()
    second = streams.write_audit_log(spark, sf001, out).collect()
    assert len(first) == len(second) > 0
    dead = spark.read.parquet(os.path.join(out, "dead_letters")).count()
    total = spark.read.parquet(os.path.join(sf001, "alert_feed.parquet")).count()
    assert dead + len(first) == total
    text = spark.read.text(os.path.join(out, "audit_log")).count()
    assert text == len(first)


def test_country_counts_stream(spark, sf001, scratch):
    rows = {r["country"]: r for r in streams.alerts_per_country(spark, sf001, os.path.join(scratch, "o")).collect()}
    from webloom.plans import alerts

    valid = alerts.read_alerts(spark, sf001).where("is_valid")
    want = valid.groupBy("country").agg(F.countDistinct("message_id").alias("m"), F.count("*").alias("d")).collect()
    assert {(r["country"], r["m"], r["d"]) for r in want} == {(k, v["messages"], v["deliveries"]) for k, v in rows.items()}


def test_append_skips_known_ids(spark, scratch):
    path = os.path.join(scratch, "t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "request_id long, v string")
    append_new_rows(df, path)
    more = spark.createDataFrame([(2, "b"), (3, "c"), (3, "c")], "request_id long, v string")
    back = append_new_rows(more, path)
    assert sorted(r["request_id"] for r in back.collect()) == [1, 2, 3]
    assert append_new_rows(more, path).count() == 3


def test_csv_round_trip_replaces_output(spark, scratch):
    path = os.path.join(scratch, "csv")
    write_csv(spark.createDataFrame([(9, 9, 9)], "client_id long, a int, b int"), path)
    df = spark.createDataFrame([(1, 2, 3), (4, None, 6)], "client_id long, a int, b int")
    back = write_csv(df, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    header = [line for f in os.listdir(path) if f.endswith(".csv") for line in open(os.path.join(path, f))][0]
    assert header.strip() == "client_id,a,b"


def test_text_pairs_round_trip(spark, scratch):
    path = os.path.join(scratch, "txt")
    df = spark.createDataFrame([("a b", 3), ("tab\tkey", 1)], "key string, n long")
    write_text(df, path, "key", "n")
    assert sorted(map(tuple, read_text_pairs(spark, path).collect())) == sorted(map(tuple, df.collect()))


def test_ranked_text_job(spark, sf001, scratch):
    rows = corpus.corpus_counts_job(spark, sf001, out=scratch).collect()
    assert sorted({r["result"] for r in rows}) == sorted(corpus.RESULTS)
    assert all(sorted(r["rank"] for r in rows if r["result"] == n) == [1, 2, 3, 4, 5] for n in corpus.RESULTS)
    top = corpus.top_incoming_links(spark, sf001).orderBy("rank").collect()
    inc = sorted((r["rank"], r["key"], r["n"]) for r in rows if r["result"] == "incoming_links")
    assert inc == [(r["rank"], r["href"], r["n"]) for r in top]


def test_corpus_from_files(spark, scratch):
    # Made-up pages on disk, including a name with a space and a plus sign.
    base = os.path.join(scratch, "site")
    os.makedirs(os.path.join(base, "graph", "sub"))
    for name, body in [("graph/a b.html", '<a href="graph/c+d.html">'), ("graph/c+d.html", "x"),
                       ("graph/sub/e.html", "y"), ("graph/f.HTML", "z")]:
        with open(os.path.join(base, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    names = sorted(r["name"] for r in scan_corpus_files(spark, base, "graph/").collect())
    assert names == ["graph/a b.html", "graph/c+d.html", "graph/sub/e.html"]


def test_csv_round_trip_keeps_every_text(spark, scratch):
    values = [" India", "India ", "", None, 'say "x"', "a\\b", "\\\"", "one, two", "line\nbreak", "é"]
    frame = spark.createDataFrame(list(enumerate(values)), "id int, value string")
    assert dict(write_csv(frame, scratch + "/csv").collect()) == dict(enumerate(values))


def test_stream_keeps_records_that_arrive_after_newer_ones(spark, sf001, scratch):
    import os

    from webloom.streaming.requests import ingest_stream

    records = spark.read.parquet(os.path.join(sf001, "request_records.parquet"))
    objects = spark.read.parquet(os.path.join(sf001, "site_objects.parquet"))
    days = [row[0] for row in records.selectExpr("date(ingest_ts) d").distinct().orderBy("d").collect()]
    middle = days[len(days) // 2]
    for part in (records.where(f"date(ingest_ts) >= '{middle}'"), records.where(f"date(ingest_ts) < '{middle}'")):
        part.coalesce(1).write.mode("append").parquet(scratch + "/in")
        stream = spark.readStream.schema(records.schema).parquet(scratch + "/in")
        ingest_stream(stream, objects, None, scratch + "/out", scratch + "/checkpoint").awaitTermination()
    logged = spark.read.parquet(scratch + "/out/request_log")
    handled = rq.request_log_rows(rq.classify(rq.request_facts(records.dropDuplicates(["request_id"]), objects, None,
                                                               ("logged",)), "logged"))
    assert logged.count() == handled.count()


def test_listed_files_keep_empty_missing_and_odd_names(spark, scratch, monkeypatch):
    pages = {"graph/a b.html": "x\r\ny\n", "graph/_á%20.html": "é", "graph/site/graph/c.html": "deep", "graph/empty.html": ""}
    for name, html in pages.items():
        path = os.path.join(scratch, "graph", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as file:
            file.write(html)
    names = spark.createDataFrame([(n,) for n in [*pages, "graph/missing.html", "graph/a.HTML", "other/a.html", None]], "name string")
    monkeypatch.chdir(scratch)
    for root in ("graph", os.path.join(scratch, "graph"), f"file:{scratch}/graph"):
        assert {r["name"]: r["html"] for r in scan_listed_files(names, root).collect()} == pages | {"graph/missing.html": ""}
    found = {r["name"] for r in scan_corpus_files(spark, "graph", "graph/").collect()}
    assert found == {"graph/a b.html", "graph/site/graph/c.html"}
    with pytest.raises(EmptyCorpusError):
        scan_listed_files(names, "graph", prefix="none/")
