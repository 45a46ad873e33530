import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from webloom.plans import requests, streams
from webloom.sources.tables import read_table
from webloom.streaming import visits as sv


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_streamed_visits_equal_those_of_the_whole_table(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    assert rows(streams.visit_stream_job(spark, root)) == rows(requests.visit_sessions(spark, root))


def test_late_and_replayed_records_in_any_files_and_a_restart(spark, sf001, scratch):
    records = read_table(spark, sf001, "request_records")
    # Every request comes in two of five files, in no order of time.
    part = F.pmod(F.xxhash64("request_id"), F.lit(5))
    shuffled = records.withColumn("part", part).unionByName(records.withColumn("part", (part + 2) % 5))
    shuffled.repartition(5, "part").write.partitionBy("part").parquet(f"{scratch}/all")
    files = sorted(f"{d}/{f}" for d, _, fs in os.walk(f"{scratch}/all") for f in fs if f.endswith(".parquet"))
    arrived = f"{scratch}/in/request_records.parquet"
    os.makedirs(arrived)
    for start, stop in ((0, 2), (2, 5)):
        for n, file in enumerate(files[start:stop], start):
            shutil.copy(file, f"{arrived}/{n}.parquet")
        got = streams.visit_stream_job(spark, f"{scratch}/in", f"{scratch}/out", max_files_per_trigger=1)
        assert rows(got) == rows(requests.visit_sessions(spark, f"{scratch}/in"))
    assert rows(got) == rows(requests.visit_sessions(spark, sf001))


def test_a_batch_that_was_cut_short_is_not_seen(spark, sf001, scratch):
    before = rows(streams.visit_stream_job(spark, sf001, scratch))
    # Made up for the test: the files of a second batch, without its list.
    shutil.copytree(f"{scratch}/visits/batch_id=0", f"{scratch}/visits/batch_id=1")
    assert rows(sv.read_visits(spark, scratch)) == before
