import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from webloom.operators import features as fe
from webloom.operators import models as mo
from webloom.operators.forest import forest_votes
from webloom.operators.ranking import global_row_number


def test_one_hot_drops_first_category_and_null_gives_zero(spark):
    df = spark.createDataFrame([(1, "Chile", "M", 3), (2, "New Zealand", "M", 4), (3, None, "M", 5)],
                               "client_id long, country string, gender string, total_requests long")
    rows = {(r["client_id"], r["feature"]): r["value"] for r in fe.one_hot_long(df).collect()}
    assert {f for _, f in rows} == {"country_New_Zealand", "total_requests"}
    assert [rows[(i, "country_New_Zealand")] for i in (1, 2, 3)] == [0.0, 1.0, 0.0]


def test_colliding_names_fail(spark):
    df = spark.createDataFrame([(1, "a", "M", 1), (2, "b b", "M", 1), (3, "b-b", "M", 1)],
                               "client_id long, country string, gender string, total_requests long")
    with pytest.raises(ValueError):
        fe.one_hot_long(df)


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(i, f, v) for i, (f, v) in enumerate([("a", 1.0), ("a", 2.0), ("a", 3.0)])] +
                               [(i, "b", 5.0) for i in range(3)], "client_id long, feature string, value double")
    got = {(r["feature"], r["client_id"]): r["value"] for r in fe.standardize_long(df).collect()}
    assert [got[("a", i)] for i in range(3)] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert [got[("b", i)] for i in range(3)] == [0.0, 0.0, 0.0]


def test_quotas_largest_remainder(spark):
    def quotas(sizes):
        return dict(fe.class_quotas(spark.createDataFrame(list(sizes.items()), "label int, size long"), 0.2).collect())

    assert quotas({1: 5, 2: 3, 3: 2}) == {1: 1, 2: 1, 3: 0}
    assert sum(quotas({1: 7, 2: 7, 3: 7}).values()) == 5


def test_single_row_class_fails(spark):
    df = spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "client_id long, label int")
    with pytest.raises(fe.SingletonClassError):
        fe.stratified_split(df)


def test_global_numbering_ignores_partitioning(spark):
    df = spark.range(0, 500).select(F.col("id").alias("k"), F.md5(F.col("id").cast("string")).alias("h"))
    a = {r["k"]: r["row_index"] for r in global_row_number(df, ["h", "k"], num_partitions=7).collect()}
    b = {r["k"]: r["row_index"] for r in global_row_number(df.repartition(3), ["h", "k"], num_partitions=2).collect()}
    assert a == b and sorted(a.values()) == list(range(500))


CLIENT = "client_id long, country string, gender string, total_requests long, label int"


def brute_knn(fitted, train, asked, k):
    """The vote of the k nearest rows of ``train`` for each row of ``asked``, over all scaled features."""
    names = [(i, v) for i in (1, 2) for v in sorted({r[i] for r in fitted if r[i] is not None})[1:]]

    def features(rows):
        return np.array([[float(r[i] == v) for i, v in names] + [float(r[3])] for r in rows])

    spread = features(fitted).std(axis=0)
    scale = np.where(spread > 0, 1 / np.where(spread > 0, spread, 1), 0)
    known, out = features(train) * scale, {}
    for row, vector in zip(asked, features(asked) * scale, strict=True):
        distances = np.round(((known - vector) ** 2).sum(axis=1), 9)
        nearest = [train[i][4] for i in sorted(range(len(train)), key=lambda i: (distances[i], train[i][0]))[:k]]
        out[row[0]] = min(nearest, key=lambda label: (-nearest.count(label), label))
    return out


def check_knn(spark, rows, k=7):
    train, asked = [r for r in rows if r[0] % 4], [r for r in rows if not r[0] % 4]
    fitted, known, clients = (spark.createDataFrame(part, CLIENT) for part in (rows, train, asked))
    got = dict(mo.knn_classify(known, clients.drop("label"), fitted, k).collect())
    assert got == brute_knn(rows, train, asked, k)


def test_knn_matches_brute_force_with_ties_and_nulls(spark):
    rnd = random.Random(7)
    countries = ["Chile"] * 9 + ["Peru"] * 4 + ["", " Peru", None, "Fiji"]
    check_knn(spark, [(i, rnd.choice(countries), rnd.choice(["M", "M", "F", None]), rnd.choice([0, 0, 1, 2, 5, 9, 40]),
                       rnd.randint(1, 4)) for i in range(400)])


def test_knn_with_more_countries_than_neighbours_in_each(spark):
    rnd = random.Random(11)
    check_knn(spark, [(i, f"c{rnd.randint(0, 150)}", rnd.choice("MFO"), rnd.randint(0, 30), rnd.randint(1, 5))
                      for i in range(450)])


def test_knn_keeps_clients_that_tie_only_after_rounding(spark):
    # One very busy client makes the deviation so large that counts apart by a few requests tie.
    rnd = random.Random(3)
    rows = [(i, "Chile", "M", rnd.randint(0, 300), rnd.randint(1, 5)) for i in range(1, 240)]
    check_knn(spark, [*rows, (241, "Chile", "M", 40_000_000, 1)])


def test_knn_in_one_large_block(spark):
    rnd = random.Random(9)
    check_knn(spark, [(i, "Chile", "M", int(rnd.paretovariate(0.7)), rnd.randint(1, 5)) for i in range(900)])


def test_country_model_tells_many_address_ranges_apart(spark):
    rnd = random.Random(2)
    countries = [rnd.randrange(5) for _ in range(1_200)]
    rows = [(i, str(i), i, f"c{countries[i // 20]}", countries[i // 20], i % 5 == 0) for i in range(24_000)]
    frame = spark.createDataFrame(rows, "client_id long, client_ip string, ip_code int, country string, country_code int, is_test boolean")

    def accuracy(**limits):
        found = mo.fit_predict_country(frame.drop("is_test"), frame.select("client_id", "is_test"), trees=2, max_depth=30, **limits)
        return mo.accuracy(found, "true_country", "pred_country").first()["accuracy"]

    # Thresholds grow with the addresses; a fixed number of them mixes up neighbouring ranges.
    assert accuracy() > max(0.6, accuracy(max_bins=256) + 0.2)


def test_country_model_tells_short_address_ranges_apart(spark):
    rnd = random.Random(3)
    countries = [rnd.randrange(5) for _ in range(750)]
    rows = [(i, str(i), f"c{countries[i // 8]}", i, countries[i // 8]) for i in range(6_000)]
    frame = spark.createDataFrame(rows, "client_id long, client_ip string, country string, ip_code int, country_code int")
    found = mo.fit_predict_country(frame, frame.selectExpr("client_id", "client_id % 5 = 0 as is_test"), trees=20)
    assert mo.accuracy(found, "true_country", "pred_country").first()["accuracy"] > 0.8


def test_forest_cuts_between_labels_and_needs_training_rows(spark):
    # One stretch of two labels, whose values asked for lie between training rows, and one without training rows.
    rows = [(i, int(i >= 300), 0 if i % 10 == 5 else 3) for i in range(500)] + [(i, 1, 0) for i in range(500, 1_000)]
    votes = {r.value: r.prediction for r in forest_votes(spark.createDataFrame(rows, "value int, label int, n long"), 10, 20, 1).collect()}
    assert votes == {i: None if i >= 500 else int(i >= 300) for i in range(1_000)}


def test_knn_with_few_or_no_training_clients(spark):
    rows = [(0, "Chile", "M", 0, 0), (1, "Peru", "M", 1, 1), (2, "Chile", "F", 2, 3), (3, None, None, 90, 3)]
    check_knn(spark, rows)
    clients = spark.createDataFrame(rows, CLIENT)
    assert mo.knn_classify(clients.limit(0), clients, clients.limit(0)).count() == 0


def test_knn_tied_vote_goes_to_smaller_label(spark):
    check_knn(spark, [(0, "Chile", "M", 5, 0), (1, "Chile", "M", 6, 3), (2, "Chile", "M", 4, 1)], k=2)


def test_confusion_matrix_has_every_cell(spark):
    preds = spark.createDataFrame([(1, 1), (1, 2), (2, 2)], "t int, p int")
    labels = spark.createDataFrame([(1,), (2,), (3,)], "label int")
    cm = {(r[0], r[1]): r[2] for r in mo.confusion_matrix(preds, labels, "t", "p").collect()}
    assert len(cm) == 9 and cm[(1, 2)] == 1 and cm[(3, 3)] == 0 and sum(cm.values()) == 3


def test_country_model_beats_majority(spark, sf001):
    from webloom.plans import clients

    row = clients.majority_class_baseline(spark, sf001).first()
    assert row["model_accuracy"] > row["baseline_accuracy"]
    preds = clients.predict_country(spark, sf001)
    enc = clients.label_encode_ips(spark, sf001)
    train_countries = {r[0] for r in enc.join(clients.holdout_split(spark, sf001).where("not is_test"), "client_id")
                       .select("country").distinct().collect()}
    assert {r[0] for r in preds.select("pred_country").distinct().collect()} <= train_countries
    assert preds.count() == row["n_test"]


def test_country_model_skips_without_rows(spark):
    enc = spark.createDataFrame([], "client_id long, client_ip string, country string, ip_code int, country_code int")
    split = spark.createDataFrame([], "client_id long, is_test boolean")
    assert mo.fit_predict_country(enc, split).count() == 0


def test_codes_decode_back(spark):
    from webloom.operators.ranking import dense_codes

    df = spark.createDataFrame([(1, "10.0.0.2"), (2, "10.0.0.10"), (3, "10.0.0.2")], "client_id long, ip string")
    codes = dense_codes(df, "ip", "ip_code")
    assert {r["ip"]: r["ip_code"] for r in codes.collect()} == {"10.0.0.10": 0, "10.0.0.2": 1}
    coded = df.join(codes, "ip").select("client_id", "ip_code")
    back = fe.label_decode(coded, "ip_code", codes, "ip", "ip_text")
    assert {r["client_id"]: r["ip_text"] for r in back.collect()} == {1: "10.0.0.2", 2: "10.0.0.10", 3: "10.0.0.2"}
