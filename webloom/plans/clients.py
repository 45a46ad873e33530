"""Client-model queries: profiles, features, splits, k-NN income and forest country models."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.operators import features as fe
from webloom.operators import models as mo
from webloom.operators import networks as nw
from webloom.session import ensure_checkpoint_dir, work_dir
from webloom.sources.sinks import write_csv
from webloom.sources.tables import read_table

log = logging.getLogger(__name__)

SEED = 42
TEST_SIZE = 0.2
NEIGHBOURS = 7
TREES = 100


def _profiles(spark: SparkSession, root: str) -> DataFrame:
    return fe.client_profiles(read_table(spark, root, "client_accounts"), read_table(spark, root, "client_ips"))


def _counts(spark: SparkSession, root: str) -> DataFrame:
    return fe.requests_per_client(read_table(spark, root, "client_requests"))


def client_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Clients with address and country."""
    return _profiles(spark, root)


def requests_per_client(spark: SparkSession, root: str) -> DataFrame:
    """Requests per client id."""
    return _counts(spark, root)


def income_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Clients with known income, their request count and label."""
    return fe.income_dataset(_profiles(spark, root), _counts(spark, root))


def requests_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Clients, requests and known incomes per country."""
    return fe.requests_per_country(_profiles(spark, root), _counts(spark, root))


def one_hot_features(spark: SparkSession, root: str) -> DataFrame:
    """Indicator and count features in long form."""
    return fe.one_hot_long(income_dataset(spark, root))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Z-scored features fitted on all rows."""
    return fe.standardize_long(one_hot_features(spark, root))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded class-preserving 80/20 split of the income rows."""
    return fe.stratified_split(income_dataset(spark, root), test_size=TEST_SIZE, seed=SEED)


def label_encode_ips(spark: SparkSession, root: str) -> DataFrame:
    """Sorted-order codes for addresses and countries."""
    return fe.label_encode_ips(_profiles(spark, root))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 split of the country-model rows."""
    return fe.holdout_split(label_encode_ips(spark, root), test_size=TEST_SIZE, seed=SEED)


def _knn(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    ensure_checkpoint_dir(spark)
    # The dataset feeds several stages of the search; checkpointing it once
    # keeps each from recomputing it.
    data = income_dataset(spark, root).checkpoint(eager=True)
    split = fe.stratified_split(data, test_size=TEST_SIZE, seed=SEED).drop("label")
    rows = data.join(split, "client_id").checkpoint(eager=True)
    test = rows.where("is_test")
    votes = mo.knn_classify(rows.where("not is_test"), test, data, NEIGHBOURS)
    return test.select("client_id", "label").join(votes, "client_id"), data


def knn_classify(spark: SparkSession, root: str) -> DataFrame:
    """Seven-neighbour vote for every held-out client."""
    return _knn(spark, root)[0]


def predict_income(spark: SparkSession, root: str) -> DataFrame:
    """True and predicted income class of every held-out client."""
    return _knn(spark, root)[0].select(
        "client_id", F.col("label").alias("true_income_range_id"),
        F.col("prediction").alias("pred_income_range_id"))


def prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of held-out clients predicted correctly."""
    return mo.accuracy(predict_income(spark, root), "true_income_range_id", "pred_income_range_id")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """True against predicted class over all labels, zeros included."""
    preds, data = _knn(spark, root)
    return mo.confusion_matrix(preds, data, "label", "prediction")


def income_knn_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole income job: features, split, k-NN, accuracy, confusion matrix, CSV.

    The predictions are checkpointed once: accuracy, the confusion matrix and
    the CSV all read them, and the k-NN search should not run three times.
    """
    out = out or work_dir(spark, "income_knn_job")
    preds, data = _knn(spark, root)
    preds = preds.checkpoint(eager=True)
    acc = mo.accuracy(preds, "label", "prediction")
    acc.write.mode("overwrite").parquet(os.path.join(out, "accuracy"))
    log.info("income model accuracy: %s", spark.read.parquet(os.path.join(out, "accuracy")).first())
    mo.confusion_matrix(preds, data, "label", "prediction").write.mode("overwrite").parquet(
        os.path.join(out, "confusion_matrix"))
    rows = preds.select("client_id", F.col("label").alias("true_income_range_id"),
                        F.col("prediction").alias("pred_income_range_id"))
    return write_csv(rows, os.path.join(out, "income_predictions"))


def unknown_income_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Predict the income class of clients without one from all clients that have one; write CSV."""
    out = out or work_dir(spark, "unknown_income_job")
    ensure_checkpoint_dir(spark)
    profiles, counts = _profiles(spark, root), _counts(spark, root)
    known = fe.income_dataset(profiles, counts).checkpoint(eager=True)
    unknown = fe.with_request_count(profiles.where("income_range_id is null"), counts)
    votes = mo.knn_classify(known, unknown, known, NEIGHBOURS)
    return write_csv(votes.withColumnRenamed("prediction", "pred_income_range_id"), os.path.join(out, "unknown_incomes"))


def write_predictions_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write income and country predictions as CSV folders; return the income file read back."""
    out = out or work_dir(spark, "write_predictions_csv")
    income = write_csv(predict_income(spark, root), os.path.join(out, "income_predictions"))
    write_csv(predict_country(spark, root), os.path.join(out, "country_predictions"))
    return income


def _country_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    ensure_checkpoint_dir(spark)
    encoded = label_encode_ips(spark, root).checkpoint(eager=True)
    split = fe.holdout_split(encoded, test_size=TEST_SIZE, seed=SEED).checkpoint(eager=True)
    return encoded, split


def predict_country(spark: SparkSession, root: str) -> DataFrame:
    """Forest predictions of country from address code for the held-out clients."""
    encoded, split = _country_inputs(spark, root)
    return mo.fit_predict_country(encoded, split, TREES, SEED)


def majority_class_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of always guessing the most common training country, and the model's."""
    encoded, split = _country_inputs(spark, root)
    preds = mo.fit_predict_country(encoded, split, TREES, SEED)
    return mo.majority_baseline(encoded, split, preds)


def country_forest_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole country job: encode, split, fit 100 trees, report accuracy, write CSV."""
    out = out or work_dir(spark, "country_forest_job")
    encoded, split = _country_inputs(spark, root)
    if encoded.isEmpty():
        log.info("no client has both address and country; model skipped")
        return spark.createDataFrame([], "client_id long, client_ip string, true_country string, pred_country string")
    preds = mo.fit_predict_country(encoded, split, TREES, SEED).checkpoint(eager=True)
    report = mo.majority_baseline(encoded, split, preds)
    report.write.mode("overwrite").parquet(os.path.join(out, "accuracy"))
    log.info("country model: %s", spark.read.parquet(os.path.join(out, "accuracy")).first())
    return write_csv(preds, os.path.join(out, "country_predictions"))


def fill_client_countries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A country for every client address without one, from the known addresses of its network.

    Writes ``out/accuracy``: how well this tells the country of known addresses that are held out.
    """
    out = os.path.join(out or work_dir(spark, "fill_client_countries"), "accuracy")
    ips = read_table(spark, root, "client_ips")
    nw.network_accuracy(ips).write.mode("overwrite").parquet(out)
    log.info("countries by network: %s", spark.read.parquet(out).first())
    return nw.fill_countries(ips)
