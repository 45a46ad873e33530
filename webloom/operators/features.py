"""Client tables to model features: profiles, counts, indicators, scaling, splits."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webloom.operators.ranking import dense_codes, global_row_number

# Characters other than letters (any script), digits and '_' in feature names.
_NAME_JUNK = r"[^\p{L}\p{N}_]+"


def client_profiles(clients: DataFrame, ips: DataFrame) -> DataFrame:
    """Each client with its address and country; unmatched clients keep nulls."""
    addr = ips.select("ip_id", "client_ip", "country")
    return clients.join(addr, "ip_id", "left").select(
        "client_id", "gender", "age", "income_range_id", "client_ip", "country")


def requests_per_client(client_requests: DataFrame) -> DataFrame:
    """``(client_id, total_requests)``; a null client id forms its own row."""
    return client_requests.groupBy("client_id").agg(F.count(F.lit(1)).alias("total_requests"))


def with_request_count(profiles: DataFrame, counts: DataFrame) -> DataFrame:
    """Clients with ``total_requests``, which is 0 without any."""
    per_client = counts.where(F.col("client_id").isNotNull())
    return profiles.join(per_client, "client_id", "left").withColumn(
        "total_requests", F.coalesce("total_requests", F.lit(0)).cast("long"))


def income_dataset(profiles: DataFrame, counts: DataFrame) -> DataFrame:
    """Clients with a known income class, their request count (0 if none) and label."""
    return with_request_count(profiles.where(F.col("income_range_id").isNotNull()), counts).select(
        "client_id", "country", "gender", "total_requests", F.col("income_range_id").cast("int").alias("label"))


def indicator_names(df: DataFrame, cols: tuple[str, ...] = ("country", "gender")) -> DataFrame:
    """``(column, value, feature)`` for every indicator; each column's first category has none.

    ``feature`` is ``<column>_<value>`` with each run of non-word characters
    turned into '_'. Two values that get the same name are an error.
    """
    values = reduce(DataFrame.union, [df.select(F.lit(c).alias("column"), F.col(c).alias("value")).distinct() for c in cols])
    first = values.groupBy("column").agg(F.min("value").alias("_first"))
    named = values.join(first, "column").where("value != _first").select(
        "column", "value", F.regexp_replace(F.concat_ws("_", "column", "value"), _NAME_JUNK, "_").alias("feature"))
    repeated = named.groupBy("feature").count().where("count > 1").orderBy("feature").limit(10).collect()
    if repeated:
        raise ValueError(f"indicator names collide: {[row['feature'] for row in repeated]}")
    return named


def one_hot_long(df: DataFrame, cols: tuple[str, ...] = ("country", "gender"),
                 numeric: tuple[str, ...] = ("total_requests",)) -> DataFrame:
    """``(client_id, feature, value)``: indicators (null gives 0) and numeric features.

    The result holds every category for every client, so the category list is
    attached to each row as an array and expanded there.
    """
    listed = indicator_names(df, cols).agg(F.collect_list(F.struct("column", "value", "feature"))).scalar()

    def indicator(entry):
        has = reduce(lambda a, b: a | b, [(entry["column"] == c) & F.col(c).eqNullSafe(entry["value"]) for c in cols])
        return F.struct(entry["feature"].alias("feature"), has.cast("double").alias("value"))

    numbers = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in numeric])
    return df.withColumn("_listed", listed).select(
        "client_id", F.concat(F.transform("_listed", indicator), numbers).alias("_entries")).select(
        "client_id", F.inline("_entries"))


def standardize_long(features: DataFrame) -> DataFrame:
    """Z-scores per feature with the population deviation; 0 where it is 0."""
    stats = features.groupBy("feature").agg(F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_std"))
    z = F.when(F.col("_std") == 0, F.lit(0.0)).otherwise((F.col("value") - F.col("_mean")) / F.col("_std"))
    return features.join(stats, "feature").select("client_id", "feature", z.alias("value"))


def label_encode_ips(profiles: DataFrame) -> DataFrame:
    """Clients with both address and country, with sorted-order codes for each."""
    rows = profiles.where(F.col("client_ip").isNotNull() & F.col("country").isNotNull()).select(
        "client_id", "client_ip", "country")
    ip_codes = dense_codes(rows, "client_ip", "ip_code")
    country_codes = dense_codes(rows, "country", "country_code")
    return rows.join(ip_codes, "client_ip").join(country_codes, "country").select(
        "client_id", "client_ip", "country", "ip_code", "country_code")


def label_decode(df: DataFrame, code_col: str, mapping: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Replace codes by their text using a ``(value, code)`` mapping from :func:`dense_codes`.

    The mapping has one row per distinct value, so it is joined (broadcast
    when AQE measures it small) rather than collected.
    """
    m = mapping.select(F.col(value_col).alias(out_col), F.col(code_col).alias("_code"))
    return df.join(m, df[code_col] == m["_code"], "left").drop("_code")


def _split_key(seed: int, id_col: str):
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def holdout_split(df: DataFrame, id_col: str = "client_id", test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """``(id, is_test)``: the first ceil(test_size*n) rows by (md5('<seed>:<id>'), id) are test rows."""
    n = df.count()
    n_test = math.ceil(test_size * n)
    keyed = df.select(id_col, _split_key(seed, id_col).alias("_h"))
    ranked = global_row_number(keyed, ["_h", id_col], "_r")
    return ranked.select(id_col, (F.col("_r") < n_test).alias("is_test"))


class SingletonClassError(ValueError):
    """Raised when a stratified split meets a class with a single row."""


def class_quotas(classes: DataFrame, test_size: float) -> DataFrame:
    """``(label, quota)`` for ``(label, size)`` rows: the test places of each class.

    Every class gets its floor share; the places left go to the largest
    remainders, smaller label first.
    """
    n = classes.agg(F.sum("size")).first()[0] or 0
    n_test = math.ceil(test_size * n)
    share = F.col("size") * F.lit(n_test)
    shares = classes.select("label", ((share - share % n) / n).cast("long").alias("_floor"), (-(share % n)).alias("_order"))
    left = n_test - (shares.agg(F.sum("_floor")).first()[0] or 0)
    return global_row_number(shares, ["_order", "label"], "_r").select(
        "label", (F.col("_floor") + (F.col("_r") < left).cast("long")).alias("quota"))


def stratified_split(df: DataFrame, id_col: str = "client_id", label_col: str = "label",
                     test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """``(id, label, is_test)`` keeping class proportions; a one-row class fails.

    Rows are numbered once over (label, md5 key, id) with a range-partitioned
    global numbering, so no class is funnelled through a single task. A class
    starts at its smallest number.
    """
    keyed = df.select(id_col, F.col(label_col).cast("int").alias("label"), _split_key(seed, id_col).alias("_h"))
    ranked = global_row_number(keyed, ["label", "_h", id_col], "_r")
    classes = ranked.groupBy("label").agg(F.count(F.lit(1)).alias("size"), F.min("_r").alias("_start"))
    single = [row["label"] for row in classes.where("size < 2").orderBy("label").limit(10).collect()]
    if single:
        raise SingletonClassError(f"classes with a single row cannot be split: {single}")
    places = classes.join(class_quotas(classes.select("label", "size"), test_size), "label")
    return ranked.join(places, "label").select(
        id_col, F.col("label").alias(label_col), (F.col("_r") - F.col("_start") < F.col("quota")).alias("is_test"))


def requests_per_country(profiles: DataFrame, counts: DataFrame) -> DataFrame:
    """Per country of address: clients, their requests and clients with known income."""
    per_client = counts.where(F.col("client_id").isNotNull())
    joined = profiles.join(per_client, "client_id", "left")
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("clients"),
        F.coalesce(F.sum("total_requests"), F.lit(0)).cast("long").alias("requests"),
        F.count("income_range_id").alias("known_income"))
