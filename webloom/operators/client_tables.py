"""The client database, derived from the request log: addresses, clients and their requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webloom.operators.ranking import running_total

# What tells two clients apart.
CLIENT = ["client_ip", "gender", "age", "income"]
INCOME_CLASSES = 5


def with_content_id(rows: DataFrame, columns: list[str], id_col: str) -> DataFrame:
    """Add an id that follows from ``columns`` alone, so that it is the same in every run.

    ``rows`` must be distinct in ``columns``. Rows whose hashes collide are told
    apart by their order.
    """
    content = F.xxhash64(*columns)
    place = F.row_number().over(Window.partitionBy(id_col).orderBy(*columns))
    return (rows.withColumn(id_col, content).withColumn("_place", place)
            .withColumn(id_col, F.when(F.col("_place") == 1, F.col(id_col)).otherwise(F.xxhash64(id_col, "_place")))
            .drop("_place"))


def address_rows(log: DataFrame) -> DataFrame:
    """``(ip_id, client_ip, country)``: each address once, with the country its requests name most often.

    Ties go to the country that sorts first; requests without one don't count.
    """
    named = log.groupBy("client_ip", "country").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(F.col("country") != "", F.struct((-F.col("n")).alias("fewer"), "country")))
    addresses = named.groupBy("client_ip").agg(best["country"].alias("country"))
    return with_content_id(addresses, ["client_ip"], "ip_id").select("ip_id", "client_ip", "country")


def income_classes(clients: DataFrame, classes: int = INCOME_CLASSES) -> DataFrame:
    """``(income, income_range_id)``: the class of every known income, by its rank among clients.

    Clients of equal income share a class. Income 0 means unknown and has none.
    """
    incomes = clients.where("income != 0").groupBy("income").agg(F.count(F.lit(1)).alias("n"))
    total = incomes.agg(F.sum("n").alias("total"))
    ranked = running_total(incomes, ["income"], F.col("n"), "up_to").crossJoin(F.broadcast(total))
    return ranked.select("income", F.expr(f"cast(({classes} * up_to + total - 1) div total as int)").alias("income_range_id"))


def client_rows(log: DataFrame, addresses: DataFrame) -> DataFrame:
    """``(client_id, ip_id, client_ip, gender, age, income, income_range_id)``: each distinct client once."""
    clients = with_content_id(log.select(*CLIENT).distinct(), CLIENT, "client_id")
    return (clients.join(income_classes(clients), "income", "left").join(addresses.select("client_ip", "ip_id"), "client_ip")
            .select("client_id", "ip_id", *CLIENT, "income_range_id"))


def client_request_rows(log: DataFrame, clients: DataFrame) -> DataFrame:
    """``(request_id, client_id, requested_file, ts)``: every logged request with its client."""
    return log.join(clients.select("client_id", *CLIENT), CLIENT).select(
        "request_id", "client_id", "requested_file", F.col("time_of_day").alias("ts"))
