"""Database tables through Spark's JDBC reader."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, table_or_query: str, partition_column: str | None = None,
                 lower_bound: int | None = None, upper_bound: int | None = None,
                 num_partitions: int | None = None, **extra: str) -> dict[str, str]:
    """Reader options for a table name or a ``SELECT`` statement.

    A query is wrapped as a derived table so that it can still be split on
    ``partition_column`` into ``num_partitions`` parallel range reads.
    """
    text = table_or_query.strip()
    is_query = re.match(r"(select|with)\s", text, re.IGNORECASE)
    opts = {"url": url, "dbtable": f"({text}) q" if is_query else text}
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        opts.update(partitionColumn=partition_column, lowerBound=str(lower_bound),
                    upperBound=str(upper_bound), numPartitions=str(num_partitions))
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def scan_sql(spark: SparkSession, url: str, table_or_query: str, **opts) -> DataFrame:
    """Load a table or query result from a database (filters are pushed down)."""
    return spark.read.format("jdbc").options(**jdbc_options(url, table_or_query, **opts)).load()
