"""Top-k and global ranking without funnelling all rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webloom.session import ensure_checkpoint_dir


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in ``rank_col``.

    The limit is planned as a per-partition top-k plus a final merge of at
    most k rows per partition, so only those rows reach a single task.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def running_total(df: DataFrame, order_cols: list[str], value: Column, out_col: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Add the sum of ``value`` over all rows up to each one, in ``order_cols`` order (keys must be unique).

    A window without ``partitionBy`` would move every row into one task.
    Instead rows are range-partitioned on the order keys, summed within each
    partition, and shifted by the totals of the partitions before it; only
    one total per partition reaches the driver side of the plan.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order_cols).withColumns({"_part": F.spark_partition_id(), "_value": value})
    # Both uses below must see the same partition ids; a reliable checkpoint
    # pins them (and survives a lost executor).
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    totals = ranged.groupBy("_part").agg(F.sum("_value").alias("_total"))
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    so_far = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.withColumn("_local", F.sum("_value").over(so_far))
        .join(F.broadcast(offsets), "_part")
        .withColumn(out_col, (F.col("_local") + F.col("_offset")).cast("long"))
        .drop("_part", "_value", "_local", "_offset")
    )


def global_row_number(df: DataFrame, order_cols: list[str], out_col: str = "row_index",
                      num_partitions: int | None = None) -> DataFrame:
    """Number rows 0..n-1 in ``order_cols`` order (keys must be unique)."""
    return running_total(df, order_cols, F.lit(1), out_col, num_partitions).withColumn(out_col, F.col(out_col) - 1)


def dense_codes(values: DataFrame, col: str, code_col: str) -> DataFrame:
    """Map each distinct value of ``col`` to its 0-based position in sorted order."""
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    return global_row_number(distinct, [col], code_col).withColumn(code_col, F.col(code_col).cast("int"))
