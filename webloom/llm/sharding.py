"""Stable placement of documents into shards by jump consistent hashing.

A document's shard follows from its id and the number of shards alone. Nothing
is stored between runs, and when shards are appended only the documents that
move into the new shards change place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Jumps nearly every key needs at most; keys that need more take the long way.
USUAL_JUMPS = 24


def jump_shard(key: Column, shards: int) -> Column:
    """The shard 0..shards-1 of ``key``, by jump consistent hashing.

    From shard ``b`` a key jumps to ``floor((b + 1) / u)``, where ``u`` in
    (0, 1] is drawn from the key and ``b``; its shard is the last one before
    the jump that leaves the range. All null keys count as one key.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    text = F.coalesce(key.cast("string"), F.lit("\u0000null"))

    def landing(shard: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(text, shard), 11) + 1) / F.lit(float(2**53))
        return F.floor((shard + 1) / draw).cast("long")

    def jump(shard: Column, _step: Column) -> Column:
        target = landing(shard)
        return F.when(target < shards, target).otherwise(shard)

    def jumps(start: Column, steps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, jump)

    usual = jumps(F.lit(0).cast("long"), min(shards, USUAL_JUMPS))
    if shards <= USUAL_JUMPS:
        return usual.cast("int")
    # Each jump goes up by one at least, so `shards` further jumps always suffice.
    return F.when(landing(usual) >= shards, usual).otherwise(jumps(usual, shards)).cast("int")


def place_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                    overhead: int = 16) -> DataFrame:
    """Place every row of ``docs`` into one of ``shards`` shards.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus ``overhead``),
    ``text_crc32``, ``law`` (always ``key``), ``shard``, ``slot`` (the row's
    place in its shard, gapless from 0) and ``grown_shard`` (its shard if one
    more were appended). A null text counts as empty; repeated rows each get a
    slot; an empty table gives an empty result; other columns are ignored.

    Slots come from row counts per slice of a shard, so no task holds a shard.
    """
    raw = F.coalesce(F.encode(F.col(text), "UTF-8"), F.lit(b""))
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.col(key).alias("key"),
        (F.octet_length(raw) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
    )
    # Equal rows travel as one row and its count, however often a row is repeated.
    placed = (
        rows.groupBy("key", "size", "text_crc32").agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("shard", jump_shard(F.col("key"), shards))
        .withColumn("slice", F.pmod(F.xxhash64("key", "text_crc32"), F.lit(slices)).cast("int"))
    )
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "slice").agg(F.sum("copies").alias("rows"))
              .select("shard", "slice", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    within = (Window.partitionBy("shard", "slice").orderBy("key", "text_crc32", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    numbered = placed.withColumn("earlier", F.coalesce(F.sum("copies").over(within), F.lit(0)))
    return numbered.join(starts, ["shard", "slice"]).select(
        F.col("key").alias(key), "size", "text_crc32", F.lit("key").alias("law"), "shard",
        F.explode(F.sequence(F.col("start") + F.col("earlier"),
                             F.col("start") + F.col("earlier") + F.col("copies") - 1)).alias("slot"),
        jump_shard(F.col("key"), shards + 1).alias("grown_shard"),
    )


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write ``docs`` as Parquet with one folder ``shard=N`` per shard."""
    docs.withColumn("shard", jump_shard(F.col(key), shards)).write.partitionBy("shard").parquet(path)
