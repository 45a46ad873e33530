"""Connected components of a link table, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webloom.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has the columns ``a`` and ``b``. Returns ``node`` and
    ``component``, one row per node that is linked to another.

    Every round ties a node's larger neighbours, then all its neighbours, to
    the smallest one, which shortens paths geometrically. A node never gathers
    its neighbours: only minima are grouped, and links travel as rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, mark = edges.checkpoint(), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Now every link points from a larger to a smaller node.
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = (edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
                 .union(lowest).distinct().checkpoint())
        latest = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if latest == mark:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        mark = latest
