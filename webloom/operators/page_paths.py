"""Page sequences that many visits share, mined by prefix projection.

A sequence is grown page by page. For each visit that contains it, only the
place where it first ends is kept: what follows there is all that can extend
it. A sequence that too few visits contain is never extended.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webloom.operators.visits import with_previous
from webloom.session import ensure_checkpoint_dir

MIN_VISITS = 2
# A sequence is common if one in so many visits contains it.
ONE_IN = 1000


def _visit_steps(views: DataFrame) -> DataFrame:
    """``(visit, page, place)`` of visits with two views or more, where repeats of a page in a row are one view."""
    steps = with_previous(views, ["client_ip", "started_at"], "page", "_before").where(
        "_before is null or _before != page")
    steps = steps.select(F.struct("client_ip", "started_at").alias("visit"), "page",
                         F.struct("ts", "request_id").alias("place"))
    long = steps.groupBy("visit").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select("visit")
    return steps.join(long, "visit", "left_semi")


def common_paths(views: DataFrame, min_visits: int = MIN_VISITS, one_in: int = ONE_IN) -> DataFrame:
    """``(pages, visits)``: sequences of two or more pages that enough visits view in that order.

    ``views`` has ``client_ip``, ``started_at``, ``ts``, ``request_id`` and
    ``page``. Other pages may lie between. A sequence is returned if at least
    ``min_visits`` visits and one in ``one_in`` of those with two or more views contain it.
    """
    ensure_checkpoint_dir(views.sparkSession)
    steps = _visit_steps(views).checkpoint()
    total = steps.select("visit").distinct().count()
    least = max(min_visits, -(-total // one_in))

    def common(ends: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The sequences that enough visits contain, and the places where they end."""
        counts = ends.groupBy("pages").agg(F.count(F.lit(1)).alias("visits")).where(F.col("visits") >= least).checkpoint()
        return counts, ends.join(counts, "pages", "left_semi")

    first_places = steps.groupBy("visit", "page").agg(F.min("place").alias("end"))
    single, ends = common(first_places.select("visit", F.array("page").alias("pages"), "end"))
    steps = steps.join(single.select(F.col("pages")[0].alias("page")), "page", "left_semi").checkpoint()
    found = [single.limit(0)]
    while True:
        longer = (ends.join(steps, "visit").where("place > end")
                  .groupBy("visit", "pages", "page").agg(F.min("place").alias("end"))
                  .select("visit", F.concat("pages", F.array("page")).alias("pages"), "end").checkpoint())
        counts, ends = common(longer)
        if counts.isEmpty():
            return reduce(DataFrame.unionByName, found)
        found.append(counts)
