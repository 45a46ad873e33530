"""Models: exact k-nearest-neighbour vote, random-forest country model, evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webloom.operators.forest import forest_votes
from webloom.session import ensure_checkpoint_dir


# Squared distances are compared after rounding to this many decimals; the slack covers that and float error.
_DECIMALS = 9
_SLACK = 1e-8
# Stretches of request counts that a block of clients is searched in.
_STRETCHES = 64


def category_weights(clients: DataFrame, column: str) -> DataFrame:
    """``(column, weight)``: what a differing category adds to the squared distance of two clients.

    A scaled indicator takes two values that lie ``1 / deviation`` apart. The
    first category has no indicator and is left out, as is null.
    """
    n = clients.count()
    sizes = clients.where(F.col(column).isNotNull()).groupBy(column).agg((F.count(F.lit(1)) / n).alias("_share"))
    first = sizes.agg(F.min(column)).first()[0]
    return sizes.where(F.col(column) != F.lit(first)).select(
        column, (1 / (F.col("_share") * (1 - F.col("_share")))).alias("weight"))


def _to_points(clients: DataFrame, weights: dict[str, DataFrame], scaled: bool) -> DataFrame:
    """Each client's block (``c``, ``g``), the weights of leaving it, and ``num``, the request count."""
    for name, column in (("c", "country"), ("g", "gender")):
        clients = clients.join(weights[column], column, "left").withColumns({
            name: F.when(F.col("weight").isNotNull(), F.concat(F.lit("="), column)).otherwise(""),
            f"w{name}": F.coalesce("weight", F.lit(0.0))}).drop("weight")
    return clients.withColumn("num", F.col("total_requests").cast("double") if scaled else F.lit(0.0))


def _stretch(points: DataFrame) -> Column:
    """Which of up to ``_STRETCHES`` stretches of about as many points a ``num`` lies in."""
    ends = sorted(set(points.approxQuantile("num", [i / _STRETCHES for i in range(1, _STRETCHES)], 0.1 / _STRETCHES)))
    return F.size(F.filter(F.array(*map(F.lit, ends)).cast("array<double>"), lambda end: end < F.col("num")))


def _count_up_to(searches: DataFrame, points: DataFrame, at, name: str, stretch: Column) -> DataFrame:
    """``searches`` and, as ``name``, how many points of block ``c``, ``g`` have a ``num`` of at most ``at``.

    Rows are counted within a ``stretch``, so that one large block is spread
    over tasks, and the points of the stretches before are added.
    """
    line = searches.select("c", "g", at.alias("num"), F.lit(0).alias("_point"), F.struct("*").alias("_search")).unionByName(
        points.select("c", "g", "num", F.lit(1).alias("_point")), allowMissingColumns=True).withColumn("_stretch", stretch)
    so_far = Window.partitionBy("c", "g", "_stretch").orderBy("num", F.desc("_point")).rowsBetween(Window.unboundedPreceding, 0)
    held = (points.groupBy("c", "g", stretch.alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("c", "g").agg(F.collect_list(F.struct("_of", "_n")).alias("_held")))
    before = F.aggregate(F.filter("_held", lambda part: part["_of"] < F.col("_stretch")), F.lit(0).cast("long"),
                         lambda total, part: total + part["_n"])
    return (line.withColumn(name, F.sum("_point").over(so_far)).where("_point = 0").join(held, ["c", "g"], "left")
            .withColumn(name, F.col(name) + F.coalesce(before, F.lit(0))).select("_search.*", name))


def _reach(searches: DataFrame, points: DataFrame, k: int, per_request: float, stretch: Column) -> DataFrame:
    """``(t, reach)``: the squared distance that holds ``k`` clients of the blocks searched for ``t``.

    It is infinite when those blocks hold fewer.
    """
    placed = _count_up_to(searches, points, F.col("t.num"), "_p", stretch)
    near = placed.withColumn("i", F.explode(F.sequence(F.greatest(F.col("_p") - k + 1, F.lit(1)), F.col("_p") + k)))
    near = near.join(points.select("c", "g", "i", "num", F.size("members").alias("_n")), ["c", "g", "i"]).select(
        "t", "_n", _distance(per_request).alias("_d"))
    closer = Window.partitionBy("t").orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    return near.withColumn("_closer", F.coalesce(F.sum("_n").over(closer), F.lit(0))).groupBy("t").agg(
        F.when(F.sum("_n") >= k, F.max(F.when(F.col("_closer") < k, F.col("_d")))).otherwise(float("inf")).alias("reach"))


def _distance(per_request: float):
    away = F.col("num") - F.col("t.num")
    return F.round(F.col("apart") + away * away * per_request, _DECIMALS)


def _apart():
    """What the categories of ``t`` and of block ``c``, ``g`` add to the squared distance."""
    return (F.when(F.col("c") != F.col("t.c"), F.col("wc") + F.col("t.wc")).otherwise(0.0)
            + F.when(F.col("g") != F.col("t.g"), F.col("wg") + F.col("t.wg")).otherwise(0.0))


def _level(weight):
    return F.floor(F.log2(F.least(F.greatest(weight, F.lit(1.0)), F.lit(2.0**62)))).cast("int")


def _blocks_within(reach: DataFrame, blocks: DataFrame) -> DataFrame:
    """``(t, reach, c, g, apart)`` for the blocks whose categories alone don't exceed ``reach``.

    Countries are found by the power of two below their weight. Only common
    countries have a small weight, so few lie within a finite reach.
    """
    left = F.col("reach") + _SLACK - F.col("t.wc")
    levels = F.when(left >= 0, F.sequence(F.lit(0), _level(left)))
    abroad = reach.withColumn("level", F.explode(levels)).join(
        blocks.withColumn("level", _level(F.col("wc"))), "level").where("c != t.c")
    home = reach.join(blocks, F.col("t.c") == F.col("c"))
    columns = ["t", "reach", "c", "g", _apart().alias("apart")]
    return home.select(*columns).union(abroad.select(*columns)).where(F.col("apart") <= F.col("reach") + _SLACK)


def knn_classify(train: DataFrame, clients: DataFrame, fitted_on: DataFrame, k: int = 7) -> DataFrame:
    """``(client_id, prediction)`` for every row of ``clients``, by exact k-NN vote.

    All three frames have ``client_id``, ``country``, ``gender`` and
    ``total_requests``; ``train`` also has ``label``. Distance is Euclidean
    over the scaled indicators and request count, with categories and
    deviations taken from ``fitted_on``. Neighbours are ordered by (squared
    distance rounded to 9 places, client_id); the most frequent label wins,
    ties to the smallest. With fewer than ``k`` training clients all vote;
    with none there are no rows.

    No feature matrix is built: two clients differ by a weight per category
    and by their counts. Clients alike in all three are one point, which keeps
    its ``k`` smallest ids. Points with equal categories form a block, sorted
    by count.

    1. The client's own block and the largest one bound its reach.
    2. The blocks within that reach give the exact distance of the k-th neighbour.
    3. All clients up to that distance, those that tie included, are fetched
       by their place in the block, and the first ``k`` vote.
    """
    ensure_checkpoint_dir(train.sparkSession)
    weights = {column: category_weights(fitted_on, column) for column in ("country", "gender")}
    variance = fitted_on.agg(F.var_pop("total_requests")).first()[0] or 0.0
    per_request = 1 / variance if variance else 0.0

    place = ["c", "wc", "g", "wg", "num"]
    by_id = Window.partitionBy(*place).orderBy("client_id")
    points = (_to_points(train, weights, variance > 0).withColumn("_rn", F.row_number().over(by_id)).where(F.col("_rn") <= k)
              .groupBy(*place).agg(F.collect_list(F.struct("client_id", "label")).alias("members"))
              .withColumn("i", F.row_number().over(Window.partitionBy("c", "g").orderBy("num")).cast("long")).checkpoint())
    blocks = points.groupBy("c", "wc", "g", "wg").agg(F.sum(F.size("members")).alias("_n"))
    largest = blocks.orderBy(F.desc("_n"), "c", "g").first()
    asked = _to_points(clients, weights, variance > 0).select("client_id", F.struct(*place).alias("t"))
    if largest is None:
        return asked.where(F.lit(False)).select("client_id", F.lit(None).cast("int").alias("prediction"))

    stretch = _stretch(points)
    distinct = asked.select("t").distinct()
    own = distinct.select("t", *[F.col(f"t.{name}").alias(name) for name in place[:4]])
    main = distinct.select("t", *[F.lit(largest[name]).alias(name) for name in place[:4]])
    start = own.union(main).distinct().withColumn("apart", _apart())
    found = _blocks_within(_reach(start, points, k, per_request, stretch), blocks).checkpoint()
    exact = _reach(found.drop("reach"), points, k, per_request, stretch)

    span = F.sqrt((F.col("reach") + _SLACK - F.col("apart")) / per_request) + 1 if per_request else F.lit(1.0)
    searches = found.drop("reach").join(exact, "t").where(F.col("apart") <= F.col("reach") + _SLACK)
    searches = _count_up_to(searches, points, F.col("t.num") - span, "_before", stretch)
    searches = _count_up_to(searches, points, F.col("t.num") + span, "_last", stretch).where("_last > _before")
    near = (searches.withColumn("i", F.explode(F.sequence(F.col("_before") + 1, F.col("_last"))))
            .join(points.select("c", "g", "i", "num", "members"), ["c", "g", "i"])
            .withColumn("_d", _distance(per_request)).where("_d <= reach").select("t", "_d", F.inline("members")))
    first = Window.partitionBy("t").orderBy("_d", "client_id")
    votes = (near.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= k)
             .groupBy("t").agg(F.mode("label", True).cast("int").alias("prediction")))
    return asked.join(votes, "t").select("client_id", "prediction")


def accuracy(predictions: DataFrame, true_col: str, pred_col: str) -> DataFrame:
    """``(n_test, correct, accuracy)`` over the prediction rows."""
    hit = (F.col(true_col) == F.col(pred_col)).cast("long")
    return predictions.agg(F.count(F.lit(1)).alias("n_test"), F.coalesce(F.sum(hit), F.lit(0)).alias("correct")).select(
        "n_test", "correct",
        F.when(F.col("n_test") > 0, F.col("correct") / F.col("n_test")).cast("double").alias("accuracy"))


def confusion_matrix(predictions: DataFrame, labels: DataFrame, true_col: str, pred_col: str) -> DataFrame:
    """``(true_label, pred_label, n)`` over every pair of labels, zero cells included.

    Each distinct label expands to its row of the grid on the executors, and
    the observed counts are joined onto it.
    """
    distinct = labels.select(F.col("label").cast("int").alias("true_label")).where(
        F.col("true_label").isNotNull()).distinct()
    every = distinct.agg(F.collect_list("true_label")).scalar()
    grid = distinct.withColumn("_every", every).select("true_label", F.explode("_every").alias("pred_label"))
    counts = predictions.groupBy(F.col(true_col).cast("int").alias("true_label"),
                                 F.col(pred_col).cast("int").alias("pred_label")).agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["true_label", "pred_label"], "left").select(
        "true_label", "pred_label", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def fit_predict_country(encoded: DataFrame, split: DataFrame, trees: int = 100, seed: int = 42,
                        max_depth: int = 20, max_bins: int | None = None) -> DataFrame:
    """Random forest from the address code (one ordinal feature) to the country code.

    Returns ``(client_id, client_ip, true_country, pred_country)`` for the test
    rows; empty when no row has both address and country. The forest splits on
    thresholds of the address code rather than treating it as a category. Every
    code is one, unless ``max_bins`` limits them.
    """
    data = encoded.join(split, "client_id")
    train = data.where(~F.col("is_test"))
    test = data.where(F.col("is_test"))
    empty_schema = "client_id long, client_ip string, true_country string, pred_country string"
    spark = encoded.sparkSession
    usual, codes = train.agg(F.mode("country_code", True), F.max("ip_code")).first()
    if usual is None or test.isEmpty():
        return spark.createDataFrame([], empty_schema)

    value = F.col("ip_code").cast("long")
    if max_bins:
        value = F.least(F.expr(f"cast(ip_code as long) * {max_bins} div {codes + 1}"), F.lit(max_bins - 1))
    data = data.withColumn("value", value)
    rows = data.groupBy("value", F.col("country_code").alias("label")).agg(F.count_if(~F.col("is_test")).alias("n"))
    votes = forest_votes(rows, trees, max_depth, seed)
    countries = encoded.select(F.col("country_code").alias("_pc"), F.col("country").alias("pred_country")).distinct()
    return (data.where("is_test").join(votes, "value").withColumn("_pc", F.coalesce("prediction", F.lit(usual)))
            .select("client_id", "client_ip", F.col("country").alias("true_country"), "_pc").join(countries, "_pc")
            .select("client_id", "client_ip", "true_country", "pred_country"))


def majority_baseline(encoded: DataFrame, split: DataFrame, predictions: DataFrame) -> DataFrame:
    """``(n_test, majority_country, baseline_accuracy, model_accuracy)``.

    The majority training country is one scalar; both accuracies are single
    aggregates over the test rows.
    """
    data = encoded.join(split, "client_id")
    top = (data.where(~F.col("is_test")).groupBy("country").count()
           .orderBy(F.desc("count"), F.asc("country")).limit(1).collect())
    majority = top[0]["country"] if top else None
    base = data.where(F.col("is_test")).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("country") == F.lit(majority)).cast("double")).alias("baseline_accuracy"))
    model = predictions.agg(F.avg((F.col("pred_country") == F.col("true_country")).cast("double"))).first()[0]
    return base.select("n_test", F.lit(majority).cast("string").alias("majority_country"), "baseline_accuracy",
                       F.lit(model).cast("double").alias("model_accuracy"))
