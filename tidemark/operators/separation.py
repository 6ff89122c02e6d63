"""How well features tell customers who reach a target from all others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS = 256  # ranges of a feature's values that are put in order apart from each other


def _by_value(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """A row per feature of each row, its value as a double."""
    pairs = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]
    return rows.select("*", F.inline(F.array(*pairs))).where("value IS NOT NULL")


def value_counts(positives: DataFrame, population: DataFrame, targets: DataFrame, kinds: Sequence[str], features: Sequence[str]) -> DataFrame:
    """``target, feature, value, pos, neg``: how often each value occurs on either side.

    The population is counted once for all kinds of targets, so it is never repeated
    for each of them before its equal values are combined.
    """
    reached = targets.groupBy("customer_id").agg(F.collect_set("target").alias("reached"))
    others = _by_value(population.join(reached, "customer_id", "left"), features)
    free = [F.count_if(~F.coalesce(F.array_contains("reached", k), F.lit(False))).alias(f"n{i}") for i, k in enumerate(kinds)]
    each = F.array(*[F.struct(F.lit(k).alias("target"), F.lit(0).cast("bigint").alias("pos"), F.col(f"n{i}").alias("neg")) for i, k in enumerate(kinds)])
    neg = others.groupBy("feature", "value").agg(*free).select("feature", "value", F.inline(each)).where("neg > 0")
    pos = _by_value(positives, features).groupBy("target", "feature", "value").agg(F.count("*").alias("pos"), F.lit(0).cast("bigint").alias("neg"))
    return pos.unionByName(neg).groupBy("target", "feature", "value").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))


def target_separation(positives: DataFrame, population: DataFrame, targets: DataFrame, features: Sequence[str], bins: int = BINS) -> DataFrame:
    """Sizes, means and AUC per target and feature.

    ``positives`` has ``target`` and the features at each moment a target was
    reached; ``population`` has ``customer_id`` and the features of all customers.
    Negatives of a target are the population without the customers that ``targets``
    names for it.  The AUC is the share of pairs of a positive and a negative in
    which the positive's value is greater, equal ones counting half; it is exact,
    and NULL where a side has no rows.

    The kinds of targets are few, so their list is taken to the driver.  Values are
    put in order within ranges that hold about equally many different ones, and the
    ranges' totals are added, so no task gets all values of a feature.
    """
    spark = positives.sparkSession
    kinds = [r[0] for r in targets.select("target").distinct().collect()]
    wanted = spark.createDataFrame([(k, f) for k in kinds for f in features], "target string, feature string")
    if not kinds:
        none = "CAST(NULL AS {0}) AS {1}"
        return wanted.selectExpr(
            "*", *[none.format("bigint", c) for c in ("positives", "negatives")], *[none.format("double", c) for c in ("positive_mean", "negative_mean", "auc")]
        )
    key = ["target", "feature"]
    counts = value_counts(positives, population, targets, kinds, features)
    cuts = counts.groupBy(key).agg(F.percentile_approx("value", [i / bins for i in range(1, bins)], 100 * bins).alias("cuts"))
    placed = counts.join(F.broadcast(cuts), key).withColumn("bin", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts")

    running = Window.partitionBy(*key, "bin").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    inside = placed.withColumn("less", F.coalesce(F.sum("neg").over(running), F.lit(0)))
    ranges = inside.groupBy(*key, "bin").agg(
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
        F.sum(F.col("pos") * F.col("value")).alias("pos_total"),
        F.sum(F.col("neg") * F.col("value")).alias("neg_total"),
        F.sum(F.col("pos") * (F.col("less") + F.col("neg") / 2)).alias("won"),
    )
    below = Window.partitionBy(*key).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("won") + F.col("pos") * F.coalesce(F.sum("neg").over(below), F.lit(0))
    totals = (
        ranges.withColumn("won", won)
        .groupBy(key)
        .agg(*[F.sum(c).alias(c) for c in ("pos", "neg", "pos_total", "neg_total", "won")])
    )
    ratio = lambda a, b: F.try_divide(F.col(a), b)
    return wanted.join(totals, key, "left").select(
        *key,
        F.coalesce("pos", F.lit(0)).alias("positives"),
        F.coalesce("neg", F.lit(0)).alias("negatives"),
        ratio("pos_total", F.col("pos")).alias("positive_mean"),
        ratio("neg_total", F.col("neg")).alias("negative_mean"),
        ratio("won", F.col("pos").cast("double") * F.col("neg")).alias("auc"),
    )
