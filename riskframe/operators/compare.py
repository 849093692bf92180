"""Features one by one: how they differ between tables, and the best rule of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.ranks import totals_below

# Values are told apart by so many decimals, which leaves out noise of the calculation.
DECIMALS = 6


def long_features(table: DataFrame, features: list[str], *keep: str) -> DataFrame:
    """A row for each feature and row of ``table``: ``feature``, ``raw`` and rounded ``value``."""
    own = table.select(*keep, *(F.col(f).cast("double").alias(f) for f in features))
    long = own.unpivot(list(keep), features, "feature", "raw")
    # Rounding takes much longer than telling that a number is whole, as counts and flags are.
    rounded = F.when(F.rint("raw") == F.col("raw"), F.col("raw")).otherwise(F.round("raw", DECIMALS))
    return long.withColumn("value", rounded + F.lit(0.0))


def feature_drift(train: DataFrame, test: DataFrame, features: list[str]) -> DataFrame:
    """Per feature, its means and the largest distance between its two distributions."""
    both = long_features(train, features).withColumn("train", F.lit(1))
    both = both.union(long_features(test, features).withColumn("train", F.lit(0)))
    is_train = F.col("train") == 1
    counts = both.groupBy("feature", "value").agg(
        F.count_if(is_train).alias("train"),
        F.count_if(~is_train).alias("test"),
        F.sum(F.when(is_train, F.col("raw"))).alias("sum_train"),
        F.sum(F.when(~is_train, F.col("raw"))).alias("sum_test"),
    )
    ranked = totals_below(counts, "feature", "value", ["train", "test"])

    def share(name: str):
        return F.try_divide(F.col(f"below_{name}") + F.col(name), f"all_{name}")

    distances = ranked.groupBy("feature").agg(
        F.try_divide(F.sum("sum_train"), F.sum("train")).alias("mean_train"),
        F.try_divide(F.sum("sum_test"), F.sum("test")).alias("mean_test"),
        F.max(F.abs(share("train") - share("test"))).alias("ks"),
    )
    names = train.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(distances, "feature", "left")


def feature_rules(table: DataFrame, features: list[str], label: str = "is_fraud") -> DataFrame:
    """The features ranked by the best rule that calls rows from, or up to, a value fraud.

    The best rule has the highest F1, then the fewest rows, then ``>=``.
    """
    counts = long_features(table, features, label).groupBy("feature", "value").agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    ranked = totals_below(counts, "feature", "value", ["pos", "neg"])

    def rule(direction: str, tp, fp):
        fn = F.col("all_pos") - tp
        f1 = F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), F.lit(0.0))
        return F.struct(
            f1.alias("f1"), (-(tp + fp)).alias("fewest"), F.lit(direction).alias("direction"),
            F.col("value").alias("threshold"), tp.alias("tp"), fp.alias("fp"), fn.alias("fn"),
        )

    # ">=" is the greater text, so it wins a tie.
    rules = F.array(
        rule(">=", F.col("all_pos") - F.col("below_pos"), F.col("all_neg") - F.col("below_neg")),
        rule("<=", F.col("below_pos") + F.col("pos"), F.col("below_neg") + F.col("neg")),
    )
    best = ranked.groupBy("feature").agg(F.max(F.array_max(rules)).alias("best"))
    columns = ["feature", "best.direction", "best.threshold", "best.tp", "best.fp", "best.fn", "best.f1"]
    # One row per feature, so a single task ranks them.
    order = Window.orderBy(F.desc("f1"), "feature")
    return best.select(*columns).select(F.row_number().over(order).alias("rank"), "*")
