"""Exploration statistics: segments of attempts and users, crosstabs, chi-square, surges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions import differs, equals
from riskframe.functions.timestamps import MICROS_PER_DAY, epoch_micros
from riskframe.session import materialize

CHI_SQUARE_FEATURES = ["gender", "reg_country", "traffic_type"]
MISMATCH_FLAGS = ["mismatch_card_reg", "mismatch_pay_reg", "mismatch_card_pay"]

# A surge is a day with at least so many failures, and so many standard deviations more than
# the mean of the days before.
BASELINE_DAYS = 28
SURGE_FAILS = 5
SURGE_DEVIATIONS = 3


def mismatch_flags(card: str, pay: str, reg: str) -> dict:
    return {
        "mismatch_card_reg": differs(card, reg),
        "mismatch_pay_reg": differs(pay, reg),
        "mismatch_card_pay": differs(card, pay),
    }


def user_label_copies(users: DataFrame) -> DataFrame:
    """``(id_user, reg_country, is_fraud, copies)``: repeated rows counted once."""
    return (
        users.where(F.col("id_user").isNotNull())
        .groupBy("id_user", "reg_country", "is_fraud")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def geo_segment_partials(users: DataFrame, tx: DataFrame) -> DataFrame:
    """Partial sums of the segment table, before the final grouping.

    Attempts are first counted per ``(id_user, card_country, payment_country)``,
    so the join with users moves a few rows per user instead of every attempt.
    An attempt pairs with every row of its user (repeated user rows repeat it);
    attempts without a user are kept once with a null registration country.
    Returns the three flags with ``cnt`` (paired rows), ``labelled`` (paired rows
    that have a user) and ``fraud`` (their label sum).
    """
    pairs = tx.groupBy("id_user", "card_country", "payment_country").agg(
        F.count(F.lit(1)).alias("n")
    )
    copies = user_label_copies(users)
    joined = pairs.join(copies, "id_user", "left")
    weight = F.col("n") * F.coalesce(F.col("copies"), F.lit(1))
    has_user = F.col("copies").isNotNull()
    flagged = joined.select(
        *[v.alias(k) for k, v in mismatch_flags("card_country", "payment_country", "reg_country").items()],
        weight.alias("cnt"),
        F.when(has_user, weight).otherwise(0).alias("labelled"),
        F.when(has_user, weight * F.col("is_fraud")).otherwise(0).alias("fraud"),
    )
    return flagged.groupBy(*MISMATCH_FLAGS).agg(
        F.sum("cnt").alias("cnt"), F.sum("labelled").alias("labelled"), F.sum("fraud").alias("fraud")
    )


def finish_geo_segments(partials: DataFrame) -> DataFrame:
    """Combine partial segment sums into ``cnt`` and ``fraud_rate``."""
    summed = partials.groupBy(*MISMATCH_FLAGS).agg(
        F.sum("cnt").alias("cnt"), F.sum("labelled").alias("labelled"), F.sum("fraud").alias("fraud")
    )
    return summed.select(
        *MISMATCH_FLAGS,
        F.col("cnt").cast("long").alias("cnt"),
        F.try_divide(F.col("fraud").cast("double"), F.col("labelled")).alias("fraud_rate"),
    )


def geo_fraud_segments(users: DataFrame, tx: DataFrame) -> DataFrame:
    """Attempt count and fraud rate for each combination of the three flags."""
    return finish_geo_segments(geo_segment_partials(users, tx))


def top_segments(segments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest segments by ``cnt``; ties by the flags, false first.

    At most eight flag combinations exist, so the ranking window sees at
    most eight rows.
    """
    order = [F.desc("cnt"), *[F.asc(f) for f in MISMATCH_FLAGS]]
    top = segments.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *MISMATCH_FLAGS, "cnt", "fraud_rate")


def crosstab(users: DataFrame, features: list[str] | None = None, label: str = "is_fraud") -> DataFrame:
    """Users by category and label, long form ``(feature, category, n_0, n_1)``."""
    features = features or CHI_SQUARE_FEATURES
    long = users.select(label, *features).unpivot(label, features, "feature", "category")
    return (
        long.where(F.col("category").isNotNull())
        .groupBy("feature", "category")
        .agg(
            F.count_if(F.col(label) == 0).alias("n_0"),
            F.count_if(F.col(label) == 1).alias("n_1"),
        )
    )


def chi_square(table: DataFrame) -> DataFrame:
    """Pearson's test of independence per feature from a :func:`crosstab`.

    Only labels that occur count as columns. With one degree of freedom Yates'
    continuity correction applies: ``d = max(|O - E| - 0.5, 0)``. The p-value
    is the regularized upper incomplete gamma function ``Q(dof / 2, chi2 / 2)``.
    A feature that is null for every user has no categories to test, so it gets no row.
    """
    totals = table.groupBy("feature").agg(
        F.count(F.lit(1)).alias("r"),
        F.sum("n_0").alias("col_0"),
        F.sum("n_1").alias("col_1"),
    )
    cells = table.join(totals, "feature").withColumns(
        {
            "n": F.col("col_0") + F.col("col_1"),
            "row": F.col("n_0") + F.col("n_1"),
            "c": (F.col("col_0") > 0).cast("long") + (F.col("col_1") > 0).cast("long"),
        }
    )
    dof = (F.col("r") - 1) * (F.col("c") - 1)

    def term(observed: str, col_total: str):
        expected = F.col("row") * F.col(col_total) / F.col("n")
        diff = F.abs(F.col(observed) - expected)
        d = F.when(dof == 1, F.greatest(diff - F.lit(0.5), F.lit(0.0))).otherwise(diff)
        return F.when(F.col(col_total) > 0, d * d / expected).otherwise(F.lit(0.0))

    stats = cells.groupBy("feature").agg(
        F.first("n").alias("n"),
        F.first("r").alias("n_categories"),
        F.first(dof).alias("dof"),
        F.sum(term("n_0", "col_0") + term("n_1", "col_1")).alias("chi2_raw"),
    )
    chi2 = F.when(F.col("dof") > 0, F.col("chi2_raw")).otherwise(F.lit(0.0))
    p_value = F.when(
        F.col("dof") > 0,
        F.call_function(
            "reflect",
            F.lit("org.apache.commons.math3.special.Gamma"),
            F.lit("regularizedGammaQ"),
            (F.col("dof") / 2.0).cast("double"),
            (chi2 / 2.0).cast("double"),
        ).cast("double"),
    ).otherwise(F.lit(1.0))
    return stats.select(
        "feature",
        F.col("n").cast("long").alias("n"),
        F.col("n_categories").cast("long").alias("n_categories"),
        F.col("dof").cast("long").alias("dof"),
        chi2.alias("chi2"),
        p_value.alias("p_value"),
    )


def segment_cube(users: DataFrame, attributes: list[str]) -> DataFrame:
    """Users and fraud rate for every combination of values, with all subtotals.

    ``users`` has one row per user, and no attribute is null; in the result, null stands for
    all values together.
    """
    counts = users.cube(*attributes).agg(
        F.count("*").alias("users"), F.count_if(F.col("is_fraud") == 1).alias("fraud_users")
    )
    return counts.withColumn("fraud_rate", F.col("fraud_users") / F.col("users"))


def decline_surges(
    tx: DataFrame, days: int = BASELINE_DAYS, min_fails: int = SURGE_FAILS, deviations: float = SURGE_DEVIATIONS
) -> DataFrame:
    """Days on which failed payments from a country lie far above its usual level.

    The usual level is the mean of the ``days`` before, in which days without attempts count
    as zero. The first ``days`` of the table have no full baseline and are left out. Attempts
    are counted per country and day first, so windows hold a row for each day.
    """
    placed = tx.where("payment_country IS NOT NULL AND timestamp_tr IS NOT NULL")
    day = F.floor(epoch_micros("timestamp_tr") / MICROS_PER_DAY)
    counts = placed.groupBy("payment_country", day.alias("day")).agg(
        F.count("*").alias("attempts"), F.count_if(equals("status", "fail")).alias("failed")
    )
    counts = materialize(counts, "daily-fails")
    begin = counts.agg(F.min("day").alias("begin"))
    before = Window.partitionBy("payment_country").orderBy("day").rangeBetween(-days, -1)
    total = F.coalesce(F.sum("failed").over(before), F.lit(0))
    squares = F.coalesce(F.sum(F.col("failed") * F.col("failed")).over(before), F.lit(0))
    # In whole numbers up to the root, so that equal days have a deviation of exactly zero.
    levels = counts.withColumns(
        {"baseline_mean": total / days, "baseline_std": F.sqrt(days * squares - total * total) / days}
    )
    surge = (F.col("failed") >= min_fails) & (
        F.col("failed") > F.col("baseline_mean") + deviations * F.col("baseline_std")
    )
    return levels.join(F.broadcast(begin), F.col("day") >= F.col("begin") + days).where(surge).select(
        "payment_country",
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("day"),
        "attempts",
        "failed",
        "baseline_mean",
        "baseline_std",
    )
