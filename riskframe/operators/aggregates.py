"""Per-user aggregates of payment attempts.

Everything that can be combined map-side (counts, rates, sums, moments,
extremes) is one ``groupBy("id_user").agg(...)``, so a user with a huge share
of the attempts is pre-aggregated in every task before the shuffle.

Distinct counts and modes go through a value-level count first: attempts are
unpivoted to ``(id_user, attr, value)`` and counted per value. That shuffle is
hashed on the value too, so one busy user spreads over many tasks, and the
per-user step only sees one row per distinct value. The exact median uses the
same idea on ``(id_user, amount)`` counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions import differs, epoch_micros, equals, rate, smoothed_ratio
from riskframe.functions.timestamps import MICROS_PER_SECOND
from riskframe.sources.tables import distinct_users

# Attempt column -> name of its per-user distinct count.
DISTINCT_COLUMNS = {
    "card_mask_hash": "unique_cards_per_user",
    "error_group": "unique_error_types",
    "card_country": "unique_card_countries",
    "card_holder": "unique_card_holders",
    "card_brand": "unique_card_brands",
    "card_type": "unique_card_types",
}

# Decline reasons that get their own per-user rate.
ERROR_RATES = {
    "fraud_error_rate": "fraud",
    "error_antifraud_rate": "antifraud",
    "error_3ds_error_rate": "3ds error",
    "error_card_problem_rate": "card problem",
}


def keyed(tx: DataFrame) -> DataFrame:
    """Attempts that name a user; a null ``id_user`` belongs to no user."""
    return tx.where(F.col("id_user").isNotNull())


def exact_sum(amount: str) -> Column:
    """The sum as a double that doesn't depend on the order of the rows."""
    return F.sum(F.col(amount).try_cast("decimal(28,10)")).cast("double")


def attempt_aggregates() -> dict[str, Column]:
    """Per-user aggregates that combine map-side (no per-group buffers)."""
    aggs = {
        "tx_count": F.count(F.lit(1)),
        "error_any_count": F.count("error_group"),
        "fail_status_coefficient": rate(equals("status", "fail")),
        "fraud_error_count": F.count_if(equals("error_group", "fraud")),
    }
    aggs.update({name: rate(equals("error_group", v)) for name, v in ERROR_RATES.items()})
    aggs.update(
        {
            "country_CP_missmatch_coef": rate(differs("card_country", "payment_country")),
            "tx_type_card_init_rate": rate(equals("transaction_type", "card_init")),
            "amount_mean": F.try_divide(exact_sum("amount"), F.count("amount")),
            "amount_std": F.coalesce(F.stddev_samp("amount"), F.lit(0.0)),
            "amount_max": F.max("amount"),
            "amount_min": F.min("amount"),
            "amount_sum": F.coalesce(exact_sum("amount"), F.lit(0.0)),
            "first_tx_us": F.min(epoch_micros("timestamp_tr")),
        }
    )
    return aggs


def attempt_totals(tx: DataFrame) -> DataFrame:
    """One row per non-null ``id_user`` with the combinable aggregates."""
    aggs = attempt_aggregates()
    out = keyed(tx).groupBy("id_user").agg(*[c.alias(n) for n, c in aggs.items()])
    return out.withColumn("amount_range", F.col("amount_max") - F.col("amount_min"))


def value_counts(tx: DataFrame, columns: list[str] | None = None, number: str | None = None) -> DataFrame:
    """``(id_user, attr, value, number, n)``: how often each non-null value occurs.

    ``value`` holds the values of the text ``columns`` and ``number`` those of the
    column of that name, if one is given.
    """
    columns = columns or list(DISTINCT_COLUMNS)

    def entry(attr: str, value: Column, amount: Column) -> Column:
        return F.struct(F.lit(attr).alias("attr"), value.alias("value"), amount.alias("number"))

    nothing = F.lit(None)
    entries = [entry(c, F.col(c), nothing.cast("double")) for c in columns]
    if number:
        entries.append(entry(number, nothing.cast("string"), F.col(number)))
    long = keyed(tx).select("id_user", F.inline(F.array(*entries)))
    return (
        long.where(F.col("value").isNotNull() | F.col("number").isNotNull())
        .groupBy("id_user", "attr", "value", "number")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _mode_of(attr: str) -> Column:
    """Most frequent value of ``attr``; ties go to the smallest text.

    Strings order by UTF-8 bytes, which is Unicode code-point order.
    """
    key = F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value"))
    return F.min(F.when(F.col("attr") == attr, key)).getField("value")


def value_profile(counts: DataFrame) -> DataFrame:
    """Distinct counts and modes per user from :func:`value_counts`."""
    distinct = [
        F.count_if(F.col("attr") == c).alias(name) for c, name in DISTINCT_COLUMNS.items()
    ]
    return counts.groupBy("id_user").agg(
        *distinct,
        F.coalesce(_mode_of("card_holder"), F.lit("")).alias("main_card_holder"),
        _mode_of("card_country").alias("card_country_mode"),
    )


def reg_country_matches(counts: DataFrame, users: DataFrame) -> DataFrame:
    """Per user, attempts whose card country equals the registration country."""
    reg = distinct_users(users, "reg_country").where(F.col("reg_country").isNotNull())
    cards = counts.where(F.col("attr") == "card_country").select(
        "id_user", F.col("value").alias("reg_country"), "n"
    )
    return cards.join(reg, ["id_user", "reg_country"]).select(
        "id_user", F.col("n").alias("reg_matches")
    )


def value_bucket(value: Column) -> Column:
    """A monotone bucket of a number: 16 buckets per doubling of its size.

    Equal values share a bucket and a larger value never gets a smaller one,
    so ranks can be counted per bucket and summed across buckets.
    """
    return (F.signum(value) * F.floor(F.log2(F.abs(value) + F.lit(1.0)) * 16)).cast("long")


def exact_median(tx: DataFrame, value: str = "amount", name: str = "amount_median") -> DataFrame:
    """Exact interpolated median per user of the non-null values of a column."""
    counts = keyed(tx).where(F.col(value).isNotNull()).groupBy("id_user", value)
    return median_of_counts(counts.agg(F.count(F.lit(1)).alias("c")), value, name)


def median_of_counts(pairs: DataFrame, value: str, name: str) -> DataFrame:
    """Exact interpolated median per user from ``(id_user, value)`` with the count ``c``.

    The middle ranks are found from running counts: inside
    ``(id_user, value bucket)`` partitions by a window, across buckets by the
    offsets of a small per-bucket summary. A user with very many distinct
    values is therefore spread over many tasks.
    """
    pairs = pairs.withColumn("b", value_bucket(F.col(value)))
    inner = Window.partitionBy("id_user", "b").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    running = pairs.withColumn("run", F.sum("c").over(inner))
    # Grouping the window's output reuses its (id_user, b) partitioning.
    totals = running.groupBy("id_user", "b").agg(F.sum("c").alias("tot"))
    across = Window.partitionBy("id_user").orderBy("b")
    offsets = totals.select(
        "id_user",
        "b",
        F.coalesce(F.sum("tot").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("off"),
        F.sum("tot").over(across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
    )
    located = running.join(offsets, ["id_user", "b"])
    hi = F.col("off") + F.col("run")
    lo = hi - F.col("c")
    k_low = F.floor((F.col("total") - 1) / 2)
    k_high = F.floor(F.col("total") / 2)

    def value_at(k: Column) -> Column:
        return F.min(F.when((lo <= k) & (k < hi), F.col(value)))

    return located.groupBy("id_user").agg(((value_at(k_low) + value_at(k_high)) / 2).alias(name))


def middle_of_sorted(numbers: Column) -> Column:
    """Interpolated median of a sorted array without nulls; null if it is empty."""
    size = F.size(numbers)
    low, high = (F.get(numbers, F.floor(n / 2).cast("int")) for n in (size - 1, size))
    return (low + high) / 2


def mode_of_sorted(texts: Column) -> Column:
    """Most frequent text of a sorted array without nulls, the smallest of several; null if it is empty."""

    def step(seen: Column, text: Column) -> Column:
        run = F.when(seen["last"] == text, seen["run"] + 1).otherwise(F.lit(1))
        return F.struct(
            F.when(run > seen["most"], text).otherwise(seen["mode"]).alias("mode"),
            F.greatest(run, seen["most"]).alias("most"),
            text.alias("last"),
            run.alias("run"),
        )

    none = F.lit(None).cast("string")
    start = F.struct(none.alias("mode"), F.lit(0).alias("most"), none.alias("last"), F.lit(0).alias("run"))
    return F.aggregate(texts, start, step, lambda seen: seen["mode"])


def ratio_features() -> dict[str, Column]:
    return {
        "errors_per_tx": smoothed_ratio("error_any_count", "tx_count"),
        "countries_per_tx": smoothed_ratio("unique_card_countries", "tx_count"),
        "holders_per_tx": smoothed_ratio("unique_card_holders", "tx_count"),
        "holders_per_card": smoothed_ratio("unique_card_holders", "unique_cards_per_user"),
        "errors_x_cards": F.col("error_any_count") * F.col("unique_cards_per_user"),
        "holders_x_cards": F.col("unique_card_holders") * F.col("unique_cards_per_user"),
    }


def seconds_between(later_us: Column, earlier_us: Column) -> Column:
    return (later_us - earlier_us) / F.lit(float(MICROS_PER_SECOND))


# Binary logarithm of the sketch size. Below about an eighth of its 4096 slots a sketch
# holds the values' hashes themselves, so small counts are exact; its standard error
# beyond is under 2%.
SKETCH_SIZE = 12
# Rank accuracy of the approximate median: the rank error is at most 1/10000
# of a user's values.
MEDIAN_ACCURACY = 10000


def approx_distinct(tx: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """HyperLogLog estimates of distinct cards and holder names per user.

    Sketches merge map-side, so a user with billions of attempts costs one
    fixed-size sketch per task.
    """
    sketches = keyed(tx).groupBy("id_user").agg(
        F.hll_sketch_agg("card_mask_hash", size).alias("cards"),
        F.hll_sketch_agg("card_holder", size).alias("holders"),
    )
    return sketches.select(
        "id_user",
        F.coalesce(F.hll_sketch_estimate("cards"), F.lit(0)).alias("approx_cards"),
        F.coalesce(F.hll_sketch_estimate("holders"), F.lit(0)).alias("approx_holders"),
    )


def approx_median(tx: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """An observed amount near the middle rank of each user's amounts."""
    return keyed(tx).groupBy("id_user").agg(
        F.percentile_approx("amount", 0.5, accuracy).alias("amount_median_approx")
    )
