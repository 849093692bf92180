"""Time-ordered operators over each user's attempts.

A user can hold a large share of all rows, many at the same instant. So the rows of all
users are put into one order, by user, time and load number, and cut into ranges
(``timelines``).

Trailing frames need no range of their own: every attempt also enters the order a second
time for each width, as a copy at the moment when it leaves the frame. The sum of a frame
is the sum of the attempts so far less that of the copies so far. All copies of a user
come before the next user, so the difference starts at zero again for each user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions import epoch_micros
from riskframe.functions.timestamps import MICROS_PER_DAY, MICROS_PER_SECOND
from riskframe.operators.timelines import in_ranges, scan
from riskframe.session import materialize

ROLLING_DAYS = {"1d": 1, "7d": 7, "30d": 30}
ROW_KEYS = ["tx_seq", "id_user", "timestamp_tr", "amount"]

# The common order. A copy leaves the frame before an attempt at the same instant enters.
ORDER = ["id_user", "at", "kind", "tx_seq"]
COPY, ATTEMPT = 0, 1


def _timed(tx: DataFrame) -> DataFrame:
    """Attempts with a user and a time."""
    return tx.where(F.col("id_user").isNotNull() & F.col("timestamp_tr").isNotNull())


def _untimed(tx: DataFrame) -> DataFrame:
    """Attempts without a user or a time: they belong to no frame."""
    return tx.where(F.col("id_user").isNull() | F.col("timestamp_tr").isNull())


def attempts_in_ranges(rows: DataFrame) -> DataFrame:
    """Rows that all have a user and a time, ready for running sums and previous values."""
    placed = rows.withColumns({"at": epoch_micros("timestamp_tr"), "kind": F.lit(ATTEMPT)})
    return in_ranges(placed, ORDER, "ordered-attempts")


def with_previous(placed: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``placed`` with ``columns`` (source to new name) of the same user's row before."""
    own = placed.withColumn("_own", F.struct("id_user", *columns))
    linked = scan(own, ORDER, latest={"_own": "_before"})
    same = F.col("_before.id_user") == F.col("id_user")
    found = {name: F.when(same, F.col("_before")[c]) for c, name in columns.items()}
    return linked.withColumns(found).drop("_own", "_before")


def min_gap(tx: DataFrame) -> DataFrame:
    """Smallest gap in seconds between consecutive timed attempts per user.

    Users with fewer than two timed attempts get null. Attempts are first counted per
    instant; gaps are taken within each day of a user, and then between the last instant of
    a day and the first of the next. So no task gets all attempts of a user.
    """
    day = F.floor(F.col("at") / MICROS_PER_DAY)
    instants = _timed(tx).groupBy("id_user", epoch_micros("timestamp_tr").alias("at")).count()
    instants = instants.withColumn("day", day)
    before = F.lag("at").over(Window.partitionBy("id_user", "day").orderBy("at"))
    gap = F.when(F.col("count") > 1, 0).otherwise(F.col("at") - before)
    days = instants.withColumn("gap", gap).groupBy("id_user", "day").agg(
        F.min("gap").alias("gap"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    since = F.col("first") - F.lag("last").over(Window.partitionBy("id_user").orderBy("day"))
    seconds = F.min(F.least("gap", "since")) / F.lit(float(MICROS_PER_SECOND))
    return days.withColumn("since", since).groupBy("id_user").agg(seconds.alias("min_time_between_tx"))


def _rolling_timed(
    tx: DataFrame, windows: dict[str, int] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Rolling counts and means of the attempts that have a user and a time, in ranges."""
    windows = windows or ROLLING_DAYS
    # Decimals add up to the same sum in any order, and subtract to exactly zero.
    amount = F.coalesce(F.col("amount").try_cast("decimal(28,10)"), F.lit(0).cast("decimal(28,10)"))
    counted = F.col("amount").isNotNull().cast("long")

    def event(days: int, kind: int, changed: list[str]) -> Column:
        sign = 1 if kind == ATTEMPT else -1
        return F.struct(
            (epoch_micros("timestamp_tr") + F.lit(days * MICROS_PER_DAY)).alias("at"),
            F.lit(kind).alias("kind"),
            *((counted * sign if w in changed else F.lit(0).cast("long")).alias(f"count_{w}") for w in windows),
            *(F.when(F.lit(w in changed), amount * sign).alias(f"sum_{w}") for w in windows),
        )

    events = [event(0, ATTEMPT, list(windows))] + [event(days, COPY, [w]) for w, days in windows.items()]
    placed = in_ranges(_timed(tx).select(*ROW_KEYS, *keep, F.inline(F.array(*events))), ORDER, "ordered-attempts")
    sums = {f"{kind}_{w}": f"{kind}_in_{w}" for w in windows for kind in ("count", "sum")}
    rolled = scan(placed, ORDER, sums).where(F.col("kind") == ATTEMPT)
    means = {
        f"avg_{w}": F.try_divide(F.col(f"sum_in_{w}").cast("double"), F.col(f"count_in_{w}")) for w in windows
    }
    return rolled.select(
        *ROW_KEYS, *keep, "part", "at", "kind",
        *(F.col(f"count_in_{w}").alias(f"cnt_{w}") for w in windows),
        *(mean.alias(name) for name, mean in means.items()),
    )


def _with_nulls(timed: DataFrame, tx: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add the attempts without a user or time, with null in every new column."""
    timed = timed.drop("part", "at", "kind")
    own = [*ROW_KEYS, *keep]
    extra = [f for f in timed.schema.fields if f.name not in own]
    untimed = _untimed(tx).select(*own, *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
    return timed.unionByName(untimed)


def rolling_amounts(
    tx: DataFrame, windows: dict[str, int] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Per attempt, the user's trailing count and mean of non-null amounts.

    For a row at time ``t`` the frame of width ``W`` holds the user's rows timed
    in ``(t - W, t]``, except rows at exactly ``t`` with a larger ``tx_seq``.
    Returns ``tx_seq, id_user, timestamp_tr, amount``, the columns ``keep`` of ``tx``, and
    ``cnt_<w>``, ``avg_<w>`` for every window (widths in days); rows without a user or time
    get nulls.
    """
    return _with_nulls(_rolling_timed(tx, windows, keep), tx, keep)


def rolling_with_previous(
    tx: DataFrame, previous: dict[str, str], windows: dict[str, int] | None = None
) -> DataFrame:
    """:func:`rolling_amounts` plus chosen columns of the user's preceding row."""
    # Written, since the previous row takes two passes.
    rolled = materialize(_rolling_timed(tx, windows), "rolling-amounts")
    return _with_nulls(with_previous(rolled, previous), tx)


def previous_values(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add ``columns`` (source -> new name) of the user's preceding row.

    The order is ``(time, tx_seq)``. Rows need ``tx_seq``, ``id_user`` and
    ``timestamp_tr``. The first row of a user, and rows without a user or
    time, get nulls; a value never comes from another user.
    """
    timed = with_previous(attempts_in_ranges(_timed(rows)), columns)
    without = _untimed(rows).select(
        *rows.columns,
        *[F.lit(None).cast(rows.schema[c].dataType).alias(name) for c, name in columns.items()],
    )
    return timed.select(*rows.columns, *columns.values()).unionByName(without)


def runs_of_attempts(rows: DataFrame, gap_seconds: float) -> DataFrame:
    """``rows`` with ``run``: attempts of a user at most ``gap_seconds`` apart share a number.

    All rows have a user and a time.
    """
    linked = with_previous(attempts_in_ranges(rows), {"at": "before"})
    gap = F.col("at") - F.col("before")
    starts = F.coalesce((gap > F.lit(int(gap_seconds * MICROS_PER_SECOND))).cast("long"), F.lit(1).cast("long"))
    placed = materialize(linked.withColumn("starts", starts), "run-starts")
    return scan(placed, ORDER, {"starts": "run"}).select(*rows.columns, "run")


def user_time_positions(tx: DataFrame) -> DataFrame:
    """``tx_seq, id_user, timestamp_tr`` and the 1-based position ``pos`` of each
    attempt within its user, by (time, tx_seq).

    Rows with a null time come after the timed ones in ``tx_seq`` order; rows
    with a null ``id_user`` form one group. A position is the row's place among all rows
    less the place at which its user starts.
    """
    rows = tx.select(
        "tx_seq",
        "id_user",
        "timestamp_tr",
        F.coalesce(epoch_micros("timestamp_tr"), F.lit(1 << 62)).alias("at"),
        F.lit(ATTEMPT).alias("kind"),
        F.lit(1).cast("long").alias("one"),
    )
    numbered = materialize(scan(in_ranges(rows, ORDER, "ordered-attempts"), ORDER, {"one": "place"}), "places")
    # Places of different users don't mix, so a user's start is needed once per range.
    spans = numbered.groupBy("part", "id_user").agg(F.min("place").alias("start"))
    first = spans.withColumn("start", F.min("start").over(Window.partitionBy("id_user")))
    first = first.select(F.col("part").alias("_part"), F.col("id_user").alias("_user"), "start")
    same = (F.col("part") == F.col("_part")) & F.col("id_user").eqNullSafe(F.col("_user"))
    position = F.col("place") - F.col("start") + 1
    return numbered.join(first, same).select("tx_seq", "id_user", "timestamp_tr", position.alias("pos"))
