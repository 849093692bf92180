"""Running sums and latest values over rows in one common order.

A window partitioned by a key sends all rows of that key to one task, and a busy user or a
widely shared card can hold a large share of all rows. Here the rows of all keys are put into
one order and cut into ranges of about equal size, so that a busy key spans several. Sums run
inside each range, and a summary with one row per range carries on what the ranges before it
add up to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import materialize


def in_ranges(
    rows: DataFrame, order: list[str], name: str = "ordered-rows", ranges: int | None = None
) -> DataFrame:
    """``rows`` written in ranges of ``order``, at most ``ranges`` if given, with the range as ``part``."""
    dealt = rows.repartitionByRange(ranges, *order) if ranges else rows.repartitionByRange(*order)
    placed = dealt.withColumn("part", F.spark_partition_id())
    return materialize(placed, name)


def scan(
    placed: DataFrame,
    order: list[str],
    sums: dict[str, str] | None = None,
    latest: dict[str, str] | None = None,
) -> DataFrame:
    """``placed`` with running values over all rows in ``order``, whatever their key.

    ``sums`` maps columns to the names of their sums up to and with each row, in which nulls
    count as zero. ``latest`` maps columns to the names of their last value before each row that isn't null.
    """
    sums, latest = sums or {}, latest or {}
    inner = Window.partitionBy("part").orderBy(*order)
    so_far = inner.rowsBetween(Window.unboundedPreceding, 0)
    before = inner.rowsBetween(Window.unboundedPreceding, -1)
    running = placed.withColumns(
        {name: F.sum(c).over(so_far) for c, name in sums.items()}
        | {name: F.last(c, ignorenulls=True).over(before) for c, name in latest.items()}
    )
    totals = placed.groupBy("part").agg(
        *(F.sum(c).alias(f"_{name}") for c, name in sums.items()),
        *(F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*order))).alias(f"_{name}") for c, name in latest.items()),
    )
    # One row per range, so neither this window nor the broadcast grows with the rows.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        "part",
        *(F.sum(f"_{name}").over(earlier).alias(f"_{name}") for name in sums.values()),
        *(F.last(f"_{name}", ignorenulls=True).over(earlier).alias(f"_{name}") for name in latest.values()),
    )
    joined = running.join(F.broadcast(carried), "part")
    # A sum is null as long as a range has only held nulls.
    whole = {name: F.coalesce(name, F.lit(0)) + F.coalesce(f"_{name}", F.lit(0)) for name in sums.values()}
    whole |= {name: F.coalesce(name, f"_{name}") for name in latest.values()}
    return joined.withColumns(whole).drop(*(f"_{name}" for name in whole))
