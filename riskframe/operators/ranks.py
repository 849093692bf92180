"""Sums over all smaller values, without putting the values of a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.timelines import in_ranges, scan


def totals_below(
    rows: DataFrame, group: str, value: str, measures: list[str], buckets: int | None = None
) -> DataFrame:
    """``rows`` with ``below_<m>`` for each of ``measures``: its sum over the rows of the same
    ``group`` with a smaller ``value``; and ``all_<m>``, its sum over the group.

    A group's values are distinct, and there are few groups. The rows are computed once and put
    into one order by group and value, in which sums run over all groups. What the groups before
    add up to is then taken off. The order is cut into ``buckets`` ranges, or as many as Spark
    finds fit.
    """
    order = [group, value]
    placed = in_ranges(rows, order, "ordered-values", buckets)
    running = scan(placed, order, {m: f"upto_{m}" for m in measures})
    totals = placed.groupBy(group).agg(*(F.sum(m).alias(f"all_{m}") for m in measures))
    # One row per group, so neither this window nor the broadcast grows with the rows.
    earlier = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    before = {f"before_{m}": F.coalesce(F.sum(f"all_{m}").over(earlier), F.lit(0)) for m in measures}
    joined = running.join(F.broadcast(totals.withColumns(before)), group)
    below = ((F.col(f"upto_{m}") - F.col(m) - F.col(f"before_{m}")).alias(f"below_{m}") for m in measures)
    return joined.select(*rows.columns, *below, *(f"all_{m}" for m in measures))
