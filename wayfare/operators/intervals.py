"""Intervals of days per key: merging near ones, and finding days that several hold.

Both reduce a key's rows to one per day before they look at neighbours, so a key
with millions of rows costs no more than the days of the calendar, and rows are
never paired with each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_near(items: DataFrame, key: str, start: str, end: str, gap: int, totals: Sequence[str] = ()) -> DataFrame:
    """Merge each key's items that lie at most ``gap`` days after the latest end before them.

    Returns ``key``, the first ``start`` and latest ``end`` of every merged run,
    and the sums of the ``totals`` columns. Items need a key, a start and an end.
    """
    sums = [F.sum(c).alias(c) for c in totals]
    days = items.groupBy(key, start).agg(F.max(end).alias(end), *sums)
    by_start = Window.partitionBy(key).orderBy(start)
    latest = F.max(end).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = latest.isNull() | (F.datediff(start, latest) > gap)
    return (days.withColumn("__opens", opens.cast("int")).withColumn("__run", F.sum("__opens").over(by_start))
            .groupBy(key, "__run").agg(F.min(start).alias(start), F.max(end).alias(end), *sums).drop("__run"))


def contested_days(items: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Where items of a key hold the same days; an item holds ``start`` up to the day before ``end``.

    A sweep over the days on which items start and end: one row per key and such
    day, with ``before``, the key's contested days until then, and ``next``, the
    first contested day from then on.
    """
    edge = lambda day, change: F.struct(F.col(day).alias("day"), F.lit(change).alias("change"))
    edges = (items.select(key, F.explode(F.array(edge(start, 1), edge(end, -1))).alias("e"))
             .groupBy(key, "e.day").agg(F.sum("e.change").alias("change")))
    by_day = Window.partitionBy(key).orderBy("day")
    contested = F.col("held") > 1
    return (edges.withColumn("held", F.sum("change").over(by_day))
            .withColumn("days", F.when(contested, F.datediff(F.lead("day").over(by_day), "day")).otherwise(0))
            .select(key, "day", (F.sum("days").over(by_day) - F.col("days")).alias("before"),
                    F.min(F.when(contested, F.col("day"))).over(
                        by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("next")))
