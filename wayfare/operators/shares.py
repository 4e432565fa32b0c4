"""Counts with their share of a group, and exclusive-combination shares."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_of_group(
    df: DataFrame,
    group: Sequence[str],
    part: Sequence[str],
    count_col: str = "count",
    share_col: str = "share",
) -> DataFrame:
    """Rows per (group, part) and their percentage of the group's rows.

    The window runs over the aggregated counts, one row per (group, part),
    never over the detail rows; a null value forms a group of its own.
    """
    counts = df.groupBy(*group, *part).agg(F.count(F.lit(1)).alias(count_col))
    total = F.sum(count_col).over(Window.partitionBy(*group))
    return counts.withColumn(share_col, F.col(count_col).cast("double") / total * 100)


def combination_mask(flags: Sequence[Column]) -> Column:
    """Bit mask of boolean flags: flag i contributes 2**i."""
    mask = F.lit(0)
    for i, f in enumerate(flags):
        mask = mask + F.when(f, F.lit(1 << i)).otherwise(F.lit(0))
    return mask


def combination_shares(
    flagged: DataFrame,
    mask_col: str,
    labels: Mapping[int, str],
    label_col: str,
    share_col: str,
) -> DataFrame:
    """Percentage of all rows whose mask equals each labelled combination.

    Rows with an unlabelled mask (such as 0) count only in the denominator.
    One ungrouped aggregate computes every share, then it is unpivoted; with
    no rows at all every share is null.
    """
    aggs = [F.count(F.lit(1)).alias("__total")]
    for mask, label in labels.items():
        aggs.append(F.count_if(F.col(mask_col) == F.lit(mask)).alias(f"__m{mask}"))
    one = flagged.agg(*aggs)
    pct = [F.try_divide(F.col(f"__m{m}").cast("double"), F.col("__total").cast("double")) * 100
           for m in labels]
    wide = one.select(*[p.alias(str(m)) for p, m in zip(pct, labels)])
    return wide.unpivot([], [str(m) for m in labels], "__mask", share_col).select(
        F.element_at(F.create_map(*[x for m, lab in labels.items()
                                    for x in (F.lit(str(m)), F.lit(lab))]),
                     F.col("__mask")).alias(label_col),
        share_col,
    )
