"""Reproducible random draws for backfilling synthetic columns.

Every drawn value is a function of a seed, the column's name and the row's
key, hashed with xxhash64 on the executors. A value therefore does not change
when the job reruns, when its input is repartitioned, or when a lost task is
recomputed, and tables of any size can be filled in parallel.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.operators.ids import ranked


def _cols(keys):
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def draw_hash(seed: int, name: str, *keys) -> Column:
    """A 64-bit hash of (seed, name, keys)."""
    return F.xxhash64(F.lit(int(seed)), F.lit(name), *_cols(keys))


def draw_int(seed: int, name: str, lo: int, hi: int, *keys) -> Column:
    """Uniform whole number in ``lo..hi`` inclusive."""
    return (F.lit(lo) + F.pmod(draw_hash(seed, name, *keys), F.lit(hi - lo + 1))).cast("int")


def draw_long(seed: int, name: str, lo: int, hi, *keys) -> Column:
    """Uniform bigint in ``lo..hi`` inclusive; ``hi`` may be a column."""
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return (F.lit(lo) + F.pmod(draw_hash(seed, name, *keys), hi_c - F.lit(lo) + 1)).cast("bigint")


def draw_choice(seed: int, name: str, values: Sequence, *keys) -> Column:
    """Uniform pick from a list of literal values."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(draw_hash(seed, name, *keys), F.lit(len(values))) + 1).cast("int"))


def draw_amount(seed: int, name: str, lo: float, hi: float, *keys) -> Column:
    """Uniform amount in ``lo..hi`` rounded to cents, as decimal(10,2)."""
    lo_c, hi_c = round(lo * 100), round(hi * 100)
    cents = F.lit(lo_c) + F.pmod(draw_hash(seed, name, *keys), F.lit(hi_c - lo_c + 1))
    return (cents.cast("decimal(12,0)") / F.lit(100)).cast("decimal(10,2)")


def draw_date(seed: int, name: str, start: dt.date, end: dt.date, *keys) -> Column:
    """Uniform day in ``start..end`` inclusive."""
    days = (end - start).days + 1
    return F.date_add(F.lit(start), F.pmod(draw_hash(seed, name, *keys), F.lit(days)).cast("int"))


def draw_from_parent(
    child: DataFrame,
    parent: DataFrame,
    parent_col: str,
    out_col: str,
    seed: int,
    name: str,
    keys: Sequence[str],
) -> DataFrame:
    """Give each child row a parent key drawn uniformly with replacement.

    Parent keys are numbered 1..P with gap-free ids; each child draws a number
    and picks the parent key through an equi-join on it, so neither side
    has to fit in memory.
    """
    parents = parent.select(F.col(parent_col).alias(out_col)).where(F.col(out_col).isNotNull()).distinct()
    parents, p = ranked(parents, [out_col], rank_col="__draw")
    if p == 0:
        return child.withColumn(out_col, F.lit(None).cast("bigint"))
    drawn = child.withColumn("__draw", draw_long(seed, name, 1, p, *keys))
    return drawn.join(parents, "__draw", "left").drop("__draw")


def sample_distinct_positions(
    domain: DataFrame,
    value_col: str,
    seed: int,
    name: str,
    position_col: str = "position",
):
    """Shuffle a domain reproducibly: ``(domain with positions 1..D, D)``.

    Taking positions 1..n draws n values without replacement; position is the
    value's rank by (hash, value), a pure function of the seed and the value.
    """
    keyed = domain.select(value_col).distinct().withColumn("__h", draw_hash(seed, name, value_col))
    out, d = ranked(keyed, ["__h", value_col], rank_col=position_col)
    return out.drop("__h"), d


def day_domain(spark, start: dt.date, end: dt.date, col: str = "day") -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive, one row each."""
    days = (end - start).days
    return spark.range(0, days + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(col))
