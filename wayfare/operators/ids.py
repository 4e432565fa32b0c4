"""Gap-free ids 1..n in a declared order, computed in parallel.

A global ``row_number()`` runs in one task and ``monotonically_increasing_id``
leaves gaps, so neither scales to a large table. Here Spark deals the rows out
by ranges of their order key and sorts each range. A reliable ``checkpoint()``
then fixes every row's partition and place, also if an executor is lost, and the
numbers of rows before each partition (one number per partition) close the gaps.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.session import pinned

ColumnLike = str | Column

_KEY = "__order_key"
_PLACE = "__place"
# monotonically_increasing_id() keeps a row's number within its partition in so many low bits.
_PLACE_BITS = 33
# Sampled values from which head_rows guesses where the first rows end.
_SAMPLED = 5000


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_key(order_by: Sequence[ColumnLike]) -> Column:
    """A struct that sorts ascending with nulls last on every part."""
    parts = []
    for i, c in enumerate(order_by):
        c = _col(c)
        parts.append(c.isNull().alias(f"n{i}"))
        parts.append(c.alias(f"v{i}"))
    return F.struct(*parts)


def dense_ids(df: DataFrame, order_by: Sequence[ColumnLike], id_col: str = "dense_id", offset: int = 0,
              partitions: int | None = None, with_count: bool = False):
    """Add ``id_col`` numbering the rows ``offset + 1 .. offset + n``.

    Rows are numbered in ascending ``order_by`` order with nulls last; rows
    equal on every order column take consecutive ids in an unspecified order.
    An xxhash64 of the whole row breaks such ties when the rows are dealt out, so
    a key shared by a large share of the rows is still split over many tasks.
    Returns the DataFrame, or ``(DataFrame, n)`` when ``with_count`` is set.
    ``partitions`` defaults to what Spark finds fit for the size of the data.
    """
    tiebreak = F.xxhash64(*[F.col(c) for c in df.columns])
    keyed = df.withColumn(_KEY, F.struct(order_key(order_by).alias("k"), tiebreak.alias("t")))
    dealt = keyed.repartitionByRange(*filter(None, [partitions]), F.col(_KEY))
    fixed = pinned(dealt.sortWithinPartitions(_KEY).drop(_KEY)).withColumn(_PLACE, F.monotonically_increasing_id())
    part = F.shiftright(_PLACE, _PLACE_BITS).cast("int")
    counts = dict(fixed.groupBy(part).count().collect())
    before = list(accumulate((counts.get(p, 0) for p in range(max(counts, default=0) + 1)), initial=offset))
    place = F.col(_PLACE).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    out = fixed.withColumn(id_col, F.get(F.lit(before).cast("array<bigint>"), part) + place + 1).drop(_PLACE)
    return (out, before[-1] - offset) if with_count else out


def ranked(df: DataFrame, order_by: Sequence[ColumnLike], rank_col: str = "rank"):
    """``(df with rank 1..n, n)``: the parent side of a keyed random draw."""
    return dense_ids(df, order_by, id_col=rank_col, with_count=True)


def serial_ids(
    batch: DataFrame,
    stored_max: int | None,
    order_by: Sequence[ColumnLike],
    id_col: str = "id",
) -> DataFrame:
    """Number rows arriving without ids after the largest stored id.

    The stored maximum is one number from an aggregate; the new ids are
    ``max + 1 .. max + k`` without gaps, in ``order_by`` order.
    """
    return dense_ids(batch, order_by, id_col=id_col, offset=int(stored_max or 0))


def head_rows(df: DataFrame, n: int, order_by: Sequence[ColumnLike],
              id_col: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered 1..n as ``id_col``.

    A sample of the first order column gives a bound that somewhat more than n
    rows meet, so that only these are dealt out and numbered. Should they be
    fewer after all, the whole table is numbered.
    """
    total, first = df.count(), _col(order_by[0])
    if n < total:
        sample = sorted(r[0] for r in df.select(first).sample(min(1.0, _SAMPLED / total), seed=7).collect() if r[0] is not None)
        at = math.ceil(len(sample) * n / total * 1.05) + 50
        if at < len(sample):
            numbered, found = dense_ids(df.where(first <= F.lit(sample[at])), order_by, id_col=id_col, with_count=True)
            if found >= n:
                return numbered.where(F.col(id_col) <= F.lit(n))
    return dense_ids(df, order_by, id_col=id_col).where(F.col(id_col) <= F.lit(n))
