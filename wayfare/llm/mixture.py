"""Mix sources to target weights by repeating or leaving out whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.llm.words import WHITE_SPACE, stored

RANGES = 4096  # parts of the order in which a source's documents are taken


def source_targets(sizes: DataFrame, weights: list[float], budget_share: float,
                   max_epochs: float) -> DataFrame:
    """How much of each source the mix takes, from ``source, source_size``.

    Sources in order of their names, null last, get ``weights`` in turn. They
    share ``budget_share`` of the total size by weight; a source stops at
    ``max_epochs`` times its size and the rest share what it leaves. The
    sources that stop are those with the least capacity per weight, so with
    sources in that order running sums give the final share per weight at once,
    without repeating the redistribution.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int") + 1)
    df = sizes.withColumn("weight", weight).withColumn("capacity", max_epochs * F.col("source_size"))
    filling = Window.orderBy(F.col("capacity") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = (budget_share * F.sum("source_size").over(everything)
            - F.coalesce(F.sum("capacity").over(before), F.lit(0.0)))
    share = df.withColumn("level", left / F.sum("weight").over(onward))
    # The first source that is not filled sets the level for it and all after it.
    open_level = F.max(F.when(F.col("capacity") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    target = F.least("capacity", F.coalesce(F.col("weight") * open_level, F.col("capacity")))
    return share.select("source", "source_size", target.alias("target"))


def _placed(order: Column) -> list[Column]:
    """A document's place in its source's seeded order, and the part of the order it lies in."""
    return [order.alias("order"), F.pmod(F.shiftrightunsigned(order, 40), F.lit(RANGES)).alias("range")]


def _copies() -> Column:
    """How often a placed document is taken by its source's plan."""
    again = F.coalesce((F.col("range") < F.col("last_range"))
                       | ((F.col("range") == F.col("last_range")) & (F.col("order") <= F.col("last_order"))),
                       F.lit(False))
    return F.col("whole") + again.cast("long")


def plan_mixture(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 source_column: str = "source", *, weights: list[float] = (5, 2, 1),
                 budget_share: float = 1.5, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """Decide how often the mix takes every document.

    Sizes are words. A source with a target of 1.3 times its size gives every
    document once, and 0.3 of its words a second time: its documents stand in a
    seeded random order, and those before the mark at 0.3 of its size are
    repeated. Only the documents around the mark are ever sorted, so one huge
    source is no burden, and the total misses the target by at most half a
    document.

    Returns ``doc_id, source, size, source_size, target, copies, taken``, one
    row per input row; ``taken`` is ``copies`` times ``size``. Null texts have
    size 0; null sources form one source; repeated rows and rows without an id
    are taken alike; an empty table gives an empty result. The same seed and
    rows always give the same mix.
    """
    sized, plan = _plan(docs, id_column, text_column, source_column, weights, budget_share, max_epochs, seed)
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "size", "source_size", "target", _copies().alias("copies"),
                    (_copies() * F.col("size")).alias("taken")))


def take_mixture(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 source_column: str = "source", *, weights: list[float] = (5, 2, 1),
                 budget_share: float = 1.5, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as often as ``plan_mixture`` takes them.

    Each row needs only its source's plan, so no text is shuffled.
    """
    _, plan = _plan(docs, id_column, text_column, source_column, weights, budget_share, max_epochs, seed)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(source_column).alias("source"),
                       *_placed(F.xxhash64(F.lit(seed), F.col(id_column))))
    taken = rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), _copies().cast("int")))).select("row.*")


def _plan(docs: DataFrame, id_column: str, text_column: str, source_column: str, weights: list[float],
          budget_share: float, max_epochs: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """Sized and placed documents, and for every source the whole copies and the last repeated place."""
    size = F.length(F.regexp_replace(F.regexp_replace(
        F.coalesce(F.col(text_column), F.lit("")), r"[^\x20\x09-\x0D]+", "x"), WHITE_SPACE, ""))
    order = F.xxhash64(F.lit(seed), F.col(id_column))
    sized = stored(docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                               size.cast("long").alias("size"), *_placed(order)),
                   "mixture-sizes")
    totals = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(totals.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                             list(weights), budget_share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(targets.withColumn("whole", F.floor(epochs).cast("long"))
                     .withColumn("mark", (epochs - F.floor(epochs)) * F.col("source_size")), "mixture-targets")

    named = targets.select(F.col("source").alias("of"), "mark")
    reached = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    marked = (totals.withColumn("start", F.coalesce(F.sum("range_size").over(reached), F.lit(0)))
              .join(named, F.col("source").eqNullSafe(F.col("of")))
              .where((F.col("start") < F.col("mark"))
                     & (F.col("start") + F.col("range_size") >= F.col("mark")))
              .select("of", F.col("range").alias("marked_range"), "start", "mark"))
    within = Window.partitionBy("source").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    last = (sized.join(marked, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("marked_range")))
            .withColumn("again", middle <= F.col("mark"))
            .groupBy("source", "range").agg(F.max(F.when(F.col("again"), F.col("order"))).alias("last_order"))
            .select("source", F.col("range").alias("last_range"), "last_order"))
    plan = stored(targets.alias("t").join(last.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left")
                  .select(F.col("t.source").alias("of"), "source_size", "target", "whole", "last_range",
                          "last_order"), "mixture-plan")
    return sized, plan
