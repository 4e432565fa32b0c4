"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves, grouped (by language, say) and ordered by id within their
group. Every eight consecutive nodes become their common digest until one is
left for each group, and the groups' digests are joined in the same way. A row
and its proof then show whether the row is the one that the manifest was made of.

Where a row stands in its group comes from bitmaps of the ids. They are kept as
64-bit words without the empty ones; a directory counts the bits before each
word, so the rank of an id is that count and the lower bits of its own word. No
row is sorted. Each level of a tree is then an aggregation by node, with one
slot for each child.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.llm.words import stored
from wayfare.operators.ids import dense_ids

FAN_OUT = 8
# Bits of an id that each level of the directory above the 64-bit words covers. The rest is the top level.
DIRECTORY_BITS = [6, 18, 18]


def leaf_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values, each as its length in UTF-8 bytes, a colon and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` gives with the neighbours that its proof lists."""
    return F.aggregate(proof, leaf, lambda digest, run: F.sha2(F.concat(run["left"], digest, run["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all neighbours' digests in a proof, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["left"], run["right"])), ""), 256)


def _bits_before(nodes: DataFrame, bits: Sequence[int]) -> DataFrame:
    """``group, node, before, total``: the ids in a group's lesser nodes, and in the whole group.

    Nodes are counted within their parent and the parents likewise, so no
    window holds more than the nodes of one parent.
    """
    if not bits:
        everything = Window.partitionBy("group")
        return nodes.select("group", "node", (F.sum("n").over(everything.orderBy("node")) - F.col("n")).alias("before"),
                            F.sum("n").over(everything).alias("total"))
    nodes = nodes.withColumn("parent", F.shiftright("node", bits[0]))
    parents = stored(nodes.groupBy("group", F.col("parent").alias("node")).agg(F.sum("n").alias("n")), "manifest-directory")
    above = _bits_before(parents, bits[1:]).select(
        F.col("group").alias("of_group"), F.col("node").alias("of_node"), F.col("before").alias("earlier"), "total")
    within = nodes.withColumn("inside", F.sum("n").over(Window.partitionBy("group", "parent").orderBy("node")) - F.col("n"))
    return within.join(above, (F.col("group") == F.col("of_group")) & (F.col("parent") == F.col("of_node"))).select(
        "group", "node", (F.col("earlier") + F.col("inside")).alias("before"), "total")


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` (``group, id, ...``) with ``at``, their id's place in the group from 0, and ``width``, the ids there."""
    bit = F.col("id").bitwiseAND(F.lit(63)).cast("int")
    words = stored(rows.groupBy("group", F.shiftright("id", 6).alias("node"))
                   .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")), "manifest-bitmaps")
    counted = _bits_before(words.withColumn("n", F.bit_count("bits").cast("long")).drop("bits"), DIRECTORY_BITS)
    directory = stored(words.join(counted, ["group", "node"]).withColumnsRenamed(
        {"group": "of_group", "node": "word"}), "manifest-ranks")
    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))
    return (rows.join(directory, (F.col("group") == F.col("of_group")) & (F.shiftright("id", 6) == F.col("word")))
            .withColumn("at", F.col("before") + F.bit_count(F.col("bits").bitwiseAND(lower)))
            .withColumnRenamed("total", "width").drop("of_group", "word", "bits", "before"))


def _tree(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join the nodes of every group (``group, at, width, digest``) level by level.

    Returns ``group, root``, and for every run of eight nodes of the lowest
    level ``group, run, slots, above``: their digests, and the neighbours that
    lead from the run's own digest to the root. Where a place has different
    digests, the least of them counts. Groups of one node have no run.
    """
    slot = F.col("at") % FAN_OUT
    roots = nodes.where("width = 1").groupBy("group").agg(F.min("digest").alias("root"))
    levels, widest = [], nodes.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        runs = nodes.where("width > 1").groupBy("group", "width", F.expr(f"at div {FAN_OUT}").alias("run")).agg(
            F.array_compact(F.array(*[F.min(F.when(slot == i, F.col("digest"))) for i in range(FAN_OUT)])).alias("slots"))
        levels.append(stored(runs.withColumn("digest", F.sha2(F.array_join("slots", ""), 256)), "manifest-level"))
        nodes = levels[-1].select("group", F.col("run").alias("at"), "digest",
                                  F.ceil(F.col("width") / FAN_OUT).alias("width"))
        roots = roots.unionAll(nodes.where("width = 1").select("group", F.col("digest").alias("root")))
        widest = -(-widest // FAN_OUT)

    above = nodes.select("group", F.col("at").alias("run"), F.array().cast("array<string>").alias("slots"),
                         F.array().cast(PROOF_TYPE).alias("above")).limit(0)
    for level in reversed(levels):
        upper = above.select(F.col("group").alias("of_group"), F.col("run").alias("of_run"),
                             F.col("slots").alias("beside"), F.col("above").alias("higher"))
        place = F.col("run") % FAN_OUT
        above = level.join(upper, (F.col("group") == F.col("of_group"))
                           & (F.expr(f"run div {FAN_OUT}") == F.col("of_run")), "left").select(
            "group", "run", "slots", _proof(F.col("beside"), place, F.col("higher")).alias("above"))
    return roots, above


PROOF_TYPE = "array<struct<left:string,right:string>>"


def _proof(slots: Column, place: Column, above: Column) -> Column:
    """The neighbours of a place in its run, then those above; none where there is no run."""
    place = place.cast("int")
    sides = F.struct(F.array_join(F.slice(slots, F.lit(1), place), "").alias("left"),
                     F.array_join(F.slice(slots, place + 2, F.lit(FAN_OUT)), "").alias("right"))
    return F.when(slots.isNull(), F.array().cast(PROOF_TYPE)).otherwise(F.concat(F.array(sides), above))


def merkle_manifest(leaves: DataFrame, id_column: str = "doc_id", group_column: str = "lang",
                    leaf_column: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that have a leaf digest.

    ``subroot`` is the digest of the row's group, ``root`` that of all groups,
    ordered by name with null first. ``proof`` lists for each level up to the
    root the digests to the left and right of the row's own (see
    ``fold_proof``). Ids are integers, unique in their group. Equal rows with
    one id share a leaf; of different ones the least digest counts, so that the
    others don't fold to the root. Rows without an id are no part of the
    manifest and get nulls. An empty table gives an empty result.
    """
    name = F.col(group_column).cast("string")
    # Null comes before every other name, the empty one included.
    rows = stored(leaves.select(F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("group"),
                                F.col(id_column).cast("long").alias("id"), F.col(leaf_column).alias("digest"),
                                F.struct(*[F.col(c) for c in leaves.columns]).alias("row")), "manifest-leaves")
    placed = stored(_ranked(rows.where("id is not null")), "manifest-places")
    subroots, runs = _tree(placed.select("group", "at", "width", "digest"))
    subroots = stored(subroots, "manifest-subroots")

    ordered, groups = dense_ids(subroots, ["group"], id_col="place", with_count=True)
    ordered = stored(ordered, "manifest-groups")
    top, top_runs = _tree(ordered.select(F.lit("").alias("group"), (F.col("place") - 1).alias("at"),
                                         F.lit(groups).cast("long").alias("width"), F.col("root").alias("digest")))
    root = top.first()
    tops = stored(ordered.withColumnRenamed("root", "subroot")
                  .join(top_runs.drop("group"), F.expr(f"(place - 1) div {FAN_OUT}") == F.col("run"), "left")
                  .select(F.col("group").alias("of_group"), "subroot",
                          F.lit(root and root["root"]).cast("string").alias("root"),
                          _proof(F.col("slots"), (F.col("place") - 1) % FAN_OUT, F.col("above")).alias("last")), "manifest-tops")

    runs = stored(runs.withColumnRenamed("group", "run_group"), "manifest-proofs")
    proven = (placed.join(runs, (F.col("group") == F.col("run_group")) & (F.expr(f"at div {FAN_OUT}") == F.col("run")), "left")
              .join(tops, F.col("group") == F.col("of_group"))
              .select("row.*", "subroot", "root",
                      F.concat(_proof(F.col("slots"), F.col("at") % FAN_OUT, F.col("above")), "last").alias("proof")))
    unplaced = rows.where("id is null").select(
        "row.*", F.lit(None).cast("string"), F.lit(None).cast("string"), F.lit(None).cast(PROOF_TYPE))
    return proven.unionAll(unplaced)
