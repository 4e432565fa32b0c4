"""The trie of turns that conversations share from their start.

Requests that begin with the same turns can share their cached computation. A
node of the trie is a distinct sequence of first turns; its members are the
conversations that start with it.

Most nodes have one member, and all below such a node have the same one. A
count-min sketch over the digests of all prefixes finds them: where it
estimates one, that is exact, so the rest of the conversation is known without
comparing it. Only prefixes that may be shared are grouped. The sketch never
estimates too low, so a crowded sketch costs time but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.words import stored

# The sketch has two rows of one bit a cell ("seen twice"), 16 cells a prefix. It is sent to every task, so its size is bound: 2 x 32 MB.
CELLS_PER_PREFIX = 16
LEAST_CELLS, MOST_CELLS = 1 << 18, 1 << 28
CELLS_PER_BITMAP = 1 << 15
IDS_PER_CHUNK_BITS = 12


def gather_turns(rows: DataFrame) -> DataFrame:
    """``conv_id, turns``: the (role, text) of each conversation's rows by ``turn``, null first.

    Null roles and texts become empty. Rows with the same turn are ordered by role and text.
    """
    filled = lambda name: F.coalesce(name, F.lit("")).alias(name)
    ordered = F.sort_array(F.collect_list(F.struct("turn", filled("role"), filled("text"))))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _chained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of every prefix of every conversation, as two integers, and the words of its last text."""
    for batch in batches:
        out = []
        for roles, texts in zip(batch["roles"], batch["texts"]):
            digest, prefixes, words = b"", [], []
            for role, text in zip(roles, texts):
                role, text = ((x or "").encode("utf-8", "surrogatepass") for x in (role, text))
                digest = xxhash.xxh3_128_digest(b"%s%d:%s%s" % (digest, len(role), role, text))
                prefixes.append(digest)
                words.append(len(text.split()))
            out.append((*np.frombuffer(b"".join(prefixes), np.int64).reshape(-1, 2).T, words))
        yield pd.DataFrame({"conv_id": batch["conv_id"], **{c: [row[i] for row in out] for i, c in enumerate(("a", "b", "words"))}})


def _seen_twice(chains: DataFrame) -> tuple[int, np.ndarray]:
    """The cells of a row, and for both rows the bits of the cells that two prefixes or more fall into."""
    prefixes = chains.agg(F.sum(F.size("a"))).first()[0] or 0
    cells = min(MOST_CELLS, max(LEAST_CELLS, 1 << (CELLS_PER_PREFIX * prefixes).bit_length()))
    cell = lambda row, half: F.struct(F.lit(row).alias("row"), F.pmod(half, F.lit(cells)).alias("cell"))
    counted = (chains.select(F.explode(F.arrays_zip("a", "b")).alias("p"))
               .select(F.explode(F.array(cell(0, F.col("p.a")), cell(1, F.col("p.b")))).alias("c"))
               .groupBy("c.row", "c.cell").agg(F.count("*").alias("n")).where("n > 1"))
    bitmaps = counted.groupBy("row", F.expr(f"cell div {CELLS_PER_BITMAP}").alias("part")).agg(
        F.bitmap_construct_agg(F.col("cell") % CELLS_PER_BITMAP).alias("bits"))
    sketch = np.zeros((2, cells // CELLS_PER_BITMAP, CELLS_PER_BITMAP // 8), np.uint8)
    for row, part, bits in bitmaps.toLocalIterator():
        sketch[row, part] = np.frombuffer(bits, np.uint8)
    return cells, sketch.reshape(2, -1)


def _screened(batches: Iterator[pd.DataFrame], cells: int, sketch) -> Iterator[pd.DataFrame]:
    """Count each conversation's first prefixes that others may share."""
    bits = sketch.value
    for batch in batches:
        shared = []
        for halves in zip(batch["a"], batch["b"]):
            at = [half % cells for half in halves]
            often = [(bits[row, cell >> 3] >> (cell & 7)) & 1 for row, cell in enumerate(at)]
            alone = np.flatnonzero((often[0] & often[1]) == 0)
            shared.append(alone[0] if len(alone) else len(at[0]))
        yield pd.DataFrame({"conv_id": batch["conv_id"], "shared": shared})


def _summed_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each conversation adds to the prefixes that it starts with.

    Every node counts through its smallest member only, so the copies of a
    conversation add nothing.
    """
    for batch in batches:
        out = []
        for a, b, words, shared, own in zip(*(batch[c] for c in ("a", "b", "words", "shared", "own"))):
            own = [] if own is None else list(own)
            first = own[0]["depth"] if own else shared + 1
            ends = len(words) > shared or bool(own) and own[-1]["longest"] == len(words)
            saved, sums = 0, []
            for depth in range(shared, -1, -1):
                if depth >= max(first, 1):
                    saved += (own[depth - first]["n"] - 1) * int(words[depth - 1])
                sums.append((depth, saved))
            for depth, saved in sums:
                child = first <= depth + 1 <= len(words)
                if saved or ends or child:
                    key = (a[depth - 1], b[depth - 1]) if depth else (0, 0)
                    out.append((*key, saved, int(ends), int(child)))
        yield pd.DataFrame(out, columns=["a", "b", "saved_tokens", "n_leaves", "n_children"])


def _digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each prefix's chunks of ids, which come in order; one chunk at a time is in memory."""
    key, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
            if (a, b) == key:
                digest.update(b",")
            else:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (a, b), sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
    if key:
        yield pd.DataFrame([(*key, digest.hexdigest())], columns=["a", "b", "ends_sha256"])


def _prefix(depth: Column) -> Column:
    """The digest of the first ``depth`` turns; that of none is (0, 0)."""
    at = lambda half: F.when(depth > 0, F.get(half, depth - 1)).otherwise(F.lit(0))
    return F.struct(at("a").cast("long").alias("a"), at("b").cast("long").alias("b"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns among ``conv_id, turns`` (an array of role and text).

    ``conv_id`` and ``depth`` name a node: its smallest member and its number of
    turns. ``parent_conv_id`` is the parent's smallest member (null for the root,
    which has no turns), ``n_convs`` its members, ``n_children`` its children and
    ``n_leaves`` the nodes without children from it downwards. ``saved_tokens``
    is what a cache of prefixes saves there: the words of each node's last text
    for every member but one. ``ends_sha256`` is the SHA-256 of the ids, in
    order and joined by commas, of the members that end at the node.

    A conversation, like a document, is handled in one piece. Ids are integers;
    conversations without one are left out, and an id given twice counts once,
    with the first of its conversations by digest. Null turns count as none,
    null roles and texts as empty. Without conversations there is no root.
    """
    spark = conversations.sparkSession
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.coalesce(F.col("turns")["role"], F.array()).alias("roles"),
        F.coalesce(F.col("turns")["text"], F.array()).alias("texts"))
    chains = stored(turns.mapInPandas(_chained, "conv_id long, a array<long>, b array<long>, words array<long>")
                    .groupBy("conv_id").agg(F.min(F.struct("a", "b", "words")).alias("chain"))
                    .select("conv_id", "chain.*"), "trie-chains")
    cells, bits = _seen_twice(chains)
    sketch = spark.sparkContext.broadcast(bits)
    screened = stored(chains.select("conv_id", "a", "b").mapInPandas(
        lambda it: _screened(it, cells, sketch), "conv_id long, shared int").withColumnRenamed("conv_id", "of")
        .join(chains, F.col("of") == F.col("conv_id")).drop("of"), "trie-screened")

    visits = screened.select("conv_id", F.size("a").alias("length"), "a", "b", "words",
                             F.explode(F.sequence(F.lit(0), F.col("shared"))).alias("depth"))
    nodes = stored(visits.select("conv_id", "length", "depth", _prefix(F.col("depth")).alias("p"))
                   .groupBy("p.a", "p.b").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
                                              F.count("*").alias("n"), F.max("length").alias("longest")), "trie-shared")
    own = nodes.groupBy(F.col("conv_id").alias("of")).agg(
        F.sort_array(F.collect_list(F.struct("depth", "n", "longest"))).alias("own"))
    first = F.coalesce(F.col("own")[0]["depth"], F.col("shared") + 1)
    members = stored(screened.join(own, F.col("conv_id") == F.col("of"), "left").drop("of")
                     .withColumn("first", first).where("first <= size(a) or own is not null"), "trie-members")
    sums = stored(members.select("a", "b", "words", "shared", "own").mapInPandas(
        _summed_up, "a long, b long, saved_tokens long, n_leaves long, n_children long")
        .groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("saved_tokens", "n_leaves", "n_children")]), "trie-sums")

    # A node's parent has the same smallest member, but for the first node that a conversation is the smallest of.
    joints = stored(members.where("first > 0").select(F.col("conv_id").alias("of"), _prefix(F.col("first") - 1).alias("p"))
                    .select("of", F.col("p.a").alias("pa"), F.col("p.b").alias("pb")), "trie-joints")
    parents = stored(joints.join(nodes.select("a", "b", F.col("conv_id").alias("parent")),
                                 (F.col("pa") == F.col("a")) & (F.col("pb") == F.col("b"))).select("of", "parent"), "trie-parents")
    placed = stored(members.select("conv_id", "first", "shared", F.size("a").alias("length"))
                    .join(parents, F.col("conv_id") == F.col("of"), "left").drop("of"), "trie-placed")
    parent = F.when(F.col("depth") == F.col("first"), F.col("parent")).otherwise(F.col("conv_id"))

    chunks = (screened.where("shared = size(a)").select("conv_id", _prefix(F.col("shared")).alias("p"))
              .groupBy("p.a", "p.b", F.shiftright("conv_id", IDS_PER_CHUNK_BITS).alias("chunk"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    ends = stored(chunks.repartition("a", "b").sortWithinPartitions("a", "b", "chunk").select("a", "b", "ids")
                  .mapInPandas(_digested, "a long, b long, ends_sha256 string"), "trie-ends")

    shared_nodes = (nodes.drop("longest").join(sums, ["a", "b"], "left").join(ends, ["a", "b"], "left")
                    .join(placed.select(F.col("conv_id").alias("of"), "first", "parent"), F.col("conv_id") == F.col("of"))
                    .select("conv_id", F.col("depth").cast("long"), parent.alias("parent_conv_id"), F.col("n").alias("n_convs"),
                            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")],
                            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
    last = F.col("depth") == F.col("length")
    tails = (placed.where("length > shared")
             .withColumn("depth", F.explode(F.sequence(F.col("shared") + 1, F.col("length"))))
             .select("conv_id", F.col("depth").cast("long"), parent, F.lit(1).cast("long"),
                     F.when(last, 0).otherwise(1).cast("long"), F.lit(1).cast("long"), F.lit(0).cast("long"),
                     F.sha2(F.when(last, F.col("conv_id").cast("string")).otherwise(""), 256)))
    return shared_nodes.unionAll(tails)
