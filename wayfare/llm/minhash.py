"""Near-duplicate documents by SuperMinHash signatures, banding and verification.

SuperMinHash gives every element a random permutation of the signature's slots
and one random fraction per step: at step ``t`` the element offers ``t`` plus
its fraction to the next slot of its permutation, and a slot keeps the least
offer. Each slot still agrees between two sets with probability equal to their
Jaccard similarity, but the slots of one element are spread evenly, which lowers
the variance. Offers only grow from step to step, so a set is finished as soon
as all its slots are filled: after a step or two for ordinary texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.components import connected_components
from wayfare.llm.words import stored, with_keys_in

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
ELEMENTS_AT_ONCE = 1 << 17


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``size`` words.

    Words are separated by ASCII white space, with A-Z lower-cased. A text of
    fewer words is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = _mixed(total * GOLDEN + hashes[k:k + n])
    return np.unique(total)


def super_minhash(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """One row of ``slots`` values for each non-empty set of 64-bit hashes."""
    lengths = np.array([len(s) for s in sets])
    base = np.repeat(np.arange(len(sets)) * slots, lengths)
    element = np.concatenate(sets)
    out = np.full(len(sets) * slots, np.iinfo(np.int64).max)
    order = None
    for step in range(slots):
        bits = _mixed(element + np.array([step + 1], np.uint64) * GOLDEN)
        offer = (bits >> np.uint64(32)).astype(np.int64) + (step << 32)
        pick = step + (((bits & np.uint64(0xFFFFFFFF)) * np.uint64(slots - step)) >> np.uint64(32)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            rows = np.arange(len(element))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[rows, step]
        np.minimum.at(out, base + slot, offer)
        unfilled = (out.reshape(-1, slots) == np.iinfo(np.int64).max).any(axis=1)
        if not unfilled.any():
            break
        stay = unfilled[base // slots]
        if order is None:
            element, base, pick = element[stay], base[stay], pick[stay]
            order = np.tile(np.arange(slots, dtype=np.uint16), (len(element), 1))
            order[np.arange(len(element)), pick] = 0
        elif not stay.all():
            element, base, order = element[stay], base[stay], order[stay]
    return out.reshape(-1, slots)


def _band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal slots in the same band."""
    parts = signatures.astype(np.uint64).reshape(len(signatures), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(parts.shape[2]):
        keys = _mixed(keys * GOLDEN + parts[:, :, k])
    return keys.astype(np.int64)


def _signed(batches: Iterator[pd.DataFrame], shingle: int, bands: int, rows: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, sets, waiting = [], [], 0
        for doc, text in zip(batch["doc"], batch["text"]):
            ids.append(doc)
            sets.append(shingle_set(text, shingle))
            waiting += len(sets[-1])
            if waiting >= ELEMENTS_AT_ONCE:
                yield _signature_rows(ids, sets, bands, rows)
                ids, sets, waiting = [], [], 0
        if ids:
            yield _signature_rows(ids, sets, bands, rows)


def _signature_rows(ids: list, sets: list[np.ndarray], bands: int, rows: int) -> pd.DataFrame:
    keys = iter(())
    if full := [s for s in sets if len(s)]:
        keys = iter(_band_keys(super_minhash(full, bands * rows), bands))
    return pd.DataFrame({
        "doc": pd.Series(ids, dtype="Int64"), "n_shingles": [len(s) for s in sets],
        "set_key": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
        "buckets": [next(keys) if len(s) else None for s in sets]})


def _verified(batches: Iterator[pd.DataFrame], shingle: int, min_percent: int) -> Iterator[pd.DataFrame]:
    of = lru_cache(maxsize=32)(lambda text: shingle_set(text, shingle))
    for batch in batches:
        linked = []
        for a, b in zip(batch["text_a"], batch["text_b"]):
            x, y = of(a), of(b)
            both = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * both >= min_percent * (len(x) + len(y) - both))
        yield batch.loc[linked, ["a", "b"]]


def _shingled(batches: Iterator[pd.DataFrame], shingle: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch.iloc[start:start + 256]
            sets = [shingle_set(text, shingle).astype(np.int64) for text in part["text"]]
            lengths = [len(s) for s in sets]
            yield pd.DataFrame({"doc": np.repeat(part["doc"].to_numpy(), lengths),
                                "component": np.repeat(part["component"].to_numpy(), lengths),
                                "n": np.repeat(lengths, lengths), "shingle": np.concatenate(sets)})


def _pairs_across(texts: DataFrame, shingle: int, min_percent: int) -> DataFrame:
    """All pairs of ``doc, text, component`` rows that may be alike and are in different components.

    Every set is put in one order: first the shingles that a single component
    has, which no such pair shares, then the others from rare to frequent. Where
    the first shingle that two sets share stands bounds what they can share from
    there on. At 75% it stands within the first quarter of both, and within the
    first seventh of at least one. So a passage that many documents hold gives
    pairs only where it is nearly all of a document.
    """
    shingles = stored(texts.mapInPandas(
        lambda it: _shingled(it, shingle), "doc long, component long, n long, shingle long"), "minhash-shingles")
    shared = stored(shingles.groupBy("shingle").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("holders"))
        .where("low < high").select(F.col("shingle").alias("shared"), "holders"), "minhash-shared-shingles")
    ordered = (shingles.join(shared, F.col("shingle") == F.col("shared")).groupBy("doc", "component", "n")
               .agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("found")))
    leading = F.slice("found", F.lit(1), F.greatest(F.lit(0), F.size("found") - F.ceil(
        F.col("n") * min_percent / 100).cast("int") + 1))
    placed = stored(ordered.select("doc", "component", "n", F.size("found").alias("size"),
                                   F.posexplode(leading).alias("at", "s"))
                    .select("doc", "component", "n", F.col("s.shingle").alias("shingle"),
                            (F.col("size") - F.col("at")).alias("rest")), "minhash-leading")
    early = placed.where((100 + min_percent) * F.col("rest") >= 2 * min_percent * F.col("n"))
    both = F.least("x.rest", "y.rest")
    return (early.alias("x").join(placed.alias("y"), (F.col("x.shingle") == F.col("y.shingle"))
                                  & (F.col("x.component") != F.col("y.component"))
                                  & ((100 + min_percent) * both >= min_percent * (F.col("x.n") + F.col("y.n"))))
            .select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct())


def _links(pairs: DataFrame, texts: DataFrame, shingle: int, min_percent: int) -> DataFrame:
    """The pairs whose texts are alike."""
    paired = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "minhash-paired")
    compared = stored(with_keys_in(texts, "doc", paired, "id").withColumnRenamed("doc", "id")
                      .dropDuplicates(["id"]), "minhash-texts")
    return stored(pairs.join(compared.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                  .join(compared.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
                  .mapInPandas(lambda it: _verified(it, shingle, min_percent), "a long, b long"), "minhash-links")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                    shingle: int = 5, min_percent: int = 75, bands: int = 32, rows: int = 4) -> DataFrame:
    """Group documents whose sets of word shingles are at least ``min_percent`` percent similar.

    Documents with equal sets are grouped first and go on as one. The others'
    signatures are cut into ``bands`` of ``rows`` slots; with the defaults two
    documents at 75% similarity share a bucket with probability 0.999995. In
    every bucket each document is first compared with the bucket's least and
    greatest id only, which joins most groups at a cost in proportion to their
    members. That compares all members of buckets of up to three. Where a larger
    bucket is left with members of different groups, these are compared by the
    rare shingles they share, which misses no pair that is alike. Pairs are
    verified on the full shingle sets, and the links that hold are joined to groups.

    Returns ``doc_id, n_shingles, component_id, kept``, one row per input row:
    the least id in its group, and whether the document is that one. Null and
    wordless texts have no shingles and form no group; rows that repeat an id
    share its group; an empty table gives an empty result. Ids are integers.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    signed = stored(texts.mapInPandas(
        lambda it: _signed(it, shingle, bands, rows),
        "doc long, n_shingles long, set_key binary, buckets array<long>"), "minhash-signatures")
    classes = stored(signed.where("set_key is not null").groupBy("set_key")
                     .agg(F.min("doc").alias("first")), "minhash-classes")

    firsts = signed.join(classes.select("first"), F.col("doc") == F.col("first"))
    members = stored(firsts.select("doc", F.explode("buckets").alias("bucket")), "minhash-buckets")
    ends = stored(members.groupBy("bucket").agg(
        F.min("doc").alias("low"), F.max("doc").alias("high"), F.count("*").alias("members"))
        .where("low < high").withColumnRenamed("bucket", "shared"), "minhash-shared")
    pairs = stored(members.join(ends, F.col("bucket") == F.col("shared"))
                   .select(F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("doc").alias("b")),
                                             F.struct(F.col("doc").alias("a"), F.col("high").alias("b")))).alias("p"))
                   .select("p.a", "p.b").where("a < b").distinct(), "minhash-pairs")
    links = _links(pairs, texts, shingle, min_percent)
    groups = stored(connected_components(links), "minhash-components")

    crowded = stored(members.join(ends.where("members > 3").select("shared"), F.col("bucket") == F.col("shared"))
                     .join(groups, F.col("doc") == F.col("node"), "left")
                     .select("bucket", "doc", F.coalesce("component", "doc").alias("component")), "minhash-crowded")
    mixed = stored(crowded.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low < high").select(F.col("bucket").alias("mixed")), "minhash-mixed")
    apart = stored(crowded.join(mixed, F.col("bucket") == F.col("mixed"))
                   .select(F.col("doc").alias("id"), "component").distinct(), "minhash-apart")
    apart_texts = stored(with_keys_in(texts, "doc", apart, "id").dropDuplicates(["doc"])
                         .join(apart, F.col("doc") == F.col("id")).select("doc", "text", "component"),
                         "minhash-apart-texts")
    across = stored(_pairs_across(apart_texts, shingle, min_percent), "minhash-pairs-across")
    groups = connected_components(links.unionAll(_links(across, apart_texts.select("doc", "text"),
                                                        shingle, min_percent)))

    named = stored(classes.join(groups, F.col("first") == F.col("node"), "left")
                   .select(F.col("set_key").alias("of_set"), F.coalesce("component", "first").alias("component")),
                   "minhash-groups")
    component = F.coalesce("component", "doc")
    return (signed.join(named, F.col("set_key") == F.col("of_set"), "left")
            .select(F.col("doc").alias("doc_id"), "n_shingles", component.alias("component_id"),
                    component.eqNullSafe(F.col("doc")).alias("kept")))
