"""Identify a text's language by the rank order of its most frequent n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
CHARACTER_BITS = 21  # a code point fits, so three fit into one 64-bit integer


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three characters within words, and how often each occurs.

    Letters are lower-cased and everything else separates words. An n-gram may
    take in the gap before or after its word. N-grams are numbers, ascending.
    """
    code = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    code = np.where(_letters()[code], code, 0)
    code = np.concatenate(([0], code, [0]))
    code = code[np.concatenate(([True], (code[1:] != 0) | (code[:-1] != 0)))]
    one, two, three = code, code[:-1] << CHARACTER_BITS | code[1:], code[:-2] << 2 * CHARACTER_BITS
    three = three | code[1:-1] << CHARACTER_BITS | code[2:]
    return np.unique(np.concatenate((one[one != 0], two, three[code[1:-1] != 0])), return_counts=True) \
        if (code != 0).any() else (np.empty(0, np.int64), np.empty(0, np.int64))


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for language, texts in batch.groupby("language")["text"]:
            grams, counts = ngram_counts(" ".join(texts))
            yield pd.DataFrame({"language": language, "gram": grams, "n": counts})


def learn_profiles(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   language_column: str = "lang", *, documents_per_language: int = 2_000,
                   profile_size: int = 400) -> dict[str, np.ndarray]:
    """The ``profile_size`` most frequent n-grams of each language, most frequent first.

    Learns from a sample of about ``documents_per_language`` texts of each
    language, chosen by a hash of their ids. Rows without a text or a language
    are ignored; no labelled rows give no profiles.
    """
    rows = labelled.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull()).select(
        F.col(language_column).alias("language"), F.col(text_column).alias("text"),
        F.pmod(F.xxhash64(F.lit("sample"), id_column), F.lit(1_000_000)).alias("place"))
    sizes = rows.groupBy("language").count().select(
        F.col("language").alias("of"), (1_000_000 * documents_per_language / F.col("count")).alias("mark"))
    sample = rows.join(F.broadcast(sizes), F.col("language") == F.col("of")).where("place < mark")
    counts = (sample.select("language", "text").mapInPandas(_counted, "language string, gram long, n long")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= profile_size).toPandas()
    return {language: part.sort_values("rank")["gram"].to_numpy()
            for language, part in sorted(top.groupby("language"))}


def closest_language(text: str | None, profiles: dict[str, tuple[np.ndarray, np.ndarray]],
                     size: int) -> tuple[str, float]:
    """The language with the least out-of-place distance, and one less that distance as a share.

    The distance sums, over the text's most frequent n-grams, how many places
    apart each stands in the text and in the profile; one that the profile
    lacks counts as ``size`` places.
    """
    grams, counts = ngram_counts(text)
    if not len(grams) or not profiles:
        return UNKNOWN, 0.0
    grams = grams[np.argsort(-counts, kind="stable")[:size]]
    places = np.arange(len(grams))
    best, least = UNKNOWN, np.inf
    for language, (known, ranks) in profiles.items():
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        apart = np.where(known[at] == grams, np.abs(ranks[at] - places), size).sum() / (size * len(grams))
        if apart < least:
            best, least = language, float(apart)
    return best, max(0.0, 1.0 - least)


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Predict the language of every whole text from ``learn_profiles``.

    Returns ``doc_id, lang_pred, score``, one row per input row. Texts that are
    null or have no letters are ``und`` with score 0, as is every text when
    there are no profiles; of equally close languages the first by name wins.
    """
    size = max(map(len, profiles.values()), default=1)
    indexed = {}
    for language, grams in profiles.items():
        order = np.argsort(grams)
        indexed[language] = grams[order], order

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [closest_language(text, indexed, size) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [x for x, _ in found],
                                "score": [float(x) for _, x in found]})

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")) \
        .mapInPandas(predict, f"doc_id {kind}, lang_pred string, score double")
