"""Toxic texts by gradient-boosted trees over a few dense features.

The features are densities: of words with toxic stems, of such words near a
second-person pronoun, of capitals, of loud punctuation and of words disguised
by digits or symbols. Toxic stems are learned from labelled texts, so the method
needs no word list and covers inflected forms in any language. Isotonic
regression on labelled texts that the trees did not see turns their output into
a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.words import stored

SECOND_PERSON = frozenset("""
    you your yours yourself u ur du dich dir dein deine deiner ihr euch euer eure
    tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros vuestro vuestra
""".split())
NEAR = 6
STEM_LENGTHS = (4, 5, 6, 7)
DISGUISES = str.maketrans("013457@$!", "oieastasi")
WORD = re.compile(r"[^\W_]+")
DISGUISE = re.compile(r"[0-9@$!*]+[^\W\d_]+")
CAPITALS = re.compile("[A-ZÀ-ÖØ-ÞΑ-ΩА-Я]+")
FEATURES = ["toxic_words", "toxic_share", "aimed_share", "capital_share", "loud_share", "disguised_share"]
FEATURE_COLUMNS = ", ".join(f"{name} double" for name in FEATURES)


@dataclass
class ToxicityModel:
    """What was learned: the stems, the trees, the calibration and, where no trees could be grown, a constant."""

    stems: dict[str, int]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    constant: float = 0.0


def _disguised_words(text: str) -> list[str]:
    """Words with digits or symbols between their letters."""
    out = []
    for end in DISGUISE.finditer(text):
        start = end.start()
        while start and text[start - 1].isalpha():
            start -= 1
        if start < end.start():
            out.append(text[start:end.end()])
    return out


def toxic_word(stems: dict[str, int], least: int = 0) -> Callable[[str], bool]:
    """A test of words for stems that ``least`` toxic texts or more have; frequent words are remembered."""
    return lru_cache(1 << 18)(lambda word: stems.get(word + "$", -1) >= least or any(
        stems.get(word[:n], -1) >= least for n in STEM_LENGTHS))


def text_features(text: str | None, is_toxic: Callable[[str], bool]) -> tuple[float, ...]:
    """The ``FEATURES`` of a text."""
    text = text or ""
    disguised = _disguised_words(text)
    words = WORD.findall(text.lower()) + [w.lower().translate(DISGUISES) for w in disguised]
    if not words:
        return (0.0,) * len(FEATURES)
    found = set(filter(is_toxic, set(words)))
    at = [i for i, word in enumerate(words) if word in found] if found else []
    aimed = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in at)
    letters = sum(map(len, words))
    return (math.log1p(len(at)), len(at) / len(words), aimed / len(words),
            sum(map(len, CAPITALS.findall(text))) / letters, (text.count("!") + text.count("?")) / len(words),
            len(disguised) / len(words))


def _with_features(df: DataFrame, stems: dict[str, int], least: int = 0) -> DataFrame:
    """Replace ``text`` by its features. A labelled toxic text doesn't count as evidence for its own stems."""
    names = [c for c in df.columns if c != "text"]
    sent = df.sparkSession.sparkContext.broadcast(stems)

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tests = toxic_word(sent.value), toxic_word(sent.value, least + 1)
        for batch in batches:
            own = batch["toxic"] if "toxic" in batch else [0] * len(batch)
            rows = [text_features(text, tests[toxic]) for text, toxic in zip(batch["text"], own)]
            yield pd.concat([batch[names], pd.DataFrame(rows, columns=FEATURES, index=batch.index)], axis=1)

    kinds = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in names)
    return df.mapInPandas(featured, f"{kinds}, {FEATURE_COLUMNS}")


def _one_of_each_kind(labelled: DataFrame) -> DataFrame:
    """Keep one of the copies and of most near copies, whose words would else look like evidence.

    Texts that share nearly all pairs of words also share the pair with the least hash, whatever the hash.
    """
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    pair = lambda seed: F.array_min(F.transform(
        F.arrays_zip(words.alias("w"), F.slice(words, 2, 1 << 30).alias("v")), lambda p: F.xxhash64(F.lit(seed), p["w"], p["v"])))
    for seed in range(3):
        labelled = labelled.withColumn("kind", pair(seed)).dropDuplicates(["kind", "toxic"]).drop("kind")
    return labelled


def _toxic_stems(labelled: DataFrame, least: int) -> dict[str, int]:
    """Beginnings of words, and whole words (marked ``$``), that mark toxic texts, with their number of these.

    A stem counts if at least ``least`` toxic texts have it, ten times the share
    that other texts have, and if chance hardly explains that (by a likelihood ratio).
    """
    texts = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    long = lambda n: F.transform(F.filter(words, lambda w: F.length(w) >= n), lambda w: F.substring(w, 1, n))
    stems = F.array_distinct(F.concat(F.transform(words, lambda w: F.concat(w, F.lit("$"))), *map(long, STEM_LENGTHS)))
    counts = (labelled.select("toxic", F.explode(stems).alias("stem")).where("stem != '$'").groupBy("stem")
              .agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("c")))
    share = F.lit(texts[0] / max(1, sum(texts)))
    part = lambda n, of: F.when(n > 0, n * F.log(n / of)).otherwise(0.0)
    both = F.col("t") + F.col("c")
    surprise = 2 * (part(F.col("t"), both * share) + part(F.col("c"), both * (1 - share)))
    telling = counts.where((F.col("t") >= least) & (surprise >= 12)
                           & (F.col("t") * max(1, texts[1]) >= 10 * F.col("c") * max(1, texts[0])))
    return dict(telling.select("stem", "t").collect())


def learn_toxicity(labelled: DataFrame, max_labelled: int = 12_000, least_texts: int = 3) -> ToxicityModel:
    """Learn from ``text, toxic`` rows (1 or 0; other labels are ignored).

    At most about ``max_labelled`` rows are used, chosen by a hash of the text.
    Stems are learned from all of these, the trees from three quarters and the
    calibration from the rest. Without both labels every score is the share of
    toxic rows, or 0.
    """
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("text is not null and toxic in (0, 1)")
    known = rows.count()
    lot = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    sample = stored(_one_of_each_kind(rows.where(lot < math.ceil(min(1.0, max_labelled / max(1, known)) * (1 << 20)))),
                    "toxicity-sample")
    toxic, all_rows = sample.agg(F.count_if(F.col("toxic") == 1), F.count("*")).first()
    stems = _toxic_stems(sample, least_texts)
    part = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4))
    made = stored(_with_features(sample.withColumn("part", part), stems, least_texts), "toxicity-features")
    made = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(made)
    grown, rest = made.where("part > 0"), made.where("part = 0")
    if not 0 < toxic < all_rows or grown.agg(F.count_distinct("toxic")).first()[0] < 2 or rest.isEmpty():
        return ToxicityModel(stems, None, None, toxic / max(1, all_rows))
    trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, seed=1).fit(grown.coalesce(2))
    judged = trees.transform(rest).select("toxic", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="raw").fit(judged.coalesce(1))
    return ToxicityModel(stems, trees, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, score``, one row per input row; the score is the probability, from 0 to 1, that the text is toxic.

    The whole text counts. Null and empty texts are scored like texts without any toxic sign.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    if model.trees is None:
        return texts.select("doc_id", F.lit(model.constant).alias("score"))
    judged = model.trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        _with_features(texts, model.stems))).select("doc_id", vector_to_array("probability")[1].alias("raw"))
    score = model.calibration.setFeaturesCol("raw").setPredictionCol("calibrated").transform(judged)
    return score.select("doc_id", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)).alias("score"))
