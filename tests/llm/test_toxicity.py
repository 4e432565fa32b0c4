"""Toxicity scores on held-out texts. The insults here are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from wayfare.llm import jobs, toxicity
from wayfare.sources.tables import read_table

PLAIN = [a + b for a in ("mar", "tel", "sin", "dor", "pel", "ran", "kos", "lum") for b in ("a", "eto", "iva", "und", "ers", "ol")]


def texts(n, seed):
    dice = random.Random(seed)
    for i in range(n):
        words = dice.choices(PLAIN, k=dice.randrange(30, 200))
        if toxic := i % 4 == 0:
            for _ in range(3):
                words.insert(dice.randrange(len(words)), "blorg" + dice.choice(["", "en", "ish", "ata"]))
        yield i, " ".join(words), int(toxic)


@pytest.fixture(scope="module")
def model(spark):
    return toxicity.learn_toxicity(spark.createDataFrame(list(texts(300, 1)), "doc_id long, text string, toxic int"))


def test_held_out_texts(spark, model):
    assert {"blor", "blorg"} <= set(model.stems) and not any(stem.startswith(PLAIN[0]) for stem in model.stems)
    rows = list(texts(200, 2))
    found = dict(toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), model).collect())
    assert all(0 <= found[i] <= 1 for i in range(200))
    assert sum((found[i] >= 0.5) == bool(toxic) for i, _, toxic in rows) >= 195


def test_features():
    is_toxic = toxicity.toxic_word({"blorg": 5})
    count, share, aimed, capitals, loud, disguised = toxicity.text_features("YOU are a BL0RG! my friend", is_toxic)
    assert count > 0 and share == aimed == pytest.approx(1 / 7) and loud == pytest.approx(1 / 7) == disguised
    assert 0 < capitals < 1 and toxicity.text_features(None, is_toxic) == toxicity.text_features(" .", is_toxic) == (0,) * 6
    assert toxicity.text_features("blorg", toxicity.toxic_word({"blorg": 5}, least=6))[0] == 0


def test_odd_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "!?"), (4, "blorgen " + "mara " * 200_000), (5, "mara"), (5, "mara"), (None, "you blorgish")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("toxic", "raw", "features")})
    found = toxicity.score_toxicity(df, model).collect()
    assert len(found) == 7 and all(0 <= r.score <= 1 for r in found) and {r.score for r in found if r.doc_id == 1} == {
        r.score for r in found if r.doc_id == 3}
    assert toxicity.score_toxicity(df.limit(0), model).count() == 0
    for labels, constant in (([], 0.0), ([("one text", 1), ("two texts", 1), (None, 0), ("three", None)], 1.0)):
        learned = toxicity.learn_toxicity(spark.createDataFrame(labels, "text string, toxic int"))
        assert {r.score for r in toxicity.score_toxicity(df, learned).collect()} == {constant}


def test_toxic_documents_are_found(spark, data_root):
    folder = f"{data_root}/sf0.1"
    known = {r.doc_id: r.toxic for r in read_table(spark, folder, "labels").collect()}
    found = [(known[r.doc_id], r.predicted) for r in jobs.document_toxicity(spark, folder).collect()
             if r.held_out and r.doc_id in known]
    toxic = [p for label, p in found if label == 1]
    assert sum(toxic) >= 0.9 * len(toxic) and sum(p for label, p in found if label == 0) <= 0.01 * len(found)
