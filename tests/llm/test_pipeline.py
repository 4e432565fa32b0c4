"""The corpus pipeline on a small corpus that is made up for the test."""

from collections import Counter

import pytest

import corpus_pipeline as pipeline


def words(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    item = words("answer", 30)
    texts = {1: "too short", 2: None, 10: words("copied", 80), 11: words("copied", 80), 12: words("copied", 78) + " changed end",
             20: words("leak", 40) + " " + item, **{i: words(f"own{i}x", 60) for i in range(30, 60)}}
    rows = [(i, text, "en", f"source{i % 2}", len(text or "")) for i, text in texts.items()]
    rows += [rows[-1], (None, "no id", "en", "source0", 5)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, []
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        ids.append(Counter(r.doc_id for r in docs.collect()))
    good = set(range(30, 60))
    assert ids[0] == Counter({10, 11, 12, 20} | good) + Counter([59])
    assert ids[1] == Counter({10, 20} | good) and ids[2] == Counter({10} | good)
    assert set(ids[3]) <= {10} | good and max(ids[3].values()) == 2


def test_result_describes_the_token_files(spark, folder):
    found = pipeline.run(spark, folder).orderBy("start").collect()
    assert found[0].start == 0 and all(a.start + a.n_tokens == b.start for a, b in zip(found, found[1:]))
    assert {r.doc_id for r in found} <= {10, *range(30, 60)} and len(found) > 31
