"""The Merkle manifest against trees built in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.llm import brute
from wayfare.llm.manifest import fold_proof, leaf_digest, merkle_manifest, proof_digest

LEAVES = "doc_id long, lang string, leaf string"


def digest(x):
    return hashlib.sha256(str(x).encode()).hexdigest()


def rows_of(df):
    return {r.doc_id: (r.subroot, r.root, [tuple(p) for p in r.proof]) for r in df.collect()}


def test_leaves_hold_the_length_of_every_value(spark):
    rows = spark.createDataFrame([(7, "añb", None), (None, "", 1.5)], "a int, b string, c double")
    got = [r[0] for r in rows.select(leaf_digest([F.col("a"), F.col("b"), F.col("c")])).collect()]
    assert got == [digest("1:74:añb-"), digest("-0:3:1.5")]


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 9}, {"a": 520, "": 65, None: 1, "é": 2, "z": 64},
                                   {f"group{i}": 1 + i % 3 for i in range(70)}])
def test_equals_a_tree_in_plain_python(spark, sizes):
    dice = random.Random(3)
    ids = dice.sample(range(-5000, 5000), sum(sizes.values()) - 1) + [2 ** 62]
    leaves = [(ids.pop(), group, digest(dice.random())) for group, n in sizes.items() for _ in range(n)]
    df = spark.createDataFrame(leaves, LEAVES).withColumns({c: F.lit("x") for c in ("group", "at", "root_of", "slots")})
    found = merkle_manifest(df)
    assert rows_of(found) == brute.manifest(leaves)
    whole = found.where((fold_proof(F.col("leaf"), F.col("proof")) == F.col("root")) & F.col("slots").eqNullSafe("x"))
    other = found.where(fold_proof(F.sha2("leaf", 256), F.col("proof")) == F.col("root"))
    assert whole.count() == len(leaves) and other.count() == 0
    row = found.select("proof", proof_digest(F.col("proof"))).first()
    assert row[1] == digest("".join(a + b for a, b in row[0]))


def test_ids_spread_over_all_integers(spark):
    dice = random.Random(5)
    leaves = [(dice.randrange(-2 ** 63, 2 ** 63), "en", digest(i)) for i in range(300)]
    assert rows_of(merkle_manifest(spark.createDataFrame(leaves, LEAVES))) == brute.manifest(leaves)


def test_odd_rows(spark):
    leaves = [(1, "en", digest(1)), (1, "en", digest(1)), (2, "en", digest(2)), (2, "en", digest(3)), (None, "en", digest(4))]
    found = merkle_manifest(spark.createDataFrame(leaves, LEAVES)).withColumn(
        "fits", fold_proof(F.col("leaf"), F.col("proof")) == F.col("root"))
    least = min(digest(2), digest(3))
    assert {(r.doc_id, r.leaf, r.fits) for r in found.collect()} == {
        (1, digest(1), True), (2, digest(2), digest(2) == least), (2, digest(3), digest(3) == least), (None, digest(4), None)}
    assert found.count() == 5 and merkle_manifest(spark.createDataFrame([], LEAVES)).count() == 0
