"""The trie of shared first turns against one built in plain Python; all turns are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm import brute
from wayfare.llm import prefix_trie as P

TURNS = "conv_id long, turns array<struct<role: string, text: string>>"


def found(spark, conversations):
    df = spark.createDataFrame(list(conversations.items()), TURNS).withColumns({c: F.lit("x") for c in ("a", "of", "depth")})
    return [tuple(r) for r in P.prefix_trie(df).collect()]


@pytest.mark.parametrize("cells", [P.LEAST_CELLS, P.CELLS_PER_BITMAP])
def test_equals_a_trie_in_plain_python(spark, monkeypatch, cells):
    monkeypatch.setattr(P, "LEAST_CELLS", cells)
    monkeypatch.setattr(P, "MOST_CELLS", cells)
    dice = random.Random(1)
    turn = lambda: (dice.choice(["user", "assistant"]), " ".join(dice.choices(["yes", "no", ""], k=dice.randrange(3))))
    conversations = {c: [turn() for _ in range(dice.randrange(6))] for c in dice.sample(range(-20_000, 20_000), 700)}
    conversations |= {c: [("user", "hello there")] * 3 for c in range(30_000, 39_000)}
    conversations[7] = [("user", f"turn {i}") for i in range(3000)]
    got = found(spark, conversations)
    assert len(got) == len(set(got)) and set(got) == brute.trie(conversations)


def test_odd_conversations(spark):
    rows = [(1, None), (2, []), (2, []), (None, [("user", "lost")]), (3, [(None, None)]), (4, [("", "")])]
    got = {tuple(r) for r in P.prefix_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == brute.trie({1: [], 2: [], 3: [("", "")], 4: [("", "")]})
    assert P.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
    assert found(spark, {5: []}) == list(brute.trie({5: []}))


def test_turns_are_put_in_order(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, None, None, None), (1, 1, "assistant", "a"), (2, 0, "user", "x")]
    df = P.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r[0]: [tuple(t) for t in r[1]] for r in df.collect()} == {
        1: [("", ""), ("user", "a"), ("assistant", "a"), ("assistant", "b")], 2: [("user", "x")]}
