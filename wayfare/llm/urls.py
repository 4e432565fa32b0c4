"""Allow or block web addresses by rules, and by the words in their names where no rule fits."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.words import lower_ascii, stored

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """A verdict on a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", ""))
    part = lambda group: F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", group), F.lit(""))
    return lower_ascii(part(1)), part(2)


def match_rule(host: str, path: str, rules: dict[str, list[Rule]]) -> Rule | None:
    """The longest rule, host and path together, that fits."""
    found = [rule for at in [0, *(m.end() for m in re.finditer(r"\.", host))]
             for rule in rules.get(host[at:], ()) if path.startswith(rule.path)]
    return max(found, key=lambda rule: len(rule.host) + len(rule.path), default=None)


class WordModel:
    """Splits run-together names into their most probable words.

    ``counts`` may be only the words that occur in the names to split; then
    ``total`` and ``longest`` tell the number of all words and the longest one's length.
    """

    def __init__(self, counts: dict[str, int], total: int | None = None, longest: int | None = None):
        total = total or sum(counts.values()) or 1
        self.cost = {word: math.log(total / n) for word, n in counts.items()}
        self.longest = longest or max(map(len, counts), default=1)
        self.unknown = math.log(total) + 2

    def split(self, name: str) -> tuple[str, ...]:
        """Viterbi over end positions; unknown pieces cost more for every letter."""
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            options = ((best[start][0] + self.cost.get(name[start:end], self.unknown + 3 * (end - start)), start)
                       for start in range(max(0, end - max(self.longest, 12)), end))
            best.append(min(options))
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return tuple(reversed(words))


def _split_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """``name, words`` for distinct names; each is split by the counts of all words that occur in it."""
    counts = stored(words.groupBy("word").count(), "url-words")
    total, longest = counts.agg(F.sum("count"), F.max(F.length("word"))).first()
    starts = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start"))
    sizes = F.sequence(F.lit(1), F.least(F.length("name") - F.col("start") + 1, F.lit(longest or 1)))
    pieces = (starts.select("name", "start", F.explode(sizes).alias("size"))
              .select("name", F.substring("name", F.col("start"), F.col("size")).alias("word")))
    known = pieces.join(counts, "word").groupBy("name").agg(
        F.map_from_entries(F.collect_set(F.struct("word", "count"))).alias("counts"))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [WordModel(dict(c), total, longest).split(name) for name, c in zip(batch["name"], batch["counts"])]
            yield pd.DataFrame({"name": batch["name"], "words": [list(words) for words in found]})

    return known.mapInPandas(split, "name string, words array<string>")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], words: DataFrame, id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """Judge every address: by the longest fitting rule, else by naive Bayes.

    ``words`` has one word per row in column ``word``; they make up the unigram
    model that splits host and path names. The addresses that rules decide are
    the examples from which multinomial naive Bayes learns how often each word
    stands in allowed and blocked addresses; it decides the rest. Both models
    count all words and all addresses. They stay distributed: names and
    words meet their counts in joins, and each different address is judged once.

    Returns ``page_id, host, path, rule, verdict, block_probability``, one row
    per input row. Null addresses and those without ``://`` have an empty host
    and path, which no rule fits. Without examples the rest is allowed.
    """
    by_host = defaultdict(list)
    for rule in rules:
        by_host[rule.host].append(rule)
    by_host = dict(by_host)
    host, path = split_url(F.col(url_column))
    parts = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))

    def ruled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The rule that fits, and all names; numbers are all alike."""
        for batch in batches:
            found = [match_rule(h, p, by_host) for h, p in zip(batch["host"], batch["path"])]
            names = [[(kind, "#" if name.isdigit() else name) for kind, text in (("host", h), ("path", p.lower()))
                      for name in re.findall(r"[^\W\d_]+|\d+", text)] for h, p in zip(batch["host"], batch["path"])]
            yield batch.assign(rule=[r and r.host + r.path for r in found], ruling=[r and r.verdict for r in found],
                               kinds=[[k for k, _ in n] for n in names], names=[[n for _, n in ns] for ns in names])

    addresses = stored(parts.groupBy("host", "path").agg(F.count("*").alias("pages")).mapInPandas(
        ruled, "host string, path string, pages long, rule string, ruling string, kinds array<string>, names array<string>"),
        "url-addresses")
    named = addresses.select("host", "path", "pages", "ruling", F.inline(F.arrays_zip("kinds", "names")).alias("kind", "name"))
    lower_words = words.select(F.lower("word").alias("word")).where("word != ''")
    split = _split_names(named.select("name").where("name != '#'").distinct(), lower_words)
    # A name without any known word stays whole.
    tokens = stored(named.join(split, "name", "left").select("host", "path", "pages", "ruling", "kind", F.explode(
        F.coalesce("words", F.array("name"))).alias("word")), "url-tokens")

    pages_with = lambda verdict: F.coalesce(F.sum(F.when(F.col("ruling") == verdict, F.col("pages"))), F.lit(0))
    both = [pages_with(ALLOW).alias(ALLOW), pages_with(BLOCK).alias(BLOCK)]
    learned = tokens.where("ruling is not null").groupBy("kind", "word").agg(*both)
    examples = addresses.agg(*both).first()
    allowed, blocked, different = learned.agg(F.sum(ALLOW), F.sum(BLOCK), F.count("*")).first()
    unseen = math.log(((allowed or 0) + different + 2) / ((blocked or 0) + different + 2))
    prior = math.log((examples[BLOCK] + 1) / (examples[ALLOW] + 1))
    # How much a word speaks for blocking, as a log ratio.
    leaning = F.coalesce(F.log((F.col(BLOCK) + 1) / (F.col(ALLOW) + 1)), F.lit(0.0)) + F.lit(unseen)
    odds = tokens.join(learned, ["kind", "word"], "left").groupBy("host", "path").agg(F.sum(leaning).alias("odds"))
    # Rounded, so that the order of the sum does not matter.
    total = F.round(F.coalesce("odds", F.lit(0.0)) + F.lit(prior), 9)
    judged = addresses.join(odds, ["host", "path"], "left").select(
        "host", "path", "rule", F.coalesce("ruling", F.when(total > 0, BLOCK).otherwise(ALLOW)).alias("verdict"),
        (1 / (1 + F.exp(-F.greatest(F.lit(-500.0), F.least(F.lit(500.0), total))))).alias("block_probability"))
    return parts.join(judged, ["host", "path"]).select("page_id", "host", "path", "rule", "verdict", "block_probability")
