"""Remove lines that follow a template which recurs across documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.components import connected_components
from wayfare.llm.words import split_words, stored, with_keys_in

FIELD = "<*>"
VARIANTS = 7
COMPARED = 8
WITH_DIGIT = r"[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"


def _numbered_lines(docs: DataFrame, depth: int) -> DataFrame:
    """Lines with a word: their tokens, and their place in the template tree.

    Tokens with a digit are fields from the start. The tree's first level is the
    number of tokens, the next ``depth`` levels are the leading tokens.
    """
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("line_no"), line.alias("line")))
    lines = docs.select("doc", F.posexplode(F.filter(
        numbered, lambda x: x["line"].rlike(r"[^\x20\x09-\x0D]"))).alias("nth", "l")).select("doc", "nth", "l.*")
    masked = F.when(F.col("line").rlike("[0-9]"), F.regexp_replace("line", WITH_DIGIT, FIELD)) \
        .otherwise(F.col("line"))
    lines = lines.select("doc", "nth", "line_no", F.xxhash64("line").alias("exact"), split_words(masked).alias("tokens"))
    leaf = F.xxhash64(F.size("tokens"), F.slice("tokens", 1, depth))
    return lines.select("doc", "nth", "line_no", "exact", leaf.alias("leaf"), F.array_join("tokens", " ").alias("masked"))


@lru_cache(maxsize=4096)
def _variants(n_tokens: int, depth: int) -> list[tuple[int, ...]]:
    """Choices of places, such that two lines of a leaf agree on one if a single part of them differs.

    Each choice leaves out a quarter of the tokens after the leading ones, at
    another place, and has up to ``COMPARED`` of the others. Long lines therefore
    also agree on one if a few tokens differ here and there.
    """
    gap = -(-(n_tokens - depth) // 4)
    others = n_tokens - depth - gap
    compared = min(others, COMPARED)
    choices = set()
    for i in range(VARIANTS):
        start = i * others // (VARIANTS - 1)
        nth = [(j * VARIANTS + i) * others // (VARIANTS * compared) for j in range(compared)]
        choices.add((*range(depth), *(depth + k + gap * (k >= start) for k in nth)))
    return sorted(choices)


def _keyed(batches: Iterator[pd.DataFrame], depth: int) -> Iterator[pd.DataFrame]:
    """One key for each choice of a line's tokens; equal keys mean equal tokens at the same places."""
    for batch in batches:
        lines, keys = [], []
        for line, masked in zip(batch["line"], batch["masked"]):
            tokens = masked.split(" ")
            for nth, places in enumerate(_variants(len(tokens), depth)):
                chosen = " ".join([tokens[p] for p in places]).encode()
                keys.append(xxhash.xxh3_64_intdigest(chosen, seed=len(tokens) * VARIANTS + nth) - (1 << 63))
                lines.append(line)
        yield pd.DataFrame({"line": lines, "key": keys}, dtype="int64")


def _templates(distinct: DataFrame, depth: int, min_alike: float, min_fixed: float) -> DataFrame:
    """``of_line, n_tokens, template`` for lines (``line, masked, copies``) that are not mostly fields.

    Lines that share a key form a family. Those that have ``min_alike`` of their
    tokens in common with its most frequent line follow that line's template, and
    the tokens that differ are fields. All others have a template of their own.
    """
    tokens = F.split("masked", " ")
    keys = stored(distinct.where(F.size(tokens) > depth).select("line", "masked")
                  .mapInPandas(lambda it: _keyed(it, depth), "line long, key long"), "template-keys")
    least = stored(keys.groupBy("key").agg(F.min("line").alias("a"), F.max("line").alias("high"))
                   .where("a < high").select(F.col("key").alias("shared"), "a"), "template-shared-keys")
    links = keys.join(least, F.col("key") == F.col("shared")).select("a", F.col("line").alias("b"))
    families = stored(connected_components(links), "template-families")
    members = stored(distinct.join(families, F.col("line") == F.col("node"), "left").drop("node"), "template-members")
    usual = stored(members.where("component is not null").groupBy(F.col("component").alias("family"))
                   .agg(F.max(F.struct("copies", "line", "masked")).alias("usual")), "template-usual-lines")

    same = F.filter(F.zip_with(tokens, F.split("usual.masked", " "), lambda x, y: F.when(x == y, x)), lambda x: x.isNotNull())
    follows = F.size(same) >= min_alike * F.size(tokens)
    fixed = F.filter(F.when(follows, same).otherwise(tokens), lambda x: x != FIELD)
    return (members.join(usual, F.col("component") == F.col("family"), "left")
            .where(F.size(fixed) >= min_fixed * F.size(tokens))
            .select(F.col("line").alias("of_line"), F.size(tokens).alias("n_tokens"),
                    F.when(follows, F.col("usual.line")).otherwise(F.col("line")).alias("template")))


def _runs(batches: Iterator[pd.DataFrame], enough: float) -> Iterator[pd.DataFrame]:
    """Runs of neighbouring lines, each by its exact lines, and by its templates if none recurs alone.

    A run ends where it has ``enough`` words without its first line and also
    without its last one: shorter runs then cover the same lines.
    """
    for batch in batches:
        found = []
        for doc, nth, line_no, words, alone, template, exact in batch.itertuples(index=False):
            for keys, usable in ((exact, np.ones(len(nth), bool)), (template, ~alone.astype(bool))):
                keys = np.ascontiguousarray(keys, np.int64)
                for i in np.flatnonzero(usable):
                    total = words[i]
                    for j in range(i + 1, len(nth)):
                        if not usable[j] or nth[j] != nth[j - 1] + 1 or min(total, total + words[j] - words[i]) >= enough:
                            break
                        total += words[j]
                        run = xxhash.xxh3_64_intdigest(keys[i:j + 1].tobytes()) - (1 << 63)
                        found.append((doc, run, total, line_no[i:j + 1]))
        yield pd.DataFrame(found, columns=["doc", "run", "words", "line_nos"])


def _recurring(held: DataFrame, key: str, words: str, min_repeated_words: int) -> DataFrame:
    """Keys that two or more documents hold, with enough words in all, and the first of these documents."""
    return (held.select(key, words, "doc").distinct().groupBy(key, words)
            .agg(F.count("*").alias("documents"), F.min("doc").alias("first_doc"))
            .where((F.col("documents") > 1) & (F.col("documents") * F.col(words) >= min_repeated_words))
            .select(F.col(key).alias("recurring"), "first_doc"))


def remove_recurring_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                           depth: int = 3, min_alike: float = 0.75, min_fixed: float = 0.6,
                           min_repeated_words: int = 100) -> DataFrame:
    """Parse lines into templates and drop those that recur, but for their first document.

    Lines with the same number of tokens and the same ``depth`` leading tokens
    form a leaf of the template tree. Within a leaf, lines that differ in one part,
    or in a few tokens if they are long, form a family. Those with ``min_alike``
    of their tokens in common with its most frequent line share one template, and
    what differs is a variable field, however many documents have the same value
    there. Lines meet by keys instead of being compared one by one, so a leaf of any
    size is spread over the cluster.

    A template recurs when two or more documents follow it, at least
    ``min_fixed`` of its tokens are not fields, and documents times tokens reach
    ``min_repeated_words``: two documents for a long passage, more for a short
    line, which may repeat by chance. Neighbouring lines that the same documents
    share count as one passage: if they repeat exactly, or if they follow the same
    templates and none of them recurs by itself. The document with the least id
    keeps its lines, so that no text is lost from the corpus.

    Returns ``doc_id, text, n_lines, n_dropped``, one row per input row, with
    the lines of ``text`` that stay. Null texts stay null, without lines; rows
    that share an id are treated as one document; an empty table gives an empty
    result.
    """
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    lines = _numbered_lines(texts, depth)
    leaves = stored(lines.groupBy("leaf").agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
                    .where("low < high").select(F.col("leaf").alias("shared")), "template-leaves")
    known = stored(with_keys_in(lines, "leaf", leaves, "shared").withColumn("line", F.xxhash64("masked")),
                   "template-lines")

    distinct = stored(known.groupBy("line").agg(F.first("masked").alias("masked"), F.count("*").alias("copies")),
                      "template-distinct")
    templates = _templates(distinct, depth, min_alike, min_fixed)
    parsed = stored(known.select("doc", "nth", "line_no", "exact", "line").join(
        stored(templates, "templates"), F.col("line") == F.col("of_line")), "template-parsed")
    recurring = stored(_recurring(parsed, "template", "n_tokens", min_repeated_words), "templates-recurring")
    alone = parsed.join(recurring, F.col("template") == F.col("recurring"))

    shared = stored(parsed.groupBy("template").agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
                    .where("low < high").select(F.col("template").alias("shared")), "templates-shared")
    repeated = (parsed.join(shared, F.col("template") == F.col("shared"))
                .join(recurring, F.col("template") == F.col("recurring"), "left").groupBy("doc")
                .agg(F.array_sort(F.collect_set(F.struct(
                    "nth", "line_no", "n_tokens", F.col("recurring").isNotNull().alias("alone"), "template", "exact")))
                    .alias("l")))
    runs = stored(repeated.select("doc", "l.nth", "l.line_no", "l.n_tokens", "l.alone", "l.template", "l.exact")
                  .mapInPandas(lambda it: _runs(it, min_repeated_words / 2),
                               f"doc {kind}, run long, words long, line_nos array<int>"), "template-runs")
    together = runs.join(stored(_recurring(runs, "run", "words", min_repeated_words), "template-runs-recurring"),
                         F.col("run") == F.col("recurring"))
    dropped = (alone.where("doc > first_doc").select("doc", "line_no")
               .unionAll(together.where("doc > first_doc").select("doc", F.explode("line_nos")))
               .groupBy(F.col("doc").alias("of")).agg(F.collect_set("line_no").alias("dropped")))

    lines_of = F.split("text", "\n")
    joined = texts.join(dropped, F.col("doc") == F.col("of"), "left") \
        .withColumn("lines", F.when(F.col("dropped").isNotNull(), lines_of))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n"))
    return joined.select(
        F.col("doc").alias("doc_id"), text.alias("text"),
        F.coalesce(F.size(lines_of), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
