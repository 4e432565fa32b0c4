"""Reject documents that are junk or little more than lines their host repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.words import WHITE_SPACE, split_words, stored

REPEAT_WINDOW = 8
LIKENESS_WORDS = 12


def _neighbour_hashes(hashes: str, shift: int) -> Column:
    """Hash every element with the one ``shift`` places later."""
    rest = F.greatest(F.size(hashes) - shift, F.lit(0))
    return F.zip_with(F.slice(F.col(hashes), F.lit(1), rest), F.slice(F.col(hashes), F.lit(1 + shift), rest),
                      lambda a, b: F.xxhash64(a, b))


def _covered_words(positions: Column, window: int) -> Column:
    """Words under windows that start at the sorted ``positions``."""
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
    return F.aggregate(
        positions, start,
        lambda acc, i: F.struct((acc["covered"] + i + window - F.greatest(i, acc["end"])).alias("covered"),
                                (i + window).alias("end")),
        lambda acc: acc["covered"])


def text_measures(docs: DataFrame, id_column: str, text_column: str, *keep: Column) -> DataFrame:
    """Count words, symbols, repeated lines and repeated eight-word windows per text.

    Windows are compared by 64-bit hashes, built by doubling (pairs, fours,
    eights), so each costs three hashes whatever its length. Only texts that do
    repeat a window have their positions sorted. A null text has no words.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    lines = F.filter(F.split(text, "\n"), has_word)
    df = docs.select(F.col(id_column).alias("doc"), *keep, text.alias("text"),
                     split_words(text).alias("words"), lines.alias("lines"))
    df = df.select(
        "doc", *[k for k in df.columns if k not in ("doc", "text", "words")],
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.xxhash64("text").alias("text_hash"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    for shift in (1, 2, 4):
        df = df.withColumn("hashes", _neighbour_hashes("hashes", shift))
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    df = df.withColumn("windows", F.when(repeats, F.array_sort(F.transform(
        "hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("hashes")
    same = lambda x, k: F.get("windows", k)["h"].eqNullSafe(x["h"])
    positions = F.transform(F.filter("windows", lambda x, k: same(x, k - 1) | same(x, k + 1)),
                            lambda x: x["i"])
    covered = _covered_words(F.array_sort(positions), REPEAT_WINDOW)
    return (df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("windows"))


def _normalised(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), WHITE_SPACE, " "))


def _likeness(line: Column) -> Column:
    """The least hash of neighbouring words where a line begins: mostly the same for a line and its edited copies."""
    words = F.split(F.substring_index(line, " ", LIKENESS_WORDS), " ")
    return F.coalesce(F.array_min(F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))),
                                             lambda a, b: F.xxhash64(a, b))), F.lit(0))


def _frequent_lines(lines: DataFrame, max_documents: int, max_line_words: int) -> DataFrame:
    """``on_host, frequent_line`` of ``host, text_hash, line, words, around``: the boilerplate of every host.

    Estimates of the different surroundings suffice, and only long lines need them.
    """
    seen = lines.groupBy("host", "line", "text_hash").agg(F.first("words").alias("words"), F.first("around").alias("around"))
    places = F.approx_count_distinct(F.when(F.col("words") > max_line_words, F.col("around")), 0.05)
    return (seen.groupBy("host", "line").agg(F.count("*").alias("texts"), F.max("words").alias("words"), places.alias("places"))
            .where((F.col("texts") > max_documents) & ((F.col("words") <= max_line_words) | (2 * F.col("places") >= F.col("texts"))))
            .select(F.col("host").alias("on_host"), F.col("line").alias("frequent_line")))


def judge_by_line_frequency(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            host_column: str = "source", *, min_words: int = 20,
                            max_repeat_percent: int = 30, max_line_words: int = 20,
                            max_documents: int = 20, min_left: float = 0.3) -> DataFrame:
    """Judge every document by its own repetition and by the lines its host repeats.

    Lines are normalised (white space joined, case dropped) and hashed. A line
    found in more than ``max_documents`` documents of one host is boilerplate;
    documents with equal texts count as one. A line of more than
    ``max_line_words`` words may also be part of a text that the host copies with
    small edits. It is boilerplate only if what stands before and after it
    differs in half of the documents at least, as around a notice that all pages
    carry.

    A document is depleted, and not kept, when less than ``min_left`` of its
    words remain once boilerplate lines are removed. It also fails, before any of
    that, with fewer than ``min_words`` words or more than ``max_repeat_percent``
    percent of its words in repeated eight-word windows.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, words_left, frequent_lines, kept``, one row per
    input row; ``frequent_lines`` has the numbers, from 0, of the document's
    boilerplate lines among those with a word, for ``without_lines``.
    Null texts are empty and fail; documents without a host form one host;
    repeated rows get equal results; an empty table gives an empty result.
    Rows are expected to have an id; those without are judged as one document.
    """
    measured = text_measures(docs, id_column, text_column, F.col(host_column).alias("host"))
    measured = measured.withColumn("lines", F.transform("lines", _normalised)).withColumn("like", F.transform("lines", _likeness))
    beside = lambda i: F.coalesce(F.get("like", i), F.lit(0))
    measured = stored(measured.withColumn("lines", F.transform("lines", lambda line, i: F.struct(
        F.xxhash64(line).alias("line"),
        (F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1).alias("words"),
        F.xxhash64(beside(i - 1), beside(i + 1)).alias("around")))).drop("like"), "line-quality")

    lines = (measured.dropDuplicates(["doc", "text_hash"])
             .select("doc", "host", "text_hash", F.posexplode("lines").alias("at", "l"))
             .select("doc", "host", "text_hash", "at", "l.line", "l.words", "l.around"))
    frequent = stored(_frequent_lines(lines, max_documents, max_line_words), "frequent-lines")
    removed = (lines.join(frequent, F.col("host").eqNullSafe(F.col("on_host"))
                          & (F.col("line") == F.col("frequent_line")))
               .groupBy(F.col("doc").alias("of"), F.col("text_hash").alias("of_text"))
               .agg(F.sum("words").alias("removed"), F.collect_list("at").alias("frequent_lines")))
    base_failed = ((F.col("n_words") < min_words)
                   | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return (measured.join(removed, F.col("doc").eqNullSafe(F.col("of"))
                          & (F.col("text_hash") == F.col("of_text")), "left")
            .select(F.col("doc").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", base_failed.alias("base_failed"), left.alias("words_left"),
                    F.coalesce("frequent_lines", F.array().cast("array<int>")).alias("frequent_lines"),
                    (~base_failed & (left >= min_left * F.col("n_words"))).alias("kept")))


def without_lines(text: Column, numbers: Column) -> Column:
    """The text without the lines whose ``numbers``, from 0 among lines with a word, are listed."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    stay = F.filter(F.transform(lines, lambda line, i: F.struct(line.alias("line"), i.alias("i"))),
                    lambda x: ~F.array_contains(numbers, x["i"]))
    return F.when(F.size(numbers) == 0, text).otherwise(F.array_join(F.transform(stay, lambda x: x["line"]), "\n"))
