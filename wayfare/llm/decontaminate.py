"""Find documents that contain passages of a benchmark."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.llm.words import lower_ascii, split_words, stored

# Letters and digits of ASCII, and everything beyond ASCII, make up words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark_words(text: Column) -> Column:
    return split_words(lower_ascii(text), SEPARATORS)


def _blocks(df: DataFrame, key: str, rows_per_block: int) -> Iterator[DataFrame]:
    """``df`` in parts of about ``rows_per_block`` rows, each small enough to broadcast."""
    n = max(1, -(-df.count() // rows_per_block))
    for block in range(n):
        yield F.broadcast(df if n == 1 else df.where(F.pmod(F.col(key), F.lit(n)) == block))


def item_windows(items: DataFrame, item_column: str, text_column: str, window: int) -> DataFrame:
    """Distinct windows of ``window`` words over the items, with the ids of their items.

    An item of fewer words, but not none, is one window.
    """
    words = items.select(F.col(item_column).cast("string").alias("item"),
                         benchmark_words(F.col(text_column)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (words.select("item", F.explode(F.transform(
                starts, lambda i: F.slice("words", i, F.lit(window)))).alias("window_words"))
            .groupBy("window_words").agg(F.collect_set("item").alias("items"))
            .withColumn("window_id", F.xxhash64("window_words")))


def contaminated_documents(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                           text_column: str = "text", item_column: str = "item_id",
                           item_text_column: str = "text", *, window: int = 13,
                           min_hit_percent: int = 5, rows_per_block: int = 100_000) -> DataFrame:
    """Mark documents in which at least ``min_hit_percent`` percent of the words are benchmark words.

    A document word is hit when it lies in an occurrence of any benchmark
    window. The windows are joined to the documents by a prefix filter: since a
    window must be contained whole, one token of it must occur in the document,
    so each window is looked up by its rarest word alone, with rarity counted
    over all documents. A match fixes where the window would start; it counts
    when the window fits between the document's ends and all its words agree.

    Benchmark tables are broadcast in blocks of at most ``rows_per_block`` rows
    after counting them, so a large benchmark takes more passes, not more memory.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``,
    one row per input row. ``items_sha256`` is the SHA-256 of the ids of all
    items with an occurring window, sorted as strings and joined by commas.
    Null or wordless texts have no words and no hits; null and wordless items
    are ignored; repeated items and rows change nothing; rows that share an id
    are judged on all their hits.
    """
    windows = stored(item_windows(items, item_column, item_text_column, window), "benchmark-windows")
    tokens = docs.select(F.col(id_column).alias("doc"),
                         benchmark_words(F.col(text_column)).alias("words"))

    vocabulary = windows.select(F.explode("window_words").alias("token")).distinct() \
        .select(F.xxhash64("token").alias("key"), "token")
    vocabulary = stored(vocabulary, "benchmark-vocabulary")
    each = tokens.select(F.explode("words").alias("word")).select(F.xxhash64("word").alias("hash"))
    rarity = None
    for block in _blocks(vocabulary, "key", rows_per_block):
        counted = each.join(block.select("key"), F.col("hash") == F.col("key")).groupBy("key").count()
        rarity = counted if rarity is None else rarity.unionAll(counted)
    rarity = stored(rarity, "benchmark-rarity")

    # A window whose rarest word is absent from the corpus has no match in the inner join below.
    placed = windows.select("window_id", "window_words", F.posexplode("window_words").alias("offset", "token"))
    placed = placed.withColumn("key", F.xxhash64("token")).join(
        rarity.withColumnRenamed("key", "known"), F.col("key") == F.col("known"), "left")
    rarest = placed.groupBy("window_id", "window_words").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "key", "offset")).alias("first"))
    index = stored(rarest.where(F.col("first.count") > 0).select(
        "window_id", "window_words", F.size("window_words").alias("length"),
        F.col("first.key").alias("key"), F.col("first.offset").alias("offset")), "benchmark-index")

    at = tokens.select("doc", "words", F.size("words").alias("n"), F.posexplode("words").alias("pos", "word"))
    start = F.col("pos") - F.col("offset")
    hits = None
    for block in _blocks(index, "key", rows_per_block):
        found = at.join(block, (F.xxhash64("word") == F.col("key")) & (start >= 0)
                        & (start + F.col("length") <= F.col("n"))
                        & (F.slice("words", start + 1, F.col("length")) == F.col("window_words")))
        found = found.select("doc", start.alias("start"), (start + F.col("length")).alias("end"), "window_id")
        hits = found if hits is None else hits.unionAll(found)
    hits = stored(hits, "benchmark-hits")

    before = (Window.partitionBy("doc").orderBy("start", "end")
              .rowsBetween(Window.unboundedPreceding, -1))
    reached = F.coalesce(F.max("end").over(before), F.lit(0))
    covered = hits.select("doc", F.greatest(F.col("end") - F.greatest("start", reached), F.lit(0)).alias("new")) \
        .groupBy("doc").agg(F.sum("new").alias("n_hit"))
    named = (hits.select("doc", "window_id").distinct()
             .join(windows.select("window_id", F.explode("items").alias("item")), "window_id")
             .groupBy("doc").agg(F.sort_array(F.collect_set("item")).alias("found_items")))
    found = covered.join(named, "doc", "left").withColumnRenamed("doc", "of")

    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    found_items = F.coalesce("found_items", F.array().cast("array<string>"))
    counted = tokens.select("doc", F.size("words").cast("long").alias("n_words"))
    return counted.join(found, F.col("doc") == F.col("of"), "left").select(
        F.col("doc").alias("doc_id"), "n_words", n_hit.alias("n_hit"),
        F.size(found_items).cast("long").alias("n_items"),
        F.sha2(F.array_join(found_items, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))).alias("contaminated"))
