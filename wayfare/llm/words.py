"""Column expressions for words, lines and letter case, and tables kept between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.session import new_run_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Keys hashed to so many slots are few enough to broadcast at any size of the corpus.
KEY_SLOTS = 1 << 21
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """The non-empty runs between ``separators``; no words for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case.

    ``lower`` is exact and much faster for texts of plain ASCII, which have as
    many bytes as characters.
    """
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder on the cluster's shared storage and read it back.

    Later steps then start from the files instead of repeating the work, and
    losing an executor costs only the tasks it was running.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_keys_in(df: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` is among the distinct, non-null ``keys``.

    The slots that the keys hash to are broadcast first and spare most other
    rows the shuffle to the exact join.
    """
    slot = lambda name: F.pmod(F.xxhash64(name), F.lit(KEY_SLOTS))
    used = F.broadcast(keys.select(slot(key).alias("used_slot")).distinct())
    return (df.join(used, slot(column) == F.col("used_slot"), "left_semi")
            .join(keys.select(F.col(key).alias("wanted_key")), F.col(column) == F.col("wanted_key"))
            .drop("wanted_key"))
