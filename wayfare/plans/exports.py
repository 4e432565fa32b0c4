"""Cars as numbered batches for a loader, and small appends to a very large table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.operators.ids import dense_ids
from wayfare.plans.travel import clean_vehicle_listings
from wayfare.session import new_run_dir
from wayfare.sources.tables import TableFolder, create_table, read_table, table_path, write_table

# Batches of up to so many ids are looked up in a stored table through its Bloom filters.
IDS_PER_SCAN = 5000
# Ids in one list. The Parquet reader compares with them one inside the other, and long lists overflow its stack.
IDS_PER_LIST = 100
IN_FILTER = "spark.sql.parquet.pushdown.inFilterThreshold"


def write_batches(df: DataFrame, folder: str, name: str, key: str, size: int) -> DataFrame:
    """Write the rows in ascending ``key`` order as batches of ``size``, each in a folder ``batch=<number>``.

    Which rows a batch holds depends on the keys alone. They are integers without repeats.
    """
    numbered = dense_ids(df, [key], id_col="__position")
    return write_table(numbered.withColumn("batch", F.expr(f"(__position - 1) div {int(size)} + 1")).drop("__position"),
                       folder, name, partition_by=["batch"])


def read_rows(spark: SparkSession, folder: str, name: str, key: str, size: int, first: int, last: int) -> DataFrame:
    """The rows at positions ``first`` to ``last`` (from 1, inclusive) of batches of ``size``; other batches aren't read."""
    batches = read_table(spark, folder, name).where(F.col("batch").between((first - 1) // size + 1, (last - 1) // size + 1))
    place = (F.col("batch") - 1) * size + F.row_number().over(Window.partitionBy("batch").orderBy(key))
    return batches.withColumn("__position", place).where(F.col("__position").between(first, last)).drop("__position", "batch")


def export_car_batches(spark: SparkSession, folder: str, size: int = 2000, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned cars as numbered batches of consecutive rows; return what each holds."""
    cars = clean_vehicle_listings(TableFolder(spark, folder)("vehicle_listings"))
    written = write_batches(cars, out_dir or new_run_dir(spark, "car-batches"), "cars", "id", size)
    return written.groupBy(F.col("batch").cast("long").alias("batch")).agg(
        F.count("*").alias("rows"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))


# -- appends ------------------------------------------------------------------------

def append_indexed(df: DataFrame, folder: str, name: str, key: str, keys_per_file: int = 1_000_000) -> None:
    """Append rows sorted by ``key``, with a Bloom filter on it in every row group.

    A search for a few keys then skips the row groups that lack them, so
    ``keys_per_file`` should not be far below what a file holds.
    """
    (df.repartitionByRange(key).sortWithinPartitions(key).write.mode("append")
     .option(f"parquet.bloom.filter.enabled#{key}", "true")
     .option(f"parquet.bloom.filter.expected.ndv#{key}", str(keys_per_file))
     .parquet(table_path(folder, name)))


@contextmanager
def _long_lists_pushed_down(spark: SparkSession) -> Iterator[None]:
    """Let lists of ids reach the Parquet reader, which else gets only their least and greatest."""
    before = spark.conf.get(IN_FILTER)
    spark.conf.set(IN_FILTER, str(IDS_PER_LIST))
    try:
        yield
    finally:
        spark.conf.set(IN_FILTER, before)


def _is_among(key: str, ids: Sequence) -> Column:
    """Whether the column holds one of ``ids``, as short lists; whole numbers are written as SQL, which is parsed at once."""
    numbers = all(type(i) is int for i in ids)
    return reduce(or_, [F.expr(f"`{key}` in ({', '.join(map(str, some))})") if numbers else F.col(key).isin(list(some))
                        for some in batched(ids, IDS_PER_LIST)], F.lit(False))


def append_new_rows(spark: SparkSession, batch: DataFrame, folder: str, name: str, key: str, report_dir: str) -> DataFrame:
    """Append each row of ``batch`` whose ``key`` isn't stored yet, once; return ``key, appended`` for all of its keys.

    Stored rows are neither rewritten nor read as a whole: the Parquet reader skips
    row groups by the bounds and Bloom filters of the key. A batch of more than
    ``IDS_PER_SCAN`` keys would hit most Bloom filters, so it is joined with the
    stored keys between its least and greatest. The report is written before the append
    and read back, so it stays what it was. A batch that arrives again adds nothing;
    the first one creates the table.
    """
    batch = write_table(batch.where(F.col(key).isNotNull()).dropDuplicates([key]), report_dir, f"{name}_batch")
    stored = create_table(spark, folder, name, batch.schema, if_not_exists=True)
    keys = batch.select(key)
    some = [row[0] for row in keys.limit(IDS_PER_SCAN + 1).collect()]
    if len(some) > IDS_PER_SCAN:
        found = stored.where(F.col(key).between(*keys.agg(F.min(key), F.max(key)).first())).join(keys, key, "left_semi")
    else:
        found = stored.where(_is_among(key, some))
    found = found.select(key).distinct().withColumn("__known", F.lit(True))
    with _long_lists_pushed_down(spark):
        report = write_table(keys.join(found, key, "left").select(key, F.col("__known").isNull().alias("appended")),
                             report_dir, f"{name}_report")
    new = batch.join(report.where("appended").select(key), key, "left_semi")
    if not new.isEmpty():
        append_indexed(new.select(*stored.columns), folder, name, key)
    return report
