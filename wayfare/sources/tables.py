"""Parquet table folders: one sub-folder (or file) per table name."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


class TableFolder:
    """Lazy access to the tables of one folder, by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __call__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)


def write_table(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None):
    """Write ``df`` as table ``name``, replacing any earlier version.

    The rows are written once, to a folder of their own, which takes the table's
    name when it is complete. Until then the earlier version is the table, so a
    stopped or failed write leaves it as it was. After that it is kept under
    ``_replaced``, which can be emptied when no job reads it.
    """
    spark, root = df.sparkSession, folder.rstrip("/")
    version = f"{name}-{uuid.uuid4().hex[:12]}"
    if partition_by:  # else each task would write to every partition's folder
        df = df.hint("rebalance", *partition_by)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(f"{root}/_written/{version}")

    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    table = path(table_path(folder, name))
    files = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(table):
        files.mkdirs(path(f"{root}/_replaced"))
        _rename(files, table, path(f"{root}/_replaced/{version}"))
    _rename(files, path(f"{root}/_written/{version}"), table)
    return spark.read.parquet(table_path(folder, name))


def _rename(files, source, target) -> None:
    if not files.rename(source, target):
        raise OSError(f"could not rename {source} to {target}")


def append_table(df: DataFrame, folder: str, name: str, columns: list[str]) -> None:
    """Append rows to table ``name``, matching the declared columns by name."""
    df.select(*columns).write.mode("append").parquet(table_path(folder, name))


def create_table(spark: SparkSession, folder: str, name: str, ddl: str | StructType,
                 if_not_exists: bool = False) -> DataFrame:
    """Create table ``name`` as an empty Parquet table with the declared schema.

    Raises when the table already holds data, unless ``if_not_exists`` is set,
    in which case the existing table is returned unchanged.
    """
    path = table_path(folder, name)
    try:
        existing = spark.read.parquet(path)
    except AnalysisException:
        existing = None
    if existing is not None:
        if if_not_exists:
            return existing
        raise ValueError(f"table {name} already exists at {path}")
    empty = spark.createDataFrame([], ddl)
    empty.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
