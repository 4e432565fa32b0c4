"""Export of the validated travel tables to a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from wayfare.schemas import LOAD_ORDER, TABLES
from wayfare.sources.tables import TableFolder


def export_tables(spark: SparkSession, folder: str, url: str,
                  properties: Mapping[str, str], tables: Sequence[str] | None = None,
                  mode: str = "append", batch_size: int = 10_000) -> list[str]:
    """Append each stored table to the database at ``url``, parents first.

    Tables go in key order so a database with foreign keys accepts every
    batch; columns are written by their declared names. Each table is
    written by the executors in parallel JDBC batches. Returns the names
    written, in order.
    """
    wanted = list(tables or LOAD_ORDER)
    order = [name for name in LOAD_ORDER if name in wanted]
    db = TableFolder(spark, folder)
    props = dict(properties)
    props.setdefault("batchsize", str(batch_size))
    for name in order:
        df = db(name).select(*TABLES[name].column_names)
        df.write.jdbc(url, name, mode=mode, properties=props)
    return order
