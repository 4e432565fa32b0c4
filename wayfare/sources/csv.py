"""Headed, quoted CSV feeds read with a declared schema.

The feeds mark a missing value with the literal ``NA``; a blank text field is
a value (the empty string), while a blank or ``NA`` number is missing. Every
field is first read as text, so the reader never guesses a type and a bad
number cannot fail the whole file; each column is then converted to its
declared type, and rows holding a number that does not parse, or that the
parser could not split into fields, go to a reject output instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
MISSING = "NA"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_table(spark: SparkSession, path: str, ddl: str,
                   multi_line: bool = True) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)`` of a headed CSV with the declared schema ``ddl``.

    Text columns: an empty field reads as '' and a field exactly ``NA`` as
    null. Other columns: empty or ``NA`` read as null, anything else must
    parse as the declared type or the row is rejected. ``multi_line`` allows
    quoted fields with line breaks; such a file is read by one task, so large
    inputs should arrive as many files.
    """
    schema = T.StructType.fromDDL(ddl)
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]
                           + [T.StructField(CORRUPT, T.StringType())])
    raw = (spark.read.options(**CSV_OPTIONS)
           .option("multiLine", str(multi_line).lower())
           .option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT)
           .schema(as_text).csv(path))
    values, failures = [], [F.col(CORRUPT).isNotNull()]
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            values.append(F.when(c == F.lit(MISSING), F.lit(None)).otherwise(F.coalesce(c, F.lit("")))
                          .alias(f.name))
            continue
        given = F.when(c.isNull() | (c == F.lit("")) | (c == F.lit(MISSING)), F.lit(None)).otherwise(c)
        parsed = given.try_cast(f.dataType)
        values.append(parsed.alias(f.name))
        failures.append(given.isNotNull() & parsed.isNull())
    bad = F.lit(False)
    for cond in failures:
        bad = bad | cond
    flagged = raw.withColumn("__bad", bad)
    rows = flagged.where(~F.col("__bad")).select(*values)
    rejects = flagged.where(F.col("__bad")).drop("__bad")
    return rows, rejects


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV that ``read_csv_table`` reads back.

    Fields holding commas, quotes or line breaks are quoted with quotes
    doubled; white space is kept; a null is written as an empty field.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
