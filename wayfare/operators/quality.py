"""Data-quality checks: keys, references, required values and type limits.

Parquet enforces no key or type constraint, so each rule is a job that
returns its violations as a DataFrame. Every check aggregates before it
joins: child key values are counted per value, then anti-joined with the
distinct parent keys, so a hot value costs one row, not its whole group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.functions.scalar import fits_decimal
from wayfare.schemas import TableSpec

PK_SCHEMA = "table_name string, key_value string, reason string, rows bigint"


def _key_text(df: DataFrame, key: Sequence[str]) -> Column:
    parts = []
    for c in key:
        dtype = df.schema[c].dataType.simpleString()
        parts.append(F.date_format(c, "yyyy-MM-dd") if dtype == "date" else F.col(c).cast("string"))
    return F.concat_ws("|", *parts)


def _any_null(key: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in key:
        cond = cond | F.col(c).isNull()
    return cond


def primary_key_violations(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """Null and repeated values of a declared primary key.

    Rows with any null key part are reported together as reason 'null';
    every non-null key value held by two or more rows as 'duplicate', with
    its parts joined by '|' (dates as yyyy-MM-dd).
    """
    key = list(key)
    nulls = (df.where(_any_null(key)).agg(F.count(F.lit(1)).alias("rows"))
             .where(F.col("rows") > 0)
             .select(F.lit(table_name).alias("table_name"),
                     F.lit(None).cast("string").alias("key_value"),
                     F.lit("null").alias("reason"), "rows"))
    dups = (df.where(~_any_null(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))
    dups = dups.select(F.lit(table_name).alias("table_name"), _key_text(dups, key).alias("key_value"),
                       F.lit("duplicate").alias("reason"), "rows")
    return nulls.unionByName(dups)


def foreign_key_violations(child: DataFrame, child_col: str, parent: DataFrame,
                           parent_col: str, reference: str) -> DataFrame:
    """Non-null child values without an equal parent value, with their row counts."""
    counts = (child.where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("v"))
              .agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(parent_col).alias("v")).distinct()
    return counts.join(parents, "v", "left_anti").select(
        F.lit(reference).alias("reference"), F.col("v").cast("bigint").alias("child_value"), "rows")


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """One row per column with the number of rows holding a null there."""
    one = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return one.unpivot([], list(columns), "column_name", "null_rows").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("null_rows").cast("bigint"))


def bound_violations(df: DataFrame, table_name: str, lengths: Mapping[str, int],
                     decimals: Mapping[str, tuple[int, int]] | None = None) -> DataFrame:
    """Per column: rows over a text length limit or not fitting a decimal type.

    Length counts Unicode code points; a number violates decimal(p, s) when,
    rounded to s places, it needs more than p - s integer digits. Nulls never
    violate. One row per listed column, also with zero violations.
    """
    decimals = dict(decimals or {})
    aggs, types = [], {}
    for c, n in lengths.items():
        aggs.append(F.count_if(F.length(c) > F.lit(n)).alias(c))
        types[c] = f"varchar({n})"
    for c, (p, s) in decimals.items():
        aggs.append(F.count_if(~fits_decimal(c, p, s)).alias(c))
        types[c] = f"decimal({p},{s})"
    one = df.agg(*aggs)
    type_map = F.create_map(*[x for c, t in types.items() for x in (F.lit(c), F.lit(t))])
    return one.unpivot([], list(types), "column_name", "violations").select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.element_at(type_map, F.col("column_name")).alias("declared_type"),
        F.col("violations").cast("bigint"))


def conversion_rejects(df: DataFrame, table_name: str, column: str, converts: Column) -> DataFrame:
    """Distinct non-null raw values for which ``converts`` is false, with counts."""
    return (df.where(F.col(column).isNotNull() & ~F.coalesce(converts, F.lit(False)))
            .groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    "raw_value", "rows"))


def unknown_keys(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """The distinct non-null values of ``column`` that the first column of ``parent`` lacks.

    Rows are then joined to these few values instead of to all parent keys, so
    a value held by many rows is reduced before it is compared.
    """
    known = parent.select(F.col(parent.columns[0]).alias(column)).distinct()
    return child.select(column).where(F.col(column).isNotNull()).distinct().join(known, column, "left_anti")


def flag_rows(df: DataFrame, spec: TableSpec,
              parents: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """``df`` with a ``reasons`` array of every rule of ``spec`` each row breaks.

    Reasons: ``null_<col>`` for a null key part or NOT NULL column,
    ``duplicate_key`` for a key value held by several rows, ``too_long_<col>``,
    ``overflow_<col>`` for a value that does not fit its decimal type, and
    ``unknown_<col>`` for a value missing from the parent given in
    ``parents`` (a DataFrame whose single column holds the parent keys).
    Key counts and parent keys are aggregated before they are joined back.
    """
    parents = dict(parents or {})
    checks: list[Column] = []
    for c in dict.fromkeys(list(spec.primary_key) + list(spec.not_null)):
        checks.append(F.when(F.col(c).isNull(), F.lit(f"null_{c}")))
    for c, n in spec.lengths.items():
        checks.append(F.when(F.length(c) > F.lit(n), F.lit(f"too_long_{c}")))
    for c, t in spec.decimal_columns().items():
        checks.append(F.when(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull(),
                             F.lit(f"overflow_{c}")))
    work = df
    if spec.primary_key:
        key = list(spec.primary_key)
        counts = (df.where(~_any_null(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("__pk_n"))
                  .where(F.col("__pk_n") > 1))
        work = work.join(counts, key, "left")
        checks.append(F.when(F.col("__pk_n").isNotNull(), F.lit("duplicate_key")))
    for i, (c, keys) in enumerate(parents.items()):
        flag = f"__fk{i}"
        work = work.join(unknown_keys(df, c, keys).withColumn(flag, F.lit(True)), c, "left")
        checks.append(F.when(F.col(flag).isNotNull(), F.lit(f"unknown_{c}")))
    reasons = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
    return work.select(*[F.col(c) for c in spec.column_names], reasons.alias("reasons"))


def split_flagged(flagged: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """``(loadable rows cast to the declared types, quarantined rows with reasons)``."""
    good = flagged.where(F.size("reasons") == 0).select(
        *[F.col(c).cast(t).alias(c) for c, t in spec.columns])
    return good, flagged.where(F.size("reasons") > 0)


def validate(df: DataFrame, spec: TableSpec,
             parents: Mapping[str, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that satisfy ``spec`` and a quarantine with reasons."""
    return split_flagged(flag_rows(df, spec, parents), spec)
