"""Cohort retention, recency/frequency/monetary and active-entity counts.

These take column names, so they work on any activity table: hotel
bookings, orders or events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.scalar import fractional_days_since, month_start

_OUT = ["cohort_month", "activity_month", "retention_rate"]


def _activity_months(df: DataFrame, entity: str, when: str) -> DataFrame:
    return (df.where(F.col(entity).isNotNull())
            .select(F.col(entity).alias("entity"), month_start(when).alias("activity_month")))


def _rates(pairs: DataFrame, active_col: str) -> DataFrame:
    """Divide each (cohort, month) count by the cohort's own-month count."""
    own = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("activity_month") == F.col("cohort_month"), F.col(active_col))).over(own)
    return (pairs
            .withColumn("retention_rate", F.col(active_col).cast("double") / size.cast("double") * 100)
            .select(*_OUT)
            .orderBy(F.asc_nulls_last("cohort_month"), F.asc_nulls_last("activity_month")))


def cohort_rates(counts: DataFrame) -> DataFrame:
    """Retention from (cohort_month, activity_month, active) counts."""
    return _rates(counts, "active")


def cohort_retention(df: DataFrame, entity: str, when: str) -> DataFrame:
    """Monthly retention of entities grouped by the month of their first activity.

    An entity's cohort is the month of its earliest non-null date; one with
    only null dates has none. Each (cohort, activity month) with an active
    entity gets distinct active entities / cohort size x 100; a null date
    gives a null activity month. Months are calendar months, so each cohort's
    own month is 100.

    One shuffle on the entity: each entity reduces to its first month and the
    set of months it was active in (bounded by the calendar span, partially
    aggregated on the map side, so a very active entity is not a hot task).
    The (cohort, month) counts are then a small partial aggregate.
    """
    active = _activity_months(df, entity, when)
    per_entity = (active.groupBy("entity")
                  .agg(F.min("activity_month").alias("cohort_month"),
                       F.collect_set("activity_month").alias("months"),
                       F.max(F.col("activity_month").isNull()).alias("has_null"))
                  .where(F.col("cohort_month").isNotNull()))
    months = F.when(F.col("has_null"),
                    F.concat(F.col("months"), F.array(F.lit(None).cast("date")))
                    ).otherwise(F.col("months"))
    pairs = (per_entity.select("cohort_month", F.explode(months).alias("activity_month"))
             .groupBy("cohort_month", "activity_month")
             .agg(F.count(F.lit(1)).alias("active")))
    return _rates(pairs, "active")


def cohort_retention_approx(df: DataFrame, entity: str, when: str, sketch_bits: int = 14) -> DataFrame:
    """Cohort retention with HyperLogLog estimates of the distinct counts.

    The (cohort, month) pairs are exact; only the counts are estimated, so
    the state per pair is a fixed-size sketch however many entities it holds.
    Sketches are close to exact for small counts. Repeated (entity, month) rows
    are dropped first, so a very active entity joins its cohort once per month.
    """
    active = _activity_months(df, entity, when)
    cohorts = (active.groupBy("entity").agg(F.min("activity_month").alias("cohort_month"))
               .where(F.col("cohort_month").isNotNull()))
    pairs = (active.distinct().join(cohorts, "entity")
             .groupBy("cohort_month", "activity_month")
             .agg(F.hll_sketch_estimate(F.hll_sketch_agg("entity", sketch_bits)).alias("active")))
    return _rates(pairs, "active")


def monthly_active_approx(df: DataFrame, entity: str, when: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct entities active in each calendar month."""
    return (df.where(F.col(entity).isNotNull() & F.col(when).isNotNull())
            .groupBy(month_start(when).alias("activity_month"))
            .agg(F.approx_count_distinct(entity, rsd).cast("double").alias("active_guests"))
            .orderBy("activity_month"))


def recency_frequency_monetary(
    df: DataFrame,
    entity: str,
    when: str,
    amount: str,
    as_of: dt.datetime,
    entity_out: str | None = None,
) -> DataFrame:
    """Raw recency (fractional days), frequency and monetary value per entity.

    recency runs from midnight at the start of the latest non-null date to
    ``as_of``; frequency counts every row; monetary sums non-null amounts.
    A null entity is a group of its own. One partially aggregated shuffle.
    """
    out = entity_out or entity
    return (df.groupBy(F.col(entity).alias(out))
            .agg(F.max(F.to_date(when)).alias("last_date"),
                 F.count(F.lit(1)).alias("frequency"),
                 F.sum(amount).alias("monetary"))
            .select(out,
                    fractional_days_since("last_date", as_of).alias("recency"),
                    "frequency", "monetary")
            .orderBy(F.asc_nulls_last(out)))
