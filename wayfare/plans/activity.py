"""Active guests per month and year, kept current without rereading old bookings."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.sources.tables import read_table, write_table

STATE = "active_guests"
# 2^14 registers estimate a number of guests within about 1% (one standard error).
SKETCH_BITS = 14


def activity_sketches(hotel_reservations: DataFrame, rent_reservations: DataFrame, flights: DataFrame) -> DataFrame:
    """``period, period_start, guests``: a sketch of the distinct guests active in each month and year."""
    dates = [df.select(F.col(guest).alias("guest_id"), "date") for df, guest in (
        (hotel_reservations, "guest_id"), (rent_reservations, "guest_id"), (flights, "passenger_id"))]
    span = lambda period: F.struct(F.lit(period).alias("period"), F.trunc("date", period).alias("period_start"))
    return (reduce(DataFrame.unionAll, dates).where("guest_id is not null and date is not null")
            .select("guest_id", F.explode(F.array(span("month"), span("year"))).alias("p"))
            .groupBy("p.period", "p.period_start").agg(F.hll_sketch_agg("guest_id", F.lit(SKETCH_BITS)).alias("guests")))


def update_active_guests(spark: SparkSession, state_dir: str, hotel_reservations: DataFrame, rent_reservations: DataFrame,
                         flights: DataFrame) -> DataFrame:
    """Merge a batch into the sketches stored in ``state_dir`` and return the estimate for every period so far.

    The state has one sketch of a few KB per period, whatever the number of
    bookings. Merging the same batch again changes nothing.
    """
    sketches = activity_sketches(hotel_reservations, rent_reservations, flights)
    try:
        sketches = sketches.unionAll(read_table(spark, state_dir, STATE))
    except AnalysisException:  # the first batch
        pass
    merged = sketches.groupBy("period", "period_start").agg(F.hll_union_agg("guests").alias("guests"))
    return write_table(merged, state_dir, STATE).select(
        "period", "period_start", F.hll_sketch_estimate("guests").cast("double").alias("active_guests"))
