"""Trips of guests, and hotel stays that clash over a room."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.intervals import contested_days, merge_near
from wayfare.plans.travel import bookings_once
from wayfare.sources.tables import TableFolder

KINDS = ["hotel_bookings", "rentals", "flights"]


def trips(hotel_reservations: DataFrame, rent_reservations: DataFrame, flights: DataFrame, gap: int = 1) -> DataFrame:
    """Each guest's bookings, rentals and flights as trips.

    A booking or rental lasts from its date for its nights or days, a flight for
    its day. Whatever starts at most ``gap`` days after the latest end of all
    that came before belongs to the same trip.
    """
    def items(df: DataFrame, kind: str, guest: str, days: str | None) -> DataFrame:
        last = F.date_add("date", F.greatest(F.coalesce(days, F.lit(0)), F.lit(0))) if days else F.col("date")
        return df.where(F.col(guest).isNotNull() & F.col("date").isNotNull()).select(
            F.col(guest).alias("guest_id"), F.col("date").alias("trip_start"), last.alias("trip_end"),
            *[F.lit(int(k == kind)).cast("long").alias(k) for k in KINDS])

    every = (items(bookings_once(hotel_reservations, ["guest_id", "date", "nights"]), "hotel_bookings", "guest_id", "nights")
             .unionAll(items(rent_reservations, "rentals", "guest_id", "duration"))
             .unionAll(items(flights, "flights", "passenger_id", None)))
    return merge_near(every, "guest_id", "trip_start", "trip_end", gap, KINDS)


def clashing_stays(hotel_reservations: DataFrame) -> DataFrame:
    """Bookings that hold a room on a night that another booking holds too.

    The day of departure is free. ``clash_nights`` counts such nights of the
    booking and ``first_clash`` is the first. Bookings without a room, a date or
    a night hold nothing.
    """
    stays = (bookings_once(hotel_reservations, ["room_id", "date", "nights"])
             .where(F.col("room_id").isNotNull() & F.col("date").isNotNull() & (F.col("nights") >= 1))
             .withColumn("leaves", F.date_add("date", F.col("nights"))))
    marks = contested_days(stays, "room_id", "date", "leaves").where("before > 0 or next is not null")
    arrival = marks.select("room_id", F.col("day").alias("date"), F.col("before").alias("until_arrival"),
                           F.col("next").alias("first_clash"))
    departure = marks.select("room_id", F.col("day").alias("leaves"), F.col("before").alias("until_departure"))
    return (stays.join(arrival, ["room_id", "date"]).join(departure, ["room_id", "leaves"])
            .withColumn("clash_nights", (F.col("until_departure") - F.col("until_arrival")).cast("int"))
            .where("clash_nights > 0").select("id", "room_id", "date", "nights", "clash_nights", "first_clash"))


def guest_trips(spark: SparkSession, folder: str, gap: int = 1) -> DataFrame:
    """Trips of all guests, so that travel can be analysed by journey."""
    t = TableFolder(spark, folder)
    return trips(t("hotel_reservations"), t("rent_reservations"), t("flights"), gap)


def double_booked_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Hotel bookings whose guests have to be moved, or others for them."""
    return clashing_stays(TableFolder(spark, folder)("hotel_reservations"))
