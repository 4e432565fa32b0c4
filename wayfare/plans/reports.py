"""Data-quality reports over the raw travel tables.

Each report lists violations of the rules the travel tables declare: primary
keys, references between tables, NOT NULL columns, text lengths and decimal
ranges, and text values that will not convert on load. They run before a
load so that bad rows can be quarantined instead of failing the write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions.scalar import is_clock_time, parse_posting_time, parse_review_time
from wayfare.operators import quality as Q
from wayfare.plans.travel import clean_vehicle_listings
from wayfare.sources.tables import TableFolder

# Declared primary keys of the tables as exported.
PRIMARY_KEYS = [
    ("guests", ["guest_id"]),
    ("user_loyalty", ["guest_id"]),
    ("rooms", ["room_id"]),
    ("hotel_reservations", ["id"]),
    ("rent_reservations", ["id"]),
    ("flights", ["flight_id"]),
    ("ticket_prices", ["ticket_id"]),
    ("rental_reviews", ["guest_id", "car_id", "date"]),
    ("vehicle_listings", ["id"]),
]

# Declared references (child table, child column, parent table, parent column).
# Cars are the cleaned vehicle listings.
REFERENCES = [
    ("rooms", "hotel_id", "hotel_review_feed", "id"),
    ("hotel_reservations", "guest_id", "guests", "guest_id"),
    ("rent_reservations", "guest_id", "guests", "guest_id"),
    ("rental_reviews", "guest_id", "guests", "guest_id"),
    ("flights", "passenger_id", "guests", "guest_id"),
    ("user_loyalty", "guest_id", "guests", "guest_id"),
    ("hotel_reservations", "room_id", "rooms", "room_id"),
    ("rent_reservations", "car_id", "cars", "car_id"),
    ("ticket_prices", "flight_id", "flights", "flight_id"),
]

NOT_NULL = [
    ("guests", "phone"),
    ("hotel_reservations", "reservation_id"),
    ("rent_reservations", "reservation_id"),
    ("ticket_prices", "reservation_id"),
]

LENGTH_LIMITS = {
    "guests": {"username": 50, "first_name": 50, "last_name": 50, "nationality": 50,
               "gender": 10, "email": 100, "phone": 20},
    "rooms": {"room_type": 50},
    "user_loyalty": {"loyalty_group": 50},
    "ticket_prices": {"classes": 50},
    "flights": {"flight_no": 20, "departure": 100, "destination": 100},
    "hotel_review_feed": {"name": 100, "address": 100, "city": 50, "province": 50,
                          "country": 50, "postal_code": 10},
    "vehicle_listings": {c: 255 for c in ("manufacturer", "model", "condition", "cylinders",
                                          "fuel", "paint_color", "type")},
}
DECIMAL_LIMITS = {"hotel_review_feed": {"reviews_rating": (2, 1)}}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every null or repeated primary-key value, per table."""
    t = TableFolder(spark, folder)
    return _union([Q.primary_key_violations(t(name), name, key) for name, key in PRIMARY_KEYS])


def _parent(t: TableFolder, name: str, column: str) -> DataFrame:
    if name == "cars":
        return clean_vehicle_listings(t("vehicle_listings")).select(F.col("id").alias(column))
    return t(name).select(column)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Child key values without a parent row, per declared reference."""
    t = TableFolder(spark, folder)
    return _union([
        Q.foreign_key_violations(t(child), ccol, _parent(t, parent, pcol), pcol,
                                 f"{child}.{ccol}->{parent}.{pcol}")
        for child, ccol, parent, pcol in REFERENCES])


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of every NOT NULL column, zero counts included."""
    t = TableFolder(spark, folder)
    return _union([Q.null_counts(t(name), name, [col]) for name, col in NOT_NULL])


def check_type_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Values over their declared text length or decimal range, per column."""
    t = TableFolder(spark, folder)
    return _union([Q.bound_violations(t(name), name, lengths, DECIMAL_LIMITS.get(name))
                   for name, lengths in LENGTH_LIMITS.items()])


def find_type_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text values that will not convert to their date, timestamp or time type."""
    t = TableFolder(spark, folder)
    feed, listings, flights = t("hotel_review_feed"), t("vehicle_listings"), t("flights")
    return _union([
        Q.conversion_rejects(feed, "hotel_review_feed", "reviews_date",
                             parse_review_time("reviews_date").isNotNull()),
        Q.conversion_rejects(listings, "vehicle_listings", "posting_date",
                             parse_posting_time("posting_date").isNotNull()),
        Q.conversion_rejects(flights, "flights", "take_off", is_clock_time("take_off")),
        Q.conversion_rejects(flights, "flights", "landing", is_clock_time("landing")),
    ])
