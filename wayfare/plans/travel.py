"""Common views over the raw travel tables.

The operational exports carry exact copies of some rows, and the review feed
repeats hotel attributes on every review, so the analytics read these views
rather than the raw tables. Each takes only the columns it is asked for, so
column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.schemas import CAR_COLUMNS
from wayfare.sources.tables import TableFolder

BOOKING_COLUMNS = ["id", "reservation_id", "guest_id", "room_id", "date", "nights", "prices"]


def bookings_once(hotel_reservations: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Hotel bookings, one row per booking id.

    Rows of the export that share an id are exact copies, so keeping any one
    of them is deterministic.
    """
    cols = list(dict.fromkeys(["id"] + list(columns or BOOKING_COLUMNS)))
    return hotel_reservations.select(*cols).dropDuplicates(["id"])


def tickets_once(ticket_prices: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Tickets, one row per ticket id (rows sharing an id are copies)."""
    cols = list(dict.fromkeys(["ticket_id"] + list(columns or ticket_prices.columns)))
    return ticket_prices.select(*cols).dropDuplicates(["ticket_id"])


def feed_hotels(hotel_review_feed: DataFrame) -> DataFrame:
    """Each distinct (id, name, city) of the review feed: a hotel."""
    return hotel_review_feed.select("id", "name", "city").distinct()


def feed_reviews(hotel_review_feed: DataFrame) -> DataFrame:
    """Each distinct (id, reviews_date, reviews_text, reviews_rating): a review."""
    return hotel_review_feed.select("id", "reviews_date", "reviews_text", "reviews_rating").distinct()


def complete_listing_rows(vehicle_listings: DataFrame) -> DataFrame:
    """The eleven car columns of every complete listing row, state upper-cased.

    A row is dropped when any kept column is null or, for text, exactly
    ``NA`` (the source's missing-value marker); empty strings are values. The
    state is upper-cased without trimming. Repeated rows are not removed here:
    the rule is per row, so it can run before a filter or join that shrinks
    the listings, and the deduplication after it.
    """
    kept = vehicle_listings.select(*CAR_COLUMNS)
    text = [f.name for f in kept.schema.fields if f.dataType.simpleString() == "string"]
    complete = None
    for c in CAR_COLUMNS:
        cond = F.col(c).isNotNull()
        if c in text:
            cond = cond & (F.col(c) != F.lit("NA"))
        complete = cond if complete is None else complete & cond
    return kept.where(complete).withColumn("state", F.upper("state"))


def clean_vehicle_listings(vehicle_listings: DataFrame) -> DataFrame:
    """Cleaned cars: complete listing rows with exact repeats kept once.

    Rows sharing a listing id are copies in the source, so this leaves one
    row per listing id.
    """
    return complete_listing_rows(vehicle_listings).distinct()


# -- the same views over a built database -------------------------------------------

def _reviewed_hotels(db: TableFolder) -> DataFrame:
    """Hotels with their reviews, in the shape of the review feed."""
    hotels = db("hotels").select(F.col("hotel_id").alias("id"), "name", "address", "city",
                                 F.col("state").alias("province"), "country", F.col("zip_code").alias("postal_code"))
    reviews = db("hotel_reviews").select(
        F.col("hotel_id").alias("__hotel"), F.date_format("date", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("reviews_date"),
        F.col("reviews").alias("reviews_text"), F.col("rating_score").cast("double").alias("reviews_rating"))
    return hotels.join(reviews, F.col("id") == F.col("__hotel"), "left").drop("__hotel")


def _listed_cars(db: TableFolder) -> DataFrame:
    """Cars with the state of their rental company, in the shape of cleaned listings."""
    companies = db("car_rental_companies").select("car_company_id", "state")
    return db("cars").join(companies, "car_company_id").withColumnRenamed("car_id", "id").select(*CAR_COLUMNS)


DATABASE_VIEWS: dict[str, Callable[[TableFolder], DataFrame]] = {
    "hotel_review_feed": _reviewed_hotels,
    "vehicle_listings": _listed_cars,
}


class TravelTables(TableFolder):
    """The tables that the analytics read, from a folder of raw tables or a built database.

    A database has hotels, reviews and cars instead of the feeds that they came
    from; they are given in the shape of these feeds.
    """

    def stored(self, name: str) -> DataFrame | None:
        """The table of that name, or None."""
        try:
            return super().__call__(name)
        except AnalysisException:
            return None

    def __call__(self, name: str) -> DataFrame:
        table = self.stored(name) if name in DATABASE_VIEWS else super().__call__(name)
        return DATABASE_VIEWS[name](self) if table is None else table
