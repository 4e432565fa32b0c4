"""Runnable jobs: each reads the tables of one folder and returns its result.

A job takes the Spark session and the folder holding the raw tables, or a
database built from them, as ``<folder>/<table>.parquet``. Parameters that a report needs, such as a city
or a date, default to values the data itself determines (for example the
most frequent city of the review feed), so every job's work grows with its
tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions.scalar import FLIGHT_REVIEW_SCORES, label_to_score
from wayfare.operators import ids, rows
from wayfare.plans import analytics as A
from wayfare.plans import travel
from wayfare.plans.loads import companies_of
from wayfare.plans.travel import TravelTables
from wayfare.session import new_run_dir
from wayfare.sources.tables import write_table

RFM_AS_OF = dt.datetime(2023, 1, 1, 0, 0, 0)
ORDERS_AS_OF = dt.datetime(2002, 1, 1, 12, 0, 0)


def top_city(spark: SparkSession, folder: str) -> str:
    """The most frequent city of the review feed (one value)."""
    row = A.most_frequent_city(TravelTables(spark, folder)("hotel_review_feed")).first()
    return row["city"] if row else ""


def top_city_day(spark: SparkSession, folder: str) -> tuple[dt.date | None, str]:
    """(date, city): the busiest booking day of the most frequent city."""
    t = TravelTables(spark, folder)
    city = top_city(spark, folder)
    row = A.busiest_city_day(t("hotel_reservations"), t("rooms"), t("hotel_review_feed"),
                             city).first()
    return (row["date"] if row else None), city


def hotel_bookings_by_city(spark: SparkSession, folder: str, p_city: str | None = None) -> DataFrame:
    """Every booking in ``p_city`` (default: the feed's most frequent city)."""
    t = TravelTables(spark, folder)
    city = top_city(spark, folder) if p_city is None else p_city
    return A.hotel_bookings_by_city(t("hotel_reservations"), t("rooms"), t("hotel_review_feed"),
                                    city)


def rental_price_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily price of each rental with its company's name and city.

    The listings are read once: only the ids and states of complete ones are kept for both lookups.
    """
    t = TravelTables(spark, folder)
    cars = write_table(travel.complete_listing_rows(t("vehicle_listings")).select("id", "state").distinct(),
                       new_run_dir(spark, "rented-cars"), "car_states")
    companies = t.stored("car_rental_companies")
    return A.rental_price_per_day(t("rent_reservations"), cars, companies_of(cars, t("street_addresses"))
                                  if companies is None else companies)


def hotel_rating_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Mean review rating and booking revenue of every reviewed hotel."""
    t = TravelTables(spark, folder)
    return A.hotel_rating_revenue(t("hotel_review_feed"), t("rooms"), t("hotel_reservations"))


def car_model_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rental rating per make and model that was reviewed or rented."""
    t = TravelTables(spark, folder)
    return A.car_model_ratings(t("rental_reviews"), t("rent_reservations"), t("vehicle_listings"))


def ticket_class_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets per loyalty group and class, with the share within the group."""
    t = TravelTables(spark, folder)
    return A.ticket_class_mix(t("ticket_prices"), t("flights"), t("guests"), t("user_loyalty"))


def guest_revenue_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    """Per-guest revenue and points by the legacy report's rules."""
    t = TravelTables(spark, folder)
    return A.guest_revenue_loyalty(t("guests"), t("hotel_reservations"), t("ticket_prices"),
                                   t("rent_reservations"), t("user_loyalty"), t("flights"))


def guest_revenue_loyalty_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Per-guest hotel, ticket and rental revenue and points, done right."""
    t = TravelTables(spark, folder)
    return A.guest_revenue_loyalty_corrected(t("guests"), t("hotel_reservations"),
                                             t("ticket_prices"), t("flights"),
                                             t("rent_reservations"), t("user_loyalty"))


def guest_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-guest service counts, service combination, tier and revenue."""
    t = TravelTables(spark, folder)
    return A.guest_activity_profile(t("guests"), t("hotel_reservations"), t("rent_reservations"),
                                    t("flights"), t("ticket_prices"), t("user_loyalty"))


def loyalty_group_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Hotel booking revenue per loyalty group."""
    t = TravelTables(spark, folder)
    return A.loyalty_group_revenue(t("hotel_reservations"), t("user_loyalty"))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention of guests by the month of their first booking."""
    return A.cohort_retention(TravelTables(spark, folder)("hotel_reservations"))


def cohort_retention_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort retention with estimated distinct counts."""
    return A.cohort_retention_approx(TravelTables(spark, folder)("hotel_reservations"))


def approx_monthly_active_guests(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct guests with a booking per month."""
    return A.approx_monthly_active_guests(TravelTables(spark, folder)("hotel_reservations"))


def guest_rfm(spark: SparkSession, folder: str, as_of: dt.datetime = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value of each guest at ``as_of``."""
    return A.guest_rfm(TravelTables(spark, folder)("hotel_reservations"), as_of)


def service_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of all guests in each exclusive combination of services."""
    t = TravelTables(spark, folder)
    return A.service_mix(t("guests"), t("hotel_reservations"), t("rent_reservations"), t("flights"))


def cheapest_hotel_booking(spark: SparkSession, folder: str, p_date: dt.date | None = None,
                           p_city: str | None = None) -> DataFrame:
    """Cheapest booking on ``p_date`` in ``p_city`` (default: the busiest day of the top city)."""
    t = TravelTables(spark, folder)
    if p_date is None or p_city is None:
        day, city = top_city_day(spark, folder)
        p_date = day if p_date is None else p_date
        p_city = city if p_city is None else p_city
    return A.cheapest_hotel_booking(t("hotel_reservations"), t("rooms"), t("hotel_review_feed"),
                                    p_date, p_city)


def cheapest_booking_per_city_day(spark: SparkSession, folder: str) -> DataFrame:
    """The cheapest booking of every (city, date)."""
    t = TravelTables(spark, folder)
    return A.cheapest_booking_per_city_day(t("hotel_reservations"), t("rooms"),
                                           t("hotel_review_feed"))


def cohort_retention_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention of customers by the month of their first order."""
    return A.cohort_retention_orders(TravelTables(spark, folder)("orders"))


def rfm_orders(spark: SparkSession, folder: str, as_of: dt.datetime = ORDERS_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value of each customer's orders at ``as_of``."""
    return A.rfm_orders(TravelTables(spark, folder)("orders"), as_of)


def share_of_group_lineitem(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per return flag and status with their share of the flag."""
    return A.share_of_group_lineitem(TravelTables(spark, folder)("lineitem"))


def clean_vehicle_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings reduced to the eleven car columns, complete rows only, once each."""
    return travel.clean_vehicle_listings(TravelTables(spark, folder)("vehicle_listings"))


def dense_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct listing ids numbered 1..n in ascending order."""
    listing_ids = TravelTables(spark, folder)("vehicle_listings").select("id").distinct()
    return ids.dense_ids(listing_ids, ["id"], id_col="dense_id")


def keep_first_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The first fare row (smallest row_index) of each airline."""
    return rows.keep_first_by_key(TravelTables(spark, folder)("fare_feed"), ["airline"],
                                  ["row_index"])


def dedupe_review_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct review-feed rows with their number of copies."""
    return rows.distinct_with_copies(TravelTables(spark, folder)("hotel_review_feed"))


def score_review_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each rental review phrase with its flight-review score and row count."""
    reviews = TravelTables(spark, folder)("rental_reviews")
    return (reviews.groupBy("reviews").agg(F.count(F.lit(1)).alias("rows"))
            .select("reviews", label_to_score("reviews", FLIGHT_REVIEW_SCORES).cast("int")
                    .alias("score"), "rows"))


def first_address_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """The address with the smallest address_id of each state."""
    return rows.keep_first_by_key(TravelTables(spark, folder)("street_addresses"), ["state"],
                                  ["address_id"])


def hotel_occupancy_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Booked room-nights per hotel and month against room capacity."""
    t = TravelTables(spark, folder)
    return A.hotel_occupancy_by_month(t("hotel_reservations"), t("rooms"))


def rental_fleet_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals, rented days, cars and revenue per company and month."""
    t = TravelTables(spark, folder)
    return A.rental_fleet_utilisation(t("rent_reservations"), t("vehicle_listings"))


def review_trend_by_hotel_month(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews, mean rating and late-seen reviews per hotel and month."""
    return A.review_trend_by_hotel_month(TravelTables(spark, folder)("hotel_review_feed"))


def route_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets, revenue and mean price per route and class."""
    t = TravelTables(spark, folder)
    return A.route_demand(t("ticket_prices"), t("flights"))
