"""Builders of the sixteen travel tables from the raw feeds.

Each builder returns the table as a DataFrame with its declared column
names; synthetic columns are reproducible draws (see
``wayfare.functions.draws``), so a rebuild with the same seed and inputs
gives the same rows however the work is partitioned. Sizes default to what
the data implies, never to a fixed count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions.draws import (
    day_domain,
    draw_amount,
    draw_choice,
    draw_date,
    draw_from_parent,
    draw_hash,
    draw_int,
    draw_long,
    sample_distinct_positions,
)
from wayfare.functions.scalar import (
    FLIGHT_REVIEW_SCORES,
    REVIEW_PHRASES,
    label_to_score,
    minute_to_clock,
    parse_review_time,
    zero_pad2,
)
from wayfare.operators.ids import dense_ids, head_rows, ranked
from wayfare.operators.keys import first_match_lookup, remap_keys
from wayfare.operators.rows import group_first
from wayfare.plans.travel import clean_vehicle_listings, complete_listing_rows, feed_reviews
from wayfare.schemas import TABLES

DEFAULT_SEED = 42

PAY_METHODS = ["credit", "debit"]
# Drawn guest attributes.
GENDERS = ["Male", "Female", "Other"]
NATIONALITIES = ["USA", "Canada", "Mexico", "UK", "France", "Germany"]
ROOM_TYPES = ["single", "double", "twin", "suite", "deluxe"]
LOYALTY_GROUPS = ["gold", "diamond", "platinum", "silver"]
PLANE_TYPES = ["A320", "A330", "A350", "A319", "B737", "B777", "B747", "B737Max"]
ORIGIN_CITIES = ["Amsterdam", "Cairo", "Dublin", "Lima", "Nairobi", "Oslo", "Seoul", "Toronto"]
COMPANY_COUNTRY = "United States"

AIRLINE_LOOKUP_DDL = ("name string, address string, city string, state string, "
                      "country string, zipcode string")

HOTEL_DATES = (dt.date(2017, 1, 1), dt.date(2022, 12, 31))
YEAR_2022 = (dt.date(2022, 1, 1), dt.date(2022, 12, 31))


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def _length_reasons(lengths: dict[str, int]) -> F.Column:
    checks = [F.when(F.length(c) > F.lit(n), F.lit(f"too_long_{c}")) for c, n in lengths.items()]
    return F.array_compact(F.array(*checks))


def _batch_draw(name: str, start_id: int) -> str:
    """A draw of its own for every appended batch."""
    return f"{name}_after_{start_id}" if start_id else name


def _distinct_dates(ids: DataFrame, id_col: str, n: int, window: tuple[dt.date, dt.date],
                    seed: int, name: str) -> DataFrame:
    """Give rows numbered 1..n a date of the window: distinct while n fits it, else any."""
    start, end = window
    days = (end - start).days + 1
    if n <= days:
        positions, _ = sample_distinct_positions(day_domain(_spark(ids), start, end, "date"), "date", seed, name)
        return ids.join(positions.withColumnRenamed("position", id_col), id_col, "left")
    return ids.withColumn("date", draw_date(seed, name, start, end, id_col))


def _distinct_parent_keys(child: DataFrame, position_col: str, parent: DataFrame,
                          parent_col: str, out_col: str, seed: int, name: str,
                          n: int, strict: bool = False) -> DataFrame:
    """Draw parent keys without replacement for rows numbered 1..n.

    Row i takes the i-th of the shuffled keys, starting over after the last;
    with ``strict``, more rows than keys are an error instead.
    """
    positions, d = sample_distinct_positions(
        parent.select(F.col(parent_col).alias(out_col)).where(F.col(out_col).isNotNull()),
        out_col, seed, name, position_col)
    if strict and n > d:
        raise ValueError(f"cannot draw {n} distinct {out_col} values from {d}")
    turn = F.pmod(F.col(position_col) - 1, F.lit(max(d, 1))) + 1
    return (child.withColumn("__turn", turn)
            .join(positions.withColumnRenamed(position_col, "__turn"), "__turn", "left").drop("__turn"))


# -- payments, guests, loyalty ------------------------------------------------

def all_reserve_table(hotel_reservations: DataFrame, rent_reservations: DataFrame,
                      ticket_prices: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One payment header per distinct non-null payment id the bookings use."""
    ids = (hotel_reservations.select("reservation_id")
           .unionByName(rent_reservations.select("reservation_id"))
           .unionByName(ticket_prices.select("reservation_id"))
           .where(F.col("reservation_id").isNotNull()).distinct())
    return ids.select(
        "reservation_id",
        draw_choice(seed, "pay_method", PAY_METHODS, "reservation_id").alias("pay_method"),
        draw_amount(seed, "amount", 5000, 50000, "reservation_id").alias("amount"))


def guests_table(guests: DataFrame) -> DataFrame:
    """The guest export with its declared columns, as given."""
    return guests.select(*TABLES["guests"].column_names)


def generated_guests(spark: SparkSession, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """n synthetic guests for systems without a guest export.

    Names and e-mail addresses are templated from the id (``guest{i}``,
    ``first_name{i}``, ``guest{i}@example.com``); age 18..80, gender,
    nationality and a placeholder phone are drawn.
    """
    i = F.col("guest_id").cast("string")
    return spark.range(1, n + 1).select(F.col("id").alias("guest_id")).select(
        "guest_id",
        F.concat(F.lit("guest"), i).alias("username"),
        F.concat(F.lit("first_name"), i).alias("first_name"),
        F.concat(F.lit("last_name"), i).alias("last_name"),
        draw_int(seed, "age", 18, 80, "guest_id").alias("age"),
        draw_choice(seed, "gender", GENDERS, "guest_id").alias("gender"),
        draw_choice(seed, "nationality", NATIONALITIES, "guest_id").alias("nationality"),
        F.concat(F.lit("guest"), i, F.lit("@example.com")).alias("email"),
        F.format_string("555-01%02d", F.col("guest_id") % 100).alias("phone"))


def user_loyalty_table(guests: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """A drawn tier and whole activity points 1..100 for every guest."""
    return (guests.select("guest_id").where(F.col("guest_id").isNotNull()).distinct()
            .select("guest_id",
                    draw_choice(seed, "loyalty_group", LOYALTY_GROUPS, "guest_id")
                    .alias("loyalty_group"),
                    draw_int(seed, "activity", 1, 100, "guest_id").cast("decimal(10,2)")
                    .alias("activity")))


# -- hotels ---------------------------------------------------------------------

def hotels_table(hotel_review_feed: DataFrame, seed: int = DEFAULT_SEED):
    """``(hotels, feed_id -> hotel_id mapping, quarantine)`` from the review feed.

    One hotel per distinct (id, name, address, city, province, country,
    postal_code); text is kept as given. Over-long rows are quarantined and
    the rest numbered 1..n without gaps in ascending order of their values.
    """
    spec = TABLES["hotels"]
    tuples = (hotel_review_feed
              .select("id", "name", "address", "city", F.col("province").alias("state"),
                      "country", F.col("postal_code").alias("zip_code"))
              .distinct()
              .withColumn("reasons", _length_reasons(spec.lengths)))
    quarantine = tuples.where(F.size("reasons") > 0)
    ok = tuples.where(F.size("reasons") == 0).drop("reasons")
    numbered = dense_ids(ok, ["id", "name", "address", "city", "state", "country", "zip_code"],
                         id_col="hotel_id")
    hotels = numbered.select(
        "hotel_id", "name", "address", "city", "state", "country", "zip_code",
        draw_int(seed, "stars", 2, 5, "hotel_id").alias("stars"))
    mapping = numbered.select(F.col("id").alias("feed_id"), "hotel_id")
    return hotels, mapping, quarantine


def rooms_table(spark: SparkSession, n: int, hotel_count: int,
                seed: int = DEFAULT_SEED) -> DataFrame:
    """n rooms: a room number recycled every 30 rooms, a drawn hotel, type, occupancy.

    Hotel ids are the gap-free 1..hotel_count, so a uniform draw over them
    needs no join.
    """
    j = (F.col("room_id") - 1) % 30
    # Floor number j + 1 followed by a two-digit door number j % 8 + 1, e.g. 101, 1002.
    room_no = F.concat((j + 1).cast("string"), zero_pad2(j % 8 + 1)).cast("int")
    return spark.range(1, n + 1).select(F.col("id").alias("room_id")).select(
        "room_id",
        room_no.alias("room_no"),
        draw_long(seed, "room_hotel", 1, hotel_count, "room_id").alias("hotel_id"),
        draw_choice(seed, "room_type", ROOM_TYPES, "room_id").alias("room_type"),
        draw_int(seed, "occupancy", 1, 6, "room_id").alias("occupancy"))


def hotel_reservations_table(spark: SparkSession, n: int, guests: DataFrame, rooms: DataFrame,
                             payments: DataFrame, seed: int = DEFAULT_SEED,
                             start_id: int = 0) -> DataFrame:
    """n bookings on drawn guests, rooms, payments and dates, ids after ``start_id``.

    Dates are distinct while n fits 2017-2022 and drawn with replacement
    beyond; nights are 1..8 and prices whole amounts 100..700.
    """
    base = spark.range(start_id + 1, start_id + n + 1).select(F.col("id"))
    base = base.withColumn("__pos", F.col("id") - F.lit(start_id))
    out = draw_from_parent(base, payments, "reservation_id", "reservation_id", seed,
                           "booking_payment", ["id"])
    out = draw_from_parent(out, guests, "guest_id", "guest_id", seed, "booking_guest", ["id"])
    out = draw_from_parent(out, rooms, "room_id", "room_id", seed, "booking_room", ["id"])
    out = _distinct_dates(out, "__pos", n, HOTEL_DATES, seed, _batch_draw("booking_date", start_id))
    return out.select(
        "id", "reservation_id", "guest_id", "room_id", "date",
        draw_int(seed, "nights", 1, 8, "id").alias("nights"),
        draw_int(seed, "booking_price", 100, 700, "id").cast("decimal(10,2)").alias("prices"))


def hotel_reviews_table(hotel_review_feed: DataFrame, guests: DataFrame, mapping: DataFrame,
                        seed: int = DEFAULT_SEED):
    """``(reviews, quarantine)``: one review per hotel, guest and time.

    Each distinct review draws a guest, takes its hotel's new id (one row per
    mapped id), parses its date, and keeps text and rating. Rows of a hotel that
    the mapping lacks, because the hotel itself was refused, and rows with a null
    key part, an unparsable date or a rating that does not fit decimal(2,1) are
    quarantined under their feed id; the rest collapse to one row per key with
    reviews and rating taken together from one row.
    """
    keys = ["id", "reviews_date", "reviews_text", "reviews_rating"]
    reviews = draw_from_parent(feed_reviews(hotel_review_feed), guests, "guest_id", "guest_id",
                               seed, "review_guest", keys)
    mapped = (remap_keys(reviews.withColumn("feed_id", F.col("id")), mapping, "id", "feed_id", "hotel_id", keep=False)
              .select(F.col("id").alias("hotel_id"), "feed_id", "guest_id",
                      parse_review_time("reviews_date").alias("date"),
                      F.col("reviews_text").alias("reviews"),
                      F.col("reviews_rating").alias("rating_score")))
    reasons = F.array_compact(F.array(
        F.when(F.col("hotel_id").isNull(), F.lit("unmapped_hotel_id")),
        F.when(F.col("guest_id").isNull(), F.lit("null_guest_id")),
        F.when(F.col("date").isNull(), F.lit("null_date")),
        F.when(F.col("rating_score").isNotNull()
               & F.col("rating_score").try_cast("decimal(2,1)").isNull(),
               F.lit("overflow_rating_score"))))
    flagged = mapped.withColumn("reasons", reasons)
    quarantine = flagged.where(F.size("reasons") > 0)
    ok = flagged.where(F.size("reasons") == 0).withColumn(
        "rating_score", F.col("rating_score").cast("decimal(2,1)"))
    one = group_first(ok, ["hotel_id", "guest_id", "date"], ["reviews", "rating_score"])
    return one, quarantine


# -- airlines and flights -------------------------------------------------------

def airline_lookup(spark: SparkSession, rows=()) -> DataFrame:
    """An airline address lookup, ``(name, address, city, state, country, zipcode)``, from rows."""
    return spark.createDataFrame(list(rows), AIRLINE_LOOKUP_DDL)


def airline_company_table(fare_feed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct airlines of the fare feed, enriched from ``lookup`` by name.

    Numbered 1..n by first appearance in the feed (smallest row_index), ties
    by address; a null airline is an airline of its own.
    """
    airlines = fare_feed.groupBy(F.col("airline").alias("name")).agg(
        F.min("row_index").alias("first_row"))
    joined = (airlines.join(lookup, "name", "left")
              .select("name", "address", "city", "state", "country",
                      F.col("zipcode").alias("zip_code"), "first_row")
              .distinct())
    numbered = dense_ids(joined, ["first_row", "address"], id_col="airline_company_id")
    return numbered.select("airline_company_id", "name", "address", "city", "state", "country",
                           "zip_code")


def planes_table(spark: SparkSession, n: int, airline_count: int,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """n planes with a type, flight count, seat count and an existing airline."""
    return spark.range(1, n + 1).select(F.col("id").alias("plane_id")).select(
        "plane_id",
        draw_choice(seed, "plane_type", PLANE_TYPES, "plane_id").alias("plane_type"),
        draw_int(seed, "flying_num", 50, 2000, "plane_id").alias("flying_num"),
        draw_int(seed, "passenger_num", 50, 400, "plane_id").alias("passenger_num"),
        draw_long(seed, "plane_airline", 1, max(airline_count, 1), "plane_id")
        .alias("airline_company_id"))


def _first_fare_rows(fare_feed: DataFrame, columns: list[str], n: int, id_col: str) -> DataFrame:
    return head_rows(fare_feed.select("row_index", *columns), n, ["row_index"], id_col=id_col)


def flights_table(fare_feed: DataFrame, guests: DataFrame, planes: DataFrame, n: int = 50,
                  seed: int = DEFAULT_SEED, origins: Sequence[str] = ORIGIN_CITIES) -> DataFrame:
    """The first n fare rows as passenger flights with drawn details.

    Passengers and planes are drawn without replacement, so n may not exceed
    the guests or the planes; dates are drawn without replacement from 2022
    while n fits the year; take-off and landing are independent whole minutes.
    """
    first = _first_fare_rows(fare_feed, ["flight", "destination_city", "duration"], n,
                             "flight_id")
    out = _distinct_parent_keys(first, "flight_id", guests, "guest_id", "passenger_id", seed,
                                "flight_passenger", n, strict=True)
    out = _distinct_parent_keys(out, "flight_id", planes, "plane_id", "plane_id", seed,
                                "flight_plane", n, strict=True)
    out = _distinct_dates(out, "flight_id", n, YEAR_2022, seed, "flight_date")
    return out.select(
        "flight_id", F.col("flight").alias("flight_no"), "passenger_id", "plane_id",
        draw_choice(seed, "departure", list(origins), "flight_id").alias("departure"),
        F.col("destination_city").alias("destination"), "date",
        minute_to_clock(draw_int(seed, "take_off", 0, 1439, "flight_id")).alias("take_off"),
        minute_to_clock(draw_int(seed, "landing", 0, 1439, "flight_id")).alias("landing"),
        "duration")


def ticket_prices_table(fare_feed: DataFrame, flights: DataFrame, payments: DataFrame, n: int,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """n tickets: class and price of the first n fare rows, a distinct payment, any flight.

    Payments are drawn without replacement, so n may not exceed them.
    """
    first = _first_fare_rows(fare_feed, ["class", "price"], n, "ticket_id")
    out = _distinct_parent_keys(first, "ticket_id", payments, "reservation_id",
                                "reservation_id", seed, "ticket_payment", n, strict=True)
    out = draw_from_parent(out, flights, "flight_id", "flight_id", seed, "ticket_flight",
                           ["ticket_id"])
    return out.select("ticket_id", "reservation_id", "flight_id",
                      F.col("class").alias("classes"),
                      F.col("price").alias("prices"))


def flight_reviews_table(flights: DataFrame, guests: DataFrame,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """One drawn review phrase, score, reviewer and date per flight."""
    fl, n = ranked(flights.select("flight_id").where(F.col("flight_id").isNotNull()).distinct(),
                   ["flight_id"], rank_col="__i")
    out = _distinct_parent_keys(fl, "__i", guests, "guest_id", "passenger_id", seed,
                                "review_passenger", n)
    out = _distinct_dates(out, "__i", n, YEAR_2022, seed, "review_date")
    phrase = draw_choice(seed, "flight_review", REVIEW_PHRASES, "flight_id")
    return (out.withColumn("reviews", phrase)
            .select("flight_id", "passenger_id", "date", "reviews",
                    label_to_score("reviews", FLIGHT_REVIEW_SCORES).cast("decimal(2,1)")
                    .alias("rating_score")))


# -- cars and rentals -----------------------------------------------------------

def rental_companies(vehicle_listings: DataFrame, street_addresses: DataFrame,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """One rental company per cleaned vehicle state, at its first listed address.

    The address is the state's row with the smallest address_id, matched on
    the exact state text; nulls when there is none. Names 'Company k' draw k
    with replacement from 1..n, so they can repeat and are never a key.
    """
    return companies_of(complete_listing_rows(vehicle_listings).select("state"), street_addresses, seed)


def companies_of(cars: DataFrame, street_addresses: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """The rental companies of all states that ``cars`` has."""
    states = cars.select("state").distinct()
    placed = first_match_lookup(states, street_addresses.select(
        "address_id", "address", "city", "state", "zip"), "state", ["address_id"])
    numbered, n = dense_ids(placed, ["state"], id_col="car_company_id", with_count=True)
    pick = draw_long(seed, "company_name", 1, max(n, 1), "state")
    return numbered.select(
        "car_company_id", F.concat(F.lit("Company "), pick.cast("string")).alias("name"),
        "address", "city", "state", F.lit(COMPANY_COUNTRY).alias("country"),
        F.col("zip").alias("zip_code"))


def cars_table(vehicle_listings: DataFrame, companies: DataFrame) -> DataFrame:
    """Cleaned listings as cars, each with its state's rental company id."""
    return (clean_vehicle_listings(vehicle_listings)
            .join(companies.select("state", "car_company_id"), "state", "left")
            .select(F.col("id").alias("car_id"), "car_company_id", "year", "manufacturer",
                    "model", "condition", "cylinders", "fuel", "odometer", "paint_color", "type"))


def rent_reservations_table(spark: SparkSession, n: int, guests: DataFrame, cars: DataFrame,
                            payments: DataFrame, seed: int = DEFAULT_SEED,
                            start_id: int = 0) -> DataFrame:
    """n rentals priced as a drawn daily rate times the duration.

    Cars and daily rates are drawn as two lists of 50 values and recycled
    down the rows by id; the 50-row list is the only broadcast side.
    """
    base = spark.range(start_id + 1, start_id + n + 1).select(F.col("id"))
    base = base.withColumn("__pos", F.col("id") - F.lit(start_id))
    out = draw_from_parent(base, payments, "reservation_id", "reservation_id", seed,
                           "rental_payment", ["id"])
    out = draw_from_parent(out, guests, "guest_id", "guest_id", seed, "rental_guest", ["id"])
    out = _distinct_dates(out, "__pos", n, YEAR_2022, seed, _batch_draw("rental_date", start_id))
    slots = spark.range(0, 50).select(F.col("id").alias("slot"))
    slots = draw_from_parent(slots, cars, "car_id", "car_id", seed, "rental_car", ["slot"])
    slots = slots.withColumn("rate", draw_int(seed, "daily_rate", 20, 40, "slot"))
    out = (out.withColumn("slot", (F.col("id") - 1) % 50)
           .join(F.broadcast(slots), "slot", "left")
           .withColumn("duration", draw_int(seed, "duration", 1, 14, "id")))
    return out.select("id", "reservation_id", "guest_id", "car_id", "date", "duration",
                      (F.col("rate") * F.col("duration")).cast("decimal(10,2)").alias("prices"))


def rental_reviews_table(rent_reservations: DataFrame, a: int = 49, b: int = 100,
                         seed: int = DEFAULT_SEED):
    """``(reviews, quarantine)`` for rentals with a <= id <= b, dated on the return day.

    'Poor experience' scores one value drawn once from {1, 2}; the others
    score 5, 4 and 3. One row per (guest_id, car_id, date) remains, with
    reviews and score taken together from one row; a null key part is
    quarantined.
    """
    rr = rent_reservations.where((F.col("id") >= F.lit(a)) & (F.col("id") <= F.lit(b)))
    poor = (F.lit(1) + F.pmod(draw_hash(seed, "poor_experience_score"), F.lit(2))).cast("int")
    phrase = draw_choice(seed, "rental_review", REVIEW_PHRASES, "id")
    scores = {k: v for k, v in FLIGHT_REVIEW_SCORES.items() if v != 1}
    staged = (rr.select("id", "guest_id", "car_id",
                        F.date_add("date", F.col("duration")).alias("date"))
              .withColumn("reviews", phrase)
              .withColumn("rating_score", label_to_score("reviews", scores, poor).cast("int")))
    key_null = F.col("guest_id").isNull() | F.col("car_id").isNull() | F.col("date").isNull()
    quarantine = staged.where(key_null).withColumn("reasons", F.array(F.lit("null_key")))
    one = group_first(staged.where(~key_null), ["guest_id", "car_id", "date"],
                      ["reviews", "rating_score"])
    return one, quarantine
