"""The travel analytics, as functions from tables to a DataFrame.

Each function takes the raw tables it reads and returns a lazily planned
DataFrame. Aggregation is pushed below the joins wherever the result allows
(revenue per room before rooms meet hotels, ticket sums per flight before
flights meet passengers), so the large booking tables are reduced on the map
side before any shuffle, and a hot guest, room or car never lands whole in
one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.scalar import full_name, parse_review_time, round_half_up
from wayfare.operators import cohorts as C
from wayfare.operators.ids import dense_ids
from wayfare.operators.shares import combination_mask, combination_shares, share_of_group
from wayfare.plans.travel import (
    bookings_once,
    complete_listing_rows,
    feed_hotels,
    tickets_once,
)

MONEY = "decimal(38,2)"

# The seven exclusive service combinations, by bit mask: hotel 1, rental 2, flight 4.
SERVICE_MIX_LABELS = {
    1: "Hotel Only",
    2: "Rent Only",
    4: "Flight Only",
    3: "Hotel & Rent",
    5: "Hotel & Flight",
    6: "Rent & Flight",
    7: "All Activities",
}


def _city_rooms(rooms: DataFrame, hotels: DataFrame) -> DataFrame:
    return (rooms.select("room_id", "hotel_id", "room_type")
            .join(hotels, F.col("hotel_id") == F.col("id"))
            .drop("id"))


def hotel_bookings_by_city(hotel_reservations: DataFrame, rooms: DataFrame,
                           hotel_review_feed: DataFrame, p_city: str) -> DataFrame:
    """Every hotel booking in one city: hotel name, date, nights, price, room type.

    The city filter reaches the feed scan and shrinks the hotels before any
    join; bookings are joined to the few matching rooms, and copies of a
    booking are removed only in that small result.
    """
    hotels = feed_hotels(hotel_review_feed).where(F.col("city") == F.lit(p_city))
    rooms_in_city = _city_rooms(rooms, hotels)
    hits = (hotel_reservations.select("id", "room_id", "date", "nights", "prices")
            .join(rooms_in_city, "room_id")
            .dropDuplicates(["id", "name"]))
    return hits.select(F.col("name").alias("hotel_name"), "date", "nights",
                       F.col("prices").alias("price"), "room_type")


def rental_price_per_day(rent_reservations: DataFrame, cars: DataFrame, companies: DataFrame) -> DataFrame:
    """Daily price of each car rental with the rental company's name and city.

    ``cars`` gives the ``state`` of every car ``id``, and ``companies`` the
    ``name`` and ``city`` of the state's rental company. price_per_day is
    prices / duration rounded to cents, halves away from zero, and null when
    either is null or the duration is 0.
    """
    per_day = round_half_up(F.try_divide(F.col("prices"), F.col("duration")), 2).cast("decimal(10,2)")
    return (rent_reservations.select("car_id", "date", "prices", "duration")
            .join(cars.select(F.col("id").alias("car_id"), "state"), "car_id")
            .join(companies.select("state", F.col("name").alias("company_name"), "city"), "state")
            .select("company_name", "date", per_day.alias("price_per_day"), "city")
            .orderBy(F.asc_nulls_last("city"), F.asc_nulls_last("company_name"),
                     F.asc_nulls_last("date")))


def _hotel_revenue(hotel_reservations: DataFrame, rooms: DataFrame) -> DataFrame:
    per_room = (bookings_once(hotel_reservations, ["room_id", "prices"])
                .groupBy("room_id").agg(F.sum("prices").alias("room_revenue")))
    return (per_room.join(rooms.select("room_id", "hotel_id"), "room_id")
            .groupBy("hotel_id").agg(F.sum("room_revenue").alias("revenue")))


def _text_digest() -> Column:
    """Stands for a review's text when repeats are removed, so that no long text is shuffled."""
    return F.sha2("reviews_text", 256).alias("text_digest")


def hotel_rating_revenue(hotel_review_feed: DataFrame, rooms: DataFrame,
                         hotel_reservations: DataFrame) -> DataFrame:
    """Mean review rating and booking revenue of every reviewed hotel.

    Revenue sums stored prices (never times nights), 0 for a hotel without
    bookings; hotels with bookings but no review are absent.
    """
    reviews = hotel_review_feed.select("id", "reviews_date", _text_digest(), "reviews_rating").distinct()
    ratings = (reviews.groupBy("id")
               .agg(F.avg("reviews_rating").alias("avg_rating")))
    hotels = hotel_review_feed.select("id", "name").distinct()
    revenue = _hotel_revenue(hotel_reservations, rooms)
    out = (hotels.join(ratings, "id")
           .join(revenue, F.col("id") == F.col("hotel_id"), "left")
           .select(F.col("id").alias("hotel_id"), "name", "avg_rating",
                   F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY).alias("total_revenue")))
    return out.orderBy(F.desc_nulls_first("total_revenue"))


def _cars_of(vehicle_listings: DataFrame, car_ids: DataFrame) -> DataFrame:
    wanted = car_ids.select(F.col("car_id").alias("id")).distinct()
    return (complete_listing_rows(vehicle_listings.join(wanted, "id", "left_semi"))
            .select(F.col("id").alias("car_id"), "manufacturer", "model").distinct())


def car_model_ratings(rental_reviews: DataFrame, rent_reservations: DataFrame,
                      vehicle_listings: DataFrame) -> DataFrame:
    """Mean rental review rating per make and model that was reviewed or rented.

    Ratings and rental counts are first reduced per car, then per model; the
    two are merged with a full join on plain equality, so a null make or
    model never matches itself. Unrated models get 0; ties on the rating put
    the most rented first and never-rented models before all of them.
    """
    ids = (rental_reviews.select("car_id")
           .unionByName(rent_reservations.select("car_id")))
    cars = _cars_of(vehicle_listings, ids)
    rated = (rental_reviews.groupBy("car_id")
             .agg(F.sum("rating_score").alias("s"), F.count("rating_score").alias("c"))
             .join(cars, "car_id")
             .groupBy("manufacturer", "model")
             .agg(F.sum("s").alias("s"), F.sum("c").alias("c")))
    rented = (rent_reservations.groupBy("car_id").agg(F.count(F.lit(1)).alias("n"))
              .join(cars, "car_id")
              .groupBy("manufacturer", "model").agg(F.sum("n").alias("total_rentals")))
    r, s = rated.alias("r"), rented.alias("s")
    joined = r.join(s, (F.col("r.manufacturer") == F.col("s.manufacturer"))
                    & (F.col("r.model") == F.col("s.model")), "full")
    mean = F.try_divide(F.col("r.s").cast("double"), F.col("r.c").cast("double"))
    return (joined.select(
                F.coalesce(F.col("r.manufacturer"), F.col("s.manufacturer")).alias("manufacturer"),
                F.coalesce(F.col("r.model"), F.col("s.model")).alias("model"),
                F.coalesce(mean, F.lit(0.0)).alias("avg_rating"),
                F.col("s.total_rentals").alias("total_rentals"))
            .orderBy(F.desc_nulls_first("avg_rating"), F.desc_nulls_first("total_rentals"))
            .select("manufacturer", "model", "avg_rating"))


def ticket_class_mix(ticket_prices: DataFrame, flights: DataFrame, guests: DataFrame,
                     user_loyalty: DataFrame) -> DataFrame:
    """Tickets per loyalty group and class, and their percentage of the group.

    Tickets are counted per (flight, class) first, then per (passenger,
    class); only those counts meet the guest and loyalty tables.
    """
    per_flight = (tickets_once(ticket_prices, ["flight_id", "classes"])
                  .groupBy("flight_id", "classes").agg(F.count(F.lit(1)).alias("n")))
    per_guest = (per_flight.join(flights.select("flight_id", F.col("passenger_id").alias("guest_id")),
                                 "flight_id")
                 .groupBy("guest_id", "classes").agg(F.sum("n").alias("n"))
                 .join(guests.select("guest_id"), "guest_id", "left_semi")
                 .join(user_loyalty.select("guest_id", "loyalty_group"), "guest_id"))
    counts = per_guest.groupBy("loyalty_group", "classes").agg(F.sum("n").alias("total_tickets"))
    total = F.sum("total_tickets").over(Window.partitionBy("loyalty_group"))
    return (counts.select("loyalty_group", "classes", "total_tickets",
                          (F.col("total_tickets").cast("double") / total * 100).alias("percentage"))
            .orderBy(F.asc_nulls_last("loyalty_group"), F.asc_nulls_last("classes")))


def guest_service_facts(guests: DataFrame, hotel_reservations: DataFrame,
                        ticket_prices: DataFrame, flights: DataFrame | None,
                        rent_reservations: DataFrame, user_loyalty: DataFrame) -> DataFrame:
    """Per guests row: counts and price sums of each service.

    Every child table is aggregated per guest before it is joined, so the
    row explosion of chained one-to-many joins never happens. Columns:
    h_rows, h_sum (hotel bookings once per id); r_rows, r_sum (rentals);
    tr_rows, tr_sum (tickets whose payment id equals the guest id);
    loyalty_group and activity; and, when ``flights`` is given, f_rows
    (flights as passenger) and tf_sum (tickets of the guest's flights).
    """
    tickets = tickets_once(ticket_prices, ["reservation_id", "flight_id", "prices"])
    hotel = (bookings_once(hotel_reservations, ["guest_id", "prices"])
             .groupBy("guest_id").agg(F.count(F.lit(1)).alias("h_rows"),
                                      F.sum("prices").alias("h_sum")))
    rent = (rent_reservations.groupBy("guest_id")
            .agg(F.count(F.lit(1)).alias("r_rows"), F.sum("prices").alias("r_sum")))
    ticket_by_payment = (tickets.groupBy(F.col("reservation_id").alias("guest_id"))
                         .agg(F.count(F.lit(1)).alias("tr_rows"),
                              F.sum("prices").alias("tr_sum")))
    parts = [hotel, rent, ticket_by_payment]
    if flights is not None:
        fl = flights.select("flight_id", F.col("passenger_id").alias("guest_id"))
        flown = fl.groupBy("guest_id").agg(F.count(F.lit(1)).alias("f_rows"))
        ticket_by_flight = (tickets.groupBy("flight_id").agg(F.sum("prices").alias("t"))
                            .join(fl, "flight_id")
                            .groupBy("guest_id").agg(F.sum("t").alias("tf_sum")))
        parts += [flown, ticket_by_flight]
    parts.append(user_loyalty.select("guest_id", "loyalty_group", "activity"))
    out = guests.select("guest_id", "first_name", "last_name")
    for part in parts:
        out = out.join(part, "guest_id", "left")
    return out


def guest_revenue_loyalty(guests, hotel_reservations, ticket_prices, rent_reservations,
                          user_loyalty, flights=None) -> DataFrame:
    """Per guest revenue and loyalty points by the legacy report's rules.

    The legacy report sums after three one-to-many left joins, joins tickets
    on payment id = guest id and adds the sums without defaults; its figures
    are kept reproducible here for comparison with old results. With per-guest
    sums H, T, R and row counts h, t, r (each at least 1), that is
    H*t*r + T*h*r + R*h*t, null when any sum is null, and activity*h*t*r
    points; it is computed here from the sums, without the row explosion.
    ``flights`` is accepted for a uniform signature; the legacy rules ignore it.
    """
    facts = guest_service_facts(guests, hotel_reservations, ticket_prices, None,
                                rent_reservations, user_loyalty)

    def at_least_one(c):
        return F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(1)).cast("decimal(20,0)")

    h, t, r = at_least_one("h_rows"), at_least_one("tr_rows"), at_least_one("r_rows")
    revenue = (F.col("h_sum") * t * r + F.col("tr_sum") * h * r + F.col("r_sum") * h * t)
    return (facts.select(
                "guest_id",
                full_name("first_name", "last_name").alias("guest_name"),
                revenue.cast(MONEY).alias("total_revenue"),
                (F.col("activity") * h * t * r).cast(MONEY).alias("total_loyalty_points"))
            .orderBy(F.desc_nulls_first("total_revenue")))


def _corrected_revenue() -> F.Column:
    return (F.coalesce(F.col("h_sum"), F.lit(0)) + F.coalesce(F.col("tf_sum"), F.lit(0))
            + F.coalesce(F.col("r_sum"), F.lit(0))).cast(MONEY)


def guest_revenue_loyalty_corrected(guests, hotel_reservations, ticket_prices, flights,
                                    rent_reservations, user_loyalty) -> DataFrame:
    """Per guest hotel + ticket + rental revenue and loyalty points, done right.

    Tickets reach their owner through the flight's passenger, missing parts
    count 0, and the loyalty activity is counted once.
    """
    facts = guest_service_facts(guests, hotel_reservations, ticket_prices, flights,
                                rent_reservations, user_loyalty)
    return (facts.select(
                "guest_id",
                full_name("first_name", "last_name").alias("guest_name"),
                _corrected_revenue().alias("total_revenue"),
                F.col("activity").cast(MONEY).alias("total_loyalty_points"))
            .orderBy(F.desc_nulls_first("total_revenue")))


def guest_activity_profile(guests, hotel_reservations, rent_reservations, flights,
                           ticket_prices, user_loyalty) -> DataFrame:
    """One row per guest: service counts, service combination, tier, revenue."""
    facts = guest_service_facts(guests, hotel_reservations, ticket_prices, flights,
                                rent_reservations, user_loyalty)
    counts = {k: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
              for k, c in (("hotel_bookings", "h_rows"), ("rentals", "r_rows"),
                           ("flights", "f_rows"))}
    mask = combination_mask([counts["hotel_bookings"] > 0, counts["rentals"] > 0,
                             counts["flights"] > 0])
    label = F.element_at(F.create_map(*[x for m, lab in SERVICE_MIX_LABELS.items()
                                        for x in (F.lit(m), F.lit(lab))]), mask)
    return facts.select(
        "guest_id",
        counts["hotel_bookings"].alias("hotel_bookings"),
        counts["rentals"].alias("rentals"),
        counts["flights"].alias("flights"),
        label.alias("activity_type"),
        "loyalty_group",
        _corrected_revenue().alias("total_revenue"),
    )


def loyalty_group_revenue(hotel_reservations: DataFrame, user_loyalty: DataFrame) -> DataFrame:
    """Hotel booking revenue per loyalty group; groups without bookings are absent."""
    per_guest = (bookings_once(hotel_reservations, ["guest_id", "prices"])
                 .groupBy("guest_id").agg(F.sum("prices").alias("revenue")))
    return (per_guest.join(user_loyalty.select("guest_id", "loyalty_group"), "guest_id")
            .groupBy("loyalty_group").agg(F.sum("revenue").cast(MONEY).alias("total_revenue"))
            .orderBy(F.desc_nulls_first("total_revenue")))


def cohort_retention(hotel_reservations: DataFrame) -> DataFrame:
    """Monthly retention of guests grouped by the month of their first booking.

    Copies of a booking add no new (guest, month) pair, so the cohort
    computation needs no separate deduplication pass.
    """
    return C.cohort_retention(hotel_reservations.select("guest_id", "date"), "guest_id", "date")


def cohort_retention_approx(hotel_reservations: DataFrame) -> DataFrame:
    """Cohort retention with estimated distinct guest counts."""
    return C.cohort_retention_approx(hotel_reservations.select("guest_id", "date"),
                                     "guest_id", "date")


def approx_monthly_active_guests(hotel_reservations: DataFrame) -> DataFrame:
    """Estimated distinct guests with a booking in each calendar month."""
    return C.monthly_active_approx(hotel_reservations.select("guest_id", "date"),
                                   "guest_id", "date")


def guest_rfm(hotel_reservations: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recency (days), booking count and spend of each guest at ``as_of`` (UTC)."""
    return C.recency_frequency_monetary(
        bookings_once(hotel_reservations, ["guest_id", "date", "prices"]),
        "guest_id", "date", "prices", as_of,
    ).select("guest_id", "recency", "frequency",
             F.col("monetary").cast(MONEY).alias("monetary"))


def service_mix(guests: DataFrame, hotel_reservations: DataFrame,
                rent_reservations: DataFrame, flights: DataFrame) -> DataFrame:
    """Percentage of all guests in each of seven exclusive service combinations.

    Usage flags come from one partially aggregated union of the three
    services' guest ids; seven counts come from one pass over the guests.
    """
    use = (hotel_reservations.select("guest_id", F.lit(1).alias("h"), F.lit(0).alias("r"),
                                     F.lit(0).alias("f"))
           .unionByName(rent_reservations.select("guest_id", F.lit(0).alias("h"),
                                                 F.lit(1).alias("r"), F.lit(0).alias("f")))
           .unionByName(flights.select(F.col("passenger_id").alias("guest_id"), F.lit(0).alias("h"),
                                       F.lit(0).alias("r"), F.lit(1).alias("f")))
           .where(F.col("guest_id").isNotNull())
           .groupBy("guest_id").agg(F.max("h").alias("h"), F.max("r").alias("r"),
                                    F.max("f").alias("f")))
    flagged = (guests.select("guest_id").distinct().join(use, "guest_id", "left")
               .select(combination_mask([F.col("h") == 1, F.col("r") == 1,
                                         F.col("f") == 1]).alias("mask")))
    return (combination_shares(flagged, "mask", SERVICE_MIX_LABELS, "activity_type", "percentage")
            .orderBy("activity_type"))


_CHEAPEST = ["reservation_id", "hotel_name", "city", "reservation_date", "nights", "prices",
             "room_type"]


def _cheapest_pick():
    # Smallest price first (a null price loses), then booking id, then hotel name.
    return F.min(F.struct(
        F.col("prices").isNull().alias("price_missing"), "prices",
        F.col("id").alias("reservation_id"), F.col("name").alias("hotel_name"),
        "nights", "room_type"))


def _cheapest_per_room_day(bookings: DataFrame) -> DataFrame:
    """Per (room, date), the booking that can win: smallest price, then id.

    Exact before the hotel join because every booking of a room shares the
    room's hotel, and hotel name only breaks ties between equal booking ids.
    """
    pick = F.min(F.struct(F.col("prices").isNull().alias("price_missing"), "prices", "id",
                          "nights"))
    return (bookings.groupBy("room_id", "date").agg(pick.alias("b"))
            .select("room_id", "date", "b.prices", "b.id", "b.nights"))


def cheapest_hotel_booking(hotel_reservations: DataFrame, rooms: DataFrame,
                           hotel_review_feed: DataFrame, p_date: dt.date,
                           p_city: str) -> DataFrame:
    """The lowest-priced booking on ``p_date`` in ``p_city``: zero or one row.

    reservation_id is the booking's own id; prices is the stored total.
    Both filters reach their Parquet scans; when the bookings are stored
    partitioned by ``booking_month``, the month filter also prunes every
    other month's files.
    """
    hotels = feed_hotels(hotel_review_feed).where(F.col("city") == F.lit(p_city))
    day = hotel_reservations.where(F.col("date") == F.lit(p_date))
    if "booking_month" in hotel_reservations.columns:
        day = day.where(F.col("booking_month") == F.trunc(F.lit(p_date), "month"))
    cands = _cheapest_per_room_day(day).join(_city_rooms(rooms, hotels), "room_id")
    best = cands.groupBy("city", "date").agg(_cheapest_pick().alias("b"))
    return best.select("b.reservation_id", "b.hotel_name", "city",
                       F.col("date").alias("reservation_date"), "b.nights", "b.prices",
                       "b.room_type")


def cheapest_booking_per_city_day(hotel_reservations: DataFrame, rooms: DataFrame,
                                  hotel_review_feed: DataFrame) -> DataFrame:
    """For every (city, date) with a booking, the cheapest booking there.

    Two partial-aggregate passes keep the state per group to one row, so a
    busy city or day never concentrates its bookings in one task.
    """
    hotels = feed_hotels(hotel_review_feed).where(F.col("city").isNotNull())
    day = hotel_reservations.where(F.col("date").isNotNull())
    cands = _cheapest_per_room_day(day).join(_city_rooms(rooms, hotels), "room_id")
    best = cands.groupBy("city", "date").agg(_cheapest_pick().alias("b"))
    return best.select("city", F.col("date").alias("reservation_date"), "b.reservation_id",
                       "b.hotel_name", "b.nights", "b.prices", "b.room_type")


def cohort_retention_orders(orders: DataFrame) -> DataFrame:
    """Monthly retention of customers by the month of their first order."""
    return C.cohort_retention(
        orders.select("o_custkey", F.to_date("o_orderdate").alias("order_date")),
        "o_custkey", "order_date")


def rfm_orders(orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recency, frequency and monetary value of each customer's orders."""
    return C.recency_frequency_monetary(
        orders.select("o_custkey", "o_orderdate", "o_totalprice"),
        "o_custkey", "o_orderdate", "o_totalprice", as_of, entity_out="customer_key")


def share_of_group_lineitem(lineitem: DataFrame) -> DataFrame:
    """Lines per return flag and line status, and each one's share of its flag."""
    return (share_of_group(lineitem.select("l_returnflag", "l_linestatus"),
                           ["l_returnflag"], ["l_linestatus"], "lines", "share")
            .orderBy(F.asc_nulls_last("l_returnflag"), F.asc_nulls_last("l_linestatus")))


def most_frequent_city(hotel_review_feed: DataFrame) -> DataFrame:
    """One row: the feed's most frequent non-null city, ties by smallest name."""
    return (hotel_review_feed.where(F.col("city").isNotNull()).groupBy("city").count()
            .orderBy(F.desc("count"), F.asc("city")).limit(1).select("city"))


def busiest_city_day(hotel_reservations: DataFrame, rooms: DataFrame,
                     hotel_review_feed: DataFrame, city: str) -> DataFrame:
    """One row: the date with the most distinct bookings in ``city``, earliest first."""
    hotels = feed_hotels(hotel_review_feed).where(F.col("city") == F.lit(city))
    hits = (hotel_reservations.where(F.col("date").isNotNull()).select("id", "room_id", "date")
            .join(_city_rooms(rooms, hotels), "room_id"))
    return (hits.groupBy("date").agg(F.count_distinct("id").alias("n"))
            .orderBy(F.desc("n"), F.asc("date")).limit(1).select("date"))



# -- operational reports --------------------------------------------------------

def hotel_occupancy_by_month(hotel_reservations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Booked room-nights per hotel and arrival month against room capacity.

    occupancy_rate = booked nights / (the hotel's rooms x days in the month)
    x 100, with nights counted in the month of arrival. Bookings (once per
    id, dated, on a known room) are reduced per (room, month) before rooms
    meet hotels, so a busy room is one row per month.
    """
    per_room = (bookings_once(hotel_reservations, ["room_id", "date", "nights"])
                .where(F.col("date").isNotNull())
                .groupBy("room_id", F.trunc("date", "month").alias("month"))
                .agg(F.count(F.lit(1)).alias("bookings"), F.sum("nights").alias("nights")))
    hotel_rooms = rooms.select("room_id", "hotel_id").where(F.col("hotel_id").isNotNull())
    capacity = hotel_rooms.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("rooms"))
    per_hotel = (per_room.join(hotel_rooms, "room_id")
                 .groupBy("hotel_id", "month")
                 .agg(F.sum("bookings").alias("bookings"),
                      F.coalesce(F.sum("nights"), F.lit(0)).alias("booked_nights")))
    days = F.dayofmonth(F.last_day("month"))
    return (per_hotel.join(capacity, "hotel_id")
            .select("hotel_id", "month", "bookings", F.col("booked_nights").cast("bigint"),
                    "rooms",
                    (F.col("booked_nights").cast("double") / (F.col("rooms") * days) * 100)
                    .alias("occupancy_rate"))
            .orderBy("hotel_id", "month"))


def rental_fleet_utilisation(rent_reservations: DataFrame, vehicle_listings: DataFrame) -> DataFrame:
    """Rentals, rented days, distinct cars and revenue per rental company and month.

    A rental belongs to the company of its car's (cleaned) state; companies
    are numbered by state as in the company table. Rentals of unknown or
    uncleaned cars are left out.
    """
    rented = rent_reservations.select(F.col("car_id").alias("id")).distinct()
    cars = (complete_listing_rows(vehicle_listings.join(rented, "id", "left_semi"))
            .select(F.col("id").alias("car_id"), "state").distinct())
    states = complete_listing_rows(vehicle_listings).select("state").distinct()
    companies = dense_ids(states, ["state"], id_col="car_company_id")
    per_car = (rent_reservations.where(F.col("date").isNotNull())
               .groupBy("car_id", F.trunc("date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("rentals"), F.sum("duration").alias("days"),
                    F.sum("prices").alias("revenue")))
    return (per_car.join(cars, "car_id").join(companies, "state")
            .groupBy("car_company_id", "state", "month")
            .agg(F.sum("rentals").alias("rentals"),
                 F.coalesce(F.sum("days"), F.lit(0)).cast("bigint").alias("rented_days"),
                 F.count(F.lit(1)).alias("cars_rented"),
                 F.sum("revenue").cast(MONEY).alias("revenue"))
            .orderBy("car_company_id", "month"))


LATE_AFTER_DAYS = 30


def review_trend_by_hotel_month(hotel_review_feed: DataFrame) -> DataFrame:
    """Reviews, mean rating and late-seen reviews per hotel and review month.

    A review is a distinct (id, reviews_date, reviews_text, reviews_rating);
    it was first seen at the earliest of its reviews_date_seen timestamps
    over all its copies, and counts as late when that is more than 30 days
    after the review. Reviews with an unparsable date are left out.
    """
    seen = F.array_min(F.transform(F.split("reviews_date_seen", ","),
                                   lambda s: parse_review_time(s)))
    reviews = (hotel_review_feed
               .select("id", "reviews_date", _text_digest(), "reviews_rating", seen.alias("seen"))
               .groupBy("id", "reviews_date", "text_digest", "reviews_rating")
               .agg(F.min("seen").alias("first_seen"))
               .withColumn("review_time", parse_review_time("reviews_date"))
               .where(F.col("review_time").isNotNull()))
    late = F.col("first_seen") > F.col("review_time") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
    return (reviews.groupBy(F.col("id").alias("hotel_id"),
                            F.trunc(F.to_date("review_time"), "month").alias("review_month"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg("reviews_rating").alias("avg_rating"),
                 F.count_if(late).alias("late_reviews"))
            .orderBy("hotel_id", "review_month"))


def route_demand(ticket_prices: DataFrame, flights: DataFrame) -> DataFrame:
    """Tickets, revenue and mean price per (departure, destination, class).

    Tickets (once per id) are summed per (flight, class) before they meet
    the flights, so a busy flight is one row per class. Route names are
    compared exactly; tickets of unknown flights are left out.
    """
    per_flight = (tickets_once(ticket_prices, ["flight_id", "classes", "prices"])
                  .groupBy("flight_id", "classes")
                  .agg(F.count(F.lit(1)).alias("tickets"), F.sum("prices").alias("revenue"),
                       F.count("prices").alias("priced")))
    routes = flights.select("flight_id", "departure", "destination")
    return (per_flight.join(routes, "flight_id")
            .groupBy("departure", "destination", "classes")
            .agg(F.sum("tickets").alias("tickets"),
                 F.sum("revenue").cast(MONEY).alias("revenue"),
                 F.sum("priced").alias("priced"))
            .select("departure", "destination", "classes", "tickets", "revenue",
                    F.try_divide(F.col("revenue").cast("double"), F.col("priced").cast("double"))
                    .alias("avg_price"))
            .orderBy(F.desc_nulls_first("revenue")))
