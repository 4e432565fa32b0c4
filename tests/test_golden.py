"""Hand-worked results of the travel analytics on a tiny set of tables.

The rows are built here; the expected values are worked out by hand from
the rules each analytic documents (nulls, ties, copies and empty inputs).
"""

import datetime as dt
from decimal import Decimal

import pytest

from wayfare.plans import analytics as A
from wayfare.plans.loads import companies_of
from wayfare.plans.travel import complete_listing_rows
from wayfare.schemas import HOTEL_REVIEW_FEED_DDL, VEHICLE_LISTINGS_DDL

D = dt.date
M = Decimal

BOOKINGS_DDL = ("id bigint, reservation_id bigint, guest_id bigint, room_id bigint, date date, "
                "nights int, prices decimal(10,2)")


def _feed_row(hotel_id, name, city, rating, text):
    values = dict.fromkeys([c.split()[0] for c in HOTEL_REVIEW_FEED_DDL.split(", ")])
    values.update(id=hotel_id, name=name, city=city, reviews_rating=rating, reviews_text=text,
                  reviews_date="2021-01-01T00:00:00.000Z" if text else None)
    return tuple(values.values())


def _listing(car_id, state, manufacturer, model):
    values = dict.fromkeys([c.split()[0] for c in VEHICLE_LISTINGS_DDL.split(", ")])
    values.update(id=car_id, url="u", region="r", region_url="ru", price=1, year=2015,
                  manufacturer=manufacturer, model=model, condition="good", cylinders="4",
                  fuel="gas", odometer=1000, paint_color="red", type="sedan", state=state)
    return tuple(values.values())


@pytest.fixture(scope="module")
def t(spark):
    # Guests, hotels, cars and bookings below are made up for the test.
    c = spark.createDataFrame
    tables = {
        "guests": c([(1, "Ann", "Lee"), (2, "Bo", "Kim"), (3, "Cy", "Roy"), (4, "Di", None)],
                    "guest_id bigint, first_name string, last_name string"),
        "user_loyalty": c([(1, "gold", M("10")), (2, "gold", M("20")), (3, "silver", M("5")),
                           (4, "silver", M("7"))],
                          "guest_id bigint, loyalty_group string, activity decimal(10,2)"),
        "hotel_review_feed": c([_feed_row(1, "Alpha", "North", 4.0, "fine"),
                                _feed_row(1, "Alpha", "North", 5.0, "great"),
                                _feed_row(1, "Alpha", "North", 5.0, "great"),
                                _feed_row(2, "Beta", "North", None, None),
                                _feed_row(3, "Gamma", "South", 3.0, "ok")], HOTEL_REVIEW_FEED_DDL),
        "rooms": c([(10, 1, "single"), (20, 2, "suite"), (30, 3, "twin")],
                   "room_id bigint, hotel_id bigint, room_type string"),
        # Booking 1 arrives twice: copies of one booking count once.
        "hotel_reservations": c([
            (1, 7, 1, 10, D(2021, 5, 10), 2, M("200.00")),
            (1, 7, 1, 10, D(2021, 5, 10), 2, M("200.00")),
            (2, 8, 1, 20, D(2021, 7, 1), 1, M("100.00")),
            (3, 9, 2, 20, D(2021, 5, 10), 4, M("200.00")),
            (4, 9, 2, 10, D(2021, 5, 10), 1, None)], BOOKINGS_DDL),
        "vehicle_listings": c([_listing(1, "ca", "ford", "focus"), _listing(2, "ca", "kia", "rio"),
                               _listing(3, "ca", "audi", "a4"), _listing(4, "ny", "kia", "NA")],
                              VEHICLE_LISTINGS_DDL),
        "street_addresses": c([(5, "1 Main", "North", "CA", "01234"), (2, "9 Side", "Westby", "CA", "")],
                              "address_id bigint, address string, city string, state string, zip string"),
        "rent_reservations": c([(1, 11, 1, 1, D(2022, 1, 1), 8, M("161.00")),
                                (2, 12, 1, 2, D(2022, 2, 1), 3, M("100.00")),
                                (3, 13, 3, 3, D(2022, 3, 1), 1, M("30.00"))],
                               BOOKINGS_DDL.replace("room_id", "car_id").replace("nights", "duration")),
        "rental_reviews": c([(1, 1, D(2022, 1, 9), "Great experience!", 5),
                             (1, 2, D(2022, 2, 4), "Good service", 4)],
                            "guest_id bigint, car_id bigint, date date, reviews string, rating_score int"),
        "flights": c([(1, 1), (2, 2)], "flight_id bigint, passenger_id bigint"),
        "ticket_prices": c([(1, 1, 1, "Economy", M("50.00")), (2, 5, 2, "Economy", M("70.00")),
                            (3, 6, 2, "Business", M("300.00"))],
                           "ticket_id bigint, reservation_id bigint, flight_id bigint, "
                           "classes string, prices decimal(10,2)"),
    }
    return tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_bookings_by_city_is_exact(t):
    north = rows(A.hotel_bookings_by_city(t["hotel_reservations"], t["rooms"],
                                          t["hotel_review_feed"], "North"))
    assert sorted(north, key=repr) == sorted([
        ("Alpha", D(2021, 5, 10), 2, M("200.00"), "single"),
        ("Beta", D(2021, 7, 1), 1, M("100.00"), "suite"),
        ("Beta", D(2021, 5, 10), 4, M("200.00"), "suite"),
        ("Alpha", D(2021, 5, 10), 1, None, "single")], key=repr)
    for city in ("South", "north", "North "):
        assert rows(A.hotel_bookings_by_city(t["hotel_reservations"], t["rooms"],
                                             t["hotel_review_feed"], city)) == []


def cars_and_companies(t):
    cars = complete_listing_rows(t["vehicle_listings"]).distinct()
    return cars, companies_of(cars, t["street_addresses"])


def test_rental_price_per_day_rounds_half_up(t):
    got = rows(A.rental_price_per_day(t["rent_reservations"], *cars_and_companies(t)))
    assert [r[2] for r in got] == [M("20.13"), M("33.33"), M("30.00")]
    # The company sits at the state's address with the smallest address_id.
    assert {r[3] for r in got} == {"Westby"}
    assert all(r[0] == "Company 1" for r in got)


def test_rental_price_per_day_zero_duration_is_null(spark, t):
    zero = spark.createDataFrame([(9, 1, 1, 1, D(2022, 5, 1), 0, M("10.00")),
                                  (10, 1, 1, 1, D(2022, 5, 2), None, M("10.00"))],
                                 t["rent_reservations"].schema)
    got = rows(A.rental_price_per_day(zero, *cars_and_companies(t)))
    assert [r[2] for r in got] == [None, None]


def test_hotel_rating_revenue(t):
    got = rows(A.hotel_rating_revenue(t["hotel_review_feed"], t["rooms"], t["hotel_reservations"]))
    assert got == [(2, "Beta", None, M("300.00")), (1, "Alpha", 4.5, M("200.00")),
                   (3, "Gamma", 3.0, M("0.00"))]


def test_car_model_ratings_counts_only_clean_cars(t):
    got = rows(A.car_model_ratings(t["rental_reviews"], t["rent_reservations"],
                                   t["vehicle_listings"]))
    assert got == [("ford", "focus", 5.0), ("kia", "rio", 4.0), ("audi", "a4", 0.0)]


def test_ticket_class_mix(t):
    got = rows(A.ticket_class_mix(t["ticket_prices"], t["flights"], t["guests"],
                                  t["user_loyalty"]))
    assert [r[:3] for r in got] == [("gold", "Business", 1), ("gold", "Economy", 2)]
    assert got[0][3] == pytest.approx(100 / 3) and got[1][3] == pytest.approx(200 / 3)


def test_guest_revenue_loyalty_keeps_the_defects(t):
    got = rows(A.guest_revenue_loyalty(t["guests"], t["hotel_reservations"], t["ticket_prices"],
                                       t["rent_reservations"], t["user_loyalty"], t["flights"]))
    assert sorted(got[:3]) == [(2, "Bo Kim", None, M("40.00")), (3, "Cy Roy", None, M("5.00")),
                               (4, None, None, M("7.00"))]
    assert got[3] == (1, "Ann Lee", M("1322.00"), M("40.00"))


def test_guest_revenue_loyalty_corrected(t):
    got = rows(A.guest_revenue_loyalty_corrected(t["guests"], t["hotel_reservations"],
                                                 t["ticket_prices"], t["flights"],
                                                 t["rent_reservations"], t["user_loyalty"]))
    assert got == [(1, "Ann Lee", M("611.00"), M("10.00")), (2, "Bo Kim", M("570.00"), M("20.00")),
                   (3, "Cy Roy", M("30.00"), M("5.00")), (4, None, M("0.00"), M("7.00"))]


def test_guest_activity_profile(t):
    got = {r[0]: r[1:] for r in rows(A.guest_activity_profile(
        t["guests"], t["hotel_reservations"], t["rent_reservations"], t["flights"],
        t["ticket_prices"], t["user_loyalty"]))}
    assert got[1] == (2, 2, 1, "All Activities", "gold", M("611.00"))
    assert got[2] == (2, 0, 1, "Hotel & Flight", "gold", M("570.00"))
    assert got[3] == (0, 1, 0, "Rent Only", "silver", M("30.00"))
    assert got[4] == (0, 0, 0, None, "silver", M("0.00"))


def test_loyalty_group_revenue(t):
    assert rows(A.loyalty_group_revenue(t["hotel_reservations"], t["user_loyalty"])) == [
        ("gold", M("500.00"))]


def test_cohort_retention_is_sparse(t):
    assert rows(A.cohort_retention(t["hotel_reservations"])) == [
        (D(2021, 5, 1), D(2021, 5, 1), 100.0), (D(2021, 5, 1), D(2021, 7, 1), 50.0)]


def test_cohort_retention_null_rules(spark):
    bookings = spark.createDataFrame([
        (1, 1, 1, 1, D(2021, 1, 5), 1, None),
        (2, 1, 1, 1, None, 1, None),          # a null date: a null activity month
        (3, 1, 2, 1, None, 1, None),          # guest 2 has only null dates: no cohort
        (4, 1, None, 1, D(2021, 1, 5), 1, None),  # a null guest is ignored
    ], BOOKINGS_DDL)
    assert rows(A.cohort_retention(bookings)) == [
        (D(2021, 1, 1), D(2021, 1, 1), 100.0), (D(2021, 1, 1), None, 100.0)]


def test_guest_rfm_fractional_days(t):
    got = rows(A.guest_rfm(t["hotel_reservations"], dt.datetime(2021, 7, 11, 12)))
    assert got == [(1, 10.5, 2, M("300.00")), (2, 62.5, 2, M("200.00"))]


def test_service_mix(t):
    got = dict(rows(A.service_mix(t["guests"], t["hotel_reservations"], t["rent_reservations"],
                                  t["flights"])))
    assert got == {"All Activities": 25.0, "Hotel & Flight": 25.0, "Rent Only": 25.0,
                   "Hotel Only": 0.0, "Flight Only": 0.0, "Hotel & Rent": 0.0,
                   "Rent & Flight": 0.0}


def test_service_mix_without_guests_is_null(spark, t):
    nobody = spark.createDataFrame([], t["guests"].schema)
    got = rows(A.service_mix(nobody, t["hotel_reservations"], t["rent_reservations"],
                             t["flights"]))
    assert len(got) == 7 and all(r[1] is None for r in got)


def test_cheapest_hotel_booking_breaks_ties_by_id(t):
    got = rows(A.cheapest_hotel_booking(t["hotel_reservations"], t["rooms"],
                                        t["hotel_review_feed"], D(2021, 5, 10), "North"))
    assert got == [(1, "Alpha", "North", D(2021, 5, 10), 2, M("200.00"), "single")]
    assert rows(A.cheapest_hotel_booking(t["hotel_reservations"], t["rooms"],
                                         t["hotel_review_feed"], D(2021, 5, 11), "North")) == []


def test_cheapest_per_city_day_agrees_with_single_calls(t):
    every = rows(A.cheapest_booking_per_city_day(t["hotel_reservations"], t["rooms"],
                                                 t["hotel_review_feed"]))
    for city, day, *rest in every:
        single = rows(A.cheapest_hotel_booking(t["hotel_reservations"], t["rooms"],
                                               t["hotel_review_feed"], day, city))
        assert single == [(rest[0], rest[1], city, day, *rest[2:])]
    assert {(r[0], r[1]) for r in every} == {("North", D(2021, 5, 10)), ("North", D(2021, 7, 1))}
