"""Retention, service use, ratings and revenue against results worked out row by row in Python."""

from collections import defaultdict

import pytest

from wayfare.plans import database, jobs
from wayfare.plans.travel import clean_vehicle_listings
from wayfare.sources.tables import read_table


def retention(rows):
    """From (entity, date) pairs: share of each first month's entities active per month."""
    months = defaultdict(set)
    for entity, day in rows:
        if entity is not None:
            months[entity].add(day and day.replace(day=1))
    active = defaultdict(set)
    for entity, seen in months.items():
        if known := seen - {None}:
            for month in seen:
                active[min(known), month].add(entity)
    return {(first, month): 100 * len(who) / len(active[first, first]) for (first, month), who in active.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cohort_retention(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    bookings = {r.id: r for r in read_table(spark, path, "hotel_reservations").collect()}
    want = retention((r.guest_id, r.date) for r in bookings.values())
    got = {(r[0], r[1]): r[2] for r in jobs.cohort_retention(spark, path).collect()}
    assert got == pytest.approx(want)
    near = {(r[0], r[1]): r[2] for r in jobs.cohort_retention_approx(spark, path).collect()}
    assert near == pytest.approx(want, rel=0.05)


def test_cohort_retention_approx_on_many_guests(spark, data_root):
    path = f"{data_root}/sf0.1"
    exact = {(r[0], r[1]): r[2] for r in jobs.cohort_retention(spark, path).collect()}
    near = {(r[0], r[1]): r[2] for r in jobs.cohort_retention_approx(spark, path).collect()}
    assert near == pytest.approx(exact, rel=0.05)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cohort_retention_orders(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    orders = read_table(spark, path, "orders").selectExpr("o_custkey", "cast(o_orderdate as date)").collect()
    got = {(r[0], r[1]): r[2] for r in jobs.cohort_retention_orders(spark, path).collect()}
    assert got == pytest.approx(retention(map(tuple, orders)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_service_mix(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    ids = lambda table, column: {r[0] for r in read_table(spark, path, table).select(column).collect()}
    guests = ids("guests", "guest_id")
    uses = [ids("hotel_reservations", "guest_id"), ids("rent_reservations", "guest_id"),
            ids("flights", "passenger_id")]
    names = {(1, 0, 0): "Hotel Only", (0, 1, 0): "Rent Only", (0, 0, 1): "Flight Only", (1, 1, 0): "Hotel & Rent",
             (1, 0, 1): "Hotel & Flight", (0, 1, 1): "Rent & Flight", (1, 1, 1): "All Activities"}
    want = dict.fromkeys(names.values(), 0.0)
    for guest in guests:
        if name := names.get(tuple(int(guest in used) for used in uses)):
            want[name] += 100 / len(guests)
    assert dict(map(tuple, jobs.service_mix(spark, path).collect())) == pytest.approx(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loyalty_group_revenue(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    groups = {r.guest_id: r.loyalty_group for r in read_table(spark, path, "user_loyalty").collect()}
    want = defaultdict(list)
    for r in {r.id: r for r in read_table(spark, path, "hotel_reservations").collect()}.values():
        if r.guest_id in groups:
            want[groups[r.guest_id]].append(r.prices)
    want = {g: sum(p for p in prices if p is not None) for g, prices in want.items()}
    assert {r[0]: r[1] or 0 for r in jobs.loyalty_group_revenue(spark, path).collect()} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_car_model_ratings(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    cars = {r.id: (r.manufacturer, r.model) for r in clean_vehicle_listings(read_table(spark, path, "vehicle_listings")).collect()}
    scores = {cars[r.car_id]: [] for r in read_table(spark, path, "rent_reservations").collect() if r.car_id in cars}
    for r in read_table(spark, path, "rental_reviews").collect():
        if r.car_id in cars:
            scores.setdefault(cars[r.car_id], []).append(r.rating_score)
    known = {model: [s for s in found if s is not None] for model, found in scores.items()}
    want = {model: sum(found) / len(found) if found else 0 for model, found in known.items()}
    assert {(r[0], r[1]): r[2] for r in jobs.car_model_ratings(spark, path).collect()} == pytest.approx(want)


def test_all_analytics_of_a_built_database(spark, data_root, scratch_dir):
    database.build_travel_database(spark, f"{data_root}/sf0.001", f"{scratch_dir}/db")
    counts = dict(database.travel_analytics_refresh(spark, "", f"{scratch_dir}/results", f"{scratch_dir}/db").collect())
    assert set(counts) == set(database.ANALYTICS) and min(counts[name] for name in counts if name != "cheapest_hotel_booking") > 0
    db = lambda name: read_table(spark, f"{scratch_dir}/db", name).collect()
    result = lambda name: read_table(spark, f"{scratch_dir}/results", name).collect()
    rooms = {r.room_id: r.hotel_id for r in db("rooms")}
    revenue = defaultdict(int)
    for r in db("hotel_reservations"):
        revenue[rooms[r.room_id]] += r.prices
    assert {r.hotel_id: r.total_revenue for r in result("hotel_rating_revenue")} == {r.hotel_id: revenue[r.hotel_id] for r in db("hotels")}
    companies = {r.car_company_id: (r.name, r.city) for r in db("car_rental_companies")}
    cars = {r.car_id: companies[r.car_company_id] for r in db("cars")}
    rentals = sorted(((*cars[r.car_id], r.date, r.prices / r.duration) for r in db("rent_reservations")), key=str)
    assert sorted(((r.company_name, r.city, r.date, r.price_per_day) for r in result("rental_price_per_day")), key=str) == rentals
