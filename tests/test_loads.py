"""Properties of the generated travel tables: keys, references, domains, reproducibility."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wayfare.functions.scalar import parse_review_time
from wayfare.plans import database as DB
from wayfare.plans import loads as L
from wayfare.plans.travel import clean_vehicle_listings
from wayfare.schemas import TABLES
from wayfare.sources.tables import TableFolder, read_table


@pytest.fixture(scope="module")
def raw(data_root):
    return f"{data_root}/sf0.01"


def _unique(df, key):
    return df.groupBy(*key).count().where("count > 1").count() == 0 and \
        df.where(" OR ".join(f"{k} IS NULL" for k in key)).count() == 0


def _within(df, col, parent, parent_col):
    return df.where(F.col(col).isNotNull()).join(
        parent.select(F.col(parent_col).alias(col)), col, "left_anti").count() == 0


def _dense(df, col):
    n = df.count()
    return df.agg(F.min(col), F.max(col), F.count_distinct(col)).first() == (1, n, n)


def test_all_reserve(spark, raw, scratch_dir):
    t = TableFolder(spark, raw)
    got = DB.load_all_reserve(spark, raw, scratch_dir)
    ids = (t("hotel_reservations").select("reservation_id")
           .union(t("rent_reservations").select("reservation_id"))
           .union(t("ticket_prices").select("reservation_id")).dropna().distinct())
    assert sorted(r[0] for r in got.select("reservation_id").collect()) == \
        sorted(r[0] for r in ids.collect())
    assert {r[0] for r in got.select("pay_method").distinct().collect()} == {"credit", "debit"}
    lo, hi = got.agg(F.min("amount"), F.max("amount")).first()
    assert 5000 <= lo and hi <= 50000
    again = DB.load_all_reserve(spark, raw, f"{scratch_dir}/again")
    assert sorted(got.collect()) == sorted(again.collect())


def test_hotels_and_mapping(spark, raw, scratch_dir):
    feed = TableFolder(spark, raw)("hotel_review_feed")
    hotels = DB.load_hotels(spark, raw, scratch_dir)
    assert _dense(hotels, "hotel_id")
    tuples = feed.select("id", "name", "address", "city", "province", "country", "postal_code").distinct()
    short = tuples.where((F.length("name") <= 100) & (F.length("address") <= 100)
                         & (F.length("city") <= 50) & (F.length("province") <= 50)
                         & (F.length("country") <= 50) & (F.length("postal_code") <= 10))
    assert hotels.count() == short.count()
    assert hotels.agg(F.min("stars"), F.max("stars")).first() == (2, 5)
    mapping = spark.read.parquet(f"{scratch_dir}/hotel_id_mapping.parquet")
    assert mapping.count() == hotels.count()
    quarantine = spark.read.parquet(f"{scratch_dir}/hotels_quarantine.parquet")
    assert quarantine.count() == tuples.count() - short.count()


def test_hotel_reviews_come_from_the_feed(spark, raw, scratch_dir):
    reviews = DB.load_hotel_reviews(spark, raw, scratch_dir)
    assert _unique(reviews, ["hotel_id", "guest_id", "date"])
    assert _within(reviews, "guest_id", TableFolder(spark, raw)("guests"), "guest_id")
    mapping = spark.read.parquet(f"{scratch_dir}/hotel_id_mapping.parquet")
    feed = (TableFolder(spark, raw)("hotel_review_feed")
            .join(mapping, F.col("id") == F.col("feed_id"), "left")
            # A feed id without a mapped hotel keeps its own value.
            .select(F.coalesce("hotel_id", "id").alias("hotel_id"), parse_review_time("reviews_date").alias("date"),
                    F.col("reviews_text").alias("reviews"),
                    F.col("reviews_rating").try_cast("decimal(2,1)").alias("rating_score")))
    # Texts and ratings may be null, so rows are matched null-safely.
    same = [reviews[c].eqNullSafe(feed[c]) for c in ["hotel_id", "date", "reviews", "rating_score"]]
    assert reviews.join(feed, same, "left_anti").count() == 0
    assert reviews.where(F.abs("rating_score") >= 10).count() == 0


def test_airline_company_numbers_by_first_appearance(spark, raw, scratch_dir):
    got = DB.load_airline_company(spark, raw, scratch_dir).orderBy("airline_company_id").collect()
    fare = TableFolder(spark, raw)("fare_feed")
    first = fare.groupBy("airline").agg(F.min("row_index").alias("r")).orderBy("r").collect()
    assert [r.name for r in got] == [r.airline for r in first]
    assert [r.airline_company_id for r in got] == list(range(1, len(got) + 1))


def test_planes_and_rooms(spark, raw, scratch_dir):
    planes = DB.load_planes(spark, raw, scratch_dir)
    airlines = spark.read.parquet(f"{scratch_dir}/airline_company.parquet")
    assert _dense(planes, "plane_id") and _within(planes, "airline_company_id", airlines, "airline_company_id")
    assert planes.agg(F.min("flying_num") >= 50, F.max("flying_num") <= 2000,
                      F.min("passenger_num") >= 50, F.max("passenger_num") <= 400).first() == (True,) * 4
    rooms = DB.load_rooms(spark, raw, f"{scratch_dir}/r")
    hotels = spark.read.parquet(f"{scratch_dir}/r/hotels.parquet")
    assert _dense(rooms, "room_id") and _within(rooms, "hotel_id", hotels, "hotel_id")
    for r in rooms.collect():
        j = (r.room_id - 1) % 30
        assert r.room_no == 100 * (j + 1) + j % 8 + 1 and 1 <= r.occupancy <= 6


def test_user_loyalty(spark, raw, scratch_dir):
    got = DB.load_user_loyalty(spark, raw, scratch_dir)
    guests = TableFolder(spark, raw)("guests")
    assert got.count() == guests.select("guest_id").distinct().count() and _unique(got, ["guest_id"])
    assert {r[0] for r in got.select("loyalty_group").distinct().collect()} <= {
        "gold", "diamond", "platinum", "silver"}


def test_hotel_reservations(spark, raw, scratch_dir):
    t = TableFolder(spark, raw)
    got = DB.load_hotel_reservations(spark, raw, scratch_dir, n=1500)
    payments = spark.read.parquet(f"{scratch_dir}/all_reserve.parquet")
    assert got.count() == 1500 and _dense(got, "id")
    assert _within(got, "guest_id", t("guests"), "guest_id")
    assert _within(got, "room_id", t("rooms"), "room_id")
    assert _within(got, "reservation_id", payments, "reservation_id")
    assert got.where("reservation_id IS NULL").count() == 0
    # 1,500 bookings fit the 2,191 days of 2017-2022, so no date repeats.
    assert got.select("date").distinct().count() == 1500
    assert got.agg(F.min("date"), F.max("date")).first()[0] >= dt.date(2017, 1, 1)
    assert got.where((F.col("prices") % 1 != 0) | (F.col("prices") < 100) | (F.col("prices") > 700)
                     | (F.col("nights") < 1) | (F.col("nights") > 8)).count() == 0


def test_flights_take_the_first_fare_rows(spark, raw, scratch_dir):
    got = DB.load_flights(spark, raw, scratch_dir, n=50).orderBy("flight_id").collect()
    fare = TableFolder(spark, raw)("fare_feed").orderBy("row_index").limit(50).collect()
    assert [(r.flight_no, r.destination, r.duration) for r in got] == \
        [(f.flight, f.destination_city, f.duration) for f in fare]
    assert len({r.passenger_id for r in got}) == 50 and len({r.plane_id for r in got}) == 50
    assert len({r.date for r in got}) == 50
    assert all(len(r.take_off) == 8 and r.take_off.endswith(":00") for r in got)
    assert DB.load_flights(spark, raw).count() > 50


def test_ticket_prices(spark, raw, scratch_dir):
    got = DB.load_ticket_prices(spark, raw, scratch_dir, n=300)
    fare = TableFolder(spark, raw)("fare_feed").orderBy("row_index").limit(300).collect()
    rows = got.orderBy("ticket_id").collect()
    assert [(r.classes, int(r.prices)) for r in rows] == [(f["class"], f.price) for f in fare]
    assert len({r.reservation_id for r in rows}) == 300
    assert _within(got, "flight_id", TableFolder(spark, raw)("flights"), "flight_id")


def test_flight_reviews(spark, raw, scratch_dir):
    got = DB.load_flight_reviews(spark, raw, scratch_dir)
    assert _unique(got, ["flight_id"])
    scores = {r.reviews: r.rating_score for r in got.select("reviews", "rating_score").distinct().collect()}
    assert {k: float(v) for k, v in scores.items()} == {
        "Great experience!": 5.0, "Good service": 4.0, "Average": 3.0, "Poor experience": 1.0}


def test_companies_and_cars(spark, raw, scratch_dir):
    t = TableFolder(spark, raw)
    companies = DB.load_car_rental_companies(spark, raw, scratch_dir)
    clean = clean_vehicle_listings(t("vehicle_listings"))
    assert companies.count() == clean.select("state").distinct().count() and _dense(companies, "car_company_id")
    first = (t("street_addresses").groupBy("state").agg(F.min("address_id").alias("a"))
             .join(t("street_addresses").withColumnRenamed("address_id", "a"), ["state", "a"]))
    for c in companies.join(first, "state", "left").collect():
        assert c.address == first.where(F.col("state") == c.state).select("address").first()[0] \
            if c.a is not None else c.address is None
    n = companies.count()
    assert all(1 <= int(r.name.split()[1]) <= n for r in companies.collect())
    cars = DB.load_cars(spark, raw, f"{scratch_dir}/c")
    assert cars.count() == clean.count() and cars.where("car_company_id IS NULL").count() == 0


def test_rent_reservations(spark, raw, scratch_dir):
    got = DB.load_rent_reservations(spark, raw, scratch_dir, n=300)
    cars = spark.read.parquet(f"{scratch_dir}/cars.parquet")
    assert _dense(got, "id") and _within(got, "car_id", cars, "car_id")
    rows = got.collect()
    assert all(r.prices % r.duration == 0 and 20 <= r.prices / r.duration <= 40 for r in rows)
    slot_car = {}
    for r in rows:
        assert slot_car.setdefault((r.id - 1) % 50, r.car_id) == r.car_id
    assert len({r.date for r in rows}) == 300


def test_rental_reviews(spark, raw, scratch_dir):
    everything = DB.load_rental_reviews(spark, raw)
    got = DB.load_rental_reviews(spark, raw, scratch_dir, a=49, b=100)
    assert _unique(got, TABLES["rental_reviews"].primary_key) and everything.count() > got.count()
    rentals = TableFolder(spark, raw)("rent_reservations").where("id BETWEEN 49 AND 100")
    returned = rentals.select("guest_id", "car_id", F.date_add("date", F.col("duration")).alias("date"))
    assert got.join(returned, ["guest_id", "car_id", "date"], "left_anti").count() == 0
    poor = {r[0] for r in got.where("reviews = 'Poor experience'").select("rating_score").distinct().collect()}
    assert len(poor) <= 1 and poor <= {1, 2}


def test_build_is_consistent_and_reruns_identically(spark, data_root, scratch_dir):
    raw = f"{data_root}/sf0.001"
    counts = dict(DB.build_travel_database(spark, raw, scratch_dir, seed=3).collect())
    assert set(counts) == set(TABLES)
    db = TableFolder(spark, scratch_dir)
    for name, spec in TABLES.items():
        table = db(name)
        assert _unique(table, spec.primary_key), name
        for fk in spec.foreign_keys:
            assert _within(table, fk.column, db(fk.parent), fk.parent_column), (name, fk)
        for c in spec.not_null:
            assert table.where(F.col(c).isNull()).count() == 0
    again = dict(DB.build_travel_database(spark, raw, scratch_dir, seed=3).collect())
    assert again == counts


def test_flights_refuse_more_rows_than_distinct_passengers(spark, raw):
    from wayfare.plans import loads as L

    t = TableFolder(spark, raw)
    few = t("guests").limit(3)
    planes = L.planes_table(spark, 10, 2)
    with pytest.raises(ValueError):
        L.flights_table(t("fare_feed"), few, planes, n=5)


def test_generated_guests_satisfy_the_guest_table(spark):
    from wayfare.operators.quality import validate
    from wayfare.plans import loads as L

    guests = L.generated_guests(spark, 200, seed=1)
    good, bad = validate(guests, TABLES["guests"])
    assert good.count() == 200 and bad.count() == 0
    row = guests.where("guest_id = 7").first()
    assert (row.username, row.email) == ("guest7", "guest7@example.com") and 18 <= row.age <= 80


def test_hotel_reservations_append_after_the_stored_max(spark, raw, scratch_dir):
    first = DB.load_hotel_reservations(spark, raw, scratch_dir, n=40)
    assert first.agg(F.max("id")).first()[0] == 40
    both = DB.load_hotel_reservations(spark, raw, scratch_dir, n=25)
    assert both.count() == 65 and _dense(both, "id") and _unique(both, ["id"])


def test_resumed_build_keeps_finished_tables_and_redoes_the_rest(spark, data_root, scratch_dir):
    raw = f"{data_root}/sf0.001"
    seen = []

    class Stop(Exception):
        pass

    def stop_at_rooms(name):
        seen.append(name)
        if name == "rooms":
            raise Stop()

    with pytest.raises(Stop):
        DB.build_travel_database(spark, raw, scratch_dir, seed=5, on_table=stop_at_rooms)
    guests_before = sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/guests.parquet").collect()))
    resumed = dict(DB.build_travel_database(spark, raw, scratch_dir, seed=5, resume=True).collect())
    fresh = dict(DB.build_travel_database(spark, raw, f"{scratch_dir}/fresh", seed=5).collect())
    assert resumed == fresh
    assert sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/guests.parquet").collect())) == guests_before


def test_reviews_of_a_refused_hotel_are_quarantined(spark, raw):
    # Made-up reviews; the first hotel's name is too long, and its feed id is the other hotel's new id.
    feed = read_table(spark, raw, "hotel_review_feed").limit(1)
    row = lambda i, name: feed.withColumns({"id": F.lit(i).cast("long"), "name": F.lit(name), "reviews_text": F.lit(name),
                                            "reviews_date": F.lit("2020-01-02T00:00:00.000Z"), "reviews_rating": F.lit(4.0)})
    both = row(1, "x" * 101).unionByName(row(2, "Inn"))
    _, mapping, _ = L.hotels_table(both)
    reviews, quarantine = L.hotel_reviews_table(both, read_table(spark, raw, "guests"), mapping)
    assert [(r.hotel_id, r.reviews) for r in reviews.collect()] == [(1, "Inn")]
    assert [(r.feed_id, r.reasons) for r in quarantine.collect()] == [(1, ["unmapped_hotel_id"])]


def test_load_jobs_leave_stored_parents_alone(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    address = [("Alpha Air", "1 Made-up Road", "Town", "TX", "US", "1")]
    DB.load_airline_company(spark, folder, scratch_dir, lookup_rows=address)
    before = read_table(spark, scratch_dir, "airline_company")
    rows, files = before.collect(), before.inputFiles()
    DB.load_planes(spark, folder, scratch_dir, n=5)
    after = read_table(spark, scratch_dir, "airline_company")
    assert after.collect() == rows and after.inputFiles() == files
