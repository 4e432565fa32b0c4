"""Load jobs for the sixteen travel tables and the whole-database build.

Every load validates its rows against the table's declaration (key, NOT
NULL, lengths, decimal range, references), writes the loadable rows and a
quarantine of the others, and returns the table as stored. The build runs
the loads parents first, each reading its parents back from what it wrote,
and replaces every table on a rerun, so a build stopped midway and started
again ends with exactly the tables of one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.quality import flag_rows, split_flagged
from wayfare.plans import loads as L
from wayfare.plans import jobs
from wayfare.plans.travel import clean_vehicle_listings
from wayfare.schemas import TABLES
from wayfare.session import new_run_dir
from wayfare.sources.tables import TableFolder, append_table, read_table, table_path, write_table

# Generated room counts default to 3,000 rooms per 1,853 hotels.
ROOMS_PER_HOTEL = 3000 / 1853
# The raw tables that the build reads.
INPUTS = ["hotel_reservations", "rent_reservations", "ticket_prices", "guests", "hotel_review_feed", "fare_feed",
          "vehicle_listings", "street_addresses"]


def store(df: DataFrame, name: str, out_dir: str,
          parents: dict[str, DataFrame] | None = None,
          rejects: DataFrame | None = None, append: bool = False) -> DataFrame:
    """Validate ``df`` as table ``name``, write it and its quarantine.

    The primary-key, NOT NULL, length, decimal and reference checks run
    before the write, so the stored table holds only rows that pass them.
    ``rejects`` are rows an earlier step already refused; they join the
    quarantine. The flagged rows are kept in memory for the two writes; if
    an executor is lost they are recomputed, and the reproducible draws make
    the recomputation identical. With ``append`` the rows are added to the
    stored table instead of replacing it.
    """
    spec = TABLES[name]
    flagged = flag_rows(df, spec, parents).persist()
    try:
        good, bad = split_flagged(flagged, spec)
        if rejects is not None:
            bad = bad.unionByName(rejects, allowMissingColumns=True)
        if append:
            bad.write.mode("append").parquet(table_path(out_dir, f"{name}_quarantine"))
            append_table(good, out_dir, name, spec.column_names)
            return df.sparkSession.read.parquet(table_path(out_dir, name))
        write_table(bad, out_dir, f"{name}_quarantine")
        return write_table(good, out_dir, name)
    finally:
        flagged.unpersist()


def stored_max_id(spark: SparkSession, out_dir: str, name: str, id_col: str = "id") -> int | None:
    """The largest id of a stored table, or None when the table does not exist."""
    try:
        stored = spark.read.parquet(table_path(out_dir, name))
    except AnalysisException:
        return None
    return stored.agg(F.max(id_col)).first()[0] or 0


def _parent(spark: SparkSession, out_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Table ``name`` as it is stored; only where there is none yet, what ``build`` gives is stored first."""
    try:
        return read_table(spark, out_dir, name)
    except AnalysisException:
        return store(build(), name, out_dir)


def _keys(df: DataFrame, col: str) -> DataFrame:
    return df.select(col)


def _payments(t: TableFolder, seed: int) -> DataFrame:
    return L.all_reserve_table(t("hotel_reservations"), t("rent_reservations"),
                               t("ticket_prices"), seed)


# -- one job per table ----------------------------------------------------------

def load_all_reserve(spark: SparkSession, folder: str, out_dir: str | None = None,
                     seed: int = L.DEFAULT_SEED) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "all-reserve")
    return store(_payments(TableFolder(spark, folder), seed), "all_reserve", out_dir)


def load_guests(spark: SparkSession, folder: str, out_dir: str | None = None,
                n: int | None = None, seed: int = L.DEFAULT_SEED) -> DataFrame:
    """Generate n guests, by default as many as the guest export has rows."""
    out_dir = out_dir or new_run_dir(spark, "guests")
    n = TableFolder(spark, folder)("guests").count() if n is None else n
    return store(L.generated_guests(spark, n, seed), "guests", out_dir)


def load_hotels(spark: SparkSession, folder: str, out_dir: str | None = None,
                seed: int = L.DEFAULT_SEED) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "hotels")
    hotels, mapping, rejects = L.hotels_table(TableFolder(spark, folder)("hotel_review_feed"), seed)
    stored = store(hotels, "hotels", out_dir, rejects=rejects)
    write_table(mapping, out_dir, "hotel_id_mapping")
    return stored


def load_hotel_reviews(spark: SparkSession, folder: str, out_dir: str | None = None,
                       seed: int = L.DEFAULT_SEED) -> DataFrame:
    t = TableFolder(spark, folder)
    out_dir = out_dir or new_run_dir(spark, "hotel-reviews")
    try:
        mapping = read_table(spark, out_dir, "hotel_id_mapping")
    except AnalysisException:
        mapping = write_table(L.hotels_table(t("hotel_review_feed"), seed)[1], out_dir, "hotel_id_mapping")
    reviews, rejects = L.hotel_reviews_table(t("hotel_review_feed"), t("guests"), mapping, seed)
    return store(reviews, "hotel_reviews", out_dir,
                 {"hotel_id": _keys(mapping, "hotel_id"), "guest_id": _keys(t("guests"), "guest_id")},
                 rejects=rejects)


def load_airline_company(spark: SparkSession, folder: str, out_dir: str | None = None,
                         lookup_rows: Sequence[tuple] = ()) -> DataFrame:
    """Airlines of the fare feed, with the addresses that the lookup rows give them."""
    out_dir = out_dir or new_run_dir(spark, "airline-company")
    lookup = L.airline_lookup(spark, lookup_rows)
    return store(L.airline_company_table(TableFolder(spark, folder)("fare_feed"), lookup),
                 "airline_company", out_dir)


def _plane_count(fare_feed: DataFrame) -> int:
    """One plane per distinct flight number of the fare feed."""
    return fare_feed.select("flight").distinct().count()


def load_planes(spark: SparkSession, folder: str, out_dir: str | None = None,
                n: int | None = None, seed: int = L.DEFAULT_SEED) -> DataFrame:
    fare = TableFolder(spark, folder)("fare_feed")
    out_dir = out_dir or new_run_dir(spark, "planes")
    airlines = _parent(spark, out_dir, "airline_company",
                       lambda: L.airline_company_table(fare, L.airline_lookup(spark, [])))
    n = _plane_count(fare) if n is None else n
    planes = L.planes_table(spark, n, airlines.count(), seed)
    return store(planes, "planes", out_dir,
                 {"airline_company_id": _keys(airlines, "airline_company_id")})


def _room_count(hotel_count: int) -> int:
    return max(1, round(hotel_count * ROOMS_PER_HOTEL))


def load_rooms(spark: SparkSession, folder: str, out_dir: str | None = None,
               n: int | None = None, seed: int = L.DEFAULT_SEED) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "rooms")
    hotels = _parent(spark, out_dir, "hotels",
                     lambda: L.hotels_table(TableFolder(spark, folder)("hotel_review_feed"), seed)[0])
    h = hotels.count()
    rooms = L.rooms_table(spark, _room_count(h) if n is None else n, h, seed)
    return store(rooms, "rooms", out_dir, {"hotel_id": _keys(hotels, "hotel_id")})


def load_user_loyalty(spark: SparkSession, folder: str, out_dir: str | None = None,
                      seed: int = L.DEFAULT_SEED) -> DataFrame:
    guests = TableFolder(spark, folder)("guests")
    out_dir = out_dir or new_run_dir(spark, "user-loyalty")
    return store(L.user_loyalty_table(guests, seed), "user_loyalty", out_dir,
                 {"guest_id": _keys(guests, "guest_id")})


def load_hotel_reservations(spark: SparkSession, folder: str, out_dir: str | None = None,
                            n: int | None = None, seed: int = L.DEFAULT_SEED) -> DataFrame:
    """Generate n bookings; when ``out_dir`` already holds bookings, append after its max id."""
    t = TableFolder(spark, folder)
    out_dir = out_dir or new_run_dir(spark, "hotel-reservations")
    payments = _parent(spark, out_dir, "all_reserve", lambda: _payments(t, seed))
    n = t("hotel_reservations").select("id").distinct().count() if n is None else n
    rooms = t("rooms").select("room_id")
    top = stored_max_id(spark, out_dir, "hotel_reservations")
    bookings = L.hotel_reservations_table(spark, n, t("guests"), rooms, payments, seed,
                                          start_id=top or 0)
    return store(bookings, "hotel_reservations", out_dir,
                 {"guest_id": _keys(t("guests"), "guest_id"), "room_id": rooms,
                  "reservation_id": _keys(payments, "reservation_id")}, append=top is not None)


def load_flights(spark: SparkSession, folder: str, out_dir: str | None = None, n: int | None = None,
                 seed: int = L.DEFAULT_SEED) -> DataFrame:
    """The first n fare rows as flights; by default as many as there are rows, guests and planes for."""
    t = TableFolder(spark, folder)
    out_dir = out_dir or new_run_dir(spark, "flights")
    fare = t("fare_feed")
    airlines = fare.select("airline").distinct()
    planes = _parent(spark, out_dir, "planes",
                     lambda: L.planes_table(spark, _plane_count(fare), airlines.count(), seed))
    n = min(fare.count(), t("guests").count(), planes.count()) if n is None else n
    flights = L.flights_table(fare, t("guests"), planes, n, seed)
    return store(flights, "flights", out_dir,
                 {"passenger_id": _keys(t("guests"), "guest_id"),
                  "plane_id": _keys(planes, "plane_id")})


def load_ticket_prices(spark: SparkSession, folder: str, out_dir: str | None = None,
                       n: int | None = None, seed: int = L.DEFAULT_SEED) -> DataFrame:
    t = TableFolder(spark, folder)
    out_dir = out_dir or new_run_dir(spark, "ticket-prices")
    payments = _parent(spark, out_dir, "all_reserve", lambda: _payments(t, seed))
    if n is None:
        n = min(t("ticket_prices").select("ticket_id").distinct().count(), payments.count(),
                t("fare_feed").count())
    tickets = L.ticket_prices_table(t("fare_feed"), t("flights"), payments, n, seed)
    return store(tickets, "ticket_prices", out_dir,
                 {"flight_id": _keys(t("flights"), "flight_id"),
                  "reservation_id": _keys(payments, "reservation_id")})


def load_flight_reviews(spark: SparkSession, folder: str, out_dir: str | None = None,
                        seed: int = L.DEFAULT_SEED) -> DataFrame:
    t = TableFolder(spark, folder)
    out_dir = out_dir or new_run_dir(spark, "flight-reviews")
    reviews = L.flight_reviews_table(t("flights"), t("guests"), seed)
    return store(reviews, "flight_reviews", out_dir,
                 {"flight_id": _keys(t("flights"), "flight_id"),
                  "passenger_id": _keys(t("guests"), "guest_id")})


def load_car_rental_companies(spark: SparkSession, folder: str, out_dir: str | None = None,
                              seed: int = L.DEFAULT_SEED) -> DataFrame:
    t = TableFolder(spark, folder)
    out_dir = out_dir or new_run_dir(spark, "car-rental-companies")
    return store(L.rental_companies(t("vehicle_listings"), t("street_addresses"), seed),
                 "car_rental_companies", out_dir)


def load_cars(spark: SparkSession, folder: str, out_dir: str | None = None,
              seed: int = L.DEFAULT_SEED) -> DataFrame:
    t = TableFolder(spark, folder)
    out_dir = out_dir or new_run_dir(spark, "cars")
    companies = _parent(spark, out_dir, "car_rental_companies",
                        lambda: L.rental_companies(t("vehicle_listings"), t("street_addresses"), seed))
    return store(L.cars_table(t("vehicle_listings"), companies), "cars", out_dir,
                 {"car_company_id": _keys(companies, "car_company_id")})


def load_rent_reservations(spark: SparkSession, folder: str, out_dir: str | None = None,
                           n: int | None = None, seed: int = L.DEFAULT_SEED) -> DataFrame:
    t = TableFolder(spark, folder)
    out_dir = out_dir or new_run_dir(spark, "rent-reservations")
    payments = _parent(spark, out_dir, "all_reserve", lambda: _payments(t, seed))
    cars = _parent(spark, out_dir, "cars", lambda: L.cars_table(
        t("vehicle_listings"), L.rental_companies(t("vehicle_listings"), t("street_addresses"), seed)))
    n = t("rent_reservations").count() if n is None else n
    top = stored_max_id(spark, out_dir, "rent_reservations")
    rentals = L.rent_reservations_table(spark, n, t("guests"), cars, payments, seed,
                                        start_id=top or 0)
    return store(rentals, "rent_reservations", out_dir,
                 {"guest_id": _keys(t("guests"), "guest_id"), "car_id": _keys(cars, "car_id"),
                  "reservation_id": _keys(payments, "reservation_id")}, append=top is not None)


def load_rental_reviews(spark: SparkSession, folder: str, out_dir: str | None = None,
                        a: int = 1, b: int | None = None, seed: int = L.DEFAULT_SEED) -> DataFrame:
    """Reviews of the rentals with ids from a to b, by default of all."""
    t = TableFolder(spark, folder)
    b = t("rent_reservations").agg(F.max("id")).first()[0] or 0 if b is None else b
    out_dir = out_dir or new_run_dir(spark, "rental-reviews")
    reviews, rejects = L.rental_reviews_table(t("rent_reservations"), a, b, seed)
    return store(reviews, "rental_reviews", out_dir, {"guest_id": _keys(t("guests"), "guest_id")},
                 rejects=rejects)


# -- the whole database -------------------------------------------------------------

def build_travel_database(spark: SparkSession, folder: str, out_dir: str | None = None,
                          seed: int = L.DEFAULT_SEED,
                          on_table: Callable[[str], None] | None = None,
                          resume: bool = False, airline_rows: Sequence[tuple] = ()) -> DataFrame:
    """Build, validate and write all sixteen tables, parents first.

    Returns one row per stored table with its row count. ``on_table`` is
    called with each table's name just before that table is built.
    ``airline_rows`` are the rows of an airline address lookup.

    Every stored table gets a completion marker naming the input folder, its
    files and the seed, which is withdrawn before the table is built again.
    With ``resume``, a table whose marker matches is read back instead of being
    rebuilt, so a build stopped midway continues where it stopped; a table that
    was being written when the build stopped has no marker and is written again
    from the start. Without ``resume`` every table is
    replaced, so a rerun never fails on or appends to existing tables.
    """
    t = TableFolder(spark, folder)
    out_dir = out_dir or new_run_dir(spark, "travel-db")
    db = TableFolder(spark, out_dir)
    notify = on_table or (lambda name: None)
    inputs = sorted(file for name in INPUTS for file in t(name).inputFiles())
    fingerprint = f"{folder}|{seed}|{sha256('|'.join(inputs).encode()).hexdigest()}"

    def marker(name: str) -> str | None:
        try:
            return spark.read.parquet(table_path(f"{out_dir}/_completed", name)).first()["fingerprint"]
        except AnalysisException:
            return None

    def mark(name: str, state: str = fingerprint) -> None:
        spark.range(1).coalesce(1).select(F.lit(name).alias("table_name"), F.lit(state).alias("fingerprint")) \
            .write.mode("overwrite").parquet(table_path(f"{out_dir}/_completed", name))

    def put(name, build, parents=None):
        notify(name)
        if earlier := marker(name):
            if resume and earlier == fingerprint:
                return db(name)
            mark(name, "unfinished")
        built = build()
        df, rejects = built if isinstance(built, tuple) else (built, None)
        stored = store(df, name, out_dir, parents() if parents else None, rejects)
        mark(name)
        return stored

    payments = put("all_reserve", lambda: _payments(t, seed))
    guests = put("guests", lambda: L.guests_table(t("guests")))

    def hotels_with_mapping():
        hotels_df, mapping_df, hotel_rejects = L.hotels_table(t("hotel_review_feed"), seed)
        write_table(mapping_df, out_dir, "hotel_id_mapping")
        return hotels_df, hotel_rejects

    hotels = put("hotels", hotels_with_mapping)
    mapping = db("hotel_id_mapping")
    rooms = put("rooms", lambda: L.rooms_table(spark, _room_count(hotels.count()), hotels.count(), seed),
                lambda: {"hotel_id": _keys(hotels, "hotel_id")})
    put("hotel_reservations",
        lambda: L.hotel_reservations_table(
            spark, t("hotel_reservations").select("id").distinct().count(), guests, rooms,
            payments, seed),
        lambda: {"guest_id": _keys(guests, "guest_id"), "room_id": _keys(rooms, "room_id"),
                 "reservation_id": _keys(payments, "reservation_id")})
    put("hotel_reviews", lambda: L.hotel_reviews_table(t("hotel_review_feed"), guests, mapping, seed),
        lambda: {"hotel_id": _keys(hotels, "hotel_id"), "guest_id": _keys(guests, "guest_id")})
    airlines = put("airline_company",
                   lambda: L.airline_company_table(t("fare_feed"), L.airline_lookup(spark, airline_rows)))
    planes = put("planes",
                 lambda: L.planes_table(spark, _plane_count(t("fare_feed")), airlines.count(), seed),
                 lambda: {"airline_company_id": _keys(airlines, "airline_company_id")})
    flights = put("flights",
                  lambda: L.flights_table(t("fare_feed"), guests, planes,
                                          min(t("fare_feed").count(), guests.count(), planes.count()),
                                          seed),
                  lambda: {"passenger_id": _keys(guests, "guest_id"),
                           "plane_id": _keys(planes, "plane_id")})
    put("ticket_prices",
        lambda: L.ticket_prices_table(t("fare_feed"), flights, payments,
                                      min(t("fare_feed").count(), payments.count()), seed),
        lambda: {"flight_id": _keys(flights, "flight_id"),
                 "reservation_id": _keys(payments, "reservation_id")})
    put("flight_reviews", lambda: L.flight_reviews_table(flights, guests, seed),
        lambda: {"flight_id": _keys(flights, "flight_id"), "passenger_id": _keys(guests, "guest_id")})
    companies = put("car_rental_companies",
                    lambda: L.rental_companies(t("vehicle_listings"), t("street_addresses"), seed))
    cars = put("cars", lambda: L.cars_table(t("vehicle_listings"), companies),
               lambda: {"car_company_id": _keys(companies, "car_company_id")})
    n_rentals = t("rent_reservations").count()
    rentals = put("rent_reservations",
                  lambda: L.rent_reservations_table(spark, n_rentals, guests, cars, payments, seed),
                  lambda: {"guest_id": _keys(guests, "guest_id"), "car_id": _keys(cars, "car_id"),
                           "reservation_id": _keys(payments, "reservation_id")})
    put("rental_reviews", lambda: L.rental_reviews_table(rentals, 1, n_rentals, seed),
        lambda: {"guest_id": _keys(guests, "guest_id")})
    put("user_loyalty", lambda: L.user_loyalty_table(guests, seed),
        lambda: {"guest_id": _keys(guests, "guest_id")})
    return table_counts(db, list(TABLES))


def table_counts(db: TableFolder, names: list[str]) -> DataFrame:
    """One row per stored table: its name and row count."""
    counts = [db(name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in names]
    return reduce(DataFrame.unionByName, counts)


# -- loading given tables -------------------------------------------------------------

# The exported tables, parents first, with the columns whose parents are at hand.
EXPORTED = {
    "guests": {},
    "user_loyalty": {"guest_id": "guests"},
    "rooms": {"hotel_id": "hotels"},
    "hotel_reservations": {"guest_id": "guests", "room_id": "rooms"},
    "flights": {"passenger_id": "guests"},
    "ticket_prices": {"flight_id": "flights"},
    "rent_reservations": {"guest_id": "guests", "car_id": "cars"},
    "rental_reviews": {"guest_id": "guests"},
}


def load_exported_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the exported booking tables on their own values and report what became of every row.

    Repeated rows are kept once. Only loaded rows count as parents, so what is
    refused takes its dependents along. Refused rows go to the table's
    quarantine as they are, with their reasons. Hotels are those of the review
    feed and cars the cleaned listings.
    """
    t = TableFolder(spark, folder)
    out_dir = out_dir or new_run_dir(spark, "exported-tables")
    keys = {"hotels": t("hotel_review_feed").select("id"), "cars": clean_vehicle_listings(t("vehicle_listings")).select("id")}
    report = []
    for name, references in EXPORTED.items():
        rows = t(name).select(*TABLES[name].column_names)
        loaded = store(rows.distinct(), name, out_dir, {column: keys[parent] for column, parent in references.items()})
        keys[name] = loaded.select(TABLES[name].primary_key[0])
        n, good = rows.count(), loaded.count()
        bad = read_table(spark, out_dir, f"{name}_quarantine").count()
        report.append((name, n, n - good - bad, bad, good))
    return spark.createDataFrame(
        report, "table_name string, rows_read bigint, repeats bigint, rejected bigint, loaded bigint")


# -- analytics refresh ------------------------------------------------------------

ANALYTICS = {
    "hotel_bookings_by_city": jobs.hotel_bookings_by_city,
    "rental_price_per_day": jobs.rental_price_per_day,
    "hotel_rating_revenue": jobs.hotel_rating_revenue,
    "car_model_ratings": jobs.car_model_ratings,
    "ticket_class_mix": jobs.ticket_class_mix,
    "guest_revenue_loyalty": jobs.guest_revenue_loyalty,
    "guest_revenue_loyalty_corrected": jobs.guest_revenue_loyalty_corrected,
    "loyalty_group_revenue": jobs.loyalty_group_revenue,
    "cohort_retention": jobs.cohort_retention,
    "guest_rfm": jobs.guest_rfm,
    "service_mix": jobs.service_mix,
    "cheapest_hotel_booking": jobs.cheapest_hotel_booking,
}


def travel_analytics_refresh(spark: SparkSession, folder: str, out_dir: str | None = None,
                             database_dir: str | None = None) -> DataFrame:
    """Run the twelve travel analytics over the built database and store each result as a table.

    The database is the one in ``database_dir``, or else one built from the raw tables of ``folder``.
    """
    out_dir = out_dir or new_run_dir(spark, "analytics")
    if database_dir is None:
        database_dir = new_run_dir(spark, "travel-db")
        build_travel_database(spark, folder, database_dir)
    for name, job in ANALYTICS.items():
        write_table(job(spark, database_dir), out_dir, name)
    return table_counts(TableFolder(spark, out_dir), list(ANALYTICS))
