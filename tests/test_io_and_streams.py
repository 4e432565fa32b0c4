"""CSV round trips, checked appends, partitioned writes, SQL functions and streams."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wayfare.plans import analytics as A
from wayfare.plans.loading import (
    append_if_no_clash,
    append_with_serial_ids,
    write_bookings_by_month,
)
from wayfare.plans.sql_functions import register_travel_functions
from wayfare.plans.travel import clean_vehicle_listings
from wayfare.schemas import HOTEL_REVIEW_FEED_DDL, VEHICLE_LISTINGS_DDL
from wayfare.sources.csv import read_csv_table, write_csv_table
from wayfare.sources.tables import TableFolder, table_path, write_table
from wayfare.streaming import ingest

FEED_COLUMNS = [c.split()[0] for c in HOTEL_REVIEW_FEED_DDL.split(", ")]


def _feed(spark, rows):
    full = []
    for r in rows:
        values = dict.fromkeys(FEED_COLUMNS)
        values.update(r)
        full.append(tuple(values.values()))
    return spark.createDataFrame(full, HOTEL_REVIEW_FEED_DDL)


def test_csv_keeps_text_and_applies_missing_value_rules(spark, scratch_dir):
    # Made-up review texts with the awkward characters real feeds carry.
    feed = _feed(spark, [
        dict(id=1, name="Inn, \"The\" Best", postal_code="01234", reviews_text="line one\nline two, \"quoted\" 🙂",
             reviews_rating=4.5, city=""),
        dict(id=2, name="  padded  ", postal_code="NA", reviews_text=None, reviews_rating=None),
        dict(id=2, name="  padded  ", postal_code="NA", reviews_text=None, reviews_rating=None),
    ])
    write_csv_table(feed, f"{scratch_dir}/feed.csv")
    rows, rejects = read_csv_table(spark, f"{scratch_dir}/feed.csv", HOTEL_REVIEW_FEED_DDL)
    got = sorted(rows.collect(), key=lambda r: r.id)
    assert rejects.count() == 0 and len(got) == 3
    assert got[0].name == 'Inn, "The" Best' and got[0].postal_code == "01234"
    assert got[0].reviews_text == "line one\nline two, \"quoted\" 🙂" and got[0].reviews_rating == 4.5
    assert got[0].city == "" and got[0].country == ""      # a null text field reads back as ''
    assert got[1].name == "  padded  " and got[1].postal_code is None  # NA marks a missing value
    assert got[1].reviews_rating is None


def test_csv_rejects_unparsable_numbers(spark, scratch_dir):
    # A hand-written file with a deliberately broken id ("x8"), made up for the test.
    path = f"{scratch_dir}/bad.csv"
    text = ",".join(FEED_COLUMNS) + "\n" + "\n".join([
        "7" + "," * 13 + "3.5" + "," * 4,
        "x8" + "," * 13 + "2" + "," * 4,
        "NA" + "," * 13 + "NA" + "," * 4,
    ]) + "\n"
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
    rows, rejects = read_csv_table(spark, path, HOTEL_REVIEW_FEED_DDL)
    kept = {(r.id, r.reviews_rating) for r in rows.collect()}
    assert (7, 3.5) in kept and (None, None) in kept
    assert [r.id for r in rejects.collect()] == ["x8"]


def test_listings_csv_round_trip(spark, data_root, scratch_dir):
    listings = spark.read.parquet(f"{data_root}/odd/vehicle_listings.parquet")
    write_csv_table(listings, f"{scratch_dir}/listings.csv")
    rows, rejects = read_csv_table(spark, f"{scratch_dir}/listings.csv", VEHICLE_LISTINGS_DDL)
    assert rejects.count() == 0 and rows.count() == listings.count()
    text = [f.name for f in listings.schema.fields if f.dataType.simpleString() == "string"]
    expected = listings.select(*[
        (F.when(F.col(c) == "NA", None).otherwise(F.coalesce(F.col(c), F.lit(""))) if c in text
         else F.col(c)).alias(c) for c in listings.columns])
    assert rows.exceptAll(expected).count() == 0 and expected.exceptAll(rows).count() == 0


def test_serial_ids_append_after_the_stored_max(spark, scratch_dir):
    stored = spark.createDataFrame([(5, dt.date(2022, 1, 1)), (9, None)], "id bigint, date date")
    write_table(stored, scratch_dir, "t")
    batch = spark.createDataFrame([(dt.date(2022, 3, 1),), (dt.date(2022, 2, 1),), (None,)], "date date")
    got = sorted(tuple(r) for r in append_with_serial_ids(spark, batch, scratch_dir, "t", ["date"]).collect())
    assert got == [(10, dt.date(2022, 2, 1)), (11, dt.date(2022, 3, 1)), (12, None)]
    assert spark.read.parquet(table_path(scratch_dir, "t")).count() == 5


def test_append_refuses_a_clashing_batch(spark, scratch_dir):
    write_table(spark.createDataFrame([(1, "a"), (3, "b")], "k bigint, v string"), scratch_dir, "t")
    bad = spark.createDataFrame([(2, "x"), (2, "x"), (3, "y")], "k bigint, v string")
    report = sorted(tuple(r) for r in append_if_no_clash(spark, bad, scratch_dir, "t", ["k"],
                                                        f"{scratch_dir}/r1").collect())
    assert report == [(2, "repeated"), (3, "stored")]
    assert spark.read.parquet(table_path(scratch_dir, "t")).count() == 2
    good = spark.createDataFrame([(4, "z")], "k bigint, v string")
    assert append_if_no_clash(spark, good, scratch_dir, "t", ["k"], f"{scratch_dir}/r2").count() == 0
    assert spark.read.parquet(table_path(scratch_dir, "t")).count() == 3


def test_bookings_by_month_partitions_and_reruns(spark, data_root, scratch_dir):
    folder = f"{data_root}/odd"
    first = dict(write_bookings_by_month(spark, folder, scratch_dir).collect())
    again = dict(write_bookings_by_month(spark, folder, scratch_dir).collect())
    assert first == again
    distinct_ids = TableFolder(spark, folder)("hotel_reservations").select("id").distinct().count()
    assert sum(first.values()) == distinct_ids and None in first


def test_sql_functions_match_dataframe_functions(spark, data_root):
    folder = f"{data_root}/sf0.01"
    t = TableFolder(spark, folder)
    register_travel_functions(spark, folder)
    city = A.most_frequent_city(t("hotel_review_feed")).first()[0]
    via_sql = spark.sql("SELECT * FROM hotel_bookings_by_city(:c)", args={"c": city})
    direct = A.hotel_bookings_by_city(t("hotel_reservations"), t("rooms"), t("hotel_review_feed"), city)
    assert Counter(map(tuple, via_sql.collect())) == Counter(map(tuple, direct.collect()))
    revenue = spark.sql("SELECT * FROM guest_revenue_loyalty()")
    direct = A.guest_revenue_loyalty(t("guests"), t("hotel_reservations"), t("ticket_prices"),
                                     t("rent_reservations"), t("user_loyalty"), t("flights"))
    assert Counter(map(tuple, revenue.collect())) == Counter(map(tuple, direct.collect()))


def test_cheapest_sql_function_called_per_row(spark, data_root):
    folder = f"{data_root}/sf0.01"
    t = TableFolder(spark, folder)
    register_travel_functions(spark, folder)
    every = A.cheapest_booking_per_city_day(t("hotel_reservations"), t("rooms"), t("hotel_review_feed"))
    every.select("city", "reservation_date").createOrReplaceTempView("pairs")
    lateral = spark.sql("""
        SELECT c.* FROM pairs p, LATERAL cheapest_hotel_booking(p.reservation_date, p.city) c""")
    expected = every.select("reservation_id", "hotel_name", "city", "reservation_date", "nights",
                            "prices", "room_type")
    assert lateral.exceptAll(expected).count() == 0 and expected.exceptAll(lateral).count() == 0


def _land(df, folder, parts, key):
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(parts))
    return [df.where(bucket == i) for i in range(parts)]


def test_cohort_stream_survives_a_restart(spark, data_root, scratch_dir):
    bookings = spark.read.parquet(f"{data_root}/odd/hotel_reservations.parquet")
    # Later months land first, so an early booking arriving late must move its cohort.
    late_first = [bookings.where(F.col("date") >= dt.date(2020, 1, 1)),
                  bookings.where((F.col("date") < dt.date(2020, 1, 1)) | F.col("date").isNull())]
    landing, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    late_first[0].write.parquet(f"{landing}/p=0")
    ingest.cohort_retention_stream(spark, landing, out, ckpt).awaitTermination()
    late_first[1].write.parquet(f"{landing}/p=1")
    bookings.write.parquet(f"{landing}/p=2")   # every booking again: copies count once
    ingest.cohort_retention_stream(spark, landing, out, ckpt, files_per_batch=1).awaitTermination()
    got = spark.read.parquet(table_path(out, "cohort_retention"))
    want = A.cohort_retention(bookings)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_cohort_stream_keeps_guests_in_groups(spark, data_root, scratch_dir, monkeypatch):
    monkeypatch.setattr(ingest, "GUEST_GROUPS", 3)
    bookings = spark.read.parquet(f"{data_root}/sf0.001/hotel_reservations.parquet")
    bookings.write.parquet(f"{scratch_dir}/in/p=0")
    query = ingest.cohort_retention_stream(spark, f"{scratch_dir}/in", scratch_dir, f"{scratch_dir}/ckpt")
    query.awaitTermination()
    assert min(o.numRowsTotal for o in query.lastProgress.stateOperators) == 3
    got, want = spark.read.parquet(table_path(scratch_dir, "cohort_retention")), A.cohort_retention(bookings)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_listing_stream_equals_batch_cleaning(spark, data_root, scratch_dir):
    listings = spark.read.parquet(f"{data_root}/odd/vehicle_listings.parquet")
    parts = _land(listings, None, 3, "id")
    landing, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    parts[0].write.parquet(f"{landing}/p=0")
    ingest.cars_staging_stream(spark, landing, out, ckpt).awaitTermination()
    parts[1].write.parquet(f"{landing}/p=1")
    parts[2].write.parquet(f"{landing}/p=2")
    parts[0].write.parquet(f"{landing}/p=3")
    ingest.cars_staging_stream(spark, landing, out, ckpt, files_per_batch=1).awaitTermination()
    got = spark.read.parquet(table_path(out, "cars_staging"))
    want = clean_vehicle_listings(listings)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_review_stream_keeps_each_review_once(spark, data_root, scratch_dir):
    feed = spark.read.parquet(f"{data_root}/odd/hotel_review_feed.parquet")
    landing, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    parts = _land(feed, None, 2, "reviews_date")
    parts[0].write.parquet(f"{landing}/p=0")
    ingest.review_staging_stream(spark, landing, out, ckpt).awaitTermination()
    parts[1].write.parquet(f"{landing}/p=1")
    feed.write.parquet(f"{landing}/p=2")
    ingest.review_staging_stream(spark, landing, out, ckpt).awaitTermination()
    got = spark.read.parquet(table_path(out, "review_staging"))
    distinct = feed.select("id", "reviews_date", "reviews_text", "reviews_rating").distinct()
    assert got.count() == distinct.count()
    want = distinct.select(F.col("id").alias("hotel_key"), F.col("reviews_text").alias("review_text"),
                           F.col("reviews_rating").alias("rating"))
    got_cols = got.select("hotel_key", "review_text", "rating")
    assert got_cols.exceptAll(want).count() == 0 and want.exceptAll(got_cols).count() == 0


def test_create_table_then_append_by_name(spark, scratch_dir):
    import pytest

    from wayfare.schemas import TABLES
    from wayfare.sources.tables import append_table, create_table

    spec = TABLES["all_reserve"]
    empty = create_table(spark, scratch_dir, "all_reserve", spec.ddl)
    assert empty.count() == 0 and empty.columns == spec.column_names
    with pytest.raises(ValueError):
        create_table(spark, scratch_dir, "all_reserve", spec.ddl)
    rows = spark.createDataFrame([("debit", 7, 12.5)], "pay_method string, reservation_id bigint, amount double")
    append_table(rows.select("reservation_id", "pay_method", F.col("amount").cast("decimal(10,2)").alias("amount")),
                 scratch_dir, "all_reserve", spec.column_names)
    assert [tuple(r) for r in spark.read.parquet(table_path(scratch_dir, "all_reserve")).collect()] == [
        (7, "debit", Decimal("12.50"))]


def test_failed_write_keeps_the_earlier_table(spark, scratch_dir):
    from wayfare.sources.tables import read_table, write_table
    write_table(spark.range(5), scratch_dir, "numbers")
    broken = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("made up"))).otherwise(F.col("id"))
                                   .cast("long").alias("id"))
    with pytest.raises(Exception, match="made up"):
        write_table(broken, scratch_dir, "numbers")
    assert read_table(spark, scratch_dir, "numbers").count() == 5


def test_times_with_a_trailing_line_break_do_not_convert(spark):
    from wayfare.functions.scalar import is_clock_time, parse_review_time
    df = spark.createDataFrame([("12:00:00\n", "2020-01-01T00:00:00.000Z\n")], "clock string, review string")
    assert df.select(is_clock_time("clock"), parse_review_time("review")).first() == (False, None)
