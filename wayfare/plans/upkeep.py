"""Upkeep of the booking tables: newer exports, erasure of guests, statements and profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.plans.travel import BOOKING_COLUMNS, bookings_once, tickets_once
from wayfare.sources.tables import TableFolder, read_table, table_path, write_table

RAW_TABLES = ["vehicle_listings", "street_addresses", "hotel_review_feed", "fare_feed", "guests", "user_loyalty", "loyalty_tiers",
              "rooms", "hotel_reservations", "rent_reservations", "rental_reviews", "flights", "ticket_prices"]
# Tables that lose a guest's rows, and those that keep them without the guest.
REMOVED_WITH_GUEST = ["guests", "user_loyalty", "rental_reviews"]
UNLINKED_FROM_GUEST = {"hotel_reservations": "guest_id", "rent_reservations": "guest_id", "flights": "passenger_id"}


def sync_bookings(spark: SparkSession, export: DataFrame, folder: str, report_dir: str) -> DataFrame:
    """Make the stored hotel bookings equal to a newer export; return ``id, change`` for every one that differs.

    Earlier versions of changed and gone bookings are added to
    ``hotel_reservations_history``. Two nulls are equal. The report is written
    before anything changes, so an export that is applied again reports nothing
    and leaves history and table alone.
    """
    name, values = "hotel_reservations", F.struct(*BOOKING_COLUMNS)
    new = bookings_once(export).select("id", values.alias("new"))
    old = read_table(spark, folder, name).select("id", values.alias("old"))
    change = (F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    changes = write_table(new.join(old, "id", "full").select("id", change.alias("change"), "old").where("change is not null"),
                          report_dir, f"{name}_changes")
    if not changes.isEmpty():
        changes.where("old is not null").select("old.*", "change").write.mode("append").parquet(
            table_path(folder, f"{name}_history"))
        write_table(new.select("new.*"), folder, name)
    return changes.select("id", "change")


def erase_guests(spark: SparkSession, folder: str, guest_ids: DataFrame, out_dir: str) -> DataFrame:
    """Write six tables to ``out_dir`` without the guests in ``guest_ids`` (one column) and report what changed.

    Guests' own rows, loyalty and reviews are removed. Bookings and flights stay,
    with all their prices, but name no guest. The input is left as it is: it, and
    replaced versions of the output, have to be deleted for the erasure to be complete.
    """
    t = TableFolder(spark, folder)
    ids = write_table(guest_ids.toDF("erased").where("erased is not null").distinct(), out_dir, "_erased")
    report = []
    for name in (*REMOVED_WITH_GUEST, *UNLINKED_FROM_GUEST):
        rows, guest = t(name), UNLINKED_FROM_GUEST.get(name)
        if guest is None:
            written = write_table(rows.join(ids, F.col("guest_id") == F.col("erased"), "left_anti"), out_dir, name)
            unlinked = 0
        else:
            linked = rows.join(ids, F.col(guest) == F.col("erased"), "left")
            written = write_table(linked.withColumn(guest, F.when(F.col("erased").isNull(), F.col(guest))).drop("erased"), out_dir, name)
            unlinked = rows.where(F.col(guest).isNotNull()).count() - written.where(F.col(guest).isNotNull()).count()
        kept = written.count()
        report.append((name, rows.count() - kept, unlinked, kept))
    return spark.createDataFrame(report, "table_name string, removed bigint, unlinked bigint, kept bigint")


def payment_statements(spark: SparkSession, folder: str) -> DataFrame:
    """What each payment covers: items of each kind, total, items without a price, and different guests.

    Items are first summed by payment and guest, so that guests are counted without gathering a payment's items.
    """
    t = TableFolder(spark, folder)
    kinds = ["hotel_bookings", "rentals", "tickets"]
    passengers = t("flights").select("flight_id", F.col("passenger_id").alias("guest_id"))
    tickets = tickets_once(t("ticket_prices"), ["reservation_id", "flight_id", "prices"]).join(passengers, "flight_id", "left")
    parts = [df.where("reservation_id is not null").select(
        "reservation_id", "guest_id", F.col("prices").cast("decimal(38,2)").alias("prices"),
        *[F.lit(int(k == kind)).cast("long").alias(k) for k in kinds])
        for kind, df in zip(kinds, (bookings_once(t("hotel_reservations")), t("rent_reservations"), tickets))]
    sums = [F.sum(k).alias(k) for k in kinds]
    by_guest = reduce(DataFrame.unionAll, parts).groupBy("reservation_id", "guest_id").agg(
        *sums, F.sum("prices").alias("total"), F.count_if(F.col("prices").isNull()).alias("unpriced"))
    return by_guest.groupBy("reservation_id").agg(
        *sums, F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,2)").alias("total"), F.sum("unpriced").alias("unpriced"),
        F.count("guest_id").alias("guests"))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, nulls, estimated distinct values and, for text, blanks, ``NA`` marks and the longest value."""
    def profile(name: str, kind: str):
        c, text = F.col(f"`{name}`"), kind == "string"
        for_text = lambda value: (value if text else F.lit(None)).cast("long")
        return F.struct(
            F.lit(name).alias("column_name"), F.count("*").alias("rows"), F.count_if(c.isNull()).alias("nulls"),
            # Sketches ignore empty texts, so each value gets a mark.
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), c.cast("string")), F.lit(14))), F.lit(0))
            .cast("double").alias("distinct_values"),
            for_text(F.count_if(F.rtrim(c) == "") if text else None).alias("blanks"),
            for_text(F.count_if(c == "NA") if text else None).alias("na_marks"),
            for_text(F.max(F.length(c)) if text else None).alias("longest"))

    columns = df.agg(F.array(*[profile(*column) for column in df.dtypes]).alias("columns"))
    return columns.select(F.lit(table_name).alias("table_name"), F.inline("columns"))


def profile_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of the raw tables, to choose missing-value rules, keys and text lengths."""
    t = TableFolder(spark, folder)
    return reduce(DataFrame.unionAll, [column_profile(t(name), name) for name in RAW_TABLES])

