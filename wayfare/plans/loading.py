"""Checked writes: quarantine, serial ids, clash-free appends, partitioned tables.

Parquet folders accept any rows, so the rules a database would enforce on
insert are applied here before the write. Every decision that depends on
what is already stored is taken on a materialised report, never on a lazy
plan that would be re-evaluated after the write has changed the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions.scalar import month_start
from wayfare.operators.ids import serial_ids
from wayfare.operators.quality import unknown_keys
from wayfare.plans.travel import BOOKING_COLUMNS, bookings_once
from wayfare.session import new_run_dir
from wayfare.sources.tables import TableFolder, table_path, write_table


def split_bookings(hotel_reservations: DataFrame, guests: DataFrame,
                   rooms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(loadable, quarantine)`` of hotel bookings.

    Exact repeated rows are kept once first. Reasons: null_reservation_id,
    unknown_guest, unknown_room (a non-null key without a parent) and
    duplicate_id (an id shared by different rows). The quarantine holds the
    refused rows as they are, each with its sorted reason codes.
    """
    rows = hotel_reservations.select(*BOOKING_COLUMNS).distinct()
    per_id = rows.groupBy("id").agg(F.count(F.lit(1)).alias("__n"))
    no_guest = unknown_keys(rows, "guest_id", guests.select("guest_id")).withColumn("__g", F.lit(True))
    no_room = unknown_keys(rows, "room_id", rooms.select("room_id")).withColumn("__r", F.lit(True))
    flagged = (rows.join(per_id, "id")
               .join(no_guest, "guest_id", "left")
               .join(no_room, "room_id", "left")
               .select(*BOOKING_COLUMNS,
                       F.col("reservation_id").isNull().alias("null_reservation_id"),
                       F.col("__g").isNotNull().alias("unknown_guest"),
                       F.col("__r").isNotNull().alias("unknown_room"),
                       (F.col("__n") > 1).alias("duplicate_id")))
    codes = ["duplicate_id", "null_reservation_id", "unknown_guest", "unknown_room"]
    reasons = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in codes]))
    judged = flagged.select(*BOOKING_COLUMNS, reasons.alias("reasons"))
    return judged.where(F.size("reasons") == 0).drop("reasons"), judged.where(F.size("reasons") > 0)


def quarantine_hotel_reservations(spark: SparkSession, folder: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Write loadable bookings and the refused rows; return the reasons of each refused booking id."""
    t = TableFolder(spark, folder)
    out_dir = out_dir or new_run_dir(spark, "quarantine")
    loadable, quarantine = split_bookings(t("hotel_reservations"), t("guests"), t("rooms"))
    write_table(loadable, out_dir, "hotel_reservations")
    refused = write_table(quarantine, out_dir, "hotel_reservations_quarantine")
    return refused.select("id", F.explode("reasons").alias("reason")).groupBy("id").agg(
        F.sort_array(F.collect_set("reason")).alias("reasons"))


def append_with_serial_ids(spark: SparkSession, batch: DataFrame, folder: str, name: str,
                           order_by: Sequence[str], id_col: str = "id") -> DataFrame:
    """Append rows that arrive without ids, numbering them after the stored maximum.

    Returns the appended rows as stored. The maximum is one aggregate value;
    the numbering is the gap-free parallel one of ``serial_ids``.
    """
    stored = spark.read.parquet(table_path(folder, name))
    top = stored.agg(F.max(id_col)).first()[0]
    numbered = serial_ids(batch, top, order_by, id_col=id_col)
    numbered.select(*stored.columns).write.mode("append").parquet(table_path(folder, name))
    appended = spark.read.parquet(table_path(folder, name))
    return appended.where(F.col(id_col) > F.lit(int(top or 0)))


def append_if_no_clash(spark: SparkSession, batch: DataFrame, folder: str, name: str,
                       key: Sequence[str], report_dir: str) -> DataFrame:
    """Append ``batch`` only if none of its keys is stored or repeated in it.

    Clashes are written to ``report_dir`` first (reason 'stored' or
    'repeated', one row per key and reason) and read back, so the decision
    and the returned report do not change when the append lands.
    """
    key = list(key)
    columns = spark.read.parquet(table_path(folder, name)).columns
    stored = spark.read.parquet(table_path(folder, name)).select(*key)
    repeated = (batch.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                .select(*key, F.lit("repeated").alias("reason")))
    already = (batch.select(*key).distinct().join(stored, key, "left_semi")
               .select(*key, F.lit("stored").alias("reason")))
    report = write_table(repeated.unionByName(already), report_dir, f"{name}_clashes")
    if report.isEmpty():
        batch.select(*columns).write.mode("append").parquet(table_path(folder, name))
    return report


def write_bookings_by_month(spark: SparkSession, folder: str,
                            out_dir: str | None = None) -> DataFrame:
    """Write bookings partitioned by booking month; return rows per partition.

    Bookings with a null date form one partition of their own. A rerun
    replaces the earlier output.
    """
    out_dir = out_dir or new_run_dir(spark, "bookings-by-month")
    bookings = bookings_once(TableFolder(spark, folder)("hotel_reservations"))
    written = write_table(bookings.withColumn("booking_month", month_start("date")), out_dir,
                          "hotel_reservations_by_month", partition_by=["booking_month"])
    return written.groupBy("booking_month").agg(F.count(F.lit(1)).alias("rows"))
