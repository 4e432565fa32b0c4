"""Order-aware operators checked against brute-force versions of themselves."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from wayfare.functions.draws import draw_from_parent, sample_distinct_positions
from wayfare.operators.cohorts import cohort_retention, cohort_retention_approx, monthly_active_approx
from wayfare.operators.ids import dense_ids, serial_ids


def test_dense_ids_many_ranges_match_row_number(spark):
    rnd = random.Random(3)
    data = [(rnd.choice([None, *range(40)]), rnd.choice(["a", "b", None, "é"]), i)
            for i in range(3000)]
    df = spark.createDataFrame(data, "k int, s string, i int").repartition(7)
    got = dense_ids(df, ["k", "s", "i"], id_col="n", partitions=9)
    w = Window.orderBy(F.asc_nulls_last("k"), F.asc_nulls_last("s"), F.asc_nulls_last("i"))
    want = df.withColumn("n", F.row_number().over(w))
    assert {r.i: r.n for r in got.collect()} == {r.i: r.n for r in want.collect()}


def test_dense_ids_ties_take_consecutive_ids(spark):
    # One key holds a third of the rows; ties may come in any order but stay together.
    data = [(-7 if i % 3 == 0 else i, i) for i in range(900)]
    df = spark.createDataFrame(data, "k int, payload int")
    got = dense_ids(df, ["k"], id_col="n", partitions=9).collect()
    assert sorted(r.n for r in got) == list(range(1, 901))
    assert sorted(r.n for r in got if r.k == -7) == list(range(1, 301))
    rest = sorted((r.n, r.k) for r in got if r.k != -7)
    assert [k for _, k in rest] == sorted(k for _, k in rest)


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 2003).alias("k"))
    a = dense_ids(df.repartition(3), ["k"], partitions=9).collect()
    b = dense_ids(df.repartition(11), ["k"], partitions=9).collect()
    assert sorted(a) == sorted(b)


def test_dense_ids_of_nothing(spark):
    df = spark.createDataFrame([], "k int")
    assert dense_ids(df, ["k"]).collect() == []


def test_serial_ids_continue_after_stored_max(spark):
    batch = spark.createDataFrame([(dt.date(2022, 1, 2),), (None,), (dt.date(2022, 1, 1),)], "d date")
    got = sorted((r.id, r.d) for r in serial_ids(batch, 41, ["d"]).collect())
    assert got == [(42, dt.date(2022, 1, 1)), (43, dt.date(2022, 1, 2)), (44, None)]


def test_draws_are_reproducible_and_within_parents(spark):
    parents = spark.createDataFrame([(i * 10,) for i in range(1, 8)], "pid bigint")
    child = spark.range(1, 501).withColumnRenamed("id", "cid")
    a = draw_from_parent(child, parents, "pid", "pid", 5, "demo", ["cid"])
    b = draw_from_parent(child.repartition(5), parents.repartition(3), "pid", "pid", 5, "demo", ["cid"])
    assert sorted(a.collect()) == sorted(b.collect())
    assert {r.pid for r in a.collect()} <= {i * 10 for i in range(1, 8)}


def test_sampling_without_replacement_never_repeats(spark):
    domain = spark.range(0, 365).select(F.date_add(F.lit(dt.date(2022, 1, 1)), F.col("id").cast("int")).alias("d"))
    positions, size = sample_distinct_positions(domain, "d", 9, "days")
    rows = positions.collect()
    assert size == 365 and sorted(r.position for r in rows) == list(range(1, 366))
    assert len({r.d for r in rows}) == 365


def test_approx_cohorts_within_five_percent(spark, data_root):
    bookings = spark.read.parquet(f"{data_root}/sf0.01/hotel_reservations.parquet")
    exact = {(r[0], r[1]): r[2] for r in cohort_retention(bookings, "guest_id", "date").collect()}
    approx = {(r[0], r[1]): r[2] for r in cohort_retention_approx(bookings, "guest_id", "date").collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_monthly_active_within_five_percent(spark, data_root):
    bookings = spark.read.parquet(f"{data_root}/sf0.01/hotel_reservations.parquet")
    got = {r[0]: r[1] for r in monthly_active_approx(bookings, "guest_id", "date").collect()}
    exact = {r[0]: r[1] for r in (bookings.where(F.col("guest_id").isNotNull() & F.col("date").isNotNull())
                                  .groupBy(F.trunc("date", "month"))
                                  .agg(F.count_distinct("guest_id")).collect())}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_head_rows(spark):
    df = spark.createDataFrame([(i, f"r{i}") for i in (5, 3, 9, 1, 7)], "k int, v string")
    from wayfare.operators.ids import head_rows

    assert [r.k for r in head_rows(df, 2, ["k"]).orderBy("position").collect()] == [1, 3]
    many = spark.range(20_000).select((F.col("id") * 7919 % 20_011).alias("k"), F.lit(None).cast("int").alias("x"))
    want = sorted(r.k for r in many.collect())[:3000]
    assert [r.k for r in head_rows(many, 3000, ["k"]).orderBy("position").collect()] == want
    assert head_rows(many, 10, ["x", "k"]).count() == 10
