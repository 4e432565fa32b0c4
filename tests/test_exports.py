"""Batches, appends, running counts and loads of exported tables against plain Python."""

from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from wayfare.plans import activity, database, exports
from wayfare.plans.travel import clean_vehicle_listings
from wayfare.schemas import TABLES
from wayfare.sources.tables import read_table, table_path


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(data_root, request):
    return f"{data_root}/{request.param}"


def test_car_batches(spark, folder, scratch_dir):
    cars = sorted(clean_vehicle_listings(read_table(spark, folder, "vehicle_listings")).collect())
    got = exports.export_car_batches(spark, folder, size=70, out_dir=scratch_dir)
    parts = [cars[i:i + 70] for i in range(0, len(cars), 70)]
    assert sorted(map(tuple, got.collect())) == [(b, len(p), p[0].id, p[-1].id) for b, p in enumerate(parts, 1)]
    alone = spark.read.parquet(f"{table_path(scratch_dir, 'cars')}/batch=2")
    assert sorted(alone.collect()) == parts[1] and len(alone.columns) == 11
    assert sorted(exports.read_rows(spark, scratch_dir, "cars", "id", 70, 65, 150).collect()) == cars[64:150]


def test_new_rows_are_appended_once(spark, folder, scratch_dir, monkeypatch):
    monkeypatch.setattr(exports, "IDS_PER_SCAN", 7)
    cars = clean_vehicle_listings(read_table(spark, folder, "vehicle_listings"))
    exports.append_indexed(cars.where("id % 50 != 0"), scratch_dir, "cars", "id")
    files = set(read_table(spark, scratch_dir, "cars").inputFiles())
    batch = cars.where("id % 25 = 0").unionAll(cars.where("id % 25 = 0"))
    report = exports.append_new_rows(spark, batch, scratch_dir, "cars", "id", f"{scratch_dir}/reports")
    assert dict(report.collect()) == {r.id: r.id % 50 == 0 for r in batch.collect()}
    stored = read_table(spark, scratch_dir, "cars")
    assert files < set(stored.inputFiles()) and sorted(stored.collect()) == sorted(cars.collect())
    again = exports.append_new_rows(spark, batch, scratch_dir, "cars", "id", f"{scratch_dir}/again")
    assert not any(r.appended for r in again.collect()) and read_table(spark, scratch_dir, "cars").count() == cars.count()
    filters = duckdb.sql(f"""select count(*), count(bloom_filter_offset)
                             from parquet_metadata('{scratch_dir}/cars.parquet/*.parquet') where path_in_schema = 'id'""").fetchall()[0]
    assert filters[0] == filters[1] > 0


@pytest.mark.parametrize("size", [0, 4000, 6000])
def test_thousands_of_new_rows_are_looked_up(spark, scratch_dir, size):
    exports.append_indexed(spark.range(0, 10_000, 2), scratch_dir, "numbers", "id")
    report = exports.append_new_rows(spark, spark.range(size), scratch_dir, "numbers", "id", f"{scratch_dir}/reports")
    assert report.count() == size and report.where("appended != (id % 2 = 1)").isEmpty()
    assert read_table(spark, scratch_dir, "numbers").count() == 5000 + size // 2


def test_active_guests_after_batches_in_any_order(spark, folder, scratch_dir):
    tables = {"hotel_reservations": "guest_id", "rent_reservations": "guest_id", "flights": "passenger_id"}
    want = defaultdict(set)
    for name, guest in tables.items():
        for r in read_table(spark, folder, name).collect():
            if r[guest] is not None and r.date is not None:
                want["month", r.date.replace(day=1)].add(r[guest])
                want["year", r.date.replace(month=1, day=1)].add(r[guest])
    for part in (1, 0, 1, 2):
        counts = activity.update_active_guests(spark, scratch_dir, *[
            read_table(spark, folder, name).where(F.pmod(F.xxhash64("date"), F.lit(3)) == part) for name in tables])
    got = {(r.period, r.period_start): r.active_guests for r in counts.collect()}
    assert got == pytest.approx({k: len(v) for k, v in want.items()}, rel=0.05)


def test_exported_tables_load_what_is_sound(spark, folder, scratch_dir):
    report = {r.table_name: tuple(r[1:]) for r in database.load_exported_tables(spark, folder, scratch_dir).collect()}
    cars = clean_vehicle_listings(read_table(spark, folder, "vehicle_listings"))
    parents = {"hotels": {r.id for r in read_table(spark, folder, "hotel_review_feed").collect()},
               "cars": {r.id for r in cars.collect()}}
    for name, references in database.EXPORTED.items():
        spec, rows = TABLES[name], read_table(spark, folder, name).select(*TABLES[name].column_names).collect()
        holders = defaultdict(set)
        for r in rows:
            holders[tuple(r[k] for k in spec.primary_key)].add(r)
        sound = {r for r in set(rows) if len(holders[tuple(r[k] for k in spec.primary_key)]) == 1
                 and all(r[c] is not None for c in (*spec.primary_key, *spec.not_null))
                 and all(r[c] is None or len(r[c]) <= n for c, n in spec.lengths.items())
                 and all(r[c] is None or r[c] in parents[p] for c, p in references.items())}
        parents[name] = {r[spec.primary_key[0]] for r in sound}
        assert report[name] == (len(rows), len(rows) - len(set(rows)), len(set(rows)) - len(sound), len(sound))
        assert set(read_table(spark, scratch_dir, name).collect()) == sound
        refused = read_table(spark, scratch_dir, f"{name}_quarantine")
        assert {tuple(r[:-1]) for r in refused.collect()} == {tuple(r) for r in set(rows) - sound}
        assert refused.where("size(reasons) = 0").isEmpty()
    assert set(report) == set(database.EXPORTED)
