"""Upkeep of the booking tables against plain Python."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wayfare.plans import upkeep
from wayfare.plans.travel import bookings_once
from wayfare.sources.tables import read_table, write_table


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(data_root, request):
    return f"{data_root}/{request.param}"


def test_sync_reports_keeps_history_and_repeats_quietly(spark, folder, scratch_dir):
    given = read_table(spark, folder, "hotel_reservations")
    longer = F.when(F.col("id") % 7 == 0, F.col("nights") + 1).otherwise(F.col("nights"))
    old = {r.id: r for r in write_table(bookings_once(given).where("id % 10 != 0").withColumn("nights", longer),
                                        scratch_dir, "hotel_reservations").collect()}
    export = given.where("id % 9 != 0")
    new = {r.id: r for r in export.collect()}
    kinds = {i: "new" if i not in old else "gone" if i not in new else "changed"
             for i in old.keys() | new.keys() if old.get(i) != new.get(i)}
    assert dict(upkeep.sync_bookings(spark, export, scratch_dir, f"{scratch_dir}/first").collect()) == kinds
    for _ in range(2):
        assert {r.id: r for r in read_table(spark, scratch_dir, "hotel_reservations").collect()} == new
        history = read_table(spark, scratch_dir, "hotel_reservations_history").collect()
        assert sorted((tuple(r[:-1]) for r in history), key=str) == sorted((tuple(old[i]) for i, k in kinds.items() if k != "new"), key=str)
        assert upkeep.sync_bookings(spark, export, scratch_dir, f"{scratch_dir}/again").isEmpty()


def test_erased_guests_leave_bookings_behind(spark, folder, scratch_dir):
    ids = read_table(spark, folder, "guests").select("guest_id").where("guest_id % 20 = 1")
    gone = {r[0] for r in ids.collect()}
    report = {r.table_name: tuple(r[1:]) for r in upkeep.erase_guests(spark, folder, ids, scratch_dir).collect()}
    for name, counts in report.items():
        guest = upkeep.UNLINKED_FROM_GUEST.get(name)
        rows = read_table(spark, folder, name).collect()
        hit = [r for r in rows if r[guest or "guest_id"] in gone]
        want = [{**r.asDict(), guest: None if r in hit else r[guest]} if guest else r.asDict() for r in rows if guest or r not in hit]
        assert sorted(map(str, want)) == sorted(str(r.asDict()) for r in read_table(spark, scratch_dir, name).collect())
        assert counts == ((0, len(hit)) if guest else (len(hit), 0)) + (len(want),)
    assert len(report) == 6


def test_payment_statements(spark, folder):
    load = lambda name: read_table(spark, folder, name).collect()
    passenger = {r.flight_id: r.passenger_id for r in load("flights")}
    items = [(0, r, r.guest_id) for r in {r.id: r for r in load("hotel_reservations")}.values()]
    items += [(1, r, r.guest_id) for r in load("rent_reservations")]
    items += [(2, r, passenger.get(r.flight_id)) for r in {r.ticket_id: r for r in load("ticket_prices")}.values()]
    covered = defaultdict(list)
    for kind, r, guest in items:
        if r.reservation_id is not None:
            covered[r.reservation_id].append((kind, r.prices, guest))
    want = {p: (*[sum(k == kind for k, _, _ in own) for kind in range(3)], sum(x for _, x, _ in own if x is not None),
                sum(x is None for _, x, _ in own), len({g for _, _, g in own} - {None})) for p, own in covered.items()}
    assert {r[0]: tuple(r[1:]) for r in upkeep.payment_statements(spark, folder).collect()} == want


def test_column_profiles(spark, folder):
    got = {(r.table_name, r.column_name): tuple(r[2:]) for r in upkeep.profile_raw_tables(spark, folder).collect()}
    n = 0
    for name in upkeep.RAW_TABLES:
        table = read_table(spark, folder, name)
        rows = table.collect()
        for i, (column, kind) in enumerate(table.dtypes):
            values = [r[i] for r in rows if r[i] is not None]
            total, nulls, distinct, *text = got[name, column]
            assert (total, nulls) == (len(rows), len(rows) - len(values)) and distinct == pytest.approx(len(set(values)), rel=0.05)
            assert text == ([sum(not v.strip(" ") for v in values), values.count("NA"), max(map(len, values), default=None)]
                            if kind == "string" else [None] * 3)
            n += 1
    assert n == len(got)
