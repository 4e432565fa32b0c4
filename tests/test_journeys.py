"""Trips, clashing stays, tiers, segments and keywords against plain Python."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from wayfare.operators.intervals import contested_days
from wayfare.plans import jobs, keywords, loyalty, stays
from wayfare.sources.tables import read_table


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(spark, data_root, request):
    folder = f"{data_root}/{request.param}"
    load = lambda name: read_table(spark, folder, name).collect()
    return folder, load, {r.id: r for r in load("hotel_reservations")}.values()


@pytest.mark.parametrize("gap", [1, 30])
def test_guest_trips(spark, tables, gap):
    folder, load, bookings = tables
    items = defaultdict(list)
    for kind, rows, guest, days in ((0, bookings, "guest_id", "nights"), (1, load("rent_reservations"), "guest_id", "duration"),
                                    (2, load("flights"), "passenger_id", None)):
        for r in rows:
            if r[guest] is not None and r.date is not None:
                items[r[guest]].append((r.date, r.date + timedelta(max(0, (days and r[days]) or 0)), kind))
    want = []
    for guest, own in items.items():
        for start, end, kind in sorted(own):
            if not want or want[-1][0] != guest or (start - want[-1][2]).days > gap:
                want.append([guest, start, end, 0, 0, 0])
            want[-1][2] = max(want[-1][2], end)
            want[-1][3 + kind] += 1
    assert sorted(map(list, stays.guest_trips(spark, folder, gap).collect())) == sorted(want)


def clashes(bookings):
    held = defaultdict(list)
    for b in bookings:
        if b.room_id is not None and b.date is not None and (b.nights or 0) >= 1:
            for n in range(b.nights):
                held[b.room_id, b.date + timedelta(n)].append(b)
    nights = defaultdict(list)
    for (_, night), who in held.items():
        for b in who if len(who) > 1 else ():
            nights[b.id, b.room_id, b.date, b.nights].append(night)
    return sorted((*b, len(found), min(found)) for b, found in nights.items())


def test_double_booked_stays(spark, tables):
    folder, _, bookings = tables
    want = clashes(bookings)
    assert want and sorted(map(tuple, stays.double_booked_stays(spark, folder).collect())) == want


def test_a_room_with_thousands_of_stays_has_as_many_rows_as_days(spark):
    stay = "id long, room_id long, date date, nights int"
    rows = [(i, 1, date(2022, 1, 1) + timedelta(i % 50), 1 + i % 7) for i in range(5000)]
    df = spark.createDataFrame(rows, stay)
    assert stays.clashing_stays(df).count() == 5000
    marks = contested_days(df.selectExpr("room_id", "date", "date_add(date, nights) as leaves"), "room_id", "date", "leaves")
    assert marks.count() == 57
    next_to_each_other = [(1, 1, date(2022, 1, 1), 2), (2, 1, date(2022, 1, 3), 1), (3, 1, None, 2), (4, None, date(2022, 1, 1), 2)]
    assert stays.clashing_stays(spark.createDataFrame(next_to_each_other, stay)).count() == 0


def test_loyalty_tier_migration(spark, tables):
    folder, load, bookings = tables
    flights = {r.flight_id: r for r in load("flights")}
    spent, years = Counter(), set()
    for rows, tickets in ((bookings, False), (load("rent_reservations"), False),
                          ({r.ticket_id: r for r in load("ticket_prices")}.values(), True)):
        for r in rows:
            trip = flights.get(r.flight_id) if tickets else r
            if trip and trip.date:
                spent[trip.passenger_id if tickets else r.guest_id, trip.date.year] += r.prices or Decimal(0)
    for rows in (bookings, load("rent_reservations"), flights.values()):
        years |= {r.date.year for r in rows if r.date}
    tiers = sorted(load("loyalty_tiers"), key=lambda t: (t.yearly_revenue, -t.tier_id))
    members = load("user_loyalty")
    want = Counter()
    for year in years:
        for m in members:
            earned = [t.loyalty_group for t in tiers if t.yearly_revenue <= spent[m.guest_id, year]]
            want[year, m.loyalty_group, earned[-1] if earned else None] += 1
    got = {tuple(r[:3]): r.guests for r in loyalty.loyalty_tier_migration(spark, folder).collect()}
    assert got == want and all(sum(n for k, n in got.items() if k[0] == y) == len(members) for y in years)


def test_guest_segments(spark, tables):
    folder = tables[0]
    rows = loyalty.guest_segments(spark, folder).collect()
    assert sorted(map(str, loyalty.guest_segments(spark, folder).collect())) == sorted(map(str, rows))
    want = {r.guest_id: r for r in jobs.guest_rfm(spark, folder).collect() if r.guest_id is not None and r.recency is not None}
    assert {r.guest_id: tuple(r[1:4]) for r in rows} == {g: (r.recency, r.frequency, r.monetary or 0) for g, r in want.items()}
    points = [[math.log1p(max(0, float(x))) for x in r[1:4]] for r in rows]
    mean = lambda of: [sum(axis) / len(of) for axis in zip(*of)]
    middle = mean(points)
    spread = [math.sqrt(sum((p[i] - middle[i]) ** 2 for p in points) / len(points)) for i in range(3)]
    points = [[(x - m) / s for x, m, s in zip(p, middle, spread)] for p in points]
    centres = {s: mean([p for p, r in zip(points, rows) if r.segment == s]) for s in range(5)}
    away = lambda p, s: sum((x - y) ** 2 for x, y in zip(p, centres[s]))
    assert sum(min(centres, key=lambda s: away(p, s)) != r.segment for p, r in zip(points, rows)) <= 0.01 * len(rows)
    assert sum(away(p, r.segment) for p, r in zip(points, rows)) <= 0.4 * 3 * len(rows)


def test_hotel_review_keywords(spark, tables):
    folder, load, _ = tables
    reviews = {(r.id, r.reviews_date, r.reviews_text, r.reviews_rating) for r in load("hotel_review_feed")}
    counts = defaultdict(Counter)
    for hotel, _, text, _ in reviews:
        counts[hotel].update({w.lower() for w in re.findall(r"[^\W\d_]+", text or "")})
    counts = {h: c for h, c in counts.items() if c}
    holders = Counter(w for c in counts.values() for w in c)
    want = set()
    for hotel, words in counts.items():
        scored = [(-round(n * math.log(len(counts) / holders[w]), 6), w, n) for w, n in words.items()]
        want |= {(hotel, i, w, n, -score) for i, (score, w, n) in enumerate(sorted(scored)[:10], 1)}
    assert {tuple(r) for r in keywords.hotel_review_keywords(spark, folder).collect()} == want
