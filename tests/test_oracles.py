"""Every query with a stated result matches DuckDB SQL over the same tables."""

import pytest

from tests.oracle import assert_same_rows, duckdb_rows, sql_text
from wayfare.plans import jobs, loading, reports

CASES = {
    "hotel_bookings_by_city": jobs.hotel_bookings_by_city,
    "hotel_rating_revenue": jobs.hotel_rating_revenue,
    "ticket_class_mix": jobs.ticket_class_mix,
    "guest_revenue_loyalty_corrected": jobs.guest_revenue_loyalty_corrected,
    "guest_rfm": jobs.guest_rfm,
    "cheapest_hotel_booking": jobs.cheapest_hotel_booking,
    "cheapest_booking_per_city_day": jobs.cheapest_booking_per_city_day,
    "guest_activity_profile": jobs.guest_activity_profile,
    "rfm_orders": jobs.rfm_orders,
    "share_of_group_lineitem": jobs.share_of_group_lineitem,
    "dense_ids": jobs.dense_ids,
    "keep_first_by_key": jobs.keep_first_by_key,
    "dedupe_review_feed": jobs.dedupe_review_feed,
    "score_review_phrases": jobs.score_review_phrases,
    "first_address_per_state": jobs.first_address_per_state,
    "clean_vehicle_listings": jobs.clean_vehicle_listings,
    "check_primary_keys": reports.check_primary_keys,
    "check_foreign_keys": reports.check_foreign_keys,
    "check_not_null": reports.check_not_null,
    "check_type_bounds": reports.check_type_bounds,
    "find_type_rejects": reports.find_type_rejects,
    "quarantine_hotel_reservations": loading.quarantine_hotel_reservations,
    "hotel_occupancy_by_month": jobs.hotel_occupancy_by_month,
    "rental_fleet_utilisation": jobs.rental_fleet_utilisation,
    "review_trend_by_hotel_month": jobs.review_trend_by_hotel_month,
    "route_demand": jobs.route_demand,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle(spark, data_root, name, folder):
    path = f"{data_root}/{folder}"
    got = CASES[name](spark, path).collect()
    want = duckdb_rows(sql_text(name), path)
    assert_same_rows(got, want, f"{name}@{folder}")
