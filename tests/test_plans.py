"""Plan checks: no Python in the hot path, no cartesian joins, filters and pruning at the scan."""

import re

import pytest

from wayfare.plans import jobs, reports

ANALYTICS = [
    jobs.hotel_bookings_by_city, jobs.rental_price_per_day, jobs.hotel_rating_revenue,
    jobs.car_model_ratings, jobs.ticket_class_mix, jobs.guest_revenue_loyalty,
    jobs.guest_revenue_loyalty_corrected, jobs.guest_activity_profile, jobs.loyalty_group_revenue,
    jobs.cohort_retention, jobs.cohort_retention_approx, jobs.approx_monthly_active_guests,
    jobs.guest_rfm, jobs.service_mix, jobs.cheapest_hotel_booking,
    jobs.cheapest_booking_per_city_day, jobs.cohort_retention_orders, jobs.rfm_orders,
    jobs.share_of_group_lineitem, jobs.keep_first_by_key, jobs.dedupe_review_feed,
    jobs.first_address_per_state, jobs.clean_vehicle_listings, reports.check_primary_keys,
    reports.check_foreign_keys, reports.check_not_null, reports.check_type_bounds,
    reports.find_type_rejects, jobs.hotel_occupancy_by_month, jobs.rental_fleet_utilisation,
    jobs.review_trend_by_hotel_month, jobs.route_demand,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", ANALYTICS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.01"))
    for bad in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_city_and_date_filters_reach_the_scans(spark, data_root):
    plan = _formatted(jobs.cheapest_hotel_booking(spark, f"{data_root}/sf0.01"))
    pushed = re.findall(r"PushedFilters: \[(.*)\]", plan)
    assert any("EqualTo(city," in p for p in pushed)
    assert any("EqualTo(date," in p for p in pushed)


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _formatted(jobs.loyalty_group_revenue(spark, f"{data_root}/sf0.01"))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    bookings = [s for s in schemas if "prices" in s]
    assert bookings and all("nights" not in s and "room_id" not in s for s in bookings)


def test_cheapest_booking_prunes_month_partitions(spark, data_root, scratch_dir):
    import datetime as dt

    from wayfare.plans import analytics as A
    from wayfare.plans.loading import write_bookings_by_month
    from wayfare.sources.tables import TableFolder, table_path

    folder = f"{data_root}/sf0.01"
    t = TableFolder(spark, folder)
    write_bookings_by_month(spark, folder, scratch_dir).collect()
    by_month = spark.read.parquet(table_path(scratch_dir, "hotel_reservations_by_month"))
    city = A.most_frequent_city(t("hotel_review_feed")).first()[0]
    day = dt.date(2019, 2, 7)
    pruned = A.cheapest_hotel_booking(by_month, t("rooms"), t("hotel_review_feed"), day, city)
    plain = A.cheapest_hotel_booking(t("hotel_reservations"), t("rooms"), t("hotel_review_feed"),
                                     day, city)
    assert pruned.collect() == plain.collect()
    assert re.search(r"PartitionFilters: \[.*booking_month", _formatted(pruned))
