"""Command line: build the travel database, run a report, or refresh the analytics.

    python -m wayfare build   --input RAW --output DB [--seed 42] [--resume]
    python -m wayfare report  NAME --input RAW [--output FOLDER]
    python -m wayfare check   --input RAW --output FOLDER
    python -m wayfare refresh --input RAW --output FOLDER
    python -m wayfare list

``report`` runs one analytic or data-quality report and shows it, or writes
it as a Parquet table when ``--output`` is given. ``check`` writes every
data-quality report. The same module works under ``spark-submit``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from wayfare.plans import database, jobs, reports
from wayfare.session import apply_recommended_conf
from wayfare.sources.tables import write_table

REPORTS = {
    "hotel_bookings_by_city": jobs.hotel_bookings_by_city,
    "rental_price_per_day": jobs.rental_price_per_day,
    "hotel_rating_revenue": jobs.hotel_rating_revenue,
    "car_model_ratings": jobs.car_model_ratings,
    "ticket_class_mix": jobs.ticket_class_mix,
    "guest_revenue_loyalty": jobs.guest_revenue_loyalty,
    "guest_revenue_loyalty_corrected": jobs.guest_revenue_loyalty_corrected,
    "guest_activity_profile": jobs.guest_activity_profile,
    "loyalty_group_revenue": jobs.loyalty_group_revenue,
    "cohort_retention": jobs.cohort_retention,
    "cohort_retention_approx": jobs.cohort_retention_approx,
    "approx_monthly_active_guests": jobs.approx_monthly_active_guests,
    "guest_rfm": jobs.guest_rfm,
    "service_mix": jobs.service_mix,
    "cheapest_hotel_booking": jobs.cheapest_hotel_booking,
    "cheapest_booking_per_city_day": jobs.cheapest_booking_per_city_day,
    "hotel_occupancy_by_month": jobs.hotel_occupancy_by_month,
    "rental_fleet_utilisation": jobs.rental_fleet_utilisation,
    "review_trend_by_hotel_month": jobs.review_trend_by_hotel_month,
    "route_demand": jobs.route_demand,
    "clean_vehicle_listings": jobs.clean_vehicle_listings,
}
CHECKS = {
    "check_primary_keys": reports.check_primary_keys,
    "check_foreign_keys": reports.check_foreign_keys,
    "check_not_null": reports.check_not_null,
    "check_type_bounds": reports.check_type_bounds,
    "find_type_rejects": reports.find_type_rejects,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wayfare", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="build and validate the sixteen travel tables")
    build.add_argument("--input", required=True)
    build.add_argument("--output", required=True)
    build.add_argument("--seed", type=int, default=42)
    build.add_argument("--resume", action="store_true",
                       help="keep tables a stopped build with the same arguments finished")
    report = sub.add_parser("report", help="run one report")
    report.add_argument("name", choices=sorted({**REPORTS, **CHECKS}))
    report.add_argument("--input", required=True)
    report.add_argument("--output")
    for name, text in (("check", "write every data-quality report"),
                       ("refresh", "store the twelve travel analytics as tables")):
        p = sub.add_parser(name, help=text)
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
    sub.add_parser("list", help="list the report names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted({**REPORTS, **CHECKS})))
        return 0

    spark = (SparkSession.builder.appName(f"wayfare-{args.command}")
             .config("spark.ui.enabled", "false")
             .getOrCreate())
    apply_recommended_conf(spark)
    if args.command == "build":
        database.build_travel_database(spark, args.input, args.output, seed=args.seed,
                                       resume=args.resume).show(20)
    elif args.command == "report":
        result = {**REPORTS, **CHECKS}[args.name](spark, args.input)
        if args.output:
            write_table(result, args.output, args.name)
        else:
            result.show(50, truncate=False)
    elif args.command == "check":
        for name, job in CHECKS.items():
            write_table(job(spark, args.input), args.output, name)
    elif args.command == "refresh":
        database.travel_analytics_refresh(spark, args.input, args.output).show(20)
    return 0


if __name__ == "__main__":
    sys.exit(main())
