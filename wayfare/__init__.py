"""wayfare: a Spark-native ETL and analytics library for travel-booking data.

It cleans raw feeds (vehicle listings, hotel reviews, flight fares, addresses),
normalises them into a sixteen-table model of guests, hotels, flights, car
rentals and loyalty, backfills missing attributes with reproducible draws,
validates keys and types before every write, and answers revenue, rating,
cohort, recency/frequency/monetary, service-mix and cheapest-booking questions.

Everything is expressed with DataFrames and Spark SQL so that Catalyst plans
the joins, aggregations and shuffles; no rows pass through the Python driver.
"""

__all__ = ["session", "schemas"]
