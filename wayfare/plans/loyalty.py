"""How loyalty tiers follow spend, and segments of similar guests."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.plans.analytics import guest_rfm
from wayfare.plans.travel import bookings_once, tickets_once
from wayfare.session import new_run_dir
from wayfare.sources.tables import TableFolder, write_table

# Tier rules are written into each task's plan, so their number is bound.
MOST_TIERS = 1000
SEGMENTS_AS_OF = dt.datetime(2023, 1, 1)


def highest_tier(loyalty_tiers: DataFrame, revenue: Column) -> Column:
    """The group of the tier with the highest ``yearly_revenue`` not above ``revenue``, else null.

    Ties go to the smallest ``tier_id``.
    """
    rules = loyalty_tiers.select("tier_id", "loyalty_group", "yearly_revenue").where("yearly_revenue is not null").take(MOST_TIERS + 1)
    if len(rules) > MOST_TIERS:
        raise ValueError(f"more than {MOST_TIERS} loyalty tiers")
    tiers = F.array(*[F.struct(F.lit(r.yearly_revenue).cast("decimal(38,2)").alias("least"), F.lit(-r.tier_id).alias("order"),
                               F.lit(r.loyalty_group).alias("name")) for r in rules])
    return F.array_max(F.filter(tiers, lambda t: t["least"] <= revenue))["name"] if rules else F.lit(None).cast("string")


def yearly_revenue(hotel_reservations: DataFrame, rent_reservations: DataFrame, ticket_prices: DataFrame,
                   flights: DataFrame) -> DataFrame:
    """``guest_id, year, revenue``: what each guest's bookings, rentals and tickets of a year cost.

    Tickets are summed by flight before they meet their passenger and date.
    """
    fares = tickets_once(ticket_prices, ["flight_id", "prices"]).groupBy("flight_id").agg(F.sum("prices").alias("prices"))
    flown = flights.select("flight_id", F.col("passenger_id").alias("guest_id"), "date").join(fares, "flight_id")
    items = [bookings_once(hotel_reservations, ["guest_id", "date", "prices"]), rent_reservations, flown]
    parts = [df.select("guest_id", F.year("date").alias("year"), F.col("prices").cast("decimal(38,2)").alias("prices"))
             for df in items]
    return (reduce(DataFrame.unionAll, parts).where("guest_id is not null and year is not null")
            .groupBy("guest_id", "year").agg(F.coalesce(F.sum("prices"), F.lit(0)).cast("decimal(38,2)").alias("revenue")))


def tier_migration(user_loyalty: DataFrame, loyalty_tiers: DataFrame, hotel_reservations: DataFrame,
                   rent_reservations: DataFrame, ticket_prices: DataFrame, flights: DataFrame) -> DataFrame:
    """Guests by year, the loyalty group they hold and the group that their revenue earns.

    Guests without revenue in a year are not listed one by one: they are all
    members of their group less those with revenue.
    """
    dates = [df.select(F.year("date").alias("year")).where("year is not null").distinct()
             for df in (hotel_reservations, rent_reservations, flights)]
    years = sorted(r.year for r in reduce(DataFrame.unionAll, dates).distinct().collect())  # as many as the calendar has
    spent = user_loyalty.select("guest_id", "loyalty_group").join(
        yearly_revenue(hotel_reservations, rent_reservations, ticket_prices, flights), "guest_id")
    nothing = highest_tier(loyalty_tiers, F.lit(0).cast("decimal(38,2)"))
    some = spent.groupBy("year", "loyalty_group", highest_tier(loyalty_tiers, F.col("revenue")).alias("earned_group")) \
        .agg(F.count("*").alias("guests"))
    everyone = user_loyalty.groupBy("loyalty_group").agg(F.count("*").alias("guests")).select(
        F.explode(F.lit(years).cast("array<int>")).alias("year"), "loyalty_group", nothing, "guests")
    less = some.select("year", "loyalty_group", nothing, -F.col("guests"))
    return (some.unionAll(everyone).unionAll(less).groupBy("year", "loyalty_group", "earned_group")
            .agg(F.sum("guests").alias("guests")).where("guests > 0"))


def segment_guests(rfm: DataFrame, segments: int = 5, seed: int = 1) -> DataFrame:
    """Add ``segment`` to guests with similar ``recency``, ``frequency`` and ``monetary`` value.

    The values are compared on a logarithmic scale, each with the same spread.
    Rows have to come in the same partitions and order for a seed to give the
    same segments again; ``guest_segments`` sees to that.
    """
    values = ["recency", "frequency", "monetary"]
    logs = rfm.withColumns({f"log_{c}": F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in values})
    vectors = VectorAssembler(inputCols=[f"log_{c}" for c in values], outputCol="logs").transform(logs)
    scaled = StandardScaler(inputCol="logs", outputCol="features", withMean=True).fit(vectors).transform(vectors)
    model = KMeans(k=segments, seed=seed, maxIter=200, tol=1e-6, initSteps=5, predictionCol="segment").fit(scaled)
    return model.transform(scaled).select(*rfm.columns, "segment")


def loyalty_tier_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Whether guests hold the tier that their yearly revenue earns."""
    t = TableFolder(spark, folder)
    return tier_migration(t("user_loyalty"), t("loyalty_tiers"), t("hotel_reservations"), t("rent_reservations"),
                          t("ticket_prices"), t("flights"))


def guest_segments(spark: SparkSession, folder: str, as_of: dt.datetime = SEGMENTS_AS_OF, seed: int = 1) -> DataFrame:
    """Five segments of hotel guests by recency, frequency and spend.

    The guests are written first, dealt by id and sorted, because every pass of
    the clustering reads them and its result depends on their order.
    """
    rfm = guest_rfm(TableFolder(spark, folder)("hotel_reservations"), as_of).where(
        "guest_id is not null and recency is not null").withColumn("monetary", F.coalesce("monetary", F.lit(0)).cast("decimal(38,2)"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = write_table(rfm.repartition(parts, "guest_id").sortWithinPartitions("guest_id"),
                       new_run_dir(spark, "guest-segments"), "guest_rfm")
    if kept.isEmpty():
        return kept.withColumn("segment", F.lit(0))
    return segment_guests(kept, seed=seed)
