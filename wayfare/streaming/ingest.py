"""Structured Streaming ingestion of the review feed, listings and bookings.

Sources are folders of Parquet files that grow as batches land. Every query
keeps its progress and its state (deduplication keys, per-guest months) in a
checkpoint folder, so a stopped query restarts where it left off: the file
sink's commit log and the idempotent batch writes below make each row land
exactly once. The cohort operator is the one place Python runs per group: a
group is a fixed share of all guests, whose activity months it counts as arrays.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from wayfare.functions.scalar import parse_review_time
from wayfare.operators.cohorts import cohort_rates
from wayfare.plans.travel import complete_listing_rows
from wayfare.schemas import HOTEL_REVIEW_FEED_DDL, TABLES, VEHICLE_LISTINGS_DDL
from wayfare.sources.tables import table_path, write_table

BOOKINGS_DDL = TABLES["hotel_reservations"].ddl
# Guests are kept in so many groups, so that Python calls don't grow with their number.
GUEST_GROUPS = 4096
NO_MONTH = 1 << 30


def _source(spark: SparkSession, ddl: str, folder: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(spark: SparkSession, writer, available_now: bool,
         state_partitions: int | None) -> StreamingQuery:
    """Start ``writer``; a new checkpoint gets ``state_partitions`` state partitions.

    Stateful operators keep the shuffle partition count they start with for
    the life of the checkpoint, and adaptive execution does not coalesce
    them. The count is the session's ``spark.sql.shuffle.partitions`` unless
    given: choose it for the state that the stream will have, not for its first
    batch. A restart from an existing checkpoint keeps the stored count.
    """
    if available_now:
        writer = writer.trigger(availableNow=True)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions or previous))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def review_staging_stream(spark: SparkSession, source_dir: str, out_dir: str,
                          checkpoint_dir: str, files_per_batch: int | None = None,
                          available_now: bool = True,
                          state_partitions: int | None = None) -> StreamingQuery:
    """Stage each distinct review of the feed once into ``review_staging``.

    A review is a distinct (id, reviews_date, reviews_text, reviews_rating);
    the state keeps a SHA-256 of the text rather than the text itself, so it
    stays small however long reviews are. Late rows are never dropped: there
    is no watermark, and the state holds one fixed-size key per review.
    """
    feed = _source(spark, HOTEL_REVIEW_FEED_DDL, source_dir, files_per_batch)
    staged = (feed.select("id", "reviews_date", "reviews_text", "reviews_rating",
                          F.sha2(F.col("reviews_text"), 256).alias("text_key"))
              .dropDuplicates(["id", "reviews_date", "text_key", "reviews_rating"])
              .select(F.col("id").alias("hotel_key"),
                      parse_review_time("reviews_date").alias("review_time"),
                      F.col("reviews_text").alias("review_text"),
                      F.col("reviews_rating").alias("rating")))
    writer = (staged.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{checkpoint_dir}/review_staging")
              .option("path", table_path(out_dir, "review_staging")))
    return _run(spark, writer, available_now, state_partitions)


def cars_staging_stream(spark: SparkSession, source_dir: str, out_dir: str,
                        checkpoint_dir: str, files_per_batch: int | None = None,
                        available_now: bool = True,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Clean arriving listings into ``cars_staging``, one row per listing id.

    The per-row cleaning rule runs as rows arrive; copies of a listing that
    land in later batches are dropped by the checkpointed id state.
    """
    listings = _source(spark, VEHICLE_LISTINGS_DDL, source_dir, files_per_batch)
    clean = complete_listing_rows(listings).dropDuplicates(["id"])
    writer = (clean.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{checkpoint_dir}/cars_staging")
              .option("path", table_path(out_dir, "cars_staging")))
    return _run(spark, writer, available_now, state_partitions)


def _month_number(date: Column) -> Column:
    """Months since year 0; ``NO_MONTH``, which sorts last, for null."""
    return F.coalesce(F.year(date) * 12 + F.month(date) - 1, F.lit(NO_MONTH)).cast("long")


def _month_date(number: Column) -> Column:
    """The first day of a numbered month."""
    return F.when(number != NO_MONTH, F.make_date((F.floor(number / 12)).cast("int"), (number % 12 + 1).cast("int"), F.lit(1)))


def _month_delta_function(no_month: int = NO_MONTH):
    """The state function of a group of guests, self-contained so it ships to executors by value.

    The state holds the distinct (guest, month) pairs of the group, sorted. The
    (cohort, month) counts of the pairs before and after a batch are compared,
    and only what changed is emitted, so a guest whose cohort moves is
    retracted from the old one.
    """
    import numpy
    import pandas

    def counts(guests, months):
        """Counts by ``cohort << 31 | month``; a guest's first pair has the cohort."""
        first = numpy.diff(guests, prepend=guests[:1] - 1) != 0
        cohorts = months[first][numpy.cumsum(first) - 1]
        known = cohorts != no_month
        return numpy.unique((cohorts[known] << 31) | months[known], return_counts=True)

    def month_deltas(key, batches, state):
        stored = state.get if state.exists else (b"", b"")
        old = [numpy.frombuffer(column, "int64") for column in stored]
        parts = [old] + [[pdf[c].to_numpy("int64") for c in ("guest_id", "month")] for pdf in batches]
        guests, months = (numpy.concatenate(column) for column in zip(*parts))
        order = numpy.lexsort((months, guests))
        guests, months = guests[order], months[order]
        new = numpy.ones(len(guests), bool)
        new[1:] = (guests[1:] != guests[:-1]) | (months[1:] != months[:-1])
        guests, months = guests[new], months[new]
        if len(guests) == len(old[0]):
            return
        state.update((guests.tobytes(), months.tobytes()))
        (before, lost), (after, gained) = counts(*old), counts(guests, months)
        pairs, place = numpy.unique(numpy.concatenate([before, after]), return_inverse=True)
        deltas = numpy.zeros(len(pairs), "int64")
        numpy.add.at(deltas, place, numpy.concatenate([-lost, gained]))
        changed = deltas != 0
        yield pandas.DataFrame({"cohort": pairs[changed] >> 31, "month": pairs[changed] & ((1 << 31) - 1),
                                "delta": deltas[changed]})

    return month_deltas


def _latest_counts(spark: SparkSession, slots: list[str], before: int) -> DataFrame | None:
    """The newest stored counts version written by a batch earlier than ``before``."""
    best = None
    for path in slots:
        try:
            version = spark.read.parquet(path)
        except AnalysisException:
            continue
        batch = version.agg(F.max("batch")).first()[0]
        if batch is not None and batch < before and (best is None or batch > best[0]):
            best = (batch, version)
    return None if best is None else best[1]


def cohort_retention_stream(spark: SparkSession, source_dir: str, out_dir: str,
                            checkpoint_dir: str, files_per_batch: int | None = None,
                            available_now: bool = True,
                            state_partitions: int | None = None) -> StreamingQuery:
    """Keep the ``cohort_retention`` table current as bookings arrive.

    Bookings reduce to (guest, month) pairs, and only pairs not seen before go
    on. A stateful operator keeps the months of all guests in the checkpointed
    state store, in ``GUEST_GROUPS`` groups, and emits only changes to the
    (cohort, month) active counts, so copies count once
    and an early booking that arrives late moves its guest's cohort. Each
    micro-batch adds its changes to the small counts table (at most months x
    months rows) and rewrites the retention table from it; the work per
    batch grows with the batch and the groups it touches, not with all bookings.

    Counts are written to two alternating folders tagged with the batch id,
    and a batch always starts from the newest version written before it, so
    a batch replayed after a failure produces the same result.
    """
    bookings = _source(spark, BOOKINGS_DDL, source_dir, files_per_batch)
    pairs = (bookings.where(F.col("guest_id").isNotNull())
             .select("guest_id", _month_number(F.col("date")).alias("month")).dropDuplicates())
    group = F.pmod(F.xxhash64("guest_id"), F.lit(GUEST_GROUPS))
    deltas = pairs.withColumn("guest_group", group).groupBy("guest_group").applyInPandasWithState(
        _month_delta_function(),
        outputStructType="cohort long, month long, delta long",
        stateStructType="guests binary, months binary",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    slots = [f"{out_dir}/cohort_counts_a", f"{out_dir}/cohort_counts_b"]

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        previous = _latest_counts(session, slots, batch_id)
        changes = batch.select(_month_date(F.col("cohort")).alias("cohort_month"),
                               _month_date(F.col("month")).alias("activity_month"), F.col("delta").alias("active"))
        if previous is not None:
            changes = changes.unionByName(previous.select("cohort_month", "activity_month", "active"))
        counts = (changes.groupBy("cohort_month", "activity_month")
                  .agg(F.sum("active").alias("active"))
                  .where(F.col("active") > 0)
                  .withColumn("batch", F.lit(batch_id)))
        target = slots[batch_id % 2]
        counts.write.mode("overwrite").parquet(target)
        stored = session.read.parquet(target)
        write_table(cohort_rates(stored), out_dir, "cohort_retention")

    writer = (deltas.writeStream.foreachBatch(publish).outputMode("append")
              .option("checkpointLocation", f"{checkpoint_dir}/cohort_retention"))
    return _run(spark, writer, available_now, state_partitions)
