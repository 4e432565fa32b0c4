"""Words that set one hotel's reviews apart from those of the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.plans.travel import feed_reviews
from wayfare.sources.tables import TableFolder, write_table
from wayfare.session import new_run_dir


def review_word_counts(hotel_review_feed: DataFrame) -> DataFrame:
    """``hotel_id, word, reviews``: in how many of a hotel's reviews each word occurs.

    Words are runs of letters in any script, lower-cased.
    """
    words = F.array_distinct(F.transform(F.split("reviews_text", r"\P{L}+"), F.lower))
    return (feed_reviews(hotel_review_feed).select(F.col("id").alias("hotel_id"), F.explode(words).alias("word"))
            .where("word != ''").groupBy("hotel_id", "word").agg(F.count("*").alias("reviews")))


def top_keywords(counts: DataFrame, limit: int = 10) -> DataFrame:
    """Each hotel's ``limit`` words with the highest reviews x ln(hotels / hotels with the word).

    Spark keeps only the best ``limit`` words of a hotel in every task before
    they are brought together, so a hotel with most of the reviews is no burden.
    """
    hotels = counts.agg(F.count_distinct("hotel_id")).first()[0]
    spread = counts.groupBy("word").agg(F.count("*").alias("holders"))
    score = F.round(F.col("reviews") * F.log(F.lit(float(hotels)) / F.col("holders")), 6)
    best = Window.partitionBy("hotel_id").orderBy(F.desc("score"), "word")
    return (counts.join(spread, "word").withColumn("score", score).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= limit).select("hotel_id", "rank", "word", "reviews", "score"))


def hotel_review_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most telling review words of every hotel."""
    counts = review_word_counts(TableFolder(spark, folder)("hotel_review_feed"))
    return top_keywords(write_table(counts, new_run_dir(spark, "review-words"), "review_words"))
