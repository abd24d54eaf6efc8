"""Approximate distinct counts and quantiles.

Distinct counts use mergeable HyperLogLog sketches (exact-mode lists for small
sets, so small groups come out exact); length percentiles use Spark's
distributed quantile sketch. Rating quartiles need no sketch at all: ratings
take few values, so a per-city histogram with a running sum gives exact ranks
from a table of a few rows per city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import city_key, whitespace_word_count
from starmart.functions.dates import utc_month_start

HLL_LG_K = 12
PERCENTILE_ACCURACY = 10_000


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("bigint")


def approx_distinct_reviewers_per_business(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("business_id").agg(approx_distinct("user_id").alias("reviewers_estimate"))


def approx_monthly_active_reviewers(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("date").isNotNull()).groupBy(
        utc_month_start("date").alias("month")
    ).agg(approx_distinct("user_id").alias("reviewers_estimate"))


def approx_review_length_percentiles(reviews: DataFrame) -> DataFrame:
    """p50, p90 and p99 of review length in words per star value (null a group)."""
    words = reviews.where(F.col("text").isNotNull()).select(
        "stars", whitespace_word_count("text").alias("words")
    )
    q = F.percentile_approx("words", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return words.groupBy("stars").agg(q.alias("_q")).select(
        "stars", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def stars_quantiles_by_city(reviews: DataFrame, businesses: DataFrame,
                            quantiles: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Quartiles of review ratings per normalised city, from a rating histogram.

    The q-quantile is the smallest rating whose running count reaches q * n.
    """
    per_business = reviews.where(F.col("stars").isNotNull()).groupBy("business_id", "stars").agg(
        F.count(F.lit(1)).alias("n")
    )
    cities = businesses.select("business_id", city_key("city").alias("city_key")).distinct()
    hist = per_business.join(cities, "business_id").groupBy("city_key", "stars").agg(
        F.sum("n").alias("n")
    )
    w = Window.partitionBy("city_key").orderBy("stars")
    running = hist.select(
        "city_key", "stars",
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.sum("n").over(Window.partitionBy("city_key")).alias("total"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    aggs = [
        F.min(F.when(F.col("cum") >= F.lit(q) * F.col("total"), F.col("stars"))).cast("int").alias(n)
        for q, n in zip(quantiles, names)
    ]
    return running.groupBy("city_key").agg(*aggs)
