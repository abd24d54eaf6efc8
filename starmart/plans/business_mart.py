"""The business snowflake: zone, category, bridge, business and quarter
dimensions and the business fact.

Ratings are aggregated per business and quarter before they meet any
dimension, so the heaviest business (a tenth of all reviews) is combined
map-side and never becomes a skewed join key. Zone, quarter and category ids
derive from content, so dimensions and facts agree by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import (
    discretize,
    split_categories,
    true_visit_count,
    visit_count,
    visit_timestamps_text,
    visit_tokens,
)
from starmart.functions.dates import (
    parse_utc_timestamp,
    utc_day_of_week,
    utc_hour,
    utc_quarter,
    utc_year,
)
from starmart.functions.hashing import category_hash, normalized_double, with_content_key
from starmart.operators.cleaning import drop_empty, drop_missing
from starmart.operators.skew import spread_join

ZONE_COLUMNS = ["city", "postal_code", "latitude", "longitude"]
RATING_EDGES = (2.0, 3.0, 4.0)
RATING_LABELS = ("poor", "fair", "good", "excellent")


def business_quarter_ratings(reviews: DataFrame) -> DataFrame:
    """Mean rating and row count per business and UTC calendar quarter.

    Null ratings count as reviews but not in the mean; a null date forms a
    group with null year and quarter; unknown businesses are kept.
    """
    return reviews.groupBy(
        "business_id", utc_year("date").alias("year"), utc_quarter("date").alias("quarter")
    ).agg(
        F.avg("stars").cast("double").alias("stars"),
        F.count(F.lit(1)).cast("bigint").alias("review_count"),
    )


def zone_tuples(businesses: DataFrame, grain: str = "business") -> DataFrame:
    """Distinct locations with their ``zone_id``.

    ``grain="business"`` keys each (business_id, location) tuple, so two
    businesses at one place get two zones; ``grain="location"`` shares them.
    """
    if grain not in ("business", "location"):
        raise ValueError("grain must be 'business' or 'location'")
    cols = (["business_id"] if grain == "business" else []) + ZONE_COLUMNS
    tuples = businesses.select(*cols).distinct()
    key_parts = [normalized_double(c) if c in ("latitude", "longitude") else F.col(c) for c in cols]
    return with_content_key(tuples, "zone_id", key_parts)


def dim_zone(businesses: DataFrame, grain: str = "business") -> DataFrame:
    """Zone dimension; at business grain the business_id is dropped after keying."""
    return zone_tuples(businesses, grain).select(*ZONE_COLUMNS, "zone_id")


def category_occurrences(businesses: DataFrame) -> DataFrame:
    """One row per category label occurrence on a business row."""
    return businesses.select(
        "business_id", F.explode(split_categories("categories")).alias("category")
    )


def distinct_labels(businesses: DataFrame) -> DataFrame:
    return category_occurrences(businesses).select("category").distinct()


def label_ids(labels: DataFrame) -> DataFrame:
    """Hashed ids of distinct labels (the hash runs once per distinct label)."""
    return labels.select("category", category_hash("category").alias("category_id"))


def dim_category(businesses: DataFrame) -> DataFrame:
    """Distinct category labels with their hashed id (hashed after deduplication)."""
    return label_ids(distinct_labels(businesses))


def bridge_category(businesses: DataFrame) -> DataFrame:
    """Business-to-category bridge, not deduplicated.

    Each distinct label is hashed once (in the category dimension) and the
    occurrences look their id up there, common labels spread over several tasks.
    """
    return spread_join(category_occurrences(businesses), dim_category(businesses), ["category"], "business_id").select(
        "business_id", "category_id")


def category_hash_collisions(businesses: DataFrame) -> DataFrame:
    """Pairs of distinct labels sharing a category id (label_a < label_b)."""
    cats = dim_category(businesses)
    a = cats.select(F.col("category").alias("label_a"), "category_id")
    b = cats.select(F.col("category").alias("label_b"), "category_id")
    return a.join(b, "category_id").where(F.col("label_a") < F.col("label_b")).select(
        "label_a", "label_b", "category_id"
    )


def visit_events(checkins: DataFrame) -> DataFrame:
    """One row per space-separated token of each check-in string."""
    return checkins.select("business_id", F.explode(visit_tokens("date")).alias("visit"))


def dim_business(businesses: DataFrame, checkins: DataFrame, how: str = "inner") -> DataFrame:
    """Named businesses with their listed review count and check-in token count.

    Both sides are deduplicated before the join, which gives the same distinct
    tuples as deduplicating after it, on far fewer rows. ``how="left"`` keeps
    businesses without a check-in row, with a count of 0.
    """
    named = drop_empty(
        drop_missing(businesses.select("business_id", "name", "address", "review_count"),
                     ["business_id", "name"]),
        "name",
    ).distinct()
    visits = checkins.select("business_id", visit_count("date")).distinct()
    out = named.join(visits, "business_id", how)
    if how != "inner":
        out = out.fillna(0, subset=["visit_count"])
    return out.select("business_id", "name", "address", "review_count", "visit_count")


def fact_business_stage(reviews: DataFrame | None, businesses: DataFrame,
                        ratings: DataFrame | None = None) -> DataFrame:
    """Quarterly ratings of known businesses with coordinates and zone key.

    ``ratings``, as ``business_quarter_ratings`` gives them, stand in for the reviews.
    """
    ratings = ratings if ratings is not None else business_quarter_ratings(reviews)
    zones = zone_tuples(businesses, "business")
    return ratings.join(zones, "business_id").select(
        "business_id", "year", "quarter", "stars", "review_count",
        "latitude", "longitude", "zone_id",
    )


def quarter_id(year: str = "year", quarter: str = "quarter"):
    """A quarter's key: year * 10 + quarter; null when either part is null."""
    return (F.col(year) * 10 + F.col(quarter)).cast("bigint")


def dim_quarter(stage: DataFrame) -> DataFrame:
    """One keyed row per calendar quarter present in the staged fact."""
    quarters = stage.where(F.col("year").isNotNull() & F.col("quarter").isNotNull()).select(
        "year", "quarter"
    ).distinct()
    return quarters.select(quarter_id().alias("quarter_id"), "year", "quarter")


def fact_business(stage: DataFrame) -> DataFrame:
    """The finished fact: year and quarter become the quarter key, coordinates go."""
    return stage.select(
        "business_id", quarter_id().alias("quarter_id"), "zone_id", "stars", "review_count"
    )


def business_rating_bins(ratings: DataFrame, edges: Sequence[float] = RATING_EDGES,
                         labels: Sequence[str] = RATING_LABELS) -> DataFrame:
    """Quarterly ratings with a left-closed rating bin label."""
    return ratings.select(
        "business_id", "year", "quarter", "stars",
        discretize("stars", edges, labels).alias("rating_bin"),
    )


def business_rating_trend(ratings: DataFrame) -> DataFrame:
    """Quarter-over-quarter change of each business's mean rating."""
    w = Window.partitionBy("business_id").orderBy("year", "quarter")
    prev = F.lag("stars").over(w)
    return ratings.where(F.col("year").isNotNull()).select(
        "business_id", "year", "quarter", "stars",
        prev.alias("prev_stars"), (F.col("stars") - prev).alias("change"),
    )


def business_visit_counts(checkins: DataFrame) -> DataFrame:
    """Real visits per business: comma-plus-space separated, non-blank tokens."""
    return checkins.groupBy("business_id").agg(
        F.sum(true_visit_count("date")).cast("bigint").alias("visits")
    )


def checkin_visit_times(checkins: DataFrame) -> DataFrame:
    """One UTC timestamp per parseable visit token; unparseable tokens are dropped."""
    tokens = checkins.select(
        "business_id", F.explode(visit_timestamps_text("date")).alias("token")
    )
    parsed = tokens.select(
        "business_id", parse_utc_timestamp(F.regexp_replace("token", r"^\s+|\s+$", ""))
        .alias("visit_time")
    )
    return parsed.where(F.col("visit_time").isNotNull())


def checkin_hour_heatmap(checkins: DataFrame) -> DataFrame:
    """Visits per ISO day of week and hour of day, in UTC."""
    times = checkin_visit_times(checkins)
    return times.groupBy(
        utc_day_of_week("visit_time").alias("day_of_week"), utc_hour("visit_time").alias("hour")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("visits"))
