"""Businesses by place: rivals nearby, and listings of one business under several ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import city_key, split_categories
from starmart.operators.components import component_members
from starmart.operators.nearby import is_place, near_pairs
from starmart.operators.skew import spread_join
from starmart.plans.reports import ratio
from starmart.storage import materialize

RIVAL_KM = 1.0
#: Listings of one business are at most this far apart, and their details agree to this degree.
LISTING_KM, SAME_LISTING = 0.1, 0.8
#: Weight of the names' likeness; the rest is that of the other details.
NAME_WEIGHT = 0.6
DETAILS = ("address", "city", "postal_code", "categories", "hours", "stars", "review_count")


def labels_of(categories: str = "categories") -> Column:
    """Sorted distinct category labels without the empty one; none for null."""
    return F.coalesce(F.array_sort(F.array_distinct(F.array_remove(split_categories(categories), ""))),
                      F.array().cast("array<string>"))


def nearby_rivals(businesses: DataFrame, radius_km: float = RIVAL_KM) -> DataFrame:
    """Other businesses within ``radius_km`` of each, and those among them that share a category label.

    Businesses at one point with the same labels are compared as one row with a count.
    """
    rated = F.when(~F.isnan("stars"), F.col("stars"))
    rows = businesses.where(is_place()).dropDuplicates(["business_id"]).select(
        "business_id", F.col("latitude") + 0.0, F.col("longitude") + 0.0, labels_of().alias("labels"), rated.alias("stars")
    ).toDF("business_id", "latitude", "longitude", "labels", "stars")
    kind = ["latitude", "longitude", "labels"]
    groups = materialize(rows.groupBy(*kind).agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"), F.count("stars").alias("c")), "business_places")
    shared = F.arrays_overlap("a.labels", "b.labels")
    found = near_pairs(groups.select(*kind), groups, radius_km).groupBy("a").agg(
        F.sum("b.n").alias("near"), *[F.coalesce(F.sum(F.when(shared, F.col(f"b.{x}"))), F.lit(0)).alias(f"all_{x}") for x in "nsc"])
    itself = F.when(F.size("labels") > 0, 1).otherwise(0)
    own = F.when(F.size("labels") > 0, F.col("stars"))
    return spread_join(rows, found.select("a.*", "near", "all_n", "all_s", "all_c"), kind, "business_id").select(
        "business_id", (F.col("near") - 1).cast("bigint").alias("nearby"), (F.col("all_n") - itself).cast("bigint").alias("rivals"),
        ratio(F.col("all_s") - F.coalesce(own, F.lit(0.0)), F.col("all_c") - F.when(own.isNotNull(), 1).otherwise(0)).alias("rivals_avg_stars"))


def _likeness(a: str, b: str) -> Column:
    """Name likeness and share of equal details, weighted; details that either lacks don't count."""
    names = [F.col(f"{side}.plain_name") for side in (a, b)]
    longest = F.greatest(*[F.length(n) for n in names])
    name = 1 - F.levenshtein(*names) / F.greatest(longest, F.lit(1))
    pairs = [(F.col(f"{a}.{d}"), F.col(f"{b}.{d}")) for d in DETAILS]
    known = sum((F.when(x.isNotNull() & y.isNotNull(), 1).otherwise(0) for x, y in pairs), F.lit(0))
    equal = sum((F.when(x == y, 1).otherwise(0) for x, y in pairs), F.lit(0))
    return NAME_WEIGHT * name + (1 - NAME_WEIGHT) * F.coalesce(ratio(equal, known), F.lit(0.0))


def link_listings(listings: DataFrame) -> DataFrame:
    """(listing_id, entity_id): listings of one business share the smallest of their ids.

    ``listings`` has the columns of businesses. Candidates are pairs close to each other
    whose names begin alike; they are judged by how much names and details agree.
    Listings without a name or a coordinate are left out.
    """
    plain = F.regexp_replace(F.lower("name"), r"[^\p{L}\p{N}]+", "")
    rows = materialize(listings.where(
        ~F.coalesce(F.col("name").rlike(r"^\s*$"), F.lit(True)) & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    ).dropDuplicates(["business_id"]).withColumns({
        "city": city_key(), "plain_name": plain, "initials": F.substring(plain, 1, 2)}).select(
        "business_id", "latitude", "longitude", "plain_name", "initials", *DETAILS), "listings")
    pairs = near_pairs(rows, rows, LISTING_KM, also=["initials"]).where(
        (F.col("a.business_id") < F.col("b.business_id")) & (_likeness("a", "b") >= SAME_LISTING))
    members = component_members(pairs.select(F.col("a.business_id").alias("x"), F.col("b.business_id").alias("y")), "x", "y")
    return rows.join(members, F.col("business_id") == F.col("node"), "left").select(
        F.col("business_id").alias("listing_id"), F.coalesce("component", "business_id").alias("entity_id"))
