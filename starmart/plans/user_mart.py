"""The user star: sign-up dimension, user dimension and user fact.

Keys are content-derived, so a fact and its dimension always agree and no
join is needed to attach them: ``since_id`` is the sign-up day as the number
yyyyMMdd. Reviews are aggregated per author before any join, so the two heavy
authors become a few rows and no join key is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import rating_flags
from starmart.functions.dates import date_parts, utc_year
from starmart.operators.cleaning import alnum_filter, drop_missing
from starmart.operators.numbering import ordered_row_number
from starmart.operators.skew import spread_join

FACT_USER_COLUMNS = [
    "user_id", "useful", "fans", "review_count", "pos_rating", "neg_rating", "neut_rating",
    "since_id", "elite_reviews", "elite_years",
]


def since_id(d: Column | str = "member_since") -> Column:
    """The sign-up day's key: the date as the number yyyyMMdd."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def cleaned_members(members: DataFrame) -> DataFrame:
    """Members with a name and a sign-up date; empty and blank names stay."""
    return drop_missing(members, ["name", "member_since"])


def dim_since(members: DataFrame) -> DataFrame:
    """One keyed row per distinct sign-up day of cleaned members."""
    days = cleaned_members(members).select("member_since").distinct()
    return days.select(since_id().alias("since_id"), "member_since", *date_parts("member_since"))


def dim_user(members: DataFrame) -> DataFrame:
    """Cleaned member rows with the sign-up day's key and calendar parts."""
    return cleaned_members(members).select(
        "user_id", "name", since_id().alias("since_id"), *date_parts("member_since")
    )


def user_year_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews per (author, UTC review year), with rating polarity counts.

    This one pre-aggregate feeds both the rating counts and the elite measures,
    so the reviews are scanned and shuffled once for the user fact.
    """
    flags = rating_flags("stars")
    return reviews.select("user_id", utc_year("date").alias("year"), *flags).groupBy(
        "user_id", "year"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
        F.sum("neut").alias("neut"),
    )


def elite_activity(reviews: DataFrame, elite_years: DataFrame,
                   per_year: DataFrame | None = None) -> DataFrame:
    """Reviews written in the author's elite years, and how many distinct elite years.

    Every review row pairs with every elite row of the same user and year, so
    repeated rows on either side multiply ``elite_reviews``.
    """
    per_year = per_year if per_year is not None else user_year_reviews(reviews)
    elite = elite_years.groupBy("user_id", "year").agg(F.count(F.lit(1)).alias("m"))
    pairs = per_year.where(F.col("year").isNotNull()).join(elite, ["user_id", "year"])
    return pairs.groupBy("user_id").agg(
        F.sum(F.col("n") * F.col("m")).cast("bigint").alias("elite_reviews"),
        F.count(F.lit(1)).cast("bigint").alias("elite_years"),
    )


def user_rating_counts(members: DataFrame, reviews: DataFrame,
                       per_year: DataFrame | None = None) -> DataFrame:
    """Per member row group (user_id, useful, fans): reviews and their polarity counts.

    Every member row pairs with every review of its user, so repeated member
    rows multiply the counts; null ratings count only in ``review_count``.
    """
    per_year = per_year if per_year is not None else user_year_reviews(reviews)
    per_user = per_year.groupBy("user_id").agg(
        F.sum("n").alias("n"), F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"), F.sum("neut").alias("neut"),
    )
    groups = members.groupBy("user_id", "useful", "fans").agg(F.count(F.lit(1)).alias("k"))
    k = F.col("k")
    return groups.join(per_user, "user_id").select(
        "user_id", "useful", "fans",
        (k * F.col("n")).cast("bigint").alias("review_count"),
        (k * F.col("pos")).cast("bigint").alias("pos_rating"),
        (k * F.col("neg")).cast("bigint").alias("neg_rating"),
        (k * F.col("neut")).cast("bigint").alias("neut_rating"),
    )


def user_review_totals(reviews: DataFrame | None, elite_years: DataFrame,
                       per_year: DataFrame | None = None) -> DataFrame:
    """Per author: reviews, polarity counts and elite measures, from one pass.

    The per-(author, year) pre-aggregate meets the elite rows of the same user
    and year once, in a left join; a second aggregation per author then gives
    both the rating totals and the elite measures, so the reviews are scanned
    and shuffled once for the whole user fact.
    """
    per_year = per_year if per_year is not None else user_year_reviews(reviews)
    elite = elite_years.groupBy("user_id", "year").agg(F.count(F.lit(1)).alias("m"))
    tagged = per_year.join(elite, ["user_id", "year"], "left")
    return tagged.groupBy("user_id").agg(
        F.sum("n").alias("n"), F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"), F.sum("neut").alias("neut"),
        F.coalesce(F.sum(F.col("n") * F.col("m")), F.lit(0)).cast("bigint").alias("elite_reviews"),
        F.count("m").cast("bigint").alias("elite_years"),
    )


def fact_user(members: DataFrame, reviews: DataFrame | None, elite_years: DataFrame,
              how: str = "inner", per_year: DataFrame | None = None) -> DataFrame:
    """Rating counts, sign-up key and elite measures of cleaned users.

    Every member row group (user_id, useful, fans) pairs with every review of
    its user, and every dim_user row of the user repeats the fact row.
    ``how="inner"`` keeps only users with reviews in an elite year;
    ``how="left"`` keeps every reviewer, with zero elite measures. ``per_year``, as
    ``user_year_reviews`` gives it, stands in for the reviews.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    totals = user_review_totals(reviews, elite_years, per_year)
    if how == "inner":
        totals = totals.where(F.col("elite_years") > 0)
    groups = members.groupBy("user_id", "useful", "fans").agg(F.count(F.lit(1)).alias("k"))
    users = dim_user(members).select("user_id", "since_id")
    k = F.col("k")
    return groups.join(totals, "user_id").join(users, "user_id").select(
        "user_id", "useful", "fans",
        (k * F.col("n")).cast("bigint").alias("review_count"),
        (k * F.col("pos")).cast("bigint").alias("pos_rating"),
        (k * F.col("neg")).cast("bigint").alias("neg_rating"),
        (k * F.col("neut")).cast("bigint").alias("neut_rating"),
        "since_id", "elite_reviews", "elite_years",
    )


def fact_user_preview(fact: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` fact rows ordered by every measure, nulls first."""
    order = [c for c in FACT_USER_COLUMNS if c != "since_id"]
    return fact.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def user_friend_edges(friendships: DataFrame, members: DataFrame) -> DataFrame:
    """Friend-list rows of known members, one per (friendship row, member row) pair."""
    copies = members.groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("k"))
    paired = spread_join(friendships, copies, ["user_id"], "friend_id")
    return paired.select(
        "user_id", "spark_partition", F.explode(F.array_repeat(F.lit(0), F.col("k"))).alias("_c")
    ).drop("_c")


def alnum_user_names(members: DataFrame, min_length: int = 0) -> DataFrame:
    """Member rows whose name is only ASCII letters and digits."""
    return alnum_filter(members, "name", min_length)


def user_signup_rank(members: DataFrame) -> DataFrame:
    """Cleaned members numbered 1..n by sign-up date, then user_id."""
    kept = cleaned_members(members).select("user_id", "name", "member_since")
    ranked = ordered_row_number(kept, [F.col("member_since"), F.col("user_id")], "signup_rank")
    return ranked.select("user_id", "name", "member_since", "signup_rank")
