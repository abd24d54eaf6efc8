"""Dashboard and analysis queries over the sources and the marts.

Reviews are always pre-aggregated to one row per business (or per author and
year) before they meet a dimension: a hot business then costs one row, not a
tenth of the table, in every join that follows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import city_key, split_categories, year_label
from starmart.functions.dates import utc_month_start, utc_quarter, utc_year
from starmart.operators.audit import union_all
from starmart.operators.skew import spread_join
from starmart.plans.business_mart import category_occurrences, checkin_visit_times
from starmart.storage import materialize


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double, null when den is 0 or null (no ANSI division error)."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def business_review_totals(reviews: DataFrame, *keys: Column | str) -> DataFrame:
    """Per business (and optional extra keys): rows, sum and count of non-null stars."""
    return reviews.groupBy("business_id", *keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("stars").cast("bigint")).alias("s"),
        F.count("stars").alias("c"),
    )


def _profile(members: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """Businesses, reviews and mean rating per ``key`` of a (business_id, key) table."""
    joined = members.join(totals, "business_id", "left")
    return joined.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("businesses"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("reviews"),
        ratio(F.sum("s"), F.sum("c")).alias("avg_stars"),
    )


def business_profile_by_category(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Businesses, reviews and mean rating per category label."""
    members = category_occurrences(businesses).distinct()
    return _profile(members, business_review_totals(reviews), "category")


def business_profile_by_city(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Businesses, reviews and mean rating per normalised city (null included)."""
    members = businesses.select("business_id", city_key("city").alias("city_key")).distinct()
    return _profile(members, business_review_totals(reviews), "city_key")


def business_profile_by_quarter(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviewed known businesses, reviews and mean rating per calendar quarter."""
    per = business_review_totals(
        reviews.where(F.col("date").isNotNull()),
        utc_year("date").alias("year"), utc_quarter("date").alias("quarter"),
    )
    known = businesses.select("business_id").distinct()
    return per.join(known, "business_id", "left_semi").groupBy("year", "quarter").agg(
        F.count(F.lit(1)).cast("bigint").alias("businesses"),
        F.sum("n").cast("bigint").alias("reviews"),
        ratio(F.sum("s"), F.sum("c")).alias("avg_stars"),
    )


def user_profile_by_signup_year(fact: DataFrame) -> DataFrame:
    """Users, rating mix, fans and elite reviews per sign-up year of the user fact.

    The year is read from ``since_id`` itself (the key is the date yyyyMMdd), so
    no join to the sign-up dimension is needed.
    """
    rc = F.sum("review_count")
    return fact.groupBy((F.col("since_id") / 10000).cast("int").alias("signup_year")).agg(
        F.count_distinct("user_id").cast("bigint").alias("users"),
        rc.cast("bigint").alias("reviews"),
        ratio(F.sum("pos_rating"), rc).alias("pos_share"),
        ratio(F.sum("neg_rating"), rc).alias("neg_share"),
        ratio(F.sum("neut_rating"), rc).alias("neut_share"),
        F.sum("fans").cast("bigint").alias("fans"),
        F.sum("elite_reviews").cast("bigint").alias("elite_reviews"),
    )


def top_businesses_by_city(businesses: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-reviewed businesses per normalised city, ties by business_id.

    The row_number filter lets Spark keep only the top rows per city before
    the window's shuffle (a window group limit).
    """
    members = businesses.select("business_id", city_key("city").alias("city_key")).where(
        F.col("city_key").isNotNull()
    ).distinct()
    totals = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"))
    scored = members.join(totals, "business_id", "left").fillna(0, subset=["reviews"])
    w = Window.partitionBy("city_key").orderBy(F.desc("reviews"), F.asc("business_id"))
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "city_key", "rank", "business_id", F.col("reviews").cast("bigint")
    )


def top_categories(businesses: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` labels carried by the most businesses (empty label excluded)."""
    counts = category_occurrences(businesses).where(F.col("category") != "").distinct().groupBy(
        "category"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("businesses"))
    top = counts.orderBy(F.desc("businesses"), F.asc("category")).limit(k)
    w = Window.orderBy(F.desc("businesses"), F.asc("category"))
    return top.select(F.row_number().over(w).alias("rank"), "category", "businesses")


def monthly_review_volume(reviews: DataFrame) -> DataFrame:
    """Reviews, distinct reviewers, mean rating and five-star share per UTC month."""
    dated = reviews.where(F.col("date").isNotNull())
    n = F.count(F.lit(1))
    return dated.groupBy(utc_month_start("date").alias("month")).agg(
        n.cast("bigint").alias("reviews"),
        F.count_distinct("user_id").cast("bigint").alias("reviewers"),
        F.avg("stars").cast("double").alias("avg_stars"),
        ratio(F.count_if(F.col("stars") == 5), n).alias("five_star_share"),
    )


def signup_cohort_activity(members: DataFrame, reviews: DataFrame) -> DataFrame:
    """Active reviewers and reviews per sign-up cohort year and review year."""
    cohort = members.where(F.col("member_since").isNotNull()).groupBy("user_id").agg(
        F.year(F.min("member_since")).alias("cohort_year")
    )
    per = reviews.where(F.col("date").isNotNull()).groupBy(
        "user_id", utc_year("date").alias("review_year")
    ).agg(F.count(F.lit(1)).alias("n"))
    return per.join(cohort, "user_id").groupBy("cohort_year", "review_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_users"),
        F.sum("n").cast("bigint").alias("reviews"),
    )


def elite_vs_regular_ratings(reviews: DataFrame, elite_years: DataFrame) -> DataFrame:
    """Volume, authors and mean rating of elite-year reviews versus the rest, per year."""
    per = reviews.where(F.col("date").isNotNull()).groupBy(
        "user_id", utc_year("date").alias("review_year")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("stars").cast("bigint")).alias("s"),
        F.count("stars").alias("c"),
    )
    elite = elite_years.select("user_id", F.col("year").alias("review_year")).distinct().withColumn(
        "is_elite", F.lit(True)
    )
    tagged = per.join(elite, ["user_id", "review_year"], "left").fillna(False, subset=["is_elite"])
    return tagged.groupBy("review_year", "is_elite").agg(
        F.sum("n").cast("bigint").alias("reviews"),
        F.count(F.lit(1)).cast("bigint").alias("authors"),
        ratio(F.sum("s"), F.sum("c")).alias("avg_stars"),
    )


def city_rollup(businesses: DataFrame) -> DataFrame:
    """Spelling variants and businesses per normalised city."""
    return businesses.select("business_id", "city", city_key("city").alias("city_key")).groupBy(
        "city_key"
    ).agg(
        F.count_distinct("city").cast("bigint").alias("spellings"),
        F.count_distinct("business_id").cast("bigint").alias("businesses"),
    )


WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")
HOURS_PATTERN = r"^(\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$"


def open_minutes(day: Column) -> Column:
    """Minutes open on a day given as 'H:M-H:M'; a close at or before the opening
    runs past midnight (so '0:0-0:0' is 24 hours). Null when closed or unreadable."""
    part = [F.regexp_extract(day, HOURS_PATTERN, i).cast("int") for i in range(1, 5)]
    start = part[0] * 60 + part[1]
    end = part[2] * 60 + part[3]
    length = F.when(end > start, end - start).otherwise(end - start + 24 * 60)
    return F.when(day.rlike(HOURS_PATTERN), length)


def business_hours_profile(businesses: DataFrame) -> DataFrame:
    """Opening days and weekly opening hours per category label.

    Over distinct businesses with listed hours (rows equal in business_id are
    copies): businesses, mean open days per week (days with hours given) and
    mean weekly open hours (days whose hours cannot be read add none).
    """
    listed = businesses.where(F.col("hours").isNotNull()).dropDuplicates(["business_id"])
    days = [F.col(f"hours.{d}") for d in WEEKDAYS]
    per_business = listed.select(
        "business_id",
        sum((F.when(d.isNotNull(), 1).otherwise(0) for d in days), F.lit(0)).alias("open_days"),
        sum((F.coalesce(open_minutes(d), F.lit(0)) for d in days), F.lit(0)).alias("minutes"),
    )
    labels = category_occurrences(businesses).where(F.col("category") != "").distinct()
    return labels.join(per_business, "business_id").groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("businesses"),
        F.avg("open_days").cast("double").alias("avg_open_days"),
        (F.avg("minutes") / 60.0).cast("double").alias("avg_weekly_hours"),
    )


def business_activity_by_quarter(checkins: DataFrame, reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Visits, reviews and tips per business and UTC quarter with any of them.

    Each source is counted on its own first, so only counts are brought together.
    """
    sources = {
        "visits": checkin_visit_times(checkins).withColumnRenamed("visit_time", "date"),
        "reviews": reviews.where(F.col("date").isNotNull()),
        "tips": tips.select("tip_id", "business_id", "date").dropDuplicates(["tip_id"]),
    }
    counted = [df.groupBy("business_id", utc_year("date").alias("year"), utc_quarter("date").alias("quarter")).agg(
        *[F.count(F.lit(1) if name == source else F.lit(None)).alias(name) for name in sources])
        for source, df in sources.items()]
    return union_all(counted).groupBy("business_id", "year", "quarter").agg(
        *[F.sum(name).cast("bigint").alias(name) for name in sources])


def business_peer_comparison(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each rated business beside the other ones of its city and category.

    The others' mean comes from the market's total less the business itself, so no
    pairs of businesses are formed.
    """
    rated = business_review_totals(reviews).where(F.col("c") > 0).select(
        "business_id", ratio("s", "c").alias("avg_stars"))
    markets = businesses.select("business_id", city_key("city").alias("city_key"),
                                F.explode(split_categories("categories")).alias("category")
                                ).where(F.col("city_key").isNotNull()).distinct()
    members = markets.join(rated, "business_id")
    totals = members.groupBy("city_key", "category").agg(F.sum("avg_stars").alias("t"), F.count(F.lit(1)).alias("k"))
    return spread_join(members, totals, ["city_key", "category"], "business_id").select(
        "business_id", "city_key", "category", "avg_stars", (F.col("k") - 1).cast("bigint").alias("peers"),
        ratio(F.col("t") - F.col("avg_stars"), F.col("k") - 1).alias("peer_avg_stars"))


def elite_membership_by_year(elite_years: DataFrame) -> DataFrame:
    """Per year: elite members, those new, those kept from the year before, and those lost since."""
    by_year = Window.partitionBy("user_id").orderBy("year")
    year = F.col("year")
    spans = elite_years.select("user_id", "year").distinct().select(
        "year", F.lag("year").over(by_year).alias("before"), F.lead("year").over(by_year).alias("after"))
    flag = lambda condition: F.coalesce(condition.cast("int"), F.lit(0))
    held = spans.select("year", F.lit(1).alias("elite"), flag(F.col("before").isNull()).alias("new"),
                        flag(F.col("before") == year - 1).alias("kept"), F.lit(0).alias("lost"))
    lost = spans.where(F.col("after").isNull() | (F.col("after") > year + 1)).select(
        (year + 1).alias("year"), F.lit(0).alias("elite"), F.lit(0).alias("new"), F.lit(0).alias("kept"), F.lit(1).alias("lost"))
    return held.union(lost).groupBy("year").agg(*[
        F.sum(c).cast("bigint").alias(name) for c, name in
        (("elite", "elite_members"), ("new", "new_members"), ("kept", "kept_members"), ("lost", "lost_members"))
    ]).where(F.col("elite_members") > 0).select(
        year_label("year").alias("year_label"), "elite_members", "new_members", "kept_members", "lost_members")


def segment_members(reviews: DataFrame, segments: int = 4) -> DataFrame:
    """Reviewers in groups that are alike in how much they write and how they rate.

    k-means over the logarithm of the number of reviews and the mean rating, both
    standardised.
    """
    users = materialize(reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"), F.avg("stars").cast("double").alias("avg_stars")
    ).where(F.col("avg_stars").isNotNull()).withColumn("log_reviews", F.log("reviews")), "reviewers")
    if users.limit(segments).count() < segments:
        return users.select("user_id", "reviews", "avg_stars", F.lit(1).alias("segment"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["log_reviews", "avg_stars"], outputCol="point"),
        StandardScaler(withMean=True, inputCol="point", outputCol="features"),
        KMeans(k=segments, seed=1, maxIter=100, tol=1e-6, predictionCol="cluster"),
    ]).fit(users)
    return model.transform(users).select(
        "user_id", "reviews", "avg_stars", (F.col("cluster") + 1).cast("int").alias("segment"))
