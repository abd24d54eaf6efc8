"""What to recommend to members, and how good businesses are apart from who rated them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.numbering import ordered_row_number, text_codes
from starmart.operators.skew import DealtRows, spread_join
from starmart.storage import materialize

RECOMMENDATIONS = 10
LIKED_ABOVE = 3
#: Likes times followers above which a friend counts as popular.
POPULAR = 10_000
#: Weight that pulls leniency and merit towards zero, in reviews.
CAUTION = 5.0
#: The fair ratings are exact to about this many stars.
PRECISION = 1e-4


def recommend_businesses(friendships: DataFrame, reviews: DataFrame, businesses: DataFrame,
                         k: int = RECOMMENDATIONS, popular: int = POPULAR) -> DataFrame:
    """The ``k`` open businesses that most friends of a member like and the member hasn't reviewed.

    What a user likes and has reviewed is reduced to one row per business first. Friends
    with many likes and many followers would give each follower all their likes. Members
    who follow the same popular friends share one list of these friends' likes instead,
    best first. Each takes its first ``k`` businesses and one more for each business the
    member has reviewed: what comes later can't be among the member's best ``k``, unless
    other friends like it too, who add it themselves.
    """
    seen = materialize(reviews.groupBy("user_id", "business_id").agg(
        F.coalesce(F.max(F.col("stars") > LIKED_ABOVE), F.lit(False)).alias("liked")), "reviewed_businesses")
    listed = businesses.where(F.col("is_open") == 1).select("business_id").distinct()
    friends = materialize(friendships.where(F.col("user_id") != F.col("friend_id")).select("user_id", "friend_id").distinct(), "friends")
    likes = materialize(seen.where("liked").join(listed, "business_id", "left_semi").select(
        F.col("user_id").alias("friend_id"), "business_id"), "likes")
    stars = materialize(likes.groupBy("friend_id").agg(F.count(F.lit(1)).alias("likes")).join(
        friends.groupBy("friend_id").agg(F.count(F.lit(1)).alias("followers")), "friend_id").where(
        F.col("likes") * F.col("followers") > popular).select("friend_id"), "popular_friends")

    followers = materialize(friends.join(stars, "friend_id").groupBy("user_id").agg(
        F.sort_array(F.collect_list("friend_id")).alias("stars")).withColumn("names", F.to_json("stars")), "followers")
    followers = followers.withColumn("circle", text_codes(followers.select("names").distinct())("names"))
    followed = followers.select("circle", "stars").distinct().select("circle", F.explode("stars").alias("friend_id"))
    liked = spread_join(likes.join(stars, "friend_id", "left_semi"), followed, ["friend_id"], "business_id").groupBy(
        "circle", "business_id").agg(F.count(F.lit(1)).alias("stars_liking"))
    ranked = materialize(ordered_row_number(liked, [F.col("circle"), F.desc("stars_liking"), F.col("business_id")], "place"), "circle_likes")
    lists = ranked.groupBy("circle").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    reviewed = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("reviewed"))
    last = F.least("last", F.col("first") + k - 1 + F.coalesce("reviewed", F.lit(0)))
    places = followers.join(reviewed, "user_id", "left").join(lists, "circle").select(
        "user_id", "circle", F.explode(F.sequence("first", last)).alias("place"))
    best = spread_join(places, ranked.select("place", "business_id"), ["place"], "user_id").select(
        "user_id", "circle", "business_id", F.lit(0).alias("n"))

    others = friends.join(stars, "friend_id", "left_anti").join(followers.select("user_id", "circle"), "user_id", "left").join(
        likes.join(stars, "friend_id", "left_anti"), "friend_id").select("user_id", "circle", "business_id", F.lit(1).alias("n"))
    candidates = others.unionByName(best).groupBy("user_id", "business_id").agg(F.max("circle").alias("circle"), F.sum("n").alias("n")).join(
        seen, ["user_id", "business_id"], "left_anti")
    scored = candidates.join(ranked.select("circle", "business_id", "stars_liking"), ["circle", "business_id"], "left").select(
        "user_id", "business_id", (F.col("n") + F.coalesce("stars_liking", F.lit(0))).cast("bigint").alias("friends_liking"))
    order = Window.partitionBy("user_id").orderBy(F.desc("friends_liking"), "business_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select("user_id", "rank", "business_id", "friends_liking")


def fair_business_ratings(reviews: DataFrame, caution: float = CAUTION, precision: float = PRECISION) -> DataFrame:
    """Mean rating of each business, and the rating it would have from average authors.

    A rating is taken as the overall mean plus the author's leniency plus the business's
    merit. Both are fitted by least squares with a penalty of ``caution`` times their
    squares, in turns: given the merits, each leniency is a weighted mean, and the other
    way round. Every turn brings the solution nearer. The turns work on numbers instead of
    ids and leave the ratings where they are: only sums per author and business move.
    """
    rated = reviews.where(F.col("stars").isNotNull())
    names = materialize(rated.select("business_id").distinct(), "rated_businesses")
    author, business = text_codes(rated.select("user_id").distinct()), text_codes(names)
    pairs = materialize(rated.groupBy(author("user_id").alias("author"), business("business_id").alias("business")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").cast("double").alias("s")), "rated_pairs")
    whole = pairs.agg(F.sum("s") / F.sum("n")).first()[0] or 0.0
    rest = F.sum(F.col("s") - F.col("n") * (F.lit(whole) + F.col("effect"))) / (F.sum("n") + caution)
    by_author, by_business = DealtRows(pairs, "author", "business"), DealtRows(pairs, "business", "author")

    merit, change = materialize(names.dropna().select(business("business_id").alias("business"), F.lit(0.0).alias("effect")), "merit"), precision
    while change >= precision / 10:
        leniency = materialize(by_business.join(merit).groupBy("author").agg(rest.alias("effect")), "leniency")
        new = materialize(by_author.join(leniency).groupBy("business").agg(rest.alias("effect")), "merit")
        change = new.join(merit.withColumnRenamed("effect", "old"), "business").agg(
            F.max(F.abs(F.col("effect") - F.col("old")))).first()[0] or 0.0
        merit = new
    by_author.release()
    by_business.release()
    totals = pairs.groupBy("business").agg(F.sum("n").cast("bigint").alias("reviews"), (F.sum("s") / F.sum("n")).alias("avg_stars"))
    return names.withColumn("business", business("business_id")).join(totals, "business").join(merit, "business").select(
        "business_id", "reviews", "avg_stars", (F.lit(whole) + F.col("effect")).alias("fair_stars"))
