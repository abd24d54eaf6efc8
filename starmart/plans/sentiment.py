"""Lexicon sentiment of comments: sum the weights of known words.

Words are maximal runs of Unicode letters, lower-cased. The word list is a short
reference table that does not grow with the data, so it becomes a map literal and
each comment is scored where it is, with no explode and no shuffle. (One compiled
pattern of all terms was measured slower than looking up every letter run.)
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import rating_flags
from starmart.functions.dates import utc_quarter, utc_year
from starmart.functions.text import letter_runs, letter_words
from starmart.operators.binning import learnt_bins
from starmart.plans.reports import ratio


def label_of(score: Column) -> Column:
    """'positive', 'negative' or 'neutral' by the sign of the score; null stays null."""
    return (
        F.when(score > 0, F.lit("positive"))
        .when(score < 0, F.lit("negative"))
        .when(score == 0, F.lit("neutral"))
    )


def score_column(text: Column | str, terms: Column) -> Column:
    """Sum of the weights of the words of ``text``; null for null text, 0 for none.

    One pass over the letter runs: each is lower-cased and looked up as it is
    folded into the sum, with no intermediate arrays.
    """
    return F.aggregate(
        letter_runs(text), F.lit(0),
        lambda acc, w: acc + F.coalesce(F.try_element_at(terms, F.lower(w)), F.lit(0)),
    )


def lexicon_scorer(lexicon: DataFrame) -> Callable[[Column | str], Column]:
    """A function from a text column to its score by the word list (term, weight)."""
    pairs = [F.lit(x) for r in lexicon.select(F.lower("term"), F.col("weight").cast("int")).collect() for x in r]
    weights = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,int>")
    return lambda text: score_column(text, weights)


def tip_sentiment_scores(tips: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score and label of every distinct tip (rows equal in tip_id are copies)."""
    distinct_tips = tips.dropDuplicates(["tip_id"])
    scored = distinct_tips.withColumn("score", lexicon_scorer(lexicon)("text"))
    return scored.select("tip_id", F.col("score").cast("int"), label_of(F.col("score")).alias("label"))


def business_sentiment_by_quarter(tips: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Tips, mean score and positive share per business and UTC quarter."""
    distinct_tips = tips.dropDuplicates(["tip_id"]).where(F.col("text").isNotNull())
    scored = distinct_tips.withColumn("score", lexicon_scorer(lexicon)("text"))
    n = F.count(F.lit(1))
    return scored.groupBy(
        "business_id", utc_year("date").alias("year"), utc_quarter("date").alias("quarter")
    ).agg(
        n.cast("bigint").alias("tips"),
        F.avg("score").cast("double").alias("avg_score"),
        ratio(F.count_if(F.col("score") > 0), n).alias("positive_share"),
    )


def review_lexicon_sentiment_by_stars(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean lexicon score and positive share of review text per star value."""
    texts = reviews.where(F.col("text").isNotNull()).select("stars", "text")
    n = F.count(F.lit(1))
    return texts.withColumn("score", lexicon_scorer(lexicon)("text")).groupBy("stars").agg(
        n.cast("bigint").alias("reviews"),
        F.avg("score").cast("double").alias("avg_score"),
        ratio(F.count_if(F.col("score") > 0), n).alias("positive_share"),
    )


def tip_profile_by_business(tips: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The comment side of the business dashboard, per business with tips.

    Over distinct tips (rows equal in tip_id are copies): tips, distinct tipping
    members, total compliments, tips with text, their mean lexicon score and the
    share of them that score positive.
    """
    distinct_tips = tips.dropDuplicates(["tip_id"])
    scored = distinct_tips.withColumn("score", lexicon_scorer(lexicon)("text"))
    scored_n = F.count("score")
    return scored.groupBy("business_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("tips"),
        F.count_distinct("user_id").cast("bigint").alias("tippers"),
        F.coalesce(F.sum("compliment_count"), F.lit(0)).cast("bigint").alias("compliments"),
        scored_n.cast("bigint").alias("scored_tips"),
        F.avg("score").cast("double").alias("avg_score"),
        ratio(F.count_if(F.col("score") > 0), scored_n).alias("positive_share"),
    )


def word_rating_profile(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per word of the reviews: reviews that use it, their mean rating, its weight in the word list."""
    words = reviews.where(F.col("stars").isNotNull()).select(
        "stars", F.explode(F.array_distinct(letter_words("text"))).alias("word"))
    profile = words.groupBy("word").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"), F.avg("stars").cast("double").alias("avg_stars"))
    weights = lexicon.select(F.lower("term").alias("word"), F.col("weight").cast("int").alias("lexicon_weight"))
    return profile.join(weights, "word", "left")


def learn_sentiment_bins(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The bins of the comment score that best tell negative, neutral and positive ratings apart."""
    scored = reviews.where(F.col("text").isNotNull() & F.col("stars").isNotNull()).select(
        lexicon_scorer(lexicon)("text").alias("score"), *rating_flags("stars"))
    bins = learnt_bins(scored, "score", ["pos", "neg", "neut"], ["negative", "neutral", "positive"])
    return bins.select("label", "lower", "upper", F.col("n").alias("reviews"), F.col("pos").alias("pos_rating"),
                       F.col("neg").alias("neg_rating"), F.col("neut").alias("neut_rating"))
