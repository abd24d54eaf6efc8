"""Runnable jobs: each takes a SparkSession and the folder holding the source
tables (``<name>.parquet`` per source) and returns the job's result DataFrame.

These are the entry points a scheduler or notebook calls; the transformations
themselves live in ``starmart.plans`` and take DataFrames.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from starmart.operators.audit import missing_profile
from starmart.plans import approx as ap
from starmart.plans import extract as ex
from starmart.plans import business_mart as bm
from starmart.plans import category_rules as cr
from starmart.plans import graph as gr
from starmart.plans import places as pl
from starmart.plans import quality as qa
from starmart.plans import rating_periods as pe
from starmart.plans import recommendations as rc
from starmart.plans import reports as rp
from starmart.plans import sentiment as st
from starmart.plans import sentiment_model as sm
from starmart.plans import user_mart as um
from starmart.plans import warehouse as wh
from starmart.schemas import SOURCE_TABLES
from starmart.streaming import jobs as sj
from starmart.sources.tables import Sources
from starmart.storage import materialize, run_dir, shared_dir


# User star ---------------------------------------------------------------

def dim_since(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sign-up date dimension."""
    return um.dim_since(Sources(spark, source_dir).members)


def dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """User dimension."""
    return um.dim_user(Sources(spark, source_dir).members)


def elite_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews written in elite years, per user."""
    s = Sources(spark, source_dir)
    return um.elite_activity(s.reviews, s.elite_years)


def user_rating_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review polarity counts per member row group."""
    s = Sources(spark, source_dir)
    return um.user_rating_counts(s.members, s.reviews)


def _fact_user(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return um.fact_user(s.members, s.reviews, s.elite_years)


def fact_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """User fact table (elite reviewers only); prints its missing values per column."""
    fact = materialize(_fact_user(spark, source_dir), "fact_user")
    missing_profile(fact, "fact_user").show(truncate=False)
    return fact


def fact_user_all_reviewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """User fact table keeping reviewers without elite activity."""
    s = Sources(spark, source_dir)
    return um.fact_user(s.members, s.reviews, s.elite_years, how="left")


def fact_user_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 20 user fact rows in a defined order."""
    return um.fact_user_preview(_fact_user(spark, source_dir))


def user_friend_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Friend-list rows of known members."""
    s = Sources(spark, source_dir)
    return um.user_friend_edges(s.friendships, s.members)


def alnum_user_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members with plain ASCII alphanumeric names."""
    return um.alnum_user_names(Sources(spark, source_dir).members)


def user_signup_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned members numbered by sign-up date."""
    return um.user_signup_rank(Sources(spark, source_dir).members)


# Business snowflake --------------------------------------------------------

def business_quarter_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating and review count per business and quarter."""
    return bm.business_quarter_ratings(Sources(spark, source_dir).reviews)


def dim_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone dimension at business grain."""
    return bm.dim_zone(Sources(spark, source_dir).businesses)


def dim_zone_shared_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone dimension at location grain."""
    return bm.dim_zone(Sources(spark, source_dir).businesses, grain="location")


def dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category dimension with hashed ids."""
    return bm.dim_category(Sources(spark, source_dir).businesses)


def bridge_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business-to-category bridge."""
    return bm.bridge_category(Sources(spark, source_dir).businesses)


def category_hash_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct labels sharing a category id."""
    return bm.category_hash_collisions(Sources(spark, source_dir).businesses)


def visit_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Space-separated check-in tokens."""
    return bm.visit_events(Sources(spark, source_dir).checkins)


def dim_business(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business dimension."""
    s = Sources(spark, source_dir)
    return bm.dim_business(s.businesses, s.checkins)


def fact_business_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged business fact."""
    s = Sources(spark, source_dir)
    return bm.fact_business_stage(s.reviews, s.businesses)


def dim_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarter dimension of the business fact."""
    return bm.dim_quarter(fact_business_stage(spark, source_dir))


def fact_business(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finished business fact."""
    return bm.fact_business(fact_business_stage(spark, source_dir))


def business_rating_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly ratings binned as poor, fair, good, excellent."""
    return bm.business_rating_bins(business_quarter_ratings(spark, source_dir))


def business_rating_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarter-over-quarter rating change per business."""
    return bm.business_rating_trend(business_quarter_ratings(spark, source_dir))


def business_visit_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Real check-in visits per business."""
    return bm.business_visit_counts(Sources(spark, source_dir).checkins)


def checkin_visit_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """One timestamped row per check-in visit."""
    return bm.checkin_visit_times(Sources(spark, source_dir).checkins)


def checkin_hour_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check-in visits by day of week and hour."""
    return bm.checkin_hour_heatmap(Sources(spark, source_dir).checkins)


# Dashboards and analysis ---------------------------------------------------

def business_profile_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business dashboard by category label."""
    s = Sources(spark, source_dir)
    return rp.business_profile_by_category(s.businesses, s.reviews)


def business_profile_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business dashboard by normalised city."""
    s = Sources(spark, source_dir)
    return rp.business_profile_by_city(s.businesses, s.reviews)


def business_profile_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business dashboard by calendar quarter."""
    s = Sources(spark, source_dir)
    return rp.business_profile_by_quarter(s.businesses, s.reviews)


def user_profile_by_signup_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """User dashboard by sign-up year, over the user fact."""
    return rp.user_profile_by_signup_year(_fact_user(spark, source_dir))


def top_businesses_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten most-reviewed businesses per city."""
    s = Sources(spark, source_dir)
    return rp.top_businesses_by_city(s.businesses, s.reviews)


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty labels carried by the most businesses."""
    return rp.top_categories(Sources(spark, source_dir).businesses)


def monthly_review_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly reviews, reviewers, mean rating and five-star share."""
    return rp.monthly_review_volume(Sources(spark, source_dir).reviews)


def signup_cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity per sign-up cohort and review year."""
    s = Sources(spark, source_dir)
    return rp.signup_cohort_activity(s.members, s.reviews)


def elite_vs_regular_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Elite-year reviews against all others, per year."""
    s = Sources(spark, source_dir)
    return rp.elite_vs_regular_ratings(s.reviews, s.elite_years)


def city_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spelling variants and businesses per normalised city."""
    return rp.city_rollup(Sources(spark, source_dir).businesses)


# Data quality --------------------------------------------------------------

def _all_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    s = Sources(spark, source_dir)
    return {name: s.table(name) for name in SOURCE_TABLES}


def missing_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per column of every source."""
    return qa.missing_value_profile(_all_sources(spark, source_dir))


def source_validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row, repeat and key statistics per source."""
    return qa.source_validation_report(_all_sources(spark, source_dir))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dangling member and business references."""
    return qa.orphan_references(_all_sources(spark, source_dir))


def dedupe_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews without exact repeats."""
    return qa.dedupe_reviews(Sources(spark, source_dir).reviews)


def latest_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest copy of every review id."""
    return qa.latest_reviews(Sources(spark, source_dir).reviews)


# Sentiment -----------------------------------------------------------------

def tip_sentiment_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lexicon score and label of every tip."""
    s = Sources(spark, source_dir)
    return st.tip_sentiment_scores(s.tips, s.sentiment_lexicon)


def business_sentiment_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tip sentiment per business and quarter."""
    s = Sources(spark, source_dir)
    return st.business_sentiment_by_quarter(s.tips, s.sentiment_lexicon)


def review_lexicon_sentiment_by_stars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lexicon score of review text per star value."""
    s = Sources(spark, source_dir)
    return st.review_lexicon_sentiment_by_stars(s.reviews, s.sentiment_lexicon)


# Approximate aggregates ----------------------------------------------------

def approx_distinct_reviewers_per_business(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct authors per business."""
    return ap.approx_distinct_reviewers_per_business(Sources(spark, source_dir).reviews)


def approx_monthly_active_reviewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct reviewers per month."""
    return ap.approx_monthly_active_reviewers(Sources(spark, source_dir).reviews)


def approx_review_length_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review length percentiles per star value."""
    return ap.approx_review_length_percentiles(Sources(spark, source_dir).reviews)


def approx_stars_quantiles_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating quartiles per normalised city."""
    s = Sources(spark, source_dir)
    return ap.stars_quantiles_by_city(s.reviews, s.businesses)


# Friendship graph ----------------------------------------------------------

def friend_degree(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed, listing and mutual friends per member id."""
    return gr.friend_degree(Sources(spark, source_dir).friendships)


def mutual_friend_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Common friends of the two members of every friendship."""
    return gr.mutual_friend_counts(Sources(spark, source_dir).friendships)


def friend_triangle_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Friendship triangles per member."""
    return gr.friend_triangle_count(Sources(spark, source_dir).friendships)


def friend_connected_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected component of every member of the friendship graph."""
    return gr.connected_components(Sources(spark, source_dir).friendships)


def friend_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank over the directed friend lists."""
    return gr.pagerank(Sources(spark, source_dir).friendships)


def approx_two_hop_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated members within two friendship hops."""
    return gr.two_hop_reach(Sources(spark, source_dir).friendships)


# Whole-job runs --------------------------------------------------------------
#
# They replace the tables in ``target_dir``, by default a folder of their own below
# the cluster's shared folder. A stopped run goes on when given its ``run_id``.

def _target(spark: SparkSession, name: str, target_dir: str | None) -> str:
    return target_dir or f"{shared_dir(spark)}/starmart/{name}"


def build_warehouse(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                    run_id: str | None = None) -> DataFrame:
    """Build, audit and publish every warehouse table; row counts per table."""
    return wh.build(spark, source_dir, _target(spark, "warehouse", target_dir), run_id=run_id)


def build_user_mart(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                    run_id: str | None = None) -> DataFrame:
    """Build and publish the user star; row counts per table."""
    return wh.build_user_mart(spark, source_dir, _target(spark, "user_mart", target_dir), run_id)


def build_business_mart(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                        run_id: str | None = None) -> DataFrame:
    """Build and publish the business snowflake; row counts per table."""
    return wh.build_business_mart(spark, source_dir, _target(spark, "business_mart", target_dir), run_id)


def stage_sources(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                  run_id: str | None = None) -> DataFrame:
    """Land every source in staging storage; row counts read back."""
    return ex.stage_sources(spark, source_dir, _target(spark, "sources", target_dir), run_id)


def _mart_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    s = Sources(spark, source_dir)
    tables = {
        "dim_since": um.dim_since(s.members),
        "dim_user": um.dim_user(s.members),
        "fact_user": um.fact_user(s.members, s.reviews, s.elite_years),
        "dim_zone": bm.dim_zone(s.businesses),
        "dim_category": bm.dim_category(s.businesses),
        "bridge_category": bm.bridge_category(s.businesses),
        "dim_business": bm.dim_business(s.businesses, s.checkins),
    }
    stage = materialize(bm.fact_business_stage(s.reviews, s.businesses), "fact_business_stage")
    return {**tables, "fact_business_stage": stage, "dim_quarter": bm.dim_quarter(stage),
            "fact_business": bm.fact_business(stage)}


def warehouse_missing_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per column of every user and business mart table."""
    return qa.missing_value_profile(_mart_tables(spark, source_dir))


def warehouse_text_widths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest text of every string column of both marts; prints the column types that a database load declares."""
    widths = materialize(wh.text_widths(_mart_tables(spark, source_dir)), "text_widths")
    wh.load_types(widths).show(1000, truncate=False)
    return widths


def warehouse_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unmatched references and repeated keys between the tables of both marts; fails on broken ids."""
    tables = {name: materialize(df, name) for name, df in _mart_tables(spark, source_dir).items()}
    return qa.checked_key_report(tables)


def quarantine_invalid_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split reviews into a clean table and a quarantine table with reasons;
    returns one (review_id, reason) row per failing row and reason."""
    s = Sources(spark, source_dir)
    target = run_dir(spark, "quarantine")
    tables = qa.write_checked_reviews(qa.review_failures(s.reviews, s.members, s.businesses), target)
    return qa.quarantine_reasons(spark.read.parquet(tables["quarantine"]))


def read_reviews_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """The review extract (year and quarter derived) from the staged reviews."""
    return ex.review_extract(Sources(spark, source_dir).reviews)


# Streaming (the source table file is read as a stream) -------------------

#
# Given the ``target_dir`` of an earlier run, a stream goes on where that run ended.

def _stream_dirs(spark: SparkSession, name: str, target_dir: str | None) -> tuple[str, str]:
    base = target_dir or run_dir(spark, f"streaming/{name}")
    return f"{base}/output", f"{base}/checkpoint"


def _source_file(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def streaming_business_quarter_ratings(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Quarterly business ratings maintained over the review stream."""
    out, ck = _stream_dirs(spark, "business_quarter_ratings", target_dir)
    return sj.business_quarter_ratings(spark, _source_file(source_dir, "reviews"), out, ck)


def streaming_review_dedup(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """First copy of every review id from the review stream."""
    out, ck = _stream_dirs(spark, "review_dedup", target_dir)
    return sj.review_dedup(spark, _source_file(source_dir, "reviews"), out, ck)


def streaming_daily_review_counts(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Daily review counts maintained over the review stream."""
    out, ck = _stream_dirs(spark, "daily_review_counts", target_dir)
    return sj.daily_review_counts(spark, _source_file(source_dir, "reviews"), out, ck)


def streaming_daily_review_counts_watermark(
        spark: SparkSession, source_dir: str, target_dir: str | None = None, incoming: str | None = None,
        files_per_trigger: int | None = None) -> DataFrame:
    """Daily review counts with a lateness limit, from ``incoming`` or else the source table."""
    out, ck = _stream_dirs(spark, "daily_review_counts_watermark", target_dir)
    return sj.daily_review_counts_watermarked(
        spark, incoming or _source_file(source_dir, "reviews"), out, ck, files_per_trigger=files_per_trigger)


def streaming_checkin_visit_counts(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Visit counts maintained over the check-in stream."""
    out, ck = _stream_dirs(spark, "checkin_visit_counts", target_dir)
    return sj.checkin_visit_counts(spark, _source_file(source_dir, "checkins"), out, ck)


def streaming_user_review_counts(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Per-author review counts maintained over the review stream."""
    out, ck = _stream_dirs(spark, "user_review_counts", target_dir)
    return sj.user_review_counts(spark, _source_file(source_dir, "reviews"), out, ck)


def streaming_tip_sentiment(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Tip scores written as tips arrive."""
    out, ck = _stream_dirs(spark, "tip_sentiment", target_dir)
    lexicon = Sources(spark, source_dir).sentiment_lexicon
    return sj.tip_sentiment(spark, _source_file(source_dir, "tips"), lexicon, out, ck)


def review_sentiment_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the review sentiment model, save it with its held-out report, score tips."""
    s = Sources(spark, source_dir)
    target = run_dir(spark, "sentiment_model")
    model, report = sm.train(s.reviews)
    model.write().overwrite().save(f"{target}/model")
    spark.createDataFrame(
        [(report.accuracy, report.roc_auc, report.train_rows, report.holdout_rows)],
        "accuracy double, roc_auc double, train_rows bigint, holdout_rows bigint",
    ).write.mode("overwrite").json(f"{target}/report")
    print(f"sentiment model: held-out accuracy {report.accuracy:.4f}, "
          f"ROC area {report.roc_auc:.4f} ({report.holdout_rows} held-out reviews)")
    return sm.score_tips(PipelineModel.load(f"{target}/model"), s.tips)


def tip_profile_by_business(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tips, tippers, compliments and lexicon sentiment per business."""
    s = Sources(spark, source_dir)
    return st.tip_profile_by_business(s.tips, s.sentiment_lexicon)


def business_hours_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opening days and weekly hours per category label."""
    return rp.business_hours_profile(Sources(spark, source_dir).businesses)


# Further profiles ------------------------------------------------------------

def business_activity_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits, reviews and tips side by side per business and quarter."""
    s = Sources(spark, source_dir)
    return rp.business_activity_by_quarter(s.checkins, s.reviews, s.tips)


def business_peer_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each business's mean rating beside that of its city's others in the same category."""
    s = Sources(spark, source_dir)
    return rp.business_peer_comparison(s.businesses, s.reviews)


def word_rating_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews and mean rating per word, with its weight in the sentiment word list."""
    s = Sources(spark, source_dir)
    return st.word_rating_profile(s.reviews, s.sentiment_lexicon)


def review_rating_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ratings that each review carried, from when until when."""
    return qa.review_rating_history(Sources(spark, source_dir).reviews)


def elite_membership_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Elite, new, kept and lost members per year."""
    return rp.elite_membership_by_year(Sources(spark, source_dir).elite_years)


def segment_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviewers in four segments by how much they write and how they rate."""
    return rp.segment_members(Sources(spark, source_dir).reviews)


# Knowledge extraction ----------------------------------------------------------

def learn_sentiment_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bins of the comment score that best tell negative, neutral and positive ratings apart."""
    s = Sources(spark, source_dir)
    return st.learn_sentiment_bins(s.reviews, s.sentiment_lexicon)


def nearby_rivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Businesses within a kilometre of each, and those of the same kind among them."""
    return pl.nearby_rivals(Sources(spark, source_dir).businesses)


def category_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category labels that go together on businesses, with support, confidence and lift."""
    return cr.category_rules(Sources(spark, source_dir).businesses)


def friend_core_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How dense the densest circle of friends is that each member belongs to."""
    return gr.friend_core_numbers(Sources(spark, source_dir).friendships)


def business_rating_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """The periods between the turning points of each business's rating."""
    return pe.business_rating_periods(Sources(spark, source_dir).reviews)


def recommend_businesses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten open businesses per member that most of the member's friends like."""
    s = Sources(spark, source_dir)
    return rc.recommend_businesses(s.friendships, s.reviews, s.businesses)


def fair_business_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating per business, and what it would be from average authors."""
    return rc.fair_business_ratings(Sources(spark, source_dir).reviews)


def warehouse_review_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many reviews reach each fact table, and what stops the others."""
    s = Sources(spark, source_dir)
    return qa.review_losses(s.reviews, s.members, s.elite_years, s.businesses)
