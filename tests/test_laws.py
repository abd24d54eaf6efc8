"""Laws the jobs promise, checked on the odd tables (nulls, repeats, repeated keys)."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from starmart import jobs


@pytest.fixture(scope="module")
def odd_dir():
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return folder


def test_signup_rank_is_a_gapless_numbering(spark, odd_dir):
    ranked = jobs.user_signup_rank(spark, odd_dir)
    n = jobs.dim_user(spark, odd_dir).count()
    ranks = sorted(r.signup_rank for r in ranked.select("signup_rank").collect())
    assert ranks == list(range(1, n + 1))
    rows = ranked.orderBy("signup_rank").collect()
    keys = [(r.member_since, r.user_id.encode()) for r in rows]
    assert keys == sorted(keys)


def test_latest_reviews_keep_one_latest_copy(spark, odd_dir):
    latest = jobs.latest_reviews(spark, odd_dir)
    ids = duckdb.sql(f"SELECT count(DISTINCT review_id) FROM '{odd_dir}/reviews.parquet'").fetchall()[0][0]
    assert latest.count() == latest.select("review_id").distinct().count() == ids
    newest = dict(duckdb.sql(
        f"SELECT review_id, epoch_us(max(date)) FROM '{odd_dir}/reviews.parquet' GROUP BY 1").fetchall())
    for r in latest.select("review_id", F.unix_micros("date").alias("d")).collect():
        assert r.d == newest[r.review_id]


def test_user_fact_laws(spark, odd_dir):
    fact = jobs.fact_user(spark, odd_dir)
    assert fact.where("elite_years > elite_reviews").count() == 0
    assert fact.where("pos_rating + neg_rating + neut_rating > review_count").count() == 0
    full = jobs.fact_user_all_reviewers(spark, odd_dir)
    assert fact.exceptAll(full).count() == 0


def test_zone_grains(spark, odd_dir):
    by_business = jobs.dim_zone(spark, odd_dir)
    by_location = jobs.dim_zone_shared_locations(spark, odd_dir)
    assert by_location.count() <= by_business.count()
    for df in (by_business, by_location):
        assert df.select("zone_id").distinct().count() == df.count()


def test_quantile_and_percentile_order(spark, odd_dir):
    assert jobs.approx_stars_quantiles_by_city(spark, odd_dir).where("p25 > p50 OR p50 > p75").count() == 0
    assert jobs.approx_review_length_percentiles(spark, odd_dir).where("p50 > p90 OR p90 > p99").count() == 0


def test_triangle_sum_is_three_times_triangles(spark, odd_dir):
    per_vertex = jobs.friend_triangle_count(spark, odd_dir).agg(F.sum("triangles")).first()[0]
    per_edge = jobs.mutual_friend_counts(spark, odd_dir).agg(F.sum("common")).first()[0]
    assert per_vertex == per_edge  # each triangle has three vertices and three edges
    assert per_vertex % 3 == 0


def test_quarantine_accounts_for_every_review(spark, odd_dir, scratch):
    from starmart.plans import quality as qa
    from starmart.sources.tables import read_source
    reviews = read_source(spark, odd_dir, "reviews")
    failures = qa.review_failures(reviews, read_source(spark, odd_dir, "members"),
                                  read_source(spark, odd_dir, "businesses"))
    paths = qa.write_checked_reviews(failures, f"{scratch}/checked")
    clean = spark.read.parquet(paths["clean"])
    quarantined = spark.read.parquet(paths["quarantine"])
    assert clean.count() + quarantined.count() == reviews.count()
    assert clean.where("size(reasons) > 0").count() == 0
    assert quarantined.where("size(reasons) = 0").count() == 0
