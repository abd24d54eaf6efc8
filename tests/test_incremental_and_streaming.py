"""Batch merges and streams end with the same tables as the batch queries,
survive repeated batches and restarts, and count late rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.plans import business_mart as bm
from starmart.plans import incremental as inc
from starmart.plans import sentiment as st
from starmart.schemas import source_schema
from starmart.sources.keyedtable import KeyedTable
from starmart.sources.tables import read_source
from starmart.streaming import jobs as sj
from tests.compare import _norm, diff


def same(a, b):
    ra = sorted((tuple(_norm(x) for x in r) for r in a.collect()), key=str)
    rb = sorted((tuple(_norm(x) for x in r) for r in b.select(*a.columns).collect()), key=str)
    assert ra == rb


@pytest.fixture(scope="module")
def reviews(spark, sf_dir):
    return read_source(spark, sf_dir, "reviews")


def _arrival_files(reviews, folder, late_last=True):
    """Write reviews as three files; the last holds the oldest rows (late arrivals)."""
    year = F.year("date")
    parts = [reviews.where(year >= 2016), reviews.where((year >= 2012) & (year < 2016)),
             reviews.where((year < 2012) | F.col("date").isNull())]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(len(parts))]


def test_incremental_merge_is_exact_and_idempotent(spark, reviews, scratch):
    table = inc.ratings_table(spark, f"{scratch}/ratings")
    sp = F.col("spark_partition")
    batches = [("low", sp < 50), ("high", sp >= 50), ("none", sp.isNull())]
    for bid, cond in batches:
        assert inc.merge_review_batch(table, reviews.where(cond), bid)
    assert not inc.merge_review_batch(table, reviews.where(batches[0][1]), "low")
    same(bm.business_quarter_ratings(reviews), inc.ratings_view(table.read()))


def test_member_upsert(spark, sf_dir, scratch):
    members = read_source(spark, sf_dir, "members")
    table = inc.member_table(spark, f"{scratch}/members")
    assert inc.merge_member_batch(table, members.where(F.year("member_since") < 2012), "old")
    assert inc.merge_member_batch(table, members.where(F.year("member_since") >= 2012), "new")
    assert not inc.merge_member_batch(table, members, "old")
    dim = table.read()
    valid = members.where(F.col("name").isNotNull() & F.col("member_since").isNotNull())
    assert dim.count() == dim.select("user_id").distinct().count() == valid.select("user_id").distinct().count()
    assert dim.join(valid, ["user_id", "name", "member_since"], "left_anti").count() == 0


def test_streaming_ratings_with_late_files_and_restart(spark, reviews, scratch):
    src = f"{scratch}/incoming"
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    files = _arrival_files(reviews, f"{scratch}/files")
    os.makedirs(src)
    # first two files arrive, the stream runs and stops
    for f in files[:2]:
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                os.link(os.path.join(f, name), os.path.join(src, os.path.basename(f) + name))
    sj.business_quarter_ratings(spark, src, out, ck, files_per_trigger=1)
    # the late file arrives; restarting from the checkpoint counts only the new rows
    f = files[2]
    for name in os.listdir(f):
        if name.endswith(".parquet"):
            os.link(os.path.join(f, name), os.path.join(src, os.path.basename(f) + name))
    result = sj.business_quarter_ratings(spark, src, out, ck, files_per_trigger=1)
    same(bm.business_quarter_ratings(reviews), result)
    # a restart with nothing new changes nothing
    again = sj.business_quarter_ratings(spark, src, out, ck)
    same(bm.business_quarter_ratings(reviews), again)


def test_streaming_dedup_and_tips(spark, sf_dir, reviews, scratch):
    dedup = sj.review_dedup(spark, f"{sf_dir}/reviews.parquet", f"{scratch}/d", f"{scratch}/dck")
    assert dedup.count() == dedup.select("review_id").distinct().count() == \
        reviews.select("review_id").distinct().count()
    tips = read_source(spark, sf_dir, "tips")
    lexicon = read_source(spark, sf_dir, "sentiment_lexicon")
    streamed = sj.tip_sentiment(spark, f"{sf_dir}/tips.parquet", lexicon, f"{scratch}/t", f"{scratch}/tck")
    same(st.tip_sentiment_scores(tips, lexicon), streamed)


STREAMS = {
    "daily_review_counts": ("reviews", "streaming_daily_review_counts"),
    "checkin_visit_counts": ("checkins", "streaming_checkin_visit_counts"),
    "user_review_counts": ("reviews", "streaming_user_review_counts"),
}


def test_dedup_and_tip_streams_go_on_after_a_restart(spark, small_dir, scratch):
    lexicon = read_source(spark, small_dir, "sentiment_lexicon")
    for k in range(2):  # the same rows are delivered twice
        for name in ("reviews", "tips"):
            read_source(spark, small_dir, name).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        reviews = sj.review_dedup(spark, f"{scratch}/reviews", f"{scratch}/r", f"{scratch}/rck")
        tips = sj.tip_sentiment(spark, f"{scratch}/tips", lexicon, f"{scratch}/t", f"{scratch}/tck")
        assert reviews.count() == read_source(spark, small_dir, "reviews").select("review_id").distinct().count()
        assert tips.count() == read_source(spark, small_dir, "tips").select("tip_id").distinct().count()


def test_rows_behind_the_lateness_limit_are_dropped(spark, scratch):
    # Made-up deliveries: the last holds a row two days late and one a month late.
    template = {"review_id": "r", "user_id": "u", "business_id": "b", "stars": 4, "useful": 0, "funny": 0, "cool": 0,
                "text": "", "spark_partition": 0}
    for days in (["2020-01-01", "2020-02-01"], ["2020-02-10"], ["2020-02-08", "2020-01-01"], ["2020-03-01"], ["2020-03-02"]):
        rows = [{**template, "date": dt.datetime.fromisoformat(f"{d}T12:00:00+00:00")} for d in days]
        spark.createDataFrame(rows, source_schema("reviews")).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    result = sj.daily_review_counts_watermarked(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", files_per_trigger=1)
    got = {r.day.isoformat(): r.reviews for r in result.collect()}
    assert got == {"2020-01-01": 1, "2020-02-01": 1, "2020-02-08": 1, "2020-02-10": 1}


def test_upserts_list_the_table_once_however_old_it_is(spark, scratch, monkeypatch):
    table = KeyedTable(spark, f"{scratch}/kt", ["k"], StructType.fromDDL("k string, v int"), snapshot_every=4)
    calls = []
    for name in ("_listing", "_complete"):
        real = getattr(KeyedTable, name)
        monkeypatch.setattr(KeyedTable, name, lambda self, *a, real=real, name=name: calls.append(name) or real(self, *a))
    seen = {}
    for i in range(1, 22):
        calls.clear()
        table.upsert(spark.createDataFrame([("a", i)], "k string, v int"), f"batch-{i}")
        seen[i] = (calls.count("_listing"), calls.count("_complete"))
    assert seen[5] == seen[13] == seen[21] and seen[5][0] == 1


def test_keyed_table_snapshots_keep_latest_values(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/kt", ["k"], StructType.fromDDL("k string, v int"), snapshot_every=3)
    for i in range(8):
        rows = spark.createDataFrame([("a", i), (f"b{i % 3}", i)], "k string, v int")
        assert table.upsert(rows, f"batch-{i}")
    assert not table.upsert(spark.createDataFrame([("a", 99)], "k string, v int"), "batch-2")
    got = {r.k: r.v for r in table.read().collect()}
    assert got == {"a": 7, "b0": 6, "b1": 7, "b2": 5}
