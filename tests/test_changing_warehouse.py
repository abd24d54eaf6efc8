"""Loading later rows into a warehouse, and erasing members from it."""

import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import erasure, extract
from starmart.plans import warehouse as wh
from starmart.plans.refresh import LOADS_TABLE, refresh
from starmart.sources.tables import Sources
from starmart.sources.tablestore import TableStore
from tests.compare import _norm


def content(store, table):
    return sorted((tuple(_norm(x) for x in r) for r in store.read(table).collect()), key=str)


def contents(spark, folder):
    store = TableStore(spark, folder)
    return {table: content(store, table) for table in (*wh.WAREHOUSE_TABLES, wh.AUDIT_TABLE)}


def files_below(folder):
    return {os.path.join(at, f): os.path.getmtime(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files}


@pytest.fixture(scope="module")
def built(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("full"))
    wh.build(spark, small_dir, folder)
    return contents(spark, folder)


def halves(df, column, salt):
    part = F.pmod(F.xxhash64(column, F.lit(salt)), F.lit(2)) == 0
    return df.where(part), df.where(~part)


def test_loads_add_up_to_a_full_build(spark, small_dir, scratch, built):
    sources = Sources(spark, small_dir).all()
    loads = [{}, {}, {}]
    # Reviews of one business and year come in different loads, and some before their author.
    loads[0]["reviews"], loads[1]["reviews"] = halves(sources["reviews"], "review_id", 1)
    loads[0]["members"], loads[2]["members"] = halves(sources["members"], "user_id", 2)
    loads[0]["elite_years"], loads[1]["elite_years"] = halves(sources["elite_years"], "user_id", 3)
    loads[0]["tips"], loads[1]["tips"] = halves(sources["tips"], "tip_id", 4)
    loads[0]["businesses"], loads[2]["businesses"] = halves(sources["businesses"], "business_id", 5)
    loads[0].update({name: sources[name] for name in ("checkins", "sentiment_lexicon")})
    target = f"{scratch}/w"
    store = TableStore(spark, target)
    for number, arrived in enumerate(loads):
        refresh(spark, target, f"load-{number}", arrived)
        if number == 1:
            # Businesses brought nothing: their tables stay where they are.
            assert store.run_of("dim_zone", "fact_user") == {"dim_zone": "load-0", "fact_user": "load-1"}
    assert contents(spark, target) == built
    before = files_below(target)
    for number, arrived in enumerate(loads):
        counts = {r.table_name: r.row_count for r in refresh(spark, target, f"load-{number}", arrived).collect()}
    assert files_below(target) == before
    assert counts == {table: len(built[table]) for table in wh.WAREHOUSE_TABLES}


def test_a_stopped_load_goes_on(spark, small_dir, scratch, monkeypatch):
    sources, target = Sources(spark, small_dir).all(), f"{scratch}/w"
    early, late = halves(sources["reviews"], "review_id", 1)
    refresh(spark, target, "one", {**sources, "reviews": early})
    before, publish = contents(spark, target), TableStore.publish

    def stop(*_):
        raise InterruptedError

    monkeypatch.setattr(TableStore, "publish", stop)
    with pytest.raises(InterruptedError):
        refresh(spark, target, "two", {"reviews": late})
    assert contents(spark, target) == before
    monkeypatch.setattr(TableStore, "publish", publish)
    refresh(spark, target, "two", {"reviews": late})
    assert [r.load_id for r in TableStore(spark, target).read(LOADS_TABLE).orderBy("load_id").collect()] == ["one", "two"]
    assert sum(r[4] for r in contents(spark, target)["fact_business_stage"]) > sum(r[4] for r in before["fact_business_stage"])


def test_erased_members_are_in_no_file(spark, small_dir, scratch):
    staged, built = f"{scratch}/sources", f"{scratch}/warehouse"
    extract.stage_sources(spark, small_dir, staged)
    wh.build(spark, small_dir, built)
    friend = F.col("friend_id").endswith("A")
    members = Sources(spark, small_dir).members.where(F.col("user_id").endswith("A")).select("user_id").distinct()
    assert Sources(spark, small_dir).friendships.where(friend).join(members, F.col("friend_id") == members["user_id"]).count()
    gone = {r.user_id for r in members.collect()}
    counts = erasure.erase_members(spark, staged, built, members).collect()
    assert all(r.rows_after < r.rows_before for r in counts if r.table_name in ("members", "reviews", "friendships", "fact_user"))
    for at, _, files in os.walk(scratch):
        if any(f.endswith(".parquet") for f in files):
            rows = spark.read.parquet(at)
            for column in {"user_id", "friend_id"} & set(rows.columns):
                assert not gone & {r[0] for r in rows.select(column).distinct().collect()}, at

    # What remains is what a build over the remaining rows gives.
    left = TableStore(spark, staged)
    for name in ("members", "reviews", "elite_years", "friendships", "businesses", "checkins", "tips", "sentiment_lexicon"):
        left.read(name).write.parquet(f"{scratch}/left/{name}.parquet")
    wh.build(spark, f"{scratch}/left", f"{scratch}/again")
    assert contents(spark, f"{scratch}/again") == contents(spark, built)
    assert all(r.rows_after == r.rows_before for r in erasure.erase_members(spark, staged, built, members).collect())


def test_older_copies_of_other_processes_are_reported(spark, small_dir, scratch, monkeypatch, caplog):
    from starmart.sources import tablestore

    extract.stage_sources(spark, small_dir, f"{scratch}/sources")
    wh.build(spark, small_dir, f"{scratch}/warehouse")
    monkeypatch.setattr(tablestore, "_written", set())
    members = spark.createDataFrame([("nobody",)], "user_id string")
    erasure.erase_members(spark, f"{scratch}/sources", f"{scratch}/warehouse", members)
    assert any("/members is an older copy" in message for message in caplog.messages)
    assert len(TableStore(spark, f"{scratch}/sources").remove_replaced()) == len(erasure.MEMBER_COLUMNS)


def test_storage_names_of_spark_are_known():
    from starmart.sources.filesystems import arrow_reads, arrow_uri

    assert arrow_uri("s3a://bucket/a/b.parquet") == "s3://bucket/a/b.parquet"
    assert arrow_uri("wasbs://c@account.blob.core.windows.net/a") == "abfss://c@account.blob.core.windows.net/a"
    assert arrow_reads("wasbs://c@account.blob.core.windows.net/a") and arrow_reads("file:///tmp/a")
    assert not arrow_reads("unheard-of://a/b")


def test_files_are_checked_on_storage_that_only_spark_reads(spark, small_dir, monkeypatch, scratch):
    from starmart.sources import tables

    monkeypatch.setattr(tables, "arrow_reads", lambda path: False)
    assert set(Sources(spark, small_dir).all()) >= {"reviews"}
    spark.createDataFrame([("a", 1)], "user_id string, year long").write.parquet(f"{scratch}/elite_years.parquet")
    good = spark.createDataFrame([("a", 1)], "user_id string, year int")
    with pytest.raises(tables.SchemaMismatch):
        tables.check_every_file(spark, {"elite_years": spark.read.schema(good.schema).parquet(f"{scratch}/elite_years.parquet")})
