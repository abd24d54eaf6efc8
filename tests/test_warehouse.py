"""The warehouse job: keys agree, reruns are identical, a stopped run resumes."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from starmart.plans import warehouse as wh
from starmart.sources.tablestore import TableStore, new_run_id
from tests.compare import _norm


def counts(df):
    return dict((r.table_name, r.row_count) for r in df.collect())


def content(store, table, run_id):
    return sorted((tuple(_norm(x) for x in r) for r in store.read(table, run_id).collect()), key=str)


class Stop(Exception):
    pass


def test_build_stop_resume_and_rerun(spark, small_dir, scratch):
    full_run = new_run_id()
    full = counts(wh.build(spark, small_dir, f"{scratch}/a", run_id=full_run))
    assert set(full) == set(wh.WAREHOUSE_TABLES)

    loaded = []

    def stop(name):
        loaded.append(name)
        if len(loaded) == 3:
            raise Stop()

    run = new_run_id()
    with pytest.raises(Stop):
        wh.build(spark, small_dir, f"{scratch}/b", run_id=run, on_table=stop)
    assert TableStore(spark, f"{scratch}/b").current_run() is None
    resumed = counts(wh.build(spark, small_dir, f"{scratch}/b", run_id=run))
    assert resumed == full

    a, b = TableStore(spark, f"{scratch}/a"), TableStore(spark, f"{scratch}/b")
    for table in wh.WAREHOUSE_TABLES:
        assert content(a, table, full_run) == content(b, table, run), table

    # a second run into the same folder replaces the tables by equal ones
    before = {table: content(a, table, None) for table in wh.WAREHOUSE_TABLES}
    assert counts(wh.build(spark, small_dir, f"{scratch}/a")) == full
    assert a.current_run() != full_run
    assert {table: content(a, table, None) for table in wh.WAREHOUSE_TABLES} == before

    # keys agree between facts and dimensions
    since = {r.since_id for r in a.read("dim_since").collect()}
    assert {r.since_id for r in a.read("fact_user").collect()} <= since
    assert {r.since_id for r in a.read("dim_user").collect()} <= since
    zones = {r.zone_id for r in a.read("dim_zone").collect()}
    assert {r.zone_id for r in a.read("fact_business").collect()} <= zones
    quarters = {r.quarter_id for r in a.read("dim_quarter").collect()}
    assert {r.quarter_id for r in a.read("fact_business").collect()} - {None} <= quarters
    assert len(zones) == a.read("dim_zone").count()
    audit = a.read(wh.AUDIT_TABLE)
    assert audit.select("table_name").distinct().count() == len(wh.WAREHOUSE_TABLES)


def test_half_written_versions_are_ignored_and_redone(spark, small_dir, scratch):
    import os

    from pyspark.sql.types import StructType

    from starmart.sources.keyedtable import KeyedTable

    run = new_run_id()
    store = TableStore(spark, f"{scratch}/c")
    # A stop during a write leaves files but no completion marker.
    junk = spark.createDataFrame([("x", "y", 1, 2, 3)], "a string, b string, c int, d int, e int")
    store.write("dim_user", junk, run)
    os.remove(f"{scratch}/c/run={run}/dim_user/_SUCCESS")
    assert not store.has("dim_user", run) and store.current_run() is None
    counts_resumed = counts(wh.build(spark, small_dir, f"{scratch}/c", run_id=run))
    full = counts(wh.build(spark, small_dir, f"{scratch}/d"))
    assert counts_resumed == full

    table = KeyedTable(spark, f"{scratch}/kt", ["k"], StructType.fromDDL("k string, v int"))
    assert table.upsert(spark.createDataFrame([("a", 1)], "k string, v int"), "one")
    partial = f"{scratch}/kt/seq=000000002-batch=two"
    spark.createDataFrame([("a", 99, 2)], "k string, v int, _seq bigint").write.parquet(partial)
    os.remove(f"{partial}/_SUCCESS")
    assert {r.k: r.v for r in table.read().collect()} == {"a": 1}
    assert table.upsert(spark.createDataFrame([("a", 2)], "k string, v int"), "two")
    assert {r.k: r.v for r in table.read().collect()} == {"a": 2}


def test_models_trained_after_a_build_can_be_applied(spark, small_dir, scratch):
    wh.build(spark, small_dir, str(scratch), ["dim_since"]).collect()
    rows = spark.createDataFrame([(Vectors.dense(float(i)), float(i > 4)) for i in range(10)], ["features", "label"])
    scored = LogisticRegression().fit(rows).transform(rows)
    assert scored.where("prediction = label").count() == 10
