"""File round trips keep every value; schema checks fail loudly."""

import datetime as dt

import pytest
from pyspark.sql.types import StructType

from starmart.plans import business_mart as bm
from starmart.plans.warehouse import load_types, text_widths
from starmart.schemas import SOURCE_TABLES, source_schema
from starmart.sources import files
from starmart.sources.jdbc import column_types
from starmart.sources.tables import SchemaMismatch, Sources, check_schema, read_source
from tests.compare import _norm


def multiset(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=str)


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    ts = dt.datetime(2020, 1, 2, 3, 4, 5, 123456, tzinfo=dt.timezone.utc)
    # Made-up tips with quotes, commas, line breaks, outer spaces, emoji, empty and null text.
    rows = [(1, "u", "b", ts, 'He said "great", then left.\nBye', 0),
            (2, "u", "b", ts, "  padded  ", 1),
            (3, "u", "b", ts, "", 2),
            (4, "u", "b", ts, None, None),
            (4, "u", "b", ts, None, None),
            (5, "u", "b", ts, "emoji 😀 and café", 3),
            (6, "u", "b", ts, "\\N", 3), (7, "u", "b", ts, "\\\\N", 3), (8, "\\", "b", ts, "a\\b", 3)]
    df = spark.createDataFrame(rows, source_schema("tips"))
    files.write_csv(df, f"{scratch}/tips.csv")
    back = files.read_csv(spark, f"{scratch}/tips.csv", source_schema("tips"))
    assert multiset(back) == multiset(df)


def test_json_round_trip_keeps_nested_and_nulls(spark, small_dir, scratch):
    businesses = read_source(spark, small_dir, "businesses")
    files.write_json_lines(businesses, f"{scratch}/b.json")
    back = files.read_json_lines(spark, f"{scratch}/b.json", source_schema("businesses"))
    assert multiset(back) == multiset(businesses)


def test_schema_mismatch_is_reported(spark):
    with pytest.raises(SchemaMismatch):
        check_schema(source_schema("members"), source_schema("tips"), "tips")
    check_schema(source_schema("tips"), source_schema("tips"), "tips")


def test_reading_a_changed_source_fails(spark, small_dir, scratch):
    from pyspark.sql import functions as F
    tips = read_source(spark, small_dir, "tips")
    # A made-up export where tip_id arrives as text.
    tips.withColumn("tip_id", F.col("tip_id").cast("string")).write.parquet(f"{scratch}/tips.parquet")
    with pytest.raises(SchemaMismatch):
        read_source(spark, scratch, "tips")
    tips.drop("compliment_count").write.mode("overwrite").parquet(f"{scratch}/tips.parquet")
    with pytest.raises(SchemaMismatch):
        read_source(spark, scratch, "tips")


def test_one_deviating_file_fails_the_source(spark, small_dir, scratch):
    for name in SOURCE_TABLES:
        read_source(spark, small_dir, name).write.parquet(f"{scratch}/{name}.parquet")
    assert set(Sources(spark, scratch).all()) == set(SOURCE_TABLES)
    read_source(spark, small_dir, "tips").drop("compliment_count").write.mode("append").parquet(f"{scratch}/tips.parquet")
    with pytest.raises(SchemaMismatch, match="tips"):
        Sources(spark, scratch).all()


def test_load_types_hold_the_longest_texts_and_parse(spark, small_dir):
    stage = bm.fact_business_stage(read_source(spark, small_dir, "reviews"), read_source(spark, small_dir, "businesses"))
    frames = {"stage": stage, "empty": stage.limit(0)}
    widths = text_widths(frames)
    assert {r.table_name: (r.max_chars, r.max_bytes) for r in widths.collect()} == {"stage": (22, 22), "empty": (None, None)}
    texts = {r.table_name: {r.column_name: r.load_type} for r in load_types(widths).collect()}
    types = column_types(stage, texts["stage"])
    assert types == {"business_id": "VARCHAR(22)", "stars": "DOUBLE", "latitude": "DOUBLE", "longitude": "DOUBLE"}
    assert column_types(stage, texts["empty"])["business_id"] == "VARCHAR(1)"
    accents = spark.createDataFrame([("é😀",), ("abc",)], "name string")
    assert load_types(text_widths({"accents": accents})).first().load_type == "VARCHAR(6)"
    # Spark parses the types that a table is created with by its own grammar.
    assert len(StructType.fromDDL(", ".join(f"{c} {t}" for c, t in types.items()))) == 4
