import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions import columns, hashing
from starmart.functions.columns import (
    city_key,
    discretize,
    split_categories,
    true_visit_count,
    visit_count,
    visit_tokens,
    whitespace_word_count,
)
from starmart.functions.dates import (
    parse_utc_timestamp,
    utc_date,
    utc_day_of_week,
    utc_hour,
    utc_quarter,
    utc_year,
)
from starmart.functions.hashing import category_hash, murmur3_32
from starmart.functions.text import letter_words
from starmart.operators.audit import validation_counts
from starmart.operators.cleaning import alnum_filter
from starmart.plans import business_mart


def mmh3_plain(data: bytes) -> int:
    """Plain-Python MurmurHash3 x86_32, seed 0, for brute-force comparison."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h, n = 0, len(data)
    for i in range(n // 4):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        h ^= (k * c2) & mask
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[(n // 4) * 4:]
    if tail:
        k = (int.from_bytes(tail, "little") * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        h ^= (k * c2) & mask
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_murmur3_published_vectors(spark):
    # Signed MurmurHash3 x86_32 (seed 0) values of UTF-8 strings.
    vectors = {"": 0, "hello": 613153351, "Pizza": -1602621442, "Bars": -543621085,
               "Food": -451988548, "Restaurants": 776474251, "Cafés": 953865360,
               "Coffee & Tea": -2118313438}
    df = spark.createDataFrame([(k,) for k in vectors], "label string")
    got = {r.label: (r.h, r.c) for r in df.select(
        "label", murmur3_32("label").alias("h"), category_hash("label").alias("c")).collect()}
    for label, h in vectors.items():
        assert got[label][0] == h
        assert got[label][1] == abs(h)


def test_murmur3_matches_brute_force_on_odd_strings(spark):
    labels = ["a", "ab", "abc", "abcd", "abcde", " Pizza", "pizza", "A,B", "Crêperies",
              "Bäckerei & Café", "😀", "x😀y", "日本料理", "tab\there", "line\nbreak", "-" * 37]
    df = spark.createDataFrame([(s,) for s in labels] + [(None,)], "label string")
    rows = df.select("label", murmur3_32("label").alias("h")).collect()
    for r in rows:
        if r.label is None:
            assert r.h is None
        else:
            assert r.h == mmh3_plain(r.label.encode("utf-8")), r.label


def test_category_hash_keeps_min_int_negative(spark, monkeypatch):
    monkeypatch.setattr(hashing, "murmur3_32", F.col)
    df = spark.createDataFrame([(-2147483648,), (-5,), (7,)], "h int")
    assert [r[0] for r in df.select(category_hash("h")).collect()] == [-2147483648, 5, 7]


def test_category_collisions_are_found(spark):
    seen, pair = {}, None
    for i in range(200000):
        label = f"label {i}"
        h = abs(mmh3_plain(label.encode()))
        if h in seen:
            pair = (seen[h], label, h)
            break
        seen[h] = label
    businesses = spark.createDataFrame([("b", f"{pair[0]}, {pair[1]}, other")], "business_id string, categories string")
    found = [tuple(r) for r in business_mart.category_hash_collisions(businesses).collect()]
    assert found == [(*sorted(pair[:2]), pair[2])]


def test_content_keys_are_unique_and_stable(spark):
    rows = [("a", None), (None, "a"), ("a", "b"), ("ab", "")]
    df = spark.createDataFrame(rows, "x string, y string")
    cols = [F.col("x"), F.col("y")]
    for hashed in (None, F.lit(5)):  # also when all tuples share one hash
        keyed = {(r.x, r.y): r.k for r in hashing.with_content_key(df, "k", cols, hashed).collect()}
        again = {(r.x, r.y): r.k for r in hashing.with_content_key(df.orderBy("y"), "k", cols, hashed).collect()}
        assert len(set(keyed.values())) == 4 and keyed == again
        assert all(0 <= k < 2 ** 63 for k in keyed.values())
    with pytest.raises(Exception, match="share a content hash"):
        hashing.with_content_key(spark.range(9), "k", [F.col("id")], F.lit(5)).collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_null_checkins_count_no_visit(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("2018-01-01 10:00:00",), (None,)], "date string")
        got = df.select(columns.true_visit_count("date").alias("n"), columns.visit_count("date").alias("tokens")).collect()
        assert [tuple(r) for r in got] == [(1, 2), (0, None)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_names_with_a_line_break_are_not_alphanumeric(spark):
    df = spark.createDataFrame([("Bob",), ("Bob\n",), ("",), ("Zoé",), (None,)], "name string")
    assert [r.name for r in alnum_filter(df).collect()] == ["Bob", ""]


def test_rows_a_microsecond_apart_are_distinct(spark):
    df = spark.sql("SELECT explode(array(timestamp'2020-01-01 00:00:00.000001', timestamp'2020-01-01 00:00:00.000002')) AS t")
    assert validation_counts(df.union(df), "t").first().distinct_rows == 2


def test_visit_tokens_follow_java_split(spark):
    cases = {
        "2018-01-01 10:00:00, 2018-04-02 11:30:00": ["2018-01-01", "10:00:00,", "2018-04-02", "11:30:00"],
        "": [""],
        "   ": [],
        " a  b  ": ["", "a", "", "b"],
        "a, ": ["a,"],
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "date string")
    rows = df.select("date", visit_tokens("date").alias("t"), visit_count("date").alias("n")).collect()
    for r in rows:
        if r.date is None:
            assert r.t is None and r.n is None
        else:
            assert r.t == cases[r.date]
            assert r.n == len(cases[r.date])


def test_visit_tokens_before_a_line_break(spark):
    df = spark.createDataFrame([("a \n",), ("a \n ",), (" \n",)], "date string")
    assert [r[0] for r in df.select(visit_tokens("date")).collect()] == [["a", "\n"], ["a", "\n"], ["", "\n"]]


def test_visit_tokens_with_comma_separator(spark):
    df = spark.createDataFrame([("2018-01-01 10:00:00, 2018-04-02 11:30:00",), ("a, , b, ",), (", ",)],
                               "date string")
    got = [r[0] for r in df.select(visit_tokens("date", ", ")).collect()]
    assert got == [["2018-01-01 10:00:00", "2018-04-02 11:30:00"], ["a", "", "b"], []]


def test_true_visit_count(spark):
    df = spark.createDataFrame(
        [("2018-01-01 10:00:00, 2018-04-02 11:30:00",), ("x, ",), ("",), (None,), (", ,  , y",)],
        "date string")
    assert [r[0] for r in df.select(true_visit_count("date")).collect()] == [2, 1, 0, 0, 1]


def test_split_categories_keeps_empty_and_unsplit_labels(spark):
    df = spark.createDataFrame([("Pizza, Bars",), ("Food, Food",), ("",), ("A,B",), ("X, ",), (None,)],
                               "c string")
    got = [r[0] for r in df.select(split_categories("c")).collect()]
    assert got == [["Pizza", "Bars"], ["Food", "Food"], [""], ["A,B"], ["X", ""], None]


def test_utc_parts_ignore_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        ts = dt.datetime(2020, 12, 31, 23, 30, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,)], "t timestamp")
        r = df.select(utc_date("t").alias("d"), utc_year("t").alias("y"), utc_quarter("t").alias("q"),
                      utc_hour("t").alias("h"), utc_day_of_week("t").alias("w")).first()
        assert r.d == dt.date(2020, 12, 31) and r.y == 2020 and r.q == 4 and r.h == 23
        assert r.w == 4  # 2020-12-31 was a Thursday
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_parse_utc_timestamp_rejects_malformed_tokens(spark):
    df = spark.createDataFrame([("2019-05-05 08:00:00",), ("2019-5-5 08:00:00",), ("2019-13-01 00:00:00",),
                                ("10:00:00,",), ("",)], "s string")
    got = [r[0] for r in df.select(F.unix_micros(parse_utc_timestamp("s"))).collect()]
    assert got[0] == int(dt.datetime(2019, 5, 5, 8, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got[1:] == [None, None, None, None]


def test_discretize_left_closed(spark):
    df = spark.createDataFrame([(1.99,), (2.0,), (2.5,), (3.0,), (4.0,), (5.5,), (None,)], "s double")
    got = [r[0] for r in df.select(discretize("s", [2, 3, 4], ["poor", "fair", "good", "excellent"])).collect()]
    assert got == ["poor", "fair", "fair", "good", "excellent", "excellent", None]


def test_letter_words_and_word_count(spark):
    df = spark.createDataFrame([("Great food, good staff!",), ("Naïve CAFÉ's 2nd😀try",), ("",), (None,)],
                               "t string")
    rows = df.select(letter_words("t").alias("w"), whitespace_word_count("t").alias("n")).collect()
    assert rows[0].w == ["great", "food", "good", "staff"] and rows[0].n == 4
    assert rows[1].w == ["naïve", "café", "s", "nd", "try"] and rows[1].n == 3
    assert rows[2].w == [] and rows[2].n == 0
    assert rows[3].w is None


def test_city_key(spark):
    df = spark.createDataFrame([(" Palo Verde Mesa ",), ("PALO verde mesa",), ("\tÉcole\n",), (None,)], "c string")
    assert [r[0] for r in df.select(city_key("c")).collect()] == [
        "palo verde mesa", "palo verde mesa", "école", None]


def test_row_digest_equality_rules(spark):
    from starmart.operators.audit import row_digest
    rows = [("a", float("nan"), None), ("a", float("nan"), None), ("a", -0.0, ""), ("a", 0.0, ""),
            ("a", 0.0, None), (None, 0.0, "a")]
    df = spark.createDataFrame(rows, "s string, x double, t string")
    d = [r[0] for r in df.select(row_digest(df)).collect()]
    assert d[0] == d[1]          # NaN equals NaN, null equals null
    assert d[2] == d[3]          # -0.0 equals 0.0
    assert d[3] != d[4]          # empty string differs from null
    assert len({d[0], d[2], d[4], d[5]}) == 4


def test_open_minutes(spark):
    from starmart.plans.reports import open_minutes
    df = spark.createDataFrame([("9:0-17:30",), ("0:0-0:0",), ("18:0-2:0",), ("10:15-10:45",),
                                ("closed",), ("",), (None,)], "d string")
    got = [r[0] for r in df.select(open_minutes(F.col("d"))).collect()]
    assert got == [510, 1440, 480, 30, None, None, None]
