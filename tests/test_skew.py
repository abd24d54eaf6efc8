"""Spread joins give exactly the rows of the plain join; numbering is gapless."""

from collections import Counter

import pytest

from starmart.operators.numbering import text_codes
from starmart.operators.skew import DealtRows, hot_keys, spread_join


@pytest.fixture(scope="module")
def frames(spark):
    # Made-up rows: key "hot" holds most rows, plus a null key and an unmatched key.
    big = spark.createDataFrame(
        [("hot", i) for i in range(60)] + [("k1", 1), ("k2", 2), (None, 3), ("nomatch", 4)],
        "k string, v int")
    small = spark.createDataFrame([("hot", "H"), ("k1", "A"), ("k2", "B"), ("other", "Z")],
                                  "k string, label string")
    return big, small


def test_hot_keys_are_bounded_and_found(frames):
    big, _ = frames
    keys = hot_keys(big, "k", partitions=4)
    assert keys == ["hot"]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_spread_join_equals_plain_join(frames, how):
    big, small = frames
    plain = Counter(map(tuple, big.join(small, "k", how).select("k", "v", "label").collect()))
    for source in (None, big):
        joined = spread_join(big, small, ["k"], "v", how, keys_from=source).select("k", "v", "label")
        assert Counter(map(tuple, joined.collect())) == plain


def test_global_numbering_with_a_crowded_value(spark):
    from pyspark.sql import functions as F

    from starmart.operators.numbering import ordered_row_number
    # Made-up rows: a third share one date; ids are unique.
    rows = [("2020-01-01", f"id{i:04d}") for i in range(100)] + \
           [(f"2019-{1 + i % 12:02d}-{1 + i % 28:02d}", f"x{i:04d}") for i in range(200)]
    df = spark.createDataFrame(rows, "d string, id string").withColumn("d", F.to_date("d"))
    numbered = ordered_row_number(df, [F.col("d"), F.col("id")], "n", partitions=8).collect()
    got = sorted(numbered, key=lambda r: r.n)
    assert [r.n for r in got] == list(range(1, 301))
    assert [(r.d, r.id) for r in got] == sorted((r.d, r.id) for r in numbered)


def test_dealt_rows_equal_plain_join(frames):
    big, small = frames
    dealt = DealtRows(big, "k", "v", crowd=5)
    plain = Counter(map(tuple, big.join(small, "k").select("k", "v", "label").collect()))
    assert Counter(map(tuple, dealt.join(small).select("k", "v", "label").collect())) == plain
    assert dealt.rows.where("k = 'hot'").select("_share").distinct().count() == 12
    dealt.release()


def test_texts_get_codes_of_their_own(spark):
    texts = spark.createDataFrame([(f"t{i}",) for i in range(25)] + [(None,)], "t string")
    code = text_codes(texts, bits=8)
    assert texts.select(code("t").alias("c")).where("c is not null").distinct().count() == 25
