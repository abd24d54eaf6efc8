import datetime as dt
from collections import Counter

import pytest

from starmart.plans import business_mart as bm
from starmart.plans import user_mart as um
from tests.golden import frames


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def g(spark):
    return frames(spark)


def test_dim_since(g):
    assert rows(um.dim_since(g["members"])) == Counter([
        (20150301, dt.date(2015, 3, 1), 2015, 3, 1),
        (20160229, dt.date(2016, 2, 29), 2016, 2, 29),
        (20171231, dt.date(2017, 12, 31), 2017, 12, 31),
    ])


def test_dim_user_keeps_nan_and_empty_names(g):
    assert rows(um.dim_user(g["members"])) == Counter([
        ("u1", "Ana", 20150301, 2015, 3, 1),
        ("u2", "Nan", 20150301, 2015, 3, 1),
        ("u4", "Zoé", 20160229, 2016, 2, 29),
        ("u5", "", 20171231, 2017, 12, 31),
    ])


def test_elite_activity(g):
    assert rows(um.elite_activity(g["reviews"], g["elite_years"])) == Counter([
        ("u1", 3, 1), ("u3", 1, 1), ("u4", 1, 1)])


def test_fact_user_inner_and_left(g):
    inner = [("u1", 10, 2, 4, 2, 1, 1, 20150301, 3, 1), ("u4", None, 5, 1, 0, 0, 0, 20160229, 1, 1)]
    fact = um.fact_user(g["members"], g["reviews"], g["elite_years"])
    assert sorted(map(tuple, fact.collect()), key=str) == sorted(inner, key=str)
    left = um.fact_user(g["members"], g["reviews"], g["elite_years"], how="left")
    expected = inner + [("u2", 0, 0, 1, 0, 1, 0, 20150301, 0, 0), ("u5", 3, 0, 1, 0, 0, 1, 20171231, 0, 0)]
    assert sorted(map(tuple, left.collect()), key=str) == sorted(expected, key=str)


def test_user_friend_edges(g):
    assert rows(um.user_friend_edges(g["friendships"], g["members"])) == Counter([("u1", 0), ("u1", 0)])


def test_business_quarter_ratings(g):
    assert rows(bm.business_quarter_ratings(g["reviews"])) == Counter([
        ("b1", 2018, 1, 3.0, 3), ("b1", 2019, 2, 4.0, 1), ("b2", 2018, 2, 2.5, 2),
        ("b3", 2020, 4, None, 1), ("b9", 2018, 3, 3.0, 1)])


def test_rating_bins(g):
    bins = {(r.business_id, r.year): r.rating_bin
            for r in bm.business_rating_bins(bm.business_quarter_ratings(g["reviews"])).collect()}
    assert bins[("b2", 2018)] == "fair" and bins[("b1", 2018)] == "good"
    assert bins[("b1", 2019)] == "excellent" and bins[("b3", 2020)] is None


def test_categories_and_bridge(g):
    assert rows(bm.dim_category(g["businesses"])) == Counter(
        [("Pizza", 1602621442), ("Bars", 543621085), ("Food", 451988548), ("", 0)])
    assert rows(bm.bridge_category(g["businesses"])) == Counter(
        [("b1", 1602621442), ("b1", 543621085), ("b2", 451988548), ("b2", 451988548), ("b4", 0)])


def test_dim_business_and_visits(g):
    assert rows(bm.dim_business(g["businesses"], g["checkins"])) == Counter([("b1", "Forno", "1 A St", 40, 4)])
    assert rows(bm.visit_events(g["checkins"])) == Counter([
        ("b1", "2018-01-01"), ("b1", "10:00:00,"), ("b1", "2018-04-02"), ("b1", "11:30:00"),
        ("b3", "2020-12-31"), ("b3", "23:59:59"), ("b4", "2019-05-05"), ("b4", "08:00:00")])
    visits = {r[0]: r[1] for r in bm.business_visit_counts(g["checkins"]).collect()}
    assert visits == {"b1": 2, "b3": 1, "b4": 1}


def test_zones_and_stage(g):
    assert bm.dim_zone(g["businesses"]).count() == 4
    assert bm.dim_zone(g["businesses"], grain="location").count() == 3
    stage = bm.fact_business_stage(g["reviews"], g["businesses"])
    assert stage.count() == 4
    zones = {r.zone_id for r in bm.dim_zone(g["businesses"]).collect()}
    assert {r.zone_id for r in stage.collect()} <= zones
    fact = bm.fact_business(stage)
    quarters = {r.quarter_id for r in bm.dim_quarter(stage).collect()}
    assert {r.quarter_id for r in fact.collect()} <= quarters
    assert fact.count() == stage.count()


def test_missing_value_audit_of_user_mart(g):
    from starmart.operators.audit import missing_counts
    dim = missing_counts(um.dim_user(g["members"])).first().asDict()
    assert set(dim.values()) == {0}
    fact = missing_counts(um.fact_user(g["members"], g["reviews"], g["elite_years"])).first().asDict()
    assert fact["useful"] == 1
    assert sum(fact.values()) == 1


def test_missing_values_count_nan_only_in_floating_columns(spark):
    from starmart.operators.audit import missing_counts
    # Made-up rows: the string "NaN" and blanks are values; a double NaN is missing.
    df = spark.createDataFrame([("NaN", float("nan"), None), ("", 1.0, 2), (None, None, 3)],
                               "s string, x double, n int")
    assert missing_counts(df).first().asDict() == {"s": 1, "x": 2, "n": 1}

