"""Places, label rules, rating periods and learnt bins against exhaustive searches."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from starmart.operators import binning
from starmart.operators.nearby import near_pairs
from starmart.plans import category_rules, history, places, rating_periods, recommendations
from starmart.schemas import source_schema
from starmart.sources.tables import Sources


def km(a, b):
    half = lambda x, y: math.sin(math.radians(x - y) / 2) ** 2
    return 12742 * math.asin(min(1, math.sqrt(
        half(a[0], b[0]) + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * half(a[1], b[1]))))


def test_near_pairs_equal_all_distances(spark):
    rng = random.Random(5)
    centres = [(47.6, 9.3), (0.0, 179.9999), (-12.0, -179.9999), (89.999, 20.0), (90.0, -70.0), (-89.99, 100.0), (64.0, -21.0), (0.004, 0.004)]
    points = [(max(-90.0, min(90.0, lat + rng.uniform(-.02, .02))), (lon + rng.uniform(-.04, .04) / max(.001, math.cos(math.radians(lat))) + 540) % 360 - 180)
              for lat, lon in centres for _ in range(60)]
    points += [(10.0, -180.0), (10.0, 180.0), (90.0, 0.0), (90.0, 130.0), (-90.0, 5.0)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id int, latitude double, longitude double")
    for radius in (1.0, 3.7):
        got = sorted(tuple(r) for r in near_pairs(table, table, radius).select("a.id", "b.id").collect())
        assert got == [(i, j) for i, a in enumerate(points) for j, b in enumerate(points) if km(a, b) <= radius]


def test_rules_equal_counting_every_set(spark):
    rng = random.Random(6)
    labels = ["Bars", "Food", "Thai", "food", "Spas", ""]
    rows = [(str(i % 190), ", ".join(rng.choices(labels, [9, 7, 5, 3, 1, 2], k=rng.randrange(5))) or None) for i in range(190)]
    rows += rows[:20]
    df = spark.createDataFrame(rows, "business_id string, categories string")
    baskets = [s for s in ({x for x in (c or "").split(", ") if x} for _, c in dict(rows).items()) if s]
    carry = lambda s: sum(set(s) <= b for b in baskets)
    expected = set()
    for size in range(2, 6):
        for s in combinations(sorted(labels[:5]), size):
            if carry(s) >= .05 * len(baskets):
                for x in s:
                    rest = tuple(y for y in s if y != x)
                    confidence = carry(s) / carry(rest)
                    expected.add((rest, x, carry(s), round(confidence, 9), round(confidence * len(baskets) / carry([x]), 9)))
    got = {(tuple(r[0]), r[1], r[2], round(r[3], 9), round(r[4], 9)) for r in category_rules.category_rules(df, .05).collect()}
    assert got == expected and len(got) > 20
    assert category_rules.category_rules(df.limit(0)).count() == 0


def test_second_listings_are_found(spark, sf_dir):
    first = Sources(spark, sf_dir.replace("sf0.01", "sf0.1")).businesses.where("trim(name) <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL")
    # Second listings made up from the first: other spelling, no address, a little further north.
    second = first.withColumns({"business_id": F.concat(F.lit("x-"), "business_id"), "name": F.upper(F.expr("left(name, length(name) - 1)")),
                                "address": F.lit(None).cast("string"), "latitude": F.col("latitude") + .0002}).where(
        F.pmod(F.xxhash64("business_id"), F.lit(10)) == 0)
    entity = {r.listing_id: r.entity_id for r in places.link_listings(first.unionByName(second)).collect()}
    added = [i for i in entity if i.startswith("x-")]
    assert len(added) > 100
    assert sum(entity[i] == entity[i[2:]] for i in added) >= .9 * len(added)
    groups = {}
    for listing, e in entity.items():
        groups.setdefault(e, []).append(listing)
    pairs = [p for g in groups.values() for p in combinations(sorted(g), 2)]
    assert sum(b == f"x-{a}" for a, b in pairs) >= .95 * len(pairs)


def plain_periods(quarters):
    best = []
    for k in range(len(quarters)):
        for starts in combinations(range(1, len(quarters)), k):
            cuts = [0, *starts, len(quarters)]
            cost = sum(rating_periods.PERIOD_PRICE + sum((x - np.mean(part)) ** 2 for x in part)
                       for part in (sum(quarters[a:b], []) for a, b in zip(cuts, cuts[1:])))
            best.append((cost, k, starts))
    least = min(best)[0]
    return [0, *min((k, starts) for cost, k, starts in best if cost <= least + 1e-6)[1]]


def test_periods_equal_trying_all_divisions(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for business in range(60):
        level, quarters = rng.choice([1, 5]), []
        for _ in range(rng.randrange(1, 9)):
            level = 6 - level if rng.random() < .3 else level
            quarters.append([min(5, max(1, level + rng.choice([-1, 0, 0, 1]))) for _ in range(rng.randrange(1, 12))])
        if business == 0:  # equally cheap either way
            quarters = [[1] * 5, [3] * 5, [5] * 5]
        rows += [(str(business), f"{2010 + q // 4}-{3 * (q % 4) + 1:02d}-15", x) for q, part in enumerate(quarters) for x in part]
        starts = plain_periods(quarters)
        expected[str(business)] = [(2010 + a // 4, a % 4 + 1, 2010 + (b - 1) // 4, (b - 1) % 4 + 1, len(x := sum(quarters[a:b], [])), sum(x) / len(x))
                                   for a, b in zip(starts, [*starts[1:], len(quarters)])]
    reviews = spark.createDataFrame(rows + [("0", None, 1), ("0", "2010-01-01", None), ("none", None, 5)], "business_id string, day string, stars int")
    found = rating_periods.business_rating_periods(reviews.withColumn("date", F.to_timestamp("day")))
    got = {}
    for r in found.orderBy("business_id", "period").collect():
        got.setdefault(r.business_id, []).append(tuple(r)[2:])
        assert r.period == len(got[r.business_id])
    assert got == expected and any(len(p) > 2 for p in got.values())
    assert rating_periods.business_rating_periods(reviews.limit(0).withColumn("date", F.to_timestamp("day"))).count() == 0


def test_edges_of_small_histograms():
    assert binning.most_telling_edges(np.array([[1, 0], [0, 1]])) is None
    assert binning.most_telling_edges(np.array([[5, 0, 0], [0, 3, 0], [0, 4, 0], [0, 0, 1], [0, 0, 9]])) == (1, 3)
    assert binning.most_telling_edges(np.array([[1, 1]] * 4)) == (1, 2)


def test_fair_ratings_solve_the_equations(spark):
    rng = random.Random(8)
    rows = [(f"u{rng.randrange(40)}", "hot" if rng.random() < .3 else f"b{rng.randrange(25)}", rng.randrange(1, 6)) for _ in range(600)]
    reviews = spark.createDataFrame([*rows, ("u1", "b1", None), ("u1", "unrated", None)], "user_id string, business_id string, stars int")
    users, businesses = ({x: i for i, x in enumerate(sorted({r[k] for r in rows}))} for k in (0, 1))
    design, mean = np.zeros((len(rows), len(users) + len(businesses))), np.mean([r[2] for r in rows])
    for i, (u, b, _) in enumerate(rows):
        design[i, users[u]] = design[i, len(users) + businesses[b]] = 1
    effects = np.linalg.solve(design.T @ design + 5 * np.eye(design.shape[1]), design.T @ (np.array([r[2] for r in rows]) - mean))
    got = {r.business_id: r for r in recommendations.fair_business_ratings(reviews).collect()}
    assert set(got) == set(businesses)
    assert all(abs(got[b].fair_stars - mean - effects[len(users) + i]) < 1e-3 for b, i in businesses.items())
    assert recommendations.fair_business_ratings(reviews.limit(0)).count() == 0


def test_fair_ratings_move_no_ids(spark, monkeypatch):
    # Made-up ratings; their turns may keep and move numbers only.
    reviews = spark.createDataFrame([(f"u{i % 7}", f"b{i % 5}", i % 4 + 1) for i in range(60)] + [(None, "b1", 5), ("u1", None, 5)],
                                    "user_id string, business_id string, stars int")
    written, write = {}, recommendations.materialize
    monkeypatch.setattr(recommendations, "materialize", lambda df, job: written.setdefault(job, df.dtypes) and write(df, job))
    assert {r.business_id for r in recommendations.fair_business_ratings(reviews).collect()} == {f"b{i}" for i in range(5)}
    assert all(kind != "string" for job in ("rated_pairs", "leniency", "merit") for _, kind in written[job])


def test_recommendations_of_popular_friends(spark):
    rng = random.Random(9)
    # Made-up members: everyone follows some of three friends who like most businesses.
    friends = {(f"u{i}", f"star{j}") for i in range(60) for j in range(3) if rng.random() < .6}
    friends |= {(f"u{rng.randrange(60)}", f"u{rng.randrange(60)}") for _ in range(90)}
    rated = {(f"star{j}", f"b{i:02}") for i in range(70) for j in range(3) if rng.random() < .7}
    rated |= {(f"u{rng.randrange(55)}", f"b{rng.randrange(70):02}") for _ in range(300)} | {("u3", f"b{i:02}") for i in range(0, 70, 2)}
    stars = {pair: rng.choice([2, 4, 5, 5]) for pair in sorted(rated)}
    expected = set()
    for user in {u for u, _ in friends}:
        liking = Counter(b for (who, b), n in stars.items() if n > 3 and who != user and (user, who) in friends and b != "b07" and (user, b) not in stars)
        best = sorted(liking.items(), key=lambda x: (-x[1], x[0]))[:10]
        expected |= {(user, i, b, n) for i, (b, n) in enumerate(best, 1)}
    tables = (spark.createDataFrame(sorted(friends), "user_id string, friend_id string"),
              spark.createDataFrame([(*pair, n) for pair, n in stars.items()], "user_id string, business_id string, stars int"),
              spark.createDataFrame([(f"b{i:02}", int(i != 7)) for i in range(70)], "business_id string, is_open int"))
    for popular in (0, 100, 10_000):
        got = recommendations.recommend_businesses(*tables, popular=popular)
        assert {tuple(r) for r in got.collect()} == expected


def test_versions_of_businesses(spark, scratch):
    def dump(day, *rows):
        df = spark.createDataFrame(list(rows), "business_id string, name string, stars double")
        return {tuple(map(str, r)) for r in history.apply_dump(spark, scratch, day, df).select(
            "business_id", "name", "valid_from", "valid_to").collect()}

    nan = float("nan")
    dump("2020-01-01", ("same", "a", nan), ("same", "a", nan), ("gone", "b", 1.0), ("back", None, 1.0), ("new name", "d", 1.0))
    dump("2021-01-01", ("same", "a", nan), ("new name", "e", 1.0), ("late", "f", 1.0))
    last = "2022-01-01", ("same", "a", nan), ("new name", "e", 1.0), ("late", "f", 2.0), ("back", None, 1.0)
    expected = {("same", "a", "2020-01-01", "None"), ("gone", "b", "2020-01-01", "2021-01-01"), ("back", "None", "2020-01-01", "2021-01-01"),
                ("back", "None", "2022-01-01", "None"), ("new name", "d", "2020-01-01", "2021-01-01"), ("new name", "e", "2021-01-01", "None"),
                ("late", "f", "2021-01-01", "2022-01-01"), ("late", "f", "2022-01-01", "None")}
    assert dump(*last) == expected == dump(*last) == dump("2021-01-01", ("old", "x", 1.0))


def test_no_businesses(spark):
    none = spark.createDataFrame([], source_schema("businesses"))
    assert places.nearby_rivals(none).count() == places.link_listings(none).count() == 0
