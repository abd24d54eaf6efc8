"""Vector searches against all products."""

import numpy as np

from starmart.llm import facing, hard_negatives, multi_index

NAN, INF = float("nan"), float("inf")


def test_neighbours_are_nearly_all_found(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "ROW_BLOCK", 150)  # so that rows of the grid span several tiles
    monkeypatch.setattr(multi_index, "QUERY_BLOCK", 40)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 8))
    vectors = np.float32(centres[rng.integers(0, 30, 3000)] + .4 * rng.normal(size=(3000, 8)))
    vectors[1000:1200] = vectors[1000]  # one vector many times
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(5000, None, 1), (5020, [], 1), (5040, [0.0] * 8, 1), (5060, [NAN] * 8, 1), (5080, [None] + [1.0] * 7, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int")
    found = {}
    for r in multi_index.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    products = (vectors[::20, None].astype(float) * vectors[None].astype(float)).sum(axis=2)
    assert sorted(found) == list(range(0, 3000, 20))
    hits = 0
    for at, row in zip(range(0, 3000, 20), products):
        best = [j for j in np.lexsort((np.arange(3000), -row)) if j != at][:10]
        assert found[at] == sorted(found[at], key=lambda x: (-x[1], x[0])) and len(found[at]) == 10
        assert all(abs(row[j] - s) < 1e-12 for j, s in found[at])
        hits += len({j for j, _ in found[at]} & set(best))
    assert hits >= .93 * 1500


def test_few_and_no_neighbours(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id long, embedding array<double>")
    got = multi_index.nearest_neighbours(table, table, 20).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in got) == [
        (0, 1, 2, 5.0), (0, 2, 1, 2.0), (1, 1, 0, 2.0), (1, 2, 2, 2.0), (2, 1, 0, 5.0), (2, 2, 1, 2.0)]
    assert multi_index.nearest_neighbours(table.limit(0), table).count() == 0


def test_hard_negatives_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 100)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 8)
    rng = np.random.default_rng(3)
    vectors = np.round(3 * rng.normal(size=(12, 6))[rng.integers(0, 12, 600)] + 2 * rng.normal(size=(600, 6))).astype(int)
    labels = rng.integers(0, 3, 600)
    rows = [(i, v.tolist(), int(x)) for i, (v, x) in enumerate(zip(vectors, labels))]
    odd = [(700, None, 1), (710, [None] * 6, 1), (720, [1] * 6, None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>, label int")
    got = {tuple(r) for r in hard_negatives.hard_negatives(table, table.where("vec_id % 10 = 0")).collect()}
    expected, scores = set(), vectors @ vectors.T
    for a in range(0, 600, 10):
        ranked = [int(j) for j in np.lexsort((np.arange(600), -scores[a])) if j != a]
        for p in [j for j in ranked if labels[j] == labels[a]][:5]:
            top = int(scores[a, p])
            negatives = [n for n in ranked if labels[n] != labels[a] and 80 * top <= 100 * scores[a, n] <= 100 * top]
            expected |= {(a, p, k, n, top, int(scores[a, n])) for k, n in enumerate(negatives[:5], 1)}
    assert got == expected
    assert hard_negatives.hard_negatives(table.limit(0), table).count() == 0


def test_unneeded_rows_are_not_scored():
    rows, anchors = np.eye(4) * 10, np.array([[1.0, 0, 0, 0], [1.01, 0, 0, 0]])
    scores = hard_negatives.bounded_scores(anchors, rows, lambda start, end, low, high: high >= 5)
    assert scores[0].tolist() == [10, 0, 0, 0] and scores[1].tolist() == [10.1, -np.inf, -np.inf, -np.inf]


def test_every_query_meets_every_row_once(spark):
    import pyarrow as pa

    def pairs(queries, rows):
        both = [(q, r) for q in queries["q"].to_pylist() for r in rows["r"].to_pylist()]
        return pa.table({"q": pa.array([q for q, _ in both], pa.int64()), "r": pa.array([r for _, r in both], pa.int64())})

    queries = spark.range(23).selectExpr("id as q", "id % 2 as k")
    rows = spark.range(31).selectExpr("id as r", "id % 3 as k")
    met = facing.facing_tiles(queries, rows, ["k"], "q", "r", pairs, "q long, r long", 4, 5).collect()
    assert sorted(map(tuple, met)) == [(q, r) for q in range(23) for r in range(31) if q % 2 == r % 3]
