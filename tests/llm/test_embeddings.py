"""Embedding groups against all cosines."""

import math

import numpy as np

from starmart.llm import embeddings

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, threshold):
    usable = {i: (np.array(v, float), label) for i, v, label in rows
              if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: set() for i, *_ in rows}
    for i, (a, x) in usable.items():
        for j, (b, y) in usable.items():
            if i != j and x == y and len(a) == len(b) and a @ b / math.sqrt((a @ a) * (b @ b)) >= threshold:
                links[i].add(j)
    out = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            todo += (new := links[todo.pop()] - seen)
            seen |= new
        out[i] = (len(links[i]), min(seen))
    return out


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 30)  # so that groups span several tiles
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    rows = []
    for i in range(260):
        vector = centres[i % 12] + rng.normal(size=8) * rng.choice([0, .1, .3])
        rows.append((i, [float(x) for x in np.float32(vector)], int(i % 12 > 7)))
    nan, inf = float("nan"), float("inf")
    rows += [(900, None, 1), (901, [], 1), (902, [0.0] * 8, 1), (903, [nan] * 8, 1), (904, [inf] + [1.0] * 7, 1),
             (905, [None] + [1.0] * 7, 1), (906, rows[0][1], None), (907, [1.0] * 3, 1),
             (908, [1.1, 1.0, 1.0], 1), (909, [1.0] * 3, 1), (910, [1.0] * 2, 1)]
    got = {r.vec_id: (r.n_links, r.component_id)
           for r in embeddings.embedding_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == plain(rows, embeddings.THRESHOLD)


def test_nothing_comparable(spark):
    rows = spark.createDataFrame([(1, None, 1), (2, [0.0], None)], SCHEMA)
    assert sorted(tuple(r) for r in embeddings.embedding_groups(rows).collect()) == [(1, 0, 1), (2, 0, 2)]
    assert embeddings.embedding_groups(rows.limit(0)).count() == 0
