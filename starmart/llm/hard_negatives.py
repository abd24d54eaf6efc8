"""Hard negatives: rows of other labels that score nearly as high as an anchor's positives.

An anchor's positives are the rows of its label with the highest inner product, its
hard negatives the best rows of other labels within a window below each positive's
score. The results are exact; what is saved is scoring.

The anchors of a tile form a spanning tree: each hangs on the nearest of the anchors
before it, level by level, each level twice as large as the one before. If a row's
score at the parent is known to lie between two bounds, its score at the child lies
between these, moved outwards by the length of the edge times the row's norm
(Cauchy-Schwarz). Only rows whose bounds still overlap what the anchor looks for are
scored again, which also tightens the bounds for the levels below.

Defined results for odd input: rows with a null label, a null vector or null or
non-finite components take no part; shorter vectors count as filled up with zeros; rows
that repeat a vec_id are candidates each, but no anchor's own id is among its results;
of anchors that share an id the least row (label, then vector) is taken; scores are
exact for whole components whose products stay below 2^53; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.facing import facing_tiles, first_of_each, vector_matrix
from starmart.llm.multi_index import best_of
from starmart.storage import materialize

POSITIVES = NEGATIVES = 5
#: Least score of a negative, in percent of the positive's.
FLOOR = 80
ANCHOR_BLOCK, ROW_BLOCK = 256, 8192


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
    """Levels (from, to, parents, edge lengths) of a tree over ``points``; the root is the first."""
    levels, start = [], 1
    while start < len(points):
        end = min(2 * start, len(points))
        apart = np.linalg.norm(points[start:end, None, :] - points[None, :start, :], axis=2)
        parents = apart.argmin(axis=1)
        levels.append((start, end, parents, apart[np.arange(end - start), parents]))
        start = end
    return levels


def bounded_scores(anchors: np.ndarray, rows: np.ndarray,
                   wanted: Callable[[int, int, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Scores of ``rows`` at ``anchors``, minus infinity where none was needed.

    ``wanted(from, to, low, high)`` tells which rows the anchors of a level still need,
    given the bounds of their scores.
    """
    scores = np.full((len(anchors), len(rows)), -np.inf)
    norms = np.linalg.norm(rows, axis=1) * (1 + 1e-9)
    low = np.empty_like(scores)
    high = np.empty_like(scores)
    low[0] = high[0] = scores[0] = rows @ anchors[0]
    for start, end, parents, edges in spanning_tree(anchors):
        slack = np.outer(edges, norms)
        low[start:end], high[start:end] = low[parents] - slack, high[parents] + slack
        needed = np.flatnonzero(wanted(start, end, low[start:end], high[start:end]).any(axis=0))
        exact = anchors[start:end] @ rows[needed].T
        for bound in (low, high, scores):
            bound[start:end, needed] = exact
    return scores


def _table(out: list[tuple[np.ndarray, ...]], names: tuple[str, ...]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0)] * len(names)
    return pa.table({name: c.astype(np.int64) for name, c in zip(names, columns)})


def _positives(width: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best rows of each anchor in a tile of its own label."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(rows):
            own, ids = anchors["anchor_id"].to_numpy(), rows["vec_id"].to_numpy()

            def wanted(start, end, low, high):
                # One more than k rows, as the anchor itself may be among them.
                surest = np.partition(low, -k - 1, axis=1)[:, -k - 1] if low.shape[1] > k else np.full(len(low), -np.inf)
                return high >= surest[:, None]

            scores = bounded_scores(vector_matrix(anchors["embedding"], width), vector_matrix(rows["embedding"], width), wanted)
            for anchor, row in zip(own, scores):
                some = np.flatnonzero((row > -np.inf) & (ids != anchor))
                best = some[best_of(ids[some], row[some], k)]
                out.append((np.full(len(best), anchor), ids[best], row[best]))
        return _table(out, ("anchor_id", "positive_id", "positive_score"))

    return run


def _negatives(width: int, k: int, floor: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best rows of other labels below each positive of an anchor, in one tile."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(rows):
            ids, labels, own = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), anchors["label"].to_numpy()
            positives = anchors["positive_scores"].to_pylist()
            top, least = (np.array([f(p) for p in positives], float) for f in (max, min))

            def wanted(start, end, low, high):
                return (100 * high >= floor * least[start:end, None]) & (low <= top[start:end, None]) \
                    & (own[start:end, None] != labels)

            scores = bounded_scores(vector_matrix(anchors["embedding"], width), vector_matrix(rows["embedding"], width), wanted)
            for anchor, label, row, found in zip(anchors["anchor_id"].to_numpy(), own, scores, positives):
                for positive in set(found):
                    some = np.flatnonzero((100 * row >= floor * positive) & (row <= positive) & (labels != label))
                    best = some[best_of(ids[some], row[some], k)]
                    out.append((np.full(len(best), anchor), np.full(len(best), positive), ids[best], row[best]))
        return _table(out, ("anchor_id", "positive_score", "negative_id", "negative_score"))

    return run


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   floor: int = FLOOR) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` and ``anchors`` have vec_id, label and an ``embedding`` of whole numbers.
    For each anchor and each of its ``positives`` best rows of its label: the
    ``negatives`` best rows of other labels that score at most as high as the positive
    and at least ``floor`` percent of it. Higher scores come first, ties by smaller id.
    """
    usable = F.col("label").isNotNull() & F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & (
        F.abs(x.cast("double")) < float("inf"))), F.lit(False))
    rows = materialize(vectors.where(usable).select("vec_id", "label", "embedding"), "candidates")
    asked = materialize(anchors.where(usable).groupBy(F.col("vec_id").alias("anchor_id")).agg(
        F.min(F.struct("label", "embedding")).alias("row")).select("anchor_id", "row.*"), "anchors")
    width = rows.select("embedding").union(asked.select("embedding")).agg(F.max(F.size("embedding"))).first()[0] or 0
    best = materialize(first_of_each(facing_tiles(
        asked, rows, ["label"], "anchor_id", "vec_id", _positives(width, positives),
        "anchor_id long, positive_id long, positive_score long", ANCHOR_BLOCK, ROW_BLOCK),
        ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    every = F.lit(0).alias("every")
    windows = asked.join(best.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("positive_scores")), "anchor_id")
    found = facing_tiles(
        windows.select("*", every), rows.select("*", every), ["every"], "anchor_id", "vec_id", _negatives(width, negatives, floor),
        "anchor_id long, positive_score long, negative_id long, negative_score long", ANCHOR_BLOCK, ROW_BLOCK)
    nearest = first_of_each(found, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return best.join(nearest, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
