"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut into two halves, and each half is assigned to the nearest of a few
centroids of its own. A pair of centroids is a cell, so two short lists of centroids
make a fine grid. A query takes the cells in the order of their summed nearness, which
a heap yields without sorting the grid (Babenko and Lempitsky, "The Inverted
Multi-Index", 2012), until it has passed a share of all vectors. The vectors of these
cells are ranked by their true inner product in double precision.

The centroids are fitted to at most ``SAMPLE`` vectors. The share is read off the same
sample: the smallest with which ``FOUND`` of the sample's true neighbours are met. Data
with clear clusters need a small share, data without any a large one. All vectors are
indexed and can be found.

A row of the grid, the cells of one first half, is what tasks work on. A query goes
only to rows in which it takes a cell.

Defined results for odd input: vectors that are null, empty, zero or hold null or
non-finite components take no part; shorter vectors count as filled up with zeros; of
queries that share a vec_id the least vector is searched; rows that repeat a vec_id are
found each, but never by the query of that id; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.embeddings import comparable
from starmart.llm.facing import facing_tiles, first_of_each, vector_matrix
from starmart.storage import materialize

NEIGHBOURS = 20
SAMPLE = 10_000
FOUND = 0.97
#: Vectors per cell aimed at, and the most centroids of a half.
CELL, CENTROIDS = 64, 256
QUERY_BLOCK, ROW_BLOCK = 2048, 16_384
#: Queries ranked at once within a tile.
STRIP = 128
_ROUNDS = 12


def fitted_centroids(points: np.ndarray, k: int) -> np.ndarray:
    """``k`` centroids of ``points`` by Lloyd's algorithm."""
    centroids = points[np.random.default_rng(0).permutation(len(points))[:k]]
    for _ in range(_ROUNDS):
        nearest = nearest_centroid(points, centroids)
        sums, sizes = np.zeros_like(centroids), np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, points)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids ** 2).sum(1) - 2 * points @ centroids.T, axis=1)


def last_cell(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: float) -> float:
    """Summed nearness of the cell with which a query has passed ``enough`` vectors.

    ``first`` and ``second`` are the query's products with the centroids of each half,
    ``sizes`` has the number of vectors per cell.
    """
    rows, columns, passed = np.argsort(-first), np.argsort(-second), 0
    heap, reach = [(-first[rows[0]] - second[columns[0]], 0, 0)], 0.0
    while heap and passed < enough:
        reach, i, j = heapq.heappop(heap)
        passed += sizes[rows[i], columns[j]]
        if j + 1 < len(columns):
            heapq.heappush(heap, (-first[rows[i]] - second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (-first[rows[i + 1]] - second[columns[0]], i + 1, 0))
    return -reach if passed >= enough else -np.inf


class Index:
    """Centroids of both halves, the share of vectors to pass, and the vectors per cell."""

    def __init__(self, sample: np.ndarray, rows: int, k: int):
        self.half, n = sample.shape[1] // 2, len(sample)
        size = int(np.clip(round((rows / CELL) ** .5), 1, min(CENTROIDS, n)))
        self.first = fitted_centroids(sample[:, :self.half], size)
        self.second = fitted_centroids(sample[:, self.half:], size)
        self.share, self.sizes = self._share(sample, max(1, -(-k * n // rows))), None

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return nearest_centroid(vectors[:, :self.half], self.first), nearest_centroid(vectors[:, self.half:], self.second)

    def _share(self, sample: np.ndarray, k: int) -> float:
        """Share of ``sample`` to pass until ``FOUND`` of its vectors' ``k`` nearest are met."""
        some = np.arange(min(len(sample), 400))
        products = sample[some] @ sample.T
        products[some, some] = -np.inf
        nearest = np.argsort(-products, axis=1)[:, :k]
        i, j = self.cells(sample)
        near = (sample[some, :self.half] @ self.first.T)[:, i] + (sample[some, self.half:] @ self.second.T)[:, j]
        passed = [(row >= row[best][:, None]).mean(axis=1) for row, best in zip(near, nearest)]
        return float(np.quantile(passed, FOUND))


def _assign(index: Index, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = index.cells(vector_matrix(pa.chunked_array([batch["embedding"]]), width))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], pa.array(first, pa.int32()),
                                              pa.array(second, pa.int32())], ["vec_id", "embedding", "first", "second"])

    return run


def _visits(index: Index, width: int, rows: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per query and row of the grid in which it takes cells: the least nearness of the second half."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = vector_matrix(pa.chunked_array([batch["embedding"]]), width)
            first, second = vectors[:, :index.half] @ index.first.T, vectors[:, index.half:] @ index.second.T
            enough = max(index.share * rows, k + 1)
            reach = np.array([last_cell(a, b, index.sizes, enough) for a, b in zip(first, second)])
            least = reach[:, None] - first - 1e-9
            query, row = np.nonzero(second.max(axis=1)[:, None] >= least)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(query)), batch["embedding"].take(pa.array(query)), pa.array(row, pa.int32()),
                 pa.array(least[query, row])], ["query_id", "embedding", "first", "least"])

    return run


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties by smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def _rank(index: Index, width: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(queries) and len(rows):
            wanted, found = vector_matrix(queries["embedding"], width), vector_matrix(rows["embedding"], width)
            asked, ids, second = queries["query_id"].to_numpy(), rows["vec_id"].to_numpy(), rows["second"].to_numpy()
            taken = wanted[:, index.half:] @ index.second.T >= queries["least"].to_numpy()[:, None]
            for at in range(0, len(wanted), STRIP):
                products = wanted[at:at + STRIP] @ found.T
                products[~taken[at:at + STRIP, second] | (asked[at:at + STRIP, None] == ids)] = -np.inf
                for query, near in enumerate(products, at):
                    # Equal vectors may differ in the last bit here; their sums below don't.
                    least = np.partition(near, -k)[-k] if len(near) > k else -np.inf
                    some = np.flatnonzero((near >= least - 1e-9) & (near > -np.inf))
                    scores = (found[some] * wanted[query]).sum(axis=1)
                    best = best_of(ids[some], scores, k)
                    out.append((np.full(len(best), asked[query]), ids[some][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, t) for t in (np.int64, np.int64, float)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` found nearest to each of ``queries``.

    Both have vec_id and embedding. Nearness is the inner product.
    """
    schema = "query_id long, vec_id long, score double"
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(comparable(F.col("embedding")))
    size = usable.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("embedding")).alias("width")).first()
    if not size["rows"]:
        return vectors.sparkSession.createDataFrame([], schema).select(
            "query_id", F.lit(0).alias("rank"), "vec_id", "score")
    rows, width = size["rows"], size["width"]
    sample = usable.where(F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(rows)) < SAMPLE).limit(SAMPLE)
    points = vector_matrix(sample.select("embedding").toArrow()["embedding"], width)
    index = Index(points if len(points) else np.zeros((1, width)), rows, k)
    element = usable.schema["embedding"].dataType.simpleString()
    placed = materialize(usable.mapInArrow(
        _assign(index, width), f"vec_id long, embedding {element}, first int, second int"), "placed_vectors")
    index.sizes = np.zeros((len(index.first), len(index.second)))
    for cell in placed.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")).collect():
        index.sizes[cell["first"], cell["second"]] = cell["n"]
    asked = queries.where(comparable(F.col("embedding"))).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding"))
    visits = asked.mapInArrow(_visits(index, width, rows, k), f"query_id long, embedding {element}, first int, least double")
    found = facing_tiles(visits, placed, ["first"], "query_id", "vec_id", _rank(index, width, k), schema, QUERY_BLOCK, ROW_BLOCK)
    return first_of_each(found, ["query_id"], "score", "vec_id", k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth one, searched among all."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
