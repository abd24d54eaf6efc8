"""Near-duplicate embeddings by tiled cosine comparison with early stopping.

Vectors with the same label whose cosine reaches a threshold are linked, and links
connect them into groups. All pairs count, so the work is cut into tiles of bounded
size that many tasks share. Within a tile the vectors are rotated to their principal
axes, most variance first. Products are summed over a few leading axes at a time;
what the remaining axes can still add is at most the product of both vectors'
remaining norms, so nearly all pairs are given up after the first axes. Pairs that
stay are decided by the cosine of the original vectors in double precision.

The axes only order the work, any rotation gives the same links. They are fitted to
at most ``AXES_SAMPLE`` vectors of the most frequent length; vectors of other lengths
keep their own axes.

Equal vectors of a label are compared once, whatever their number. A tile reports
per vector how many links it saw and one member of its group, not the pairs.

Defined results for odd input: vectors that are null, empty, zero, hold null or
non-finite components or have no label link with nothing; vectors of different
lengths don't link; rows that repeat a vec_id count as further vectors; an empty table gives
an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tiles import pair_tiles
from starmart.llm.unions import merge_links
from starmart.operators.components import component_members
from starmart.operators.skew import spread_join
from starmart.storage import materialize

THRESHOLD = 0.93
AXES_SAMPLE = 5000
#: Vectors in a block; a tile compares two of them.
BLOCK = 2048
#: Vectors compared with a whole tile at once.
STRIP = 256
#: Axes summed before pairs are given up.
AXES_AT_ONCE = 16


def comparable(vector: Column) -> Column:
    """Whether a cosine with ``vector`` is defined."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthonormal columns, that of the most variance first."""
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]


def linked_pairs(vectors: np.ndarray, axes: np.ndarray, rows: np.ndarray, columns: np.ndarray, threshold: float):
    """Positions (i, j) from ``rows`` x ``columns`` whose cosine is ``threshold`` or more.

    Where rows and columns are the same array, each pair comes once.
    """
    norms = np.linalg.norm(vectors, axis=1)
    turned = (vectors / norms[:, None]) @ axes
    # left[i, d]: norm of vector i over the axes from d on.
    left = np.sqrt(np.cumsum((turned ** 2)[:, ::-1], axis=1)[:, ::-1])
    left = np.concatenate([left, np.zeros((len(left), 1))], axis=1)
    reach, width = threshold - 1e-9, axes.shape[1]
    for k in range(0, len(rows), STRIP):
        strip, first = rows[k:k + STRIP], min(AXES_AT_ONCE, width)
        product = turned[strip, :first] @ turned[columns, :first].T
        near = product + np.outer(left[strip, first], left[columns, first]) >= reach
        if rows is columns:
            near &= columns[None, :] > strip[:, None]
        a, b = np.nonzero(near)
        product, i, j = product[a, b], strip[a], columns[b]
        for d in range(first, width, AXES_AT_ONCE):
            to = min(d + AXES_AT_ONCE, width)
            product = product + np.einsum("ij,ij->i", turned[i, d:to], turned[j, d:to])
            stay = product + left[i, to] * left[j, to] >= reach
            i, j, product = i[stay], j[stay], product[stay]
        sure = np.einsum("ij,ij->i", vectors[i], vectors[j]) / (norms[i] * norms[j]) >= threshold
        yield i[sure], j[sure]


def _link_tile(axes: np.ndarray, threshold: float):
    def run(tile: pa.Table) -> pa.Table:
        vectors = np.stack(tile["embedding"].to_numpy()).astype(np.float64)
        turn = axes if len(axes) == vectors.shape[1] else np.eye(vectors.shape[1])
        rep, copies, side = (tile[c].to_numpy() for c in ("rep", "copies", "side"))
        rows, columns = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        if not len(columns):  # one block with itself
            columns = rows
        root, links = np.arange(len(rep)), np.zeros(len(rep), np.int64)
        for i, j in linked_pairs(vectors, turn, rows, columns, threshold):
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            root = merge_links(root, i, j)
        seen = links > 0
        return pa.table({"rep": rep[seen], "links": links[seen], "other": rep[root[seen]]})

    return run


def embedding_groups(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(vec_id, n_links, component_id) per row of ``vectors`` (vec_id, embedding, label).

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest vec_id reachable over links, the vector's own included.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    usable = rows.where(F.col("label").isNotNull() & comparable(F.col("embedding")))
    width = usable.groupBy(F.size("embedding").alias("width")).agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.desc("n"), "width").first()
    if width is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    sample = usable.where(F.size("embedding") == width["width"]).where(F.rand(0) < AXES_SAMPLE / width["n"]).select("embedding").limit(AXES_SAMPLE).toArrow()
    axes = principal_axes(np.array(sample["embedding"].to_pylist() or np.eye(width["width"]), np.float64))

    length = F.size("embedding").alias("length")
    distinct = materialize(usable.groupBy("label", length, "embedding").agg(
        F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies")), "distinct_vectors")
    tiles = pair_tiles(distinct, ["label", "length"], "rep", BLOCK)
    links = materialize(tiles.groupBy("label", "length", "tile").applyInArrow(
        _link_tile(axes, threshold), "rep long, links long, other long"), "vector_links")
    members = component_members(links, "rep", "other")
    groups = distinct.join(links.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left").join(
        members, F.col("rep") == F.col("node"), "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"))
    return spread_join(rows, groups, ["label", "embedding"], "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def near_duplicate_embeddings(spark, source_dir: str) -> DataFrame:
    """Links, group and fate of every embedding; the smallest vec_id of a group is kept."""
    return embedding_groups(spark.read.parquet(f"{source_dir}/embeddings.parquet")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
