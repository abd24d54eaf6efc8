"""Bringing every query together with every row that it may match, in tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def facing_tiles(queries: DataFrame, rows: DataFrame, keys: Sequence[str], query_id: str, row_id: str,
                 match: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
                 query_block: int, row_block: int) -> DataFrame:
    """The results of ``match`` over tiles in which each query meets each row of equal ``keys`` once.

    Both sides of a key are dealt into blocks by their ids, and each pair of blocks is a
    tile of its own. A key that holds most of the rows is thus shared by many tasks.
    """
    keys = list(keys)
    sizes = queries.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / query_block).cast("int").alias("_across")).join(
        rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / row_block).cast("int").alias("_down")), keys)

    def dealt(side: DataFrame, item: str, mine: str, others: str, tile) -> DataFrame:
        own = F.pmod(F.xxhash64(item), mine).cast("int")
        return side.join(sizes, keys).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col(others) - 1))).withColumn(
            "_tile", tile(own, F.col("_other"))).drop("_across", "_down", "_other")

    left = dealt(queries, query_id, "_across", "_down", lambda own, other: own * F.col("_down") + other)
    right = dealt(rows, row_id, "_down", "_across", lambda own, other: other * F.col("_down") + own)
    return left.groupBy(*keys, "_tile").cogroup(right.groupBy(*keys, "_tile")).applyInArrow(match, schema)


def vector_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix, shorter ones filled up with zeros."""
    lengths = np.asarray(column.combine_chunks().value_lengths(), np.int64)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = np.asarray(column.combine_chunks().flatten(), np.float64)
    return out


def first_of_each(found: DataFrame, keys: Sequence[str], score: str, item: str, k: int) -> DataFrame:
    """The ``k`` rows of the highest ``score`` per ``keys``, ties by smaller ``item``, numbered by ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), item)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
