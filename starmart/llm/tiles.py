"""Cutting groups of any size into tiles of bounded size that cover all pairs.

Comparing every pair within a group needs the group in one place. A group with
more than ``block`` rows is dealt into blocks, and each pair of blocks becomes a
tile of its own, so a task never holds more than two blocks of one group and a
large group is compared by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.storage import materialize


def pair_tiles(rows: DataFrame, keys: Sequence[str], item: str, block: int) -> DataFrame:
    """``rows`` with columns ``tile`` and ``side``; a row appears once in each of its tiles.

    Any two rows that are equal in ``keys`` meet in at least one tile: rows of the
    same block in the tile that holds this block alone, rows of different blocks
    in the tile of these two (``side`` 0 and 1).
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    # Few groups are oversized, at most rows / block; the planner sees the
    # written table's size and broadcasts it only if it is small.
    large = materialize(sizes.where(F.col("_n") > block).select(
        *keys, F.ceil(F.col("_n") / block).cast("int").alias("_blocks")), "oversized_groups")
    n = F.coalesce("_blocks", F.lit(1))
    mine = F.pmod(F.xxhash64(item), n).cast("int")
    dealt = rows.join(large, list(keys), "left").withColumn("_block", mine).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), n - 1)))
    return dealt.withColumns({
        "tile": F.least("_block", "_other") * n + F.greatest("_block", "_other"),
        "side": (F.col("_block") > F.col("_other")).cast("int"),
    }).drop("_blocks", "_block", "_other")
