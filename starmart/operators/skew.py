"""Joins in which no key's rows meet in one task, and finding the keys that would.

A key that holds a large share of the rows makes one task of an ordinary shuffle
join do that share of the work. ``spread_join`` deals every key's rows over
sub-keys instead. ``hot_keys`` names the keys that hold more rows than an average
shuffle partition; there are at most as many as partitions. ``DealtRows`` keeps rows
that an iteration joins again and again, dealt once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.storage import materialize


def hot_keys(df: DataFrame, key: str, partitions: int | None = None) -> list:
    """Values of ``key`` holding more than 1 / ``partitions`` of the non-null rows.

    One job: the largest ``partitions`` counts and the total come back
    together (both read the same per-key counts), and the threshold is applied
    to that handful of rows.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    key_type = df.schema[key].dataType
    top = counts.orderBy(F.desc("_n")).limit(parts).select(
        F.lit(False).alias("_total"), F.col(key).alias("_k"), "_n"
    )
    total = counts.agg(F.sum("_n").alias("_n")).select(
        F.lit(True).alias("_total"), F.lit(None).cast(key_type).alias("_k"), "_n"
    )
    rows = top.unionByName(total).collect()
    grand = next((r["_n"] for r in rows if r["_total"]), None)
    if not grand:
        return []
    return [r["_k"] for r in rows if not r["_total"] and r["_n"] > grand / parts]


#: Least number of sub-keys over which the rows of one key are dealt.
SPREAD = 64


def sub_keys(spark: SparkSession) -> int:
    """Sub-keys for joins of this session: more on clusters whose shuffles are set up for more data.

    A quarter of the shuffle partitions lets a key that holds most rows use a large part
    of the cluster, and still copies lookup rows to few of them.
    """
    return max(SPREAD, int(spark.conf.get("spark.sql.shuffle.partitions")) // 4)


def spread_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str | Column,
                how: str = "inner", keys_from: DataFrame | None = None) -> DataFrame:
    """``rows.join(lookup, keys, how)`` in which no key's rows meet in one task.

    Each row gets a sub-key from a hash of ``spread_by`` (a column that differs
    within a key), and the lookup rows are copied only to the (key, sub-key)
    combinations that occur, at most ``sub_keys`` per key. A key holding a third of
    all rows is thus joined by that many tasks, and keys with a single row cost
    one lookup row each. ``how`` is inner or left; rows with a null key match
    nothing. The keys that occur are read from ``keys_from``, a cheaper source of the
    same keys and ``spread_by`` values, if given.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how}")
    sub = F.pmod(F.xxhash64(spread_by), F.lit(sub_keys(rows.sparkSession))).alias("_sub")
    dealt = rows.select("*", sub)
    occurring = (rows if keys_from is None else keys_from).select(*keys, sub).distinct()
    present = occurring.join(lookup, list(keys))
    return dealt.join(present, [*keys, "_sub"], how).drop("_sub")


#: Rows of one key that stay together in ``DealtRows``.
CROWD = 50_000


class DealtRows:
    """Rows kept by ``key``, so that each join with a changing lookup moves only the lookup rows.

    The rows of a key with more than ``crowd`` are dealt over several shares by a hash of
    ``spread_by``, and its lookup rows are copied to each share. ``rows`` should be a
    written table; those without a key are left out.
    """

    def __init__(self, rows: DataFrame, key: str, spread_by: str, crowd: int = CROWD):
        self.key = key
        rows = rows.where(F.col(key).isNotNull())
        self.crowded = materialize(rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / crowd).cast("int").alias("_shares")).where(
            F.col("_shares") > 1), "crowded_keys")
        share = F.pmod(F.xxhash64(spread_by), F.coalesce("_shares", F.lit(1))).cast("int").alias("_share")
        parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Persisted, because a cached table keeps its partitioning, which a written one loses.
        self.rows = rows.join(self.crowded, key, "left").select(*rows.columns, share).repartition(parts, key, "_share").persist()

    def join(self, lookup: DataFrame) -> DataFrame:
        """The rows with the columns of their key's rows in ``lookup``."""
        shares = F.explode(F.sequence(F.lit(0), F.coalesce("_shares", F.lit(1)) - 1)).alias("_share")
        copies = lookup.join(self.crowded, self.key, "left").select(*lookup.columns, shares)
        return self.rows.join(copies, [self.key, "_share"]).drop("_share")

    def release(self) -> None:
        """Free the memory that the rows take."""
        self.rows.unpersist()
