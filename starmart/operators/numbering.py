"""Numbers for rows and for texts, without sending every row, or any hot group, to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.storage import ensure_checkpoint_dir

_POSITION_BITS = 33


def ordered_row_number(df: DataFrame, order_by: Sequence[Column], name: str = "row_number",
                       partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order_by`` order.

    Rows are range-partitioned on the full ordering (so a crowded value of the
    first column is split by the next ones), sorted within each partition and
    tagged with their partition and position; the tagged rows are checkpointed
    once, so counts and positions come from the same materialised data. Each
    partition's offset is a running sum over the table of partition sizes,
    which has one row per partition.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    mid = F.monotonically_increasing_id()
    tagged = (
        df.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mid", mid)
        .select(
            *df.columns,
            F.shiftright("_mid", _POSITION_BITS).alias("_part"),
            (F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)) + 1).alias("_pos"),
        )
        .checkpoint()
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    joined = tagged.join(offsets, "_part")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_pos")).cast("bigint").alias(name))


def text_codes(texts: DataFrame, bits: int = 64) -> Callable[[str], Column]:
    """A function of a column's name that gives each of the distinct ``texts`` a number of its own.

    The numbers are hashes of ``bits`` bits, which take a third of the room of a long id and
    need no join. If two texts share one, all are hashed anew. Null stays null.
    """
    def code(column: str, seed: int) -> Column:
        return F.when(F.col(column).isNotNull(), F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(column)), 64 - bits))

    for seed in count():
        codes = texts.dropna().select(code(texts.columns[0], seed).alias("code"))
        if codes.groupBy("code").count().where("count > 1").isEmpty():
            return lambda column, seed=seed: code(column, seed)
