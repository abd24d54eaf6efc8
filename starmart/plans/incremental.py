"""Batch-wise maintenance of the quarterly ratings table and the user dimension.

The ratings table stores, per business and quarter, the sum and count of
non-null ratings and the row count, so merging a batch is exact: the mean
always runs over every rating of the quarter, never over batch means, and a
late row simply updates its old quarter. A merge rewrites only the quarters the
batch touches; a batch id that was already merged is skipped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.dates import date_parts, utc_quarter, utc_year
from starmart.plans.reports import ratio
from starmart.sources.keyedtable import KeyedTable

RATING_KEYS = ["business_id", "year", "quarter"]
RATING_STATE_DDL = (
    "business_id string, year int, quarter int, stars_sum bigint, stars_n bigint, review_count bigint"
)
MEMBER_DIM_DDL = "user_id string, name string, member_since date, year int, month int, day int"


def quarter_partials(reviews: DataFrame) -> DataFrame:
    """Per business and UTC quarter: sum and count of ratings, and rows."""
    return reviews.groupBy(
        "business_id", utc_year("date").alias("year"), utc_quarter("date").alias("quarter")
    ).agg(
        F.coalesce(F.sum(F.col("stars").cast("bigint")), F.lit(0)).cast("bigint").alias("stars_sum"),
        F.count("stars").cast("bigint").alias("stars_n"),
        F.count(F.lit(1)).cast("bigint").alias("review_count"),
    )


def ratings_view(state: DataFrame) -> DataFrame:
    """The published ratings: mean rating and row count per business and quarter."""
    return state.select(
        *RATING_KEYS, ratio("stars_sum", "stars_n").alias("stars"), F.col("review_count").cast("bigint")
    )


def ratings_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, RATING_KEYS, StructType.fromDDL(RATING_STATE_DDL))


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def merge_review_batch(table: KeyedTable, batch: DataFrame, batch_id: str) -> bool:
    """Merge a batch of review rows; returns False when ``batch_id`` was merged before."""
    delta = quarter_partials(batch)

    def merged(current: DataFrame) -> DataFrame:
        touched = current.join(delta, _null_safe_keys(current, delta, RATING_KEYS), "left_semi")
        return delta.unionByName(touched).groupBy(*RATING_KEYS).agg(
            F.sum("stars_sum").cast("bigint").alias("stars_sum"),
            F.sum("stars_n").cast("bigint").alias("stars_n"),
            F.sum("review_count").cast("bigint").alias("review_count"),
        )

    return table.upsert(merged, batch_id)


def member_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, ["user_id"], StructType.fromDDL(MEMBER_DIM_DDL))


def merge_member_batch(table: KeyedTable, batch: DataFrame, batch_id: str) -> bool:
    """Upsert members with a name and sign-up date, one row per user_id, by user_id."""
    rows = batch.where(F.col("name").isNotNull() & F.col("member_since").isNotNull()).dropDuplicates(
        ["user_id"]
    ).select("user_id", "name", "member_since", *date_parts("member_since"))
    return table.upsert(rows, batch_id)
