"""Extraction: land every source, with its declared schema, in staging storage,
and the review extract with derived calendar parts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import utc_quarter, utc_year
from starmart.plans.warehouse import table_counts
from starmart.schemas import SOURCE_TABLES
from starmart.sources import jdbc
from starmart.sources.tables import Sources
from starmart.sources.tablestore import TableStore, new_run_id

REVIEW_RANGES = 10
SPARK_PARTITION_BOUNDS = (0, 99)


def stage_sources(spark: SparkSession, source_dir: str, target_dir: str,
                  run_id: str | None = None) -> DataFrame:
    """Copy every source into staging, failing on any schema difference.

    Returns (table_name, row_count) as read back from staging.
    """
    run_id = run_id or new_run_id()
    store = TableStore(spark, target_dir)
    for name, df in Sources(spark, source_dir).all().items():
        store.write(name, df, run_id)
    store.publish(run_id)
    return table_counts(store, SOURCE_TABLES, run_id)


def review_extract(reviews: DataFrame) -> DataFrame:
    """Reviews with the UTC year and quarter of their date; every row kept."""
    return reviews.select(
        "business_id", "user_id",
        utc_year("date").alias("year"), utc_quarter("date").alias("quarter"),
        "stars", "spark_partition",
    )


def review_extract_jdbc(spark: SparkSession, url: str, table: str = "review",
                        properties: Mapping[str, str] | None = None,
                        partitions: int = REVIEW_RANGES,
                        bounds: tuple[int, int] = SPARK_PARTITION_BOUNDS) -> DataFrame:
    """The review extract read from the member database in parallel ranges of
    ``spark_partition``; the bounds shape the ranges and filter nothing."""
    subquery = (
        f"(SELECT business_id, user_id, date, stars, spark_partition FROM {table}) AS src"
    )
    raw = jdbc.read_partitioned(spark, url, subquery, "spark_partition", bounds[0], bounds[1],
                                partitions, properties)
    return review_extract(raw.withColumn("date", F.col("date").cast("timestamp")))
