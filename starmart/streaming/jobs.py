"""Streaming versions of the warehouse queries.

Sources are file streams with the declared source schemas (new Parquet files
arriving in a folder, or a single file). Aggregations run in update mode and
upsert only the changed groups into a keyed table, once per micro-batch id, so
a restart from the checkpoint never counts a batch twice. Append-only results
go to a Parquet file sink, whose own log gives exactly-once output. Queries
without a lateness limit keep every group in state: no row is ever dropped for
arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.columns import rating_flags, true_visit_count
from starmart.functions.dates import utc_date
from starmart.plans.incremental import quarter_partials, ratings_table, ratings_view
from starmart.plans.reports import ratio
from starmart.plans.sentiment import label_of, lexicon_scorer
from starmart.schemas import source_schema
from starmart.sources.keyedtable import KeyedTable

# None: each micro-batch takes every file that has arrived since the last one.
DEFAULT_FILES_PER_TRIGGER: int | None = None


def source_stream(spark: SparkSession, table: str, path: str,
                  files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """A stream of a source table's Parquet files arriving under ``path``.

    ``path`` is a folder that new files land in, or a single file (read as a
    one-file stream, with its folder as the base path).
    """
    reader = spark.readStream.schema(source_schema(table))
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        # A one-element glob keeps the file stream from taking the file as its base folder.
        folder, name = path.rsplit("/", 1)
        reader = reader.option("basePath", folder)
        path = f"{folder}/{{{name}}}"
    return reader.parquet(path)


def _run_upserts(agg: DataFrame, table: KeyedTable, checkpoint: str) -> None:
    def upsert(batch: DataFrame, epoch: int) -> None:
        table.upsert(batch, f"epoch-{epoch}")

    query = (
        agg.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _run_append(df: DataFrame, output: str, checkpoint: str) -> None:
    query = (
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def business_quarter_ratings(spark: SparkSession, source: str, output: str, checkpoint: str,
                             files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Quarterly business ratings kept current over the review stream."""
    reviews = source_stream(spark, "reviews", source, files_per_trigger)
    table = ratings_table(spark, output)
    _run_upserts(quarter_partials(reviews), table, checkpoint)
    return ratings_view(table.read())


def review_dedup(spark: SparkSession, source: str, output: str, checkpoint: str,
                 files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Each review id passed on once, with the first copy to arrive."""
    reviews = source_stream(spark, "reviews", source, files_per_trigger)
    first = reviews.dropDuplicates(["review_id"]).select(
        "review_id", "user_id", "business_id", "stars", "date"
    )
    _run_append(first, output, checkpoint)
    return spark.read.parquet(output)


DAILY_DDL = "day date, reviews bigint, stars_sum bigint, stars_n bigint"


def daily_review_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                        files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Reviews and mean rating per UTC day; late rows update their old day."""
    reviews = source_stream(spark, "reviews", source, files_per_trigger)
    agg = reviews.where(F.col("date").isNotNull()).groupBy(utc_date("date").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.coalesce(F.sum(F.col("stars").cast("bigint")), F.lit(0)).cast("bigint").alias("stars_sum"),
        F.count("stars").cast("bigint").alias("stars_n"),
    )
    table = KeyedTable(spark, output, ["day"], StructType.fromDDL(DAILY_DDL))
    _run_upserts(agg, table, checkpoint)
    return table.read().select("day", "reviews", ratio("stars_sum", "stars_n").alias("avg_stars"))


def daily_review_counts_watermarked(spark: SparkSession, source: str, output: str,
                                   checkpoint: str, lateness: str = "3 days",
                                   files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Daily counts with a lateness limit: a day is final once the watermark passes
    it, and rows arriving later than ``lateness`` behind the newest date are dropped.
    State stays bounded by the days inside the limit."""
    reviews = source_stream(spark, "reviews", source, files_per_trigger)
    days = reviews.where(F.col("date").isNotNull()).withWatermark("date", lateness).groupBy(
        F.window("date", "1 day")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg("stars").cast("double").alias("avg_stars"),
    ).select(utc_date(F.col("window.start")).alias("day"), "reviews", "avg_stars")
    _run_append(days, output, checkpoint)
    return spark.read.parquet(output)


VISITS_DDL = "business_id string, visits bigint"


def checkin_visit_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                         files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Real visits per business kept current over the check-in stream."""
    checkins = source_stream(spark, "checkins", source, files_per_trigger)
    agg = checkins.groupBy("business_id").agg(F.sum(true_visit_count("date")).cast("bigint").alias("visits"))
    table = KeyedTable(spark, output, ["business_id"], StructType.fromDDL(VISITS_DDL))
    _run_upserts(agg, table, checkpoint)
    return table.read()


USER_COUNTS_DDL = (
    "user_id string, reviews bigint, pos_rating bigint, neg_rating bigint, neut_rating bigint, "
    "last_review timestamp"
)


def user_review_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                       files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Per author: reviews, polarity counts and latest review time."""
    reviews = source_stream(spark, "reviews", source, files_per_trigger)
    agg = reviews.select("user_id", "date", *rating_flags("stars")).groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.sum("pos").cast("bigint").alias("pos_rating"),
        F.sum("neg").cast("bigint").alias("neg_rating"),
        F.sum("neut").cast("bigint").alias("neut_rating"),
        F.max("date").alias("last_review"),
    )
    table = KeyedTable(spark, output, ["user_id"], StructType.fromDDL(USER_COUNTS_DDL))
    _run_upserts(agg, table, checkpoint)
    return table.read()


def tip_sentiment(spark: SparkSession, source: str, lexicon: DataFrame, output: str,
                  checkpoint: str, files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Lexicon scores of tips as they arrive; a repeated tip adds no row."""
    scorer = lexicon_scorer(lexicon)
    tips = source_stream(spark, "tips", source, files_per_trigger).dropDuplicates(["tip_id"])
    scored = tips.select("tip_id", scorer("text").alias("score"))
    _run_append(scored.select("tip_id", F.col("score").cast("int"), label_of(F.col("score")).alias("label")),
                output, checkpoint)
    return spark.read.parquet(output)


__all__ = [
    "business_quarter_ratings", "review_dedup", "daily_review_counts",
    "daily_review_counts_watermarked", "checkin_visit_counts", "user_review_counts",
    "tip_sentiment",
]
