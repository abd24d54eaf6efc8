"""Source validation, missing-value audits, orphan checks, deduplication and
review quarantine."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.audit import missing_profile, union_all, validation_counts
from starmart.operators.skew import spread_join
from starmart.plans.user_mart import user_review_totals
from starmart.storage import materialize

REVIEW_COLUMNS = [
    "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date",
    "spark_partition",
]

# (table, column, target table, target column) of every member or business reference.
REFERENCES = [
    ("reviews", "user_id", "members", "user_id"),
    ("tips", "user_id", "members", "user_id"),
    ("elite_years", "user_id", "members", "user_id"),
    ("friendships", "user_id", "members", "user_id"),
    ("friendships", "friend_id", "members", "user_id"),
    ("reviews", "business_id", "businesses", "business_id"),
    ("tips", "business_id", "businesses", "business_id"),
    ("checkins", "business_id", "businesses", "business_id"),
]


def missing_value_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing values of every column of every table, one aggregation pass per table."""
    return union_all([missing_profile(df, name) for name, df in tables.items()])


def source_validation_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts, exact repeats and first-column key statistics per table."""
    return union_all([validation_counts(df, name) for name, df in tables.items()])


def orphan_count(source: DataFrame, column: str, target: DataFrame, target_column: str,
                 table_name: str) -> DataFrame:
    """Rows with a non-null reference and those matching no target value.

    References are counted per distinct value first, so hot values (a heavy
    business or author) become one row before the lookup join.
    """
    values = source.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    known = target.select(F.col(target_column).alias("_v")).distinct().withColumn("_hit", F.lit(1))
    joined = values.join(known, "_v", "left")
    return joined.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("ref_rows"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("orphan_rows"),
    )


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan counts of every member and business reference."""
    return union_all([
        orphan_count(tables[t], c, tables[tt], tc, t) for t, c, tt, tc in REFERENCES
    ])


def review_failures(reviews: DataFrame, members: DataFrame, businesses: DataFrame) -> DataFrame:
    """Every review row with ``reasons``: the validation rules it fails (empty if clean).

    The lookups are left joins to the distinct member and business ids, with each
    author's and business's reviews spread over several tasks (one business has a
    tenth of them all).
    """
    users = members.select("user_id").distinct().withColumn("_user", F.lit(True))
    firms = businesses.select("business_id").distinct().withColumn("_firm", F.lit(True))
    with_users = spread_join(reviews, users, ["user_id"], "review_id", "left")
    tagged = spread_join(with_users, firms, ["business_id"], "review_id", "left", keys_from=reviews)
    stars = F.col("stars")
    checks = [
        (stars.isNull(), "stars_missing"),
        (stars.isNotNull() & ~stars.between(1, 5), "stars_out_of_range"),
        (F.col("date").isNull(), "date_missing"),
        (F.col("_user").isNull(), "unknown_user"),
        (F.col("_firm").isNull(), "unknown_business"),
    ]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(r)) for c, r in checks]))
    return tagged.select(*REVIEW_COLUMNS, reasons.alias("reasons"))


def write_checked_reviews(failures: DataFrame, target_dir: str) -> dict[str, str]:
    """Write every checked review once, partitioned by status.

    The ``status=clean`` partition is the clean table (review columns only in
    use) and ``status=quarantined`` the quarantine table (rows with their
    ``reasons``), so each row is written exactly once. Returns both paths.
    """
    status = F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantined"))
    failures.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(
        target_dir
    )
    return {"clean": f"{target_dir}/status=clean", "quarantine": f"{target_dir}/status=quarantined"}


def quarantine_reasons(quarantined: DataFrame) -> DataFrame:
    """One row per failing review row and reason."""
    return quarantined.select("review_id", F.explode("reasons").alias("reason"))


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews without exact repeated rows; edits of a review stay separate."""
    return reviews.distinct()


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """The copy of each review_id with the latest non-null date.

    ``max`` over a struct led by the date combines copies before the shuffle; a
    null date sorts lowest.
    """
    others = [c for c in REVIEW_COLUMNS if c not in ("review_id", "date")]
    latest = reviews.groupBy("review_id").agg(F.max(F.struct("date", *others)).alias("_r"))
    return latest.select("review_id", *[F.col(f"_r.{c}").alias(c) for c in REVIEW_COLUMNS[1:]])


#: (table, column, table with the column as its key) within the warehouse.
MART_REFERENCES = [
    ("dim_user", "since_id", "dim_since"),
    ("fact_user", "since_id", "dim_since"),
    ("fact_user", "user_id", "dim_user"),
    ("fact_business", "quarter_id", "dim_quarter"),
    ("fact_business", "zone_id", "dim_zone"),
    ("fact_business", "business_id", "dim_business"),
    ("bridge_category", "business_id", "dim_business"),
    ("bridge_category", "category_id", "dim_category"),
]
#: Keys that the warehouse makes itself: they must be unique and always match.
OWN_KEYS = ("since_id", "quarter_id", "zone_id")


def key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per reference between warehouse tables: its rows, those without a match, and repeated target keys.

    Both sides are counted per value before they meet, so frequent values are one row.
    """
    def report(table: str, column: str, target: str) -> DataFrame:
        counts = lambda df, name: df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(name))
        both = counts(tables[table], "refs").join(counts(tables[target], "keys"), column, "full")
        total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
        return both.agg(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(target).alias("target_table"),
            total("refs").alias("ref_rows"), total(F.when(F.col("keys").isNull(), F.col("refs"))).alias("unmatched_rows"),
            F.count_if(F.col("keys") > 1).cast("bigint").alias("repeated_keys"))

    return union_all([report(*reference) for reference in MART_REFERENCES])


def checked_key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The key report; raises ValueError if one of the warehouse's own keys repeats or finds no match."""
    report = materialize(key_report(tables), "key_report")
    broken = report.where(F.col("column_name").isin(*OWN_KEYS) & (F.col("unmatched_rows") + F.col("repeated_keys") > 0))
    if rows := broken.collect():
        raise ValueError(f"broken warehouse keys: {', '.join(f'{r.table_name}.{r.column_name}' for r in rows)}")
    return report


def review_rating_history(reviews: DataFrame) -> DataFrame:
    """One row per version of a review: its rating, and the dates from and until which it held.

    Rows that agree in review_id, date and stars are one version; rows without a date
    are left out.
    """
    versions = reviews.where(F.col("date").isNotNull()).select("review_id", "date", "stars").distinct()
    by_date = Window.partitionBy("review_id").orderBy("date", F.asc_nulls_first("stars"))
    return versions.select(
        "review_id", F.row_number().over(by_date).alias("version"), "stars",
        F.col("date").alias("valid_from"), F.lead("date").over(by_date).alias("valid_to"))


def review_losses(reviews: DataFrame, members: DataFrame, elite_years: DataFrame, businesses: DataFrame) -> DataFrame:
    """(table_name, outcome, reviews): how many review rows reach each fact table, and what stops the others.

    Outcomes are decided per author and per business, not per review.
    """
    def known(df: DataFrame, key: str, *flags: Column) -> DataFrame:
        return df.groupBy(key).agg(F.lit(True).alias("known"), *flags)

    def outcomes(table: str, decided: DataFrame, names: list[str]) -> DataFrame:
        counts = decided.agg(*[F.coalesce(F.sum(F.when(F.col("outcome") == n, F.col("n"))), F.lit(0)).cast("bigint").alias(n) for n in names])
        return counts.select(F.lit(table).alias("table_name"), F.explode(F.array(*[
            F.struct(F.lit(n).alias("outcome"), F.col(n).alias("reviews")) for n in names])).alias("o")).select("table_name", "o.*")

    named = F.coalesce(F.max(F.col("name").isNotNull() & F.col("member_since").isNotNull()), F.lit(False)).alias("named")
    authors = user_review_totals(reviews, elite_years).join(known(members, "user_id", named), "user_id", "left")
    rated = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n")).join(known(businesses, "business_id"), "business_id", "left")
    return outcomes("fact_user", authors.withColumn("outcome", F.when(F.col("known").isNull(), "unknown_user").when(
        ~F.col("named"), "not_in_dim_user").when(F.col("elite_years") == 0, "no_elite_review").otherwise("loaded")),
        ["unknown_user", "not_in_dim_user", "no_elite_review", "loaded"]).unionByName(
        outcomes("fact_business", rated.withColumn("outcome", F.when(F.col("known").isNull(), "unknown_business").otherwise("loaded")),
                 ["unknown_business", "loaded"]))
