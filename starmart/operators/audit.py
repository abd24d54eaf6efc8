"""Data-quality audits: missing values, previews, source validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

#: Write every value in full: nulls kept, and timestamps with all their digits.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for float and double columns only (a string 'NaN' is a value)."""
    c = F.col(f"`{name}`")
    cond = c.isNull()
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        cond = cond | F.isnan(c)
    return F.count_if(cond).cast("bigint")


def missing_counts(df: DataFrame) -> DataFrame:
    """One row with the number of missing values of every column, in one pass."""
    return df.agg(*[_missing(df, n).alias(n) for n in df.columns])


def missing_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Missing-value counts of every column as rows (table_name, column_name, missing)."""
    wide = missing_counts(df).withColumn("table_name", F.lit(table_name))
    return wide.unpivot(
        ["table_name"], list(df.columns), "column_name", "missing"
    ).select("table_name", "column_name", F.col("missing").cast("bigint"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a defined order (a distributed top-k, not a full sort)."""
    keys = list(order_by) if order_by else list(df.columns)
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)


def row_digest(df: DataFrame) -> Column:
    """A 128-bit digest (hex MD5) of a row's values, equal exactly for equal rows.

    Values are encoded as one JSON object with nulls kept (so null equals null,
    and NaN, written as "NaN", equals NaN) and timestamps to the microsecond; doubles get ``+ 0.0`` so -0.0 and 0.0
    agree, as they do under ``distinct``. Counting distinct digests shuffles 16
    bytes per row instead of the whole row; two different rows share a digest
    with probability about n^2 / 2^129.
    """
    parts = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = c + F.lit(0.0)
        parts.append(c.alias(field.name))
    return F.md5(F.to_json(F.struct(*parts), JSON_OPTIONS))


def validation_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, distinct rows, distinct and null first-column keys of one table.

    Rows are grouped once by their digest (a map-side combined aggregation that
    carries only the digest and the key), and the key statistics come from that
    smaller grouped table.
    """
    key = df.columns[0]
    grouped = df.select(row_digest(df).alias("_d"), F.col(f"`{key}`").alias("_k")).groupBy(
        "_d", "_k"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.count_distinct("_k").cast("bigint").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("null_keys"),
    )
