"""JDBC connectors for the member database and the warehouse database.

A partitioned read splits a subquery into ranges of a numeric column; the
bounds only shape the ranges (rows outside them, and nulls, land in the first
or last range), so nothing is filtered. The overwrite sink takes explicit
column types, because a database's default mapping can truncate long text or
round coordinates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str,
               properties: Mapping[str, str] | None = None) -> DataFrame:
    """A whole table in one partition."""
    return spark.read.format("jdbc").options(url=url, dbtable=table, **(properties or {})).load()


def read_query(spark: SparkSession, url: str, sql: str,
               properties: Mapping[str, str] | None = None) -> DataFrame:
    """The rows of a query run in the database."""
    return spark.read.format("jdbc").options(url=url, query=sql, **(properties or {})).load()


def read_partitioned(spark: SparkSession, url: str, subquery: str, column: str,
                     lower: int, upper: int, partitions: int,
                     properties: Mapping[str, str] | None = None) -> DataFrame:
    """A subquery read in ``partitions`` parallel ranges of ``column``.

    ``subquery`` is a table name or an aliased subquery such as
    ``(SELECT ...) AS src``; the ``query`` option cannot be combined with
    partitioning.
    """
    return (
        spark.read.format("jdbc")
        .options(url=url, dbtable=subquery, **(properties or {}))
        .option("partitionColumn", column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(partitions))
        .load()
    )


def overwrite_table(df: DataFrame, url: str, table: str,
                    properties: Mapping[str, str] | None = None,
                    column_types: Mapping[str, str] | None = None) -> None:
    """Replace ``table`` with the rows of ``df``, creating it with ``column_types``."""
    writer = df.write.format("jdbc").mode("overwrite").options(
        url=url, dbtable=table, **(properties or {})
    )
    if column_types:
        writer = writer.option(
            "createTableColumnTypes", ", ".join(f"{c} {t}" for c, t in column_types.items())
        )
    writer.save()


def column_types(df: DataFrame, text_types: Mapping[str, str]) -> dict[str, str]:
    """Types for creating a table that holds ``df``, in the grammar that Spark parses.

    ``text_types`` has those of the string columns. Floating-point columns keep full precision.
    """
    numbers = {f.name: "DOUBLE" for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    return {c: known for c in df.columns if (known := text_types.get(c) or numbers.get(c))}
