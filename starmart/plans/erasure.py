"""Erasing members who ask for it, from the staged sources and the warehouse.

The staged sources are rewritten without any row that names an erased member, be it as
author, as owner of a friend list or as a friend on someone else's. The warehouse tables
that such rows went into are built again from what remains. Both are published before
old versions go.

Old versions written by the same process are removed at the end. Folders of earlier
processes are never removed here: they are reported, and hold erased rows until an
administrator removes them.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.warehouse import WAREHOUSE_TABLES, replace_tables, table_builders, table_counts, tables_from
from starmart.schemas import SOURCE_TABLES
from starmart.sources.tablestore import TableStore, new_run_id

#: Source columns that hold a member's id.
MEMBER_COLUMNS = {
    "members": ["user_id"],
    "reviews": ["user_id"],
    "elite_years": ["user_id"],
    "friendships": ["user_id", "friend_id"],
    "tips": ["user_id"],
}


def without_members(rows: DataFrame, requests: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` that hold no requested user_id in any of ``columns``; repeats and nulls stay."""
    left = rows
    for column in columns:
        left = left.join(requests.select(F.col("user_id").alias(column)), column, "left_anti")
    return left.select(*rows.columns)


def erase_members(spark: SparkSession, staging_dir: str, warehouse_dir: str, requests: DataFrame,
                  run_id: str | None = None) -> DataFrame:
    """Erase the members of ``requests`` (user_id) from staged sources and warehouse.

    Returns (table_name, rows_before, rows_after) of every table that can name a member
    and every warehouse table.
    """
    run_id = run_id or new_run_id()
    staging, warehouse = TableStore(spark, staging_dir), TableStore(spark, warehouse_dir)
    counts = lambda: {r["table_name"]: r["row_count"] for r in table_counts(staging, MEMBER_COLUMNS).unionByName(
        table_counts(warehouse, WAREHOUSE_TABLES)).collect()}
    before = counts()
    for name, columns in MEMBER_COLUMNS.items():
        staging.write(name, without_members(staging.read(name), requests, columns), run_id)
    staging.publish(run_id, staging.run_of(*(name for name in SOURCE_TABLES if name not in MEMBER_COLUMNS)))
    remaining = SimpleNamespace(**{name: staging.read(name) for name in SOURCE_TABLES})
    replace_tables(warehouse, table_builders(remaining), tables_from(MEMBER_COLUMNS), run_id)
    after = counts()
    for path in staging.remove_replaced() + warehouse.remove_replaced():
        logging.getLogger(__name__).warning("%s is an older copy that may hold erased members; remove it", path)
    return spark.createDataFrame([(name, before[name], after[name]) for name in before],
                                 "table_name string, rows_before bigint, rows_after bigint")
