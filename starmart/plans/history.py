"""The history of the business dimension, kept as full dumps arrive.

A version of a business is valid from the day of the dump that first had it until
the day of the first dump without it, be it changed or missing. Each dump gives a new
state of the history table, published at once, and a dump that isn't newer than the
latest one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.audit import row_digest
from starmart.sources.tablestore import TableStore

HISTORY_TABLE = "business_history"


def apply_dump(spark: SparkSession, target_dir: str, day: str, dump: DataFrame) -> DataFrame:
    """The history in ``target_dir`` after the dump of ``day`` (yyyy-MM-dd).

    Has the columns of businesses, a digest of them, valid_from and valid_to (null for
    versions that are still valid). Rows of the dump with the same business_id are copies.
    """
    store, today = TableStore(spark, target_dir), F.lit(day).cast("date")
    latest = store.current_run()
    if latest is not None and latest >= day:
        return store.read(HISTORY_TABLE)
    arrived = dump.dropDuplicates(["business_id"])
    arrived = arrived.withColumn("digest", row_digest(arrived)).withColumns({"valid_from": today, "valid_to": F.lit(None).cast("date")})
    if latest is None:
        after = arrived
    else:
        before, versions = store.read(HISTORY_TABLE), ["business_id", "digest"]
        valid = before.where(F.col("valid_to").isNull())
        seen = arrived.select(*versions, F.lit(True).alias("seen"))
        ended = F.when(F.col("valid_to").isNull() & F.col("seen").isNull(), today).otherwise(F.col("valid_to"))
        after = before.join(seen, versions, "left").withColumn("valid_to", ended).select(*before.columns).unionByName(
            arrived.join(valid.select(*versions), versions, "left_anti").select(*before.columns))
    store.write(HISTORY_TABLE, after, day)
    store.publish(day)
    return store.read(HISTORY_TABLE)
