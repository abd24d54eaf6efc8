"""A table kept current by key-wise upserts arriving in batches.

Each merged batch is written once, as a delta folder named by its merge
sequence number and its batch id; Spark's committer marks it complete with
``_SUCCESS``. The table's current content is, per key, the row of the latest
complete delta that holds the key. So:

* a batch id that is already merged is skipped: re-merging is a no-op, also
  after a crash and restart;
* a half-written delta has no ``_SUCCESS`` and is ignored, then rewritten;
* an upsert writes only the rows of the affected keys.

Every ``snapshot_every`` merges the current content is written once more as a
snapshot; reads start from the newest snapshot, so they scan one snapshot and
a bounded number of deltas, in a single file scan folded by one ``max_by``
aggregation per key (combined map-side).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_ENTRY = re.compile(r"^seq=(\d+)-(batch|snapshot)=(.+)$")
SEQ = "_seq"


class KeyedTable:
    """Upserts by ``keys`` into versioned Parquet deltas below ``root``."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: StructType,
                 snapshot_every: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.snapshot_every = snapshot_every
        self._stored = StructType(list(schema.fields) + [StructField(SEQ, LongType())])
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _listing(self) -> list[tuple[int, str, str, str]]:
        """(sequence, kind, name, path) of every delta and snapshot, complete or not, in order."""
        base = self._path(self.root)
        found = self._fs.listStatus(base) if self._fs.exists(base) else []
        names = ((_ENTRY.match(f.getPath().getName()), f.getPath().toString()) for f in found)
        return sorted((int(m[1]), m[2], m[3], path) for m, path in names if m)

    def _complete(self, path: str) -> bool:
        return self._fs.exists(self._path(f"{path}/_SUCCESS"))

    def _live(self, listing: list[tuple[int, str, str, str]]) -> list[tuple[int, str, str, str]]:
        """The newest complete snapshot and the complete deltas after it, newest first.

        Looks no further back, so the work doesn't grow with the table's history.
        """
        live = []
        for entry in sorted(listing, key=lambda e: (e[0], e[1] == "snapshot"), reverse=True):
            if self._complete(entry[3]):
                live.append(entry)
                if entry[1] == "snapshot":
                    break
        return live

    def _merged(self, listing: list[tuple[int, str, str, str]], batch_id: str) -> bool:
        return any(kind == "batch" and name == batch_id and self._complete(path) for _, kind, name, path in listing)

    def contains(self, batch_id: str) -> bool:
        return self._merged(self._listing(), batch_id)

    def upsert(self, rows: DataFrame | Callable[[DataFrame], DataFrame], batch_id: str) -> bool:
        """Merge ``rows`` (at most one per key) as batch ``batch_id``; False if already merged.

        ``rows`` may be a function that makes them from the table's current content.
        """
        listing = self._listing()
        if self._merged(listing, batch_id):
            return False
        live = self._live(listing)
        if callable(rows):
            rows = rows(self._read(live))
        seq = live[0][0] + 1 if live else 1
        written = self._write(rows, seq, "batch", batch_id)
        if sum(kind == "batch" for _, kind, _, _ in live) + 1 >= self.snapshot_every:
            self._write(self._read([written, *live]), seq, "snapshot", "full")
        return True

    def _write(self, rows: DataFrame, seq: int, kind: str, name: str) -> tuple[int, str, str, str]:
        path = f"{self.root}/seq={seq:09d}-{kind}={name}"
        rows.select(*self.schema.fieldNames(), F.lit(seq).cast("bigint").alias(SEQ)).write.mode(
            "overwrite").parquet(path)
        return seq, kind, name, path

    def read(self) -> DataFrame:
        """Current rows: per key, the row of the latest delta (or snapshot) holding it."""
        return self._read(self._live(self._listing()))

    def _read(self, live: list[tuple[int, str, str, str]]) -> DataFrame:
        if not live:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self._stored).parquet(*[path for *_, path in live])
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        if not values:
            return rows.select(*self.keys).distinct()
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(SEQ)).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
