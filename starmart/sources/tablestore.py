"""A set of tables that is replaced as a whole.

Each run writes its tables below a folder named by the run's id. Readers see the
run that the small file ``CURRENT`` names, which is written last, in one piece. So
a job stopped half way changes nothing for readers, nobody sees tables of two runs
side by side, and no folder is renamed, which object stores can't do at once.
Starting a run again with its id keeps the tables it had finished (Spark marks them
with ``_SUCCESS``) and writes the others. A run that changes only some tables names in
``CURRENT`` the runs whose tables it keeps.

Replaced tables stay until they are removed from outside. Only those that the same
process has written can be removed here.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

POINTER = "CURRENT"
#: Paths of the tables that this process has written.
_written: set[str] = set()


def new_run_id() -> str:
    """A run id that sorts by start time."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Parquet tables by run below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, table: str, run_id: str) -> str:
        return f"{self.root}/run={run_id}/{table}"

    def has(self, table: str, run_id: str) -> bool:
        """Whether the run has finished ``table``."""
        return self._fs.exists(self._path(f"{self.path(table, run_id)}/_SUCCESS"))

    def write(self, table: str, df: DataFrame, run_id: str) -> None:
        """Write ``df`` as the run's ``table``, unless the run has finished it before."""
        if not self.has(table, run_id):
            _written.add(self.path(table, run_id))
            df.write.mode("overwrite").parquet(self.path(table, run_id))

    def publish(self, run_id: str, kept: Mapping[str, str] | None = None) -> None:
        """Make the run's tables the current ones, beside the tables ``kept`` from other runs (name to run id)."""
        lines = [run_id, *(f"{table}={run}" for table, run in sorted((kept or {}).items()) if run != run_id)]
        out = self._fs.create(self._path(f"{self.root}/{POINTER}"), True)
        try:
            out.write(bytearray("\n".join(lines).encode()))
        finally:
            out.close()

    def _pointer(self) -> list[str]:
        pointer = self._path(f"{self.root}/{POINTER}")
        if not self._fs.exists(pointer):
            return []
        return self.spark.read.text(pointer.toString(), wholetext=True).first()[0].split("\n")

    def current_run(self) -> str | None:
        """The id of the published run, if any."""
        return next(iter(self._pointer()), None)

    def run_of(self, *tables: str) -> dict[str, str]:
        """The run that holds the current version of each of ``tables``, for those that have one."""
        current, *kept = self._pointer() or [None]
        runs = dict(line.rsplit("=", 1) for line in kept)
        found = {table: runs.get(table, current) for table in tables}
        return {table: run for table, run in found.items() if run is not None and self.has(table, run)}

    def read(self, table: str, run_id: str | None = None) -> DataFrame:
        """``table`` of the given run, or its current version."""
        run_id = run_id or self.run_of(table).get(table)
        if run_id is None or not self.has(table, run_id):
            raise FileNotFoundError(f"no complete version of table {table} in {self.root}")
        return self.spark.read.parquet(self.path(table, run_id))

    def remove_replaced(self) -> list[str]:
        """Remove the tables that this process has written here and that are no longer current.

        Returns the paths of other tables that aren't current. They come from earlier
        processes, and an administrator has to remove them.
        """
        left = []
        for run in self._fs.listStatus(self._path(self.root)):
            if not run.getPath().getName().startswith("run="):
                continue
            run_id = run.getPath().getName()[len("run="):]
            for folder in self._fs.listStatus(run.getPath()):
                table = folder.getPath().getName()
                if self.run_of(table).get(table) == run_id:
                    continue
                path = self.path(table, run_id)
                if path in _written:
                    self._fs.delete(self._path(path), True)
                    _written.remove(path)
                else:
                    left.append(path)
        return left
