"""Read source tables with their declared schemas."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from starmart.schemas import SOURCE_TABLES, source_schema
from starmart.sources.filesystems import arrow_reads, open_file_system


class SchemaMismatch(ValueError):
    """A source's columns or types differ from its declared schema."""


def check_schema(actual: StructType, declared: StructType, what: str) -> None:
    """Raise SchemaMismatch unless names and types agree (nullability is ignored)."""
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if sorted(got) != sorted(want):
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        raise SchemaMismatch(f"{what}: expected {missing or '-'} but found {extra or '-'}")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` and verify it against the declared schema.

    Looks at the schema that Spark takes from one of its files, without reading
    data; the result has the declared column order.
    """
    declared = source_schema(name)
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    check_schema(df.schema, declared, name)
    return df.select(*declared.fieldNames())


def check_every_file(spark: SparkSession, sources: Mapping[str, DataFrame]) -> None:
    """Raise SchemaMismatch if any file of a source deviates from the declared schema.

    Tasks read the files' footers, so thousands of files are checked in parallel. On
    storage that only Spark can read, it merges the schemas of all files instead, which
    shows wrong types and unknown columns, but not a column that only some files lack.
    """
    def schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for file in batch["file"].to_pylist():
                system, path = open_file_system(file)
                found.append(from_arrow_schema(pq.read_schema(path, filesystem=system)).json())
            yield pa.RecordBatch.from_arrays([batch["source"], pa.array(found)], ["source", "schema"])

    files = []
    for name, df in sources.items():
        paths = df.inputFiles()
        if paths and arrow_reads(paths[0]):
            files += [(name, path) for path in paths]
        elif paths:
            check_schema(spark.read.option("mergeSchema", "true").parquet(*paths).schema, source_schema(name), name)
    if not files:
        return
    tasks = min(len(files), spark.sparkContext.defaultParallelism)
    listed = spark.createDataFrame(files, "source string, file string").repartition(tasks)
    for r in listed.mapInArrow(schemas, "source string, schema string").distinct().collect():
        check_schema(StructType.fromJson(json.loads(r["schema"])), source_schema(r["source"]), r["source"])


class Sources:
    """Lazy access to every source table of one extraction folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.source_dir, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def all(self) -> dict[str, DataFrame]:
        """Every source by name, each of its files checked."""
        sources = {name: self.table(name) for name in SOURCE_TABLES}
        check_every_file(self.spark, sources)
        return sources
