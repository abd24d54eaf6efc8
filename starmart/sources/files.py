"""File connectors: JSON Lines, CSV and Parquet, with declared schemas.

Readers always take a schema, so no job pays for inference (a full extra pass
over JSON) and a changed export fails loudly (FAILFAST) instead of turning
into nulls. CSV options keep text exact: quotes, commas, line breaks and outer
spaces survive, empty strings stay empty and nulls stay null (written as \\N, while
a text that starts with a backslash gets another one), and timestamps keep their
microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_NULL = "\\N"


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON Lines (one object per line) with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON Lines with nulls written as JSON null."""
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )


def csv_options(multi_line: bool = True) -> dict[str, str]:
    """Options that make a CSV round trip exact."""
    return {
        "header": "true",
        "multiLine": "true" if multi_line else "false",
        "quote": '"',
        "escape": '"',
        "nullValue": CSV_NULL,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": TIMESTAMP_FORMAT,
        "encoding": "UTF-8",
    }


def read_csv(spark: SparkSession, path: str, schema: StructType,
             multi_line: bool = True) -> DataFrame:
    """CSV with a header row and a declared schema.

    ``multi_line`` allows quoted line breaks inside values; it stops Spark from
    splitting one file across tasks, so large exports should come as many files.
    """
    rows = spark.read.schema(schema).options(**csv_options(multi_line)).option("mode", "FAILFAST").csv(path)
    return _replace_in_texts(rows, r"^\\\\", r"\\")


def write_csv(df: DataFrame, path: str) -> None:
    """CSV that ``read_csv`` gives back exactly."""
    _replace_in_texts(df, r"^\\", r"\\\\").write.mode("overwrite").options(**csv_options()).csv(path)


def _replace_in_texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    texts = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: F.regexp_replace(F.col(f"`{c}`"), pattern, replacement) for c in texts})


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
