"""Telling rows of documents apart whose doc_id is null or repeated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key() -> Column:
    """Key of a row of (doc_id, text), never null: rows share it if they are equal in both.

    Keys sort by doc_id, those without one last.
    """
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.md5("text").alias("digest"))
