"""Row filters that clean source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALNUM_PATTERN = r"\A[A-Za-z0-9]*\z"


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null."""
    return df.dropna(how="any", subset=list(cols))


def drop_empty(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose ``col`` is null or exactly empty; blank strings stay."""
    return df.where(F.col(col) != F.lit(""))


def alnum_filter(df: DataFrame, col: str = "name", min_length: int = 0) -> DataFrame:
    """Keep rows whose ``col`` is only ASCII letters and digits, at least ``min_length`` long."""
    cond = F.col(col).rlike(ALNUM_PATTERN)
    if min_length > 0:
        cond = cond & (F.length(F.col(col)) >= F.lit(min_length))
    return df.where(cond)
