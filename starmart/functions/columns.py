"""Scalar and generator column expressions of the warehouse job."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CATEGORY_SEPARATOR = ", "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rating_flags(stars: Column | str = "stars", pivot: int = 3) -> list[Column]:
    """0/1 flags for ratings above, below and equal to ``pivot``; a null rating sets none."""
    s = _col(stars)
    return [
        F.when(s > pivot, 1).otherwise(0).alias("pos"),
        F.when(s < pivot, 1).otherwise(0).alias("neg"),
        F.when(s == pivot, 1).otherwise(0).alias("neut"),
    ]


def split_categories(categories: Column | str = "categories") -> Column:
    """Labels of a category list, split at every comma plus space, without trimming.

    An empty string gives one empty label and a trailing separator a final empty
    label; null gives null, which ``explode`` turns into no rows.
    """
    return F.split(_col(categories), CATEGORY_SEPARATOR, -1)


def visit_tokens(date: Column | str = "date", sep: str = " ") -> Column:
    """Tokens of a check-in string split at every occurrence of ``sep``.

    Empty tokens are dropped only at the end of the list (as Java's
    ``String.split`` does): an empty string gives one empty token, a string made
    only of separators gives none, and null stays null. The default single
    space splits dates from times; ``sep=", "`` gives one token per visit.
    """
    d = _col(date)
    quoted = re.escape(sep)
    trimmed = F.regexp_replace(d, rf"({quoted})+\z", "")
    return (
        F.when(d.isNull(), F.lit(None).cast("array<string>"))
        .when(d == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, quoted, -1))
    )


def visit_count(date: Column | str = "date", sep: str = " ") -> Column:
    """Number of check-in tokens split at ``sep``; null for a null string."""
    return F.array_size(visit_tokens(date, sep)).cast("int").alias("visit_count")


def year_label(year: Column | str) -> Column:
    """A year as text without a fraction: 2018.0 becomes '2018'."""
    return _col(year).cast("int").cast("string")


def visit_timestamps_text(date: Column | str = "date") -> Column:
    """Real visits of a check-in string: tokens between comma-plus-space separators
    that hold more than white space."""
    parts = F.split(_col(date), ", ", -1)
    return F.filter(parts, lambda t: ~t.rlike(r"^\s*$"))


def true_visit_count(date: Column | str = "date") -> Column:
    """Number of real visits in a check-in string; 0 for null or empty."""
    return F.coalesce(F.array_size(visit_timestamps_text(date)), F.lit(0)).cast("bigint")


def city_key(city: Column | str = "city") -> Column:
    """City with outer white space removed, lower-cased; null stays null."""
    return F.lower(F.regexp_replace(_col(city), r"^\s+|\s+$", ""))


def discretize(value: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the left-closed range of ``edges`` holding ``value``; null stays null.

    ``labels`` has one more entry than ``edges``: the first is for values below
    ``edges[0]`` and the last for values at or above ``edges[-1]``.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need exactly one more label than edges")
    if list(edges) != sorted(edges):
        raise ValueError("edges must be ascending")
    v = _col(value)
    expr = F.when(v.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(v < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def whitespace_word_count(text: Column | str = "text") -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.array_size(F.regexp_extract_all(_col(text), F.lit(r"(\S+)"), 1)).cast("int")
