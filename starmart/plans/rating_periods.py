"""Turning points of each business's rating.

A business's quarters are divided into periods of even rating: a division costs the
squared distance of all ratings from the mean of their period, and a price per period,
so that only lasting shifts pay. The cheapest division is found by dynamic programming
over the sums of each quarter. A business has as many rows as quarters, however
many reviews it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import utc_quarter, utc_year

PERIOD_PRICE = 15.0
#: Costs that differ by less count as equal.
TIE = 1e-6


def cheapest_periods(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, price: float = PERIOD_PRICE) -> list[int]:
    """Where the periods of the cheapest division start.

    The arrays have the number, sum and sum of squares of each quarter's ratings. Of
    equally cheap divisions that with the fewest periods is taken, then the earliest starts.
    """
    n = len(counts)
    total = [np.concatenate([[0.0], np.cumsum(x, dtype=float)]) for x in (counts, sums, squares)]
    number, first, second = (t[None, :] - t[:, None] for t in total)
    # apart[i, j]: cost of a period from quarter i up to, not including, quarter j.
    apart = np.where(number > 0, second - first ** 2 / np.where(number > 0, number, 1) + price, np.inf)
    # left[k][i]: least cost of the quarters from i on in k periods.
    left = [np.where(np.arange(n + 1) == n, 0.0, np.inf)]
    best = np.inf
    while len(left) <= n and price * len(left) <= best + TIE:
        left.append((apart + left[-1][None, :]).min(axis=1))
        best = min(best, left[-1][0])
    periods = next(k for k, cost in enumerate(left) if cost[0] <= best + TIE)
    starts, spent = [0], 0.0
    for k in range(periods - 1, 0, -1):
        cost = spent + apart[starts[-1]] + left[k]
        start = int(np.flatnonzero(cost <= best + TIE)[0])
        spent += apart[starts[-1], start]
        starts.append(start)
    return starts


def _periods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["business_id", "period", "from_year", "from_quarter", "to_year", "to_quarter", "reviews", "avg_stars"]
    types = [pa.string(), *[pa.int32()] * 5, pa.int64(), pa.float64()]
    for batch in batches:
        rows = []
        for business, quarters in zip(batch["business_id"].to_pylist(), batch["quarters"].to_pylist()):
            years, quarter, n, s, q = np.array([list(x.values()) for x in quarters]).T
            starts = cheapest_periods(n, s, q)
            for period, (a, b) in enumerate(zip(starts, [*starts[1:], len(n)]), 1):
                rows.append((business, period, years[a], quarter[a], years[b - 1], quarter[b - 1], n[a:b].sum(),
                             s[a:b].sum() / n[a:b].sum()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names) if rows else \
            pa.RecordBatch.from_arrays([pa.array([], t) for t in types], names)


def business_rating_periods(reviews: DataFrame) -> DataFrame:
    """The periods of even rating of every business, with their reviews and mean rating."""
    stars = F.col("stars").cast("bigint")
    quarters = reviews.where(F.col("date").isNotNull() & stars.isNotNull()).groupBy(
        "business_id", utc_year("date").alias("year"), utc_quarter("date").alias("quarter")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(stars).alias("s"), F.sum(stars * stars).alias("q"))
    return quarters.groupBy("business_id").agg(F.array_sort(F.collect_list(
        F.struct("year", "quarter", "n", "s", "q"))).alias("quarters")).mapInArrow(
        _periods, "business_id string, period int, from_year int, from_quarter int, to_year int, to_quarter int, "
                  "reviews bigint, avg_stars double")
