"""Bin edges learnt from data.

The values are counted per class first, so what is searched is a histogram: it
has a row per distinct value, however many rows the data have.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Gains that differ by less count as equal.
TIE = 1e-9


def disorder(counts: np.ndarray) -> np.ndarray:
    """Entropy of the classes (last axis) in bits, times the number of rows."""
    n = counts.sum(axis=-1, keepdims=True)
    share = np.where(counts > 0, counts / np.maximum(n, 1), 1.0)
    return -(counts * np.log2(share)).sum(axis=-1)


def most_telling_edges(counts: np.ndarray) -> tuple[int, int] | None:
    """Places in a histogram (value by class) that cut it into the three most informative parts.

    Of equally good pairs the first is taken; None for fewer than three values.
    """
    size, before = len(counts), np.concatenate([np.zeros((1, counts.shape[1])), np.cumsum(counts, axis=0)])
    if size < 3:
        return None
    low, high = disorder(before), disorder(before[-1] - before)
    # Least disorder for each first edge; the second is looked up for the one that is chosen.
    split = [(low[i] + disorder(before[i + 1:size] - before[i]) + high[i + 1:size]) / before[-1].sum()
             for i in range(1, size - 1)]
    best = min(s.min() for s in split)
    first = next(i for i, s in enumerate(split) if s.min() <= best + TIE)
    return first + 1, first + 2 + int(np.flatnonzero(split[first] <= best + TIE)[0])


def _cut(value: str, classes: Sequence[str], labels: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for histogram in batch["histogram"].to_pylist():
                counts = np.array([[row[c] for c in classes] for row in histogram], np.int64).reshape(-1, len(classes))
                edges = most_telling_edges(counts)
                if edges is None:
                    continue
                places, values = [0, *edges, len(counts)], [row[value] for row in histogram]
                parts = np.array([counts[a:b].sum(axis=0) for a, b in zip(places, places[1:])])
                inner = [values[e] for e in edges]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(labels), pa.array([None, *inner], pa.int32()), pa.array([*inner, None], pa.int32()),
                     pa.array(parts.sum(axis=1), pa.int64()), *[pa.array(c, pa.int64()) for c in parts.T]],
                    ["label", "lower", "upper", "n", *classes])

    return run


def learnt_bins(rows: DataFrame, value: str, classes: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """(label, lower, upper, n, and a count per class) of the three bins that best tell the classes apart.

    ``value`` is an int column, ``classes`` are 0/1 columns of which each row sets one.
    Bins are closed below. Chosen are the edges with the highest information gain.
    """
    histogram = rows.groupBy(value).agg(*[F.sum(c).cast("bigint").alias(c) for c in classes])
    return histogram.agg(F.array_sort(F.collect_list(F.struct(value, *classes))).alias("histogram")).mapInArrow(
        _cut(value, classes, labels),
        "label string, lower int, upper int, n bigint, " + ", ".join(f"{c} bigint" for c in classes))
