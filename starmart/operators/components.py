"""Connected components of any graph given as a table of edges.

Alternates the "large star" and "small star" steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014): every node tells its
larger neighbours, then its smaller ones, about the smallest node it sees. The
edges shrink to one star per component, after a number of steps that grows with
the logarithm of the graph. A node's minimum is a partially aggregated ``min``
and comes back to its edges by a spread join, so neither a hub nor a component
holding most nodes ever meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.skew import spread_join
from starmart.storage import materialize


def _with_least(pairs: DataFrame) -> DataFrame:
    """(u, v) pairs with ``m``, the smallest v of each u."""
    return spread_join(pairs, pairs.groupBy("u").agg(F.min("v").alias("m")), ["u"], "v")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_least(both).where(F.col("v") > F.col("u")).select(
        F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    seen = _with_least(edges)
    return seen.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                         F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
                       .alias("e")).select("e.*").where(F.col("u") != F.col("v")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Equal for equal edge sets (up to a 64-bit hash collision with equal counts)."""
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())


def component_members(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, component) of every node that is not the smallest of its component.

    ``component`` is the smallest node reachable over the undirected edges. Self
    edges, repeated edges and edges with a null end are ignored; nodes that do not
    appear in the result are their own component.
    """
    state, now = None, materialize(
        edges.where(F.col(src) != F.col(dst)).select(
            F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")).distinct(), "components")
    while (new := _state(now)) != state:
        state = new
        if not state[0]:
            break
        now = materialize(_small_star(_large_star(now)), "components")
    return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
