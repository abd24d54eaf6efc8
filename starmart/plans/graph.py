"""Friendship graph analytics as iterative DataFrame jobs.

The friend lists hold two hub members that appear in about 3% of all rows, so
no step may give a hub's neighbourhood to one task or enumerate pairs of a
hub's neighbours:

* Triangles use the degree-ordered "forward" algorithm: each edge points from
  the lower-ranked end (by degree, then id) to the higher. A vertex's out-list
  then has at most sqrt(2m) entries, whatever its degree, and each triangle is
  found exactly once, as the intersection of the out-lists of its lowest edge.
* Connected components shrink the edges to one star per component
  (``starmart.operators.components``).
* PageRank iterates the "leaky" system without dangling redistribution, which
  needs no global sum per step; its fixed point is proportional to the true
  ranks, so one normalisation at the end gives the exact answer.
* Core numbers start at the degrees. Each step replaces a vertex's estimate by the
  largest h for which h neighbours are estimated at h or more, which needs only how
  many neighbours have each estimate. The estimates fall to the core numbers
  (Lü et al., "The H-index of a network node and its relation to degree and coreness", 2016).
* Two-hop reach unions mergeable HyperLogLog sketches of neighbourhoods.

Iterative jobs cut their lineage with reliable checkpoints in the cluster's
shared checkpoint folder, so a lost executor recomputes at most a few steps.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.components import component_members
from starmart.operators.numbering import text_codes
from starmart.operators.skew import DealtRows, hot_keys, spread_join
from starmart.storage import ensure_checkpoint_dir, materialize

HLL_LG_K = 12


def vertices(friendships: DataFrame) -> DataFrame:
    """Every id in user_id or friend_id, as ``id``."""
    return friendships.select(F.col("user_id").alias("id")).union(
        friendships.select(F.col("friend_id").alias("id"))
    ).distinct()


def undirected_edges(friendships: DataFrame) -> DataFrame:
    """The simple undirected graph: distinct {a, b}, a != b, as a < b."""
    f = friendships.where(F.col("user_id") != F.col("friend_id"))
    return f.select(
        F.least("user_id", "friend_id").alias("a"), F.greatest("user_id", "friend_id").alias("b")
    ).distinct()


def both_directions(edges: DataFrame) -> DataFrame:
    """(src, dst) in both directions of each undirected edge."""
    return edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).union(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )


def friend_degree(friendships: DataFrame) -> DataFrame:
    """Out-degree, in-degree and mutual friendships of every id (self rows ignored).

    Rows are grouped once by the unordered pair, which records which directions
    exist; each pair then credits both of its ends.
    """
    f = friendships.where(F.col("user_id") != F.col("friend_id"))
    lo, hi = F.least("user_id", "friend_id"), F.greatest("user_id", "friend_id")
    pairs = f.groupBy(lo.alias("lo"), hi.alias("hi")).agg(
        F.max(F.when(F.col("user_id") == lo, 1).otherwise(0)).alias("fwd"),
        F.max(F.when(F.col("user_id") == hi, 1).otherwise(0)).alias("bwd"),
    )
    both = F.col("fwd") * F.col("bwd")
    credits = pairs.select(
        F.explode(F.array(
            F.struct(F.col("lo").alias("id"), F.col("fwd").alias("o"), F.col("bwd").alias("i"),
                     both.alias("m")),
            F.struct(F.col("hi").alias("id"), F.col("bwd").alias("o"), F.col("fwd").alias("i"),
                     both.alias("m")),
        )).alias("c")
    ).select("c.*")
    return credits.groupBy(F.col("id").alias("user_id")).agg(
        F.sum("o").cast("bigint").alias("out_degree"),
        F.sum("i").cast("bigint").alias("in_degree"),
        F.sum("m").cast("bigint").alias("mutual"),
    )


def oriented_edges(edges: DataFrame) -> DataFrame:
    """Each undirected edge as (src, dst) from its lower-ranked to its higher-ranked end.

    A vertex ranks by (degree, id); hubs rank highest, so they have short out-lists.
    """
    ends = edges.select(F.col("a").alias("id")).union(edges.select(F.col("b").alias("id")))
    degree = ends.groupBy("id").agg(F.count(F.lit(1)).alias("d"))
    da = degree.select(F.col("id").alias("a"), F.col("d").alias("da"))
    db = degree.select(F.col("id").alias("b"), F.col("d").alias("db"))
    ranked = spread_join(spread_join(edges, da, ["a"], "b"), db, ["b"], "a", keys_from=edges)
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    return ranked.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("src"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("dst"),
    )


def triangles(edges: DataFrame) -> DataFrame:
    """Every triangle once, as (u, v, w); ``edges`` should be a written table."""
    oriented = materialize(oriented_edges(edges), "oriented_edges")
    out = oriented.groupBy("src").agg(F.collect_list("dst").alias("out"))
    out_u = out.select(F.col("src").alias("u"), F.col("out").alias("out_u"))
    out_v = out.select(F.col("src").alias("v"), F.col("out").alias("out_v"))
    e = oriented.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    # Out-lists are short, but many edges may point at one hub.
    return spread_join(e, out_v, ["v"], "u").join(out_u, "u").select(
        "u", "v", F.explode(F.array_intersect("out_u", "out_v")).alias("w"))


def friend_triangle_count(friendships: DataFrame) -> DataFrame:
    """Triangles each vertex takes part in (0 for vertices in none)."""
    tri = triangles(materialize(undirected_edges(friendships), "edges"))
    per_vertex = tri.select(F.explode(F.array("u", "v", "w")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("t")
    )
    return vertices(friendships).join(per_vertex, "id", "left").select(
        F.col("id").alias("user_id"), F.coalesce("t", F.lit(0)).cast("bigint").alias("triangles")
    )


def mutual_friend_counts(friendships: DataFrame) -> DataFrame:
    """Common neighbours of the two ends of every edge: triangles through that edge."""
    edges = materialize(undirected_edges(friendships), "edges")
    tri = triangles(edges)
    sides = tri.select(F.explode(F.array(
        F.array("u", "v"), F.array("u", "w"), F.array("v", "w")
    )).alias("p")).select(
        F.least(F.col("p")[0], F.col("p")[1]).alias("a"),
        F.greatest(F.col("p")[0], F.col("p")[1]).alias("b"),
    )
    common = sides.groupBy("a", "b").agg(F.count(F.lit(1)).alias("c"))
    return edges.join(common, ["a", "b"], "left").select(
        F.col("a").alias("user_a"), F.col("b").alias("user_b"),
        F.coalesce("c", F.lit(0)).cast("bigint").alias("common"),
    )


def connected_components(friendships: DataFrame) -> DataFrame:
    """Smallest id (byte order) of each vertex's connected component."""
    members = component_members(friendships, "user_id", "friend_id")
    return vertices(friendships).join(members, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias("user_id"), F.coalesce("component", "id").alias("component_id"))


def pagerank(friendships: DataFrame, damping: float = 0.85, tolerance: float = 2e-3,
             check_every: int = 5) -> DataFrame:
    """PageRank over distinct directed friend edges; dangling mass spreads uniformly.

    Iterates x <- (1 - d) / N + d * P^T x, then returns x / sum(x), which equals the
    fixed point with uniform dangling redistribution. A vertex without in-edges
    always holds (1 - d) / N after the first step, so only vertices with in-edges
    are carried between steps: each step is one join of the edges (partitioned
    by source once) with the carried ranks and one aggregation by target.
    Ranks are checkpointed every ``check_every`` steps (every step when hub
    sources are split off, since a step then reads the ranks twice). At each
    checkpoint the largest relative change since the previous one must fall
    below ``tolerance``; as the error shrinks by at least a factor ``damping``
    per step, the remaining error is then a small fraction of that change.
    """
    spark = friendships.sparkSession
    ensure_checkpoint_dir(spark)
    directed = friendships.where(F.col("user_id") != F.col("friend_id")).select(
        F.col("user_id").alias("src"), F.col("friend_id").alias("dst")
    ).distinct()
    verts = vertices(friendships).checkpoint()
    n = verts.count()
    if n == 0:
        return spark.createDataFrame([], "user_id string, pagerank double")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out_deg = directed.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    # Persisted rather than checkpointed: a cached plan keeps its hash
    # partitioning by source, so the steps never shuffle the edges again; a lost
    # block is rebuilt from the short lineage of this table. Edges of hub
    # sources stay where they are and meet their ranks by broadcast.
    all_weighted = spread_join(directed, out_deg, ["src"], "dst").select(
        "src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")
    )
    hubs = hot_keys(directed, "src")
    hot = F.coalesce(F.col("src").isin(hubs), F.lit(False))
    weighted = all_weighted.where(~hot).repartition(parts, "src").persist()
    weighted_hot = all_weighted.where(hot).persist()
    base = (1.0 - damping) / n

    def step(carried: DataFrame | None) -> DataFrame:
        if carried is None:
            sources = weighted.unionByName(weighted_hot).withColumn("r", F.lit(1.0 / n))
        else:
            # The edges are already partitioned by source: when the ranks are too
            # large to broadcast, only they are shuffled to meet them.
            carried = carried.withColumnRenamed("id", "src")
            if hubs:
                sources = weighted.join(carried.where(~hot), "src", "left").unionByName(
                    weighted_hot.join(F.broadcast(carried.where(hot)), "src", "left")
                )
            else:
                sources = weighted.join(carried, "src", "left")
            sources = sources.withColumn("r", F.coalesce("r", F.lit(base)))
        return sources.groupBy(F.col("dst").alias("id")).agg(
            (F.lit(base) + F.lit(damping) * F.sum(F.col("r") * F.col("w"))).alias("r")
        )

    ranks = step(None).checkpoint()
    previous = ranks
    for i in count(2):
        # With hub sources a step reads the ranks twice, so each step is
        # materialised and the plan stays one step deep; otherwise steps chain
        # and are materialised at each convergence check.
        ranks = step(ranks)
        if hubs or i % check_every == 0:
            ranks = ranks.checkpoint()
        if i % check_every == 0:
            now, before = F.coalesce("r", F.lit(base)), F.coalesce("p", F.lit(base))
            change = ranks.join(previous.withColumnRenamed("r", "p"), "id", "full").agg(
                F.max(F.abs(now - before) / now)
            ).first()[0]
            previous = ranks
            if change is None or change < tolerance:
                break
    full = verts.join(ranks, "id", "left").select("id", F.coalesce("r", F.lit(base)).alias("r"))
    total = full.agg(F.sum("r")).first()[0]
    weighted.unpersist()
    weighted_hot.unpersist()
    return full.select(F.col("id").alias("user_id"), (F.col("r") / F.lit(total)).alias("pagerank"))


def two_hop_reach(friendships: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct vertices within two hops of each vertex, itself excluded.

    S(u) sketches N(u) and u itself; the union of S(u) over the neighbours u of
    v covers v, its neighbours and their neighbours, so the estimate minus one is
    the reach. Vertices without edges reach 0.
    """
    adj = both_directions(undirected_edges(friendships))
    closed = adj.union(adj.select(F.col("src"), F.col("src").alias("dst")).distinct())
    sketches = closed.groupBy(F.col("src").alias("u")).agg(
        F.hll_sketch_agg("dst", lg_k).alias("s")
    )
    by_dst = sketches.withColumnRenamed("u", "dst")
    unioned = spread_join(adj, by_dst, ["dst"], "src").groupBy("src").agg(F.hll_union_agg("s").alias("s"))
    reach = unioned.select(
        F.col("src").alias("id"), (F.hll_sketch_estimate("s") - 1).alias("reach")
    )
    return vertices(friendships).join(reach, "id", "left").select(
        F.col("id").alias("user_id"), F.coalesce("reach", F.lit(0)).cast("bigint").alias("reach_estimate")
    )


def friend_core_numbers(friendships: DataFrame) -> DataFrame:
    """The largest k for which a vertex belongs to a group in which everyone has k friends.

    The steps work on numbers instead of ids, and the edges stay where they are: only
    estimates and their counts move.
    """
    members = materialize(vertices(friendships), "vertices")
    code = text_codes(members)
    edges = materialize(both_directions(undirected_edges(
        friendships.select(code("user_id").alias("user_id"), code("friend_id").alias("friend_id")))), "directed_edges")
    told_by = DealtRows(edges, "dst", "src")
    now = materialize(edges.groupBy("src").agg(F.count(F.lit(1)).cast("int").alias("k")), "core_estimates")
    at_least = F.sum("n").over(Window.partitionBy("src").orderBy(F.desc("k")))
    total, state = None, now.agg(F.sum("k")).first()[0]
    while state != total:
        told = told_by.join(now.select(F.col("src").alias("dst"), "k")).groupBy("src", "k").agg(F.count(F.lit(1)).alias("n"))
        now = materialize(told.select("src", F.least("k", at_least).alias("h")).groupBy("src").agg(
            F.max("h").cast("int").alias("k")), "core_estimates")
        total, state = state, now.agg(F.sum("k")).first()[0]
    told_by.release()
    return members.withColumn("src", code("id")).join(now, "src", "left").select(
        F.col("id").alias("user_id"), F.coalesce("k", F.lit(0)).alias("core_number"))
