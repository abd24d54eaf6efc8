"""Graph jobs against brute-force Python on a small made-up graph and real tables."""

import duckdb
import pytest

from starmart.plans import graph as gr
from starmart.schemas import source_schema

# A made-up friend list: a hub, a triangle, a one-way edge, a self row, a repeat.
EDGES = [("h", "a"), ("h", "b"), ("h", "c"), ("a", "b"), ("b", "a"), ("a", "h"), ("c", "d"),
         ("x", "x"), ("y", "z"), ("y", "z"), ("z", "w")]


def brute(edges):
    verts, adj, out = set(), {}, {}
    for a, b in edges:
        verts |= {a, b}
        if a != b:
            adj.setdefault(a, set()).add(b)
            adj.setdefault(b, set()).add(a)
            out.setdefault(a, set()).add(b)
    return verts, adj, out


def components(verts, adj):
    comp, seen = {}, set()
    for v in sorted(verts):
        if v in seen:
            continue
        stack, members = [v], []
        seen.add(v)
        while stack:
            x = stack.pop()
            members.append(x)
            for y in adj.get(x, ()):
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        m = min(members, key=lambda s: s.encode())
        comp.update({x: m for x in members})
    return comp


def pagerank(verts, out, d=0.85, steps=500):
    n = len(verts)
    r = {v: 1 / n for v in verts}
    for _ in range(steps):
        dangling = sum(r[v] for v in verts if v not in out)
        nr = {v: (1 - d) / n + d * dangling / n for v in verts}
        for a, bs in out.items():
            for b in bs:
                nr[b] += d * r[a] / len(bs)
        r = nr
    return r


def friendships(spark, edges):
    return spark.createDataFrame([(a, b, 0) for a, b in edges], source_schema("friendships"))


@pytest.fixture(scope="module", params=["made-up", "sf0.001"])
def graph(request, spark, small_dir):
    if request.param == "made-up":
        edges = EDGES
    else:
        edges = duckdb.sql(
            f"SELECT user_id, friend_id FROM '{small_dir}/friendships.parquet'").fetchall()
    return edges, friendships(spark, edges)


def test_components(graph):
    edges, df = graph
    verts, adj, _ = brute(edges)
    got = {r.user_id: r.component_id for r in gr.connected_components(df).collect()}
    assert got == components(verts, adj)


def test_pagerank(graph):
    edges, df = graph
    verts, _, out = brute(edges)
    expected = pagerank(verts, out)
    got = {r.user_id: r.pagerank for r in gr.pagerank(df).collect()}
    assert set(got) == verts
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[v] - expected[v]) / expected[v] for v in verts) < 0.01


def test_triangles_and_mutual(graph):
    edges, df = graph
    verts, adj, _ = brute(edges)
    tri = {r.user_id: r.triangles for r in gr.friend_triangle_count(df).collect()}
    for v in verts:
        nb = sorted(adj.get(v, ()))
        expected = sum(1 for i, a in enumerate(nb) for b in nb[i + 1:] if b in adj.get(a, ()))
        assert tri[v] == expected
    mutual = {(r.user_a, r.user_b): r.common for r in gr.mutual_friend_counts(df).collect()}
    pairs = {(min(a, b), max(a, b)) for a, b in edges if a != b}
    assert set(mutual) == pairs
    for a, b in pairs:
        assert mutual[(a, b)] == len(adj[a] & adj[b])


def test_degree(graph):
    edges, df = graph
    distinct = {(a, b) for a, b in edges if a != b}
    got = {r.user_id: (r.out_degree, r.in_degree, r.mutual) for r in gr.friend_degree(df).collect()}
    ids = {a for a, _ in distinct} | {b for _, b in distinct}
    assert set(got) == ids
    for v in ids:
        outs = {b for a, b in distinct if a == v}
        ins = {a for a, b in distinct if b == v}
        assert got[v] == (len(outs), len(ins), len(outs & ins))


def test_two_hop_reach(graph):
    edges, df = graph
    verts, adj, _ = brute(edges)
    got = {r.user_id: r.reach_estimate for r in gr.two_hop_reach(df).collect()}
    for v in verts:
        reach = set(adj.get(v, ()))
        for u in list(reach):
            reach |= adj.get(u, set())
        reach.discard(v)
        exact = len(reach)
        if exact < 50:
            assert abs(got[v] - exact) <= 1
        else:
            assert abs(got[v] - exact) <= 0.3 * exact


def cores(verts, adj):
    """Core numbers by taking away the vertex with the fewest neighbours left."""
    left, core, k = {v: set(adj.get(v, ())) for v in verts}, {}, 0
    while left:
        v = min(left, key=lambda x: len(left[x]))
        k = max(k, len(left[v]))
        core[v] = k
        for u in left.pop(v):
            left[u].discard(v)
    return core


def test_core_numbers_equal_peeling(spark, sf_dir):
    from starmart.sources.tables import Sources

    circle = [(f"m{i}", f"m{j}") for i in range(6) for j in range(i)] + [("h", f"m{i}") for i in range(3)] + [("h", f"leaf{i}") for i in range(40)]
    table = Sources(spark, sf_dir).friendships
    for df, edges in ((friendships(spark, EDGES + circle), EDGES + circle), (table, [(r[0], r[1]) for r in table.collect()])):
        verts, adj, _ = brute(edges)
        assert {r.user_id: r.core_number for r in gr.friend_core_numbers(df).collect()} == cores(verts, adj)


def test_core_numbers_move_no_ids(spark, monkeypatch):
    written, write = {}, gr.materialize
    monkeypatch.setattr(gr, "materialize", lambda df, job: written.setdefault(job, df.dtypes) and write(df, job))
    assert gr.friend_core_numbers(friendships(spark, EDGES)).count() == 9
    assert all(kind != "string" for job in ("directed_edges", "core_estimates") for _, kind in written[job])
