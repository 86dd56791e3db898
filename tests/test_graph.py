"""Connected components and distances against a plain breadth-first search."""

import random
from collections import deque

from pyspark.sql import functions as F

from fathom.operators import graph


def _random_graph(seed, n=400, m=420):
    rnd = random.Random(seed)
    nodes = rnd.sample(range(10, 100000), n)
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(m)]
    return nodes, edges


def _brute(nodes, edges, sources):
    adj = {v: set() for v in nodes}
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    comp, dist = {}, {}
    for v in sorted(nodes):
        if v in comp:
            continue
        comp[v] = v
        q = deque([v])
        while q:
            u = q.popleft()
            for w in adj[u]:
                if w not in comp:
                    comp[w] = v
                    q.append(w)
    q = deque(sources)
    for s in sources:
        dist[s] = 0
    while q:
        u = q.popleft()
        for w in adj[u]:
            if w not in dist:
                dist[w] = dist[u] + 1
                q.append(w)
    return comp, {v: dist.get(v) for v in nodes}


def test_components_and_distances(spark):
    nodes, edges = _random_graph(1)
    sources = nodes[:3]
    comp, dist = _brute(nodes, edges, sources)
    n = spark.createDataFrame([(v,) for v in nodes], "node long")
    e = spark.createDataFrame(edges, "src long, dst long")
    s = spark.createDataFrame([(v,) for v in sources], "node long")
    def group(c):
        return F.floor(c / 5000)
    for got in (graph.connected_components(n, e), graph.grouped_components(n, e, group)):
        assert {r["node"]: r["component"] for r in got.collect()} == comp
    got = graph.grouped_bfs_distance(n, e, s, group)
    assert {r["node"]: r["distance"] for r in got.collect()} == dist


def test_long_path_converges(spark):
    nodes = list(range(1, 301))
    rnd = random.Random(5)
    rnd.shuffle(nodes)
    edges = list(zip(nodes, nodes[1:]))
    n = spark.createDataFrame([(v,) for v in nodes], "node long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = graph.connected_components(n, e)
    assert got.select("component").distinct().collect()[0]["component"] == 1
    assert got.filter(F.col("component") != 1).count() == 0


def test_grouped_distances_along_a_path(spark):
    # a path through many groups, with a second source half way, so later rounds improve distances
    path = list(range(1000, 1300, 3))
    edges = list(zip(path, path[1:]))
    n = spark.createDataFrame([(v,) for v in path], "node long")
    e = spark.createDataFrame(edges, "src long, dst long")
    s = spark.createDataFrame([(path[0],), (path[60],)], "node long")
    got = {r["node"]: r["distance"] for r in
           graph.grouped_bfs_distance(n, e, s, lambda c: F.floor(c / 20)).collect()}
    assert got == {v: min(i, abs(i - 60)) for i, v in enumerate(path)}
