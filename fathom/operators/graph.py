"""Graph jobs over cell adjacency: connected components and breadth-first distances.

Both run as rounds of joins and aggregations over edge tables, never gathering a
component or a frontier into one task.  Connected components use the large-star /
small-star rounds of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014), which turn every component into a star around its smallest node in a
logarithmic number of rounds; lineage is cut every round with a reliable checkpoint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.session import ship_package


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).filter(
        F.col("src") != F.col("dst"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    sym = _symmetric(edges)
    m = sym.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (sym.filter(F.col("dst") > F.col("src")).join(m, "src")
            .select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).filter(
        F.col("src") != F.col("dst"))
    m = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    linked = (oriented.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
              .unionByName(m.select("src", F.col("m").alias("dst"))))
    return linked.filter(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, node_col: str = "node",
                         max_rounds: int = 200) -> DataFrame:
    """(node, component) where component is the smallest node id of the node's component.

    ``nodes`` has ``node_col``; ``edges`` has ``src`` and ``dst`` between listed nodes.
    Isolated nodes are components of one.
    """
    e = edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct().checkpoint()
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint()
        # converged when every edge points at a node with no edge of its own: a forest of stars
        centres = e.select(F.col("src").alias("dst")).distinct()
        if e.join(centres, "dst", "left_semi").limit(1).count() == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = e.select(F.col("src").alias(node_col), F.col("dst").alias("component"))
    return (nodes.select(node_col).distinct().join(labels, node_col, "left")
            .select(node_col, F.coalesce("component", F.col(node_col)).alias("component")))


def _ints(table: pa.Table, column: str) -> np.ndarray:
    """Non-NULL values of an int64 column as a NumPy array, exactly."""
    col = table[column]
    return pc.drop_null(col).to_numpy()


def _positions(nodes: np.ndarray, src: np.ndarray, dst: np.ndarray):
    pos = {n: i for i, n in enumerate(nodes.tolist())}
    a = np.array([pos[x] for x in src.tolist()], dtype=np.int64)
    b = np.array([pos[x] for x in dst.tolist()], dtype=np.int64)
    return a, b


def _local_labels(nodes: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Smallest node id of each node's component within one group, by minimum-label propagation."""
    a, b = _positions(nodes, src, dst)
    order = np.argsort(nodes)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(nodes))
    lab = rank.copy()
    while True:
        new = lab.copy()
        if len(a):
            m = np.minimum(lab[a], lab[b])
            np.minimum.at(new, a, m)
            np.minimum.at(new, b, m)
        if np.array_equal(new, lab):
            break
        lab = new
    return nodes[order[lab]]


def grouped_components(nodes: DataFrame, edges: DataFrame, group, node_col: str = "node") -> DataFrame:
    """Connected components, contracting each group of nodes locally first.

    ``group`` maps a node column to a group key (for cells, a coarse parent, which bounds
    the group size).  Components inside each group are labelled in one task per group;
    only links between groups, reduced to links between those local components, go
    through the distributed rounds of :func:`connected_components`.
    """
    ship_package(nodes.sparkSession)
    n = nodes.select(F.col(node_col).alias("node")).distinct().withColumn("g", group(F.col("node")))
    e = edges.select("src", "dst").withColumn("gs", group(F.col("src"))).withColumn("gd", group(F.col("dst")))
    inner = e.filter(F.col("gs") == F.col("gd")).select(F.col("gs").alias("g"), "src", "dst")
    rows = (n.select("g", "node", F.lit(None).cast("long").alias("src"), F.lit(None).cast("long").alias("dst"))
            .unionByName(inner.select("g", F.lit(None).cast("long").alias("node"), "src", "dst")))

    def label(table: pa.Table) -> pa.Table:
        # ids stay in Arrow and NumPy int64 throughout; pandas would turn them into floats
        nodes_ = _ints(table, "node")
        lab = _local_labels(nodes_, _ints(table, "src"), _ints(table, "dst"))
        return pa.table({"node": pa.array(nodes_, pa.int64()), "local": pa.array(lab, pa.int64())})

    local = rows.groupBy("g").applyInArrow(label, "node long, local long").checkpoint()
    cross = (e.filter(F.col("gs") != F.col("gd")).select("src", "dst")
             .join(local.select(F.col("node").alias("src"), F.col("local").alias("ls")), "src")
             .join(local.select(F.col("node").alias("dst"), F.col("local").alias("ld")), "dst")
             .select(F.col("ls").alias("src"), F.col("ld").alias("dst")))
    comps = connected_components(local.select(F.col("local").alias("node")), cross)
    return (local.join(comps.withColumnRenamed("node", "local"), "local")
            .select(F.col("node").alias(node_col), "component"))


def _local_relax(nodes: np.ndarray, dist: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Shortest step counts inside one group from the given starting distances (inf = unknown)."""
    a, b = _positions(nodes, src, dst)
    d = dist.copy()
    while len(a):
        new = d.copy()
        np.minimum.at(new, b, d[a] + 1)
        np.minimum.at(new, a, d[b] + 1)
        if np.array_equal(new, d):
            break
        d = new
    return d


def grouped_bfs_distance(nodes: DataFrame, edges: DataFrame, sources: DataFrame, group, node_col: str = "node",
                         max_rounds: int = 100000, symmetric: bool = False) -> DataFrame:
    """(node, distance): fewest edge steps from any source node; NULL when unreachable.

    Each round runs a multi-source breadth-first search inside every group (one task per
    group, from the best distances known so far), then carries distances one step across
    the links between groups.  Rounds end when no crossing improves a distance, so their
    number follows the count of groups a shortest path passes, not its length in steps.
    """
    ship_package(nodes.sparkSession)
    if not symmetric:
        edges = _symmetric(edges.select("src", "dst"))
    n = nodes.select(F.col(node_col).alias("node")).distinct().withColumn("g", group(F.col("node")))
    e = edges.select("src", "dst").withColumn("gs", group(F.col("src"))).withColumn("gd", group(F.col("dst")))
    inner = e.filter(F.col("gs") == F.col("gd")).select(F.col("gs").alias("g"), "src", "dst").checkpoint()
    cross = e.filter(F.col("gs") != F.col("gd")).select("src", "dst").checkpoint()
    seeds = sources.select(F.col(node_col).alias("node")).distinct().withColumn("d0", F.lit(0))
    dist = n.join(seeds, "node", "left").select("node", "g", F.col("d0").alias("dist")).checkpoint()

    def relax(table: pa.Table) -> pa.Table:
        rows_ = table.filter(pc.is_valid(table["node"]))
        ids = rows_["node"].to_numpy()
        d0 = rows_["dist"].cast(pa.float64()).fill_null(np.inf).to_numpy()
        d = _local_relax(ids, d0, _ints(table, "src"), _ints(table, "dst"))
        reached = ~np.isinf(d)
        return pa.table({"node": pa.array(ids, pa.int64()), "g": rows_["g"].combine_chunks(),
                         "dist": pa.array(np.where(reached, d, 0).astype(np.int64), pa.int64(), mask=~reached)})

    # groups to settle this round: at first those holding a source, later those reached anew
    active = seeds.join(n, "node").select("g").distinct()
    for _ in range(max_rounds):
        act = active.checkpoint()
        rows = (dist.join(act, "g", "left_semi")
                .select("g", "node", F.col("dist").cast("long").alias("dist"),
                        F.lit(None).cast("long").alias("src"), F.lit(None).cast("long").alias("dst"))
                .unionByName(inner.join(act, "g", "left_semi")
                             .select("g", F.lit(None).cast("long").alias("node"),
                                     F.lit(None).cast("long").alias("dist"), "src", "dst")))
        fresh = rows.groupBy("g").applyInArrow(relax, "node long, g long, dist long").checkpoint()
        settled = dist.join(act, "g", "left_anti").select("node", "g", "dist").unionByName(fresh)
        # only groups settled this round can offer shorter crossings
        cand = (cross.join(fresh.select(F.col("node").alias("src"), "dist").filter(F.col("dist").isNotNull()), "src")
                .groupBy(F.col("dst").alias("node")).agg((F.min("dist") + 1).alias("cand")))
        better = F.col("cand").isNotNull() & (F.col("dist").isNull() | (F.col("cand") < F.col("dist")))
        improved = settled.join(cand, "node").filter(better).select("node", "g", "cand").checkpoint()
        if improved.limit(1).count() == 0:
            return settled.select(F.col("node").alias(node_col), F.col("dist").cast("int").alias("distance"))
        dist = (settled.join(improved.select("node", "cand"), "node", "left")
                .select("node", "g", F.coalesce("cand", "dist").alias("dist")).checkpoint())
        active = improved.select("g").distinct()
    raise RuntimeError("distances did not settle")
