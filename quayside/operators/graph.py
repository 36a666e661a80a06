"""Graphs as arc tables: reachability, cycle-free paths and all shortest paths.

Every search is a frontier loop on the driver that only builds plans: one
join of the frontier with the arcs per hop, written to the shared
checkpoint folder so each hop's lineage stays short.  The data itself
never leaves the executors: arcs and visited nodes are joined by merging,
as a broadcast would pass them through the driver at every hop.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import checkpoint_root


def arcs_from_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct directed arcs ``src -> dst`` of edges whose ends are both non-NULL and non-empty."""
    ok = F.col(src).isNotNull() & (F.col(src) != "") & F.col(dst).isNotNull() & (F.col(dst) != "")
    return edges.filter(ok).select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()


def undirected(arcs: DataFrame) -> DataFrame:
    """Both directions of every arc, repeats merged."""
    back = arcs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return arcs.unionByName(back).distinct()


def reachable(arcs: DataFrame, start: str) -> DataFrame:
    """Nodes reachable by one or more arcs from ``start`` with the fewest hops.

    ``start`` itself appears only when it lies on a cycle.
    """
    checkpoint_root(arcs.sparkSession)
    a = arcs.checkpoint(eager=True).hint("merge")
    spark = arcs.sparkSession
    frontier = spark.createDataFrame([(start,)], "node string")
    visited = None
    for hop in count(1):
        step = frontier.join(a, frontier["node"] == a["src"]).select(F.col("dst").alias("node")).distinct()
        if visited is not None:
            step = step.join(visited.hint("merge"), "node", "left_anti")
        step = step.withColumn("hops", F.lit(hop)).checkpoint(eager=True)
        if step.isEmpty():
            break
        visited = step if visited is None else visited.unionByName(step).checkpoint(eager=True)
        frontier = step.select("node")
    if visited is None:
        return spark.createDataFrame([], "node string, hops int")
    return visited.select("node", F.col("hops").cast("int"))


def simple_paths(arcs: DataFrame, start: str) -> DataFrame:
    """Every path of one or more arcs from ``start`` that visits no node twice."""
    checkpoint_root(arcs.sparkSession)
    a = arcs.checkpoint(eager=True).hint("merge")
    spark = arcs.sparkSession
    frontier = spark.createDataFrame([([start], start)], "path array<string>, end_node string")
    found = []
    while True:
        step = (frontier.join(a, frontier["end_node"] == a["src"])
                .filter(~F.array_contains("path", F.col("dst")))
                .select(F.concat("path", F.array("dst")).alias("path"), F.col("dst").alias("end_node"))
                .checkpoint(eager=True))
        if step.isEmpty():
            break
        found.append(step)
        frontier = step
    if not found:
        return spark.createDataFrame([], "path array<string>, end_node string, hops int")
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out.select("path", "end_node", (F.size("path") - 1).cast("int").alias("hops"))


def _distances(arcs: DataFrame, start: str) -> DataFrame:
    """Fewest hops from ``start`` to every node reachable from it, ``start`` at 0."""
    spark = arcs.sparkSession
    dist = spark.createDataFrame([(start, 0)], "node string, d int")
    frontier = dist
    for hop in count(1):
        step = (frontier.join(arcs, frontier["node"] == arcs["src"]).select(F.col("dst").alias("node")).distinct()
                .join(dist.hint("merge"), "node", "left_anti").withColumn("d", F.lit(hop)).checkpoint(eager=True))
        if step.isEmpty():
            return dist
        dist = dist.unionByName(step).checkpoint(eager=True)
        frontier = step


def all_shortest_paths(links: DataFrame, a: str, b: str) -> DataFrame:
    """Every path from ``a`` to ``b`` with the least number of links.

    Distances from both ends keep only links on some shortest path
    (``d_a(u) + 1 + d_b(v) = D``); paths are then grown hop by hop along
    those links only, so no path longer than the shortest is ever built.
    """
    checkpoint_root(links.sparkSession)
    arcs = links.checkpoint(eager=True).hint("merge")
    spark = links.sparkSession
    empty = spark.createDataFrame([], "path array<string>, hops int")
    if a == b:
        return spark.createDataFrame([([a], 0)], "path array<string>, hops int")
    da = _distances(arcs, a)
    target = da.filter(F.col("node") == b).collect()
    if not target:
        return empty
    total = target[0]["d"]
    back = arcs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    db = _distances(back, b)
    on_path = (arcs.join(da.select(F.col("node").alias("src"), F.col("d").alias("du")), "src")
               .join(db.select(F.col("node").alias("dst"), F.col("d").alias("dv")).hint("merge"), "dst")
               .filter(F.col("du") + 1 + F.col("dv") == total)
               .select("src", "dst", "du").checkpoint(eager=True).hint("merge"))
    paths = spark.createDataFrame([([a], a)], "path array<string>, end_node string")
    for hop in range(total):
        layer = on_path.filter(F.col("du") == hop)
        paths = (paths.join(layer, paths["end_node"] == layer["src"])
                 .select(F.concat("path", F.array("dst")).alias("path"), F.col("dst").alias("end_node"))
                 .checkpoint(eager=True))
    return paths.filter(F.col("end_node") == b).select("path", F.lit(total).cast("int").alias("hops"))
