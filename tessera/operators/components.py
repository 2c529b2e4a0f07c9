"""Connected and strongly connected components of large graphs.

Both work on tables of edges, in rounds of joins and aggregations whose number
grows with the logarithm of the longest path.  Every round is checkpointed to the
shared folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def _stored(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _signature(edges: DataFrame):
    return edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): for every node of ``edges`` (columns a, b) the
    smallest node it can reach.

    Each round first hangs the larger neighbours of every node on its smallest
    neighbour, then each node and its smaller neighbours.  The graph shrinks to
    stars.  Minima are aggregated before they are joined back, so a node with
    very many neighbours is never gathered in one place."""
    edges = _stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _signature(edges)
    while True:
        around = _both_ways(edges)
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        edges = _stored(small.unionAll(least.select("a", F.col("m").alias("b"))).distinct())
        after = _signature(edges)
        if after == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
        before = after


# ---------------------------------------------------------------------------
# Strongly connected components.

def _trimmed(arcs: DataFrame) -> DataFrame:
    """Arcs between nodes that have arcs both in and out; others are alone."""
    entered, left = arcs.select(F.col("y").alias("n")).distinct(), arcs.select(F.col("x").alias("n")).distinct()
    return arcs.join(entered, arcs["x"] == entered["n"], "left_semi").join(left, arcs["y"] == left["n"], "left_semi")


def _bypassed(arcs: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Arcs without some of the nodes that have one arc in and one out, and those
    nodes as (v, u, w) with their neighbours u -> v -> w, which are now joined.
    Of chain nodes next to each other, the one with the highest draw goes."""
    entry = arcs.groupBy(F.col("y").alias("v")).agg(F.count("x").alias("_in"), F.min("x").alias("u")).where("_in = 1")
    exit_ = arcs.groupBy(F.col("x").alias("v")).agg(F.count("y").alias("_out"), F.min("y").alias("w")).where("_out = 1")
    chain = entry.join(exit_, "v").select("v", "u", "w", F.struct(F.xxhash64(F.lit(seed), "v").alias("h"), "v").alias("draw"))
    rival = chain.select(F.col("v").alias("n"), F.col("draw").alias("other"))
    for neighbour in ("u", "w"):
        chain = (chain.join(rival, chain[neighbour] == rival["n"], "left").where(F.col("other").isNull() | (F.col("draw") > F.col("other")))
                 .drop("n", "other"))
    gone = _stored(chain.select("v", "u", "w"))
    kept = arcs.join(gone, arcs["x"] == gone["v"], "left_anti").join(gone, arcs["y"] == gone["v"], "left_anti")
    return kept.unionAll(gone.select(F.col("u").alias("x"), F.col("w").alias("y")).where("x != y")).distinct(), gone


def _swept(arcs: DataFrame) -> DataFrame:
    """(v, component) of at least one component of the graph.  Colours run
    forward: every node takes the smallest node that reaches it.  Nodes of a
    colour that reach its origin, found by going backward, form a component."""
    colours = _stored(arcs.select(F.explode(F.array("x", "y")).alias("v")).distinct().withColumn("c", F.col("v")))
    while True:
        offered = arcs.join(colours, arcs["x"] == colours["v"]).groupBy(F.col("y").alias("v")).agg(F.min("c").alias("_offer"))
        new = _stored(colours.join(offered, "v", "left").select("v", F.least("c", "_offer").alias("c"), (F.col("_offer") < F.col("c")).alias("_new")))
        colours = new.select("v", "c")
        if new.where("_new").isEmpty():
            break
    of = colours.select(F.col("v").alias("n"), "c")
    within = _stored(arcs.join(of.withColumnRenamed("n", "x"), "x").join(of.withColumnRenamed("n", "y"), ["y", "c"]).select("x", "y"))
    found = reached = colours.where("v = c")
    while not reached.isEmpty():
        back = within.join(reached, within["y"] == reached["v"]).select(F.col("x").alias("v"), "c").distinct()
        reached = _stored(back.join(found, "v", "left_anti"))
        found = found.unionAll(reached)
    return _stored(found.select("v", F.col("c").alias("component")))


def strongly_connected_components(arcs: DataFrame) -> DataFrame:
    """(v, component): the smallest member of each node's strongly connected
    component, for every node of the directed ``arcs`` (columns x, y).

    Nodes that no cycle can pass are trimmed, and chains are bypassed, which
    halves long paths again and again.  What is left is coloured forward and
    swept backward, one component or more at a time."""
    nodes = arcs.select(F.explode(F.array("x", "y")).alias("v")).distinct()
    arcs = _stored(arcs.where("x != y").select("x", "y").distinct())
    bypassed, found, size = [], [], arcs.count()
    while size:
        arcs, gone = _bypassed(arcs, len(bypassed))
        arcs, before = _stored(_trimmed(arcs)), size
        bypassed.append(gone)
        size = arcs.count()
        if size > 0.9 * before:
            found.append(_swept(arcs))
            inside = found[-1]
            arcs = _stored(arcs.join(inside, arcs["x"] == inside["v"], "left_anti").join(inside, arcs["y"] == inside["v"], "left_anti"))
            size = arcs.count()
    named = _stored(reduce(DataFrame.unionAll, found)) if found else nodes.select("v", F.col("v").alias("component")).limit(0)
    # A bypassed node is in its neighbours' component if they share one.
    for gone in reversed(bypassed):
        ends = gone.join(named.select(F.col("v").alias("u"), F.col("component").alias("_cu")), "u", "left").join(
            named.select(F.col("v").alias("w"), F.col("component").alias("_cw")), "w", "left")
        cu, cw = F.coalesce("_cu", "u"), F.coalesce("_cw", "w")
        named = _stored(named.unionAll(ends.where(cu == cw).select("v", cu.alias("component"))))
    members = nodes.join(named, "v", "left").select("v", F.coalesce("component", "v").alias("_c"))
    least = members.groupBy("_c").agg(F.min("v").alias("component"))
    return members.join(least, "_c").select("v", "component")
