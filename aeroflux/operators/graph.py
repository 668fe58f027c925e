"""Route-network algorithms as iterated DataFrame joins.

The route graph has a directed edge ORIGIN -> DEST for every pair with at least
one non-cancelled flight, weighted by their number. Each algorithm keeps one
row per node and one per edge, iterates with a join of edges to node values
and a grouped aggregate, and reads back only a scalar per round (change or
frontier size) to decide when to stop. Every round is written to the shared
checkpoint folder so the plan and lineage stay short and a lost executor
costs at most one round. Algorithms run until their answer is complete; with a
limit on the rounds, reaching it first is an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroflux.operators.analytics import route_counts
from aeroflux.session import BROADCAST_MAX_ROWS, store

DAMPING = 0.85
TOLERANCE = 1e-10
NODES_PER_PART = 50_000


def route_edges(flights: DataFrame) -> DataFrame:
    """SRC, DST, W: directed route edges weighted by non-cancelled flights."""
    return route_counts(flights).select(
        F.col("ORIGIN").alias("SRC"), F.col("DEST").alias("DST"), F.col("N_FLIGHTS").alias("W"))


def _nodes(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("SRC").alias("NODE"))
            .union(edges.select(F.col("DST").alias("NODE"))).distinct())


def _round(df: DataFrame) -> DataFrame:
    return store(df, "graph-round")


def _rounds(limit: int | None) -> Iterator[int]:
    """1, 2, 3, ...; raises when an algorithm asks for more than ``limit`` rounds."""
    for k in count(1):
        if limit is not None and k > limit:
            raise RuntimeError(f"not complete after {limit} rounds")
        yield k


def pagerank(edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE,
             max_rounds: int | None = None) -> DataFrame:
    """AIRPORT, RANK_SCORE: weighted PageRank with dangling mass spread evenly.

    r(v) = (1 - d)/n + d (sum over u->v of r(u) W(u,v)/Wout(u) + D/n), where D is
    the rank held by nodes without outgoing edges; iterate until the summed
    absolute change is below ``tolerance``.
    """
    edges = _round(edges.filter(F.col("SRC").isNotNull() & F.col("DST").isNotNull()))
    out_w = edges.groupBy("SRC").agg(F.sum("W").alias("WOUT"))
    share = _round(edges.join(out_w, "SRC").select(
        "SRC", "DST", (F.col("W") / F.col("WOUT")).alias("P")))
    nodes = _round(_nodes(edges).join(
        out_w.select(F.col("SRC").alias("NODE"), F.lit(True).alias("HAS_OUT")), "NODE", "left")
        .select("NODE", F.coalesce("HAS_OUT", F.lit(False)).alias("HAS_OUT")))
    n, n_dangling = nodes.agg(
        F.count(F.lit(1)), F.sum(F.when(~F.col("HAS_OUT"), 1).otherwise(0))).first()
    if n == 0:
        return nodes.select(F.col("NODE").alias("AIRPORT"), F.lit(0.0).alias("RANK_SCORE"))
    # Node-sized tables (at most one row per airport code) are broadcast when
    # the counted node total is within the bound; the edges stay partitioned.
    small = n <= BROADCAST_MAX_ROWS

    def node_side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    # node tables are split into parts of about NODES_PER_PART rows
    parts = max(1, min(edges.sparkSession.sparkContext.defaultParallelism, n // NODES_PER_PART))

    ranks = _round(nodes.withColumn("R", F.lit(1.0 / n)))
    dangling = (n_dangling or 0) / n
    for _ in _rounds(max_rounds):
        incoming = share.join(node_side(ranks.select(F.col("NODE").alias("SRC"), "R")), "SRC")\
            .groupBy(F.col("DST").alias("NODE")).agg(F.sum(F.col("R") * F.col("P")).alias("IN"))
        new = _round(ranks.join(node_side(incoming), "NODE", "left").select(
            "NODE", "HAS_OUT", F.col("R").alias("OLD"),
            (F.lit((1 - damping) / n)
             + F.lit(damping) * (F.coalesce("IN", F.lit(0.0)) + F.lit(dangling / n))).alias("R"))
            .coalesce(parts))
        change, dangling = new.agg(
            F.sum(F.abs(F.col("R") - F.col("OLD"))),
            F.sum(F.when(~F.col("HAS_OUT"), F.col("R")).otherwise(0.0)),
        ).first()
        ranks = new.drop("OLD")
        if change < tolerance:
            break
    return ranks.select(F.col("NODE").alias("AIRPORT"), F.col("R").alias("RANK_SCORE"))


def _roots(parents: DataFrame, max_rounds: int | None) -> DataFrame:
    """SRC, PARENT with every parent replaced by the last of its chain of parents."""
    for _ in _rounds(max_rounds):
        above = parents.select(F.col("SRC").alias("PARENT"), F.col("PARENT").alias("ABOVE"))
        new = _round(parents.join(above, "PARENT").select("SRC", "PARENT", "ABOVE"))
        parents = new.select("SRC", F.col("ABOVE").alias("PARENT"))
        if new.filter("ABOVE != PARENT").limit(1).count() == 0:
            return parents


def component_labels(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """NODE, LABEL: the smallest node that each node of SRC, DST is connected with.

    Every round hangs each node below its smallest neighbour, follows these
    chains to their ends, and joins the nodes of a chain into one. At least half
    of the nodes that still have links vanish, so long chains take few rounds.
    """
    edges = _round(edges.select("SRC", "DST").filter("SRC IS NOT NULL AND DST IS NOT NULL"))
    labels = _round(_nodes(edges).select("NODE", F.col("NODE").alias("LABEL")))
    links = _round(edges.union(edges.select("DST", "SRC")).filter("SRC != DST").distinct())
    rounds = _rounds(max_rounds)
    while links.limit(1).count():
        next(rounds)
        parents = _roots(_round(links.groupBy("SRC").agg(
            F.least("SRC", F.min("DST")).alias("PARENT"))), max_rounds)
        labels = _round(labels.join(parents, F.col("LABEL") == F.col("SRC"), "left").select(
            "NODE", F.coalesce("PARENT", "LABEL").alias("LABEL")))
        ends = parents.select(F.col("SRC").alias("DST"), F.col("PARENT").alias("END"))
        links = _round(links.join(parents, "SRC").join(ends, "DST").filter("PARENT != END")
                       .select(F.col("PARENT").alias("SRC"), F.col("END").alias("DST")).distinct())
    return labels


def connected_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """AIRPORT, COMPONENT (smallest code in it), COMPONENT_SIZE, ignoring direction."""
    labels = component_labels(edges, max_rounds)
    sizes = labels.groupBy("LABEL").agg(F.count(F.lit(1)).alias("COMPONENT_SIZE"))
    return labels.join(sizes, "LABEL").select(
        F.col("NODE").alias("AIRPORT"), F.col("LABEL").alias("COMPONENT"), "COMPONENT_SIZE")


def busiest_origin(edges: DataFrame) -> str | None:
    """Origin with the most non-cancelled flights (ties: smallest code)."""
    row = (edges.groupBy("SRC").agg(F.sum("W").alias("N"))
           .orderBy(F.col("N").desc(), F.col("SRC").asc()).limit(1).first())
    return row["SRC"] if row else None


def min_hops(edges: DataFrame, start: str | None = None, max_rounds: int | None = None) -> DataFrame:
    """AIRPORT, HOPS: fewest directed legs from ``start`` (default: busiest origin).

    Breadth-first search: each round joins the frontier to the edges and keeps
    only nodes not reached before (anti join); stops when the frontier is empty.
    """
    edges = _round(edges)
    links = _round(edges.select("SRC", "DST").filter(
        F.col("SRC").isNotNull() & F.col("DST").isNotNull()).distinct())
    if start is None:
        start = busiest_origin(edges)
    spark = edges.sparkSession
    reached = _round(spark.createDataFrame([(start, 0)], "AIRPORT string, HOPS int"))
    frontier = reached
    for hops in _rounds(max_rounds):
        nxt = (frontier.select(F.col("AIRPORT").alias("SRC")).join(links, "SRC")
               .select(F.col("DST").alias("AIRPORT")).distinct()
               .join(reached, "AIRPORT", "left_anti")
               .select("AIRPORT", F.lit(hops).alias("HOPS")))
        frontier = _round(nxt)
        if frontier.limit(1).count() == 0:
            break
        reached = _round(reached.union(frontier))
    return reached
