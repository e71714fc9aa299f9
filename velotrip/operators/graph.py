"""Station network algorithms as iterative DataFrame jobs.

Trips are first reduced to one row per station pair, so every iteration
joins and aggregates over the edge list (bounded by the square of the
station count), never over trip rows.  Each loop step is a DataFrame plan;
the driver only reads one convergence number per step.  Lineage is cut with
reliable ``checkpoint()`` into the session's shared folder every few steps,
so a lost executor recomputes at most a few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrip.sinks.storage import shared_dir

CHECKPOINT_EVERY = 5


def undirected_edges(trips: DataFrame) -> DataFrame:
    """Distinct pairs (a, b), a < b, of stations joined by at least one trip."""
    a, b = F.col("departure_id"), F.col("return_id")
    return (
        trips.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .distinct()
    )


def station_nodes(trips: DataFrame) -> DataFrame:
    """All non-null ids that occur as departure or return station."""
    return (
        trips.select(F.col("departure_id").alias("station_id"))
        .union(trips.select(F.col("return_id").alias("station_id")))
        .where(F.col("station_id").isNotNull())
        .distinct()
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b): the smallest node it is connected with.

    Alternates two steps over the edge list until it no longer changes.  First each node ties its
    larger neighbours to its smallest one, then each node ties itself and its smaller neighbours to
    the smallest of them.  Paths shrink by a factor each time, so the rounds grow with the logarithm
    of the longest path.  Edges with a null end or from a node to itself are ignored.
    """
    shared_dir(edges.sparkSession)
    stars = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")) \
        .distinct().checkpoint()

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())

    before, now = None, state(stars)
    while before != now:
        both = stars.union(stars.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("low"))
        large = both.join(low, "u").where("v > u").select(
            F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        stars = small.union(low.select("u", F.col("low").alias("v"))).distinct().checkpoint()
        before, now = now, state(stars)
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def connected_components(trips: DataFrame) -> DataFrame:
    """Each station with the smallest station id reachable from it."""
    labels = component_labels(undirected_edges(trips)).withColumnRenamed("node", "station_id")
    return station_nodes(trips).join(labels, "station_id", "left").select(
        "station_id", F.coalesce("component", "station_id").alias("component_id"))


def pagerank(trips: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_iterations: int = 500) -> DataFrame:
    """PageRank over the weighted directed trip graph, dangling mass spread evenly.

    Iterates r' = (1 - d)/N + d * (sum_u r(u) w(u,v) / W(u) + dangling / N)
    until the L1 change drops below ``tol``, or fails after ``max_iterations``.  Ranks sum to 1.
    """
    shared_dir(trips.sparkSession)
    u, v = F.col("departure_id"), F.col("return_id")
    weighted = (
        trips.where(u.isNotNull() & v.isNotNull() & (u != v))
        .groupBy(u.alias("src"), v.alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    out_w = weighted.groupBy("src").agg(F.sum("w").alias("out_total"))
    edges = weighted.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_total")).alias("p"))
    edges = edges.repartition("src").checkpoint(eager=True)
    nodes = weighted.select(F.col("src").alias("station_id")).union(
        weighted.select(F.col("dst").alias("station_id"))
    ).distinct()
    nodes = nodes.join(out_w.select(F.col("src").alias("station_id"), F.lit(True).alias("has_out")),
                       "station_id", "left").select(
        "station_id", F.coalesce("has_out", F.lit(False)).alias("has_out")
    ).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("station_id", F.lit(None).cast("double").alias("rank"))
    ranks = nodes.select("station_id", "has_out", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for step in range(1, max_iterations + 1):
        flow = edges.join(ranks.select(F.col("station_id").alias("src"), "rank"), "src").groupBy(
            F.col("dst").alias("station_id")
        ).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        base = (1 - damping) / n + damping * dangling / n
        new = ranks.join(flow, "station_id", "left").select(
            "station_id", "has_out",
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old"),
        )
        new = new.checkpoint(eager=True) if step % CHECKPOINT_EVERY == 0 else new.cache()
        delta, dangling = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks.unpersist()
        ranks = new.drop("_old")
        if delta is not None and delta < tol:
            return ranks.select("station_id", "rank")
    raise RuntimeError(f"ranks still changed by {delta} after {max_iterations} rounds")
