"""Origin-destination routes: counts, top routes, distinct routes and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrip.functions.times import timed_trips


# Counters in a sketch of frequent routes; estimates are off by 3.5 in so many trips at most.
ROUTES_TRACKED = 8192


def _n():
    return F.count(F.lit(1))


def route_counts(trips: DataFrame) -> DataFrame:
    """Trips per (month, departure_id, return_id); null ids are values of their own."""
    return (
        timed_trips(trips)
        .groupBy("month_key", "departure_id", "return_id")
        .agg(_n().alias("trips"))
    )


def _known_routes(trips: DataFrame) -> DataFrame:
    return timed_trips(trips).where(
        F.col("departure_id").isNotNull() & F.col("return_id").isNotNull()
    )


def top_routes_per_month(trips: DataFrame, k: int = 10) -> DataFrame:
    """Routes ranked within their month by trips; every route with rank <= ``k``, ties kept.

    ``rank() <= k`` over a month window lets Spark keep only the leading rows
    per month and task before the window's shuffle (window group limit).
    """
    counts = _known_routes(trips).groupBy("month_key", "departure_id", "return_id").agg(
        _n().alias("trips")
    )
    w = Window.partitionBy("month_key").orderBy(F.desc("trips"))
    return (
        counts.withColumn("rank", F.rank().over(w).cast("int"))
        .where(F.col("rank") <= k)
    )


def distinct_routes_approx(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct known routes per month (HyperLogLog++, relative std. dev. ``rsd``)."""
    route = F.struct("departure_id", "return_id")
    return (
        _known_routes(trips)
        .groupBy("month_key")
        .agg(F.approx_count_distinct(route, rsd).cast("double").alias("approx_routes"))
    )


def route_heavy_hitters(trips: DataFrame, min_share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Routes carrying about ``min_share`` or more of their month's known-route trips, with estimated counts.

    Each task keeps a sketch of at most ``ROUTES_TRACKED`` counters a month, however many routes there
    are, and the sketches are merged.  An estimate is off by less than a thousandth of the month's
    trips, so every route with the share is found, and none that lies ``2 * slack`` below it.
    """
    # More routes can't have the share.
    most = math.ceil(1 / (min_share - 2 * slack)) + 1
    found = _known_routes(trips).groupBy("month_key").agg(
        _n().alias("n"),
        F.expr(f"approx_top_k(concat_ws(' ', departure_id, return_id), {most}, {ROUTES_TRACKED})").alias("top"))
    route = F.split("route.item", " ")
    return found.select("month_key", "n", F.explode("top").alias("route")) \
        .where(F.col("route.count") >= (min_share - slack) * F.col("n")).select(
            "month_key", route[0].cast("bigint").alias("departure_id"), route[1].cast("bigint").alias("return_id"),
            F.col("route.count").cast("double").alias("approx_trips"))
