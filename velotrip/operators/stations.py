"""Per-station reports: demand profiles, ranks, shares and directory checks.

Trips are aggregated to (station, period) before anything else, so the
station that holds a large share of departures is combined map-side and
never reaches a shuffle as raw rows.  The station directory is a lookup side
joined through ``join_lookup``, which broadcasts it only behind a row-count
check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrip.functions.times import (
    days_in_month, from_wall_seconds, hour_of, parse_wall_clock, timed_trips,
    wall_seconds,
)
from velotrip.operators.joins import join_lookup


def _n():
    return F.count(F.lit(1))


def _departures(trips: DataFrame) -> DataFrame:
    """Timed trips with a known departure station."""
    return timed_trips(trips).where(F.col("departure_id").isNotNull())


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Departures per station and wall-clock hour of day."""
    return (
        _departures(trips)
        .groupBy("departure_id", hour_of(F.col("departure_ts")).alias("hour"))
        .agg(_n().alias("departures"))
    )


def round_trip_share(trips: DataFrame) -> DataFrame:
    """Per departure station: trips, trips returning to it, and their share."""
    same = F.col("return_id") == F.col("departure_id")
    return (
        trips.where(F.col("departure_id").isNotNull())
        .groupBy("departure_id")
        .agg(_n().alias("trips"), F.count(F.when(same, 1)).alias("round_trips"))
        .withColumn("share", F.col("round_trips") / F.col("trips"))
    )


def station_days(trips: DataFrame) -> DataFrame:
    """Departures per (departure_id, day)."""
    return _departures(trips).groupBy("departure_id", "day").agg(_n().alias("departures"))


def busiest_day_per_station(trips: DataFrame) -> DataFrame:
    """Per station the day with most departures (earliest on ties) and its count."""
    best = F.max(F.struct(F.col("departures"), (-F.unix_date("day")).alias("neg_day")))
    return (
        station_days(trips)
        .groupBy("departure_id")
        .agg(best.alias("_b"))
        .select(
            "departure_id",
            F.date_from_unix_date(-F.col("_b.neg_day")).alias("day"),
            F.col("_b.departures").alias("departures"),
        )
    )


def station_activity_span(trips: DataFrame) -> DataFrame:
    """First and last departure day, active days and departures per station.

    Counted per (station, day) first, so distinct days need no second
    de-duplication shuffle.
    """
    return station_days(trips).groupBy("departure_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("departures").alias("departures"),
    )


def heavy_stations(trips: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Departure stations holding at least ``min_share`` of departures with a known id.

    The total is a sum over the per-station counts (one row per station).
    """
    counts = trips.where(F.col("departure_id").isNotNull()).groupBy("departure_id").agg(
        _n().alias("departures")
    )
    total = counts.agg(F.sum("departures").alias("total"))
    return counts.join(F.broadcast(total)).select(
        "departure_id", "departures", (F.col("departures") / F.col("total")).alias("share")
    ).where(F.col("share") >= min_share)


def station_rank_by_month(trips: DataFrame) -> DataFrame:
    """Dense rank of departure stations by trips started per month, with monthly share."""
    counts = _departures(trips).groupBy("month_key", "departure_id").agg(_n().alias("departures"))
    by_month = Window.partitionBy("month_key")
    return counts.select(
        "month_key", "departure_id", "departures",
        F.dense_rank().over(by_month.orderBy(F.desc("departures"))).cast("int").alias("dense_rank"),
        (F.col("departures") / F.sum("departures").over(by_month)).alias("share"),
    )


def district_demand(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures per district and month; unknown or missing stations have district null."""
    per_station = timed_trips(trips).groupBy("month_key", "departure_id").agg(_n().alias("n"))
    lookup = stations.select(F.col("station_id").alias("departure_id"), "district")
    return (
        join_lookup(per_station, lookup, "departure_id", "left")
        .groupBy("month_key", "district")
        .agg(F.sum("n").alias("departures"))
    )


def _month_keys(counted: DataFrame) -> list[str]:
    """The distinct months of a per-month aggregate: a handful of short strings per year."""
    return sorted(r[0] for r in counted.select("month_key").distinct().collect())


def _stations_by_month(stations: DataFrame, months: list[str]) -> DataFrame:
    """Each directory row once per listed month."""
    return stations.withColumn(
        "month_key", F.explode(F.array(*[F.lit(m) for m in months]) if months else F.array().cast("array<string>"))
    )


def station_utilization(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures per dock and day for each directory station with docks and each month."""
    counts = _departures(trips).groupBy("month_key", "departure_id").agg(_n().alias("departures"))
    months = _month_keys(timed_trips(trips).groupBy("month_key").agg(_n()))
    docked = stations.where(F.col("capacity") > 0).select("station_id", "capacity")
    grid = _stations_by_month(docked, months)
    joined = grid.join(
        counts.withColumnRenamed("departure_id", "station_id"), ["month_key", "station_id"], "left"
    )
    deps = F.coalesce("departures", F.lit(0)).cast("bigint")
    return joined.select(
        "month_key", "station_id", deps.alias("departures"),
        (deps / (F.col("capacity") * days_in_month(F.col("month_key")))).alias("per_dock_day"),
    )


def idle_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Directory stations with no departure in a month that has departures."""
    timed = timed_trips(trips)
    months = _month_keys(timed.groupBy("month_key").agg(_n()))
    active = timed.where(F.col("departure_id").isNotNull()).select(
        "month_key", F.col("departure_id").alias("station_id")
    ).distinct()
    grid = _stations_by_month(stations.select("station_id", "name"), months)
    return grid.join(active, ["month_key", "station_id"], "left_anti").select(
        "month_key", "station_id", "name"
    )


# How a trip counts at its departure station and at its return station.
ENDS = {"departures": [1, 0], "returns": [0, 1]}


def _trip_ends(trips: DataFrame, **columns: list) -> DataFrame:
    """Two rows a trip from one scan: each column's first value for the departure, its second for the return."""
    ends = [F.struct(*[(F.col(v[i]) if isinstance(v[i], str) else F.lit(v[i])).alias(c) for c, v in columns.items()]) for i in (0, 1)]
    return trips.select(F.explode(F.array(*ends)).alias("end")).select("end.*")


def unknown_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Ids used in trips but absent from the directory, with departures and returns."""
    used = _trip_ends(trips, station_id=["departure_id", "return_id"], **ENDS).where("station_id is not null")
    counts = used.groupBy("station_id").agg(*[F.sum(c).alias(c) for c in ENDS])
    return counts.join(stations.select("station_id"), "station_id", "left_anti")


def station_name_mismatch(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Written station names that differ from the directory name of the same id.

    kind: 'spacing_or_case' when equal after trimming and lower-casing,
    'swedish' when equal to the directory's Swedish name, else 'other'.
    """
    ends = _trip_ends(trips, station_id=["departure_id", "return_id"], written_name=["departure_name", "return_name"])
    pairs = ends.where("station_id is not null and written_name is not null") \
        .groupBy("station_id", "written_name").agg(_n().alias("uses"))
    lookup = stations.select("station_id", F.col("name").alias("directory_name"), "name_sv")
    joined = join_lookup(pairs, lookup, "station_id").where(
        F.col("written_name") != F.col("directory_name")
    )
    def norm(c):
        return F.lower(F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))

    kind = (
        F.when(norm(F.col("written_name")) == norm(F.col("directory_name")), "spacing_or_case")
        .when(F.col("written_name") == F.col("name_sv"), "swedish")
        .otherwise("other")
    )
    return joined.select("station_id", "written_name", "directory_name", kind.alias("kind"), "uses")


def station_daily_counts(trips: DataFrame) -> DataFrame:
    """Departures by departure day and returns by return day per station id (null its own id)."""
    day = [parse_wall_clock(F.col(c)).cast("date") for c in ("departure", "return_time")]
    ends = _trip_ends(trips, day=day, station_id=["departure_id", "return_id"], **ENDS)
    return ends.where("day is not null").groupBy("day", "station_id").agg(*[F.sum(c).alias(c) for c in ENDS])


def station_flow_balance(trips: DataFrame) -> DataFrame:
    """Net flow (returns - departures) per station and day, with its running total per year."""
    daily = station_daily_counts(trips).where(F.col("station_id").isNotNull())
    net = (F.col("returns") - F.col("departures")).alias("net_flow")
    w = Window.partitionBy("station_id", F.year("day")).orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select("day", "station_id", net).withColumn("season_net", F.sum("net_flow").over(w))


def station_sliding_window_counts(trips: DataFrame, length_min: int = 60, step_min: int = 15) -> DataFrame:
    """Departures per station in ``length_min``-minute windows sliding every ``step_min`` minutes.

    Departures are first counted per station and step-aligned slot; each slot
    count then feeds the ``length_min / step_min`` windows that cover it.  The
    expansion happens after that combine, on slot counts rather than rows.
    """
    step_s = step_min * 60
    per = length_min // step_min
    slot = F.floor(wall_seconds(F.col("departure_ts")) / step_s) * step_s
    slots = _departures(trips).groupBy("departure_id", slot.alias("_slot")).agg(_n().alias("n"))
    starts = F.transform(F.sequence(F.lit(0), F.lit(per - 1)), lambda k: F.col("_slot") - k * step_s)
    return (
        slots.select("departure_id", "n", F.explode(starts).alias("_start"))
        .groupBy("departure_id", "_start")
        .agg(F.sum("n").alias("departures"))
        .select(
            "departure_id",
            from_wall_seconds(F.col("_start")).alias("window_start"),
            "departures",
        )
    )
