"""Read-only reports over the input tables.

Each function takes a session and the folder holding the tables
(``<data_dir>/<table>.parquet``) and returns the report as a DataFrame; the
work is planned lazily and runs when the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from velotrip.operators import aggregates as A
from velotrip.operators import deliveries
from velotrip.operators import events as E
from velotrip.operators import graph as G
from velotrip.operators import metrics as M
from velotrip.operators import models as ML
from velotrip.operators import quality as Q
from velotrip.operators import routes as R
from velotrip.operators import series as S
from velotrip.operators import stations as ST
from velotrip.operators import usage as U
from velotrip.sources import dumps as D
from velotrip.sources import tables as T


def _trips(spark, data_dir):
    return T.trips(spark, data_dir)


# Trip counts and means ------------------------------------------------------

def departure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips started per departure station name over the whole trips table."""
    return A.departure_counts(_trips(spark, data_dir))


def return_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips ended per return station name over the whole trips table."""
    return A.return_counts(_trips(spark, data_dir))


def trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per departure month, with a null month for unreadable departures."""
    return A.trip_count(_trips(spark, data_dir))


def trip_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-trip speed in km/h."""
    return A.trip_speed(_trips(spark, data_dir))


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded daily means of distance, duration, speed and temperature."""
    return A.daily_stats(_trips(spark, data_dir))


def monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and means per departure month."""
    return A.monthly_stats(_trips(spark, data_dir))


def stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and means rolled up over day, month, year and total."""
    return A.stats_rollup(_trips(spark, data_dir))


def temperature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean duration and mean speed per two-degree temperature band."""
    return A.temperature_bins(_trips(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per month and five-minute duration bucket."""
    return A.duration_histogram(_trips(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per ISO weekday and hour."""
    return A.weekday_hour_profile(_trips(spark, data_dir))


def trip_percentiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank p50 and p90 of distance and duration per month."""
    return A.trip_percentiles_exact(_trips(spark, data_dir))


def duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate duration quantiles per month within 1% rank error."""
    return A.duration_quantiles_approx(_trips(spark, data_dir))


def temperature_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, correlation of daily trips with daily mean temperature."""
    return A.temperature_demand_correlation(_trips(spark, data_dir))


def duration_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of duration on distance and temperature."""
    return A.duration_regression(_trips(spark, data_dir))


# Time series ------------------------------------------------------------------

def daily_trips_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips over every calendar day of the departure span."""
    return S.daily_trips_filled(_trips(spark, data_dir))


def daily_trips_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing mean of gap-filled daily trips."""
    return S.daily_trips_moving_avg(_trips(spark, data_dir))


def season_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips with the year-to-date running total."""
    return S.season_running_totals(_trips(spark, data_dir))


def monthly_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips against the same month a year earlier."""
    return S.monthly_yoy(_trips(spark, data_dir))


def daily_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's busiest hour and its share."""
    return S.daily_peak_hour(_trips(spark, data_dir))


# Stations -----------------------------------------------------------------------

def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per station and hour of day."""
    return ST.hourly_profile(_trips(spark, data_dir))


def round_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of round trips per departure station."""
    return ST.round_trip_share(_trips(spark, data_dir))


def busiest_day_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's busiest departure day."""
    return ST.busiest_day_per_station(_trips(spark, data_dir))


def station_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last day, active days and departures per station."""
    return ST.station_activity_span(_trips(spark, data_dir))


def heavy_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with at least 1% of departures."""
    return ST.heavy_stations(_trips(spark, data_dir))


def station_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank and share of departure stations per month."""
    return ST.station_rank_by_month(_trips(spark, data_dir))


def district_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per district and month."""
    return ST.district_demand(_trips(spark, data_dir), T.stations(spark, data_dir))


def station_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per dock and day per station and month."""
    return ST.station_utilization(_trips(spark, data_dir), T.stations(spark, data_dir))


def idle_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory stations without departures in a month."""
    return ST.idle_stations(_trips(spark, data_dir), T.stations(spark, data_dir))


def unknown_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids used in trips but missing from the directory."""
    return ST.unknown_stations(_trips(spark, data_dir), T.stations(spark, data_dir))


def station_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Written station names that differ from the directory."""
    return ST.station_name_mismatch(_trips(spark, data_dir), T.stations(spark, data_dir))


def station_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and returns per station and day."""
    return ST.station_daily_counts(_trips(spark, data_dir))


def station_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net flow per station and day with its season running total."""
    return ST.station_flow_balance(_trips(spark, data_dir))


def station_sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per station in 60-minute windows sliding by 15 minutes."""
    return ST.station_sliding_window_counts(_trips(spark, data_dir))


# Routes and network ---------------------------------------------------------------

def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per route and month."""
    return R.route_counts(_trips(spark, data_dir))


def top_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten busiest routes per month, ties kept."""
    return R.top_routes_per_month(_trips(spark, data_dir))


def distinct_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct routes per month."""
    return R.distinct_routes_approx(_trips(spark, data_dir))


def route_heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes with at least 1% of their month's trips."""
    return R.route_heavy_hitters(_trips(spark, data_dir))


def station_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the station network."""
    return G.connected_components(_trips(spark, data_dir))


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of stations over the trip flow graph."""
    return G.pagerank(_trips(spark, data_dir))


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations clustered by hourly and weekday demand profile."""
    return ML.station_usage_clusters(_trips(spark, data_dir), T.stations(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day departure forecast per station."""
    return ML.demand_forecast(_trips(spark, data_dir), T.stations(spark, data_dir))


# Quality -------------------------------------------------------------------------

def parse_time_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's wall-clock departure time.

    The returned DataFrame carries an ``observation`` whose
    ``null_departure_ts`` metric is the number of rows without a time once
    the result has been computed.
    """
    obs = Observation("parse_time_lenient")
    out = Q.parse_time_lenient(_trips(spark, data_dir)).observe(
        obs, F.count(F.when(F.col("departure_ts").isNull(), 1)).alias("null_departure_ts")
    )
    out.observation = obs
    return out


def parse_time_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, missing and invalid departure counts and a pass flag."""
    return Q.parse_time_strict(_trips(spark, data_dir), T.landed_files(spark, data_dir))


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts per landed trip file."""
    return Q.trip_quality_report(_trips(spark, data_dir))


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files holding trips from months other than the one they are named for."""
    return Q.late_rows(_trips(spark, data_dir), T.landed_files(spark, data_dir))


def redelivered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object keys landed more than once."""
    return Q.redelivered_keys(T.landed_files(spark, data_dir))


def raw_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines after the header that are blank or malformed."""
    return D.rejected_lines(T.raw_lines(spark, data_dir))


def resolve_time_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time column and measure presence per landed object and dump header."""
    from velotrip.functions import csv_records as csv

    landed = T.landed_files(spark, data_dir).where(F.col("header").isNotNull()).select(
        F.lit("landed").alias("source"), F.col("object_key").alias("name"), "file_id", "header"
    )
    dumps = D.headers(T.raw_lines(spark, data_dir)).select(
        F.lit("dump").alias("source"), F.col("file_name").alias("name"),
        F.lit(None).cast("bigint").alias("file_id"), "header",
    )
    fields = F.split(F.col("header"), ",")
    return landed.unionByName(dumps).select(
        "source", "name", "file_id",
        csv.time_column(fields).alias("time_column"),
        csv.has_measures(fields).alias("has_measures"),
    )


# Use of stations and fleet ---------------------------------------------------------

def station_stock_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes and free docks each station needs at the start of each day."""
    return U.stock_plan(_trips(spark, data_dir))


def station_quiet_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest stretch without use of each station and year."""
    return U.quiet_spells(_trips(spark, data_dir))


def bikes_on_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most trips under way at once on each day."""
    return U.bikes_on_road(_trips(spark, data_dir))


def route_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance ridden on each route against the straight line."""
    return U.route_detours(_trips(spark, data_dir), T.stations(spark, data_dir))


def unstorable_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """File days whose mean speed would be infinite."""
    return U.unstorable_days(_trips(spark, data_dir))


def restated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily figures of re-landed files before and after."""
    return U.restated_days(T.landed_files(spark, data_dir), _trips(spark, data_dir))


def trips_in_quiet_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips under way in the whole system while a station stood unused."""
    return U.trips_in_quiet_spells(_trips(spark, data_dir))


def nearest_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other stations within 500 metres of each station."""
    return U.nearest_alternatives(T.stations(spark, data_dir))


def demand_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day in each year on which a station's share of all departures shifted most."""
    return U.demand_changes(_trips(spark, data_dir))


def delivery_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files grouped into the deliveries they came in."""
    return deliveries.delivery_batches(T.landed_files(spark, data_dir), _trips(spark, data_dir))


# Notifications ---------------------------------------------------------------------

def event_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications received more than once."""
    return E.event_redeliveries(T.arrival_events(spark, data_dir))


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notified raw CSV objects with no landed version at receipt."""
    return E.orphan_events(T.arrival_events(spark, data_dir), T.landed_files(spark, data_dir))


def unnotified_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current raw CSV objects no notification announced."""
    return E.unnotified_files(T.arrival_events(spark, data_dir), T.landed_files(spark, data_dir))


def file_arrival_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from landing to first notification per object version."""
    return E.file_arrival_latency(T.arrival_events(spark, data_dir), T.landed_files(spark, data_dir))


# Metrics without writes ------------------------------------------------------------------

def metric_items(spark: SparkSession, data_dir: str, clock: str | None = None) -> DataFrame:
    """DailyAgg items from the daily means of all trips."""
    return M.metric_items(_trips(spark, data_dir), M.clock_text(clock))


def metrics_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored DailyAgg items against items recomputed from all trips."""
    recomputed = M.metric_items(_trips(spark, data_dir), M.clock_text(None))
    return M.audit(T.daily_metrics(spark, data_dir), recomputed)

