"""Jobs that write tables: the monthly split, the raw zone, exports and the metrics table.

Each job takes the session, the folder of input tables and, optionally, the
folder to write into.  Without one, a fresh folder under the session's
shared folder (``spark.checkpoint.dir``) is used, so outputs are visible to
every executor.  Jobs return a DataFrame read back from, or summarising,
what they wrote; side outputs (quarantines, dead letters, rejected files)
are written beside the main output and named in ``JobOutput.paths``.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from velotrip.functions import csv_records as csv
from velotrip.functions.times import parse_wall_clock
from velotrip.operators import events as E
from velotrip.operators import metrics as M
from velotrip.operators import quality as Q
from velotrip.operators import temperatures
from velotrip.operators.aggregates import daily_means
from velotrip.operators.joins import join_lookup
from velotrip.sinks import day_medians, metrics_table
from velotrip.sinks import files as out
from velotrip.sinks import zone as raw_zone
from velotrip.sinks.storage import fresh_dir, shared_dir
from velotrip.sources import dumps as D
from velotrip.sources import tables as T
from velotrip.sources.raw_zone import (
    DELIVERY_KEY, all_versions, current_objects, latest_raw_csv_versions, latest_versions,
)
from velotrip.sources.trip_files import read_trip_files

log = logging.getLogger("velotrip")

TRIP_COLUMNS = T.TRIP_COLUMNS


def _target(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or fresh_dir(spark, name)


# Monthly split of raw dumps ---------------------------------------------------------

# Lines of a dump that may share one output file, which bounds what one task sorts and writes.
LINES_PER_FILE = 1_000_000
SPLIT_REPORT = ("month_key string, rows bigint, dropped bigint, quarantined bigint, "
                "first_departure timestamp_ntz, last_departure timestamp_ntz, file_name string")


def split_dumps(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Split dump records into CSV files by departure month, and return the report of these dumps.

    ``<out_dir>/months/month_key=<yyyy-MM>/file_name=<dump>/`` holds a dump's records of a month
    under the dump's own header, with the time as wall clock and all other text unchanged.
    Malformed and blank lines go to ``<out_dir>/quarantine``.  Several dumps can share the
    folder, at once or in turn: splitting a dump again replaces its own records only, and leaves
    a file with just the header where it has none any more.  ``<out_dir>/report`` counts, for
    each dump and month, the rows written; the row without a month counts the records dropped
    for want of a time and the lines quarantined.
    """
    shared_dir(spark)
    # Matching a line takes longer than writing and reading it, so it is done once, for all outputs.
    staged = fresh_dir(spark, "split_lines")
    D.split_lines(lines).withColumn("chunk", F.floor(F.col("line_no") / LINES_PER_FILE)).write.parquet(staged)
    parsed = spark.read.parquet(staged)
    counts = parsed.groupBy("file_name", "header", "status", "month_key", "chunk").agg(
        F.count(F.lit(1)).alias("n"), F.min("departure_ts").alias("first"), F.max("departure_ts").alias("last")
    ).checkpoint(eager=True)
    dumps = D.headers(lines).select("file_name", "header").checkpoint(eager=True)
    record, month = F.col("status") == "record", F.col("month_key")
    outputs = {
        "months": (["month_key", "file_name", "chunk"], record & month.isNotNull()),
        "quarantine": (["status", "file_name", "chunk"], ~record),
    }
    for name, (parts, wanted) in outputs.items():
        path = os.path.join(out_dir, name)
        # A partition of an earlier run gets at least a header, so that it is replaced in any case.
        before = out.written_partitions(spark, path, parts).join(dumps, "file_name")
        files = counts.where(wanted).select(*parts, "header").unionByName(before.select(*parts, "header")) \
            .withColumn("chunk", F.col("chunk").cast("bigint")).distinct().checkpoint(eager=True)
        out.write_lines(parsed.where(wanted), files, path, parts, "line_no")
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    found = counts.groupBy("file_name", "month_key").agg(
        total(record & month.isNotNull()).alias("rows"), total(record & month.isNull()).alias("dropped"),
        total(~record).alias("quarantined"), F.min("first").alias("first_departure"), F.max("last").alias("last_departure"))
    report = dumps.select("file_name").join(found, "file_name", "left").checkpoint(eager=True)
    report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "file_name").parquet(os.path.join(out_dir, "report"))
    dropped = report.agg(F.sum("dropped")).first()[0]
    log.info("monthly split: %d records dropped for missing or unreadable time", dropped or 0)
    return report


def split_contents(spark: SparkSession, out_dir: str) -> DataFrame:
    """What a folder of split dumps holds: rows and first and last departure per month and dump."""
    report = spark.read.schema(SPLIT_REPORT).parquet(os.path.join(out_dir, "report"))
    return report.where(F.col("month_key").isNotNull()).select(
        "month_key", "file_name", "rows", "first_departure", "last_departure")


def monthly_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the raw dumps by departure month; one summary row per month written in this run."""
    report = split_dumps(spark, T.raw_lines(spark, data_dir), _target(spark, out_dir, "monthly_split"))
    return report.where(F.col("month_key").isNotNull()).groupBy("month_key").agg(
        F.sum("rows").alias("rows")
    ).select("month_key", F.format_string("bikes_%s.csv", "month_key").alias("file_label"), "rows")


MONTH_FILE_HEADER = ["Departure", "Return", "Departure station id", "Departure station name", "Return station id",
                     "Return station name", "Covered distance (m)", "Duration (sec)", "Air temperature (degC)"]
MONTH_FILE_CSV = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_month_files(spark: SparkSession, lines: DataFrame, out_dir: str) -> None:
    """Write the records of all dumps together as one plain file ``bikes_<yyyy-MM>.csv`` per month in ``out_dir``.

    Dumps name their columns differently, so records bind by position under one header.  A month is one
    file, so one task writes it, in a stream.  Files are written aside and then renamed: readers never see
    half a file, and a rerun replaces each month's file.  ``out_dir/quarantine`` lists lines that aren't
    records.  The number of records dropped for want of a time is logged.
    """
    out.write_table(D.rejected_lines(lines), os.path.join(out_dir, "quarantine"))
    dropped = Observation("records without a time")
    records = D.split_records(lines).observe(dropped, F.count_if(F.col("month_key").isNull()).alias("n"))
    texts = [F.col("departure_ts").cast("string"), *[F.col(c) for c in D.RECORD_COLUMNS[1:]]]
    aside = os.path.join(out_dir, f"_unfinished-{uuid.uuid4().hex}")
    records.where("month_key is not null") \
        .select(*[c.alias(name) for c, name in zip(texts, MONTH_FILE_HEADER)], "month_key") \
        .repartition("month_key").write.partitionBy("month_key").options(**MONTH_FILE_CSV).csv(aside)
    log.info("month files: %d records dropped for missing or unreadable time", dropped.get["n"])
    files = spark.read.format("binaryFile").schema(out.LISTED + ", month_key string").load(aside)
    out.move_files(spark, [(r.path, os.path.join(out_dir, f"bikes_{r.month_key}.csv"))
                           for r in files.select("path", "month_key").collect()])


def read_month_files(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all month files in ``folder``, with ``file_name`` and the departure time typed."""
    schema = ", ".join(f"{c} string" for c in D.RECORD_COLUMNS)
    rows = spark.read.options(**MONTH_FILE_CSV).schema(schema).csv(os.path.join(folder, "bikes_*.csv"))
    return rows.select(F.col("_metadata.file_name").alias("file_name"), parse_wall_clock(F.col("departure")).alias("departure_ts"),
                       *D.RECORD_COLUMNS[1:])


def monthly_csv_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One CSV file per departure month from all raw dumps, under the name that upload jobs look for; read back."""
    target = _target(spark, out_dir, "monthly_csv_files")
    write_month_files(spark, T.raw_lines(spark, data_dir), target)
    return read_month_files(spark, target)


def split_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump: lines, rejected lines, records dropped for time, records written, months."""
    lines = T.raw_lines(spark, data_dir)
    record, month = F.col("status") == "record", F.col("month_key")
    counts = D.split_lines(lines).groupBy("file_name").agg(
        F.count_if(~record).alias("rejected"),
        F.count_if(record & month.isNull()).alias("dropped"),
        F.count_if(record & month.isNotNull()).alias("written"),
        F.count_distinct(month).alias("months"),
    )
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines")).join(
        counts, "file_name", "left"
    ).select("file_name", "lines", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                     for c in ("rejected", "dropped", "written", "months")])


def csv_scan_raw(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dump records bound by position, every value as text; lines left out are listed in ``rejected_lines``."""
    lines = T.raw_lines(spark, data_dir)
    out.write_table(D.rejected_lines(lines), os.path.join(_target(spark, out_dir, "csv_scan_raw"), "rejected_lines"))
    return D.raw_records(lines)


def csv_scan_typed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed dump records; records with non-numeric id or measure text go to a quarantine table."""
    typed, quarantine = D.typed_records(T.raw_lines(spark, data_dir))
    target = _target(spark, out_dir, "csv_scan_typed")
    out.write_table(quarantine, os.path.join(target, "quarantine"))
    return typed


def dump_to_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    clock: str | None = None) -> DataFrame:
    """Split the dumps by month, then upsert DailyAgg items computed from each month partition.

    Measures are bound by header name and read from the split's own output,
    so the items come from exactly the rows written.  Records with
    non-numeric measure text are quarantined.
    """
    target = _target(spark, out_dir, "dump_to_metrics")
    lines = T.raw_lines(spark, data_dir)
    # Parsed once and materialised in the shared folder: three outputs read it.
    classified = D.split_records_with_rejects(lines).checkpoint(eager=True)
    out.write_table(
        classified.where(F.col("status") != "record").select("file_name", "line_no", F.col("status").alias("reason")),
        os.path.join(target, "quarantine"),
    )
    recs = classified.where((F.col("status") == "record") & F.col("departure_ts").isNotNull())
    ok = D.measure_ok(F.col("distance_text")) & D.measure_ok(F.col("duration_text")) & D.measure_ok(
        F.col("temperature_text")
    )
    bad = recs.where(~ok).select("file_name", "line_no", "distance_text", "duration_text", "temperature_text")
    out.write_table(bad, os.path.join(target, "measure_quarantine"))
    rows = recs.where(ok).select(
        F.col("departure_ts").alias("departure"),
        D.measure_value(F.col("distance_text")).alias("distance_m"),
        D.measure_value(F.col("duration_text")).alias("duration_s"),
        D.measure_value(F.col("temperature_text")).alias("air_temp_c"),
        "month_key",
    )
    months = os.path.join(target, "months")
    out.write_month_partitions(rows, months)
    zone = spark.read.parquet(months)
    items = M.to_items(daily_means(zone.withColumn("day", F.col("departure").cast("date"))), M.clock_text(clock))
    table = os.path.join(target, "daily_metrics")
    metrics_table.create(T.daily_metrics(spark, data_dir), table)
    metrics_table.upsert(spark, table, items)
    return metrics_table.read(spark, table)


# Raw zone ---------------------------------------------------------------------------

# The month that the one-month jobs read unless told otherwise.
DEFAULT_MONTH = "2020-05"
EXPORTS = {
    "departure": ("departure_counts", "Departure station name,trips_started"),
    "return": ("return_counts", "Return station name,trips_ended"),
}


def raw_zone_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest current delivery objects into the month-partitioned raw zone; summary per key."""
    zone = os.path.join(_target(spark, out_dir, "raw_zone"), "zone")
    objects = current_objects(T.landed_files(spark, data_dir))
    raw_zone.take_in(spark, objects, T.trips(spark, data_dir), zone)
    return raw_zone.ledger(spark, zone).join(objects.select("file_id"), "file_id", "left_semi").select(
        "object_key", "file_id", "month_key", "rows")


def refresh_zone(spark: SparkSession, files: DataFrame, trips: DataFrame, zone: str) -> DataFrame:
    """Take every version in ``files`` that the zone lacks into it, replaced ones too; returns the ledger."""
    raw_zone.take_in(spark, all_versions(files), trips, zone)
    return raw_zone.ledger(spark, zone)


def month_scan(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
               out_dir: str | None = None) -> DataFrame:
    """All trip rows of one raw-zone month; fails when the month holds none.

    Only this month's objects are brought into the zone, and only its partition is read.
    """
    zone = os.path.join(_target(spark, out_dir, "raw_zone"), "zone")
    objects = current_objects(T.landed_files(spark, data_dir)).where(F.col("month_key") == month)
    raw_zone.take_in(spark, objects, T.trips(spark, data_dir), zone)
    rows = raw_zone.read_rows(spark, zone, objects).select(*TRIP_COLUMNS)
    if rows.isEmpty():
        raise ValueError(f"raw zone holds no rows for month {month}")
    return rows


def _side_counts(rows: DataFrame) -> DataFrame:
    """Trips per (month, side, station name): both sides from one scan and one shuffle.

    Each row is emitted once per side before the aggregate; partial
    aggregation combines a busy station's rows before the shuffle.
    """
    sides = F.array(
        F.struct(F.lit("departure").alias("side"), F.col("departure_name").alias("station_name")),
        F.struct(F.lit("return").alias("side"), F.col("return_name").alias("station_name")),
    )
    return (
        rows.select("month_key", F.explode(sides).alias("_s"))
        .groupBy("month_key", F.col("_s.side").alias("side"), F.col("_s.station_name").alias("station_name"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def export_popularity(counts: DataFrame, months: DataFrame, out_dir: str) -> None:
    """Write one departure and one return CSV file for each of ``months``, replacing earlier ones.

    A month without trips gets files that hold only the header.  Other months' files stay.
    """
    for side, (name, header) in EXPORTS.items():
        lines = counts.where(F.col("side") == side).select(
            "month_key", "station_name", F.to_csv(F.struct("station_name", "trips"), {"escape": '"'}).alias("text"))
        out.write_lines(lines, months.select("month_key", F.lit(header).alias("header")).distinct(),
                        os.path.join(out_dir, name), ["month_key"], "station_name")


def station_popularity(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                       out_dir: str | None = None) -> DataFrame:
    """Trips started and ended per station name for one raw-zone month, exported as CSV."""
    target = _target(spark, out_dir, "station_popularity")
    rows = month_scan(spark, data_dir, month, target).withColumn("month_key", F.lit(month))
    counts = _side_counts(rows).checkpoint(eager=True)
    total = counts.where(F.col("side") == "departure").agg(F.sum("trips")).first()[0]
    log.info("station popularity %s: %d trips", month, total)
    export_popularity(counts, spark.range(1).select(F.lit(month).alias("month_key")),
                      os.path.join(target, "metrics"))
    return counts.select("side", "station_name", "trips")


def refresh_popularity(spark: SparkSession, files: DataFrame, trips: DataFrame, target: str,
                       since: str | None = None) -> DataFrame:
    """Bring the raw zone and the monthly exports under ``target`` up to date; counts of the months redone.

    With ``since``, only months with a current object landed at or after that time are read and
    exported again; without it, all months are.
    """
    shared_dir(spark)
    objects = current_objects(files)
    if since is not None:
        late = objects.where(F.col("modified_at") >= F.lit(since).cast("timestamp_ntz"))
        objects = objects.join(late.select("month_key").distinct(), "month_key", "left_semi")
    objects = objects.checkpoint(eager=True)
    zone = os.path.join(target, "zone")
    raw_zone.take_in(spark, objects, trips, zone)
    counts = _side_counts(raw_zone.read_rows(spark, zone, objects)).checkpoint(eager=True)
    export_popularity(counts, objects.select("month_key").distinct(), os.path.join(target, "metrics"))
    return counts


def station_popularity_all_months(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Station popularity of every raw-zone month in one run; two export files per month."""
    return refresh_popularity(spark, T.landed_files(spark, data_dir), T.trips(spark, data_dir),
                              _target(spark, out_dir, "station_popularity_all_months"))


# Quality outputs ---------------------------------------------------------------------

def quarantine_bad_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean trips and the quarantine of trips without a usable time; return the quarantine."""
    target = _target(spark, out_dir, "quarantine_bad_trips")
    clean, quarantine = Q.split_quarantine(T.trips(spark, data_dir))
    out.write_table(clean, os.path.join(target, "clean"))
    out.write_table(quarantine, os.path.join(target, "quarantine"))
    return spark.read.parquet(os.path.join(target, "quarantine"))


def clean_trips_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean trips of all current files by departure month, and return them.

    ``quarantine`` holds trips without a readable departure; ``report`` counts the rows read,
    quarantined, collapsed as copies and kept, observed while the table is written.
    """
    target = _target(spark, out_dir, "clean_trips")
    files = T.landed_files(spark, data_dir).where(F.col("object_key").rlike(DELIVERY_KEY))
    current = latest_versions(files, ("bucket", "object_key")).select("file_id")
    trips = join_lookup(T.trips(spark, data_dir), current, "file_id")
    out.write_table(Q.split_quarantine(trips)[1], os.path.join(target, "quarantine"))
    clean, seen, kept = Q.clean_trips(trips, T.stations(spark, data_dir))
    path = out.write_month_partitions(clean, os.path.join(target, "trips"))
    counts = seen.get | kept.get
    counts["collapsed"] = counts["read"] - counts["quarantined"] - counts["kept"]
    log.info("clean trips: %s", counts)
    report = spark.createDataFrame([tuple(counts[c] for c in ("read", "quarantined", "collapsed", "kept"))],
                                   "read bigint, quarantined bigint, collapsed bigint, kept bigint")
    out.write_table(report.coalesce(1), os.path.join(target, "report"))
    return spark.read.schema(clean.schema).parquet(path).drop("month_key")


def temperature_fill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all trips with missing temperatures filled from the day's last reading, and return what was filled."""
    shared_dir(spark)
    target = _target(spark, out_dir, "temperature_fill")
    trips = T.trips(spark, data_dir)
    readings = temperatures.last_readings(trips).checkpoint()
    out.write_table(temperatures.fill(trips, readings), os.path.join(target, "trips"))
    return temperatures.fills(trips, readings)


def trip_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the deduplicated trips table; return one row per group of copies."""
    target = _target(spark, out_dir, "trip_dedup")
    groups = Q.trip_copies(Q.copies_together(T.trips(spark, data_dir)))
    out.write_table(groups.select("file_id", "line_no", *Q.TRIP_VALUE_COLUMNS, "copies"), target)
    return spark.read.parquet(target).select("file_id", "line_no", "copies")


def decode_arrivals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw CSV records of every notification; rows naming nothing go to a dead-letter table."""
    events = T.arrival_events(spark, data_dir)
    records, dead = E.decode_arrivals(events)
    target = _target(spark, out_dir, "decode_arrivals")
    out.write_table(dead, os.path.join(target, "dead_letters"))
    return records


def decode_arrivals_first_only(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """First record of every notification, its key as written; rows that give none go to a dead-letter table."""
    records, dead = E.decode_first_only(T.arrival_events(spark, data_dir))
    out.write_table(dead, os.path.join(_target(spark, out_dir, "decode_first_only"), "dead_letters"))
    return records


def inbox_metrics(spark: SparkSession, inbox: str, table: str, clock: str | None = None,
                  landed: str = "modified_at", version: str = "file_path") -> DataFrame:
    """Upsert the daily means of each trip CSV file under ``inbox`` into the metrics table.

    A file is rejected whole if a departure can't be read or a measure column is missing; the
    rejected files are listed beside the table.  Each day takes the newest file that holds it:
    ``landed`` and, on ties, ``version`` name the columns that order files, which can be columns
    of the folder names.
    """
    trips, _, files = read_trip_files(spark, inbox)
    files = files.select("file_path", F.col(landed).alias("modified_at"), F.col(version).alias("file_id"),
                         F.col("file_path").alias("object_key"), "header",
                         csv.has_measures(F.col("header_fields")).alias("_complete"))
    complete = files.where("_complete").drop("_complete")
    rows = join_lookup(trips, complete.select("file_path", "file_id"), "file_path")
    items, verdicts = M.file_items(rows, complete, M.clock_text(clock))
    rejected = verdicts.where(~F.col("accepted")).select("object_key", "reason").unionByName(
        files.where(~F.col("_complete")).select("object_key", F.lit("no_measure_column").alias("reason")))
    out.write_table(rejected, os.path.join(os.path.dirname(table), "rejected_files"))
    metrics_table.upsert(spark, table, items)
    return metrics_table.read(spark, table)


def refresh_day_medians(spark: SparkSession, files: DataFrame, trips: DataFrame, folder: str) -> DataFrame:
    """Medians per day over the current version of every delivery file; reads the trips of new versions only."""
    current = current_objects(files)
    day_medians.add_versions(spark, current, trips, folder)
    return day_medians.read_medians(spark, folder, current)


# Metrics table -------------------------------------------------------------------------

def _seed_table(spark: SparkSession, data_dir: str, table: str | None, name: str) -> str:
    """The metrics table to write: ``table`` if given, else a copy of the stored table."""
    if table is not None:
        return table
    path = os.path.join(fresh_dir(spark, name), "daily_metrics")
    metrics_table.create(T.daily_metrics(spark, data_dir), path)
    return path


def daily_metrics_load(spark: SparkSession, data_dir: str, table: str | None = None,
                       clock: str | None = None) -> DataFrame:
    """Aggregate each current raw trip file alone and upsert its DailyAgg items.

    Files with an unreadable departure or without a temperature column are
    rejected whole and listed beside the table (``rejected_files``).
    """
    path = _seed_table(spark, data_dir, table, "daily_metrics_load")
    files = latest_raw_csv_versions(T.landed_files(spark, data_dir))
    items, verdicts = M.file_items(T.trips(spark, data_dir), files, M.clock_text(clock))
    out.write_table(verdicts.where(~F.col("accepted")), os.path.join(os.path.dirname(path), "rejected_files"))
    metrics_table.upsert(spark, path, items)
    return metrics_table.read(spark, path)


def metrics_backfill(spark: SparkSession, data_dir: str, table: str | None = None,
                     clock: str | None = None) -> DataFrame:
    """Rebuild every DailyAgg item from the whole raw zone in one overwrite."""
    path = _seed_table(spark, data_dir, table, "metrics_backfill")
    files = latest_raw_csv_versions(T.landed_files(spark, data_dir))
    items, verdicts = M.file_items(T.trips(spark, data_dir), files, M.clock_text(clock))
    out.write_table(verdicts.where(~F.col("accepted")), os.path.join(os.path.dirname(path), "rejected_files"))
    metrics_table.replace_type(spark, path, items)
    return metrics_table.read(spark, path)


def metrics_upsert(spark: SparkSession, data_dir: str, table: str | None = None,
                   clock: str | None = None) -> DataFrame:
    """Merge the DailyAgg items of all trips into the metrics table."""
    path = _seed_table(spark, data_dir, table, "metrics_upsert")
    items = M.metric_items(T.trips(spark, data_dir), M.clock_text(clock))
    metrics_table.upsert(spark, path, items)
    return metrics_table.read(spark, path)

