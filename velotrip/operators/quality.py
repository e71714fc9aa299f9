"""Data-quality reports over trip rows and landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from velotrip.functions.measures import clean, speed_kmh
from velotrip.functions.times import month_key, parse_status, parse_wall_clock, with_departure
from velotrip.operators.joins import join_lookup
from velotrip.sources.raw_zone import name_month


def _n():
    return F.count(F.lit(1))


# Trip columns that identify a trip apart from the line it was written on.
TRIP_VALUE_COLUMNS = [
    "departure", "return_time", "departure_id", "departure_name", "return_id",
    "return_name", "distance_m", "duration_s", "air_temp_c",
]


# Columns that bring copies of a trip together; measures are left out, since zero and NaN have several forms.
MEETING_COLUMNS = ["file_id", "departure", "return_time", "departure_id", "return_id"]
# Trips that one task groups, which bounds its memory however many there are.
TRIPS_PER_TASK = 500_000


def departure_status(trips: DataFrame) -> DataFrame:
    """Trips with ``departure_ts`` and ``status`` ('missing', 'invalid' or 'ok')."""
    ts = parse_wall_clock(F.col("departure"))
    return trips.withColumn("departure_ts", ts).withColumn(
        "status", parse_status(F.col("departure"), F.col("departure_ts"))
    )


def parse_time_lenient(trips: DataFrame) -> DataFrame:
    """Every trip row with its wall-clock ``departure_ts`` (null when missing or unreadable)."""
    return trips.select("file_id", "line_no", parse_wall_clock(F.col("departure")).alias("departure_ts"))


def parse_time_strict(trips: DataFrame, files: DataFrame) -> DataFrame:
    """Per landed file with rows: rows, missing and invalid departures, and whether it passed."""
    status = departure_status(trips.select("file_id", "departure"))
    per_file = status.groupBy("file_id").agg(
        _n().alias("rows"),
        F.count(F.when(F.col("status") == "missing", 1)).alias("missing"),
        F.count(F.when(F.col("status") == "invalid", 1)).alias("invalid"),
    )
    return join_lookup(per_file, files.select("file_id", "object_key"), "file_id").select(
        "file_id", "object_key", "rows", "missing", "invalid", (F.col("invalid") == 0).alias("passed")
    )


def split_quarantine(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: trips a daily job can place, and the rest with a reason."""
    status = parse_status(F.col("departure"), parse_wall_clock(F.col("departure")))
    tagged = trips.withColumn("_status", status)
    clean = tagged.where(F.col("_status") == "ok").drop("_status")
    quarantine = tagged.where(F.col("_status") != "ok").select(
        "file_id", "line_no", "departure",
        F.when(F.col("_status") == "missing", "missing_departure")
        .otherwise("invalid_departure").alias("reason"),
    )
    return clean, quarantine


def copies_together(trips: DataFrame) -> DataFrame:
    """The same trips, dealt so that copies meet in one task and no task gets more as the table grows.

    Hardly any trip has a copy, so grouping before the shuffle would hold nearly all rows of a task
    in memory and save none.  Grouping dealt trips needs no further shuffle.
    """
    tasks = -(-trips.count() // TRIPS_PER_TASK)
    if tasks > int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return trips.repartition(tasks, *MEETING_COLUMNS)
    return trips.repartition(*MEETING_COLUMNS)


def trip_copies(trips: DataFrame) -> DataFrame:
    """One row per group of copies within a file: smallest line_no and the group size.

    Spark's grouping treats null as equal to null and NaN as equal to NaN, as
    copy detection needs.
    """
    return trips.groupBy("file_id", *TRIP_VALUE_COLUMNS).agg(
        F.min("line_no").alias("line_no"), _n().alias("copies")
    )


def dedup_trips(trips: DataFrame) -> DataFrame:
    """The trips table with each group of copies collapsed to its first line."""
    return trip_copies(copies_together(trips)).select(
        "file_id", "line_no", *TRIP_VALUE_COLUMNS
    )


def trip_quality_report(trips: DataFrame) -> DataFrame:
    """Per file: rows, time defects, zero and negative values, missing measures, repeats.

    One scan of the trips: rows are first counted per distinct row (all
    columns), then per distinct trip (all columns but line_no); every
    per-file count is a weighted sum over those groups, so a file's rows
    never have to meet in one task.  Spark's grouping treats null as equal to
    null and NaN as equal to NaN, as repeat detection needs.
    """
    status = parse_status(F.col("departure"), parse_wall_clock(F.col("departure")))
    dist, dur, temp = F.col("distance_m"), F.col("duration_s"), F.col("air_temp_c")

    def missing(c):
        return c.isNull() | F.isnan(c)

    distinct_rows = copies_together(trips).groupBy("file_id", "line_no", *TRIP_VALUE_COLUMNS).agg(_n().alias("_c"))
    trips_groups = distinct_rows.groupBy("file_id", *TRIP_VALUE_COLUMNS).agg(
        F.sum("_c").alias("_rows"), _n().alias("_distinct_rows")
    )

    def weighted(cond):
        return F.sum(F.when(cond, F.col("_rows")).otherwise(F.lit(0)))

    s = F.col("_s")
    return trips_groups.withColumn("_s", status).groupBy("file_id").agg(
        F.sum("_rows").alias("rows"),
        weighted(s == "missing").alias("missing_departure"),
        weighted(s == "invalid").alias("invalid_departure"),
        weighted(dur == 0).alias("zero_duration"),
        weighted((dist < 0) | (dur < 0)).alias("negative_values"),
        weighted(missing(dist)).alias("missing_distance"),
        weighted(missing(temp)).alias("missing_temperature"),
        F.sum("_distinct_rows").alias("_dr"),
        _n().alias("_dt"),
    ).select(
        "file_id", "rows", "missing_departure", "invalid_departure", "zero_duration",
        "negative_values", "missing_distance", "missing_temperature",
        (F.col("rows") - F.col("_dr")).alias("exact_repeats"),
        (F.col("_dr") - F.col("_dt")).alias("trip_copies"),
    )


def late_rows(trips: DataFrame, files: DataFrame) -> DataFrame:
    """Landed files with trips departing outside the month the file is named for."""
    named = files.select("file_id", "object_key", name_month(F.col("object_key")).alias("file_month")).where(
        F.col("file_month").isNotNull()
    )
    ts = parse_wall_clock(F.col("departure"))
    timed = trips.select("file_id", ts.alias("ts")).where(F.col("ts").isNotNull())
    joined = join_lookup(timed, named, "file_id")
    month = F.date_format(F.col("ts").cast("date"), "yyyy-MM")
    return (
        joined.where(month != F.col("file_month"))
        .groupBy("file_id", "object_key", "file_month")
        .agg(_n().alias("late_rows"), F.min("ts").alias("earliest_departure"))
    )


def redelivered_keys(files: DataFrame) -> DataFrame:
    """Keys landed more than once, with their version count, time span and current version."""
    newest = F.max_by("file_id", F.struct("modified_at", "file_id"))
    return (
        files.groupBy("bucket", "object_key")
        .agg(
            _n().alias("versions"),
            F.min("modified_at").alias("first_modified_at"),
            F.max("modified_at").alias("last_modified_at"),
            newest.alias("current_file_id"),
        )
        .where(F.col("versions") > 1)
    )



def clean_trips(trips: DataFrame, stations: DataFrame) -> tuple[DataFrame, Observation, Observation]:
    """Trips as analysts use them, and two observations that count rows while they are written.

    Times are typed, copies within a file collapsed to their first line, and stations named as in the
    directory, or as written where it lacks them.  The first observation has ``read`` and ``quarantined``
    (no readable departure), the second ``kept``.
    """
    seen, kept = Observation("trips read"), Observation("trips kept")
    timed = with_departure(copies_together(trips)).observe(
        seen, _n().alias("read"), F.count_if(F.col("departure_ts").isNull()).alias("quarantined"))
    once = trip_copies(timed.where("departure_ts is not null")).withColumn("departure_ts", parse_wall_clock(F.col("departure")))
    for side in ("departure", "return"):
        names = stations.select(F.col("station_id").alias(f"{side}_id"), F.col("name").alias(f"{side}_station"))
        once = join_lookup(once, names, f"{side}_id", "left")
    measures = {c: clean(F.col(c)) for c in ("distance_m", "duration_s", "air_temp_c")}
    return once.select(
        "file_id", "line_no", "departure_ts", parse_wall_clock(F.col("return_time")).alias("return_ts"),
        "departure_id", F.coalesce("departure_station", "departure_name").alias("departure_station"),
        "return_id", F.coalesce("return_station", "return_name").alias("return_station"),
        *[m.alias(c) for c, m in measures.items()],
        speed_kmh(F.col("distance_m"), F.col("duration_s")).alias("speed_kmh"),
        month_key(F.col("departure_ts")).alias("month_key"),
    ).observe(kept, _n().alias("kept")), seen, kept
