"""Air temperatures for trips whose file gives none, from readings of the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrip.functions.measures import clean, exact_avg
from velotrip.functions.times import parse_wall_clock, timed_trips
from velotrip.operators.joins import join_lookup


def last_readings(trips: DataFrame) -> DataFrame:
    """For each departure time at which a trip lacks its temperature, the day's last reading up to then.

    All files count.  Readings of one instant are averaged first, so a day's window orders instants, not trips.
    Columns: ``departure_ts``, ``filled_temp_c``, ``reading_at``; times before the day's first reading are left out.
    """
    reading = clean(F.col("air_temp_c"))
    instants = timed_trips(trips).groupBy("day", "departure_ts").agg(
        exact_avg(reading).alias("value"), (F.count(reading) < F.count(F.lit(1))).alias("lacks"))
    so_far = Window.partitionBy("day").orderBy("departure_ts").rowsBetween(Window.unboundedPreceding, 0)
    known = F.when(F.col("value").isNotNull(), F.struct("value", "departure_ts"))
    return instants.withColumn("last", F.last(known, ignorenulls=True).over(so_far)).where("lacks and last is not null").select(
        "departure_ts", F.col("last.value").alias("filled_temp_c"), F.col("last.departure_ts").alias("reading_at"))


def _with_readings(trips: DataFrame, readings: DataFrame) -> DataFrame:
    return join_lookup(trips.withColumn("departure_ts", parse_wall_clock(F.col("departure"))), readings, "departure_ts", "left")


def fill(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """All trips, with missing temperatures filled where there is a reading and all else unchanged."""
    value = F.coalesce(clean(F.col("air_temp_c")), "filled_temp_c", "air_temp_c")
    return _with_readings(trips, readings).withColumn("air_temp_c", value).select(*trips.columns)


def fills(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """The trips with a readable departure that lack a temperature, with what they get and when it was read."""
    lacking = trips.where(clean(F.col("air_temp_c")).isNull())
    return _with_readings(lacking, readings).where("departure_ts is not null").select(
        "file_id", "line_no", "filled_temp_c", "reading_at")
