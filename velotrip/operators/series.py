"""Daily and monthly time series of trip counts.

Trips are reduced to one row per day (or month) first, with a partial
aggregate before the shuffle; every window below then runs over that short
series, never over trip rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrip.functions.times import hour_of, timed_trips


def daily_counts(trips: DataFrame) -> DataFrame:
    """Rows per departure day: ``day``, ``trips``."""
    return timed_trips(trips.select("departure")).groupBy("day").agg(F.count(F.lit(1)).alias("trips"))


def daily_trips_filled(trips: DataFrame) -> DataFrame:
    """Trips per calendar day from the first to the last departure day, 0 on empty days.

    The calendar is generated from the series' own bounds with ``sequence``
    and joined to the counts; both sides have one row per day.
    """
    counts = daily_counts(trips)
    calendar = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    return calendar.join(counts, "day", "left").select(
        "day", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")
    )


def daily_trips_moving_avg(trips: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of the gap-filled daily counts.

    The frame is a range over the day number, so it holds exactly the dates of
    the last week that lie in the series.
    """
    filled = daily_trips_filled(trips).withColumn("_dn", F.unix_date("day"))
    w = Window.orderBy("_dn").rangeBetween(-(days - 1), 0)
    return filled.select("day", "trips", F.avg("trips").over(w).alias("avg_7d"))


def season_running_totals(trips: DataFrame) -> DataFrame:
    """Trips per day with the running total since the start of its calendar year."""
    counts = daily_counts(trips)
    w = Window.partitionBy(F.year("day")).orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counts.select("day", "trips", F.sum("trips").over(w).alias("year_to_date"))


def monthly_yoy(trips: DataFrame) -> DataFrame:
    """Trips per month with the same month a year earlier and the relative change."""
    monthly = timed_trips(trips.select("departure")).groupBy("month_key").agg(
        F.count(F.lit(1)).alias("trips")
    )
    prev = monthly.select(
        F.date_format(
            F.add_months(F.to_date(F.concat("month_key", F.lit("-01"))), 12), "yyyy-MM"
        ).alias("month_key"),
        F.col("trips").alias("prev_year_trips"),
    )
    return monthly.join(prev, "month_key", "left").select(
        "month_key", "trips", "prev_year_trips",
        (F.col("trips") / F.col("prev_year_trips") - 1).alias("change"),
    )


def daily_peak_hour(trips: DataFrame) -> DataFrame:
    """Per day, the wall-clock hour with most departures (earliest on ties) and its share."""
    hourly = (
        timed_trips(trips.select("departure"))
        .groupBy("day", hour_of(F.col("departure_ts")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour")))
    return (
        hourly.groupBy("day")
        .agg(best.alias("_b"), F.sum("n").alias("_total"))
        .select(
            "day",
            (-F.col("_b.neg_hour")).cast("int").alias("peak_hour"),
            F.col("_b.n").alias("peak_trips"),
            (F.col("_b.n") / F.col("_total")).alias("share"),
        )
    )
