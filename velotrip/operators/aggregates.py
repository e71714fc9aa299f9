"""Counts and means over trip rows.

Every function takes the trips table (as stored: departure as text) and
returns an aggregated DataFrame.  Departure text is parsed once per row with
column expressions, so each report is one scan, a map-side partial
aggregate, one shuffle on the group key and a final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrip.functions.measures import clean, exact_avg, speed_kmh
from velotrip.functions.times import (
    hour_of, iso_weekday, timed_trips, with_departure,
)


def _means(prefix: str = "avg_"):
    """Mean distance, duration, per-trip speed and temperature.

    The three measures are written with few decimals, so their means can land
    exactly on a half-cent; they are summed exactly (``exact_avg``) to keep
    the rounded items stable.  Speeds are quotients and averaged as doubles.
    """
    return [
        exact_avg(clean(F.col("distance_m"))).alias(f"{prefix}distance"),
        exact_avg(clean(F.col("duration_s"))).alias(f"{prefix}duration"),
        F.avg(speed_kmh(F.col("distance_m"), F.col("duration_s"))).alias(f"{prefix}speed"),
        exact_avg(clean(F.col("air_temp_c"))).alias(f"{prefix}temp"),
    ]


def departure_counts(trips: DataFrame) -> DataFrame:
    """Trips started per departure station name, exact text, null its own group."""
    return trips.groupBy("departure_name").agg(F.count(F.lit(1)).alias("trips_started"))


def return_counts(trips: DataFrame) -> DataFrame:
    """Trips ended per return station name, exact text, null its own group."""
    return trips.groupBy("return_name").agg(F.count(F.lit(1)).alias("trips_ended"))


def trip_count(trips: DataFrame) -> DataFrame:
    """Rows per departure month; rows without a readable time form the null month."""
    return (
        with_departure(trips.select("departure"))
        .groupBy("month_key")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def trip_speed(trips: DataFrame) -> DataFrame:
    """Per-trip speed in km/h; null for missing inputs or zero duration."""
    return trips.select(
        "file_id", "line_no",
        speed_kmh(F.col("distance_m"), F.col("duration_s")).alias("speed_kmh"),
    )


def daily_stats(trips: DataFrame) -> DataFrame:
    """Unrounded mean distance, duration, per-trip speed and temperature per departure day."""
    return daily_means(timed_trips(trips))


def daily_means(timed: DataFrame) -> DataFrame:
    """The same for trips whose ``day`` is known."""
    return timed.groupBy(F.col("day").alias("date")).agg(*_means())


def monthly_stats(trips: DataFrame) -> DataFrame:
    """Trip count and per-trip means per departure month."""
    return (
        timed_trips(trips)
        .groupBy("month_key")
        .agg(F.count(F.lit(1)).alias("trips"), *_means())
    )


def stats_rollup(trips: DataFrame) -> DataFrame:
    """Trip counts and mean distance and duration per day, month, year and in total.

    One ``rollup`` over (year, month, day): every level is aggregated from the
    rows themselves, so no mean is an average of child means, and the whole
    result costs a single shuffle.
    """
    timed = timed_trips(trips).select(
        F.date_format("day", "yyyy").alias("y"),
        "month_key",
        F.col("day").cast("string").alias("d"),
        "distance_m", "duration_s",
    )
    rolled = timed.rollup("y", "month_key", "d").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("trips"),
        F.avg(clean(F.col("distance_m"))).alias("avg_distance"),
        F.avg(clean(F.col("duration_s"))).alias("avg_duration"),
    )
    level = (
        F.when(F.col("gid") == 0, "day").when(F.col("gid") == 1, "month")
        .when(F.col("gid") == 3, "year").otherwise("total")
    )
    period = (
        F.when(F.col("gid") == 0, F.col("d")).when(F.col("gid") == 1, F.col("month_key"))
        .when(F.col("gid") == 3, F.col("y"))
    )
    return rolled.select(
        level.alias("level"), period.alias("period"), "trips", "avg_distance", "avg_duration"
    )


def temperature_bins(trips: DataFrame) -> DataFrame:
    """Count, mean duration and mean per-trip speed per two-degree temperature band."""
    temp = clean(F.col("air_temp_c"))
    return (
        trips.groupBy((F.floor(temp / 2) * 2).cast("double").alias("bin_low"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg(clean(F.col("duration_s"))).alias("avg_duration"),
            F.avg(speed_kmh(F.col("distance_m"), F.col("duration_s"))).alias("avg_speed"),
        )
    )


def duration_histogram(trips: DataFrame, bucket_s: int = 300) -> DataFrame:
    """Trips per departure month and duration bucket of ``bucket_s`` seconds."""
    bucket = (F.floor(clean(F.col("duration_s")) / bucket_s) * bucket_s).cast("bigint")
    return (
        timed_trips(trips)
        .groupBy("month_key", bucket.alias("bucket_start_s"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def weekday_hour_profile(trips: DataFrame) -> DataFrame:
    """Trips per ISO weekday and wall-clock hour over the whole system."""
    ts = F.col("departure_ts")
    return (
        timed_trips(trips)
        .groupBy(iso_weekday(ts).alias("weekday"), hour_of(ts).alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def nearest_rank(values: DataFrame, group: str, value: str, ps: dict[str, float],
                 accuracy: int = 100_000) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per ``group``.

    The answer for percentile p is the value at position t = ceil(p * n) of
    the group's ascending order.  A group may hold a large share of all rows,
    so its values are never ranked in one task:

    1. A mergeable quantile sketch per group (``percentile_approx``, rank
       error at most n / ``accuracy``) brackets position t between the
       approximate values at p - 3/accuracy and p + 3/accuracy.
    2. Values are counted per (group, value); per (group, p) one partial
       aggregate adds up the rows below the bracket and the rows up to its
       top, which proves whether position t lies inside the bracket.
    3. Only the values inside the bracket, a fraction of about
       6/accuracy of the group, are ordered by a window, starting from the
       count below; the first value whose running count reaches t is the
       answer.  Should a bracket miss t, that group is ranked whole, so the
       result is exact in every case.

    ``group`` must have few distinct values (months, measures): one row per
    group and percentile is broadcast.
    """
    margin = 3.0 / accuracy
    names = list(ps)
    bounds = [b for name in names for b in (max(ps[name] - margin, 0.0), min(ps[name] + margin, 1.0))]
    sketch = values.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, bounds, accuracy).alias("_b"),
    )
    targets = sketch.select(
        group,
        F.explode(F.array(*[
            F.struct(
                F.lit(name).alias("_p"),
                F.ceil(F.col("_n") * F.lit(ps[name])).alias("_t"),
                F.col("_b")[2 * i].alias("_lo"),
                F.col("_b")[2 * i + 1].alias("_hi"),
            )
            for i, name in enumerate(names)
        ])).alias("_q"),
    ).select(group, "_q.*")

    counted = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    tagged = counted.join(F.broadcast(targets), group)
    v, c = F.col(value), F.col("_c")
    located = tagged.groupBy(group, "_p").agg(
        F.first("_t").alias("_t"),
        F.sum(F.when(v < F.col("_lo"), c).otherwise(F.lit(0))).alias("_below"),
        F.sum(F.when(v <= F.col("_hi"), c).otherwise(F.lit(0))).alias("_upto"),
    ).select(
        group, "_p",
        ((F.col("_below") < F.col("_t")) & (F.col("_t") <= F.col("_upto"))).alias("_inside"),
        "_below",
    )
    inside = F.col("_inside")
    candidates = tagged.join(F.broadcast(located), [group, "_p"]).where(
        ~inside | v.between(F.col("_lo"), F.col("_hi"))
    )
    w = Window.partitionBy(group, "_p").orderBy(value)
    start = F.when(inside, F.col("_below")).otherwise(F.lit(0))
    ranked = candidates.select(
        group, "_p", value, "_t",
        (start + F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("_cum"),
    )
    return ranked.groupBy(group).agg(*[
        F.min(F.when((F.col("_p") == name) & (F.col("_cum") >= F.col("_t")), v)).alias(name)
        for name in names
    ])


def trip_percentiles_exact(trips: DataFrame) -> DataFrame:
    """Exact median and 90th percentile (nearest rank) of distance and duration per month.

    Both measures come from one scan: each trip yields a (measure, value)
    pair per measure, and the ranking runs per (month, measure).
    """
    timed = timed_trips(trips)
    months = timed.select("month_key").distinct()
    pairs = F.array(
        F.struct(F.lit("distance").alias("m"), clean(F.col("distance_m")).alias("v")),
        F.struct(F.lit("duration").alias("m"), clean(F.col("duration_s")).alias("v")),
    )
    vals = (
        timed.select(F.col("month_key"), F.explode(pairs).alias("_p"))
        .select(F.concat_ws("|", "month_key", "_p.m").alias("g"), F.col("_p.v").alias("v"))
        .where(F.col("v").isNotNull())
    )
    ranked = nearest_rank(vals, "g", "v", {"p50": 0.5, "p90": 0.9})
    split = ranked.select(
        F.substring_index("g", "|", 1).alias("month_key"),
        F.substring_index("g", "|", -1).alias("m"), "p50", "p90",
    )
    wide = split.groupBy("month_key").agg(
        *[F.max(F.when(F.col("m") == m, F.col(p))).alias(f"{m}_{p}")
          for m in ("distance", "duration") for p in ("p50", "p90")]
    )
    return months.join(wide, "month_key", "left")


def duration_quantiles_approx(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of duration per month, rank error at most n / accuracy.

    ``percentile_approx`` keeps a mergeable quantile summary per group and
    task, so memory stays bounded whatever the size of a month.
    """
    dur = clean(F.col("duration_s"))
    return (
        timed_trips(trips)
        .groupBy("month_key")
        .agg(
            F.count(dur).alias("n"),
            F.percentile_approx(dur, [0.5, 0.9, 0.99], accuracy).alias("_q"),
        )
        .select(
            "month_key", "n",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    )


def temperature_demand_correlation(trips: DataFrame) -> DataFrame:
    """Per month, Pearson correlation of daily trip counts and daily mean temperature."""
    daily = (
        timed_trips(trips)
        .groupBy("month_key", "day")
        .agg(F.count(F.lit(1)).cast("double").alias("trips"),
             F.avg(clean(F.col("air_temp_c"))).alias("temp"),
             # Equal means as doubles can differ in the last digit; as decimals they don't.
             F.avg(clean(F.col("air_temp_c")).try_cast("decimal(18,6)")).alias("exact_temp"))
        .where(F.col("temp").isNotNull())
    )
    return daily.groupBy("month_key").agg(
        F.count(F.lit(1)).alias("days"),
        F.when(
            (F.count(F.lit(1)) >= 2) & (F.min("trips") < F.max("trips"))
            & (F.min("exact_temp") < F.max("exact_temp")),
            F.corr("trips", "temp"),
        ).alias("correlation"),
    )


def duration_regression(trips: DataFrame) -> DataFrame:
    """Ordinary least squares of duration on distance and temperature, with its R².

    One pass of centred second moments (``covar_pop``, ``var_pop``) gives the
    normal equations of the centred problem; the 2x2 solve is done in column
    expressions, so the result stays a one-row DataFrame computed on the
    executors.
    """
    x1, x2, y = F.col("distance_m"), F.col("air_temp_c"), F.col("duration_s")
    rows = trips.where(
        x1.isNotNull() & ~F.isnan(x1) & x2.isNotNull() & ~F.isnan(x2) & y.isNotNull() & ~F.isnan(y)
    )
    m = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x1).alias("m1"), F.avg(x2).alias("m2"), F.avg(y).alias("my"),
        F.var_pop(x1).alias("s11"), F.var_pop(x2).alias("s22"),
        F.covar_pop(x1, x2).alias("s12"),
        F.covar_pop(x1, y).alias("s1y"), F.covar_pop(x2, y).alias("s2y"),
        F.var_pop(y).alias("syy"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    b1 = (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det
    b2 = (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det
    solved = m.select(
        "n", "m1", "m2", "my", "s1y", "s2y", "syy",
        F.when(det != 0, b1).alias("coef_distance"),
        F.when(det != 0, b2).alias("coef_temp"),
    )
    return solved.select(
        "n",
        (F.col("my") - F.col("coef_distance") * F.col("m1") - F.col("coef_temp") * F.col("m2")).alias("intercept"),
        "coef_distance", "coef_temp",
        F.when(
            F.col("syy") > 0,
            (F.col("coef_distance") * F.col("s1y") + F.col("coef_temp") * F.col("s2y")) / F.col("syy"),
        ).alias("r2"),
    )

