"""How the fleet and the stations are used over time, from single trips.

Running values never order a whole station or the whole table in one task:
trips are summed up by instant, instants are ordered within a day, and only
one row per day is carried on to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrip.functions.measures import clean, exact_avg
from velotrip.functions.times import parse_wall_clock, timed_trips, wall_micros
from velotrip.operators.joins import join_lookup
from velotrip.sinks.storage import shared_dir

EARTH_RADIUS_M = 6_371_000.0


def station_events(trips: DataFrame) -> DataFrame:
    """(station_id, ts, bikes): -1 for each departure and +1 for each return with an id and a readable time."""
    def side(station: str, time: str, bikes: int) -> Column:
        return F.struct(F.col(station).alias("station_id"), parse_wall_clock(F.col(time)).alias("ts"),
                        F.lit(bikes).alias("bikes"))

    sides = F.array(side("departure_id", "departure", -1), side("return_id", "return_time", 1))
    return trips.select(F.explode(sides).alias("e")).select("e.*").where("station_id is not null and ts is not null")


def stock_plan(trips: DataFrame) -> DataFrame:
    """Bikes and free docks each station needs at midnight to get through the day."""
    day = F.col("ts").cast("date")
    moments = station_events(trips).groupBy("station_id", "ts").agg(F.sum("bikes").alias("bikes")).withColumn("day", day)
    so_far = Window.partitionBy("station_id", "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    return moments.withColumn("balance", F.sum("bikes").over(so_far)).groupBy("station_id", "day").agg(
        F.greatest(-F.min("balance"), F.lit(0)).cast("bigint").alias("bikes_needed"),
        F.greatest(F.max("balance"), F.lit(0)).cast("bigint").alias("docks_needed"))


def quiet_spells(trips: DataFrame) -> DataFrame:
    """Longest time between two uses of a station in a row within a year; the earliest on ties."""
    def spell(begin: str, end: str) -> Column:
        return F.when(F.col(begin).isNotNull(), F.struct(F.col(begin).alias("quiet_from"), F.col(end).alias("quiet_until")))

    def longest(s: Column) -> Column:
        length = wall_micros(s["quiet_until"]) - wall_micros(s["quiet_from"])
        return F.min_by(s, F.when(s.isNotNull(), F.struct(-length, s["quiet_from"])))

    uses = station_events(trips).select("station_id", "ts", F.col("ts").cast("date").alias("day")).distinct()
    within = Window.partitionBy("station_id", "day").orderBy("ts")
    days = uses.withColumn("before", F.lag("ts").over(within)).groupBy("station_id", "day").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), longest(spell("before", "ts")).alias("inner"))
    days = days.withColumn("year", F.year("day"))
    earlier = F.lag("last").over(Window.partitionBy("station_id", "year").orderBy("day"))
    spells = days.withColumn("before", earlier).select(
        "station_id", "year", F.explode(F.array("inner", spell("before", "first"))).alias("s")).where("s is not null")
    return spells.groupBy("station_id", "year").agg(longest(F.col("s")).alias("s")).select(
        "station_id", "year", "s.quiet_from", "s.quiet_until",
        ((wall_micros(F.col("s.quiet_until")) - wall_micros(F.col("s.quiet_from"))) / 3.6e9).alias("hours"))


def bikes_on_road(trips: DataFrame) -> DataFrame:
    """Greatest number of trips under way at one moment of each day with a departure, and when it was reached."""
    begin, end = parse_wall_clock(F.col("departure")), parse_wall_clock(F.col("return_time"))
    ends = trips.select(begin.alias("b"), end.alias("e")).where("e > b").select(F.explode(F.array(
        F.struct(F.col("b").alias("ts"), F.lit(1).alias("bikes")), F.struct(F.col("e").alias("ts"), F.lit(-1).alias("bikes")),
    )).alias("x")).select("x.*")
    moments = ends.groupBy("ts").agg(F.sum("bikes").alias("bikes"), F.count_if(F.col("bikes") > 0).alias("started")) \
        .withColumn("day", F.col("ts").cast("date"))
    days = moments.groupBy("day").agg(F.sum("bikes").alias("net"), F.sum("started").alias("started"))
    # One row per calendar day, so one task can carry the count over midnight.
    carried = F.coalesce(F.sum("net").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    midnights = days.withColumn("bikes", carried).where("started > 0").select(
        "day", F.col("day").cast("timestamp_ntz").alias("ts"), "bikes")
    # The count at midnight takes in what happens at that very moment.
    steps = moments.select("day", "ts", "bikes").unionByName(midnights).groupBy("day", "ts").agg(F.sum("bikes").alias("bikes"))
    so_far = Window.partitionBy("day").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    return steps.withColumn("n", F.sum("bikes").over(so_far)).join(midnights.select("day"), "day", "left_semi") \
        .groupBy("day").agg(F.max("n").alias("peak"), F.min_by("ts", F.struct(-F.col("n"), "ts")).alias("peak_at"))


def route_detours(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Median distance ridden between two stations against the straight line between them."""
    routes = trips.where(F.col("departure_id") != F.col("return_id")).where(clean(F.col("distance_m")).isNotNull()) \
        .groupBy("departure_id", "return_id").agg(
            F.count(F.lit(1)).alias("trips"),
            F.expr("percentile_disc(0.5) within group (order by distance_m)").alias("median_distance"))
    places = stations.dropDuplicates(["station_id"])
    for end in ("departure", "return"):
        place = places.select(F.col("station_id").alias(f"{end}_id"), F.radians("lat").alias(f"{end}_lat"),
                              F.radians("lon").alias(f"{end}_lon"))
        routes = join_lookup(routes, place, f"{end}_id")
    half = lambda axis: F.pow(F.sin((F.col(f"return_{axis}") - F.col(f"departure_{axis}")) / 2), F.lit(2))
    chord = half("lat") + F.cos("departure_lat") * F.cos("return_lat") * half("lon")
    straight = 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
    return routes.withColumn("straight_m", straight).select(
        "departure_id", "return_id", "trips", "straight_m", "median_distance",
        (F.col("median_distance") / F.nullif("straight_m", F.lit(0.0))).alias("detour"))


def unstorable_days(trips: DataFrame) -> DataFrame:
    """File days whose mean speed is infinite if trips of zero duration are not left out."""
    distance, duration, infinite = clean(F.col("distance_m")), clean(F.col("duration_s")), F.lit(float("inf"))
    speed = F.when(duration != 0, distance / duration * 3.6) \
        .when((duration == 0) & (distance > 0), infinite).when((duration == 0) & (distance < 0), -infinite)
    v = F.col("speed")
    days = timed_trips(trips).withColumn("speed", clean(speed)).groupBy("file_id", "day").agg(
        F.count_if(v == infinite).alias("up"), F.count_if(v == -infinite).alias("down"),
        F.avg(F.when(F.abs(v) != infinite, v)).alias("finite_avg_speed"))
    mean = F.when(F.col("down") == 0, infinite).when(F.col("up") == 0, -infinite).otherwise(F.lit(float("nan")))
    return days.where("up + down > 0").select(
        "file_id", "day", mean.alias("avg_speed"), (F.col("up") + F.col("down")).alias("infinite_trips"), "finite_avg_speed")


def restated_days(files: DataFrame, trips: DataFrame) -> DataFrame:
    """Daily figures of each re-landed file next to those of the version before it."""
    key = ["bucket", "object_key"]
    newest = Window.partitionBy(*key).orderBy(F.desc("modified_at"), F.desc("file_id"))
    landed = files.where(F.col("object_key").startswith("raw/") & F.col("object_key").endswith(".csv"))
    versions = landed.select(*key, "file_id", F.row_number().over(newest).alias("age")).where("age <= 2")
    relanded = versions.groupBy(*key).agg(F.max("age").alias("n")).where("n = 2").select(*key)
    versions = versions.join(relanded, key, "left_semi")
    days = timed_trips(join_lookup(trips, versions.select("file_id").distinct(), "file_id")).groupBy("file_id", "day").agg(
        F.count(F.lit(1)).alias("trips"), exact_avg(clean(F.col("distance_m"))).alias("avg_distance"),
        exact_avg(clean(F.col("duration_s"))).alias("avg_duration"))
    of = lambda age, c: F.max(F.when(F.col("age") == age, F.col(c)))
    both = {"old": 2, "new": 1}
    return days.join(versions, "file_id").groupBy(*key, "day").agg(
        *[F.coalesce(of(age, "trips"), F.lit(0)).cast("bigint").alias(f"{name}_trips") for name, age in both.items()],
        *[of(age, c).alias(f"{name}_{c}") for c in ("avg_distance", "avg_duration") for name, age in both.items()])


def trips_in_quiet_spells(trips: DataFrame) -> DataFrame:
    """The quiet spells with the number of trips under way in the whole system while each lasted.

    A trip is under way during a spell unless it departs at its end or later, or is back when it
    begins.  No trip can be both, so the number is all departures before the end less all returns up to
    the beginning, and no trip is ever paired with a spell.
    """
    spells = quiet_spells(trips).drop("hours")
    begin, end = parse_wall_clock(F.col("departure")), parse_wall_clock(F.col("return_time"))
    row = lambda ts, place, out, back: F.struct(
        ts.alias("ts"), F.lit(place).alias("place"), F.lit(out).cast("long").alias("out"), F.lit(back).cast("long").alias("back"))
    moments = trips.select(begin.alias("b"), end.alias("e")).where("e > b") \
        .select(F.explode(F.array(row(F.col("b"), 1, 1, 0), row(F.col("e"), 1, 0, 1))).alias("m")).select("m.*") \
        .groupBy("ts", "place").agg(F.sum("out").alias("out"), F.sum("back").alias("back"))
    # At one instant, a spell's end comes before the trips' moments and its beginning after them.
    bounds = spells.select("station_id", "year", F.explode(F.array(
        row(F.col("quiet_until"), 0, 0, 0), row(F.col("quiet_from"), 2, 0, 0))).alias("m")).select("station_id", "year", "m.*")
    timeline = moments.unionByName(bounds, allowMissingColumns=True).withColumn("day", F.col("ts").cast("date"))
    # One row per calendar day, so one task can carry the counts over midnight.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = timeline.groupBy("day").agg(F.sum("out").alias("day_out"), F.sum("back").alias("day_back")).select(
        "day", *[F.coalesce(F.sum(f"day_{c}").over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("out", "back")])
    so_far = Window.partitionBy("day").orderBy("ts", "place").rowsBetween(Window.unboundedPreceding, 0)
    counted = timeline.select("station_id", "year", "day", "place", *[F.sum(c).over(so_far).alias(c) for c in ("out", "back")]) \
        .where("year is not null").join(F.broadcast(days), "day")
    meanwhile = F.sum(F.when(F.col("place") == 0, F.col("out") + F.col("out_before"))
                      .otherwise(-F.col("back") - F.col("back_before")))
    return spells.join(counted.groupBy("station_id", "year").agg(meanwhile.alias("trips_meanwhile")), ["station_id", "year"]) \
        .select("station_id", "year", "quiet_from", "quiet_until", "trips_meanwhile")


def nearest_alternatives(stations: DataFrame, within_m: float = 500.0) -> DataFrame:
    """Each station with every other one at most ``within_m`` away, or with nulls where there is none.

    Stations are placed in cubes of that edge in space, where neither the poles nor the 180th meridian
    are special, and compared with those in the cubes around their own.  Stations without a valid
    position are left out.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    placed = stations.where("abs(lat) <= 90 and abs(lon) <= 180").select(
        "station_id", (F.cos(lat) * F.cos(lon) * EARTH_RADIUS_M).alias("x"),
        (F.cos(lat) * F.sin(lon) * EARTH_RADIUS_M).alias("y"), (F.sin(lat) * EARTH_RADIUS_M).alias("z"))
    cell = lambda c: F.floor(F.col(c) / within_m).alias(f"cell_{c}")
    around = lambda c: F.explode(F.array(*[F.floor(F.col(c) / within_m) + k for k in (-1, 0, 1)])).alias(f"cell_{c}")
    others = placed.select(F.col("station_id").alias("alternative_id"), *[F.col(c).alias(f"other_{c}") for c in "xyz"],
                           *[cell(c) for c in "xyz"])
    near = placed.select("*", around("x")).select("*", around("y")).select("*", around("z")) \
        .join(others, [f"cell_{c}" for c in "xyz"]).where("station_id != alternative_id")
    chord = F.sqrt(sum(F.pow(F.col(c) - F.col(f"other_{c}"), F.lit(2)) for c in "xyz"))
    distance = 2 * EARTH_RADIUS_M * F.asin(F.least(chord / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    pairs = near.select("station_id", "alternative_id", distance.alias("distance_m")).where(F.col("distance_m") <= within_m)
    return placed.select("station_id").join(pairs, "station_id", "left")


def demand_changes(trips: DataFrame, least_days: int = 14) -> DataFrame:
    """The day in each year from which on a station's share of all departures differs most.

    A year's dates are those with a departure from a known station; each side of the split keeps at
    least ``least_days`` of them.  ``strength`` is the part of the share's variance that the split
    explains, from 0 to 1; of equally strong days the earliest counts.  Stations whose share never
    changes and years with too few dates give no row.
    """
    shared_dir(trips.sparkSession)
    counts = timed_trips(trips).where("departure_id is not null").groupBy(F.col("departure_id").alias("station_id"), "day") \
        .agg(F.count(F.lit(1)).alias("n")).withColumn("year", F.year("day")).checkpoint()
    dates = counts.groupBy("year", "day").agg(F.sum("n").alias("total"))
    shares = counts.select("station_id", "year").distinct().join(dates, "year") \
        .join(counts, ["station_id", "year", "day"], "left") \
        .select("station_id", "year", "day", (F.coalesce("n", F.lit(0)) / F.col("total")).alias("share"))
    year = Window.partitionBy("station_id", "year")
    before = year.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    after = year.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    varies = F.min("share").over(year) < F.max("share").over(year)
    splits = shares.select(
        "station_id", "year", F.col("day").alias("change_day"), varies.alias("varies"), F.var_pop("share").over(year).alias("variance"),
        *[F.count("share").over(w).alias(f"{name}_days") for name, w in (("before", before), ("after", after))],
        *[F.avg("share").over(w).alias(f"share_{name}") for name, w in (("before", before), ("after", after))],
    ).where(F.col("varies") & (F.least("before_days", "after_days") >= least_days))
    days = F.col("before_days") + F.col("after_days")
    between = F.col("before_days") / days * F.col("after_days") / days * F.pow(F.col("share_after") - F.col("share_before"), F.lit(2))
    strengths = splits.withColumn("strength", between / F.col("variance"))
    ties = F.col("strength") >= F.max("strength").over(year) - 1e-9
    first = F.min(F.struct("change_day", "strength", "share_before", "share_after")).alias("s")
    return strengths.withColumn("strongest", ties).where("strongest").groupBy("station_id", "year").agg(first) \
        .select("station_id", "year", "s.*")
