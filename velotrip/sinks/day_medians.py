"""Medians per day, kept current from stored summaries of trip files.

``<folder>/summaries`` has one row for each file version and day: the number of trips and a mergeable
quantile sketch of each measure.  ``<folder>/versions`` lists the versions summed up.  A run reads the
trips of new versions only; a day's median comes from the sketches of the versions that are current.
Rows carry the run that wrote them, which counts from when its versions are listed, so one stopped
midway is simply done again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrip.functions.measures import clean, speed_kmh
from velotrip.functions.times import timed_trips
from velotrip.operators.joins import join_lookup
from velotrip.sinks.storage import shared_dir

# Size of a sketch, which keeps ranks within 0.4 % of the number of values.
SKETCH_SIZE = 1000
MEASURES = ["distance", "duration", "speed", "temp"]
SUMMARIES = "file_id bigint, day date, trips bigint, " + ", ".join(
    f"n_{m} bigint, {m} binary" for m in MEASURES) + ", run string"


def _versions(spark: SparkSession, folder: str) -> DataFrame:
    schema = "file_id bigint, run string"
    try:
        return spark.read.schema(schema).parquet(os.path.join(folder, "versions"))
    except AnalysisException:  # the first run
        return spark.createDataFrame([], schema)


def add_versions(spark: SparkSession, versions: DataFrame, trips: DataFrame, folder: str) -> None:
    """Sum up the trips of those ``versions`` (file_id) that the folder lacks."""
    shared_dir(spark)
    new = versions.select("file_id").join(_versions(spark, folder).select("file_id"), "file_id", "left_anti").checkpoint()
    run = F.lit(uuid.uuid4().hex).alias("run")
    values = dict(zip(MEASURES, [clean(F.col("distance_m")), clean(F.col("duration_s")),
                                 speed_kmh(F.col("distance_m"), F.col("duration_s")), clean(F.col("air_temp_c"))]))
    rows = timed_trips(join_lookup(trips, new, "file_id")).select("file_id", "day", *[v.alias(m) for m, v in values.items()])
    rows.groupBy("file_id", "day").agg(
        F.count(F.lit(1)).alias("trips"),
        *[f(m) for m in MEASURES for f in (lambda m: F.count(m).alias(f"n_{m}"),
                                           lambda m: F.kll_sketch_agg_double(m, SKETCH_SIZE).alias(m))],
        F.first(run).alias("run")).write.mode("append").parquet(os.path.join(folder, "summaries"))
    new.select("file_id", run).coalesce(1).write.mode("append").parquet(os.path.join(folder, "versions"))


def read_medians(spark: SparkSession, folder: str, versions: DataFrame) -> DataFrame:
    """day, trips and the median of each measure over the given ``versions`` (file_id); null without values."""
    held = _versions(spark, folder).join(versions.select("file_id"), "file_id", "left_semi")
    rows = join_lookup(spark.read.schema(SUMMARIES).parquet(os.path.join(folder, "summaries")), held, ["file_id", "run"])
    merged = rows.groupBy("day").agg(
        F.sum("trips").alias("trips"), *[F.sum(f"n_{m}").alias(f"n_{m}") for m in MEASURES],
        *[F.kll_merge_agg_double(F.when(F.col(f"n_{m}") > 0, F.col(m)), SKETCH_SIZE).alias(m) for m in MEASURES])
    return merged.select("day", "trips", *[
        F.when(F.col(f"n_{m}") > 0, F.kll_sketch_get_quantile_double(F.col(m), F.lit(0.5))).alias(f"median_{m}")
        for m in MEASURES])
