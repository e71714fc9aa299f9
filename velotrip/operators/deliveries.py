"""When landed files came in, as batches that follow each other after a pause."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrip.functions.times import wall_micros


def _join_close(spans: DataFrame, keys: list[str], gap: timedelta) -> DataFrame:
    """Spans of one key that follow each other by less than ``gap``, merged."""
    in_order = Window.partitionBy(*keys).orderBy("started_at")
    pause = wall_micros(F.col("started_at")) - wall_micros(F.lag("ended_at").over(in_order))
    opens = (pause >= gap // timedelta(microseconds=1)).cast("int")
    return spans.withColumn("opens", opens).withColumn("batch", F.coalesce(F.sum("opens").over(in_order), F.lit(0))) \
        .groupBy(*keys, "batch").agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
            F.sum("files").alias("files"), F.sum("trips").alias("trips")).drop("batch")


def delivery_batches(files: DataFrame, trips: DataFrame, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Files that landed in a bucket less than ``gap`` after one another, with the trips they hold.

    A pause of exactly ``gap`` starts a new batch.  Files are first merged within each day, which
    leaves a few spans a day however many files land, and then across days.
    """
    held = trips.groupBy("file_id").agg(F.count(F.lit(1)).alias("trips"))
    moments = files.join(held, "file_id", "left").groupBy("bucket", F.col("modified_at").alias("started_at")).agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"))
    moments = moments.withColumn("ended_at", F.col("started_at")).withColumn("day", F.col("started_at").cast("date"))
    return _join_close(_join_close(moments, ["bucket", "day"], gap).drop("day"), ["bucket"], gap)
