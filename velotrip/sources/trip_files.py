"""Trip CSV files read by path, each bound by its own header.

Files are split over tasks like any text, so one large file is no bottleneck.  Only the header
of each file is looked up apart; columns may come in any order and unknown ones are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrip.functions import csv_records as csv
from velotrip.functions.times import parse_wall_clock
from velotrip.operators.joins import join_lookup
from velotrip.sinks.storage import shared_dir
from velotrip.sources import dumps as D

NAMES = {"departure_name": ["Departure station name"], "return_name": ["Return station name"]}
MEASURES = {
    "distance_m": ["Covered distance (m)"],
    "duration_s": ["Duration (sec)", "Duration (sec.)"],
    "air_temp_c": ["Air temperature (degC)"],
}
# A control character that no trip file holds, so that the CSV reader takes each line whole.
WHOLE_LINE = {"header": "true", "sep": "\u0001", "quote": ""}


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: ``file_path``, ``modified_at``, ``header``, ``header_fields`` and folder columns.

    The header is the first line that isn't blank, without a byte order mark.
    """
    lines = spark.read.text(path)
    folders = [c for c in lines.columns if c != "value"]
    first = lines.where((F.col("_metadata.file_block_start") == 0) & ~csv.is_blank(F.col("value"))).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        *folders, "value", F.monotonically_increasing_id().alias("_n"),
    )
    found = first.groupBy("file_path", "modified_at", *folders).agg(F.min_by("value", "_n").alias("header"))
    header = F.regexp_replace("header", "^﻿", "")
    return found.withColumn("header", header).withColumn("header_fields", csv.header_fields(F.col("header")))


def read_trip_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(trips, left_out, files)`` of all CSV files under ``path``.

    ``trips`` has ``file_path``, ``departure`` as written, ``departure_ts``, station names and
    measures; a column that a file lacks is null.  ``left_out`` lists malformed lines and records
    with other text than a number in a measure, with ``file_path`` and ``reason``; blank lines
    are passed over.  ``files`` is ``file_headers``.
    """
    shared_dir(spark)
    files = file_headers(spark, path).checkpoint(eager=True)
    lines = spark.read.options(**WHOLE_LINE).schema("line string").csv(path).select(
        "line", F.col("_metadata.file_path").alias("file_path"))
    checked = D.with_status(join_lookup(lines, files.select("file_path", "header_fields"), "file_path"))
    fields = F.col("header_fields")

    def bound(names):
        return D.field_at(csv.position_of_any(fields, names))

    texts = checked.select(
        "file_path", "line", "status",
        D.field_at(F.array_position(fields, csv.time_column(fields))).alias("departure"),
        *[bound(names).alias(c) for c, names in (NAMES | MEASURES).items()],
    )
    numbers = F.lit(True)
    for c in MEASURES:
        numbers = numbers & D.measure_ok(F.col(c))
    reason = F.when(F.col("status") != "record", F.col("status")).when(~numbers, F.lit("not a number"))
    judged = texts.withColumn("reason", reason)
    trips = judged.where(F.col("reason").isNull()).select(
        "file_path", "departure", parse_wall_clock(F.col("departure")).alias("departure_ts"), *NAMES,
        *[D.measure_value(F.col(c)).alias(c) for c in MEASURES],
    )
    left_out = judged.where(F.col("reason").isNotNull() & (F.col("reason") != "blank")).select(
        "file_path", "line", "reason")
    return trips, left_out, files
