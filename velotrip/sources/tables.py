"""Readers for the input tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_COLUMNS = [
    "file_id", "line_no", "departure", "return_time", "departure_id",
    "departure_name", "return_id", "return_name", "distance_m", "duration_s",
    "air_temp_c",
]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trips")


def stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stations")


def landed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landed_files")


def arrival_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "arrival_events")


def raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_lines")


def daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "daily_metrics")


# Declared schemas of the input tables, for readers that must not infer
# (streaming sources).
TRIPS_SCHEMA = (
    "file_id BIGINT, line_no BIGINT, departure STRING, return_time STRING, "
    "departure_id BIGINT, departure_name STRING, return_id BIGINT, return_name STRING, "
    "distance_m DOUBLE, duration_s DOUBLE, air_temp_c DOUBLE"
)
ARRIVAL_EVENTS_SCHEMA = "message_id STRING, received_at TIMESTAMP_NTZ, body STRING"
LANDED_FILES_SCHEMA = (
    "file_id BIGINT, bucket STRING, object_key STRING, modified_at TIMESTAMP_NTZ, header STRING"
)
