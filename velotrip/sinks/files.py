"""File sinks: CSV files with their own headers, month-partitioned zones and written tables.

Write options are set on each writer, never on the session, so a job's
output does not depend on the settings of whoever runs it.  Month-partitioned
writes use dynamic partition overwrite: a rerun replaces the months it
writes and leaves the other months alone, so it never doubles rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_month_partitions(df: DataFrame, path: str, month_col: str = "month_key") -> str:
    """Write ``df`` partitioned by month, replacing only the months present in ``df``.

    Rows are rebalanced on the month first (the ``rebalance`` hint, which
    adaptive execution splits when a month is large), so a busy month is
    spread over several tasks and files instead of landing in one.
    """
    (
        df.hint("rebalance", month_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(month_col)
        .parquet(path)
    )
    return path


# Columns of a listing of files.
LISTED = "path string, modificationTime timestamp, length long, content binary"


def written_partitions(spark: SparkSession, path: str, parts: list[str]) -> DataFrame:
    """The partitions that hold files under ``path``, as text columns; files are listed, not read."""
    names = ", ".join(f"{c} string" for c in parts)
    schema = f"{LISTED}, {names}"
    try:
        found = spark.read.format("binaryFile").load(path).columns
    except AnalysisException:  # nothing was written yet
        found = []
    if not set(parts) <= set(found):  # the folder is there, but no run had a row for it
        return spark.createDataFrame([], names)
    return spark.read.format("binaryFile").schema(schema).load(path).select(*parts).distinct()


def move_files(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Give each written file its new path on the same file system, replacing a file that has it already."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    for old, new in moves:
        old, new = hadoop.Path(old), hadoop.Path(new)
        hadoop.FileContext.getFileContext(
            old.toUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(old, new, overwrite)


def write_lines(rows: DataFrame, headers: DataFrame, path: str, parts: list[str], order: str) -> None:
    """Write ready CSV lines as one file per partition, each starting with its own header.

    ``rows`` holds the partition columns, an ``order`` column and ``text``; ``headers`` has one row,
    with its ``header``, for every partition to write, those without rows too.  These partitions are
    replaced, others stay.  The lines are shuffled and sorted once.
    """
    # Columns that can't be null keep Spark from sorting once more, without ``order``, before it writes.
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in parts]
    first = headers.select(*names, F.lit(0).alias("place"), F.lit(None).cast(rows.schema[order].dataType).alias("order"),
                           F.col("header").alias("value"))
    lines = rows.select(*names, F.lit(1).alias("place"), F.col(order).alias("order"), F.col("text").alias("value"))
    # A given number of tasks: merged by their size, few tasks would open all files one after another.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        first.unionByName(lines)
        .repartition(tasks, *parts)
        .sortWithinPartitions(*parts, "place", "order")
        .select("value", *parts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .text(path)
    )


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Write ``df`` as a Parquet table at ``path``, replacing what is there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path
