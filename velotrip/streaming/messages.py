"""Notifications kept once each, while they and their redeliveries stream in.

The table at ``table`` is only ever appended to, partitioned by the month of receipt.  Each micro-batch
writes the messages that the table lacks, or holds with a later receipt; a replayed batch finds its own
rows there and adds nothing.  No streaming state is kept.  What a batch is compared with are ids and
receipts, without bodies, of the months around its own, so its cost doesn't grow with the table's age.
"""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velotrip.functions.times import month_key
from velotrip.operators.events import first_deliveries
from velotrip.operators.joins import join_lookup
from velotrip.sinks.storage import shared_dir
from velotrip.sources import tables as T
from velotrip.streaming.jobs import read_stream, run_stream

# A redelivery this long after another receipt of its message, or less, is recognised when it arrives.
REMEMBERED_DAYS = 31


def written_messages(spark: SparkSession, table: str) -> DataFrame:
    """All rows of the table, with ``month_key``; a message with receipts in reverse order has several."""
    schema = f"{T.ARRIVAL_EVENTS_SCHEMA}, month_key string"
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException:  # nothing was written yet
        return spark.createDataFrame([], schema)


def read_messages(spark: SparkSession, table: str) -> DataFrame:
    """One row per ``message_id``, with its earliest receipt and the body it had then."""
    return first_deliveries(written_messages(spark, table).drop("month_key"))


def append_new(batch: DataFrame, table: str, remembered_days: int = REMEMBERED_DAYS) -> None:
    """Add the messages of ``batch`` that the table lacks, or holds with a later receipt only."""
    spark = batch.sparkSession
    shared_dir(spark)
    first = first_deliveries(batch).withColumn("month_key", month_key(F.col("received_at"))).checkpoint()
    oldest, newest = first.agg(F.min("received_at"), F.max("received_at")).first()
    known = written_messages(spark, table).select("message_id", F.col("received_at").alias("known_at"), "month_key")
    if oldest is not None:
        around = datetime.timedelta(days=remembered_days)
        known = known.where(F.col("month_key").between(f"{oldest - around:%Y-%m}", f"{newest + around:%Y-%m}"))
    # Few ids go to the many known ones, which then needn't be shuffled.
    known = join_lookup(known.drop("month_key"), first.select("message_id"), "message_id", "left_semi") \
        .groupBy("message_id").agg(F.min("known_at").alias("known_at"))
    new = first.join(known, "message_id", "left").where("known_at is null or received_at < known_at").drop("known_at")
    new.hint("rebalance", "month_key").write.mode("append").partitionBy("month_key").parquet(table)


def dedup_events(spark: SparkSession, source_dir: str, table: str, checkpoint: str, max_files: int | None = None,
                 available_now: bool = True, remembered_days: int = REMEMBERED_DAYS) -> StreamingQuery:
    """Keep each notification that arrives in ``source_dir`` once, in the table at ``table``.

    Notifications can arrive in any order; ``read_messages`` gives each at its earliest receipt.  One that
    is delivered again over ``remembered_days`` later may be written again, but is still read once.
    """
    events = read_stream(spark, source_dir, T.ARRIVAL_EVENTS_SCHEMA, max_files)
    return run_stream(events.writeStream.foreachBatch(lambda batch, _: append_new(batch, table, remembered_days)),
                      checkpoint, available_now)
