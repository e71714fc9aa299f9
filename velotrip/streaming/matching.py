"""Notifications and landed files matched while both stream in.

Both streams are dealt by bucket and object key.  Each key keeps its open files and notices as
streaming state, in event time: what happened before the watermark is complete, so it is settled
and forgotten.  Rows are appended to the output once, when they can't change any more.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from velotrip.functions.arrivals import is_raw_csv_key, raw_csv_records
from velotrip.functions.times import from_wall_micros, wall_micros
from velotrip.sources import tables as T
from velotrip.streaming.jobs import read_stream, run_stream

MICROSECOND = timedelta(microseconds=1)
ENDS_SCHEMA = "at timestamp_ntz"
MATCHES = ("status string, bucket string, object_key string, file_id bigint, modified_us bigint, "
           "message_id string, received_us bigint")


def settle(files: dict, notices: dict, before: int, window: int, remember: int) -> tuple[list[tuple], int | None]:
    """Matches of one key that are final once all that happened earlier than ``before`` is known.

    ``files`` maps file ids to [landed, matched] and ``notices`` message ids to [received, settled], in
    microseconds; both are updated and lose what is no longer needed.  Returns rows of (status,
    file_id, landed, message_id, received), and the time up to which all must be known for the next change.
    """
    rows = []
    for message, notice in notices.items():
        received, settled = notice
        if settled or received >= before:
            continue
        notice[1] = True
        named = [(f, file) for f, file in files.items() if 0 <= received - file[0] <= window]
        for f, file in named:
            file[1] = True
            rows.append(("matched", f, file[0], message, received))
        if not named:
            rows.append(("notice_only", None, None, message, received))
    for f in [f for f, (landed, _) in files.items() if landed + window < before]:
        landed, matched = files.pop(f)
        if not matched:
            rows.append(("file_only", f, landed, None, None))
    for message in [m for m, (received, _) in notices.items() if received + remember < before]:
        del notices[message]
    due = [landed + window for landed, _ in files.values()]
    due += [received + remember if settled else received for received, settled in notices.values()]
    return rows, min(due, default=None)


def _match_key(window: int, remember: int):
    def match(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if key[1] is None:  # says only how far the streams have come
            return
        files, notices = (dict(x) for x in json.loads(state.get[0])) if state.exists else ({}, {})
        for batch in batches:
            for file_id, message_id, at in zip(batch["file_id"], batch["message_id"], batch["us"]):
                if message_id is None:
                    files[int(file_id)] = [int(at), False]
                elif message_id not in notices:
                    notices[message_id] = [int(at), False]
                elif not notices[message_id][1]:
                    notices[message_id][0] = min(notices[message_id][0], int(at))
        watermark = state.getCurrentWatermarkMs()
        rows, due = settle(files, notices, watermark * 1000, window, remember)
        if due is None:
            if state.exists:
                state.remove()
        else:
            state.update((json.dumps([list(files.items()), list(notices.items())]),))
            state.setTimeoutTimestamp(max(due // 1000 + 1, watermark + 1))
        found = pd.DataFrame(rows, columns=["status", "file_id", "modified_us", "message_id", "received_us"], dtype=object)
        found.insert(1, "bucket", key[0])
        found.insert(2, "object_key", key[1])
        yield found.astype({c: "Int64" for c in ("file_id", "modified_us", "received_us")})

    return match


def _with_ends(rows: DataFrame, ends: DataFrame, within: timedelta, late: timedelta) -> DataFrame:
    """Rows of one stream with their event time, which ``ends`` carry on where no more rows come."""
    settled = (within + late) // MICROSECOND
    last = ends.select((wall_micros(F.col("at")) + settled).alias("us"))
    return rows.unionByName(last, allowMissingColumns=True).withColumn("at", F.timestamp_micros("us")).withWatermark(
        "at", f"{late // timedelta(milliseconds=1)} milliseconds")


def announce_end(spark: SparkSession, ends_dir: str, at: datetime | None = None) -> None:
    """Tell the matching job that all files and notices up to ``at`` have come; without it, only set up the folder."""
    spark.createDataFrame([(at,)] if at else [], ENDS_SCHEMA).coalesce(1).write.mode("append").parquet(ends_dir)


def match_notices(spark: SparkSession, events_dir: str, files_dir: str, ends_dir: str, out_dir: str, checkpoint: str,
                  within: timedelta = timedelta(minutes=60), late: timedelta = timedelta(days=1),
                  remember: timedelta = timedelta(days=366), available_now: bool = True) -> StreamingQuery:
    """Append to ``out_dir`` each pair of a landed file and a notice naming it, and all that stay alone.

    A notice counts at its earliest receipt, and matches the versions of its object that landed up to
    ``within`` before.  Rows may arrive in any order, but those over ``late`` behind the newest of their
    stream are dropped.  Redeliveries are told from new notices for as long as ``remember``.  The last
    rows stay open until later ones come or ``announce_end`` says that there are none.
    """
    ends = read_stream(spark, ends_dir, ENDS_SCHEMA)
    key = ["bucket", "object_key"]
    notices = raw_csv_records(read_stream(spark, events_dir, T.ARRIVAL_EVENTS_SCHEMA)).select(
        *key, F.lit(None).cast("bigint").alias("file_id"), "message_id", wall_micros(F.col("received_at")).alias("us"))
    files = read_stream(spark, files_dir, T.LANDED_FILES_SCHEMA).where(is_raw_csv_key(F.col("object_key"))).select(
        *key, "file_id", F.lit(None).cast("string").alias("message_id"), wall_micros(F.col("modified_at")).alias("us"))
    both = _with_ends(files, ends, within, late).unionByName(_with_ends(notices, ends, within, late))
    found = both.groupBy(*key).applyInPandasWithState(
        _match_key(within // MICROSECOND, remember // MICROSECOND), MATCHES, "open string", "append",
        GroupStateTimeout.EventTimeTimeout)
    return run_stream(found.writeStream.format("parquet").option("path", out_dir), checkpoint, available_now)


def read_matches(spark: SparkSession, out_dir: str) -> DataFrame:
    """The matches found so far."""
    return spark.read.schema(MATCHES).parquet(out_dir).select(
        "status", "bucket", "object_key", "file_id", from_wall_micros(F.col("modified_us")).alias("modified_at"),
        "message_id", from_wall_micros(F.col("received_us")).alias("received_at"))
