"""Reports over arrival notifications and the landed object versions they name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrip.functions.arrivals import dead_letters, inner_records, outer_records, raw_csv_records
from velotrip.functions.times import wall_micros
from velotrip.sources.raw_zone import latest_versions


def _n():
    return F.count(F.lit(1))


def decode_arrivals(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, dead)``: one row per event row and raw CSV record, and the rows naming nothing."""
    records = raw_csv_records(events).select(
        "message_id", "received_at", "record_index", "bucket", "object_key"
    )
    return records, dead_letters(events).select("message_id", "received_at", "reason")


def decode_first_only(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """First outer and first inner record only, key as written; and the rows giving no output."""
    outer = F.get(outer_records(F.col("body")), 0)
    inner = F.get(inner_records(outer.getField("Sns").getField("Message")), 0)
    decoded = events.select(
        "message_id", "received_at",
        inner.getField("s3").getField("bucket").getField("name").alias("bucket"),
        inner.getField("s3").getField("object").getField("key").alias("object_key"),
    )
    ok = F.col("bucket").isNotNull() & F.col("object_key").isNotNull()
    return decoded.where(ok), decoded.where(~ok).select("message_id", "received_at")


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per message_id at its earliest receipt (body of a row with that receipt)."""
    pick = F.min_by(F.struct("received_at", "body"), F.struct("received_at", "body"))
    return events.groupBy("message_id").agg(pick.alias("_f")).select(
        "message_id", F.col("_f.received_at").alias("received_at"), F.col("_f.body").alias("body")
    )


def event_redeliveries(events: DataFrame) -> DataFrame:
    """Message ids received more than once, with delivery count and first and last receipt."""
    return (
        events.groupBy("message_id")
        .agg(
            _n().alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("deliveries") > 1)
    )


def orphan_events(events: DataFrame, files: DataFrame) -> DataFrame:
    """Raw CSV records of first deliveries with no landed version of their key at receipt time.

    Landed versions are reduced to the earliest landing per (bucket, key): a
    record has a version at or before its receipt exactly when that earliest
    landing is.
    """
    records = raw_csv_records(first_deliveries(events))
    first_landing = files.groupBy("bucket", "object_key").agg(F.min("modified_at").alias("_first"))
    joined = records.join(first_landing, ["bucket", "object_key"], "left")
    orphan = F.col("_first").isNull() | (F.col("_first") > F.col("received_at"))
    return joined.where(orphan).select("message_id", "record_index", "bucket", "object_key")


def _notifications(events: DataFrame) -> DataFrame:
    """Per (bucket, key), the receipt times of records naming it (one row per receipt)."""
    return raw_csv_records(events).select("bucket", "object_key", "received_at")


def raw_csv_versions(files: DataFrame) -> DataFrame:
    """Landed versions of raw CSV objects."""
    return files.where(F.col("object_key").startswith("raw/") & F.col("object_key").endswith(".csv"))


def unnotified_files(events: DataFrame, files: DataFrame) -> DataFrame:
    """Current raw CSV objects with no record naming them at or after their landing."""
    current = latest_versions(raw_csv_versions(files), keys=("bucket", "object_key"))
    last_notice = _notifications(events).groupBy("bucket", "object_key").agg(
        F.max("received_at").alias("_last")
    )
    joined = current.join(last_notice, ["bucket", "object_key"], "left")
    notified = F.col("_last").isNotNull() & (F.col("_last") >= F.col("modified_at"))
    return joined.where(~notified).select("file_id", "object_key", "modified_at")


def version_in_force(versions: DataFrame, times: DataFrame, time_col: str) -> DataFrame:
    """As-of join: each (bucket, object_key, ``time_col``) row with the version of its key in force then.

    The version in force is the last one landed at or before that time,
    ordered by (modified_at, file_id); a time before any version gets null
    ``file_id`` and ``modified_at``.  Versions and times are merged into one
    timeline per key and hour, so a busy key is spread over its hours and no
    version is paired with every receipt.  Each hour starts from the last
    version of earlier hours, found on a per-key timeline of active hours.
    """
    key = ["bucket", "object_key"]
    ver = F.struct("modified_at", "file_id")
    v = versions.select(*key, F.col("modified_at").alias("_t"), ver.alias("_ver"))
    t = times.select(*key, F.col(time_col).alias("_t"))
    hour = F.floor(wall_micros(F.col("_t")) / 3_600_000_000).alias("_h")
    no_ver = F.lit(None).cast(v.schema["_ver"].dataType)

    # Last version landed in each active hour, and the hours that hold times.
    v_hours = v.groupBy(*key, hour).agg(F.max("_ver").alias("_ver")).withColumn("_k", F.lit(1))
    t_hours = t.select(*key, hour).distinct().select(*key, "_h", no_ver.alias("_ver"), F.lit(0).alias("_k"))
    earlier = Window.partitionBy(*key).orderBy("_h", "_k").rowsBetween(Window.unboundedPreceding, 0)
    carried = (
        v_hours.unionByName(t_hours)
        .select(*key, "_h", "_k", F.last("_ver", ignorenulls=True).over(earlier).alias("_ver"))
        .where((F.col("_k") == 0) & F.col("_ver").isNotNull())
        .select(*key, "_h", F.lit(None).cast(t.schema["_t"].dataType).alias("_t"), F.lit(-1).alias("_k"), "_ver")
    )

    # Within an hour: the carried version first (null time), then versions before times at equal instants.
    timeline = carried.unionByName(
        v.select(*key, hour, "_t", F.lit(0).alias("_k"), "_ver")
    ).unionByName(t.select(*key, hour, "_t", F.lit(1).alias("_k"), no_ver.alias("_ver")))
    so_far = (
        Window.partitionBy(*key, "_h").orderBy("_t", "_k", "_ver")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    in_force = F.last("_ver", ignorenulls=True).over(so_far)
    return timeline.select(*key, "_t", "_k", in_force.alias("_in")).where(F.col("_k") == 1).select(
        *key, F.col("_t").alias(time_col),
        F.col("_in.file_id").alias("file_id"), F.col("_in.modified_at").alias("modified_at"),
    )


def file_arrival_latency(events: DataFrame, files: DataFrame) -> DataFrame:
    """Per raw CSV version, the first receipt of a record naming it and the delay in seconds.

    A receipt names the version in force at that time: at or after its
    landing and before the next version of the key.  Receipts are reduced to
    distinct (bucket, key, time) before the as-of join on the key.
    """
    notices = _notifications(events).distinct()
    named = version_in_force(raw_csv_versions(files), notices, "received_at").where(
        F.col("file_id").isNotNull()
    )
    first = named.groupBy("file_id", "object_key", "modified_at").agg(
        F.min("received_at").alias("first_received_at")
    )
    latency = (wall_micros(F.col("first_received_at")) - wall_micros(F.col("modified_at"))) / 1e6
    return first.select("file_id", "object_key", "first_received_at", latency.cast("double").alias("latency_s"))


def versions_by_message(records: DataFrame, files: DataFrame) -> DataFrame:
    """``message_id`` and ``file_id`` of the raw CSV versions in force when each message was received."""
    at = ["bucket", "object_key", "received_at"]
    receipts = records.select(*at).distinct()
    named = version_in_force(raw_csv_versions(files), receipts, "received_at").where(F.col("file_id").isNotNull())
    return records.select("message_id", *at).join(named.distinct(), at).select("message_id", "file_id").distinct()


def versions_named_by(records: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct ``file_id`` of the raw CSV versions in force when each record was received."""
    receipts = records.select("bucket", "object_key", "received_at").distinct()
    named = version_in_force(raw_csv_versions(files), receipts, "received_at")
    return named.where(F.col("file_id").isNotNull()).select("file_id").distinct()


def named_versions(events: DataFrame, files: DataFrame, bucket: str | None = None) -> DataFrame:
    """Versions named by first deliveries: the latest version of each key landed at or before receipt.

    Only records of ``bucket`` (when given) count.  Returns distinct
    ``file_id`` of the named versions.
    """
    records = raw_csv_records(first_deliveries(events))
    if bucket is not None:
        records = records.where(F.col("bucket") == bucket)
    return versions_named_by(records, files)
