"""Decoding of arrival notifications.

A notification body is JSON whose ``Records[].Sns.Message`` is itself JSON
text; the inner ``Records[].s3`` name the bucket and the URL-encoded object
key of each new object.  Both levels are parsed with ``from_json`` against a
declared schema, so malformed text becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTER_SCHEMA = "Records: array<struct<Sns: struct<Message: string>>>"
INNER_SCHEMA = (
    "Records: array<struct<s3: struct<bucket: struct<name: string>, "
    "object: struct<key: string>>>>"
)


def _whole_json(text: Column, schema: str) -> Column:
    """The value of a text that is one JSON object and nothing else; otherwise null.

    Read as the only element of an array, since a parser of single objects ignores what follows them.
    """
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{schema}>>")
    return F.when(F.size(values) == 1, F.get(values, F.lit(0)))


def outer_records(body: Column) -> Column:
    return _whole_json(body, OUTER_SCHEMA).getField("Records")


def inner_records(message: Column) -> Column:
    return _whole_json(message, INNER_SCHEMA).getField("Records")


def is_raw_csv_key(key: Column) -> Column:
    """Keys of raw trip files: start 'raw/' and end '.csv', case-sensitive."""
    return key.startswith("raw/") & key.endswith(".csv")


def explode_records(events: DataFrame) -> DataFrame:
    """One row per event row and inner record, every outer and inner record counting.

    Adds ``record_index`` (0-based position in the inner list), ``bucket``,
    ``raw_key`` as written and ``object_key`` URL-decoded ('+' is a space);
    keeps every other column of ``events``.
    """
    outer = events.select(
        "*", F.explode(outer_records(F.col("body"))).alias("_outer")
    )
    inner = outer.select(
        *[F.col(c) for c in events.columns],
        F.posexplode(inner_records(F.col("_outer.Sns.Message"))).alias("record_index", "_rec"),
    )
    return inner.select(
        *[F.col(c) for c in events.columns],
        F.col("record_index").cast("int").alias("record_index"),
        F.col("_rec.s3.bucket.name").alias("bucket"),
        F.col("_rec.s3.object.key").alias("raw_key"),
        F.try_url_decode(F.col("_rec.s3.object.key")).alias("object_key"),
    )


def raw_csv_records(events: DataFrame) -> DataFrame:
    """Inner records naming raw CSV objects (decoded key 'raw/...csv')."""
    return explode_records(events).where(is_raw_csv_key(F.col("object_key")))


def dead_letters(events: DataFrame) -> DataFrame:
    """Event rows that name no object: malformed body or message, test messages, empty lists.

    ``reason`` says why: 'malformed_or_no_records' (body not JSON or without
    ``Records``), 'empty_records', or 'no_object_records' (test messages and
    messages whose inner JSON is malformed or names no object).
    """
    outer = outer_records(F.col("body"))
    inner_counts = F.aggregate(
        F.coalesce(outer, F.array()),
        F.lit(0),
        lambda acc, r: acc + F.coalesce(
            F.size(F.filter(F.coalesce(inner_records(r.Sns.Message), F.array()),
                            lambda x: x.s3.object.key.isNotNull())),
            F.lit(0),
        ),
    )
    reason = (
        F.when(outer.isNull(), F.lit("malformed_or_no_records"))
        .when(F.size(outer) == 0, F.lit("empty_records"))
        .when(inner_counts == 0, F.lit("no_object_records"))
    )
    return events.withColumn("reason", reason).where(F.col("reason").isNotNull())
