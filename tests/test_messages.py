"""Messages kept once each in an append-only table; all rows are made up for the tests."""

import datetime as dt

import pytest

from velotrip.streaming import messages

SCHEMA = "message_id string, received_at timestamp_ntz, body string"


def day(n: int) -> dt.datetime:
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=n)


@pytest.fixture
def arrive(spark, tmp_path):
    """Lands one file of rows a call and lets the stream read it, from the same checkpoint each time."""
    landing = tmp_path / "landing"

    def run(*rows):
        spark.createDataFrame(list(rows), SCHEMA).coalesce(1).write.mode("append").parquet(str(landing))
        messages.dedup_events(spark, str(landing), str(tmp_path / "table"), str(tmp_path / "checkpoint"))
        return str(tmp_path / "table")

    return run


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_redeliveries_write_nothing(spark, arrive):
    arrive(("a", day(0), "1"), ("a", day(2), "1"), ("b", day(1), "2"))
    table = arrive(("a", day(3), "1"), ("A", day(3), "3"))
    assert messages.written_messages(spark, table).count() == 3
    assert rows(messages.read_messages(spark, table)) == [("A", day(3), "3"), ("a", day(0), "1"), ("b", day(1), "2")]


def test_earlier_receipt_that_arrives_later_wins(spark, arrive):
    arrive(("a", day(40), "late"))
    table = arrive(("a", day(0), "early"))
    assert rows(messages.read_messages(spark, table)) == [("a", day(0), "early")]


def test_very_late_redelivery_is_read_once(spark, arrive):
    arrive(("a", day(0), "1"))
    table = arrive(("a", day(400), "1"))
    assert rows(messages.read_messages(spark, table)) == [("a", day(0), "1")]


def test_replayed_batch_adds_nothing(spark, tmp_path):
    table = str(tmp_path / "table")
    batch = spark.createDataFrame([("a", day(0), "1"), ("b", day(70), "2"), ("b", day(70), "2")], SCHEMA)
    for _ in range(2):
        messages.append_new(batch, table)
    messages.append_new(batch.limit(0), table)
    assert messages.written_messages(spark, table).count() == 2


def test_a_batch_reads_only_the_months_around_it(spark, tmp_path):
    """Comparison data stays level: months long past could be gone without a difference to new batches."""
    table = str(tmp_path / "table")
    for n in range(0, 400, 100):
        messages.append_new(spark.createDataFrame([("a", day(n), "1")], SCHEMA), table)
    # Each receipt lies 100 days after the last, so none was compared with another.
    assert messages.written_messages(spark, table).count() == 4
    assert rows(messages.read_messages(spark, table)) == [("a", day(0), "1")]
