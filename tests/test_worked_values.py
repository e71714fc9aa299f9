"""Reports on notices, headers and stored metrics, with results worked out by hand.  All rows are made up for the tests."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from velotrip.operators import events as E
from velotrip.plans import jobs, reports
from velotrip.sources import tables as T


def at(hour, minute=0):
    return datetime(2020, 5, 1, hour, minute)


def notice(message, received, *keys, bucket="b"):
    records = [{"s3": {"bucket": {"name": bucket}, "object": {"key": k}}} for k in keys]
    return message, received, json.dumps({"Records": [{"Sns": {"Message": json.dumps({"Records": records})}}]})


@pytest.fixture(scope="module")
def notices(spark):
    return spark.createDataFrame([
        notice("early", at(7), "raw/a.csv", "raw/new%20one.csv"),
        notice("early", at(12), "raw/a.csv", "raw/new%20one.csv"),
        notice("first", at(9, 30), "raw/a.csv", "raw/gone.csv", "raw/a.CSV"),
        notice("second", at(10), "raw/a.csv"),
        notice("other", at(13), "raw/b+c.csv", bucket="B"),
        ("test", at(13), '{"Event": "s3:TestEvent"}'),
    ], T.ARRIVAL_EVENTS_SCHEMA)


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame([
        (1, "b", "raw/a.csv", at(8), None), (2, "b", "raw/a.csv", at(10), None), (3, "b", "raw/new one.csv", at(11), None),
        (4, "b", "raw/b c.csv", at(8), None), (5, "b", "raw/_SUCCESS", at(8), None)], T.LANDED_FILES_SCHEMA)


def test_orphan_events(notices, files):
    # A redelivery doesn't count, although the files are there by then.
    assert sorted(map(tuple, E.orphan_events(notices, files).collect())) == [
        ("early", 0, "b", "raw/a.csv"), ("early", 1, "b", "raw/new one.csv"), ("first", 1, "b", "raw/gone.csv"),
        ("other", 0, "B", "raw/b c.csv")]


def test_unnotified_files(notices, files):
    # Here it does: file 3 is named again after it landed.
    assert [tuple(r) for r in E.unnotified_files(notices, files).collect()] == [(4, "raw/b c.csv", at(8))]


def test_file_arrival_latency(notices, files):
    assert sorted(map(tuple, E.file_arrival_latency(notices, files).collect())) == [
        (1, "raw/a.csv", at(9, 30), 5400.0), (2, "raw/a.csv", at(10), 0.0), (3, "raw/new one.csv", at(12), 3600.0)]


def test_resolve_time_column(spark, tmp_path):
    measures = "Covered distance (m),Duration (sec.),Air temperature (degC)"
    headers = [f"departure_time,Departure,{measures}", f"Return,departure_time,{measures}", "departure,Covered distance (m)", None]
    spark.createDataFrame([(i, "b", f"k{i}", at(1), h) for i, h in enumerate(headers)], T.LANDED_FILES_SCHEMA) \
        .write.parquet(str(tmp_path / "landed_files.parquet"))
    spark.createDataFrame([("d.csv", 1, f"Departure ,{measures}"), ("d.csv", 2, "2020-05-01,1,2,3")],
                          "file_name string, line_no bigint, line string").write.parquet(str(tmp_path / "raw_lines.parquet"))
    rows = reports.resolve_time_column(spark, str(tmp_path)).collect()
    assert {(r.source, r.name, r.file_id, r.time_column, r.has_measures) for r in rows} == {
        ("landed", "k0", 0, "Departure", True), ("landed", "k1", 1, "departure_time", True),
        ("landed", "k2", 2, "departure", False), ("dump", "d.csv", None, "Departure ", True)}


def test_csv_scan_typed(spark, tmp_path):
    lines = ["Departure,Return,Departure station id,Departure station name,Return station id,Return station name,"
             "Covered distance (m),Duration (sec.),Air temperature (degC)",
             '2020-05-01T08:00:00+03:00,junk,7,"a ""b"", c",NA, d ,1e3,,-0.5', "2020-02-30,,,,,,nan,5,", "2020-05-01,,x,,,,,,",
             "2020-05-01,,1,,,,1 km,,", "", "1,2"]
    spark.createDataFrame([("d.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string") \
        .write.parquet(str(tmp_path / "raw_lines.parquet"))
    rows = jobs.csv_scan_typed(spark, str(tmp_path), str(tmp_path / "out")).orderBy("line_no").collect()
    assert [tuple(r) for r in rows] == [
        ("d.csv", 2, at(8), "junk", 7, 'a "b", c', None, " d ", 1000.0, None, -0.5),
        ("d.csv", 3, None, None, None, None, None, None, None, 5.0, None)]
    held_back = spark.read.parquet(str(tmp_path / "out" / "quarantine")).select("line_no").collect()
    assert sorted(r.line_no for r in held_back) == [4, 5]
