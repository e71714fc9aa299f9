"""Dumps, object versions and CSV files that arrive in turn.  All rows here are made up for the tests."""

import datetime as dt
import glob
import json
import math
import os
import random

import pytest

from velotrip.plans import jobs
from velotrip.sources import tables as T
from velotrip.sources.trip_files import read_trip_files


def texts(pattern):
    out = []
    for name in sorted(glob.glob(pattern, recursive=True)):
        with open(name, encoding="utf-8") as f:
            out.append(f.read())
    return out


def dump(spark, name, *lines):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")


def test_dumps_share_months_under_their_own_headers(spark, tmp_path):
    out = str(tmp_path / "split")
    a = dump(spark, "a.csv", "Departure,Station", '2019-05-01T08:00:00+03:00,"x, ""y"""', "NA,z", 'b"ad', "2019-06-02,q")
    b = dump(spark, "b.csv", "Name,departure_time,Duration (sec.)", " k ,2019-05-03 10:00:00.25,7")
    jobs.split_dumps(spark, a, out)
    jobs.split_dumps(spark, b, out)
    may = f"{out}/months/month_key=2019-05"
    assert texts(f"{may}/file_name=a.csv/**/*.txt") == ['Departure,Station\n2019-05-01 08:00:00,"x, ""y"""\n']
    assert texts(f"{may}/file_name=b.csv/**/*.txt") == [
        "Name,departure_time,Duration (sec.)\n k ,2019-05-03 10:00:00.25,7\n"]
    assert texts(f"{out}/quarantine/**/*.txt") == ['Departure,Station\nb"ad\n']
    # The dump comes again without its record of June and its bad line.
    again = jobs.split_dumps(spark, dump(spark, "a.csv", "Departure,Station", "2019-05-09,w"), out)
    assert [(r.month_key, r.rows) for r in again.collect()] == [("2019-05", 1)]
    assert texts(f"{out}/months/month_key=2019-06/**/*.txt") == ["Departure,Station\n"]
    assert texts(f"{may}/file_name=a.csv/**/*.txt") == ["Departure,Station\n2019-05-09 00:00:00,w\n"]
    got = {tuple(r)[:3] for r in jobs.split_contents(spark, out).collect()}
    assert got == {("2019-05", "a.csv", 1), ("2019-05", "b.csv", 1)}


def test_long_dumps_are_written_in_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "LINES_PER_FILE", 10)
    out = str(tmp_path / "split")
    records = [f"2019-05-01 00:00:{i:02},{i}" for i in range(35)]
    jobs.split_dumps(spark, dump(spark, "a.csv", "Departure,n", *records), out)
    files = [t.splitlines() for t in texts(f"{out}/months/**/*.txt")]
    assert len(files) == 4 and all(f[0] == "Departure,n" for f in files)
    assert [line for f in files for line in f[1:]] == records


def landed(spark, *versions):
    rows = [(i, "b", key, dt.datetime.fromisoformat(at), "Departure") for i, key, at in versions]
    return spark.createDataFrame(rows, T.LANDED_FILES_SCHEMA)


def test_newer_empty_version_leaves_no_trips_in_month(spark, tmp_path):
    out = str(tmp_path / "zone")
    rows = spark.createDataFrame(
        [(i, n, None, None, None, name, None, "r", 1.0, 1.0, None)
         for i, n, name in [(1, 2, 'a "1", b'), (1, 3, None), (2, 2, "c")]], T.TRIPS_SCHEMA)
    versions = [(1, "raw/x/bikes_2019-05.csv", "2019-06-01"), (2, "raw/x/bikes_2019-06.csv", "2019-07-01")]
    first = jobs.refresh_popularity(spark, landed(spark, *versions), rows, out)
    assert {(r.month_key, r.side, r.station_name, r.trips) for r in first.collect()} == {
        ("2019-05", "departure", 'a "1", b', 1), ("2019-05", "departure", None, 1), ("2019-05", "return", "r", 2),
        ("2019-06", "departure", "c", 1), ("2019-06", "return", "r", 1)}
    may = f"{out}/metrics/departure_counts/month_key=2019-05/*.txt"
    assert texts(may) == ['Departure station name,trips_started\n,1\n"a ""1"", b",1\n']
    june = glob.glob(f"{out}/metrics/*/month_key=2019-06/*.txt")
    newer = landed(spark, *versions, (3, "raw/x/bikes_2019-05.csv", "2019-08-01"))
    assert jobs.refresh_popularity(spark, newer, rows, out, since="2019-08-01").collect() == []
    assert texts(may) == ["Departure station name,trips_started\n"]
    assert len(june) == 2 and glob.glob(f"{out}/metrics/*/month_key=2019-06/*.txt") == june


def test_csv_files_bind_by_their_own_header(spark, tmp_path):
    files = {
        "a.csv": "﻿Remark,Departure,Covered distance (m),Duration (sec.)\r\n"
                 'x,2019-05-01,"1200",60\r\n\r\nx,31.05.2019,NA,\r\nx,2019-05-01,far,60\r\nshort\r\n',
        "b.csv": 'Return station name,departure_time\n"a, ""b""",2019-05-02T01:02:03Z\n',
        "c.csv": "Departure,Duration (sec)\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    trips, left_out, headers = read_trip_files(spark, str(tmp_path))
    got = {(r.file_path[-5:], str(r.departure_ts), r.return_name, r.distance_m, r.duration_s) for r in trips.collect()}
    assert got == {
        ("a.csv", "2019-05-01 00:00:00", None, 1200.0, 60.0), ("a.csv", "None", None, None, None),
        ("b.csv", "2019-05-02 01:02:03", 'a, "b"', None, None)}
    assert {(r.line, r.reason) for r in left_out.collect()} == {
        ("x,2019-05-01,far,60", "not a number"), ("short", "malformed")}
    assert headers.count() == 3


def test_first_records_of_notices(spark, tmp_path):
    inner = '{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"raw/a+b.csv"}}},{"s3":{"bucket":{"name":"c"}}}]}'
    notice = lambda message: json.dumps({"Records": [{"Sns": {"Message": message}}, {"Sns": {"Message": "{}"}}]})
    bodies = [notice(inner), notice(inner) + " junk", notice(inner + " junk"), notice('{"Records":[]}'), "{", '{"Records":[]}',
              notice('{"Records":[{"s3":{"bucket":{"name":"b"}}}]}'), notice(inner)]
    rows = [(str(i % 7), dt.datetime(2020, 1, 1), body) for i, body in enumerate(bodies)]
    spark.createDataFrame(rows, T.ARRIVAL_EVENTS_SCHEMA).write.parquet(str(tmp_path / "arrival_events.parquet"))
    found = jobs.decode_arrivals_first_only(spark, str(tmp_path), str(tmp_path / "out"))
    assert [(r.message_id, r.bucket, r.object_key) for r in found.collect()] == [("0", "b", "raw/a+b.csv")] * 2
    dead = spark.read.parquet(str(tmp_path / "out/dead_letters"))
    assert sorted(r.message_id for r in dead.collect()) == list("123456")


def test_split_again_after_a_clean_run(spark, tmp_path):
    out = str(tmp_path / "split")
    for lines in (["2019-05-01,x"], ["2019-05-01,x", "2019-06-01,y"], ["NA,x"]):
        jobs.split_dumps(spark, dump(spark, "a.csv", "Departure,n", *lines), out)
    assert [r.rows for r in jobs.split_contents(spark, out).collect()] == []


def test_absent_month_is_named_each_time(spark, tmp_path):
    trips(spark, []).write.parquet(str(tmp_path / "trips.parquet"))
    landed(spark, (1, "raw/x/bikes_2019-05.csv", "2019-06-01")).write.parquet(str(tmp_path / "landed_files.parquet"))
    for month in ("2019-05", "2019-05", "2019-07"):
        with pytest.raises(ValueError, match=f"no rows for month {month}"):
            jobs.month_scan(spark, str(tmp_path), month, str(tmp_path / "out"))


def trips(spark, rows):
    """Trips of (file_id, line_no, departure, return_time, departure_id, departure_name, distance_m, duration_s)."""
    return spark.createDataFrame([(*r[:6], None, "r", *r[6:], float("nan")) for r in rows], T.TRIPS_SCHEMA)


def test_month_files_hold_all_dumps_under_one_header(spark, tmp_path):
    out = str(tmp_path / "my files")
    columns = ",".join("abcdefgh")
    a = dump(spark, "a.csv", f"Departure,{columns}", '2019-05-01T08:00:00.5+03:00, R ,1,"x, ""y""",2,NA,3,4,5', "NA" + 8 * ",", "bad",
             "2019-06-01" + 8 * ",")
    b = dump(spark, "b.csv", f"departure_time,{columns}", "2019-05-02,r,1,ä,2,z,3,4,")
    for _ in range(2):
        jobs.write_month_files(spark, a.union(b), out)
        assert sorted(os.path.basename(f) for f in glob.glob(f"{out}/*.csv")) == ["bikes_2019-05.csv", "bikes_2019-06.csv"]
        may, june = texts(f"{out}/*.csv")
        header, *records = may.splitlines()
        assert header == june.splitlines()[0] == ",".join(jobs.MONTH_FILE_HEADER) and len(records) == 2
        rows = {tuple(r) for r in jobs.read_month_files(spark, out).collect()}
        half = dt.datetime(2019, 5, 1, 8, 0, 0, 500000)
        assert rows == {("bikes_2019-05.csv", half, " R ", "1", 'x, "y"', "2", "NA", "3", "4", "5"),
                        ("bikes_2019-05.csv", dt.datetime(2019, 5, 2), "r", "1", "ä", "2", "z", "3", "4", None),
                        ("bikes_2019-06.csv", dt.datetime(2019, 6, 1), *[None] * 8)}
    assert [(r.line_no, r.reason) for r in spark.read.parquet(f"{out}/quarantine").collect()] == [(4, "malformed")]


def test_clean_trips_by_hand(spark, tmp_path):
    nan = float("nan")
    rows = [(2, 5, "2019-05-01T08:00:00+03:00", "2019-05-01 08:10", 1, "A old", 1000.0, 100.0),
            (2, 3, "2019-05-01T08:00:00+03:00", "2019-05-01 08:10", 1, "A old", 1000.0, 100.0),
            (2, 4, "2019-05-01T08:00:00+03:00", "2019-05-01 08:10:00", 1, "A old", 1000.0, 100.0),
            (2, 6, "2019-06-01", None, 9, "other", nan, 0.0), (2, 7, "soon", None, 1, "A", 1.0, 1.0),
            (2, 8, None, None, None, None, 1.0, 1.0), (1, 2, "2019-05-01", None, 1, "A", 1.0, 1.0)]
    trips(spark, rows).write.parquet(str(tmp_path / "trips.parquet"))
    landed(spark, (1, "raw/x/bikes_2019-05.csv", "2019-06-01"), (2, "raw/x/bikes_2019-05.csv", "2019-07-01")) \
        .write.parquet(str(tmp_path / "landed_files.parquet"))
    spark.createDataFrame([(1, "A, new")], "station_id bigint, name string").write.parquet(str(tmp_path / "stations.parquet"))
    found = jobs.clean_trips_build(spark, str(tmp_path), str(tmp_path / "out"))
    at = dt.datetime(2019, 5, 1, 8)
    may = lambda line, back: (2, line, at, back, 1, "A, new", None, "r", 1000.0, 100.0, None, 36.0)
    assert {tuple(r) for r in found.collect()} == {
        may(3, None), may(4, at.replace(minute=10)),
        (2, 6, dt.datetime(2019, 6, 1), None, 9, "other", None, "r", None, 0.0, None, None)}
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "out/report")).collect()] == [(6, 2, 1, 3)]
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() == 2
    assert {os.path.basename(p) for p in glob.glob(str(tmp_path / "out/trips/month*"))} == {"month_key=2019-05", "month_key=2019-06"}


def test_day_medians_follow_versions(spark, tmp_path):
    r = random.Random(6)
    rows = [(f, n, f"2019-05-{r.randint(1, 3):02}", None, 1, "a", r.choice([float("nan"), *range(500)]) * 1.0, r.choice([0.0, 9.0]))
            for f, count in [(1, 300), (2, 900), (3, 5), (4, 700)] for n in range(count)] + [(3, 9, "soon", None, 1, "a", 1.0, 1.0)]
    versions = [(1, "raw/x/bikes_2019-05.csv", "2019-06-01"), (2, "raw/y/bikes_2019-05.csv", "2019-06-02"),
                (3, "raw/x/bikes_2019-05.csv", "2019-06-03"), (4, "raw/x/z/bikes_2019-05.csv", "2019-06-03")]
    folder = str(tmp_path / "medians")
    jobs.refresh_day_medians(spark, landed(spark, *versions[:2]), trips(spark, rows), folder)
    # The trips of versions known already aren't needed any more.
    later = trips(spark, [x for x in rows if x[0] > 2])
    for _ in range(2):
        found = {x.day.day: x for x in jobs.refresh_day_medians(spark, landed(spark, *versions), later, folder).collect()}
        assert len(found) == 3
        for day, got in found.items():
            held = [x for x in rows if x[0] in (2, 3) and x[2] == f"2019-05-{day:02}"]
            assert got.trips == len(held) and got.median_temp is None
            for name, values in {"distance": [x[6] for x in held], "duration": [x[7] for x in held],
                                 "speed": [x[6] / x[7] * 3.6 for x in held if x[7]]}.items():
                values = sorted(v for v in values if v == v)
                median, n = got[f"median_{name}"], len(values)
                places = [k + 1 for k, v in enumerate(values) if v == median]
                assert min(abs(p - math.ceil(n / 2)) for p in places) <= 0.01 * n
