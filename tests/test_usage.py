"""Fleet and station use over a few made-up trips, with results worked out by hand."""

import math
import random
from datetime import date, datetime, timedelta

import pytest

from velotrip.operators import usage
from velotrip.operators.deliveries import delivery_batches
from velotrip.plans import jobs
from velotrip.sources.tables import TRIPS_SCHEMA


def trips(spark, rows):
    """Rows of (file, departure, return, from, to, distance, duration)."""
    names = ["file_id", "departure", "return_time", "departure_id", "return_id", "distance_m", "duration_s"]
    return spark.createDataFrame([dict(zip(names, r)) for r in rows], TRIPS_SCHEMA)


@pytest.fixture(scope="module")
def few(spark):
    return trips(spark, [
        (1, "2020-05-01T08:00:00", "2020-05-01T09:00:00", 1, 2, 100.0, 0.0),
        (1, "2020-05-01T08:30:00", "2020-05-02T00:10:00", 1, 2, 300.0, 100.0),
        (1, "2020-05-01T09:00:00", "2020-05-01T09:30:00", 2, 1, -5.0, 0.0),
        (2, "2020-05-02T10:00:00", "junk", 1, None, 200.0, 0.0),
        (2, "2020-05-02T11:00:00", "2020-05-02T11:05:00", 1, 2, 900.0, 50.0),
        (2, None, "2021-01-01", None, 1, float("nan"), 1.0),
    ])


def test_stock_plan(few):
    rows = {(r.station_id, r.day.day, r.day.year): (r.bikes_needed, r.docks_needed) for r in usage.stock_plan(few).collect()}
    assert rows == {(1, 1, 2020): (2, 0), (2, 1, 2020): (0, 0), (2, 2, 2020): (0, 2), (1, 2, 2020): (2, 0), (1, 1, 2021): (0, 1)}


def test_quiet_spells(few):
    rows = {(r.station_id, r.year): tuple(r)[2:] for r in usage.quiet_spells(few).collect()}
    assert rows == {
        (1, 2020): (datetime(2020, 5, 1, 9, 30), datetime(2020, 5, 2, 10), 24.5),
        (2, 2020): (datetime(2020, 5, 1, 9), datetime(2020, 5, 2, 0, 10), pytest.approx(15 + 1 / 6)),
    }


def test_bikes_on_road(few):
    assert sorted(map(tuple, usage.bikes_on_road(few).collect())) == [
        (date(2020, 5, 1), 2, datetime(2020, 5, 1, 8, 30)), (date(2020, 5, 2), 1, datetime(2020, 5, 2))]


def test_route_detours(spark, few):
    stations = spark.createDataFrame([(1, 60.0, 25.0), (2, 61.0, 25.0)], "station_id long, lat double, lon double")
    rows = {(r.departure_id, r.return_id): r for r in usage.route_detours(few, stations).collect()}
    assert (rows[1, 2].trips, rows[1, 2].median_distance, rows[2, 1].median_distance) == (3, 300.0, -5.0)
    assert rows[1, 2].straight_m == pytest.approx(111194.93, abs=0.01)


def test_unstorable_days(few):
    rows = {r.file_id: r for r in usage.unstorable_days(few).collect()}
    assert str(rows[1].avg_speed) == "nan" and rows[1].infinite_trips == 2 and rows[1].finite_avg_speed == pytest.approx(10.8)
    assert rows[2].avg_speed == float("inf") and rows[2].infinite_trips == 1


def test_restated_days(spark, few):
    at = datetime(2020, 6, 1)
    files = spark.createDataFrame([("b", "raw/x.csv", 1, at), ("b", "raw/x.csv", 2, at), ("b", "raw/y.csv", 3, at)],
                                  "bucket string, object_key string, file_id long, modified_at timestamp_ntz")
    rows = {r.day.day: (r.old_trips, r.new_trips, r.old_avg_distance, r.new_avg_distance)
            for r in usage.restated_days(files, few).collect()}
    assert rows == {1: (3, 0, pytest.approx(395 / 3), None), 2: (0, 2, None, 550.0)}


def test_trips_in_quiet_spells_match_a_nested_loop(spark):
    r = random.Random(4)
    at = lambda: datetime(2019, 12, 28) + timedelta(minutes=15 * r.randrange(96 * 8))
    rows = [(1, str(b := at()), str(b + timedelta(minutes=15 * r.randrange(-2, 300))), r.randrange(6), r.randrange(6), 1.0, 1.0)
            for _ in range(60)] + [(1, "2020-01-01", "junk", 1, 1, 1.0, 1.0)]
    frame = trips(spark, rows)
    ridden = [(b, e) for b, e in ((datetime.fromisoformat(x[1]), datetime.fromisoformat(x[2])) for x in rows[:-1]) if e > b]
    spells = usage.quiet_spells(frame).collect()
    want = {(s.station_id, s.year, s.quiet_from, s.quiet_until,
             sum(b < s.quiet_until and e > s.quiet_from for b, e in ridden)) for s in spells}
    found = usage.trips_in_quiet_spells(frame)
    assert len(want) > 6 and {tuple(x) for x in found.collect()} == want


def test_alternatives_match_all_pairs(spark):
    r = random.Random(5)
    near = lambda lat, lon: [(lat + r.uniform(-0.008, 0.008), lon + r.uniform(-0.02, 0.02)) for _ in range(60)]
    places = near(60.17, 24.94) + near(0, 0) + [(90.0, 10.0), (90.0, -100.0), (89.9999, 170.0), (-10.0, 180.0), (-10.0, -180.0),
                                                 (-10.001, -179.999), (5.0, 5.0), (60.17, 24.94), (60.17, 24.94)]
    bad = [(float("nan"), 1.0), (91.0, 1.0), (1.0, float("inf")), (1.0, -181.0)]
    stations = spark.createDataFrame([(i, *p) for i, p in enumerate(places + bad)], "station_id long, lat double, lon double")

    def distance(a, b):
        (p, q), (s, t) = ([math.radians(x) for x in y] for y in (a, b))
        h = math.sin((s - p) / 2)**2 + math.cos(p) * math.cos(s) * math.sin((t - q) / 2)**2
        return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))

    want = {(i, j): d for i, a in enumerate(places) for j, b in enumerate(places) if i != j and (d := distance(a, b)) <= 500}
    want |= {(i, None): None for i in range(len(places)) if not any(k[0] == i for k in want)}
    found = {(x.station_id, x.alternative_id): x.distance_m for x in usage.nearest_alternatives(stations).collect()}
    assert found.keys() == want.keys() and (6, None) not in want and (126, None) in want
    assert all(d is None or abs(found[k] - d) < 1e-3 for k, d in want.items())
    assert "CartesianProduct" not in usage.nearest_alternatives(stations)._jdf.queryExecution().toString()


def test_planted_shift_is_found(spark):
    first = date(2020, 5, 1)
    rows = []
    for i in range(40):
        day = str(first + timedelta(days=i))
        # Station 1 falls from half of all departures to a quarter on day 17; station 3 always has a quarter.
        rows += [(1, day, None, s, None, 1.0, 1.0) for s in ([1, 1, 2, 3] if i < 17 else [1, 2, 2, 3])]
    rows += [(1, str(date(2019, 5, 1) + timedelta(days=i)), None, 1 + i % 2, None, 1.0, 1.0) for i in range(27)]
    found = {(r.station_id, r.year): tuple(r)[2:] for r in usage.demand_changes(trips(spark, rows)).collect()}
    change = first + timedelta(days=17)
    assert found == {(1, 2020): (change, pytest.approx(1), pytest.approx(0.5), pytest.approx(0.25)),
                     (2, 2020): (change, pytest.approx(1), pytest.approx(0.25), pytest.approx(0.5))}


def test_a_pause_of_the_gap_starts_a_new_batch(spark):
    night = datetime(2020, 5, 1, 23, 50)
    landed = [(1, "a", night), (2, "a", night + timedelta(minutes=29, seconds=59)), (3, "a", night + timedelta(minutes=59)),
              (4, "a", night + timedelta(minutes=89)), (5, "a", night + timedelta(days=3)), (6, "b", night), (7, "b", night)]
    files = spark.createDataFrame(landed, "file_id long, bucket string, modified_at timestamp_ntz")
    held = trips(spark, [(f, None, None, None, None, None, None) for f in (1, 1, 3, 7)])
    assert sorted(map(tuple, delivery_batches(files, held).collect())) == [
        ("a", night, landed[2][2], 3, 3), ("a", landed[3][2], landed[3][2], 1, 0), ("a", landed[4][2], landed[4][2], 1, 0),
        ("b", night, night, 2, 1)]
    r = random.Random(6)
    times = sorted(night + timedelta(minutes=r.randrange(20_000)) for _ in range(600))
    files = spark.createDataFrame([(i, "a", t) for i, t in enumerate(times)], files.schema)
    starts = [t for before, t in zip([datetime.min] + times, times) if t - before >= timedelta(minutes=30)]
    batches = delivery_batches(files, held).collect()
    assert sorted(b.started_at for b in batches) == starts and sum(b.files for b in batches) == 600


def test_temperatures_are_filled_from_the_same_day_only(spark, tmp_path):
    nan = float("nan")
    rows = [("2020-05-01T08:00:00", None), ("2020-05-01 09:00:00", 10.0), ("2020-05-01 09:00:00", 12.0), ("2020-05-01 09:00:00", nan),
            ("2020-05-01 23:59:59+03:00", None), ("2020-05-02", None), ("junk", None), (None, 3.0)]
    table = spark.createDataFrame([dict(file_id=i, departure=d, air_temp_c=t) for i, (d, t) in enumerate(rows)], TRIPS_SCHEMA)
    table.write.parquet(str(tmp_path / "trips.parquet"))
    nine = datetime(2020, 5, 1, 9)
    found = jobs.temperature_fill(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted((r.file_id, r.filled_temp_c, r.reading_at) for r in found.collect()) == [
        (0, None, None), (3, 11.0, nine), (4, 11.0, nine), (5, None, None)]
    written = spark.read.parquet(str(tmp_path / "out" / "trips"))
    assert written.schema == table.schema
    assert sorted((r.file_id, r.departure, r.air_temp_c) for r in written.collect()) == [
        (i, d, 11.0 if i in (3, 4) else t) for i, (d, t) in enumerate(rows)]
