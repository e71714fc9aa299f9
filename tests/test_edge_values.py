"""Expected values written by hand for unusual measures, times, lines and notices (all made up for the tests)."""

import json

from pyspark.sql import functions as F

from velotrip.functions import arrivals, times
from velotrip.functions.measures import clean, exact_avg
from velotrip.operators import aggregates, graph, stations

TRIP = ("departure string, return_time string, departure_id long, return_id long, departure_name string, "
        "return_name string, distance_m double, duration_s double, air_temp_c double")


def trip(departure, station=1, name=None, temp=10.0):
    return (departure, departure, station, station, name, None, 100.0, 60.0, temp)


def mean(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v double").agg(exact_avg(clean(F.col("v")))).first()[0]


def test_means_keep_every_value(spark):
    assert mean(spark, [1e33, 1000.0]) == 5e32
    assert mean(spark, [float("inf"), 1.0]) == float("inf")
    assert mean(spark, [4e-7, 4e-7]) == 4e-7
    assert mean(spark, [6e31, 6e31]) == 6e31
    assert mean(spark, [0.1, 0.2, None, float("nan")]) == 0.3 / 2
    assert mean(spark, [None]) is None


def test_long_fractions_are_read(spark):
    row = spark.createDataFrame([("2019-05-01 08:00:00.1234567891",)], "t string").select(
        times.parse_wall_clock(F.col("t")).cast("string")).first()
    assert row[0] == "2019-05-01 08:00:00.123456"


def test_text_after_json_is_malformed(spark):
    inner = json.dumps({"Records": [{"s3": {"bucket": {"name": "b"}, "object": {"key": "raw/a.csv"}}}]})
    body = json.dumps({"Records": [{"Sns": {"Message": inner}}]})
    events = spark.createDataFrame([(1, body), (2, body + " junk"), (3, body + "," + body), (4, None)], "id int, body string")
    assert [r.id for r in arrivals.explode_records(events).collect()] == [1]


def test_a_long_chain_is_one_component(spark):
    trips = spark.createDataFrame([(i, i + 1) for i in range(250)], "departure_id long, return_id long")
    rows = graph.connected_components(trips).collect()
    assert len(rows) == 251 and {r.component_id for r in rows} == {0}


def test_names_differ_by_any_white_space(spark):
    trips = spark.createDataFrame([trip("2019-05-01", name="\t Kamppi ")], TRIP)
    directory = spark.createDataFrame([(1, "Kamppi", None)], "station_id long, name string, name_sv string")
    assert [r.kind for r in stations.station_name_mismatch(trips, directory).collect()] == ["spacing_or_case"]


def test_months_without_station_ids_count(spark):
    trips = spark.createDataFrame([trip("2019-05-01", station=None)], TRIP)
    directory = spark.createDataFrame([(1, 10)], "station_id long, capacity int")
    assert [(r.month_key, r.departures) for r in stations.station_utilization(trips, directory).collect()] == \
        [("2019-05", 0)]


def test_constant_temperature_has_no_correlation(spark):
    trips = spark.createDataFrame(
        [trip(f"2019-05-0{day}", temp=0.1) for day in range(1, 8) for _ in range(day)], TRIP)
    assert aggregates.temperature_demand_correlation(trips).first().correlation is None
