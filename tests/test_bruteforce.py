"""Queries without reference SQL, checked against brute-force computations on the test tables."""

import json
import math
import urllib.parse
from collections import Counter, defaultdict

import numpy as np
import pytest

from velotrip.plans import jobs, reports
from velotrip.sources import tables as T

CLOCK = "2021-06-01T00:00:00"


@pytest.fixture(scope="module")
def trip_rows(spark, sf_dir):
    return T.trips(spark, sf_dir).collect()


def test_station_components_match_union_find(spark, sf_dir, trip_rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in trip_rows:
        for s in (r.departure_id, r.return_id):
            if s is not None:
                parent.setdefault(s, s)
    for r in trip_rows:
        a, b = r.departure_id, r.return_id
        if a is not None and b is not None and a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for s in parent:
        groups[find(s)].append(s)
    want = {s: min(g) for g in groups.values() for s in g}
    got = {r.station_id: r.component_id for r in reports.station_components(spark, sf_dir).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, sf_dir, trip_rows):
    w = Counter((r.departure_id, r.return_id) for r in trip_rows
                if r.departure_id is not None and r.return_id is not None and r.departure_id != r.return_id)
    nodes = sorted({u for u, _ in w} | {v for _, v in w})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    mat = np.zeros((n, n))
    for (u, v), c in w.items():
        mat[idx[v], idx[u]] += c
        out[idx[u]] += c
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = mat @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        nr = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
        if np.abs(nr - r).sum() < 1e-15:
            r = nr
            break
        r = nr
    got = {x.station_id: x.rank for x in reports.station_pagerank(spark, sf_dir).collect()}
    assert set(got) == set(nodes)
    for s in nodes:
        assert math.isclose(got[s], r[idx[s]], rel_tol=1e-6)


def test_regression_matches_least_squares(spark, sf_dir, trip_rows):
    def ok(x):
        return x is not None and not math.isnan(x)

    rows = [(r.distance_m, r.air_temp_c, r.duration_s) for r in trip_rows
            if ok(r.distance_m) and ok(r.air_temp_c) and ok(r.duration_s)]
    a = np.array([[1.0, d, t] for d, t, _ in rows])
    y = np.array([u for _, _, u in rows])
    coef, *_ = np.linalg.lstsq(a, y, rcond=None)
    resid = y - a @ coef
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    got = reports.duration_regression(spark, sf_dir).first()
    assert got.n == len(rows)
    assert math.isclose(got.intercept, coef[0], rel_tol=1e-6, abs_tol=1e-6)
    assert math.isclose(got.coef_distance, coef[1], rel_tol=1e-6, abs_tol=1e-9)
    assert math.isclose(got.coef_temp, coef[2], rel_tol=1e-6, abs_tol=1e-6)
    assert math.isclose(got.r2, r2, rel_tol=1e-6, abs_tol=1e-9)


def test_duration_quantiles_within_rank_error(spark, sf_dir):
    from pyspark.sql import functions as F

    from velotrip.functions.times import parse_wall_clock

    exact = T.trips(spark, sf_dir).select(
        parse_wall_clock(F.col("departure")).alias("departure_ts"), "duration_s"
    ).where("departure_ts IS NOT NULL").collect()
    by_month = defaultdict(list)
    for r in exact:
        if r.duration_s is not None and not math.isnan(r.duration_s):
            by_month[r.departure_ts.strftime("%Y-%m")].append(r.duration_s)
    for row in reports.duration_quantiles_approx(spark, sf_dir).collect():
        vals = sorted(by_month.get(row.month_key, []))
        n = len(vals)
        assert row.n == n
        for p, q in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            if n == 0:
                assert q is None
                continue
            positions = [i + 1 for i, v in enumerate(vals) if v == q]
            target = math.ceil(p * n)
            assert positions and min(abs(x - target) for x in positions) <= 0.01 * n


def test_distinct_routes_within_five_percent(spark, sf_dir):
    exact = reports.route_counts(spark, sf_dir).where("departure_id IS NOT NULL AND return_id IS NOT NULL")
    counts = Counter(r.month_key for r in exact.collect())
    for row in reports.distinct_routes_approx(spark, sf_dir).collect():
        assert abs(row.approx_routes - counts[row.month_key]) <= 0.05 * counts[row.month_key]
    assert {r.month_key for r in reports.distinct_routes_approx(spark, sf_dir).collect()} == set(counts)


def test_heavy_hitters_bounds(spark, sf_dir):
    exact = reports.route_counts(spark, sf_dir).where(
        "departure_id IS NOT NULL AND return_id IS NOT NULL").collect()
    n = Counter()
    c = {}
    for r in exact:
        n[r.month_key] += r.trips
        c[(r.month_key, r.departure_id, r.return_id)] = r.trips
    got = {(r.month_key, r.departure_id, r.return_id): r.approx_trips
           for r in reports.route_heavy_hitters_approx(spark, sf_dir).collect()}
    for key, trips in c.items():
        if trips >= 0.01 * n[key[0]]:
            assert key in got
    for key, approx in got.items():
        assert c[key] >= 0.008 * n[key[0]]
        assert abs(approx - c[key]) <= 0.002 * n[key[0]]


def _decode_all(body):
    try:
        outer = json.loads(body)
        out = []
        for rec in outer["Records"]:
            inner = json.loads(rec["Sns"]["Message"])
            for i, r in enumerate(inner["Records"]):
                out.append((i, r["s3"]["bucket"]["name"], r["s3"]["object"]["key"]))
        return out
    except (ValueError, KeyError, TypeError):
        return []


def test_decode_arrivals_matches_python_json(spark, sf_dir):
    want = []
    for e in T.arrival_events(spark, sf_dir).collect():
        for i, bucket, key in _decode_all(e.body):
            decoded = urllib.parse.unquote_plus(key)
            if decoded.startswith("raw/") and decoded.endswith(".csv"):
                want.append((e.message_id, e.received_at, i, bucket, decoded))
    got = [tuple(r) for r in jobs.decode_arrivals(spark, sf_dir).collect()]
    assert sorted(got) == sorted(want)


def test_backfill_keeps_other_types_and_replaces_all_daily(spark, sf_dir):
    out = jobs.metrics_backfill(spark, sf_dir, clock=CLOCK)
    daily = out.where("item_type = 'DailyAgg'")
    assert daily.where(f"processed_at <> '{CLOCK}'").count() == 0
    stored = T.daily_metrics(spark, sf_dir).where("item_type <> 'DailyAgg'").count()
    assert out.where("item_type <> 'DailyAgg'").count() == stored


def test_split_accounts_for_every_line(spark, sf_dir):
    rec = jobs.split_reconciliation(spark, sf_dir).collect()
    for r in rec:
        assert r.lines == 1 + r.rejected + r.dropped + r.written
    split = jobs.monthly_split(spark, sf_dir).collect()
    assert sum(r.rows for r in split) == sum(r.written for r in rec)
    assert all(r.file_label == f"bikes_{r.month_key}.csv" for r in split)


def test_monthly_split_rerun_does_not_double(spark, sf_dir, tmp_path):
    out = str(tmp_path / "split")
    a = sorted(tuple(r) for r in jobs.monthly_split(spark, sf_dir, out_dir=out).collect())
    b = sorted(tuple(r) for r in jobs.monthly_split(spark, sf_dir, out_dir=out).collect())
    assert a == b


def test_month_scan_fails_for_absent_month(spark, sf_dir):
    with pytest.raises(ValueError):
        jobs.month_scan(spark, sf_dir, month="1999-01")


@pytest.mark.parametrize("accuracy", [10, 1_000, 100_000])
def test_nearest_rank_matches_sorted_positions(spark, accuracy):
    from velotrip.operators.aggregates import nearest_rank

    rng = np.random.default_rng(7)
    rows = [("hot", float(x)) for x in rng.integers(0, 500, 20_000)]
    rows += [("spread", float(x)) for x in rng.normal(0, 1e6, 3_000)]
    rows += [("ties", 1.0)] * 50 + [("ties", 2.0)] * 50 + [("one", -0.0), ("pair", 5.0), ("pair", -5.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    ps = {"p50": 0.5, "p90": 0.9, "p01": 0.01}
    got = {r.g: r.asDict() for r in nearest_rank(df, "g", "v", ps, accuracy).collect()}
    by_group = defaultdict(list)
    for g, v in rows:
        by_group[g].append(v)
    for g, vs in by_group.items():
        vs.sort()
        for name, p in ps.items():
            assert got[g][name] == vs[math.ceil(p * len(vs)) - 1], (g, name)


def test_version_in_force_matches_scan_of_versions(spark):
    import datetime as dt

    from velotrip.operators.events import version_in_force

    rng = np.random.default_rng(11)
    base = dt.datetime(2021, 3, 27, 22, 0, 0)
    keys = [("b1", "raw/2021-03/a.csv"), ("b1", "raw/2021-03/b.csv"), ("b2", "raw/2021-03/a.csv")]
    versions, times = [], []
    file_id = 0
    for bucket, key in keys:
        # Landings spread over a few hours, with two versions sharing an instant.
        for minute in sorted(rng.integers(0, 300, size=6).tolist()) + [120, 120]:
            file_id += 1
            versions.append((file_id, bucket, key, base + dt.timedelta(minutes=minute)))
        # Receipts before the first landing, on landing instants, on hour starts and across hours.
        moments = rng.integers(-60, 480, size=40).tolist() + [120, 0, 60, 180]
        times += [(bucket, key, base + dt.timedelta(minutes=m, seconds=s))
                  for m in moments for s in (0, 30)]
    times.append(("b3", "raw/none.csv", base))
    vdf = spark.createDataFrame(versions, "file_id long, bucket string, object_key string, modified_at timestamp_ntz")
    tdf = spark.createDataFrame(times, "bucket string, object_key string, received_at timestamp_ntz")
    got = {
        (r.bucket, r.object_key, r.received_at): r.file_id
        for r in version_in_force(vdf, tdf.distinct(), "received_at").collect()
    }
    want = {}
    for bucket, key, at in set(times):
        landed = [(m, f) for f, b, k, m in versions if (b, k) == (bucket, key) and m <= at]
        want[(bucket, key, at)] = max(landed)[1] if landed else None
    assert got == want
