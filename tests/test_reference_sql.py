"""Every report with reference SQL returns the same rows as DuckDB does on the same tables."""

import inspect

import pytest

from compare import duck, same_rows
from velotrip.plans import jobs, report_sql, reports

CASES = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(report_sql)
    if name.endswith("_SQL") and not name.startswith("_")
)


def _query(name):
    fn = getattr(reports, name, None) or getattr(jobs, name)
    if "clock" in inspect.signature(fn).parameters:
        return lambda spark, data_dir: fn(spark, data_dir, clock=report_sql.PROCESSED_AT)
    return fn


@pytest.mark.parametrize("name", CASES)
def test_matches_reference(spark, sf_dir, name):
    result = _query(name)(spark, sf_dir)
    got = [tuple(r) for r in result.collect()]
    sql = getattr(report_sql, name.upper() + "_SQL")
    expected = duck(sf_dir).execute(sql).fetchall()
    assert len(result.columns) == len(expected[0]) if expected else True
    ok, why = same_rows(got, expected)
    assert ok, why


@pytest.mark.parametrize("name", ["daily_stats", "trip_count", "departure_counts", "route_counts",
                                  "trip_quality_report", "station_name_mismatch", "parse_time_strict",
                                  "daily_metrics_load", "metrics_upsert", "delivery_batches",
                                  "demand_changes", "temperature_fill"])
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    result = _query(name)(spark, odd_dir)
    got = [tuple(r) for r in result.collect()]
    expected = duck(odd_dir).execute(getattr(report_sql, name.upper() + "_SQL")).fetchall()
    ok, why = same_rows(got, expected)
    assert ok, why
