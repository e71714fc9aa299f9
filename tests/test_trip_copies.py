"""Copies of trips are grouped in tasks whose number follows the number of trips."""

from velotrip.operators import quality as Q
from velotrip.sources import tables as T


def test_tasks_that_group_copies_stay_small(spark, monkeypatch):
    monkeypatch.setattr(Q, "TRIPS_PER_TASK", 2)
    trip = ("2020-05-01 08:00:00", None, 1, "A", None, "B")
    rows = [(1, n, *trip, 0.0 if n % 2 else -0.0, float("nan"), None) for n in range(2, 42)]
    rows += [(2, n, *trip, float(n), 1.0, None) for n in range(2, 42)]
    dealt = Q.copies_together(spark.createDataFrame(rows, T.TRIPS_SCHEMA))
    assert dealt.rdd.getNumPartitions() == 40
    groups = Q.trip_copies(dealt)
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    found = sorted((r.file_id, r.line_no, r.copies) for r in groups.collect())
    assert found == [(1, 2, 40)] + [(2, n, 1) for n in range(2, 42)]
