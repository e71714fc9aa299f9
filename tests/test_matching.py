"""Notices and files matched as they arrive, against nested loops.  All rows here are made up for the test."""

import json
import random
from datetime import datetime, timedelta

from velotrip.sources import tables as T
from velotrip.streaming.matching import announce_end, match_notices, read_matches

HOUR = timedelta(hours=1)


def notice(message, at, *keys):
    records = [{"s3": {"bucket": {"name": "b"}, "object": {"key": k}}} for k in keys]
    return message, at, json.dumps({"Records": [{"Sns": {"Message": json.dumps({"Records": records})}}]})


def all_matches(files, notices):
    """Every pair of a file and the earliest receipt of a notice naming it within an hour, and what is left."""
    first = {}
    for message, at, keys in notices:
        for k in keys:
            first[message, k] = min(at, first.get((message, k), at))
    pairs = {("matched", k, f, landed, m, at) for f, k, landed in files for (m, named), at in first.items()
             if named == k and timedelta(0) <= at - landed <= HOUR}
    return pairs | {("file_only", k, f, t, None, None) for f, k, t in files if f not in {p[2] for p in pairs}} \
        | {("notice_only", k, None, None, m, at) for (m, k), at in first.items() if (m, k) not in {(p[4], p[1]) for p in pairs}}


def test_restarts_leave_each_match_and_each_single_once(spark, tmp_path):
    r = random.Random(8)
    start = datetime(2020, 10, 24, 12, 0, 0, 250)  # clocks change in the following night
    keys = [f"raw/x/{i}.csv" for i in range(12)]
    files = [(i, r.choice(keys), start + timedelta(minutes=10 * r.randrange(600))) for i in range(120)]
    notices = [(f"m{i}", start + timedelta(minutes=10 * r.randrange(600)), r.sample(keys, r.randrange(1, 3))) for i in range(120)]
    notices += [(m, at + timedelta(minutes=r.choice([0, 10, 50, 3000])), named) for m, at, named in notices[::4]]
    folders = {name: str(tmp_path / name) for name in ("events", "files", "ends", "out", "checkpoint")}
    announce_end(spark, folders["ends"])

    def run():
        match_notices(spark, *(folders[n] for n in ("events", "files", "ends", "out", "checkpoint")), late=2 * HOUR)
        return [(x.status, x.object_key, x.file_id, x.modified_at, x.message_id, x.received_at)
                for x in read_matches(spark, folders["out"]).collect()]

    # One arrival a day, with rows that come up to two hours late.
    day = lambda at: min(4, int((at - start + r.random() * 2 * HOUR) / timedelta(hours=24)))
    files_on, notices_on = [day(at) for _, _, at in files], [day(at) for _, at, _ in notices]
    counts = []
    for part in range(5):
        landed = [(i, "b", k, at, None) for on, (i, k, at) in zip(files_on, files) if on == part]
        named = [notice(m, at, *ks) for on, (m, at, ks) in zip(notices_on, notices) if on == part]
        spark.createDataFrame(landed, T.LANDED_FILES_SCHEMA).write.mode("append").parquet(folders["files"])
        spark.createDataFrame(named, T.ARRIVAL_EVENTS_SCHEMA).write.mode("append").parquet(folders["events"])
        counts.append(len(run()))
    want = all_matches(files, notices)
    assert 0 < counts[1] < counts[3] < len(want)
    announce_end(spark, folders["ends"], start + timedelta(days=30))
    found = run()
    assert len(found) == len(want) and set(found) == want
    assert len(run()) == len(want)
