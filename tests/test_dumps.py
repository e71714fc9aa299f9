"""Dump parsing and the dump-to-metrics flow, checked against plain Python over the same lines."""

import datetime as dt
import math
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from velotrip.plans import jobs, reports
from velotrip.sources import tables as T

CLOCK = "2021-06-01T00:00:00"
NA = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
      "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?$")


def parse_record(line):
    """Fields of one RFC 4180 record (comma separated, doubled quotes), or None if malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            fields.append("".join(buf))
        else:
            j = i
            while j < n and line[j] != ",":
                if line[j] == '"':
                    return None
                j += 1
            fields.append(line[i:j])
            i = j
        if i == n:
            return fields
        if line[i] != ",":
            return None
        i += 1


def parse_time(text):
    if text is None:
        return None
    m = ISO.match(text)
    if not m:
        return None
    try:
        d = dt.date.fromisoformat(m.group(1))
        if m.group(2) is None:
            return dt.datetime(d.year, d.month, d.day)
        return dt.datetime(d.year, d.month, d.day, int(m.group(2)), int(m.group(3)), int(m.group(4)))
    except ValueError:
        return None


def python_dumps(spark, data_dir):
    """Per dump file: header fields, records (line_no, fields) and rejected lines, parsed in Python."""
    by_file = defaultdict(list)
    for r in T.raw_lines(spark, data_dir).collect():
        by_file[r.file_name].append((r.line_no, r.line))
    out = {}
    for name, rows in by_file.items():
        rows.sort()
        header = parse_record(rows[0][1])
        recs, rejects = [], []
        for no, line in rows[1:]:
            if line.strip() == "":
                rejects.append((name, no, "blank"))
                continue
            f = parse_record(line)
            if f is None or len(f) != len(header):
                rejects.append((name, no, "malformed"))
            else:
                recs.append((no, [v if v != "" else None for v in f]))
        out[name] = (header, recs, rejects)
    return out


@pytest.fixture(scope="module")
def dumps(spark, sf_dir):
    return python_dumps(spark, sf_dir)


def test_csv_scan_raw_matches_python_parser(spark, sf_dir, dumps):
    want = sorted((name, no, *f) for name, (_, recs, _) in dumps.items() for no, f in recs)
    got = sorted(tuple(r) for r in jobs.csv_scan_raw(spark, sf_dir).collect())
    assert got == want


def test_rejects_match_python_parser(spark, sf_dir, dumps):
    want = sorted(r for _, (_, _, rej) in dumps.items() for r in rej)
    got = sorted(tuple(r) for r in reports.raw_line_rejects(spark, sf_dir).collect())
    assert got == want


def test_odd_dump_lines_match_python_parser(spark, odd_dir):
    parsed = python_dumps(spark, odd_dir)
    want = sorted((name, no, *f) for name, (_, recs, _) in parsed.items() for no, f in recs)
    got = sorted(tuple(r) for r in jobs.csv_scan_raw(spark, odd_dir).collect())
    assert got == want
    want_rej = sorted(r for _, (_, _, rej) in parsed.items() for r in rej)
    got_rej = sorted(tuple(r) for r in reports.raw_line_rejects(spark, odd_dir).collect())
    assert got_rej == want_rej


def _position(header, names):
    for n in names:
        if n in header:
            return header.index(n)
    return None


def _number(text):
    if text is None or text in NA:
        return None, True
    try:
        return float(text.strip()), True
    except ValueError:
        return None, False


def test_dump_to_metrics_matches_python(spark, sf_dir, dumps):
    sums = defaultdict(lambda: [[Decimal(0), 0], [Decimal(0), 0], [0.0, 0], [Decimal(0), 0]])
    for name, (header, recs, _) in dumps.items():
        tcol = header.index("Departure") if "Departure" in header else (
            header.index("departure_time") if "departure_time" in header else 0)
        dpos = _position(header, ["Covered distance (m)", "distance (m)"])
        upos = _position(header, ["Duration (sec)", "Duration (sec.)", "duration (sec.)"])
        apos = _position(header, ["Air temperature (degC)", "air temperature (degC)"])
        for _, f in recs:
            ts = parse_time(f[tcol])
            if ts is None:
                continue
            vals = [_number(f[p]) if p is not None else (None, True) for p in (dpos, upos, apos)]
            if not all(ok for _, ok in vals):
                continue
            d, u, a = (v for v, _ in vals)
            acc = sums[ts.date()]
            for k, v in ((0, d), (1, u), (3, a)):
                if v is not None and not math.isnan(v):
                    acc[k][0] += Decimal(repr(v)).quantize(Decimal("0.000001"))
                    acc[k][1] += 1
            if d is not None and u is not None and not math.isnan(d) and not math.isnan(u) and u != 0:
                acc[2][0] += d / u * 3.6
                acc[2][1] += 1

    def mean(s, exact):
        if s[1] == 0:
            return None
        return (float(str(s[0])) if exact else s[0]) / s[1]

    items = {}
    for day, acc in sums.items():
        means = [mean(acc[0], True), mean(acc[1], True), mean(acc[2], False), mean(acc[3], True)]
        items[day.isoformat()] = means
    got = {r.item_date: r for r in jobs.dump_to_metrics(spark, sf_dir, clock=CLOCK).collect()
           if r.item_type == "DailyAgg" and r.processed_at == CLOCK}
    assert set(got) == set(items)
    for day, means in items.items():
        row = got[day]
        stored = [row.avg_distance, row.avg_duration, row.avg_speed, row.avg_temp]
        for k, (m, s) in enumerate(zip(means, stored)):
            if m is None:
                assert s is None
            elif k == 2:
                assert abs(float(s) - m) <= 0.0050001
            else:
                assert s == Decimal(str(round(m, 2))).quantize(Decimal("0.01")), (day, k, m, s)
