"""Exact copies, vector clusters and the draw towards a target against plain Python.  All rows are made up."""

import collections
import hashlib
import math
import random
import re
import zlib

import pytest

from velotrip.llm import exact_copies, target_sampling, vector_clusters

DOCS = "doc_id long, text string, size int, digest string, mark int, rank int, kept string"


def documents(spark, rows):
    """Documents with columns whose names clash with those the operators make."""
    return spark.createDataFrame([(i, t, 1, "x", 2, 3, "y") for i, t in rows], DOCS)


@pytest.mark.parametrize("large_one_in", [10_000, 3])
def test_copies_match_a_dictionary_of_texts(spark, monkeypatch, large_one_in):
    monkeypatch.setattr(exact_copies, "LARGE_ONE_IN", large_one_in)
    head = "é" * exact_copies.PREFIX_CHARS
    texts = ["a", "a", "b", "A", "a ", None, "", head + "x", head + "y", head + "x", "long " * 20_000, "long " * 20_000, "c"]
    texts += ["often"] * 30
    rows = list(enumerate(texts)) + [(3, "A")]
    docs = documents(spark, rows)
    groups = collections.defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    want = sorted((i, max(g := groups[t or ""]), len(g), i == max(g), hashlib.sha256((t or "").encode()).hexdigest())
                  for i, t in rows)
    assert sorted(map(tuple, exact_copies.copy_report(docs).collect())) == want
    left = exact_copies.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(w[0] for w in want if w[3])


def test_copies_without_ids(spark):
    docs = documents(spark, [(None, "a"), (1, "a"), (None, "b"), (None, "b"), (None, "c")])
    got = collections.Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies.copy_groups(docs).collect())
    assert got == {(None, 1, 2, False): 1, (1, 1, 2, True): 1, (None, None, 2, True): 2, (None, None, 1, True): 1}


def plain_clusters(rows):
    kept = {i: [math.floor(64 * x) for x in v] for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    centroids = [kept[i] for i in first]

    def nearest(v):
        return min((sum((a - b)**2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(3):
        held = collections.defaultdict(list)
        for v in kept.values():
            held[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(held[k]) for x in zip(*held[k])] if held[k] else c for k, c in enumerate(centroids)]
    found = {i: nearest(v) for i, v in kept.items()}
    inertia = collections.Counter()
    for distance, k in found.values():
        inertia[k] += distance
    return sorted((i, k, d, inertia[k], sum(inertia.values()),
                   hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for i, (d, k) in found.items())


@pytest.mark.parametrize("count", [300, 5, 0])
def test_clusters_match_plain_rounds(spark, monkeypatch, count):
    monkeypatch.setattr(vector_clusters, "VECTORS_AT_ONCE", 37)
    r = random.Random(1)
    rows = [(i, [r.randint(-9, 9) / 16 + i % 3 for _ in range(64)]) for i in range(count)]
    rows += [(1000 + i, rows[0][1]) for i in range(40 if count else 0)]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 63), (2003, [None] * 64), (2004, [float("nan")] + [0.0] * 63),
             (2005, [float("-inf")] * 64)]
    vectors = spark.createDataFrame([(i, v, 1, 2) for i, v in rows],
                                    "vec_id long, embedding array<float>, cluster int, distance int")
    assert sorted(map(tuple, vector_clusters.cluster_report(vectors).collect())) == plain_clusters(rows)


def plain_draw(rows, target, percent=5):
    def runs(text):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [" ".join(words[a:a + n]) for n in (1, 2, 3) for a in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(x.encode()) % 10_000 for x in found]

    docs = [(i, *runs(t)) for i, t in rows]
    s, t = (collections.Counter(b for found in all_ for b in found) for all_ in (
        [b for _, _, b in docs], [runs(x)[1] for x in target]))
    gain = lambda b: math.floor(1000 * math.log(
        (t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    out = []
    for i, n, found in docs:
        weight = sum(map(gain, found))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n])
    able = sorted((x for x in out if x[4] >= 20), key=lambda x: (-x[3], x[0]))
    rank = {x[0]: k + 1 for k, x in enumerate(able[:percent * len(able) // 100])}
    return sorted((*x[:4], rank.get(x[0])) for x in out), rank


@pytest.mark.parametrize("sorted_at_once", [10_000, 5])
def test_draw_matches_a_sort_of_all(spark, monkeypatch, sorted_at_once):
    monkeypatch.setattr(target_sampling, "SORTED_AT_ONCE", sorted_at_once)
    r = random.Random(2)
    words = [f"w{k}" for k in range(60)] + ["É", "é", "x-Y"]
    rows = [(i, " ".join(r.choices(words, k=r.randint(0, 60)))) for i in range(400)]
    rows += [(500, None), (501, ""), (502, "w1 " * 30_000), (503, "W" * 9000)]
    target = [" ".join(r.choices(words[:20], k=30)) for _ in range(20)] + [None]
    want, drawn = plain_draw(rows, target)
    assert len(drawn) > 10
    got = target_sampling.draw_like(documents(spark, rows), spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, got.collect()), key=lambda x: x[0]) == want


def test_draw_from_nothing_and_without_ids(spark):
    text = "a b c d " * 10
    empty = spark.createDataFrame([], "text string")
    assert target_sampling.draw_like(documents(spark, []), empty).collect() == []
    rows = target_sampling.draw_like(documents(spark, [(None, text), (1, text), (1, text)]), empty, percent=50).collect()
    assert sorted((r.doc_id or 0, r.rank or 0) for r in rows) == [(0, 0), (1, 0), (1, 1)]


@pytest.mark.parametrize("values", [[5] * 300 + [7] * 300, list(range(900)), [0] * 500 + list(range(400))])
def test_value_at_a_place(spark, monkeypatch, values):
    monkeypatch.setattr(target_sampling, "SORTED_AT_ONCE", 20)
    frame = spark.createDataFrame([(v,) for v in values], "x long")
    for place in (1, 299, 300, 301, len(values)):
        assert target_sampling.value_at(frame, place) == sorted(values)[place - 1]
