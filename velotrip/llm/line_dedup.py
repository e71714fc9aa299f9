"""Remove passages that earlier documents, or earlier parts of the same text, already hold.

Words are compared in lower case, whatever the space between them.  Two kinds of units count as
repeated where they occurred before, by document id and place in the text:

* whole lines, and
* windows of ``LEAST_WORDS`` words, wherever they start and end.

Touching units make up a passage, which is removed if it has ``LEAST_WORDS`` words or more.  So
every repeated passage of that length is found with its exact bounds, while short stock lines that
stand alone are left in place.

Not every window is shuffled.  Each text first gives anchors: windows of half the length, picked
where their hash is the smallest of its neighbourhood.  Equal long windows hold an equal anchor, so
only those around an anchor that occurs twice are compared.  The comparisons return each unit's
first occurrence, one row however often the unit occurs.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velotrip.llm.texts import WORD_HASHES, map_texts, text_udf
from velotrip.operators.joins import join_lookup
from velotrip.sinks.storage import shared_dir

LEAST_WORDS = 40

UNITS = "places array<int>, digests array<long>"
REMOVED = "array<struct<begin:bigint,end:bigint,words:bigint>>"

_STEP, _HALF = np.uint64(0x9E3779B97F4A7C15), np.uint64(32)


def text_words(text: str) -> tuple[list[str], dict[int, int]]:
    """The words in lower case, and for each line that has any the numbers of its first word and the next line's."""
    words, lines = [], {}
    for line in text.lower().split("\n"):
        found = line.split()
        if found:
            lines[len(words)] = len(words) + len(found)
            words += found
    return words, lines


def word_hashes(words: list[str]) -> np.ndarray:
    return WORD_HASHES.of(words)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """64-bit hashes of all windows of ``width`` words, put together from parts of 1, 2, 4... words."""
    def chain(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a = (a ^ (a >> _HALF)) * _STEP
        return (a ^ (a >> _HALF)) * _STEP + b

    count = len(words) - width + 1
    if count < 1:
        return np.empty(0, np.uint64)
    whole, taken, part, size = np.full(count, width, np.uint64), 0, words, 1
    while True:
        if width & size:
            whole = chain(whole, part[taken:taken + count])
            taken += size
        if 2 * size > width:
            return chain(whole, np.uint64(0))
        part = chain(part[:-size], part[size:])
        size *= 2


def sliding(best: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    return best(values[:len(values) - width + size], values[width - size:]) if size < width else values


def anchors(words: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, hashes) of windows of half the length; every ``least_words`` words hold one that their content decides."""
    width = (least_words + 1) // 2
    among = least_words - width + 1
    hashes = window_hashes(words, width)
    if len(hashes) < among:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    lowest = np.pad(sliding(np.minimum, hashes, among), among - 1)
    at = np.flatnonzero(hashes == sliding(np.maximum, lowest, among))
    return at, hashes[at]


def windows_around(words: np.ndarray, found: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, hashes) of the long windows that hold one of the anchors at ``found``."""
    hashes = window_hashes(words, least_words)
    before = least_words - (least_words + 1) // 2
    edges = np.zeros(len(words) + 2, np.int64)
    np.add.at(edges, np.maximum(found - before, 0), 1)
    np.add.at(edges, found + 1, -1)
    at = np.flatnonzero(edges.cumsum()[:len(hashes)])
    return at, hashes[at]


def unit_lists(found: list[tuple[np.ndarray, np.ndarray]]) -> list[pa.Array]:
    """Places and hashes of each text as two list columns."""
    ends = pa.array(np.cumsum([0] + [len(at) for at, _ in found]), pa.int32())
    join = lambda k, kind: np.concatenate([np.empty(0, kind)] + [x[k].astype(kind) for x in found])
    return [pa.ListArray.from_arrays(ends, pa.array(join(0, np.int32))),
            pa.ListArray.from_arrays(ends, pa.array(join(1, np.uint64).view(np.int64)))]


def first_units(units: DataFrame) -> DataFrame:
    """(doc_id, place, alone): the first occurrence of each digest, and whether it is the only one."""
    rank = F.struct("doc_id", "place")
    return units.select("doc_id", F.explode(F.arrays_zip("places", "digests")).alias("unit")) \
        .select("doc_id", F.col("unit.places").alias("place"), F.col("unit.digests").alias("digest")) \
        .groupBy("digest").agg(F.min(rank).alias("first"), F.max(rank).alias("last")) \
        .select("first.*", (F.col("first") == F.col("last")).alias("alone"))


def repeated_units(docs: DataFrame, least_words: int) -> DataFrame:
    """(doc_id, again): places of anchors that occur twice, doubled, and of lines that occurred before, doubled plus one."""
    def compute(texts: list[bytes]) -> list:
        found = []
        for text in texts:
            words, lines = text_words(text.decode("utf-8", "replace"))
            at, hashes = anchors(word_hashes(words), least_words)
            # Longer lines are found by their windows.
            short = [(2 * a + 1, xxhash.xxh3_64_intdigest(" ".join(words[a:b])))
                     for a, b in lines.items() if b - a < least_words]
            places, digests = zip(*short) if short else ((), ())
            found.append((np.append(2 * at, np.array(places, np.int64)),
                          np.append(hashes, np.array(digests, np.uint64))))
        return unit_lists(found)

    units = map_texts(docs, compute, UNITS).checkpoint()
    new = first_units(units).where(F.col("alone") | (F.col("place") % 2 == 1)) \
        .groupBy("doc_id").agg(F.collect_list("place").alias("new"))
    again = F.array_except("places", F.coalesce("new", F.array().cast("array<int>")))
    return units.select("doc_id", "places").join(new, "doc_id", "left").select("doc_id", again.alias("again")) \
        .where(F.size("again") > 0).groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("again"))).alias("again"))


def first_windows(docs: DataFrame, again: DataFrame, least_words: int) -> DataFrame:
    """(doc_id, starts, ends): runs of places whose long windows occur there first, among those around repeated anchors."""
    def compute(texts: list[bytes], again: list[list[int]]) -> list:
        found = []
        for text, places in zip(texts, again):
            places = np.array(places, np.int64)
            words = word_hashes(text_words(text.decode("utf-8", "replace"))[0])
            at, hashes = windows_around(words, places[places % 2 == 0] // 2, least_words)
            hashes, first = np.unique(hashes, return_index=True)
            found.append((at[first], hashes))
        return unit_lists(found)

    texts = join_lookup(docs.select("doc_id", "text"), again, "doc_id")
    units = map_texts(texts, compute, UNITS, keep=("doc_id", "again"), given=("again",))
    places = first_units(units).groupBy("doc_id").agg(F.array_sort(F.collect_list("place")).alias("places"))

    def edges(step: int) -> Column:
        inside = lambda x, k: F.coalesce(F.get("places", k + step) == x + step, F.lit(False))
        return F.filter("places", lambda x, k: ~inside(x, k))

    return places.select("doc_id", edges(-1).alias("starts"), edges(1).alias("ends"))


def text_passages(text: str, again: list[int], starts: list[int], ends: list[int], least_words: int) -> list[tuple]:
    """(begin, end, words) of the passages to remove, in order; offsets in characters.

    A passage that starts with a line takes in the line's indentation, and the line break where it also
    ends with one, so that removed lines leave no gap.
    """
    words, lines = text_words(text)
    places = np.array(again, np.int64)
    at, hashes = windows_around(word_hashes(words), places[places % 2 == 0] // 2, least_words)
    edges = np.zeros(len(words) + 1, np.int64)
    if len(at):
        first = np.zeros(len(words) + 1, bool)
        for a, b in zip(starts, ends):
            first[a:b + 1] = True
        _, index, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        own = at[index][inverse]
        # What repeats within the text may not overlap its first occurrence, which stays.
        later = at[~first[own] | (at >= own + least_words)]
        edges[later] += 1
        edges[later + least_words] -= 1
    for a in places[places % 2 == 1] // 2:
        if a in lines:
            edges[a] += 1
            edges[lines[a]] -= 1
    covered = np.flatnonzero(np.diff(edges.cumsum() > 0, prepend=False)).reshape(-1, 2)
    covered = covered[covered[:, 1] - covered[:, 0] >= least_words]
    if not len(covered):
        return []
    spans, line_ends, found = [m.span() for m in re.finditer(r"\S+", text)], set(lines.values()), []
    for a, b in covered.tolist():
        begin, end = spans[a][0], spans[b - 1][1]
        if a in lines:
            begin = text.rfind("\n", 0, begin) + 1
            if b in line_ends:
                end = text.find("\n", end) + 1 or len(text)
        found.append((begin, end, b - a))
    return found


def remove_repeated(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(row, cut): each document with all its columns, and its ``text`` without repeated passages beside their spans.

    ``cut.removed`` is an array of (begin, end, words), offsets in the original text, empty where nothing
    was removed; null texts stay null.  Documents without an id have no rank and keep their text, and
    rows that repeat an id count as one document.
    """
    shared_dir(docs.sparkSession)
    known = docs.where("doc_id is not null")
    again = repeated_units(known, least_words).checkpoint()
    marks = again.join(first_windows(known, again, least_words), "doc_id", "left") \
        .select("doc_id", F.struct("again", "starts", "ends").alias("marks")).checkpoint()
    rows = join_lookup(docs.select("doc_id", F.struct(*docs.columns).alias("row")), marks, "doc_id", "left")

    def cut(texts: list[str | None], marks: list[dict | None]) -> list[dict]:
        out = []
        for text, known in zip(texts, marks):
            found = text_passages(text, known["again"], known["starts"] or [], known["ends"] or [], least_words) \
                if text and known else []
            if found:
                kept = zip([0] + [x[1] for x in found], [x[0] for x in found] + [len(text)])
                text = "".join(text[a:b] for a, b in kept)
            out.append({"text": text, "removed": [dict(zip(("begin", "end", "words"), x)) for x in found]})
        return out

    cut_text = text_udf(cut, StructType.fromDDL(f"text string, removed {REMOVED}"))
    return rows.select("row", cut_text("row.text", "marks").alias("cut"))


def passage_report(docs: DataFrame) -> DataFrame:
    """doc_id, changed, n_removed (passages), removed (their spans) and the remaining text, per row of ``docs``."""
    return remove_repeated(docs.select("doc_id", "text")).select(
        "row.doc_id", (F.size("cut.removed") > 0).alias("changed"), F.size("cut.removed").cast("long").alias("n_removed"),
        "cut.removed", "cut.text")


def drop_repeated(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents, other columns unchanged, without repeated passages; one that held nothing else goes."""
    emptied = (F.size("cut.removed") > 0) & ~F.col("cut.text").rlike(r"\S")
    return remove_repeated(docs, least_words).where(~F.coalesce(emptied, F.lit(False))) \
        .select(*[F.col("cut.text" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns])
