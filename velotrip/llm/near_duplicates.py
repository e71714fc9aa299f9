"""Groups of near-duplicate documents.

Documents are compared as sets of four-word shingles and linked at a Jaccard
similarity of 0.8.

1. Each text gives its set's fingerprint and two small collections of MinHash
   bands.  Equal sets collapse to their smallest document id.
2. A table key is a band of the first collection together with one of the
   second, so 12 + 12 bands give 144 tables.  Bands that nobody shares are dropped
   before keys are formed.  All documents under a key are tied to its smallest
   id, never to each other, and the ties' components are the candidate groups.
3. Texts made from one template can tie up into a huge group with hardly a link.  Such groups are
   dealt anew by each set's rarest shingles: sets of the given similarity must share one of the
   rarest fifth.  This loses no link.
4. Within a candidate group the full sets are compared, exactly.  Groups over
   a size are split into blocks, and every pair of blocks is a task of its own
   that returns at most one link a document.
5. The components of the links are the groups of near duplicates.

A pair at exactly 0.8 shares a key with a probability over 0.999, and more
similar or larger groups do so more surely still.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrip.llm.texts import WORD_HASHES, map_texts, parts, text_bytes
from velotrip.operators.graph import component_labels
from velotrip.operators.joins import join_lookup
from velotrip.sinks.storage import shared_dir

SHINGLE_WORDS = 4
SIMILARITY_PERCENT = 80
# Six minima make a key, so that texts with little in common hardly ever share one, however many there are.
BANDS, BAND_ROWS = 12, 3
# Documents and shingles in a block of sets that are compared in one task.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 500_000
# Counters that tell frequent shingles from rare ones in groups of more than one block.
COUNTERS = 1 << 20

_STEP, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> _HALF)) * _SPREAD
    x = (x ^ (x >> _HALF)) * _SPREAD
    return x ^ (x >> _HALF)


# Shingles are well-mixed hashes, so an odd factor is enough to order them anew.
_FACTORS = _mix(np.arange(1, 2 * BANDS * BAND_ROWS + 1, dtype=np.uint64) * _STEP) | np.uint64(1)


def shingle_set(text: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text; a shorter text is one shingle."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = WORD_HASHES.of(words)
    width = min(width, len(words))
    count = len(words) - width + 1
    rolled = hashes[:count] + np.uint64(width)
    for k in range(1, width):
        rolled = _mix(rolled) * _STEP + hashes[k:count + k]
    return np.unique(_mix(rolled))


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The bands of both collections, each a hash of its minima."""
    minima = np.min([(_FACTORS[:, None] * shingles[at:at + 2048]).min(1) for at in range(0, len(shingles), 2048)], 0) \
        .reshape(2 * BANDS, BAND_ROWS)
    band = minima[:, 0]
    for k in range(1, BAND_ROWS):
        band = _mix(band) * _STEP + minima[:, k]
    return band.view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the set (f, g), and the bands, null for an empty set."""
    def compute(texts: list[bytes]) -> list:
        sizes, f, g, bands = [], [], [], []
        for text in texts:
            s = shingle_set(text)
            sizes.append(len(s))
            f.append(int(s.sum(dtype=np.uint64).view(np.int64)))
            g.append(int(_mix(s ^ _STEP).sum(dtype=np.uint64).view(np.int64)))
            bands.append(_signature(s) if len(s) else None)
        return [sizes, f, g, pa.array(bands, pa.list_(pa.int64()))]

    return map_texts(docs, compute, "n_shingles long, f long, g long, bands array<long>")


def candidate_ties(sets: DataFrame) -> DataFrame:
    """Edges (a, b) from each document under a shared table key to the key's smallest id."""
    bands = sets.select(F.col("doc_id").alias("a"), F.posexplode("bands").alias("slot", "band"))
    shared = bands.groupBy("slot", "band").agg(F.min("a").alias("low"), F.max("a").alias("high")) \
        .where("low < high").select("slot", "band")
    # At most 24 bands a document meet here again.
    usable = bands.join(shared, ["slot", "band"]).groupBy("a").agg(
        F.collect_set(F.when(F.col("slot") < BANDS, F.struct("slot", "band"))).alias("left"),
        F.collect_set(F.when(F.col("slot") >= BANDS, F.struct("slot", "band"))).alias("right"))
    keys = usable.select("a", F.explode("left").alias("left"), "right") \
        .select("a", "left", F.explode("right").alias("right")) \
        .select("a", F.xxhash64("left.slot", "left.band", "right.slot", "right.band").alias("key"))
    return ties_to_lowest(keys)


def ties_to_lowest(keys: DataFrame) -> DataFrame:
    """Edges (a, b) from each document ``a`` under a ``key`` to the key's smallest id."""
    lowest = keys.groupBy("key").agg(F.min("a").alias("b"), F.max("a").alias("high")).where("b < high")
    return keys.join(lowest.select("key", "b"), "key").where("a != b").select("a", "b").distinct()


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int = SIMILARITY_PERCENT) -> list[tuple[int, int]]:
    """Links that join all sets connected by pairs of the given similarity; one fewer than sets at most."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    shingles, owners = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(shingles, kind="stable")
    holders = owners[order]
    _, first, token, holding = np.unique(shingles, return_index=True, return_inverse=True, return_counts=True)
    starts = np.cumsum(holding) - holding
    group = np.arange(n)
    links = []
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    for i in range(n - 1):
        own = token[bounds[i]:bounds[i + 1]]
        own = own[holding[own] > 1]
        many = holding[own]
        if not len(own) or 100 * len(own) < percent * sizes[i]:
            continue  # too few shingles occur in any other set
        places = np.repeat(starts[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
        common = np.bincount(holders[places], minlength=n)
        close = 100 * common >= percent * (sizes + sizes[i] - common)
        close[:i + 1] = False
        for j in np.flatnonzero(close):
            if group[j] != group[i]:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def counted_shingles(texts: DataFrame) -> np.ndarray:
    """How many texts hold a shingle of each remainder; the texts' counts are added up in the tasks first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for start, rows in parts(batch.column(0)):
                for text in text_bytes(batch.column(0).slice(start, rows)):
                    np.add.at(counts, shingle_set(text) % np.uint64(COUNTERS), 1)
        held = np.flatnonzero(counts > 1)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["slot", "n"])

    totals = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.uint32)
    counts[totals.column(0).to_numpy()] = np.minimum(totals.column(1).to_numpy(), 2**32 - 1)
    return counts


def split_large(docs: DataFrame, groups: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The candidate groups (doc_id, n_shingles, component, blocks), those of several blocks dealt anew.

    In one common order of all shingles, two sets of the given similarity share one among the first
    that make up the rest to it, plus one.  With rare shingles first, texts that only have a template in
    common share none.  The order needs no exact counts, so these have a fixed size.
    """
    sized = with_blocks(groups).checkpoint()
    large = sized.where("blocks > 1")
    if large.isEmpty():
        return sized
    texts = join_lookup(docs.select("doc_id", "text"), large.select("doc_id"), "doc_id")
    counts = docs.sparkSession.sparkContext.broadcast(counted_shingles(texts))

    def compute(texts: list[bytes]) -> list:
        found = []
        for s in map(shingle_set, texts):
            first = len(s) + percent * len(s) // -100 + 1
            found.append(s[np.lexsort((s, counts.value[s % np.uint64(COUNTERS)]))[:first]].view(np.int64))
        return [pa.array(found, pa.list_(pa.int64()))]

    rare = map_texts(texts, compute, "keys array<long>").select(F.col("doc_id").alias("a"), F.explode("keys").alias("key"))
    ties = component_labels(ties_to_lowest(rare)).select(F.col("node").alias("doc_id"), "component")
    anew = with_blocks(large.select("doc_id", "n_shingles").join(ties, "doc_id"))
    return sized.where("blocks = 1").unionByName(anew).checkpoint()


def with_blocks(groups: DataFrame) -> DataFrame:
    """``groups`` with the number of ``blocks`` that each component is compared in."""
    sizes = groups.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    return groups.join(sizes, "component").select("doc_id", "n_shingles", "component", "blocks")


def exact_links(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Links (a, b) between documents of a candidate group, found on their full sets.

    ``groups`` has (doc_id, component, blocks) for one document of each distinct set.
    """
    placed = groups.select("doc_id", "component", "blocks", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).alias("block"))
    texts = join_lookup(docs.select("doc_id", "text"), placed, "doc_id")

    def compute(texts: list[bytes]) -> list:
        return [[shingle_set(t).tobytes() for t in texts]]

    sets = map_texts(texts, compute, "shingles binary", keep=("doc_id", "component", "blocks", "block"))
    paired = sets.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))

    def link(rows: pa.Table) -> pa.Table:
        found = link_sets(rows["doc_id"].to_numpy(), [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()])
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return paired.select("doc_id", "shingles", "component", F.least("block", "other").alias("low"),
                         F.greatest("block", "other").alias("high")) \
        .groupBy("component", "low", "high").applyInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept, per row of ``docs``.

    ``component_id`` is the smallest id a document is linked with over any number of steps, its own
    included, and ``kept`` marks the document with that id.  Texts without words are linked with
    nothing.  Documents without an id are kept, as components of their own with a null id.  Rows that
    repeat an id are one document.  Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    signed = signatures(docs).checkpoint()
    sets = signed.where("n_shingles > 0 and doc_id is not null").groupBy("f", "g", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("high"), F.first("bands").alias("bands")).checkpoint()
    groups = component_labels(candidate_ties(sets)).withColumnRenamed("node", "doc_id")
    links = exact_links(docs, split_large(docs, sets.select("doc_id", "n_shingles").join(groups, "doc_id")))
    labels = component_labels(links)
    # Only sets that several documents share or that are linked need looking up.
    known = sets.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .where("high > doc_id or component is not null") \
        .select("f", "g", "n_shingles", F.coalesce("component", "doc_id").alias("component")).checkpoint()
    return join_lookup(signed, known, ["f", "g", "n_shingles"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id")
    ).withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents, all columns unchanged, without near duplicates of a document with a smaller id."""
    dropped = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct().checkpoint()
    return join_lookup(docs, dropped, "doc_id", "left_anti")
