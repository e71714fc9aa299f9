"""Draw the documents that look most like a target text collection.

Documents are compared with the target by their runs of one to three words, dealt into a fixed
number of buckets.  A bucket's gain says how much more common it is in the target; a document's
weight is the sum of the gains of all its runs.  Noise that follows from the document's id turns
the highest scores into a random draw, in which a higher weight means a better chance.

The draw needs the score at one place in the order of all.  It is found without sorting them: a
quantile sketch gives a bracket for it, an exact count of what lies outside says whether the
bracket holds the place or must be wider, and only what is left in a small bracket is sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrip.llm.decontamination import item_words
from velotrip.llm.texts import map_texts, text_bytes
from velotrip.sinks.storage import shared_dir

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS, DRAWN_PERCENT, SEED = 20, 5, 42
# Distance of the first bracket's ends from the place looked for, as a share of all values.
MARGIN = 0.02
# A bracket with no more values is sorted.
SORTED_AT_ONCE = 10_000


def run_buckets(text: bytes) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of every run of one to three of them."""
    words = item_words(text)
    n = len(words)
    following = [b" " + w for w in words]
    # A checksum can be carried on: that of "a b" follows from that of "a".
    sums, found = list(map(crc32, words)), []
    for size in range(1, min(LONGEST_RUN, n) + 1):
        if size > 1:
            sums = list(map(crc32, following[size - 1:], sums))
        found += sums
    return n, np.array(found, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of words of all ``texts`` fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in text_bytes(batch.column(0)):
                counts += np.bincount(run_buckets(text)[1], minlength=BUCKETS)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more common each bucket is in the target, rounded down."""
    s, t = float(docs.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t)))
                     for a, b in zip(docs.tolist(), target.tolist())], np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel variate that follows from the id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def value_at(values: DataFrame, place: int) -> int:
    """The value at a place, from 1, of the whole numbers in the only column of ``values``, in ascending order."""
    (column,) = values.columns
    x, n, margin = F.col(column), values.count(), MARGIN
    while n > SORTED_AT_ONCE:
        ranks = [max(0.0, place / n - margin), min(1.0, place / n + margin)]
        sketch = F.kll_sketch_agg_bigint(x)
        low, high = values.agg(*[F.kll_sketch_get_quantile_bigint(sketch, F.lit(r)) for r in ranks]).first()
        within = x.between(low, high)
        below, inside = values.agg(F.count_if(x < low), F.count_if(within)).first()
        if not below < place <= below + inside:
            margin *= 2  # the sketch was further off than expected
            continue
        if low == high:
            return low
        if 2 * inside > n:
            # Few values, each many times: halve their range instead of their number.
            middle = (low + high) // 2
            under = values.agg(F.count_if(x <= middle)).first()[0]
            within = (x <= middle) if place <= under else (x > middle)
            below, inside = (0, under) if place <= under else (under, n - under)
        values, place, n = values.where(within), place - below, inside
    ordered = values.withColumn("place", F.row_number().over(Window.partitionBy().orderBy(x)))
    return ordered.where(F.col("place") == place).first()[0]


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """The rows with their ``rank`` from 1 in the given order, sorted by all tasks together.

    A row's id after the sort says which part of the order it is in and at which place there, so only
    the parts' sizes are added up.
    """
    placed = rows.orderBy(*order).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("at", 33).alias("part")
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return placed.withColumn("part", part).join(F.broadcast(starts), "part").select(
        *rows.columns, (F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1) + 1).alias("rank"))


def draw_like(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
              seed: int = SEED) -> DataFrame:
    """doc_id, n_features, weight, score and rank, per row of ``docs``; the rank is null where it isn't drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn, rounded down, those with
    the highest scores first and of equal scores those with smaller ids.  ``n_features`` counts the
    runs of one to three words.  Null texts have none, and weight 0.  Documents without an id have no
    score and aren't drawn.  Rows that repeat an id take part each on their own.  Without a target text
    every bucket counts as equally common there.
    """
    shared_dir(docs.sparkSession)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(docs), bucket_counts(target)))

    def compute(texts: list[bytes]) -> list:
        found = [run_buckets(t) for t in texts]
        return [[n for n, _ in found], [len(b) for _, b in found], [int(gains.value[b].sum()) for _, b in found]]

    columns = ["doc_id", "n_features", "weight", "score"]
    scored = map_texts(docs, compute, "n_words long, n_features long, weight long") \
        .withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).checkpoint()
    able = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    total = scored.where(F.col("n_words") >= least_words).count()
    drawn = min(percent * total // 100, scored.where(able).count())
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    cutoff = -value_at(scored.where(able).select((-F.col("score")).alias("score")), drawn)
    near = able & (F.col("score") >= cutoff)
    first = ranked(scored.where(near).select(*columns), F.col("score").desc(), F.col("doc_id"))
    # Some documents with exactly the last score may be over the number.
    return first.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(~near).select(*columns, F.lit(None).cast("long").alias("rank")))
