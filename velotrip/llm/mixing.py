"""Mix sources to target weights by systematic sampling.

Every document of a source expects the same number of copies, the source's
target divided by its size.  Documents are laid out one after another, each as
long as its expected copies, from one offset per source; a document is emitted
once for each whole number its stretch crosses.  Similar sizes lie side by
side, so the words taken stay close to the target even when few documents hold
most words.

The running position is found in two steps, so that no source is ever ordered
in one task: documents fall into (size class, hash) chunks, the small table of
chunk counts is summed up per source, and positions are then numbered within
each chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrip.sinks.storage import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
CHUNKS = 64
SEED = 17


def word_count(text: Column) -> Column:
    """Number of words split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weight_cycle(rank: Column) -> Column:
    """Weights 1, 2, 3, repeating, for ranks from 1."""
    return ((rank - 1) % 3 + 1).cast("double")


def source_targets(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target) for one row per source (source, source_size).

    Sources by name, null last, weigh 1, 2, 3, repeating, and share the total size.  A target stops
    at ``max_copies`` times its source's size; the excess goes to the others by weight.  With every
    source's cap in order of cap per weight, the first source that doesn't reach its cap settles
    the share of all later ones, so one running sum replaces repeated resharing.
    """
    by_name = Window.orderBy(F.col("source").cast("binary").asc_nulls_last())
    weighed = sizes.select("source", "source_size", weight_cycle(F.row_number().over(by_name)).alias("weight"),
                           (F.col("source_size") * F.lit(float(max_copies))).alias("cap"))
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").cast("binary"))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    levels = weighed.withColumn("level", level)
    free = F.col("level") * F.col("weight") < F.col("cap")
    # The first uncapped source has the level that holds for it and all after it.
    shared = F.first(F.when(free, F.col("level")), ignorenulls=True).over(
        by_room.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return levels.withColumn("shared", shared).select(
        "source", "source_size", F.coalesce(F.least(F.col("shared") * F.col("weight"), F.col("cap")),
                                            F.col("cap")).alias("target"))


def plan_copies(docs: DataFrame, max_copies: int = MAX_COPIES, seed: int = SEED,
                size: Column | None = None) -> DataFrame:
    """(row, mix): each document with all its columns, and beside it its size, source_size, target and copies.

    ``size`` is the number of words where that is known already.  Null texts have size 0; a null source
    is a source of its own; equal rows may get different numbers of copies.  Reruns over the same rows
    agree: the order depends on the rows only.
    """
    shared_dir(docs.sparkSession)
    sized = docs.select(
        F.struct(*docs.columns).alias("row"), "source", "doc_id",
        (word_count(F.col("text")) if size is None else size).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("order"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"))
    # Sixteen size classes to each doubling; the documents of a class are dealt over hashed chunks.
    size_class = F.floor(16 * F.log2(F.col("size") + 1)).cast("long")
    sized = sized.withColumn("chunk", size_class * CHUNKS + F.pmod("order", F.lit(CHUNKS)))
    # Used twice; counted once.
    chunks = sized.groupBy("key", "chunk").agg(
        F.first("source").alias("source"), F.count(F.lit(1)).alias("n"), F.sum("size").alias("words")).checkpoint()
    earlier = Window.partitionBy("key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = chunks.select("key", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    targets = source_targets(
        chunks.groupBy("key").agg(F.first("source").alias("source"), F.sum("words").alias("source_size")),
        max_copies).select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"), "source_size", "target")
    plan = starts.join(targets, "key")
    within = Window.partitionBy("key", "chunk").orderBy("size", "order", "doc_id")
    placed = sized.withColumn("place", F.row_number().over(within) - 1).join(plan, ["key", "chunk"])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    # Offsets with 16 binary digits keep sums with whole rates exact.
    offset = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(65536)) / 65536.0
    position = F.col("start") + F.col("place")
    copies = F.floor(rate * (position + 1) + offset) - F.floor(rate * position + offset)
    return placed.select("row", F.struct(
        "size", "source_size", "target", F.least(copies, F.lit(max_copies)).cast("long").alias("copies")).alias("mix"))


def mix_report(docs: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and the words taken, per row of ``docs``."""
    shared_dir(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("words")).checkpoint()
    return plan_copies(sizes, size=F.col("words")).select(
        "row.doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken"))


def mix_sources(docs: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its own columns."""
    planned = plan_copies(docs, max_copies).where("mix.copies > 0")
    return planned.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("mix.copies")))).select("row.*")
