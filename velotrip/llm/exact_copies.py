"""Groups of documents with equal texts, found in steps that each look more closely at fewer documents.

1. Every text gives its length and a hash of its first characters, in one pass.  Documents whose
   length nobody shares drop out, then those whose beginning nobody of their length shares.
2. Only texts that are left are hashed whole.  What tells the tasks which ones are left is a set of
   at most ``MARKS`` numbers, so no text is shuffled.  A mark that stands for other texts too only
   means that they are hashed in vain.
3. Equal hashes make a group.

Few groups can hold more than a ten-thousandth of all rows, so these are sent to every task, and no
task gathers the rows of a large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrip.operators.joins import join_lookup
from velotrip.sinks.storage import shared_dir

PREFIX_CHARS = 100
MARKS = 1 << 20
# Groups of more than one row in so many are large; there can't be more of them than this.
LARGE_ONE_IN = 10_000


def _whole(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def _length(text: Column) -> Column:
    return F.octet_length(text).alias("length")


def _head(text: Column) -> Column:
    return F.xxhash64(F.left(text, F.lit(PREFIX_CHARS))).alias("head")


def _mark(length: Column, head: Column) -> Column:
    return F.pmod(F.xxhash64(length, head), F.lit(MARKS))


def shared_heads(docs: DataFrame) -> DataFrame:
    """``mark`` of each length and beginning that several documents share; at most ``MARKS`` rows."""
    text = _whole(F.col("text"))
    sized = docs.select(_length(text), _head(text)).checkpoint()
    lengths = sized.groupBy("length").count().where("count > 1").select("length")
    heads = join_lookup(sized, lengths, "length").groupBy("length", "head").count().where("count > 1")
    return heads.select(_mark(F.col("length"), F.col("head")).alias("mark")).distinct()


def _join_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Each row with its group's columns, null where it has none."""
    most = rows.count() // LARGE_ONE_IN + 1
    found = rows.join(F.broadcast(groups.where(F.col("size") > most)), "digest", "left")
    looked_up = F.col("size").isNotNull() | F.col("digest").isNull()
    others = found.where(~looked_up).select(*rows.columns).join(groups.where(F.col("size") <= most), "digest", "left")
    return found.where(looked_up).unionByName(others)


def copy_groups(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, keep_id, group_size, kept and a struct ``carried`` of the columns ``carry``, per row of ``docs``.

    Texts are equal if all their bytes are; null counts as empty, and empty texts are equal.  Of
    equal texts the row with the largest id stays.  Rows that repeat an id stay or go together; rows
    without an id stay only where no equal text has one.  Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    text = _whole(F.col("text"))
    marks = shared_heads(docs).select("mark", F.lit(True).alias("shared"))
    carried = F.struct(*carry) if carry else F.lit(None).cast("string")
    rows = docs.select("doc_id", "text", carried.alias("carried"), _mark(_length(text), _head(text)).alias("mark")) \
        .join(F.broadcast(marks), "mark", "left") \
        .select("doc_id", "carried", F.when(F.col("shared"), F.unhex(F.sha2(text, 256))).alias("digest")).checkpoint()
    groups = rows.where("digest is not null").groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("size"))
    grouped = F.col("size").isNotNull()
    keep = F.when(grouped, F.col("keep_id")).otherwise(F.col("doc_id"))
    return _join_groups(rows, groups).select(
        "doc_id", keep.alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "carried")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents, all columns unchanged, without those that ``copy_groups`` doesn't keep."""
    dropped = copy_groups(docs).where("not kept and doc_id is not null").select("doc_id").distinct().checkpoint()
    return join_lookup(docs, dropped, "doc_id", "left_anti")


def copy_report(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and the SHA-256 of the text, per row of ``docs``."""
    hashed = docs.select("doc_id", "text", F.sha2(_whole(F.col("text")), 256).alias("text_sha256"))
    return copy_groups(hashed, ("text_sha256",)).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("carried.text_sha256").alias("text_sha256"))
