"""A bounded sample of labelled texts for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrip.llm.texts import held_out

TRAINING_FOLDS = 4


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, most_bytes: int | None = None) -> DataFrame:
    """(doc_id, text, label) of at most ``most`` labelled documents outside the held-out share.

    Ids are taken in order of their hash, so that the sample is the same each time and spread evenly.
    Labels that are null or contradict each other are left out.  The sample's ids are bounded by
    ``most``, so they are sent to the documents, which are not shuffled.  With ``most_bytes``, ids are
    taken while their texts have no more bytes in all; a text with over a hundredth of that is passed over.
    """
    usable = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"), TRAINING_FOLDS)) \
        .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_other")) \
        .where("label = _other and doc_id is not null")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id", "label")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    if most_bytes is None:
        return sample
    sizes = sample.groupBy("doc_id").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("size")) \
        .where(F.col("size") <= most_bytes // 100)
    # One row an id, ``most`` at most, so one task can add them up.
    total = F.sum("size").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    fitting = sizes.select("doc_id", total.alias("total")).where(F.col("total") <= most_bytes).select("doc_id")
    return sample.join(F.broadcast(fitting), "doc_id")
