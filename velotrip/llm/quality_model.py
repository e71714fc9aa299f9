"""Quality classifier: gradient-boosted trees over statistics of a document's text.

The statistics don't depend on language, source or id.  The trees are fitted
on a bounded sample of labelled documents; all documents are then scored in
place, without a shuffle.
"""

from __future__ import annotations

import logging
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from velotrip.llm import boosted_trees
from velotrip.llm.labelled import TRAINING_FOLDS, labelled_sample
from velotrip.llm.texts import held_out, map_texts, text_udf

log = logging.getLogger("velotrip")

# Labelled documents the trees are fitted on, at most.
TRAINING_ROWS = 20_000
GOOD_FROM = 0.7

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
DIGITS = b"0123456789"
SYMBOLS = b"#*$%&|<>"
STOPS = b".,;:?"
N_STATISTICS = 15


def text_statistics(text: bytes) -> list[float]:
    """Lengths, shares of kinds of characters, and repetition of words and lines."""
    words = text.split()
    n, size = len(words), len(text)
    if not n:
        return [0.0] * N_STATISTICS
    lines = [x for x in text.split(b"\n") if x]
    distinct = len(set(words))
    share = lambda kind: (size - len(text.translate(None, kind))) / size
    return [
        np.log1p(n), size / n, len(max(words, key=len)) / size, distinct / n,
        # Vocabulary grows more slowly than the text; this ratio hardly depends on length.
        np.log1p(distinct) / np.log1p(n), sum(map(eq, words, words[1:])) / n,
        share(UPPER), share(LOWER), share(DIGITS), share(SYMBOLS), share(STOPS), text.count(b"!") / n,
        len(lines) / n, len(set(lines)) / max(1, len(lines)), len({*zip(words, words[1:], words[2:])}) / n,
    ]


def statistics_matrix(texts: list[bytes]) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts], float).reshape(len(texts), N_STATISTICS)


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> boosted_trees.BoostedTrees:
    """Trees fitted on at most ``most`` labelled documents; only their statistics reach the driver."""
    sample = labelled_sample(docs, labels, "quality", most)
    rows = map_texts(sample, lambda texts: [list(statistics_matrix(texts))], "x array<double>",
                     keep=("doc_id", "label")).orderBy("doc_id", "x").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), N_STATISTICS)
    return boosted_trees.fit(x, rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, labels: DataFrame, good_from: float = GOOD_FROM) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is better) and predicted, per row of ``docs``.

    Null and empty texts are scored like any other, with all statistics 0.  Without labels every
    score is 0.5.  Other columns are ignored.
    """
    model = fit_quality(docs, labels)
    scored = map_texts(docs, lambda texts: [model.predict(statistics_matrix(texts))], "score double")
    return scored.select("doc_id", held_out(F.col("doc_id"), TRAINING_FOLDS).alias("held_out"), "score",
                         (F.col("score") >= good_from).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, good_from: float = GOOD_FROM) -> DataFrame:
    """The documents, all columns unchanged, that the classifier scores ``good_from`` or more.

    Null and empty texts are judged like any other, and rows that repeat an id each by their own text.
    Where the labels teach nothing, for want of rows, all documents stay and a warning is logged.
    """
    model = fit_quality(docs, labels)
    if not model.value.any():
        log.warning("no quality labels to learn from: all documents are kept")
        return docs
    score = text_udf(lambda texts: model.predict(statistics_matrix([(t or "").encode() for t in texts])), DoubleType())
    return docs.where(score("text") >= good_from)
