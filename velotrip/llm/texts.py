"""Shared ways to run a vectorised text function over a documents table.

``map_texts`` and ``text_udf`` stream Arrow batches through a Python function that sees whole
texts as UTF-8 bytes, so ASCII lower-casing and splitting run at C speed and
non-ASCII letters are never touched.  No rows are shuffled or collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

# Bytes of text handled at once; each row counts as so many bytes more.
BYTES_AT_ONCE, ROW_BYTES = 2_000_000, 2_000


class WordHashes(dict):
    """64-bit hash of a word, remembered for as long as a batch of texts lasts."""

    def __missing__(self, word: bytes | str) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


WORD_HASHES = WordHashes()


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether crc32 of the id's text leaves remainder 2, the share kept away from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 2, F.lit(False))


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as bytes; null counts as empty."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def parts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """(start, rows) of runs of rows whose texts have about ``BYTES_AT_ONCE`` bytes.

    Word hashes are forgotten after each run, and unused memory goes back to the system after the last:
    workers live on between tasks, and would otherwise keep what their largest batch took.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + ROW_BYTES
    run = np.cumsum(sizes) // BYTES_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield start, end - start
            WORD_HASHES.clear()
    pa.default_memory_pool().release_unused()


def map_texts(docs: DataFrame, compute: Callable[[list[bytes]], list], fields: str,
              keep: tuple[str, ...] = ("doc_id",), given: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: the ``keep`` columns, then what ``compute`` returns for its text.

    ``compute`` takes a list of texts, then a list of values for each kept column named in ``given``,
    and returns one sequence per column of ``fields``.
    """
    kept = docs.select(*keep)
    schema = StructType(kept.schema.fields + StructType.fromDDL(fields).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, rows in parts(batch.column(len(keep))):
                part = batch.slice(start, rows)
                found = compute(text_bytes(part.column(len(keep))),
                                *[part.column(keep.index(name)).to_pylist() for name in given])
                columns = [part.column(i) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays(
                    columns + [x if isinstance(x, pa.Array) else pa.array(x) for x in found],
                    names=schema.names)

    return docs.select(*keep, "text").mapInArrow(run, schema)


def text_udf(compute: Callable[..., list], kind: DataType) -> Callable[..., Column]:
    """A function of a text column, and of columns beside it, for use in any expression.

    ``compute`` takes a list of texts, None where they are null, and a list for each other column, and
    returns a value per text.  Only these columns are sent to Python, whatever else a document has.  It
    is declared nondeterministic, so that the planner never runs it twice for one row.
    """
    arrow = to_arrow_type(kind)

    def run(texts: pa.Array, *others: pa.Array) -> pa.Array:
        found = [pa.array(compute(*(c.slice(start, rows).to_pylist() for c in (texts, *others))), arrow)
                 for start, rows in parts(texts)]
        return pa.concat_arrays(found) if found else pa.array([], arrow)

    return F.arrow_udf(run, kind).asNondeterministic()
