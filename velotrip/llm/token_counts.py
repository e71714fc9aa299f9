"""Token counts of whole texts, with bounded memory for huge documents.

Short texts are encoded in one go.  A long text is encoded in overlapping
chunks that are spliced at a boundary both sides agree on.  Pre-tokens of a
byte-level BPE depend only on what follows their start, so once a pre-token
starts at the same character in both chunks, everything before it is settled
by the left chunk and everything from it on by the right one.  Boundaries next
to a cut are not trusted, and where no common boundary exists the overlap is
widened, up to the whole text.

In shorter texts the same property is used word by word: a space before other
than white space always starts a pre-token, so the counts of the pieces between
such spaces add up, and each distinct piece is encoded only once in a task.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrip.llm.texts import map_texts

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 500
CONTEXT_LIMIT = 512


def load_tokenizer(path: str):
    """The tokenizer of a .json file, without truncation or padding, on one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _starts(encoding, shift: int) -> dict[int, int]:
    """Character where each pre-token starts -> index of its first token."""
    starts: dict[int, int] = {}
    last = object()
    for k, (word, (begin, _)) in enumerate(zip(encoding.word_ids, encoding.offsets)):
        if word is None or word != last:
            starts.setdefault(begin + shift, k)
        last = word
    return starts


def count_tokens(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of ``text``, the same as encoding it whole."""
    def encode(begin: int, end: int):
        return tokenizer.encode(text[begin:end], add_special_tokens=False)

    # An added token cut in two could look like ordinary text, so boundaries this near a cut don't count.
    guard = 4 + max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    overlap = max(overlap, 2 * guard)
    chunk = max(chunk, 2 * overlap)
    total, start, end = 0, 0, min(chunk, len(text))
    left, first = encode(start, end), 0
    while end < len(text):
        width = overlap
        while True:
            begin = max(start, end - width)
            if begin == start:  # nothing in common up to the chunk's start: encode a longer chunk instead
                end = min(len(text), start + 2 * (end - start))
                left = encode(start, end)
                if first:
                    first = _starts(left, start)[settled]
                break
            stop = min(len(text), begin + max(chunk, 2 * width))
            right = encode(begin, stop)
            ours, theirs = _starts(left, start), _starts(right, begin)
            common = [p for p in theirs if begin + guard < p <= end - guard and ours.get(p, -1) > first]
            if common:
                settled = min(common)
                total += ours[settled] - first
                left, first, start, end = right, theirs[settled], begin, stop
                break
            width *= 2
    return total + len(left.ids) - first


class PieceCounts:
    """Token counts of short texts, remembering those of their pieces."""

    # A space here doesn't start a piece: white space or nothing follows.
    UNSURE = re.compile(r" (?=\s|$)")
    SURE = re.compile(r" (?=\S)")

    def __init__(self, tokenizer, most_pieces: int = 1_000_000):
        self.tokenizer, self.most = tokenizer, most_pieces
        self.known: dict[str, int] = {}
        added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.by_piece = (tokenizer.normalizer is None and "ByteLevel" in str(tokenizer.pre_tokenizer)
                         and "add_prefix_space=False" in str(tokenizer.pre_tokenizer)
                         and not any(re.search(r"\s", t) for t in added))

    def count(self, texts: list[str]) -> list[int]:
        if not self.by_piece:
            return self._encode(texts)
        if len(self.known) > self.most:
            self.known.clear()
        split = [self.SURE.split(t) if self.UNSURE.search(t) else t.split(" ") for t in texts]
        heads = self._encode([pieces[0] for pieces in split])
        new: set[str] = set()
        for pieces in split:
            new.update(pieces)
        new = [p for p in new if p not in self.known]
        self.known.update(zip(new, self._encode([" " + p for p in new])))
        known = self.known
        return [head + sum(map(known.__getitem__, pieces[1:])) for head, pieces in zip(heads, split)]

    def _encode(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


# Pieces are remembered between the tasks of a Python worker, by path.
_COUNTERS: dict[str, PieceCounts] = {}


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = CONTEXT_LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and whether the text exceeds ``limit`` tokens, per row of ``docs``.

    Null and empty texts have 0 bytes and 0 tokens; repeated rows are counted each; other columns
    are ignored.  ``tokenizer_path`` must be readable on every executor.
    """
    def compute(texts: list[bytes]) -> list:
        counter = _COUNTERS.get(tokenizer_path)
        if counter is None:
            counter = _COUNTERS[tokenizer_path] = PieceCounts(load_tokenizer(tokenizer_path))
        strings = [t.decode("utf-8", "replace") for t in texts]
        counts = counter.count([s if len(s) <= CHUNK_CHARS else "" for s in strings])
        for i, s in enumerate(strings):
            if len(s) > CHUNK_CHARS:
                counts[i] = count_tokens(counter.tokenizer, s)
        return [[len(t) for t in texts], counts]

    counted = map_texts(docs, compute, "n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
