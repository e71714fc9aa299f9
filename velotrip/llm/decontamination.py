"""Find and remove passages of test items in training texts.

The items' words form one generalised suffix automaton.  A document's words
stream through it, which gives at every word the longest run ending there that
also occurs in some item.  Where that run reaches the window length (or covers
a whole shorter item), its words are hit.

Items are dealt into groups of bounded size, each with an automaton of its own,
so that what is sent to the tasks stays small however many items there are.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velotrip.llm.texts import text_bytes, text_udf
from velotrip.operators.joins import join_lookup
from velotrip.sinks.storage import shared_dir

WINDOW = 10
# Words of items in one automaton, which takes up to 900 bytes a word in every task.
GROUP_WORDS = 100_000
# Passages are cut out; a document of which more than this share is hit goes whole.
MOST_HIT = 0.5

# Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))


def item_words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of items, with the windows each state ends."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.window = window
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # ends[state]: for each window length that ends in this state, the items that hold the window.
        self.ends: dict[int, dict[int, set[str]]] = {}
        for name, words in items:
            width = min(window, len(words))
            state = size = 0
            for word in words:
                state, size = self.next[state][word], size + 1
                while self.length[self.link[state]] >= width and size >= width:
                    state = self.link[state]
                    size = self.length[state]
                if size >= width > 0:
                    self.ends.setdefault(state, {}).setdefault(width, set()).add(name)
        self.least = min((w for found in self.ends.values() for w in found), default=0)
        # near[state]: the state itself or the nearest of its suffix links at which a window ends.
        self.near = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.near[state] = state if state in self.ends else self.near[self.link[state]]

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            other = self.next[last][word]
            self.link[state] = other if self.length[other] == self.length[last] + 1 else self._split(last, word, other)
        return state

    def _split(self, last: int, word: bytes, state: int) -> int:
        """A copy of ``state`` for the shorter strings that also end after ``last``."""
        copy = len(self.next)
        self.next.append(dict(self.next[state]))
        self.length.append(self.length[last] + 1)
        self.link.append(self.link[state])
        self.link[state] = copy
        while last >= 0 and self.next[last].get(word) == state:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans (from, to) of hit words, and the items whose windows occur."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        if not self.least:
            return spans, found
        state = size = 0
        least, step, link, length, near = self.least, self.next, self.link, self.length, self.near
        for i, word in enumerate(words):
            following = step[state].get(word)
            while following is None and state:
                state = link[state]
                size = length[state]
                following = step[state].get(word)
            if following is None:
                continue
            state, size = following, size + 1
            if size >= least and (at := near[state]):
                width = 0
                while at:
                    for w, names in self.ends[at].items():
                        if w <= size:
                            width = max(width, w)
                            found |= names
                    at = near[link[at]]
                if width:
                    spans.append((i + 1 - width, i + 1))
        return merged(spans), found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans, those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def item_groups(items: DataFrame, most_words: int = GROUP_WORDS) -> int:
    """Number of groups that keep the words of each near ``most_words``."""
    words = items.select(F.sum(F.length("text") / 2)).first()[0] or 0
    return int(words // most_words) + 1


def load_automaton(items: DataFrame, groups: int, group: int, window: int) -> ItemAutomaton:
    """The automaton of one group of items; items without words take no part."""
    rows = items.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == group) \
        .select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toArrow()
    named = {(name, text) for name, text in zip(rows.column(0).to_pylist(),
                                                text_bytes(rows.column(1).combine_chunks()))}
    return ItemAutomaton([(name, words) for name, text in sorted(named) if (words := item_words(text))], window)


Spans = list[tuple[int, int]]
FOUND = "spans array<struct<begin:long,end:long>>, names array<string>"


def map_matches(docs: DataFrame, items: DataFrame, use: Callable[[str | None, list[bytes], Spans, set[str]], dict],
                fields: str, window: int = WINDOW, group_words: int = GROUP_WORDS) -> DataFrame:
    """(row, found): each document with all its columns, and what ``use`` makes of its matches.

    ``use`` gets the text, its words, the merged spans of hit words and the names of the items found.
    Items are read in groups, one automaton after another.  All groups but the last leave only the
    matches of documents that have any, which are joined back for the last one.
    """
    spark = docs.sparkSession
    groups = item_groups(items, group_words)
    # Two hashes tell rows apart, whatever their ids.
    key = [F.xxhash64("doc_id", "text").alias("a"), F.xxhash64("text", "doc_id").alias("b")]

    def finder(group: int, use: Callable, fields: str) -> Callable[..., Column]:
        automaton = spark.sparkContext.broadcast(load_automaton(items, groups, group, window))

        def run(texts: list[str | None], *before: list[dict | None]) -> list[dict]:
            out = []
            for text, known in zip(texts, before[0] if before else [None] * len(texts)):
                words = item_words((text or "").encode())
                spans, names = automaton.value.find(words)
                if known:
                    spans = merged(spans + [(x["begin"], x["end"]) for x in known["spans"]])
                    names |= set(known["names"])
                out.append(use(text, words, spans, names))
            return out

        return text_udf(run, StructType.fromDDL(fields))

    def listed(text: str | None, words: list[bytes], spans: Spans, names: set[str]) -> dict:
        return {"spans": [{"begin": a, "end": b} for a, b in spans], "names": sorted(names)}

    last = finder(groups - 1, use, fields)
    rows = docs.select(F.struct(*docs.columns).alias("row"), *key)
    if groups == 1:
        return rows.select("row", last("row.text").alias("found"))
    shared_dir(spark)
    earlier = [docs.select(*key, finder(g, listed, FOUND)("text").alias("found")).where("size(found.spans) > 0").checkpoint()
               for g in range(groups - 1)]
    before = reduce(DataFrame.unionByName, earlier).groupBy("a", "b").agg(F.struct(
        F.flatten(F.collect_list("found.spans")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("found.names"))).alias("names")).alias("before")).checkpoint()
    return join_lookup(rows, before, ["a", "b"], "left").select("row", last("row.text", "before").alias("found"))


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, group_words: int = GROUP_WORDS) -> DataFrame:
    """doc_id, n_words, n_hit, n_items, items_sha256 and contaminated, per row of ``docs``.

    A window is ``window`` words of an item in a row, or all words of a shorter item.  A document's
    word is hit if it lies in an occurrence of a window.  Null texts have no words; items with a null
    id count under an empty name; other columns are ignored.
    """
    def count(text: str | None, words: list[bytes], spans: Spans, names: set[str]) -> dict:
        return {"words": len(words), "hit": sum(b - a for a, b in spans), "names": sorted(names)}

    found = map_matches(docs.select("doc_id", "text"), items, count, "words long, hit long, names array<string>",
                        window, group_words)
    return found.select(
        "row.doc_id", F.col("found.words").alias("n_words"), F.col("found.hit").alias("n_hit"),
        F.size("found.names").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.names", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.hit") > 0).alias("contaminated"))


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of ``spans`` and what stands between them."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(WORD_BYTES))]
    out, at = [], 0
    for begin, end in spans:
        out.append(text[at:places[begin][0]])
        at = places[end - 1][1]
    return b"".join(out) + text[at:]


def remove_items(docs: DataFrame, items: DataFrame, most_hit: float = MOST_HIT) -> DataFrame:
    """The documents, all other columns unchanged, without passages of items.

    Passages are cut out of the text; a document with more than ``most_hit`` of its words hit is dropped.
    Null and empty texts stay as they are, and without items all texts do.
    """
    def cut(text: str | None, words: list[bytes], spans: Spans, names: set[str]) -> dict:
        keep = sum(b - a for a, b in spans) <= most_hit * len(words)
        return {"text": cut_words(text.encode(), spans).decode("utf-8", "replace") if spans and keep else text, "keep": keep}

    return map_matches(docs, items, cut, "text string, keep boolean").where("found.keep") \
        .select(*[F.col("found.text" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns])
