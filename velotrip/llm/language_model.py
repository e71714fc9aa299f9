"""Log-probability of whole texts under a subword lattice model.

A word's probability is the sum over all ways to build it: as a whole, with
its share of the training tokens, and from the pieces of an existing subword
vocabulary, in every segmentation, by a forward recursion in log space.  The
weight of the second way is the share of new words among training tokens, so
unseen words get no more and no less than they deserve.

Words and pieces are counted for each language, so a text is scored by the model
of its language.

Word counts cover the whole corpus and are joined to the documents by word.
The most frequent words, a bounded number, are looked up in the tasks instead,
so that neither they nor long documents crowd into one task of the join.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrip.llm.texts import held_out, map_texts, text_bytes
from velotrip.sinks.storage import shared_dir

HELD_OUT_FOLDS = 7
# Stands for the end of a text among the words; no word holds a space.
END = b" "
FREQUENT_WORDS = 300_000
# Distinct words a task counts before it passes them on.
WORDS_AT_ONCE = 400_000
SPACE = "▁"


def language(docs: DataFrame) -> Column:
    """The language as a key; null is one of its own."""
    return F.coalesce("lang", F.lit("")).alias("lang")


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, n, total, place): occurrences in the training documents of a language, and of all languages.

    Words of held-out documents are listed too, with 0 where no training document has them.  ``place``
    numbers the languages of a word from 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(list(found), pa.binary()),
                     pa.array(list(found.values()), pa.int64())], names=["lang", "word", "n"])
            counts.clear()

        for batch in batches:
            for text, held, lang in zip(text_bytes(batch.column(2)), *(c.to_pylist() for c in batch.columns[:2])):
                words = text.lower().split()
                if held:
                    counts[lang].update(dict.fromkeys(words, 0))
                else:
                    words.append(END)
                    counts[lang].update(words)
            if sum(map(len, counts.values())) > WORDS_AT_ONCE:
                yield from flush()
        yield from flush()

    counted = docs.select(held_out(F.col("doc_id"), HELD_OUT_FOLDS).alias("held"), language(docs), "text") \
        .mapInArrow(run, "lang string, word binary, n long")
    # Tasks pass on a word once or a few times, so one shuffle by word serves both sums.
    return counted.repartition("word").groupBy("word", "lang").agg(F.sum("n").alias("n")) \
        .groupBy("word").agg(F.sum("n").alias("total"), F.collect_list(F.struct("lang", "n")).alias("langs")) \
        .select("word", "total", F.posexplode("langs").alias("place", "of")) \
        .select("of.lang", "word", "of.n", "total", "place")


def piece_scores(words: DataFrame, vocabulary: str) -> dict[str, dict[str, float]]:
    """For each language, natural log-probability of each piece and of a word's end (empty string).

    Pieces are counted where the existing tokenizer puts them in the distinct training words, as new
    words resemble these more than running text.  Every piece of the vocabulary counts a little more than
    that in each language, so that words can also be built from pieces no training word needed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=vocabulary)
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            encoded = pieces.encode([w.decode("utf-8", "replace") for w in batch.column(1).to_pylist()], num_threads=1)
            for lang in set(langs):
                found = [encoded[i] for i in np.flatnonzero(langs == lang)]
                total = totals.setdefault(lang, np.zeros(pieces.get_piece_size() + 1))
                total += np.bincount([p for word in found for p in word], minlength=len(total))
                total[-1] += len(found)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used),
                                              pa.array(total[used])], names=["lang", "piece", "n"])

    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=vocabulary)
    size, little = pieces.get_piece_size(), 0.01
    names = {k: pieces.id_to_piece(k) for k in range(size) if not (pieces.is_control(k) or pieces.is_unknown(k))}
    names[size] = ""
    counts: dict[str, dict[int, float]] = defaultdict(dict)
    rows = words.where((F.col("n") > 0) & (F.col("word") != F.lit(END))).select("lang", "word") \
        .mapInArrow(run, "lang string, piece long, n double").groupBy("lang", "piece").agg(F.sum("n"))
    for lang, piece, n in rows.collect():
        counts[lang][piece] = n
    scores = {}
    for lang, found in counts.items():
        total = sum(found.values()) + little * len(names)
        scores[lang] = {name: math.log((found.get(k, 0) + little) / total) for k, name in names.items()}
    return scores


class Prefixes:
    """Numbers of all pieces of a vocabulary and of what begins them, shared by the lattices of all languages."""

    def __init__(self, pieces: Iterable[str]):
        # Names of bytes, as <0x0A>, aren't text.
        text = [s for s in pieces if s and not s.startswith("<0x")]
        self.numbers = {s: k for k, s in enumerate(sorted({s[:n] for s in text for n in range(1, len(s) + 1)}))}
        self.longest = max(map(len, text), default=1)


class Lattice:
    """Marginal probability of a word over all its segmentations into pieces."""

    def __init__(self, scores: dict[str, float], prefixes: Prefixes | None = None):
        self.prefixes = prefixes or Prefixes(scores)
        # Probabilities of pieces, and 0 for what only begins one.
        self.steps = array("d", bytes(8 * len(self.prefixes.numbers)))
        self.scores = {}
        for piece, score in scores.items():
            at = self.prefixes.numbers.get(piece)
            if at is None:  # a byte, or the end of a word
                self.scores[piece] = score
            else:
                self.steps[at] = math.exp(score)

    def spelled(self, char: str) -> float:
        """A character without a piece of its own is built from its bytes."""
        return math.exp(sum(self.scores.get(f"<0x{b:02X}>", -12.0) for b in char.encode()))

    def log_probability(self, word: str) -> float:
        text, steps, number, longest = SPACE + word, self.steps, self.prefixes.numbers.get, self.prefixes.longest
        n = len(text)
        reach = [0.0] * (n + 1)
        reach[0], scale = 1.0, 0.0
        for i in range(n):
            here = reach[i]
            if here < 1e-100:
                # Long words would run out of small numbers, so what lies ahead is scaled up.
                ahead = reach[i:i + longest + 1]
                most = max(ahead)
                if most < 1e-100:
                    reach[i:i + longest + 1] = [x / most for x in ahead]
                    scale += math.log(most)
                    here = reach[i]
            at = number(text[i])
            reach[i + 1] += here * (at is not None and steps[at] or self.spelled(text[i]))
            for j in range(i + 2, min(n, i + longest) + 1):
                at = number(text[i:j])
                if at is None:
                    break
                reach[j] += here * steps[at]
        return math.log(reach[n]) + scale + self.scores[""]


def score_words(words: DataFrame, scores: dict[str, dict[str, float]], sizes: dict[str, tuple[int, int]],
                tokens: int, distinct: int) -> DataFrame:
    """(lang, word, total, base, score): log10 probabilities under add-one counts and under the lattice model.

    ``sizes`` has the training tokens and distinct words of each language.  A language without any is
    spelled with the pieces of the one that has the most.
    """
    usual = max(scores, key=lambda lang: sizes[lang][0], default=None)
    # Each language has a number a prefix; the prefixes themselves are sent once.
    prefixes = Prefixes(set().union(*scores.values()))
    spread = words.sparkSession.sparkContext.broadcast(
        {lang: Lattice(found, prefixes) for lang, found in scores.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = spread.value
        none = Lattice({"": math.log(0.5)})
        for batch in batches:
            score = []
            for lang, word, n in zip(*(c.to_pylist() for c in batch.columns[:3])):
                size, kinds = sizes.get(lang, (0, 0))
                new = max(kinds, 1) / (size + max(kinds, 1))
                p = (1 - new) * n / max(size, 1)
                if word != END:
                    lattice = lattices.get(lang) or lattices.get(usual, none)
                    spelled = math.log(new) + lattice.log_probability(word.decode("utf-8", "replace"))
                    score.append(np.logaddexp(math.log(p), spelled) if p else spelled)
                else:
                    score.append(math.log(p or new))
            total = batch.column(3).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(3),
                 pa.array(np.log10((total + 1) / (tokens + distinct + 1))),
                 pa.array(np.array(score, float) / math.log(10))], names=["lang", "word", "total", "base", "score"])

    return words.mapInArrow(run, "lang string, word binary, total long, base double, score double")


def score_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score, per row of ``docs``.

    Texts are lower-cased (A-Z) words and one end.  ``base_score`` is the log10 probability under
    add-one counts, ``score`` that of the lattice model.  Null texts are empty and score their end only.
    Documents whose id leaves remainder 2 are held out of all counts.  ``vocabulary`` is a
    sentencepiece model file that every executor can read.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    words = count_words(docs).checkpoint()
    used = F.count(F.when(F.col("n") > 0, 1))
    first = F.count(F.when((F.col("total") > 0) & (F.col("place") == 0), 1))
    counts = words.groupBy("lang").agg(F.sum("n"), used, first).collect()
    sizes = {lang: (n, kinds) for lang, n, kinds, _ in counts}
    tokens, distinct = sum(c[1] for c in counts), sum(c[3] for c in counts)
    scored = score_words(words, piece_scores(words, vocabulary), sizes, tokens, distinct).checkpoint()
    # Sixteen levels to each doubling of the count; whole levels are taken from the top while they fit.
    level = F.floor(16 * F.log2("total"))
    room, lowest = FREQUENT_WORDS, math.inf
    for at, n in sorted(scored.where("total > 0").groupBy(level).count().collect(), reverse=True):
        room -= n
        if room < 0:
            break
        lowest = at
    # The ends of texts, one a language, are always looked up in the tasks.
    top = scored.where((F.col("word") == F.lit(END)) | (level >= F.lit(float(lowest)))).toArrow()
    index: dict[str, dict[bytes, int]] = defaultdict(dict)
    for k, (lang, word) in enumerate(zip(top.column("lang").to_pylist(), top.column("word").to_pylist())):
        index[lang][word] = k
    # Held-out texts can be the only ones of a language; its end is then scored like that of any other.
    ends = [known[END] for _, known in sorted(index.items()) if END in known]
    unseen = tuple(top.column(c)[ends[0]].as_py() for c in ("total", "base", "score")) if ends else \
        (0, math.log10(1 / (tokens + distinct + 1)), 0.0)
    # The last row belongs to words that aren't frequent.
    frequent = spark.sparkContext.broadcast((
        dict(index), *[np.append(top.column(c).to_numpy(), 0.0) for c in ("total", "base", "score")]))

    def compute(texts: list[bytes], langs: list[str]) -> list:
        index, n, base, score = frequent.value
        rows = []
        for text, lang in zip(texts, langs):
            words = text.lower().split()
            known = index.get(lang, {})
            at = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
            rare = Counter([words[i] for i in np.flatnonzero(at < 0)])
            end = known.get(END)
            ended = unseen if end is None else (n[end], base[end], score[end])
            rows.append((len(words) + 1, int((n[at] > 0).sum() + (ended[0] > 0)), float(base[at].sum() + ended[1]),
                         float(score[at].sum() + ended[2]), list(rare.items())))
        columns = list(zip(*rows)) or [[]] * 5
        return [*map(list, columns[:4]), pa.array(
            [[{"word": w, "times": k} for w, k in found] for found in columns[4]],
            pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())])))]

    part = map_texts(docs.select("doc_id", language(docs), "text"), compute, "n_tokens long, n_known long, base_score double, score double, "
                                    "rare array<struct<word:binary,times:long>>", keep=("doc_id", "lang"), given=("lang",))
    # Ids of rows, not of documents: those can repeat.  Written once, they stay the same.
    part = part.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rest = part.select("row", "lang", F.explode("rare").alias("found")).select("row", "lang", "found.*") \
        .join(scored, ["lang", "word"]).groupBy("row").agg(
            F.sum(F.when(F.col("total") > 0, F.col("times"))).alias("known"),
            F.sum(F.col("times") * F.col("base")).alias("base"), F.sum(F.col("times") * F.col("score")).alias("more"))
    add = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return part.drop("rare").join(rest, "row", "left").select(
        "doc_id", held_out(F.col("doc_id"), HELD_OUT_FOLDS).alias("held_out"), "n_tokens",
        add("n_known", "known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        add("base_score", "base").alias("base_score"), add("score", "more").alias("score"))
