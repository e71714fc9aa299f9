"""Toxicity classifier: a support vector machine with a subsequence string kernel.

The kernel compares two short strings by the three-character subsequences they
share, each worth less the more characters it skips, so an insult written with
gaps or inserted characters stays close to its plain form.  The machine learns
from single words of labelled texts.  The kernel is approximated with a bounded
number of landmark words (Nyström), and since every kernel value is a sum over
subsequences, the fitted machine folds into one table of subsequence weights.
A document's score follows from its most toxic words: one can stand there by
chance, several hardly.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrip.llm.labelled import TRAINING_FOLDS, labelled_sample
from velotrip.llm.texts import held_out, map_texts

# Labelled documents and words the machine is fitted on, and landmarks, at most.
TRAINING_DOCS, TRAINING_WORDS, LANDMARKS = 6_000, 4_000, 200
# Bytes of text in all that the machine is fitted on, at most.
TRAINING_BYTES = 60_000_000
TOXIC_FROM = 0.3
# The machine is fitted again so often, each time with so many more clean words that looked toxic.
ROUNDS, HARD_WORDS = 3, 800
DECAY, SPAN = 0.6, 6
# A longer run of characters is scored in overlapping parts.
PART = 24

# Latin letters, digits, other characters; 0 pads. Punctuation inside words is taken out before.
# 35 symbols tell the letters of any one other alphabet apart.
SYMBOLS = 64
CODES = np.array([c - 96 if 97 <= c <= 122 else 27 if 48 <= c <= 57 else 28 + c % 35 for c in range(256)], np.int32)
EDGE = 63
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
# Single characters with spaces between them are read as one word.
SPACED = re.compile(rb"(?<!\S)\S(?: \S){3,}(?!\S)")

# Words of a text, each occurrence counting, that its score is made of.
WORST = 4
# Offsets of a subsequence's second and third character, and its weight.
STEPS = [(j, k, DECAY ** (k - 2)) for j, k in combinations(range(1, SPAN), 2)]


def one_byte_each(text: bytes) -> bytes:
    """The text in lower case with one byte a character; those outside ASCII share the upper 128 values."""
    if text.isascii():
        return text.lower()
    points = np.frombuffer(text.decode("utf-8", "replace").lower().encode("utf-32-le", "replace"), np.uint32)
    return np.where(points < 128, points, 128 + points % 128).astype(np.uint8).tobytes()


def text_words(text: bytes) -> list[bytes]:
    """Lower-case words without punctuation, one byte a character; spaced-out words are joined."""
    text = one_byte_each(text).translate(None, PUNCTUATION)
    words = text.split()
    words += [m.group().replace(b" ", b"") for m in SPACED.finditer(text)]
    return words


def word_parts(word: bytes) -> list[bytes]:
    """Overlapping parts of a word longer than ``PART``; a shorter one is its only part."""
    return [word[a:a + PART] for a in range(0, max(1, len(word) - PART // 2), PART // 2)]


def subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and weights of the subsequences of each word (rows), of unit length in all."""
    width = max(map(len, words)) + 2
    chars = np.zeros((len(words), width + SPAN), np.int32)
    for row, word in zip(chars, words):
        row[1:len(word) + 1] = CODES[np.frombuffer(word, np.uint8)]
        row[0] = row[len(word) + 1] = EDGE
    first = chars[:, :width]
    codes, weights = [], []
    for j, k, weight in STEPS:
        third = chars[:, k:width + k]
        codes.append((first * SYMBOLS + chars[:, j:width + j]) * SYMBOLS + third)
        weights.append(weight * (third > 0))
    codes, weights = np.concatenate(codes, 1), np.concatenate(weights, 1)
    return codes, weights / np.maximum(np.sqrt((weights**2).sum(1, keepdims=True)), 1e-9)


def labelled_words(texts: list[bytes], toxic: np.ndarray, most: int = TRAINING_WORDS) -> tuple[list[bytes], np.ndarray]:
    """Words with labels: toxic are those whose company shows that toxic texts, and only these, hold them.

    A word is counted once for each word it follows, so copies of a text add nothing.
    """
    numbers: dict[bytes, int] = {b"": 0}
    pairs: tuple[list, list] = [], []
    for text, label in zip(texts, toxic):
        at = np.array([0] + [numbers.setdefault(w, len(numbers)) for w in text_words(text)], np.int64)
        pairs[int(label)].append(np.unique(at[:-1] << 32 | at[1:]))
    words = np.array(sorted(numbers.keys() - {b""}), object)
    order = np.array([numbers[w] for w in words], np.int64)
    good, bad = (np.bincount(np.unique(np.concatenate([np.empty(0, np.int64), *found])) & 0xFFFFFFFF,
                             minlength=len(numbers))[order].astype(float) for found in pairs)
    share = min(max(toxic.mean() if len(toxic) else 0, 0.01), 0.9)
    # How much likelier the counts are if 19 of 20 texts with the word are toxic than if it says nothing.
    evidence = bad * np.log(0.95 / share) + good * np.log(0.05 / (1 - share))
    is_toxic = evidence > np.log(max(len(words), 1)) + 3
    chosen = [words[i] for i in np.lexsort((words, -evidence))[:most // 2] if is_toxic[i]] if len(words) else []
    clean = np.flatnonzero(~is_toxic & (good > 0))
    clean = clean[np.argsort(-good[clean], kind="stable")]
    # Half the frequent words, half an even spread of the others.
    frequent, rest = clean[:most // 4], clean[most // 4:]
    clean = np.concatenate([frequent, rest[::max(1, len(rest) // (most // 4))]])
    return chosen + [words[i] for i in clean], np.r_[np.ones(len(chosen)), -np.ones(len(clean))]


class SubsequenceMachine:
    """The fitted machine: a weight for every subsequence, and a scale that makes scores probabilities."""

    def __init__(self, texts: list[bytes], toxic: np.ndarray):
        self.weights, self.bias, self.slopes = np.zeros(SYMBOLS**3), -1.0, np.r_[np.zeros(WORST), -3.0]
        self.known: dict[bytes, float] = {}
        words, y = labelled_words(texts, toxic)
        if (y > 0).any() and (y < 0).any():
            bad = {w for w, label in zip(words, y) if label > 0}
            clean = sorted({w for t, label in zip(texts, toxic) if not label for w in text_words(t)} - bad)
            self._fit(words, y)
            for _ in range(ROUNDS):  # again, with the clean words that came nearest to toxic ones
                margins = self.word_margins(clean)
                hard = [self._worst_part(clean[i]) for i in np.argsort(-margins, kind="stable")[:HARD_WORDS]]
                # In front, so that landmarks are chosen among them too.
                words, y = hard + words, np.r_[-np.ones(len(hard)), y]
                self._fit(words, y)
        self._calibrate(texts, toxic)

    def _fit(self, words: list[bytes], y: np.ndarray) -> None:
        words = [self._worst_part(w) for w in words]
        some = lambda rows: rows[::max(1, -(-len(rows) // (LANDMARKS // 2)))]
        marks = np.concatenate([some(np.flatnonzero(y > 0)), some(np.flatnonzero(y < 0))])
        codes, weights = subsequences([words[i] for i in marks])
        # Columns for the landmarks' own subsequences; all others share the last, which stays 0.
        used, at = np.unique(codes, return_inverse=True)
        table = np.zeros((len(marks), len(used) + 1))
        np.add.at(table, (np.arange(len(marks))[:, None], at.reshape(codes.shape)), weights)
        column = np.full(SYMBOLS**3, len(used))
        column[used] = np.arange(len(used))
        values, vectors = np.linalg.eigh(table @ table.T)
        usable = values > 1e-6 * values.max()
        basis = (vectors[:, usable] / np.sqrt(values[usable])).T @ table
        x = np.concatenate([self._project(words[i:i + 100], basis, column) for i in range(0, len(words), 100)])
        w, self.bias = fit_hinge(x, y)
        self.weights = (w @ basis)[column]
        self.known = {}

    def _calibrate(self, texts: list[bytes], toxic: np.ndarray) -> None:
        """Slopes and a shift that turn a text's worst margins into a probability (logistic regression)."""
        if not len(texts):
            return
        # A few texts at a time: the driver never holds the words of all.
        x = np.concatenate([self._worst(texts[i:i + 100]) for i in range(0, len(texts), 100)])
        w = np.zeros(x.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-x @ w))
            slopes = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
            w -= np.linalg.solve(slopes, x.T @ (p - toxic) + 0.1 * w)
        self.slopes = w

    @staticmethod
    def _project(words: list[bytes], basis: np.ndarray, column: np.ndarray) -> np.ndarray:
        codes, weights = subsequences(words)
        return np.stack([basis[:, c] @ v for c, v in zip(column[codes], weights)])

    def word_margins(self, words: list[bytes]) -> np.ndarray:
        """Margins of words; those longer than ``PART`` count as their worst part."""
        out = np.full(len(words), -np.inf)
        parts = [(i, part) for i, w in enumerate(words) for part in word_parts(w)]
        parts.sort(key=lambda x: len(x[1]))
        for at in range(0, len(parts), 4096):
            rows = parts[at:at + 4096]
            codes, weights = subsequences([w for _, w in rows])
            np.maximum.at(out, [i for i, _ in rows], (self.weights[codes] * weights).sum(1) + self.bias)
        return out

    def _worst_part(self, word: bytes) -> bytes:
        """The part that a word's margin comes from; the first one before anything is learnt."""
        parts = word_parts(word)
        return parts[int(self.word_margins(parts).argmax())] if len(parts) > 1 else word

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic; a text without words gets the lowest."""
        return 1 / (1 + np.exp(-self._worst(texts) @ self.slopes))

    def _worst(self, texts: list[bytes]) -> np.ndarray:
        """The highest margins among each text's words, in order, and a constant; missing words count -1."""
        if len(self.known) > 1_000_000:
            self.known.clear()
        words = [text_words(t) for t in texts]
        new = set()
        for found in words:
            new.update(found)
        new = sorted(new.difference(self.known))
        self.known.update(zip(new, self.word_margins(new).tolist()))
        out = np.full((len(texts), WORST + 1), -1.0)
        for row, found in zip(out, words):
            margins = np.fromiter(map(self.known.__getitem__, found), float, len(found))
            worst = np.sort(np.partition(margins, -WORST)[-WORST:] if len(margins) > WORST else margins)[::-1]
            row[:len(worst)] = np.clip(worst, -1, 1)
        out[:, -1] = 1
        return out


def fit_hinge(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the squared hinge loss, both classes weighing the same."""
    weight = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum())
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        miss = y * (x @ w) < 1
        if not miss.any():
            break
        active = x[miss]
        scaled = active * weight[miss, None]
        new = np.linalg.solve(scaled.T @ active + penalty * np.eye(len(w)), scaled.T @ y[miss])
        if np.allclose(new, w, atol=1e-9):
            break
        w = 0.5 * w + 0.5 * new
    return w[:-1], float(w[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is more toxic) and predicted, per row of ``docs``.

    Fitted on at most ``TRAINING_DOCS`` labelled documents outside the held-out share, with at most
    ``TRAINING_BYTES`` of text in all; every document is then scored in place.  Null and empty texts get the lowest score; other columns are ignored.
    """
    sample = labelled_sample(docs, labels, "toxic", TRAINING_DOCS, TRAINING_BYTES).orderBy("doc_id", "text").toPandas()
    machine = SubsequenceMachine([(t or "").encode() for t in sample["text"]], sample["label"].to_numpy(float))
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    scored = map_texts(docs, lambda texts: [shared.value.score(texts)], "score double")
    return scored.select("doc_id", held_out(F.col("doc_id"), TRAINING_FOLDS).alias("held_out"), "score",
                         (F.col("score") >= toxic_from).cast("int").alias("predicted"))
