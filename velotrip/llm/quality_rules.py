"""Quality rules whose thresholds follow the data.

Every document gets a few measures of its text.  Mergeable quantile sketches
of each measure are built per language and source; the sketches of a language's
sources merge into one for the language, which counts the more for a source's
thresholds the fewer documents the source has.  A document fails where a measure lies far above what
is usual in its group.  Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrip.sinks.storage import shared_dir

SPACES = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20
# A source of so many documents has limits halfway between its language's and its own; larger ones rely on
# their own more and more.
HALFWAY = 200
# A measure fails beyond the median plus so many times the distance from the lower quartile up to there, which
# junk in less than half of a group can't stretch beyond what its clean texts have...
SPREADS = 8.0
# ...where that distance counts as this much at least.
LEAST_SPREAD = {"symbols_per_char": 0.005, "chars_per_word": 1.0, "dup_lines_per_line": 0.04, "repeated_share": 0.02}


def repeated_positions(width: int = REPEAT_WINDOW) -> Column:
    """Start positions, in order, of the windows in ``_sorted`` that have an equal neighbour."""
    def repeated(x: Column, k: Column) -> Column:
        # The neighbour before the first one doesn't exist and counts as different.
        near = [F.get("_sorted", k + step)["h"] for step in (1, -1)]
        return (x["h"] == near[0]) | (x["h"] == near[1])

    return F.array_sort(F.transform(F.filter("_sorted", repeated), lambda x: x["i"]))


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and counts of each whole text; null texts have no words.

    ``n_repeat_words`` are the words in five-word windows found twice or more in the text, the first
    ones included.  Windows are compared by 64-bit hash, and only texts that hold a repeated window
    are sorted to find where it lies.
    """
    ids = ["doc_id", "lang", "source"]
    width = REPEAT_WINDOW
    text = F.coalesce("text", F.lit(""))
    split = docs.select(*ids, text.alias("_text"), F.array_remove(F.split(text, SPACES), "").alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        *ids, lines.alias("_lines"), F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    windows = F.when(F.size("_hashes") > width, F.transform(
        F.sequence(F.lit(0), F.size("_hashes") - width),
        lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(width)])))
    counts = ["n_words", "word_chars", "n_symbols"]
    windowed = counted.select(
        *ids, *counts, F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("_windows"))
    counts += ["n_lines", "n_dup_lines"]
    sorted_ = F.when(F.size("_windows") > F.size(F.array_distinct("_windows")), F.array_sort(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    placed = windowed.select(*ids, *counts, sorted_.alias("_sorted")).select(
        *ids, *counts, F.when(F.col("_sorted").isNotNull(), repeated_positions()).alias("_at"))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    covered = F.aggregate("_at", start, lambda a, i: F.struct(
        (a["n"] + i + width - F.greatest(a["end"], i)).alias("n"), (i + width).alias("end")), lambda a: a["n"])
    return placed.select(*ids, *counts, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def ratios() -> dict[str, Column]:
    """The measures that thresholds are set for, comparable between short and long texts."""
    over = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {"symbols_per_char": over("n_symbols", "word_chars"), "chars_per_word": over("word_chars", "n_words"),
            "dup_lines_per_line": over("n_dup_lines", "n_lines"), "repeated_share": over("n_repeat_words", "n_words")}


def thresholds(measured: DataFrame) -> DataFrame:
    """(lang_key, source_key, limits): the highest value of each ratio that passes in a group."""
    names = list(LEAST_SPREAD)
    sketches = measured.groupBy("lang_key", "source_key").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(r).alias(k) for k, r in ratios().items()])
    by_lang = sketches.groupBy("lang_key").agg(*[F.kll_merge_agg_double(k).alias(f"lang_{k}") for k in names])

    def usual(sketch: str, name: str) -> Column:
        lower, median = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5))
        return median + SPREADS * F.greatest(median - lower, F.lit(LEAST_SPREAD[name]))

    def limit(name: str) -> Column:
        own, language = usual(name, name), usual(f"lang_{name}", name)
        return language + (own - language) * F.col("n") / (F.col("n") + HALFWAY)

    return sketches.join(by_lang, "lang_key").select(
        "lang_key", "source_key", F.struct(*[limit(k).alias(k) for k in names]).alias("limits"))


def judge(docs: DataFrame) -> DataFrame:
    """doc_id, counts, base_failed and kept, per row of ``docs``.

    ``base_failed`` marks texts with fewer than 10 words or with more than 20 % of their words in
    repeated windows.  The others are kept if no ratio exceeds its group's limit.  Null languages
    and sources are groups of their own.
    """
    shared_dir(docs.sparkSession)
    key = lambda name: F.coalesce(F.concat(F.lit("="), name), F.lit(""))
    # Read twice, by the sketches and by the verdict; a few numbers a document.
    measured = text_measures(docs).select("*", key("lang").alias("lang_key"), key("source").alias("source_key")) \
        .checkpoint()
    failed = (F.col("n_words") < LEAST_WORDS) | \
        (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    usual = F.lit(True)
    for name, ratio in ratios().items():
        usual = usual & (ratio <= F.col(f"limits.{name}"))
    return measured.join(thresholds(measured), ["lang_key", "source_key"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & usual).alias("kept"))
