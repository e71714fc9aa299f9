"""Operators on documents against plain Python, over small made-up texts and the odd tables."""

import collections
import hashlib
import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from velotrip.llm import (boosted_trees, decontamination, language_model, line_dedup, mixing, near_duplicates,
                          quality_model, quality_rules, queries, token_counts, toxicity)
from velotrip.llm.labelled import labelled_sample

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, label int, _size int"


def frame(spark, texts, ids=None):
    """Documents with columns whose names clash with those the operators make."""
    rows = [(i, t, "en", f"s{k % 3}", 0, "x", 1, 2) for k, (i, t) in enumerate(zip(ids or range(len(texts)), texts))]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    r = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    base = [" ".join(r.choices(words, k=r.randint(20, 120))) for _ in range(20)]
    texts = list(base)
    for t in base:
        for _ in range(4):
            w = t.split()
            for _ in range(r.randint(0, 5)):
                w[r.randrange(len(w))] = r.choice(words)
            texts.append(" ".join(w))
    return texts + [None, "", " \n ", "one", "ONE", "a b c", "é\xa0b " * 30, base[0], "x" * 5000]


def words(text):
    return (text or "").encode().lower().split()


def shingles(text):
    w = words(text)
    return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()


def test_near_duplicates_match_all_pairs(spark):
    texts = odd_texts()
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    docs = frame(spark, texts)
    rows = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == label
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(label)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 5)
    texts = [" ".join(f"w{k}" for k in range(100)) + f" end{n}" for n in range(30)]
    assert {r.component_id for r in near_duplicates.near_duplicate_groups(frame(spark, texts)).collect()} == {0}


def test_passages_match_windows(spark, monkeypatch):
    r = random.Random(5)
    texts = [" ".join(r.choices("abcd", k=r.randint(0, 60))) for _ in range(60)] + [None, "A! b? C; d", "é"]
    items = [(k, " ".join(r.choices("abcd", k=k % 12))) for k in range(25)] + [(99, None), (3, "É é"), (None, "zz")]
    expected = []
    for text in texts:
        w, hit, names = decontamination.item_words((text or "").encode()), set(), set()
        for name, item in items:
            v = decontamination.item_words((item or "").encode())
            n = min(4, len(v))
            for at in range(len(v) - n + 1 if v else 0):
                for i in range(len(w) - n + 1):
                    if w[i:i + n] == v[at:at + n]:
                        hit |= set(range(i, i + n))
                        names.add("" if name is None else str(name))
        expected.append((len(w), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()))
    table = spark.createDataFrame(items, "item_id long, text string")
    for group_words in (500_000, 60):  # one automaton, and several
        found = decontamination.find_items(frame(spark, texts), table, window=4, group_words=group_words)
        assert [tuple(x)[1:5] for x in sorted(found.collect())] == expected


def test_passages_are_cut_out(spark):
    item = " ".join(f"q{k}" for k in range(12))
    texts = ["Before, " + item.upper() + "! After " + "and more " * 10, item, "clean é", None]
    kept = decontamination.remove_items(frame(spark, texts), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: r.text for r in kept.collect()} == {
        0: "Before, ! After " + "and more " * 10, 2: "clean é", 3: None}


def test_repeated_passages_leave_the_first(spark):
    long = " ".join(f"w{k}" for k in range(50))
    halves = " ".join(f"u{k}" for k in range(25)) + "\n" + " ".join(f"v{k}" for k in range(25))
    texts = ["é start\n" + long + "\nend", "other\n  " + long.upper() + "\nrest", halves, "x\n" + halves, "short\nline",
             "short\nline", None, "", long]
    rows = {r.doc_id: r for r in line_dedup.passage_report(frame(spark, texts)).collect()}
    assert [rows[i].text for i in range(9)] == [texts[0], "other\nrest", halves, "x\n", *texts[4:8], ""]
    span = rows[1].removed[0]
    assert texts[1][span.begin:span.end] == "  " + long.upper() + "\n"
    assert 8 not in {r.doc_id for r in line_dedup.drop_repeated(frame(spark, texts)).collect()}


def test_repeated_passages_inside_lines(spark):
    """Every window of 40 words that occurred before goes, and nothing else; the texts are made up."""
    r = random.Random(4)
    fresh = lambda n: [f"n{r.random()}" for _ in range(n)]
    shared, other = fresh(60), fresh(45)
    texts = [fresh(30) + shared[10:40] + fresh(20), fresh(33) + shared + fresh(41), fresh(7) + shared + fresh(50),
             shared[:39] + fresh(9), fresh(5) + shared[20:] + fresh(5) + other, other[:44] + fresh(1), fresh(3) + ["x"] * 100]
    seen, expected = set(), []
    for text in texts:
        gone, own = set(), {}
        for k in range(len(text) - 39):
            window = tuple(text[k:k + 40])
            if window in seen or k >= own.setdefault(window, k) + 40:
                gone |= set(range(k, k + 40))
        seen |= set(own)
        expected.append([w for k, w in enumerate(text) if k not in gone])
    assert [len(a) - len(b) for a, b in zip(texts, expected)] == [0, 0, 60, 0, 40, 44, 60]
    # Line breaks differ between the copies and leave parts of lines at both ends; the last text has none,
    # as its lines would be alike.
    laid = ["".join(w + ("\n" if (k + 3 * i) % 17 == 16 and i < 6 else " ") for k, w in enumerate(t)) for i, t in enumerate(texts)]
    rows = {x.doc_id: x for x in line_dedup.passage_report(frame(spark, laid)).collect()}
    assert [rows[i].text.split() for i in range(len(texts))] == expected
    assert laid[2][rows[2].removed[0].begin:rows[2].removed[0].end].split() == shared


def test_mix_meets_targets(spark):
    r = random.Random(7)
    rows = [(i, "w " * r.randint(0, 40), r.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows + [(0, None, "tiny"), (1, "one", "tiny")], "doc_id long, text string, source string")
    found = mixing.plan_copies(docs).select("row.source", "mix.*").toPandas()
    found["taken"] = found["copies"] * found["size"]
    sizes = found.groupby("source", dropna=False)["size"].sum()
    names = sorted(n for n in sizes.index if isinstance(n, str)) + [None]
    size = [int(sizes[n]) if n else int(sizes[sizes.index.isna()].iloc[0]) for n in names]
    weight, target, free = [k % 3 + 1 for k in range(len(names))], {}, set(range(len(names)))
    while True:
        left = sum(size) - sum(target.values())
        level = left / sum(weight[k] for k in free)
        over = {k for k in free if level * weight[k] > 3 * size[k]}
        if not over:
            break
        target |= {k: 3 * size[k] for k in over}
        free -= over
    target |= {k: level * weight[k] for k in free}
    for k, name in enumerate(names):
        part = found[found["source"].isna() if name is None else found["source"] == name]
        assert part["target"].iloc[0] == pytest.approx(target[k])
        assert part["taken"].sum() == pytest.approx(target[k], abs=80)
    assert found["copies"].max() <= 3
    assert mixing.mix_sources(docs).count() == found["copies"].sum()


def test_rule_counts(spark):
    texts = odd_texts()[:40] + ["a b c d e a b c d e a", "x x x x x x x x", "l 1\nl 1\n\nl 2\n#$ é", None, "", "a " * 500]
    rows = {r.doc_id: r for r in quality_rules.judge(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        w = [x.decode() for x in (text or "").encode().split()]
        grams = collections.Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        hit = {p for k in range(len(w) - 4) if grams[tuple(w[k:k + 5])] > 1 for p in range(k, k + 5)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_dup_lines, rows[i].n_repeat_words) == \
            (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(hit)), text
        assert rows[i].base_failed == (len(w) < 10 or 100 * len(hit) > 20 * len(w))


@pytest.mark.parametrize("junk", [0.3, 0.4])
def test_junk_does_not_lift_its_own_limit(spark, junk):
    """Made-up sources in which many texts are full of symbols, or repeat short lines."""
    r = random.Random(6)
    line = lambda n: " ".join("".join(r.choices("abcdefgh", k=r.randint(3, 7))) for _ in range(n))
    clean = lambda: "\n".join(line(12) for _ in range(8)) + " #" * r.randint(0, 1)
    symbols = lambda: " ".join(w + "#$%" for w in line(60).split())
    repeats = lambda: "\n".join([line(20) for _ in range(6)] + ["so it goes"] * 5)
    rows = [(k, (bad if k < junk * 300 else clean)(), "en", source) for source, bad in (("s", symbols), ("r", repeats))
            for k in range(300)]
    docs = spark.createDataFrame([(i, *x[1:]) for i, x in enumerate(rows)], "doc_id long, text string, lang string, source string")
    kept = {x.doc_id for x in quality_rules.judge(docs).where("kept and not base_failed").collect()}
    assert kept == {i for i, x in enumerate(rows) if x[0] >= junk * 300}


def test_token_counts_equal_whole_encoding():
    tokenizer = token_counts.load_tokenizer(queries.tokenizer_file("byte_bpe_50k.json"))
    r = random.Random(1)
    parts = ["a", "b", " ", "  ", "\n", "'s", "'re", "<|endoftext|>", "é", "12", "!", "\x1c", "word", "<|", "日本", "\xa0"]
    texts = ["".join(r.choices(parts, k=r.randint(0, 300))) for _ in range(400)] + ["x" * 3000, "", " "]
    whole = [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    assert token_counts.PieceCounts(tokenizer).count(texts) == whole
    assert [token_counts.count_tokens(tokenizer, t, 80, 10) for t in texts] == whole


def test_lattice_sums_all_segmentations():
    scores = {"": -1.0, "▁": -2.0, "▁a": -1.5, "a": -2.0, "b": -3.0, "ab": -2.5, "▁ab": -4.0}

    def paths(text):
        return sum(np.exp(scores[text[:k]]) * paths(text[k:]) for k in range(1, len(text) + 1)
                   if text[:k] in scores) if text else np.exp(-1.0)

    assert language_model.Lattice(scores).log_probability("abab") == pytest.approx(np.log(paths("▁abab")))


def test_long_words_keep_their_probability():
    lattice = language_model.Lattice({"": -1.0, "▁": -2.0, "a": -2.0, "bc": -3.0, "<0x62>": -9.0, "<0x63>": -9.0})
    assert lattice.log_probability("a" * 3000) == pytest.approx(-6003)
    assert lattice.log_probability("abc" * 1000) == pytest.approx(-3 - 1000 * (2 - np.log(np.exp(-3) + np.exp(-18))))


def test_unseen_words_use_the_whole_vocabulary(spark):
    from sentencepiece import SentencePieceProcessor

    vocabulary = queries.tokenizer_file("piece_bpe_32k.model")
    pieces = SentencePieceProcessor(model_file=vocabulary)
    names = {pieces.id_to_piece(k) for k in range(pieces.get_piece_size())
             if not (pieces.is_control(k) or pieces.is_unknown(k))}
    words = spark.createDataFrame([("de", b"haus", 3), ("en", b"house", 2), ("en", b"mouse", 1)], "lang string, word binary, n long")
    scores = language_model.piece_scores(words, vocabulary)
    assert set(scores) == {"de", "en"}
    for found in scores.values():
        assert set(found) == names | {""}
        assert sum(map(np.exp, found.values())) == pytest.approx(1)


def test_language_model_beats_counts(spark):
    """Add-one counts give each unseen word more than its share, which tells only where most words are unseen."""
    docs = queries.table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "documents")
    rows = language_model.score_texts(docs, queries.tokenizer_file("piece_bpe_32k.model")).toPandas()
    held = rows[rows["held_out"]]
    assert len(rows) == docs.count() and np.isfinite(rows["score"]).all()
    assert held["score"].sum() > held["base_score"].sum()


@pytest.mark.parametrize("label, score", [("quality", quality_model.score_quality), ("toxic", toxicity.score_toxicity)])
def test_held_out_accuracy(spark, sf_dir, label, score):
    docs, labels = (queries.table(spark, sf_dir, n) for n in ("documents", "labels"))
    rows = score(docs, labels).where("held_out").join(labels.where(f"{label} is not null"), "doc_id").toPandas()
    assert (rows["predicted"] == rows[label]).mean() > 0.93


def test_gapped_insults_stay_close():
    """Made-up sentences with and without an insult."""
    r = random.Random(2)
    plain = ["".join(r.choices("abcdefghimnorstu", k=r.randint(2, 8))) for _ in range(400)]
    texts, toxic = [], []
    for k in range(300):
        w = r.choices(plain, k=20)
        if k % 4 == 0:
            w[5] = w[12] = "blockhead"
        texts.append(" ".join(w).encode())
        toxic.append(k % 4 == 0)
    machine = toxicity.SubsequenceMachine(texts, np.array(toxic, float))
    margins = machine.word_margins([b"blockhead", b"blockxhead", b"blokhead", b"table"])
    assert margins[:3].min() > 0 > margins[3]
    assert toxicity.text_words(b"you b.l.o.c.k h e a d")[-1] == b"head"


def test_gapped_insults_in_other_alphabets():
    """Made-up Cyrillic sentences with and without an insult."""
    r = random.Random(3)
    plain = ["".join(r.choices("абвгежиклмнопрсту", k=r.randint(2, 8))) for _ in range(400)]
    texts = []
    for k in range(300):
        w = r.choices(plain, k=20)
        if k % 4 == 0:
            w[5] = w[12] = "дубоголовый"
        texts.append(" ".join(w).encode())
    machine = toxicity.SubsequenceMachine(texts, np.arange(300) % 4 == 0)
    words = toxicity.text_words("Дубоголовый дубxоголовый дубголовый д.у.б.о.г.о.л.о.в.ы.й столик погода".encode())
    margins = machine.word_margins(words)
    assert margins[:4].min() > 0 > margins[4:].max()


def test_folded_kernel_equals_plain_one():
    """Unit vectors of three-character subsequences, each worth less for every character that it skips."""
    def plain(word):
        text, found = f"<{word}<", {}
        for i, j, k in combinations(range(len(text)), 3):
            if k - i < toxicity.SPAN:
                key = text[i] + text[j] + text[k]
                found[key] = found.get(key, 0) + toxicity.DECAY ** (k - i - 2)
        return found

    words = ["abcd", "abxcd", "zzz", "a", "дуб"]
    codes, weights = toxicity.subsequences([toxicity.one_byte_each(w.encode()) for w in words])
    table = np.zeros((len(words), toxicity.SYMBOLS**3))
    np.add.at(table, (np.arange(len(words))[:, None], codes), weights)
    for a, row in zip(words, table):
        for b, other in zip(words, table):
            x, y = plain(a), plain(b)
            want = sum(v * y.get(k, 0) for k, v in x.items())
            assert (row @ other > 0) == (want > 0)
            if "zzz" not in (a, b):  # with repeated subsequences, lengths are taken before these are added up
                size = np.sqrt(sum(v * v for v in x.values()) * sum(v * v for v in y.values()))
                assert row @ other == pytest.approx(want / size if size else 0)


def test_sample_is_bounded_in_bytes(spark):
    """Made-up texts of 100 bytes, and one that alone would take half the room."""
    docs = spark.createDataFrame([(i, "x" * (100 if i else 5000)) for i in range(400)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")
    rows = labelled_sample(docs, labels, "toxic", 1000, 10_000).collect()
    assert len(rows) == 100 and all(len(r.text) == 100 for r in rows)


def test_harmless_long_words_stay_clean():
    """Made-up sentences with an insult, or with a clean identifier that resembles it far behind its start."""
    r = random.Random(2)
    plain = ["".join(r.choices("abcdefghimnorstu", k=r.randint(2, 8))) for _ in range(400)]
    identifier = b"0a1b2c3d4e5f60718293a4b5c6d7blockheat"
    texts = []
    for k in range(300):
        w = r.choices(plain, k=20)
        if k % 4 == 0:
            w[5] = w[12] = "blockhead"
        elif k % 4 == 1:
            w[7] = identifier.decode()
        texts.append(" ".join(w).encode())
    machine = toxicity.SubsequenceMachine(texts, np.arange(300) % 4 == 0)
    margins = machine.word_margins([identifier, b"blockhead"])
    assert margins[0] < -0.5 and margins[1] > 0.5


def test_trees_learn_a_rule():
    x = np.random.default_rng(0).random((2000, 5))
    y = ((x[:, 1] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    model = boosted_trees.fit(x[:1500], y[:1500])
    assert ((model.predict(x[1500:]) > 0.5) == y[1500:]).mean() > 0.97


def test_empty_tables(spark):
    docs = frame(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    model = queries.tokenizer_file("piece_bpe_32k.model")
    for found in (near_duplicates.near_duplicate_groups(docs), line_dedup.passage_report(docs), mixing.mix_report(docs),
                  quality_rules.judge(docs), quality_model.score_quality(docs, labels),
                  toxicity.score_toxicity(docs, labels), decontamination.find_items(docs, items),
                  language_model.score_texts(docs, model)):
        assert found.count() == 0


def test_stages_on_odd_rows(spark):
    import corpus_pipeline

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = queries.table(spark, odd, "documents")
    docs = docs.union(docs.limit(20)).withColumn("copies", F.lit(1))
    docs = docs.unionByName(docs.limit(5).withColumn("doc_id", F.lit(None).cast("long")))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).select(docs.columns).count() > 0


def test_stages_keep_extra_columns(spark, odd_dir):
    names = ["_id", "_size", "_source", "_target", "_match", "_removed", "row", "size", "found", "cut", "marks", "mix", "a"]
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(i, "s", t, *[f"{i}{n}" for n in names]) for i, t in enumerate(
        [text, "x " + text + " y z", None, "", text + " " + " ".join("pqrstuvwxyz"), "a.b " * 9])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, " + ", ".join(f"`{n}` string" for n in names))
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id long, quality int")
    items = spark.createDataFrame([(1, " ".join("pqrstuvwxyz"))], "item_id long, text string")
    for out in (quality_model.keep_good(docs, labels), near_duplicates.keep_one_of_each(docs), line_dedup.drop_repeated(docs),
                decontamination.remove_items(docs, items), mixing.mix_sources(docs)):
        assert out.columns == docs.columns
        assert all(r[n] == f"{r.doc_id}{n}" for r in out.collect() for n in names)


def test_stages_take_empty_tables(spark):
    docs = frame(spark, ["a b c", None, ""])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    stages = [lambda d: quality_model.keep_good(d, labels), near_duplicates.keep_one_of_each, line_dedup.drop_repeated,
              lambda d: decontamination.remove_items(d, items), mixing.mix_sources]
    for stage in stages:
        assert stage(docs.limit(0)).collect() == []
        assert {r.doc_id for r in stage(docs).collect()} == {0, 1, 2}


def template_texts(r, count, similarity):
    """Texts that share one template; two of them have about the given share of shingles in common."""
    words = lambda n, tag: [f"{tag}{r.randrange(10**9)}" for _ in range(n)]
    template = words(round(200 * 2 * similarity / (1 + similarity)), "t")
    return [" ".join(template + words(200 - len(template), "u")) for _ in range(count)]


def test_texts_of_one_template_are_not_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 20)
    r = random.Random(8)
    texts = template_texts(r, 150, 0.5) + template_texts(r, 150, 0.35)
    texts += [t + f" end{k}" for t in texts[:5] for k in range(6)]
    docs = frame(spark, texts)
    sets = near_duplicates.signatures(docs).cache()
    groups = near_duplicates.component_labels(near_duplicates.candidate_ties(sets)).withColumnRenamed("node", "doc_id")
    assert groups.count() > 150  # tied up by chance
    left = near_duplicates.split_large(docs, sets.join(groups, "doc_id").select("doc_id", "n_shingles", "component"))
    assert {x.doc_id for x in left.collect()} == {*range(5), *range(300, 330)}
    found = {x.doc_id: x.component_id for x in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: i if i < 300 else (i - 300) // 6 for i in range(330)}


def test_recall_at_the_least_similarity(spark):
    r = random.Random(9)
    texts = []
    for k in range(600):  # 160 of 200 shingles are common to both
        words = [f"{k}-{n}" for n in range(183)]
        texts += [" ".join(words), " ".join([f"x{k}-{n}" for n in range(20)] + words[20:163] + words[163:])]
    a, b = shingles(texts[0]), shingles(texts[1])
    assert 0.8 <= len(a & b) / len(a | b) < 0.82
    rows = {x.doc_id: x.component_id for x in near_duplicates.near_duplicate_groups(frame(spark, texts)).collect()}
    assert sum(rows[i] == rows[i + 1] for i in range(0, 1200, 2)) >= 594
