"""Chat formatting against plain Python; all turns are made up for the tests."""

import hashlib

from velotrip.llm import chat

EVENTS = "conv_id long, seq long, message_id string, kind string, role string, text string"


def test_events_fold_into_messages(spark):
    events = [
        (1, 0, None, None, "user", "hi"),
        (1, 1, "m", "delta", "assistant", "wro"), (1, 2, "m", "delta", "assistant", "ng"),
        (1, 3, "m", "regenerate", "assistant", None), (1, 4, "m", "delta", "assistant", "ri"),
        (1, 5, "m", "delta", "assistant", "ght"), (1, 6, "n", "delta", "user", "thx"), (1, 7, "n", "edit", "user", "thanks"),
        (1, 8, None, None, "assistant", None),
    ]
    rows = chat.final_messages(spark.createDataFrame(events, EVENTS)).collect()
    assert sorted((r.seq, r.role, r.text) for r in rows) == [
        (0, "user", "hi"), (1, "assistant", "right"), (6, "user", "thanks"), (8, "assistant", "")]


def test_any_text_is_read_back(spark):
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|", "a<", "|b", "\\", "", None, "é\n", "<<||", "$1"]
    rows = [(k % 2, k, "assistant" if k % 3 else "us\ner<|", t) for k, t in enumerate(texts)] + [(2, None, None, "x")]
    found = chat.conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(found) == 3
    for r in found:
        turns = [(role or "", text or "") for conv, _, role, text in rows if conv == r.conv_id]
        learnt = "".join(t for role, t in turns if role == "assistant")
        said = "".join(f"{role}\n{t}\n" for role, t in turns)
        assert r.n_turns == len(turns) and r.loss_chars == len(learnt)
        assert r.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()


def test_whole_messages_are_folded_too(spark, monkeypatch):
    seen, fold = [], chat.final_messages
    monkeypatch.setattr(chat, "final_messages", lambda events: seen.append(events) or fold(events))
    rows = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 1, "assistant", None), (2, 0, "user", "hi")]
    found = chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: r.n_turns for r in found.collect()} == {1: 3, 2: 1}
    events = seen[0].collect()
    assert {e.kind for e in events} == {"delta"}
    assert len({e.message_id for e in events} - {None}) == len(rows)
