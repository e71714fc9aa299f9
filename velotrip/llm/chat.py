"""Rebuild conversations from their event log and render them for training.

Events of a conversation are ordered by ``seq``.  An event either carries a
whole message (no ``message_id``) or changes the message it names:

* ``delta``       appends its text (a streamed piece; also any event without a kind),
* ``edit``        replaces the text so far,
* ``regenerate``  discards the text so far, so that later deltas build a new answer.

Messages keep the place of their first event.  The template is::

    <|im_start|>role\\ntext<|im_end|>\\n

Control strings inside roles and texts get a backslash after ``<``, which
``unescape`` takes out again, so the rendered text can be read back exactly.
Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|nl|>"


def escape(text: Column) -> Column:
    """Put a backslash after every ``<`` that stands before ``|``, with or without backslashes between."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, seq, role, text): one row per message, its events folded in order.

    Events with a null text add nothing; ties in ``seq`` are ordered by kind, role and text; a null
    ``seq`` comes first.  Messages whose text was discarded and never built again stay, empty.
    Only a message's own events meet in one place, never a whole conversation.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    whole = events.where(F.col("message_id").isNull()).select("conv_id", event.alias("first"), F.col("text"))
    folded = events.where(F.col("message_id").isNotNull()).groupBy("conv_id", "message_id").agg(
        F.array_sort(F.collect_list(event)).alias("events"))
    restarts = F.transform("events", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i + 1).otherwise(1))
    alive = F.slice("events", F.array_max(restarts), F.size("events"))
    pieces = F.transform(alive, lambda e: F.when(e["kind"] == "regenerate", F.lit("")).otherwise(e["text"]))
    folded = folded.select("conv_id", F.element_at("events", 1).alias("first"), F.array_join(pieces, "").alias("text"))
    return whole.unionByName(folded).select(
        "conv_id", "first.seq", "first.role", F.coalesce("text", F.lit("")).alias("text"))


def render(messages: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``segments`` (text, loss) and ``formatted``, the segments joined.

    ``loss`` marks the segments a model is trained on: the texts of ``learn_role``, without the
    control strings around them.  A null role is rendered as an empty one.
    """
    turn = F.struct("seq", F.coalesce("role", F.lit("")).alias("role"), "text")
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def parts(t: Column) -> Column:
        role = F.replace(escape(t["role"]), F.lit("\n"), F.lit(LINE))
        return F.array(segment(F.concat(F.lit(START), role, F.lit("\n")), F.lit(False)),
                       segment(escape(t["text"]), t["role"] == learn_role),
                       segment(F.lit(END + "\n"), F.lit(False)))

    segments = turns.select("conv_id", F.flatten(F.transform("turns", parts)).alias("segments"))
    return segments.withColumn("formatted", F.array_join("segments.text", ""))


def format_conversations(events: DataFrame) -> DataFrame:
    """Event log (conv_id, seq, message_id, kind, role, text) to rendered conversations."""
    return render(final_messages(events))


def read_back(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation."""
    # Nothing stands before the first mark.
    turns = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda t, i: i > 0)

    def turn(t: Column) -> Column:
        end = F.instr(t, "\n")
        role = F.replace(F.substring_index(t, "\n", 1), F.lit(LINE), F.lit("\n"))
        return F.struct(unescape(role).alias("role"),
                        unescape(t.substr(end + 1, F.length(t) - end - len(END) - 1)).alias("text"))

    return F.transform(turns, turn)


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format conversations given as whole messages (conv_id, turn, role, text) and digest what is read back.

    One row per conversation: turns, SHA-256 of all roles and texts, length and SHA-256 of the text
    under the loss mask, and length of the formatted text, in code points.
    """
    # Each row is a message of its own, also where turns repeat.
    events = messages.select("conv_id", F.col("turn").alias("seq"),
                             F.monotonically_increasing_id().cast("string").alias("message_id"),
                             F.lit("delta").alias("kind"), "role", "text")
    formatted = format_conversations(events)
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = formatted.select("conv_id", read_back(F.col("formatted")).alias("turns"), learnt.alias("learnt"),
                            F.length("formatted").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
