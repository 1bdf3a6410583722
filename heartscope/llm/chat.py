"""Chat transcripts for training, rebuilt from event logs.

A log holds what a chat service recorded: turns that were started, streamed
deltas, edits and regenerations. Events are ordered by a sequence number within
their conversation. Starting, editing or regenerating a turn replaces its text
and discards the turns after it, which answered the old text; a delta appends.
So an event counts exactly if no later event replaced its turn or an earlier one.

The latest replacement up to each turn is a running maximum over small rows
without text. Texts are gathered by turn, not by conversation, so one very long
conversation spreads over tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, DELTA, EDIT, REGENERATE = "start", "delta", "edit", "regenerate"

OPEN, SEP, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that this and other common chat templates read as control marks.
CONTROL = [OPEN, SEP, CLOSE, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>",
           "<</SYS>>"]
#: Put after the first character of a control string inside a text; more are added where some stand already.
BREAK = "⁠"
_CONTROL_AT = f"([<\\[])({BREAK}*)(?={'|'.join(re.escape(c[1:]) for c in CONTROL)})"
_ESCAPED = re.compile(f"([<\\[]{BREAK}*){BREAK}(?={'|'.join(re.escape(c[1:]) for c in CONTROL)})")


def escaped(text: Column) -> Column:
    """The text with every control string broken up; :func:`unescaped` restores it."""
    return F.regexp_replace(text, _CONTROL_AT, f"$1$2{BREAK}")


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1", text) if BREAK in text else text


def final_messages(events: DataFrame) -> DataFrame:
    """Fold event logs (conv_id, seq, turn, kind, role, text) into messages: conv_id, turn, role, text.

    Null text or role counts as empty. Events with a null ``conv_id`` form one
    conversation; those with a null turn or sequence number come first. Events of
    an unknown kind append, like deltas. Equal sequence numbers within a turn
    apply in the order of their text. Other columns are ignored.
    """
    events = events.select("conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"),
                           F.coalesce("seq", F.lit(-1)).cast("long").alias("seq"), "kind", "role",
                           F.coalesce("text", F.lit("")).alias("text"))
    replaces = F.coalesce(F.col("kind").isin(START, EDIT, REGENERATE), F.lit(False))
    so_far = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    since = (events.groupBy("conv_id", "turn").agg(F.max(F.when(replaces, F.col("seq"))).alias("replaced"))
             .select(F.col("conv_id").alias("c"), F.col("turn").alias("t"), F.max("replaced").over(so_far).alias("since")))
    live = events.join(since, events.conv_id.eqNullSafe(F.col("c")) & (events.turn == F.col("t"))).filter(
        F.col("since").isNull() | (F.col("seq") >= F.col("since")))
    pieces = F.array_sort(F.collect_list(F.struct("seq", (~replaces).alias("delta"), "text")))
    return live.groupBy("conv_id", "turn").agg(
        F.coalesce(F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))), F.lit("")).alias("role"),
        F.array_join(F.transform(pieces, lambda piece: piece["text"]), "").alias("text"))


def rendered(messages: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """Messages in the chat template: conv_id, turn, formatted, loss_start, loss_length.

    A conversation's transcript is its ``formatted`` pieces in turn order. The
    loss mask covers ``loss_length`` characters from ``loss_start`` (from 0) of a
    piece: the text of a ``learn_role`` message without its marks.
    """
    head = F.concat(F.lit(OPEN), escaped(F.col("role")), F.lit(SEP))
    text, learns = escaped(F.col("text")), F.col("role") == learn_role
    return messages.select("conv_id", "turn", head.alias("head"), text.alias("body"), learns.alias("learns")).select(
        "conv_id", "turn", F.concat("head", "body", F.lit(CLOSE + "\n")).alias("formatted"),
        F.when(F.col("learns"), F.length("head")).otherwise(0).alias("loss_start"),
        F.when(F.col("learns"), F.length("body")).otherwise(0).alias("loss_length"))


def transcript_digests(pieces: DataFrame) -> DataFrame:
    """Read transcripts back, one row per conversation.

    Columns: conv_id, n_turns, turns_sha256 (role, newline, text, newline of every
    turn), loss_chars and loss_sha256 (all text under the loss mask) and
    formatted_chars. A digest needs its conversation's turns in order, so each
    conversation streams through one task, a batch at a time.
    """
    mark = re.compile(f"{re.escape(OPEN)}(.*?){re.escape(SEP)}(.*){re.escape(CLOSE)}\n", re.DOTALL)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, done = None, None, []
        for batch in batches:
            for conv_id, _, formatted, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or conv_id != conv:
                    if state is not None:
                        done.append(closed(conv, state))
                    conv, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = map(unescaped, mark.fullmatch(formatted).groups())
                learnt = unescaped(formatted[start:start + length])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learnt)
                state[3].update(learnt.encode())
                state[4] += len(formatted)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if state is not None:
            yield pa.RecordBatch.from_pylist([closed(conv, state)], schema)

    def closed(conv_id: int | None, state: list) -> dict:
        turns, all_text, chars, learnt, formatted = state
        return {"conv_id": conv_id, "n_turns": turns, "turns_sha256": all_text.hexdigest(), "loss_chars": chars,
                "loss_sha256": learnt.hexdigest(), "formatted_chars": formatted}

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return (pieces.select("conv_id", "turn", "formatted", "loss_start", "loss_length").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn")
            .mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                              "formatted_chars long"))
