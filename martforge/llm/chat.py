"""Training text from chat logs: events are folded into final messages and rendered in one pass.

A log holds events, not messages: whole messages, streamed deltas, edits and
regenerations. Events are partitioned by conversation and sorted by message and
sequence, so a task folds and renders a conversation as a stream and holds one
message at a time, however long the conversation is.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
#: Characters after which rendered turns become a row of their own.
PART_CHARS = 1 << 20


def escape(text: str) -> str:
    """Text without control strings: each ``<|`` gets a backslash inside, and one that has backslashes gets one more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class Fold:
    """Final messages of events sorted by conversation, message and sequence.

    ``message`` opens a message, ``delta`` adds to its text, ``edit`` replaces
    its text, and ``regenerate`` also drops what followed the message until
    then: events of later messages with a smaller sequence number.
    """

    def __init__(self):
        self.key, self.role, self.pieces = None, None, []
        self.dropped_before = self.regenerated_at = -1

    def take(self, conversation, number, sequence: int | None, kind: str, role: str | None, text: str | None):
        """Add an event; return the message before it as (conversation, role, text) if that is complete, else None."""
        done = None
        if self.key != (conversation, number) or kind == "message":
            done = self.finish()
            if self.key is None or self.key[0] != conversation:
                self.regenerated_at = -1
            self.key, self.dropped_before = (conversation, number), self.regenerated_at
        sequence = -1 if sequence is None else sequence
        if sequence < self.dropped_before:
            return done
        if kind != "delta":
            self.pieces.clear()
        self.pieces.append(text or "")
        self.role = self.role if role is None else role
        if kind == "regenerate":
            self.regenerated_at = max(self.regenerated_at, sequence)
        return done

    def finish(self):
        """The open message, if there is one."""
        if not self.pieces:
            return None
        done = self.key[0], self.role or "", "".join(self.pieces)
        self.role, self.pieces = None, []
        return done


def render_conversations(events: DataFrame) -> DataFrame:
    """Conversations in a chat template, with the spans that a model should learn to write.

    ``events`` has ``conv_id``, ``message_no``, ``sequence``, ``kind``, ``role``
    and ``text``. Returns ``conv_id``, ``part``, ``text`` and ``loss``, spans of
    code points that cover the assistant's texts and nothing else. A long
    conversation is several parts, cut between turns. Null roles and texts are
    empty; a conversation id may be null; events that tie are taken by role and
    text. A conversation without final messages has no row.
    """
    id_type = events.schema["conv_id"].dataType.simpleString()
    ordered = events.select("conv_id", "message_no", "sequence", "kind", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "message_no", "sequence", "role", "text")

    def render(batches):
        fold, conversation, part, turns, spans, size, id_arrow = Fold(), None, 0, [], [], 0, pa.null()

        def row():
            return pa.record_batch([pa.array([conversation], id_arrow), pa.array([part], pa.int32()), pa.array(["".join(turns)], pa.string()),
                                    pa.array([spans], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                                   ["conv_id", "part", "text", "loss"])

        def messages():
            nonlocal id_arrow
            for batch in batches:
                id_arrow = batch.schema.types[0]
                for event in zip(*[c.to_pylist() for c in batch.columns]):
                    if done := fold.take(*event):
                        yield done
            if done := fold.finish():
                yield done

        for owner, role, text in messages():
            if turns and (owner != conversation or size >= PART_CHARS):
                yield row()
                part = part + 1 if owner == conversation else 0
                turns, spans, size = [], [], 0
            conversation = owner
            head, body = f"{START}{escape_role(role)}\n", escape(text)
            if role == "assistant":
                spans.append({"start": size + len(head), "end": size + len(head) + len(body)})
            turns.append(f"{head}{body}{END}\n")
            size += len(turns[-1])
        if turns:
            yield row()

    return ordered.mapInArrow(render, f"conv_id {id_type}, part int, text string, loss array<struct<start:int,end:int>>")


def summarize_rendered(rendered: DataFrame, in_order: bool = False) -> DataFrame:
    """Read rendered conversations back and return counts and SHA-256 digests of what they hold.

    ``turns_sha256`` covers role, line break, text and line break of every turn,
    ``loss_sha256`` the text under the loss spans, both as before escaping.
    ``in_order`` says that ``rendered`` comes straight from ``render_conversations``,
    which returns the parts of a conversation one after the other; parts that
    were stored in between are gathered and sorted again.
    """
    id_type = rendered.schema["conv_id"].dataType.simpleString()
    ordered = rendered if in_order else rendered.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches):
        def row():
            values = [conversation, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]
            types = [id_arrow, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.record_batch([pa.array([v], t) for v, t in zip(values, types)], names)

        turns = None
        for batch in batches:
            id_arrow = batch.schema.types[0]
            for owner, text, spans in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "text", "loss")]):
                if turns is None or owner != conversation:
                    if turns is not None:
                        yield row()
                    conversation, n_turns, loss_chars, chars = owner, 0, 0, 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                for turn in TURN.finditer(text):
                    turns.update(f"{unescape_role(turn[1])}\n{unescape(turn[2])}\n".encode())
                    n_turns += 1
                for span in spans:
                    learned = unescape(text[span["start"]:span["end"]])
                    loss.update(learned.encode())
                    loss_chars += len(learned)
                chars += len(text)
        if turns is not None:
            yield row()

    return ordered.mapInArrow(read, f"conv_id {id_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def message_events(conversations: DataFrame) -> DataFrame:
    """A log in which every row of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) is a whole message."""
    return conversations.select("conv_id", F.col("turn").alias("message_no"), F.lit(0).cast("bigint").alias("sequence"),
                                F.lit("message").alias("kind"), "role", "text")
