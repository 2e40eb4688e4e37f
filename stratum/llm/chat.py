"""Conversations as marked-up training text, with the parts to learn from flagged.

A ``ChatTemplate`` declares the marks around a turn, the roles whose words are learned, and
which role may follow which. A finite-state machine walks through the turns of each
conversation, notes those that are out of order, and emits text segments with loss flags.
Marks that occur in a text or role are escaped, so the turns can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = None  # state before the first turn
ESCAPE = "\\"


def _escape(text: str, marks: tuple[str, ...]) -> str:
    """Put an escape sign before each place where a mark or an escape sign begins."""
    return re.sub(f"(?={'|'.join(re.escape(m) for m in (ESCAPE, *marks))})", lambda _: ESCAPE, text)


def _unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """A turn reads ``<opening>role<middle>text<closing>``. ``follows`` names the roles that
    may stand after each role, and at the ``START``; ``ends`` those that may come last."""

    opening: str = "### "
    middle: str = ":\n"
    closing: str = "</turn>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    ends: frozenset[str] = frozenset({"assistant"})
    follows: dict[str | None, frozenset[str]] = field(default_factory=lambda: {
        START: frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    })

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn in pieces, each with a flag that tells whether it is learned."""
        marks = self.opening.strip(), self.closing.strip()
        return [(self.opening + _escape(role, (*marks, self.middle)) + self.middle, False),
                (_escape(text, marks), role in self.learned), (self.closing, False)]

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """Role and text of each turn in a formatted text."""
        escaped = r"((?:\\.|[^\\])*?)"
        turn = re.compile(re.escape(self.opening) + escaped + re.escape(self.middle) + escaped + re.escape(self.closing), re.DOTALL)
        found, at = [], 0
        while at < len(formatted):
            match = turn.match(formatted, at)
            if not match:
                raise ValueError(f"no turn begins at character {at}")
            found.append((_unescape(match[1]), _unescape(match[2])))
            at = match.end()
        return found


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format all turns. One row per turn: ``conv_id``, ``place`` (from 0), ``role``,
    ``in_order``, ``may_end`` and ``segments``, an array of ``text`` and ``loss``.

    A conversation's formatted text is that of its segments, joined in order of place.
    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.
    Turns are taken by ``turn``, NULL last, then by role and text; repeated rows are turns of
    their own. A NULL text or role is empty, and rows without ``conv_id`` form one
    conversation. A turn whose role may not stand there is formatted too, with ``in_order``
    false; the order goes on from its role. ``may_end`` tells whether a conversation may end
    with the turn. A task holds a batch of turns at a time, however long a conversation is.
    """
    segment = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, place = None, START, 0
        for batch in batches:
            places, in_order, segments = [], [], []
            roles = batch.column(1).to_pylist()
            for conv_id, role, text in zip(batch.column(0).to_pylist(), roles, batch.column(2).to_pylist(), strict=True):
                if conv_id != conversation:
                    conversation, state, place = conv_id, START, 0
                places.append(place)
                in_order.append(role in template.follows.get(state, ()))
                segments.append([{"text": t, "loss": loss} for t, loss in template.segments(role, text)])
                state, place = role, place + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(places, pa.int64()), batch.column(1), pa.array(in_order, pa.bool_()),
                 pa.array([r in template.ends for r in roles], pa.bool_()), pa.array(segments, segment)],
                ["conv_id", "place", "role", "in_order", "may_end", "segments"])

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
    return rows.select("conv_id", "role", "text").mapInArrow(
        emit, "conv_id long, place long, role string, in_order boolean, may_end boolean, "
              "segments array<struct<text: string, loss: boolean>>")


def read_conversations(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted conversations back, and sum up each in one row.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text and newline for
    each turn), ``loss_chars`` and ``loss_sha256`` (of the text to learn, unescaped),
    ``formatted_chars``, and ``in_order``: all turns are, and the last may end a conversation.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the conversation that is being read

        def row(c: dict) -> dict:
            return c | {"turns_sha256": c["turns_sha256"].hexdigest(), "loss_sha256": c["loss_sha256"].hexdigest(),
                        "in_order": c["in_order"] and c["may_end"]}

        for batch in batches:
            done = []
            for conv_id, in_order, may_end, segments in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held is None or conv_id != held["conv_id"]:
                    if held:
                        done.append(row(held))
                    held = {"conv_id": conv_id, "n_turns": 0, "turns_sha256": sha256(), "loss_chars": 0, "loss_sha256": sha256(),
                            "formatted_chars": 0, "in_order": True}
                text = "".join(s["text"] for s in segments)
                for role, said in template.read(text):
                    held["turns_sha256"].update(f"{role}\n{said}\n".encode())
                    held["n_turns"] += 1
                learned = _unescape("".join(s["text"] for s in segments if s["loss"]))
                held["loss_sha256"].update(learned.encode())
                held["loss_chars"] += len(learned)
                held["formatted_chars"] += len(text)
                held["in_order"] &= in_order
                held["may_end"] = may_end
            yield pa.RecordBatch.from_pylist(done, schema=summary)
        if held:
            yield pa.RecordBatch.from_pylist([row(held)], schema=summary)

    summary = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                         ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("in_order", pa.bool_())])
    rows = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return rows.select("conv_id", "in_order", "may_end", "segments").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
              "in_order boolean")
