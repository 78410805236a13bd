"""Chat formatting: conversations as training texts that fit a token budget.

The turns of a conversation are packed in order into windows. Prefix sums of the turns' tokens
say where a window is full; it always ends with a whole turn. A later window repeats the system
turn and as many of the last turns as the history allows. Each assistant turn is a target in
the window where it is new, and masked wherever it is repeated.

A window's text holds each turn as ``<turn ROLE>TEXT</turn>`` and a line break. Strings like
these inside roles and texts are escaped with a backslash, so the turns can be read back exactly.
Tokens are counted on turns as they are formatted. No token reaches from one turn into the next, so the
turns' counts add up to that of the window's whole text.

Rows are sorted by conversation and streamed, so a task holds one window at a time, however long
the conversation is.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.bpe import SPLIT_PATTERN, codec

#: Tokens that a window may hold, unless a single turn (with the system turn) has more.
WINDOW_TOKENS = 2048
#: Tokens of earlier turns that a later window may repeat.
HISTORY_TOKENS = 512

WINDOW_COLUMNS = "window long, text string, repeated_turns int, n_tokens long, loss array<struct<start:int,end:int>>"
_TURN = re.compile(r"<turn ((?:[^\\>]|\\.)*)>(.*?)</turn>\n", re.S)
_ESCAPED = re.compile(r"\\(.)", re.S)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<turn ", "<\\turn ").replace("</turn>", "<\\/turn>")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, int]:
    """A formatted turn, and where in it the text begins."""
    head = f"<turn {escape(role).replace('>', chr(92) + '>')}>"
    return f"{head}{escape(text)}</turn>\n", len(head)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a window's text."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


class WindowPacker:
    """Packs the turns of one conversation; each turn is ``(role, text, tokens)``.

    ``tokens`` counts the formatted turn, so that turns without text fill a window too.
    """

    def __init__(self, window_tokens: int, history_tokens: int):
        self.budget, self.history = window_tokens, history_tokens
        self.turns: list[tuple[str, str, int]] = []
        self.repeated, self.number = 0, 0
        self.system: list[tuple[str, str, int]] = []

    def add(self, turn: tuple[str, str, int]) -> Iterator[tuple]:
        """Take the next turn; gives the window that it closes, if it does."""
        if not self.number and not self.turns and turn[0] == "system":
            self.system = [turn]
        if len(self.turns) > self.repeated and sum(t[2] for t in self.turns) + turn[2] > self.budget:
            yield self.close()
            past = self.turns[len(self.system) if self.turns[: len(self.system)] == self.system else 0 :]
            sums = [0]
            for _, _, tokens in past:
                sums.append(sums[-1] + tokens)
            room = min(self.history, self.budget - turn[2] - sum(t[2] for t in self.system))
            self.turns = self.system + past[bisect_left(sums, sums[-1] - max(room, 0)) :]
            self.repeated, self.number = len(self.turns), self.number + 1
        self.turns.append(turn)

    def close(self) -> tuple:
        """The present window as a row of :data:`WINDOW_COLUMNS`."""
        parts, loss, at = [], [], 0
        for i, (role, text, _) in enumerate(self.turns):
            part, start = format_turn(role, text)
            if role == "assistant" and i >= self.repeated:
                loss.append({"start": at + start, "end": at + len(part) - len("</turn>\n")})
            parts.append(part)
            at += len(part)
        return self.number, "".join(parts), self.repeated, sum(t[2] for t in self.turns), loss


def _by_conversation(df: DataFrame, conv_id: str, *order: str) -> DataFrame:
    return df.repartition(F.col(conv_id)).sortWithinPartitions(conv_id, *order)


def format_conversations(
    turns: DataFrame,
    rank_path: str,
    window_tokens: int = WINDOW_TOKENS,
    history_tokens: int = HISTORY_TOKENS,
) -> DataFrame:
    """Windows of all conversations: ``conv_id`` and :data:`WINDOW_COLUMNS`.

    ``turns`` has conv_id, turn, role and text; other columns are left out. Turns go by number,
    then role and text; repeated rows are turns of their own. A null role or text counts as
    empty, a null turn comes first, and rows without a conv_id are one conversation. ``loss``
    lists the targets as code points of ``text``, end exclusive. ``n_tokens`` is the number of tokens of
    ``text`` by the vocabulary in ``rank_path``.
    """
    rank_file = Path(rank_path).read_bytes()
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {WINDOW_COLUMNS}"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec(rank_file, SPLIT_PATTERN)
        packer, key, rows, size = None, None, [], 0
        for batch in batches:
            for conv, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if packer is None or conv != key:
                    if packer is not None:
                        rows.append((key, *packer.close()))
                    packer, key = WindowPacker(window_tokens, history_tokens), conv
                role, text = role or "", text or ""
                tokens = len(encoder.encode(format_turn(role, text)[0]))
                rows.extend((key, *window) for window in packer.add((role, text, tokens)))
                size += len(text)
                if size > 4_000_000 and rows:
                    yield _window_batch(rows, batch.schema.field(0).type)
                    rows, size = [], 0
        if packer is not None:
            rows.append((key, *packer.close()))
            yield _window_batch(rows, batch.schema.field(0).type)

    return _by_conversation(turns.select("conv_id", "turn", "role", "text"), "conv_id", "turn", "role", "text").select(
        "conv_id", "role", "text"
    ).mapInArrow(pack, schema)


def _window_batch(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    kinds = [key_type, pa.int64(), pa.string(), pa.int32(), pa.int64(), spans]
    names = ["conv_id", "window", "text", "repeated_turns", "n_tokens", "loss"]
    return pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(zip(*rows), kinds)], names=names)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read conversations back from their windows, and give size and digest of each.

    ``turns_sha256`` covers role, line break, text and line break of every turn, ``loss_sha256``
    the unescaped texts of all targets. A digest needs a conversation's turns in order, so one
    task streams through each conversation; it holds one window at a time.
    """
    schema = (
        f"conv_id {windows.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long"
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in schema.split(", ")]
        key, state, first, batch = None, None, True, None

        def row() -> pa.RecordBatch:
            turns, turns_hash, chars, loss_hash, formatted = state
            values = (key, turns, turns_hash.hexdigest(), chars, loss_hash.hexdigest(), formatted)
            kinds = (batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=names)

        for batch in batches:
            for conv, text, repeated, loss in zip(*(column.to_pylist() for column in batch.columns)):
                if first or conv != key:
                    if not first:
                        yield row()
                    key, state, first = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0], False
                for role, body in parse_turns(text)[repeated:]:
                    state[0] += 1
                    state[1].update(f"{role}\n{body}\n".encode())
                for span in loss:
                    target = unescape(text[span["start"] : span["end"]])
                    state[2] += len(target)
                    state[3].update(target.encode())
                state[4] += len(text)
        if not first:
            yield row()

    return _by_conversation(windows, "conv_id", "window").select("conv_id", "text", "repeated_turns", "loss").mapInArrow(digest, schema)
