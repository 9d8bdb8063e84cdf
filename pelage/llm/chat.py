"""Chat training windows within a token budget.

A conversation's turns are cut into windows at turn boundaries: prefix sums of
turn tokens, marks included, give the longest span that fits. Every later window
starts with the system turn and as much recent history as its share of the budget
allows.
Repeated turns are context only, so each assistant turn is a target once.
Rows stream through sorted partitions; a task holds one window at a time,
however long the conversation.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pelage.session import ship_library

WINDOW_TOKENS = 2048
HISTORY_TOKENS = 512

#: The marks around a turn's text, by role. Other roles name themselves.
MARKS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"), "system": ("<<SYS>>", "<</SYS>>")}
OTHER = ("[ROLE]", "[AS]", "[/ROLE]")

_CONTROL = "|".join(re.escape(x[1:]) for x in sorted({m for p in (*MARKS.values(), OTHER) for m in p}))
_PLAIN = re.compile(rf"([\[<])(\\*)(?={_CONTROL})")
_ESCAPED = re.compile(rf"([\[<])\\(\\*)(?={_CONTROL})")
_TURN = re.compile("|".join(
    [rf"{re.escape(a)}(?P<{role}>.*?){re.escape(b)}" for role, (a, b) in MARKS.items()]
    + [rf"{re.escape(OTHER[0])}(?P<role>.*?){re.escape(OTHER[1])}(?P<other>.*?){re.escape(OTHER[2])}"]), re.S)

WINDOWS = ("conv_id {id}, window int, text string, repeated int, tokens long, "
           "targets array<struct<start: int, stop: int>>")


class Turn(NamedTuple):
    role: str
    text: str
    tokens: int = 0


def escape(text: str) -> str:
    """Mark control strings inside a text with a backslash, so none is left."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def format_turns(turns: list[Turn], repeated: int = 0) -> tuple[str, list[dict]]:
    """The formatted turns and where the targets are: new assistant texts."""
    parts, targets, at = [], [], 0
    for i, turn in enumerate(turns):
        before, after = MARKS.get(turn.role) or (OTHER[0] + escape(turn.role) + OTHER[1], OTHER[2])
        text = escape(turn.text)
        at += len(before)
        if turn.role == "assistant" and i >= repeated:
            targets.append({"start": at, "stop": at + len(text)})
        at += len(text) + len(after)
        parts += before, text, after
    return "".join(parts), targets


def read_turns(text: str) -> list[Turn]:
    """The turns that ``format_turns`` wrote."""
    out = []
    for m in _TURN.finditer(text):
        role = unescape(m["role"]) if m["other"] is not None else m.lastgroup
        out.append(Turn(role, unescape(m["other"] if m["other"] is not None else m[role])))
    return out


def windows(turns: Iterator[Turn], budget: int = WINDOW_TOKENS,
            history: int = HISTORY_TOKENS) -> Iterator[tuple[list[Turn], int]]:
    """Windows of a conversation and how many of their turns are repeated.

    The system turn is left out only of a window whose first new turn fits without
    it but not beside it.
    """
    system, context, new, room = [], [], [], budget
    for i, turn in enumerate(turns):
        if new and turn.tokens > room:
            yield context + new, len(context)
            if not system and not context and new[0].role == "system":
                system = new[:1]
            recent = [t for t in context + new if not system or t is not system[0]]
            held = sum(t.tokens for t in system)
            first = [] if turn.tokens <= budget < turn.tokens + held else system
            room = budget - sum(t.tokens for t in first)
            limit = min(history, room - turn.tokens)
            sums = accumulate(t.tokens for t in reversed(recent))
            kept = sum(1 for s in sums if s <= limit)
            context, new = first + recent[len(recent) - kept:], []
            room = budget - sum(t.tokens for t in context)
        new.append(turn)
        room -= turn.tokens
    if new:
        yield context + new, len(context)


def _counter(tokenizer_file: str):
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda texts: [len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def _rows(batches: Iterator[pa.RecordBatch], count) -> Iterator[tuple]:
    for batch in batches:
        conv, role, text = (batch.column(i).to_pylist() for i in range(3))
        for i in range(0, len(conv), 256):
            turns = [Turn(r or "", t or "") for r, t in zip(role[i:i + 256], text[i:i + 256])]
            sizes = count([format_turns([turn])[0] for turn in turns])
            for c, turn, n in zip(conv[i:i + 256], turns, sizes):
                yield c, turn._replace(tokens=n)


def format_conversations(turns: DataFrame, tokenizer_file: str, budget: int = WINDOW_TOKENS,
                         history: int = HISTORY_TOKENS, conv_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Formatted training windows, one row each, in order within a partition.

    Columns: ``conv_id``, ``window`` from 0, ``text``, ``repeated`` (how many
    leading turns an earlier window has), ``tokens`` (of its turns as they are written,
    with marks and escapes) and ``targets`` (character ranges the loss covers).
    A turn is never cut: one larger than ``budget``
    makes a window beyond it. Null roles and texts are empty, and a null
    ``conv_id`` is a conversation of its own. Rows are ordered by turn, then role
    and text; repeated rows are repeated turns. Other columns are not read, and an empty
    table gives no windows.
    """
    ship_library(turns.sparkSession)
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(role_col).alias("role"),
                        F.col(text_col).alias("text"), F.col(turn_col).alias("turn"))
    kind = rows.schema["conv_id"].dataType
    from pyspark.sql.pandas.types import to_arrow_type
    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("window", pa.int32()), ("text", pa.string()),
                        ("repeated", pa.int32()), ("tokens", pa.int64()),
                        ("targets", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv, own in groupby(_rows(parts, _counter(tokenizer_file)), key=lambda r: r[0]):
            for i, (found, repeated) in enumerate(windows((t for _, t in own), budget, history)):
                text, targets = format_turns(found, repeated)
                out.append({"conv_id": conv, "window": i, "text": text, "repeated": repeated,
                            "tokens": sum(t.tokens for t in found), "targets": targets})
                if len(out) == 256:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out = []
        yield pa.RecordBatch.from_pylist(out, schema)

    order = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return order.mapInArrow(batches, WINDOWS.format(id=kind.simpleString()))
