"""Chat turns as training text that a deterministic parser reads back exactly.

Grammar: a user turn is ``[INST] text [/INST]``, an assistant turn ``<s> text </s>``, a system
turn ``<<SYS>> text <</SYS>>`` and any other role ``[ROLE name] text [/ROLE]``.  Every turn is
parsed again right after it is written.  If the parser doesn't return the source turn, control
strings inside the text get a backslash in front (one more than they had) and the turn is
parsed once more, so only conflicting texts are changed and all of them can be restored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Opening and closing control strings by role.
TURNS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"), "system": ("<<SYS>>", "<</SYS>>")}
OTHER = ("[ROLE", "[/ROLE]")
CONTROL = "|".join(re.escape(mark) for marks in (*TURNS.values(), OTHER) for mark in marks)
MARKED = re.compile(rf"(\\*)({CONTROL})")
OPENING = re.compile(r"(\[INST\]|<s>|<<SYS>>|\[ROLE ([^\]]*)\]) ")
ROLES = {marks[0]: (role, marks[1]) for role, marks in TURNS.items()}

FORMATTED = "conv_id long, position long, formatted string, loss_start long, loss_end long"
READ_BACK = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")


def escape(text: str) -> str:
    """``text`` with one more backslash before each control string."""
    return MARKED.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return MARKED.sub(lambda m: m[1][1:] + m[2], text)


def render(role: str, text: str) -> str:
    opening, closing = TURNS.get(role) or (f"{OTHER[0]} {quote(role, safe='')}]", OTHER[1])
    return f"{opening} {text} {closing}"


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation; ValueError if it isn't one."""
    turns, at = [], 0
    while at < len(formatted):
        opening = OPENING.match(formatted, at)
        if not opening:
            raise ValueError(f"no turn begins at character {at}")
        role, closing = ROLES.get(opening[1]) or (unquote(opening[2]), OTHER[1])
        end = next((m for m in MARKED.finditer(formatted, opening.end()) if not m[1]), None)
        if not end or end[2] != closing or end.start() <= opening.end() or formatted[end.start() - 1] != " ":
            raise ValueError(f"the turn at character {at} isn't closed")
        turns.append((role, unescape(formatted[opening.end():end.start() - 1])))
        at = end.end()
    return turns


def format_turn(role: str, text: str) -> str:
    """The turn as text that parses back to exactly this role and text."""
    for content in (text, escape(text)):
        formatted = render(role, content)
        try:
            if parse(formatted) == [(role, text)]:
                return formatted
        except ValueError:
            continue
    raise ValueError("the turn can't be restored from its formatted text")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted row per turn; a conversation's rows joined in order of ``position`` are its text.

    ``turns`` has conv_id, turn, role and text.  Null text and null role count as empty, turns
    sort nulls first, and equal turn numbers sort by role and text, so repeated rows all stay.
    ``loss_start`` and ``loss_end`` span the characters of ``formatted`` that a model learns to
    write: the texts of assistant turns (an empty span at 0 for others).
    """
    def rows(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position = object(), 0
        for batch in stream:
            out = []
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                current, position = conv, position + 1 if conv == current else 0
                formatted = format_turn(role, text)
                opening, closing = TURNS["assistant"]
                span = (len(opening) + 1, len(formatted) - len(closing) - 1) if role == "assistant" else (0, 0)
                out.append((conv, position, formatted, *span))
            yield _batch(out, FORMATTED)

    ordered = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(rows, FORMATTED)


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its formatted text says: turns, their digest and the loss digest.

    Turns stream through sorted partitions, so a conversation of any length needs the memory
    of one turn.
    """
    def conversations(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def row():
            n, digest, chars, loss, length = state
            return current, n, digest.hexdigest(), chars, loss.hexdigest(), length

        for batch in stream:
            out = []
            for conv, text, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or conv != current:
                    if state:
                        out.append(row())
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, content in parse(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{content}\n".encode())
                learned = unescape(text[start:end])
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(text)
            yield _batch(out, READ_BACK)
        if state:
            yield _batch([row()], READ_BACK)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(conversations, READ_BACK)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(column.split() for column in schema.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(columns, kinds, strict=True)], list(names))
