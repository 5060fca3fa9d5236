"""Conversations as training text that can be read back without loss.

A turn is written as ``### Assistant: text</turn>`` and a line break.  Texts may hold
such control strings themselves.  Every turn is therefore read back right after it
is written; where the reader finds anything but the turn that went in, the text is
written again with its control strings escaped by backslashes.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Roles that are written as a plain word; any other role is written as a JSON string.
ROLES = ("system", "user", "assistant", "tool")
END = "</turn>"

_NAMES = "|".join(role.capitalize() for role in ROLES)
_HEADER = re.compile(rf'### (?:({_NAMES})|("(?:[^"\\]|\\.)*")): ')
_CONTROL = re.compile(rf'### (?:(?:{_NAMES}): |")|{END}')
# both start at the first of several backslashes only, so that long runs of them take no longer than other text
_BEFORE_CONTROL = re.compile(rf"(?<!\\)(?:(\\*)({_CONTROL.pattern})|(\\+)\Z)")
_ESCAPES = re.compile(rf"(?<!\\)(\\+)({_CONTROL.pattern}|\Z)")


def escape(text: str) -> str:
    """``text`` with a backslash before each control string.

    Backslashes that already stand there, or at the end of the text, are doubled.
    """
    return _BEFORE_CONTROL.sub(lambda m: m[3] * 2 if m[3] else f"{m[1] * 2}\\{m[2]}", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPES.sub(lambda m: "\\" * (len(m[1]) // 2) + m[2], text)


def write_turn(role: str, text: str) -> str:
    """One turn, escaped only if it can't be read back as it is."""
    name = role.capitalize() if role in ROLES else json.dumps(role)
    for body in (text, escape(text)):
        written = f"### {name}: {body}{END}\n"
        if [turn[:2] for turn in read_turns(written)] == [(role, text)]:
            return written
    raise ValueError(f"a turn of {role!r} can't be read back")


def read_turns(text: str) -> list[tuple[str, str, int, int]]:
    """Role and text of each turn, and where the text stands between its control strings.

    A turn ends at the first control string without a backslash of its own, even if
    that isn't the end mark.  Reading stops where no turn starts.
    """
    turns, place = [], 0
    while header := _HEADER.match(text, place):
        role = header[1].lower() if header[1] else json.loads(header[2])
        start = end = header.end()
        place = len(text)
        for control in _CONTROL.finditer(text, start):
            end = first = control.start()
            while first > start and text[first - 1] == "\\":
                first -= 1
            if (end - first) % 2 == 0:
                place = control.end() + 1 if control[0] == END else end
                break
        else:
            end = len(text)
        turns.append((role, unescape(text[start:end]), start, end))
    return turns


def format_conversations(conversations: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One training text for each ``conv_id`` of a table with a row for each turn.

    Returns ``conv_id``, ``text`` and ``loss_spans``: where the texts of the role
    ``learn_from`` start and end in ``text``, in code points.  Turns stand in the order
    of ``turn`` (null first; ties by role and text); repeated rows are repeated turns.
    A null role or text counts as empty.  Rows without conv_id form one conversation.
    A conversation becomes one value and so has to fit into memory.
    """
    def write(conversation: pd.Series) -> pd.DataFrame:
        texts, spans = [], []
        for turns in conversation:
            text = "".join(write_turn(turn["role"], turn["text"]) for turn in turns)
            texts.append(text)
            spans.append([{"start": a, "end": b} for role, _, a, b in read_turns(text) if role == learn_from])
        return pd.DataFrame({"text": texts, "loss_spans": spans})

    write_all = F.pandas_udf(write, "text string, loss_spans array<struct<start:long,end:long>>")
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", write_all("turns").alias("written")).select("conv_id", "written.*"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The turns in the texts of :func:`format_conversations`.

    Adds ``turns`` (role and text of each) and ``learned`` (the texts that the loss
    spans cut out, with escapes undone).
    """
    def read(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in batches:
            yield pd.DataFrame({
                "turns": [[{"role": turn[0], "text": turn[1]} for turn in read_turns(text)] for text in texts],
                "learned": [[unescape(text[s["start"]:s["end"]]) for s in own]
                            for text, own in zip(texts, spans, strict=True)]})

    read_all = F.pandas_udf(read, "turns array<struct<role:string,text:string>>, learned array<string>")
    return formatted.withColumn("found", read_all("text", "loss_spans")).select(
        *formatted.columns, "found.turns", "found.learned")
