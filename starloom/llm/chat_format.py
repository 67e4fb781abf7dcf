"""Chat conversations as training texts, with a mask of what a model learns to say.

A turn is written as `### role: text</turn>` and a line break. Rendered turns
are read back by a deterministic parser. Where it does not recover the role
and text exactly, the strings that mislead it are escaped with a backslash,
more kinds of them each time, until it does. Most texts stay as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, ROLE_END, TURN_END = "### ", ": ", "</turn>"
#: What is escaped, kind by kind. With all of them, every text comes back as it was.
KINDS = ("### |</turn>", r"### |</turn>|\\", r"### |</turn>|\\|: ")
MARKS = re.compile(rf"\\(?:{KINDS[-1]})|{KINDS[-1]}")
LEARNT_ROLE = "assistant"


def _read_until(stops: tuple[str, ...], text: str, at: int) -> tuple[str, int]:
    """The text from `at` to the next unescaped stop, without escapes, and where the stop is."""
    parts = []
    for mark in MARKS.finditer(text, at):
        found = mark.group()
        if found[0] == "\\" and len(found) > 1:
            parts += text[at : mark.start()], found[1:]
            at = mark.end()
        elif found in stops:
            return "".join(parts) + text[at : mark.start()], mark.start()
    return "".join(parts) + text[at:], len(text)


def read_turns(text: str) -> Iterator[tuple[str | None, str, int, int]]:
    """Role, text, and where the text starts and ends, of every turn. What stands outside of turns has no role."""
    at = 0
    while at < len(text):
        if not text.startswith(TURN, at):
            content, end = _read_until((TURN,), text, at)
            yield None, content, at, end
            at = end
            continue
        role, end = _read_until((ROLE_END, TURN, TURN_END), text, at + len(TURN))
        start = min(end + len(ROLE_END), len(text))
        content, end = _read_until((TURN, TURN_END), text, start)
        yield role, content, start, end
        at = end + len(TURN_END) + 1 if text.startswith(TURN_END + "\n", end) else max(end, at + 1)


def render_turn(role: str, text: str) -> str:
    """The turn as `read_turns` recovers it, with as few kinds of escapes as that takes."""
    rendered = f"{TURN}{role}{ROLE_END}{text}{TURN_END}\n"
    for kind in KINDS:
        if [turn[:2] for turn in read_turns(rendered)] == [(role, text)]:
            break
        role_text, own_text = (re.sub(kind, r"\\\g<0>", value) for value in (role, text))
        rendered = f"{TURN}{role_text}{ROLE_END}{own_text}{TURN_END}\n"
    return rendered


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Per conversation: conv_id, formatted (all turns as one text) and loss (start and end of each text to learn).

    Rows are ordered by turn, equal turns by role and text, nulls first, and repeated
    rows are repeated turns. Null roles and texts count as empty. Rows without a
    conv_id form one conversation. A conversation becomes one row, so it must fit
    in one; texts may be as long as that allows. Other columns are ignored.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    found = conversations.select("conv_id", "turn", "role", "text").groupBy("conv_id").agg(turns.alias("turns"))
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, masks = [], []
            for turns in batch.column(1):
                rendered, mask, size = [], [], 0
                for turn in turns.as_py():
                    text = render_turn(turn["role"] or "", turn["text"] or "")
                    if turn["role"] == LEARNT_ROLE:
                        [(_, _, start, end)] = read_turns(text)
                        mask.append({"start": size + start, "end": size + end})
                    rendered.append(text)
                    size += len(text)
                texts.append("".join(rendered))
                masks.append(mask)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(masks, spans)], ["conv_id", "formatted", "loss"])

    key_type = conversations.schema["conv_id"].dataType.simpleString()
    return found.mapInArrow(render, f"conv_id {key_type}, formatted string, loss array<struct<start: long, end: long>>")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Formatted conversations read back: conv_id, turns (role and text), learnt (all text under the mask), formatted_chars."""
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learnt, sizes = [], [], []
            for text, mask in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                turns.append([{"role": role, "text": content} for role, content, _, _ in read_turns(text)])
                learnt.append("".join(_read_until((), text[span["start"] : span["end"]], 0)[0] for span in mask))
                sizes.append(len(text))
            columns = [batch.column(0), pa.array(turns, turn_type), pa.array(learnt, pa.string()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turns", "learnt", "formatted_chars"])

    key_type = formatted.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {key_type}, turns array<struct<role: string, text: string>>, learnt string, formatted_chars long"
    return formatted.select("conv_id", "formatted", "loss").mapInArrow(read, schema)
