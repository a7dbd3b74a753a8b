"""Conversations as training text, with the place of every turn and of what a model should learn.

The template is a black box: a function from turns to text. To find where each
turn went, growing prefixes of a conversation are rendered, and what one output
adds to the one before is the span of the last turn. A template that changes
earlier output when a turn is added is found by the same comparison. The text
within an assistant's span is located by rendering the turn with two stand-in
texts and looking at where the outputs differ.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import prepare

Turn = tuple[str, str]  # role, text
Template = Callable[[list[Turn]], str]

_ESCAPES = {"\\": "\\\\", "### ": "\\h", "</turn>": "\\e", ": ": "\\c"}
_MEANT = {made[1]: control for control, made in _ESCAPES.items()}
_CONTROL = re.compile("|".join(map(re.escape, _ESCAPES)))


def escape(text: str) -> str:
    """``text`` without any control string of the template; ``unescape`` gives it back."""
    return _CONTROL.sub(lambda m: _ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: _MEANT[m[1]], text, flags=re.S)


def turn_template(turns: list[Turn]) -> str:
    """``### role: text</turn>`` for each turn, with control strings in roles and texts escaped."""
    return "".join(f"### {escape(role)}: {escape(text)}</turn>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``turn_template`` was given."""
    parts = formatted.split("</turn>\n")[:-1]
    return [tuple(map(unescape, part.removeprefix("### ").split(": ", 1))) for part in parts]


def _first_difference(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def locate_turns(turns: list[Turn], template: Template, learned: str = "assistant"):
    """Render ``turns``: the text, each turn's span, the spans of learned texts, and the turn that rewrote history.

    The last is None for a template that only ever adds text. Otherwise no
    spans can be trusted and both lists are empty.
    """
    before, spans, loss = template([]), [], []
    for i, (role, text) in enumerate(turns):
        now = template(turns[:i + 1])
        if not now.startswith(before):
            return template(turns), [], [], i
        spans.append((len(before), len(now)))
        if role == learned:
            a, b = (template([*turns[:i], (role, stand_in)])[len(before):] for stand_in in "ab")
            head = _first_difference(a, b)
            tail = len(a) - head - 1
            loss.append((len(before) + head, len(now) - tail))
        before = now
    return before, spans, loss, None


def _format(batches, template: Template, learned: str):
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            rows = [locate_turns([(t["role"], t["text"]) for t in turns], template, learned)
                    for turns in part.column(1).to_pylist()]
            spans, loss = ([[{"start": a, "end": b} for a, b in row[i]] for row in rows] for i in (1, 2))
            yield pa.record_batch([part.column(0), pa.array([row[0] for row in rows], pa.string()),
                                   pa.array(spans, span), pa.array(loss, span), pa.array([row[3] for row in rows], pa.int32())],
                                  ["conv_id", "formatted", "turn_spans", "loss_spans", "rewritten_at"])


def format_conversations(turns: DataFrame, template: Template = turn_template, learned: str = "assistant") -> DataFrame:
    """One formatted text for each conversation of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by number, then role, then text; repeated rows stay. NULL
    roles and texts count as empty; rows without a conversation id form one
    conversation. Spans count code points. ``rewritten_at`` is NULL, or the
    first turn at which the template changed earlier output.
    """
    prepare(turns.sparkSession)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"))
    return gathered.mapInArrow(
        lambda b: _format(b, template, learned),
        "conv_id long, formatted string, turn_spans array<struct<start:long,end:long>>, "
        "loss_spans array<struct<start:long,end:long>>, rewritten_at int")


def _read(batches):
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        turns, learned = [], []
        for formatted, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            turns.append([{"role": role, "text": text} for role, text in read_turns(formatted)])
            learned.append("".join(unescape(formatted[s["start"]:s["end"]]) for s in spans))
        yield pa.record_batch([batch.column(0), pa.array(turns, turn), pa.array(learned, pa.string())],
                              ["conv_id", "turns", "learned"])


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The turns of texts made with ``turn_template``, and all text under their loss spans, unescaped."""
    prepare(formatted.sparkSession)
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        _read, "conv_id long, turns array<struct<role:string,text:string>>, learned string")
