"""Chat formatting with typed content parts and a loss mask.

A turn's content is a text or a JSON list of typed parts (text, image, audio,
document). A visitor flattens the parts, in order, into text with
placeholders, and notes each attachment with the tokens that it expands to.
Every turn then becomes one segment of the training text. Control strings
inside a text are escaped, so that no text can end its own turn, and a reader
gets back exactly what went in.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "### ", ": ", "</turn>\n"
"""A turn reads ``### role: content</turn>`` and a newline."""
_CONTROL = re.compile(r"\\|#(?=##)|<(?=/turn>|\|)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ((?:[^\\:]++|\\.)*+): ((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)
AUDIO_TOKENS_PER_SECOND = 25
PATCH_PIXELS = 28
DOCUMENT_PAGE_TOKENS = 1500


class Attachment(NamedTuple):
    """What a placeholder stands for and how many tokens take its place."""

    kind: str
    ref: str
    tokens: int


class PartVisitor:
    """Flattens typed parts into a text with placeholders, one ``visit_<type>`` method per type.

    A placeholder reads ``<|image 0|>``: the kind, and the attachment's place in
    ``attachments``. Parts of an unknown type raise ValueError.
    """

    def __init__(self) -> None:
        self.attachments: list[Attachment] = []

    def flatten(self, parts: list[dict[str, Any]]) -> str:
        return "".join(self.visit(part) for part in parts)

    def visit(self, part: dict[str, Any]) -> str:
        visit = getattr(self, f"visit_{part.get('type')}", None)
        if visit is None:
            raise ValueError(f"unknown content part: {part.get('type')}")
        return visit(part)

    def visit_text(self, part: dict[str, Any]) -> str:
        return escape_text(part.get("text") or "")

    def visit_image(self, part: dict[str, Any]) -> str:
        across, down = (-(-int(part.get(k) or PATCH_PIXELS) // PATCH_PIXELS) for k in ("width", "height"))
        return self._place("image", part, across * down)

    def visit_audio(self, part: dict[str, Any]) -> str:
        return self._place("audio", part, math.ceil(float(part.get("seconds") or 0) * AUDIO_TOKENS_PER_SECOND))

    def visit_document(self, part: dict[str, Any]) -> str:
        return self._place("document", part, int(part.get("pages") or 1) * DOCUMENT_PAGE_TOKENS)

    def _place(self, kind: str, part: dict[str, Any], tokens: int) -> str:
        self.attachments.append(Attachment(kind, str(part.get("ref") or ""), tokens))
        return f"<|{kind} {len(self.attachments) - 1}|>"


def escape_text(text: str) -> str:
    """``text`` with a backslash before every backslash and every character that begins a control string."""
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape_text(text: str) -> str:
    """What ``escape_text`` was given."""
    return _ESCAPED.sub(r"\1", text) if "\\" in text else text


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a formatted text; placeholders stay as they are. Raises ValueError if
    anything else stands between or after the turns."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if turn is None:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape_text(turn[1]), unescape_text(turn[2])))
        at = turn.end()
    return turns


def _formatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))
    for batch in batches:
        segments, masks, attachments = [], [], []
        for role, text, parts in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4))):
            visitor = PartVisitor()
            content = visitor.flatten([{"type": "text", "text": text}] if parts is None else json.loads(parts))
            head = OPEN + escape_text(role or "").replace(":", "\\:") + CLOSE
            segments.append(head + content + END)
            masks.append((len(head), len(head) + len(content)) if role == "assistant" else (0, 0))
            attachments.append([a._asdict() for a in visitor.attachments])
        starts, ends = zip(*masks) if masks else ((), ())
        columns = [pa.array(segments, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(attachments, kind)]
        names = ["conv_id", "turn", "segment", "loss_start", "loss_end", "attachments"]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=names)


def format_turns(turns: DataFrame, parts_col: str | None = None) -> DataFrame:
    """Each turn as a segment of its conversation's training text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``parts_col``
    names a column with a JSON list of typed parts, which replaces the text
    where it is not null. Returns ``conv_id``, ``turn``, ``segment``,
    ``loss_start`` and ``loss_end`` (the characters of the segment that count
    for the loss: an assistant's content, else none) and ``attachments``
    (``kind``, ``ref`` and expanded ``tokens``, by placeholder number).
    Segments in the order of ``turn`` make up the conversation. A null text or
    role is an empty one. Repeated rows stay; other columns are ignored.
    """
    parts = F.col(parts_col).cast("string") if parts_col else F.lit(None).cast("string")
    source = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text", parts.alias("parts"))
    return source.mapInArrow(
        _formatter,
        "conv_id long, turn long, segment string, loss_start long, loss_end long, attachments array<struct<kind:string,ref:string,tokens:long>>",
    )


def _summarizer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from segments in order, held one at a time."""
    done: list[tuple] = []
    current: list | None = None

    def finish() -> None:
        if current:
            done.append((current[0], current[1], current[2].hexdigest(), current[3], current[4].hexdigest(), current[5]))

    def flush() -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * len(_SUMMARY)
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _SUMMARY.values())], names=list(_SUMMARY))

    for batch in batches:
        for conv, segment, start, end in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or current[0] != conv:
                finish()
                current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in read_turns(segment):
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
            learned = unescape_text(segment[start:end])
            current[3] += len(learned)
            current[4].update(learned.encode())
            current[5] += len(segment)
        yield flush()
    finish()
    yield flush()


_SUMMARY = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}


def read_back(segments: DataFrame) -> DataFrame:
    """What each formatted conversation says when it is parsed again.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text
    and newline of each turn), ``loss_chars`` and ``loss_sha256`` (of the text
    under the loss mask) and ``formatted_chars``. Turns of equal number follow
    by their segments. A conversation streams through one task and is never
    held as a whole, however long it is.
    """
    ordered = segments.select("conv_id", "turn", "segment", "loss_start", "loss_end").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "segment")
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return ordered.select("conv_id", "segment", "loss_start", "loss_end").mapInArrow(_summarizer, schema)
