"""Chat formatting: fold a log of chat events into final messages and render them as training text.

The log holds one event per row: conv_id, seq, kind, message, role and text.  ``message`` is the place
of the message in its conversation.  Kinds are

- ``start``: begin the message anew with this role and text, which also regenerates an older version,
- ``delta``: append the text to the message,
- ``edit``: replace the message's text,
- ``delete``: take the message out.

The log is partitioned by conversation and sorted by seq, so only one conversation's messages
are in memory at a time.  Null roles and texts are empty; events of unknown kind change nothing; a
delta or edit of a message that has not started starts it.  Events with equal seq apply by message,
kind (start, delta, edit, delete) and text.  A conversation without messages gives an empty row.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Control strings of common chat templates.  None of them may appear unescaped inside a text.
CONTROLS = (START, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
KINDS = ("start", "delta", "edit", "delete")
TRAINED_ROLE = "assistant"

_TAILS = "|".join(re.escape(c[1:]) for c in CONTROLS)
_PLAIN = re.compile(rf"([<\[])(?=\\*(?:{_TAILS}))")
_ESCAPED = re.compile(rf"([<\[])\\(?=\\*(?:{_TAILS}))")
_TURN = re.compile(rf"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL)

DIGESTS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
SCHEMA = "conv_id long, formatted string, spans array<struct<start: int, end: int>>"


class Message(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    """Break each control string with one more backslash after its first character."""
    return _PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(messages: list[Message]) -> tuple[str, list[tuple[int, int]]]:
    """The training text, and the character ranges in it that the model learns to write."""
    parts, spans, at = [], [], 0
    for role, text in messages:
        head = START + escape(role).replace("\\", "\\\\").replace("\n", "\\n") + "\n"
        body = escape(text)
        if role == TRAINED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def parse(formatted: str) -> list[Message]:
    """The messages of a rendered text."""
    turn = lambda m: Message(unescape(re.sub(r"\\(.)", lambda c: "\n" if c[1] == "n" else c[1], m[1])), unescape(m[2]))
    return [turn(m) for m in _TURN.finditer(formatted)]


def fold(messages: dict[int, list], kind: str, message: int, role: str, text: str) -> None:
    """Apply one event to the messages so far; each is its role and the pieces of its text."""
    if kind == "delete":
        messages.pop(message, None)
    elif kind == "start":
        messages[message] = [role, [text]]
    elif kind in KINDS:
        own = messages.setdefault(message, [role, []])
        own[1] = [text] if kind == "edit" else own[1]
        if kind == "delta":
            own[1].append(text)


def format_chats(events: DataFrame) -> DataFrame:
    """conv_id, formatted text and the spans under the loss mask, one row per conversation."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, messages, done = None, None, []

        def close() -> None:
            if messages is not None:
                final = [Message(role, "".join(texts)) for _, (role, texts) in sorted(messages.items())]
                text, spans = render(final)
                done.append({"conv_id": current, "formatted": text, "spans": [{"start": a, "end": b} for a, b in spans]})

        for batch in batches:
            for conv_id, kind, message, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if messages is None or conv_id != current:
                    close()
                    current, messages = conv_id, {}
                fold(messages, kind, -1 if message is None else message, role or "", text or "")
            if done:
                yield _rows(done)
                done = []
        close()
        if done:
            yield _rows(done)

    kind = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    log = events.select(F.col("conv_id").cast("long").alias("conv_id"), "kind", F.col("message").cast("long").alias("message"), "role", "text", "seq")
    log = log.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "message", kind, "role", "text")
    return log.select("conv_id", "kind", "message", "role", "text").mapInArrow(run, SCHEMA)


def _rows(rows: list[dict]) -> pa.RecordBatch:
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.RecordBatch.from_pylist(rows, pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("spans", spans)]))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Read rendered chats back: turns, trained text and their digests, to compare them with their source."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                turns = parse(text)
                trained = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                digest = hashlib.sha256("".join(f"{t.role}\n{t.text}\n" for t in turns).encode()).hexdigest()
                rows.append((conv_id, len(turns), digest, len(trained), hashlib.sha256(trained.encode()).hexdigest(), len(text)))
            columns = list(zip(*rows)) or [()] * 6
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], DIGESTS)

    return formatted.select("conv_id", "formatted", "spans").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

