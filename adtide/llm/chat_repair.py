"""Repair of the turn structure of conversations, with the cheapest edits.

A sound conversation is empty, or alternates user and assistant turns, both starting with a user turn and ending with an
assistant turn; one system turn may come first.  Roles are told apart by their first letter.  A row is faulty if it is

* ``blank``: the text holds nothing but white space,
* ``duplicate``: an earlier row of the conversation has the same role and text,
* ``truncated``: the last character that is not white space ends no sentence;

the first that holds counts.  The edits are ``K`` (keep a row), ``R`` (make it a user or assistant turn), ``D`` (delete it; blank
and duplicate rows must go) and ``I`` (insert an empty user or assistant turn).  Of all cheapest ways the one whose letters come first is taken.

The edits of a conversation are found by dynamic programming over its rows, from the last to the first: the cost to
finish from each of four states.  These costs are stored only at every square root of n rows.  The walk forward then recomputes
one block of them at a time, so a conversation of n turns needs n letters and some square root of n cost vectors in memory; texts stream by.

Rows are taken by turn, then role and text; null turns come first.  A null role or text counts as one space.  An empty table has
no edits.  Conversations with a null id are repaired as one.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
DELETE, INSERT, KEEP, REROLE = EDITS = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
#: Neighbouring roles of a sound conversation.
SOUND = ("su", "ua", "au")

#: A row's code: the first letter of its role, in upper case if the text is truncated, or this if it must go.
GONE = "-"

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The state that an inserted turn, or one with a new role, leads to.
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None)}
ROLE = {USER: "user", ASSISTANT: "assistant"}

Costs = tuple[float, float, float, float]


def with_inserts(costs: Costs) -> Costs:
    """Costs when turns may be inserted first; more than two in a row never pay."""
    once = [COST[INSERT] + costs[n] for n in NEXT]
    return tuple(min(c, once[s], COST[INSERT] + once[NEXT[s]]) for s, c in enumerate(costs))


FINISHED = with_inserts((0, inf, inf, 0))


def choices(code: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Each edit of a row in a state, with its cost and the state it leads to."""
    yield DELETE, COST[DELETE], state
    if code != GONE:
        extra = TRUNCATED_COST if code.isupper() else 0
        kept = KEPT.get(code.lower(), (None,) * 4)[state]
        if kept is not None:
            yield KEEP, COST[KEEP] + extra, kept
        yield REROLE, COST[REROLE] + extra, NEXT[state]


CHOICES = {code: [list(choices(code, state)) for state in range(4)] for code in "suaxSUAX" + GONE}


def before(code: str, after: Costs) -> Costs:
    """Costs to finish from before a row, given those from after it."""
    return with_inserts(tuple(min(cost + after[to] for _, cost, to in own) for own in CHOICES[code]))


def cheapest_edits(codes: str) -> Iterator[tuple[str, int]]:
    """The edits of a conversation, each with the state that it leads to."""
    size = isqrt(len(codes)) + 1
    starts = range(0, len(codes), size)
    saved, costs = {}, FINISHED
    for start in reversed(starts):
        saved[start] = costs
        for code in reversed(codes[start:start + size]):
            costs = before(code, costs)
    state = EMPTY
    for start in starts:
        block = codes[start:start + size]
        vectors = [saved.pop(start)]
        for code in reversed(block):
            vectors.append(before(code, vectors[-1]))
        for code in block:
            costs = vectors.pop()
            edit = None
            while edit in (None, INSERT):
                tight = [(e, to) for e, cost, to in CHOICES[code][state] if cost + vectors[-1][to] == costs[state]]
                if COST[INSERT] + costs[NEXT[state]] == costs[state]:
                    tight.append((INSERT, NEXT[state]))
                edit, state = min(tight)
                yield edit, state
    while FINISHED[state]:
        state = NEXT[state]
        yield INSERT, state


def checked_turns(conversations: DataFrame) -> DataFrame:
    """Every row with its place in its conversation and its first fault, if any."""
    space = F.lit(" ")
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    placed = rows.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")))
    # Of equal rows all but the first are duplicates; their digests spread over all tasks, also for one long conversation.
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("place")
    shown = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(shown == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.right(shown, F.lit(1)).isin(*SENTENCE_ENDS), "truncated"))
    return placed.withColumn("fault", fault)


def turn_codes(turns: DataFrame) -> DataFrame:
    """conv_id and the codes of all its rows; joined in blocks of square-root length first."""
    letter = F.left("role", F.lit(1))
    known = F.when(letter.isin(*KEPT), letter).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)

    def joined(place: str, codes: str) -> F.Column:
        return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(place, codes))), lambda x: x[codes]), "").alias("codes")

    rows = turns.select("conv_id", "place", F.floor(F.sqrt("place")).alias("block"), code.alias("code"))
    blocks = rows.groupBy("conv_id", "block").agg(joined("place", "code"))
    return blocks.groupBy("conv_id").agg(joined("block", "codes"))


EDITED = "conv_id long, edit string, turn long, role string, fault string, new_role string, text string"
_EDITED = pa.schema([("conv_id", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()),
                     ("fault", pa.string()), ("new_role", pa.string()), ("text", pa.string())])


def edited_turns(checked: DataFrame) -> DataFrame:
    """The edits of all conversations: one row per kept, changed, deleted (``new_role`` is null) or inserted (``role`` is null) turn.

    The rows of a conversation follow each other in order within one partition.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits: Iterator[tuple[str, int]] = iter(())
        current = None
        for batch in batches:
            rows = []

            def inserted(to: int) -> None:
                rows.append((current, INSERT, None, None, None, ROLE[to], ""))

            for conv_id, place, turn, role, fault, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    for _, to in edits:
                        inserted(to)
                    current, edits = conv_id, cheapest_edits(text)
                    continue
                edit, to = next(edits)
                while edit == INSERT:
                    inserted(to)
                    edit, to = next(edits)
                rows.append((conv_id, edit, turn, role, fault, {DELETE: None, KEEP: role}.get(edit, ROLE.get(to)), text))
            yield _batch(rows)
        rows = [(current, INSERT, None, None, None, ROLE[to], "") for _, to in edits]
        yield _batch(rows)

    # A conversation's codes come before its rows.
    codes = turn_codes(checked).select("conv_id", F.lit(0).alias("place"), F.lit(None).cast("long").alias("turn"),
                                       F.lit("").alias("role"), F.lit("").alias("fault"), F.col("codes").alias("text"))
    rows = checked.select("conv_id", "place", "turn", "role", "fault", "text").union(codes)
    rows = rows.withColumn("conv_id", F.col("conv_id").cast("long"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(run, EDITED)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_EDITED)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _EDITED)], schema=_EDITED)


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORT = f"conv_id long, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string"
_REPORT = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])


class Report:
    """Counts and digest of one conversation, fed with its edits in order."""

    def __init__(self, conv_id: int | None = None):
        self.conv_id = conv_id
        self.counts = dict.fromkeys(COUNTS, 0)
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.turn: int | None = None
        self.role: str | None = None
        self.kept = False

    def add(self, edit: str, turn: int | None, role: str | None, fault: str | None, new_role: str | None, text: str) -> None:
        self.audit.append(edit)
        self.counts["cost"] += COST[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        if role is not None:
            if fault:
                self.counts[fault] += 1
            if self.role is not None and self.role[:1] + role[:1] not in SOUND:
                self.counts["illegal"] += 1
            self.role = role
            if turn is not None:
                if self.turn is not None and turn > self.turn:
                    self.counts["gaps"] += turn - self.turn - 1
                self.turn = turn
        if new_role is not None:
            self.digest.update(f"{chr(10) if self.kept else ''}{new_role}:{text}".encode())
            self.kept = True

    def row(self) -> tuple:
        return (self.conv_id, *self.counts.values(), "".join(self.audit), self.digest.hexdigest())


def repair_report(edits: DataFrame) -> DataFrame:
    """Per conversation: missing turns, faults, neighbouring roles out of order, the cost and letters of its edits, and the repaired text's digest.

    ``edits`` come straight from ``edited_turns``, whose order it needs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, *edit in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv_id != current.conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = Report(conv_id)
                current.add(*edit)
            yield _report(done)
        if current is not None:
            yield _report([current.row()])

    return edits.mapInArrow(run, REPORT)


def _report(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_REPORT)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _REPORT)], schema=_REPORT)


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """conv_id, turn (from 0), role and text of all repaired conversations."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, turn, started = None, 0, False
        for batch in batches:
            ids = batch.column("conv_id").to_pylist()
            turns = []
            for conv_id in ids:
                turn = turn + 1 if started and conv_id == current else 0
                current, started = conv_id, True
                turns.append(turn)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(turns, pa.int64()), batch.column("new_role"), batch.column("text")],
                                             names=["conv_id", "turn", "role", "text"])

    kept = edited_turns(checked_turns(conversations)).where("new_role is not null")
    return kept.select("conv_id", "new_role", "text").mapInArrow(run, "conv_id long, turn long, role string, text string")
