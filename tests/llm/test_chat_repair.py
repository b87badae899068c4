"""Repair of conversations against a search through all edits.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

from adtide.llm.chat_repair import CHOICES, cheapest_edits, checked_turns, edited_turns, repair_report, repaired_conversations

SOUND = re.compile("(s?(ua)+)?")


def all_edits(codes: str) -> tuple[int, str, str]:
    """Cost, letters and roles of the best edits, trying all in order of cost and letters."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, i, roles = heapq.heappop(heap)
        if i == len(codes) and SOUND.fullmatch(roles):
            return cost, audit, roles
        if not SOUND.fullmatch(roles) and not SOUND.fullmatch(roles + "a") and not SOUND.fullmatch(roles + "ua"):
            continue
        for r in "ua":
            heapq.heappush(heap, (cost + 2, audit + "I", i, roles + r))
        if i < len(codes):
            code, extra = codes[i], codes[i].isupper()
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, roles))
            if code != "-":
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, roles + code.lower()))
                for r in "ua":
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", i + 1, roles + r))


def test_edits_are_the_first_of_the_cheapest():
    rng = random.Random(3)
    for _ in range(600):
        codes = "".join(rng.choice(list(CHOICES)) for _ in range(rng.randint(0, 6)))
        edits = list(cheapest_edits(codes))
        assert "".join(e for e, _ in edits) == all_edits(codes)[1], codes


def faulty(rows):
    """The rows of a conversation with their codes and first faults."""
    seen, out = set(), []
    for role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        code = role[0] if role[:1] in ("s", "u", "a") else "x"
        out.append((role, text, fault, "-" if fault in ("blank", "duplicate") else code.upper() if fault else code))
    return out


def expected(turns):
    rows = faulty([(r, t) for _, r, t in turns])
    cost, audit, roles = all_edits("".join(r[3] for r in rows))
    left, kept, out = iter(rows), iter(roles), []
    for edit in audit:
        row = next(left) if edit != "I" else (None, "")
        if edit != "D":
            role = next(kept)
            out.append(f"{row[0] if edit == 'K' else {'u': 'user', 'a': 'assistant'}[role]}:{row[1]}")
    known = [t for t, _, _ in turns if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    count = lambda fault: sum(r[2] == fault for r in rows)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def test_report_equals_a_search_through_all_edits(spark):
    rng = random.Random(8)
    texts = ["Yes.", "No", "Why?", " \t", "", None, "Well. ", "é!", "…"]
    rows = [(c, rng.choice([None, 0, 1, 2, 3, 4, 7]), rng.choice(["user", "assistant", "system", "tool", "User", None, ""]), rng.choice(texts), 5, 1.5)
            for c in range(40) for _ in range(rng.randint(1, 6))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int, fault double").repartition(5)
    want = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        want[c].append((turn, " " if role is None else role, " " if text is None else text))
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(edited_turns(checked_turns(turns))).collect()}
    assert got == {c: expected(sorted(own, key=lambda t: (t[0] is not None, *(x if x is not None else 0 for x in t)))) for c, own in want.items()}


def test_long_conversation_keeps_its_turns(spark):
    spoken = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(30_000)]
    turns = spark.createDataFrame([r for r in spoken if r[1] != 17_001], "conv_id long, turn long, role string, text string")
    report = repair_report(edited_turns(checked_turns(turns))).first()
    assert (report.gaps, report.cost, report.audit.count("I"), report.audit.count("K")) == (1, 2, 1, 29_999)
    fixed = repaired_conversations(turns).collect()
    assert [tuple(r) for r in fixed[:2]] == [(1, 0, "user", "Turn 0."), (1, 1, "assistant", "Turn 1.")]
    assert len(fixed) == 30_000 and sum(r.text == "" for r in fixed) == 1


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(edited_turns(checked_turns(none))).collect() == []
    assert repaired_conversations(none).collect() == []
