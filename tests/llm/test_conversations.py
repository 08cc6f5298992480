"""Conversation repair against a plain shortest-path search. All messages are made up."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from setlist.llm import conversations
from setlist.llm.conversations import before_run, repair_conversations, repair_report, transition

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn long, role string, text string, place string"
AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}
BEFORE = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}
NAMES = {"u": "user", "a": "assistant"}


def faults_of(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        bare = (text or "").strip(SPACE)
        if not bare:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def cheapest(rows, faults):
    """Cost, edits and messages of the cheapest repair; of equal ones the first in the alphabet."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, kept = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return cost, edits, kept
        new = AFTER[last]
        heapq.heappush(heap, (cost + 3, edits + "I", at, new, (*kept, (NAMES[new], ""))))
        if at == len(rows):
            continue
        _, role, text = rows[at]
        heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last, kept))
        if faults[at] in (None, "truncated"):
            paid = cost + (3 if faults[at] else 0)
            initial = (role or "")[:1]
            if last in BEFORE.get(initial, ()):
                heapq.heappush(heap, (paid, edits + "K", at + 1, initial, (*kept, (role, text))))
            heapq.heappush(heap, (paid + 3, edits + "R", at + 1, new, (*kept, (NAMES[new], text))))


def expected(rows):
    rows = sorted(
        rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "",
                             hashlib.sha256((r[2] or "").encode()).digest())
    )
    faults = faults_of(rows)
    cost, edits, kept = cheapest(rows, faults)
    turns = {t for t, _, _ in rows if t is not None}
    initials = [(r or "")[:1] for _, r, _ in rows]
    text = "\n".join(f"{role}:{text}" for role, text in kept)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        cost, edits, hashlib.sha256(text.encode()).hexdigest(),
    )


def made_up(conversations_wanted: int, longest: int, seed: int):
    pick = random.Random(seed)
    rows = []
    for conversation in range(conversations_wanted):
        for turn in range(pick.randint(1, longest)):
            role = pick.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            text = pick.choice(["", " \n", None, "Yes.", f"Question {turn}?", f"Answer {turn}", "No way!\n"])
            number = None if pick.random() < 0.05 else turn + pick.choice([0, 0, 0, 2])
            rows.append((conversation, number, role, text, "other column"))
    return rows


def by_conversation(rows):
    found = {}
    for conversation, turn, role, text, _ in rows:
        found.setdefault(conversation, []).append((turn, role, text))
    return found


@pytest.mark.parametrize("piece_rows", [1, 3, 4096])
def test_repair_matches_plain_search(spark, monkeypatch, piece_rows):
    """Also when a conversation is cut into many pieces."""
    monkeypatch.setattr(conversations, "PIECE_ROWS", piece_rows)
    rows = made_up(60, 12, seed=piece_rows)
    report = repair_report(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = {r[0]: tuple(r)[1:] for r in report.collect()}
    assert found == {c: expected(messages) for c, messages in by_conversation(rows).items()}


def test_repaired_messages(spark):
    rows = [
        (1, 0, "system", "Be kind.", None), (1, 1, "assistant", "Hello.", None), (1, 2, "user", "", None),
        (None, 0, "user", "Why?", None),
    ]
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    found = sorted(map(tuple, repaired.collect()), key=lambda r: (r[0] is not None, r[:2]))
    assert found == [
        (None, 0, "user", "Why?", "K"), (None, 1, "assistant", "", "I"),
        (1, 0, "system", "Be kind.", "K"), (1, 1, "user", "", "I"), (1, 2, "assistant", "Hello.", "K"),
    ]


def test_powers_equal_single_steps():
    for symbol in ("u", "A", "x", "d"):
        after = conversations.AT_END
        for length in range(1, 40):
            after = tuple(
                min(cost + later for cost, later in zip(row, after, strict=True))
                for row in transition(symbol)
            )
            assert before_run(symbol, length, conversations.AT_END) == after


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
