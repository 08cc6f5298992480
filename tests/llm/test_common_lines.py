"""Dropping common lines against a plain count of all lines. All texts are made up."""

from __future__ import annotations

import random

import pytest

from setlist.llm import common_lines
from setlist.llm.common_lines import drop_common_lines

SPACE = " \t\n\x0b\x0c\r"
ASCII_LOWER = {i: i + 32 for i in range(65, 91)}
SCHEMA = "doc_id long, text string, id string, line string"


def made_up(seed: int) -> list[tuple]:
    pick = random.Random(seed)
    notes = [f"This notice number {i} is repeated in many documents É." for i in range(12)]
    rows = [(200, None, "x", "y"), (201, "", "x", "y"), (202, "\n\n", "x", "y")]
    for doc in range(80):
        lines = [f"  {pick.choice(notes)}\t" if pick.random() < 0.4 else f"Line {doc} {i} " * 5 for i in range(9)]
        lines += [pick.choice(notes).upper().replace("É", "é"), "short", "short"]
        rows.append((doc, "\n".join(lines) + pick.choice(["", "\n", "\r"]), "x", "y"))
    return rows


def plain(rows: list[tuple], min_chars: int, min_documents: int) -> dict:
    def keys(text):
        return [line.strip(SPACE).translate(ASCII_LOWER) for line in (text or "").split("\n")]

    found: dict[str, list[int]] = {}
    for doc, text, *_ in rows:
        for key in {k for k in keys(text) if len(k) >= min_chars}:
            found.setdefault(key, []).append(doc)
    keeper = {k: max(docs) for k, docs in found.items() if len(docs) >= min_documents}
    result = {}
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line, k in zip(lines, keys(text), strict=True) if keeper.get(k, doc) == doc]
        result[doc] = "\n".join(kept), len(lines), len(lines) - len(kept)
    return result


@pytest.mark.parametrize("full", [False, True])
def test_common_lines_match_plain_count(spark, monkeypatch, full):
    """Also when the filters are far too small and let everything through."""
    if full:
        for name in ("MIN_FILTER_BITS", "MAX_FILTER_BITS", "SEGMENT_BITS"):
            monkeypatch.setattr(common_lines, name, 64)
    rows = made_up(seed=int(full))
    found = drop_common_lines(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert found.columns == ["doc_id", "text", "id", "line", "lines"]
    assert {r.doc_id: tuple(r.lines) for r in found.collect()} == plain(rows, 40, 5)


def test_unique_lines_stay_out_of_the_shuffle(spark):
    rows = [(i, "\n".join(f"a line that only document {i} holds, number {j}" for j in range(50))) for i in range(40)]
    rows += [(100 + i, "a line that more than one document holds, as it is") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert 3 <= common_lines.suspected_lines(docs, "doc_id", "text", 40).count() < 20


def test_rows_without_id_and_equal_rows(spark):
    note = "the very same line of more than forty characters"
    rows = [(None, note), (None, note), (1, note), (2, note), (2, note)]
    found = drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = sorted((r.doc_id or 0, r.lines.text) for r in found.collect())
    assert kept == [(0, ""), (0, ""), (1, ""), (2, note), (2, note)]


def test_empty_table(spark):
    assert drop_common_lines(spark.createDataFrame([], SCHEMA)).collect() == []
