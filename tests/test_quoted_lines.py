"""Quoted fields that span lines, against a character-by-character reading. The files are made up
for the tests."""

from __future__ import annotations

import random

import pytest

from setlist.plans.landing import file_layout, ingest_delimited_files
from setlist.operators.contracts import ContractColumn
from setlist.sources.delimited import (
    file_status,
    headers,
    join_quoted_lines,
    parse_lines,
    read_delimited_files,
)
from setlist.sources.tables import read_appended

LINES = "file_name string, line_no bigint, line string"


def records(lines: list[str]) -> list[tuple[int, str, bool]]:
    """First line number, text and whether the quotes stay open, of every record."""
    found, start, held, inside = [], 1, [], False
    for number, line in enumerate(lines, start=1):
        at_field, i = not inside, 0
        if not inside:
            start, held = number, []
        held.append(line)
        while i < len(line):
            if inside:
                if line[i] == '"':
                    if line[i + 1:i + 2] == '"':
                        i += 1
                    else:
                        inside = False
            elif line[i] == '"' and at_field:
                inside = True
            at_field = not inside and line[i] == "\t"
            i += 1
        if not inside:
            found.append((start, "\n".join(held), False))
    if inside:
        found.append((start, held[0], True))
    return found


@pytest.mark.parametrize("chunk_lines", [1, 2, 7, 10_000])
def test_records_match_plain_reading(spark, chunk_lines):
    pick = random.Random(chunk_lines)
    pieces = ['"', '""', "\t", "a", '"b"', 'x"y', "\r", "", '\t"', '"\t']
    files = {
        f"f{i}": ["".join(pick.choices(pieces, k=pick.randint(0, 5))) for _ in range(pick.randint(1, 40))]
        for i in range(40)
    }
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, start=1)]
    df = spark.createDataFrame(pick.sample(rows, len(rows)), LINES)
    expected = {(name, *record) for name, lines in files.items() for record in records(lines)}
    assert {tuple(r) for r in join_quoted_lines(df, chunk_lines).collect()} == expected


def test_parsed_fields_hold_line_breaks(spark):
    rows = [("a", 1, "x\ty"), ("a", 2, '1\t"first\r'), ("a", 3, ""), ("a", 4, '\tand ""last"""\r'), ("a", 5, "2\tz"),
            ("b", 1, "x"), ("b", 2, ""), ("b", 3, 'q"')]
    parsed = parse_lines(spark.createDataFrame(rows, LINES)).where("not is_blank")
    assert sorted((r.file_name, r.line_no, r.fields) for r in parsed.collect()) == [
        ("a", 1, ["x", "y"]), ("a", 2, ["1", 'first\r\n\n\tand "last"']), ("a", 5, ["2", "z"]),
        ("b", 1, ["x"]), ("b", 3, ['q"']),
    ]


def test_texts_are_shuffled_once_to_join_their_lines(spark):
    df = spark.createDataFrame([("a", 1, 'x\t"one'), ("a", 2, 'two"')], LINES)
    plan = join_quoted_lines(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 1


def test_headers_are_found_without_reading_all_lines(spark, tmp_path):
    rows = [("a", 1, "playlist_uri"), ("a", 2, "x"), ("b", 1, "playlist_uri"), ("b", 2, '"y'), ("b", 3, 'z"')]
    spark.createDataFrame(rows, LINES).write.parquet(str(tmp_path / "lines"))
    parsed = parse_lines(spark.read.parquet(str(tmp_path / "lines")))
    head = headers(parsed, file_layout([ContractColumn(1, "playlist_uri", "string")]))
    assert not [f for f in head.inputFiles() if str(tmp_path) in f]
    assert sorted((r.file_name, r.header) for r in head.collect()) == [("a", ["playlist_uri"]), ("b", ["playlist_uri"])]


def test_odd_lines_are_parsed_as_they_are(spark):
    rows = [
        ("long header", 1, '"x'), ("long header", 2, 'y"\tz'), ("long header", 3, "1\t2"),
        ("open header", 1, '"x'), ("open header", 2, "1"), ("no header", 2, "1"), ("no header", 3, '"2'),
        ("no header", 4, '3"'), ("empty", 1, ""), ("empty", 2, "1"), ("no text", 1, None), ("no text", 2, None),
        (None, 1, "x"), (None, 2, "1"), ("twice", 1, "x"), ("twice", 1, "x"), ("twice", 2, "1"), ("twice", 2, "1"),
    ]
    parsed = parse_lines(spark.createDataFrame(rows, LINES)).select("file_name", "line_no", "text", "unclosed")
    assert sorted(map(tuple, parsed.collect()), key=str) == sorted([
        ("long header", 1, '"x\ny"\tz', False), ("long header", 3, "1\t2", False), ("open header", 1, '"x', True),
        ("no header", 2, "1", False), ("no header", 3, '"2\n3"', False), ("empty", 1, "", False), ("empty", 2, "1", False),
        ("no text", 1, None, False), ("no text", 2, None, False), (None, 1, "x", False), (None, 2, "1", False),
        *[("twice", 1, "x", False)] * 2, *[("twice", 2, "1", False)] * 2,
    ], key=str)


COLUMNS = [
    ContractColumn(1, "playlist_uri", "string"), ContractColumn(2, "streams", "bigint"),
    ContractColumn(3, "price", "double"), ContractColumn(4, "day", "date"),
]


@pytest.mark.parametrize(
    "row,reason",
    [
        ("a\t12.0\t1.5e3\t2026-02-28", None),
        ("a\t12.\t1\t2026-02-28", "bad_integer"),
        ("a\t12.00\t1\t2026-02-28", "bad_integer"),
        ("a\t12\tabc\t2026-02-28", "bad_value"),
        ("a\t12\t1.5d\t2026-02-28", "bad_value"),
        ("a\t12\t1\t2026-02-30", "bad_value"),
        ('a\t12\t1\t"2026-02-28', "field_count"),
    ],
)
def test_values_of_every_type_are_judged(spark, row, reason):
    lines = [("f", 1, "playlist_uri\tstreams\tprice\tday"), ("f", 2, row), ("f", 3, "b\t\tNA\t")]
    status = file_status(parse_lines(spark.createDataFrame(lines, LINES)), file_layout(COLUMNS)).first()
    assert status.reason == reason
    assert status.status == ("rejected" if reason else "loaded")


@pytest.mark.parametrize("split_bytes", ["500", "128m"])
def test_long_fields_survive_any_split(spark, tmp_path, split_bytes):
    texts = {str(i): "\n".join([f' "{i}"\tline {n}\\' for n in range(60)]) + "\r\n " for i in range(20)}
    (tmp_path / "files").mkdir()
    for half in (0, 1):
        rows = [f'{key}\t"{text.replace(chr(34), chr(34) * 2)}"' for key, text in texts.items() if int(key) % 2 == half]
        (tmp_path / "files" / f"{half}.txt").write_bytes(("playlist_uri\ttokens\n" + "\n".join(rows)).encode())
    layout = file_layout([ContractColumn(1, "playlist_uri", "string"), ContractColumn(2, "tokens", "string")])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        target = str(tmp_path / "source")
        ingest_delimited_files(spark, str(tmp_path / "files"), layout, layout.columns, target)
        found = {r.playlist_uri: r.tokens for r in read_appended(spark, target).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == texts


def test_reading_files_does_not_shuffle_their_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one\ntwo\n")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        read = read_delimited_files(spark, str(tmp_path))
        assert "SortMergeJoin" not in read._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.line_no, r.line) for r in read.collect()) == [(1, "one"), (2, "two")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
