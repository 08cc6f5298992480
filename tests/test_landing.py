"""Arrived tab-separated files: the Spark parser against a brute-force Python reading of the
same files, plus exactly-once ingestion."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from setlist.layout import MISSING_VALUE_SPELLINGS
from setlist.operators.contracts import contract_from_table
from setlist.plans import jobs
from setlist.plans.landing import file_layout, ingest_landed_files, landed_status
from setlist.sources.tables import read_appended

WHOLE = re.compile(r"[+-]?[0-9]+(\.0)?")


def split_line(text: str) -> list[str]:
    """Fields of one line: a field opening with a quote runs to its closing quote (a doubled
    quote inside is one quote) and must end at a tab or the line end; anything else runs to
    the next tab."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            if closed and (j == n or text[j] == "\t"):
                fields.append("".join(buf))
                i = j
                if i == n:
                    return fields
                i += 1
                continue
        k = text.find("\t", i)
        if k < 0:
            fields.append(text[i:])
            return fields
        fields.append(text[i:k])
        i = k + 1


def read_files(spark, tables):
    files = defaultdict(list)
    for r in spark.read.parquet(f"{tables}/landed_lines.parquet").collect():
        files[r.file_name].append((r.line_no, r.line))
    return {f: sorted(lines) for f, lines in files.items()}


def brute_force(spark, tables):
    contract = contract_from_table(spark.read.parquet(f"{tables}/contract_columns.parquet"), "source")
    layout = file_layout(contract)
    expected = list(layout.columns)
    status, text_rows = {}, []
    for name, lines in read_files(spark, tables).items():
        header = split_line(lines[0][1].removesuffix("\r"))
        names = header[1:] if header[0] == "" else header
        rows, bad_count, bad_int = [], False, False
        for line_no, line in lines[1:]:
            text = line.removesuffix("\r")
            if text == "":
                continue
            fields = split_line(text)
            bad_count |= len(fields) != len(header)
            values = {}
            for c in expected:
                v = fields[header.index(c)] if c in header and header.index(c) < len(fields) else None
                values[c] = None if v in MISSING_VALUE_SPELLINGS else v
            for c in layout.integer_columns:
                v = values[c]
                if v is not None and (not WHOLE.fullmatch(v) or abs(int(v.split(".")[0])) >= 2**63):
                    bad_int = True
            rows.append((name, line_no, *[values[c] for c in expected]))
        if any(c not in names for c in expected):
            reason = "missing_column"
        elif any(c not in expected for c in names):
            reason = "unknown_column"
        elif bad_count:
            reason = "field_count"
        elif bad_int:
            reason = "bad_integer"
        else:
            reason = None
        status[name] = ("rejected" if reason else "loaded", reason, len(rows))
        text_rows.extend(rows)
    return layout, status, text_rows


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_file_status_and_text_rows_match_brute_force(spark, scale, request):
    tables = request.getfixturevalue(scale)
    layout, status, text_rows = brute_force(spark, tables)
    got = {r.file_name: (r.status, r.reason, r.data_rows) for r in jobs.landed_file_status(spark, tables).collect()}
    assert got == status
    got_rows = Counter(tuple(r) for r in jobs.landed_as_text(spark, tables).collect())
    assert got_rows == Counter(text_rows)


def test_file_status_at_larger_scale_has_rejections(spark):
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    _, status, _ = brute_force(spark, tables)
    got = {r.file_name: (r.status, r.reason, r.data_rows) for r in jobs.landed_file_status(spark, tables).collect()}
    assert got == status
    assert any(s == "rejected" for s, _, _ in status.values())


@pytest.mark.parametrize(
    "line,fields",
    [
        ('a\t"b\tc"\td', ["a", "b\tc", "d"]),
        ('"a ""b"""\t', ['a "b"', ""]),
        ('"abc"def\tx', ['"abc"def', "x"]),
        ("\t\t", ["", "", ""]),
        ('"NA"\tNA', ["NA", "NA"]),
        ("back\\slash", ["back\\slash"]),
    ],
)
def test_field_splitting(spark, line, fields):
    from setlist.sources.delimited import split_fields

    df = spark.createDataFrame([(line,)], "text string")
    assert df.select(split_fields(df.text)).first()[0] == fields
    assert split_line(line) == fields


def test_ingest_appends_each_file_once_and_resumes(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/landed_lines.parquet")
    contract = contract_from_table(spark.read.parquet(f"{sf001}/contract_columns.parquet"), "source")
    layout = file_layout(contract)
    columns = [c.column_name for c in contract]
    target = str(tmp_path / "source")
    clock = dt.datetime(2026, 7, 8, 6, 0, tzinfo=dt.timezone.utc)
    first = ingest_landed_files(spark, lines, layout, columns, target, loaded_at=clock)
    loaded = read_appended(spark, target)
    expected = sum(n for _, s, _, n in first.status if s == "loaded")
    assert loaded.count() == expected and expected > 0
    assert loaded.columns == columns
    assert {r[0] for r in loaded.select("meta_change_timestamp").distinct().collect()} == {
        clock.replace(tzinfo=None)
    }
    # A second run over the same arrived files (a restart) appends nothing more.
    second = ingest_landed_files(spark, lines, layout, columns, target)
    assert second.appended == [] and sorted(second.skipped) == sorted(first.appended)
    assert read_appended(spark, target).count() == expected


def test_broken_file_is_rejected_whole(spark, tmp_path):
    contract = contract_from_table(
        spark.read.parquet(f"{__import__('os').environ['TEST_DATA_DIR']}/sf0.001/contract_columns.parquet"),
        "source",
    )
    layout = file_layout(contract)
    # Made-up files for the test: one good file and one of each way a file can break.
    header = "\t".join(layout.columns)
    good = "\t".join("1" if c in layout.integer_columns else "x" for c in layout.columns)
    bad = good.replace("1", "2.5", 1)
    short = "\t".join(["x"] * 3)
    rows = [
        ("ok.txt", 1, header), ("ok.txt", 2, good), ("ok.txt", 3, good + "\r"), ("ok.txt", 4, ""),
        ("int.txt", 1, header), ("int.txt", 2, good), ("int.txt", 3, bad),
        ("short.txt", 1, header), ("short.txt", 2, short),
        ("extra.txt", 1, header + "\tsurprise"), ("extra.txt", 2, good + "\t1"),
        ("missing.txt", 1, header.replace("\towner", "")),
        ("index.txt", 1, "\t" + header), ("index.txt", 2, "7\t" + good.replace("\t1", "\t3.0", 1)),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.file_name: (r.status, r.reason, r.data_rows) for r in landed_status(lines, layout).collect()}
    assert got == {
        "ok.txt": ("loaded", None, 2),
        "int.txt": ("rejected", "bad_integer", 2),
        "short.txt": ("rejected", "field_count", 1),
        "extra.txt": ("rejected", "unknown_column", 1),
        "missing.txt": ("rejected", "missing_column", 0),
        "index.txt": ("loaded", None, 1),
    }
    target = str(tmp_path / "source")
    result = ingest_landed_files(
        spark, lines, layout, [c.column_name for c in contract], target,
        loaded_at=dt.datetime(2026, 7, 8, tzinfo=dt.timezone.utc),
    )
    assert sorted(result.appended) == ["index.txt", "ok.txt"]
    stored = read_appended(spark, target)
    assert stored.count() == 3
    assert stored.where("meta_integration_identifier = 'index.txt'").first()["streams"] == 3


def test_delimited_file_round_trip(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from setlist.plans.landing import judge_landing
    from setlist.sources.delimited import read_delimited_files, write_delimited_files

    contract = contract_from_table(spark.read.parquet(f"{sf001}/contract_columns.parquet"), "source")
    layout, columns = file_layout(contract), [c.column_name for c in contract]
    source = spark.read.parquet(f"{sf001}/playlist_summary.parquet").select(*layout.columns)
    folder = str(tmp_path / "files")
    write_delimited_files(source.repartition(3), folder)
    lines = read_delimited_files(spark, f"{folder}/*.csv")
    landing = judge_landing(lines, layout)
    status = landing.files.collect()
    assert len(status) == 3 and {r.status for r in status} == {"loaded"}
    stamp = dt.datetime(2026, 7, 8, tzinfo=dt.timezone.utc)
    back = landing.rows(columns, stamp, "status = 'loaded'").select(*layout.columns)

    def blank_to_null(df):
        # Text equal to a missing-value spelling (the empty string, NA, ...) reads back as NULL.
        return df.select(
            *[F.when(~F.col(c).isin(*MISSING_VALUE_SPELLINGS), F.col(c)).alias(c)
              if t == "string" else F.col(c)
              for c, t in zip(layout.columns, layout.types)]
        )

    assert rows_of(blank_to_null(back)) == rows_of(blank_to_null(source))


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_lines_of_split_files_keep_their_numbers(spark, tmp_path):
    from setlist.sources.delimited import read_delimited_files

    # Made-up files of numbered lines, read in splits far smaller than a file.
    texts = {name: [f"{name} {i}" for i in range(1, n + 1)] for name, n in (("a", 2000), ("b", 700))}
    for name, lines in texts.items():
        (tmp_path / f"{name}.txt").write_text("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        read = read_delimited_files(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        rows = read.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 2700
    assert all(r.line == f"{r.file_name[-5]} {r.line_no}" for r in rows)


def test_resume_appends_only_new_files(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    lines = spark.read.parquet(f"{sf001}/landed_lines.parquet")
    contract = contract_from_table(spark.read.parquet(f"{sf001}/contract_columns.parquet"), "source")
    layout, columns = file_layout(contract), [c.column_name for c in contract]
    first_file, second_file = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    target = str(tmp_path / "source")
    one = ingest_landed_files(spark, lines.where(F.col("file_name") == first_file), layout, columns, target)
    both = ingest_landed_files(spark, lines, layout, columns, target)
    assert one.appended == [first_file]
    assert both.appended == [second_file] and both.skipped == [first_file]
    stored = read_appended(spark, target).groupBy("meta_integration_identifier").count().collect()
    expected = {f: n for f, s, _, n in both.status}
    assert {r[0]: r[1] for r in stored} == expected


def test_null_spellings_and_audit_columns(spark):
    from setlist.plans.landing import audit_columns
    from setlist.sources.delimited import null_spellings

    df = spark.createDataFrame([("NA", "x", 1), ("", "null", 2), (" NA", "n/a", 3)], "a string, b string, n bigint")
    assert [tuple(r) for r in null_spellings(df).collect()] == [
        (None, "x", 1), (None, None, 2), (" NA", None, 3)
    ]
    when = dt.datetime(2026, 7, 1, 12, tzinfo=dt.timezone.utc)
    stamped = audit_columns(df, "playlists.tsv", when).collect()
    assert {(r.meta_change_timestamp, r.meta_integration_identifier) for r in stamped} == {
        (when.replace(tzinfo=None), "playlists.tsv")
    }


def test_ingest_files_from_disk(spark, sf001, tmp_path):
    from setlist.plans.landing import ingest_delimited_files
    from setlist.sources.delimited import write_delimited_files

    contract = contract_from_table(spark.read.parquet(f"{sf001}/contract_columns.parquet"), "source")
    layout, columns = file_layout(contract), [c.column_name for c in contract]
    source = spark.read.parquet(f"{sf001}/playlist_summary.parquet").select(*layout.columns)
    folder = str(tmp_path / "files")
    write_delimited_files(source.repartition(2), folder)
    target = str(tmp_path / "source")
    first = ingest_delimited_files(spark, f"{folder}/*.csv", layout, columns, target)
    again = ingest_delimited_files(spark, f"{folder}/*.csv", layout, columns, target)
    assert len(first.appended) == 2 and again.appended == []
    assert read_appended(spark, target).count() == source.count()


def test_rejected_files_are_logged(spark, caplog, tmp_path):
    import logging

    contract = contract_from_table(
        spark.read.parquet(f"{__import__('os').environ['TEST_DATA_DIR']}/sf0.001/contract_columns.parquet"),
        "source",
    )
    layout = file_layout(contract)
    # A made-up file whose header lacks a declared column.
    lines = spark.createDataFrame(
        [("broken.txt", 1, "playlist_uri"), ("broken.txt", 2, "x")],
        "file_name string, line_no bigint, line string",
    )
    with caplog.at_level(logging.WARNING, logger="setlist.plans.landing"):
        result = ingest_landed_files(
            spark, lines, layout, [c.column_name for c in contract], str(tmp_path / "t")
        )
    assert result.rejected == [("broken.txt", "missing_column")]
    assert "broken.txt" in caplog.text and "missing_column" in caplog.text


def test_a_run_that_broke_off_is_loaded_again(spark, sf001, tmp_path):
    """Half of a run's part files without its completion mark, as after a lost driver."""
    source = str(tmp_path / "source")
    whole = sorted(map(str, jobs.ingest(spark, sf001, source).collect()))
    (run,) = (tmp_path / "source").iterdir()
    (run / "_SUCCESS").unlink()
    next(run.glob("part-*.parquet")).unlink()
    assert read_appended(spark, source) is None
    again = jobs.ingest(spark, sf001, source)
    strip = "meta_change_timestamp"
    assert again.drop(strip).count() == len(whole)


def test_a_second_day_keeps_the_first(spark, sf001, tmp_path):
    source = str(tmp_path / "source")
    first = jobs.ingest(spark, sf001, source).count()
    assert jobs.ingest(spark, sf001, source).count() == first > 0


def test_files_that_arrive_after_a_failure_report_load_in_full(spark, sf001, tmp_path):
    folder = tmp_path / "tables"
    for name in ("landed_lines", "contract_columns", "quality_rules"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    before = jobs.ingest(spark, str(folder)).count()
    jobs.landed_failing_rows(spark, str(folder)).count()
    landing = f"{folder}/landed_lines.parquet"
    name = jobs.ingest(spark, str(folder)).first()["meta_integration_identifier"]
    lines = spark.read.parquet(landing).where(f"file_name = '{name}'")
    later = lines.selectExpr("'later.txt' AS file_name", "line_no", "line").toPandas()
    spark.createDataFrame(later, lines.schema).write.mode("append").parquet(landing)
    rows = jobs.ingest(spark, str(folder))
    added = rows.where("meta_integration_identifier = 'later.txt'").count()
    assert added == rows.where(f"meta_integration_identifier = '{name}'").count() > 0
    assert rows.count() == before + added


@pytest.mark.parametrize("mark", ["\r", "\x85", "\u2028"])
def test_quoted_fields_keep_line_separators(spark, mark):
    from pyspark.sql import functions as F

    from setlist.sources.delimited import unquote

    df = spark.createDataFrame([(f'"a{mark}b"',)], "field string")
    assert df.select(unquote(F.col("field"))).first()[0] == f"a{mark}b"
