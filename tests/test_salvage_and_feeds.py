"""Sound rows of rejected files, feeds with a schema of their own, and the snapshot calendar. The
files and loads are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from setlist.layout import LOAD_ID, SOURCE_DDL
from setlist.operators.contracts import ContractColumn
from setlist.operators.history import snapshot_calendar
from setlist.plans import jobs
from setlist.plans.landing import file_layout, ingest_landed_files
from setlist.plans.salvage import salvage_rejected_files
from setlist.sources.delimited import FileLayout
from setlist.sources.tables import read_appended, read_table

COLUMNS = [
    ContractColumn(i, *column.split()) for i, column in enumerate(SOURCE_DDL.split(", "), start=1)
]
NAMES = [c.column_name for c in COLUMNS]
LAYOUT = file_layout(COLUMNS)
HEADER = "\t".join(LAYOUT.columns)


def row(uri: str, streams: str = "1") -> str:
    values = {"playlist_uri": uri, "streams": streams}
    return "\t".join(values.get(c, "") for c in LAYOUT.columns)


FILES = {
    "sound.txt": [HEADER, row("p0")],
    "number.txt": [HEADER, row("p1"), row("p1"), row("p2", "2.5"), row("p3", "3.0"), "", row("NA", "NA")],
    "short.txt": [HEADER, row("p4"), "p5\t1"],
    "extra.txt": [HEADER + "\tnote", row("p6") + "\tabc", row("p7") + "\t"],
    "lacking.txt": ["playlist_uri", "p8"],
    "all_bad.txt": [HEADER, row("p9", "abc")],
}


def lines_of(spark, files):
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_sound_rows_are_added_once_and_bad_ones_reported(spark, tmp_path):
    target, lines = str(tmp_path / "source"), lines_of(spark, FILES)
    expected_bad = [
        ("all_bad.txt", 2, "bad_value", ["streams"], row("p9", "abc")),
        ("number.txt", 4, "bad_value", ["streams"], row("p2", "2.5")),
        ("short.txt", 3, "field_count", [], "p5\t1"),
    ]
    for _ in range(2):
        bad = salvage_rejected_files(spark, lines, LAYOUT, NAMES, target)
        assert rows_of(bad) == expected_bad
        assert rows_of(read_appended(spark, target).select(LOAD_ID, "playlist_uri", "streams")) == [
            ("extra.txt", "p6", 1), ("extra.txt", "p7", 1), ("number.txt", "p1", 1),
            ("number.txt", "p1", 1), ("number.txt", "p3", 3), ("number.txt", None, None),
            ("short.txt", "p4", 1),
        ]


def test_no_rejected_files_add_nothing(spark, tmp_path):
    lines = lines_of(spark, {"sound.txt": FILES["sound.txt"]})
    for arrived in (lines, lines.limit(0)):
        bad = salvage_rejected_files(spark, arrived, LAYOUT, NAMES, str(tmp_path / "source"))
        assert bad.isEmpty()
        assert read_appended(spark, str(tmp_path / "source")) is None


def test_sound_and_bad_rows_add_up_to_the_rejected_files(spark, tmp_path):
    from tests.conftest import data_dir

    tables = data_dir("sf0.1")
    lines = read_table(spark, tables, "landed_lines")
    status = jobs.landed_file_status(spark, tables)
    taken = status.where("status = 'rejected' and reason <> 'missing_column'")
    wanted = {r.file_name: r.data_rows for r in taken.collect()}
    assert wanted
    bad = salvage_rejected_files(spark, lines, LAYOUT, NAMES, str(tmp_path / "salvaged"))
    both = read_appended(spark, str(tmp_path / "salvaged")).select(F.col(LOAD_ID).alias("f")).unionByName(
        bad.select(F.col("file_name").alias("f"))
    )
    assert {r.f: r["count"] for r in both.groupBy("f").count().collect()} == wanted
    ingest_landed_files(spark, lines, LAYOUT, NAMES, str(tmp_path / "loaded"))
    loaded = {r[0] for r in read_appended(spark, str(tmp_path / "loaded")).select(LOAD_ID).distinct().collect()}
    assert not loaded & set(wanted)


FEED = FileLayout(("id", "price", "at", "note"), ("bigint", "double", "timestamp_ntz", "string"))


def test_calendar_lists_every_day(spark):
    def load(name, at, *uris):
        return [(uri, name, dt.datetime.fromisoformat(at)) for uri in uris]

    rows = spark.createDataFrame(
        [
            *load("in/x_20240228.txt", "2024-03-01T00:00:00", "a", "a", "b", None),
            *load("in/x_20240228.txt", "2024-03-05T00:00:00", "a", "c"),
            *load("x_20240301.txt", "2024-03-03T00:00:01", None),
            *load("x_20240230.txt", "2024-03-03T00:00:00", "z"),
            *load("x_20240401.csv", "2024-03-03T00:00:00", "z"),
        ],
        f"playlist_uri string, {LOAD_ID} string, meta_change_timestamp timestamp",
    )
    found = snapshot_calendar(rows)
    assert rows_of(found.select("snapshot_day", "loads", "playlists", "status")) == [
        (dt.date(2024, 2, 28), 2, 3, "on_time"),
        (dt.date(2024, 2, 29), 0, 0, "missing"),
        (dt.date(2024, 3, 1), 1, 0, "late"),
    ]
    assert found.where("loads = 0 and first_loaded_at is null").count() == 1
    assert snapshot_calendar(rows.limit(0)).isEmpty()
    assert snapshot_calendar(rows.where("playlist_uri = 'z'")).isEmpty()
