"""Catching up on arrived files folder by folder, also after a run that broke off. The files are
made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from setlist.layout import SOURCE_DDL
from setlist.operators.contracts import ContractColumn
from setlist.plans import jobs, ledger
from setlist.plans.landing import file_layout
from setlist.plans.ledger import load_by_folder
from setlist.sources.tables import read_appended

COLUMNS = [
    ContractColumn(i, *column.split()) for i, column in enumerate(SOURCE_DDL.split(", "), start=1)
]
LAYOUT = file_layout(COLUMNS)
HEADER = "\t".join(LAYOUT.columns)


def row(uri: str, streams: str = "1") -> str:
    values = {"playlist_uri": uri, "streams": streams}
    return "\t".join(values.get(c, "") for c in LAYOUT.columns)


FILES = {
    "in/2/a.txt": [HEADER, row("p1"), row("p3"), row("p3")],
    "in/10/b.txt": [HEADER, row("p2"), row("p1")],
    "in/10/broken.txt": [HEADER, row("p9", "2.5")],
    "in/3/broken.txt": ["playlist_uri", "p8"],
    "loose.txt": [HEADER, row("p4"), row("")],
}
EXPECTED = [
    ("", 1, 0, 2, 1, 4), ("in/10", 1, 1, 2, 1, 6), ("in/2", 1, 0, 3, 1, 9), ("in/3", 0, 1, 0, 0, 9),
]


def lines_of(spark, files):
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


@pytest.fixture
def history(spark):
    rows = spark.createDataFrame([("p1",), (None,)], "playlist_uri string")
    names = [c.column_name for c in COLUMNS]
    return rows.select(
        *[F.col(c.column_name) if c.column_name == "playlist_uri" else F.lit(None).cast(c.data_type).alias(c.column_name)
          for c in COLUMNS]
    ).select(*names)


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_ledger_of_each_folder_and_repeated_call(spark, history, tmp_path):
    target = str(tmp_path / "source")
    lines = lines_of(spark, FILES)
    assert rows_of(load_by_folder(spark, lines, LAYOUT, history, target)) == EXPECTED
    assert rows_of(load_by_folder(spark, lines, LAYOUT, history, target)) == EXPECTED
    loaded = read_appended(spark, target)
    assert loaded.count() == 7
    # Every folder was loaded by a run of its own.
    assert loaded.select("meta_change_timestamp").distinct().count() == 3


def test_next_folder_is_added(spark, history, tmp_path):
    target = str(tmp_path / "source")
    first = {name: lines for name, lines in FILES.items() if not name.startswith("in/2")}
    load_by_folder(spark, lines_of(spark, first), LAYOUT, history, target)
    assert rows_of(load_by_folder(spark, lines_of(spark, FILES), LAYOUT, history, target)) == EXPECTED


def test_a_call_that_stopped_halfway_is_completed(spark, history, tmp_path, monkeypatch):
    target, lines = str(tmp_path / "source"), lines_of(spark, FILES)
    append, calls = ledger.append_rows, []

    def stop_at_second(df, path):
        calls.append(path)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        append(df, path)

    monkeypatch.setattr(ledger, "append_rows", stop_at_second)
    with pytest.raises(RuntimeError):
        load_by_folder(spark, lines, LAYOUT, history, target)
    assert read_appended(spark, target).count() == 2
    assert rows_of(load_by_folder(spark, lines, LAYOUT, history, target)) == EXPECTED


def test_nothing_loadable(spark, history, tmp_path):
    lines = lines_of(spark, {"x/broken.txt": ["playlist_uri", "p8"]})
    found = load_by_folder(spark, lines, LAYOUT, history, str(tmp_path / "source"))
    assert rows_of(found) == [("x", 0, 1, 0, 0, 2)]


def test_ledger_of_the_given_tables(spark, sf01, tmp_path):
    found = jobs.daily_load_ledger(spark, sf01, str(tmp_path / "source")).orderBy("folder").collect()
    loaded = jobs.ingest(spark, sf01)
    assert sum(r.rows_appended for r in found) == loaded.count()
    assert found[-1].source_rows == loaded.count() + spark.read.parquet(f"{sf01}/playlist_summary.parquet").count()
