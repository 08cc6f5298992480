"""Streaming jobs: input lands in several files over two runs that share a checkpoint (a
stop and restart); the final results must equal the batch jobs over the whole input."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from setlist.operators.contracts import contract_from_table
from setlist.operators.freshness import check_freshness
from setlist.operators.history import latest_rows
from setlist.operators.quality import check_report, check_report_by, rules_from_table
from setlist.plans.landing import file_layout, landed_rows
from setlist.plans.staging import stage_playlists
from setlist.sources.tables import read_appended
from setlist.streaming import jobs as sj
from setlist.streaming import runs
from tests.oracle import normalize

UTC = dt.timezone.utc
PARTS = 4


def rows(df):
    return Counter(tuple(normalize(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def source(spark, odd):
    return spark.read.parquet(f"{odd}/playlist_summary.parquet")


@pytest.fixture(scope="module")
def rules(spark, odd):
    return rules_from_table(spark.read.parquet(f"{odd}/quality_rules.parquet"))


def land_parts(source, folder, parts):
    """Writes the chosen slices of the source as separate files into a landing folder."""
    bucket = F.abs(F.hash("playlist_uri", "meta_change_timestamp")) % PARTS
    for p in parts:
        source.where(bucket == p).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={p}")


def run_twice(spark, source, tmp_path, start):
    """Runs a stream over the first half of the files, then again after the rest land."""
    landing = str(tmp_path / "landing")
    # Each part goes to its own folder, so the stream reads them as separate files.
    for half in ((0, 1), (2, 3)):
        land_parts(source, landing, half)
        stream = spark.readStream.schema(source.schema).option("maxFilesPerTrigger", 1).parquet(
            f"{landing}/*"
        )
        start(stream).awaitTermination()


def test_stream_stage(spark, source, tmp_path):
    out, ck = str(tmp_path / "staged"), str(tmp_path / "ck")
    run_twice(spark, source, tmp_path, lambda s: sj.stage_stream(s, out, ck))
    assert rows(spark.read.parquet(out)) == rows(stage_playlists(source))


def test_staging_takes_a_backlog_in_two_batches(spark, source, tmp_path):
    source.repartition(8).write.parquet(str(tmp_path / "playlist_summary.parquet"))
    staged = runs.stage(spark, str(tmp_path))
    folder = Path(staged.inputFiles()[0].removeprefix("file:")).parent
    assert sorted(p.name for p in (folder / "_spark_metadata").glob("[0-9]*")) == ["0", "1"]
    assert rows(staged) == rows(stage_playlists(source))


def test_stream_check_report(spark, source, rules, tmp_path):
    out, ck = str(tmp_path / "report"), str(tmp_path / "ck")
    run_twice(spark, source, tmp_path, lambda s: sj.check_report_stream(s, rules, out, ck))
    assert rows(spark.read.parquet(out)) == rows(check_report(stage_playlists(source), rules))


def test_stream_check_failures_per_load(spark, source, rules, tmp_path):
    out, ck = str(tmp_path / "report"), str(tmp_path / "ck")
    run_twice(spark, source, tmp_path, lambda s: sj.check_failures_per_load_stream(s, rules, out, ck))
    expected = check_report_by(source, rules, ("meta_integration_identifier", "meta_change_timestamp"))
    got = sj.read_versioned_report(spark, out, "x string")
    assert rows(got.select(*expected.columns)) == rows(expected)


def test_stream_latest_snapshot(spark, source, tmp_path):
    out, ck = str(tmp_path / "current"), str(tmp_path / "ck")
    run_twice(spark, source, tmp_path, lambda s: sj.latest_snapshot_stream(s, out, ck))
    assert rows(spark.read.parquet(out)) == rows(latest_rows(source))


def test_stream_freshness(spark, source, tmp_path):
    out, ck = str(tmp_path / "fresh"), str(tmp_path / "ck")
    now = dt.datetime(2026, 7, 3, tzinfo=UTC)
    run_twice(spark, source, tmp_path, lambda s: sj.freshness_stream(s, out, ck, now))
    expected = check_freshness(source, "meta_change_timestamp", now)
    assert rows(spark.read.parquet(out)) == rows(expected)


def test_stream_ingest_loads_each_file_once(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/landed_lines.parquet")
    contract = contract_from_table(spark.read.parquet(f"{odd}/contract_columns.parquet"), "source")
    layout, columns = file_layout(contract), [c.column_name for c in contract]
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    landing, target = str(tmp_path / "landing"), str(tmp_path / "source")
    status, ck = str(tmp_path / "status"), str(tmp_path / "ck")
    for i, name in enumerate(files):
        # Files arrive one by one; each run after an arrival resumes from the checkpoint.
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(f"{landing}/f{i:04d}")
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(
            f"{landing}/*"
        )
        sj.ingest_stream(stream, layout, columns, target, status, ck).awaitTermination()
    loaded = read_appended(spark, target)
    stamp = dt.datetime(2026, 7, 8, tzinfo=UTC)
    expected = landed_rows(lines, layout, columns, stamp)
    # Appended rows equal the batch loader's rows, ignoring the per-batch load time.
    keep = [c for c in columns if c != "meta_change_timestamp"]
    loadable = {r.file_name for r in spark.read.parquet(status).where("status = 'loaded'").collect()}
    assert rows(loaded.select(*keep)) == rows(
        expected.where(F.col("meta_integration_identifier").isin(list(loadable))).select(*keep)
    )
    per_file = loaded.groupBy("meta_integration_identifier").agg(
        F.countDistinct("meta_change_timestamp").alias("n")
    )
    assert per_file.where("n > 1").count() == 0


def test_streamed_files_are_judged_whole_when_split_over_parts(spark, odd, tmp_path):
    """The lines of a file may lie in several parts of the landing table."""
    from pyspark.sql import functions as F

    from setlist.plans import jobs

    folder = str(tmp_path / "tables")
    spark.read.parquet(f"{odd}/landed_lines.parquet").repartition(4).write.parquet(
        f"{folder}/landed_lines.parquet"
    )
    spark.read.parquet(f"{odd}/contract_columns.parquet").write.parquet(
        f"{folder}/contract_columns.parquet"
    )
    count = F.count("*")
    streamed = runs.ingest(spark, folder).groupBy("meta_integration_identifier").agg(count)
    loaded = jobs.ingest(spark, folder).groupBy("meta_integration_identifier").agg(count)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, loaded.collect()))


def test_batches_grow_with_the_backlog(spark, tmp_path):
    spark.range(0, 40, 1, 40).write.parquet(str(tmp_path / "files"))
    assert 10 <= sj.files_per_batch(spark, str(tmp_path / "files"), 4) <= 21
    assert sj.files_per_batch(spark, str(tmp_path / "files"), 50) == 50


@pytest.mark.parametrize("job", ["stage", "check_report", "check_failures_per_load", "latest_snapshot"])
def test_a_long_backlog_takes_few_batches(spark, rules, tmp_path, job):
    """Twelve files have arrived, and every playlist is in two of them."""
    from setlist.layout import SOURCE_DDL
    from setlist.sources.tables import work_dir
    from setlist.streaming import runs

    tables = str(tmp_path)
    given = {
        "playlist_uri": F.concat(F.lit("p"), (F.col("id") % 12).cast("string")), "streams": F.col("id"),
        "meta_integration_identifier": F.concat(F.lit("f"), (F.col("id") % 5).cast("string")),
        "meta_change_timestamp": F.timestamp_seconds(F.col("id") % 5),
    }
    columns = spark.createDataFrame([], SOURCE_DDL).schema
    source = spark.range(0, 24, 1, 12).select(
        *[given.get(c.name, F.lit(None)).cast(c.dataType).alias(c.name) for c in columns]
    )
    source.write.parquet(f"{tables}/playlist_summary.parquet")
    spark.createDataFrame(
        [(r.check_id, r.column_name, r.rule, r.min_value, r.max_value, r.expression, r.scope, r.severity) for r in rules],
        "check_id bigint, column_name string, rule string, min_value bigint, max_value bigint, "
        "expression string, scope string, severity string",
    ).write.parquet(f"{tables}/quality_rules.parquet")
    expected = {
        "stage": lambda: stage_playlists(source),
        "check_report": lambda: check_report(source, rules),
        "check_failures_per_load": lambda: check_report_by(
            source, rules, ("meta_integration_identifier", "meta_change_timestamp")
        ),
        "latest_snapshot": lambda: latest_rows(source),
    }[job]()

    def commits():
        work = Path(work_dir(spark).removeprefix("file:"))
        return {c for c in work.glob("setlist/stream_*/*/checkpoint/commits/*") if c.name.isdigit()}

    before = commits()
    assert rows(getattr(runs, job)(spark, tables).select(*expected.columns)) == rows(expected)
    assert 1 < len(commits() - before) <= sj.BACKLOG_BATCHES


def test_repeated_batch_counts_once(spark, source, rules, tmp_path):
    """The last batch runs again when the stream stopped before it was noted as done."""
    for name, start, expected in (
        ("report", lambda s, out, ck: sj.check_report_stream(s, rules, out, ck), check_report(source, rules)),
        ("current", sj.latest_snapshot_stream, latest_rows(source)),
    ):
        folder, out, checkpoint = tmp_path / name, str(tmp_path / name / "out"), tmp_path / name / "ck"
        run_twice(spark, source, folder, lambda s: start(s, out, str(checkpoint)))
        last = max((c for c in (checkpoint / "commits").iterdir() if c.name.isdigit()), key=lambda c: int(c.name))
        last.unlink()
        (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
        stream = spark.readStream.schema(source.schema).parquet(f"{folder}/landing/*")
        start(stream, out, str(checkpoint)).awaitTermination()
        assert last.exists()
        assert rows(spark.read.parquet(out)) == rows(expected)
