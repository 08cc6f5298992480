"""Lasting views, the published catalog, the clean ratio build and the streamed daily build."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from setlist.layout import KEY, LOAD_ID, LOADED_AT
from setlist.operators.contracts import contract_from_table
from setlist.operators.quality import Rule, rules_from_table, with_failed_checks
from setlist.plans import jobs
from setlist.plans.landing import file_layout
from setlist.plans.staging import stage_playlists, staged_expressions
from setlist.streaming.daily import (
    DailyBuild,
    checked_values,
    daily_build_stream,
    newly_repeated,
    value_counts,
)
from setlist.sources.tables import publish_view


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_lasting_view_equals_staging(spark, scale, request):
    tables = request.getfixturevalue(scale)
    view, staged = jobs.stage(spark, tables), stage_playlists(spark.read.parquet(f"{tables}/playlist_summary.parquet"))
    assert view.schema.simpleString() == staged.schema.simpleString()
    assert rows_of(view) == rows_of(staged)


def test_lasting_view_shows_later_files_in_another_session(spark, sf001, tmp_path):
    source = spark.read.parquet(f"{sf001}/playlist_summary.parquet")
    folder = str(tmp_path / "growing")
    source.write.parquet(folder)
    publish_view(spark, "growing", staged_expressions(), folder, "Grows.", {KEY: "Its name."})
    rows = spark.table("setlist.growing").count()
    source.write.mode("append").parquet(folder)
    for session in (spark, spark.newSession()):
        assert session.table("setlist.growing").count() == 2 * rows == 2 * source.count()
        assert session.catalog.listColumns("setlist.growing")[0].description == "Its name."


def test_published_catalog(spark, sf01):
    found = jobs.published_catalog(spark, sf01).collect()
    history = spark.read.parquet(f"{sf01}/playlist_summary.parquet")
    source = history.unionByName(jobs.ingest(spark, sf01))
    frames = {"source": source, "staging": stage_playlists(source)}
    contracts = spark.read.parquet(f"{sf01}/contract_columns.parquet")
    expected = []
    for model, df in frames.items():
        counts = df.agg(F.count("*"), *[F.count(c) for c in df.columns]).first()
        filled = dict(zip(df.columns, counts[1:], strict=True))
        expected += [
            (model, c.column_name, c.ordinal, c.data_type, c.description, counts[0], filled[c.column_name])
            for c in contract_from_table(contracts, model)
        ]
    assert sorted(map(tuple, found)) == sorted(expected)


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_clean_ratios_keep_the_newest_clean_row(spark, scale, request, tmp_path):
    tables = request.getfixturevalue(scale)
    source_path = str(tmp_path / "source")
    published = jobs.clean_ratios(spark, tables, source_path)
    rules = rules_from_table(spark.read.parquet(f"{tables}/quality_rules.parquet"))
    history = spark.read.parquet(f"{tables}/playlist_summary.parquet")
    source = history.unionByName(spark.read.parquet(f"{source_path}/run-*").select(*history.columns))
    newest = {}
    for r in with_failed_checks(source, rules).where("not quarantined").collect():
        order = (r[LOADED_AT], r[LOAD_ID], [(v is not None, v) for v in r[:len(history.columns)]])
        if r[KEY] is not None and (r[KEY] not in newest or order > newest[r[KEY]][0]):
            newest[r[KEY]] = order, r
    assert published.count() == len(newest) > 0
    for r in published.collect():
        kept = newest[r[KEY]][1]
        assert all(r[c] == kept[c] for c in ("owner", "mau", "users", "n_tracks", "premium_mau", "streams"))
        ratio = kept.premium_mau / kept.mau if kept.premium_mau is not None and kept.mau else None
        assert r.mau_premium_ratio == ratio
    broken = spark.table("setlist.playlist_broken_rows")
    assert broken.count() == with_failed_checks(source, rules).where("quarantined").count()
    # The same files again change nothing.
    assert rows_of(jobs.clean_ratios(spark, tables, source_path)) == rows_of(published)


def _build(spark, tables, folder):
    history = spark.read.parquet(f"{tables}/playlist_summary.parquet")
    contracts = spark.read.parquet(f"{tables}/contract_columns.parquet")
    source = contract_from_table(contracts, "source")
    return DailyBuild(
        history.select(*[c.column_name for c in source]), file_layout(source),
        rules_from_table(spark.read.parquet(f"{tables}/quality_rules.parquet")),
        contract_from_table(contracts, "staging"), folder, "streamed_ratios_test",
    )


@pytest.mark.parametrize("stop_in", [None, "report"])
def test_streamed_build_resumes_and_equals_the_batch_build(spark, sf01, tmp_path, monkeypatch, stop_in):
    """Two files arrive before two runs of the stream. In one case the second run first stops after
    its file was loaded and before the report was written."""
    lines = spark.read.parquet(f"{sf01}/landed_lines.parquet")
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    build = _build(spark, sf01, str(tmp_path / "build"))

    def run():
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
        daily_build_stream(stream, build, checkpoint).awaitTermination()

    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    for i, name in enumerate(names):
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(f"{landing}/{i}")
        if i and stop_in:
            def stop(_):
                raise RuntimeError("stopped")

            with monkeypatch.context() as patch:
                patch.setattr(build, "update", stop)
                with pytest.raises(Exception, match="stopped"):
                    run()
        run()
    assert build.report(spark).count() == 39
    assert rows_of(build.report(spark).drop("runs")) == rows_of(jobs.daily_refresh(spark, sf01))


def test_later_batches_do_not_read_the_history_again(spark, sf001, tmp_path):
    build = _build(spark, sf001, str(tmp_path / "build"))
    lines = spark.read.parquet(f"{sf001}/landed_lines.parquet")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    build.load(lines.where(F.col("file_name") == names[0]))
    build.history = build.history.where("raise_error('read again') is null")
    for name in names[1:]:
        build.load(lines.where(F.col("file_name") == name))
    assert rows_of(build.report(spark).drop("runs")) == rows_of(jobs.daily_refresh(spark, sf001))


def test_values_repeated_across_batches_count_once(spark):
    def values(*found):
        return checked_values(spark.createDataFrame([(v,) for v in found], "playlist_uri string"), rule)

    rule = Rule(1, "playlist_uri", "unique", scope="playlist_uri <> 'out of scope'")
    first = value_counts(values("a", "a", "b", "c", None, None, "out of scope", "out of scope"))
    assert newly_repeated(first).first().failures == 1
    known = first.unionByName(values("d", "d", "e"))
    new = value_counts(values("a", "b", "b", "e", "f", "f", "g", None, None, "out of scope"))
    assert newly_repeated(new, known).first().failures == 3
    assert newly_repeated(value_counts(values()), known).first().failures == 0


def test_streamed_build_publishes_when_nothing_fails(spark, sf001, tmp_path):
    build = _build(spark, sf001, str(tmp_path / "build"))
    build.history, build.rules = build.history.limit(50), [r for r in build.rules if r.severity == "warn"]
    build.update(spark)
    assert all(r.published for r in build.report(spark).collect())
    assert spark.table("setlist.streamed_ratios_test").count() == 50
