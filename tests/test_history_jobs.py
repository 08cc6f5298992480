"""Versions, repaired loads, audiences of labels, and configured outlier rules."""

from __future__ import annotations

import contextlib
import io

import duckdb
from pyspark.sql import functions as F

from setlist.layout import SOURCE_DDL
from setlist.operators.history import extend_history, repeated_loads, version_history, without_reloads
from setlist.operators.quantiles import OutlierRule, outlier_report, outlier_rows
from setlist.plans import jobs
from setlist.plans.derived import label_audience

VERSION_ROWS = [  # key, load time, owner, size
    ("a", 1, "x", 5), ("a", 1, "x", 5), ("a", 2, "x", 5), ("a", 3, "y", None), ("a", 4, "y", None),
    ("a", 5, "x", 5), ("b", 1, "x", 1), ("b", 2, "x", 1), ("b", 2, "x", 2), ("b", 4, "x", 1),
    ("c", 3, None, None), (None, 1, "x", 1),
]
VERSIONS = {
    ("a", 1, 3, "x", 5), ("a", 3, 5, "y", None), ("a", 5, None, "x", 5), ("b", 1, None, "x", 1),
    ("c", 3, None, None, None),
}


def test_versions_at_once_and_load_by_load(spark):
    rows = spark.createDataFrame(VERSION_ROWS, "key string, at int, owner string, size int")
    tracked = ("owner", "size")
    history = version_history(rows, tracked, "key", "at")
    assert sorted(map(tuple, history.collect()), key=str) == sorted(VERSIONS, key=str)
    grown = version_history(rows.where("at = 1"), tracked, "key", "at")
    for at in (2, 3, 4, 5):
        grown = extend_history(grown, rows.where(F.col("at") == at), tracked, "key", "at")
    assert sorted(map(tuple, grown.collect()), key=str) == sorted(VERSIONS, key=str)


def test_versions_of_all_playlists_leave_no_gaps(spark, odd):
    found = jobs.playlist_version_history(spark, odd)
    open_versions = found.where("valid_to is null").groupBy("playlist_uri").count()
    assert found.count() > 0 and open_versions.where("count != 1").count() == 0
    assert found.where("valid_to <= valid_from").count() == 0


def test_repaired_source_equals_sql(spark, sf001):
    repaired = jobs.source_without_reloads(spark, sf001)
    expected = duckdb.sql(f"""
        SELECT count(*), sum(mau) FROM '{sf001}/playlist_summary.parquet' s
        WHERE meta_change_timestamp = (SELECT max(meta_change_timestamp)
            FROM '{sf001}/playlist_summary.parquet' t
            WHERE t.meta_integration_identifier = s.meta_integration_identifier)
    """).fetchall()[0]
    assert tuple(repaired.agg(F.count("*"), F.sum("mau")).first()) == expected
    assert repeated_loads(repaired).count() == 0
    assert without_reloads(repaired).count() == repaired.count()


def test_clean_and_quarantined_rows_make_up_the_source(spark, odd):
    source = spark.read.parquet(f"{odd}/playlist_summary.parquet")
    clean = jobs.quarantine_clean_rows(spark, odd)
    assert clean.columns == source.columns
    assert clean.exceptAll(source).count() == 0
    assert clean.count() + jobs.quarantine_error_rows(spark, odd).count() == source.count()


def test_audience_of_labels(spark):
    given = [
        {"playlist_uri": "a", "mau": 10, "mau_previous_month": 5, "genre_1": " Rock ",
         "genre_2": "rock", "genre_3": "-", "mood_1": "Calm", "premium_mau": 4},
        {"playlist_uri": "b", "mau": 20, "mau_previous_month": None, "genre_1": "ROCK",
         "mood_1": "", "premium_mau": None},
        {"playlist_uri": "c", "mau": None, "mau_previous_month": 0, "mood_1": "sad"},
    ]
    columns = [part.split()[0] for part in SOURCE_DDL.split(", ")]
    source = spark.createDataFrame([tuple(row.get(c) for c in columns) for row in given], SOURCE_DDL)
    found = {tuple(row)[1:] for row in label_audience(source).collect()}
    assert found == {
        ("genre", "rock", 2, 30, 1.0, 0.4), ("mood", "calm", 1, 10, 1.0, 0.4),
        ("mood", "sad", 1, None, None, None),
    }


def test_trend_has_one_row_per_file_and_label(spark, odd):
    found = jobs.genre_mood_trend(spark, odd)
    key = ["meta_integration_identifier", "kind", "label"]
    assert found.count() == found.select(*key).distinct().count() > 0


def test_configured_outlier_rules(spark):
    rows = spark.range(1, 201).select((F.col("id") / 2).alias("x"), F.lit(None).cast("double").alias("y"))
    rules = [OutlierRule("x"), OutlierRule("x", 0.5, "error", "x <= 50"), OutlierRule("y")]
    report, limits = outlier_report(rows, rules)
    assert [tuple(r) for r in report.collect()] == [
        ("x", "warn", 200, 99.0, 2, "warn"), ("x", "error", 100, 25.0, 50, "error"),
        ("y", "warn", 0, None, 0, "pass"),
    ]
    failing = outlier_rows(rows, rules, limits)
    assert failing.count() == 52


def test_current_rows_are_chosen_without_reading_title_words(spark, sf001):
    for job in (jobs.latest_ratios, jobs.check_report_current):
        said = io.StringIO()
        with contextlib.redirect_stdout(said):
            job(spark, sf001).explain("formatted")
        assert "ReadSchema" in said.getvalue() and "tokens:" not in said.getvalue()
