"""Load history operators, freshness and schema contracts."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from setlist.operators.contracts import ContractColumn, ContractError, enforce_contract, schema_problems
from setlist.operators.freshness import check_freshness
from setlist.operators.history import latest_rows, merge_latest
from setlist.plans import jobs

UTC = dt.timezone.utc


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_latest_snapshot_against_brute_force(spark, scale, request):
    tables = request.getfixturevalue(scale)
    source = spark.read.parquet(f"{tables}/playlist_summary.parquet")
    by_key = defaultdict(list)
    for r in source.collect():
        if r.playlist_uri is not None:
            by_key[r.playlist_uri].append(tuple(r))
    got = jobs.latest_snapshot(spark, tables).collect()
    assert len(got) == len(by_key)
    ts = source.columns.index("meta_change_timestamp")
    for r in got:
        rows = by_key[r.playlist_uri]
        newest = max(x[ts] for x in rows)
        assert tuple(r) in [x for x in rows if x[ts] == newest]


def test_merge_is_order_free_and_idempotent(spark, sf001):
    source = spark.read.parquet(f"{sf001}/playlist_summary.parquet")
    loads = [r[0] for r in source.select("meta_change_timestamp").distinct().collect()]
    early = source.where(source.meta_change_timestamp < sorted(loads)[len(loads) // 2])
    late = source.where(source.meta_change_timestamp >= sorted(loads)[len(loads) // 2])
    # Late loads first, then early ones (which must never replace newer rows), then again.
    step = merge_latest(merge_latest(None, late), early)
    again = merge_latest(step, source)
    expected = sorted(tuple(r) for r in latest_rows(source).collect())
    assert sorted(tuple(r) for r in step.collect()) == expected
    assert sorted(tuple(r) for r in again.collect()) == expected


def test_freshness_boundaries(spark):
    loaded = dt.datetime(2026, 7, 1, 3, 0, tzinfo=UTC)
    df = spark.createDataFrame([(loaded,)], "meta_change_timestamp timestamp")
    exact = check_freshness(df, "meta_change_timestamp", loaded + dt.timedelta(days=1)).first()
    assert (exact.age_seconds, exact.status) == (86400, "pass")
    late = check_freshness(df, "meta_change_timestamp", loaded + dt.timedelta(days=1, seconds=1)).first()
    assert (late.age_seconds, late.status) == (86401, "warn")
    frac = check_freshness(df, "meta_change_timestamp", loaded + dt.timedelta(seconds=1.9)).first()
    assert frac.age_seconds == 1
    empty = spark.createDataFrame([], "meta_change_timestamp timestamp")
    none = check_freshness(empty, "meta_change_timestamp", loaded).first()
    assert (none.max_loaded_at, none.age_seconds, none.status) == (None, None, "warn")


def test_source_freshness_job(spark, sf01):
    now = dt.datetime(2026, 7, 2, 0, 0, tzinfo=UTC)
    row = jobs.source_freshness(spark, sf01, now).first()
    newest = spark.read.parquet(f"{sf01}/playlist_summary.parquet").agg({"meta_change_timestamp": "max"}).first()[0]
    assert row.max_loaded_at == newest
    assert row.age_seconds == int((now.replace(tzinfo=None) - newest).total_seconds() // 1)


def test_contract_problems(spark):
    expected = [
        ContractColumn(1, "a", "string"),
        ContractColumn(2, "b", "array<struct<genre:string,genre_rank:bigint>>"),
        ContractColumn(3, "c", "bigint"),
    ]
    ok = spark.createDataFrame([], "c bigint, a string, b array<struct<genre:string,genre_rank:bigint>>")
    assert schema_problems(ok.schema, expected) == []
    bad = spark.createDataFrame([], "a string, b array<struct<genre:string,genre_rank:int>>, d string")
    assert sorted(schema_problems(bad.schema, expected)) == [
        ("b", "array<struct<genre:string,genre_rank:bigint>>", "array<struct<genre:string,genre_rank:int>>", "type"),
        ("c", "bigint", None, "missing"),
        ("d", None, "string", "extra"),
    ]
    with pytest.raises(ContractError):
        enforce_contract("t", bad.schema, expected)


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_contract_jobs_find_no_problem(spark, scale, request):
    tables = request.getfixturevalue(scale)
    assert jobs.source_contract(spark, tables).count() == 0
    assert jobs.staging_contract(spark, tables).count() == 0


def current_rows(spark, source, name):
    from setlist.plans.current import refresh_current

    return sorted(tuple(r) for r in spark.read.parquet(refresh_current(source, name)).collect())


def test_current_table_follows_late_commits_and_corrections(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    source = spark.read.parquet(f"{sf001}/playlist_summary.parquet")
    times = sorted(r[0] for r in source.select("meta_change_timestamp").distinct().collect())
    late = F.col("meta_change_timestamp") == times[-2]
    history = str(tmp_path / "history")
    source.where(~late).write.parquet(history)
    first = current_rows(spark, spark.read.parquet(history), "current_test")
    # A load stamped before the newest one is committed after it was merged.
    source.where(late).write.mode("append").parquet(history)
    second = current_rows(spark, spark.read.parquet(history), "current_test")
    assert first != second == sorted(tuple(r) for r in latest_rows(source).collect())
    # Values are corrected in place; the number of rows stays.
    corrected = source.withColumn("streams", F.lit(7).cast("bigint"))
    corrected.write.mode("overwrite").parquet(history)
    third = current_rows(spark, spark.read.parquet(history), "current_test")
    assert third == sorted(tuple(r) for r in latest_rows(corrected).collect())
