"""Gated publishing of the ratio table, documented tables and views."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from setlist.operators.contracts import ContractColumn, ContractError, contract_from_table
from setlist.operators.history import latest_rows
from setlist.operators.quality import rules_from_table, with_failed_checks
from setlist.plans import jobs
from setlist.plans.gating import gated_ratio_build


def _inputs(spark, tables):
    source = spark.read.parquet(f"{tables}/playlist_summary.parquet")
    rules = rules_from_table(spark.read.parquet(f"{tables}/quality_rules.parquet"))
    contract = contract_from_table(spark.read.parquet(f"{tables}/contract_columns.parquet"), "staging")
    return source, rules, contract


def _location(spark, table):
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")


def test_gate_publishes_clean_and_keeps_table_on_error(spark, sf001, tmp_path):
    source, rules, contract = _inputs(spark, sf001)
    routed = with_failed_checks(latest_rows(source), rules)
    clean = routed.where(F.size("failed_checks") == 0).drop("failed_checks", "quarantined")
    root = str(tmp_path / "tables")
    report = gated_ratio_build(clean, rules, contract, "gate_ratios", root).collect()
    assert len(report) == 39 and all(r.published for r in report)
    assert spark.table("setlist.gate_ratios").count() == clean.count()
    before = _location(spark, "setlist.gate_ratios")

    # Warnings alone still publish: NULL counters only break warn-level checks.
    warn_only = clean.withColumn("n_artists", F.lit(None).cast("bigint"))
    warned = gated_ratio_build(warn_only, rules, contract, "gate_ratios", root).collect()
    assert all(r.published for r in warned)
    assert {r.status for r in warned if r.check_id == 33} == {"warn"}
    published = _location(spark, "setlist.gate_ratios")
    assert published != before

    # The full history repeats keys, an error: the existing table stays as it was.
    blocked = gated_ratio_build(source, rules, contract, "gate_ratios", root).collect()
    assert not any(r.published for r in blocked)
    assert _location(spark, "setlist.gate_ratios") == published


def test_gate_refuses_a_broken_contract(spark, sf001, tmp_path):
    source, rules, contract = _inputs(spark, sf001)
    wrong = contract + [ContractColumn(99, "not_there", "string")]
    with pytest.raises(ContractError):
        gated_ratio_build(source, rules, wrong, "never_written", str(tmp_path))
    assert not spark.catalog.tableExists("setlist.never_written")


def test_documented_source_and_staging(spark, sf001):
    contract = spark.read.parquet(f"{sf001}/contract_columns.parquet")
    for job, model in ((jobs.publish_documented_source, "source"), (jobs.publish_documented_staging, "staging")):
        listing = {r.column_name: r for r in job(spark, sf001).collect()}
        expected = {c.column_name: c for c in contract_from_table(contract, model)}
        assert listing.keys() == expected.keys()
        for name, c in expected.items():
            assert listing[name].comment == c.description
            assert listing[name].ordinal == c.ordinal
            assert listing[name].data_type == c.data_type
    # Documenting the source never rewrites it.
    assert spark.table("setlist.playlist_summary").count() == spark.read.parquet(
        f"{sf001}/playlist_summary.parquet"
    ).count()


def test_quarantine_splits_every_row(spark, sf01):
    quarantined = jobs.quarantine_error_rows(spark, sf01)
    total = spark.read.parquet(f"{sf01}/playlist_summary.parquet").count()
    assert spark.table("setlist.playlist_clean").count() + quarantined.count() == total
    assert quarantined.where(F.size("failed_checks") == 0).count() == 0


def test_published_tables_do_not_clash_with_caller_views(spark, sf001):
    # A caller's own view of the same name is left alone.
    spark.range(3).createOrReplaceTempView("playlist_summary")
    listing = jobs.publish_documented_source(spark, sf001).collect()
    assert len(listing) == 29
    assert spark.table("playlist_summary").count() == 3
    spark.catalog.dropTempView("playlist_summary")



def test_republishing_with_other_columns(spark, tmp_path):
    from setlist.sources.tables import publish_table

    root = str(tmp_path / "tables")
    publish_table(spark.range(3).withColumnRenamed("id", "a"), "shape_test", root)
    publish_table(spark.range(2).selectExpr("id AS b", "'x' AS c"), "shape_test", root)
    assert spark.table("setlist.shape_test").columns == ["b", "c"]
    assert spark.table("setlist.shape_test").count() == 2


def test_append_doubles_and_replace_does_not(spark, tmp_path):
    from setlist.sources.tables import append_rows, publish_table, read_appended

    rows = spark.range(5)
    target = str(tmp_path / "appended")
    append_rows(rows, target)
    append_rows(rows, target)
    assert read_appended(spark, target).count() == 10
    root = str(tmp_path / "tables")
    publish_table(rows, "replace_test", root)
    publish_table(rows, "replace_test", root)
    assert spark.table("setlist.replace_test").count() == 5
