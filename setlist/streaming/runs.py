"""The streaming jobs run over a tables folder: each function of (spark, tables_dir)
starts its stream with the available-now trigger (process everything that has arrived,
then stop), waits, and returns the result the stream keeps current. Checkpoints and
outputs go to a fresh folder under the session's shared work folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from setlist.layout import SOURCE_DDL
from setlist.operators.contracts import contract_from_table
from setlist.operators.quality import rules_from_table
from setlist.plans.landing import file_layout
from setlist.sources.tables import new_run_dir, read_appended, read_table, table_path
from setlist.streaming import jobs as stream_jobs

SOURCE = "playlist_summary"
PER_LOAD_SCHEMA = (
    "meta_integration_identifier string, meta_change_timestamp timestamp, check_id bigint, "
    "failures bigint, status string"
)


def _source_stream(
    spark: SparkSession, tables_dir: str, batches: int = stream_jobs.BACKLOG_BATCHES
) -> DataFrame:
    schema, path = read_table(spark, tables_dir, SOURCE).schema, table_path(tables_dir, SOURCE)
    at_once = stream_jobs.files_per_batch(spark, path, batches=batches)
    return stream_jobs.read_stream(spark, path, schema, at_once)


def _rules(spark: SparkSession, tables_dir: str):
    return rules_from_table(read_table(spark, tables_dir, "quality_rules"))


def stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages the source as a stream into a staged table; returns the staged table. Rows are
    staged one by one, so a batch of any size needs no more memory. A backlog is taken in two
    large ones, as cores are idle at the end of each batch."""
    run = new_run_dir(spark, "stream_stage")
    stream_jobs.stage_stream(
        _source_stream(spark, tables_dir, batches=2), f"{run}/staged", f"{run}/checkpoint"
    ).awaitTermination()
    return spark.read.parquet(f"{run}/staged")


def check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The check report kept current over the source stream; returns its final state."""
    run = new_run_dir(spark, "stream_check_report")
    stream_jobs.check_report_stream(
        _source_stream(spark, tables_dir), _rules(spark, tables_dir), f"{run}/report",
        f"{run}/checkpoint",
    ).awaitTermination()
    return spark.read.parquet(f"{run}/report")


def check_failures_per_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-load check counts kept current over the source stream."""
    run = new_run_dir(spark, "stream_check_failures_per_load")
    stream_jobs.check_failures_per_load_stream(
        _source_stream(spark, tables_dir), _rules(spark, tables_dir), f"{run}/report",
        f"{run}/checkpoint",
    ).awaitTermination()
    return stream_jobs.read_versioned_report(spark, f"{run}/report", PER_LOAD_SCHEMA)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest row per playlist, maintained over the source stream."""
    run = new_run_dir(spark, "stream_latest_snapshot")
    stream_jobs.latest_snapshot_stream(
        _source_stream(spark, tables_dir), f"{run}/current", f"{run}/checkpoint"
    ).awaitTermination()
    return spark.read.parquet(f"{run}/current")


def source_freshness(
    spark: SparkSession, tables_dir: str, now: dt.datetime | None = None
) -> DataFrame:
    """Freshness of the source, monitored over its stream."""
    run = new_run_dir(spark, "stream_source_freshness")
    stream_jobs.freshness_stream(
        _source_stream(spark, tables_dir), f"{run}/freshness", f"{run}/checkpoint", now
    ).awaitTermination()
    return spark.read.parquet(f"{run}/freshness")


def ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the arrived files of the landing table as a stream into a source table in this
    run's folder; returns the appended rows. One batch takes all lines that are there, since a
    file's lines may lie in several parts of the table and a file is judged whole."""
    run = new_run_dir(spark, "stream_ingest")
    contract = contract_from_table(read_table(spark, tables_dir, "contract_columns"), "source")
    columns = [c.column_name for c in contract]
    landing = table_path(tables_dir, "landed_lines")
    lines = stream_jobs.read_stream(spark, landing, read_table(spark, tables_dir, "landed_lines").schema)
    stream_jobs.ingest_stream(
        lines, file_layout(contract), columns, f"{run}/{SOURCE}", f"{run}/file_status",
        f"{run}/checkpoint",
    ).awaitTermination()
    appended = read_appended(spark, f"{run}/{SOURCE}")
    if appended is None:
        return spark.createDataFrame([], SOURCE_DDL).select(*columns)
    return appended.select(*columns)
