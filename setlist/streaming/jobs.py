"""Structured Streaming versions of the incremental playlist jobs.

Each job reads a table folder as a file stream (every file is processed whole, in one
micro-batch) and keeps its progress in a checkpoint folder, so a stopped query resumes
where it left off:

* staging is stateless and writes through the file sink, whose commit log makes every
  batch appear exactly once;
* the check report and the newest row per playlist build on the result of the batch before,
  which is stored with the checkpoint; a repeated batch starts from the same result again;
* per-load counts are stored by batch, and only the loads that a batch touched are recounted;
* freshness is a streaming aggregation of one row;
* ingestion of arrived files runs the batch loader per micro-batch; a replayed batch finds
  its files already in the source and appends nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from setlist.layout import LOAD_KEYS, LOADED_AT
from setlist.operators.freshness import freshness_status
from setlist.operators.history import merge_latest
from setlist.operators.quality import Rule, in_scope, violation
from setlist.plans.landing import ingest_landed_files
from setlist.plans.staging import stage_playlists
from setlist.sources.delimited import FileLayout
from setlist.sources.tables import count_files, latest_version, stream_path

REPORT_SCHEMA = "check_id bigint, column_name string, rule string, severity string, failures bigint, status string"


#: A run that finds a backlog takes it in about so many batches.
BACKLOG_BATCHES = 4


def files_per_batch(
    spark: SparkSession, path: str, at_least: int = 1, batches: int = BACKLOG_BATCHES
) -> int:
    """How many files at ``path`` a batch takes so that a backlog of any length needs no more than
    so many ``batches``. Each batch also looks at what earlier ones left, so with a fixed
    number of files a long backlog would cost the square of its length."""
    return max(at_least, -(-count_files(spark, path) // batches))


def read_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet table folder (or single file) as a stream of its files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def start_stream(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stage_stream(
    stream: DataFrame, output_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Stages every arriving row and appends it to the staged table at ``output_path``."""
    writer = stage_playlists(stream).writeStream.format("parquet").option("path", output_path)
    return start_stream(writer.outputMode("append"), checkpoint, available_now)


def _unique_column(rules: Sequence[Rule]) -> str | None:
    columns = {r.column_name for r in rules if not r.row_level}
    if len(columns) > 1:
        raise ValueError("a streaming report keeps uniqueness state for one column only")
    return columns.pop() if columns else None


def _flagged(stream: DataFrame, rules: Sequence[Rule], keys: Sequence[str] = ()) -> DataFrame:
    """The keys, the uniqueness column and a flag per rule: ``_f<id>`` for a broken row-level
    rule, ``_n<id>`` for a value that a uniqueness rule counts. Batches so hold no other column."""
    unique_col = _unique_column(rules)
    flags = [
        (violation(r) if r.row_level else F.col(r.column_name).isNotNull() & in_scope(r)).alias(_flag(r))
        for r in rules
    ]
    return stream.select(*keys, *([unique_col] if unique_col else []), *flags)


def _flag(rule: Rule) -> str:
    return f"_f{rule.check_id}" if rule.row_level else f"_n{rule.check_id}"


def _row_counts(flagged: DataFrame, rules: Sequence[Rule], keys: Sequence[str] = ()) -> DataFrame:
    """Failures of every row-level rule, by keys."""
    counts = [F.count_if(_flag(r)).alias(_flag(r)) for r in rules if r.row_level]
    return flagged.groupBy(*keys).agg(F.count("*").alias("_rows"), *counts)


def _value_counts(flagged: DataFrame, rules: Sequence[Rule], keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences of every value of the uniqueness column, by keys."""
    unique_col = _unique_column(rules)
    counts = [F.count_if(_flag(r)).alias(_flag(r)) for r in rules if not r.row_level]
    return flagged.where(F.col(unique_col).isNotNull()).groupBy(*keys, unique_col).agg(*counts)


def _newly_repeated(new: DataFrame, known: DataFrame | None, rules: Sequence[Rule]) -> DataFrame:
    """One row: by uniqueness rule, the values that occur more than once with the ``new`` counts
    but didn't in the ``known`` ones."""
    unique_col = _unique_column(rules)
    names = [_flag(r) for r in rules if not r.row_level]
    before = {n: F.lit(0) for n in names}
    if known is not None:
        earlier = known.join(new.select(unique_col), unique_col, "left_semi").groupBy(unique_col).agg(
            *[F.sum(n).alias(f"_known{n}") for n in names]
        )
        new = new.join(earlier, unique_col, "left")
        before = {n: F.coalesce(f"_known{n}", F.lit(0)) for n in names}
    return new.agg(*[F.count_if((before[n] <= 1) & (before[n] + F.col(n) > 1)).alias(n) for n in names])


def _overwrite_each_batch(
    transform: Callable[[DataFrame], DataFrame], output_path: str
) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(output_path)

    return write


def check_report_stream(
    stream: DataFrame, rules: Sequence[Rule], report_path: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps the check report at ``report_path`` current after every batch.

    A batch adds its own failures to the report before it. Its values of the uniqueness column
    are stored with the checkpoint and looked up among those of earlier batches, so a value
    repeated in different batches is still counted as a duplicate, once."""
    rules = list(rules)
    values_path = f"{checkpoint}/kept/values"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        added = _row_counts(batch, rules).first().asDict()
        if _unique_column(rules):
            stored = f"{values_path}/batch_id={batch_id}"
            _value_counts(batch, rules).write.mode("overwrite").parquet(stored)
            known = None
            if batch_id:
                known = spark.read.parquet(values_path).where(F.col("batch_id") < batch_id)
            added |= _newly_repeated(spark.read.parquet(stored), known, rules).first().asDict()
        before = {}
        if batch_id:
            before = dict(spark.read.parquet(_kept(checkpoint, batch_id - 1)).select("check_id", "failures").collect())
        report = []
        for r in rules:
            failures = before.get(r.check_id, 0) + added[_flag(r)]
            report.append(
                (r.check_id, r.column_name, r.rule, r.severity, failures, r.severity if failures else "pass")
            )
        newest = spark.createDataFrame(report, REPORT_SCHEMA).coalesce(1)
        for path in (_kept(checkpoint, batch_id), report_path):
            newest.write.mode("overwrite").parquet(path)

    return start_stream(_flagged(stream, rules).writeStream.foreachBatch(process), checkpoint, available_now)


def _kept(checkpoint: str, batch_id: int) -> str:
    """Where a batch stores the result that the next one builds on. The results of two batches are
    kept: a batch that is repeated after a stop finds the one before it unchanged."""
    return f"{checkpoint}/kept/result_{batch_id % 2}"


def check_failures_per_load_stream(
    stream: DataFrame, rules: Sequence[Rule], report_path: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Per-load check counts, kept current as loads stream in; a load's rows may span
    batches and a reloaded file is a separate load.

    No streaming state holds the history. Each batch stores its own counts per load and per
    (load, uniqueness value) under ``report_path``, where a repeated batch replaces exactly its
    own. Then only the loads the batch touched are recounted, from the batches that hold rows of
    them, and a new version of the small per-load report is written under
    ``report_path/_versions``. ``read_versioned_report`` reads the newest version."""
    rules = list(rules)
    rows_path, values_path = f"{report_path}/_rows", f"{report_path}/_values"
    versions_path = f"{report_path}/_versions"
    unique_col = _unique_column(rules)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = f"batch_id={batch_id}"
        _row_counts(batch, rules, LOAD_KEYS).write.mode("overwrite").parquet(f"{rows_path}/{own}")
        loads = spark.read.parquet(f"{rows_path}/{own}").select(*LOAD_KEYS)
        stored = spark.read.parquet(rows_path).where(F.col("batch_id") <= batch_id)
        stored = stored.join(loads, list(LOAD_KEYS), "left_semi")
        totals = stored.groupBy(*LOAD_KEYS).agg(
            *[F.sum(_flag(r)).alias(_flag(r)) for r in rules if r.row_level]
        )
        if unique_col:
            _value_counts(batch, rules, LOAD_KEYS).write.mode("overwrite").parquet(f"{values_path}/{own}")
            batches = [r.batch_id for r in stored.select("batch_id").distinct().collect()]
            values = spark.read.parquet(values_path).where(F.col("batch_id").isin(batches))
            names = [_flag(r) for r in rules if not r.row_level]
            repeated = (
                values.join(loads, list(LOAD_KEYS), "left_semi")
                .groupBy(*LOAD_KEYS, unique_col).agg(*[F.sum(n).alias(n) for n in names])
                .groupBy(*LOAD_KEYS).agg(*[F.count_if(F.col(n) > 1).alias(n) for n in names])
            )
            totals = totals.join(repeated, list(LOAD_KEYS), "left")
        entries = F.array(*[
            F.struct(
                F.lit(r.check_id).cast("bigint").alias("check_id"),
                F.coalesce(_flag(r), F.lit(0)).cast("bigint").alias("failures"),
                F.lit(r.severity).alias("severity"),
            )
            for r in rules
        ])
        status = F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity"))
        fresh = totals.select(*LOAD_KEYS, F.inline(entries)).select(
            *LOAD_KEYS, "check_id", "failures", status.alias("status")
        )
        previous = latest_version(spark, versions_path, below=batch_id)
        if previous is not None:
            kept = spark.read.parquet(previous).join(loads, list(LOAD_KEYS), "left_anti")
            fresh = kept.unionByName(fresh)
        fresh.write.mode("overwrite").parquet(f"{versions_path}/{own}")

    writer = _flagged(stream, rules, LOAD_KEYS).writeStream.foreachBatch(process)
    return start_stream(writer, checkpoint, available_now)


def read_versioned_report(spark: SparkSession, report_path: str, schema: str) -> DataFrame:
    """The newest complete version of a report kept by ``check_failures_per_load_stream``."""
    found = latest_version(spark, f"{report_path}/_versions")
    if found is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(found)


def latest_snapshot_stream(
    stream: DataFrame, current_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintains the newest row per playlist at ``current_path``. Each batch is merged into the
    table that the batch before it left, so a late load never replaces a newer row; ties on the
    load time are broken by the row's other columns."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = spark.read.parquet(_kept(checkpoint, batch_id - 1)) if batch_id else None
        merge_latest(current, batch).write.mode("overwrite").parquet(_kept(checkpoint, batch_id))
        # A table can't be overwritten while it is read, so the merged one is copied.
        spark.read.parquet(_kept(checkpoint, batch_id)).write.mode("overwrite").parquet(current_path)

    return start_stream(stream.writeStream.foreachBatch(process), checkpoint, available_now)


def freshness_stream(
    stream: DataFrame, status_path: str, checkpoint: str, now: dt.datetime | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps the freshness row (max_loaded_at, age_seconds, status) current; the newest load
    time is streaming state. ``now`` fixes the judging instant (default: each batch's time)."""
    state = stream.agg(F.max(LOADED_AT).alias("max_loaded_at"))

    def grade(s: DataFrame) -> DataFrame:
        age, status = freshness_status(F.col("max_loaded_at"), now)
        return s.select("max_loaded_at", age.alias("age_seconds"), status.alias("status"))

    writer = state.writeStream.outputMode("complete").foreachBatch(
        _overwrite_each_batch(grade, status_path)
    )
    return start_stream(writer, checkpoint, available_now)


def ingest_stream(
    lines: DataFrame,
    layout: FileLayout,
    source_columns: Sequence[str],
    target_path: str,
    status_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Loads arrived files as they land. ``lines`` streams (file_name, line_no, line) from a
    landing folder where each arriving file is one Parquet file, so a file is always judged
    whole within one batch. Each batch appends its loadable files with the batch's time and
    records every file's status under ``status_path``."""

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        result = ingest_landed_files(
            spark, batch, layout, source_columns, target_path,
            loaded_at=dt.datetime.now(dt.timezone.utc),
        )
        result.files.coalesce(1).write.mode("overwrite").parquet(f"{status_path}/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(load)
    return start_stream(writer, checkpoint, available_now)
