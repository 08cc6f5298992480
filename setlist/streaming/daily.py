"""The daily build as one stream: arriving files are loaded, checked and gated batch by batch.

Row checks are counted over the rows that a batch adds, and the counts are summed. The
uniqueness check looks up only the values that a batch brings among those before. Only the first
batch checks the history; it keeps the history's file names and how often each value occurs, and
later batches read those. The work of a batch so follows the batch and the number of different
values, yet its report equals that of the batch job over the whole source.

Each version of the report names the runs of the source table that it has counted. A batch that
is repeated after a stop finds its files loaded, counts what no report has counted yet, and
changes nothing otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from setlist.layout import LOAD_ID, PREMIUM_COLUMNS
from setlist.operators.contracts import ContractColumn, enforce_contract
from setlist.operators.quality import Rule, check_report, in_scope
from setlist.plans.derived import playlist_ratios
from setlist.plans.landing import ingest_landed_files
from setlist.plans.ledger import with_appended
from setlist.plans.staging import stage_playlists
from setlist.sources.delimited import FileLayout
from setlist.sources.tables import append_rows, complete_runs, latest_version, publish_table, read_appended
from setlist.streaming.jobs import start_stream


def checked_values(df: DataFrame, rule: Rule) -> DataFrame:
    """Every ``value`` that a uniqueness rule counts, with ``n`` = 1."""
    c = F.col(rule.column_name)
    return df.where(c.isNotNull() & in_scope(rule)).select(c.alias("value"), F.lit(1).cast("bigint").alias("n"))


def value_counts(values: DataFrame) -> DataFrame:
    """``n``, how often each ``value`` occurs."""
    return values.groupBy("value").agg(F.sum("n").alias("n"))


def newly_repeated(new: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row, ``failures``: the values that occur more than once with the ``new`` value counts
    but didn't in the ``known`` rows of value and n."""
    if known is None:
        return new.agg(F.count_if(F.col("n") > 1).alias("failures"))
    before = known.join(new.select("value"), "value", "left_semi").groupBy("value").agg(F.sum("n").alias("m"))
    both = new.join(before, "value", "left").na.fill(0, ["m"])
    return both.agg(F.count_if((F.col("m") <= 1) & (F.col("m") + F.col("n") > 1)).alias("failures"))


def added_failures(
    added: DataFrame, rules: Sequence[Rule], repeated: Callable[[Rule], DataFrame]
) -> DataFrame:
    """check_id and failures that ``added`` rows bring to a source; ``repeated`` gives those of a
    uniqueness rule."""
    counts = check_report(added, [r for r in rules if r.row_level]).select("check_id", "failures")
    for rule in rules:
        if not rule.row_level:
            check_id = F.lit(rule.check_id).cast("bigint").alias("check_id")
            counts = counts.unionByName(repeated(rule).select(check_id, "failures"))
    return counts


class DailyBuild:
    """The source table, the newest report on it and the gated ratio table, kept in ``folder``.
    ``history`` is what the source starts with; it doesn't change later."""

    def __init__(
        self, history: DataFrame, layout: FileLayout, rules: Sequence[Rule],
        staging_contract: Sequence[ContractColumn], folder: str, table: str,
    ):
        self.history, self.layout, self.rules = history, layout, list(rules)
        self.contract, self.folder, self.table = staging_contract, folder, table
        self.source_path = f"{folder}/source"

    def report(self, spark: SparkSession) -> DataFrame | None:
        """The newest complete report."""
        found = latest_version(spark, f"{self.folder}/report", "version=")
        return spark.read.parquet(found) if found else None

    def load(self, lines: DataFrame, batch_id: int = 0) -> None:
        """Appends the loadable files of a batch and brings the report up to date."""
        spark = lines.sparkSession
        files = self._of_history(spark, "files", lambda: self.history.select(LOAD_ID).distinct())
        ingest_landed_files(
            spark, lines, self.layout, self.history.columns, self.source_path,
            existing=with_appended(spark, files, self.source_path),
        )
        self.update(spark)

    def update(self, spark: SparkSession) -> None:
        """Counts the runs that no report has counted, and replaces the ratio table when no
        error-level check fails over the whole source."""
        newest = latest_version(spark, f"{self.folder}/report", "version=")
        runs = complete_runs(spark, self.source_path)
        if newest is None:
            counted, version = [], 0
            base = added_failures(
                self.history, self.rules, lambda rule: newly_repeated(self._history_values(spark, rule))
            )
        else:
            base, version = spark.read.parquet(newest), int(newest.rsplit("=", 1)[1]) + 1
            counted = base.first()["runs"]
        fresh = sorted(set(runs) - set(counted))
        failures = base.select("check_id", "failures")
        if fresh:
            added = self._runs(spark, fresh)

            def repeated(rule: Rule) -> DataFrame:
                known = self._history_values(spark, rule)
                if counted:
                    known = known.unionByName(checked_values(self._runs(spark, counted), rule))
                return newly_repeated(value_counts(checked_values(added, rule)), known)

            failures = failures.unionByName(added_failures(added, self.rules, repeated))
        elif newest is not None:
            return
        totals = dict(failures.groupBy("check_id").agg(F.sum("failures")).collect())
        enforce_contract(self.table, stage_playlists(self.history).schema, self.contract)
        published = not any(r.severity == "error" and totals[r.check_id] for r in self.rules)
        if published:
            source = with_appended(spark, self.history, self.source_path)
            publish_table(playlist_ratios(stage_playlists(source, PREMIUM_COLUMNS)), self.table)
        rows = [
            (r.check_id, r.column_name, r.rule, r.severity, totals[r.check_id],
             r.severity if totals[r.check_id] else "pass", published, runs)
            for r in self.rules
        ]
        spark.createDataFrame(
            rows,
            "check_id bigint, column_name string, rule string, severity string, failures bigint, "
            "status string, published boolean, runs array<string>",
        ).coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/report/version={version}")

    def _history_values(self, spark: SparkSession, rule: Rule) -> DataFrame:
        return self._of_history(
            spark, f"values-{rule.check_id}", lambda: value_counts(checked_values(self.history, rule))
        )

    def _of_history(self, spark: SparkSession, name: str, derive: Callable[[], DataFrame]) -> DataFrame:
        """Rows derived from the history, stored when they are first needed."""
        path = f"{self.folder}/history/{name}"
        stored = read_appended(spark, path)
        if stored is None:
            append_rows(derive(), path)
            stored = read_appended(spark, path)
        return stored

    def _runs(self, spark: SparkSession, names: Sequence[str]) -> DataFrame:
        paths = [f"{self.source_path}/{name}" for name in names]
        return spark.read.parquet(*paths).select(*self.history.columns)


def daily_build_stream(
    lines: DataFrame, build: DailyBuild, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Runs the daily build on a stream of (file_name, line_no, line) in which every arriving
    file lies whole in one batch, as a file source delivers it."""
    return start_stream(lines.writeStream.foreachBatch(build.load), checkpoint, available_now)
