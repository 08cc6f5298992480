"""Loading arrived snapshot files into the append-only source table.

A file is judged whole: any broken header, field count or value rejects all of it. The arrived
records are typed once and stored in the run's folder with the report on their files; what is
loaded, skipped or rejected follows from joins with that report, so no list of files passes
through the driver. The loadable rows go to the source table in one distributed write job with
a folder of its own. The folder counts once the job is complete, so a run that stops part-way
can simply be run again: files of complete runs are skipped, and every file is appended once.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.layout import LOAD_ID, LOAD_KEYS, LOADED_AT
from setlist.operators.contracts import ContractColumn, normalize_type
from setlist.sources.delimited import (
    FileLayout,
    bind_fields,
    file_status,
    header_drift,
    headers,
    parse_lines,
    read_delimited_files,
    status_from_rows,
    typed_rows,
)
from setlist.sources.tables import append_rows, new_run_dir, read_appended

LOG = logging.getLogger(__name__)

#: Rejected files named in the log of a run; the report names them all.
LOGGED_FILES = 100


def file_layout(source_contract: Sequence[ContractColumn]) -> FileLayout:
    """The file columns: the source contract without the load metadata columns."""
    cols = [c for c in source_contract if c.column_name not in LOAD_KEYS]
    return FileLayout(
        tuple(c.column_name for c in cols), tuple(normalize_type(c.data_type) for c in cols)
    )


def landed_status(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """file_name, status, reason, data_rows for every arrived file."""
    return file_status(parse_lines(lines), layout)


def landed_header_drift(lines: DataFrame, layout: FileLayout) -> DataFrame:
    return header_drift(parse_lines(lines), layout)


def landed_text_rows(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Every data record of every file as named text fields: file_name, line_no and the file
    columns, quoting undone and missing-value spellings NULL, no conversion."""
    bound = bind_fields(parse_lines(lines), layout)
    return bound.select("file_name", "line_no", *layout.columns)


def audit_columns(
    df: DataFrame, source_id: str, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Adds the load metadata: one load time for the whole load (default: now, UTC) and the
    identifier of what was loaded, both the same on every row."""
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    return df.withColumns(
        {LOADED_AT: F.lit(loaded_at).cast("timestamp"), LOAD_ID: F.lit(source_id)}
    )


def source_rows(
    typed: DataFrame, source_columns: Sequence[str], loaded_at: dt.datetime, extra: Sequence[str] = ()
) -> DataFrame:
    """Source rows from typed records, in source column order, with the file name as load
    identifier and one load time for the run; ``extra`` columns of the records (such as
    line_no) are kept at the end."""
    meta = {
        LOADED_AT: F.lit(loaded_at).cast("timestamp"),
        LOAD_ID: F.col("file_name"),
    }
    return typed.select(
        *[(meta[c] if c in meta else F.col(c)).alias(c) for c in source_columns], *extra
    )


def landed_rows(
    lines: DataFrame, layout: FileLayout, source_columns: Sequence[str], loaded_at: dt.datetime
) -> DataFrame:
    """Typed source rows of all files, loadable or not."""
    typed = typed_rows(bind_fields(parse_lines(lines), layout), layout)
    return source_rows(typed, source_columns, loaded_at)


@dataclass(frozen=True)
class Landing:
    """Arrived files after parsing: their typed records, and one row per file with ``status``,
    ``reason``, ``data_rows`` and the ``outcome``: ``appended`` for a file to load, ``skipped`` for
    one loaded before, or ``rejected``."""

    records: DataFrame
    files: DataFrame

    def rows(
        self, source_columns: Sequence[str], loaded_at: dt.datetime, condition: str,
        extra: Sequence[str] = (),
    ) -> DataFrame:
        """Source rows of the files that meet a condition on the report."""
        chosen = self.records.join(self.files.where(condition), "file_name", "left_semi")
        return source_rows(chosen, source_columns, loaded_at, extra)


def judge_landing(
    lines: DataFrame, layout: FileLayout, existing: DataFrame | None = None, folder: str | None = None
) -> Landing:
    """Parses and judges arrived files, storing their typed records and the report on them in
    ``folder`` (default: one for this run). ``existing`` is the source they are loaded into."""
    spark = lines.sparkSession
    folder = folder or new_run_dir(spark, "landing")
    parsed = parse_lines(lines)
    # Stored, so that its small size is known and the records needn't be shuffled to meet it.
    headers(parsed, layout).write.parquet(f"{folder}/headers")
    head = spark.read.parquet(f"{folder}/headers")
    typed_rows(bind_fields(parsed, layout, head), layout).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    report = status_from_rows(records, head, layout)
    known = F.lit(False)
    if existing is not None:
        loads = existing.select(F.col(LOAD_ID).alias("file_name")).distinct().withColumn("_known", F.lit(True))
        report = report.join(loads, "file_name", "left")
        known = F.col("_known").isNotNull()
    outcome = F.when(F.col("status") == "rejected", "rejected").when(known, "skipped").otherwise("appended")
    report.select("file_name", "status", "reason", "data_rows", outcome.alias("outcome")).write.parquet(
        f"{folder}/landed_file_status"
    )
    return Landing(records, spark.read.parquet(f"{folder}/landed_file_status"))


@dataclass(frozen=True)
class IngestResult:
    """What a run did: its load time and the report on every arrived file. The properties read
    parts of the report for people and tests."""

    loaded_at: dt.datetime
    files: DataFrame

    @property
    def status(self) -> list[tuple[str, str, str | None, int]]:
        rows = self.files.select("file_name", "status", "reason", "data_rows").collect()
        return sorted(map(tuple, rows))

    def _names(self, outcome: str) -> list[str]:
        return sorted(r[0] for r in self.files.where(F.col("outcome") == outcome).select("file_name").collect())

    @property
    def appended(self) -> list[str]:
        return self._names("appended")

    @property
    def skipped(self) -> list[str]:
        return self._names("skipped")

    @property
    def rejected(self) -> list[tuple[str, str | None]]:
        return [(name, reason) for name, status, reason, _ in self.status if status == "rejected"]


def log_rejected(files: DataFrame) -> None:
    for r in files.where("outcome = 'rejected'").limit(LOGGED_FILES).collect():
        LOG.warning("rejected %s (%s, %d data rows)", r.file_name, r.reason, r.data_rows)


def ingest_landed_files(
    spark: SparkSession,
    lines: DataFrame,
    layout: FileLayout,
    source_columns: Sequence[str],
    target_path: str,
    loaded_at: dt.datetime | None = None,
    existing: DataFrame | None = None,
    folder: str | None = None,
) -> IngestResult:
    """Appends every loadable arrived file not yet in the source to ``target_path``.

    ``existing`` is the current source content used to skip files loaded before (default:
    what is already at ``target_path``). Rejected files add nothing and are reported; the report
    is stored in ``folder`` (default: one for this run)."""
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    if existing is None:
        existing = read_appended(spark, target_path)
    landing = judge_landing(lines, layout, existing, folder)
    log_rejected(landing.files)
    to_load = "outcome = 'appended'"
    if not landing.files.where(to_load).isEmpty():
        append_rows(landing.rows(source_columns, loaded_at, to_load), target_path)
    return IngestResult(loaded_at, landing.files)


def ingest_delimited_files(
    spark: SparkSession,
    path: str,
    layout: FileLayout,
    source_columns: Sequence[str],
    target_path: str,
    loaded_at: dt.datetime | None = None,
) -> IngestResult:
    """Loads tab-separated files on disk (a file, folder or pattern) into the source table at
    ``target_path``: each file is judged whole and appended once, as ``ingest_landed_files``
    does for landed lines."""
    lines = read_delimited_files(spark, path)
    return ingest_landed_files(spark, lines, layout, source_columns, target_path, loaded_at)
