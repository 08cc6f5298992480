"""Catching up on arrived files one folder at a time, with a ledger of what each folder added.

Files arrive in one folder per delivery. Each folder is loaded by a run of its own, in order,
into one lasting source table: a base table and the runs appended since. A run counts once it
is complete. After a stop, files of complete runs are skipped and the others are loaded, so
the next call finishes the work without loss or repeats.

The ledger is derived from the source table and the report on the files, not kept beside them,
so the two can't disagree. A file that arrives late counts for its own folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setlist.layout import KEY, LOAD_ID
from setlist.plans.landing import judge_landing, log_rejected, source_rows
from setlist.sources.delimited import FileLayout
from setlist.sources.tables import append_rows, read_appended


def folder_of(file_name: Column | str) -> Column:
    """The part of a path before its last slash; empty without one."""
    return F.regexp_extract(file_name, r"(?s)\A(.*)/[^/]*\z", 1)


def with_appended(spark: SparkSession, base: DataFrame, target_path: str) -> DataFrame:
    """The source table: the base and all complete runs appended to ``target_path``."""
    appended = read_appended(spark, target_path)
    return base if appended is None else base.unionByName(appended.select(*base.columns))


def load_ledger(files: DataFrame, base: DataFrame, appended: DataFrame | None) -> DataFrame:
    """One row per folder of the reported ``files``: files_loaded, files_rejected, rows_appended,
    new_playlists (keys that neither the base nor an earlier folder held) and source_rows (rows
    of the source up to and including the folder)."""
    report = files.groupBy(folder_of("file_name").alias("folder")).agg(
        F.count_if(F.col("status") == "loaded").alias("files_loaded"),
        F.count_if(F.col("status") == "rejected").alias("files_rejected"),
    )
    if appended is None:
        appended = base.limit(0)
    rows = appended.groupBy(folder_of(LOAD_ID).alias("folder")).agg(F.count("*").alias("rows_appended"))
    # A key of the base has no folder, which sorts before every folder.
    held = base.select(KEY, F.lit(None).cast("string").alias("folder")).unionByName(
        appended.select(KEY, folder_of(LOAD_ID).alias("folder"))
    )
    new = held.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.min(F.struct("folder")).alias("first")
    ).groupBy("first.folder").agg(F.count("*").alias("new_playlists"))
    ledger = report.join(rows, "folder", "left").join(new, "folder", "left").na.fill(0)
    so_far = F.sum("rows_appended").over(Window.orderBy("folder"))
    return ledger.select(
        "folder", "files_loaded", "files_rejected", "rows_appended", "new_playlists",
        (so_far + F.lit(base.count())).alias("source_rows"),
    )


def load_by_folder(
    spark: SparkSession, lines: DataFrame, layout: FileLayout, base: DataFrame, target_path: str
) -> DataFrame:
    """Loads the arrived files that the source lacks, one run per folder in ascending order, and
    returns the ledger."""
    landing = judge_landing(lines, layout, with_appended(spark, base, target_path))
    log_rejected(landing.files)
    to_load = landing.files.where("outcome = 'appended'")
    folders = to_load.select(folder_of("file_name")).distinct().collect()
    for name in sorted(r[0] for r in folders):
        of_folder = F.lit(name) == folder_of("file_name")
        run = landing.records.where(of_folder).join(to_load, "file_name", "left_semi")
        append_rows(source_rows(run, base.columns, dt.datetime.now(dt.timezone.utc)), target_path)
    return load_ledger(landing.files, base, read_appended(spark, target_path))

