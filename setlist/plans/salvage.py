"""Recovering the sound rows of files that were rejected whole for a few bad records.

A file that lacks a declared column stays rejected: its rows would miss a value each. Of every
other rejected file, the sound records go to the source table and the bad ones to a table of
their own, so that each data record of the file is found in exactly one of the two.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.layout import LOAD_ID
from setlist.plans.landing import judge_landing, source_rows
from setlist.sources.delimited import FileLayout
from setlist.sources.tables import append_rows, read_appended


def salvage_rejected_files(
    spark: SparkSession,
    lines: DataFrame,
    layout: FileLayout,
    source_columns: Sequence[str],
    target_path: str,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Appends the sound records of the rejected files to ``target_path`` in one run and returns
    the bad ones: file_name, line_no, reason, bad_columns and line (its first, where quotes span
    several).

    A record is sound when it has as many fields as its header and every value is of its
    column's type; header columns that are not declared are ignored. Files whose rows are in the
    source already add nothing."""
    landing = judge_landing(lines, layout)
    files = landing.files.where("status = 'rejected' and reason <> 'missing_column'")
    records = landing.records.join(files, "file_name", "left_semi")
    is_bad = F.col("bad_field_count") | (F.size("bad_columns") > 0)
    sound = records.where(~is_bad)
    present = read_appended(spark, target_path)
    if present is not None:
        sound = sound.join(present.select(F.col(LOAD_ID).alias("file_name")), "file_name", "left_anti")
    if not sound.isEmpty():
        loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
        append_rows(source_rows(sound, source_columns, loaded_at), target_path)
    reason = F.when(F.col("bad_field_count"), "field_count").otherwise("bad_value")
    bad = records.where(is_bad).select("file_name", "line_no", reason.alias("reason"), "bad_columns")
    return bad.join(lines.select("file_name", "line_no", "line"), ["file_name", "line_no"])
