"""Operators over an append-only load history: newest row per key, repeated keys, reloads.

All of them aggregate with map-side partial aggregation before the shuffle, so a key that
holds a large share of the rows reaches its reducer as one partial row per task rather than
as all of its rows. The one window over a key sees a row per load time, not the key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from setlist.layout import KEY, LOAD_ID, LOAD_KEYS, LOADED_AT


def latest_rows(
    df: DataFrame, key: str = KEY, order_by: str = LOADED_AT, then_by: Sequence[str] = ()
) -> DataFrame:
    """The row with the greatest ``order_by`` for every non-NULL key, columns unchanged.

    Rows tied on the greatest time are broken by ``then_by`` and the remaining columns, NULL
    lowest, so the result is deterministic and re-running over the same input gives the same
    table."""
    others = [*then_by, *[c for c in df.columns if c not in (key, order_by, *then_by)]]
    newest = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(order_by, *others)).alias("_row"))
    )
    return newest.select(key, "_row.*").select(*df.columns)


def merge_latest(
    current: DataFrame | None, updates: DataFrame, key: str = KEY, order_by: str = LOADED_AT
) -> DataFrame:
    """Upserts ``updates`` into a current table keyed by ``key``: a row only replaces one
    with a smaller ``order_by``. Merging is associative, so merging loads one by one in time
    order, all at once, or again after a restart gives the same table."""
    merged = updates if current is None else current.select(*updates.columns).unionByName(updates)
    return latest_rows(merged, key, order_by)


def duplicate_keys(
    df: DataFrame, key: str = KEY, load_keys: Sequence[str] = LOAD_KEYS
) -> DataFrame:
    """Every non-NULL key found in more than one row: key, occurrences (rows) and loads
    (distinct load_keys tuples). Two grouped passes, the first pre-aggregated per load."""
    per_load = (
        df.where(F.col(key).isNotNull())
        .groupBy(key, *load_keys)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_load.groupBy(key)
        .agg(F.sum("_n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("loads"))
        .where(F.col("occurrences") > 1)
    )


def repeated_loads(df: DataFrame, load_id: str = LOAD_ID, loaded_at: str = LOADED_AT) -> DataFrame:
    """Load identifiers (files) found with more than one load time: loads, first_loaded_at,
    last_loaded_at and rows over all loads."""
    per_load = df.groupBy(load_id, loaded_at).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_load.groupBy(load_id)
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.min(loaded_at).alias("first_loaded_at"),
            F.max(loaded_at).alias("last_loaded_at"),
            F.sum("_n").cast("bigint").alias("rows"),
        )
        .where(F.col("loads") > 1)
    )


def without_reloads(
    df: DataFrame, load_id: str = LOAD_ID, loaded_at: str = LOADED_AT
) -> DataFrame:
    """The rows of every file's latest load. A later load replaces earlier ones of the same
    file whole; rows repeated within it stay repeated."""
    newest = df.groupBy(load_id).agg(F.max(loaded_at).alias(loaded_at))
    return df.join(newest, [load_id, loaded_at], "left_semi").select(*df.columns)


def version_history(
    df: DataFrame, tracked: Sequence[str], key: str = KEY, at: str = LOADED_AT
) -> DataFrame:
    """The versions of every non-NULL key: ``key``, ``valid_from``, ``valid_to`` (NULL while
    current) and the ``tracked`` columns.

    A version lasts while the tracked values stay equal from one load time to the next, NULL
    counting as a value. A time at which the key's rows disagree is ignored."""
    values = F.struct(*tracked)
    times = (
        df.where(F.col(key).isNotNull())
        .groupBy(key, F.col(at).alias("valid_from"))
        .agg(F.min(values).alias("_values"), F.max(values).alias("_other"))
        .where(F.col("_values").eqNullSafe(F.col("_other")))
    )
    in_time = Window.partitionBy(key).orderBy("valid_from")
    before = F.lag("_values").over(in_time)
    changes = times.withColumn("_new", ~before.eqNullSafe(F.col("_values"))).where("_new")
    return changes.select(
        key, "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "_values.*"
    )


def extend_history(
    history: DataFrame, later: DataFrame, tracked: Sequence[str], key: str = KEY, at: str = LOADED_AT
) -> DataFrame:
    """``history`` brought up to date with rows loaded after all of its own: the current
    version of a key goes on or is closed where its values change. Adding loads one by one
    gives the same versions as building the history at once."""
    current = F.col("valid_to").isNull()
    seen = history.where(current).select(key, F.col("valid_from").alias(at), *tracked)
    newer = version_history(seen.unionByName(later.select(key, at, *tracked)), tracked, key, at)
    return history.where(~current).unionByName(newer)


#: The eight digits of a snapshot file's day, right before its ending.
FILE_DAY_PATTERN = r"([0-9]{4})([0-9]{2})([0-9]{2})\.txt\z"
DAY_SECONDS = 86_400


def file_day(load_id: Column | str = LOAD_ID) -> Column:
    """The day that a snapshot file's name gives; NULL when it gives no valid one."""
    parts = [F.regexp_extract(load_id, FILE_DAY_PATTERN, i) for i in (1, 2, 3)]
    return F.concat_ws("-", *parts).try_cast("date")


def snapshot_calendar(df: DataFrame, key: str = KEY, grace_seconds: int = DAY_SECONDS) -> DataFrame:
    """One row per day from the first snapshot day to the last: snapshot_day, loads,
    first_loaded_at, playlists (distinct keys) and status.

    A day without a file is ``missing``; one whose first load ran more than ``grace_seconds`` after
    the day's end (midnight UTC) is ``late``; others are ``on_time``. Rows whose file name gives no
    day are left out."""
    dated = df.withColumn("snapshot_day", file_day()).where("snapshot_day is not null")
    loads = dated.groupBy("snapshot_day", *LOAD_KEYS).agg(F.lit(1).alias("_n")).groupBy("snapshot_day").agg(
        F.count("*").alias("loads"), F.min(LOADED_AT).alias("first_loaded_at")
    )
    held = dated.where(F.col(key).isNotNull()).select("snapshot_day", key).distinct()
    playlists = held.groupBy("snapshot_day").agg(F.count("*").alias("playlists"))
    days = loads.agg(F.min("snapshot_day").alias("first"), F.max("snapshot_day").alias("last")).where(
        "first is not null"
    ).select(F.explode(F.sequence("first", "last")).alias("snapshot_day"))
    due = (F.unix_date("snapshot_day") + 1).cast("bigint") * DAY_SECONDS + grace_seconds
    status = (
        F.when(F.col("first_loaded_at").isNull(), "missing")
        .when(F.unix_micros("first_loaded_at") > due * 1_000_000, "late")
        .otherwise("on_time")
    )
    return days.join(loads, "snapshot_day", "left").join(playlists, "snapshot_day", "left").select(
        "snapshot_day", F.coalesce("loads", F.lit(0)).alias("loads"), "first_loaded_at",
        F.coalesce("playlists", F.lit(0)).alias("playlists"), status.alias("status"),
    )
