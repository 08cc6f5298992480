"""Source freshness: warn when the newest load is older than a limit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_WARN_AFTER = dt.timedelta(days=1)


def _instant(now: dt.datetime | Column | None) -> Column:
    if now is None:
        return F.current_timestamp()
    if isinstance(now, dt.datetime):
        if now.tzinfo is None:
            raise ValueError("now must be timezone-aware (a UTC instant)")
        return F.lit(now).cast("timestamp")
    return now


def freshness_status(
    max_loaded_at: Column, now: dt.datetime | Column | None = None,
    warn_after: dt.timedelta = DEFAULT_WARN_AFTER,
) -> tuple[Column, Column]:
    """(age_seconds, status) for a newest load time: whole seconds rounded down, and
    ``pass`` up to and including the limit, ``warn`` beyond it or when nothing was loaded."""
    micros = F.unix_micros(_instant(now)) - F.unix_micros(max_loaded_at)
    age = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    limit = int(warn_after.total_seconds())
    status = F.when(age <= F.lit(limit), F.lit("pass")).otherwise(F.lit("warn"))
    return age, status


def check_freshness(
    df: DataFrame, loaded_at: str, now: dt.datetime | Column | None = None,
    warn_after: dt.timedelta = DEFAULT_WARN_AFTER,
) -> DataFrame:
    """One row: max_loaded_at, age_seconds, status. There is no error level."""
    newest = df.agg(F.max(loaded_at).alias("max_loaded_at"))
    age, status = freshness_status(F.col("max_loaded_at"), now, warn_after)
    return newest.select("max_loaded_at", age.alias("age_seconds"), status.alias("status"))
