"""Packing numbered label columns (``genre_1..3``) into ranked arrays of structs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from setlist.functions.names import quote_name, sql_string
from setlist.layout import PLACEHOLDER_LABELS


def pack_ranked(columns: Sequence[str], name: str) -> Column:
    """``array<struct<name, name_rank>>`` with the 1-based column position as the rank."""
    return F.array(
        *[
            F.struct(F.col(c).alias(name), F.lit(i).cast("bigint").alias(f"{name}_rank"))
            for i, c in enumerate(columns, start=1)
        ]
    )


def drop_placeholders(
    arr: Column, field: str, placeholders: Sequence[str] = PLACEHOLDER_LABELS
) -> Column:
    """Drops entries whose label is NULL or exactly a placeholder. Ranks are not renumbered
    and labels are not trimmed; the result is empty, never NULL, when nothing survives."""
    return F.filter(arr, lambda s: s[field].isNotNull() & ~s[field].isin(*placeholders))


def distinct_entries(arr: Column) -> Column:
    """Removes whole-entry duplicates. After ``pack_ranked`` every entry has its own rank, so
    a label repeated at two ranks is kept twice."""
    return F.array_distinct(arr)


def ranked_labels(
    columns: Sequence[str], name: str, placeholders: Sequence[str] = PLACEHOLDER_LABELS
) -> Column:
    """Ranked, placeholder-free labels, e.g. ``playlist_genre`` from ``genre_1..3``."""
    return drop_placeholders(pack_ranked(columns, name), name, placeholders)


def ranked_labels_sql(
    columns: Sequence[str], name: str, placeholders: Sequence[str] = PLACEHOLDER_LABELS
) -> str:
    """``ranked_labels`` as Spark SQL text, for views that outlast the session."""
    entries = ", ".join(
        f"named_struct('{name}', {quote_name(c)}, '{name}_rank', {i}L)" for i, c in enumerate(columns, start=1)
    )
    none = ", ".join(map(sql_string, placeholders))
    return f"filter(array({entries}), s -> s.{name} IS NOT NULL AND s.{name} NOT IN ({none}))"
