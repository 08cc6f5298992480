"""Exact quantiles and right-tail outlier checks.

A quantile is the value at a rank. It is found by counting rows per range of values: the range
that holds the wanted rank is cut into finer ranges and counted again, until it holds a single
value. Counts are combined on every task first, so whatever the input, a pass hands on a few
thousand counts per column, and no task gathers values or sketches. The limits found (one value
per column) are then applied as literals: a last pass filters or counts against constants, which
also reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges into which the range of a wanted rank is cut in each pass.
RANGES = 4096

# Accuracy of the sketches behind the aggregate functions: rank error is at most n / accuracy.
DEFAULT_ACCURACY = 100_000


def quantile_fraction(quantile: float, legacy_offset: bool = False) -> float:
    """The fraction to look up. With ``legacy_offset`` the quantile is read as an offset into
    10,000 buckets scaled by 1,000, so 0.99 selects the 0.099 quantile."""
    p = math.floor(quantile * 1000 + 0.5) / 10000 if legacy_offset else float(quantile)
    if not 0.0 <= p <= 1.0:
        raise ValueError(f"quantile fraction {p} is outside [0, 1]")
    return p


def quantile_limit(
    col: Column | str, quantile: float, accuracy: int = DEFAULT_ACCURACY,
    legacy_offset: bool = False,
) -> Column:
    """Aggregate: one approximate quantile of the column's non-NULL values."""
    return F.percentile_approx(col, quantile_fraction(quantile, legacy_offset), accuracy)


def approx_quantiles(col: Column | str, buckets: int, accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Aggregate: ``buckets + 1`` boundaries from the exact minimum to the exact maximum."""
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    c = F.col(col) if isinstance(col, str) else col
    inner = [i / buckets for i in range(1, buckets)]
    middle = F.percentile_approx(c, inner, accuracy) if inner else None
    parts = [F.min(c)] + [middle[i] for i in range(len(inner))] + [F.max(c)]
    return F.array(*parts)


def _range_of(value: Column, low: object, high: object, ranges: int) -> Column:
    """The range, from 0, of a value between ``low`` and ``high``; never falls as values rise."""
    if isinstance(low, int) and high - low < 1 << 63:
        distance, width = (value - F.lit(low)).cast("double"), float(high - low)
    else:
        distance, width = value.cast("double") - F.lit(float(low)), float(high) - float(low)
    return F.least(F.floor(distance / F.lit(width) * F.lit(float(ranges))), F.lit(ranges - 1)).cast("int")


def _rank(fraction: float, rows: int) -> int:
    """The 1-based rank of a quantile: ``ceil(fraction * rows)``, the first row at least."""
    return max(math.ceil(round(fraction * rows, 6)), 1)


def values_at_ranks(
    df: DataFrame, columns: Sequence[Column | str], fractions: Sequence[float], ranges: int = RANGES
) -> list[list[object]]:
    """For every column, its values at the ranks of the ``fractions`` among its non-NULL values
    in ascending order; None for a column without values. NaN counts as NULL."""
    values = {f"_{i}": F.col(c) if isinstance(c, str) else c for i, c in enumerate(columns)}
    decimal = {f.name for f in df.select(*[v.alias(n) for n, v in values.items()]).schema
               if f.dataType.simpleString() in ("double", "float")}
    table = df.select(
        *[(F.nanvl(v, F.lit(None)) if n in decimal else v).alias(n) for n, v in values.items()]
    )
    ends = table.agg(*[f(n).alias(f"{f.__name__}{n}") for n in values for f in (F.count, F.min, F.max)]).first()
    found: dict[tuple[str, float], object] = {}
    # The ranges still open: column, low, high, and the wanted ranks within them.
    open_ranges: list[tuple[str, object, object, dict[int, list[float]]]] = []

    def narrow(name: str, low: object, high: object, ranks: dict[int, list[float]]) -> None:
        if low == high:
            found.update({(name, p): low for wanted in ranks.values() for p in wanted})
        else:
            open_ranges.append((name, low, high, ranks))

    for name in values:
        rows = ends[f"count{name}"]
        if rows:
            ranks: dict[int, list[float]] = {}
            for p in fractions:
                ranks.setdefault(_rank(p, rows), []).append(p)
            narrow(name, ends[f"min{name}"], ends[f"max{name}"], ranks)
    while open_ranges:
        current, open_ranges = open_ranges, []
        for i, counts in enumerate(_count_ranges(table, current, ranges)):
            name, _, _, ranks = current[i]
            passed = 0
            for _, rows, low, high in counts:
                inside = {r - passed: p for r, p in ranks.items() if passed < r <= passed + rows}
                if inside:
                    narrow(name, low, high, inside)
                passed += rows
    return [[found.get((name, p)) for p in fractions] for name in values]


def _count_ranges(
    table: DataFrame, open_ranges: Sequence[tuple[str, object, object, object]], ranges: int
) -> list[list[tuple[int, int, object, object]]]:
    """For every open range the non-empty finer ranges in order: number, rows, least and
    greatest value. All are counted in one pass per type of value."""
    result: list[list[tuple[int, int, object, object]]] = [[] for _ in open_ranges]
    by_type: dict[str, list[int]] = {}
    for i, (name, *_) in enumerate(open_ranges):
        by_type.setdefault(table.schema[name].dataType.simpleString(), []).append(i)
    for members in by_type.values():
        entries = []
        for i in members:
            name, low, high, _ = open_ranges[i]
            value = F.col(name)
            inside = value.between(F.lit(low), F.lit(high))
            entries.append(
                F.when(inside, F.struct(
                    F.lit(i).alias("i"), _range_of(value, low, high, ranges).alias("part"), value.alias("value"),
                ))
            )
        counted = table.select(F.inline(F.array_compact(F.array(*entries)))).groupBy("i", "part").agg(
            F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
        )
        for i, *counts in counted.collect():
            result[i].append(tuple(counts))
    return [sorted(counts, key=lambda c: c[0]) for counts in result]


def bucket_boundaries(df: DataFrame, column: str, buckets: int = 10) -> DataFrame:
    """One row per boundary: bucket_index (0..buckets) and boundary. All NULL when the
    column has no non-NULL value."""
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    (values,) = values_at_ranks(df, [column], [i / buckets for i in range(buckets + 1)])
    kind = df.schema[column].dataType.simpleString()
    return df.sparkSession.createDataFrame(
        list(enumerate(values)), f"bucket_index bigint, boundary {kind}"
    )


def column_limits(
    df: DataFrame, columns: Sequence[str], quantile: float = 0.99, legacy_offset: bool = False
) -> dict[str, object]:
    """One quantile per column; None for a column without non-NULL values."""
    p = quantile_fraction(quantile, legacy_offset)
    return {c: v for c, (v,) in zip(columns, values_at_ranks(df, columns, [p]), strict=True)}


def _literal(value: object, like: DataFrame, column: str) -> Column:
    return F.lit(value).cast(like.schema[column].dataType)


def right_tail_outliers(
    df: DataFrame, column: str, quantile: float = 0.99, legacy_offset: bool = False
) -> DataFrame:
    """Rows whose value is strictly above the column's quantile, with all their
    columns plus ``q_limit``. NULL values never qualify; an all-NULL column flags nothing."""
    limit = column_limits(df, [column], quantile, legacy_offset)[column]
    q_limit = _literal(limit, df, column)
    return df.where(F.col(column) > q_limit).withColumn("q_limit", q_limit)


def metric_limits(
    df: DataFrame, columns: Sequence[str], quantile: float = 0.99
) -> DataFrame:
    """Per column: column_name, non_null_rows, q_limit and above_limit (exact count of rows
    strictly above the limit)."""
    found = column_limits(df, columns, quantile)
    limits = {c: _literal(found[c], df, c) for c in columns}
    counts = df.agg(
        *[F.count(c).alias(f"_n_{i}") for i, c in enumerate(columns)],
        *[F.count_if(F.col(c) > limits[c]).alias(f"_a_{i}") for i, c in enumerate(columns)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_n_{i}").cast("bigint").alias("non_null_rows"),
                limits[c].cast("bigint").alias("q_limit"),
                F.col(f"_a_{i}").cast("bigint").alias("above_limit"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return counts.select(F.inline(entries))


def outliers_by_column(
    df: DataFrame, columns: Sequence[str], carry: Sequence[str], quantile: float = 0.99
) -> DataFrame:
    """One row per (column, row) whose value is strictly above that column's limit:
    column_name, the ``carry`` columns, value and q_limit. Rows above no limit are
    filtered out before the per-column fan-out."""
    found = column_limits(df, columns, quantile)
    limits = {c: _literal(found[c], df, c) for c in columns}
    any_above = F.lit(False)
    for c in columns:
        any_above = any_above | F.coalesce(F.col(c) > limits[c], F.lit(False))
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("bigint").alias("value"),
                limits[c].cast("bigint").alias("q_limit"),
            )
            for c in columns
        ]
    )
    flagged = df.where(any_above).select(
        *carry, F.inline(F.filter(entries, lambda s: s["value"] > s["q_limit"]))
    )
    return flagged.select("column_name", *carry, "value", "q_limit")


@dataclass(frozen=True)
class OutlierRule:
    """A right-tail outlier check of one column; ``scope`` is an SQL condition on the rows it
    looks at."""

    column_name: str
    quantile: float = 0.99
    severity: str = "warn"
    scope: str | None = None

    @property
    def value(self) -> Column:
        column = F.col(self.column_name)
        return F.when(F.expr(self.scope), column) if self.scope else column


def outlier_rows(
    df: DataFrame, rules: Sequence[OutlierRule], limits: Sequence[object]
) -> DataFrame:
    """Every (rule, failing row): the rule's column and severity, the value and its limit, and
    the row's own columns."""
    entries = F.array(
        *[
            F.struct(
                F.lit(r.column_name).alias("column_name"), F.lit(r.severity).alias("severity"),
                r.value.cast("double").alias("value"), F.lit(limit).cast("double").alias("q_limit"),
            )
            for r, limit in zip(rules, limits, strict=True)
        ]
    )
    return df.select(F.inline(F.filter(entries, lambda s: s["value"] > s["q_limit"])), "*")


def outlier_report(
    df: DataFrame, rules: Sequence[OutlierRule]
) -> tuple[DataFrame, list[object]]:
    """One row per rule: column_name, severity, non_null_rows, q_limit, failures and status
    (``pass`` at zero failures, else the severity); and the limits, in the rules' order."""
    fractions = sorted({r.quantile for r in rules})
    found = values_at_ranks(df, [r.value for r in rules], fractions)
    limits = [values[fractions.index(r.quantile)] for values, r in zip(found, rules, strict=True)]
    counts = df.agg(
        *[F.count(r.value).alias(f"_n{i}") for i, r in enumerate(rules)],
        *[F.count_if(r.value > F.lit(limits[i])).alias(f"_f{i}") for i, r in enumerate(rules)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(r.column_name).alias("column_name"), F.lit(r.severity).alias("severity"),
                F.col(f"_n{i}").alias("non_null_rows"),
                F.lit(limits[i]).cast("double").alias("q_limit"),
                F.col(f"_f{i}").alias("failures"),
                F.when(F.col(f"_f{i}") == 0, "pass").otherwise(r.severity).alias("status"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return counts.select(F.inline(entries)), limits
