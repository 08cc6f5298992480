"""Quantiles: every limit must sit at its target rank (n / 10000 ranks are allowed),
checked against the exact sorted values; flagged rows must be exactly those above it."""

from __future__ import annotations

import math
import random

import pytest

from setlist.operators.quantiles import (
    bucket_boundaries,
    metric_limits,
    quantile_fraction,
    right_tail_outliers,
    values_at_ranks,
)
from setlist.plans import jobs


def rank_ok(values: list[int], limit: int, p: float) -> bool:
    """Some 1-based rank held by ``limit`` is within n / 10000 of ceil(p * n)."""
    n = len(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == limit]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= n / 10000


def column_values(spark, tables, column):
    rows = spark.read.parquet(f"{tables}/playlist_summary.parquet").select(column).collect()
    return sorted(r[0] for r in rows if r[0] is not None)


@pytest.mark.parametrize("legacy,p", [(False, 0.99), (True, 0.099)])
def test_right_tail_outliers(spark, sf01, legacy, p):
    job = jobs.outliers_legacy if legacy else jobs.outliers
    out = job(spark, sf01)
    values = column_values(spark, sf01, "monthly_stream30s")
    limits = {r[0] for r in out.select("q_limit").distinct().collect()}
    assert len(limits) == 1
    limit = limits.pop()
    assert rank_ok(values, limit, p)
    assert out.count() == sum(1 for v in values if v > limit)
    assert out.columns[-1] == "q_limit" and len(out.columns) == 22


def test_decile_boundaries(spark, sf01):
    got = sorted(tuple(r) for r in jobs.monthly_stream30s_deciles(spark, sf01).collect())
    values = column_values(spark, sf01, "monthly_stream30s")
    assert [i for i, _ in got] == list(range(11))
    assert got[0][1] == values[0] and got[10][1] == values[-1]
    for i, b in got[1:10]:
        assert rank_ok(values, b, i / 10)
    assert [b for _, b in got] == sorted(b for _, b in got)


def test_metric_limits_and_all_metric_outliers(spark, sf01):
    limits = {r.column_name: r for r in jobs.metric_quantile_limits(spark, sf01).collect()}
    assert len(limits) == 15
    flagged = jobs.outliers_all_metrics(spark, sf01)
    per_column = dict(flagged.groupBy("column_name").count().collect())
    for column, r in limits.items():
        values = column_values(spark, sf01, column)
        assert r.non_null_rows == len(values)
        assert rank_ok(values, r.q_limit, 0.99)
        assert r.above_limit == sum(1 for v in values if v > r.q_limit)
        assert per_column.get(column, 0) == r.above_limit


def test_small_cases(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 1001)], "v bigint")
    out = right_tail_outliers(df, "v", 0.99)
    assert out.count() == 10 and out.first()["q_limit"] == 990
    legacy = right_tail_outliers(df, "v", 0.99, legacy_offset=True)
    assert legacy.count() == 901 and legacy.first()["q_limit"] == 99
    assert quantile_fraction(0.99, legacy_offset=True) == 0.099
    with pytest.raises(ValueError):
        quantile_fraction(1.5)


@pytest.mark.parametrize(
    "rows", [[(5,), (5,), (5,)], [(None,), (None,)], []], ids=["constant", "all_null", "empty"]
)
def test_degenerate_columns_flag_nothing(spark, rows):
    df = spark.createDataFrame(rows, "v bigint")
    assert right_tail_outliers(df, "v", 0.99).count() == 0
    limits = metric_limits(df, ["v"]).first()
    assert limits.above_limit == 0
    b = bucket_boundaries(df, "v", 10).collect()
    assert len(b) == 11
    if not any(r[0] is not None for r in rows):
        assert all(r.boundary is None for r in b) and limits.q_limit is None


@pytest.mark.parametrize("kind", ["bigint", "double"])
@pytest.mark.parametrize("ranges", [2, 7, 4096])
def test_values_at_ranks_are_exact(spark, kind, ranges):
    """Long tails, many equal values, the largest numbers, and a column of few values."""
    pick = random.Random(ranges)
    one = int if kind == "bigint" else float
    wide = [one(pick.choice([0, 0, 1, -5, 2**63 - 1025, -(2**62), int(10 ** pick.uniform(0, 12))])) for _ in range(500)]
    rows = [(v, one(i % 3), None) for i, v in enumerate(wide)] + [(None, None, None)]
    if kind == "double":
        rows.append((float("nan"), 0.1, None))
    df = spark.createDataFrame(rows, f"a {kind}, b {kind}, c {kind}").repartition(3)
    fractions = [0.0, 0.001, 0.1, 0.5, 0.99, 1.0]
    found = values_at_ranks(df, ["a", "b", "c"], fractions, ranges)
    for place, values in enumerate(found):
        ordered = sorted(r[place] for r in rows if r[place] is not None and r[place] == r[place])
        expected = [ordered[max(math.ceil(round(p * len(ordered), 6)), 1) - 1] if ordered else None for p in fractions]
        assert values == expected
