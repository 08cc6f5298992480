"""Data-quality checks over a table, configured as data (one ``Rule`` per check).

A row-level rule becomes a boolean *violation* column, so any number of rules is counted in
one aggregate over one scan; only the uniqueness rule needs a keyed shuffle, and its partial
(map-side) count keeps a hot key from landing whole on one task. A predicate that evaluates
to NULL is not a violation, so only ``not_null`` reports NULLs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_KINDS = ("not_null", "unique", "length_between", "values_between", "expression")
SEVERITIES = ("error", "warn")

REPORT_COLUMNS = ("check_id", "column_name", "rule", "severity", "failures", "status")


@dataclass(frozen=True)
class Rule:
    """One configured check on one column.

    ``min_value``/``max_value`` are inclusive and open when None. ``expression`` is a SQL
    comparison read after the column name, e.g. ``<= streams``. ``scope`` is a SQL condition
    a row must satisfy to be checked; a NULL scope result leaves the row out.
    """

    check_id: int
    column_name: str
    rule: str
    min_value: int | None = None
    max_value: int | None = None
    expression: str | None = None
    scope: str | None = None
    severity: str = "error"

    def __post_init__(self) -> None:
        if self.rule not in RULE_KINDS:
            raise ValueError(f"check {self.check_id}: unknown rule {self.rule!r}")
        if self.severity not in SEVERITIES:
            raise ValueError(f"check {self.check_id}: unknown severity {self.severity!r}")
        if self.rule == "expression" and not self.expression:
            raise ValueError(f"check {self.check_id}: an expression rule needs an expression")

    @property
    def row_level(self) -> bool:
        return self.rule != "unique"


def rules_from_table(rules: DataFrame) -> list[Rule]:
    """Reads a rules table (check_id, column_name, rule, min_value, max_value, expression,
    scope, severity) into ``Rule`` values, ordered by check_id."""
    fields = (
        "check_id", "column_name", "rule", "min_value", "max_value", "expression", "scope",
        "severity",
    )
    rows = rules.select(*fields).collect()
    # Repeated rows are copies; dropping them here avoids a shuffle for a tiny table.
    out = [Rule(**dict(zip(fields, r))) for r in dict.fromkeys(tuple(r) for r in rows)]
    ids = [r.check_id for r in out]
    if len(set(ids)) != len(ids):
        raise ValueError("check_id repeats with different settings in the rules table")
    return sorted(out, key=lambda r: r.check_id)


def in_scope(rule: Rule) -> Column:
    """True for rows the rule applies to; a NULL scope result counts as out of scope."""
    if not rule.scope:
        return F.lit(True)
    return F.coalesce(F.expr(rule.scope), F.lit(False))


def _bounds_violation(value: Column, lo: int | None, hi: int | None) -> Column:
    v = F.lit(False)
    if lo is not None:
        v = v | (value < F.lit(lo))
    if hi is not None:
        v = v | (value > F.lit(hi))
    return v


def violation(rule: Rule) -> Column:
    """True where a row breaks a row-level rule; never NULL."""
    c = F.col(rule.column_name)
    if rule.rule == "not_null":
        bad = c.isNull()
    elif rule.rule == "length_between":
        bad = c.isNotNull() & _bounds_violation(F.length(c), rule.min_value, rule.max_value)
    elif rule.rule == "values_between":
        bad = c.isNotNull() & _bounds_violation(c, rule.min_value, rule.max_value)
    elif rule.rule == "expression":
        bad = ~F.expr(f"`{rule.column_name}` {rule.expression}")
    else:
        raise ValueError(f"check {rule.check_id}: {rule.rule} is not a row-level rule")
    return F.coalesce(bad & in_scope(rule), F.lit(False))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(violation(Rule(0, column, "not_null")))


def check_length_between(
    df: DataFrame, column: str, min_value: int | None, max_value: int | None, where: str | None = None
) -> DataFrame:
    return df.where(violation(Rule(0, column, "length_between", min_value, max_value, scope=where)))


def check_values_between(
    df: DataFrame, column: str, min_value: int | None = None, max_value: int | None = None,
    where: str | None = None,
) -> DataFrame:
    return df.where(violation(Rule(0, column, "values_between", min_value, max_value, scope=where)))


def check_expression(df: DataFrame, column: str, expression: str, where: str | None = None) -> DataFrame:
    return df.where(violation(Rule(0, column, "expression", expression=expression, scope=where)))


def check_unique(df: DataFrame, column: str, where: str | None = None) -> DataFrame:
    """Non-NULL values occurring more than once, with their count. Failures count values,
    not rows."""
    rule = Rule(0, column, "unique", scope=where)
    c = F.col(column)
    return (
        df.where(c.isNotNull() & in_scope(rule))
        .groupBy(c.alias(column))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def _unique_failures_by(df: DataFrame, rule: Rule, keys: Sequence[str], name: str) -> DataFrame:
    c = F.col(rule.column_name)
    per_value = (
        df.where(c.isNotNull() & in_scope(rule))
        .groupBy(*keys, c)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_value.groupBy(*keys).agg(F.count_if(F.col("_n") > 1).alias(name))


def _report_entries(rules: Sequence[Rule], failures: dict[int, Column]) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(r.check_id).cast("bigint").alias("check_id"),
                F.lit(r.column_name).alias("column_name"),
                F.lit(r.rule).alias("rule"),
                F.lit(r.severity).alias("severity"),
                F.coalesce(failures[r.check_id], F.lit(0)).cast("bigint").alias("failures"),
            )
            for r in rules
        ]
    )


def _with_status(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    )


def check_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: check_id, column_name, rule, severity, failures, status.

    All row-level rules are counted in a single global aggregate; each uniqueness rule is a
    scalar subquery over a two-phase grouped count. status is ``pass`` at zero failures and
    the rule's severity otherwise.
    """
    rules = list(rules)
    row_rules = [r for r in rules if r.row_level]
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(violation(r)).alias(f"_f{r.check_id}") for r in row_rules],
    )
    failures: dict[int, Column] = {r.check_id: F.col(f"_f{r.check_id}") for r in row_rules}
    for r in rules:
        if not r.row_level:
            failures[r.check_id] = _unique_failures_by(df, r, (), "_u").scalar()
    return _with_status(counts.select(F.inline(_report_entries(rules, failures))))


def check_report_by(df: DataFrame, rules: Sequence[Rule], keys: Sequence[str]) -> DataFrame:
    """The check report computed separately for each group of ``keys`` (e.g. each load):
    keys, check_id, failures, status. Every group gets a row for every rule."""
    rules = list(rules)
    keys = list(keys)
    row_rules = [r for r in rules if r.row_level]
    grouped = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(violation(r)).alias(f"_f{r.check_id}") for r in row_rules],
    )
    failures: dict[int, Column] = {r.check_id: F.col(f"_f{r.check_id}") for r in row_rules}
    for r in rules:
        if not r.row_level:
            name = f"_u{r.check_id}"
            grouped = grouped.join(_unique_failures_by(df, r, keys, name), keys, "left")
            failures[r.check_id] = F.col(name)
    report = grouped.select(*keys, F.inline(_report_entries(rules, failures)))
    return _with_status(report).select(*keys, "check_id", "failures", "status")


def _failure_entries(rules: Sequence[Rule], value: bool) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(r.check_id).cast("bigint").alias("check_id"),
                F.lit(r.severity).alias("severity"),
                *([F.col(r.column_name).cast("string").alias("failed_value")] if value else []),
                violation(r).alias("_failed"),
            )
            for r in rules
        ]
    )


def _any(columns: Iterable[Column]) -> Column:
    out = F.lit(False)
    for c in columns:
        out = out | c
    return out


def failing_rows(df: DataFrame, rules: Sequence[Rule], carry: Sequence[str]) -> DataFrame:
    """One row per (row-level rule, failing row): check_id, severity, the ``carry`` columns
    and failed_value, the checked value as text. Repeated input rows repeat. A single scan;
    rows that pass every rule are filtered out before the per-rule fan-out."""
    row_rules = [r for r in rules if r.row_level]
    flagged = df.where(_any(violation(r) for r in row_rules))
    entries = F.filter(_failure_entries(row_rules, value=True), lambda s: s["_failed"])
    exploded = flagged.select(*carry, F.inline(entries))
    return exploded.select("check_id", "severity", *carry, "failed_value")


def with_failed_checks(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Adds ``failed_checks`` (ascending ids of every row-level rule the row breaks, any
    severity) and ``quarantined`` (true when one of them is error-level)."""
    row_rules = sorted((r for r in rules if r.row_level), key=lambda r: r.check_id)
    entries = F.filter(_failure_entries(row_rules, value=False), lambda s: s["_failed"])
    failed = F.array_distinct(F.transform(entries, lambda s: s["check_id"]))
    errors = _any(violation(r) for r in row_rules if r.severity == "error")
    return df.withColumns({"failed_checks": failed, "quarantined": errors})
