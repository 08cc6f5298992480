"""Gated publishing: rebuild the ratio table only when staging is sound.

The staging contract is compared first (schema metadata, no scan). Then the checks run over
the staged rows: they read only the scalar columns, so token parsing is pruned away. Only
when no error-level check fails is the ratio table rebuilt, in a second pass that writes a
new version and swaps the catalog table to it. The report is returned either way.

The input is read twice (to check and to write); it is assumed not to change in between.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from setlist.layout import PREMIUM_COLUMNS
from setlist.operators.contracts import ContractColumn, enforce_contract
from setlist.operators.quality import Rule, check_report
from setlist.plans.derived import playlist_ratios
from setlist.plans.staging import stage_playlists
from setlist.sources.tables import publish_table

GATED_REPORT_SCHEMA = (
    "check_id bigint, column_name string, rule string, severity string, failures bigint, "
    "status string, published boolean"
)


def gated_publish(
    checked: DataFrame,
    contract: Sequence[ContractColumn],
    rules: Sequence[Rule],
    build: Callable[[], DataFrame],
    table: str,
    root: str | None = None,
) -> DataFrame:
    """Publishes ``build()`` as the table ``table`` only when ``checked`` holds its contract
    and no error-level rule fails; warnings never block.

    Raises ``ContractError`` (writing nothing) on a contract mismatch. Otherwise returns the
    check report with ``published`` on every row; when not published an existing table stays
    untouched and none is created. ``build`` is called only when publishing."""
    spark = checked.sparkSession
    enforce_contract(f"the input checked for {table}", checked.schema, contract)
    rows = check_report(checked, rules).collect()
    published = not any(r.severity == "error" and r.failures > 0 for r in rows)
    if published:
        publish_table(build(), table, root)
    report = [
        (r.check_id, r.column_name, r.rule, r.severity, r.failures, r.status, published)
        for r in sorted(rows, key=lambda r: r.check_id)
    ]
    return spark.createDataFrame(report, GATED_REPORT_SCHEMA)


def gated_ratio_build(
    source: DataFrame,
    rules: Sequence[Rule],
    staging_contract: Sequence[ContractColumn],
    table: str = "playlist_ratios",
    root: str | None = None,
) -> DataFrame:
    """Checks staging and, when no error-level check fails, replaces the ratio table with
    staged rows plus premium columns and ratios. See ``gated_publish``."""
    return gated_publish(
        stage_playlists(source),
        staging_contract,
        rules,
        lambda: playlist_ratios(stage_playlists(source, PREMIUM_COLUMNS)),
        table,
        root,
    )
