"""The playlist jobs, each a function of (spark, tables_dir) returning its result.

``tables_dir`` holds the input tables as ``<name>.parquet``: ``playlist_summary`` (the
append-only source history), ``landed_lines`` (lines of arrived, unloaded files),
``quality_rules`` (the configured checks) and ``contract_columns`` (declared columns of the
source and staged tables). Jobs that store results publish them as catalog tables (a new
version folder under the session's shared work folder, then a catalog swap) or as views, and
return a reader of what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.layout import (
    KEY,
    LOAD_ID,
    LOAD_KEYS,
    LOADED_AT,
    OWNER,
    PREMIUM_COLUMNS,
    RATIO_COLUMNS,
    SOURCE_DDL,
    STAGED_SCALARS,
)
from setlist.operators.contracts import contract_check, contract_from_table, schema_problems
from setlist.operators.freshness import check_freshness
from setlist.operators.history import (
    duplicate_keys,
    latest_rows,
    repeated_loads,
    snapshot_calendar,
    version_history,
    without_reloads,
)
from setlist.operators.quality import (
    check_report,
    check_report_by,
    failing_rows,
    rules_from_table,
    with_failed_checks,
)
from setlist.operators.quantiles import (
    OutlierRule,
    bucket_boundaries,
    metric_limits,
    outlier_report,
    outlier_rows,
    outliers_by_column,
    right_tail_outliers,
)
from setlist.plans.current import refresh_current
from setlist.plans.derived import label_audience, mau_growth, playlist_ratios
from setlist.plans.gating import gated_ratio_build
from setlist.plans.landing import (
    file_layout,
    ingest_landed_files,
    judge_landing,
    landed_header_drift,
    landed_status,
    landed_text_rows,
)
from setlist.plans.ledger import load_by_folder, with_appended
from setlist.plans.salvage import salvage_rejected_files
from setlist.plans.staging import malformed_token_lists, stage_playlists, staged_expressions
from setlist.sources.tables import (
    COLUMN_LISTING_SCHEMA,
    append_rows,
    catalog_name,
    column_listing,
    document_table,
    new_run_dir,
    publish_table,
    publish_view,
    read_appended,
    read_table,
    register_external_table,
    register_table_at,
    table_path,
)

SOURCE = "playlist_summary"
LANDED = "landed_lines"
RULES = "quality_rules"
CONTRACTS = "contract_columns"

STAGED_VIEW = "staged_playlists"
DOCUMENTED_VIEW = "documented_playlists"
GROWING_TABLE = "playlist_source"
GROWING_VIEW = "playlist_source_staged"
RATIO_TABLE = "playlist_ratios"
CURRENT_TABLE = "playlist_current"
FAILURES_TABLE = "playlist_check_failures"
CLEAN_TABLE = "playlist_clean"
QUARANTINE_TABLE = "playlist_quarantine"
BROKEN_TABLE = "playlist_broken_rows"
BAD_LINES_TABLE = "playlist_bad_lines"
CLEAN_CURRENT_TABLE = "playlist_clean_current"
CLEAN_RATIO_TABLE = "playlist_clean_ratios"
REPAIRED_TABLE = "playlist_source_repaired"
VERSIONS_TABLE = "playlist_versions"
RATIO_OUTLIERS_TABLE = "playlist_ratio_outliers"

#: What makes a new version of a playlist.
VERSIONED_COLUMNS = (OWNER, "owner_country", "n_tracks", "playlist_tokens")
RATIO_RULES = tuple(OutlierRule(column) for column in RATIO_COLUMNS)

SOURCE_DESCRIPTION = "Playlist usage snapshots: one row per playlist per loaded file."
STAGED_DESCRIPTION = (
    "Staged playlists: usage counters with parsed title tokens and ranked genres and moods."
)


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SOURCE)


def _rules(spark: SparkSession, tables_dir: str):
    return rules_from_table(read_table(spark, tables_dir, RULES))


def _contract(spark: SparkSession, tables_dir: str, model: str):
    return contract_from_table(read_table(spark, tables_dir, CONTRACTS), model)


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_playlists(_source(spark, tables_dir))


def _metric_columns(staged: DataFrame) -> list[str]:
    return [f.name for f in staged.schema.fields if f.dataType.simpleString() == "bigint"]


# Staging and ratios


def stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the staged playlists as a lasting view that reads the source afresh on each
    query, and returns it."""
    return publish_view(spark, STAGED_VIEW, staged_expressions(), table_path(tables_dir, SOURCE))


def ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the ratio table with staged rows plus premium columns and four ratios."""
    staged = stage_playlists(_source(spark, tables_dir), PREMIUM_COLUMNS)
    path = publish_table(playlist_ratios(staged), RATIO_TABLE)
    return spark.read.parquet(path)


def mau_growth_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with month-over-month growth of monthly listeners (no premium input)."""
    return mau_growth(stage_playlists(_source(spark, tables_dir)))


def malformed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows whose title text cannot be decoded."""
    return malformed_token_lists(_source(spark, tables_dir))


# Checks


def check_report_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configured checks over every staged row, graded pass, warn or error."""
    return check_report(_staged(spark, tables_dir), _rules(spark, tables_dir))


def check_failures_per_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configured checks counted separately for every load (file and load time)."""
    source = _source(spark, tables_dir)
    return check_report_by(stage_playlists(source, LOAD_KEYS), _rules(spark, tables_dir), LOAD_KEYS)


def failing_check_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores one row per (row-level check, failing source row) and returns the stored rows."""
    rows = failing_rows(_source(spark, tables_dir), _rules(spark, tables_dir), (KEY, *LOAD_KEYS))
    rows = rows.select("check_id", "severity", KEY, "failed_value", *LOAD_KEYS)
    return spark.read.parquet(publish_table(rows, FAILURES_TABLE))


def route_rows(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Routes source rows into a clean table and a quarantine table in one write: a row is
    clean when it breaks no error-level row check. Returns the names of the two tables."""
    source = _source(spark, tables_dir)
    routed = with_failed_checks(source, _rules(spark, tables_dir))
    path = publish_table(routed, "playlist_routed", partition_by=("quarantined",))
    source_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields)
    clean, quarantine = catalog_name(spark, CLEAN_TABLE), catalog_name(spark, QUARANTINE_TABLE)
    register_table_at(spark, clean, f"{path}/quarantined=false", source_ddl)
    register_table_at(
        spark, quarantine, f"{path}/quarantined=true", source_ddl + ", failed_checks array<bigint>"
    )
    return clean, quarantine


def quarantine_error_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Splits the source into clean and quarantined rows, and returns the quarantined rows with
    the checks they fail."""
    _, quarantine = route_rows(spark, tables_dir)
    return spark.table(quarantine).select(KEY, OWNER, "failed_checks", LOAD_ID, LOADED_AT)


def quarantine_clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Splits the source into clean and quarantined rows, and returns the clean rows."""
    clean, _ = route_rows(spark, tables_dir)
    return spark.table(clean)


def duplicate_uris(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playlist keys found in more than one source row, with rows and loads."""
    return duplicate_keys(_source(spark, tables_dir))


def repeated_file_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files appended more than once."""
    return repeated_loads(_source(spark, tables_dir))


def source_without_reloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the source with each file's latest load only, and returns it."""
    repaired = without_reloads(_source(spark, tables_dir))
    return spark.read.parquet(publish_table(repaired, REPAIRED_TABLE))


def playlist_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores and returns every playlist's versions of owner, country, size and title words,
    each with the period in which it was valid."""
    staged = stage_playlists(_source(spark, tables_dir), LOAD_KEYS)
    return spark.read.parquet(
        publish_table(version_history(staged, VERSIONED_COLUMNS), VERSIONS_TABLE)
    )


def genre_mood_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audience of every genre and mood by snapshot file, from the latest load of each file,
    without broken rows and exact repeats."""
    checked = with_failed_checks(
        without_reloads(_source(spark, tables_dir)), _rules(spark, tables_dir)
    )
    return label_audience(checked.where("not quarantined").drop("failed_checks", "quarantined").distinct())


def source_freshness(
    spark: SparkSession, tables_dir: str, now: dt.datetime | None = None
) -> DataFrame:
    """Newest load time, its age in whole seconds and pass/warn at one day. ``now``
    defaults to the query's current time."""
    return check_freshness(_source(spark, tables_dir), LOADED_AT, now)


# Contracts and documentation


def _docs(spark: SparkSession, tables_dir: str, model: str) -> dict[str, str | None]:
    return {c.column_name: c.description for c in _contract(spark, tables_dir, model)}


def source_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mismatches between the source table's schema and its declared columns."""
    schema = _source(spark, tables_dir).schema
    return contract_check(spark, schema, _contract(spark, tables_dir, "source"))


def staging_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mismatches between the staged schema and the staging contract. Staging is published
    as a view only when there are none."""
    staged = _staged(spark, tables_dir)
    expected = _contract(spark, tables_dir, "staging")
    if not schema_problems(staged.schema, expected):
        stage(spark, tables_dir)
    return contract_check(spark, staged.schema, expected)


def publish_documented_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the staged view with table and column descriptions, stored with it, and lists
    them."""
    docs = _docs(spark, tables_dir, "staging")
    path = table_path(tables_dir, SOURCE)
    publish_view(spark, DOCUMENTED_VIEW, staged_expressions(), path, STAGED_DESCRIPTION, docs)
    return column_listing(spark, catalog_name(spark, DOCUMENTED_VIEW))


def publish_documented_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registers the source data as a catalog table without rewriting it, stores the
    declared descriptions, and lists them."""
    table = catalog_name(spark, SOURCE)
    register_external_table(spark, table, table_path(tables_dir, SOURCE))
    document_table(spark, table, SOURCE_DESCRIPTION, _docs(spark, tables_dir, "source"))
    return column_listing(spark, table)


def published_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes a growing source table and the staged view over it, loads the arrived files, and
    returns what a later session finds under the two names: every column with its description,
    and the rows that it holds."""
    layout, columns = _layout(spark, tables_dir)
    folder = f"{new_run_dir(spark, 'published_catalog')}/{SOURCE}"
    source = _source(spark, tables_dir).select(*columns)
    append_rows(source, folder)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema)
    names = {"source": catalog_name(spark, GROWING_TABLE), "staging": catalog_name(spark, GROWING_VIEW)}
    register_table_at(spark, names["source"], folder, ddl)
    document_table(spark, names["source"], SOURCE_DESCRIPTION, _docs(spark, tables_dir, "source"))
    publish_view(
        spark, GROWING_VIEW, staged_expressions(), f"{folder}/run-*", STAGED_DESCRIPTION,
        _docs(spark, tables_dir, "staging"),
    )
    ingest_landed_files(spark, read_table(spark, tables_dir, LANDED), layout, columns, folder)
    later, found = spark.newSession(), []
    for model, name in names.items():
        table = later.table(name)
        counts = table.agg(F.count("*"), *[F.count(c) for c in table.columns]).first()
        for column, non_null in zip(column_listing(later, name).collect(), counts[1:], strict=True):
            found.append((model, *column, counts[0], non_null))
    return spark.createDataFrame(
        found, f"model string, {COLUMN_LISTING_SCHEMA}, row_count bigint, non_null_rows bigint"
    ).select("model", "column_name", "ordinal", "data_type", "comment", "row_count", "non_null_rows")


# Quantiles and outliers


def outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows above the approximate 0.99 quantile of monthly_stream30s."""
    staged = stage_playlists(_source(spark, tables_dir))
    return right_tail_outliers(staged, "monthly_stream30s", 0.99)


def outliers_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outlier check with the quantile read as an offset into 10,000 buckets."""
    staged = stage_playlists(_source(spark, tables_dir))
    return right_tail_outliers(staged, "monthly_stream30s", 0.99, legacy_offset=True)


def monthly_stream30s_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, nine approximate deciles and maximum of monthly_stream30s."""
    return bucket_boundaries(_source(spark, tables_dir), "monthly_stream30s", 10)


def metric_quantile_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric staged column: non-NULL rows, 0.99 limit and rows above it."""
    staged = _staged(spark, tables_dir)
    return metric_limits(staged, _metric_columns(staged), 0.99)


def outliers_all_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows above the 0.99 limit of each numeric staged column, one row per (column, row)."""
    source = _source(spark, tables_dir)
    columns = _metric_columns(stage_playlists(source))
    flagged = outliers_by_column(source, columns, (KEY, *LOAD_KEYS), 0.99)
    return flagged.select("column_name", KEY, "value", "q_limit", LOAD_ID, LOADED_AT)


def calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day of the history with its snapshot file: on time, late or missing."""
    return snapshot_calendar(_source(spark, tables_dir))


def audit_ratio_outliers(
    spark: SparkSession, tables_dir: str, rules: tuple[OutlierRule, ...] = RATIO_RULES
) -> DataFrame:
    """Checks the ratio table's columns for right-tail outliers, stores the failing rows with
    their limit, and reports each rule."""
    table = ratios(spark, tables_dir)
    report, limits = outlier_report(table, rules)
    failing = outlier_rows(table.select(KEY, OWNER, *RATIO_COLUMNS), rules, limits)
    publish_table(failing, RATIO_OUTLIERS_TABLE)
    return report


# Current state of each playlist


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the current table (newest row per playlist) and returns it."""
    return spark.read.parquet(refresh_current(_source(spark, tables_dir), CURRENT_TABLE))


def _current(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The newest row of each playlist: its scalar columns, load time and ``extra``. Title words
    and labels are neither read nor shuffled."""
    return latest_rows(_source(spark, tables_dir).select(*STAGED_SCALARS, LOADED_AT, *extra))


def latest_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premium share and growth ratios of each playlist's current row."""
    return playlist_ratios(_current(spark, tables_dir, PREMIUM_COLUMNS)).select(
        KEY, LOADED_AT, "mau", "mau_previous_month", *PREMIUM_COLUMNS,
        "mau_premium_ratio", "mau_previous_month_premium_ratio", "mau_growth_ratio",
        "premium_mau_growth_ratio",
    )


def check_report_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configured checks over the current row of each playlist."""
    return check_report(_current(spark, tables_dir), _rules(spark, tables_dir))


# Arrived files


def _layout(spark: SparkSession, tables_dir: str):
    source_contract = _contract(spark, tables_dir, "source")
    return file_layout(source_contract), [c.column_name for c in source_contract]


def landed_file_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrived file: loaded or rejected, the reason, and its data rows."""
    layout, _ = _layout(spark, tables_dir)
    return landed_status(read_table(spark, tables_dir, LANDED), layout)


def landed_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header columns missing from or unknown to the declared file layout, per file."""
    layout, _ = _layout(spark, tables_dir)
    return landed_header_drift(read_table(spark, tables_dir, LANDED), layout)


def landed_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every arrived data line as named text fields."""
    layout, _ = _layout(spark, tables_dir)
    return landed_text_rows(read_table(spark, tables_dir, LANDED), layout)


def ingest(spark: SparkSession, tables_dir: str, source_path: str | None = None) -> DataFrame:
    """Appends the loadable arrived files not loaded yet to the source table at
    ``source_path`` (default: a new table in this run's folder), stores the report on all files,
    and returns the rows of that table."""
    layout, columns = _layout(spark, tables_dir)
    run = new_run_dir(spark, "ingest")
    source_path = source_path or f"{run}/{SOURCE}"
    ingest_landed_files(
        spark, read_table(spark, tables_dir, LANDED), layout, columns, source_path, folder=run
    )
    appended = read_appended(spark, source_path)
    if appended is None:
        return spark.createDataFrame([], SOURCE_DDL).select(*columns)
    return appended.select(*columns)


def daily_load_ledger(
    spark: SparkSession, tables_dir: str, source_path: str | None = None
) -> DataFrame:
    """Loads the arrived files into the source table, one run per arrival folder, and returns
    what each folder added. The source table is the history and all runs at ``source_path``
    (default: a new folder for this call)."""
    layout, columns = _layout(spark, tables_dir)
    source_path = source_path or f"{new_run_dir(spark, 'daily_load_ledger')}/{SOURCE}"
    history = _source(spark, tables_dir).select(*columns)
    return load_by_folder(spark, read_table(spark, tables_dir, LANDED), layout, history, source_path)


def salvaged_rows(
    spark: SparkSession, tables_dir: str, source_path: str | None = None
) -> DataFrame:
    """Appends the sound rows of rejected files to the source table at ``source_path`` (default: a
    new table in this run's folder), stores their bad lines with the reason, and returns the
    rows of that table."""
    layout, columns = _layout(spark, tables_dir)
    source_path = source_path or f"{new_run_dir(spark, 'salvage')}/{SOURCE}"
    lines = read_table(spark, tables_dir, LANDED)
    publish_table(salvage_rejected_files(spark, lines, layout, columns, source_path), BAD_LINES_TABLE)
    appended = read_appended(spark, source_path)
    if appended is None:
        return spark.createDataFrame([], SOURCE_DDL).select(*columns)
    return appended.select(*columns)


def _loadable(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The source rows of the loadable arrived files, before they are appended."""
    layout, columns = _layout(spark, tables_dir)
    landing = judge_landing(read_table(spark, tables_dir, LANDED), layout)
    return landing.rows(columns, dt.datetime.now(dt.timezone.utc), "status = 'loaded'", extra)


def landed_check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configured checks over the staged rows of the loadable arrived files only; the source
    table is not touched."""
    return check_report(stage_playlists(_loadable(spark, tables_dir)), _rules(spark, tables_dir))


def landed_failing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the arrived files break the row checks, before they are appended: one row per
    (row-level check, failing data row of a loadable file) with the file and line it came
    from and the failed value."""
    rows = _loadable(spark, tables_dir, extra=("line_no",))
    failing = failing_rows(rows, _rules(spark, tables_dir), (LOAD_ID, "line_no", KEY))
    return failing.select(
        "check_id", "severity", F.col(LOAD_ID).alias("file_name"), "line_no", KEY, "failed_value"
    )


# Gated builds


def gated_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds the ratio table only when staging holds its contract and no error-level
    check fails; returns the report with ``published``."""
    return gated_ratio_build(
        _source(spark, tables_dir),
        _rules(spark, tables_dir),
        _contract(spark, tables_dir, "staging"),
        RATIO_TABLE,
    )


def _source_after_loading(
    spark: SparkSession, tables_dir: str, source_path: str | None
) -> DataFrame:
    """The history and all loads at ``source_path`` (default: a new folder for this call), after
    the loadable arrived files have been appended there."""
    layout, columns = _layout(spark, tables_dir)
    run = new_run_dir(spark, "load")
    source_path = source_path or f"{run}/{SOURCE}"
    history = _source(spark, tables_dir).select(*columns)
    ingest_landed_files(
        spark, read_table(spark, tables_dir, LANDED), layout, columns, source_path,
        existing=with_appended(spark, history, source_path), folder=run,
    )
    return with_appended(spark, history, source_path)


def daily_refresh(
    spark: SparkSession, tables_dir: str, source_path: str | None = None
) -> DataFrame:
    """The daily build: append the loadable arrived files to the source, then run the gated
    ratio build over the whole source: the history and all loads at ``source_path`` (default: a
    new table in this run's folder)."""
    source = _source_after_loading(spark, tables_dir, source_path)
    return gated_ratio_build(
        source, _rules(spark, tables_dir), _contract(spark, tables_dir, "staging"), RATIO_TABLE
    )


def clean_ratios(
    spark: SparkSession, tables_dir: str, source_path: str | None = None
) -> DataFrame:
    """The whole build up to the published result: arrived files are loaded, rows that break an
    error-level row check go to the quarantine table, and each playlist's newest clean row is
    checked and published with its ratios.

    Of rows loaded at the same time the one with the greatest file name is kept, then the
    greatest by its other columns. Raises ``ContractError`` when staging breaks its contract; the
    ratio table is replaced only when no error-level check fails."""
    rules = _rules(spark, tables_dir)
    routed = with_failed_checks(_source_after_loading(spark, tables_dir, source_path), rules)
    publish_table(routed.where("quarantined").drop("quarantined"), BROKEN_TABLE)
    clean = routed.where("not quarantined").drop("failed_checks", "quarantined")
    path = publish_table(latest_rows(clean, then_by=(LOAD_ID,)), CLEAN_CURRENT_TABLE)
    kept = spark.read.parquet(path)
    gated_ratio_build(kept, rules, _contract(spark, tables_dir, "staging"), CLEAN_RATIO_TABLE)
    return spark.table(catalog_name(spark, CLEAN_RATIO_TABLE))
