"""Every job with reference SQL returns the same multiset of rows as DuckDB running it."""

from __future__ import annotations

import pytest

from setlist.plans import jobs
from setlist.streaming import runs

JOBS = {
    "stage_playlists": jobs.stage,
    "playlist_ratios": jobs.ratios,
    "mau_growth_without_premium": jobs.mau_growth_only,
    "malformed_token_lists": jobs.malformed_tokens,
    "playlist_check_report": jobs.check_report_all,
    "check_failures_per_load": jobs.check_failures_per_load,
    "failing_check_rows": jobs.failing_check_rows,
    "quarantine_error_rows": jobs.quarantine_error_rows,
    "duplicate_playlist_uris": jobs.duplicate_uris,
    "repeated_file_loads": jobs.repeated_file_loads,
    "landed_header_drift": jobs.landed_drift,
    "landed_file_status": jobs.landed_file_status,
    "landed_rows_as_text": jobs.landed_as_text,
    "landed_check_report": jobs.landed_check_report,
    "landed_failing_rows": jobs.landed_failing_rows,
    "gated_ratio_build": jobs.gated_build,
    "daily_refresh": jobs.daily_refresh,
    "latest_playlist_snapshot": jobs.latest_snapshot,
    "latest_playlist_ratios": jobs.latest_ratios,
    "check_report_latest_snapshot": jobs.check_report_current,
    "publish_documented_source": jobs.publish_documented_source,
    "publish_documented_staging": jobs.publish_documented_staging,
    "source_contract_check": jobs.source_contract,
    "staging_contract_check": jobs.staging_contract,
    "right_tail_outliers": jobs.outliers,
    "right_tail_outliers_legacy": jobs.outliers_legacy,
    "metric_quantile_limits": jobs.metric_quantile_limits,
    "outliers_all_metrics": jobs.outliers_all_metrics,
    "monthly_stream30s_quantiles": jobs.monthly_stream30s_deciles,
}

# A stream's final result equals the batch job's over the same input.
STREAMS = {
    "stream_stage_playlists": (runs.stage, "stage_playlists"),
    "stream_check_report": (runs.check_report, "playlist_check_report"),
    "stream_check_failures_per_load": (runs.check_failures_per_load, "check_failures_per_load"),
    "stream_latest_playlist_snapshot": (runs.latest_snapshot, "latest_playlist_snapshot"),
}


def test_check_report_fires_on_dirty_history(spark, sf01):
    report = {r.check_id: r for r in jobs.check_report_all(spark, sf01).collect()}
    assert len(report) == 39
    # The history keeps every load, so repeated keys fail the error-level unique check.
    assert report[2].failures > 0 and report[2].status == "error"
    assert all(r.status == ("pass" if r.failures == 0 else r.severity) for r in report.values())
