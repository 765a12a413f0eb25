"""Queries against independent DuckDB statements of their results."""

import datetime as dt

import duckdb
import pytest

from quotemill.plans import bar_jobs, intake_jobs, monitor_jobs, reference_sql, transform_jobs

TABLES = ("responses", "run_requests", "watchlist", "landed_files", "curated_bars")

CASES = [
    (intake_jobs.final_attempts, reference_sql.FINAL_ATTEMPT_PER_REQUEST),
    (intake_jobs.classify_responses, reference_sql.FINAL_ANSWER_STATUS),
    (intake_jobs.normalize_symbol_list, reference_sql.REQUESTED_SYMBOLS_PER_RUN),
    (intake_jobs.request_plan, reference_sql.REQUESTS_PER_PROVIDER),
    (intake_jobs.run_summary, reference_sql.SYMBOLS_FETCHED_PER_RUN),
    (intake_jobs.yahoo_rate_limits, reference_sql.YAHOO_RETRY_WAITS),
    (monitor_jobs.run_durations, reference_sql.RUN_ANSWER_TIMES),
    (monitor_jobs.late_logged_responses, reference_sql.ANSWERS_LOGGED_LATE),
    (bar_jobs.ingest_date_from_path, reference_sql.DATED_LANDING_PATHS),
    (bar_jobs.late_landed_files, reference_sql.FILES_COPIED_LATE),
    (bar_jobs.landing_storage_by_month, reference_sql.LANDING_BYTES_PER_MONTH),
    (bar_jobs.landed_file_scan, reference_sql.ACCEPTED_LANDING_DOCUMENTS),
    (bar_jobs.symbol_from_file_name, reference_sql.FILE_NAME_SYMBOLS),
    (transform_jobs.curated_latest_bar, reference_sql.LATEST_CURATED_BAR),
    (transform_jobs.partition_inventory, reference_sql.CURATED_PARTITION_SIZES),
    (transform_jobs.read_symbol_history, reference_sql.WATCHLIST_HISTORY),
    (intake_jobs.run_summary_selected_policy, reference_sql.SYMBOLS_FETCHED_PER_RUN_SELECTED),
    (intake_jobs.route_landing_quarantine, reference_sql.DESTINATION_PER_REQUEST),
    (intake_jobs.alpha_vantage_validity, reference_sql.ALPHA_VANTAGE_ANSWER_VALID),
    (intake_jobs.yahoo_validity, reference_sql.YAHOO_ANSWER_VALID),
    (intake_jobs.finnhub_validity, reference_sql.FINNHUB_ANSWER_VALID),
    (monitor_jobs.provider_error_rates_daily, reference_sql.PROVIDER_DAILY_ERROR_RATES),
    (monitor_jobs.quarantine_reasons_by_month, reference_sql.REJECTIONS_PER_MONTH),
    (monitor_jobs.top_failing_symbols, reference_sql.MOST_FAILING_SYMBOLS),
    (monitor_jobs.stale_symbols, reference_sql.PAIRS_WITHOUT_RECENT_SUCCESS),
    (monitor_jobs.retry_attempt_stats, reference_sql.ATTEMPTS_PER_REQUEST),
    (monitor_jobs.payload_size_stats, reference_sql.ACCEPTED_BODY_SIZES),
    (monitor_jobs.requested_symbols_history, reference_sql.SYMBOL_REQUEST_HISTORY),
    (monitor_jobs.symbol_failure_streaks, reference_sql.FAILURE_RUNS_PER_PAIR),
    (monitor_jobs.symbol_case_collisions, reference_sql.CASE_VARIANT_SYMBOLS),
    (bar_jobs.missed_run_days, reference_sql.WEEKDAYS_WITHOUT_DOCUMENTS),
    (bar_jobs.alpha_vantage_bars, reference_sql.ALPHA_VANTAGE_DOCUMENT_BARS),
    (bar_jobs.yahoo_bars, reference_sql.YAHOO_DOCUMENT_BARS),
    (bar_jobs.finnhub_bars, reference_sql.FINNHUB_DOCUMENT_BARS),
    (bar_jobs.union_provider_bars, reference_sql.ALL_DOCUMENT_BARS),
    (bar_jobs.dedupe_bars, reference_sql.LATEST_BAR_PER_KEY),
    (bar_jobs.bar_count, reference_sql.BARS_AFTER_DEDUPE),
    (bar_jobs.enrich_bars, reference_sql.BARS_WITH_LOAD_STAMP),
    (bar_jobs.bar_preview, reference_sql.FIRST_BARS_OF_LOAD),
    (bar_jobs.provider_coverage, reference_sql.DAILY_PROVIDER_COVERAGE),
    (bar_jobs.ohlc_sanity_violations, reference_sql.PRICE_RULE_BREAKS),
    (bar_jobs.null_value_bars, reference_sql.MISSING_VALUE_COUNTS),
    (bar_jobs.yahoo_intraday_daily_rollup, reference_sql.YAHOO_DAILY_BARS),
    (bar_jobs.provider_close_disagreement, reference_sql.DAILY_CLOSE_PAIRS),
    (bar_jobs.duplicate_bar_audit, reference_sql.REPEATED_BAR_KEYS),
    (transform_jobs.unloaded_bars, reference_sql.BARS_NOT_IN_CURATED),
    (transform_jobs.replace_mode_history_loss, reference_sql.ROWS_LOST_BY_DAY_REPLACE),
    (intake_jobs.provider_notice_detection, reference_sql.NOTICES_PER_ANSWER),
    (bar_jobs.empty_provider_fallback, reference_sql.LATEST_DAY_PROVIDER_VOLUME),
    (monitor_jobs.response_bars, reference_sql.ANSWER_BARS),
    (monitor_jobs.combined_payloads, reference_sql.DOCUMENTS_FROM_BOTH_LAYOUTS),
    (intake_jobs.quarantine_documents, reference_sql.QUARANTINE_DOCUMENT_PER_REJECTION),
    (intake_jobs.symbol_status, reference_sql.STATUS_PER_RUN_SYMBOL),
    (bar_jobs.checkpoint_files_parse, reference_sql.RUN_SUMMARY_FILES),
    (bar_jobs.daily_bar_gaps, reference_sql.DAILY_SERIES_GAPS),
]

LOADS = [
    (transform_jobs.curated_partition_write, reference_sql.CURATED_AFTER_FULL_REPLACE),
    (transform_jobs.transform_range_backfill, reference_sql.CURATED_AFTER_FULL_MERGE),
    (transform_jobs.transform_day_replace, reference_sql.CURATED_AFTER_DAY_REPLACE),
    (transform_jobs.transform_day_merge, reference_sql.CURATED_AFTER_DAY_MERGE),
    (transform_jobs.replay_missed_days, reference_sql.CURATED_AFTER_REPLAY),
    (intake_jobs.landing_write, reference_sql.LANDED_DOCUMENTS),
    (intake_jobs.quarantine_write, reference_sql.QUARANTINED_REQUESTS),
    (intake_jobs.latest_landed_payloads, reference_sql.LATEST_DOCUMENT_PER_KIND),
]


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, list):
        return tuple(value)
    return value


def _sorted(rows):
    normed = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(normed, key=lambda r: tuple((v is None, str(v)) for v in r))


def _duckdb(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    result = _duckdb(folder).execute(sql)
    columns = [d[0] for d in result.description]
    expected = _sorted(result.fetchall())
    got = _sorted(job(spark, folder).select(*columns).collect())
    assert got == expected


@pytest.mark.parametrize("job,sql", LOADS, ids=[c[0].__name__ for c in LOADS])
def test_load_matches_reference_sql(spark, data_root, job, sql):
    folder = f"{data_root}/sf0.001"
    result = _duckdb(folder).execute(sql)
    columns = [d[0] for d in result.description]
    expected = _sorted(result.fetchall())
    got = _sorted(job(spark, folder).select(*columns).collect())
    assert got == expected
