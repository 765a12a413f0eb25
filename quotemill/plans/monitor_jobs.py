"""Monitoring jobs over intake outcomes and the response log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators import bars as bar_ops
from quotemill.operators import intake as intake_ops
from quotemill.operators import monitoring as mon
from quotemill.operators import responses as resp
from quotemill.operators import sketches
from quotemill.operators import symbols as sym
from quotemill.plans import intake as intake_pipeline
from quotemill.plans.bar_jobs import documents
from quotemill.plans.context import new_work_dir, table
from quotemill.plans.intake_jobs import intake_outcomes
from quotemill.sinks import tables as sinks
from quotemill.sources import landing


def provider_error_rates_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily requests, successes, errors and error rate per provider."""
    return mon.error_rates_daily(intake_outcomes(spark, tables_dir))


def quarantine_reasons_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rejected requests per provider and reason."""
    return mon.quarantine_reasons_by_month(intake_outcomes(spark, tables_dir))


def symbol_failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest and current runs of failed requests per symbol and provider."""
    runs = table(spark, tables_dir, "run_requests")
    return mon.failure_streaks(intake_outcomes(spark, tables_dir), runs)


def stale_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol and provider pairs without a success for more than thirty days."""
    return mon.stale_symbols(intake_outcomes(spark, tables_dir))


def retry_attempt_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts requests needed per provider, and how many ended accepted."""
    classified = resp.classified_final_responses(table(spark, tables_dir, "responses"))
    return mon.retry_stats(classified)


def late_logged_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers logged more than an hour after they were fetched."""
    return mon.late_logged(table(spark, tables_dir, "responses"))


def top_failing_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty symbols with the most failed requests."""
    return mon.top_failing(intake_outcomes(spark, tables_dir), 20)


def run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: answer arrival times, duration and answer count."""
    return mon.run_durations(
        table(spark, tables_dir, "run_requests"), table(spark, tables_dir, "responses")
    )


def _symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sym.normalize_symbol_list(
        table(spark, tables_dir, "run_requests"), table(spark, tables_dir, "watchlist")
    )


def symbol_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols requested under spellings differing only in letter case."""
    return mon.case_collisions(_symbols(spark, tables_dir))


def requested_symbols_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every symbol ever requested, with first and last request and run count."""
    return mon.requested_history(
        _symbols(spark, tables_dir), table(spark, tables_dir, "run_requests")
    )


def payload_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact size statistics of accepted bodies per provider."""
    classified = resp.classified_final_responses(table(spark, tables_dir, "responses"))
    return mon.payload_sizes(classified)


def approx_distinct_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct successfully fetched symbols per provider and month."""
    return sketches.distinct_symbols(intake_outcomes(spark, tables_dir))


def approx_payload_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of accepted body sizes."""
    classified = resp.classified_final_responses(table(spark, tables_dir, "responses"))
    return sketches.payload_size_quantiles(classified)


def approx_top_failing_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy hitters among failing symbols, found in bounded memory."""
    return sketches.top_failing(intake_outcomes(spark, tables_dir), 20)


def rolling_failing_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols failing most in the thirty days up to each day, from stored summaries."""
    path = new_work_dir(spark, "failures")
    sketches.store_daily_failures(intake_outcomes(spark, tables_dir), path)
    return sketches.rolling_top_failing(spark.read.parquet(path))


def requests_during_rate_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests sent to yahoo while it had asked callers to wait."""
    return resp.requests_during_waits(table(spark, tables_dir, "responses"))


def response_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars parsed straight from every accepted answer in the response log."""
    outcomes = intake_outcomes(spark, tables_dir)
    docs = outcomes.where(F.col("status") == "ok").select(
        "run_id", "source", "symbol", "ingest_date", F.col("body").alias("payload")
    )
    ids = ("run_id", "symbol", "ingest_date")
    bars = bar_ops.provider_bars(docs, ids=ids)
    return bars.select(
        "run_id",
        "source",
        "symbol",
        "ingest_date",
        "result_pos",
        "bar_pos",
        "timestamp",
        "open",
        "high",
        "low",
        "close",
        "volume",
    )


def combined_payloads(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Accepted documents of both landing layouts, latest per provider, day, symbol.

    The landing table is written by the intake and read back here; folder files
    carry no run and no fetch time, so a landing-table row beats a file of the
    same day.
    """
    path = new_work_dir(spark, "landing")
    # Kept, as the writer first asks whether there are rows and would match all answers twice.
    landed = intake_ops.landing_rows(intake_outcomes(spark, tables_dir)).checkpoint(eager=True)
    sinks.write_landing(landed, path)
    table_rows = sinks.read_landing(spark, path, whole=start is None and end is None)
    if start is not None:
        table_rows = table_rows.where(F.col("ingest_date") >= F.lit(start))
    if end is not None:
        table_rows = table_rows.where(F.col("ingest_date") <= F.lit(end))
    files = documents(spark, tables_dir, start, end).select(
        F.lit(None).cast("string").alias("run_id"),
        "source",
        "ingest_date",
        "symbol",
        F.lit(None).cast("timestamp").alias("fetched_at"),
        "payload",
    )
    both = table_rows.select(*files.columns).unionByName(files)
    return intake_pipeline.latest_per_key(
        both, ("source", "ingest_date", "symbol"), "payload"
    )


def ingest_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated landing paths (kept for callers that audit the folder)."""
    return landing.dated_paths(table(spark, tables_dir, "landed_files"))
