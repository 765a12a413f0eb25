"""Intake jobs over ``run_requests``, ``responses`` and ``watchlist``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import intake as ops
from quotemill.operators import responses as resp
from quotemill.operators import symbols as sym
from quotemill.plans import intake as pipeline
from quotemill.plans.context import new_work_dir, table


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        table(spark, tables_dir, "run_requests"),
        table(spark, tables_dir, "responses"),
        table(spark, tables_dir, "watchlist"),
    )


def intake_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full outcome rows of every run (with the columns later steps need)."""
    return ops.outcomes(*_inputs(spark, tables_dir))


def intake_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the intake of every run: outcomes, landing, quarantine, summaries.

    Returns the outcome of every planned request; the tables are written
    under a fresh folder of the shared work area.
    """
    result = pipeline.run_intake(
        spark, *_inputs(spark, tables_dir), new_work_dir(spark, "intake")
    )
    return result.outcomes.select(*ops.OUTCOME_COLUMNS)


def intake_dry_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate-only intake of every run: statuses and summaries, no documents."""
    result = pipeline.run_intake(
        spark, *_inputs(spark, tables_dir), new_work_dir(spark, "intake-dry"), all_dry=True
    )
    return result.outcomes.select(*ops.OUTCOME_COLUMNS)


def landing_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted documents written to the landing table and read back."""
    result = pipeline.run_intake(
        spark, *_inputs(spark, tables_dir), new_work_dir(spark, "intake")
    )
    return pipeline.read_landing(spark, result.landing_path, whole=True)


def quarantine_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected requests written to the quarantine table and read back."""
    result = pipeline.run_intake(
        spark, *_inputs(spark, tables_dir), new_work_dir(spark, "intake")
    )
    return pipeline.read_quarantine(spark, result.quarantine_path, whole=True)


def run_summary_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run summaries with per-symbol records, written and read back."""
    result = pipeline.run_intake(
        spark, *_inputs(spark, tables_dir), new_work_dir(spark, "intake")
    )
    return pipeline.read_summaries(spark, result.summary_path, whole=True)


def latest_landed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest landed and quarantined document per provider, day and symbol."""
    result = pipeline.run_intake(
        spark, *_inputs(spark, tables_dir), new_work_dir(spark, "intake")
    )
    return pipeline.latest_documents(
        pipeline.read_landing(spark, result.landing_path, whole=True),
        pipeline.read_quarantine(spark, result.quarantine_path, whole=True),
    )


def normalize_symbol_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered symbols each run requests."""
    runs = table(spark, tables_dir, "run_requests")
    listed = sym.normalize_symbol_list(runs, table(spark, tables_dir, "watchlist"))
    return listed.select("run_id", "position", "symbol")


def request_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested symbol of each run with each provider and its selection."""
    runs = table(spark, tables_dir, "run_requests")
    return sym.request_plan(runs, table(spark, tables_dir, "watchlist")).select(
        "run_id", "symbol", "source", "selected"
    )


def final_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final attempt of each run, provider and symbol."""
    return resp.final_attempts(table(spark, tables_dir, "responses"))


def classify_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, reason and retry wait of every final answer."""
    classified = resp.classified_final_responses(table(spark, tables_dir, "responses"))
    return classified.select(
        "run_id", "source", "symbol", "status", "reason", "retry_after_s"
    )


def alpha_vantage_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each alpha_vantage answer holds the daily series key."""
    return resp.validity(table(spark, tables_dir, "responses"), "alpha_vantage")


def yahoo_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each yahoo answer holds a chart object with a result entry."""
    return resp.validity(table(spark, tables_dir, "responses"), "yahoo")


def finnhub_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each finnhub answer is a candle object with status ok."""
    return resp.validity(table(spark, tables_dir, "responses"), "finnhub")


def provider_notice_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """alpha_vantage answers carrying a provider notice, with its text."""
    return resp.provider_notices(table(spark, tables_dir, "responses"))


def yahoo_rate_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yahoo rate-limit answers with the asked wait and earliest refetch time."""
    return resp.yahoo_rate_limits(table(spark, tables_dir, "responses"))


def route_landing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each planned request is filed: landing, quarantine or none."""
    return ops.routing(intake_outcomes(spark, tables_dir))


def quarantine_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document filed for every rejected request."""
    rejected = intake_outcomes(spark, tables_dir).where("status = 'error'")
    return ops.with_documents(rejected).select(
        "run_id", "source", "symbol", "reason", "document"
    )


def symbol_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status record per run and requested symbol."""
    return ops.symbol_status(intake_outcomes(spark, tables_dir)).select(
        "run_id",
        "symbol",
        "alpha_status",
        "yahoo_status",
        "finnhub_status",
        "alpha_error",
        "yahoo_error",
        "finnhub_error",
    )


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: symbols requested, fetched from all three providers, and the rest."""
    status = ops.symbol_status(intake_outcomes(spark, tables_dir))
    return ops.run_summary(status, policy="all")


def run_summary_selected_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run summary ignoring providers a run did not select."""
    status = ops.symbol_status(intake_outcomes(spark, tables_dir))
    return ops.run_summary(status, policy="selected")
