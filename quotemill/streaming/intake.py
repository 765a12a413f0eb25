"""Streaming intake: outcomes, run summaries and latest documents as answers arrive.

The response log is read as a stream.  Each answer is classified on arrival
(a row-wise rule), and a streaming aggregation keeps the final attempt per
run, provider and symbol in Spark's state store, emitting the keys whose
final attempt changed.  A late row that is a later attempt replaces the
outcome; a repeated row changes nothing, since the maximum is unchanged.
No row is dropped for lateness.

Views that depend on whole runs (summaries, filed documents) are derived
from that state and the static run table when read, so each micro-batch
costs one small append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.operators import intake as intake_ops
from quotemill.operators.responses import REQUEST_KEY, classify
from quotemill.operators.symbols import request_plan
from quotemill.plans.intake import latest_documents
from quotemill.streaming.common import (
    DEFAULT_TRIGGER,
    change_log_writer,
    latest_from_change_log,
)

FINAL_FIELDS = (
    "attempt",
    "fetched_at",
    "response_id",
    "http_status",
    "retry_after",
    "body",
    "transport_error",
    "status",
    "reason",
    "retry_after_s",
)
OUTCOME_SCHEMA = (
    "run_id string, source string, symbol string, attempt int, fetched_at timestamp, "
    "response_id bigint, http_status int, retry_after string, body string, "
    "transport_error string, status string, reason string, retry_after_s int"
)


def final_attempt_updates(responses: DataFrame, keep_documents: bool = True) -> DataFrame:
    """Streaming final attempt per request key, with its classification.

    The greatest ``(attempt, fetched_at, response_id)`` wins, null times
    lowest; classification travels inside the maximum, so it always belongs
    to the winning answer.  Without ``keep_documents`` the body, header and
    error text are dropped after classification, which keeps the state
    store small.
    """
    classified = classify(responses)
    if keep_documents:
        kept = classified
    else:
        kept = classified.withColumns(
            {
                "body": F.lit(None).cast("string"),
                "retry_after": F.lit(None).cast("string"),
                "transport_error": F.lit(None).cast("string"),
            }
        )
    best = F.max(F.struct(*FINAL_FIELDS)).alias("_f")
    return kept.groupBy(*REQUEST_KEY).agg(best).select(
        *REQUEST_KEY, *[F.col("_f")[c].alias(c) for c in FINAL_FIELDS]
    )


def start_outcome_stream(
    responses: DataFrame, outcome_log: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the current outcome of every request key in a change log."""
    return (
        final_attempt_updates(responses, keep_documents=False)
        .writeStream.outputMode("update")
        .foreachBatch(change_log_writer(outcome_log))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def current_outcomes(spark: SparkSession, outcome_log: str) -> DataFrame:
    """The classification of each request key's final attempt so far."""
    return latest_from_change_log(spark, outcome_log, REQUEST_KEY, OUTCOME_SCHEMA)


def _run_outcomes(
    final: DataFrame, run_requests: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Intake outcomes of the given runs from final answers seen so far."""
    plan = request_plan(run_requests, watchlist)
    final = final.withColumn("body_chars", F.char_length("body").cast("bigint"))
    return intake_ops.outcomes_from_answers(plan, intake_ops.final_answers(final))


def start_document_stream(
    responses: DataFrame, outcome_log: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the final attempt of every request key, with its document, current.

    This is the state the run views below are derived from; one small
    append per micro-batch keeps it current.
    """
    return (
        final_attempt_updates(responses, keep_documents=True)
        .writeStream.outputMode("update")
        .foreachBatch(change_log_writer(outcome_log))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def current_intake(
    spark: SparkSession, outcome_log: str, run_requests: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Intake outcomes of every run from the answers seen so far.

    A request without an answer yet is an ``error`` (``no_response``), so a
    run's view fills in as its answers arrive and ends as the batch intake.
    """
    return _run_outcomes(current_outcomes(spark, outcome_log), run_requests, watchlist)


def current_latest_documents(
    spark: SparkSession, outcome_log: str, run_requests: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Latest landed and quarantined document per provider, day and symbol."""
    intake = current_intake(spark, outcome_log, run_requests, watchlist)
    return latest_documents(intake_ops.landing_rows(intake), intake_ops.quarantine_rows(intake))


def current_summaries(
    spark: SparkSession, outcome_log: str, run_requests: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Each run's summary as of the answers seen so far."""
    intake = current_intake(spark, outcome_log, run_requests, watchlist)
    return intake_ops.run_summary(intake_ops.symbol_status(intake))


def watermarked_outcomes(responses: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Final outcome per request and UTC day, dropping answers that come too late.

    A day is closed once the newest fetch time seen lies more than ``delay``
    after its end; answers for closed days are dropped and their state is
    released.  Run it in update mode: each micro-batch then emits the outcomes
    that it changed, the newest day's included.  Answers without a fetch time
    cannot be placed in time and are left out.
    """
    classified = classify(responses.where(F.col("fetched_at").isNotNull()))
    best = F.max(F.struct(*FINAL_FIELDS)).alias("_f")
    return (
        classified.withWatermark("fetched_at", delay)
        .groupBy(*REQUEST_KEY, F.window("fetched_at", "1 day").alias("day"))
        .agg(best)
        .select(
            *REQUEST_KEY,
            F.col("day")["start"].alias("day_start"),
            F.col("_f")["fetched_at"].alias("fetched_at"),
            F.col("_f")["status"].alias("status"),
            F.col("_f")["reason"].alias("reason"),
            F.col("_f")["retry_after_s"].alias("retry_after_s"),
        )
    )


def hourly_fetch_counts(responses: DataFrame, lateness: str = "24 hours") -> DataFrame:
    """Answers per provider and UTC hour of fetch, one count per answer.

    Only answers logged at most ``lateness`` after their fetch count.  As
    the log arrives in logging order, no such answer can be older than the
    newest fetch time minus ``lateness``, which is the watermark: windows
    behind it are final and their state is released, and so are the
    remembered answer ids used to count repeated rows once.
    """
    on_time = responses.where(
        F.col("fetched_at").isNotNull()
        & (F.col("logged_at") <= F.col("fetched_at") + F.expr(f"INTERVAL {lateness}"))
    )
    return (
        on_time.withWatermark("fetched_at", lateness)
        .dropDuplicatesWithinWatermark(["response_id"])
        .groupBy("source", F.window("fetched_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("answers"),
            F.count("body").alias("with_body"),
            F.count("transport_error").alias("transport_errors"),
        )
        .select(
            "source",
            F.col("w")["start"].alias("window_start"),
            F.col("w")["end"].alias("window_end"),
            "answers",
            "with_body",
            "transport_errors",
        )
    )
