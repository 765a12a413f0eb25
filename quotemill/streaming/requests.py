"""Requests and their answers matched as both arrive.

Two streams are joined: the runs as they start, expanded into their requests,
and the response log.  A request waits for an answer for a fixed time.  Once
both streams have passed it, the request is either answered or reported as
unanswered, and Spark forgets it together with the answers of that time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.operators.symbols import request_plan
from quotemill.streaming.common import DEFAULT_TRIGGER, change_log_writer

RUNS_SCHEMA = (
    "run_id string, requested_at timestamp, symbols_arg string, only_alpha boolean, "
    "only_yahoo boolean, only_finnhub boolean, dry_run boolean, save_summary boolean, concurrency int"
)
#: Time that a run has to fetch what it requests.
TIME_LIMIT = "30 minutes"
#: How far rows of a stream may be out of order.
LATENESS = "10 minutes"
REQUEST = ("run_id", "source", "symbol")


def matched_requests(
    runs: DataFrame, responses: DataFrame, watchlist: DataFrame, time_limit: str = TIME_LIMIT, lateness: str = LATENESS
) -> DataFrame:
    """One row per request and answer in time, or one with null ``logged_at``.

    ``runs`` and ``responses`` are streams.  Failed attempts are answers too.
    Bodies are dropped before the join, so the state holds only keys and times.
    """
    planned = request_plan(runs.withWatermark("requested_at", lateness), watchlist, carry=("requested_at",))
    asked = planned.where("selected").select(*[F.col(c).alias(f"_{c}") for c in REQUEST], "requested_at")
    answers = responses.select(*REQUEST, "logged_at").withWatermark("logged_at", lateness)
    same = F.lit(True)
    for c in REQUEST:
        same = same & (F.col(f"_{c}") == F.col(c))
    in_time = F.col("logged_at").between(F.col("requested_at"), F.col("requested_at") + F.expr(f"interval {time_limit}"))
    joined = asked.join(answers, same & in_time, "left_outer")
    return joined.select(*[F.col(f"_{c}").alias(c) for c in REQUEST], "logged_at")


def start_request_matching(
    runs: DataFrame, responses: DataFrame, watchlist: DataFrame, log_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write matches to a log in which a repeated batch replaces itself."""
    matched = matched_requests(runs, responses, watchlist)
    writer = matched.writeStream.foreachBatch(change_log_writer(log_path))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()


def request_outcomes(spark: SparkSession, log_path: str) -> DataFrame:
    """``run_id, source, symbol, outcome, first_logged_at`` of all requests settled so far."""
    schema = "run_id string, source string, symbol string, logged_at timestamp, batch_id bigint"
    settled = spark.read.schema(schema).parquet(log_path).groupBy(*REQUEST).agg(F.min("logged_at").alias("first_logged_at"))
    outcome = F.when(F.col("first_logged_at").isNull(), "no_response").otherwise("answered")
    return settled.select(*REQUEST, outcome.alias("outcome"), "first_logged_at")
