"""Intake: match the request plan with final answers and file the outcomes.

Each planned request (run, symbol, provider) gets one outcome: ``skipped``
for providers the run did not select, otherwise the classification of its
final answer, or ``error``/``no_response`` when no answer was logged.  From
the outcomes follow the routing to landing or quarantine, the document filed
for each rejection, the per-symbol status record and the run summary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.json import is_json, is_json_null
from quotemill.functions.time import run_stamp_date, utc_date
from quotemill.operators.responses import REQUEST_KEY, classified_final_responses
from quotemill.operators.symbols import request_plan

OUTCOME_COLUMNS = (
    "run_id",
    "source",
    "symbol",
    "status",
    "reason",
    "retry_after_s",
    "fetched_at",
    "ingest_date",
)
# Status and error columns of the per-symbol record, by provider.
STATUS_COLUMNS = {
    "alpha_vantage": ("alpha_status", "alpha_error"),
    "yahoo": ("yahoo_status", "yahoo_error"),
    "finnhub": ("finnhub_status", "finnhub_error"),
}


def outcomes(run_requests: DataFrame, responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """One outcome per run, requested symbol and provider.

    Output: the intake columns (``run_id, source, symbol, status, reason,
    retry_after_s, fetched_at, ingest_date``) plus what later steps need:
    ``selected, position, from_default, dry_run, save_summary, http_status,
    retry_after, body, body_chars, transport_error``.  Answers whose run, provider or
    symbol was not requested are ignored.  ``ingest_date`` is the UTC date
    of ``fetched_at``, else the date written in the run id.
    """
    plan = request_plan(run_requests, watchlist)
    return outcomes_from_answers(plan, final_answers(classified_final_responses(responses)))


def final_answers(classified: DataFrame) -> DataFrame:
    """Classified final answers renamed for the join with the plan."""
    return classified.select(
        *REQUEST_KEY,
        F.col("status").alias("_status"),
        F.col("reason").alias("_reason"),
        F.col("retry_after_s").alias("_retry_after_s"),
        F.col("fetched_at").alias("_fetched_at"),
        "http_status",
        "retry_after",
        "body",
        "body_chars",
        "transport_error",
    )


def outcomes_from_answers(plan: DataFrame, final: DataFrame) -> DataFrame:
    """Join the request plan with final answers (see :func:`outcomes`)."""
    joined = plan.join(final, list(REQUEST_KEY), "left")
    answered = F.col("_status").isNotNull()
    sel = F.col("selected")
    fetched_at = F.when(sel, F.col("_fetched_at"))
    return joined.select(
        *REQUEST_KEY,
        F.when(~sel, F.lit("skipped"))
        .when(answered, F.col("_status"))
        .otherwise(F.lit("error"))
        .alias("status"),
        F.when(~sel, F.lit(None).cast("string"))
        .when(answered, F.col("_reason"))
        .otherwise(F.lit("no_response"))
        .alias("reason"),
        F.when(sel, F.col("_retry_after_s")).alias("retry_after_s"),
        fetched_at.alias("fetched_at"),
        F.coalesce(utc_date(fetched_at), run_stamp_date(F.col("run_id"))).alias(
            "ingest_date"
        ),
        "selected",
        "position",
        "from_default",
        "dry_run",
        "save_summary",
        F.when(sel, F.col("http_status")).alias("http_status"),
        F.when(sel, F.col("retry_after")).alias("retry_after"),
        F.when(sel, F.col("body")).alias("body"),
        F.when(sel, F.col("body_chars")).alias("body_chars"),
        F.when(sel, F.col("transport_error")).alias("transport_error"),
    )


def _wrap_error(value: Column) -> Column:
    """``{"error": value}`` as JSON text, nulls written out."""
    return F.to_json(F.struct(value.alias("error")), {"ignoreNullFields": "false"})


def quarantine_document() -> Column:
    """The document filed for a rejected request, as JSON text.

    Rules in order: no answer gives JSON ``null``; a transport error is
    wrapped; alpha_vantage files its body when it is JSON and wraps it
    otherwise; a yahoo 429 wraps a one-line description; a yahoo or
    finnhub status other than 200, an unparsable body or a yahoo JSON null
    wraps the status and the text; anything else is the body as it is.
    """
    source = F.col("source")
    body = F.col("body")
    http = F.col("http_status")
    reason = F.col("reason")
    hosted = source.isin("yahoo", "finnhub")
    retry_after = F.col("retry_after")
    shown_retry = F.coalesce(retry_after, F.lit("None"))
    yahoo_429 = (source == "yahoo") & F.coalesce(http == 429, F.lit(False))
    status_and_text = F.struct(http.alias("status"), body.alias("text"))
    return (
        F.when(reason == "no_response", F.lit("null"))
        .when(reason == "transport", _wrap_error(F.col("transport_error")))
        .when(
            source == "alpha_vantage",
            F.when(is_json(body), body).otherwise(_wrap_error(body)),
        )
        .when(
            yahoo_429,
            _wrap_error(
                F.concat(
                    F.lit("Yahoo 429: retry-after="),
                    shown_retry,
                    F.lit(" text="),
                    F.coalesce(body, F.lit("None")),
                )
            ),
        )
        .when(
            (hosted & F.coalesce(http != 200, F.lit(True)))
            | ~is_json(body)
            | ((source == "yahoo") & is_json_null(body)),
            _wrap_error(status_and_text),
        )
        .otherwise(body)
    )


def with_documents(intake: DataFrame) -> DataFrame:
    """Adds ``document``: the filed document of ``error`` rows, else null."""
    return intake.withColumn(
        "document",
        F.when(F.col("status") == "error", quarantine_document()),
    )


def routing(intake: DataFrame) -> DataFrame:
    """Where each planned request is filed: landing, quarantine or none.

    Dry runs and skipped providers file nothing.
    """
    destination = (
        F.when(F.col("dry_run") | (F.col("status") == "skipped"), F.lit("none"))
        .when(F.col("status") == "ok", F.lit("landing"))
        .otherwise(F.lit("quarantine"))
    )
    return intake.select(
        *REQUEST_KEY, destination.alias("destination"), "ingest_date"
    )


def landing_rows(intake: DataFrame) -> DataFrame:
    """Accepted documents of runs that are not dry runs, body unchanged."""
    return intake.where((F.col("status") == "ok") & ~F.col("dry_run")).select(
        "run_id",
        "source",
        "ingest_date",
        "symbol",
        "fetched_at",
        F.col("body").alias("payload"),
    )


def quarantine_rows(intake: DataFrame) -> DataFrame:
    """Rejected requests of runs that are not dry runs, with their document."""
    return with_documents(
        intake.where((F.col("status") == "error") & ~F.col("dry_run"))
    ).select(
        "run_id",
        "source",
        "ingest_date",
        "symbol",
        "reason",
        "retry_after_s",
        "fetched_at",
        "document",
    )


def symbol_status(intake: DataFrame) -> DataFrame:
    """One record per run and symbol with the three providers' outcomes.

    Output: ``run_id, symbol, position, save_summary, alpha_status,
    yahoo_status, finnhub_status, alpha_error, yahoo_error, finnhub_error``;
    an error field holds the filed document of an ``error`` outcome.
    """
    docs = with_documents(intake)
    aggs = []
    for source, (status_col, _) in STATUS_COLUMNS.items():
        aggs.append(
            F.max(F.when(F.col("source") == source, F.col("status"))).alias(status_col)
        )
    for source, (_, error_col) in STATUS_COLUMNS.items():
        aggs.append(
            F.max(F.when(F.col("source") == source, F.col("document"))).alias(error_col)
        )
    return docs.groupBy("run_id", "symbol").agg(
        F.min("position").alias("position"),
        F.bool_or("save_summary").alias("save_summary"),
        *aggs,
    )


def fetched_condition(policy: str = "all"):
    """When a symbol's record counts as fetched under a summary policy."""
    statuses = [F.col(c) for c, _ in STATUS_COLUMNS.values()]
    if policy == "all":
        done = statuses[0] == "ok"
        for s in statuses[1:]:
            done = done & (s == "ok")
    elif policy == "selected":
        done = statuses[0] != "error"
        for s in statuses[1:]:
            done = done & (s != "error")
    else:
        raise ValueError(f"unknown summary policy: {policy!r}")
    return F.coalesce(done, F.lit(False))


def run_summary(status: DataFrame, policy: str = "all") -> DataFrame:
    """Symbols requested, fully fetched and failed per run.

    ``policy="all"`` counts a symbol as fetched only when all three
    providers are ``ok`` (a skipped provider is not ``ok``);
    ``policy="selected"`` ignores providers the run did not select.
    Output: ``run_id, total, fetched, errors``.
    """
    return (
        status.groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(fetched_condition(policy)).alias("fetched"),
        )
        .withColumn("errors", F.col("total") - F.col("fetched"))
    )


def summary_records(status: DataFrame) -> DataFrame:
    """Run summaries with their per-symbol records, for runs saving one.

    Output: ``run_id, total, fetched, errors, per_symbol`` where
    ``per_symbol`` lists the run's status records in list order.  Counts
    and records come from one aggregation per run; a run holds one record
    per symbol of its typed list, so the list is bounded by what a person
    typed or the watchlist.
    """
    record = F.struct(
        F.col("symbol"),
        *[F.col(c) for c, _ in STATUS_COLUMNS.values()],
        *[F.col(e) for _, e in STATUS_COLUMNS.values()],
    )
    per_run = (
        status.where(F.col("save_summary"))
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(fetched_condition("all")).alias("fetched"),
            F.sort_array(F.collect_list(F.struct(F.col("position"), record.alias("r")))).alias(
                "_items"
            ),
        )
    )
    return per_run.select(
        "run_id",
        "total",
        "fetched",
        (F.col("total") - F.col("fetched")).alias("errors"),
        F.transform("_items", lambda x: x["r"]).alias("per_symbol"),
    )
