"""Monitoring of the intake: provider health, failing symbols, run timing.

All of these are grouped aggregates over intake outcomes or the response
log.  Counts and extremes combine map-side, so a hot symbol (one that is in
most runs) costs one partial row per task, not a gathered group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000


def error_rates_daily(intake: DataFrame) -> DataFrame:
    """Requests, successes, errors and error rate per provider and day."""
    tried = intake.where(F.col("status") != "skipped")
    return (
        tried.groupBy("source", "ingest_date")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("status") == "ok").alias("ok"),
            F.count_if(F.col("status") == "error").alias("errors"),
        )
        .withColumn("error_rate", F.col("errors") / F.col("requests"))
    )


def quarantine_reasons_by_month(intake: DataFrame) -> DataFrame:
    """Rejected requests per provider, reason and month, with distinct symbols."""
    return (
        intake.where(F.col("status") == "error")
        .groupBy(
            "source", "reason", F.date_format("ingest_date", "yyyy-MM").alias("month")
        )
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("symbol").alias("symbols"),
        )
    )


def failure_streaks(intake: DataFrame, run_times: DataFrame) -> DataFrame:
    """Longest and current run of consecutive errors per symbol and provider.

    Requests are ordered by their run's ``requested_at`` then ``run_id``.
    A hot symbol's series is as long as the run count, so it is never
    sorted in one task: the series is cut into UTC-day chunks, each chunk
    is summarised in parallel (length, errors before its first ``ok``, the
    longest error run after an ``ok`` inside it, and the place of its last
    ``ok``), and the small per-chunk summaries are combined in order.  A
    streak crossing chunk borders is the errors carried in since the last
    ``ok`` plus the errors before the chunk's first ``ok``.

    ``run_times`` holds ``run_id, requested_at``.  Output: ``symbol,
    source, requests, errors, longest_error_streak, current_error_streak``.
    """
    key = ["symbol", "source"]
    rows = (
        intake.where(F.col("status") != "skipped")
        .select("run_id", "symbol", "source", (F.col("status") == "error").alias("is_error"))
        .join(run_times.select("run_id", "requested_at"), "run_id")
        .withColumn("chunk", F.date_trunc("day", F.col("requested_at")))
    )
    in_chunk = (
        Window.partitionBy(*key, "chunk")
        .orderBy("requested_at", "run_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # For an error row: how many oks precede it in its chunk (its run's id).
    marked = rows.withColumn(
        "oks_before", F.sum((~F.col("is_error")).cast("int")).over(in_chunk)
    )
    runs = (
        marked.where("is_error")
        .groupBy(*key, "chunk", "oks_before")
        .agg(F.count(F.lit(1)).alias("run_len"))
    )
    run_stats = runs.groupBy(*key, "chunk").agg(
        F.max(F.when(F.col("oks_before") == 0, F.col("run_len"))).alias("pre_errors"),
        F.max(F.when(F.col("oks_before") > 0, F.col("run_len"))).alias("inner_max"),
        F.max_by("run_len", "oks_before").alias("_last_run"),
        F.max("oks_before").alias("_last_group"),
    )
    chunk_stats = marked.groupBy(*key, "chunk").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("is_error")).alias("oks"),
    )
    chunks = chunk_stats.join(run_stats, [*key, "chunk"], "left").select(
        *key,
        "chunk",
        "n",
        "oks",
        F.coalesce("pre_errors", F.lit(0)).alias("pre"),
        "inner_max",
        # Errors after the chunk's last ok.
        F.when(
            (F.col("oks") > 0) & (F.col("_last_group") == F.col("oks")), F.col("_last_run")
        )
        .when(F.col("oks") > 0, F.lit(0))
        .otherwise(F.col("n"))
        .alias("suf"),
    )
    ordered = Window.partitionBy(*key).orderBy("chunk")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("n").over(before), F.lit(0))
    last_ok_here = F.when(F.col("oks") > 0, F.col("n") - F.col("suf"))
    combined = chunks.select(
        *key,
        "chunk",
        "n",
        (F.col("n") - F.col("oks")).alias("errs"),
        "pre",
        "inner_max",
        start.alias("start"),
        (start + last_ok_here).alias("last_ok_at"),
    ).withColumn(
        "carry",
        F.col("start") - F.coalesce(F.max("last_ok_at").over(before), F.lit(0)),
    )
    summary = combined.groupBy(*key).agg(
        F.sum("n").alias("requests"),
        F.sum("errs").alias("errors"),
        F.max(F.greatest(F.coalesce("inner_max", F.lit(0)), F.col("carry") + F.col("pre"))).alias(
            "_crossing"
        ),
        F.max("last_ok_at").alias("_last_ok"),
    )
    current = F.col("requests") - F.coalesce("_last_ok", F.lit(0))
    return summary.select(
        *key,
        F.col("requests").cast("bigint").alias("requests"),
        F.col("errors").cast("bigint").alias("errors"),
        F.greatest("_crossing", current).cast("int").alias("longest_error_streak"),
        current.cast("int").alias("current_error_streak"),
    )


def stale_symbols(intake: DataFrame, days: int = 30) -> DataFrame:
    """Symbol and provider pairs without a success for more than ``days`` days.

    The reference day is the latest ingest date of any tried request; it is
    a scalar subquery, so nothing is pulled to the driver.
    """
    tried = intake.where(F.col("status") != "skipped")
    latest = tried.agg(F.max("ingest_date")).scalar()
    per_pair = tried.groupBy("symbol", "source").agg(
        F.max(F.when(F.col("status") == "ok", F.col("ingest_date"))).alias("last_ok_date"),
        F.max("ingest_date").alias("last_request_date"),
    )
    since = F.datediff(latest, F.col("last_ok_date"))
    return per_pair.where(F.col("last_ok_date").isNull() | (since > days)).select(
        "symbol",
        "source",
        "last_ok_date",
        "last_request_date",
        since.cast("int").alias("days_since_ok"),
    )


def retry_stats(classified: DataFrame) -> DataFrame:
    """Requests per provider and attempt count, and how many ended ``ok``."""
    return classified.groupBy("source", "attempts").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == "ok").alias("final_ok"),
    )


def late_logged(responses: DataFrame, hours: int = 1) -> DataFrame:
    """Answers logged more than ``hours`` after they were fetched."""
    delay = F.unix_micros("logged_at") - F.unix_micros("fetched_at")
    return (
        responses.where(
            F.col("fetched_at").isNotNull() & (delay > F.lit(hours * _MICROS_PER_HOUR))
        )
        .select(
            "response_id",
            "run_id",
            "source",
            "symbol",
            "fetched_at",
            "logged_at",
            F.floor(delay / F.lit(1_000_000)).cast("bigint").alias("delay_s"),
        )
        .dropDuplicates(["response_id"])
    )


def top_failing(intake: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` symbols with most failed requests, ties by symbol.

    Counting combines map-side; the ranking then only sorts one row per
    symbol, and ``limit`` after ``orderBy`` keeps a top-n per task.
    """
    per_symbol = (
        intake.where(F.col("status") == "error")
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("errors"),
            F.count_distinct("reason").alias("reasons"),
        )
    )
    top = per_symbol.orderBy(F.col("errors").desc(), F.col("symbol").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("errors").desc(), F.col("symbol").asc()))
    return top.select(rank.cast("int").alias("rank"), "symbol", "errors", "reasons")


def run_durations(run_requests: DataFrame, responses: DataFrame) -> DataFrame:
    """When each run's answers arrived, how long it took, and how many."""
    per_run = responses.groupBy("run_id").agg(
        F.count_distinct("response_id").alias("answers"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    runs = run_requests.select("run_id", "requested_at")
    out = runs.join(per_run, "run_id", "left")
    seconds = (F.unix_micros("last_fetch") - F.unix_micros("requested_at")) / F.lit(1e6)
    return out.select(
        "run_id",
        "requested_at",
        F.coalesce("answers", F.lit(0)).cast("bigint").alias("answers"),
        "first_fetch",
        "last_fetch",
        seconds.alias("duration_s"),
    )


def case_collisions(symbols: DataFrame) -> DataFrame:
    """Spellings of one symbol that differ only in letter case.

    Grouping is by the upper-case form; the distinct spellings of a group
    are few (letter-case variants of one ticker), so collecting them is
    bounded.
    """
    return (
        symbols.groupBy(F.upper("symbol").alias("folded"))
        .agg(
            F.array_sort(F.collect_set("symbol")).alias("spellings"),
            F.count_distinct("run_id").alias("runs"),
        )
        .where(F.size("spellings") >= 2)
    )


def requested_history(symbols: DataFrame, run_requests: DataFrame) -> DataFrame:
    """Every symbol ever requested: runs, first and last request, default use."""
    joined = symbols.join(run_requests.select("run_id", "requested_at"), "run_id")
    return joined.groupBy("symbol").agg(
        F.count_distinct("run_id").alias("runs"),
        F.min("requested_at").alias("first_requested"),
        F.max("requested_at").alias("last_requested"),
        F.bool_or("from_default").alias("from_default"),
    )


def payload_sizes(classified: DataFrame) -> DataFrame:
    """Exact size statistics of accepted bodies per provider."""
    size = F.col("body_chars")
    return (
        classified.where(F.col("status") == "ok")
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.min(size).alias("min_chars"),
            F.max(size).alias("max_chars"),
            F.avg(size).alias("avg_chars"),
        )
    )



def arrival_lags(bars: DataFrame) -> DataFrame:
    """Bars per provider and whole hours from their time to their first arrival.

    ``bars`` needs ``fetched_at``, the arrival of the document carrying each.  A
    document that arrived before the bar's time gives a negative lag.
    """
    first = (
        bars.where(F.col("timestamp").isNotNull())
        .groupBy("symbol", "source", "timestamp")
        .agg(F.min("fetched_at").alias("arrived"))
    )
    micros = F.unix_micros("arrived") - F.unix_micros("timestamp")
    return first.groupBy("source", F.floor(micros / _MICROS_PER_HOUR).alias("lag_hours")).agg(
        F.count(F.lit(1)).alias("bars")
    )
