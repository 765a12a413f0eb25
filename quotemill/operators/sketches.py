"""Approximate summaries with bounded memory per group.

Spark's sketch aggregates merge partial states map-side, so a group as big
as a third of the data is still summarised by many tasks in parallel and
then merged from small states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.time import utc_date

# Relative standard deviation of the distinct-count sketch; it keeps
# estimates within a few percent of the exact count.
DISTINCT_RSD = 0.01
# Counters of a top-k summary; its error is about a fifth of a thousandth of
# the rows counted.
TRACKED = 10000
# Accuracy of the quantile sketch: the rank error is at most 1/ACCURACY of
# the group size.
QUANTILE_ACCURACY = 10000


def distinct_symbols(intake: DataFrame) -> DataFrame:
    """Estimated distinct symbols fetched successfully per provider and month."""
    return (
        intake.where(F.col("status") == "ok")
        .groupBy("source", F.date_format("ingest_date", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.approx_count_distinct("symbol", DISTINCT_RSD).cast("double").alias(
                "symbols_est"
            ),
        )
    )


def payload_size_quantiles(classified: DataFrame) -> DataFrame:
    """Approximate median and 99th percentile of accepted body sizes."""
    size = F.col("body_chars")
    q = F.percentile_approx(size, [0.5, 0.99], QUANTILE_ACCURACY)
    month = F.date_format(utc_date(F.col("fetched_at")), "yyyy-MM")
    return (
        classified.where((F.col("status") == "ok") & F.col("fetched_at").isNotNull())
        .groupBy("source", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("documents"), q.alias("q"))
        .select(
            "source",
            "month",
            "documents",
            F.col("q")[0].alias("p50_chars"),
            F.col("q")[1].alias("p99_chars"),
        )
    )


def _ranked(top: DataFrame, *by: str) -> DataFrame:
    """``rank`` and ``symbol, errors_est`` from the few ``top`` items of each row."""
    items = top.select(*by, F.explode("top").alias("x")).select(*by, F.col("x.item").alias("symbol"), F.col("x.count").alias("errors_est"))
    in_order = Window.partitionBy(*by).orderBy(F.col("errors_est").desc(), "symbol")
    return items.select(*by, F.row_number().over(in_order).cast("int").alias("rank"), "symbol", "errors_est")


def top_failing(intake: DataFrame, n: int = 20) -> DataFrame:
    """Symbols with most failed requests, ranked by their estimated count.

    Every task keeps ``TRACKED`` counters, however many symbols there are.  An
    estimate is never below the exact count and exceeds it by less than a
    thousandth of all failures.
    """
    failed = intake.where(F.col("status") == "error")
    return _ranked(failed.agg(F.expr(f"approx_top_k(symbol, {n}, {TRACKED})").alias("top")))


def store_daily_failures(intake: DataFrame, path: str) -> None:
    """One summary of bounded size for each day's failed requests by symbol.

    Only the days in ``intake`` are written; the summaries of others stay.
    """
    failed = intake.where((F.col("status") == "error") & F.col("ingest_date").isNotNull())
    daily = failed.groupBy("ingest_date").agg(F.expr(f"approx_top_k_accumulate(symbol, {TRACKED})").alias("summary"))
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ingest_date").parquet(path)


def rolling_top_failing(summaries: DataFrame, days: int = 30, n: int = 20) -> DataFrame:
    """The symbols failing most in the ``days`` dates up to each summarised day.

    Output: ``day, rank, symbol, errors_est``, from the stored summaries alone.
    Estimates are as good as those of :func:`top_failing`.
    """
    ends = F.explode(F.sequence("ingest_date", F.date_add("ingest_date", days - 1))).alias("day")
    windows = summaries.select(ends, "summary").join(summaries.select(F.col("ingest_date").alias("day")), "day", "left_semi")
    merged = windows.groupBy("day").agg(F.expr(f"approx_top_k_combine(summary, {TRACKED})").alias("summary"))
    return _ranked(merged.select("day", F.expr(f"approx_top_k_estimate(summary, {n})").alias("top")), "day")
