"""Loads into the curated table and reads of it.

Each load job stages ``curated_bars`` (the table as earlier loads left it)
into a fresh partitioned table folder under the shared work area, runs the
load there and returns the table as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators import bars as bar_ops
from quotemill.operators import curate
from quotemill.operators import intake as intake_ops
from quotemill.plans import intake as intake_pipeline
from quotemill.plans import transform
from quotemill.plans.bar_jobs import documents
from quotemill.plans.context import DEFAULT_AS_OF, new_work_dir, table
from quotemill.sinks.tables import read_curated


def _staged(spark: SparkSession, tables_dir: str, name: str) -> str:
    path = new_work_dir(spark, name) + "/curated"
    transform.stage_table(spark, table(spark, tables_dir, "curated_bars"), path)
    return path


def latest_day(docs: DataFrame) -> dt.date | None:
    """The latest folder day holding documents (one aggregated value)."""
    return docs.agg(F.max("ingest_date")).first()[0]


def curated_partition_write(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """All landed documents written over the curated table, replace mode."""
    path = _staged(spark, tables_dir, "curated-write")
    transform.load_documents(spark, documents(spark, tables_dir), path, as_of)
    return read_curated(spark, path, whole=True)


def _day_load(
    spark: SparkSession,
    tables_dir: str,
    mode: str,
    day: dt.date | None,
    as_of: dt.datetime,
) -> DataFrame:
    all_docs = documents(spark, tables_dir)
    the_day = day if day is not None else latest_day(all_docs)
    path = _staged(spark, tables_dir, f"day-{mode}")
    if the_day is not None:
        docs = documents(spark, tables_dir, the_day, the_day)
        transform.load_documents(spark, docs, path, as_of, mode)
    return read_curated(spark, path, whole=True)


def transform_day_replace(
    spark: SparkSession,
    tables_dir: str,
    day: dt.date | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """One folder day loaded in replace mode (default: the latest day)."""
    return _day_load(spark, tables_dir, "replace", day, as_of)


def transform_day_merge(
    spark: SparkSession,
    tables_dir: str,
    day: dt.date | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """One folder day merged into the curated table (default: the latest day)."""
    return _day_load(spark, tables_dir, "merge", day, as_of)


def transform_range_backfill(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Every folder day in a range (default: all) merged into the table."""
    path = _staged(spark, tables_dir, "backfill")
    docs = documents(spark, tables_dir, start, end)
    transform.load_documents(spark, docs, path, as_of, mode="merge")
    return read_curated(spark, path, whole=True)


def replay_missed_days(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Replace-mode loads of every day in a range (default: all), in order."""
    path = _staged(spark, tables_dir, "replay")
    transform.replay_days(spark, documents(spark, tables_dir, start, end), path, as_of)
    return read_curated(spark, path, whole=True)


def read_symbol_history(
    spark: SparkSession,
    tables_dir: str,
    symbols: list[str] | None = None,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Bars of chosen symbols in a closed time range (default: the watchlist, all time).

    Reads only the symbol, year and month partitions asked for.
    """
    if symbols is None:
        symbols = [r[0] for r in table(spark, tables_dir, "watchlist").select("symbol").collect()]
    return history(read_curated(spark, _staged(spark, tables_dir, "history")), symbols, start, end)


def history(
    curated: DataFrame,
    symbols: list[str],
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Rows of the given symbols with a timestamp in ``[start, end]``."""
    month = F.col("year") * 12 + F.col("month")
    cond = F.col("symbol").isin(list(symbols)) & F.col("timestamp").isNotNull()
    if start is not None:
        first = start.astimezone(dt.timezone.utc)
        cond = cond & (F.col("timestamp") >= F.lit(start)) & (month >= first.year * 12 + first.month)
    if end is not None:
        last = end.astimezone(dt.timezone.utc)
        cond = cond & (F.col("timestamp") <= F.lit(end)) & (month <= last.year * 12 + last.month)
    return curated.where(cond).select(*bar_ops.CURATED_COLUMNS)


def replace_mode_history_loss(
    spark: SparkSession, tables_dir: str, day: dt.date | None = None
) -> DataFrame:
    """Curated bars a replace-mode load of one day would drop."""
    all_docs = documents(spark, tables_dir)
    the_day = day if day is not None else latest_day(all_docs)
    docs = documents(spark, tables_dir, the_day, the_day)
    batch = transform.build_batch(docs, DEFAULT_AS_OF)
    return curate.history_loss(table(spark, tables_dir, "curated_bars"), batch)


def merge_preview(
    spark: SparkSession,
    tables_dir: str,
    day: dt.date | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Per touched partition, what a merge of one day would change (no write)."""
    all_docs = documents(spark, tables_dir)
    the_day = day if day is not None else latest_day(all_docs)
    batch = transform.build_batch(documents(spark, tables_dir, the_day, the_day), as_of)
    return curate.merge_preview(table(spark, tables_dir, "curated_bars"), batch)


def unloaded_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars missing from the curated table."""
    deduped = bar_ops.dedupe_bars(bar_ops.provider_bars(documents(spark, tables_dir)))
    return curate.unloaded(deduped, table(spark, tables_dir, "curated_bars"))


def curated_latest_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent curated bar of each symbol and provider."""
    return curate.latest_rows(table(spark, tables_dir, "curated_bars"))


def partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and span of every curated partition."""
    return curate.inventory(table(spark, tables_dir, "curated_bars"))


def compact_curated_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite every partition of the curated table as one file, read back."""
    path = _staged(spark, tables_dir, "compact")
    transform.compact(spark, path)
    return read_curated(spark, path, whole=True)


def daily_end_to_end(
    spark: SparkSession,
    tables_dir: str,
    day: dt.date | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Intake of one day's runs, then a merge of what they landed.

    Default day: the latest UTC day with an accepted document.  The load
    runs even when every request of the day failed (an empty batch changes
    nothing).
    """
    runs = table(spark, tables_dir, "run_requests")
    responses = table(spark, tables_dir, "responses")
    watchlist = table(spark, tables_dir, "watchlist")
    root = new_work_dir(spark, "daily")
    # Find the day's runs without their documents, then take in only those.
    every = intake_ops.outcomes(runs, responses, watchlist).select(
        "run_id", "ingest_date", ((F.col("status") == "ok") & ~F.col("dry_run")).alias("landed")
    )
    the_day = day if day is not None else latest_day(every.where("landed"))
    day_runs = (
        every.where(F.col("ingest_date") == F.lit(the_day))
        .select("run_id")
        .distinct()
        .checkpoint(eager=True)
    )
    outcomes = intake_pipeline.compute_outcomes(
        runs.join(day_runs, "run_id", "left_semi"),
        responses.join(day_runs, "run_id", "left_semi"),
        watchlist,
    )
    intake_pipeline.file_outcomes(outcomes, root)
    todays = intake_ops.landing_rows(outcomes).where(F.col("ingest_date") == F.lit(the_day))
    docs = intake_pipeline.latest_per_key(
        todays, ("source", "ingest_date", "symbol"), "payload"
    )
    batch = bar_ops.enrich_bars(
        bar_ops.dedupe_bars(bar_ops.provider_bars(docs, ids=("ingest_date", "symbol"))),
        as_of,
    )
    path = root + "/curated"
    transform.stage_table(spark, table(spark, tables_dir, "curated_bars"), path)
    transform.load_batch(spark, batch, path, mode="merge")
    return read_curated(spark, path, whole=True)
