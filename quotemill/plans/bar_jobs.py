"""Jobs over the landing listing: scans, provider bars and bar checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import PROVIDERS
from quotemill.operators import bar_quality as qa
from quotemill.operators import bars as ops
from quotemill.operators import landing_stats, shapes
from quotemill.plans.context import DEFAULT_AS_OF, table
from quotemill.sources import landing

#: Bytes of documents whose bars one task groups by file.
TASK_BYTES = 16 << 20


def listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing folder listing (``landed_files``)."""
    return table(spark, tables_dir, "landed_files")


def documents(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    sources=PROVIDERS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Accepted documents of the landing folder, with the listing's columns in ``keep``."""
    return landing.data_files(listing(spark, tables_dir), start, end, sources, keep)


def landed_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted documents of every provider and folder day, keyed by path."""
    return documents(spark, tables_dir)


def symbol_from_file_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The symbol each file name gives, beside a capitals-only name rule."""
    docs = documents(spark, tables_dir)
    capitals = F.when(F.col("symbol").rlike("^[A-Z]+$"), F.col("symbol")).otherwise("")
    return docs.select("file_path", "symbol", capitals.alias("capitals_symbol"))


def ingest_date_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider, kind and folder date of every dated landing path."""
    return landing.dated_paths(listing(spark, tables_dir)).select(
        "path", "kind", "source", "folder_date", "file_name"
    )


def error_files_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected documents under the errors folder with their error text."""
    return landing.error_files(listing(spark, tables_dir))


def checkpoint_files_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run summary files as typed rows."""
    return landing.checkpoint_files(listing(spark, tables_dir))


def checkpoint_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol records inside the run summary files."""
    return landing.checkpoint_per_symbol(listing(spark, tables_dir))


def document_shape_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and value types of each provider's documents, and since when they occur."""
    return shapes.document_shapes(documents(spark, tables_dir))


def latest_folder_day(docs: DataFrame):
    """The latest folder day holding documents, as a scalar subquery column."""
    return docs.agg(F.max("ingest_date")).scalar()


def empty_provider_fallback(
    spark: SparkSession, tables_dir: str, day: dt.date | None = None
) -> DataFrame:
    """Files and bars per provider for one folder day; zeros where none.

    Without ``day`` the latest folder day holding documents is used.
    """
    docs = documents(spark, tables_dir)
    the_day = F.lit(day).cast("date") if day is not None else latest_folder_day(docs)
    todays = docs.where(F.col("ingest_date") == the_day)
    files = todays.groupBy("source").agg(F.count(F.lit(1)).alias("files"))
    bars = ops.provider_bars(todays).groupBy("source").agg(F.count(F.lit(1)).alias("bars"))
    providers = spark.createDataFrame([(p,) for p in PROVIDERS], "source string")
    return (
        providers.join(F.broadcast(files), "source", "left")
        .join(F.broadcast(bars), "source", "left")
        .select(
            "source",
            F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
            F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
        )
    )


def alpha_vantage_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bars of every alpha_vantage document."""
    return ops.alpha_vantage_bars(documents(spark, tables_dir, sources=["alpha_vantage"]))


def yahoo_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bars of every yahoo document."""
    return ops.yahoo_bars(documents(spark, tables_dir, sources=["yahoo"]))


def finnhub_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bars of every finnhub document."""
    return ops.finnhub_bars(documents(spark, tables_dir, sources=["finnhub"]))


def union_provider_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of all three providers stacked by name."""
    return ops.provider_bars(documents(spark, tables_dir))


def bars_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of all three providers, each file's in one task and few files to a task.

    A document is many times smaller than its bars, and bars of different files
    never group together.  Dealing out the documents first bounds what a task
    holds while it groups bars by file, however large the table's files are.
    """
    docs = documents(spark, tables_dir, keep=("size_bytes",))
    size = docs.agg(F.sum("size_bytes")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, size // TASK_BYTES + 1)
    return ops.provider_bars(docs.repartition(tasks, "file_path"))


def dedupe_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bar per symbol, provider and time, from the latest document."""
    return ops.dedupe_bars(union_provider_bars(spark, tables_dir))


def enrich_bars(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Deduplicated bars with load time and partition keys."""
    return ops.enrich_bars(dedupe_bars(spark, tables_dir), as_of)


def bar_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of bars a full load writes."""
    return dedupe_bars(spark, tables_dir).agg(F.count(F.lit(1)).alias("bars"))


def bar_preview(
    spark: SparkSession, tables_dir: str, n: int = 5, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The first ``n`` enriched bars in symbol, provider and time order."""
    return ops.bar_preview(enrich_bars(spark, tables_dir, as_of), n)


def _raw_frames(spark: SparkSession, tables_dir: str, sources) -> dict[str, DataFrame]:
    docs = documents(spark, tables_dir)
    return {
        s: ops.RAW_READERS[s][0](docs.where(F.col("source") == s)) for s in sources
    }


def alpha_date_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every date key of the daily series with the time it reads as."""
    raw = _raw_frames(spark, tables_dir, ["alpha_vantage"])["alpha_vantage"]
    return qa.alpha_date_keys(raw)


def provider_epoch_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct epoch elements of yahoo and finnhub documents as UTC times."""
    return qa.epoch_times(_raw_frames(spark, tables_dir, ["yahoo", "finnhub"]))


def unreadable_bar_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields present in documents that cannot be read, per provider."""
    return qa.unreadable_values(_raw_frames(spark, tables_dir, PROVIDERS))


def duplicate_bar_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar keys that occur more than once, and whether the copies disagree."""
    return qa.duplicate_keys(bars_by_file(spark, tables_dir))


def bar_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose values changed between documents of different days."""
    return qa.revisions(bars_by_file(spark, tables_dir))


def provider_revision_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of refetched bars per provider and month whose values changed."""
    return qa.revision_rates(bars_by_file(spark, tables_dir))


def provider_close_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily closes of alpha_vantage and finnhub for the same symbol and day."""
    return qa.close_disagreement(dedupe_bars(spark, tables_dir))


def provider_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which providers supplied a bar for each symbol and day."""
    return qa.coverage(dedupe_bars(spark, tables_dir))


def daily_bar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of missing weekdays in the daily series."""
    return qa.daily_gaps(dedupe_bars(spark, tables_dir))


def ohlc_sanity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated bars breaking basic price-bar rules."""
    return qa.sanity_violations(dedupe_bars(spark, tables_dir))


def null_value_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts of bars with missing values per provider."""
    return qa.null_values(dedupe_bars(spark, tables_dir))


def yahoo_intraday_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yahoo intraday bars rolled up to daily bars."""
    return qa.intraday_rollup(dedupe_bars(spark, tables_dir))


def approx_volume_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate volume percentiles per symbol and provider."""
    return qa.volume_quantiles(dedupe_bars(spark, tables_dir))


def late_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files copied into a folder after its day had ended."""
    dated = landing.dated_paths(listing(spark, tables_dir))
    return landing_stats.late_files(dated).drop("hours_late")


def landing_storage_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage of the landing folder per provider, kind and month."""
    return landing_stats.storage_by_month(landing.dated_paths(listing(spark, tables_dir)))


def missed_run_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekdays on which a provider left no accepted document."""
    return landing_stats.missed_days(documents(spark, tables_dir))
