"""Loading landed documents into the curated bar table.

A load turns documents into a batch of enriched bars (normalise, stack,
deduplicate, stamp) and writes it into the curated table, partitioned by
``symbol/year/month``, in one of two modes:

* ``replace``: every partition the batch touches is replaced by the batch's
  rows, as the daily job always did;
* ``merge``: touched partitions keep their earlier bars unless the batch
  has the same ``(symbol, source, timestamp)``.

Both modes write with dynamic partition overwrite, so untouched partitions
are never rewritten and a load repeated after a failure ends with the same
table.  The merged content is checkpointed to the shared checkpoint folder
before it replaces the partitions it was read from.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quotemill import PROVIDERS
from quotemill.operators import bars as bar_ops
from quotemill.operators import curate
from quotemill.sinks import versions
from quotemill.sinks.tables import curated_in, read_curated, write_curated
from quotemill.sources.landing import data_files, read_landing_folder

PREVIEW_ROWS = 5


@dataclass
class LoadReport:
    """What a load did: the table, how many bars the batch held, a preview."""

    table_path: str
    batch_rows: int
    preview: list[Row]


def build_batch(docs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Enriched, deduplicated bars of a set of documents."""
    return bar_ops.enrich_bars(bar_ops.dedupe_bars(bar_ops.provider_bars(docs)), as_of)


def load_batch(
    spark: SparkSession, batch: DataFrame, table_path: str, mode: str = "replace"
) -> LoadReport:
    """Write a batch into the curated table in ``replace`` or ``merge`` mode."""
    if mode not in ("replace", "merge"):
        raise ValueError(f"unknown load mode: {mode!r}")
    batch = batch.select(*bar_ops.CURATED_COLUMNS).checkpoint(eager=True)
    rows = batch.count()
    if rows == 0:
        return LoadReport(table_path, 0, [])
    if mode == "replace":
        write_curated(batch, table_path)
    else:
        touched = curated_in(spark, table_path, curate.touched_partitions(batch))
        merged = curate.merge_partitions(touched, batch).checkpoint(eager=True)
        write_curated(merged, table_path)
    preview = bar_ops.bar_preview(batch, PREVIEW_ROWS).collect()
    return LoadReport(table_path, rows, preview)


def stage_table(spark: SparkSession, bars: DataFrame, table_path: str) -> None:
    """Write existing curated rows as the starting state of a table folder."""
    write_curated(bars.select(*bar_ops.CURATED_COLUMNS), table_path)


def load_documents(
    spark: SparkSession,
    docs: DataFrame,
    table_path: str,
    as_of: dt.datetime,
    mode: str = "replace",
) -> LoadReport:
    """Normalise, deduplicate and stamp documents, then load them."""
    return load_batch(spark, build_batch(docs, as_of), table_path, mode)


def load_and_publish(spark: SparkSession, docs: DataFrame, root: str, as_of: dt.datetime) -> str:
    """Merge documents into a published table, which readers see change at once.

    The whole new table is written beside the old one before readers switch, so
    a load that stopped is simply run again.  Returns the new version's name.
    """
    batch = build_batch(docs, as_of).checkpoint(eager=True)
    version = versions.write_version(curate.merge_result(versions.read_published(spark, root), batch), root)
    versions.publish(spark, root, version)
    return version


def run_transform(
    spark: SparkSession,
    landing_root: str,
    table_path: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    mode: str = "replace",
    as_of: dt.datetime | None = None,
    sources=PROVIDERS,
) -> LoadReport:
    """The daily transform: scan dated folders, normalise, load.

    Only the folders of ``[start, end]`` are listed.  Without either, that is
    today in UTC; with one, the folder's other end.  ``errors/`` and ``checkpoints/`` are never read.  A
    provider without files adds nothing.  ``as_of`` defaults to the time
    of the call, one value for every row of the load.
    """
    now = dt.datetime.now(dt.timezone.utc)
    stamp = as_of or now
    if start is None and end is None:
        start = end = now.date()
    listing = read_landing_folder(spark, landing_root, start, end, sources)
    docs = data_files(listing, start, end, sources)
    return load_documents(spark, docs, table_path, stamp, mode)


def replay_days(
    spark: SparkSession, docs: DataFrame, table_path: str, as_of: dt.datetime
) -> int:
    """Replace-mode loads of every folder day in ``docs``, oldest first.

    The result equals loading the days one after another: a partition
    touched by some day holds that partition's batch rows of the latest
    such day, every other partition is left alone.  That is computed in
    one pass: each day's batch is deduplicated on its own, and each
    partition keeps the rows of the latest day touching it, so the table is
    written once instead of once per day.  Returns the rows written.
    """
    per_day = bar_ops.enrich_bars(
        bar_ops.dedupe_bars(bar_ops.provider_bars(docs), by=("ingest_date",)),
        as_of,
        by=("ingest_date",),
    ).checkpoint(eager=True)
    latest = per_day.groupBy(*curate.PARTITION_KEY).agg(
        F.max("ingest_date").alias("_last_day")
    )
    cond = per_day["ingest_date"] == latest["_last_day"]
    for c in curate.PARTITION_KEY:
        cond = cond & per_day[c].eqNullSafe(latest[c])
    winners = per_day.join(latest, cond, "left_semi").select(*bar_ops.CURATED_COLUMNS)
    report = load_batch(spark, winners, table_path, mode="replace")
    return report.batch_rows


def replay_days_one_by_one(
    spark: SparkSession, docs: DataFrame, table_path: str, as_of: dt.datetime
) -> None:
    """The scheduler's way: one replace-mode load per folder day, in order.

    Each day is its own distributed job; the day list is the folder's
    calendar, not its data.
    """
    days = [r[0] for r in docs.select("ingest_date").distinct().orderBy("ingest_date").collect()]
    for day in days:
        load_documents(spark, docs.where(F.col("ingest_date") == F.lit(day)), table_path, as_of)


def compact(spark: SparkSession, table_path: str) -> None:
    """Rewrite every partition of a table as one file, rows unchanged.

    The table is checkpointed first, so the rewrite reads a stable copy and
    not the files it replaces.
    """
    rows = read_curated(spark, table_path, whole=True).checkpoint(eager=True)
    write_curated(rows, table_path)


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The curated table as it is now."""
    return read_curated(spark, table_path)
