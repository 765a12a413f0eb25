"""Partitioned Parquet tables of the intake and the curated bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.bars import CURATED_COLUMNS
from quotemill.operators.curate import in_partitions
from quotemill.sinks import local_files

LANDING_SCHEMA = (
    "symbol string, fetched_at timestamp, payload string, "
    "source string, ingest_date date, run_id string"
)
LANDING_PARTITIONS = ("source", "ingest_date", "run_id")

QUARANTINE_SCHEMA = (
    "symbol string, reason string, retry_after_s int, fetched_at timestamp, "
    "document string, source string, ingest_date date, run_id string"
)

_RECORD = (
    "struct<symbol:string,alpha_status:string,yahoo_status:string,"
    "finnhub_status:string,alpha_error:string,yahoo_error:string,finnhub_error:string>"
)
SUMMARY_SCHEMA = (
    f"total bigint, fetched bigint, errors bigint, per_symbol array<{_RECORD}>, "
    "run_id string"
)

CURATED_SCHEMA = (
    "timestamp timestamp, open double, high double, low double, close double, "
    "volume bigint, source string, ingestion_time timestamp, "
    "symbol string, year int, month int"
)
CURATED_PARTITIONS = ("symbol", "year", "month")


def _local_path(spark: SparkSession, path: str) -> str | None:
    """Where a table is on the local disk; None if it is in another store."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return jvm_path.toUri().getPath() if store.getUri().getScheme() == "file" else None


def replace_partitions(df: DataFrame, path: str, partitions: tuple[str, ...]) -> None:
    """Write ``df`` replacing only the partitions it holds.

    Rows are ordered into ranges of partitions first, so each partition is
    written by one task as one file, and neighbouring partitions, which share
    their parent folders, by the same task.  The number of write tasks is fixed
    to the shuffle parallelism: left to adaptive coalescing, a small batch
    spanning many partitions would be written by one or two tasks, one file
    after another.  On a local disk see :mod:`quotemill.sinks.local_files`.  In
    other stores, a table that does not exist yet is written directly:
    replacing partitions of nothing is the same as writing them, without the
    staging and moving that dynamic overwrite needs.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Partition folders don't tell an empty text from null.
    texts = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    df = df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in partitions if c in texts})
    ranged = df.repartitionByRange(tasks, *partitions)
    local = _local_path(df.sparkSession, path)
    if local:
        local_files.write_partitions(ranged, local, partitions)
        return
    writer = ranged.write.partitionBy(*partitions)
    if table_exists(df.sparkSession, path):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    else:
        writer.mode("errorifexists").parquet(path)


def _read(spark: SparkSession, path: str, schema: str, partitions: tuple[str, ...], whole: bool) -> DataFrame:
    """A stored table.  ``whole`` says that all its rows are wanted: on a local
    disk small partitions are read much faster then, but a filter skips none."""
    local = _local_path(spark, path) if whole else None
    if local:
        return local_files.read_partitions(spark, local, schema, partitions)
    return spark.read.schema(schema).parquet(path)


def _stored_runs(spark: SparkSession, path: str) -> DataFrame:
    """The provider, day and run of every partition filed so far."""
    local = _local_path(spark, path)
    if local:
        there = local_files.stored_partitions(spark, local, LANDING_PARTITIONS)
    else:
        there = spark.read.parquet(path).select(*LANDING_PARTITIONS).distinct()
    return there.withColumns({"ingest_date": F.col("ingest_date").cast("date"), "run_id": F.col("run_id").cast("string")})


def _replace_runs(rows: DataFrame, path: str, runs: DataFrame | None) -> None:
    """Write ``rows``; partitions of ``runs`` that get none are emptied.

    A run filed again may land its documents under another day, or none at
    all.  What it left elsewhere is overwritten by one row without a symbol,
    which readers skip.
    """
    if runs is not None and table_exists(rows.sparkSession, path):
        stale = (
            _stored_runs(rows.sparkSession, path)
            .join(runs.select("run_id").distinct(), "run_id", "left_semi")
            .join(rows, list(LANDING_PARTITIONS), "left_anti")
            .checkpoint(eager=True)
        )
        rows = rows.unionByName(stale, allowMissingColumns=True)
    if not rows.isEmpty():
        replace_partitions(rows, path, LANDING_PARTITIONS)


def write_landing(rows: DataFrame, path: str, runs: DataFrame | None = None) -> None:
    """Accepted documents by provider, UTC ingest day and run.

    With ``runs`` (``run_id``), all that earlier filings of those runs left is
    replaced; without, only the partitions that ``rows`` fills.
    """
    cols = ["symbol", "fetched_at", "payload", *LANDING_PARTITIONS]
    _replace_runs(rows.select(*cols), path, runs)


LANDING_COLUMNS = ("run_id", "source", "ingest_date", "symbol", "fetched_at", "payload")
QUARANTINE_COLUMNS = (
    "run_id",
    "source",
    "ingest_date",
    "symbol",
    "reason",
    "retry_after_s",
    "fetched_at",
    "document",
)
STATUS_COLUMNS = (
    "run_id",
    "symbol",
    "position",
    "alpha_status",
    "yahoo_status",
    "finnhub_status",
    "alpha_error",
    "yahoo_error",
    "finnhub_error",
)
STATUS_SCHEMA = ", ".join(
    f"{c} {'int' if c == 'position' else 'string'}" for c in STATUS_COLUMNS
)
SUMMARY_COLUMNS = ("run_id", "total", "fetched", "errors", "per_symbol")


def read_landing(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """The landing table: ``run_id, source, ingest_date, symbol, fetched_at, payload``."""
    filed = _read(spark, path, LANDING_SCHEMA, LANDING_PARTITIONS, whole).where(F.col("symbol").isNotNull())
    return filed.select(*LANDING_COLUMNS)


def write_quarantine(rows: DataFrame, path: str, runs: DataFrame | None = None) -> None:
    """Rejected requests with reason and document; ``runs`` as for landing."""
    cols = [
        "symbol",
        "reason",
        "retry_after_s",
        "fetched_at",
        "document",
        *LANDING_PARTITIONS,
    ]
    _replace_runs(rows.select(*cols), path, runs)


def read_quarantine(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """The quarantine table in its documented column order."""
    filed = _read(spark, path, QUARANTINE_SCHEMA, LANDING_PARTITIONS, whole).where(F.col("symbol").isNotNull())
    return filed.select(*QUARANTINE_COLUMNS)


def write_status(records: DataFrame, path: str) -> None:
    """One status record per run and symbol, partitioned by run."""
    replace_partitions(records.select(*STATUS_COLUMNS), path, ("run_id",))


def read_status(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """The per-symbol status records of every filed run."""
    return _read(spark, path, STATUS_SCHEMA, ("run_id",), whole).select(*STATUS_COLUMNS)


def write_summaries(records: DataFrame, path: str) -> None:
    """One summary record per run, partitioned by run."""
    cols = ["total", "fetched", "errors", "per_symbol", "run_id"]
    replace_partitions(records.select(*cols), path, ("run_id",))


def read_summaries(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """The run summaries: ``run_id, total, fetched, errors, per_symbol``."""
    return _read(spark, path, SUMMARY_SCHEMA, ("run_id",), whole).select(*SUMMARY_COLUMNS)


def write_curated(bars: DataFrame, path: str) -> None:
    """Enriched bars into the curated table, replacing touched partitions."""
    cols = [
        "timestamp",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "source",
        "ingestion_time",
        *CURATED_PARTITIONS,
    ]
    replace_partitions(bars.select(*cols), path, CURATED_PARTITIONS)


def read_curated(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """The curated table in its documented column order."""
    return _read(spark, path, CURATED_SCHEMA, CURATED_PARTITIONS, whole).select(*CURATED_COLUMNS)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (a first load starts from nothing)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def empty_curated(spark: SparkSession) -> DataFrame:
    """A curated table with no rows."""
    return spark.createDataFrame([], CURATED_SCHEMA).select(*CURATED_COLUMNS)


def curated_or_empty(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """The curated table, or an empty one when nothing was loaded yet."""
    if table_exists(spark, path):
        return read_curated(spark, path, whole)
    return empty_curated(spark)


def curated_in(spark: SparkSession, path: str, partitions: DataFrame) -> DataFrame:
    """Rows of the curated table in the given ``(symbol, year, month)``, each listed once."""
    local = _local_path(spark, path)
    if local and table_exists(spark, path):
        current = local_files.read_partitions(spark, local, CURATED_SCHEMA, CURATED_PARTITIONS, partitions)
    else:
        current = curated_or_empty(spark, path)
    return in_partitions(current.select(*CURATED_COLUMNS), partitions, keep=True)
