"""The landing archive: many small JSON files packed into few Parquet files.

Partitioned by ``kind`` (data or error), ``source`` and ``month``.  The job
only adds to the archive and compares; removing originals is left to others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.sinks.tables import table_exists
from quotemill.sources.landing import data_files, error_files

PARTITIONS = ("kind", "source", "month")
COLUMNS = ("path", "kind", "source", "month", "ingest_date", "symbol", "modified_at", "content")
SCHEMA = (
    "path string, ingest_date date, symbol string, modified_at timestamp, content string, "
    "kind string, source string, month string"
)
#: Characters of content per archive file, about.
FILE_CHARS = 512 << 20


def archive_rows(listing: DataFrame) -> DataFrame:
    """Accepted and rejected documents of a listing, one row per path, the latest."""
    data = data_files(listing, keep=("modified_at",)).withColumnRenamed("payload", "content")
    errors = error_files(listing, keep=("modified_at",)).withColumnRenamed("document", "content")
    both = data.withColumn("kind", F.lit("data")).unionByName(
        errors.withColumn("kind", F.lit("error")).drop("wrapped", "error_text")
    )
    latest = both.groupBy(F.col("file_path").alias("path"), "kind", "source", "ingest_date", "symbol").agg(
        F.max(F.struct("modified_at", "content")).alias("_file")
    )
    return latest.withColumn("month", F.date_format("ingest_date", "yyyy-MM")).select("*", "_file.*").select(*COLUMNS)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the archive at ``path``; none where it was not written yet."""
    if table_exists(spark, path):
        return spark.read.schema(SCHEMA).parquet(path).select(*COLUMNS)
    return spark.createDataFrame([], SCHEMA).select(*COLUMNS)


def _missing(files: DataFrame, archive: DataFrame) -> DataFrame:
    """Files that the archive lacks or holds with other contents or times."""
    there = archive.select(F.col("path").alias("_path"), F.col("modified_at").alias("_at"), F.sha2("content", 256).alias("_sum"))
    same = (
        (F.col("path") == F.col("_path"))
        & F.col("modified_at").eqNullSafe(F.col("_at"))
        & F.sha2("content", 256).eqNullSafe(F.col("_sum"))
    )
    return files.join(there, same, "left_anti")


def archive_landing(listing: DataFrame, path: str) -> None:
    """Bring the archive at ``path`` up to date with a listing, then compare both.

    New and rewritten files go in; partitions without any are not touched, and
    documents whose file is gone stay.  Raises if a file's text or time then
    differs from the archive's.  Large partitions get several files.
    """
    spark = listing.sparkSession
    files = archive_rows(listing)
    current = read_archive(spark, path)
    new = _missing(files, current).checkpoint(eager=True)
    if new.isEmpty():
        return
    kept = current.join(new.select(*PARTITIONS).distinct(), list(PARTITIONS), "left_semi").join(
        new.select("path"), "path", "left_anti"
    )
    rows = new.unionByName(kept).checkpoint(eager=True)
    sizes = rows.groupBy(*PARTITIONS).agg(F.ceil(F.sum(F.length("content")) / FILE_CHARS + 0.001).alias("_files"))
    dealt = rows.join(sizes, list(PARTITIONS)).withColumn("_file", F.pmod(F.xxhash64("path"), "_files"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = dealt.repartition(tasks, *PARTITIONS, "_file").select(*COLUMNS).write.partitionBy(*PARTITIONS)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    if not _missing(files, read_archive(spark, path)).isEmpty():
        raise RuntimeError(f"the archive {path} differs from the landing folder")
