"""Health of the landing folder: late copies, storage, days without data, lost documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill import PROVIDERS
from quotemill.functions.json import is_json
from quotemill.functions.time import utc_date, utc_midnight
from quotemill.sources.landing import checkpoint_files, checkpoint_per_symbol

_SECONDS_PER_DAY = 86400
#: Longest time that a run takes; its first documents may lie in the day before its summary's.
RUN_MINUTES = 30


def _day_end(folder_date):
    return utc_midnight(F.date_add(folder_date, 1))


def late_files(dated: DataFrame) -> DataFrame:
    """Files written at or after the midnight that ended their folder's day.

    ``dated`` is :func:`quotemill.sources.dated_paths`.  Output: ``path,
    kind, source, folder_date, modified_at, days_late, hours_late``.
    """
    end = _day_end(F.col("folder_date"))
    late_micros = F.unix_micros("modified_at") - F.unix_micros(end)
    return dated.where(
        F.col("folder_date").isNotNull() & (F.col("modified_at") >= end)
    ).select(
        "path",
        "kind",
        "source",
        "folder_date",
        "modified_at",
        F.floor(late_micros / F.lit(_SECONDS_PER_DAY * 1_000_000)).cast("int").alias("days_late"),
        (late_micros / F.lit(3_600_000_000.0)).alias("hours_late"),
    )


def storage_by_month(dated: DataFrame) -> DataFrame:
    """Files, bytes, largest file and empty files per provider, kind and month."""
    return (
        dated.where(F.col("folder_date").isNotNull())
        .groupBy(
            "source", "kind", F.date_format("folder_date", "yyyy-MM").alias("month")
        )
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("size_bytes").cast("bigint").alias("bytes"),
            F.max("size_bytes").cast("bigint").alias("largest"),
            F.count_if(F.col("size_bytes") == 0).alias("empty"),
        )
    )


def missed_days(docs: DataFrame) -> DataFrame:
    """Weekdays in the folder's span on which a provider landed no document.

    ``docs`` is :func:`quotemill.sources.data_files`.  The span is the least
    to the greatest folder date over all providers; it is expanded into days
    from one aggregated row, so its size is that of the calendar, not of the
    data.  Output: ``source, day``.
    """
    span = docs.agg(F.min("ingest_date").alias("lo"), F.max("ingest_date").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    ).where(~F.dayofweek("day").isin(1, 7))
    grid = days.select(
        F.explode(F.array(*[F.lit(p) for p in PROVIDERS])).alias("source"), "day"
    )
    present = docs.select("source", F.col("ingest_date").alias("day")).distinct()
    return grid.join(present, ["source", "day"], "left_anti")


def reconcile_summaries(listing: DataFrame) -> DataFrame:
    """Whether the documents that run summaries report are in the landing folder.

    A summary keeps its status when writing the document fails.  ``ok`` claims
    an accepted document of that symbol and day, ``error`` a rejected one.
    Output, once per claim: ``checkpoint`` (the summary's path), ``source,
    symbol, status`` and ``state``: ``stored``, ``damaged`` (the file isn't
    JSON) or ``missing``.  Texts are tested where they are read, not shuffled.
    """
    stamps = checkpoint_files(listing).where("stamp_time is not null").select("path", "stamp_time")
    records = checkpoint_per_symbol(listing).where("symbol is not null").join(stamps, "path")
    statuses = F.array(
        *[
            F.struct(F.lit(source).alias("source"), F.col(column).alias("status"))
            for source, column in (
                ("alpha_vantage", "alpha_status"),
                ("yahoo", "yahoo_status"),
                ("finnhub", "finnhub_status"),
            )
        ]
    )
    claims = (
        records.select(F.col("path").alias("checkpoint"), "symbol", "stamp_time", F.inline(statuses))
        .where(F.col("status").isin("ok", "error"))
        .distinct()
    )
    began = F.timestamp_seconds(F.unix_seconds("stamp_time") - F.lit(60 * RUN_MINUTES))
    days = F.array_distinct(F.array(utc_date(F.col("stamp_time")), utc_date(began)))
    folder = F.when(F.col("status") == "ok", F.lit("raw/")).otherwise(F.lit("raw/errors/"))
    day = F.replace(F.col("day").cast("string"), F.lit("-"), F.lit("/"))
    expected = claims.withColumn("day", F.explode(days)).withColumn(
        "path", F.concat(folder, "source", F.lit("/"), day, F.lit("/"), "symbol", F.lit(".json"))
    )
    files = listing.where(~F.col("path").startswith("raw/checkpoints/")).select(
        "path", F.when(is_json(F.col("content")), 2).otherwise(1).alias("found")
    )
    best = F.coalesce(F.max("found"), F.lit(0))
    return (
        expected.join(files, "path", "left")
        .groupBy("checkpoint", "source", "symbol", "status")
        .agg(F.when(best == 2, "stored").when(best == 1, "damaged").otherwise("missing").alias("state"))
    )
