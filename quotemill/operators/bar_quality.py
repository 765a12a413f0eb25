"""Checks and summaries over bars: duplicates, revisions, gaps, rule breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from functools import reduce

from quotemill.functions.numbers import (
    epoch_to_timestamp,
    read_double,
    read_volume,
    whole_epoch,
)
from quotemill.functions.time import date_key_to_timestamp, utc_date, utc_month, utc_year
from quotemill.operators.bars import BAR_KEY, RAW_READERS

VALUES = ("open", "high", "low", "close", "volume")


def _values_struct():
    return F.struct(*[F.col(c) for c in VALUES])


def alpha_date_keys(raw_alpha: DataFrame) -> DataFrame:
    """Every distinct date key with the time it reads as and its entry count."""
    return raw_alpha.groupBy(F.col("t").alias("date_key")).agg(
        F.count(F.lit(1)).alias("entries")
    ).select("date_key", date_key_to_timestamp(F.col("date_key")).alias("timestamp"), "entries")


def epoch_times(raw_by_source: dict[str, DataFrame]) -> DataFrame:
    """Distinct whole-number epoch elements per provider with their UTC time."""
    frames = [
        raw.select(F.lit(source).alias("source"), whole_epoch(F.col("t")).alias("epoch"))
        for source, raw in raw_by_source.items()
    ]
    stacked = reduce(DataFrame.unionByName, frames)
    return (
        stacked.where(F.col("epoch").isNotNull())
        .groupBy("source", "epoch")
        .agg(F.count(F.lit(1)).alias("bars"))
        .select(
            "source",
            "epoch",
            epoch_to_timestamp(F.col("epoch").cast("string")).alias("timestamp"),
            "bars",
        )
    )


_FIELDS = {"timestamp": "t", "open": "o", "high": "h", "low": "l", "close": "c", "volume": "v"}


def _reader_for(source: str, field: str):
    if field == "timestamp":
        return RAW_READERS[source][1]
    if field == "volume":
        return read_volume
    return read_double


def unreadable_values(raw_by_source: dict[str, DataFrame]) -> DataFrame:
    """Bars per provider and field whose element is present but unreadable.

    A raw element is null when the field is missing or JSON null, so a
    non-null element that reads as null is text such as ``'n/a'`` or an
    impossible date key.
    """
    frames = []
    for source, raw in raw_by_source.items():
        checks = [
            F.when(
                F.col(r).isNotNull() & _reader_for(source, field)(F.col(r)).isNull(),
                F.lit(field),
            )
            for field, r in _FIELDS.items()
        ]
        frames.append(
            raw.select(
                F.lit(source).alias("source"),
                F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias(
                    "field"
                ),
            )
        )
    stacked = reduce(DataFrame.unionByName, frames)
    return stacked.groupBy("source", "field").agg(F.count(F.lit(1)).alias("bars"))


def duplicate_keys(bars: DataFrame) -> DataFrame:
    """Bar keys with more than one row, with file and version counts.

    Rows are first counted per key, file and value tuple (nulls equal), and
    the key's figures are then summed from those counts.
    """
    per_version = bars.groupBy(*BAR_KEY, "file_path", *VALUES).agg(
        F.count(F.lit(1)).alias("_n")
    )
    versions = F.count_distinct(F.struct(*[F.col(c) for c in VALUES]))
    return (
        per_version.groupBy(*BAR_KEY)
        .agg(
            F.sum("_n").alias("candidates"),
            F.count_distinct("file_path").alias("files"),
            versions.alias("versions"),
        )
        .where(F.col("candidates") > 1)
    )


def revisions(bars: DataFrame) -> DataFrame:
    """Bars whose values changed between documents of different days.

    Per file and key the row with the greatest ``result_pos`` then
    ``bar_pos`` is kept; a key qualifies with kept rows from at least two
    days holding at least two distinct value tuples.
    """
    kept = (
        bars.where(F.col("timestamp").isNotNull())
        .groupBy("file_path", *BAR_KEY)
        .agg(
            F.max(
                F.struct("result_pos", "bar_pos", "ingest_date", *VALUES)
            ).alias("k")
        )
        .select("file_path", *BAR_KEY, "k.ingest_date", *[F.col("k")[c].alias(c) for c in VALUES])
    )
    tuple_text = F.to_json(_values_struct(), {"ignoreNullFields": "false"})
    first = F.min_by(F.struct("close", "volume"), F.struct("ingest_date", "file_path"))
    last = F.max_by(F.struct("close", "volume"), F.struct("ingest_date", "file_path"))
    return (
        kept.groupBy(*BAR_KEY)
        .agg(
            F.count_distinct(tuple_text).alias("versions"),
            F.count_distinct("ingest_date").alias("_days"),
            F.min("ingest_date").alias("first_date"),
            F.max("ingest_date").alias("last_date"),
            first.alias("_first"),
            last.alias("_last"),
        )
        .where((F.col("_days") >= 2) & (F.col("versions") >= 2))
        .select(
            *BAR_KEY,
            "versions",
            "first_date",
            "last_date",
            F.col("_first")["close"].alias("first_close"),
            F.col("_last")["close"].alias("last_close"),
            F.col("_first")["volume"].alias("first_volume"),
            F.col("_last")["volume"].alias("last_volume"),
        )
    )


def revision_rates(bars: DataFrame) -> DataFrame:
    """Share of bars per provider and month that documents of later days revised.

    A bar key counts when documents of at least two folder days carry it
    (per file the last row of the key is kept, as in :func:`revisions`); it
    is revised when those documents disagree on its values.  Output:
    ``source, month, bars_refetched, bars_revised, revision_rate``.
    """
    kept = (
        bars.where(F.col("timestamp").isNotNull())
        .groupBy("file_path", *BAR_KEY)
        .agg(F.max(F.struct("result_pos", "bar_pos", "ingest_date", *VALUES)).alias("k"))
        .select(*BAR_KEY, "k.ingest_date", *[F.col("k")[c].alias(c) for c in VALUES])
    )
    per_key = kept.groupBy(*BAR_KEY).agg(
        F.count_distinct("ingest_date").alias("_days"),
        F.count_distinct(F.struct(*[F.col(c) for c in VALUES])).alias("_versions"),
    )
    month = F.date_format(utc_date(F.col("timestamp")), "yyyy-MM")
    return (
        per_key.where(F.col("_days") >= 2)
        .groupBy("source", month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("bars_refetched"),
            F.count_if(F.col("_versions") >= 2).alias("bars_revised"),
        )
        .withColumn("revision_rate", F.col("bars_revised") / F.col("bars_refetched"))
    )


def close_disagreement(deduped: DataFrame) -> DataFrame:
    """Daily closes of the two daily providers side by side."""
    closes = deduped.where(
        F.col("source").isin("alpha_vantage", "finnhub") & F.col("close").isNotNull()
    )
    alpha = closes.where(F.col("source") == "alpha_vantage").select(
        "symbol", "timestamp", F.col("close").alias("alpha_close")
    )
    finn = closes.where(F.col("source") == "finnhub").select(
        "symbol", "timestamp", F.col("close").alias("finnhub_close")
    )
    both = alpha.join(finn, ["symbol", "timestamp"])
    diff = F.abs(F.col("alpha_close") - F.col("finnhub_close"))
    return both.select(
        "symbol",
        "timestamp",
        "alpha_close",
        "finnhub_close",
        diff.alias("abs_diff"),
        F.when(F.col("finnhub_close") != 0, diff / F.abs(F.col("finnhub_close"))).alias(
            "rel_diff"
        ),
    )


def coverage(deduped: DataFrame) -> DataFrame:
    """Which providers supplied a bar for each symbol and UTC day."""
    has = {
        s: F.max(F.col("source") == s).alias(f"has_{s}")
        for s in ("alpha_vantage", "yahoo", "finnhub")
    }
    out = (
        deduped.where(F.col("timestamp").isNotNull())
        .groupBy("symbol", utc_date(F.col("timestamp")).alias("day"))
        .agg(*has.values())
    )
    count = sum(F.col(f"has_{s}").cast("int") for s in has)
    return out.withColumn("providers", count.cast("int"))


def _weekdays_between(a, b):
    """Weekdays strictly between two dates, by arithmetic on whole weeks."""
    # Days counted from a Monday: Monday of 1970-01-05 has unix day 4.
    def weekdays_before(d):
        n = F.unix_date(d) - F.lit(4)
        weeks = F.floor(n / 7)
        rest = n - weeks * 7
        return weeks * 5 + F.least(rest, F.lit(5))

    return (weekdays_before(b) - weekdays_before(F.date_add(a, 1))).cast("int")


def daily_gaps(deduped: DataFrame) -> DataFrame:
    """Stretches of missing weekdays in each daily series.

    Consecutive distinct days are paired with ``lead`` over a window per
    symbol and provider; the window sorts one series at a time, and a
    series holds one row per day, so it stays small even for a hot symbol.
    """
    days = (
        deduped.where(
            F.col("source").isin("alpha_vantage", "finnhub") & F.col("timestamp").isNotNull()
        )
        .select("symbol", "source", utc_date(F.col("timestamp")).alias("gap_start"))
        .distinct()
    )
    w = Window.partitionBy("symbol", "source").orderBy("gap_start")
    paired = days.withColumn("gap_end", F.lead("gap_start").over(w))
    missing = _weekdays_between(F.col("gap_start"), F.col("gap_end"))
    return paired.where(F.col("gap_end").isNotNull()).select(
        "symbol", "source", "gap_start", "gap_end", missing.alias("missing_weekdays")
    ).where(F.col("missing_weekdays") > 0)


def sanity_violations(deduped: DataFrame) -> DataFrame:
    """One row per bar and broken price-bar rule.

    Being outside the day's range needs both its ends; a null price is not
    compared with zero.
    """
    o, h, l, c, v = (F.col(x) for x in VALUES)
    ranged = h.isNotNull() & l.isNotNull()
    rules = [
        F.when(h < l, F.lit("high_below_low")),
        F.when(ranged & ((o < l) | (o > h)), F.lit("open_outside")),
        F.when(ranged & ((c < l) | (c > h)), F.lit("close_outside")),
        F.when((o <= 0) | (h <= 0) | (l <= 0) | (c <= 0), F.lit("non_positive_price")),
        F.when(v < 0, F.lit("negative_volume")),
    ]
    return deduped.select(
        *BAR_KEY,
        F.explode(F.filter(F.array(*rules), lambda x: x.isNotNull())).alias("rule"),
    )


def null_values(deduped: DataFrame) -> DataFrame:
    """Bars with any or all values missing, per provider and UTC month."""
    nulls = [F.col(c).isNull() for c in VALUES]
    any_null = nulls[0] | nulls[1] | nulls[2] | nulls[3] | nulls[4]
    all_null = nulls[0] & nulls[1] & nulls[2] & nulls[3] & nulls[4]
    return deduped.groupBy(
        "source",
        utc_year(F.col("timestamp")).alias("year"),
        utc_month(F.col("timestamp")).alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(any_null).alias("any_null"),
        F.count_if(all_null).alias("all_null"),
    )


def daily_bars(bars: DataFrame, *keys: str) -> DataFrame:
    """One bar per ``keys`` and UTC day: first open, last close, extremes, volume.

    Null values are passed over; a value is null when no bar of the day has it.
    """
    ts = F.col("timestamp")
    return bars.groupBy(*keys, utc_date(ts).alias("day")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.min_by("open", F.when(F.col("open").isNotNull(), ts)).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), ts)).alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
    )


def intraday_rollup(deduped: DataFrame) -> DataFrame:
    """Yahoo intraday bars rolled up to one daily bar per symbol and UTC day."""
    bars = deduped.where((F.col("source") == "yahoo") & F.col("timestamp").isNotNull())
    return daily_bars(bars, "symbol")


def volume_quantiles(deduped: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th volume percentiles per symbol and provider.

    ``percentile_approx`` keeps a bounded quantile sketch per group that is
    merged map-side, so a hot symbol never gathers its rows in one place.
    Its rank error is at most ``1/accuracy`` of the group size.
    """
    q = F.percentile_approx("volume", [0.05, 0.5, 0.95], accuracy)
    return (
        deduped.where(F.col("volume").isNotNull())
        .groupBy("symbol", "source")
        .agg(F.count(F.lit(1)).alias("bars"), q.alias("q"))
        .select(
            "symbol",
            "source",
            "bars",
            F.col("q")[0].alias("p05"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p95"),
        )
    )
