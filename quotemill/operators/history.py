"""Price history: values as known on past days, one trusted bar a day, indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.bar_quality import daily_bars
from quotemill.operators.bars import BAR_KEY, dedupe_bars
from quotemill.operators.carry import carry_greatest

VALUES = ("open", "high", "low", "close", "volume")
#: Providers by how far their daily bars are trusted, the primary one first.
TRUST_ORDER = ("alpha_vantage", "finnhub", "yahoo")


def bars_as_known(bars: DataFrame) -> DataFrame:
    """Versions of every bar, with the folder days between which each was known.

    A version begins on the first day that carries the bar and on each later
    one that gives other values than the day before it.  ``known_to`` is the day
    the next version begins, null for the last.  Windows hold one bar's days, so
    a symbol with very many bars is spread over tasks.
    """
    daily = dedupe_bars(bars.where(F.col("timestamp").isNotNull()), by=("ingest_date",))
    by_day = Window.partitionBy(*BAR_KEY).orderBy("ingest_date")
    values = F.struct(*VALUES)
    before = F.lag(values).over(by_day)
    changed = daily.withColumn("_new", before.isNull() | ~before.eqNullSafe(values)).where("_new")
    return changed.select(
        *BAR_KEY,
        F.row_number().over(by_day).alias("version"),
        F.col("ingest_date").alias("known_from"),
        F.lead("ingest_date").over(by_day).alias("known_to"),
        *VALUES,
    )


def _latest_loads(curated: DataFrame) -> DataFrame:
    """Rows loaded twice count once, the latest load winning."""
    latest = curated.groupBy(*BAR_KEY).agg(F.max(F.struct("ingestion_time", *VALUES)).alias("_bar"))
    return latest.select(*BAR_KEY, *[F.col(f"_bar.{v}").alias(v) for v in VALUES])


def consolidated_daily_bars(curated: DataFrame) -> DataFrame:
    """One daily bar per symbol, whole from the most trusted provider with a close.

    Rows loaded twice count once, the latest load winning.  ``providers`` is how
    many providers have a close that day; days without any have no row.
    """
    known = curated.where(F.col("timestamp").isNotNull() & F.col("source").isin(*TRUST_ORDER))
    closed = daily_bars(_latest_loads(known), "symbol", "source").where(F.col("close").isNotNull())
    trust = F.array_position(F.array(*[F.lit(s) for s in TRUST_ORDER]), F.col("source"))
    best = closed.groupBy("symbol", "day").agg(
        F.min(F.struct(trust.alias("trust"), "source", *VALUES)).alias("_bar"),
        F.count(F.lit(1)).cast("int").alias("providers"),
    )
    return best.select("symbol", "day", *[F.col(f"_bar.{c}").alias(c) for c in ("source", *VALUES)], "providers")


def intraday_changes(curated: DataFrame, source: str = "yahoo") -> DataFrame:
    """Each intraday bar with the last trusted daily close before its day.

    Output: ``symbol, timestamp, close, prev_day, prev_close, change``.  A daily
    close counts from the end of its day on, so no bar sees its own day's or a
    later one.  Bars without a close are left out; those without an earlier
    daily close keep null in the last three columns.
    """
    bars = _latest_loads(curated.where((F.col("source") == source) & F.col("timestamp").isNotNull()))
    known = F.timestamp_micros(F.unix_micros(F.date_add("day", 1).cast("timestamp")) - 1)
    closes = consolidated_daily_bars(curated).select(
        "symbol", known.alias("timestamp"), F.lit(None).cast("double").alias("close"), F.struct("day", "close").alias("daily")
    )
    asked = bars.where(F.col("close").isNotNull()).select("symbol", "timestamp", "close", F.lit(None).alias("daily"))
    # A month of a symbol's bars is enough for one task and leaves few chunks.
    found = carry_greatest(asked.unionByName(closes), "timestamp", "daily", by=("symbol",), chunk_seconds=30 * 86_400)
    previous = F.col("carried.close")
    return found.where(F.col("close").isNotNull()).select(
        "symbol",
        "timestamp",
        "close",
        F.col("carried.day").alias("prev_day"),
        previous.alias("prev_close"),
        F.when(previous != 0, F.col("close") / previous - 1).alias("change"),
    )


def price_indicators(daily: DataFrame) -> DataFrame:
    """Return, 20- and 50-row moving averages and 20-row volatility of daily closes.

    Rows count, not calendar days.  An average is null until its rows are there;
    volatility is the sample standard deviation of 20 returns, all present.
    """
    by_day = Window.partitionBy("symbol").orderBy("day")

    def last(n: int):
        return by_day.rowsBetween(1 - n, 0)

    def average(n: int):
        return F.when(F.count(F.lit(1)).over(last(n)) == n, F.avg("close").over(last(n)))

    before = F.lag("close").over(by_day)
    returns = daily.select(
        "symbol",
        "day",
        "close",
        F.lag("day").over(by_day).alias("prev_day"),
        F.when(before != 0, F.col("close") / before - 1).alias("daily_return"),
        average(20).alias("sma_20"),
        average(50).alias("sma_50"),
    )
    enough = F.count("daily_return").over(last(20)) == 20
    return returns.withColumn("volatility_20", F.when(enough, F.stddev_samp("daily_return").over(last(20))))


def period_bars(daily: DataFrame) -> DataFrame:
    """Weekly (from Monday) and monthly bars of every symbol's daily bars.

    Output: ``symbol, period, period_start, days, last_day`` and the values:
    ``open`` of the first day that has one, ``close`` of the last day, the
    greatest ``high``, the least ``low`` and all ``volume``, null beyond bigint.
    Periods that have only begun count too; missing days are not filled.
    """
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in ("week", "month")])
    dealt = daily.withColumn("_of", F.explode(periods)).select("*", "_of.*")
    bars = dealt.groupBy("symbol", "period", "period_start").agg(
        F.count(F.lit(1)).alias("days"),
        F.max("day").alias("last_day"),
        F.min(F.when(F.col("open").isNotNull(), F.struct("day", "open"))).alias("_first"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max(F.struct("day", "close")).alias("_last"),
        F.sum(F.col("volume").cast("decimal(28,0)")).alias("_volume"),
    )
    return bars.select(
        "symbol",
        "period",
        "period_start",
        "days",
        "last_day",
        F.col("_first.open").alias("open"),
        "high",
        "low",
        F.col("_last.close").alias("close"),
        F.col("_volume").try_cast("long").alias("volume"),
    )


def shared_histories(daily: DataFrame, rows: int = 20, distinct: int = 10) -> DataFrame:
    """Pairs of symbols that share a stretch of price history, as after a renaming.

    ``daily`` has one row per ``symbol`` and ``day`` with its ``close``.  A match
    is ``rows`` consecutive days of one symbol that equal as many of another in
    day and close, with at least ``distinct`` closes among them, so that flat
    prices match nothing.  Returns ``symbol_a, symbol_b`` (the lesser first),
    ``shared_days`` lying in any match, ``first_day`` and ``last_day``.

    Stretches meet by two 64-bit hashes beside their first and last day, so
    that no history crosses the network more than once.
    """
    stretch = Window.partitionBy("symbol").orderBy("day").rowsBetween(0, rows - 1)
    place = Window.partitionBy("symbol").orderBy("day")
    ahead = daily.select(
        "symbol",
        F.col("day").alias("first_day"),
        F.row_number().over(place).alias("at"),
        F.collect_list(F.struct("day", "close")).over(stretch).alias("_rows"),
    )
    known = ahead.where((F.size("_rows") == rows) & (F.size(F.array_distinct("_rows.close")) >= distinct)).select(
        "symbol",
        "at",
        "first_day",
        F.element_at("_rows", -1)["day"].alias("last_day"),
        F.xxhash64("_rows").alias("_one"),
        F.xxhash64(F.lit("second"), "_rows").alias("_two"),
    )
    # Only stretches that several symbols have go on to be paired.
    same = ["first_day", "last_day", "_one", "_two"]
    held = known.groupBy(*same).agg(F.sort_array(F.collect_list(F.struct("symbol", "at"))).alias("_held")).where(F.size("_held") > 1)
    firsts = held.select("first_day", "last_day", "_held", F.posexplode("_held").alias("_i", "_a"))
    pairs = firsts.select(
        "first_day", "last_day", "_a", F.explode(F.expr("slice(_held, _i + 2, size(_held))")).alias("_b")
    ).select(F.col("_a.symbol").alias("symbol_a"), F.col("_b.symbol").alias("symbol_b"), F.col("_a.at").alias("at"), "first_day", "last_day")
    # A match adds the days up to the next one's start, the last match all of its own.
    following = F.lead("at").over(Window.partitionBy("symbol_a", "symbol_b").orderBy("at"))
    added = pairs.withColumn("_days", F.least(F.coalesce(following - F.col("at"), F.lit(rows)), F.lit(rows)))
    return added.groupBy("symbol_a", "symbol_b").agg(
        F.sum("_days").alias("shared_days"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    )
