"""Bar versions, trusted daily bars, indicators, refetch times, drift and the archive."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from quotemill.operators import history, monitoring
from quotemill.sinks import archive

DAY = dt.date(2024, 3, 1)
NOON = dt.datetime(2024, 3, 1, 12)
_BAR = "symbol string, source string, timestamp timestamp, open double, high double, low double, close double, volume long"


def test_versions_begin_where_values_change(spark):
    days = [DAY + dt.timedelta(days=i) for i in range(5)]
    closes = [1.0, 1.0, None, None, 1.0]
    rows = [("A", "yahoo", NOON, 1.0, 1.0, 1.0, c, 5, d, 0, 0) for c, d in zip(closes, days)]
    rows.append(("A", "yahoo", NOON, 9.0, 9.0, 9.0, 9.0, 9, days[0], -1, 0))  # beaten within its document
    rows.append(("A", "yahoo", None, 1.0, 1.0, 1.0, 1.0, 1, days[0], 0, 0))
    bars = spark.createDataFrame(rows, _BAR + ", ingest_date date, result_pos int, bar_pos int")
    got = history.bars_as_known(bars).orderBy("version").select("version", "known_from", "known_to", "close").collect()
    assert [tuple(r) for r in got] == [(1, days[0], days[2], 1.0), (2, days[2], days[4], None), (3, days[4], None, 1.0)]


def test_daily_bar_comes_whole_from_the_most_trusted_provider_with_a_close(spark):
    later = NOON + dt.timedelta(hours=1)
    rows = [
        ("A", "alpha_vantage", NOON, 1.0, 1.0, 1.0, None, 1, NOON),
        ("A", "yahoo", NOON, 7.0, 7.0, 7.0, 7.0, 7, NOON),
        ("A", "finnhub", NOON, None, 3.0, 2.0, 2.5, None, NOON),
        ("A", "finnhub", NOON, None, 4.0, 2.0, 2.0, None, later),  # loaded again later
        ("A", "finnhub", later, 5.0, 3.0, 1.0, None, 4, NOON),
        ("B", "yahoo", NOON, 1.0, 1.0, 1.0, None, 1, NOON),
        ("A", "other", NOON, 1.0, 1.0, 1.0, 1.0, 1, NOON),
    ]
    curated = spark.createDataFrame(rows, _BAR + ", ingestion_time timestamp")
    got = [tuple(r) for r in history.consolidated_daily_bars(curated).collect()]
    assert got == [("A", DAY, "finnhub", 5.0, 4.0, 1.0, 2.0, 4, 2)]


def test_indicators_against_plain_statistics(spark):
    closes = [float(10 + (i * 7) % 11) for i in range(60)]
    closes[5] = 0.0
    rows = [("A", DAY + dt.timedelta(days=2 * i), c) for i, c in enumerate(closes)]
    got = history.price_indicators(spark.createDataFrame(rows, "symbol string, day date, close double")).orderBy("day").collect()
    returns = [None] + [b / a - 1 if a else None for a, b in zip(closes, closes[1:])]
    for i, row in enumerate(got):
        assert row.prev_day == (rows[i - 1][1] if i else None)
        assert row.daily_return == (None if returns[i] is None else pytest.approx(returns[i]))
        for n, value in ((20, row.sma_20), (50, row.sma_50)):
            assert value == (pytest.approx(statistics.mean(closes[i + 1 - n : i + 1])) if i + 1 >= n else None)
        last = returns[max(0, i - 19) : i + 1]
        full = len(last) == 20 and None not in last
        assert row.volatility_20 == (pytest.approx(statistics.stdev(last)) if full else None)


def test_arrival_lag_rounds_down_and_counts_each_bar_once(spark):
    rows = [("A", "yahoo", NOON, NOON + dt.timedelta(minutes=m)) for m in (150, 119, 300)]
    rows += [("B", "yahoo", NOON, NOON - dt.timedelta(minutes=1)), ("B", "yahoo", None, NOON)]
    bars = spark.createDataFrame(rows, "symbol string, source string, timestamp timestamp, fetched_at timestamp")
    assert sorted(map(tuple, monitoring.arrival_lags(bars).collect())) == [("yahoo", -1, 1), ("yahoo", 1, 1)]


def test_archive_takes_new_and_rewritten_files_and_keeps_the_rest(spark, scratch):
    def files(*rows):
        listed = [(p, t, len(c), c) for p, t, c in rows]
        return spark.createDataFrame(listed, "path string, modified_at timestamp, size_bytes long, content string")

    later = NOON + dt.timedelta(hours=1)
    a, b, c = "raw/yahoo/2024/03/01/A.json", "raw/errors/yahoo/2024/03/01/A.json", "raw/yahoo/2024/03/02/B C.json"
    path = scratch + "/archive"
    archive.archive_landing(files((a, NOON, "not json\n"), (b, NOON, '{"error": "x"}'), (a + ".tmp", NOON, "{")), path)
    held = lambda: {r.path: (r.kind, r.month, r.content) for r in archive.read_archive(spark, path).collect()}
    assert held() == {a: ("data", "2024-03", "not json\n"), b: ("error", "2024-03", '{"error": "x"}')}
    names = lambda: sorted(r[0] for r in spark.read.parquet(path).select(F.input_file_name()).distinct().collect())
    before = names()
    archive.archive_landing(files((a, NOON, "not json\n")), path)
    assert names() == before
    archive.archive_landing(files((a, later, "new"), (c, later, "not json\n")), path)
    assert held() == {
        a: ("data", "2024-03", "new"),
        b: ("error", "2024-03", '{"error": "x"}'),
        c: ("data", "2024-03", "not json\n"),
    }
