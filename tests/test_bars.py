"""Provider documents to bars, on hand-written documents (made-up prices)."""

import datetime as dt
import json

from quotemill.operators import bars as ops

DOC_SCHEMA = "file_path string, ingest_date date, symbol string, source string, payload string"
DAY = dt.date(2024, 2, 1)

ALPHA = json.dumps(
    {
        "ignored": 1,
        "Time Series (Daily)": {
            "2024-02-01": {"1. open": "101.5000", "2. high": "103.0000", "3. low": "101.0000", "4. close": "102.2500", "5. volume": "1200"},
            "2024-01-31": {"1. open": "100.0000", "2. high": "102.0000", "3. low": "99.5000", "4. close": "101.5000", "5. volume": "1000"},
        },
    }
)
YAHOO = (
    '{"chart": {"result": [{"timestamp": [1706797800, 1706797860], "indicators": {"quote": '
    '[{"open": [101.5, null], "high": [101.75, null], "low": [101.25, null], '
    '"close": [101.6, null], "volume": [300, null]}]}}]}}'
)
FINNHUB = (
    '{"s": "ok", "t": [1706659200, 1706745600, 1706745600], "o": [100, 101.5, 101.5], '
    '"h": [102, 103, 103], "l": [99.5, 101, 101], "c": [101.5, 102.0, 102.25], '
    '"v": [1000, 1100, 1200]}'
)


def docs(spark, rows):
    return spark.createDataFrame(rows, DOC_SCHEMA)


def doc(source, payload, name="AAPL", day=DAY, path=None):
    path = path or f"raw/{source}/{day:%Y/%m/%d}/{name}.json"
    return (path, day, name, source, payload)


def values(rows):
    return sorted(
        (r.source, r.timestamp, r.open, r.high, r.low, r.close, r.volume) for r in rows
    )


def test_three_providers_then_dedupe(spark):
    frame = docs(
        spark,
        [doc("alpha_vantage", ALPHA), doc("yahoo", YAHOO), doc("finnhub", FINNHUB)],
    )
    bars = ops.provider_bars(frame)
    assert bars.count() == 7
    deduped = ops.dedupe_bars(bars).collect()
    jan31, feb1 = dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 1)
    assert values(deduped) == sorted(
        [
            ("alpha_vantage", jan31, 100.0, 102.0, 99.5, 101.5, 1000),
            ("alpha_vantage", feb1, 101.5, 103.0, 101.0, 102.25, 1200),
            ("finnhub", jan31, 100.0, 102.0, 99.5, 101.5, 1000),
            ("finnhub", feb1, 101.5, 103.0, 101.0, 102.25, 1200),
            ("yahoo", dt.datetime(2024, 2, 1, 14, 30), 101.5, 101.75, 101.25, 101.6, 300),
            ("yahoo", dt.datetime(2024, 2, 1, 14, 31), None, None, None, None, None),
        ]
    )


def test_alpha_edge_cases(spark):
    rows = [
        doc("alpha_vantage", '{"Time Series (Daily)": {}}', "E1"),
        doc("alpha_vantage", '{"Time Series (Daily)": null}', "E2"),
        doc("alpha_vantage", '{"Time Series (Daily)": {"2024-01-02": {"1. open": "1"}}}', "V"),
        doc("alpha_vantage", '{"Time Series (Daily)": {"2024-13-40": {"1. open": "n/a"}}}', "D"),
        doc(
            "alpha_vantage",
            '{"Time Series (Daily)": {"2024-01-02": "x", "2024-01-03": {"5. volume": "1.2E7"}}}',
            "M",
        ),
        doc("alpha_vantage", "[1, 2]", "L"),
        doc("alpha_vantage", "<html>", "H"),
    ]
    got = {r.symbol: r for r in ops.alpha_vantage_bars(docs(spark, rows)).collect()}
    assert set(got) == {"V", "D", "M"}
    assert got["V"].open == 1.0 and got["V"].volume is None
    assert got["D"].timestamp is None and got["D"].open is None
    assert got["M"].volume == 12_000_000 and got["M"].bar_pos == 1


def test_yahoo_edge_cases(spark):
    rows = [
        doc("yahoo", '{"chart": {"result": null}}', "N"),
        doc("yahoo", '{"chart": {"result": []}}', "E"),
        doc(
            "yahoo",
            '{"chart": {"result": [{"timestamp": [1, 2, 3], "indicators": {"quote": ['
            '{"open": [1, 2, 3], "high": [1, 2, 3], "low": [1, 2, 3], "close": [1, 2], '
            '"volume": [1, 2, 3]}, {"open": [9]}]}}, {"timestamp": [4], "indicators": '
            '{"quote": [{"open": [4], "high": [4], "low": [4], "close": [4], "volume": [4]}]}}]}}',
            "P",
        ),
        doc(
            "yahoo",
            '{"chart": {"result": [{"timestamp": [1], "indicators": {"quote": []}}]}}',
            "Q",
        ),
        doc(
            "yahoo",
            '{"chart": {"result": [{"timestamp": [1], "indicators": {"quote": [{"open": [1]}]}}]}}',
            "M",
        ),
    ]
    got = ops.yahoo_bars(docs(spark, rows)).collect()
    assert {r.symbol for r in got} == {"P"}
    by_pos = {(r.result_pos, r.bar_pos): r for r in got}
    assert len(by_pos) == 4
    assert by_pos[(0, 2)].close is None and by_pos[(0, 2)].open == 3.0
    assert by_pos[(1, 0)].open == 4.0


def test_finnhub_status_and_bad_values(spark):
    base = '"t": [1, 99999999999999999], "o": ["n/a", 1], "h": [1, 1], "l": [1, 1], "c": [1, 1], "v": ["1200.0", 1]'
    rows = [
        doc("finnhub", "{" + '"s": "ok", ' + base + "}", "OK"),
        doc("finnhub", "{" + '"s": "OK", ' + base + "}", "UP"),
        doc("finnhub", "{" + '"s": "no_data", ' + base + "}", "ND"),
        doc("finnhub", "{" + base + "}", "MS"),
        doc("finnhub", '[{"s": "ok"}]', "LS"),
    ]
    got = ops.finnhub_bars(docs(spark, rows)).orderBy("bar_pos").collect()
    assert [r.symbol for r in got] == ["OK", "OK"]
    assert got[0].open is None and got[0].volume == 1200
    assert got[1].timestamp is None


def test_dedupe_does_not_depend_on_order(spark):
    early = doc("finnhub", FINNHUB, day=dt.date(2024, 2, 1))
    revised = FINNHUB.replace('"v": [1000, 1100, 1200]', '"v": [1000, 1100, 1300]')
    late = doc("finnhub", revised, day=dt.date(2024, 2, 2))
    a = ops.dedupe_bars(ops.provider_bars(docs(spark, [early, late]))).collect()
    b = ops.dedupe_bars(ops.provider_bars(docs(spark, [late, early]).repartition(3))).collect()
    assert values(a) == values(b)
    assert max(r.volume for r in a) == 1300


def test_enrich_uses_bar_time_not_load_time(spark):
    as_of = dt.datetime(2030, 12, 31, 23, 0, tzinfo=dt.timezone.utc)
    frame = docs(spark, [doc("alpha_vantage", ALPHA)])
    enriched = ops.enrich_bars(ops.dedupe_bars(ops.provider_bars(frame)), as_of).collect()
    assert {(r.year, r.month) for r in enriched} == {(2024, 1), (2024, 2)}
    assert len({r.ingestion_time for r in enriched}) == 1


def test_normalisers_do_not_shuffle(spark):
    frame = docs(spark, [doc("yahoo", YAHOO), doc("finnhub", FINNHUB), doc("alpha_vantage", ALPHA)])
    plan = ops.provider_bars(frame)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
