"""Bars from documents cut at every place (made-up prices)."""

import datetime as dt
import json

import pytest

from quotemill.operators import salvage
from quotemill.operators.bars import provider_bars

DAY = dt.date(2024, 3, 1)
NAMES = ("timestamp", "open", "high", "low", "close", "volume")
ARRAYS = [["1706745600", "1706832000", "1706918400"], ["1.5", "2", "null"], ["3", "4.25", "5"], ["1", '"n/a"', "12"], ["7", "8"], ["10", "20", "30"]]


def _arrays(keys, start: int) -> tuple[str, list[list[int]]]:
    """Six arrays as JSON members, and the length of text after which each bar is complete."""
    text, ends = "", []
    for key, values in zip(keys, ARRAYS):
        text += (", " if text else "") + f'"{key}": ['
        own = []
        for i, value in enumerate(values):
            text += (", " if i else "") + value
            own.append(start + len(text) + (value[0] != '"'))
        text += "]"
        own += [start + len(text)] * (3 - len(own))  # ended before the element
        ends.append(own)
    return text, [max(e[i] for e in ends) for i in range(3)]


def _finnhub():
    start = '{"s": "ok", '
    text, ends = _arrays("tohlcv", len(start))
    return "finnhub", start + text + ', "note": "a, \\"b\\": {["}', {(0, i): e for i, e in enumerate(ends)}


def _yahoo():
    text, ends, rest = '{"chart": {"result": [', {}, '], "adjclose": [{"adjclose": [1, 2]}]}}'
    for result in range(2):
        text += (", " if result else "") + '{"meta": {"symbol": "A}", "periods": [[{"x": 1}]]}, "indicators": {"quote": [{'
        # The times follow the quote in this document.
        members, own = _arrays(("unused", *NAMES[1:]), len(text))
        times, own_times = _arrays(("timestamp",), len(text) + len(members) + len('}], "a": {}}, '))
        text += members + '}], "a": {}}, ' + times + "}"
        ends |= {(result, i): max(own[i], own_times[i]) for i in range(3)}
    return "yahoo", text + '], "error": null}}', ends


def _alpha():
    text, ends = '{"Meta Data": {"1. Information": "x, {y"}, "Time Series (Daily)": {', {}
    for i in range(3):
        entry = {f"{n}. {name}": str(i + n) for n, name in enumerate(NAMES[1:], 1)}
        text += (", " if i else "") + f'"2024-02-0{i + 1}": ' + json.dumps(entry)
        ends[(0, i)] = len(text)
    return "alpha_vantage", text + '}, "Other": {"a": {"b": {"c": [1, 2]}}}}\n', ends


@pytest.mark.parametrize("build", [_finnhub, _yahoo, _alpha])
def test_every_cut_gives_exactly_the_complete_bars(spark, build):
    source, text, ends = build()
    json.loads(text)
    cuts = [(str(n), DAY, "A", source, text[:n]) for n in range(len(text) + 1)]
    docs = spark.createDataFrame(cuts, "file_path string, ingest_date date, symbol string, source string, payload string")
    whole = {(r.result_pos, r.bar_pos): r[4:] for r in provider_bars(docs.where(f"file_path = '{len(text)}'")).collect()}
    assert whole.keys() == ends.keys()
    found = {}
    for r in salvage.salvaged_bars(docs).collect():
        found.setdefault(int(r.file_path), {})[(r.result_pos, r.bar_pos)] = r[4:]
    for n in range(len(text) + 1):
        assert found.get(n, {}) == {k: v for k, v in whole.items() if ends[k] <= n}, text[:n]


def test_text_that_begins_no_document_gives_none(spark):
    texts = [None, "", " ", "<html>", "[1, 2", '"s": "ok"', "}{", '{"s" "ok", "t": [1, 2,', "null"]
    rows = [(str(i), DAY, "A", source, t) for i, t in enumerate(texts) for source in ("finnhub", "yahoo", "alpha_vantage", "other")]
    docs = spark.createDataFrame(rows, "file_path string, ingest_date date, symbol string, source string, payload string")
    assert salvage.salvaged_bars(docs).count() == 0
