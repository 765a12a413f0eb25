"""Plain-Python statements of query results, for checking the Spark jobs.

Each function reads the small test tables with pyarrow and computes the
expected rows one document at a time with the standard ``json`` module.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

PROVIDERS = ("alpha_vantage", "yahoo", "finnhub")
_DOC = re.compile(r"^raw/([^/]+)/(\d{4})/(\d{2})/(\d{2})/([^/]+)\.json$")
_ERR = re.compile(r"^raw/errors/([^/]+)/(\d{4})/(\d{2})/(\d{2})/([^/]+)\.json$")
_NUM = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
_EPOCH = dt.datetime(1970, 1, 1)


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _date(y, m, d):
    try:
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


def data_files(folder: str) -> list[tuple]:
    out = []
    for r in rows(folder, "landed_files"):
        m = _DOC.match(r["path"])
        if not m or m.group(1) not in PROVIDERS or r["size_bytes"] == 0:
            continue
        name = m.group(5)
        day = _date(*m.group(2, 3, 4))
        if not name or name[0] in "._" or day is None:
            continue
        out.append((r["path"], m.group(1), day, name, r["content"]))
    return out


def _text(v):
    """A JSON leaf as the text a string-typed reader sees."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v) if isinstance(v, float) else str(v)
    return json.dumps(v)


def read_double(v):
    t = _text(v)
    if t is None or not _NUM.match(t):
        return None
    x = float(t)
    return None if math.isinf(x) else x


def read_volume(v):
    t = _text(v)
    if t is None or not _NUM.match(t):
        return None
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    n = int(d)
    return n if -(2**63) <= n < 2**63 else None


def epoch_time(v):
    t = _text(v)
    if t is None or not _NUM.match(t):
        return None
    d = Decimal(t)
    if d > 253402300799 or d < -62135596800:
        return None
    return _EPOCH + dt.timedelta(microseconds=int(d * 1000000))


def date_key_time(k):
    if not re.match(r"^\d{4}-\d{2}-\d{2}$", k):
        return None
    day = _date(k[:4], k[5:7], k[8:10])
    return None if day is None else dt.datetime(day.year, day.month, day.day)


def _pairs(text):
    """Parse keeping every key of every object, in text order."""
    return json.loads(text, object_pairs_hook=lambda kv: kv)


def _get(pairs, key):
    """Last value of ``key`` in a list of pairs, as a plain reader keeps it."""
    found = None
    for k, v in pairs:
        if k == key:
            found = v
    return found


def _is_obj(v):
    return isinstance(v, list) and all(isinstance(p, tuple) and len(p) == 2 for p in v)


def _parse(text):
    try:
        return _pairs(text)
    except ValueError:
        return None


def alpha_bars(folder: str) -> list[tuple]:
    out = []
    for path, source, day, sym, content in data_files(folder):
        if source != "alpha_vantage":
            continue
        doc = _parse(content)
        if not _is_obj(doc):
            continue
        series = _get(doc, "Time Series (Daily)")
        if not _is_obj(series) or not series:
            continue
        for pos, (key, entry) in enumerate(series):
            if not _is_obj(entry) or (entry == [] and False):
                continue
            vals = [_get(entry, f) for f in ("1. open", "2. high", "3. low", "4. close")]
            out.append(
                (path, day, sym, "alpha_vantage", 0, pos, date_key_time(key),
                 *[read_double(v) for v in vals], read_volume(_get(entry, "5. volume")))
            )
    return out


def _zip(arrays):
    if any(not isinstance(a, list) or _is_obj(a) and a for a in arrays):
        return None
    n = max(len(a) for a in arrays)
    return [[a[i] if i < len(a) else None for a in arrays] for i in range(n)]


def yahoo_bars(folder: str) -> list[tuple]:
    out = []
    for path, source, day, sym, content in data_files(folder):
        if source != "yahoo":
            continue
        doc = _parse(content)
        if not _is_obj(doc):
            continue
        chart = _get(doc, "chart")
        results = _get(chart, "result") if _is_obj(chart) else None
        if not isinstance(results, list) or _is_obj(results) and results:
            continue
        for rpos, res in enumerate(results):
            if not _is_obj(res) or not res:
                continue
            ind = _get(res, "indicators")
            quotes = _get(ind, "quote") if _is_obj(ind) else None
            if not isinstance(quotes, list) or not quotes or (_is_obj(quotes) and quotes):
                continue
            q = quotes[0]
            if not _is_obj(q):
                continue
            arrays = [_get(res, "timestamp")] + [_get(q, f) for f in ("open", "high", "low", "close", "volume")]
            zipped = _zip(arrays)
            if zipped is None:
                continue
            for pos, (t, o, h, lo, c, v) in enumerate(zipped):
                out.append(
                    (path, day, sym, "yahoo", rpos, pos, epoch_time(t), read_double(o),
                     read_double(h), read_double(lo), read_double(c), read_volume(v))
                )
    return out


def finnhub_bars(folder: str) -> list[tuple]:
    out = []
    for path, source, day, sym, content in data_files(folder):
        if source != "finnhub":
            continue
        doc = _parse(content)
        if not _is_obj(doc) or _get(doc, "s") != "ok":
            continue
        zipped = _zip([_get(doc, f) for f in ("t", "o", "h", "l", "c", "v")])
        if zipped is None:
            continue
        for pos, (t, o, h, lo, c, v) in enumerate(zipped):
            out.append(
                (path, day, sym, "finnhub", 0, pos, epoch_time(t), read_double(o),
                 read_double(h), read_double(lo), read_double(c), read_volume(v))
            )
    return out


def _rank(v):
    return (v is not None, v if v is not None else 0)


def dedupe(bars: list[tuple]) -> list[tuple]:
    best: dict = {}
    for b in bars:
        _, day, sym, src, rpos, pos, ts, o, h, lo, c, v = b
        key = (sym, src, ts)
        rank = (day, rpos, pos, *[_rank(x) for x in (o, h, lo, c, v)])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (sym, src, ts, o, h, lo, c, v))
    return [v for _, v in best.values()]


def error_files(folder: str) -> list[tuple]:
    out = []
    for r in rows(folder, "landed_files"):
        m = _ERR.match(r["path"])
        if not m:
            continue
        name, day = m.group(5), _date(*m.group(2, 3, 4))
        if not name or name[0] in "._" or day is None:
            continue
        doc = _parse(r["content"])
        wrapped = _is_obj(doc) and len(doc) == 1 and doc[0][0] == "error"
        text = None
        if wrapped:
            value = json.loads(r["content"])["error"]
            text = value if isinstance(value, str) or value is None else json.dumps(value)
        out.append((r["path"], m.group(1), day, name, wrapped, text, r["content"]))
    return out


def duplicate_keys(bars: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for b in bars:
        path, _, sym, src, _, _, ts, *vals = b
        groups.setdefault((sym, src, ts), []).append((path, tuple(vals)))
    return [
        (*key, len(v), len({p for p, _ in v}), len({t for _, t in v}))
        for key, v in groups.items()
        if len(v) > 1
    ]


def _all_bars(folder):
    return alpha_bars(folder) + yahoo_bars(folder) + finnhub_bars(folder)


def coverage(folder):
    days: dict = {}
    for sym, src, ts, *_ in dedupe(_all_bars(folder)):
        if ts is not None:
            days.setdefault((sym, ts.date()), set()).add(src)
    return [
        (sym, day, "alpha_vantage" in s, "yahoo" in s, "finnhub" in s, len(s))
        for (sym, day), s in days.items()
    ]


def gaps(folder):
    series: dict = {}
    for sym, src, ts, *_ in dedupe(_all_bars(folder)):
        if ts is not None and src in ("alpha_vantage", "finnhub"):
            series.setdefault((sym, src), set()).add(ts.date())
    out = []
    for (sym, src), days in series.items():
        ordered = sorted(days)
        for a, b in zip(ordered, ordered[1:]):
            missing = sum(
                1 for k in range(1, (b - a).days) if (a + dt.timedelta(days=k)).weekday() < 5
            )
            if missing:
                out.append((sym, src, a, b, missing))
    return out


def violations(folder):
    out = []

    def lt(x, y):
        return x is not None and y is not None and x < y

    for sym, src, ts, o, h, lo, c, v in dedupe(_all_bars(folder)):
        if lt(h, lo):
            out.append((sym, src, ts, "high_below_low"))
        ranged = h is not None and lo is not None
        if ranged and (lt(o, lo) or lt(h, o)):
            out.append((sym, src, ts, "open_outside"))
        if ranged and (lt(c, lo) or lt(h, c)):
            out.append((sym, src, ts, "close_outside"))
        if any(x is not None and x <= 0 for x in (o, h, lo, c)):
            out.append((sym, src, ts, "non_positive_price"))
        if v is not None and v < 0:
            out.append((sym, src, ts, "negative_volume"))
    return out


def null_values(folder):
    groups: dict = {}
    for sym, src, ts, *vals in dedupe(_all_bars(folder)):
        key = (src, ts.year if ts else None, ts.month if ts else None)
        g = groups.setdefault(key, [0, 0, 0])
        g[0] += 1
        g[1] += any(x is None for x in vals)
        g[2] += all(x is None for x in vals)
    return [(*k, *v) for k, v in groups.items()]


def intraday_rollup(folder):
    days: dict = {}
    for sym, src, ts, o, h, lo, c, v in dedupe(_all_bars(folder)):
        if src == "yahoo" and ts is not None:
            days.setdefault((sym, ts.date()), []).append((ts, o, h, lo, c, v))
    out = []
    for (sym, day), bars in days.items():
        bars.sort()
        opens = [b[1] for b in bars if b[1] is not None]
        closes = [b[4] for b in bars if b[4] is not None]
        highs = [b[2] for b in bars if b[2] is not None]
        lows = [b[3] for b in bars if b[3] is not None]
        vols = [b[5] for b in bars if b[5] is not None]
        out.append(
            (sym, day, len(bars), opens[0] if opens else None, max(highs) if highs else None,
             min(lows) if lows else None, closes[-1] if closes else None,
             sum(vols) if vols else None)
        )
    return out


def close_disagreement(folder):
    closes: dict = {}
    for sym, src, ts, o, h, lo, c, v in dedupe(_all_bars(folder)):
        if c is not None and src in ("alpha_vantage", "finnhub"):
            closes.setdefault((sym, ts), {})[src] = c
    out = []
    for (sym, ts), by in closes.items():
        if len(by) == 2:
            a, f = by["alpha_vantage"], by["finnhub"]
            d = abs(a - f)
            out.append((sym, ts, a, f, d, d / abs(f) if f != 0 else None))
    return out


def revisions(folder):
    kept: dict = {}
    for path, day, sym, src, rpos, pos, ts, *vals in _all_bars(folder):
        if ts is None:
            continue
        k = (path, sym, src, ts)
        if k not in kept or (rpos, pos) > kept[k][0]:
            kept[k] = ((rpos, pos), day, tuple(vals))
    per_key: dict = {}
    for (path, sym, src, ts), (_, day, vals) in kept.items():
        per_key.setdefault((sym, src, ts), []).append((day, path, vals))
    out = []
    for (sym, src, ts), rows in per_key.items():
        days = {r[0] for r in rows}
        versions = {r[2] for r in rows}
        if len(days) >= 2 and len(versions) >= 2:
            rows.sort()
            first, last = rows[0][2], rows[-1][2]
            out.append(
                (sym, src, ts, len(versions), rows[0][0], rows[-1][0], first[3], last[3],
                 first[4], last[4])
            )
    return out


def _raw_alpha(folder):
    for path, source, day, sym, content in data_files(folder):
        if source != "alpha_vantage":
            continue
        doc = _parse(content)
        series = _get(doc, "Time Series (Daily)") if _is_obj(doc) else None
        if not _is_obj(series):
            continue
        for key, entry in series:
            if _is_obj(entry):
                yield key, entry


def date_keys(folder):
    counts: dict = {}
    for key, _ in _raw_alpha(folder):
        counts[key] = counts.get(key, 0) + 1
    return [(k, date_key_time(k), n) for k, n in counts.items()]


def epochs(folder):
    elements: dict = {}
    for path, source, day, sym, content in data_files(folder):
        doc = _parse(content)
        if not _is_obj(doc):
            continue
        if source == "finnhub" and _get(doc, "s") == "ok":
            arrays = [_get(doc, f) for f in "tohlcv"]
            z = _zip(arrays)
            if z:
                for row in z:
                    elements.setdefault(source, []).append(row[0])
        if source == "yahoo":
            chart = _get(doc, "chart")
            results = _get(chart, "result") if _is_obj(chart) else None
            if not isinstance(results, list) or (_is_obj(results) and results):
                continue
            for res in results:
                if not _is_obj(res) or not res:
                    continue
                ind = _get(res, "indicators")
                quotes = _get(ind, "quote") if _is_obj(ind) else None
                if not isinstance(quotes, list) or not quotes or (_is_obj(quotes) and quotes):
                    continue
                q = quotes[0]
                if not _is_obj(q):
                    continue
                arrays = [_get(res, "timestamp")] + [_get(q, f) for f in ("open", "high", "low", "close", "volume")]
                z = _zip(arrays)
                if z:
                    for row in z:
                        elements.setdefault(source, []).append(row[0])
    out: dict = {}
    for source, values in elements.items():
        for v in values:
            t = _text(v)
            if t is None or not _NUM.match(t):
                continue
            d = Decimal(t)
            if d != d.to_integral_value() or not (-(2**63) <= int(d) < 2**63):
                continue
            out[(source, int(d))] = out.get((source, int(d)), 0) + 1
    return [(s, e, epoch_time(str(e)), n) for (s, e), n in out.items()]
