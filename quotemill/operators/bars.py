"""Provider documents to one typed bar table.

Each provider has its own JSON shape:

* alpha_vantage: a ``Time Series (Daily)`` object keyed by ``YYYY-MM-DD``
  whose entries hold ``1. open`` ... ``5. volume``;
* yahoo: ``chart.result[]`` with a ``timestamp`` array and parallel value
  arrays under the first ``indicators.quote`` element;
* finnhub: parallel arrays ``t, o, h, l, c, v`` with status ``s``.

Documents are parsed once with a declared schema whose leaves are strings, so
an unreadable value nulls only itself.  The normalisers are narrow
transformations (parse, explode, project): no shuffle happens until
:func:`dedupe_bars`.  Input is any DataFrame with a ``payload`` column; all
other columns named in ``ids`` pass through (``file_path, ingest_date,
symbol`` for files, ``run_id`` too for answers read from the log).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.json import is_json
from quotemill.functions.numbers import epoch_to_timestamp, read_double, read_volume
from quotemill.functions.time import date_key_to_timestamp, utc_month, utc_year

FILE_IDS = ("file_path", "ingest_date", "symbol")
BAR_COLUMNS = ("timestamp", "open", "high", "low", "close", "volume")
BAR_KEY = ("symbol", "source", "timestamp")
CURATED_COLUMNS = (
    "timestamp",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "symbol",
    "source",
    "ingestion_time",
    "year",
    "month",
)

# Field names of one entry of the daily series, in open/high/low/close/volume
# order.
ALPHA_FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")
_ALPHA_ENTRY = "struct<" + ", ".join(f"`{f}`: string" for f in ALPHA_FIELDS) + ">"
_ALPHA_DIRECT = f"struct<`Time Series (Daily)`: map<string, {_ALPHA_ENTRY}>>"
_ALPHA_LOOSE = "struct<`Time Series (Daily)`: map<string, string>>"
_ARR = "array<string>"
_YAHOO = (
    "struct<chart: struct<result: array<struct<timestamp: {a}, indicators: "
    "struct<quote: array<struct<open: {a}, high: {a}, low: {a}, close: {a}, "
    "volume: {a}>>>>>>>"
).format(a=_ARR)
_FINNHUB = (
    f"struct<s: string, t: {_ARR}, o: {_ARR}, h: {_ARR}, l: {_ARR}, c: {_ARR}, "
    f"v: {_ARR}>"
)


def _object_text(payload: Column) -> Column:
    """Only JSON objects are documents; lists and text that isn't JSON give no bars."""
    is_object = F.coalesce(payload.rlike(r"^\s*\{"), F.lit(False))
    return F.when(is_object & is_json(payload), payload)


RAW_COLUMNS = ("t", "o", "h", "l", "c", "v")


def typed_bars(raw: DataFrame, source: str, ids: tuple[str, ...], time_reader) -> DataFrame:
    """Typed bar columns from raw element texts ``t, o, h, l, c, v``."""
    return raw.select(
        *[F.col(i) for i in ids],
        F.lit(source).alias("source"),
        F.col("result_pos").cast("int").alias("result_pos"),
        F.col("bar_pos").cast("int").alias("bar_pos"),
        time_reader(F.col("t")).alias("timestamp"),
        read_double(F.col("o")).alias("open"),
        read_double(F.col("h")).alias("high"),
        read_double(F.col("l")).alias("low"),
        read_double(F.col("c")).alias("close"),
        read_volume(F.col("v")).alias("volume"),
    )


def _entry_of(text: Column) -> Column:
    """Parse one raw series entry when it is an object."""
    is_object = F.coalesce(text.rlike(r"^\s*\{"), F.lit(False))
    return F.when(is_object, F.from_json(text, _ALPHA_ENTRY))


def _item(result_pos, bar_pos, t, o, h, low, c, v) -> Column:
    """One raw bar: its place in the document and its element texts."""
    return F.struct(
        result_pos.cast("int").alias("result_pos"),
        bar_pos.cast("int").alias("bar_pos"),
        t.alias("t"),
        o.alias("o"),
        h.alias("h"),
        low.alias("l"),
        c.alias("c"),
        v.alias("v"),
    )


def alpha_vantage_items(payload: Column) -> Column:
    """Raw bars of a daily-series document, as an array in text order.

    ``t`` is the date key and ``o, h, l, c, v`` the five entry fields.  The
    series is parsed straight into a map of entry structs; one entry that is
    not an object would null that map, so only then is the series read as
    a map of raw texts and each object entry parsed on its own.  Entries
    keep their place in the text, non-object entries included.
    """
    text = _object_text(payload)
    direct = F.from_json(text, _ALPHA_DIRECT)["Time Series (Daily)"]
    loose = F.from_json(text, _ALPHA_LOOSE)["Time Series (Daily)"]
    series = F.coalesce(direct, F.transform_values(loose, lambda _, v: _entry_of(v)))
    items = F.transform(
        F.map_entries(series),
        lambda e, i: F.when(
            e["value"].isNotNull(),
            _item(F.lit(0), i, e["key"], *[e["value"][f] for f in ALPHA_FIELDS]),
        ),
    )
    return F.filter(items, lambda x: x.isNotNull())


def _zip_rows(arrays: dict[str, Column]) -> Column:
    """Null when any array is missing, else the arrays zipped (short ones padded)."""
    present = reduce(lambda a, b: a & b, [c.isNotNull() for c in arrays.values()])
    return F.when(present, F.arrays_zip(*[c.alias(n) for n, c in arrays.items()]))


def _zipped_items(arrays: dict[str, Column], result_pos) -> Column:
    return F.transform(
        _zip_rows(arrays),
        lambda z, i: _item(result_pos, i, *[z[n] for n in RAW_COLUMNS]),
    )


def yahoo_items(payload: Column) -> Column:
    """Raw bars of a chart document: every result's first quote, by position."""
    doc = F.from_json(_object_text(payload), _YAHOO)

    def per_result(result: Column, result_pos: Column) -> Column:
        quote = F.get(result["indicators"]["quote"], 0)
        arrays = {
            "t": result["timestamp"],
            "o": quote["open"],
            "h": quote["high"],
            "l": quote["low"],
            "c": quote["close"],
            "v": quote["volume"],
        }
        return _zipped_items(arrays, result_pos)

    per = F.transform(doc["chart"]["result"], per_result)
    return F.flatten(F.filter(per, lambda a: a.isNotNull()))


def finnhub_items(payload: Column) -> Column:
    """Raw bars of a candle document with status ``ok``, by position."""

    def of_document(doc: Column) -> Column:
        arrays = {n: doc[n] for n in RAW_COLUMNS}
        return F.when(doc["s"] == "ok", _zipped_items(arrays, F.lit(0)))

    # A list of one item binds the document, which would else be parsed for
    # each of its fields.
    parsed = F.array(F.from_json(_object_text(payload), _FINNHUB))
    return F.get(F.transform(parsed, of_document), 0)


ITEMS = {
    "alpha_vantage": alpha_vantage_items,
    "yahoo": yahoo_items,
    "finnhub": finnhub_items,
}
TIME_READERS = {
    "alpha_vantage": date_key_to_timestamp,
    "yahoo": epoch_to_timestamp,
    "finnhub": epoch_to_timestamp,
}


def _raw(docs: DataFrame, ids: tuple[str, ...], items: Column, keep=()) -> DataFrame:
    exploded = docs.select(*ids, *keep, F.explode(items).alias("_b"))
    fields = ("result_pos", "bar_pos", *RAW_COLUMNS)
    return exploded.select(*ids, *keep, *[F.col("_b")[c].alias(c) for c in fields])


def alpha_vantage_raw_bars(docs: DataFrame, ids: tuple[str, ...] = FILE_IDS) -> DataFrame:
    """Raw daily-series entries: ids, ``result_pos, bar_pos`` and element texts."""
    return _raw(docs, ids, alpha_vantage_items(F.col("payload")))


def yahoo_raw_bars(docs: DataFrame, ids: tuple[str, ...] = FILE_IDS) -> DataFrame:
    """Raw bars of every chart result: ids, ``result_pos, bar_pos`` and texts."""
    return _raw(docs, ids, yahoo_items(F.col("payload")))


def finnhub_raw_bars(docs: DataFrame, ids: tuple[str, ...] = FILE_IDS) -> DataFrame:
    """Raw bars of candle documents with status ``ok``."""
    return _raw(docs, ids, finnhub_items(F.col("payload")))


def alpha_vantage_bars(docs: DataFrame, ids: tuple[str, ...] = FILE_IDS) -> DataFrame:
    """One typed bar per object entry of the daily series.

    ``timestamp`` is the date key at 00:00 UTC (null when not a real
    date); ``bar_pos`` is the entry's place in the text, ``result_pos`` 0.
    """
    raw = alpha_vantage_raw_bars(docs, ids)
    return typed_bars(raw, "alpha_vantage", ids, date_key_to_timestamp)


def yahoo_bars(docs: DataFrame, ids: tuple[str, ...] = FILE_IDS) -> DataFrame:
    """One typed bar per array position of each chart result's first quote."""
    return typed_bars(yahoo_raw_bars(docs, ids), "yahoo", ids, epoch_to_timestamp)


def finnhub_bars(docs: DataFrame, ids: tuple[str, ...] = FILE_IDS) -> DataFrame:
    """One typed bar per position of the ``t, o, h, l, c, v`` arrays."""
    return typed_bars(finnhub_raw_bars(docs, ids), "finnhub", ids, epoch_to_timestamp)


RAW_READERS = {
    "alpha_vantage": (alpha_vantage_raw_bars, date_key_to_timestamp),
    "yahoo": (yahoo_raw_bars, epoch_to_timestamp),
    "finnhub": (finnhub_raw_bars, epoch_to_timestamp),
}


def provider_bars(docs: DataFrame, ids: tuple[str, ...] = FILE_IDS, readers=ITEMS) -> DataFrame:
    """Bars of a mixed document table, each document read by its provider's rules.

    ``docs`` needs a ``source`` column.  Every document is parsed by one
    expression chosen by its provider and exploded once, so a mixed table
    is scanned a single time instead of once per provider.  ``readers`` gives
    each provider's raw bars from its payload.
    """
    source = F.col("source")
    items = None
    for name, build in readers.items():
        branch = build(F.col("payload"))
        if items is None:
            items = F.when(source == name, branch)
        else:
            items = items.when(source == name, branch)
    raw = _raw(docs, ids, items, keep=("source",))
    time = F.when(source == "alpha_vantage", date_key_to_timestamp(F.col("t"))).otherwise(
        epoch_to_timestamp(F.col("t"))
    )
    return raw.select(
        *[F.col(i) for i in ids],
        "source",
        "result_pos",
        "bar_pos",
        time.alias("timestamp"),
        read_double(F.col("o")).alias("open"),
        read_double(F.col("h")).alias("high"),
        read_double(F.col("l")).alias("low"),
        read_double(F.col("c")).alias("close"),
        read_volume(F.col("v")).alias("volume"),
    )


def union_bars(*frames: DataFrame) -> DataFrame:
    """Stack bar tables by column name, keeping every row."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def dedupe_bars(bars: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One bar per symbol, provider and time, the latest document winning.

    The survivor has the greatest ``ingest_date``, then ``result_pos``,
    ``bar_pos``, and then the greatest values, nulls lowest, so the result
    does not depend on input order.  A null time is a key of its own.  The
    maximum of a struct is an ordinary aggregate, so Spark combines
    map-side before the shuffle and a hot symbol never lands whole in one
    task.  Output: ``symbol, source, timestamp, open, high, low, close,
    volume``, after the extra grouping columns ``by`` (such as one batch per
    folder day).
    """
    ranked = F.struct(
        "ingest_date",
        "result_pos",
        "bar_pos",
        "open",
        "high",
        "low",
        "close",
        "volume",
    )
    best = bars.groupBy(*by, *BAR_KEY).agg(F.max(ranked).alias("_best"))
    return best.select(
        *by,
        *BAR_KEY,
        *[F.col("_best")[c].alias(c) for c in ("open", "high", "low", "close", "volume")],
    )


def enrich_bars(
    bars: DataFrame, as_of: dt.datetime, by: tuple[str, ...] = ()
) -> DataFrame:
    """Stamp bars with one load time and their UTC year and month."""
    return bars.select(
        *by,
        *BAR_COLUMNS,
        "symbol",
        "source",
        F.lit(as_of).cast("timestamp").alias("ingestion_time"),
        utc_year(F.col("timestamp")).alias("year"),
        utc_month(F.col("timestamp")).alias("month"),
    )


def bar_preview(enriched: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` bars by symbol, provider and time (null time first)."""
    return enriched.orderBy(
        F.col("symbol").asc(), F.col("source").asc(), F.col("timestamp").asc_nulls_first()
    ).limit(n)
