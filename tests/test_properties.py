"""Properties: encode-then-normalise round trips, order independence, intake laws."""

import datetime as dt
import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotemill.operators import bars as ops
from quotemill.plans import intake_jobs

DOC_SCHEMA = "file_path string, ingest_date date, symbol string, source string, payload string"
DAY = dt.date(2024, 2, 1)

prices = st.one_of(st.none(), st.floats(0.01, 1e6, allow_nan=False).map(lambda x: round(x, 4)))
volumes = st.one_of(st.none(), st.integers(0, 10**12))
bar = st.tuples(st.integers(946684800, 2000000000), prices, prices, prices, prices, volumes)
series = st.lists(bar, min_size=0, max_size=12, unique_by=lambda b: b[0])
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _docs(spark, source, payload):
    row = (f"raw/{source}/2024/02/01/SYM.json", DAY, "SYM", source, payload)
    return spark.createDataFrame([row], DOC_SCHEMA)


def _expected(bars, at_midnight=False):
    out = []
    for t, o, h, lo, c, v in bars:
        ts = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t)
        if at_midnight:
            ts = dt.datetime(ts.year, ts.month, ts.day)
        out.append((ts, o, h, lo, c, v))
    return sorted(out, key=str)


def _got(df):
    return sorted(
        ((r.timestamp, r.open, r.high, r.low, r.close, r.volume) for r in df.collect()), key=str
    )


@SETTINGS
@given(bars=series)
def test_finnhub_round_trip(spark, bars):
    cols = list(zip(*bars)) if bars else [[]] * 6
    doc = {"s": "ok", **{k: list(c) for k, c in zip("tohlcv", cols)}}
    assert _got(ops.finnhub_bars(_docs(spark, "finnhub", json.dumps(doc)))) == _expected(bars)


@SETTINGS
@given(bars=series)
def test_yahoo_round_trip(spark, bars):
    cols = list(zip(*bars)) if bars else [[]] * 6
    quote = dict(zip(("open", "high", "low", "close", "volume"), map(list, cols[1:])))
    doc = {"chart": {"result": [{"timestamp": list(cols[0]), "indicators": {"quote": [quote]}}]}}
    assert _got(ops.yahoo_bars(_docs(spark, "yahoo", json.dumps(doc)))) == _expected(bars)


@SETTINGS
@given(bars=st.lists(bar, max_size=12, unique_by=lambda b: b[0] // 86400))
def test_alpha_vantage_round_trip(spark, bars):
    entries = {}
    for t, o, h, lo, c, v in bars:
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t)).date().isoformat()
        fields = ("1. open", "2. high", "3. low", "4. close", "5. volume")
        entries[day] = {
            f: (None if x is None else str(x)) for f, x in zip(fields, (o, h, lo, c, v))
        }
    doc = json.dumps({"Time Series (Daily)": entries})
    got = _got(ops.alpha_vantage_bars(_docs(spark, "alpha_vantage", doc)))
    assert got == _expected(bars, at_midnight=True)


@SETTINGS
@given(seed=st.integers(0, 10**6))
def test_dedupe_ignores_input_order(spark, small_dir, seed):
    from quotemill.plans.bar_jobs import documents

    docs = documents(spark, small_dir).collect()
    random.Random(seed).shuffle(docs)
    shuffled = spark.createDataFrame(docs).repartition(3)
    a = ops.dedupe_bars(ops.provider_bars(shuffled)).collect()
    b = ops.dedupe_bars(ops.provider_bars(documents(spark, small_dir))).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_intake_laws(spark, odd_dir):
    intake = intake_jobs.intake_outcomes(spark, odd_dir)
    per_run = intake.groupBy("run_id", "dry_run").agg(
        F.count_if(F.col("selected")).alias("selected"),
        F.count_if(F.col("status").isin("ok", "error")).alias("answered"),
        F.count_if(~F.col("dry_run") & (F.col("status") == "ok")).alias("landed"),
        F.count_if(~F.col("dry_run") & (F.col("status") == "error")).alias("quarantined"),
    )
    for r in per_run.collect():
        assert r.answered == r.selected
        if not r.dry_run:
            assert r.landed + r.quarantined == r.selected
    for r in intake_jobs.run_summary(spark, odd_dir).collect():
        assert r.fetched + r.errors == r.total
