"""Reported documents against the folder, and fields that documents carry (made-up files)."""

import datetime as dt
import json

from quotemill.operators.landing_stats import reconcile_summaries


def test_reported_documents_are_stored_damaged_or_missing(spark):
    def summary(stamp, *records):
        names = ("symbol", "alpha_status", "yahoo_status", "finnhub_status")
        return f"raw/checkpoints/checkpoint_{stamp}.json", json.dumps({"per_symbol": [dict(zip(names, r)) for r in records]})

    noon, night, late = "20240301T120000Z", "20240301T002959Z", "20240301T003000Z"
    files = [
        summary(noon, ("A.b", "ok", "error", "skipped"), ("A.b", "ok", "ok", None), (None, "ok", "ok", "ok")),
        summary(night, ("N", "ok", "ok", "ok")),
        summary(late, ("N", "ok", None, None)),
        ("raw/alpha_vantage/2024/03/01/A.b.json", "{}"),
        ("raw/errors/yahoo/2024/03/01/A.b.json", '{"error": '),
        ("raw/alpha_vantage/2024/02/29/N.json", "[1]"),
        ("raw/yahoo/2024/02/29/N.json", "{}"),
        ("raw/yahoo/2024/03/01/N.json", ""),
        ("raw/finnhub/2024/03/01/n.json", "{}"),
    ]
    got = reconcile_summaries(spark.createDataFrame(files, "path string, content string")).collect()
    name = lambda stamp: f"raw/checkpoints/checkpoint_{stamp}.json"
    assert sorted(map(tuple, got)) == sorted(
        [
            (name(noon), "alpha_vantage", "A.b", "ok", "stored"),
            (name(noon), "yahoo", "A.b", "error", "damaged"),
            (name(noon), "yahoo", "A.b", "ok", "missing"),
            (name(night), "alpha_vantage", "N", "ok", "stored"),
            (name(night), "yahoo", "N", "ok", "stored"),
            (name(night), "finnhub", "N", "ok", "missing"),
            (name(late), "alpha_vantage", "N", "ok", "missing"),
        ]
    )
