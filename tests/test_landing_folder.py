"""Reading a real landing folder: dated globs, hidden and side files, missing days."""

import datetime as dt
import os

from quotemill.operators import bars as bar_ops
from quotemill.sources import data_files, read_landing_folder
from tests.test_bars import ALPHA, FINNHUB, YAHOO


def _put(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _folder(root):
    _put(root, "raw/alpha_vantage/2024/02/01/AAPL.json", ALPHA)
    _put(root, "raw/yahoo/2024/02/01/BRK.B.json", YAHOO)
    _put(root, "raw/finnhub/2024/02/02/^IDX.json", FINNHUB)
    _put(root, "raw/finnhub/2024/02/02/A+B c.json", FINNHUB)
    _put(root, "raw/finnhub/2024/02/01/0700.json", FINNHUB)
    _put(root, "raw/finnhub/2024/02/01/.0700.json.crc", "x")
    _put(root, "raw/finnhub/2024/02/01/0700.json.tmp", FINNHUB[:20])
    _put(root, "raw/errors/yahoo/2024/02/01/AAPL.json", '{"error": "boom"}')
    _put(root, "raw/checkpoints/checkpoint_20240201T180000Z.json", '{"total": 1}')


def test_one_day_reads_only_that_days_documents(spark, scratch):
    _folder(scratch)
    day = dt.date(2024, 2, 1)
    listing = read_landing_folder(spark, scratch, day, day)
    docs = data_files(listing).collect()
    assert sorted((d.source, d.symbol, d.ingest_date) for d in docs) == [
        ("alpha_vantage", "AAPL", day),
        ("finnhub", "0700", day),
        ("yahoo", "BRK.B", day),
    ]
    assert all(d.file_path.startswith("raw/") for d in docs)


def test_missing_provider_or_day_contributes_nothing(spark, scratch):
    _folder(scratch)
    empty_day = dt.date(2024, 3, 1)
    listing = read_landing_folder(spark, scratch, empty_day, empty_day)
    assert listing.count() == 0
    assert bar_ops.provider_bars(data_files(listing)).count() == 0
    only_finnhub = read_landing_folder(
        spark, scratch, dt.date(2024, 2, 2), dt.date(2024, 2, 2), sources=["finnhub"]
    )
    assert sorted(d.symbol for d in data_files(only_finnhub).collect()) == ["A+B c", "^IDX"]


def test_whole_folder_with_errors(spark, scratch):
    _folder(scratch)
    listing = read_landing_folder(spark, scratch, include_errors=True)
    paths = {r.path for r in listing.collect()}
    assert "raw/errors/yahoo/2024/02/01/AAPL.json" in paths
    assert "raw/finnhub/2024/02/01/0700.json.tmp" in paths
    assert not any("/." in p for p in paths)
    assert len(data_files(listing).collect()) == 5


def test_daily_transform_from_folder(spark, scratch):
    from quotemill.plans.transform import run_transform
    from quotemill.sinks.tables import read_curated

    _folder(scratch)
    table = os.path.join(scratch, "curated")
    as_of = dt.datetime(2024, 2, 2, 6, tzinfo=dt.timezone.utc)
    day = dt.date(2024, 2, 1)
    report = run_transform(spark, scratch, table, day, day, as_of=as_of)
    assert report.batch_rows == 6
    rows = read_curated(spark, table).collect()
    assert {r.symbol for r in rows} == {"AAPL", "BRK.B", "0700"}
    empty = run_transform(spark, scratch, table, dt.date(2024, 3, 1), dt.date(2024, 3, 1), as_of=as_of)
    assert empty.batch_rows == 0
    assert len(read_curated(spark, table).collect()) == len(rows)
