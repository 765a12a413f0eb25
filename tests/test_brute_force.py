"""Spark jobs against plain-Python statements of their results."""

import json

import pytest

from quotemill.plans import bar_jobs
from tests import brute_force as bf


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _cmp(got, want):
    got = sorted((tuple(r) for r in got), key=_key)
    want = sorted(want, key=_key)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,expected",
    [
        (bar_jobs.alpha_vantage_bars, bf.alpha_bars),
        (bar_jobs.yahoo_bars, bf.yahoo_bars),
        (bar_jobs.finnhub_bars, bf.finnhub_bars),
    ],
    ids=["alpha_vantage", "yahoo", "finnhub"],
)
def test_normalisers(spark, data_root, folder_name, job, expected):
    folder = f"{data_root}/{folder_name}"
    _cmp(job(spark, folder).collect(), expected(folder))


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_dedupe(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    bars = bf.alpha_bars(folder) + bf.yahoo_bars(folder) + bf.finnhub_bars(folder)
    _cmp(bar_jobs.dedupe_bars(spark, folder).collect(), bf.dedupe(bars))


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_error_files(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = []
    for r in bar_jobs.error_files_scan(spark, folder).collect():
        text = r.error_text
        if text is not None and not r.error_text.startswith('"'):
            try:
                text = json.dumps(json.loads(text))
            except ValueError:
                pass
        got.append((r.file_path, r.source, r.ingest_date, r.symbol, r.wrapped, text, r.document))
    _cmp(got, bf.error_files(folder))


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_duplicate_audit(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    bars = bf.alpha_bars(folder) + bf.yahoo_bars(folder) + bf.finnhub_bars(folder)
    _cmp(bar_jobs.duplicate_bar_audit(spark, folder).collect(), bf.duplicate_keys(bars))


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,expected",
    [
        (bar_jobs.provider_coverage, bf.coverage),
        (bar_jobs.daily_bar_gaps, bf.gaps),
        (bar_jobs.ohlc_sanity_violations, bf.violations),
        (bar_jobs.null_value_bars, bf.null_values),
        (bar_jobs.yahoo_intraday_daily_rollup, bf.intraday_rollup),
        (bar_jobs.provider_close_disagreement, bf.close_disagreement),
        (bar_jobs.bar_revisions, bf.revisions),
    ],
    ids=["coverage", "gaps", "violations", "nulls", "rollup", "closes", "revisions"],
)
def test_bar_analytics(spark, data_root, folder_name, job, expected):
    folder = f"{data_root}/{folder_name}"
    got = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in job(spark, folder).collect()]
    want = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in expected(folder)]
    _cmp(got, want)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_date_keys_and_epochs(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    _cmp(bar_jobs.alpha_date_keys(spark, folder).collect(), bf.date_keys(folder))
    _cmp(bar_jobs.provider_epoch_times(spark, folder).collect(), bf.epochs(folder))
