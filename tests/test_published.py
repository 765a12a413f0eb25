"""Published versions, shared histories and period bars (made-up prices)."""

import datetime as dt
import random

import pytest

from quotemill.operators import history
from quotemill.plans import transform
from tests.test_bars import  doc

AS_OF = dt.datetime(2024, 2, 2, 6, 0, tzinfo=dt.timezone.utc)
DAY = dt.date(2024, 1, 1)


def _bag(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_shared_histories_against_a_plain_search(spark):
    rng = random.Random(5)
    base = [(DAY + dt.timedelta(days=i), float(rng.randrange(50))) for i in range(90)]
    prices = {
        "OLD": base[:70],
        "NEW": base[25:],
        "GAP": base[:30] + base[31:45] + base[50:85],
        "OFF": [(d, c + (i % 19 == 0)) for i, (d, c) in enumerate(base)],
        "FLAT1": [(d, 5.0) for d, _ in base],
        "FLAT2": [(d, 5.0) for d, _ in base],
        "NINE1": [(d, float(i % 9)) for i, (d, _) in enumerate(base)],
        "NINE2": [(d, float(i % 9)) for i, (d, _) in enumerate(base)],
        "SHORT": base[:19],
    }
    expected = set()
    for a in prices:
        for b in prices:
            if a < b:
                spans = {tuple(prices[b][j : j + 20]) for j in range(len(prices[b]) - 19)}
                runs = [tuple(prices[a][i : i + 20]) for i in range(len(prices[a]) - 19)]
                days = {d for run in runs if run in spans and len({c for _, c in run}) >= 10 for d, _ in run}
                if days:
                    expected.add((a, b, len(days), min(days), max(days)))
    rows = [(s, d, c) for s, bars in prices.items() for d, c in bars]
    got = history.shared_histories(spark.createDataFrame(rows, "symbol string, day date, close double"))
    assert {tuple(r) for r in got.collect()} == expected
    assert {e[:2] for e in expected} == {("NEW", "OLD"), ("GAP", "OLD"), ("GAP", "NEW")}


def test_period_bars_by_week_and_month(spark):
    day = dt.date
    rows = [
        ("A", day(2023, 12, 29), None, 5.0, 1.0, 2.0, 2**62),
        ("A", day(2024, 1, 1), None, 9.0, None, 3.0, 2**62),
        ("A", day(2024, 1, 7), 4.0, None, 2.0, 7.0, 2**62),
        ("B", day(2024, 1, 31), None, None, None, 1.0, None),
    ]
    daily = spark.createDataFrame(rows, "symbol string, day date, open double, high double, low double, close double, volume long")
    assert {tuple(r) for r in history.period_bars(daily).collect()} == {
        ("A", "week", day(2023, 12, 25), 1, day(2023, 12, 29), None, 5.0, 1.0, 2.0, 2**62),
        ("A", "month", day(2023, 12, 1), 1, day(2023, 12, 29), None, 5.0, 1.0, 2.0, 2**62),
        ("A", "week", day(2024, 1, 1), 2, day(2024, 1, 7), 4.0, 9.0, 2.0, 7.0, None),
        ("A", "month", day(2024, 1, 1), 2, day(2024, 1, 7), 4.0, 9.0, 2.0, 7.0, None),
        ("B", "week", day(2024, 1, 29), 1, day(2024, 1, 31), None, None, None, 1.0, None),
        ("B", "month", day(2024, 1, 1), 1, day(2024, 1, 31), None, None, None, 1.0, None),
    }
