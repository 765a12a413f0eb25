"""Approximate summaries stay within their stated error of the exact answers."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quotemill.operators import sketches
from quotemill.plans import bar_jobs, intake_jobs, monitor_jobs


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_volume_quantiles_within_one_percent_of_rank(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    groups = defaultdict(list)
    for r in bar_jobs.dedupe_bars(spark, folder).where("volume IS NOT NULL").collect():
        groups[(r.symbol, r.source)].append(r.volume)
    for r in bar_jobs.approx_volume_quantiles(spark, folder).collect():
        values = sorted(groups[(r.symbol, r.source)])
        n = len(values)
        assert r.bars == n
        for q, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)
        assert r.p05 <= r.p50 <= r.p95


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_distinct_symbols_within_five_percent(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    ok = intake_jobs.intake_outcomes(spark, folder).where("status = 'ok'")
    exact = {
        (r.source, r.month): r.n
        for r in ok.groupBy("source", F.date_format("ingest_date", "yyyy-MM").alias("month"))
        .agg(F.count_distinct("symbol").alias("n"))
        .collect()
    }
    got = monitor_jobs.approx_distinct_symbols(spark, folder).collect()
    assert {(r.source, r.month) for r in got} == set(exact)
    for r in got:
        assert abs(r.symbols_est - exact[(r.source, r.month)]) <= 0.05 * exact[(r.source, r.month)]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_heavy_hitters_bounds(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    errors = intake_jobs.intake_outcomes(spark, folder).where("status = 'error'")
    counts = Counter(r.symbol for r in errors.select("symbol").collect())
    total = sum(counts.values())
    ordered = sorted(counts.values(), reverse=True)
    c20 = ordered[19] if len(ordered) >= 20 else 0
    got = monitor_jobs.approx_top_failing_symbols(spark, folder).collect()
    reported = {r.symbol for r in got}
    for r in got:
        assert counts[r.symbol] <= r.errors_est <= counts[r.symbol] + 0.001 * total
        assert counts[r.symbol] >= c20 - 0.001 * total
    for symbol, c in counts.items():
        if c > c20 + 0.001 * total:
            assert symbol in reported
    assert [r.rank for r in got] == list(range(1, len(got) + 1))


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_payload_size_quantiles_within_one_percent_of_rank(spark, data_root, folder_name):
    from quotemill.operators import responses as resp
    from quotemill.plans.context import table

    folder = f"{data_root}/{folder_name}"
    accepted = resp.classified_final_responses(table(spark, folder, "responses")).where(
        "status = 'ok' AND fetched_at IS NOT NULL"
    )
    groups = defaultdict(list)
    for r in accepted.select("source", "fetched_at", "body").collect():
        groups[(r.source, r.fetched_at.strftime("%Y-%m"))].append(len(r.body))
    got = monitor_jobs.approx_payload_size_quantiles(spark, folder).collect()
    assert {(r.source, r.month) for r in got} == set(groups)
    for r in got:
        values = sorted(groups[(r.source, r.month)])
        n = len(values)
        assert r.documents == n
        for q, value in ((0.5, r.p50_chars), (0.99, r.p99_chars)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def within_bounds(reported, exact, n=20):
    """Estimates and choice of heavy hitters, each off by a thousandth of all rows at most."""
    slack, counts = 0.001 * sum(exact.values()), sorted(exact.values(), reverse=True)
    last = counts[n - 1] if len(counts) >= n else 0
    assert len(reported) == min(n, len(exact))
    assert all(exact[s] <= est <= exact[s] + slack and exact[s] >= last - slack for s, est in reported)
    assert {s for s, c in exact.items() if c > last + slack} <= {s for s, _ in reported}
    assert reported == sorted(reported, key=lambda x: (-x[1], x[0]))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_rolling_heavy_hitters_come_from_daily_summaries(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    by_day = defaultdict(Counter)
    for r in intake_jobs.intake_outcomes(spark, folder).where("status = 'error' and ingest_date is not null").select("ingest_date", "symbol").collect():
        by_day[r.ingest_date][r.symbol] += 1
    got = defaultdict(list)
    for r in monitor_jobs.rolling_failing_symbols(spark, folder).orderBy("day", "rank").collect():
        got[r.day].append((r.symbol, r.errors_est))
        assert r.rank == len(got[r.day])
    assert set(got) == set(by_day)
    for day, reported in got.items():
        within_bounds(reported, sum((c for d, c in by_day.items() if 0 <= (day - d).days < 30), Counter()))


def test_summaries_of_many_symbols_are_bounded_and_added_by_day(spark, scratch):
    failures = spark.range(400_000).selectExpr(
        "'error' as status", "date'2024-01-01' + cast(id % 3 as int) as ingest_date", "if(id % 4 = 0, concat('hot', id % 160), concat('s', id)) as symbol"
    )
    path = f"{scratch}/summaries"
    for day in (2, 0, 1):
        sketches.store_daily_failures(failures.where(f"ingest_date = date'2024-01-01' + {day}"), path)
    summaries = spark.read.parquet(path)
    assert summaries.count() == 3 and summaries.selectExpr("max(length(summary.sketch))").first()[0] < 1_000_000
    exact = Counter({r.symbol: r.n for r in failures.groupBy("symbol").agg(F.count("*").alias("n")).collect()})
    last = [(r.symbol, r.errors_est) for r in sketches.rolling_top_failing(summaries).where("day = '2024-01-03'").orderBy("rank").collect()]
    within_bounds(last, exact)
    within_bounds([(r.symbol, r.errors_est) for r in sketches.top_failing(failures).orderBy("rank").collect()], exact)
