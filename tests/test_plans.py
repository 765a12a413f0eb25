"""Physical plans: built-in expressions only, no cross joins, pushed-down scans."""

import datetime as dt

import pytest

from quotemill.plans import bar_jobs, intake_jobs, monitor_jobs, transform_jobs

READ_ONLY_JOBS = [
    intake_jobs.normalize_symbol_list,
    intake_jobs.request_plan,
    intake_jobs.final_attempts,
    intake_jobs.classify_responses,
    intake_jobs.route_landing_quarantine,
    intake_jobs.quarantine_documents,
    intake_jobs.symbol_status,
    intake_jobs.run_summary,
    bar_jobs.union_provider_bars,
    bar_jobs.dedupe_bars,
    bar_jobs.bar_revisions,
    bar_jobs.daily_bar_gaps,
    bar_jobs.missed_run_days,
    bar_jobs.checkpoint_per_symbol,
    monitor_jobs.symbol_failure_streaks,
    monitor_jobs.top_failing_symbols,
    monitor_jobs.response_bars,
    monitor_jobs.combined_payloads,
    transform_jobs.unloaded_bars,
    transform_jobs.partition_inventory,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_plan_has_no_python_and_no_cross_join(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(intake_jobs.final_attempts(spark, small_dir))
    assert "body" not in plan.split("FileScan")[1].split("]")[0]


def test_day_scan_pushes_path_filter(spark, small_dir):
    plan = _plan(bar_jobs.documents(spark, small_dir, sources=["yahoo"]))
    assert "RLIKE(path" in plan and "DataFilters" in plan


def test_day_load_skips_other_days_row_groups(spark, small_dir):
    day = dt.date(2024, 2, 29)
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    plan = _plan(bar_jobs.documents(spark, small_dir, day, day))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters")[1]
    assert "GreaterThanOrEqual(path,raw/yahoo/2024/" in pushed


def test_symbol_history_prunes_partitions(spark, small_dir):
    start = dt.datetime(2023, 11, 5, tzinfo=dt.timezone.utc)
    plan = _plan(transform_jobs.read_symbol_history(spark, small_dir, ["A", "B"], start))
    filters = plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert all(f"{c}#" in filters for c in ("symbol", "year", "month"))


@pytest.mark.parametrize("job", [bar_jobs.bar_revisions, bar_jobs.duplicate_bar_audit, bar_jobs.provider_revision_rates], ids=lambda j: j.__name__)
def test_documents_are_dealt_out_before_their_bars_are_grouped(spark, scratch, monkeypatch, job):
    # Twenty candle documents made up for the test, in a single file.
    rows = [
        (f"raw/finnhub/2024/01/{d:02d}/AAA.json", dt.datetime(2024, 1, d), 60, f'{{"s":"ok","t":[86400],"o":[1],"h":[1],"l":[1],"c":[{d}],"v":[1]}}')
        for d in range(1, 21)
    ]
    schema = "path string, modified_at timestamp, size_bytes long, content string"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/landed_files.parquet")
    monkeypatch.setattr(bar_jobs, "TASK_BYTES", 100)
    found = job(spark, scratch)
    assert "hashpartitioning(file_path" in _plan(found) and ", 13), REPARTITION_BY_NUM" in _plan(found)
    assert found.count() == 1
