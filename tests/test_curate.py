"""Curated-table loads written to a fresh folder and read back (made-up prices)."""

import datetime as dt
from pathlib import Path

from quotemill.operators import bars as bar_ops
from quotemill.operators import curate
from quotemill.plans import transform
from quotemill.sinks import tables as sinks
from tests.test_bars import ALPHA, FINNHUB, YAHOO, doc, docs

AS_OF = dt.datetime(2024, 2, 2, 6, 0, tzinfo=dt.timezone.utc)
FEB_ONLY = (
    '{"s": "ok", "t": [1706745600], "o": [7], "h": [7], "l": [7], "c": [7], "v": [7]}'
)


def rows(df):
    return sorted(
        (r.symbol, r.source, str(r.timestamp), r.close, r.volume, r.year, r.month)
        for r in df.collect()
    )


def first_load(spark, path):
    frame = docs(spark, [doc("alpha_vantage", ALPHA), doc("yahoo", YAHOO), doc("finnhub", FINNHUB)])
    report = transform.load_documents(spark, frame, path, AS_OF)
    return report


def test_replace_keeps_untouched_partitions(spark, scratch):
    path = f"{scratch}/curated"
    report = first_load(spark, path)
    assert report.batch_rows == 6 and len(report.preview) == 5
    later = docs(spark, [doc("finnhub", FEB_ONLY, day=dt.date(2024, 2, 2))])
    transform.load_documents(spark, later, path, AS_OF, mode="replace")
    table = sinks.read_curated(spark, path).collect()
    assert len(table) == 3
    assert {(r.source, r.month) for r in table} == {
        ("alpha_vantage", 1),
        ("finnhub", 1),
        ("finnhub", 2),
    }


def test_merge_keeps_history_and_new_bar_wins(spark, scratch):
    path = f"{scratch}/curated"
    first_load(spark, path)
    later = docs(spark, [doc("finnhub", FEB_ONLY, day=dt.date(2024, 2, 2))])
    transform.load_documents(spark, later, path, AS_OF, mode="merge")
    table = sinks.read_curated(spark, path).collect()
    assert len(table) == 6
    feb1 = [r for r in table if r.source == "finnhub" and r.timestamp == dt.datetime(2024, 2, 1)]
    assert [r.close for r in feb1] == [7.0]


def test_rerun_and_empty_batch_change_nothing(spark, scratch):
    path = f"{scratch}/curated"
    first_load(spark, path)
    before = rows(sinks.read_curated(spark, path))
    first_load(spark, path)
    assert rows(sinks.read_curated(spark, path)) == before
    empty = docs(spark, [])
    transform.load_documents(spark, empty, path, AS_OF, mode="merge")
    transform.load_documents(spark, empty, path, AS_OF, mode="replace")
    assert rows(sinks.read_curated(spark, path)) == before


def test_odd_symbols_round_trip_as_text(spark, scratch):
    path = f"{scratch}/curated"
    names = ["BRK.B", "^IDX", "0700", "lower"]
    frame = docs(spark, [doc("finnhub", FINNHUB, name=n) for n in names])
    transform.load_documents(spark, frame, path, AS_OF)
    assert {r.symbol for r in sinks.read_curated(spark, path).collect()} == set(names)


def test_written_loads_equal_row_semantics(spark, scratch, small_dir):
    from quotemill.plans.bar_jobs import documents
    from quotemill.plans.context import table

    curated = table(spark, small_dir, "curated_bars")
    all_docs = documents(spark, small_dir)
    batch = transform.build_batch(all_docs, AS_OF)
    for mode, expected in (
        ("replace", curate.replace_result(curated, batch)),
        ("merge", curate.merge_result(curated, batch)),
    ):
        path = f"{scratch}/{mode}"
        transform.stage_table(spark, curated, path)
        transform.load_documents(spark, all_docs, path, AS_OF, mode=mode)
        assert rows(sinks.read_curated(spark, path)) == rows(expected)


def test_single_pass_replay_equals_day_by_day(spark, scratch, small_dir):
    from quotemill.plans.bar_jobs import documents
    from quotemill.plans.context import table

    curated = table(spark, small_dir, "curated_bars")
    all_docs = documents(spark, small_dir)
    one_pass, by_day = f"{scratch}/one", f"{scratch}/days"
    for path in (one_pass, by_day):
        transform.stage_table(spark, curated, path)
    transform.replay_days(spark, all_docs, one_pass, AS_OF)
    transform.replay_days_one_by_one(spark, all_docs, by_day, AS_OF)
    assert rows(sinks.read_curated(spark, one_pass)) == rows(sinks.read_curated(spark, by_day))


def test_compaction_keeps_every_row(spark, scratch, odd_dir):
    from quotemill.plans.context import table

    curated = table(spark, odd_dir, "curated_bars")
    path = f"{scratch}/curated"
    transform.stage_table(spark, curated, path)
    transform.compact(spark, path)
    assert rows(sinks.read_curated(spark, path)) == rows(curated.select(*bar_ops.CURATED_COLUMNS))


def test_merge_preview_matches_the_merge(spark, odd_dir):
    from collections import Counter

    from quotemill.plans.bar_jobs import documents
    from quotemill.plans.context import table

    curated = table(spark, odd_dir, "curated_bars")
    batch = transform.build_batch(documents(spark, odd_dir), AS_OF)
    preview = {(r.symbol, r.year, r.month): r for r in curate.merge_preview(curated, batch).collect()}
    after = Counter((r.symbol, r.year, r.month) for r in curate.merge_result(curated, batch).collect())
    before = Counter((r.symbol, r.year, r.month) for r in curated.collect())
    batch_keys = Counter((r.symbol, r.year, r.month) for r in batch.collect())
    assert set(preview) == set(batch_keys)
    for part, r in preview.items():
        assert r.rows_after == after[part]
        assert r.rows_before == before[part]
        assert r.new_bars + r.changed_bars <= batch_keys[part]


def test_neighbouring_partitions_are_written_together(spark, scratch):
    months = spark.range(48 * 5).selectExpr(
        "timestamp'2020-01-15' as timestamp", "1d as open", "1d as high", "1d as low", "1d as close", "id as volume",
        "concat('S', id % 4) as symbol", "'yahoo' as source", "timestamp'2024-01-01' as ingestion_time",
        "2020 as year", "cast(id div 4 % 12 + 1 as int) as month",
    )
    for _ in range(2):  # a new table, then one whose partitions are replaced
        sinks.write_curated(months, f"{scratch}/curated")
        files = [f for f in Path(scratch).rglob("*") if f.is_file() and "month=" in str(f)]
        assert len(files) == 48  # one for each partition and nothing beside it
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        folders = {(f.name.split("-")[1], f.parent.parent) for f in files}
        assert len(folders) < 4 + tasks
        assert sinks.read_curated(spark, f"{scratch}/curated").count() == 240
