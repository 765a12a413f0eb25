"""Partitioned tables written to a local disk."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from quotemill.sinks import tables

NOON = dt.datetime(2024, 3, 5, 12, tzinfo=dt.timezone.utc)


def _bars(spark, rows):
    """Bars of ``(symbol, year, close)``."""
    full = [(NOON, 1.0, 2.0, 0.5, close, 7, "yahoo", NOON, symbol, year, 3) for symbol, year, close in rows]
    return spark.createDataFrame(full, tables.CURATED_SCHEMA)


def _read(spark, path):
    return sorted(((r.symbol, r.year, r.close) for r in tables.read_curated(spark, path).collect()), key=str)


def _files(path):
    return [f for f in Path(path).rglob("*") if f.is_file() and f.name[0] not in "._"]


def test_any_symbol_is_read_back_from_its_own_file(spark, tmp_path):
    symbols = ["A/B", "50%", "a b", "ÄÖ", "0700123", "x=y:z", "{[^]}", "..", "'q\"", "tab\t"]
    rows = [(s, y, 1.5) for s in symbols for y in (2023, None)]
    path = f"{tmp_path}/bars"
    tables.write_curated(_bars(spark, rows), path)
    assert _read(spark, path) == sorted(rows, key=str)
    assert len(_files(path)) == len(rows)
    stored = tables.read_curated(spark, path).select("timestamp", "volume", "ingestion_time").distinct()
    assert stored.exceptAll(_bars(spark, rows[:1]).select(stored.columns)).isEmpty()


def test_partitions_of_a_table_written_otherwise_are_replaced(spark, tmp_path):
    path = f"{tmp_path}/bars"
    before = _bars(spark, [("A", 2023, 1.0), ("A", 2023, 2.0), ("A", 2024, 3.0), ("B", 2023, 4.0)])
    before.repartition(4, F.col("close")).write.partitionBy("symbol", "year", "month").parquet(path)
    for _ in range(2):
        tables.write_curated(_bars(spark, [("A", 2023, 9.0), ("C", 2023, 5.0)]), path)
        assert _read(spark, path) == [("A", 2023, 9.0), ("A", 2024, 3.0), ("B", 2023, 4.0), ("C", 2023, 5.0)]
    assert all(f.name.endswith("-rows.parquet") for f in Path(path).glob("symbol=[AC]/year=2023/*/[!._]*"))
    assert not list(Path(path).glob("_new-*"))


def test_a_failed_write_changes_nothing(spark, tmp_path):
    path = f"{tmp_path}/bars"
    tables.write_curated(_bars(spark, [("A", 2023, 1.0)]), path)
    broken = _bars(spark, [("A", 2023, 2.0), ("B", 2023, 3.0)]).withColumn(
        "close", F.when(F.col("symbol") == "B", F.raise_error("no price").cast("double")).otherwise(F.col("close"))
    )
    try:
        tables.write_curated(broken, path)
    except Exception as error:
        assert "no price" in str(error)
    else:
        raise AssertionError("the write should fail")
    assert _read(spark, path) == [("A", 2023, 1.0)]


def test_whole_tables_and_single_partitions_are_read_as_spark_reads_them(spark, tmp_path):
    path = f"{tmp_path}/bars"
    rows = _bars(spark, [(s, y, float(i)) for i in range(3) for s in ("A/B", "50%", "..", "0700123", "x=y:z") for y in (2023, None)])
    rows.repartition(3, "close").write.partitionBy("symbol", "year", "month").parquet(path)
    tables.write_curated(_bars(spark, [("A/B", 2023, 9.0), ("new", 2024, None)]), path)
    by_spark, whole = tables.read_curated(spark, path), tables.read_curated(spark, path, whole=True)
    assert whole.schema == by_spark.schema and whole.count() == 29
    assert whole.exceptAll(by_spark).isEmpty() and by_spark.exceptAll(whole).isEmpty()
    some = spark.createDataFrame([("A/B", 2023, 3), ("..", None, 3), ("none", 2023, 3)], "symbol string, year int, month int")
    found = tables.curated_in(spark, path, some)
    assert sorted((r.symbol, r.year, r.close) for r in found.collect()) == [("..", None, 0.0), ("..", None, 1.0), ("..", None, 2.0), ("A/B", 2023, 9.0)]
    assert "FileScan" not in whole._jdf.queryExecution().toString() + found._jdf.queryExecution().toString()
