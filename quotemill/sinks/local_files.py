"""Partitioned Parquet tables on a disk that driver and executors share.

Hadoop's local file system starts a process for each file and folder it makes,
which takes far longer than writing a small partition.  Here tasks write their
partitions with Arrow, each as one file, into a folder that readers skip, and
move them into the table once all are complete.

Spark takes several milliseconds to open a Parquet file, which is most of the
time where partitions are small.  Who wants all rows, or all of some partitions,
gets them read with Arrow too.
"""

from __future__ import annotations

import os
import re
import shutil
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

_NULL = "__HIVE_DEFAULT_PARTITION__"
_BATCH_ROWS = 10_000
_BATCH_BYTES = 16 << 20
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def partition_folder(names: tuple[str, ...], values: tuple[str | None, ...]) -> str:
    """``name=value`` folders as Spark names them."""
    escaped = [_ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", v or _NULL) for v in values]
    return "/".join(f"{n}={v}" for n, v in zip(names, escaped))


def _write_sorted(batches: Iterator[pa.RecordBatch], folder: str, partitions: tuple[str, ...]) -> None:
    """Write rows sorted by partition below ``folder``, one partition after another."""
    file = f"part-{TaskContext.get().partitionId():05d}-rows.parquet"
    writer, last = None, None
    for batch in batches:
        keys = list(zip(*(batch.column(c).to_pylist() for c in partitions)))
        rows = batch.select([c for c in batch.schema.names if c not in partitions])
        starts = [i for i, key in enumerate(keys) if i == 0 or key != keys[i - 1]]
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            if writer is None or keys[start] != last:
                if writer:
                    writer.close()
                last = keys[start]
                target = f"{folder}/{partition_folder(partitions, last)}"
                os.makedirs(target, exist_ok=True)
                writer = pq.ParquetWriter(f"{target}/{file}", rows.schema)
            writer.write_batch(rows.slice(start, end - start))
    if writer:
        writer.close()


def _move_into(new: str, old: str) -> None:
    """Move a folder of new partitions to its place, replacing those that are there.

    Started again after a stop, it goes on with what is left.
    """
    try:
        os.rename(new, old)
        return
    except OSError:
        inside = os.listdir(new)
    for name in inside:
        if "=" in name:
            _move_into(f"{new}/{name}", f"{old}/{name}")
            continue
        there = [n for n in os.listdir(old) if n[0] not in "._"]
        own = [n for n in there if n.endswith("-rows.parquet")]
        for other in set(there) - set(own):
            # Another writer's file: readers skip it under this name.
            os.rename(f"{old}/{other}", f"{old}/_replaced-{other}")
        os.replace(f"{new}/{name}", f"{old}/{own[0] if own else name}")


def write_partitions(ranged: DataFrame, path: str, partitions: tuple[str, ...]) -> None:
    """Write ``ranged``, of which no two tasks share a partition, over those partitions."""
    staged = f"{path}/_new-{uuid.uuid4().hex}"

    def write(batches):
        folder = f"{staged}/{uuid.uuid4().hex}"
        os.makedirs(folder)
        _write_sorted(batches, folder, partitions)
        yield pa.RecordBatch.from_arrays([pa.array([folder])], ["folder"])

    def move(folders) -> None:
        for folder in folders:
            for name in os.listdir(folder):
                _move_into(f"{folder}/{name}", f"{path}/{name}")

    named = ranged.withColumns({c: F.col(c).cast("string") for c in partitions})
    spark = ranged.sparkSession
    os.makedirs(path, exist_ok=True)
    try:
        written = named.sortWithinPartitions(*partitions).mapInArrow(write, "folder string").collect()
        spark.sparkContext.parallelize([r[0] for r in written], max(1, len(written))).foreachPartition(move)
    finally:
        shutil.rmtree(staged, ignore_errors=True)
    with open(f"{path}/_SUCCESS", "w"):
        pass
    spark.catalog.refreshByPath(path)


def _partition_value(folder: str) -> str | None:
    """The value that a ``name=value`` folder stands for."""
    value = folder.split("=", 1)[1]
    return None if value == _NULL else re.sub("%([0-9A-Fa-f]{2})", lambda c: chr(int(c[1], 16)), value)


def _partition_files(path: str, folder: str) -> Iterator[tuple[list[str | None], str]]:
    """Partition values and name of every file in a folder of the table and below it."""
    try:
        inside = sorted(os.listdir(f"{path}/{folder}"))
    except FileNotFoundError:
        return
    for name in inside:
        if name[0] in "._":
            continue
        if "=" in name and os.path.isdir(f"{path}/{folder}/{name}"):
            yield from _partition_files(path, f"{folder}/{name}")
        else:
            yield [_partition_value(f) for f in folder.split("/") if f], f"{path}/{folder}/{name}"


def _read_files(files: Iterator[tuple[list[str | None], str]], schema: pa.Schema, partitions: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """Rows of many small files, put together into larger batches."""
    held: list[tuple[list[str | None], pa.RecordBatch]] = []
    rows = size = 0

    def together() -> pa.RecordBatch:
        table = pa.Table.from_batches([b for _, b in held])
        file = pa.array(np.repeat(np.arange(len(held)), [b.num_rows for _, b in held]))
        columns = []
        for field in schema:
            if field.name in partitions:
                at = partitions.index(field.name)
                columns.append(pa.array([values[at] for values, _ in held], field.type).take(file))
            elif field.name in table.schema.names:
                columns.append(pa.concat_arrays(table[field.name].cast(field.type).chunks))
            else:
                columns.append(pa.nulls(len(file), field.type))
        held.clear()
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    for values, name in files:
        with pq.ParquetFile(name) as file:
            for batch in file.iter_batches(_BATCH_ROWS, use_threads=False):
                if held and (rows >= _BATCH_ROWS or size >= _BATCH_BYTES or batch.schema != held[0][1].schema):
                    yield together()
                    rows = size = 0
                held.append((values, batch))
                rows += batch.num_rows
                size += batch.nbytes
    if held:
        yield together()


def _top_folders(spark: SparkSession, path: str, partitions: tuple[str, ...]) -> DataFrame:
    """Folders that hold the whole table, enough of them to keep all tasks busy."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folders = [""]
    for _ in partitions:
        if len(folders) < 4 * tasks:
            folders = [f"{f}/{n}".lstrip("/") for f in folders for n in os.listdir(f"{path}/{f}") if "=" in n and n[0] not in "._"]
    return spark.createDataFrame([(f,) for f in folders], "folder string").repartition(tasks)


def stored_partitions(spark: SparkSession, path: str, partitions: tuple[str, ...]) -> DataFrame:
    """The partitions that a table has, as texts, by the names of its folders."""

    def found(batches):
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                values = {tuple(v) for v, _ in _partition_files(path, folder)}
                columns = [pa.array([v[i] for v in values], pa.string()) for i in range(len(partitions))]
                yield pa.RecordBatch.from_arrays(columns, list(partitions))

    return _top_folders(spark, path, partitions).mapInArrow(found, ", ".join(f"{c} string" for c in partitions))


def read_partitions(spark: SparkSession, path: str, schema: str, partitions: tuple[str, ...], only: DataFrame | None = None) -> DataFrame:
    """All rows of a table, or those of the partitions that ``only`` lists once each."""
    declared = StructType.fromDDL(schema)
    stored = StructType([StructField(f.name, StringType()) if f.name in partitions else f for f in declared])
    arrow = to_arrow_schema(stored)
    whole = only is None

    def read(batches):
        def files():
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    yield from _partition_files(path, row[0] if whole else partition_folder(partitions, row))

        return _read_files(files(), arrow, partitions)

    if whole:
        folders = _top_folders(spark, path, partitions)
    else:
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        folders = only.select(*[F.col(c).cast("string") for c in partitions]).repartition(tasks)
    rows = folders.mapInArrow(read, stored)
    return rows.select(*[F.col(f.name).cast(f.dataType) if f.name in partitions else f.name for f in declared])
