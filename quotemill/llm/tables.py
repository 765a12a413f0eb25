"""Helpers shared by the operators: input tables and intermediate results."""

from __future__ import annotations

import pickle

import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quotemill.plans.context import work_root
from quotemill.sources.tables import read_table

#: ASCII white space, which separates words everywhere in this package.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Documents sent to Python together.
BATCH_ROWS = 500


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the data folder."""
    return read_table(spark, tables_dir, name)


def words_of(text: str) -> Column:
    """Words of a text column; none for null and blank texts."""
    bare = F.btrim(F.col(text), F.lit(" \t\n\x0b\f\r"))
    return F.when(bare != "", F.split(bare, WHITE_SPACE)).otherwise(F.array().cast("array<string>"))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the files, so a lost executor costs no recomputation of
    what came before.  Spark's cleaner removes them once unused where
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, with at most ``BATCH_ROWS`` rows sent to Python at once from now on.

    Texts may be very long, and Spark counts a batch's rows, not its bytes.  A
    smaller setting of the session stays.
    """
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(key)) <= BATCH_ROWS:
        conf.set(key, str(BATCH_ROWS))
    return df


def fold_of(key: str, folds: int) -> Column:
    """CRC-32 of the key as text, modulo ``folds``: a fixed hold-out split."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def packed(*values) -> bytes:
    """Arrays and lists as bytes, to pass from one task to another."""
    return zstandard.compress(pickle.dumps(values, 5), 1)


def unpacked(data: bytes) -> tuple:
    """What :func:`packed` took."""
    return pickle.loads(zstandard.decompress(data))
