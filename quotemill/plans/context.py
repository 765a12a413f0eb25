"""Inputs shared by the jobs: tables, the work folder and load parameters."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.tables import read_table

# Load time stamped on bars by the example jobs, so that their results can be
# compared between runs.  Callers of the library pass their own.
DEFAULT_AS_OF = dt.datetime(2025, 1, 2, 6, 0, 0, tzinfo=dt.timezone.utc)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the data folder."""
    return read_table(spark, tables_dir, name)


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs write their tables.

    This is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without one gets a fresh folder of its own, as tests do; on a cluster a
    machine-local folder would not be visible to executors, so there the
    setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotemill-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under :func:`work_root`."""
    return f"{work_root(spark)}/quotemill/{name}-{os.getpid()}-{uuid.uuid4().hex[:12]}"
