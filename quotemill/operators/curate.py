"""Curated-table semantics: which partitions a batch touches and how it merges.

The curated table is partitioned by ``(symbol, year, month)``.  A load
either *replaces* every partition its batch touches (earlier bars there are
dropped) or *merges* into them (earlier bars survive unless the batch has
the same ``(symbol, source, timestamp)``).  A null year or month is a
partition of its own, so every comparison here is null-safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.bars import BAR_KEY, CURATED_COLUMNS

PARTITION_KEY = ("symbol", "year", "month")
VALUE_COLUMNS = ("open", "high", "low", "close", "volume")


def touched_partitions(batch: DataFrame) -> DataFrame:
    """Distinct ``(symbol, year, month)`` of a batch."""
    return batch.select(*PARTITION_KEY).distinct()


def in_partitions(table: DataFrame, partitions: DataFrame, keep: bool) -> DataFrame:
    """Rows of ``table`` inside (``keep``) or outside the given partitions.

    Symbols are never null, so they are compared with plain equality; that
    leaves ``symbol`` an ordinary join key on a partition column, which lets
    Spark prune the table's symbol folders at run time from the (small)
    list of touched partitions.  Year and month compare null-safely.
    """
    parts = partitions.select(*[F.col(c).alias(f"_p_{c}") for c in PARTITION_KEY])
    cond = table["symbol"] == parts["_p_symbol"]
    for c in ("year", "month"):
        cond = cond & table[c].eqNullSafe(parts[f"_p_{c}"])
    how = "left_semi" if keep else "left_anti"
    return table.join(parts, cond, how)


def replace_result(curated: DataFrame, batch: DataFrame) -> DataFrame:
    """The table after a replace-mode load, as rows (without writing)."""
    kept = in_partitions(curated, touched_partitions(batch), keep=False)
    return kept.select(*CURATED_COLUMNS).unionByName(batch.select(*CURATED_COLUMNS))


def merge_partitions(curated_touched: DataFrame, batch: DataFrame) -> DataFrame:
    """New content of the touched partitions after a merge-mode load.

    One row per ``(symbol, source, timestamp)``: a batch row wins over
    curated rows; among curated rows the greatest ``ingestion_time``, then
    the greatest values (nulls lowest) win.  The maximum of a ranked struct
    is an ordinary aggregate that Spark combines map-side.
    """
    ranked = curated_touched.select(
        *CURATED_COLUMNS, F.lit(0).alias("_from_batch")
    ).unionByName(batch.select(*CURATED_COLUMNS, F.lit(1).alias("_from_batch")))
    best = F.max(
        F.struct(
            "_from_batch",
            "ingestion_time",
            *VALUE_COLUMNS,
            "year",
            "month",
        )
    )
    merged = ranked.groupBy(*BAR_KEY).agg(best.alias("_b"))
    return merged.select(
        "timestamp",
        *[F.col("_b")[c].alias(c) for c in VALUE_COLUMNS],
        "symbol",
        "source",
        F.col("_b")["ingestion_time"].alias("ingestion_time"),
        F.col("_b")["year"].alias("year"),
        F.col("_b")["month"].alias("month"),
    )


def merge_result(curated: DataFrame, batch: DataFrame) -> DataFrame:
    """The table after a merge-mode load, as rows (without writing)."""
    parts = touched_partitions(batch)
    untouched = in_partitions(curated, parts, keep=False)
    touched = in_partitions(curated, parts, keep=True)
    return untouched.select(*CURATED_COLUMNS).unionByName(
        merge_partitions(touched, batch).select(*CURATED_COLUMNS)
    )


def merge_preview(curated: DataFrame, batch: DataFrame) -> DataFrame:
    """What a merge-mode load would do to each partition, without writing.

    Output: ``symbol, year, month, rows_before, rows_after, new_bars,
    changed_bars`` for every partition the batch touches: rows there now
    and after the merge, batch keys the partition does not hold yet, and
    keys whose values the batch changes.
    """
    parts = touched_partitions(batch)
    before = in_partitions(curated, parts, keep=True)
    after = merge_partitions(before, batch)
    key = [*BAR_KEY]
    old_values = before.groupBy(*key).agg(
        F.collect_set(F.struct(*VALUE_COLUMNS)).alias("_old")
    )
    compared = _null_safe_join(batch, old_values, key, "left").select(
        *PARTITION_KEY,
        F.col("_old").isNull().alias("_new"),
        (
            F.col("_old").isNotNull()
            & ~F.coalesce(
                (F.size("_old") == 1)
                & F.col("_old")[0].eqNullSafe(F.struct(*VALUE_COLUMNS)),
                F.lit(False),
            )
        ).alias("_changed"),
    )
    changes = compared.groupBy(*PARTITION_KEY).agg(
        F.count_if("_new").alias("new_bars"), F.count_if("_changed").alias("changed_bars")
    )
    sizes_before = before.groupBy(*PARTITION_KEY).agg(F.count(F.lit(1)).alias("rows_before"))
    sizes_after = after.groupBy(*PARTITION_KEY).agg(F.count(F.lit(1)).alias("rows_after"))
    cond_cols = list(PARTITION_KEY)
    return (
        _null_safe_join(changes, sizes_after, cond_cols, "left")
        .transform(lambda df: _null_safe_join(df, sizes_before, cond_cols, "left"))
        .select(
            *PARTITION_KEY,
            F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
            F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
            "new_bars",
            "changed_bars",
        )
    )


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str) -> DataFrame:
    """Join on columns where null equals null, keeping the left key columns."""
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") for c in cols],
        *[c for c in right.columns if c not in cols],
    )
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def history_loss(curated: DataFrame, batch: DataFrame) -> DataFrame:
    """Curated rows a replace-mode load would drop without a batch row for them.

    Output: ``symbol, year, month, source, lost_rows`` for touched
    partitions, only where ``lost_rows > 0``.  Repeated curated rows count
    each time.
    """
    touched = in_partitions(curated, touched_partitions(batch), keep=True)
    keys = batch.select(*[F.col(c).alias(f"_b_{c}") for c in BAR_KEY]).distinct()
    cond = None
    for c in BAR_KEY:
        part = touched[c].eqNullSafe(keys[f"_b_{c}"])
        cond = part if cond is None else cond & part
    lost = touched.join(keys, cond, "left_anti")
    return lost.groupBy(*PARTITION_KEY, "source").agg(
        F.count(F.lit(1)).alias("lost_rows")
    )


def latest_rows(curated: DataFrame) -> DataFrame:
    """The most recent bar per symbol and provider.

    Ties on time go to the greatest ``ingestion_time``, then values.
    """
    best = F.max(F.struct("timestamp", "ingestion_time", *VALUE_COLUMNS))
    return (
        curated.where(F.col("timestamp").isNotNull())
        .groupBy("symbol", "source")
        .agg(best.alias("_b"))
        .select(
            "symbol",
            "source",
            F.col("_b")["timestamp"].alias("timestamp"),
            *[F.col("_b")[c].alias(c) for c in VALUE_COLUMNS],
            F.col("_b")["ingestion_time"].alias("ingestion_time"),
        )
    )


def inventory(curated: DataFrame) -> DataFrame:
    """Size and span of every partition, with its repeated rows.

    Identical rows are first counted together (grouping treats nulls as
    equal), so repeats are ``copies - 1`` per distinct row; the second step
    sums per partition from those much smaller counts.
    """
    copies = curated.groupBy(*CURATED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return copies.groupBy(*PARTITION_KEY).agg(
        F.sum("_n").alias("rows"),
        F.count_distinct("source").alias("sources"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.sum(F.col("_n") - 1).alias("repeated_rows"),
    )


def unloaded(deduped: DataFrame, curated: DataFrame) -> DataFrame:
    """Landed bars missing from the curated table, per symbol and provider."""
    have = curated.where(F.col("timestamp").isNotNull()).select(*BAR_KEY).distinct()
    missing = deduped.where(F.col("timestamp").isNotNull()).join(
        have, list(BAR_KEY), "left_anti"
    )
    return missing.groupBy("symbol", "source").agg(
        F.count(F.lit(1)).alias("missing_bars"),
        F.min("timestamp").alias("first_missing"),
        F.max("timestamp").alias("last_missing"),
    )

