"""The greatest earlier value of each row, carried across time in chunks.

A window over all earlier rows of a key would bring a key's whole history to
one task.  Here a task only orders one chunk of time of a key; what came before
the chunk is a single value for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def carry_greatest(events: DataFrame, time: str, value: str, by: tuple[str, ...] = (), chunk_seconds: int = 86_400) -> DataFrame:
    """``events`` with ``carried``: the greatest ``value`` at an earlier ``time``.

    Only rows equal in ``by`` count; rows at the same time don't see each other.
    ``value`` may be a struct, which makes its first field decide, and null for
    rows that only ask.  ``time`` must not be null.  Without any earlier value
    ``carried`` is null.
    """
    micros = F.unix_micros(time)
    timed = events.withColumns({"_at": micros, "_chunk": F.floor(micros / F.lit(chunk_seconds * 1_000_000))})
    inside = Window.partitionBy(*by, "_chunk").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    keys = [F.col(k).alias(f"_by_{k}") for k in by]
    chunks = timed.groupBy(*by, "_chunk").agg(F.max(value).alias("_greatest"))
    chunks = chunks.select(*keys, F.col("_chunk").alias("_of"), F.max("_greatest").over(before).alias("_before"))
    same = F.col("_chunk") == F.col("_of")
    for k in by:
        same = same & F.col(k).eqNullSafe(F.col(f"_by_{k}"))
    ordered = timed.withColumn("_inside", F.max(value).over(inside))
    carried = F.greatest("_inside", "_before")
    return ordered.join(chunks, same).select(*events.columns, carried.alias("carried"))
