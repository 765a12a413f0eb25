"""Connected components of a link table, as repeated star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quotemill.llm.tables import checkpointed


def _to_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Attach the neighbours of each node ``u`` to the smallest node around it.

    With ``only_larger`` just the neighbours above ``u`` move (they keep ``u``
    reachable through the smallest node); otherwise ``u`` itself moves too.
    The minimum is combined before the shuffle, so a node with very many links
    is no single task's work.
    """
    smallest = links.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
    met = links.join(smallest, "u")
    if only_larger:
        return met.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    moved = met.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``links`` has two integer columns ``a`` and ``b``; direction, repeats and
    self-links don't matter, and links with a null end are ignored.  Returns
    ``node, component`` with one row per node of a real link; no links give an
    empty table.  Every round works on the checkpointed links of the previous
    one; their number never exceeds the input's by more than the nodes.
    """
    e = links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    )
    e = checkpointed(e.distinct())
    seen = None
    while True:
        state = e.agg(
            F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("x")
        ).first()
        if state == seen or not state["n"]:
            return e.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                e.select("v", "v").distinct()
            )
        seen = state
        both = e.union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both, only_larger=True).distinct()
        e = checkpointed(_to_smallest(large, only_larger=False).distinct())
