"""Mixing sources to target weights, with built-in functions only.

Sources are weighted by their share of all tokens raised to an exponent: 1
keeps the shares, 0 makes all sources equal.  The exponent is found by
bisection, then every source is read in whole shuffled passes plus a part of
one more, so that its tokens meet its weight.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F, Window

from quotemill.llm.tables import checkpointed, words_of

#: Documents of one block, the unit in which a pass is shuffled and a partial one counted out.
BLOCK_DOCS = 4096
#: A prime above any number of blocks: its multiples visit every block once.
_STRIDE = 2_654_435_761
#: Steps of the bisection that one pass over the source totals looks ahead.
_LEVELS = 4


def _bisect_repeats(smallest: float, largest: float, limit: float) -> float:
    """Smallest exponent at which the rarest source is read at most ``limit`` times
    while the largest is read once."""
    low, high = 0.0, 1.0
    if (largest / smallest) ** (1 - low) <= limit:
        return low
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (low, mid) if (largest / smallest) ** (1 - mid) <= limit else (mid, high)
    return high


def _bisect_entropy(shares: DataFrame, target: float) -> float:
    """Largest exponent whose weights have at least ``target`` nats of entropy."""
    low, high = 0.0, 1.0
    for _ in range(6):
        points = [low + (high - low) * i / 2**_LEVELS for i in range(2**_LEVELS + 1)]
        sums = [
            f(F.pow("share", F.lit(a)) * x).alias(f"{n}{i}")
            for i, a in enumerate(points)
            for f, x, n in ((F.sum, F.lit(1.0), "z"), (F.sum, F.log("share"), "l"))
        ]
        row = shares.agg(*sums).first()
        entropy = [math.log(row[f"z{i}"]) - a * row[f"l{i}"] / row[f"z{i}"] for i, a in enumerate(points)]
        if entropy[-1] >= target:
            return high
        # Entropy falls as the exponent grows: step down the tree of midpoints.
        a, b = 0, len(points) - 1
        while b - a > 1:
            mid = (a + b) // 2
            a, b = (mid, b) if entropy[mid] >= target else (a, mid)
        low, high = points[a], points[b]
    return low


def _shuffle_hash(id_col: str, text_col: str, seed: int) -> Column:
    """A number of each row's own.  Rows may share an id, lack one or be equal in
    every column, so the row's place in its input file takes part."""
    return F.xxhash64(F.col(id_col), F.col(text_col), F.monotonically_increasing_id(), F.lit(seed))


def _place(block: Column, blocks: Column) -> Column:
    """Where a row of ``block`` comes in its pass, from 0 to 1: blocks are permuted,
    and rows shuffled within their block, anew for each pass."""
    turn = F.pmod(block * F.lit(_STRIDE) + F.pmod(F.xxhash64("pass"), blocks), blocks)
    within = (F.pmod(F.xxhash64("hash", "pass"), F.lit(1 << 30)) + 0.5) / (1 << 30)
    return (turn + within) / blocks


def _block(hashed: Column, blocks: str | Column) -> Column:
    return F.pmod(F.xxhash64(hashed), blocks)


def source_plan(sized: DataFrame, max_repeats: float = 2.0, min_entropy: float | None = None, budget_tokens: int | None = None) -> DataFrame:
    """How much of each source to read; one row per source.

    ``sized`` has ``source, n_tokens, hash``, the last a random number of each row.  The exponent is the smallest
    at which no source is repeated over ``max_repeats`` times or, if
    ``min_entropy`` (nats) is given, the largest whose weights have that
    entropy.  Without ``budget_tokens`` the budget is the smallest at which
    every source is read whole at least once.

    Returns ``source, share, weight, target_tokens, reads`` (passes over the
    source, with a fraction), ``passes`` (whole ones), ``blocks``, and ``cut_block, cut_hash``: where the partial pass ends.
    """
    totals = checkpointed(
        sized.groupBy("source")
        .agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("docs"))
        .where("tokens > 0")
    )
    ends = totals.agg(F.sum("tokens").alias("all"), F.min("tokens").alias("low"), F.max("tokens").alias("high")).first()
    if ends["all"] is None:
        ends = {"all": 1, "low": 1, "high": 1}
    shares = totals.withColumn("share", F.col("tokens") / F.lit(float(ends["all"])))
    if min_entropy is None:
        exponent = _bisect_repeats(ends["low"], ends["high"], max_repeats)
    else:
        exponent = _bisect_entropy(shares, min_entropy)
    norm = shares.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    weight = F.pow("share", F.lit(exponent)) / F.lit(norm)
    budget = budget_tokens or ends["high"] / ((ends["high"] / ends["all"]) ** exponent / norm)
    # A hair more than the target, so that rounding never takes a whole pass away.
    reads = F.col("target_tokens") / F.col("tokens") + 1e-9
    plan = (
        shares.withColumn("weight", weight)
        .withColumn("target_tokens", F.col("weight") * F.lit(float(budget)))
        .withColumn("reads", reads)
        .withColumn("passes", F.floor("reads").cast("int"))
        .withColumn("rest", F.greatest(F.col("target_tokens") - F.col("passes") * F.col("tokens"), F.lit(0.0)))
        .withColumn("blocks", F.ceil(F.col("docs") / BLOCK_DOCS))
    )
    # Where the partial pass ends: first the block, then the document in it.
    partial = plan.select("source", "blocks", "rest").where("rest >= 1")
    placed = _with_plan(sized, partial).withColumn("block", _block(F.col("hash"), F.col("blocks")))
    filled = placed.groupBy("source", "block").agg(F.sum("n_tokens").alias("tokens"), F.first("rest").alias("rest"))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        filled.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
        .where("before <= rest and before + tokens > rest")
        .select("source", F.col("block").alias("cut_block"), (F.col("rest") - F.col("before")).alias("room"))
    )
    inside = _with_plan(placed.select("source", "block", "hash", "n_tokens"), cut).where("block = cut_block")
    running = F.sum("n_tokens").over(Window.partitionBy("source").orderBy("hash"))
    ends_at = (
        inside.withColumn("upto", running)
        .groupBy("source")
        .agg(F.first("cut_block").alias("cut_block"), F.max(F.when(F.col("upto") <= F.col("room"), F.col("hash"))).alias("cut_hash"))
    )
    return _with_plan(plan, ends_at, "left").select(
        "source", "share", "weight", "target_tokens", "reads", "passes", "blocks", "cut_block", "cut_hash"
    )


def _with_plan(rows: DataFrame, plan: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, where null is a source like any other."""
    renamed = plan.withColumnRenamed("source", "_source")
    return rows.join(renamed, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def mix_sources(docs: DataFrame, max_repeats: float = 2.0, min_entropy: float | None = None, budget_tokens: int | None = None, seed: int = 7, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """One row per document and pass in which the mix reads it.

    Returns the columns of ``docs`` inside the struct ``doc``, and ``pass``
    (from 1) and ``position`` (0 to 1): sorting by ``position`` gives a
    training order in which every stretch holds the sources at their weights,
    each pass in another order.  Tokens are words.  Sources without words are
    kept once; a null source is a source of its own; repeated rows are
    separate documents.  The partial pass ends within one document of the
    source's target.
    """
    hashed = _shuffle_hash(id_col, text_col, seed)
    sized = checkpointed(docs.select(hashed.alias("hash"), F.col(source_col).alias("source"), F.size(words_of(text_col)).alias("n_tokens")))
    plan = checkpointed(source_plan(sized, max_repeats, min_entropy, budget_tokens))
    rows = _with_plan(
        docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col(source_col).alias("source"), hashed.alias("hash")),
        plan,
        "left",
    )
    block = _block(F.col("hash"), F.coalesce("blocks", F.lit(1)))
    in_part = (block < F.col("cut_block")) | ((block == F.col("cut_block")) & (F.col("hash") <= F.col("cut_hash")))
    whole = F.coalesce("passes", F.lit(1))
    times = whole + F.coalesce(in_part, F.lit(False)).cast("int")
    # The partial pass has the blocks up to its last one and fills what is left.
    partial = F.col("pass") > F.col("whole")
    place = _place(F.col("block"), F.when(partial, F.col("cut_block") + 1).otherwise(F.coalesce("blocks", F.lit(1))))
    length = F.when(partial, F.col("reads") - F.col("whole")).otherwise(1.0)
    return (
        rows.withColumns({"block": block, "whole": whole, "times": times, "reads": F.coalesce("reads", F.lit(1.0))})
        .where("times > 0")
        .withColumn("pass", F.explode(F.expr("sequence(1, times)")))
        .select("doc", "pass", ((F.col("pass") - 1 + place * length) / F.col("reads")).alias("position"))
    )
