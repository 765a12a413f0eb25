"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Each fingerprint is embedded as the bit counts of its 32 two-bit segments.
The Manhattan distance of two embeddings never exceeds the number of differing
bits, so fingerprints at most three bits apart have, in one half of the
segments, embeddings at most one apart: the same grid cell or cells next to
each other.  An equality join over those cells finds the candidates, and the
differing bits are then counted exactly.
"""

from __future__ import annotations

from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh64_intdigest

from quotemill.llm.components import connected_components
from quotemill.llm.tables import checkpointed, in_small_batches

#: Largest number of differing bits for which one half of the segments must
#: have embeddings at most one apart.
MAX_BITS = 3
#: Fingerprints in one grid cell beyond which the cell is compared in blocks.
FULL_CELL = 256
#: Fingerprints of a block.
BLOCK = 2048
_PIECE = 1 << 15
_EVEN = 0x55555555
_LOW = 0xFFFFFFFF


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of one text; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else iter([b" ".join(words)])
    digest = partial(xxh64_intdigest, seed=42)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _PIECE):
        count = min(_PIECE, n - start)
        h = np.fromiter(map(digest, islice(shingles, count)), np.uint64, count)
        bits = np.unpackbits(h.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a signed 64-bit integer.

    A-Z are lower-cased, words split at ASCII white space; every run of
    ``shingle_words`` words counts, repeats included (a shorter text is one
    run).  A bit is set if over half of the runs' XXH64 values have it.
    """

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _forest(pdf: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links that span what ``max_bits`` connects within one block of fingerprints."""
    ids, prints = pdf["id"].to_numpy(), pdf["fp"].to_numpy().astype(np.uint64)
    prints, first = np.unique(prints, return_index=True)
    ids = ids[first]
    left = np.arange(len(ids))
    a, b = [], []
    stack: list[int] = []
    while len(left):
        if not stack:
            stack, left = [int(left[0])], left[1:]
        at = stack.pop()
        near = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
        found, left = left[near], left[~near]
        a.append(np.full(len(found), ids[at]))
        b.append(ids[found])
        stack += found.tolist()
    return pd.DataFrame({"a": np.concatenate(a or [ids[:0]]), "b": np.concatenate(b or [ids[:0]])})


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` has ``id, fp``, each fingerprint once.  Every link is a checked
    pair.  Sparse cells give all their pairs; cells holding more than
    ``FULL_CELL`` fingerprints are compared block against block, each pair of
    blocks giving only links that span its groups, so a very large group costs
    no quadratic output and no task sees more than two blocks.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    # Each half's segments as packed two-bit counts: 0, 1 or 2 bits set.
    halves = prints.select(
        "id",
        "fp",
        F.posexplode(F.array(F.col("fp").bitwiseAND(F.lit(_LOW)), F.shiftrightunsigned("fp", 32))).alias("half", "bits"),
    ).select("id", "fp", "half", F.expr(f"(bits & {_EVEN}) + (shiftright(bits, 1) & {_EVEN})").alias("cell"))
    # One more bit in a segment holding 0 or 1 leads to a neighbouring cell.
    nearby = F.expr(
        "concat(array(cell), transform(filter(sequence(0, 30, 2), s -> (shiftright(cell, s) & 3) < 2),"
        " s -> cell + shiftleft(1L, s)))"
    )
    probes = halves.select("id", "fp", "half", F.col("cell").alias("home"), F.explode(nearby).alias("cell"))
    full = checkpointed(halves.groupBy("half", "cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > FULL_CELL))
    own = halves.join(full, ["half", "cell"], "left_anti").select("half", "cell", F.col("id").alias("b"), F.col("fp").alias("fb"))
    close = F.bit_count(F.col("fp").bitwiseXOR(F.col("fb"))) <= max_bits
    pairs = (
        probes.join(own, ["half", "cell"])
        .where(close & ((F.col("home") != F.col("cell")) | (F.col("id") < F.col("b"))))
        .select(F.col("id").alias("a"), "b")
    )
    if full.isEmpty():
        return pairs
    members = checkpointed(probes.join(full.select("half", "cell"), ["half", "cell"]).select("half", "cell", "id", "fp"))
    blocks = members.groupBy("half", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    dealt = (
        members.join(blocks, ["half", "cell"])
        .withColumn("own_block", F.pmod(F.xxhash64("fp"), F.col("blocks")))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("half", "cell", F.least("own_block", "other").alias("i"), F.greatest("own_block", "other").alias("j"), "id", "fp")
    )
    spanning = dealt.groupBy("half", "cell", "i", "j").applyInPandas(lambda pdf: _forest(pdf, max_bits), "a long, b long")
    return pairs.union(spanning)


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``doc_id, fp, component_id``, one row per input row;
    ``component_id`` is the smallest id reachable over fingerprints at most
    ``max_bits`` apart, the document's own included.  Null and blank texts have
    fingerprint 0 and link like any other.  Rows with a null id keep a null
    group unless their fingerprint is shared.  Copies are handled as one
    fingerprint and never paired.  Other columns are ignored.
    """
    prints = checkpointed(in_small_batches(docs).select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("fp")))
    classes = checkpointed(prints.groupBy("fp").agg(F.min("doc_id").alias("id")))
    groups = connected_components(fingerprint_links(classes.where("id is not null"), max_bits))
    of_print = classes.join(groups, classes["id"] == groups["node"], "left").select(
        "fp", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(of_print, "fp").select("doc_id", "fp", "component_id")


def first_of_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` per near-duplicate group: the one with the smallest id.

    Rows without an id are grouped by their texts like all others and stay where
    no row with an id is in their group.  Of rows that repeat both id and text
    one stays.  Groups are those of fingerprints, so different texts under one
    id don't link what else resembles them.
    """
    own = F.xxhash64(F.col(text_col))
    prints = in_small_batches(docs).select(F.col(id_col).alias("id"), own.alias("text_hash"), fingerprint(F.col(text_col), shingle_words).alias("fp"))
    # Rows with the same id and text count as copies; the first by id stands for its fingerprint.
    copies = checkpointed(prints.groupBy("id", "text_hash", "fp").agg(F.count(F.lit(1)).alias("copies")))
    ranked = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash", "copies")
    classes = checkpointed(copies.groupBy("fp").agg(F.min(ranked).alias("first")))
    groups = connected_components(fingerprint_links(classes.select(F.col("fp").alias("id"), "fp"), max_bits))
    first = checkpointed(
        classes.join(groups, classes["fp"] == groups["node"], "left")
        .groupBy(F.coalesce("component", "fp").alias("component"))
        .agg(F.min("first").alias("first"))
        .select(F.col("first.id").alias("_first_id"), F.col("first.text_hash").alias("_first_hash"), F.col("first.copies").alias("_copies"))
    )

    def chosen(of: DataFrame) -> DataFrame:
        return docs.join(of, docs[id_col].eqNullSafe(of["_first_id"]) & (own == of["_first_hash"]), "left_semi")

    repeated = first.where("_copies > 1")
    if repeated.isEmpty():
        return chosen(first)
    row = F.first(F.struct(*(F.col(f"`{c}`") for c in docs.columns))).alias("row")
    return chosen(first.where("_copies = 1")).union(chosen(repeated).groupBy(F.col(id_col), own).agg(row).select("row.*"))


def fingerprint_hex(fp: str | Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fp)), 16, "0")
