"""Lines that several documents have, kept only in the first of them.

Every line is reduced to hashes of its key: the line without white space at
its ends and with ``A-Z`` in lower case.  The hashes are dealt out by range and
sorted by document and position, so that reading them in order meets each
line's first occurrence before the others.  What comes back is no text but a
bitmap of the lines to keep, as run lengths.

A line may be in a third of all documents.  The few lines that make up a
thousandth of all lines or more are not sorted into one task: their first
documents come from an aggregate that is combined before the shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window, functions as F

from quotemill.llm.tables import checkpointed

#: Characters from which a line's key counts.
MIN_CHARS = 10
#: A line with at least one in so many of all lines is hot.
HOT_PART = 1000
#: Counters with which hot lines are looked for.
_COUNTERS = 10 * HOT_PART
_WHITE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """What two lines must have in common to be the same."""
    bare = F.btrim(line, F.lit(_WHITE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty one has a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _later(first_id: Column, first_text: Column) -> Column:
    """Whether a row's document comes after the first one.  Documents without an
    id come last, in the order of their text hashes."""
    return F.when(first_id.isNotNull(), F.col("id").isNull() | (F.col("id") > first_id)).otherwise(F.col("text") > first_text)


def _repeats_by_range(lines: DataFrame) -> DataFrame:
    """Occurrences after the first document's, found by reading sorted hash ranges."""
    in_order = Window.partitionBy("h", "g").orderBy(F.col("id").asc_nulls_last(), "text", "pos").rowsBetween(Window.unboundedPreceding, 0)
    first = lines.repartitionByRange("h", "g").select("id", "text", "pos", F.first("id").over(in_order).alias("i"), F.first("text").over(in_order).alias("t"))
    return first.where(_later(F.col("i"), F.col("t"))).select("id", "text", "pos")


def _repeats_of_hot(lines: DataFrame) -> DataFrame:
    """The same for hot lines, of which there are at most ``HOT_PART``."""
    first = lines.groupBy("h", "g").agg(F.min("id").alias("i"), F.min("text").alias("t"))
    return lines.join(F.broadcast(first), ["h", "g"]).where(_later(F.col("i"), F.col("t"))).select("id", "text", "pos")


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """Which lines to keep, for every document that loses some.

    Returns ``id, text_hash, keep, n_dropped``.  ``keep`` holds the lengths of
    runs of lines to keep and to drop by turns, starting with lines to keep;
    the lines after the last run stay.  A line goes if its key has at least
    ``min_chars`` characters and a document with a smaller id has it too;
    repeats within the first document stay.  Rows that share an id count as one
    document and have a bitmap for each text.  Each different text without an
    id is a document after all others.  An empty table gives no rows.
    """
    own = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"), F.posexplode(lines_of(F.col(text_col))).alias("pos", "line"))
    keyed = own.select("id", "text", "pos", line_key(F.col("line")).alias("k")).where(F.char_length("k") >= min_chars)
    lines = checkpointed(keyed.select("id", "text", "pos", F.xxhash64("k").alias("h"), F.hash("k").alias("g")))
    counted = lines.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(h, {HOT_PART}, {_COUNTERS})").alias("top")).first()
    hot = [x["item"] for x in counted["top"] or [] if x["count"] > 1 and x["count"] * HOT_PART >= counted["n"]]
    is_hot = F.col("h").isin(hot)
    repeats = _repeats_by_range(lines.where(~is_hot)).union(_repeats_of_hot(lines.where(is_hot)))
    return _run_lengths(repeats.groupBy("id", "text").agg(F.sort_array(F.collect_set("pos")).alias("p")))


def _run_lengths(dropped: DataFrame) -> DataFrame:
    """``keep`` from the sorted positions ``p`` of dropped lines."""
    p = F.col("p")
    starts = F.filter(p, lambda x, i: (i == 0) | (F.get(p, i - 1) != x - 1))
    ends = F.filter(p, lambda x, i: (i == F.size(p) - 1) | (F.get(p, i + 1) != x + 1))
    runs = dropped.select("id", "text", F.size(p).alias("n_dropped"), starts.alias("starts"), ends.alias("ends"))

    def lengths(start: Column, i: Column) -> Column:
        before = F.when(i == 0, -1).otherwise(F.get("ends", i - 1))
        return F.array(start - before - 1, F.get("ends", i) - start + 1)

    return runs.select("id", F.col("text").alias("text_hash"), F.flatten(F.transform("starts", lengths)).alias("keep"), F.col("n_dropped").cast("long").alias("n_dropped"))


def kept_text(text: Column, keep: Column) -> Column:
    """``text`` with the lines that a bitmap keeps, all of them where it is null."""
    flags = F.flatten(F.transform(keep, lambda n, i: F.array_repeat(i % 2 == 0, n)))
    marked = F.arrays_zip(lines_of(text).alias("line"), flags.alias("stays"))
    kept = F.filter(marked, lambda x: F.coalesce(x["stays"], F.lit(True)))
    return F.when(keep.isNull(), text).otherwise(F.array_join(F.transform(kept, lambda x: x["line"]), "\n"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """Every document without the lines that :func:`keep_bitmaps` drops.

    Returns the input row as ``doc``, ``kept_text`` (null where the text is),
    ``n_lines`` before dropping and ``n_dropped``.
    """
    bitmaps = keep_bitmaps(docs, id_col, text_col, min_chars)
    rows = docs.select(F.struct("*").alias("doc"))
    text = F.col("doc")[text_col]
    own = F.col("doc")[id_col].eqNullSafe(F.col("id")) & (F.xxhash64(text) == F.col("text_hash"))
    return rows.join(bitmaps, own, "left").select(
        "doc",
        kept_text(text, F.col("keep")).alias("kept_text"),
        F.size(lines_of(text)).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"),
    )
