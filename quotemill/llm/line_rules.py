"""Line-first cleaning of documents with built-in functions only.

Every line is judged on its own: does it end like a sentence, is it a menu, is
it boilerplate.  Failing lines are removed, and a document that loses too much
of its text that way is rejected.  A few whole-text figures guard against
texts that are very short or repeat themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from quotemill.llm.tables import words_of

#: A line must end in one of these, closing quotes and brackets aside: Latin and
#: CJK marks, then Indic, Arabic, Armenian, Ethiopic, Khmer and Burmese ones.
SENTENCE_END = r"[.!?…。！？｡．:;।॥؟۔։።፧។။][\"'”’»)\]]*[\x20\x09-\x0D]*$"
#: Marks that prose doesn't repeat: doubled shouting and runs of symbols.
NOISE = r"!!|[#*$%&]{3}"
#: Bars, arrows and bullets between short entries, as menus have.
MENU = r"( [|»›·•>] .*){2}"
#: Phrases of notices that sites repeat on every page.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|copyright \(c\)|©|cookies?\b.*\b(policy|accept|use)|enable javascript"
    r"|privacy policy|terms of (use|service)|subscribe to our|click here|licensed under"
    r"|permission is hereby granted|without warranty|sign up for|share this)"
)
#: Smallest part of a document's characters that must survive the line rules.
MIN_KEPT = 0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def line_passes(line: Column) -> Column:
    """True for a line of prose: ends like a sentence, no menu, no boilerplate."""
    return line.rlike(SENTENCE_END) & ~line.rlike(NOISE) & ~line.rlike(MENU) & ~line.rlike(BOILERPLATE)


def _repeated_words(words: str) -> Column:
    """Words lying in a three-word window that the text has at least twice."""
    return F.expr(
        f"""size(array_distinct(flatten(transform(
              filter({words}, (x, j) -> x.h = get({words}, j - 1).h OR x.h = get({words}, j + 1).h),
              x -> array(x.i, x.i + 1, x.i + 2)))))"""
    )


def apply_line_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Clean every document and decide whether to keep it.

    Returns one row per input row: ``doc_id``, the figures ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, the
    lines with a word (``n_lines``) and how many were removed
    (``n_removed_lines``), ``clean_text``, ``base_failed`` (under ``MIN_WORDS``
    words, or over ``MAX_REPEATED_PERCENT`` % of them repeated) and ``kept``.
    Null and blank texts have zero words and are not kept.  Other columns of
    the input are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    read = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
        "doc_id",
        "text",
        words_of("text").alias("words"),
        F.filter(F.split("text", "\n"), has_word).alias("lines"),
    )
    hashed = read.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "lines",
        F.filter("lines", line_passes).alias("good"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("ids"),
    )
    windows = hashed.withColumn(
        "windows",
        F.expr(
            "sort_array(transform(slice(ids, 1, greatest(size(ids) - 2, 0)),"
            " (a, i) -> named_struct('h', xxhash64(a, get(ids, i + 1), get(ids, i + 2)), 'i', i)))"
        ),
    )
    counted = windows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        _repeated_words("windows").cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("good")).cast("long").alias("n_removed_lines"),
        F.array_join("good", "\n").alias("clean_text"),
        F.length(F.array_join("lines", "\n")).alias("_before"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    enough = F.length("clean_text") >= MIN_KEPT * F.col("_before")
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & enough).drop("_before")
