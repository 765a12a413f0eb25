"""The operators applied to whole tables of a data folder, one job each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from quotemill.llm import (
    bit_mixing,
    byte_bpe,
    compression_quality,
    line_dedup,
    line_rules,
    mixing,
    passages,
    phrases,
    simhash,
    vector_dedup,
    warc,
    whitening,
)
from quotemill.llm.tables import fold_of, table
from quotemill.plans.context import new_work_dir

#: Quality score from which a document counts as good.
GOOD_SCORE = 0.3


def rank_file(folder: str | None = None) -> str:
    """The vocabulary used here, in ``folder`` or the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_line_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-first cleaning figures and verdict of every document."""
    return line_rules.apply_line_rules(table(spark, tables_dir, "documents")).drop("clean_text")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.simhash_groups(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", simhash.fingerprint_hex("fp").alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    docs = table(spark, tables_dir, "documents")
    learn = table(spark, tables_dir, "labels").where(fold_of("doc_id", 5) != 0)
    model = compression_quality.fit_quality(compression_quality.labelled_sample(docs, learn))
    scored = docs.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def document_shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of each document that an earlier one has too."""
    return passages.shared_passages(table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of what they decode to."""
    ranks = rank_file()
    tokens = byte_bpe.tokenize_documents(table(spark, tables_dir, "documents"), ranks)
    return tokens.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode("token_ids", ranks), 256).alias("decoded_sha256"),
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training order of the documents with sources at tempered weights."""
    docs = table(spark, tables_dir, "documents")
    return mixing.mix_sources(docs).select("doc.doc_id", "doc.source", "pass", "position")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files and take stock of what the files hold."""
    folder = new_work_dir(spark, "warc")
    warc.write_warc(table(spark, tables_dir, "pages"), folder)
    return warc.page_inventory(warc.read_warc(spark, folder))


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embedding vectors."""
    return vector_dedup.near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document; a tenth of them is held out of training."""
    held_out = fold_of("doc_id", 10) == 0
    docs = table(spark, tables_dir, "documents")
    return bit_mixing.score_documents(docs, ~held_out).withColumn("held_out", held_out)


def document_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, those it loses to an earlier one, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(table(spark, tables_dir, "documents"))
    digest = F.sha2(F.coalesce("kept_text", F.lit("")).cast("binary"), 256)
    return kept.select("doc.doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest whitened components of every embedding vector."""
    white = whitening.whiten(table(spark, tables_dir, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return phrases.collocations(table(spark, tables_dir, "documents"))
