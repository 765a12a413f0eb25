"""From raw documents to token ids: score, deduplicate, trim, mix, tokenise.

``run(spark, tables_dir)`` applies the stages to the ``documents`` table of a
data folder.  Each stage's result is written to the shared checkpoint folder as
Parquet and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quotemill.llm import byte_bpe, compression_quality, mixing, passages, simhash
from quotemill.llm.queries import GOOD_SCORE, rank_file
from quotemill.llm.tables import table
from quotemill.plans.context import new_work_dir


def drop_bad_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that resemble those labelled good more than those labelled bad."""
    labels = table(spark, tables_dir, "labels")
    model = compression_quality.fit_quality(compression_quality.labelled_sample(docs, labels))
    return docs.withColumn("_score", model.score("text")).where(F.col("_score") >= GOOD_SCORE).drop("_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, the first, of each group of near-duplicates."""
    return simhash.first_of_groups(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut long passages that an earlier document has; ``n_chars`` follows the text."""
    cut = passages.remove_shared_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources so that sources meet their weights.

    The rows are sorted into training order, which ``position`` keeps; texts
    part documents at the same position, such as those without an id.
    """
    return mixing.mix_sources(docs).orderBy("position", F.xxhash64("doc.text")).select("doc.*", "position")


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document in the mix, with its ``position`` in training order."""
    return byte_bpe.tokenize_documents(docs, rank_file(), keep=("position",))


STAGES = [
    ("quality classifier", drop_bad_documents),
    ("SimHash near-dedup", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources", mix_by_source),
    ("BPE encoding", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; returns the last one's result."""
    docs = table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
