"""Stages of the corpus pipeline, on rows made up for the tests."""

import glob
import random

import pyarrow.parquet as pq

import corpus_pipeline


def words(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def test_near_copies_leave_one_row_of_each_group(spark):
    rng = random.Random(1)
    a, b, c, d, e = (words(rng, 80) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (3, c), (3, c), (4, c), (5, d), (None, d), (6, e), (6, a + " " + e), (7, None), (None, None)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, a), (None, b), (3, c), (5, d), (6, e), (6, a + " " + e), (7, None)], key=str)
    assert corpus_pipeline.drop_near_copies(spark, docs.limit(0), "").count() == 0


def test_written_mix_is_in_training_order(spark, scratch):
    rng = random.Random(2)
    rows = [(i, words(rng, 20), "big" if i < 300 else "small") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    corpus_pipeline.mix_by_source(spark, docs, "").write.parquet(f"{scratch}/mix")
    written = [r for f in sorted(glob.glob(f"{scratch}/mix/part-*")) for r in pq.read_table(f).to_pylist()]
    ids = [r["doc_id"] for r in written]
    assert len(ids) > len(set(ids)) == 400
    assert sum(a == b for a, b in zip(ids, ids[1:])) < 5
    halves = [sum(r["source"] == "small" for r in half) for half in (written[: len(ids) // 2], written[len(ids) // 2 :])]
    assert min(halves) > 0.7 * max(halves)
    tokens = corpus_pipeline.tokenise(spark, spark.read.parquet(f"{scratch}/mix"), "").orderBy("position").collect()
    assert [r.doc_id for r in tokens] == ids
