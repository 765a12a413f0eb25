"""Document quality from how well good and bad example texts compress it.

Two zstandard dictionaries are built, one from texts labelled good and one
from texts labelled bad.  A text that resembles the good examples compresses
better with their dictionary; the difference of the two compressed sizes per
byte of text is turned into a probability by logistic calibration on labelled
texts that neither dictionary saw.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from quotemill.llm.tables import in_small_batches

#: Bytes of text at which its own evidence weighs as much as the labels' share.
PRIOR_BYTES = 100
#: Texts are compressed in pieces of this many bytes, so that the dictionary
#: matters as much at the end of a long text as at its start.
PIECE = 2048
DICTIONARY_BYTES = 112_640
LEVEL = 3


def _pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[i : i + PIECE] for i in range(0, len(data), PIECE)]


def _dictionary(texts: list[str]) -> bytes:
    pieces = [p for t in texts for p in _pieces(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: take it as it is
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_checksum=False, write_content_size=False, write_dict_id=False)


def _evidence(texts, good: bytes, bad: bytes) -> np.ndarray:
    """Per text: bytes saved by the good dictionary over the bad one, per byte
    of text, and the weight of that evidence (near 0 for very short texts)."""
    by_good, by_bad = _compressor(good), _compressor(bad)
    out = []
    for text in texts:
        pieces = _pieces(text)
        saved = sum(len(by_bad.compress(p)) - len(by_good.compress(p)) for p in pieces)
        size = sum(map(len, pieces))
        out.append((100 * saved / max(1, size), size / (size + PRIOR_BYTES)))
    return np.array(out, float).reshape(-1, 2)


def _probability(evidence: np.ndarray, slope: float, intercept: float, prior: float) -> np.ndarray:
    saved, weight = evidence.T
    logit = weight * (slope * saved + intercept) + (1 - weight) * prior
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _calibrate(evidence: np.ndarray, label: np.ndarray, row_weight: np.ndarray, prior: float) -> tuple[float, float]:
    """Slope and intercept by logistic regression, lightly regularised (Newton steps)."""
    design = np.stack([evidence[:, 0] * evidence[:, 1], evidence[:, 1]], 1)
    beta = np.zeros(2)
    for _ in range(100):
        p = _probability(evidence, beta[0], beta[1], prior)
        gradient = design.T @ (row_weight * (label - p)) - 1e-3 * beta
        hessian = (design * (row_weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.clip(np.linalg.solve(hessian, gradient), -1, 1)
        beta += step
        if abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the calibration of their size difference."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float
    prior: float

    def score(self, text: str | Column) -> Column:
        """Probability (0 to 1) that a text is good; the shorter a text, the closer
        to the share of good labels, which null and empty texts get."""
        model = self

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                found = _evidence(texts, model.good, model.bad) if model.good else np.zeros((len(texts), 2))
                yield pd.Series(_probability(found, model.slope, model.intercept, model.prior))

        return scored(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows_per_label: int = 3000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """``text, label, share`` of up to ``rows_per_label`` documents of each label.

    The rows are those whose ids hash lowest.  Only their ids (a table bounded
    by the parameter) meet the documents, so the texts aren't shuffled.
    ``share`` is the label's part of all labels.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    totals = known.agg(*(F.count_if(F.col(label_col) == v).alias(f"n{v}") for v in (0, 1))).first()
    chosen = None
    for value in (0, 1):
        part = (
            known.where(F.col(label_col) == value)
            .select(F.col(id_col).alias("_id"), F.lit(value).alias("label"))
            .orderBy(F.xxhash64("_id"), "_id")
            .limit(rows_per_label)
            .withColumn("share", F.lit(totals[f"n{value}"] / max(1, totals["n0"] + totals["n1"])))
        )
        chosen = part if chosen is None else chosen.union(part)
    return in_small_batches(docs).join(F.broadcast(chosen), docs[id_col] == F.col("_id")).select(
        "_id", F.col(text_col).alias("text"), "label", "share"
    )


def fit_quality(sample: DataFrame, max_bytes: int = 64 << 20) -> QualityModel:
    """Fit a model on a bounded sample from :func:`labelled_sample`.

    Half of each label's texts build its dictionary, the others calibrate.  At
    most ``max_bytes`` of text are taken, and from the start of one text at most
    a 64th of that, so that no long text keeps the others out.  Without examples of both labels the
    score is the same for every text: near the only label seen, or one half.
    """
    rows, size = [], 0
    starts = sample.withColumn("text", F.substring("text", 1, max_bytes // 128))
    for row in starts.orderBy(F.xxhash64("_id"), "_id").toLocalIterator():
        size += len(row["text"] or "") * 2
        if size > max_bytes:
            break
        rows.append((row["text"] or "", row["label"], row["share"]))
    of = {v: [r for r in rows if r[1] == v] for v in (0, 1)}
    if min(map(len, of.values())) < 2:
        return QualityModel(b"", b"", 0.0, 0.0, 0.0 if not rows else 4.0 if of[1] else -4.0)
    prior = float(np.log(of[1][0][2] / of[0][0][2]))
    bad, good = (_dictionary([r[0] for r in of[v][::2]]) for v in (0, 1))
    rest = of[0][1::2] + of[1][1::2]
    label = np.array([r[1] for r in rest], float)
    # Each label weighs as much as it does among all labels, not in the sample.
    weight = np.array([r[2] / len(of[r[1]][1::2]) for r in rest]) * len(rest)
    evidence = _evidence((r[0] for r in rest), good, bad)
    return QualityModel(good, bad, *_calibrate(evidence, label, weight, prior), prior)
