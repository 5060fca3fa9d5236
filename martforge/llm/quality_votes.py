"""Text quality by the votes of similar labelled texts.

A text is described by the trigrams of its *shape*: letters become ``a`` or ``A``,
digits ``0``, and punctuation stays.  The shape tells prose from shouting, tables and
noise in any language.  Trigram counts are weighted by rarity and reduced to a few
latent dimensions.  The labelled vectors go to every task, where each text is compared
with all of them; the most similar ones vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.samples import sample_texts

#: Places that trigrams are hashed to, and latent dimensions that are kept.
TERM_BITS, LATENT = 10, 24
TERMS = 1 << TERM_BITS
#: Most texts of each label that are learned from; their vectors take 100 bytes each.
TEXTS_PER_LABEL = 2000
NEIGHBOURS = 15
#: Texts that are compared with the labelled ones in one matrix product.
BLOCK = 256

_SHAPES = np.arange(256, dtype=np.uint32)
_SHAPES[ord("a"):ord("z") + 1] = ord("a")
_SHAPES[ord("A"):ord("Z") + 1] = ord("A")
_SHAPES[ord("0"):ord("9") + 1] = ord("0")
_SHAPES[128:] = ord("a")


def shape_counts(text: str) -> np.ndarray:
    """How often each trigram of shapes occurs, on a logarithmic scale and relative to the length."""
    raw = _SHAPES[np.frombuffer(f"  {text} ".encode(), np.uint8)]
    codes = (raw[:-2] << np.uint32(16)) | (raw[1:-1] << np.uint32(8)) | raw[2:]
    counts = np.bincount((codes * np.uint32(2654435761)) >> np.uint32(32 - TERM_BITS), minlength=TERMS)
    return np.log1p(counts * (1000 / len(codes))).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class QualityModel:
    """The map from trigram counts to latent vectors, and the labelled vectors."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """The weighted share of label 1 among the most similar labelled texts."""
        if not len(self.vectors):
            return np.full(len(counts), 0.5)
        similarity = _unit(counts @ self.projection) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.vectors))
        nearest = np.argpartition(-similarity, k - 1, axis=1)[:, :k]
        close = np.maximum(np.take_along_axis(similarity, nearest, axis=1), 1e-6) ** 24 * self.weights[nearest]
        return (close * self.labels[nearest]).sum(axis=1) / close.sum(axis=1)

    def score(self, text: Column) -> Column:
        """Likelihood (0 to 1) that a text has label 1; null counts as empty."""
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                parts = [self.vote(np.stack([shape_counts(text) for text in texts.iloc[i:i + BLOCK]]))
                         for i in range(0, len(texts), BLOCK)]
                yield pd.Series(np.concatenate(parts) if parts else np.zeros(0), dtype="float64")

        return F.pandas_udf(run, "double")(F.coalesce(text, F.lit("")))


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Learn from ``text`` and ``label`` (0 or 1).

    Learns from at most 2,000 texts of each label, chosen by their hash.  In a vote
    labels count as often as they occur in the whole table, not in the sample.  Without
    labelled texts every score is 0.5.
    """
    shares = {row["label"]: row["count"] for row in
              labelled.where("text is not null and label in (0, 1)").groupBy("label").count().collect()}

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda text: shape_counts(text).tobytes())

    sample = sample_texts(labelled.where("label in (0, 1)"), TEXTS_PER_LABEL)
    rows = sample.select("label", F.pandas_udf(count, "binary")("text").alias("counts")).collect()
    rows.sort(key=lambda row: (row["label"], bytes(row["counts"])))
    labels = np.array([row["label"] for row in rows], np.float32)
    if not rows:
        return QualityModel(np.zeros((TERMS, 0), np.float32), np.zeros((0, 0), np.float32), labels, labels)
    counts = np.array([np.frombuffer(row["counts"], np.float32) for row in rows])
    rarity = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = _unit(counts * rarity)
    values, vectors = np.linalg.eigh((weighted.T @ weighted).astype(np.float32))
    projection = rarity[:, None] * vectors[:, -LATENT:]
    weights = np.array([shares[int(label)] / (labels == label).sum() for label in labels], np.float32)
    return QualityModel(projection.astype(np.float32), _unit(counts @ projection).astype(np.float32), labels, weights)
