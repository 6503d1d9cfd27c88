"""Score text quality with logistic regression on hashed word n-grams, trained online."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.llm.labelled import centre, fold, sample
from tidyload.llm.words import SAME, WORDS_AND_SIGNS, hash_words, ngrams, slices

_BITS = 18
FOLDS, HELD_OUT = 4, 2


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words, signs and pairs of them: the weight each one meets, its text, and its value there.

    All words that repeat the one before are one and the same pair, whatever the word.
    Values of a text add up to 1, with an always-on feature (weight 0) of value 1 besides.
    """
    words = hash_words(texts, WORDS_AND_SIGNS, SAME)
    pairs, owner = ngrams(words, 2, short=False)
    after = np.flatnonzero(np.diff(words.owner()) == 0)
    pairs = np.where(words.hashes[after] == words.hashes[after + 1], np.uint64(1 << 63), pairs)
    hashes = np.concatenate([words.hashes, pairs])
    owner = np.concatenate([words.owner(), owner])
    counts = np.bincount(owner, minlength=len(texts))
    each = np.arange(len(texts))
    return (np.concatenate([np.zeros(len(texts), np.int64), (hashes >> np.uint64(64 - _BITS)).astype(np.int64)]),
            np.concatenate([each, owner]), np.concatenate([np.ones(len(texts)), 1 / counts[owner]]))


class Ftrl:
    """Logistic regression by the follow-the-regularised-leader rule, one text at a time."""

    def __init__(self, size: int, rate: float = 2.0, beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-3):
        self.z, self.n = np.zeros(size), np.zeros(size)
        self._rate, self._beta, self._l1, self._l2 = rate, beta, l1, l2

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        scale = (self._beta + np.sqrt(self.n[at])) / self._rate + self._l2
        return np.where(np.abs(z) > self._l1, (np.sign(z) * self._l1 - z) / scale, 0.0)

    def update(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        """``at`` holds distinct features."""
        weights = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(weights @ values, -35, 35))) - label
        gradient = error * values
        step = (np.sqrt(self.n[at] + gradient**2) - np.sqrt(self.n[at])) / self._rate
        self.z[at] += gradient - step * weights
        self.n[at] += gradient**2


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model, seen = Ftrl(1 << _BITS), []
    for batch in slices(batches, "text"):
        at, owner, values = features(batch["text"])
        keys, where = np.unique(owner << _BITS | at, return_inverse=True)
        values = np.bincount(where, values)
        edges = np.searchsorted(keys >> _BITS, np.arange(batch.num_rows + 1))
        seen += [((keys[a:b] & (1 << _BITS) - 1).astype(np.int32), values[a:b].astype(np.float32), y)
                 for a, b, y in zip(edges, edges[1:], batch["label"].to_pylist())]
    for _ in range(3):
        for row in seen:
            model.update(*row)
    labels = np.array([y for _, _, y in seen])
    if len(set(labels.tolist())) == 2:
        yield pa.RecordBatch.from_arrays([pa.array([_calibrated(model.weights(), seen, labels).tobytes()])], ["weights"])


def _calibrated(weights: np.ndarray, seen: list[tuple], labels: np.ndarray) -> np.ndarray:
    """Weights whose log odds are 0 where the fewest training texts are misjudged, and 6 for a usual text.

    Values of a text add up to 1, so the raw log odds of clearly different texts lie close together.
    """
    odds = np.array([weights[at] @ values for at, values, _ in seen])
    shift = centre(odds, labels)
    spread = min(abs(np.median(odds[labels == y]) + shift) for y in (0, 1))
    weights[0] += shift  # the always-on feature
    return (weights * 6 / max(spread, 0.01)).astype(np.float32)


def score_quality(docs: DataFrame, labels: DataFrame, most: int = 8000) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better text) for every document.

    Learns from ``labels(doc_id, quality)`` outside the held-out fold, at most ``most`` documents; without
    labels of both kinds, all scores are 0.5. Null and empty texts get the score of a text without features.
    """
    fitted = sample(docs, labels, "quality", FOLDS, HELD_OUT, most).mapInArrow(_fit, "weights binary").first()
    weights = np.frombuffer(fitted.weights, np.float32) if fitted else np.zeros(1 << _BITS, np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            at, owner, values = features(batch["text"])
            total = np.bincount(owner, weights[at] * values, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-total)))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, and whether its fold was held out from training."""
    scored = score_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.select("doc_id", F.coalesce(fold(FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
