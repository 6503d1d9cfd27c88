"""Score toxicity with subword embeddings averaged into a linear softmax.

A word is the mean of the vectors of its character n-grams, a passage the mean of its words, so a
misspelt or inflected insult lies near the known one. A text is as toxic as its worst passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.llm.labelled import centre, fold, sample
from tidyload.llm.words import hash_words, mix, slices

_BITS, _SIZE = 17, 8  # of the n-gram table: rows as a power of two, and components
_PASSAGE = 8  # words
_LENGTHS = (3, 4, 5, 6)
_WORD = re.compile("[a-z0-9\x80-\U0010ffff]+")
FOLDS, HELD_OUT = 3, 1


def subwords(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Character n-grams (word ends included) of all words of a lower-case text.

    The result is each n-gram's row in the table, and the number of the word it is from.
    """
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = (codes > 127) | ((codes >= 97) & (codes <= 122)) | ((codes >= 48) & (codes <= 57))
    number = np.cumsum(inside[1:] & ~inside[:-1])  # words begun up to the next character
    codes = np.where(inside, codes, 0).astype(np.uint64)
    hashes, whole, rows, words = codes, np.ones(len(codes), bool), [], []
    for n in range(2, max(_LENGTHS) + 1):
        size = len(codes) - n + 1
        if size <= 0:
            break
        whole = whole[:size] & (inside[n - 2:n - 2 + size] if n > 2 else True)  # no gap but at the ends
        hashes = hashes[:size] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1:] + np.uint64(1)
        if n in _LENGTHS:
            at = np.flatnonzero(whole)
            rows.append((mix(hashes[at]) >> np.uint64(64 - _BITS)).astype(np.int64))
            words.append(number[at] - 1)
    return np.concatenate(rows or [np.empty(0, np.int64)]), np.concatenate(words or [np.empty(0, np.int64)])


def worst_passage(texts: list[str | None], table: np.ndarray, bias: float) -> np.ndarray:
    """Log odds of each text's worst passage; minus infinity for a text without words.

    ``table`` holds each n-gram vector's product with the softmax weights. A passage always counts as
    ``_PASSAGE`` words, and a word that repeats the one before counts as none, so one word weighs the
    same in a short, a long and a repetitive text. N-grams are looked up once per distinct word.
    """
    worst = np.full(len(texts), -np.inf)
    words = hash_words(pa.array([(t or "").lower() for t in texts], pa.large_string()))
    if not len(words.hashes):
        return worst
    _, example, word = np.unique(words.hashes, return_index=True, return_inverse=True)
    starts, ends = words.starts[example], words.ends[example] + 1
    letters = words.data.take(_ranges(starts, ends)[0], mode="clip")
    letters[np.cumsum(ends - starts) - 1] = ord(" ")
    rows, owner = subwords(letters.tobytes().decode())
    means = np.bincount(owner, table[rows]) / np.bincount(owner)

    text = words.owner()
    place = (np.arange(len(word)) - words.offsets[text]) // _PASSAGE
    first = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 0))
    fresh = np.diff(word, prepend=-1) != 0
    fresh[first] = True
    np.maximum.at(worst, text[first], np.add.reduceat(means[word] * fresh, first) / _PASSAGE + bias)
    return worst


class Model:
    """N-gram vectors and softmax weights, trained together by AdaGrad."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.vectors = rng.uniform(-0.5, 0.5, (1 << _BITS, _SIZE)) / _SIZE
        self.softmax = rng.uniform(-0.5, 0.5, (2, _SIZE + 1))
        self._steps = [np.full_like(self.vectors, 1e-6), np.full_like(self.softmax, 1e-6)]

    def odds(self) -> tuple[np.ndarray, float]:
        weights = self.softmax[1] - self.softmax[0]
        return self.vectors @ weights[:-1], float(weights[-1])

    def step(self, rows: np.ndarray, unit: np.ndarray, shares: np.ndarray, labels: np.ndarray, rate: float = 0.3) -> None:
        """One update on a batch of passages; ``unit`` is the passage of each n-gram."""
        used, rows = np.unique(rows, return_inverse=True)
        mean = np.stack([np.bincount(unit, self.vectors[used, k][rows] * shares, len(labels)) for k in range(_SIZE)]
                        + [np.ones(len(labels))], axis=1)
        logits = mean @ self.softmax.T
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(labels)), labels] -= 1
        back = error @ self.softmax[:, :-1]
        slope = np.stack([np.bincount(rows, back[unit, k] * shares, len(used)) for k in range(_SIZE)], axis=1)
        outer = error.T @ mean
        self._steps[0][used] += slope**2
        self._steps[1] += outer**2
        self.vectors[used] -= rate * slope / np.sqrt(self._steps[0][used])
        self.softmax -= rate * outer / np.sqrt(self._steps[1])


def train(texts: Iterable[str], labels: np.ndarray, rounds: int = 8, batch: int = 512, seed: int = 0) -> tuple[np.ndarray, float]:
    """Fit on labelled texts whose toxic passages are unknown; the result is for :func:`worst_passage`.

    Every round takes the worst passages of each text as seen by the model so far: in toxic texts these
    are the toxic ones, in clean texts the most misleading. Random passages join them. N-grams are kept
    once per distinct word.
    """
    ids: dict[str, int] = {}
    rows = [np.array([ids.setdefault(w, len(ids)) for w in _WORD.findall(t.lower())], np.int32) for t in texts]
    grams, parent = subwords(" ".join(ids))
    grams = grams[np.argsort(parent, kind="stable")].astype(np.int32)
    sizes = np.bincount(parent, minlength=len(ids))
    begin = np.concatenate([[0], np.cumsum(sizes)])
    del parent
    word = np.concatenate(rows)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    place = (np.arange(len(word)) - np.searchsorted(owner, owner)) // _PASSAGE
    first = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 0))
    last, text = np.append(first[1:], len(word)), owner[first]
    fresh = np.diff(word, prepend=-1) != 0
    fresh[first] = True

    rng, model = np.random.default_rng(seed), Model(seed)

    def odds() -> np.ndarray:
        table, bias = model.odds()
        means = np.add.reduceat(table[grams], begin[:-1]) / sizes
        return np.add.reduceat(means[word] * fresh, first) / _PASSAGE + bias

    clean = np.flatnonzero(labels[text] == 0)
    for turn in range(rounds):
        order = np.lexsort((-odds() if turn else rng.random(len(text)), text))
        rank = np.arange(len(order)) - np.searchsorted(text[order], text[order])
        worst = order[rank < (1 if turn else 8)]
        picked = np.concatenate([worst, rng.choice(clean, min(len(clean), len(worst)), replace=False)])
        for _ in range(3):
            rng.shuffle(picked)
            for some in np.array_split(picked, -(-len(picked) // batch)):
                words, unit = _ranges(first[some], last[some])
                words, unit = words[fresh[words]], unit[fresh[words]]
                at, which = _ranges(begin[word[words]], begin[word[words] + 1])
                model.step(grams[at], unit[which], 1 / (sizes[word[words]] * _PASSAGE)[which], labels[text[some]])
    table, bias = model.odds()
    highest = np.full(len(rows), -np.inf)
    np.maximum.at(highest, text, odds())
    return table, bias + centre(highest, labels)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of several ranges in a row, and which range each is from."""
    sizes = ends - starts
    which = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(len(which)) + (starts - np.cumsum(sizes) + sizes)[which], which


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, labels = [], []
    for batch in batches:
        texts += batch["text"].to_pylist()
        labels += batch["label"].to_pylist()
    if len(set(labels)) == 2:
        table, bias = train(texts, np.array(labels))
        yield pa.RecordBatch.from_arrays([pa.array([table.astype(np.float32).tobytes()]), pa.array([bias])], ["odds", "bias"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 4000):
    """A function from texts to scores (0 to 1), learned from at most ``most`` documents outside the held-out fold.

    ``labels`` has ``doc_id`` and ``toxic``. Without labels of both kinds every text scores 0, and so
    does a text without words.
    """
    fitted = sample(docs, labels, "toxic", FOLDS, HELD_OUT, most).mapInArrow(_fit, "odds binary, bias double").first()
    table = np.frombuffer(fitted.odds, np.float32) if fitted else None

    def score(texts: pa.Array) -> np.ndarray:
        if table is None:
            return np.zeros(len(texts))
        return 1 / (1 + np.exp(-np.maximum(worst_passage(texts.to_pylist(), table, fitted.bias), -700)))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` for every document (see :func:`fit_toxicity`)."""
    score = fit_toxicity(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score(batch["text"]))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    score = fit_toxicity(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(score(batch["text"]) < threshold))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, and whether its fold was held out from training."""
    scored = score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.select("doc_id", F.coalesce(fold(FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
