"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(modulus: int) -> Column:
    """A document's fold, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, most: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of up to ``most`` documents, half of each label, in one sorted partition.

    Documents in fold ``held_out`` of ``folds`` are never taken. Which others are taken depends on their
    ids alone. The chosen ids are few enough to broadcast, so the texts of other documents are not moved.
    """
    known = labels.where(fold(folds) != held_out).select("doc_id", F.col(label).cast("int").alias("label"))
    turn = F.xxhash64("doc_id", F.lit(label))
    chosen = [known.where(F.col("label") == value).orderBy(turn, "doc_id").limit(most // 2) for value in (0, 1)]
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
            .repartition(1).sortWithinPartitions(turn, "doc_id", "text").select("text", "label"))


def centre(odds: np.ndarray, labels: np.ndarray) -> float:
    """What to add to log odds so that even chances fall where the fewest training texts are misjudged."""
    order = np.argsort(odds)
    odds, labels = odds[order], labels[order]
    wrong = np.concatenate([[0], np.cumsum(labels)]) + np.concatenate([np.cumsum((1 - labels)[::-1])[::-1], [0]])
    at = np.flatnonzero(wrong == wrong.min())
    cuts = np.clip([odds[max(at[0] - 1, 0)], odds[min(at[-1], len(odds) - 1)]], -20, 20)
    return -float(np.mean(cuts))
