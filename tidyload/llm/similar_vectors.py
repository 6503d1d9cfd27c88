"""Near-duplicate embeddings by binary codes of randomised rotations.

A vector's code holds the signs of its randomly rotated coordinates. Stretches of the code are the
buckets in which vectors meet. Within a bucket, the code and its stored correction factor give an
unbiased estimate of each cosine with a confidence bound, and only pairs that the bound cannot
dismiss are computed exactly from the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.llm.components import connected_components
from tidyload.session import shared_dir

_BITS = 16  # of a bucket's key
_SURE = 5.0  # standard errors between an estimate and its confidence bound


@lru_cache(8)
def _rotations(size: int, bits: int) -> np.ndarray:
    """Random orthogonal matrices side by side, with ``bits`` columns or a few more."""
    rng = np.random.default_rng(size)
    return np.hstack([np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(-(-bits // size))])


def encode(vectors: np.ndarray, tables: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys (one of 16 bits per table) and correction factors of unit vectors.

    The factor is the inner product of the vector with its own code as a unit vector.
    """
    size = vectors.shape[1]
    turned = vectors @ _rotations(size, _BITS * tables)
    factors = np.abs(turned[:, :size]).sum(axis=1) / np.sqrt(size)
    keys = np.packbits(turned[:, :_BITS * tables] > 0, axis=1, bitorder="little").view(np.uint16)
    return keys, factors


def estimate(vectors: np.ndarray, factors: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbiased estimates of all cosines between coded ``vectors`` and ``others``, and their standard errors."""
    size = vectors.shape[1]
    turn = _rotations(size, 1)[:, :size]
    codes = np.where(vectors @ turn > 0, 1.0, -1.0) / np.sqrt(size)
    error = np.sqrt(np.maximum(1 - factors**2, 0) / max(size - 1, 1)) / factors
    return codes @ (others @ turn).T / factors[:, None], error[:, None]


def linked(vectors: np.ndarray, factors: np.ndarray, wanted: np.ndarray, threshold: float) -> np.ndarray:
    """Which wanted pairs reach the threshold, as a symmetric matrix."""
    guess, error = estimate(vectors, factors, vectors)
    near = wanted & (guess + _SURE * error >= threshold)
    a, b = np.nonzero(np.triu(near | near.T, 1))
    keep = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= threshold
    out = np.zeros(wanted.shape, bool)
    out[a[keep], b[keep]] = out[b[keep], a[keep]] = True
    return out


def _unit(column: pa.Array) -> np.ndarray:
    rows = np.array(column.to_pylist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _encode(tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch["embedding"]])
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                keys, factors = encode(_unit(rows["embedding"]), tables)
                keys = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel().astype(np.int32)), tables)
                yield pa.RecordBatch.from_arrays(
                    [*(rows[c] for c in ("node", "copies", "label", "embedding")), keys.cast(pa.list_(pa.int32())),
                     pa.array(factors)], ["node", "copies", "label", "embedding", "keys", "factor"])
    return run


def _compare(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table, low, high, members in zip(*(batch[c] for c in ("table", "low", "high", "members"))):
                table, rows = table.as_py(), members.values.flatten()
                node, copies, vectors, keys, factors, block = rows
                block = block.to_numpy()
                keys = np.array(keys.to_pylist())
                wanted = (block[:, None] == low.as_py()) & (block[None, :] == high.as_py())
                for earlier in range(table):  # a pair counts where it first meets
                    if not wanted.any():
                        break
                    wanted &= keys[:, None, earlier] != keys[None, :, earlier]
                if not wanted.any():
                    continue
                links = linked(_unit(vectors), factors.to_numpy(), wanted, threshold)
                some = links.any(axis=1)
                links, node = links[some][:, some], node.to_numpy()[some]
                count = links @ copies.to_numpy()[some]
                root = node.copy()
                while len(root):
                    least = np.minimum(root, np.where(links, root[None, :], np.iinfo(np.int64).max).min(axis=1))
                    if (least == root).all():
                        break
                    root = least
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(root), pa.array(count.astype(np.int64))],
                                                 ["a", "b", "n"])
    return run


def similar_vectors(vectors: DataFrame, threshold: float = 0.93, tables: int = 40, block: int = 512) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors(vec_id, embedding, label)``.

    Two vectors are linked if their labels and lengths are equal, neither label is null and their cosine
    is at least ``threshold``. A null, empty or zero vector, or one with a null or non-finite component,
    has no links. Equal vectors are searched once and counted as often as they occur. A row with a null
    ``vec_id`` has no links either and is kept.

    A pair at cosine 0.93 meets in one of the 40 default tables with probability 0.996, closer pairs
    almost surely. Buckets of more than about ``block`` members are compared in blocks, spread over tasks.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    fit = ("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> "
           "x IS NOT NULL AND abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)")
    good = rows.where(fit)
    nodes = good.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    label = vectors.schema["label"].dataType.simpleString()
    coded = nodes.mapInArrow(_encode(tables), f"node bigint, copies bigint, label {label}, embedding array<double>, "
                                              "keys array<int>, factor double").checkpoint()
    places = coded.select("node", "label", F.size("embedding").alias("size"), F.posexplode("keys").alias("table", "key"))
    bucket = ["label", "size", "table", "key"]
    full = places.groupBy(*bucket).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / block).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    spread = (places.join(full, bucket).withColumn("block", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select("node", *bucket, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    met = (spread.join(coded.drop("label"), "node").groupBy(*bucket, "low", "high")
           .agg(F.collect_list(F.struct("node", "copies", "embedding", "keys", "factor", "block")).alias("members")))
    found = met.mapInArrow(_compare(threshold), "a bigint, b bigint, n bigint").checkpoint()
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    known = (nodes.join(counts, "node", "left").join(connected_components(found.select("a", "b")), "node", "left")
             .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    out = good.join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    rest = rows.where(f"NOT coalesce({fit}, false)").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return out.union(rest).withColumn("kept", F.expr("vec_id <=> component_id"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
