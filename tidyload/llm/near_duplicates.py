"""Near-duplicate documents by weighted MinHash (dart throwing), banded joins and exact verification.

The elements of a text are its runs of five words, weighted by how often they occur. Darts fall on
each element's stretch of weight in order of their rank; the earliest dart per coordinate is the
signature, and two signatures agree in a coordinate with the probability of the weighted Jaccard
similarity. Texts that agree in a band are candidates, and each candidate link is checked exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.llm.components import connected_components
from tidyload.llm.words import Words, hash_words, mix, ngrams, slices
from tidyload.session import shared_dir

_U = np.uint64


def weighted_elements(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """One id per unit of weight (the k-th occurrence of an n-word run in a text), and its text."""
    grams, owner = ngrams(words, n)
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.flatnonzero((np.diff(grams, prepend=_U(0)) != 0) | (np.diff(owner, prepend=-1) != 0))
    nth = np.arange(len(grams)) - np.repeat(new, np.diff(new, append=len(grams)))
    return mix(grams + nth.astype(_U) * _U(0xD1342543DE82EF95)), owner


def signatures(units: np.ndarray, owner: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Earliest dart of each of ``size`` coordinates, for each text; all 0 for a text without units.

    Ranks of the darts on one unit of weight follow a Poisson process seeded by the unit, so equal
    units receive equal darts in every text. Darts are thrown up to a rank that fills all
    coordinates of nearly every text; the others get a second, longer throw.
    """
    out = np.zeros((texts, size), _U)
    weights = np.bincount(owner, minlength=texts)
    todo, reach = weights > 0, size * (np.log(size) + 2)
    while todo.any():
        limit = reach / np.maximum(weights, 1)
        mine = todo[owner]
        seed, text = units[mine], owner[mine]
        rank, first, darts = np.zeros(len(seed)), np.full(texts * size, np.inf), []
        while len(seed):
            seed = mix(seed + _U(0x9E3779B97F4A7C15))
            rank = rank - np.log(((seed >> _U(11)).astype(np.float64) + 1) / 2.0**53)
            near = rank <= limit[text]
            seed, text, rank = seed[near], text[near], rank[near]
            cell = text * size + (mix(seed) % _U(size)).astype(np.int64)
            np.minimum.at(first, cell, rank)
            darts.append((cell, rank, seed))
        cell, rank, seed = (np.concatenate(x) for x in zip(*darts))
        earliest = rank == first[cell]
        out.ravel()[cell[earliest]] = seed[earliest]
        todo = todo & np.isinf(first).reshape(texts, size).any(axis=1)
        reach *= 2
    return out


def _sketch(bands: int, rows: int, n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = hash_words(batch["text"])
            units, owner = weighted_elements(words, n)
            count = batch.num_rows
            found = signatures(units, owner, count, bands * rows).reshape(count, bands, rows)
            keys = np.zeros((count, bands), _U)
            for i in range(rows):
                keys = mix(keys * _U(31) + found[:, :, i] + np.arange(bands, dtype=_U))
            sums = [np.zeros(count, _U), np.zeros(count, _U)]
            for total, salt in zip(sums, (1, 2)):
                np.add.at(total, owner, mix(units + _U(salt)))
            content = [a.tobytes() + b.tobytes() for a, b in zip(*sums)]
            empty = np.diff(words.offsets) == 0
            texts = batch["text"]
            for i in np.flatnonzero(empty):
                content[i] = hashlib.blake2b((texts[i].as_py() or "").encode(), digest_size=16).digest() \
                    if texts[i].is_valid else None
            lists = pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(np.where(empty, 0, bands))]).astype(np.int32),
                keys[~empty].ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(content, pa.binary()), lists],
                                             ["doc_id", "content", "bands"])
    return run


def _elements(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            units, owner = weighted_elements(hash_words(batch["text"]), n)
            short = (units >> _U(32)).astype(np.uint32)
            short = short[np.lexsort((short, owner))]
            at = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([short[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())],
                ["node", "elements"])
    return run


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sorted arrays of distinct values."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return shared / max(len(both) - shared, 1)


def _verify(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch[c].to_pylist() for c in ("elements", "others"))
            keep = [similarity(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)) >= threshold
                    for x, y in zip(left, right)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def overlaps(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, columns: int = 4096) -> np.ndarray:
    """How many values each set at ``left`` shares with each other set at ``right``; a set is an array of distinct values.

    Sets become rows of zeros and ones, ``columns`` values at a time, and are multiplied.
    """
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = np.bincount(column, minlength=len(values)) > 1
    keep = common[column]
    row, column = row[keep], (np.cumsum(common) - 1)[column[keep]]
    order = np.argsort(column)
    row, column = row[order], column[order]
    shared = np.zeros((len(left), len(right)))
    for at in range(0, int(common.sum()), columns):
        a, b = np.searchsorted(column, (at, at + columns))
        ones = np.zeros((len(sets), columns), np.float32)
        ones[row[a:b], column[a:b] - at] = 1
        shared += ones[left] @ ones[right].T
    return shared


def _compare(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        own, part = table["block"].to_numpy(), table["part"].combine_chunks().dictionary_encode().indices.to_numpy()
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        a = b = np.empty(0, np.int64)
        if (part[left][:, None] != part[right]).any():
            sets = [np.frombuffer(x, np.uint32) for x in table["elements"].to_pylist()]
            sizes = np.array([len(s) for s in sets])
            shared = overlaps(sets, left, right)
            union = sizes[left][:, None] + sizes[right] - shared
            a, b = np.nonzero((shared >= threshold * union) & (part[left][:, None] != part[right]))
            a, b = left[a], right[b]
        return pa.table({"a": table["node"].take(pa.array(a)), "b": table["node"].take(pa.array(b))})
    return run


def _rest(shared: DataFrame, hubs: DataFrame, found: DataFrame, elements: DataFrame, threshold: float, block: int) -> DataFrame:
    """Links ``a``, ``b`` between members of a bucket that are no hubs of it and not yet in one component.

    Members are dealt to blocks, and every two blocks are compared in a group of their own. The largest
    component of a bucket has its own blocks, which are not compared with each other.
    """
    kind = shared.schema["node"].dataType.simpleString()
    loads = elements.select("node", F.greatest(F.lit(1.0), F.length("elements") / 8192).alias("load"))
    members = (shared.select("key", "node").join(hubs, "key").where("NOT array_contains(hubs, node)")
               .join(found, "node", "left").select("key", "node", F.coalesce("component", "node").alias("part")))
    several = members.groupBy("key").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p <> q").select("key")
    members = members.join(several, "key").join(loads, "node").checkpoint()
    buckets = (members.groupBy("key", "part").agg(F.sum("load").alias("load")).groupBy("key")
               .agg(F.max_by("part", F.struct("load", "part")).alias("main"), F.max("load").alias("most"), F.sum("load").alias("all"))
               .select("key", "main", F.ceil(F.col("most") / block).cast("int").alias("large"),
                       F.greatest(F.lit(1), F.ceil((F.col("all") - F.col("most")) / block)).cast("int").alias("small")))
    spread = (members.join(buckets, "key")
              .withColumn("block", F.expr("int(if(part = main, small + pmod(xxhash64(node), large), pmod(xxhash64(node), small)))"))
              .withColumn("other", F.explode(F.expr("sequence(0, if(part = main, small, small + large) - 1)")))
              .select("key", "node", "part", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    return (spread.join(elements, "node").groupBy("key", "low", "high")
            .applyInArrow(_compare(threshold), f"a {kind}, b {kind}"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, n: int = 5, bands: int = 20, rows: int = 5,
                    block: int = 512) -> DataFrame:
    """``doc_id``, ``class_id`` and ``kept`` for every document.

    Documents are in one class if a chain of links of at least ``threshold`` similarity joins them;
    ``class_id`` is the smallest ``doc_id`` of the class, and only that document is kept. Equal texts
    are one node of the search, so a huge group of copies costs one row per task. Texts of fewer than
    ``n`` words are compared as a whole. Texts without words are in a class with equal texts only, and
    a null text or a null ``doc_id`` is always kept as a class of its own. Repeated rows of one
    ``doc_id`` get the same answer.

    In every band, texts are first compared with up to four members of their bucket: the one that shares
    most buckets with others (the original of scattered copies), the one with most exact copies, the
    smallest, and one by chance. That joins most groups at a cost linear in their size. Members of a
    bucket that are not in one class by then are all compared with each other, in blocks of about
    ``block`` texts spread over tasks, so every two texts that share a bucket are compared or in one class.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    sketched = texts.mapInArrow(_sketch(bands, rows, n),
                                f"doc_id {kind}, content binary, bands array<bigint>").checkpoint()
    known = sketched.where("doc_id IS NOT NULL AND content IS NOT NULL")
    classes = known.groupBy("content").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"))

    keys = (known.join(classes.select(F.col("node").alias("doc_id"), "copies"), "doc_id")
            .select(F.col("doc_id").alias("node"), "copies", F.explode("bands").alias("key")))
    full = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = keys.join(full, "key").checkpoint()
    weights = shared.groupBy("node").agg(F.sum("members").alias("weight"))
    weighted = shared.join(weights, "node")
    hubs = weighted.groupBy("key").agg(
        F.array_distinct(F.array(F.max_by("node", F.struct("weight", "copies", "node")),
                                 F.max_by("node", F.struct("copies", "weight", "node")),
                                 F.min("node"), F.min_by("node", F.xxhash64("node", "key")))).alias("hubs")).checkpoint()
    candidates = (shared.join(hubs, "key").select("node", F.explode("hubs").alias("hub")).where("node <> hub")
                  .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct().checkpoint())

    elements = (texts.join(candidates.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "doc_id")
                .mapInArrow(_elements(n), f"node {kind}, elements binary").checkpoint())
    pairs = (candidates.join(elements.withColumnRenamed("node", "a"), "a")
             .join(elements.select(F.col("node").alias("b"), F.col("elements").alias("others")), "b"))
    found = connected_components(pairs.mapInArrow(_verify(threshold), f"a {kind}, b {kind}")).checkpoint()
    rest = _rest(shared, hubs, found, elements, threshold, block)
    found = connected_components(found.select(F.col("component").alias("a"), F.col("node").alias("b")).unionByName(rest))

    members = (classes.join(found, "node", "left")
               .select("content", F.coalesce("component", "node").alias("class_id")))
    lone = sketched.where("doc_id IS NULL OR content IS NULL").select("doc_id", F.col("doc_id").alias("class_id"))
    return (known.join(members, "content").select("doc_id", "class_id").unionByName(lone)
            .withColumn("kept", F.expr("doc_id <=> class_id")))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
