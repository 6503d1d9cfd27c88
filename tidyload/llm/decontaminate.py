"""Find and remove benchmark passages in training documents.

Each task indexes its shard of the documents with an FM-index over word ids and searches the
benchmark's windows of consecutive words backwards through it. Words that no benchmark item uses
only end a run, and runs shorter than the shortest window they could hold are left out, which
changes no result and keeps the index small.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidyload.llm.fm_index import FmIndex
from tidyload.llm.words import hash_words, slices

_FOUND = ("struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint, start: bigint, stop: bigint>>, "
          "items: array<string>>")


class Phrases(NamedTuple):
    """Windows of a block of benchmark items, as rows of positions in the sorted ``vocabulary``, from 1."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 4 << 20) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``spans`` and ``items``.

    ``spans`` are the merged stretches covered by an occurrence of ``window`` consecutive words of a
    benchmark item (of the whole item if it is shorter): first and last word, and start and stop in
    code points (stop exclusive). ``items`` are the ids of items with an occurring window. Null and
    wordless texts have no words; an item with a null id marks spans but is not listed. Repeated
    items change nothing, repeated documents each get their row.

    The benchmark is read in blocks of about ``block_bytes`` of text, each searched in all documents,
    so a task never holds more than one block.
    """
    found = _search(docs.select("doc_id", "text"), benchmark, window, block_bytes, "_found")
    return found.select("doc_id", "_found.*")


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 4 << 20) -> DataFrame:
    """The documents without the spans of :func:`find_passages`; one that held nothing else is dropped.

    All columns stay, ``n_chars`` follows the new text if there is such a column, and documents
    without a passage are returned unchanged.
    """
    name = "_found"
    while name in docs.columns:
        name = f"_{name}"
    found = _search(docs, benchmark, window, block_bytes, name)
    spans = f"`{name}`.spans"
    text = F.expr(f"""
        CASE WHEN size({spans}) > 0 THEN concat_ws('', transform(sequence(0, size({spans})), i ->
            substring(text, if(i = 0, 0, {spans}[i - 1].stop) + 1,
                      if(i = size({spans}), length(text), {spans}[i].start) - if(i = 0, 0, {spans}[i - 1].stop))))
        ELSE text END""")
    out = found.withColumn("text", text.cast(docs.schema["text"].dataType))
    out = out.where(F.expr(f"size({spans}) = 0 OR text RLIKE '[^\\\\x00-\\\\x2F\\\\x3A-\\\\x40\\\\x5B-\\\\x60\\\\x7B-\\\\x7F]'"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.expr(f"if(size({spans}) > 0, length(text), n_chars)").cast(kind))
    return out.select(*[out[f"`{c}`"] for c in docs.columns])


def _search(docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int, name: str) -> DataFrame:
    """``docs`` with a column ``name`` of what was found, one pass over the documents per benchmark block."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    out = docs.withColumn(name, F.lit(None).cast(_FOUND))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        phrases = _phrases(rows, window)
        out = out.mapInArrow(lambda batches, p=phrases: _scan(batches, p, name), out.schema)
    return out


def _phrases(rows: list[Row], window: int) -> Phrases:
    words = hash_words(pa.array([r.text for r in rows], pa.string()))
    vocabulary = np.unique(words.hashes)
    ids = np.searchsorted(vocabulary, words.hashes) + 1
    items: dict[tuple, set] = {}
    for row, a, b in zip(rows, words.offsets, words.offsets[1:]):
        for at in range(a, max(b - window, a) + 1) if b > a else ():
            items.setdefault(tuple(ids[at:min(at + window, b)]), set()).add(row.item)
    windows = np.zeros((len(items), window), np.int64)
    for i, key in enumerate(items):
        windows[i, :len(key)] = key
    return Phrases(vocabulary, windows, np.array([len(k) for k in items], np.int64),
                   [sorted(x - {None}) for x in items.values()])


def _scan(batches: Iterator[pa.RecordBatch], phrases: Phrases, name: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 4 << 20):
        words = hash_words(batch["text"])
        counts = np.diff(words.offsets)
        before = batch[name].to_pylist()
        rows = [{"n_words": int(n), "spans": x["spans"] if x else [], "items": x["items"] if x else []}
                for n, x in zip(counts, before)]
        phrase, first = _occurrences(words.hashes, words.owner(), phrases)
        owner = np.searchsorted(words.offsets, first, "right") - 1
        order = np.lexsort((first, owner))
        edges = np.flatnonzero(np.diff(owner[order], prepend=-1, append=len(rows)))
        for a, b in zip(edges, edges[1:]):
            hits = order[a:b]
            doc, at = int(owner[hits[0]]), int(words.offsets[owner[hits[0]]])
            spans = [(s["first"], s["last"] + 1) for s in rows[doc]["spans"]]
            spans += zip((first[hits] - at).tolist(), (first[hits] + phrases.lengths[phrase[hits]] - at).tolist())
            text = words.data[words.texts[doc]:words.texts[doc + 1]]
            chars = np.concatenate([[0], np.cumsum(text & 0xC0 != 0x80)])
            rows[doc]["spans"] = [
                {"first": x, "last": y - 1, "start": int(chars[words.starts[at + x] - words.texts[doc]]),
                 "stop": int(chars[words.ends[at + y - 1] - words.texts[doc]])} for x, y in _merged(spans)]
            found = {i for p in np.unique(phrase[hits]) for i in phrases.items[p]}
            rows[doc]["items"] = sorted(found.union(rows[doc]["items"]))
        at = batch.schema.get_field_index(name)
        yield batch.set_column(at, batch.schema.field(at), pa.array(rows, batch.schema.field(at).type))


def _occurrences(hashes: np.ndarray, owner: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, first word) of every occurrence among the words of several texts."""
    if not len(phrases.lengths) or not len(hashes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    near = np.zeros(1 << 16, bool)
    near[phrases.vocabulary >> np.uint64(48)] = True
    at = np.flatnonzero(near[hashes >> np.uint64(48)])
    ids = np.minimum(np.searchsorted(phrases.vocabulary, hashes[at]), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[ids] == hashes[at]
    at, ids = at[known], ids[known] + 1
    starts = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(owner[at], prepend=-1) != 0))
    runs = np.diff(starts, append=len(at))
    keep = np.repeat(runs >= phrases.lengths.min(), runs)
    run = np.repeat(np.arange(len(runs)), runs)[keep]
    at, ids = at[keep], ids[keep]
    if not len(at):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    gap = np.cumsum(np.diff(run, prepend=run[0]) != 0)  # one 0 between runs
    symbols, where = np.zeros(len(at) + gap[-1], np.int64), np.zeros(len(at) + gap[-1], np.int64)
    symbols[np.arange(len(at)) + gap] = ids
    where[np.arange(len(at)) + gap] = at
    phrase, place = FmIndex(symbols).search(phrases.windows, phrases.lengths)
    return phrase, where[place]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in passages of the benchmark, and which items they come from."""
    found = find_passages(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"), "spans")
