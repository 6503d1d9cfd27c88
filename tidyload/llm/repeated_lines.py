"""Drop lines that many documents repeat: license texts, menus, mail footers.

The lines that enough documents hold are numbered by minimal perfect hashes, one for each shard of them.
The number leads to arrays with a line's fingerprint, how many documents hold it and which one keeps it.
Documents look their lines up in these arrays; lines are not joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.llm.perfect_hash import PerfectHash
from tidyload.llm.words import slices
from tidyload.session import shared_dir

SPACE = " \t\n\v\f\r"
_SHARD = "sizes array<bigint>, bits binary, fingerprints binary, documents binary"


class Lines(NamedTuple):
    """The lines of several texts that are long enough to be compared."""

    text: np.ndarray  # number of the text
    line: np.ndarray  # number of the line in it
    a: np.ndarray  # uint64, first half of the digest
    b: np.ndarray  # uint64, second half


def long_lines(texts: list[str | None], shortest: int) -> Lines:
    """Lines of ``shortest`` code points or more, without white space at their ends. A-Z counts as a-z."""
    places, digests = [], []
    for i, text in enumerate(texts):
        for j, line in enumerate(text.split("\n") if text else ()):
            if len(line) >= shortest and len(line := line.strip(SPACE)) >= shortest:
                places.append((i, j))
                digests.append(blake2b(line.encode().lower(), digest_size=16).digest())
    halves = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
    at = np.array(places, np.int64).reshape(-1, 2)
    return Lines(at[:, 0], at[:, 1], halves[:, 0], halves[:, 1])


class Shard(NamedTuple):
    """What is known of the repeated lines of one shard; the arrays follow the numbers of ``numbers``."""

    numbers: PerfectHash
    fingerprints: np.ndarray
    documents: np.ndarray
    keepers: pa.Array

    @classmethod
    def read(cls, table: pa.Table | pa.RecordBatch, row: int) -> "Shard":
        sizes, bits, prints, documents = (table[c][row].as_py() for c in ("sizes", "bits", "fingerprints", "documents"))
        return cls(PerfectHash(sizes, bits), np.frombuffer(prints, np.uint64), np.frombuffer(documents, np.int64),
                   table["keepers"][row].values)

    def find(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the lines are repeated ones, and the number of each of these."""
        number = self.numbers.find(a, b)
        known = np.flatnonzero(number >= 0)
        known = known[self.fingerprints[number[known]] == b[known]]
        return known, number[known]


def _build(table: pa.Table) -> pa.Table:
    a, b = (table[c].to_numpy().view(np.uint64) for c in ("a", "b"))
    numbers = PerfectHash.build(a, b)
    order = np.argsort(numbers.find(a, b))
    keepers = table["keeper"].combine_chunks().take(pa.array(order))
    return pa.table({
        "shard": table["shard"][:1], "sizes": pa.array([numbers.sizes], pa.list_(pa.int64())), "bits": [numbers.bits],
        "fingerprints": [b[order].tobytes()], "documents": [table["documents"].to_numpy()[order].tobytes()],
        "keepers": pa.ListArray.from_arrays(pa.array([0, len(keepers)], pa.int32()), keepers)})


def _digests(shortest: int):
    """The distinct long lines of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = long_lines(batch["text"].to_pylist(), shortest)
            _, first = np.unique(np.stack([found.text.astype(np.uint64), found.a, found.b]), axis=1, return_index=True)
            rows = batch.select(["doc_id", "copy"]).take(pa.array(found.text[first]))
            yield pa.RecordBatch.from_arrays([*rows.columns, *(pa.array(x[first].view(np.int64)) for x in (found.a, found.b))],
                                             ["doc_id", "copy", "a", "b"])
    return run


def _cut(texts: pa.Array, lines: Lines, gone: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
    """The texts without the lines at ``gone``, their lines before, and the lines dropped."""
    drop: dict[int, set[int]] = {}
    for text, line in zip(lines.text[gone].tolist(), lines.line[gone].tolist()):
        drop.setdefault(text, set()).add(line)
    values = texts.to_pylist()
    counts = [(v or "").count("\n") + 1 for v in values]
    for i, some in drop.items():
        values[i] = "\n".join(x for j, x in enumerate(values[i].split("\n")) if j not in some)
    return (pa.array(values, pa.string()), pa.array(counts, pa.int64()),
            pa.array([len(drop.get(i, ())) for i in range(len(values))], pa.int64()))


def _drop(shortest: int, gone: Callable[[pa.RecordBatch, Lines], np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = long_lines(batch["text"].to_pylist(), shortest)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *_cut(batch["text"], found, gone(batch, found))],
                                             ["doc_id", "text", "n_lines", "n_dropped"])
    return run


def _elsewhere(ids: pa.Array, keepers: pa.Array) -> np.ndarray:
    """Where a line is kept by another document than the one it stands in."""
    return np.array([x != y for x, y in zip(ids.to_pylist(), keepers.to_pylist())], bool)


def _among(shards: pa.Table, count: int):
    """Look lines up in all ``count`` shards; shards without a line are not in the table."""
    loaded: dict[int, Shard] = {}

    def gone(batch: pa.RecordBatch, lines: Lines) -> np.ndarray:
        if not loaded:
            loaded.update({s: Shard.read(shards, i) for i, s in enumerate(shards["shard"].to_pylist())})
        home, out = lines.a % np.uint64(count), [np.empty(0, np.int64)]
        for number, shard in loaded.items():
            mine = np.flatnonzero(home == number)
            known, at = shard.find(lines.a[mine], lines.b[mine])
            mine = mine[known]
            out.append(mine[_elsewhere(batch["doc_id"].take(pa.array(lines.text[mine])), shard.keepers.take(pa.array(at)))])
        return np.concatenate(out)
    return gone


def _ask(key: tuple, lines: pa.Table, shard: pa.Table) -> pa.Table:
    """Of the lines sent to a shard, those that their document loses."""
    if not shard.num_rows:
        return lines.select(["doc_id", "copy", "a", "b"])[:0]
    own = Shard.read(shard, 0)
    known, at = own.find(*(lines[c].to_numpy().view(np.uint64) for c in ("a", "b")))
    lines = lines.select(["doc_id", "copy", "a", "b"]).take(pa.array(known))
    return lines.filter(pa.array(_elsewhere(lines["doc_id"], own.keepers.take(pa.array(at)))))


def _told(batch: pa.RecordBatch, lines: Lines) -> np.ndarray:
    """Lines that a shard has named for the document."""
    named = [{(x["a"], x["b"]) for x in row or ()} for row in batch["gone"].to_pylist()]
    return np.array([i for i, (t, a, b) in enumerate(zip(lines.text.tolist(), lines.a.view(np.int64).tolist(),
                                                         lines.b.view(np.int64).tolist())) if (a, b) in named[t]], np.int64)


def drop_repeated_lines(docs: DataFrame, shortest: int = 40, documents: int = 5, carried: int = 4_000_000,
                        shard_lines: int = 1 << 20) -> DataFrame:
    """``doc_id``, ``text`` without repeated lines, ``n_lines`` before and ``n_dropped`` for every document.

    A line of ``shortest`` code points or more that stands in at least ``documents`` documents is kept only
    in the one with the largest ``doc_id``, there as often as it occurs. Lines are compared without white
    space at their ends and with A-Z as a-z. A null text stays null and, like an empty one, counts as one
    empty line. Repeated rows count as a document each; documents without an id are the smallest.

    Up to ``carried`` repeated lines, about 25 bytes each, go to every task. If there are more, the digests
    of all long lines are sent to the shards instead, and a shard with a very common line is copied, so
    that no task gets many more than ``shard_lines`` times four of them.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("copy"))
    lines = texts.mapInArrow(_digests(shortest), f"doc_id {kind}, copy bigint, a bigint, b bigint")
    common = (lines.groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
              .where(F.col("documents") >= documents).checkpoint())
    total = common.count()
    count = total // shard_lines + 1

    def home(count: int):
        """The remainder of ``a`` as an unsigned number."""
        return F.expr(f"int(pmod(pmod(a, {count}) + if(a < 0, pmod({2**64 % count}L, {count}), 0), {count}))")

    def build(count: int) -> DataFrame:
        return (common.withColumn("shard", home(count)).groupBy("shard")
                .applyInArrow(_build, f"shard int, {_SHARD}, keepers array<{kind}>"))

    result = f"doc_id {kind}, text string, n_lines bigint, n_dropped bigint"
    if total <= carried:
        return texts.mapInArrow(_drop(shortest, _among(build(count).toArrow(), count)), result)

    most = 4 * shard_lines
    count = max(count, lines.count() // most + 1)
    copies = (common.groupBy(home(count).alias("shard")).agg(F.sum("documents").alias("load"))
              .select("shard", F.ceil(F.col("load") / most).cast("int").alias("parts"))).checkpoint()
    asked = (lines.withColumn("shard", home(count)).join(copies, "shard")
             .withColumn("part", F.expr("int(pmod(xxhash64(copy, doc_id), parts))")).drop("parts"))
    shards = build(count).join(copies, "shard").withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).drop("parts")
    gone = (asked.groupBy("shard", "part").cogroup(shards.groupBy("shard", "part"))
            .applyInArrow(_ask, f"doc_id {kind}, copy bigint, a bigint, b bigint")
            .groupBy("doc_id", "copy").agg(F.collect_set(F.struct("a", "b")).alias("gone"))
            .select(F.col("doc_id").alias("id"), F.col("copy").alias("same"), "gone"))
    return (texts.join(gone, texts["doc_id"].eqNullSafe(gone["id"]) & (texts["copy"] == gone["same"]), "left")
            .select("doc_id", "text", "gone").mapInArrow(_drop(shortest, _told), result))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines it had and lost to others, and the digest of what it keeps."""
    kept = drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
