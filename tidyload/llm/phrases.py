"""Mine collocations: phrases that occur far more often than their parts would by chance.

Every run of words gets a Rabin-Karp fingerprint from prefix sums of a polynomial over its words. The
shuffle adds up fingerprints, each with a pointer to a document that holds the phrase. Only the frequent
ones are then read from those documents and checked against their text. Most runs are rare, so packed lists
of short fingerprints are added up first, and only runs that these leave in question get a row each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyload.llm.words import LOWER, hash_words, mix, slices
from tidyload.operators.dedup import first_per_key
from tidyload.session import shared_dir

_U = np.uint64
_ENDS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))  # bytes that no phrase crosses
_IN_WORD = (~_ENDS & ~np.isin(np.arange(256), (9, 32))).astype(np.uint8)
#: The bytes dealt anew, which makes the second fingerprint independent of the first.
_OTHER = np.random.default_rng(11).permutation(256).astype(np.uint8)[LOWER]
_FACTOR = 0xD1342543DE82EF95


class Runs(NamedTuple):
    """Fingerprints of all runs of some number of words that lie within one piece of text."""

    first: np.ndarray  # number of the first word
    print: np.ndarray  # uint64
    check: np.ndarray | None = None  # uint64, the second fingerprint


class Prints:
    """Fingerprints of runs of words of several texts. ``seeds`` keeps equal phrases of two languages apart."""

    def __init__(self, texts: pa.Array, seeds: np.ndarray, check: bool = True):
        self.words = hash_words(texts, _IN_WORD)
        ends = np.concatenate([[0], np.cumsum(_ENDS[self.words.data], dtype=np.int64)])
        self.text = self.words.owner()
        self._piece = ends[self.words.starts] + self.text
        self._seeds = seeds[self.text]
        count = len(self.text)
        self._down = _powers(pow(_FACTOR, -1, 2**64), count)
        up = _powers(_FACTOR, count)
        self._sums = [np.concatenate([np.zeros(1, _U), np.cumsum(h * up, dtype=_U)])
                      for h in (self.words.hashes, *([hash_words(texts, _IN_WORD, _OTHER).hashes] if check else []))]

    def runs(self, size: int, where: np.ndarray | None = None) -> Runs:
        """All runs of ``size`` words, or those that begin where ``where`` is true."""
        count = max(len(self.text) - max(size, 1) + 1, 0)
        within = self._piece[:count] == self._piece[max(size, 1) - 1:][:count]
        first = np.flatnonzero(within if where is None else within & where[:count])
        return Runs(first, *(mix((s[first + size] - s[first]) * self._down[first] + self._seeds[first] + _U(size)) for s in self._sums))

    def runs_of(self, size: int, part: int, marks: np.ndarray) -> Runs:
        """Runs of ``size`` words in which every run of ``part`` words is marked."""
        parts = self.runs(part)
        known = np.zeros(len(self.text) + 1, np.int64)
        known[parts.first[_marked(parts.print, marks)] + 1] = 1
        before, inside = np.cumsum(known), size - part + 1
        return self.runs(size, before[inside:] - before[:-inside] == inside)


def _powers(base: int, count: int) -> np.ndarray:
    values = np.full(count, base, _U)
    values[:1] = 1
    return np.cumprod(values, dtype=_U)


def _marked(prints: np.ndarray, marks: np.ndarray) -> np.ndarray:
    at = prints >> _U(64 - 6 - int(len(marks)).bit_length() + 1)
    return (marks[at >> _U(6)] >> (at & _U(63))) & _U(1) == 1


def _count(sizes: tuple[int, ...], part: int, marks: np.ndarray | None, likely: np.ndarray | None):
    """Count runs of ``sizes`` words. With maps, only marked runs with all their runs of ``part`` words marked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            prints = Prints(batch["text"], batch["seed"].to_numpy().view(_U))
            docs = batch["doc"].to_numpy()[prints.text]
            for size in sizes:
                found = prints.runs(size) if marks is None else prints.runs_of(size, part, marks)
                if likely is not None:
                    kept = _marked(found.print, likely)
                    found = Runs(*(x[kept] for x in found))
                order = np.argsort(found.print)
                one, two, doc = found.print[order], found.check[order], docs[found.first[order]]
                new = np.flatnonzero(np.diff(one, prepend=~one[:1]).astype(bool) | np.diff(two, prepend=~two[:1]).astype(bool))
                if len(new):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (one[new].view(np.int64), two[new].view(np.int64), np.diff(new, append=len(one)),
                                               np.minimum.reduceat(doc, new))], ["print", "check", "count", "doc"])
    return run


def _pack(*numbers: np.ndarray) -> bytes:
    """Arrays of 32-bit numbers with all first bytes together, then all second ones: these compress well."""
    return np.stack(numbers).astype("<u4").view(np.uint8).reshape(len(numbers), -1, 4).transpose(0, 2, 1).tobytes()


def _unpack(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(count, 4, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[:, :, 0]


def _short(sizes: tuple[int, ...], part: int, marks: np.ndarray, split: int, held: int = 4_000_000):
    """Counts of fingerprints cut to ``split`` + 32 bits, packed into a list for each value of the first ``split`` bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def emit() -> pa.RecordBatch:
            short, counts = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            home = (short >> _U(32)).astype(np.int32)
            edges = np.flatnonzero(np.diff(home, prepend=-1, append=1 << 30))
            packed = [_pack(np.diff(short[a:b] & _U(2**32 - 1), prepend=_U(0)), np.minimum(counts[a:b], 2**31)) for a, b in zip(edges, edges[1:])]
            return pa.RecordBatch.from_arrays([pa.array(home[edges[:-1]]), pa.array(packed, pa.binary())], ["home", "packed"])

        for batch in slices(batches, "text", 4 << 20):
            prints = Prints(batch["text"], batch["seed"].to_numpy().view(_U), check=False)
            waiting += [prints.runs_of(size, part, marks).print >> _U(32 - split) for size in sizes]
            if sum(map(len, waiting)) > held:
                yield emit()
        if waiting:
            yield emit()
    return run


def _sum(least: int, split: int):
    """Fingerprints of one list that reach ``least`` in all tasks together, as far as their first bits tell."""
    def run(table: pa.Table) -> pa.Table:
        parts = [_unpack(x.as_py(), 2) for x in table["packed"]]
        short = np.concatenate([np.cumsum(p[0], dtype=_U) for p in parts])
        order = np.argsort(short)
        short, counts = short[order], np.concatenate([p[1] for p in parts])[order].astype(np.int64)
        new = np.flatnonzero(np.diff(short, prepend=~short[:1]))
        short = short[new][np.add.reduceat(counts, new) >= least]
        return pa.table({"print": (((_U(table["home"][0].as_py()) << _U(32)) | short) << _U(32 - split)).view(np.int64)})
    return run


def _marks(numbers: DataFrame, column: str, bits: int) -> np.ndarray:
    """A map of 2**bits bits with those of the numbers in ``column`` set. Others that share a bit only cost time."""
    rows = (numbers.select(F.shiftrightunsigned(column, 64 - bits).alias("at"))
            .groupBy(F.shiftrightunsigned("at", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(at & 63)))").alias("set")).toArrow())
    marks = np.zeros(1 << (bits - 6), np.int64)
    marks[rows["word"].to_numpy()] = rows["set"].to_numpy()
    return marks.view(_U)


def _holders(marks: np.ndarray):
    """The documents that phrases may be read from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_marked(batch["doc"].to_numpy().view(_U), marks)))
    return run


def _read(longest: int):
    """The wanted phrases of each document, as text. A phrase is taken only if both its fingerprints agree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = []
            for i, (lang, wanted) in enumerate(zip(batch["lang"].to_pylist(), batch["wanted"].to_pylist())):
                counts = {(x["print"], x["check"]): x["count"] for x in wanted}
                keys = np.array([k for k, _ in counts], np.int64).view(_U)
                prints = Prints(batch["text"].slice(i, 1), batch["seed"].slice(i, 1).to_numpy().view(_U))
                words = prints.words
                for size in range(longest + 1):
                    found = prints.runs(size)
                    for at in np.flatnonzero(np.isin(found.print, keys)):
                        count = counts.pop((int(found.print[at].view(np.int64)), int(found.check[at].view(np.int64))), None)
                        if count is not None:
                            a = found.first[at]
                            phrase = b" ".join(words.data[s:e].tobytes().lower() for s, e in
                                               zip(words.starts[a:a + size], words.ends[a:a + size]))
                            out.append((lang, phrase.decode(), size, count))
            columns = zip(*out) if out else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.int64()))],
                                             ["lang", "phrase", "size", "count"])
    return run


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, bits: int = 25, list_size: int = 1 << 21) -> DataFrame:
    """``lang``, ``phrase``, ``size`` in words and ``count`` of all phrases that occur ``least`` times in a language.

    Phrases have up to ``longest`` words and do not cross ``. , ; : ! ?`` or a line break. Words are what
    spaces and tabs separate, with A-Z as a-z. All occurrences count, overlapping ones too, and those in
    repeated rows. The empty phrase counts all words. A null text has no words, a null language is ``und``.

    A phrase can only be frequent if its parts are, so pairs are counted where both words are frequent, and
    longer phrases where all pairs are. What is frequent is sent to the tasks as a map of 2**``bits`` bits,
    however much there is; when it fills up, more phrases are counted, but none is lost. ``list_size`` is
    about how many fingerprints a task adds up at a time.
    """
    shared_dir(docs.sparkSession)
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.where("text <> ''").select(F.xxhash64("text", lang).alias("doc"), F.xxhash64(lang).alias("seed"), "text", lang.alias("lang"))

    def count(sizes: tuple[int, ...], part: int = 0, marks: np.ndarray | None = None, likely: np.ndarray | None = None) -> DataFrame:
        return (texts.select("doc", "seed", "text")
                .mapInArrow(_count(sizes, part, marks, likely), "print bigint, check bigint, count bigint, doc bigint")
                .groupBy("print", "check").agg(F.sum("count").alias("count"), F.min("doc").alias("doc"))
                .where(F.col("count") >= least).checkpoint())

    found = [count((0, 1))]
    words = found[0].agg(F.sum("count")).first()[0] or 0
    split = min((words // list_size).bit_length(), 30)
    for part, sizes in ((1, (2,)), (2, tuple(range(3, longest + 1)))):
        if sizes and longest > part:
            marks = _marks(found[-1], "print", bits)
            likely = (texts.select("seed", "text").mapInArrow(_short(sizes, part, marks, split), "home int, packed binary")
                      .groupBy("home").applyInArrow(_sum(least, split), "print bigint"))
            found.append(count(sizes, part, marks, _marks(likely, "print", bits)))
    found = reduce(DataFrame.unionByName, found)
    wanted = found.groupBy("doc").agg(F.collect_list(F.struct("print", "check", "count")).alias("wanted")).checkpoint()
    held = texts.mapInArrow(_holders(_marks(wanted, "doc", bits)), texts.schema)
    held = first_per_key(held.join(wanted.select("doc"), "doc", "left_semi"), ["doc"], ["doc"])
    return held.join(wanted, "doc").mapInArrow(_read(longest), "lang string, phrase string, size int, count bigint")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two words or more of each language by how much their words belong together.

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and ``r`` times; its score is
    1000 * a * n / (l * r), rounded down, at the cut where that is least, with ``n`` words in the language.
    A phrase that stands in a longer one as often as alone is left out. Ties go to the more frequent phrase,
    then to the first in the alphabet. See :func:`frequent_phrases` for words, nulls and repeated rows.
    """
    known = frequent_phrases(docs, least, longest).checkpoint()
    counts = known.select("lang", "phrase", "count")
    whole = known.where("size > 1").select("lang", "phrase", "size", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))
    longer = (whole.where("size > 2")
              .select("lang", "a", F.explode(F.expr("array(slice(words, 1, size - 1), slice(words, 2, size - 1))")).alias("part"))
              .groupBy("lang", F.array_join("part", " ").alias("phrase")).agg(F.max("a").alias("inside")))
    alone = whole.join(longer, ["lang", "phrase"], "left").where("inside IS NULL OR inside < a")
    cuts = (alone.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
            .select("lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("left"),
                    F.expr("array_join(slice(words, k + 1, size), ' ')").alias("right"))
            .join(counts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
            .join(counts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"])
            .join(known.where("size = 0").select("lang", F.col("count").alias("n")), "lang"))
    score = F.expr("(1000 * CAST(a AS DECIMAL(16, 0)) * CAST(n AS DECIMAL(16, 0))) div (CAST(l AS DECIMAL(16, 0)) * CAST(r AS DECIMAL(16, 0)))")
    best = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    best = best.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for within in (["lang", "share"], ["lang"]):  # most phrases of a large language go before it meets in one task
        rank = F.row_number().over(Window.partitionBy(*within).orderBy(F.desc("score"), F.desc("a"), "phrase"))
        best = best.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of all documents, by language."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
