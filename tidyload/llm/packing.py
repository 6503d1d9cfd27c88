"""Pack tokenized documents into fixed-size training sequences of several lengths.

Documents are routed by length to tiers of context sizes. Each tier is packed best-fit by length,
gaps in long windows are filled from shorter tiers, and finished sequences are dealt to step groups
of about equal attention cost. A task packs the documents it has tokenized, a bounded buffer at a
time, so nothing is shuffled.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tidyload.llm.words import slices

WINDOWS = (512, 1024, 2048, 4096)  # context sizes of the tiers
_WORD = 4  # bytes of an id
_SCHEMA = ("start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
           "window bigint, step_group bigint")
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")
#: How a tokenizer must prepare text so that each word can be encoded by itself.
_NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
_SPLITTER = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
     "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}


class Encoder(dict):
    """Little-endian 32-bit ids of a stretch of text without white space, kept for the next time.

    Letters and one closing sign, by far the most usual case, go straight to the merge rules; all
    else goes through the whole tokenizer. So does every text if the tokenizer prepares text in another way.
    """

    def __init__(self, tokenizer: Tokenizer, most: int = 1_000_000):
        super().__init__()
        self._tokenizer, self._most = tokenizer, most
        self._by_word = (_settings(tokenizer.normalizer), _settings(tokenizer.pre_tokenizer), tokenizer.post_processor) \
            == (_NORMALIZER, _SPLITTER, None)
        self._parts: dict[str, bytes] = {}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        # the merge rules are written in one printable character per byte
        self._letters = {**{b: chr(b) for b in printable}, **{b: chr(256 + i) for i, b in enumerate(others)}}

    def encode(self, text: str) -> bytes:
        """Ids of a whole text. Where white space never joins two stretches, each is encoded by itself."""
        if not self._by_word:
            return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) > self._most:
            self.clear()
            self._parts.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain:
            ids = self._part(plain[1].lower()) + (self._part(plain[2]) if plain[2] else b"")
        else:
            ids = _packed(self._tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        ids = self._parts.get(part)
        if ids is None:
            text = "".join(self._letters[b] for b in unicodedata.normalize("NFC", part).encode())
            ids = self._parts[part] = _packed([t.id for t in self._tokenizer.model.tokenize(text)])
        return ids


@lru_cache(1)
def _tokenizer(path: str) -> Tokenizer:
    """One for all tasks of a Python worker. The words that a task has learned go with the task."""
    return Tokenizer.from_file(path)


def _settings(part: object) -> dict | None:
    return None if part is None else json.loads(part.__getstate__())


def _packed(ids: list[int]) -> bytes:
    return b"".join(i.to_bytes(_WORD, "little") for i in ids)


class Piece(NamedTuple):
    length: int
    doc: int  # number of the document in the task's buffer
    start: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return Piece(length, self.doc, self.start), Piece(self.length - length, self.doc, self.start + length)


def pack(pieces: list[Piece], windows: tuple[int, ...], last: bool) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Sequences as (window, pieces), and the pieces left for the next call (none if ``last``).

    A document that fills no gap in a longer window goes to a window of its own tier. Every sequence
    fills its window, save one at the very end.
    """
    tiers: list[list[Piece]] = [[] for _ in windows]
    done: list[tuple[int, list[Piece]]] = []
    for piece in pieces:
        while piece.length >= windows[-1]:
            full, piece = piece.cut(windows[-1])
            done.append((windows[-1], [full]))
        if piece.length:
            insort(tiers[bisect_right(windows, piece.length - 1)], piece)
    left: list[Piece] = []
    for own, window in reversed([*zip(tiers, windows)]):
        while own:  # the longest first, then what fits best from its own tier down
            row = [own.pop()]
            gap = window - row[0].length
            for tier in reversed(tiers):
                while gap and (at := bisect_right(tier, (gap + 1,))):
                    row.append(tier.pop(at - 1))
                    gap -= row[-1].length
            if gap and (donor := next((t for t in tiers if t), None)):
                filler, rest = donor.pop().cut(gap)
                insort(tiers[bisect_right(windows, rest.length - 1)], rest)
                row.append(filler)
                gap = 0
            if gap:  # nothing else is left in any tier
                left = row
            else:
                done.append((window, row))
    if not last:
        return done, left
    pieces = left
    for window in reversed(windows):  # the very last tokens fill ever shorter windows, cut at the seams
        while sum(p.length for p in pieces) >= window:
            row, gap = [], window
            while gap:
                piece = pieces.pop()
                if piece.length > gap:
                    piece, rest = piece.cut(gap)
                    pieces.append(rest)
                row.append(piece)
                gap -= piece.length
            done.append((window, row))
    if pieces:
        done.append((windows[0], pieces))
    return done, []


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, windows: tuple[int, ...] = WINDOWS,
                   buffer_tokens: int = 2_000_000, group: int = 8) -> DataFrame:
    """One row per piece of a document: where it starts there and where it stands in a sequence.

    Columns: ``doc_id``, ``start`` and ``length`` in tokens, ``ids_crc32`` of the piece's ids,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in it, the sequence's ``window`` and its
    ``step_group``. ``end_id`` closes every document; a null or empty text is that id alone.
    Repeated rows are packed each for itself. Only the last sequence of a task can stay short of its
    window. ``buffer_tokens`` bounds what a task holds besides its longest document, and ``group``
    sequences of one window make a step group. ``tokenizer_path`` must be readable on every executor; any
    file of the tokenizers library will do.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder(_tokenizer(tokenizer_path)), _packed([end_id])
        base = TaskContext.get().partitionId() << 33
        ids: dict[int, tuple[object, bytes]] = {}
        waiting: list[Piece] = []
        number = sequence = held = 0

        def emit(last: bool) -> pa.RecordBatch:
            nonlocal waiting, sequence, held, ids
            done, waiting = pack(waiting, windows, last)
            rows = []
            for step, (window, row) in _grouped(done, group):
                offset = 0
                for length, doc, start in row:
                    name, text = ids[doc]
                    crc = zlib.crc32(memoryview(text)[start * _WORD:(start + length) * _WORD])
                    rows.append((name, start, length, crc, len(text) // _WORD, base + sequence, offset, window,
                                 base + first + step))
                    offset += length
                sequence += 1
            ids = {p.doc: ids[p.doc] for p in waiting}
            held = sum(len(text) // _WORD for _, text in ids.values())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows
                                              else [pa.array([], t) for t in types], names)

        names = ["doc_id", *(c.split()[0] for c in _SCHEMA.split(", "))]
        types = [id_type, *[pa.int64()] * 8]
        first = 0
        for batch in slices(batches, "text"):
            for name, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids[number] = name, (encoder.encode(text) if text else b"") + end
                length = len(ids[number][1]) // _WORD
                waiting.append(Piece(length, number, 0))
                number, held = number + 1, held + length
                if held >= buffer_tokens:
                    first = sequence
                    yield emit(False)
        first = sequence
        if waiting:
            yield emit(True)

    kind = docs.schema["doc_id"].dataType.simpleString()
    id_type = {"string": pa.string(), "int": pa.int32()}.get(kind, pa.int64())
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {_SCHEMA}")


def _grouped(done: list[tuple[int, list[Piece]]], group: int) -> Iterator[tuple[int, tuple[int, list[Piece]]]]:
    """Deal the sequences of each window to step groups, costliest first and back and forth.

    Attention costs the square of a piece, so every group gets its share of long documents.
    """
    number = 0
    for window in sorted({w for w, _ in done}):
        rows = sorted((r for w, r in done if w == window), key=lambda r: -sum(p.length**2 for p in r))
        groups = -(-len(rows) // group)
        for i, row in enumerate(rows):
            turn, at = divmod(i, groups)
            yield number + (at if turn % 2 == 0 else groups - 1 - at), (window, row)
        number += groups


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer())


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
