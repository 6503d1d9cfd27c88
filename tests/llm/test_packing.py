"""Packing: every token exactly once, ids as the whole tokenizer gives them, hardly any padding."""

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tidyload.llm.packing import WINDOWS, Encoder, Piece, default_tokenizer, pack, pack_documents, packed_sequences


def check(rows, texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(docs) == set(texts)
    for doc, pieces in docs.items():
        ids = [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 2]
        at = 0
        for p in sorted(pieces, key=lambda p: p.start):
            assert p.start == at and p.length > 0 and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at:at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    padding = 0
    for pieces in sequences.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 4096
        padding += 0 if at & (at - 1) == 0 else 4096 - at
        assert len({(p.window, p.step_group) for p in pieces}) == 1
    return padding


def test_query_on_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert check(packed_sequences(spark, folder).collect(), texts) < 4096 * 2


def test_odd_texts(spark):
    texts = {1: None, 2: "", 3: "\n \t\x1c 　x y", 4: "Naïve ÉCOLE’s don't it's 12ab <|endoftext|>, \U0001f600!! Σοφός ΟΔΟΣ",
             5: "long words " * 30_000, 6: "éa J̌ İI ß ẞ", 7: "a" * 3000, 8: "!!?.. a.b,c word. word, Word! it's,", 9: "x"}
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, length int")
    check(pack_documents(docs, default_tokenizer(), buffer_tokens=5000).collect(), texts)
    assert pack_documents(docs.limit(0), default_tokenizer()).count() == 0


def test_packing_keeps_every_token():
    rng = random.Random(3)
    windows, total, waiting, seen = (8, 16, 32), 0, [], 0
    for call in range(200):
        new = [Piece(rng.randint(1, 90), call * 100 + i, 0) for i in range(rng.randint(0, 12))]
        total += sum(p.length for p in new)
        done, waiting = pack(waiting + new, windows, last=call == 199)
        assert all(sum(p.length for p in row) == w for w, row in done[:-1])
        seen += sum(p.length for _, row in done for p in row)
    assert seen == total and not waiting


def test_each_tier_fills_its_own_windows():
    for length, window in ((300, 512), (700, 1024), (1500, 2048), (3000, 4096)):
        done, waiting = pack([Piece(length, i, 0) for i in range(1000)], WINDOWS, last=False)
        assert {w for w, _ in done} <= {w for w in WINDOWS if w <= window}
        assert sum(w == window for w, _ in done) > len(done) / 2
        assert sum(p.length for p in waiting) < window


def test_encoder_forgets_within_its_bound():
    encoder = Encoder(Tokenizer.from_file(default_tokenizer()), most=2)
    first = encoder.encode("some words to keep")
    assert encoder.encode("some words to keep") == first


def test_other_tokenizer_keeps_its_own_rules(spark):
    """One that tells upper from lower case and counts white space."""
    path = default_tokenizer().replace("word_bpe_49k", "byte_bpe_50k")
    texts = {1: "Upper and  lower CASE\n\n words", 2: None, 3: " Don't"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(path)
    for r in pack_documents(docs, path, end_id=50256, windows=(64,)).collect():
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 50256]
        assert (r.doc_tokens, r.ids_crc32) == (len(ids), zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()))
