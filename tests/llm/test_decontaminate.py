"""Benchmark passages against a brute-force search of every window in every document."""

import hashlib

import numpy as np

from tidyload.llm.decontaminate import benchmark_contamination, find_passages, remove_passages
from tidyload.llm.fm_index import FmIndex


def brute(docs, items, words_of, window=10):
    out = {}
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, phrase in items:
            w = words_of(phrase)
            n = min(window, len(w))
            windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(str(item))
        out[doc] = (len(words), len(hit), len(found),
                    hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    return out


def test_index_finds_all_occurrences():
    rng = np.random.default_rng(1)
    text = rng.integers(0, 5, 3000)
    phrases = rng.integers(1, 7, (200, 4))
    lengths = rng.integers(1, 5, 200)
    phrase, at = FmIndex(text).search(phrases, lengths)
    want = {(i, j) for i, (p, n) in enumerate(zip(phrases, lengths)) for j in range(len(text) - n + 1)
            if (text[j:j + n] == p[:n]).all()}
    assert set(zip(phrase.tolist(), at.tolist())) == want and len(phrase) == len(want)


def test_query_equals_brute_force(spark, data_dir, words_of):
    folder = f"{data_dir}/sf0.001"
    got = {r.doc_id: tuple(r)[1:6] for r in benchmark_contamination(spark, folder).collect()}
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert got == brute(docs, items, words_of)
    assert any(x[4] for x in got.values())


def test_odd_rows_and_blocks(spark, words_of):
    item = "one two three four five six seven eight nine ten eleven Été"
    items = [(1, item), (1, item), (2, "short Phrase"), (3, None), (4, "?!"), (5, "eleven"), (None, "nobody knows")]
    docs = [(1, None), (2, ""), (3, "x " * 5000 + item.upper().replace("É", "é")), (4, f"{item}. {item}"),
            (4, f"{item}. {item}"), (5, "a short phrase, short-phrase and eleven"), (6, "ten eleven"), (None, "short phrase"),
            (7, "nobody knows"), (8, "short"), (9, "phrase")]
    d = spark.createDataFrame([(*r, "extra") for r in docs], "doc_id long, text string, items string")
    b = spark.createDataFrame(items, "item_id long, text string")
    want = brute(docs, items, words_of)
    for block_bytes in (1 << 20, 20):
        got = {r.doc_id: (r.n_words, sum(s["last"] - s["first"] + 1 for s in r.spans))
               for r in find_passages(d, b, block_bytes=block_bytes).collect()}
        assert got == {k: v[:2] for k, v in want.items()}
        left = remove_passages(d, b, block_bytes=block_bytes)
        assert left.columns == d.columns
        kept = {r.doc_id: r.text for r in left.collect()}
        assert kept[5] == "a  and " and kept[6] == "ten " and kept[1] is None and kept[2] == ""
        assert set(kept) == {1, 2, 3, 5, 6, 8, 9}
    assert find_passages(d.limit(0), b).count() == 0
    assert find_passages(d, b.limit(0)).where("size(spans) > 0").count() == 0
