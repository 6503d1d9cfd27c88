"""Near-duplicate classes against an exact comparison of all pairs."""

from collections import Counter

import numpy as np
import pyarrow as pa

from tidyload.llm.components import connected_components
from tidyload.llm.near_duplicates import document_classes, near_duplicates, overlaps, signatures, weighted_elements
from tidyload.llm.words import hash_words


def elements(words, n=5):
    return Counter(tuple(words[i:i + n]) for i in range(max(len(words) - n, 0) + 1)) if words else Counter()


def classes(docs, words_of, threshold=0.8):
    """Smallest id of each class, by comparing every pair of texts."""
    root = {i: i for i, _ in docs}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    sets = [(i, elements(words_of(t)), t) for i, t in docs]
    for k, (i, a, s) in enumerate(sets):
        for j, b, t in sets[:k]:
            both = sum((a & b).values())
            if s == t or both and both >= threshold * sum((a | b).values()):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i in root}


def test_query_equals_all_pairs(spark, data_dir, words_of):
    folder = f"{data_dir}/sf0.001"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    rows = document_classes(spark, folder).collect()
    assert {r.doc_id: r.class_id for r in rows} == classes(docs, words_of) and len(rows) == len(docs)
    assert all(r.kept == (r.doc_id == r.class_id) for r in rows)


def test_signatures_agree_with_weighted_similarity():
    rng = np.random.default_rng(2)
    base = [f"w{i}" for i in rng.integers(0, 60, 400)]
    other = base[:300] + [f"v{i}" for i in range(40)]
    words = hash_words(pa.array([" ".join(base), " ".join(other), "one", ""]))
    units, owner = weighted_elements(words, 1)
    found = signatures(units, owner, 4, 4000)
    a, b = Counter(base), Counter(other)
    want = sum((a & b).values()) / sum((a | b).values())
    assert abs((found[0] == found[1]).mean() - want) < 0.04
    assert len(set(found[2].tolist())) == 4000 and not found[3].any()


def test_odd_rows_and_scattered_copies(spark, words_of):
    words = [f"word{i}" for i in range(200)]
    # copies made up for the test: each differs from the original in another place, so they are less alike
    # among themselves than to it
    copies = [(i, " ".join(words[:k] + ["changed"] + words[k + 1:k + 99] + ["again"] + words[k + 100:]))
              for i, k in enumerate(range(5, 95, 3), 10)]
    docs = [*copies, (50, " ".join(words)), (51, " ".join(words).upper()), (52, " ".join(words[:100])), (60, ""), (61, ""),
            (62, "?"), (63, "two words"), (64, "Two, words!"), (65, "two"), (66, "x " * 40_000), (67, "x " * 39_000)]
    rows = [*docs, (50, docs[-11][1]), (70, None), (71, None), (None, "two words")]
    d = spark.createDataFrame([(*r, 1, "k") for r in rows], "doc_id long, text string, component int, key string")
    got = near_duplicates(d).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.class_id for r in got} == {**classes(docs, words_of), 70: 70, 71: 71, None: None}
    assert near_duplicates(d.limit(0)).count() == 0


def test_pairs_within_a_template(spark):
    # texts made up for the test: all share a template and are 0.77 alike; every two share a little more and are 0.82 alike
    template = " ".join(f"word{i}" for i in range(400))
    docs = [(i, " ".join([template, *(f"pair{i // 2}x{k}" for k in range(14)), *(f"own{i}x{k}" for k in range(46))]))
            for i in range(400)]
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), block=100).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i, _ in docs}


def test_overlaps():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 60, k)).astype(np.uint32) for k in (0, 5, 30, 40, 50)]
    left, right = np.array([0, 2, 3]), np.array([1, 4])
    want = [[len(np.intersect1d(sets[i], sets[j])) for j in right] for i in left]
    assert overlaps(sets, left, right, columns=7).tolist() == want


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    links = [*chain, *[(100, i) for i in range(101, 140)], (7, 7), (200, 150), (150, 160)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 140)}, 150: 150, 160: 150, 200: 150}
