"""Repeated lines against a brute-force version, with all lines looked up in the tasks and in the shards."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tidyload.llm.perfect_hash import PerfectHash
from tidyload.llm.repeated_lines import document_lines, drop_repeated_lines

SPACE = " \t\n\v\f\r"
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def expected(rows, shortest=40, documents=5):
    holders = defaultdict(list)
    for i, (doc, text) in enumerate(rows):
        for key in {line.strip(SPACE).translate(LOWER) for line in (text or "").split("\n")}:
            holders[key].append(-1 if doc is None else doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key := line.strip(SPACE).translate(LOWER)) < shortest
                or len(holders[key]) < documents or max(holders[key]) == (-1 if doc is None else doc)]
        out.append((doc, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def sample_rows():
    """Made-up texts from few lines, so that many repeat; ends, case and length at the limit vary."""
    rng = random.Random(3)
    pool = [f"Line number {i} of the common pool with ÄÖ and more words"[:rng.choice((39, 40, 55))] for i in range(40)]
    rows = []
    for doc in range(300):
        lines = [rng.choice(pool) if rng.random() < 0.5 else f"a line that only document {doc} holds, nobody else {i}"
                 for i in range(rng.randrange(6))]
        rows.append((doc, "\n".join(rng.choice(("", " ", "\t")) + (x.upper().replace("ß", "SS") if rng.random() < 0.2 else x)
                                    + rng.choice(("", "\r", "  ")) for x in lines)))
    hot = "This very common line stands in every third of all documents."
    rows = [(d, t + "\n" + hot + "\n" + hot if d % 3 == 0 else t) for d, t in rows]
    return rows + [(None, hot), (None, None), (7, None), (299, hot), (8, ""), (1000, "x" * 100_000 + "\n\n"), rows[5], rows[5]]


@pytest.mark.parametrize("options", [{}, {"shard_lines": 8}, {"shard_lines": 8, "carried": 0}])
def test_against_brute_force(spark, options):
    rows = sample_rows()
    docs = spark.createDataFrame([(t, d, 0, "x") for d, t in rows], "text string, doc_id long, n_lines int, copy string")
    found = [tuple(r) for r in drop_repeated_lines(docs.repartition(5), **options).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, expected(rows)))


def test_other_ids_and_empty_table(spark):
    line = "a line that is long enough to be compared with others"
    docs = spark.createDataFrame([(f"d{i}", line) for i in range(6)], "doc_id string, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == {f"d{i}": line if i == 5 else "" for i in range(6)}
    for carried in (0, 10):
        assert drop_repeated_lines(docs.limit(0), carried=carried).count() == 0


def test_whole_table(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    found = {r.doc_id: (r.n_lines, r.n_dropped) for r in document_lines(spark, folder).collect()}
    assert found == {d: (n, gone) for d, _, n, gone in expected(rows)}


def test_perfect_hash():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 2**64, (2, 20_000), dtype=np.uint64)
    a[:100] = a[0]
    numbers = PerfectHash.build(a, b)
    assert sorted(numbers.find(a, b)) == list(range(len(a)))
    assert len(numbers.bits) * 8 < 5 * len(a)
    assert (PerfectHash.build(a[:0], b[:0]).find(a, b) == -1).all()
