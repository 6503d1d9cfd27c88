"""Collocations against a brute-force version that counts all phrases as text."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tidyload.llm.phrases import collocations, document_phrases, frequent_phrases

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def counted(rows, longest=5):
    """Occurrences of each phrase, as a tuple of words, per language."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            for size in range(longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - max(size, 1) + 1))
    return counts


def expected(rows, least, longest=5, top=2000):
    out = []
    for lang, counts in counted(rows, longest).items():
        n, found = counts[()], []
        inside = Counter()
        for p, a in counts.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(inside[p[i:i + size]], a)
        for p, a in counts.items():
            if len(p) > 1 and a >= least and inside[p] < a:
                score, k = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return out


def sample_rows():
    """Made-up texts of few words with all kinds of gaps between them."""
    rng = random.Random(5)
    words = ["a", "b", "New", "york", "Äpfel", "äpfel", " x", "c", "d-e", "it's", "🙂"]
    rows = [("".join(rng.choice(words) + rng.choice((" ", " ", " ", "  ", "\t", ". ", "\n", ",")) for _ in range(rng.randrange(60))),
             rng.choice(("en", "en", "de", None, "und"))) for _ in range(200)]
    rows += [("New York is a a a a a a city", "en")] * 40
    return rows + [(None, "en"), ("", "de"), (" \t\n.", "fr"), ("word " * 30_000, "es"), ("rare phrase", "it")]


@pytest.mark.parametrize("bits, list_size", [(6, 1 << 21), (25, 100)])
def test_counts(spark, bits, list_size):
    rows = sample_rows()
    docs = spark.createDataFrame([(t, i, "x", i) for t, i in rows], "text string, lang string, doc string, seed string").repartition(4)
    found = {(r.lang, r.phrase, r.size): r["count"] for r in frequent_phrases(docs, 20, 4, bits, list_size).collect()}
    assert found == {(lang, " ".join(p), len(p)): n for lang, c in counted(rows, 4).items() for p, n in c.items() if n >= 20}


@pytest.mark.parametrize("top", (7, 2000))
def test_collocations(spark, top):
    rows = sample_rows()
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, collocations(docs, 10, top=top).collect())) == sorted(expected(rows, 10, top=top))
    assert collocations(docs.limit(0)).count() == 0


def test_whole_table(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang").collect()]
    assert sorted(map(tuple, document_phrases(spark, folder).collect())) == sorted(expected(rows, 100))
