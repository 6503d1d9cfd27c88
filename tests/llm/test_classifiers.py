"""Held-out accuracy of the quality and toxicity scores, and odd rows."""

import numpy as np

from tidyload.llm import toxicity
from tidyload.llm.quality import document_quality, score_quality
from tidyload.llm.toxicity import document_toxicity, drop_toxic, score_toxicity


def area(scores, labels):
    """Chance that a random positive scores above a random negative."""
    a, b = np.array(scores)[np.array(labels) == 1], np.array(scores)[np.array(labels) == 0]
    return ((a[:, None] > b).mean() + (a[:, None] == b).mean() / 2) if len(a) and len(b) else 1.0


def held_out(spark, folder, query, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = query(spark, folder).join(labels, "doc_id").where("held_out").select("score", "predicted", label).collect()
    return area([r[0] for r in rows], [r[2] for r in rows]), np.mean([r[1] == r[2] for r in rows])


def test_held_out_quality(spark, data_dir):
    auc, accuracy = held_out(spark, f"{data_dir}/sf0.1", document_quality, "quality")
    assert auc > 0.97 and accuracy > 0.95


def test_held_out_toxicity(spark, data_dir):
    auc, accuracy = held_out(spark, f"{data_dir}/sf0.1", document_toxicity, "toxic")
    assert auc > 0.9 and accuracy > 0.93


def test_worst_passage_looks_up_each_word_once(monkeypatch):
    table, seen, subwords = np.random.default_rng(1).normal(size=1 << 17), [], toxicity.subwords
    texts = ["One two, three. " * 500, "\u0130 two", "two two two three", "", None, "?!", "end", "of a text " + "one " * 20, "\u65e5\u672c three"]

    def mean(word):
        return table[subwords(word)[0]].mean()

    expected = []
    for text in texts:
        words = toxicity._WORD.findall((text or "").lower())
        parts = [words[i:i + 8] for i in range(0, len(words), 8)]
        expected.append(max((sum(mean(w) for i, w in enumerate(p) if not i or w != p[i - 1]) / 8 + 0.5 for p in parts), default=-np.inf))
    monkeypatch.setattr(toxicity, "subwords", lambda text: seen.extend(text.split()) or subwords(text))
    assert np.allclose(toxicity.worst_passage(texts, table, 0.5), expected)
    assert len(seen) == len(set(seen)) == 9


def test_odd_rows(spark):
    # insults and junk made up for the test
    texts = {i: f"a plain text about number {i} and some more words" + " you utter blockhead" * (i % 2) for i in range(200)}
    texts |= {500: None, 501: "", 502: "\n?!", 503: "word " * 60_000, 504: "such blockheads!", 505: "\U0001f600 ünïcode İ"}
    docs = spark.createDataFrame([(k, v, 0.5) for k, v in texts.items()] + [(None, "no id", 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(200)] + [(7, None, None)], "doc_id long, quality int, toxic int")
    toxic = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert len(toxic) == len(texts) + 1 and all(0 <= s <= 1 for s in toxic.values())
    assert toxic[504] > 0.7 and max(toxic[i] for i in (500, 501, 502, 503, None)) < 0.7
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, s in toxic.items() if s < 0.7}
    quality = {r.doc_id: r.score for r in score_quality(docs, labels).collect()}
    assert len(quality) == len(texts) + 1 and all(0 <= s <= 1 for s in quality.values()) and quality[501] == quality[500]
    for score in (score_quality, score_toxicity):
        assert {r.score for r in score(docs, labels.limit(0)).collect()} <= {0.0, 0.5}
        assert score(docs.limit(0), labels).count() == 0
