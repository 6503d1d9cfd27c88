"""Shards fit their limit, split only where needed, and hold every document once."""

from collections import defaultdict

from tidyload.llm.shards import assign_shards, document_shards


def check(rows, limit):
    sizes, members = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.shard] += r.n_bytes
        members[r.shard] += 1
    for shard, size in sizes.items():
        assert size <= limit or members[shard] == 1
        assert not any(other != shard and other.startswith(shard) for other in sizes)
        if shard:  # the bucket it was split from was too large
            assert sum(s for other, s in sizes.items() if other.startswith(shard[:-1])) > limit
    assert all(r.shard_bytes == sizes[r.shard] for r in rows)
    return sizes


def test_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    rows = assign_shards(docs, 20_000).collect()
    assert sorted((r.doc_id, r.n_bytes) for r in rows) == sorted((r.doc_id, len((r.text or "").encode())) for r in docs.collect())
    assert len(check(rows, 20_000)) > 10
    assert {r.shard for r in document_shards(spark, f"{data_dir}/sf0.001").collect()} == {""}


def test_odd_rows(spark):
    rows = [(None, "é" * 10)] * 50 + [(7, "same row " * 3)] * 60 + [(8, None), (9, ""), (10, "long " * 1000)]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, shard string")
    got = assign_shards(docs, 100).collect()
    assert len(got) == len(rows)
    check(got, 100)
    assert assign_shards(docs.limit(0), 100).count() == 0
