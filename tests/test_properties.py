"""Property tests: dedup is idempotent and independent of partitioning; filters split input exactly."""

from collections import Counter

from hypothesis import given, settings, strategies as st

from tidyload.operators import first_per_key, keep_referenced, orphans

rows_st = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 5)), min_size=0, max_size=25)


@settings(max_examples=8, deadline=None)
@given(rows=rows_st, parts=st.integers(1, 5))
def test_dedup_idempotent_and_partition_independent(spark, rows, parts):
    data = [(k, f"f{o % 2}", i, o) for i, (k, o) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, source_file string, source_row int, v int")
    once = first_per_key(df, ["k"], ["source_file", "source_row"])
    twice = first_per_key(once, ["k"], ["source_file", "source_row"])
    spread = first_per_key(df.repartition(parts), ["k"], ["source_file", "source_row"])
    a, b, c = (sorted(map(tuple, x.collect()), key=str) for x in (once, twice, spread))
    assert a == b == c
    expected = {}
    for r in sorted(data, key=lambda r: (r[1], r[2])):
        expected.setdefault(r[0], r)
    assert sorted(expected.values(), key=str) == a


@settings(max_examples=8, deadline=None)
@given(child=rows_st, parent=st.lists(st.sampled_from(["a", "b", "x"]), max_size=6))
def test_semi_and_anti_split_exactly(spark, child, parent):
    c = spark.createDataFrame(child, "order_id string, n int")
    p = spark.createDataFrame([(x,) for x in parent], "order_id string")
    kept = Counter(map(tuple, keep_referenced(c, p, ["order_id"]).collect()))
    lost = Counter(map(tuple, orphans(c, p, ["order_id"]).select("order_id", "n").collect()))
    assert kept + lost == Counter(map(tuple, c.collect()))
    assert all(k[0] in parent for k in kept) and all(k[0] is None or k[0] not in parent for k in lost)
