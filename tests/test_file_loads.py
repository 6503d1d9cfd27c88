"""The bulk file-by-file load against a one-file-at-a-time brute force, and restarts."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tidyload.datasets import FEED_SCHEMAS, ORDERS, STORED
from tidyload.plans import files, load
from tidyload.sources.tables import Warehouse

TS = "2021-07-01 10:00:00"


def _feed_rows(seed):
    """Small made-up order feed rows over eight files, with shared ids, repeats and bad rows."""
    rnd = random.Random(seed)
    rows = []
    ids = [f"id{i}" for i in range(12)]
    for f in range(8):
        path = f"landing/orders/2021/07/orders_2021070{f}_s00.csv"
        for r in range(1, rnd.randint(2, 6)):
            oid = rnd.choice(ids + [None]) if rnd.random() < 0.9 else "NULL"
            bad = rnd.random() < 0.2
            status = "x" * 21 if bad and rnd.random() < 0.5 else "delivered"
            purchase = None if bad and status == "delivered" else TS
            rows.append((path, r, None, oid, "c1", status, purchase, None, None, None, TS))
        if rnd.random() < 0.3:
            rows.append(rows[-1])
    return rows


def _brute_force(rows, stored):
    """Load files one at a time in path order (the definition of the job)."""
    stored = set(stored)
    out = {}
    for path in sorted({r[0] for r in rows}):
        mine = sorted([r for r in rows if r[0] == path], key=lambda r: r[1])
        first = {}
        for r in mine:
            oid = None if r[3] in ("NULL", "") else r[3]
            first.setdefault(oid, (r, oid))
        already = pending = violations = 0
        for r, oid in first.values():
            if oid is not None and oid in stored:
                already += 1
                continue
            pending += 1
            violations += sum([oid is None, r[6] is None]) + (len(r[5]) > 20)
        ok = violations == 0
        if ok:
            stored |= {oid for _, oid in first.values() if oid is not None}
        out[path] = (len(mine), already, pending if ok else 0, 0 if ok else violations,
                     "loaded" if ok else "rejected")
    return out, stored


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bulk_outcome_equals_sequential_load(spark, scratch, seed):
    rows = _feed_rows(seed)
    feed = spark.createDataFrame(rows, FEED_SCHEMAS["order_feed"].simpleString().replace("timestamp_ntz", "string")) \
        .withColumn("landed_at", F.lit("2021-07-02 00:00:00").cast("timestamp_ntz"))
    wh = Warehouse.create(spark, os.path.join(scratch, "wh"), STORED)
    seed_rows = spark.createDataFrame([("id3", "c1", "delivered")], "order_id string, customer_id string, "
                                      "order_status string").select(
        "*", *[F.lit(TS).cast("timestamp_ntz").alias(c) for c in ORDERS.column_names[3:]])
    load.seed_table(wh, "orders", seed_rows, ORDERS)
    state = os.path.join(scratch, "state")
    got = {r.source_file: tuple(r)[1:] for r in files.load_files_in_order(feed, wh, state)
           .collect()}
    want, stored = _brute_force(rows, {"id3"})
    assert got == want
    visible = files.stored_orders_view(wh, state)
    assert sorted(r.order_id for r in visible.collect()) == sorted(stored)

    # A second call with the same state resumes and changes nothing.
    again = {r.source_file: tuple(r)[1:] for r in files.load_files_in_order(feed, wh, state).collect()}
    assert again == want
    assert visible.count() == len(stored)


def test_stopped_load_resumes_to_the_same_result(spark, scratch):
    rows = _feed_rows(7)
    feed = spark.createDataFrame(rows, FEED_SCHEMAS["order_feed"].simpleString().replace("timestamp_ntz", "string")) \
        .withColumn("landed_at", F.lit("2021-07-02 00:00:00").cast("timestamp_ntz"))
    wh = Warehouse.create(spark, os.path.join(scratch, "wh"), STORED)
    state = os.path.join(scratch, "state")
    files.load_files_in_order(feed, wh, state, max_commits=2)
    partial = files.stored_orders_view(wh, state).count()
    files.load_files_in_order(feed, wh, state, max_commits=1)
    final = files.load_files_in_order(feed, wh, state)
    want, stored = _brute_force(rows, set())
    assert {r.source_file: tuple(r)[1:] for r in final.collect()} == want
    assert partial <= len(stored)
    assert sorted(r.order_id for r in files.stored_orders_view(wh, state).collect()) == sorted(stored)


def test_orders_alike_share_an_entry(spark):
    """However many orders two files share, the passes over the files see one entry per file and kind of order."""
    ids = spark.range(300).select(F.concat(F.lit("id"), "id").alias("order_id"), F.lit(0).alias("bad"))
    rows = ids.withColumn("source_file", F.lit("a")).unionByName(ids.withColumn("source_file", F.lit("b")))
    rows = rows.unionByName(spark.createDataFrame([(None, 1, "a"), (None, 1, "b")], "order_id string, bad int, source_file string"))
    entries = files._alike(rows, ids.select("order_id").limit(100))
    assert sorted((r.source_file, r.in_store, r.orders, r.bad) for r in entries.collect()) == [
        ("a", False, 1, 1), ("a", False, 200, 0), ("a", True, 100, 0), ("b", False, 1, 1), ("b", False, 200, 0), ("b", True, 100, 0)]


def test_load_stopped_between_plan_and_rows_starts_over(spark, scratch):
    rows = _feed_rows(5)
    feed = spark.createDataFrame(rows, FEED_SCHEMAS["order_feed"].simpleString().replace("timestamp_ntz", "string")) \
        .withColumn("landed_at", F.lit("2021-07-02 00:00:00").cast("timestamp_ntz"))
    wh = Warehouse.create(spark, os.path.join(scratch, "wh"), STORED)
    state = os.path.join(scratch, "state")
    cut_short = spark.createDataFrame([(rows[0][0], 1, 0, 1, 0, "loaded")], files.FILE_STATS_SCHEMA)
    cut_short.write.parquet(f"{state}/plan")
    assert files.stored_orders_view(wh, state).count() == 0
    want, stored = _brute_force(rows, set())
    assert {r.source_file: tuple(r)[1:] for r in files.load_files_in_order(feed, wh, state).collect()} == want
    assert sorted(r.order_id for r in files.stored_orders_view(wh, state).collect()) == sorted(stored)
