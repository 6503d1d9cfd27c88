"""Streaming ingestion against a brute-force reading of the same landed rows, across restarts."""

import os
from pathlib import Path

from pyspark.sql import functions as F

from tidyload.datasets import FEED_SCHEMAS, ORDERS, PAYMENTS, STORED
from tidyload.plans import load
from tidyload.sources.tables import Warehouse
from tidyload.streaming import daily, ingest

TS = "2021-07-01 10:00:00"


def _orders(spark, rows):
    schema = FEED_SCHEMAS["order_feed"].simpleString().replace("landed_at:timestamp_ntz", "landed_at:string")
    return spark.createDataFrame(rows, schema).withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))


def _payments(spark, rows):
    schema = FEED_SCHEMAS["payment_feed"].simpleString().replace("landed_at:timestamp_ntz", "landed_at:string")
    return spark.createDataFrame(rows, schema).withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))


def test_stream_appends_each_first_row_once_and_holds_payments(spark, scratch):
    # Made-up landed rows in two waves. Wave 1: a payment for o2 lands before o2 itself.
    w1_orders = [
        ("f/orders_01.csv", 1, "2021-07-01 23:00:00", "o1", "c1", "delivered", TS, None, None, None, TS),
        ("f/orders_01.csv", 2, "2021-07-01 23:00:00", "o1", "c1", "shipped", TS, None, None, None, TS),
        ("f/orders_01.csv", 3, "2021-07-01 23:00:00", "s1", "c1", "delivered", TS, None, None, None, TS),
        ("f/orders_01.csv", 4, "2021-07-01 23:00:00", "NULL", "c1", "delivered", TS, None, None, None, TS),
        ("f/orders_01.csv", 5, "2021-07-01 23:00:00", "o3", "c1", "delivered", "junk", None, None, None, TS),
    ]
    w1_pay = [
        ("f/payments_01.csv", 1, "2021-07-01 22:00:00", "o1", "1", "credit_card", "1", "10.00"),
        ("f/payments_01.csv", 2, "2021-07-01 22:00:00", "o2", "1", "voucher", "1", "5.00"),
        ("f/payments_01.csv", 3, "2021-07-01 22:00:00", "o9", "1", "voucher", "1", "5.00"),
    ]
    w2_orders = [
        ("f/orders_02.csv", 1, "2021-07-02 23:00:00", "o2", "c2", "delivered", TS, None, None, None, TS),
        ("f/orders_02.csv", 2, "2021-07-02 23:00:00", "o1", "c9", "canceled", TS, None, None, None, TS),
        ("f/orders_02.csv", 3, "2021-07-02 23:00:00", "o3", "c1", "delivered", TS, None, None, None, TS),
    ]
    w2_pay = [
        ("f/payments_02.csv", 1, "2021-07-02 22:00:00", "o1", "1.0", "boleto", "1", "99.00"),
        ("f/payments_02.csv", 2, "2021-07-02 22:00:00", "o1", "2", "x" * 21, "1", "1.00"),
    ]
    wh = Warehouse.create(spark, os.path.join(scratch, "wh"), STORED)
    store = spark.createDataFrame([("s1", "c1", "delivered")], "order_id string, customer_id string, "
                                  "order_status string").select(
        "*", *[F.lit(TS).cast("timestamp_ntz").alias(c) for c in ORDERS.column_names[3:]])
    load.seed_table(wh, "orders", store, ORDERS)
    landing = os.path.join(scratch, "landing")
    for i, (o, p) in enumerate([(w1_orders, w1_pay), (w2_orders, w2_pay)]):
        _orders(spark, o).write.parquet(f"{landing}/orders/w{i}")
        _payments(spark, p).write.parquet(f"{landing}/payments/w{i}")
        ingest.ingest_stream(spark, {"orders": f"{landing}/orders/*", "payments": f"{landing}/payments/*"}, wh,
                             os.path.join(scratch, "checkpoint"), [ingest.PAYMENT_FEED])
        if i == 0:
            counts = {r.order_status: r.status_count for r in ingest.latest_status_counts(wh).collect()}
            assert counts == {"delivered": 1 + 1}

    orders = {r.order_id: r.order_status for r in ingest.appended(wh, "orders", ORDERS).collect()}
    # o1: the first row wins; s1 was stored already; o3's first row failed, so its later row is dropped.
    assert orders == {"o1": "delivered", "o2": "delivered"}
    quarantined = {(r.order_id, r.reason) for r in spark.read.parquet(wh.path("orders_quarantine")).collect()}
    assert quarantined == {("s1", "already_stored"), (None, "missing_required"), ("o3", "missing_required")}
    pays = sorted((r.order_id, r.payment_sequential, r.payment_type)
                  for r in ingest.appended(wh, "payments", PAYMENTS).collect())
    # o2's payment waited for its order; o9 never arrives; o1's second copy of key 1 is dropped.
    assert pays == [("o1", 1, "credit_card"), ("o2", 1, "voucher")]
    counts = {r.order_status: r.status_count for r in ingest.latest_status_counts(wh).collect()}
    assert counts == {"delivered": 3}

    # Running again with nothing new landed changes nothing.
    ingest.ingest_stream(spark, {"orders": f"{landing}/orders/*", "payments": f"{landing}/payments/*"}, wh,
                         os.path.join(scratch, "checkpoint"), [ingest.PAYMENT_FEED])
    assert ingest.appended(wh, "orders", ORDERS).count() == 2
    assert ingest.appended(wh, "payments", PAYMENTS).count() == 2


def test_far_dates_pass_and_a_replayed_batch_adds_nothing(spark, scratch):
    # Made-up orders; pandas could not hold the promised date of the first.
    far, at = "9999-12-31 00:00:00", "2021-07-01 23:00:00"
    first = [("f/a.csv", 1, at, "o1", "c", "delivered", TS, None, None, None, far)]
    second = [("f/b.csv", 1, at, "o1", "c", "shipped", TS, None, None, None, TS),
              ("f/b.csv", 3, at, "o2", "c", "shipped", TS, None, None, None, TS),
              ("f/b.csv", 2, at, "o2", "c", "created", TS, None, None, None, TS)]
    wh = Warehouse.create(spark, f"{scratch}/wh", STORED)
    for i, batch in enumerate([first, second]):
        _orders(spark, batch).write.parquet(f"{scratch}/landing/w{i}")
        ingest.ingest_stream(spark, {"orders": f"{scratch}/landing/*"}, wh, f"{scratch}/cp")
    # Without its commit record, the last micro-batch counts as unfinished and runs again.
    last = max(Path(scratch, "cp", "commits").glob("[0-9]*"), key=lambda f: int(f.name))
    last.unlink()
    Path(last.parent, f".{last.name}.crc").unlink(missing_ok=True)
    ingest.ingest_stream(spark, {"orders": f"{scratch}/landing/*"}, wh, f"{scratch}/cp")
    rows = {(r.order_id, r.order_status, r.order_estimated_delivery_date.year)
            for r in ingest.appended(wh, "orders", ORDERS).collect()}
    assert rows == {("o1", "delivered", 9999), ("o2", "created", 2021)}
    assert ingest.appended(wh, "orders", ORDERS).count() == 2
    assert {tuple(r) for r in ingest.latest_status_counts(wh).collect()} == {("delivered", 1), ("created", 1)}


def test_no_valid_order_gives_an_empty_result(spark, scratch):
    wh = Warehouse.create(spark, f"{scratch}/wh", STORED)
    _orders(spark, [("f/a.csv", 1, "2021-07-01 23:00:00", None, "c", "delivered", TS, None, None, None, TS)]
            ).write.parquet(f"{scratch}/landing/w0")
    ingest.ingest_stream(spark, {"orders": f"{scratch}/landing/*"}, wh, f"{scratch}/cp")
    assert ingest.appended(wh, "orders", ORDERS).collect() == []


def test_daily_counts_close_days_after_the_allowance(spark, scratch):
    rows = [
        ("f/a.csv", 1, "2021-07-01 23:00:00", "o1", "c", "delivered", "2021-07-01 10:00:00", None, None, None, TS),
        ("f/a.csv", 2, "2021-07-01 23:00:00", "o2", "c", "delivered", "2021-07-01 11:00:00", None, None, None, TS),
        ("f/a.csv", 3, "2021-07-01 23:00:00", "o2", "c", "shipped", "2021-07-01 11:00:00", None, None, None, TS),
        ("f/b.csv", 1, "2021-07-09 23:00:00", "o3", "c", "delivered", "2021-07-09 10:00:00", None, None, None, TS),
    ]
    late = [("f/c.csv", 1, "2021-07-10 23:00:00", "o4", "c", "delivered", "2021-07-01 12:00:00", None, None,
             None, TS)]
    landing = os.path.join(scratch, "landing")
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    for i, batch in enumerate([rows, late]):
        _orders(spark, batch).write.parquet(f"{landing}/w{i}")
        daily.run_daily_order_counts(ingest.read_landed(spark, f"{landing}/*", "order_feed"), out, cp, "1 day")
    got = {str(r.purchase_day): r.order_count for r in spark.read.parquet(out).collect()}
    # 2021-07-01 closed once 2021-07-09 was seen; the late o4 row for it is dropped.
    assert got == {"2021-07-01": 2}
