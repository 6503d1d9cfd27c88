"""End-to-end results on small hand-written CSV files (made up for the tests)."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidyload.datasets import STORED
from tidyload.operators import duplicate_count, orphans
from tidyload.plans import clean, load, reports
from tidyload.sources.csv import read_csv
from tidyload.sources.tables import LoadRejected, Warehouse

ORDERS_CSV = """order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date
o1,c1,delivered,2018-01-01 10:00:00,2018-01-01 11:00:00,2018-01-02 09:00:00,2018-01-05 15:30:00,2018-01-10 00:00:00
o2,c2,shipped,2018-01-02 08:00:00,not-a-date,2018-01-03 09:00:00,,2018-01-12 00:00:00
o1,c9,canceled,2018-02-01 10:00:00,NULL,,,2018-02-10 00:00:00
007,c3,delivered,2018-01-03 12:00:00,2018-02-30 00:00:00,null,NaN,2018-01-15 00:00:00
"""

PAYMENTS_CSV = """order_id,payment_sequential,payment_type,payment_installments,payment_value
o1,1,credit_card,3,100.50
o1,2,voucher,,20.00
o1,1,transfer,1,999.99
o2,,credit_card,1,
o2,0,voucher,1,5.00
007,1,transfer,2.0,10.126
o9,1,credit_card,1,50.00
,1,voucher,1,1.00
"""

REVIEWS_CSV = '''review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp
r1,o1,5,Ótimo,"line 1
line 2, ""ok""",2018-01-06,2018-01-07 10:00:00
r2,o9,4,,,2018-01-07,2018-01-08 10:00:00
r2,o2,1,,,2018-01-08,2018-01-09 10:00:00
r3,o2,,N/A,NULL,2018-01-09,junk
r4,007,5,,,2018-01-10,
r1,007,2,,,2018-01-11,
,o8,3,,,2018-01-12,
,o1,3,,,2018-01-13,
'''


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


@pytest.fixture
def feeds(spark, scratch):
    return {
        "orders": read_csv(spark, _write(scratch, "orders.csv", ORDERS_CSV), multiline=False),
        "payments": read_csv(spark, _write(scratch, "payments.csv", PAYMENTS_CSV), multiline=False),
        "reviews": read_csv(spark, _write(scratch, "reviews.csv", REVIEWS_CSV)),
    }


def _empty_store(spark):
    return spark.createDataFrame([], STORED["orders"].stored_schema())


def test_csv_keeps_quoted_newlines_and_file_order(feeds):
    rows = feeds["reviews"].orderBy("source_file", "source_offset", "source_seq").collect()
    assert len(rows) == 8
    assert rows[0].review_comment_message == 'line 1\nline 2, "ok"'
    assert [r.review_id for r in rows] == ["r1", "r2", "r2", "r3", "r4", "r1", None, None]


def test_clean_orders(feeds):
    rows = {r.order_id: r for r in clean.clean_orders(feeds["orders"]).collect()}
    assert set(rows) == {"o1", "o2", "007"}
    assert rows["o1"].customer_id == "c1"
    assert [k for k, r in rows.items() if r.order_approved_at is not None] == ["o1"]
    assert rows["007"].order_delivered_customer_date is None


def test_clean_payments(feeds, spark):
    parents = clean.parent_order_ids(_empty_store(spark), feeds["orders"])
    got = sorted(tuple(r) for r in clean.clean_payments(feeds["payments"], parents).collect())
    assert got == sorted([
        ("o1", 1, "credit_card", 3, Decimal("100.50")),
        ("o1", 2, "voucher", 0, Decimal("20.00")),
        ("o2", 0, "credit_card", 1, Decimal("0.00")),
        ("007", 1, "transfer", 2, Decimal("10.13")),
    ])
    assert clean.dedup_payments(feeds["payments"]).count() == 6


def test_clean_reviews_dedup_before_parent_filter(feeds, spark):
    parents = clean.parent_order_ids(_empty_store(spark), feeds["orders"])
    rows = {r.review_id: r for r in clean.clean_reviews(feeds["reviews"], parents).collect()}
    assert set(rows) == {"r1", "r3", "r4"}
    assert rows["r1"].review_score == 5 and rows["r4"].review_score == 5
    r3 = rows["r3"]
    assert (r3.review_score, r3.review_comment_title, r3.review_comment_message, r3.review_answer_timestamp) == (
        0, None, None, None)
    assert clean.dedup_reviews(feeds["reviews"]).count() == 5


def test_raw_audits(feeds, spark):
    parents = clean.parent_order_ids(_empty_store(spark), feeds["orders"])
    raw = feeds["reviews"].select(clean.without_token("review_id").alias("review_id"),
                                  clean.without_token("order_id").alias("order_id"))
    assert orphans(raw, parents, ["order_id"]).count() == 2
    d = duplicate_count(raw, ["review_id"]).first()
    assert (d.row_count, d.surplus_rows, d.null_key_surplus) == (8, 3, 1)
    pay = clean.typed_payments(feeds["payments"])
    assert duplicate_count(pay, ["order_id", "payment_sequential"]).first().surplus_rows == 1


def test_full_load_and_reports(feeds, spark, scratch):
    wh = Warehouse.create(spark, os.path.join(scratch, "wh"), STORED)
    audit = load.full_load_run(feeds["orders"], feeds["payments"], feeds["reviews"], wh)
    got = {(r.table_name, r.metric): r.value for r in audit.collect()}
    assert got[("orders", "written_rows")] == 3
    assert got[("payments", "deduplicated_rows")] == 6 and got[("payments", "written_rows")] == 4
    assert got[("reviews", "raw_orphans")] == 2 and got[("reviews", "null_key_surplus")] == 1
    assert got[("reviews", "stored_rows")] == 3

    orders, payments, reviews = (wh.read(t, STORED[t]) for t in ("orders", "payments", "reviews"))
    assert payments.schema["payment_value"].dataType.simpleString() == "decimal(10,2)"
    assert reviews.schema["review_score"].dataType.simpleString() == "tinyint"
    assert sorted(tuple(r) for r in reports.orders_by_status(orders).collect()) == [("delivered", 2), ("shipped", 1)]
    assert [tuple(r) for r in reports.top_payment_types(payments).collect()] == [
        ("credit_card", 2), ("transfer", 1), ("voucher", 1)]
    assert [tuple(r) for r in reports.top_review_scores(reviews).collect()] == [(5, 2), (0, 1)]
    assert [tuple(r) for r in reports.orders_with_most_payments(payments).collect()] == [
        ("o1", 2), ("007", 1), ("o2", 1)]
    assert reports.average_review_score(reviews).first()[0] == 3.3333

    # Loading the same files again breaks the orders key; payments and reviews stay as they were.
    with pytest.raises(LoadRejected, match="primary_key"):
        load.full_load_run(feeds["orders"], feeds["payments"], feeds["reviews"], wh)
    assert wh.read("orders", STORED["orders"]).count() == 3


def test_bad_purchase_timestamp_fails_and_leaves_target(spark, scratch):
    bad = ORDERS_CSV.replace("o2,c2,shipped,2018-01-02 08:00:00", "o2,c2,shipped,junk")
    wh = Warehouse.create(spark, os.path.join(scratch, "wh"), STORED)
    with pytest.raises(LoadRejected, match="not_null_order_purchase_timestamp"):
        load.load_orders(read_csv(spark, _write(scratch, "o.csv", bad)), wh)
    assert wh.read("orders", STORED["orders"]).count() == 0


def test_bounds_fail_and_accented_title_loads(spark, scratch, feeds):
    long_status = ORDERS_CSV.replace("o2,c2,shipped", "o2,c2," + "s" * 21)
    wh = Warehouse.create(spark, os.path.join(scratch, "wh"), STORED)
    with pytest.raises(LoadRejected, match="bound_order_status"):
        load.load_orders(read_csv(spark, _write(scratch, "o.csv", long_status)), wh)
    load.load_orders(feeds["orders"], wh)
    title = REVIEWS_CSV.replace("r4,007,5,,", "r4,007,9," + "é" * 255 + ",")
    rep = load.load_reviews(read_csv(spark, _write(scratch, "r.csv", title)), wh)
    assert rep.result.written and rep.result.rows == 3


def test_orphan_passed_to_append_fails_foreign_key(spark, scratch, feeds):
    from tidyload.sources.tables import append
    wh = Warehouse.create(spark, os.path.join(scratch, "wh"), STORED)
    load.load_orders(feeds["orders"], wh)
    batch = clean.dedup_payments(feeds["payments"]).filter(F.col("order_id") == "o9").select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")
    parents = {"orders": wh.read("orders", STORED["orders"]).select("order_id")}
    with pytest.raises(LoadRejected, match="foreign_key_order_id"):
        append(batch, wh, STORED["payments"], parents=parents)
    assert wh.read("payments", STORED["payments"]).count() == 0


def test_read_fails_on_bad_number_or_extra_field(spark, scratch):
    bad = PAYMENTS_CSV.replace("o1,2,voucher,,20.00", "o1,2,voucher,2.5,20.00")
    with pytest.raises(Exception, match="not a whole number"):
        clean.dedup_payments(read_csv(spark, _write(scratch, "p.csv", bad))).collect()
    extra = ORDERS_CSV + "o5,c5,delivered,2018-01-01 10:00:00,,,,2018-01-10 00:00:00,surplus\n"
    with pytest.raises(Exception, match="more fields than the header"):
        read_csv(spark, _write(scratch, "o.csv", extra)).collect()


def test_short_row_and_column_order(spark, scratch):
    short = "a,b,c\n1,2,3\n4,5\n"
    rows = read_csv(spark, _write(scratch, "s.csv", short)).select("a", "b", "c").collect()
    assert [tuple(r) for r in rows] == [("1", "2", "3"), ("4", "5", None)]
    cols = ORDERS_CSV.splitlines()
    header = cols[0].split(",")
    swapped = [",".join([h[1], h[0]] + h[2:]) for h in (line.split(",") for line in cols)]
    df = read_csv(spark, _write(scratch, "swapped.csv", "\n".join(swapped) + "\n"))
    assert sorted(tuple(r) for r in clean.clean_orders(df).collect()) == \
        sorted(tuple(r) for r in clean.clean_orders(read_csv(spark, _write(scratch, "o.csv", ORDERS_CSV))).collect())
    assert set(header) == set(df.columns) - {"source_file", "source_offset", "source_seq"}


def test_header_only_reviews_write_nothing(spark, scratch, feeds):
    wh = Warehouse.create(spark, os.path.join(scratch, "wh"), STORED)
    load.load_orders(feeds["orders"], wh)
    empty = read_csv(spark, _write(scratch, "r.csv", REVIEWS_CSV.splitlines()[0] + "\n"))
    rep = load.load_reviews(empty, wh)
    assert not rep.result.written and rep.result.rows == 0
    assert reports.average_review_score(wh.read("reviews", STORED["reviews"])).first()[0] is None


def test_payment_of_earlier_load_is_valid(spark, scratch, feeds):
    wh = Warehouse.create(spark, os.path.join(scratch, "wh"), STORED)
    earlier = spark.createDataFrame([("o9", "c9", "delivered")], "order_id string, customer_id string, "
                                    "order_status string").select(
        "*", *[F.lit("2017-12-01 00:00:00").cast("timestamp_ntz").alias(c)
               for c in ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                         "order_delivered_customer_date", "order_estimated_delivery_date")])
    load.seed_table(wh, "orders", earlier, STORED["orders"])
    load.load_orders(feeds["orders"], wh)
    rep = load.load_payments(feeds["payments"], wh)
    assert rep.result.rows == 5
