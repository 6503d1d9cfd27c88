"""Backlog, change log, repairs, second judgements and the archive: what they store, and what stops leave behind."""

import pytest
from pyspark.sql import functions as F

from tidyload import jobs
from tidyload.datasets import FEED_SCHEMAS, ORDER_COLUMNS, ORDERS, PAYMENTS, STORED
from tidyload.plans import clean, load, recover
from tidyload.plans.snapshots import order_backlog_by_month
from tidyload.sources.archive import compact_landed_files, planned_files
from tidyload.sources.feeds import Tables
from tidyload.sources.tables import Warehouse, append


def _feed(spark, name, rows):
    schema = FEED_SCHEMAS[name].simpleString().replace("landed_at:timestamp_ntz", "landed_at:string")
    return spark.createDataFrame(rows, schema).withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))


def test_backlog_fills_months_and_forgets_closed_orders(spark):
    # Made-up snapshots: o1 is open from January to March, s1 from before until its delivery lands in April.
    def row(file, landed, order, status, purchase, delivered, promised):
        return file, 1, landed, order, "c", status, purchase, None, None, delivered, promised
    feed = _feed(spark, "order_feed", [
        row("a", "2022-01-05 00:00:00", "o1", "created", "2022-01-02", None, "2022-02-10"),
        row("b", "2022-01-06 00:00:00", "o2", " Canceled\t", "2022-01-01", None, "2022-01-02"),
        row("c", "2022-01-07 00:00:00", None, "created", "2022-01-01", None, "2022-01-02")])
    updates = _feed(spark, "order_updates", [
        row("d", "2022-04-01 00:00:00", "o1", "shipped", "2022-01-02", "2022-03-30", "2022-02-10"),
        row("e", "2022-04-02 00:00:00", "s1", None, "2021-12-01", None, "2022-04-30 23:59:59")])
    stored = load.conform(clean.typed_orders(_feed(spark, "order_feed", [row("", "2021-01-01 00:00:00", "s1", "created", "2021-12-01", None, "2022-03-01")])), ORDERS)
    found = [(r.month, r.open_orders, r.overdue_orders, str(r.oldest_purchase)[:10]) for r in order_backlog_by_month(feed, updates, stored).orderBy("month").collect()]
    assert found == [("2022-01", 2, 0, "2021-12-01"), ("2022-02", 2, 1, "2021-12-01"), ("2022-03", 2, 2, "2021-12-01"), ("2022-04", 1, 1, "2021-12-01")]
    assert order_backlog_by_month(feed.limit(0), updates.limit(0), stored).count() == 0


def test_changes_replay_to_the_merged_orders(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    t = Tables(spark, folder)

    def text(df):
        return {r.order_id: r.asDict() for r in df.where("order_id IS NOT NULL").select(
            *ORDER_COLUMNS[:3], *[F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(c) for c in ORDER_COLUMNS[3:]]).collect()}
    stored = clean.stored_orders(t.order_store, t.order_feed)
    before, after, log = text(stored), text(load.merged_orders(stored, t.order_updates)), jobs.publish_order_changes(spark, folder).collect()
    assert log and before != after
    for r in log:
        order = before.setdefault(r.order_id, {"order_id": r.order_id})
        assert order.get(r.column_name) == r.old_value
        order[r.column_name] = r.new_value
    assert before == after


def test_repair_twice_changes_nothing(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    wh = Warehouse.create(spark, f"{scratch}/wh", STORED)
    load.seed_table(wh, "orders", load.merged_orders(clean.stored_orders(t.order_store, t.order_feed), t.order_updates), ORDERS)
    first = load.repair_stale_orders(t.order_feed, t.order_updates, wh)
    again = load.repair_stale_orders(t.order_feed, t.order_updates, wh)
    assert first.where("repaired").count() > 0 and again.where("repaired").count() == 0
    assert first.drop("repaired").exceptAll(again.drop("repaired")).count() == 0


def test_recovery_is_finished_after_a_stop(spark, scratch, monkeypatch):
    # Made-up payments: the first copies of p1 and p2 are too long, and only p1 has a valid later copy.
    at = "2022-01-01 00:00:00"
    feed = _feed(spark, "payment_feed", [("a", 1, at, "p1", "1", "x" * 30, "1", "5"), ("a", 2, at, "p2", "1", "x" * 30, "1", "5"), ("b", 1, at, "p1", "1", "y" * 30, "1", "6"),
                                         ("b", 2, at, "p1", "1", "voucher", "1", "7"), ("b", 3, at, "p1", "1", "boleto", "1", "8"), ("b", 4, at, "p3", "1", "boleto", "1", "8")])
    parents = spark.createDataFrame([("p1",), ("p2",), ("p3",)], "order_id string")
    wh = Warehouse.create(spark, f"{scratch}/wh", STORED)
    load.load_payments_with_quarantine(feed, parents, wh)

    def run():
        rows = recover.recover_table(clean.filled_payments(feed), lambda df: load.judge_payments(df, parents), PAYMENTS, wh)
        return sorted((r.order_id, r.reason, r.source_file, r.source_row) for r in rows.collect())

    replace = Warehouse.replace
    with monkeypatch.context() as m:
        m.setattr(Warehouse, "replace", lambda self, name, df: replace(self, name, df) if "recovered" in name else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    expected = [("p1", "out_of_bounds", "b", 2), ("p2", "out_of_bounds", None, None)]
    assert run() == expected
    assert sorted((r.order_id, int(r.payment_value)) for r in wh.read("payments").collect()) == [("p1", 7), ("p3", 8)]
    assert [r.order_id for r in wh.read("payments_quarantine").collect()] == ["p2"]
    assert run() == expected[1:]


def test_archive_is_lossless_and_whole_after_a_stop(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    feeds = {"review_feed": t.review_feed, "payment_feed": t.payment_feed}
    wh = Warehouse(spark, f"{scratch}/archive")
    compact_landed_files(feeds, wh)
    broken = t.payment_feed.withColumn("payment_type", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        compact_landed_files({"review_feed": t.review_feed.limit(3), "payment_feed": broken}, wh)
    compact_landed_files(feeds, Warehouse(spark, f"{scratch}/archive"), file_bytes=50_000)
    for archive in (wh, Warehouse(spark, f"{scratch}/archive")):
        for name, feed in feeds.items():
            kept = archive.read(name)
            assert kept.exceptAll(feed.distinct()).count() == 0 and feed.distinct().exceptAll(kept).count() == 0
            assert len(kept.inputFiles()) < feed.select("source_file").distinct().count()


def test_append_creates_a_missing_table(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/new")
    batch = spark.createDataFrame([("o", 1, "voucher", 1, 2)], "order_id string, payment_sequential bigint, payment_type string, payment_installments bigint, payment_value int")
    assert append(batch.withColumn("payment_value", F.col("payment_value").cast("decimal(18,2)")), wh, PAYMENTS).written
    assert wh.read("payments").schema["payment_value"].dataType.simpleString() == "decimal(10,2)"


def test_large_feeds_are_archived_in_files_that_a_task_can_sort(spark):
    feed = spark.range(40).select(F.concat(F.lit("file"), "id").alias("source_file"), F.expr("repeat('x', 10 << 20)").alias("text"))
    assert planned_files(feed) == 4
    assert planned_files(feed.limit(3), 1 << 20) == 2
