"""Stored tables stay whole when a rewrite stops half-way; results cover what has become empty."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tidyload.datasets import STORED
from tidyload.plans import clean, files, load
from tidyload.sources.export import ORDERS_PARTITION, backfill_order_month
from tidyload.sources.tables import Warehouse


def feed(spark, data_dir, name="order_feed"):
    return spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")


def seeded(spark, data_dir, root):
    warehouse = Warehouse.create(spark, root, STORED)
    warehouse.write("orders", feed(spark, data_dir, "order_store"))
    return warehouse


def rows(df):
    return sorted(map(str, df.collect()))


def test_merge_stopped_while_writing_keeps_the_old_table(spark, data_dir, scratch, monkeypatch):
    warehouse = seeded(spark, data_dir, f"{scratch}/w")
    updates, before = feed(spark, data_dir, "order_updates"), rows(warehouse.read("orders"))
    write = Warehouse.write

    def stop(self, name, df, mode="append"):
        if name == "table_versions":
            raise KeyboardInterrupt
        write(self, name, df, mode)

    monkeypatch.setattr(Warehouse, "write", stop)
    with pytest.raises(KeyboardInterrupt):
        load.merge_order_updates(updates, warehouse)
    monkeypatch.undo()
    again = Warehouse(spark, f"{scratch}/w")
    assert rows(again.read("orders")) == before
    load.merge_order_updates(updates, again)
    merged = rows(Warehouse(spark, f"{scratch}/w").read("orders"))
    assert merged != before
    load.merge_order_updates(updates, again)
    assert rows(again.read("orders")) == merged


def test_unreadable_table_is_an_error(spark, scratch):
    Path(scratch, "w", "orders").mkdir(parents=True)
    with pytest.raises(AnalysisException):
        Warehouse(spark, f"{scratch}/w").read("orders", STORED["orders"])


def test_plan_cut_short_is_made_again(spark, data_dir, scratch):
    few = feed(spark, data_dir).where("source_file < 'landing/orders/2021/08'")
    whole = rows(files.load_files_in_order(few, seeded(spark, data_dir, f"{scratch}/a"), f"{scratch}/sa"))
    spark.createDataFrame([], files.FILE_STATS_SCHEMA).write.parquet(f"{scratch}/sb/plan")
    assert rows(files.load_files_in_order(few, seeded(spark, data_dir, f"{scratch}/b"), f"{scratch}/sb")) == whole and whole


def test_file_load_stopped_while_writing_rows_or_committing(spark, data_dir, scratch, monkeypatch):
    few = feed(spark, data_dir).where("source_file < 'landing/orders/2021/08'")
    whole, other = (seeded(spark, data_dir, f"{scratch}/{x}") for x in "ab")
    plan = rows(files.load_files_in_order(few, whole, f"{scratch}/sa"))
    before = rows(other.read("orders"))

    # stopped after the rows, before the plan: nothing is visible
    few.limit(1).write.parquet(f"{scratch}/sb/rows")
    assert rows(files.stored_orders_view(other, f"{scratch}/sb")) == before

    # stopped while the second record is being written
    add, calls = files._CommitRecords.add, []

    def stop(self, name):
        calls.append(name)
        if len(calls) == 2:
            Path(scratch, "sb", "committed", "_draft").write_text(name[:9])
            raise KeyboardInterrupt
        add(self, name)

    monkeypatch.setattr(files._CommitRecords, "add", stop)
    with pytest.raises(KeyboardInterrupt):
        files.load_files_in_order(few, other, f"{scratch}/sb")
    monkeypatch.undo()
    assert calls == sorted(calls)
    assert len(before) < len(rows(files.stored_orders_view(other, f"{scratch}/sb")))
    assert rows(files.load_files_in_order(few, other, f"{scratch}/sb")) == plan
    assert rows(files.stored_orders_view(other, f"{scratch}/sb")) == rows(files.stored_orders_view(whole, f"{scratch}/sa"))


def test_backfill_of_an_emptied_month(spark, data_dir, scratch):
    orders = clean.clean_orders(feed(spark, data_dir))
    for month in ("2022-03", "2022-04"):
        assert backfill_order_month(orders, f"{scratch}/o", month).count() > 0
    assert backfill_order_month(orders.limit(0), f"{scratch}/o", "2022-03").count() == 0
    assert spark.read.parquet(f"{scratch}/o").where(f"{ORDERS_PARTITION} = '2022-04'").count() > 0
