"""Loads into a catalog database, and CSV files whose headers differ."""

import pytest
from pyspark.errors import PySparkException

from tidyload import jobs
from tidyload.sources.csv import read_csv


def test_catalog_holds_valid_rows_of_known_orders(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = {(r.table_name, r.column_name): r for r in jobs.load_catalog_tables(spark, folder).collect()}
    assert len(found) == 20
    types = {key: r.stored_type for key, r in found.items()}
    assert types["payments", "payment_value"] == "decimal(10,2)" and types["reviews", "review_score"] == "tinyint"
    assert types["orders", "order_approved_at"] == "timestamp_ntz" and types["reviews", "review_creation_date"] == "date"

    # Worked out again with plain filters over the cleaned rows.
    store = spark.read.parquet(f"{folder}/order_store.parquet")
    orders = jobs.clean_orders(spark, folder).where("""length(order_id) <= 50 AND length(customer_id) <= 50
        AND length(order_status) <= 20 AND order_purchase_timestamp IS NOT NULL
        AND order_estimated_delivery_date IS NOT NULL""")
    ids = store.select("order_id").union(orders.select("order_id"))
    payments = jobs.clean_payments(spark, folder).where("length(payment_type) <= 20 AND payment_value < 100000000").join(
        ids, "order_id", "left_semi")
    first = found["orders", "order_id"]
    assert first.row_count == first.non_null_count == first.distinct_count == ids.count()
    paid = found["payments", "order_id"]
    assert (paid.row_count, paid.distinct_count) == (payments.count(), payments.select("order_id").distinct().count())
    assert found["orders", "order_approved_at"].non_null_count == (
        store.select("order_approved_at").union(orders.select("order_approved_at")).dropna().count())


def write(folder, name, text):
    with open(f"{folder}/{name}", "w", newline="") as f:
        f.write(text)


def test_columns_are_bound_by_name_in_every_file(spark, scratch):
    write(scratch, "1.csv", 'a,b\n1," x,\r\n""y"" "\n')
    write(scratch, "2.csv", "b,a\nz,2\n")
    write(scratch, "3.csv", '"a","c"\n3,w\n')
    got = read_csv(spark, scratch, {"a": "int"}, lineage=False)
    assert got.columns == ["a", "c", "b"]
    assert sorted(got.select("a", "b", "c").collect()) == [(1, ' x,\r\n"y" ', None), (2, "z", None), (3, None, "w")]


def test_a_row_longer_than_its_own_header_fails(spark, scratch):
    write(scratch, "1.csv", "a,b,c\n1,2,3\n")
    write(scratch, "2.csv", "b,a\n1,2,3\n")
    with pytest.raises(PySparkException, match="more fields"):
        read_csv(spark, scratch).collect()
