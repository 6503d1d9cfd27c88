"""Stored tables: a merge of updates writes only the months it changes; an append creates a missing table."""

from tidyload.datasets import FEED_SCHEMAS, ORDERS, STORED
from tidyload.plans import load
from tidyload.sources.tables import Warehouse, append, conform


def updates(spark, *rows):
    """Rows of (order_id, status, purchase time), in file order; the other values are null."""
    schema = FEED_SCHEMAS["order_updates"].simpleString().replace("landed_at:timestamp_ntz", "landed_at:string")
    names = FEED_SCHEMAS["order_updates"].fieldNames()
    values = [{"order_id": o, "order_status": s, "order_purchase_timestamp": t, "source_file": "f", "source_row": i}
              for i, (o, s, t) in enumerate(rows)]
    df = spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], schema)
    return df.withColumn("landed_at", df["landed_at"].cast("timestamp_ntz"))


def orders(spark, *rows):
    df = spark.createDataFrame(rows, "order_id string, order_status string, order_purchase_timestamp string")
    for c in set(ORDERS.column_names) - set(df.columns):
        df = df.selectExpr("*", f"NULL AS {c}")
    return conform(df, ORDERS)


def content(df):
    return sorted(((r.order_id, r.order_status, str(r.order_purchase_timestamp)[:7]) for r in df.collect()), key=str)


def test_only_changed_months_are_written(spark, scratch):
    wh = Warehouse.create(spark, f"{scratch}/w", STORED)
    wh.write("orders", orders(spark, ("a", "new", "2021-01-05 00:00:00"), ("b", "new", "2021-02-05 00:00:00"),
                              ("c", "new", "2021-03-05 00:00:00"), ("d", "new", None), (None, "lost", "2021-02-01 00:00:00")))
    load.merge_order_updates(updates(spark, ("a", "paid", None)), wh)
    first = wh.parts("orders")
    assert set(first) == {"", "2021-01", "2021-02", "2021-03", "none"}

    # b changes, c moves to January and leaves March empty, e is appended by a load, f comes with the updates
    wh.write("orders", orders(spark, ("e", "new", "2021-05-05 00:00:00")))
    change = updates(spark, ("b", "lost", None), ("b", "paid", None), ("c", None, "2021-01-09 00:00:00"), ("f", "new", "2021-06-01 00:00:00"))
    merged = load.merge_order_updates(change, wh)
    second = wh.parts("orders")
    assert set(second) == {"", "2021-01", "2021-02", "2021-05", "2021-06", "none"}
    assert second["none"] == first["none"] and second["2021-01"] != first["2021-01"]
    want = sorted([("a", "paid", "2021-01"), ("b", "paid", "2021-02"), ("c", "new", "2021-01"), ("d", "new", "None"),
                   ("e", "new", "2021-05"), ("f", "new", "2021-06"), (None, "lost", "2021-02")], key=str)
    assert content(merged) == content(wh.read("orders", ORDERS)) == want
    assert {r.order_id for r in merged.where("last_update_file = 'f'").collect()} == {"b", "c", "f"}

    # a new session reads the same parts; the same updates again change no row and leave the others alone
    again = Warehouse(spark, f"{scratch}/w")
    assert again.parts("orders") == second
    load.merge_order_updates(change, again)
    assert content(again.read("orders")) == want and again.parts("orders")["2021-05"] == second["2021-05"]
    again.write("orders", orders(spark, ("z", "new", None)), "overwrite")
    assert content(Warehouse(spark, f"{scratch}/w").read("orders")) == [("z", "new", "None")]


def test_append_creates_a_missing_table(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/w")
    assert not wh.exists("orders") and wh.read("orders", ORDERS).count() == 0
    row = ("a", "c", "new", *["2021-01-05 00:00:00"] * 5)
    batch = spark.createDataFrame([row], ", ".join(f"{c} string" for c in ORDERS.column_names))
    batch = batch.select(*[batch[c.name].cast(c.batch_type) for c in ORDERS.columns])
    assert not append(batch.limit(0), wh, ORDERS).written and not wh.exists("orders")
    assert append(batch, wh, ORDERS).written
    assert [f.dataType for f in wh.read("orders").schema] == [f.dataType for f in conform(batch, ORDERS).schema]
    assert wh.read("orders").count() == 1
