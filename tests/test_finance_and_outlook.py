"""Instalments, restated revenue, delivery times, the forecast and withdrawn files, on hand-worked rows."""

import datetime as dt
import random
from decimal import Decimal

from tidyload import jobs
from tidyload.datasets import REVIEWS
from tidyload.plans.finance import installment_receivables_by_month
from tidyload.plans.outlook import delivery_time_survival, forecast_daily_orders
from tidyload.plans.withdraw import _changes, valid_tables, withdraw_landed_month
from tidyload.sources.feeds import Tables
from tidyload.sources.tables import Warehouse


def test_first_part_takes_the_cents_left_over(spark):
    orders = spark.createDataFrame(
        [("a", None, dt.datetime(2022, 11, 30)), ("b", " Canceled\n", dt.datetime(2022, 1, 1)), ("c", "shipped", dt.datetime(2023, 4, 1)),
         ("d", "shipped", None)], "order_id string, order_status string, order_purchase_timestamp timestamp_ntz")
    payments = spark.createDataFrame(
        [("a", 3, Decimal("10.00")), ("a", 0, Decimal("0.01")), ("b", 2, Decimal(5)), ("c", 1, Decimal(7)), ("d", 1, Decimal(9))],
        "order_id string, payment_installments bigint, payment_value decimal(18,2)")
    found = [tuple(r) for r in installment_receivables_by_month(payments, orders).orderBy("due_month").collect()]
    assert found == [("2022-11", 2, Decimal("3.35"), Decimal("13.66")), ("2022-12", 1, Decimal("3.33"), Decimal("10.33")),
                     ("2023-01", 1, Decimal("3.33"), Decimal("7.00")), ("2023-02", 0, 0, 7), ("2023-03", 0, 0, 7), ("2023-04", 1, 7, 0)]
    assert installment_receivables_by_month(payments.limit(0), orders).count() == 0


def test_last_reported_revenue_is_the_daily_total(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    last = {}
    for r in jobs.revenue_restatements(spark, folder).orderBy("known_month").collect():
        assert r.reported_value == r.added_value + (last[r.purchase_month].reported_value if r.purchase_month in last else 0)
        last[r.purchase_month] = r
    days = {}
    for r in jobs.daily_revenue_running_total(spark, folder).collect():
        month = r.purchase_day.strftime("%Y-%m")
        days[month] = days.get(month, 0) + r.day_value
    assert {m: r.reported_value for m, r in last.items()} == days and len({r.known_month for r in last.values()}) == 1


def test_orders_under_way_count_until_the_last_landing(spark):
    day = dt.datetime(2022, 1, 1)
    waits = [("x", 1), ("x", 2), ("x", 2), ("x", None), ("delivered", None), ("x", -1)]
    orders = spark.createDataFrame([(s, day, None if n is None else day + dt.timedelta(days=n, hours=5)) for s, n in waits],
                                   "order_status string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz")
    feed = spark.createDataFrame([(dt.datetime(2022, 1, 2, 12),)], "landed_at timestamp_ntz")
    found = [tuple(r) for r in delivery_time_survival(orders, feed, feed.limit(0)).orderBy("day").collect()]
    assert found == [(1, 1, 4, 0.75), (2, 2, 2, 0.0)]


def _ordered(spark, counts):
    first = dt.datetime(2022, 1, 3)
    return spark.createDataFrame([(first + dt.timedelta(days=d, hours=h % 24),) for d, n in enumerate(counts) for h in range(n)],
                                 "order_purchase_timestamp timestamp_ntz")


def test_forecast_follows_weekdays_only_where_they_differ(spark):
    weekly = [(2, 4, 4, 4, 4, 9, 15)[d % 7] for d in range(84)]
    rows = forecast_daily_orders(_ordered(spark, weekly)).orderBy("purchase_day").collect()
    assert len(rows) == 56 and [r.actual_orders for r in rows] == weekly[56:] + [None] * 28
    assert all(abs(r.expected_orders - weekly[i % 7]) < 1e-9 for i, r in enumerate(rows))
    rng = random.Random(4)
    noise = [rng.randrange(1, 20) for _ in range(84)]
    rows = forecast_daily_orders(_ordered(spark, noise)).orderBy("purchase_day").collect()[:28]
    plain = [sum(noise[w * 7 + i % 7] for w in range(8)) / 8 for i in range(28)]
    error = sum(abs(r.expected_orders - r.actual_orders) for r in rows)
    assert error <= sum(abs(p - n) for p, n in zip(plain, noise[56:]))
    few = forecast_daily_orders(_ordered(spark, [1])).collect()
    assert len(few) == 56 and all(r.expected_orders >= 0 for r in few)
    assert forecast_daily_orders(_ordered(spark, [1]).limit(0)).count() == 0


def test_forecast_error_against_plain_weekday_means(spark, data_dir):
    rows = jobs.forecast_daily_orders(spark, f"{data_dir}/sf0.01").orderBy("purchase_day").collect()
    first = rows[0].purchase_day
    orders = {r.purchase_day: r.n for r in jobs.clean_orders(spark, f"{data_dir}/sf0.01").selectExpr("order_purchase_timestamp")
              .unionByName(Tables(spark, f"{data_dir}/sf0.01").order_store.select("order_purchase_timestamp"))
              .groupBy("order_purchase_timestamp").count().selectExpr("date(order_purchase_timestamp) purchase_day", "count")
              .groupBy("purchase_day").sum("count").withColumnRenamed("sum(count)", "n").collect()}
    plain = [sum(orders.get(first + dt.timedelta(days=i % 7 - 7 * w), 0) for w in range(1, 9)) / 8 for i in range(28)]
    assert [r.actual_orders for r in rows[:28]] == [orders.get(r.purchase_day, 0) for r in rows[:28]]
    error = sum(abs(r.expected_orders - r.actual_orders) for r in rows[:28])
    assert error <= 1.25 * sum(abs(p - r.actual_orders) for p, r in zip(plain, rows))


def test_withdrawn_rows_leave_and_a_second_run_changes_nothing(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    feeds = (t.order_feed, t.payment_feed, t.review_feed, t.order_store)
    warehouse = Warehouse(spark, f"{scratch}/wh")
    for name, rows in valid_tables(*feeds).items():
        warehouse.write(name, rows)
    before = warehouse.read("orders").count()
    month = t.order_feed.selectExpr("mode(date_format(landed_at, 'yyyy-MM'))").first()[0]
    changes = withdraw_landed_month(*feeds, warehouse, month).groupBy("table_name", "change").count().collect()
    found = {(r.table_name, r.change): r["count"] for r in changes}
    assert found["orders", "removed"] > 0
    orders = warehouse.read("orders")
    assert orders.count() == before - found["orders", "removed"] + found.get(("orders", "added"), 0)
    for child in ("payments", "reviews"):
        assert warehouse.read(child).join(orders, "order_id", "left_anti").count() == 0
    folder = warehouse.path("orders")
    assert withdraw_landed_month(*feeds, warehouse, month).count() == 0 and warehouse.path("orders") == folder


def test_changes_tell_nulls_and_columns_apart(spark):
    day = dt.date(2022, 3, 1)

    def reviews(**texts):
        return spark.createDataFrame([(k, "o", 1, *v, day, None) for k, v in texts.items()], REVIEWS.stored_schema())

    before = reviews(same=("x", None), moved=("x", None), emptied=("x", "y"), spaced=(None, "a"), gone=(None, None))
    after = reviews(same=("x", None), moved=(None, "x"), emptied=("x", ""), spaced=(None, "a "), fresh=(None, None))
    changes = _changes(before, after, REVIEWS)
    assert {r.record_id: r.change for r in changes.collect()} == {
        "moved": "replaced", "emptied": "replaced", "spaced": "replaced", "gone": "removed", "fresh": "added"}
