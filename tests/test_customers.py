"""Running totals over tasks, the order mart and customer scores, on hand-worked rows."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tidyload.datasets import ORDERS
from tidyload.operators.running import running_total
from tidyload.plans.customers import build_order_mart, customer_rfm_scores
from tidyload.sources.tables import Warehouse

PAYMENTS = "order_id string, payment_value decimal(18,2)"
REVIEWS = "order_id string, review_id string, review_score int, review_creation_date date"


def _orders(spark, rows):
    """Orders of (id, customer, purchase day or None, days from the promised date to delivery or None)."""
    promised = dt.datetime(2022, 1, 10)
    return spark.createDataFrame(
        [(o, c, "delivered", d and dt.datetime(2022, 1, d), None, None, None if late is None else promised + dt.timedelta(days=late), promised)
         for o, c, d, late in rows], ORDERS.stored_schema())


@pytest.fixture
def small_partitions(spark):
    """Keep partitions of a few rows apart."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_group_that_fills_several_tasks(spark, small_partitions):
    rng = random.Random(1)
    rows = [("guest" if i % 2 else rng.choice(["a", "b", None]), i, rng.randrange(5)) for i in range(5000)]
    df = spark.createDataFrame(random.Random(2).sample(rows, len(rows)), "who string, at int, n int").repartition(7)
    assert df.repartitionByRange("who", "at").selectExpr("spark_partition_id() p", "who").where("who = 'guest'").distinct().count() > 1
    sums, expected = defaultdict(int), []
    for who, at, n in rows:
        sums[who] += n
        expected.append((who, at, n, sums[who]))
    assert sorted(map(tuple, running_total(df, "n", ["at"], ["who"]).collect()), key=lambda r: r[1]) == expected
    total = 0
    for r in sorted(running_total(df, "n", ["at"]).collect(), key=lambda r: r["at"]):
        total += r.n
        assert r.running == total
    assert running_total(df.limit(0), "n", ["at"]).count() == 0


def test_order_mart(spark, scratch):
    orders = _orders(spark, [("o3", "g", 2, 1.5), ("o1", "g", 2, -1), ("o2", "g", 1, None), ("o4", None, 1, 0), ("o5", "g", None, 0), (None, "g", 1, 0)])
    payments = spark.createDataFrame([("o1", Decimal("1.10")), ("o1", Decimal("2.20")), ("zz", Decimal(9))], PAYMENTS)
    day = dt.date(2022, 2, 1)
    reviews = spark.createDataFrame([("o1", "r2", 2, day), ("o1", "r1", 1, day), ("o1", "r0", 5, None), ("o2", None, 4, None), ("o2", "r9", 3, None)], REVIEWS)
    mart = build_order_mart(orders, payments, reviews, Warehouse(spark, f"{scratch}/wh"))
    found = {r.order_id: (r.days_late, r.payments, r.paid_value, r.reviews, r.last_score, r.customer_order_number) for r in mart.collect()}
    assert found == {"o1": (-1.0, 2, Decimal("3.30"), 3, 1, 2), "o2": (None, 0, 0, 2, 3, 1), "o3": (1.5, 0, 0, 0, None, 3),
                     "o4": (0.0, 0, 0, 0, None, None), "o5": (0.0, 0, 0, 0, None, None)}
    assert Warehouse(spark, f"{scratch}/wh").read("order_mart").count() == 5


def test_equal_values_score_alike(spark):
    rows = [(f"o{i}", f"c{i}", 1 + i, None) for i in range(10)] + [("p", "c9", 1, None), ("q", None, 1, None)]
    payments = spark.createDataFrame([("o0", Decimal(5)), ("o1", Decimal(5)), ("o2", Decimal(7))], PAYMENTS)
    found = {r.customer_id: (r.recency_score, r.frequency_score, r.monetary_score) for r in customer_rfm_scores(_orders(spark, rows), payments).collect()}
    assert [found[f"c{i}"][0] for i in range(10)] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert [found[f"c{i}"][1] for i in range(10)] == [5] * 10  # nine in ten have one order: 4.5, rounded up
    assert [found[f"c{i}"][2] for i in range(10)] == [5, 5, 5, 4, 4, 4, 4, 4, 4, 4]
    assert customer_rfm_scores(_orders(spark, rows).limit(0), payments).count() == 0
