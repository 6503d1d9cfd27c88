"""Figures per customer and per order that analysts query: the order mart and customer scores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.functions.timestamps import micros_between
from tidyload.operators.running import running_total
from tidyload.plans import sqltext as _q
from tidyload.sources.tables import Warehouse, stage

_DAY = 86_400_000_000  # microseconds


def build_order_mart(orders: DataFrame, payments: DataFrame, reviews: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store one wide row per order as table ``order_mart`` and return it.

    ``orders`` has one row per order id; rows without an id are left out. Payments and reviews are reduced to
    one row per order before they are joined, so an order never repeats. ``customer_order_number`` counts a
    customer's orders by purchase time, then id; it is null where either the customer or the time is missing.
    The guest account, a tenth of all orders, is numbered by many tasks.
    """
    orders = stage(orders.filter(F.col("order_id").isNotNull())
                   .select("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                           (micros_between("order_estimated_delivery_date", "order_delivered_customer_date") / F.lit(_DAY))
                           .alias("days_late")))
    paid = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("paid_value"))
    day = F.unix_date("review_creation_date")
    latest = F.struct(day.isNull(), -day, F.col("review_id").isNull(), F.col("review_id"))
    reviewed = reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("reviews"), F.min_by("review_score", latest).alias("last_score"))
    numbered = running_total(
        orders.filter(F.col("customer_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", "customer_id", "order_purchase_timestamp", F.lit(1).alias("one")),
        "one", ["order_purchase_timestamp", "order_id"], ["customer_id"]).select("order_id", F.col("running").alias("customer_order_number"))
    mart = (orders.join(paid, "order_id", "left").join(reviewed, "order_id", "left").join(numbered, "order_id", "left")
            .select("order_id", "customer_id", "order_status", "order_purchase_timestamp", "days_late",
                    F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                    F.coalesce("paid_value", F.lit(0)).cast("decimal(28,2)").alias("paid_value"),
                    F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"), "last_score", "customer_order_number"))
    warehouse.replace("order_mart", mart)
    return warehouse.read("order_mart")


def _fifths(customers: DataFrame, column: str, total: int) -> F.Column:
    """A score from 1 to 5: five times the share of customers whose value is at most this one, rounded up.

    Only distinct values are ranked, and only the highest value of each score is brought back.
    """
    values = running_total(customers.groupBy(column).agg(F.count(F.lit(1)).alias("n")), "n", [column])
    score = F.expr(f"int((5 * running + {total} - 1) div {total})")
    kind = customers.schema[column].dataType
    highest = sorted((r.score, r.value) for r in values.groupBy(score.alias("score"))
                     .agg(F.max(column).cast("string").alias("value")).collect())
    return reduce(lambda rest, cut: F.when(F.col(column) <= F.lit(cut[1]).cast(kind), cut[0]).otherwise(rest),
                  reversed(highest[:-1]), F.lit(5)).cast("int")


def customer_rfm_scores(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each customer's last purchase, orders and spending, with a score from 1 to 5 for each.

    Orders without a customer or a purchase time do not count. Equal values score alike, and the best
    scores 5.
    """
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    known = orders.filter(F.col("customer_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    customers = stage(known.select("order_id", "customer_id", "order_purchase_timestamp").join(paid, "order_id", "left")
                      .groupBy("customer_id").agg(F.max("order_purchase_timestamp").alias("last_purchase"),
                                                  F.count(F.lit(1)).alias("orders"),
                                                  F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(28,2)").alias("total_value")))
    total = max(customers.count(), 1)
    return customers.select("*", *[_fifths(customers, c, total).alias(name) for c, name in (
        ("last_purchase", "recency_score"), ("orders", "frequency_score"), ("total_value", "monetary_score"))])


# Reference SQL (DuckDB, over views named like the input tables).

ORDER_MART_SQL = _q.with_ctes(_q.MERGED_CTES + _q.ALL_CTES[3:], """
SELECT o.order_id, customer_id, order_status, order_purchase_timestamp,
  (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0,
  (SELECT count(*) FROM clean_payments p WHERE p.order_id = o.order_id),
  (SELECT coalesce(sum(payment_value), 0) FROM clean_payments p WHERE p.order_id = o.order_id),
  (SELECT count(*) FROM clean_reviews r WHERE r.order_id = o.order_id),
  (SELECT first(review_score ORDER BY review_creation_date DESC NULLS LAST, review_id NULLS LAST)
     FROM clean_reviews r WHERE r.order_id = o.order_id),
  CASE WHEN customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL THEN row_number() OVER (
     PARTITION BY customer_id, order_purchase_timestamp IS NULL ORDER BY order_purchase_timestamp, order_id) END
FROM merged_orders o WHERE order_id IS NOT NULL""")

CUSTOMER_RFM_SCORES_SQL = _q.with_ctes(_q.ALL_CTES + ["""customers AS (
  SELECT customer_id, max(order_purchase_timestamp) AS last_purchase, count(*) AS orders, coalesce(sum(paid), 0) AS total_value
  FROM stored_orders LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM clean_payments GROUP BY order_id) USING (order_id)
  WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY customer_id)"""], """
SELECT *, ceil(5 * cume_dist() OVER (ORDER BY last_purchase) - 1e-9), ceil(5 * cume_dist() OVER (ORDER BY orders) - 1e-9),
  ceil(5 * cume_dist() OVER (ORDER BY total_value) - 1e-9) FROM customers""")
