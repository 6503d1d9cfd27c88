"""Constraint checks of the three cleaned batches and the per-table load gate.

The batches are what a full load would append: cleaned orders, and cleaned
payments and reviews whose parents are the stored orders after the orders
load. Each check returns ``(table_name, constraint_name, violations)`` rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.datasets import ORDERS, PAYMENTS, REVIEWS
from tidyload.operators.integrity import (
    check_bounds as bounds,
    check_foreign_key as foreign_key,
    check_not_null as not_null,
    check_primary_key as primary_key,
    flag_referenced,
    row_violations,
)
from tidyload.operators.summary import table_counts
from tidyload.plans import clean
from tidyload.plans import sqltext as _q


@dataclass
class Batches:
    """Cleaned batches of one set of feeds, built lazily and shared by the checks."""

    order_feed: DataFrame
    payment_feed: DataFrame
    review_feed: DataFrame
    order_store: DataFrame

    @cached_property
    def parents(self) -> DataFrame:
        return clean.parent_order_ids(self.order_store, self.order_feed)

    @cached_property
    def orders(self) -> DataFrame:
        return clean.clean_orders(self.order_feed)

    @cached_property
    def payments_unfiltered(self) -> DataFrame:
        return clean.dedup_payments(self.payment_feed)

    @cached_property
    def reviews_unfiltered(self) -> DataFrame:
        return clean.dedup_reviews(self.review_feed)

    @cached_property
    def payments(self) -> DataFrame:
        return clean.clean_payments(self.payment_feed, self.parents)

    @cached_property
    def reviews(self) -> DataFrame:
        return clean.clean_reviews(self.review_feed, self.parents)

    @cached_property
    def stored_orders(self) -> DataFrame:
        return clean.stored_orders(self.order_store, self.order_feed)


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(b: Batches) -> DataFrame:
    return _union([not_null(b.orders, ORDERS), not_null(b.payments, PAYMENTS), not_null(b.reviews, REVIEWS)])


def check_primary_key(b: Batches) -> DataFrame:
    """Within-batch repeats, plus orders already stored (no payments or reviews are stored yet)."""
    return _union([primary_key(b.orders, ORDERS, b.order_store), primary_key(b.payments, PAYMENTS),
                   primary_key(b.reviews, REVIEWS)])


def check_bounds(b: Batches) -> DataFrame:
    return _union([bounds(b.orders, ORDERS), bounds(b.payments, PAYMENTS), bounds(b.reviews, REVIEWS)])


def check_foreign_key(b: Batches, filtered: bool = False) -> DataFrame:
    """Unknown-order rows of the deduplicated children, before (or with ``filtered``, after) the parent filter."""
    parents = {"orders": b.parents}
    pay = b.payments if filtered else b.payments_unfiltered
    rev = b.reviews if filtered else b.reviews_unfiltered
    return _union([foreign_key(pay, PAYMENTS, parents), foreign_key(rev, REVIEWS, parents)])


def _children(b: Batches) -> DataFrame:
    """Deduplicated payments and reviews as narrow rows: key, failed row checks, and whether the order is known."""
    payments = b.payments_unfiltered.select(
        F.lit("payments").alias("table_name"), "order_id", F.col("order_id").alias("key"),
        F.col("payment_sequential").alias("part"), row_violations(PAYMENTS).alias("failed"))
    reviews = b.reviews_unfiltered.select(
        F.lit("reviews").alias("table_name"), "order_id", F.col("review_id").alias("key"),
        F.lit(None).cast("bigint").alias("part"), row_violations(REVIEWS).alias("failed"))
    return flag_referenced(payments.unionByName(reviews), b.parents, "order_id", "known", ["key", "part"])


def load_gate(b: Batches) -> DataFrame:
    """Per table: batch rows, summed violations, and whether the batch may be appended.

    Each feed is cleaned once and both child feeds meet the parent ids in one join, which also
    settles the foreign keys. Rows, failed checks and repeated keys then come from one grouping.
    """
    orders = flag_referenced(b.orders, b.order_store, "order_id", "stored").select(
        F.lit("orders").alias("table_name"), F.col("order_id").alias("key"), F.lit(None).cast("bigint").alias("part"),
        (row_violations(ORDERS) + F.col("stored").cast("int")).alias("failed"))
    rows = orders.unionByName(_children(b).filter("known").select(*orders.columns))
    per_key = rows.groupBy("table_name", "key", "part").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("failed").alias("failed"))
    found = per_key.groupBy("table_name").agg(
        F.sum("rows").alias("batch_rows"), F.sum(F.col("failed") + F.col("rows") - 1).alias("violations"))
    tables = b.order_feed.sparkSession.createDataFrame([(t,) for t in ("orders", "payments", "reviews")], "table_name string")
    return tables.join(found, "table_name", "left").fillna(0).select(
        "table_name", "batch_rows", "violations",
        ((F.col("violations") == 0) & (F.col("batch_rows") > 0)).alias("may_load"))


def stage_row_counts(b: Batches, raw: dict[str, DataFrame]) -> DataFrame:
    """Rows per table at the raw, deduplicated and referenced stages, cleaning each feed once."""
    children, rows = _children(b), F.count(F.lit(1))

    def of(table: str):
        return F.col("table_name") == table

    frames = [df.agg(F.array(F.struct(F.lit(t).alias("table_name"), F.lit("raw").alias("stage"),
                                      rows.alias("row_count"))).alias("counts")) for t, df in raw.items()]
    frames.append(b.orders.agg(F.array(*[F.struct(F.lit("orders").alias("table_name"), F.lit(s).alias("stage"),
                                                  rows.alias("row_count"))
                                         for s in ("deduplicated", "referenced")]).alias("counts")))
    frames.append(children.agg(F.array(*[
        F.struct(F.lit(t).alias("table_name"), F.lit(s).alias("stage"), F.count_if(cond).alias("row_count"))
        for t in ("payments", "reviews")
        for s, cond in (("deduplicated", of(t)), ("referenced", of(t) & F.col("known")))]).alias("counts")))
    return _union(frames).select(F.inline("counts"))


def store_row_counts(b: Batches) -> DataFrame:
    """Rows of each stored table after a successful full load (no earlier payments or reviews)."""
    return table_counts({"orders": b.stored_orders, "payments": b.payments, "reviews": b.reviews})


# Reference SQL (DuckDB, over views named like the input tables) ---------------------

_REQUIRED = {
    "orders": ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
               "order_estimated_delivery_date"],
    "payments": ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"],
    "reviews": ["review_id", "order_id", "review_score", "review_creation_date"],
}
_BATCH = {"orders": "clean_orders", "payments": "clean_payments", "reviews": "clean_reviews"}

_NOT_NULL_BODY = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'not_null_{c}' AS constraint_name, count(*) FILTER (WHERE {c} IS NULL) "
    f"AS violations FROM {_BATCH[t]}" for t, cols in _REQUIRED.items() for c in cols)
CHECK_NOT_NULL_SQL = _q.with_ctes(_q.ALL_CTES, _NOT_NULL_BODY)

_PK_BODY = """
SELECT 'orders' AS table_name, 'primary_key' AS constraint_name,
       CAST((SELECT count(*) FROM clean_orders) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM clean_orders))
       + (SELECT count(*) FROM clean_orders WHERE order_id IN (SELECT order_id FROM order_store)) AS BIGINT)
       AS violations
UNION ALL
SELECT 'payments', 'primary_key', CAST((SELECT count(*) FROM clean_payments)
       - (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM clean_payments)) AS BIGINT)
UNION ALL
SELECT 'reviews', 'primary_key', CAST((SELECT count(*) FROM clean_reviews)
       - (SELECT count(*) FROM (SELECT DISTINCT review_id FROM clean_reviews)) AS BIGINT)"""
CHECK_PRIMARY_KEY_SQL = _q.with_ctes(_q.ALL_CTES, _PK_BODY)

CHECK_FOREIGN_KEY_SQL = _q.with_ctes(_q.ALL_CTES, """
SELECT 'payments' AS table_name, 'foreign_key_order_id' AS constraint_name, count(*) AS violations
FROM dedup_payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM parent_ids)
UNION ALL
SELECT 'reviews', 'foreign_key_order_id', count(*)
FROM dedup_reviews WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM parent_ids)""")

_BOUNDS = [
    ("orders", "order_id", "length(order_id) > 50"),
    ("orders", "customer_id", "length(customer_id) > 50"),
    ("orders", "order_status", "length(order_status) > 20"),
    ("payments", "order_id", "length(order_id) > 50"),
    ("payments", "payment_sequential", "payment_sequential NOT BETWEEN -2147483648 AND 2147483647"),
    ("payments", "payment_type", "length(payment_type) > 20"),
    ("payments", "payment_installments", "payment_installments NOT BETWEEN -2147483648 AND 2147483647"),
    ("payments", "payment_value", "abs(payment_value) > 99999999.99"),
    ("reviews", "review_id", "length(review_id) > 50"),
    ("reviews", "order_id", "length(order_id) > 50"),
    ("reviews", "review_score", "review_score NOT BETWEEN -128 AND 127"),
    ("reviews", "review_comment_title", "length(review_comment_title) > 255"),
    ("reviews", "review_comment_message", "strlen(review_comment_message) > 65535"),
]
_BOUNDS_BODY = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'bound_{c}' AS constraint_name, count(*) FILTER (WHERE {cond}) AS violations "
    f"FROM {_BATCH[t]}" for t, c, cond in _BOUNDS)
CHECK_BOUNDS_SQL = _q.with_ctes(_q.ALL_CTES, _BOUNDS_BODY)

LOAD_GATE_SQL = _q.with_ctes(_q.ALL_CTES + [
    f"checks AS ({_NOT_NULL_BODY}\nUNION ALL\n{_PK_BODY}\nUNION ALL\n{_BOUNDS_BODY})",
    """n AS (SELECT 'orders' AS table_name, count(*) AS batch_rows FROM clean_orders
       UNION ALL SELECT 'payments', count(*) FROM clean_payments
       UNION ALL SELECT 'reviews', count(*) FROM clean_reviews)""",
], """
SELECT n.table_name, n.batch_rows, CAST(sum(c.violations) AS BIGINT) AS violations,
       sum(c.violations) = 0 AND n.batch_rows > 0 AS may_load
FROM n JOIN checks c ON c.table_name = n.table_name GROUP BY n.table_name, n.batch_rows""")

STAGE_ROW_COUNTS_SQL = _q.with_ctes(_q.ALL_CTES, """
SELECT 'orders' AS table_name, 'raw' AS stage, count(*) AS row_count FROM order_feed
UNION ALL SELECT 'orders', 'deduplicated', count(*) FROM clean_orders
UNION ALL SELECT 'orders', 'referenced', count(*) FROM clean_orders
UNION ALL SELECT 'payments', 'raw', count(*) FROM payment_feed
UNION ALL SELECT 'payments', 'deduplicated', count(*) FROM dedup_payments
UNION ALL SELECT 'payments', 'referenced', count(*) FROM clean_payments
UNION ALL SELECT 'reviews', 'raw', count(*) FROM review_feed
UNION ALL SELECT 'reviews', 'deduplicated', count(*) FROM dedup_reviews
UNION ALL SELECT 'reviews', 'referenced', count(*) FROM clean_reviews""")

STORE_ROW_COUNTS_SQL = _q.with_ctes(_q.ALL_CTES, """
SELECT 'orders' AS table_name, count(*) AS row_count FROM stored_orders
UNION ALL SELECT 'payments', count(*) FROM clean_payments
UNION ALL SELECT 'reviews', count(*) FROM clean_reviews""")
