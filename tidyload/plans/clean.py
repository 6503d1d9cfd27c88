"""Cleaning pipelines: raw feed -> typed, filled, deduplicated, parent-checked batches.

Step order is part of the result:

* orders: null tokens -> timestamps parsed -> first row in file order per id;
* payments: null tokens -> numbers parsed -> missing sequence, instalments and
  amount filled -> first row per (order id, sequence) -> parent filter. A
  missing sequence is filled before dedup, so it can collide with a real 0;
* reviews: null tokens -> score, dates parsed -> score filled -> first row per
  review id -> parent filter. Dedup runs before the parent filter, so a review
  whose first copy is an orphan is lost even when a later copy is valid.

Parent ids are the stored orders (``order_store``) plus the ids of the cleaned
order batch. The cleaned batch holds exactly one row per distinct feed id, so
its ids are read straight from the feed's ``order_id`` column: the parent set
needs one pruned column scan, not the dedup shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.datasets import (
    FILE_ORDER,
    ORDER_COLUMNS,
    ORDER_TIMESTAMPS,
    PAYMENT_COLUMNS,
    REVIEW_COLUMNS,
)
from tidyload.functions import parse_amount, parse_timestamp, parse_whole, without_token
from tidyload.operators.clean import fill_defaults
from tidyload.operators.dedup import first_per_key
from tidyload.operators.integrity import keep_referenced
from tidyload.plans import sqltext as _q


# Lineage columns a raw frame may carry: landed feeds have source_row and
# landed_at, CSV files read by tidyload.sources.csv have source_offset and source_seq.
LINEAGE_COLUMNS = ["source_file", "source_row", "landed_at", "source_offset", "source_seq"]
CSV_ORDER = ["source_file", "source_offset", "source_seq"]


def lineage(raw: DataFrame) -> list[str]:
    return [c for c in LINEAGE_COLUMNS if c in raw.columns]


def file_order(raw: DataFrame) -> list[str]:
    """The columns giving file order: (source_file, source_row), or the CSV scan's order."""
    return FILE_ORDER if "source_row" in raw.columns else CSV_ORDER


def _nulled(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Lineage plus the given text columns with null tokens as NULL.

    A projection of its own: the parsers below reference each column several
    times, and Catalyst keeps a non-trivial projection separate rather than
    copying it into every reference, so each token test runs once per value.
    """
    return raw.select(*lineage(raw), *[without_token(c).alias(c) for c in columns])


def typed_orders(raw: DataFrame) -> DataFrame:
    """Lineage plus the eight order columns: tokens nulled, timestamps parsed, text exact."""
    n = _nulled(raw, ORDER_COLUMNS)
    return n.select(*lineage(raw), "order_id", "customer_id", "order_status",
                    *[parse_timestamp(c).alias(c) for c in ORDER_TIMESTAMPS])


def clean_orders(raw: DataFrame) -> DataFrame:
    """Typed orders, one per order id (null ids as one group), the first row in file order."""
    return first_per_key(typed_orders(raw), ["order_id"], file_order(raw)).select(*ORDER_COLUMNS)


def clean_order_updates(raw: DataFrame) -> DataFrame:
    """Typed order updates with lineage, each (source_file, source_row) once.

    Exact repeats of a landed file are identical rows, so the first copy per
    lineage key is the row itself.
    """
    return first_per_key(typed_orders(raw), FILE_ORDER, FILE_ORDER)


def feed_order_ids(order_feed: DataFrame) -> DataFrame:
    """Non-null order ids of the cleaned order batch (may repeat; used only for semi/anti joins)."""
    ids = order_feed.select(without_token("order_id").alias("order_id"))
    return ids.filter(F.col("order_id").isNotNull())


def parent_order_ids(order_store: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Ids of the stored orders after an orders load: the earlier loads plus the new batch."""
    return order_store.select("order_id").unionByName(feed_order_ids(order_feed))


def stored_orders(order_store: DataFrame, order_feed: DataFrame) -> DataFrame:
    """The stored orders table as a successful load leaves it: earlier rows plus the batch."""
    return order_store.select(*ORDER_COLUMNS).unionByName(clean_orders(order_feed))


def typed_payments(raw: DataFrame) -> DataFrame:
    """Lineage plus typed payment columns, before filling."""
    n = _nulled(raw, PAYMENT_COLUMNS)
    return n.select(
        *lineage(raw),
        "order_id",
        parse_whole("payment_sequential", "payment_sequential").alias("payment_sequential"),
        "payment_type",
        parse_whole("payment_installments", "payment_installments").alias("payment_installments"),
        parse_amount("payment_value", "payment_value").alias("payment_value"),
    )


def filled_payments(raw: DataFrame) -> DataFrame:
    """Typed payments with a missing sequence or instalment count as 0 and a missing amount as 0.00."""
    return fill_defaults(typed_payments(raw), {"payment_sequential": 0, "payment_installments": 0, "payment_value": 0})


def dedup_payments(raw: DataFrame) -> DataFrame:
    """Filled payments, first row in file order per (order_id, payment_sequential), lineage kept."""
    return first_per_key(filled_payments(raw), ["order_id", "payment_sequential"], file_order(raw))


def clean_payments(raw: DataFrame, parent_ids: DataFrame) -> DataFrame:
    """Payments as a load stores them: typed, filled, deduplicated, with a known parent order."""
    return keep_referenced(dedup_payments(raw), parent_ids, ["order_id"]).select(*PAYMENT_COLUMNS)


def typed_reviews(raw: DataFrame) -> DataFrame:
    """Lineage plus typed, filled review columns; title and message kept exactly."""
    n = _nulled(raw, REVIEW_COLUMNS)
    typed = n.select(
        *lineage(raw),
        "review_id",
        "order_id",
        parse_whole("review_score", "review_score", to="int").alias("review_score"),
        "review_comment_title",
        "review_comment_message",
        parse_timestamp("review_creation_date").cast("date").alias("review_creation_date"),
        parse_timestamp("review_answer_timestamp").alias("review_answer_timestamp"),
    )
    return fill_defaults(typed, {"review_score": 0})


def dedup_reviews(raw: DataFrame) -> DataFrame:
    """Typed reviews, first row in file order per review id, before the parent filter."""
    return first_per_key(typed_reviews(raw), ["review_id"], file_order(raw))


def clean_reviews(raw: DataFrame, parent_ids: DataFrame) -> DataFrame:
    """Reviews as a load stores them: dedup first, then only rows with a known parent order."""
    return keep_referenced(dedup_reviews(raw), parent_ids, ["order_id"]).select(*REVIEW_COLUMNS)


# Reference SQL of the cleaned batches (DuckDB, over views named like the input tables).

CLEAN_ORDERS_SQL = _q.with_ctes(_q.ORDERS_CTES, "SELECT * FROM clean_orders")
CLEAN_PAYMENTS_SQL = _q.with_ctes(_q.PAYMENTS_CTES, "SELECT * FROM clean_payments")
CLEAN_REVIEWS_SQL = _q.with_ctes(_q.REVIEWS_CTES, "SELECT * FROM clean_reviews")
CLEAN_ORDER_UPDATES_SQL = _q.with_ctes(
    [_q.typed_orders_cte("typed_updates", "order_updates")],
    "SELECT DISTINCT * FROM typed_updates")
