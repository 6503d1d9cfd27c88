"""SQL text shared by the reference queries that state each job's result in plain SQL.

The reference queries run on DuckDB over views named like the input tables
(``order_feed``, ``payment_feed``, ``review_feed``, ``order_updates``,
``order_store``). They state each job's result a second, independent way,
in plain SQL, and the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from tidyload.functions.nulls import NULL_TOKENS

TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS) + ")"
# A date, optionally followed by a time of day with hours 00-23.
TIMESTAMP_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"


def nt(col: str) -> str:
    """Null tokens as NULL."""
    return f"(CASE WHEN {col} IN {TOKENS} THEN NULL ELSE {col} END)"


def ts(col: str) -> str:
    """Strict timestamp parse of token-nulled text."""
    v = nt(col)
    return f"(CASE WHEN regexp_full_match({v}, '{TIMESTAMP_RE}') THEN try_cast({v} AS TIMESTAMP) END)"


def whole(col: str) -> str:
    """Whole-number text (an all-zero fraction allowed) as BIGINT."""
    return f"CAST(regexp_replace({nt(col)}, '\\.0*$', '') AS BIGINT)"


def amount(col: str) -> str:
    """Decimal text rounded to cents."""
    return f"CAST({nt(col)} AS DECIMAL(18,2))"


def with_ctes(ctes: list[str], body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


ORDER_TS = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
            "order_delivered_customer_date", "order_estimated_delivery_date"]
ORDER_COLS = ["order_id", "customer_id", "order_status", *ORDER_TS]


def typed_orders_cte(name: str, source: str) -> str:
    cols = ", ".join([nt("order_id") + " AS order_id", nt("customer_id") + " AS customer_id",
                      nt("order_status") + " AS order_status"] + [f"{ts(c)} AS {c}" for c in ORDER_TS])
    return f"{name} AS (SELECT source_file, source_row, landed_at, {cols} FROM {source})"


TYPED_ORDERS = typed_orders_cte("typed_orders", "order_feed")
CLEAN_ORDERS = (
    "clean_orders AS (SELECT " + ", ".join(ORDER_COLS) + " FROM (SELECT *, row_number() OVER "
    "(PARTITION BY order_id ORDER BY source_file, source_row) AS rn FROM typed_orders) WHERE rn = 1)"
)
PARENT_IDS = ("parent_ids AS (SELECT order_id FROM order_store UNION ALL "
              "SELECT order_id FROM clean_orders WHERE order_id IS NOT NULL)")
STORED_ORDERS = ("stored_orders AS (SELECT " + ", ".join(ORDER_COLS) + " FROM order_store "
                 "UNION ALL SELECT * FROM clean_orders)")
TYPED_PAYMENTS = (
    "typed_payments AS (SELECT source_file, source_row, " + nt("order_id") + " AS order_id, "
    f"coalesce({whole('payment_sequential')}, 0) AS payment_sequential, "
    + nt("payment_type") + " AS payment_type, "
    f"coalesce({whole('payment_installments')}, 0) AS payment_installments, "
    f"coalesce({amount('payment_value')}, CAST(0 AS DECIMAL(18,2))) AS payment_value FROM payment_feed)"
)
PAYMENT_COLS = ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"]
DEDUP_PAYMENTS = (
    "dedup_payments AS (SELECT " + ", ".join(PAYMENT_COLS) + " FROM (SELECT *, row_number() OVER "
    "(PARTITION BY order_id, payment_sequential ORDER BY source_file, source_row) AS rn "
    "FROM typed_payments) WHERE rn = 1)"
)
CLEAN_PAYMENTS = ("clean_payments AS (SELECT * FROM dedup_payments "
                  "WHERE order_id IN (SELECT order_id FROM parent_ids))")
REVIEW_COLS = ["review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
               "review_creation_date", "review_answer_timestamp"]
TYPED_REVIEWS = (
    "typed_reviews AS (SELECT source_file, source_row, " + nt("review_id") + " AS review_id, "
    + nt("order_id") + " AS order_id, "
    f"CAST(coalesce({whole('review_score')}, 0) AS INTEGER) AS review_score, "
    + nt("review_comment_title") + " AS review_comment_title, "
    + nt("review_comment_message") + " AS review_comment_message, "
    f"CAST({ts('review_creation_date')} AS DATE) AS review_creation_date, "
    f"{ts('review_answer_timestamp')} AS review_answer_timestamp FROM review_feed)"
)
DEDUP_REVIEWS = (
    "dedup_reviews AS (SELECT " + ", ".join(REVIEW_COLS) + " FROM (SELECT *, row_number() OVER "
    "(PARTITION BY review_id ORDER BY source_file, source_row) AS rn FROM typed_reviews) WHERE rn = 1)"
)
CLEAN_REVIEWS = ("clean_reviews AS (SELECT * FROM dedup_reviews "
                 "WHERE order_id IN (SELECT order_id FROM parent_ids))")

# The cleaned batches and the stored orders, as CTE lists usable by any query.
ORDERS_CTES = [TYPED_ORDERS, CLEAN_ORDERS, STORED_ORDERS]
PAYMENTS_CTES = [TYPED_ORDERS, CLEAN_ORDERS, PARENT_IDS, TYPED_PAYMENTS, DEDUP_PAYMENTS, CLEAN_PAYMENTS]
REVIEWS_CTES = [TYPED_ORDERS, CLEAN_ORDERS, PARENT_IDS, TYPED_REVIEWS, DEDUP_REVIEWS, CLEAN_REVIEWS]
ALL_CTES = [TYPED_ORDERS, CLEAN_ORDERS, STORED_ORDERS, PARENT_IDS, TYPED_PAYMENTS, DEDUP_PAYMENTS,
            CLEAN_PAYMENTS, TYPED_REVIEWS, DEDUP_REVIEWS, CLEAN_REVIEWS]

# The stored orders with the latest update of each applied.
MERGED_CTES = ORDERS_CTES + [
    typed_orders_cte("typed_updates", "order_updates"),
    """latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
       ORDER BY source_file DESC, source_row DESC) AS rn FROM (SELECT DISTINCT * FROM typed_updates)
       WHERE order_id IS NOT NULL) WHERE rn = 1)""",
    "stored AS (SELECT *, true AS present FROM stored_orders)",
    "merged_orders AS (SELECT coalesce(s.order_id, u.order_id) AS order_id, " + ", ".join(
        f"CASE WHEN s.present IS NULL THEN u.{c} ELSE coalesce(u.{c}, s.{c}) END AS {c}" for c in ORDER_COLS[1:])
    + ", u.source_file AS last_update_file FROM stored s FULL OUTER JOIN latest u ON s.order_id = u.order_id)",
]

# The latest known state of every order, from all snapshots in the feeds.
LATEST_CTES = [
    TYPED_ORDERS, typed_orders_cte("typed_updates", "order_updates"),
    """snapshots AS (SELECT *, 1 AS feed FROM typed_orders UNION ALL SELECT *, 2 FROM typed_updates
       UNION ALL SELECT NULL, NULL, NULL, *, 0 FROM order_store)""",
    "latest_orders AS (SELECT order_id, " + ", ".join(
        f"last({c} ORDER BY landed_at NULLS FIRST, source_file, source_row, feed) FILTER (WHERE {c} IS NOT NULL) AS {c}"
        for c in ORDER_COLS[1:]) + " FROM snapshots WHERE order_id IS NOT NULL GROUP BY order_id)",
]
