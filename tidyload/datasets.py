"""The marketplace tables: raw feeds and the stored orders, payments and reviews.

Raw feeds are text exactly as landed, plus lineage: ``source_file`` and
``source_row`` give file order, ``landed_at`` the landing time. Stored tables
are typed; their limits mirror a relational schema of ``VARCHAR(50)`` ids,
``VARCHAR(20)`` categories, ``VARCHAR(255)`` titles, ``TEXT`` messages,
``INT`` counts, ``TINYINT`` scores and ``DECIMAL(10,2)`` amounts.
"""

from __future__ import annotations

from pyspark.sql import types as T

from tidyload.spec import ColumnSpec, ForeignKey, TableSpec

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1

LINEAGE = ["source_file", "source_row", "landed_at"]
FILE_ORDER = ["source_file", "source_row"]
LANDING_ORDER = ["landed_at", "source_file", "source_row"]

ORDER_TIMESTAMPS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
ORDER_COLUMNS = ["order_id", "customer_id", "order_status", *ORDER_TIMESTAMPS]
PAYMENT_COLUMNS = ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"]
REVIEW_COLUMNS = [
    "review_id",
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
]

ORDERS = TableSpec(
    name="orders",
    columns=(
        ColumnSpec("order_id", "string", "string", nullable=False, max_chars=50),
        ColumnSpec("customer_id", "string", "string", nullable=False, max_chars=50),
        ColumnSpec("order_status", "string", "string", nullable=False, max_chars=20),
        ColumnSpec("order_purchase_timestamp", "timestamp_ntz", "timestamp_ntz", nullable=False),
        ColumnSpec("order_approved_at", "timestamp_ntz", "timestamp_ntz"),
        ColumnSpec("order_delivered_carrier_date", "timestamp_ntz", "timestamp_ntz"),
        ColumnSpec("order_delivered_customer_date", "timestamp_ntz", "timestamp_ntz"),
        ColumnSpec("order_estimated_delivery_date", "timestamp_ntz", "timestamp_ntz", nullable=False),
    ),
    primary_key=("order_id",),
)

PAYMENTS = TableSpec(
    name="payments",
    columns=(
        ColumnSpec("order_id", "string", "string", nullable=False, max_chars=50),
        ColumnSpec("payment_sequential", "bigint", "int", nullable=False,
                   min_value=INT32_MIN, max_value=INT32_MAX),
        ColumnSpec("payment_type", "string", "string", nullable=False, max_chars=20),
        ColumnSpec("payment_installments", "bigint", "int", nullable=False,
                   min_value=INT32_MIN, max_value=INT32_MAX),
        ColumnSpec("payment_value", "decimal(18,2)", "decimal(10,2)", nullable=False,
                   max_abs="99999999.99"),
    ),
    primary_key=("order_id", "payment_sequential"),
    foreign_keys=(ForeignKey(("order_id",), "orders", ("order_id",)),),
)

REVIEWS = TableSpec(
    name="reviews",
    columns=(
        ColumnSpec("review_id", "string", "string", nullable=False, max_chars=50),
        ColumnSpec("order_id", "string", "string", nullable=False, max_chars=50),
        ColumnSpec("review_score", "int", "tinyint", nullable=False, min_value=-128, max_value=127),
        ColumnSpec("review_comment_title", "string", "string", max_chars=255),
        ColumnSpec("review_comment_message", "string", "string", max_bytes=65535),
        ColumnSpec("review_creation_date", "date", "date", nullable=False),
        ColumnSpec("review_answer_timestamp", "timestamp_ntz", "timestamp_ntz"),
    ),
    primary_key=("review_id",),
    foreign_keys=(ForeignKey(("order_id",), "orders", ("order_id",)),),
)

STORED = {"orders": ORDERS, "payments": PAYMENTS, "reviews": REVIEWS}


def _text_schema(columns: list[str]) -> T.StructType:
    return T.StructType(
        [
            T.StructField("source_file", T.StringType(), False),
            T.StructField("source_row", T.LongType(), False),
            T.StructField("landed_at", T.TimestampNTZType(), False),
        ]
        + [T.StructField(c, T.StringType(), True) for c in columns]
    )


# Declared read schemas of the raw feeds: lineage plus text columns.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "order_feed": _text_schema(ORDER_COLUMNS),
    "order_updates": _text_schema(ORDER_COLUMNS),
    "payment_feed": _text_schema(PAYMENT_COLUMNS),
    "review_feed": _text_schema(REVIEW_COLUMNS),
}

# Which stored table each feed loads into, and that table's key in the feed.
FEED_TABLE = {"order_feed": "orders", "payment_feed": "payments", "review_feed": "reviews"}

ORDER_STORE_SCHEMA = ORDERS.stored_schema()

# Time columns of each feed that hold a timestamp (or a date written as one).
FEED_TIME_COLUMNS = {
    "order_feed": ORDER_TIMESTAMPS,
    "order_updates": ORDER_TIMESTAMPS,
    "review_feed": ["review_creation_date", "review_answer_timestamp"],
}
