"""Reports over what order snapshots said and changed: the backlog of each month, and a log of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyload.datasets import ORDER_COLUMNS, ORDER_TIMESTAMPS
from tidyload.functions import folded, month_number, month_text
from tidyload.plans import clean
from tidyload.plans import sqltext as _q
from tidyload.plans.load import latest_updates

CLOSED = ("delivered", "canceled", "unavailable")


def order_backlog_by_month(order_feed: DataFrame, order_updates: DataFrame, order_store: DataFrame) -> DataFrame:
    """Open and overdue orders and the oldest open purchase at each month's end, as known then.

    Each order is reduced to its last snapshot of every landing month, which holds until the next one. Orders
    whose snapshots hold for the same months are then counted together, so that only these few groups, not
    the orders, are spread over the months.
    """
    feeds = order_feed.unionByName(order_updates)
    span = feeds.agg(F.min(month_number("landed_at")).alias("first"), F.max(month_number("landed_at")).alias("last")).first()
    if span.first is None:
        return order_feed.sparkSession.createDataFrame(
            [], "month string, open_orders bigint, overdue_orders bigint, oldest_purchase timestamp_ntz")
    landed = clean.typed_orders(feeds).select(
        "order_id", month_number("landed_at").alias("month"), F.struct("landed_at", "source_file", "source_row").alias("at"),
        F.struct(*ORDER_COLUMNS[2:]).alias("order"))
    landed = landed.filter(F.col("order_id").isNotNull()).groupBy("order_id", "month").agg(F.max_by("order", "at").alias("order"))
    stored = order_store.select("order_id", F.lit(span.first - 1).alias("month"), F.struct(*ORDER_COLUMNS[2:]).alias("order"))
    until = F.coalesce(F.lead("month").over(Window.partitionBy("order_id").orderBy("month")) - 1, F.lit(span.last))
    held = (landed.unionByName(stored).withColumn("until", until)
            .select(F.greatest("month", F.lit(span.first)).alias("month"), "until", "order.*"))
    status = folded("order_status")
    opened = held.filter((F.col("month") <= F.col("until")) & F.col("order_delivered_customer_date").isNull()
                         & ~F.coalesce(status.isin(*CLOSED), F.lit(False)))
    late = F.least(F.greatest("month", month_number("order_estimated_delivery_date")), F.col("until") + 1)
    groups = (opened.groupBy("month", "until", F.when(F.col("order_estimated_delivery_date").isNotNull(), late).alias("late"))
              .agg(F.count(F.lit(1)).alias("orders"), F.min("order_purchase_timestamp").alias("oldest")))
    spread = groups.withColumn("at", F.explode(F.sequence("month", "until")))
    counts = spread.groupBy("at").agg(F.sum("orders").alias("open_orders"),
                                      F.sum(F.when(F.col("late") <= F.col("at"), F.col("orders"))).alias("overdue_orders"),
                                      F.min("oldest").alias("oldest_purchase"))
    months = order_feed.sparkSession.range(span.first, span.last + 1).select(F.col("id").alias("at"))
    zero = F.lit(0).cast("bigint")
    return months.join(counts, "at", "left").select(
        month_text("at").alias("month"),
        F.coalesce("open_orders", zero).alias("open_orders"), F.coalesce("overdue_orders", zero).alias("overdue_orders"), "oldest_purchase")


def order_changes(stored: DataFrame, order_updates: DataFrame) -> DataFrame:
    """One row per order and column whose stored value the latest update of the order changes.

    An order not stored before has a row for each column, nulls included. Values are text, timestamps with
    six decimals. Written over the stored orders, the changes give exactly the merged ones. Only updated
    orders are looked up.
    """
    def text(c: str, column) -> F.Column:
        return F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS") if c in ORDER_TIMESTAMPS else column

    u = latest_updates(order_updates)
    before = stored.filter(F.col("order_id").isNotNull()).select(
        F.col("order_id").alias("stored_id"), *[F.col(c).alias(f"old_{c}") for c in ORDER_COLUMNS[1:]])
    j = u.join(before, u["order_id"] == before["stored_id"], "left")
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), text(c, F.col(f"old_{c}")).alias("old_value"),
                                 text(c, F.coalesce(c, f"old_{c}")).alias("new_value")) for c in ORDER_COLUMNS[1:]])
    new = F.col("stored_id").isNull()
    return (j.select("order_id", F.when(new, "inserted").otherwise("updated").alias("change"),
                     F.col("last_update_file").alias("update_file"), F.explode(columns).alias("v"))
            .filter((F.col("change") == "inserted") | ~F.col("v.old_value").eqNullSafe(F.col("v.new_value")))
            .select("order_id", "v.column_name", "change", "v.old_value", "v.new_value", "update_file"))


# Reference SQL (DuckDB, over views named like the input tables).

_OPEN = ("order_delivered_customer_date IS NULL AND coalesce(lower(trim(order_status, e' \\t\\n\\x0b\\x0c\\r')), '') "
         "NOT IN ('delivered', 'canceled', 'unavailable')")
ORDER_BACKLOG_SQL = _q.with_ctes([_q.TYPED_ORDERS, _q.typed_orders_cte("typed_updates", "order_updates"),
    """months AS (SELECT unnest(generate_series(date_trunc('month', min(landed_at)), max(landed_at), INTERVAL 1 MONTH)) AS month
       FROM (SELECT landed_at FROM typed_orders UNION ALL SELECT landed_at FROM typed_updates))""",
    """snapshots AS (SELECT * FROM typed_orders UNION ALL SELECT * FROM typed_updates
       UNION ALL SELECT NULL, NULL, NULL, * FROM order_store)""",
    """known AS (SELECT month, month + INTERVAL 1 MONTH AS month_end, s.*, row_number() OVER (PARTITION BY month, order_id
         ORDER BY landed_at DESC NULLS LAST, source_file DESC, source_row DESC) AS rn
       FROM months JOIN snapshots s ON landed_at IS NULL OR landed_at < month + INTERVAL 1 MONTH WHERE order_id IS NOT NULL)""",
], f"""
SELECT strftime(month, '%Y-%m'), count(*) FILTER (WHERE {_OPEN}),
  count(*) FILTER (WHERE {_OPEN} AND order_estimated_delivery_date < month_end),
  min(order_purchase_timestamp) FILTER (WHERE {_OPEN}) FROM known WHERE rn = 1 GROUP BY month""")

ORDER_CHANGES_SQL = _q.with_ctes(_q.MERGED_CTES, " UNION ALL ".join(f"""
SELECT m.order_id, '{c}', CASE WHEN s.order_id IS NULL THEN 'inserted' ELSE 'updated' END, {old}, {new}, last_update_file
FROM merged_orders m LEFT JOIN stored_orders s ON m.order_id = s.order_id
WHERE m.order_id IS NOT NULL AND (s.order_id IS NULL OR m.{c} IS DISTINCT FROM s.{c})""" for c, old, new in (
    (c, *(f"strftime({t}.{c}, '%Y-%m-%d %H:%M:%S.%f')" if c in ORDER_TIMESTAMPS else f"{t}.{c}" for t in "sm"))
    for c in ORDER_COLUMNS[1:])))
