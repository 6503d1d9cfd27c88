"""Reports for finance: what instalments will still bring in, and how revenue figures grow as rows land late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyload.datasets import FILE_ORDER
from tidyload.functions import folded, month_number, month_text
from tidyload.operators.dedup import first_per_key
from tidyload.plans import clean
from tidyload.plans import sqltext as _q

MONEY = "decimal(28,2)"


def installment_receivables_by_month(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month, the instalments that fall due and the money still to come after it.

    A payment falls due in equal parts, one a month from its order's purchase month on. Parts are rounded down
    to cents and the first takes what is left over. Orders that were called off, or have no purchase time, bring
    in nothing. Payments with the same first month and number of parts are added up before they are spread:
    each such group starts one monthly amount and ends it again, whatever the number of payments or parts.
    """
    called_off = F.coalesce(folded("order_status").isin("canceled", "unavailable"), F.lit(False))
    due = orders.filter(~called_off & F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", month_number("order_purchase_timestamp").cast("bigint").alias("at"))
    cents = payments.select("order_id", F.greatest("payment_installments", F.lit(1)).alias("n"),
                            (F.col("payment_value") * 100).cast("bigint").alias("cents"))
    plans = (cents.withColumn("left_over", F.expr("pmod(cents, n)")).withColumn("part", F.expr("(cents - left_over) div n"))
             .join(due, "order_id").groupBy("at", "n")
             .agg(F.count(F.lit(1)).alias("parts"), F.sum(F.col("part").cast("decimal(20,0)")).alias("cents"),
                  F.sum(F.col("left_over").cast("decimal(20,0)")).alias("once")))
    none = F.lit(0).cast("decimal(30,0)")
    turns = F.array(F.struct("at", "parts", "cents", "once"),
                    F.struct((F.col("at") + F.col("n")).alias("at"), (-F.col("parts")).alias("parts"),
                             (-F.col("cents")).alias("cents"), none.alias("once")))
    months = plans.select(F.inline(turns)).groupBy("at").agg(*[F.sum(c).alias(c) for c in ("parts", "cents", "once")])
    # From here on there is at most one row per calendar month.
    in_order = Window.orderBy("at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    steps = months.select("at", F.lead("at").over(in_order).alias("next"), "once",
                          F.sum("parts").over(so_far).alias("parts"), F.sum("cents").over(so_far).alias("cents"))
    spread = steps.filter("next IS NOT NULL").select(
        F.explode(F.sequence("at", F.col("next") - 1)).alias("month"), "parts",
        (F.col("cents") + F.when(F.col("month") == F.col("at"), F.col("once")).otherwise(none)).alias("cents"))
    later = F.sum("cents").over(Window.orderBy("month").rowsBetween(1, Window.unboundedFollowing))
    return spread.select(month_text("month").alias("due_month"), "parts", (F.col("cents") / 100).cast(MONEY).alias("due_value"),
                         (F.coalesce(later, none) / 100).cast(MONEY).alias("later_value"))


def revenue_restatements(payment_feed: DataFrame, order_feed: DataFrame, order_store: DataFrame) -> DataFrame:
    """Per purchase month, what its revenue was reported as at the end of each month in which rows landed.

    A payment counts from the month in which both it and its order have landed; stored orders were there
    before. ``final_share`` is the part of the latest figure that was known by then.
    """
    landed = month_number("landed_at")
    paid = (clean.dedup_payments(payment_feed).groupBy("order_id", landed.alias("paid"))
            .agg(F.sum("payment_value").alias("value")))
    bought = month_number("order_purchase_timestamp").alias("bought")
    orders = (first_per_key(clean.typed_orders(order_feed), ["order_id"], FILE_ORDER).select("order_id", bought, landed.alias("placed"))
              .unionByName(order_store.select("order_id", bought, F.lit(None).cast("int").alias("placed"))))
    known = (paid.join(orders.filter("bought IS NOT NULL"), "order_id")
             .groupBy("bought", F.greatest("paid", "placed").alias("known")).agg(F.sum("value").alias("value")))
    # From here on there is at most one row per purchase month and landing month.
    each = Window.partitionBy("bought")
    upto = each.orderBy("known").rowsBetween(Window.unboundedPreceding, 0)
    steps = known.withColumn("last", F.max("known").over(Window.partitionBy())).select(
        "bought", "known", "value", F.sum("value").over(upto).alias("reported"), F.sum("value").over(each).alias("final"),
        F.coalesce(F.lead("known").over(each.orderBy("known")) - 1, "last").alias("until"))
    filled = steps.withColumn("month", F.explode(F.sequence("known", "until")))
    return filled.select(
        month_text("bought").alias("purchase_month"), month_text("month").alias("known_month"),
        F.when(F.col("month") == F.col("known"), F.col("value")).otherwise(F.lit(0)).cast(MONEY).alias("added_value"),
        F.col("reported").cast(MONEY).alias("reported_value"),
        F.when(F.col("final") != 0, F.col("reported").cast("double") / F.col("final").cast("double")).alias("final_share"))


# Reference SQL (DuckDB, over views named like the input tables).

INSTALLMENT_RECEIVABLES_SQL = _q.with_ctes([*_q.PAYMENTS_CTES, *_q.LATEST_CTES[1:],
    """due AS (SELECT date_trunc('month', order_purchase_timestamp) AS first_month, greatest(payment_installments, 1) AS n,
         CAST(payment_value * 100 AS BIGINT) AS cents
       FROM clean_payments JOIN latest_orders USING (order_id) WHERE order_purchase_timestamp IS NOT NULL
         AND coalesce(lower(trim(order_status, e' \\t\\n\\x0b\\x0c\\r')), '') NOT IN ('canceled', 'unavailable'))""",
    """parts AS (SELECT first_month + to_months(CAST(i AS INTEGER)) AS month, cents // n + CASE WHEN i = 0 THEN cents % n ELSE 0 END AS cents
       FROM (SELECT *, unnest(range(n)) AS i FROM due))""",
    "months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM parts)",
], """
SELECT strftime(m.month, '%Y-%m'), count(p.month), CAST(coalesce(sum(p.cents), 0) AS DECIMAL(28,0)) * 0.01,
  CAST(coalesce((SELECT sum(cents) FROM parts l WHERE l.month > m.month), 0) AS DECIMAL(28,0)) * 0.01
FROM months m LEFT JOIN parts p ON p.month = m.month GROUP BY m.month""")

REVENUE_RESTATEMENTS_SQL = _q.with_ctes([*_q.PAYMENTS_CTES,
    """paid AS (SELECT order_id, payment_value, landed_at FROM (SELECT t.*, f.landed_at, row_number() OVER (
         PARTITION BY t.order_id, payment_sequential ORDER BY source_file, source_row) AS rn
       FROM typed_payments t JOIN (SELECT DISTINCT source_file, source_row, landed_at FROM payment_feed) f
         USING (source_file, source_row)) WHERE rn = 1)""",
    """placed AS (SELECT order_id, order_purchase_timestamp, landed_at FROM (SELECT *, row_number() OVER (
         PARTITION BY order_id ORDER BY source_file, source_row) AS rn FROM typed_orders) WHERE rn = 1
       UNION ALL SELECT order_id, order_purchase_timestamp, NULL FROM order_store)""",
    """known AS (SELECT date_trunc('month', order_purchase_timestamp) AS bought,
         date_trunc('month', greatest(p.landed_at, o.landed_at)) AS month, payment_value AS value
       FROM paid p JOIN placed o USING (order_id) WHERE order_purchase_timestamp IS NOT NULL)""",
    """months AS (SELECT bought, unnest(generate_series(min(month), (SELECT max(month) FROM known), INTERVAL 1 MONTH)) AS month
       FROM known GROUP BY bought)""",
], """
SELECT strftime(m.bought, '%Y-%m'), strftime(m.month, '%Y-%m'), coalesce(sum(value) FILTER (WHERE k.month = m.month), 0),
  sum(value) FILTER (WHERE k.month <= m.month), CAST(sum(value) FILTER (WHERE k.month <= m.month) AS DOUBLE) / nullif(CAST(sum(value) AS DOUBLE), 0)
FROM months m JOIN known k ON k.bought = m.bought GROUP BY m.bought, m.month""")
