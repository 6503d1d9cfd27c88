"""Reports that look ahead: how long deliveries take, and how many orders the next weeks will bring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyload.functions import folded
from tidyload.functions.timestamps import micros_between
from tidyload.plans import sqltext as _q
from tidyload.sources.tables import stage

DAY = 86_400_000_000


def delivery_time_survival(orders: DataFrame, order_feed: DataFrame, order_updates: DataFrame) -> DataFrame:
    """Share of orders still undelivered after each day, estimated with those under way (Kaplan-Meier).

    An order under way has been waited for until the latest landing in the feeds, and counts in all days
    up to then. Orders that were called off, or are called delivered without a date, are left out.
    """
    end = order_feed.select("landed_at").unionByName(order_updates.select("landed_at")).agg(F.max("landed_at")).first()[0]
    delivered = F.col("order_delivered_customer_date").isNotNull()
    gone = F.coalesce(folded("order_status").isin("delivered", "canceled", "unavailable"), F.lit(False))
    waited = micros_between("order_purchase_timestamp", F.coalesce("order_delivered_customer_date", F.lit(end).cast("timestamp_ntz")))
    days = (orders.filter(delivered | ~gone).select(delivered.alias("delivered"), waited.alias("waited")).filter("waited >= 0")
            .groupBy(F.floor(F.col("waited") / DAY).alias("day"))
            .agg(F.count_if("delivered").alias("delivered_orders"), F.count(F.lit(1)).alias("orders")))
    # One row per day of waiting reaches these windows.
    in_order = Window.orderBy("day")
    at_risk = days.withColumn("at_risk", F.sum("orders").over(in_order.rowsBetween(0, Window.unboundedFollowing)))
    left = F.product(1 - F.col("delivered_orders") / F.col("at_risk")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.filter("delivered_orders > 0").select("day", "delivered_orders", "at_risk", left.alias("undelivered_share"))


def forecast_daily_orders(orders: DataFrame, ahead: int = 28, history: int = 56) -> DataFrame:
    """Expected orders per day for the next ``ahead`` days, and for the last ``ahead`` days as a backtest.

    A day is expected to bring the daily mean of the ``history`` days before the forecast, moved towards the
    mean of its own weekday as far as weekdays differ by more than chance. ``history`` is in whole weeks.
    """
    counts = stage(orders.filter("order_purchase_timestamp IS NOT NULL")
                   .groupBy(F.col("order_purchase_timestamp").cast("date").alias("purchase_day"))
                   .agg(F.count(F.lit(1)).alias("orders")))
    last = counts.agg(F.max("purchase_day")).first()[0]
    if last is None:
        return counts.sparkSession.createDataFrame([], "purchase_day date, actual_orders bigint, expected_orders double")
    # Days are numbered from the last one with orders, which is 0.
    days = counts.sparkSession.range(1 - ahead - history, ahead + 1).select(
        F.col("id").alias("at"), F.date_add(F.lit(last), F.col("id").cast("int")).alias("purchase_day"), F.expr("pmod(id, 7)").alias("weekday"))
    days = days.join(counts, "purchase_day", "left").withColumn("orders", F.when(F.col("at") <= 0, F.coalesce("orders", F.lit(0))))
    weekdays = None
    for future, until in ((False, -ahead), (True, 0)):
        part = (days.filter(F.col("at").between(until - history + 1, until)).groupBy("weekday")
                .agg(F.avg("orders").alias("mean"), (F.var_samp("orders") / F.count("orders")).alias("chance"))
                .withColumn("future", F.lit(future)))
        weekdays = part if weekdays is None else weekdays.unionByName(part)
    every = Window.partitionBy("future")
    level, chance, spread = F.avg("mean").over(every), F.avg("chance").over(every), F.var_samp("mean").over(every)
    trust = F.when(spread > chance, 1 - chance / spread).otherwise(0.0)
    expected = weekdays.select("future", "weekday", (level + trust * (F.col("mean") - level)).alias("expected_orders"))
    return (days.filter(F.col("at") > -ahead).withColumn("future", F.col("at") > 0).join(expected, ["future", "weekday"])
            .select("purchase_day", F.col("orders").cast("bigint").alias("actual_orders"), "expected_orders"))


# Reference SQL (DuckDB, over views named like the input tables).

DELIVERY_TIME_SURVIVAL_SQL = _q.with_ctes([*_q.LATEST_CTES,
    """waits AS (SELECT order_delivered_customer_date IS NOT NULL AS delivered, epoch_us(coalesce(order_delivered_customer_date,
         (SELECT max(landed_at) FROM snapshots))) - epoch_us(order_purchase_timestamp) AS waited
       FROM latest_orders WHERE order_delivered_customer_date IS NOT NULL
         OR coalesce(lower(trim(order_status, e' \\t\\n\\x0b\\x0c\\r')), '') NOT IN ('delivered', 'canceled', 'unavailable'))""",
    f"spans AS (SELECT delivered, waited // {DAY} AS day FROM waits WHERE waited >= 0)",
    """days AS (SELECT d.day, d.n, (SELECT count(*) FROM spans s WHERE s.day >= d.day) AS at_risk
       FROM (SELECT day, count(*) AS n FROM spans WHERE delivered GROUP BY day) d)""",
], """
SELECT day, n, at_risk, (SELECT product(1 - e.n / e.at_risk) FROM days e WHERE e.day <= d.day) FROM days d""")
