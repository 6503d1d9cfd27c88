"""Reports over the stored tables.

Inputs are the stored orders (earlier loads plus the cleaned batch), cleaned
payments and cleaned reviews. Grouping keys compare text exactly (case and
spaces matter) and a null key forms its own group. Aggregations are partial
+ final hash aggregates, so the guest-checkout customer or any other hot key
is pre-aggregated on the map side; top-k reports plan as
``TakeOrderedAndProject``; exact money sums stay decimal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyload.functions import letter_terms
from tidyload.functions.timestamps import micros_between
from tidyload.operators.summary import average, count_by, top_k
from tidyload.plans import sqltext as _q

MONEY = "decimal(28,2)"


def _month(c: str):
    return F.date_format(F.col(c), "yyyy-MM")


def _sum_money(c: str = "payment_value"):
    return F.sum(c).cast(MONEY)


# Core reports -------------------------------------------------------------------

def orders_by_status(orders: DataFrame) -> DataFrame:
    """Orders per exact status; unordered."""
    return count_by(orders, ["order_status"], "status_count")


def top_payment_types(payments: DataFrame, k: int = 3) -> DataFrame:
    """The k payment types with most payment rows; ties by type ascending, null first."""
    counts = count_by(payments, ["payment_type"], "payment_count")
    return top_k(counts, "payment_count", k, [F.col("payment_type").asc_nulls_first()])


def top_review_scores(reviews: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent scores (filled zeros form a group); the count is of reviews."""
    counts = count_by(reviews, ["review_score"], "orders_count")
    return top_k(counts, "orders_count", k, ["review_score"])


def orders_with_most_payments(payments: DataFrame, k: int = 3) -> DataFrame:
    """The k orders with most payment rows; ties by order id ascending (code point order)."""
    counts = count_by(payments, ["order_id"], "payment_count")
    return top_k(counts, "payment_count", k, ["order_id"])


def average_review_score(reviews: DataFrame) -> DataFrame:
    """Mean score, filled zeros included, rounded to 4 decimals half away from zero."""
    return average(reviews, "review_score", "average_review_score", decimals=4)


# Order reports -----------------------------------------------------------------

def monthly_orders_by_status(orders: DataFrame) -> DataFrame:
    """Orders per purchase month and exact status, with the status's share of the month."""
    counts = (orders.groupBy(_month("order_purchase_timestamp").alias("purchase_month"), "order_status")
              .agg(F.count(F.lit(1)).alias("order_count")))
    # The window runs over the aggregated rows: at most one per (month, status).
    month_total = F.sum("order_count").over(Window.partitionBy("purchase_month"))
    return counts.withColumn("share", F.col("order_count") / month_total)


def delivery_performance_by_month(orders: DataFrame) -> DataFrame:
    """Delivered orders, late deliveries and mean delivery days per purchase month."""
    d = orders.filter(F.col("order_purchase_timestamp").isNotNull()
                      & F.col("order_delivered_customer_date").isNotNull()
                      & F.col("order_estimated_delivery_date").isNotNull())
    seconds = micros_between("order_purchase_timestamp", "order_delivered_customer_date") / 1e6
    return (d.groupBy(_month("order_purchase_timestamp").alias("purchase_month"))
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.count_if(F.col("order_delivered_customer_date")
                            > F.col("order_estimated_delivery_date")).alias("late_orders"),
                 F.avg(seconds / 86400.0).alias("avg_delivery_days"))
            .select("purchase_month", "delivered_orders", "late_orders",
                    (F.col("late_orders") / F.col("delivered_orders")).alias("late_share"),
                    "avg_delivery_days"))


def customer_order_counts(orders: DataFrame) -> DataFrame:
    """Orders and first/last purchase per exact customer id (null a group)."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Per first-purchase month cohort and months since: active members and cohort size.

    Orders are first reduced to distinct (customer, month) pairs by a partially
    aggregated ``groupBy``, so a customer holding a large share of orders
    contributes at most one row per month. The cohort month is then a minimum
    over each customer's pairs (a window whose groups are bounded by the
    number of months), and both counts are aggregates of those pairs: the
    orders are cleaned once and never joined back.
    """
    active = (orders.filter(F.col("customer_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
              .select("customer_id", F.trunc(F.col("order_purchase_timestamp").cast("date"), "month")
                      .alias("month"))
              .distinct())
    pairs = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    counted = pairs.groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    # Offset 0 holds every member of the cohort, so its count is the cohort size.
    sizes = counted.filter(F.col("month_offset") == 0).select("cohort", F.col("active_customers").alias("cohort_size"))
    return counted.join(sizes, "cohort").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "month_offset",
        "active_customers", "cohort_size")


def orders_without(orders: DataFrame, children: DataFrame) -> DataFrame:
    """Stored orders (non-null id) that no child row refers to."""
    return (orders.filter(F.col("order_id").isNotNull())
            .join(children.select("order_id"), "order_id", "left_anti")
            .select("order_id", "order_status", "order_purchase_timestamp"))


# Payment reports ---------------------------------------------------------------

def payment_value_by_type(payments: DataFrame) -> DataFrame:
    """Count, exact total, mean and zero amounts per exact payment type."""
    return (payments.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 _sum_money().alias("total_value"),
                 F.count_if(F.col("payment_value") == 0).alias("zero_count"))
            .select("payment_type", "payment_count", "total_value",
                    (F.col("total_value").cast("double") / F.col("payment_count")).alias("avg_value"),
                    "zero_count"))


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: payment rows, exact total, most instalments and distinct non-null types."""
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        _sum_money().alias("total_value"),
        F.max("payment_installments").alias("max_installments"),
        F.count_distinct("payment_type").alias("type_count"),
    )


def installments_by_payment_type(payments: DataFrame) -> DataFrame:
    """Count and exact total per (exact payment type, instalments)."""
    return payments.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payment_count"), _sum_money().alias("total_value"))


def multi_method_orders(payments: DataFrame) -> DataFrame:
    """Orders paid with two or more distinct non-null payment types (sorted by code point)."""
    per = payments.groupBy("order_id").agg(
        F.array_sort(F.collect_set("payment_type")).alias("types"),
        F.count(F.lit(1)).alias("payments"),
        _sum_money().alias("total_value"),
    )
    return per.filter(F.size("types") >= 2)


def payment_sequence_gaps(payments: DataFrame) -> DataFrame:
    """Orders whose payment sequence numbers are not exactly 1..n.

    With n rows and distinct sequence numbers per order (the primary key),
    the set equals 1..n exactly when min = 1 and max = n.
    """
    per = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.min("payment_sequential").alias("min_sequential"),
        F.max("payment_sequential").alias("max_sequential"),
        F.count_distinct("payment_sequential").alias("distinct_sequential"),
    )
    exact = ((F.col("min_sequential") == 1) & (F.col("max_sequential") == F.col("payments"))
             & (F.col("distinct_sequential") == F.col("payments")))
    return per.filter(~exact).select("order_id", "payments", "min_sequential", "max_sequential")


def top_customers_by_spend(payments: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest exact payment total; ties by customer id ascending.

    Payments are first summed per order (partial aggregation), so the join to
    orders carries one row per paid order, not per payment.
    """
    per_order = payments.groupBy("order_id").agg(F.sum("payment_value").alias("order_total"))
    joined = per_order.join(orders.select("order_id", "customer_id"), "order_id").filter(
        F.col("customer_id").isNotNull())
    per_customer = joined.groupBy("customer_id").agg(
        F.sum("order_total").cast(MONEY).alias("total_value"),
        F.count_distinct("order_id").alias("orders"))
    top = top_k(per_customer, "total_value", k, ["customer_id"])
    # The window numbers at most k rows, after the limit.
    return top.select(
        F.row_number().over(Window.orderBy(F.col("total_value").desc(), "customer_id")).alias("rank"),
        "customer_id", "total_value", "orders")


def daily_revenue_running_total(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Exact payment total per purchase day of the order, with a running total over days."""
    per_order = payments.groupBy("order_id").agg(F.sum("payment_value").alias("order_total"))
    days = (per_order.join(orders.select("order_id", "order_purchase_timestamp"), "order_id")
            .filter(F.col("order_purchase_timestamp").isNotNull())
            .groupBy(F.col("order_purchase_timestamp").cast("date").alias("purchase_day"))
            .agg(F.sum("order_total").cast(MONEY).alias("day_value")))
    # One row per calendar day reaches this window, a size bounded by the date range, not the data.
    running = F.sum("day_value").over(
        Window.orderBy("purchase_day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.withColumn("running_total", running.cast("decimal(38,2)"))


# Review reports ----------------------------------------------------------------

def review_response_times(reviews: DataFrame) -> DataFrame:
    """Per creation month: reviews, answered, mean hours to answer, answers before creation."""
    midnight = F.col("review_creation_date").cast("timestamp_ntz")
    answered = F.col("review_answer_timestamp").isNotNull()
    both = answered & F.col("review_creation_date").isNotNull()
    hours = micros_between(midnight, "review_answer_timestamp") / 3.6e9
    return reviews.groupBy(_month("review_creation_date").alias("creation_month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(answered).alias("answered"),
        F.avg(F.when(both, hours)).alias("avg_response_hours"),
        F.count_if(both & (F.col("review_answer_timestamp") < midnight)).alias("answered_before_created"),
    )


def review_score_by_delivery_delay(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean score and share of scores 1-2 per delivery-delay bucket of the reviewed order."""
    o = orders.select("order_id", "order_delivered_customer_date", "order_estimated_delivery_date")
    j = reviews.select("order_id", "review_score").join(o, "order_id")
    delay = micros_between("order_estimated_delivery_date", "order_delivered_customer_date")
    bucket = (F.when(F.col("order_delivered_customer_date").isNull()
                     | F.col("order_estimated_delivery_date").isNull(), "not_delivered")
              .when(delay <= 0, "on_time")
              .when(delay <= 7 * 86400 * 1_000_000, "late_1_7")
              .otherwise("late_over_7"))
    return j.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("avg_score"),
        (F.count_if(F.col("review_score").isin(1, 2)) / F.count(F.lit(1))).alias("low_share"),
    )


def review_comment_terms(reviews: DataFrame, k: int = 100) -> DataFrame:
    """The k most used letter terms of review messages, with how many reviews use each.

    Whole messages are split into terms on the executors; counts per
    (review, term) are aggregated first, then per term, so a very common term
    is combined map-side at both steps.
    """
    terms = (reviews.filter(F.col("review_comment_message").isNotNull())
             .select("review_id", F.explode(letter_terms("review_comment_message")).alias("term")))
    per_review = terms.groupBy("review_id", "term").agg(F.count(F.lit(1)).alias("n"))
    per_term = per_review.groupBy("term").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("reviews"))
    top = top_k(per_term, "occurrences", k, ["term"])
    return top.select(
        F.row_number().over(Window.orderBy(F.col("occurrences").desc(), "term")).alias("rank"),
        "term", "occurrences", "reviews")


# Reference SQL (DuckDB, over views named like the input tables) ---------------------

ORDERS_BY_STATUS_SQL = _q.with_ctes(_q.ORDERS_CTES, """
SELECT order_status, count(*) AS status_count FROM stored_orders GROUP BY order_status""")

TOP_PAYMENT_TYPES_SQL = _q.with_ctes(_q.PAYMENTS_CTES, """
SELECT payment_type, count(*) AS payment_count FROM clean_payments GROUP BY payment_type
ORDER BY payment_count DESC, payment_type ASC NULLS FIRST LIMIT 3""")

TOP_REVIEW_SCORES_SQL = _q.with_ctes(_q.REVIEWS_CTES, """
SELECT review_score, count(*) AS orders_count FROM clean_reviews GROUP BY review_score
ORDER BY orders_count DESC, review_score LIMIT 3""")

ORDERS_WITH_MOST_PAYMENTS_SQL = _q.with_ctes(_q.PAYMENTS_CTES, """
SELECT order_id, count(*) AS payment_count FROM clean_payments GROUP BY order_id
ORDER BY payment_count DESC, order_id LIMIT 3""")

AVERAGE_REVIEW_SCORE_SQL = _q.with_ctes(_q.REVIEWS_CTES, """
SELECT CAST(round(CAST(sum(review_score) AS DECIMAL(38,10)) / count(*), 4) AS DOUBLE) AS average_review_score
FROM clean_reviews""")

MONTHLY_ORDERS_BY_STATUS_SQL = _q.with_ctes(_q.ORDERS_CTES, """
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, order_status,
       count(*) AS order_count,
       count(*) / sum(count(*)) OVER (PARTITION BY strftime(order_purchase_timestamp, '%Y-%m')) AS share
FROM stored_orders GROUP BY 1, 2""")

DELIVERY_PERFORMANCE_BY_MONTH_SQL = _q.with_ctes(_q.ORDERS_CTES, """
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
       count(*) AS delivered_orders,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late_orders,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) / count(*) AS late_share,
       avg((epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp)) / 86400.0) AS avg_delivery_days
FROM stored_orders
WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
  AND order_estimated_delivery_date IS NOT NULL
GROUP BY 1""")

CUSTOMER_ORDER_COUNTS_SQL = _q.with_ctes(_q.ORDERS_CTES, """
SELECT customer_id, count(*) AS order_count, min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase
FROM stored_orders GROUP BY customer_id""")

CUSTOMER_COHORT_RETENTION_SQL = _q.with_ctes(_q.ORDERS_CTES + [
    """active AS (SELECT DISTINCT customer_id, date_trunc('month', order_purchase_timestamp) AS m
       FROM stored_orders WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL)""",
    "firsts AS (SELECT customer_id, min(m) AS cohort FROM active GROUP BY customer_id)",
    "sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)",
], """
SELECT strftime(f.cohort, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', f.cohort, a.m) AS INTEGER) AS month_offset,
       count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM active a JOIN firsts f USING (customer_id) JOIN sizes s ON s.cohort = f.cohort
GROUP BY 1, 2""")

ORDERS_WITHOUT_REVIEW_SQL = _q.with_ctes(_q.ALL_CTES, """
SELECT order_id, order_status, order_purchase_timestamp FROM stored_orders s
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_reviews r WHERE r.order_id = s.order_id)""")

ORDERS_WITHOUT_PAYMENT_SQL = _q.with_ctes(_q.ALL_CTES, """
SELECT order_id, order_status, order_purchase_timestamp FROM stored_orders s
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_payments p WHERE p.order_id = s.order_id)""")

PAYMENT_VALUE_BY_TYPE_SQL = _q.with_ctes(_q.PAYMENTS_CTES, """
SELECT payment_type, count(*) AS payment_count, CAST(sum(payment_value) AS DECIMAL(28,2)) AS total_value,
       CAST(sum(payment_value) AS DOUBLE) / count(*) AS avg_value,
       count(*) FILTER (WHERE payment_value = 0) AS zero_count
FROM clean_payments GROUP BY payment_type""")

ORDER_PAYMENT_TOTALS_SQL = _q.with_ctes(_q.PAYMENTS_CTES, """
SELECT order_id, count(*) AS payments, CAST(sum(payment_value) AS DECIMAL(28,2)) AS total_value,
       max(payment_installments) AS max_installments, count(DISTINCT payment_type) AS type_count
FROM clean_payments GROUP BY order_id""")

INSTALLMENTS_BY_PAYMENT_TYPE_SQL = _q.with_ctes(_q.PAYMENTS_CTES, """
SELECT payment_type, payment_installments, count(*) AS payment_count,
       CAST(sum(payment_value) AS DECIMAL(28,2)) AS total_value
FROM clean_payments GROUP BY 1, 2""")

MULTI_METHOD_ORDERS_SQL = _q.with_ctes(_q.PAYMENTS_CTES, """
SELECT order_id, list_sort(list(DISTINCT payment_type) FILTER (WHERE payment_type IS NOT NULL)) AS types,
       count(*) AS payments, CAST(sum(payment_value) AS DECIMAL(28,2)) AS total_value
FROM clean_payments GROUP BY order_id HAVING count(DISTINCT payment_type) >= 2""")

PAYMENT_SEQUENCE_GAPS_SQL = _q.with_ctes(_q.PAYMENTS_CTES, """
SELECT order_id, count(*) AS payments, min(payment_sequential) AS min_sequential,
       max(payment_sequential) AS max_sequential
FROM clean_payments GROUP BY order_id
HAVING list_sort(list(payment_sequential)) <> generate_series(1, count(*))""")

TOP_CUSTOMERS_BY_SPEND_SQL = _q.with_ctes(_q.ALL_CTES + [
    """spend AS (SELECT o.customer_id, CAST(sum(p.payment_value) AS DECIMAL(28,2)) AS total_value,
       count(DISTINCT p.order_id) AS orders
       FROM clean_payments p JOIN stored_orders o ON p.order_id = o.order_id
       WHERE o.customer_id IS NOT NULL GROUP BY o.customer_id)""",
], """
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, customer_id) AS INTEGER) AS rank,
       customer_id, total_value, orders
FROM spend ORDER BY total_value DESC, customer_id LIMIT 10""")

DAILY_REVENUE_RUNNING_TOTAL_SQL = _q.with_ctes(_q.ALL_CTES + [
    """days AS (SELECT CAST(o.order_purchase_timestamp AS DATE) AS purchase_day,
       CAST(sum(p.payment_value) AS DECIMAL(28,2)) AS day_value
       FROM clean_payments p JOIN stored_orders o ON p.order_id = o.order_id
       WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1)""",
], """
SELECT purchase_day, day_value,
       CAST(sum(day_value) OVER (ORDER BY purchase_day ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS running_total
FROM days""")

REVIEW_RESPONSE_TIMES_SQL = _q.with_ctes(_q.REVIEWS_CTES, """
SELECT strftime(review_creation_date, '%Y-%m') AS creation_month, count(*) AS reviews,
       count(review_answer_timestamp) AS answered,
       avg((epoch(review_answer_timestamp) - epoch(CAST(review_creation_date AS TIMESTAMP))) / 3600.0)
         FILTER (WHERE review_answer_timestamp IS NOT NULL AND review_creation_date IS NOT NULL)
         AS avg_response_hours,
       count(*) FILTER (WHERE review_answer_timestamp < CAST(review_creation_date AS TIMESTAMP))
         AS answered_before_created
FROM clean_reviews GROUP BY 1""")

REVIEW_SCORE_BY_DELIVERY_DELAY_SQL = _q.with_ctes(_q.ALL_CTES, """
SELECT CASE WHEN o.order_delivered_customer_date IS NULL OR o.order_estimated_delivery_date IS NULL
            THEN 'not_delivered'
            WHEN o.order_delivered_customer_date <= o.order_estimated_delivery_date THEN 'on_time'
            WHEN o.order_delivered_customer_date <= o.order_estimated_delivery_date + INTERVAL 7 DAY
            THEN 'late_1_7'
            ELSE 'late_over_7' END AS bucket,
       count(*) AS reviews, avg(r.review_score) AS avg_score,
       count(*) FILTER (WHERE r.review_score IN (1, 2)) / count(*) AS low_share
FROM clean_reviews r JOIN stored_orders o ON r.order_id = o.order_id GROUP BY 1""")

REVIEW_COMMENT_TERMS_SQL = _q.with_ctes(_q.REVIEWS_CTES + [
    """msgs AS (SELECT row_number() OVER () AS rid, review_comment_message AS m FROM clean_reviews
       WHERE review_comment_message IS NOT NULL)""",
    "terms AS (SELECT rid, lower(unnest(regexp_extract_all(m, '\\p{L}+'))) AS term FROM msgs)",
    """counted AS (SELECT term, count(*) AS occurrences, count(DISTINCT rid) AS reviews
       FROM terms GROUP BY term)""",
], """
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, term) AS INTEGER) AS rank, term, occurrences, reviews
FROM counted ORDER BY occurrences DESC, term LIMIT 100""")
