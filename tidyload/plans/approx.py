"""Approximate and sampled reports.

Sketches keep these queries at one pass with bounded memory per group:
HyperLogLog++ for distinct counts and Greenwald-Khanna summaries for
quantiles, both merged map-side. Sampling is decided per row from a hash of
a seed and the row's key, so it is reproducible and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.functions import without_token
from tidyload.functions.timestamps import micros_between

QUANTILES = (0.5, 0.9, 0.99)
# Relative standard deviation of the distinct-count sketch (2^14 registers).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_distinct_customers_by_month(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null customers per purchase month (null months left out)."""
    return (orders.filter(F.col("order_purchase_timestamp").isNotNull())
            .groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("purchase_month"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers")))


def _quantile_rows(df: DataFrame, group: list[str], value, label_cols) -> DataFrame:
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = df.groupBy(*group).agg(F.percentile_approx(value, qs, QUANTILE_ACCURACY).alias("vals"))
    return agg.select(*label_cols,
                      F.posexplode(F.arrays_zip(qs.alias("q"), F.col("vals").alias("v"))).alias("i", "qv"))


def approx_payment_value_quantiles(payments: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile amount per exact payment type (null a group)."""
    rows = _quantile_rows(payments, ["payment_type"], F.col("payment_value").cast("double"), ["payment_type"])
    return rows.select("payment_type", F.col("qv.q").alias("quantile"), F.col("qv.v").alias("value"))


def _hours(later: str, earlier: str):
    return micros_between(earlier, later) / 3.6e9


FULFILMENT_STEPS = (
    ("approval", "order_approved_at", "order_purchase_timestamp"),
    ("to_carrier", "order_delivered_carrier_date", "order_approved_at"),
    ("to_customer", "order_delivered_customer_date", "order_delivered_carrier_date"),
)


def approx_fulfilment_time_quantiles(orders: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile hours of each fulfilment step (both ends present)."""
    steps = F.explode(F.array(*[
        F.struct(F.lit(name).alias("step"), F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), _hours(a, b))
                 .alias("hours"))
        for name, a, b in FULFILMENT_STEPS
    ])).alias("s")
    long = orders.select(steps).select("s.step", "s.hours").filter(F.col("hours").isNotNull())
    rows = _quantile_rows(long, ["step"], F.col("hours"), ["step"])
    return rows.select("step", F.col("qv.q").alias("quantile"), F.col("qv.v").alias("hours"))


def approx_heavy_hitter_customers(order_feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all raw order rows, with their row counts.

    Counts are exact partial aggregates (one row per customer per map task
    after combining), compared against the total row count computed as a
    scalar subquery in the same plan; the result therefore has no false
    positives or misses at all.
    """
    cust = order_feed.select(without_token("customer_id").alias("customer_id"))
    total = order_feed.groupBy().agg(F.count(F.lit(1)))
    counts = (cust.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("est_rows")))
    return counts.filter(F.col("est_rows") >= F.lit(share) * total.scalar())


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by hash(seed, key)."""
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets))
    return df.filter(h < F.lit(int(round(fraction * buckets))))


def sample_reviews_by_score(reviews: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible 1% sample of reviews: every score's sample is about 1% of its reviews."""
    return sample_by_key(reviews.select("review_id", "review_score"), "review_id", fraction, seed)
