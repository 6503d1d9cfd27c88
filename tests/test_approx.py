"""Approximate and sampled reports checked against exact answers over the whole sf0.01 tables."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidyload import jobs
from tidyload.functions import without_token
from tidyload.plans import approx, checks
from tidyload.sources.feeds import Tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def batches(spark, folder):
    t = Tables(spark, folder)
    return checks.Batches(t.order_feed, t.payment_feed, t.review_feed, t.order_store)


def _rank_ok(values, v, q):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_distinct_customers_within_tolerance(spark, folder, batches):
    got = {r.purchase_month: r.approx_customers for r in jobs.approx_distinct_customers_by_month(spark, folder).collect()}
    exact = {r.m: r.n for r in batches.stored_orders.filter(F.col("order_purchase_timestamp").isNotNull())
             .groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("m"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= (1 if n < 20 else 0.05 * n), (m, got[m], n)


def test_payment_value_quantiles(spark, folder, batches):
    values = defaultdict(list)
    for r in batches.payments.select("payment_type", F.col("payment_value").cast("double").alias("v")).collect():
        values[r.payment_type].append(r.v)
    rows = jobs.approx_payment_value_quantiles(spark, folder).collect()
    assert len(rows) == 3 * len(values)
    for r in rows:
        assert _rank_ok(values[r.payment_type], r.value, r.quantile), r


def test_fulfilment_quantiles(spark, folder, batches):
    rows = jobs.approx_fulfilment_time_quantiles(spark, folder).collect()
    pdf = batches.stored_orders.toPandas()
    for r in rows:
        name, later, earlier = next(s for s in approx.FULFILMENT_STEPS if s[0] == r.step)
        d = pdf[[later, earlier]].dropna()
        hours = [float(x) for x in ((d[later] - d[earlier]).dt.total_seconds() / 3600.0)]
        assert any(math.isclose(r.hours, h, abs_tol=1e-6) for h in hours)
        near = min(hours, key=lambda h: abs(h - r.hours))
        assert _rank_ok(hours, near, r.quantile), r


def test_heavy_hitters(spark, folder):
    got = {r.customer_id: r.est_rows for r in jobs.approx_heavy_hitter_customers(spark, folder).collect()}
    feed = Tables(spark, folder).order_feed
    n = feed.count()
    exact = Counter(r.c for r in feed.select(without_token("customer_id").alias("c")).collect() if r.c is not None)
    for c, k in exact.items():
        if k >= 0.01 * n:
            assert c in got
        if k < 0.005 * n:
            assert c not in got
    for c, est in got.items():
        assert abs(est - exact[c]) <= 0.005 * n


def test_sample_is_reproducible_and_stratified(spark, folder, batches):
    a = sorted(tuple(r) for r in jobs.sample_reviews_by_score(spark, folder).collect())
    b = sorted(tuple(r) for r in jobs.sample_reviews_by_score(spark, folder).collect())
    assert a == b and len(set(a)) == len(a)
    per_score = Counter(r.review_score for r in batches.reviews.collect())
    sampled = Counter(s for _, s in a)
    for score, n in per_score.items():
        assert abs(sampled.get(score, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
