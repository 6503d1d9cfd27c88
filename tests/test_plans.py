"""Physical plan shapes: partial dedup before the shuffle, top-k without a global sort, no Python UDFs."""

import os

import pytest

from tidyload import jobs
from tidyload.plans import load
from tidyload.sources.feeds import Tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_dedup_limits_groups_before_the_shuffle(spark, folder):
    plan = jobs.clean_orders(spark, folder)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_k_is_take_ordered(spark, folder):
    assert "TakeOrderedAndProject" in _plan(jobs.top_payment_types(spark, folder))


@pytest.mark.parametrize("name", ["clean_payments", "clean_reviews", "review_comment_terms",
                                  "duplicate_key_counts", "order_status_history", "load_gate"])
def test_no_python_evaluation(spark, folder, name):
    plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().sparkPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_are_pruned(spark, folder):
    plan = jobs.orders_by_status(spark, folder)._jdf.queryExecution().sparkPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "order_feed" in line]
    assert scans and all("review_comment_message" not in s for s in scans)


def test_judged_orders_move_once(spark, folder):
    """Deduplicated orders meet the stored ids where they are; only the feed and the ids are moved."""
    t = Tables(spark, folder)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _plan(load.order_outcomes(t.order_feed, t.order_store)).count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
