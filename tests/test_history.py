"""Status periods of made-up order snapshots, worked out by hand."""

from pyspark.sql import functions as F

from tidyload.datasets import FEED_SCHEMAS
from tidyload.plans.history import order_status_history


def snapshots(spark, rows):
    """Feed rows from (file, record, landing day, order id, status)."""
    df = spark.createDataFrame(rows, "source_file string, source_row bigint, day int, order_id string, order_status string")
    df = df.withColumn("landed_at", F.expr("make_timestamp_ntz(2022, 1, day, 23, 0, 0)"))
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
                       for c in FEED_SCHEMAS["order_feed"].names])


def test_equal_statuses_in_a_row_form_one_period(spark):
    feed = snapshots(spark, [("a", 1, 1, "o1", "created"), ("a", 1, 1, "o1", "created"),  # landed twice
                             ("b", 1, 2, "o1", "created"), ("b", 2, 2, "o1", "N/A"), ("b", 3, 2, None, "created"),
                             ("d", 1, 4, "o1", "created")])
    updates = snapshots(spark, [("c", 1, 3, "o1", "shipped"), ("e", 1, 5, "o1", "Created"), ("e", 2, 5, "o2", "shipped")])
    got = sorted((r.order_id, r.valid_from.day, r.order_status, r.valid_to and r.valid_to.day, r.is_current, r.snapshots)
                 for r in order_status_history(feed, updates).collect())
    assert got == [("o1", 1, "created", 3, False, 2), ("o1", 3, "shipped", 4, False, 1), ("o1", 4, "created", 5, False, 1),
                   ("o1", 5, "Created", None, True, 1), ("o2", 5, "shipped", None, True, 1)]
