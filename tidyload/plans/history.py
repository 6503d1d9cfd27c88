"""Order status history: validity periods from all order snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyload.datasets import LANDING_ORDER
from tidyload.functions import without_token
from tidyload.operators.dedup import first_per_key


def order_status_history(order_feed: DataFrame, order_updates: DataFrame) -> DataFrame:
    """One row per run of consecutive equal statuses per order, in landing order.

    Snapshots are both feeds with exact repeats counted once. Runs are found
    with a ``lag`` over each order's snapshots (a window partitioned by order
    id, so the work spreads over all orders), numbered with a running sum of
    status changes, then each run is aggregated; ``valid_to`` is the next
    run's start, from a ``lead`` over the per-order runs.
    """
    def snaps(df):
        return df.select("source_file", "source_row", "landed_at", without_token("order_id").alias("order_id"),
                         without_token("order_status").alias("order_status"))
    s = first_per_key(snaps(order_feed).unionByName(snaps(order_updates)), ["source_file", "source_row"],
                      ["source_file", "source_row"])
    s = s.filter(F.col("order_id").isNotNull() & F.col("order_status").isNotNull())
    w = Window.partitionBy("order_id").orderBy(*LANDING_ORDER)
    changed = F.coalesce(F.lag("order_status").over(w) != F.col("order_status"), F.lit(True))
    runs = s.withColumn("run", F.sum(changed.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    periods = runs.groupBy("order_id", "run").agg(
        F.first("order_status").alias("order_status"),
        F.min("landed_at").alias("valid_from"),
        F.count(F.lit(1)).alias("snapshots"))
    w2 = Window.partitionBy("order_id").orderBy("run")
    nxt = F.lead("valid_from").over(w2)
    return periods.select("order_id", "order_status", "valid_from", nxt.alias("valid_to"),
                          F.lead("run").over(w2).isNull().alias("is_current"), "snapshots")
