"""Orders per purchase day from the order stream, with a lateness allowance.

Event time is the parsed purchase timestamp, read as UTC wall time so day
boundaries do not depend on the session time zone. A watermark trails the largest
purchase time seen by ``lateness``; a day's count is emitted once the
watermark passes the day's end, and rows arriving for a closed day are
dropped. Repeated snapshots of one order within the watermark count once.
State is bounded by the watermark: only open days and recently seen order
ids are kept. Rows whose purchase time lies after their landing time are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.functions.timestamps import as_utc_instant, parse_timestamp
from tidyload.plans import clean


def daily_order_counts(order_stream: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Streaming (append mode) counts of distinct orders per purchase day."""
    # a purchase dated after its file landed would move the watermark past days that are still open
    ahead = parse_timestamp("order_purchase_timestamp") > F.col("landed_at")
    t = clean.typed_orders(order_stream.filter(~F.coalesce(ahead, F.lit(False)))).filter(
        F.col("order_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    t = t.select("order_id", as_utc_instant("order_purchase_timestamp").alias("event_time"))
    w = t.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["order_id"])
    return (w.groupBy(F.window("event_time", "1 day").alias("day"))
            .agg(F.count(F.lit(1)).alias("order_count"))
            .select(F.date_from_unix_date(F.floor(F.unix_seconds(F.col("day.start")) / 86400).cast("int"))
                    .alias("purchase_day"), "order_count"))


def run_daily_order_counts(order_stream: DataFrame, output: str, checkpoint: str, lateness: str = "3 days") -> None:
    """Append closed days to a Parquet folder; process what has landed, then stop."""
    q = (daily_order_counts(order_stream, lateness).writeStream.outputMode("append").format("parquet")
         .option("path", output).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
