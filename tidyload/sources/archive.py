"""A raw archive of landed files: the same rows in fewer, larger files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.datasets import FILE_ORDER, LANDING_ORDER
from tidyload.operators.dedup import first_per_key
from tidyload.sources.tables import Warehouse


#: Bytes of text in a file of the archive. One task sorts a whole file, so this also limits its memory.
FILE_BYTES = 128 << 20


def planned_files(feed: DataFrame, file_bytes: int = FILE_BYTES) -> int:
    """How many files of about ``file_bytes`` of text the feed fills, always fewer than have landed (if over one)."""
    size = reduce(lambda a, b: a + b, [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)).cast("bigint") for c in feed.columns])
    s = feed.agg(F.sum(size).alias("bytes"), F.count_distinct("source_file").alias("files")).first()
    return max(1, min(-(-(s.bytes or 0) // file_bytes), s.files - 1))


def compact_landed_files(feeds: dict[str, DataFrame], archive: Warehouse, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write each landed row of the feeds once, as it is, and replace the archive by the result.

    Rows lie in landing order, so a month or a file is read back from few of the new files. All feeds are
    switched at once, and the old archive stays whole until then. The result has, per feed and landing month,
    the rows and source files read back and the copies that were dropped.
    """
    archive.replace_all({
        name: first_per_key(feed, FILE_ORDER, FILE_ORDER).repartitionByRange(planned_files(feed, file_bytes), *LANDING_ORDER)
        .sortWithinPartitions(*LANDING_ORDER) for name, feed in feeds.items()})
    month = F.date_format("landed_at", "yyyy-MM").alias("landed_month")
    parts = []
    for name, feed in feeds.items():
        kept = archive.read(name).groupBy(month).agg(F.count(F.lit(1)).alias("kept_rows"), F.count_distinct("source_file").alias("source_files"))
        landed = feed.groupBy(month).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(landed.join(kept, "landed_month").select(F.lit(name).alias("table_name"), "landed_month", "kept_rows", "source_files",
                                                              (F.col("rows") - F.col("kept_rows")).alias("dropped_rows")))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB, over views named like the input tables).

COMPACT_LANDED_FILES_SQL = " UNION ALL ".join(f"""
SELECT '{feed}', strftime(landed_at, '%Y-%m'), count(DISTINCT (source_file, source_row)), count(DISTINCT source_file),
  count(*) - count(DISTINCT (source_file, source_row)) FROM {feed} GROUP BY 2"""
                                              for feed in ("order_feed", "order_updates", "payment_feed", "review_feed"))
