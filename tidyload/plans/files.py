"""File-by-file order loads that can be stopped and restarted.

Landed files are loaded in path order, each all-or-nothing: a file's rows
(cleaned as the order batch, restricted to that file) that are already
stored are skipped; the rest must pass the not-null and bound checks, or the
whole file is rejected and later files still run.

Whether a row is "already stored" depends on which earlier files loaded, so
the outcome looks sequential. It is computed in bulk instead: start by
assuming every file loads, find the files that would then fail, drop them and
repeat. Dropping files only turns more rows into pending ones, so the set of
loaded files shrinks monotonically to the unique fixed point, which is
exactly the sequential outcome. Each round joins and aggregates counted groups
of orders (no per-file Spark jobs); rounds end when the set stops changing,
usually after two or three.

Durability: the per-file plan and the rows to load are written once under a
state folder. Then each file is committed on its own, in path order, by a
small record that appears whole or not at all. The stored orders table is the
seed table plus the rows of committed files only, so a stop at any point
leaves no partial file visible, and a restart goes on with the first file
without a record.
"""

from __future__ import annotations

from itertools import islice

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyload.datasets import FILE_ORDER, ORDER_COLUMNS, ORDERS
from tidyload.operators.dedup import first_per_key
from tidyload.operators.integrity import row_violations
from tidyload.plans import clean
from tidyload.sources.tables import Warehouse, stage

FILE_STATS_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("raw_rows", T.LongType()),
    T.StructField("already_stored", T.LongType()),
    T.StructField("loaded_rows", T.LongType()),
    T.StructField("violations", T.LongType()),
    T.StructField("outcome", T.StringType()),
])


def plan_file_loads(order_feed: DataFrame, stored_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-file outcomes, as if files were loaded one by one in path order, and the first row of each order in each file.

    Every pass drops the files that fail given those still in, at least one a pass, until none does. Orders
    that lie in the same files with the same faults share their outcome, so the passes work on one counted
    entry for all of them instead of moving every row.
    """
    per_file = first_per_key(clean.typed_orders(order_feed), ["source_file", "order_id"], FILE_ORDER)
    rows = stage(per_file.select("source_file", *ORDER_COLUMNS, row_violations(ORDERS).alias("bad")))
    raw = order_feed.groupBy("source_file").agg(F.count(F.lit(1)).alias("raw_rows"))
    entries = _alike(rows, stored_ids)

    loaded = stage(raw.select("source_file"))
    count = loaded.count()
    while True:
        first = F.min(F.when(F.col("ok"), F.col("source_file"))).over(Window.partitionBy("group"))
        flagged = entries.join(loaded.withColumn("ok", F.lit(True)), "source_file", "left").withColumn(
            "already", F.col("in_store") | F.coalesce(first < F.col("source_file"), F.lit(False)))
        stats = stage(flagged.groupBy("source_file").agg(*[
            F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("bigint").alias(name) for name, condition, value in (
                ("already_stored", F.col("already"), F.col("orders")),
                ("pending", ~F.col("already"), F.col("orders")),
                ("violations", ~F.col("already"), F.col("orders") * F.col("bad")))]))
        now = stats.filter(F.col("violations") == 0).select("source_file")
        n = now.count()
        if n == count:
            break
        loaded, count = now, n

    plan = (raw.join(stats, "source_file", "left").join(loaded.withColumn("ok", F.lit(True)), "source_file", "left")
            .select("source_file", "raw_rows",
                    F.coalesce("already_stored", F.lit(0)).cast("bigint").alias("already_stored"),
                    F.when(F.col("ok"), F.col("pending")).otherwise(F.lit(0)).cast("bigint").alias("loaded_rows"),
                    F.when(F.col("ok"), F.lit(0)).otherwise(F.col("violations")).cast("bigint").alias("violations"),
                    F.when(F.col("ok"), F.lit("loaded")).otherwise(F.lit("rejected")).alias("outcome")))
    return plan, rows


def rows_to_load(rows: DataFrame, loaded: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """The ``rows`` that files in ``loaded`` add to the stored orders: each new order from its first such file."""
    sound = rows.filter(F.col("order_id").isNotNull()).join(loaded, "source_file", "left_semi")
    return first_per_key(sound, ["order_id"], ["source_file"]).join(stored_ids, "order_id", "left_anti")


def _alike(rows: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Groups of orders found in the same files with the same faults: a row per ``group`` and ``source_file``.

    ``orders`` is the size of the group, ``bad`` the faults of each of its rows in the file, and ``in_store``
    tells whether its orders are stored already. Rows without an order id belong to no other row.
    """
    place = F.struct("source_file", "bad")
    found = (rows.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.sort_array(F.collect_list(place)).alias("places"))
             .join(stored_ids.distinct().withColumn("in_store", F.lit(True)), "order_id", "left")
             .select("places", F.coalesce("in_store", F.lit(False)).alias("in_store")))
    nameless = rows.filter(F.col("order_id").isNull()).select(F.array(place).alias("places"), F.lit(False).alias("in_store"))
    groups = (found.unionByName(nameless).groupBy("places", "in_store").agg(F.count(F.lit(1)).alias("orders"))
              .withColumn("group", F.monotonically_increasing_id()))
    return stage(groups.select("group", "orders", "in_store", F.inline("places")))


def _complete(spark: SparkSession, state_dir: str) -> bool:
    """Whether the plan and its rows were written to the end."""
    try:
        return not spark.read.schema("id bigint").parquet(f"{state_dir}/ready").isEmpty()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


class _CommitRecords:
    """One small text file per committed landed file, holding its name."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.jvm = spark, spark._jvm
        self.folder = self.jvm.org.apache.hadoop.fs.Path(f"{state_dir}/committed")
        self.fs = self.folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self.fs.mkdirs(self.folder)

    def read(self) -> DataFrame:
        return self.spark.read.option("wholetext", True).text(self.folder.toString()).toDF("source_file")

    def add(self, source_file: str) -> None:
        """Write the record under a name that readers skip, then rename it in one step."""
        name = self.jvm.java.util.UUID.randomUUID().toString()
        draft, final = (self.jvm.org.apache.hadoop.fs.Path(self.folder, x) for x in (f"_{name}", name))
        out = self.fs.create(draft)
        out.write(bytearray(source_file.encode()))
        out.close()
        if not self.fs.rename(draft, final):
            raise OSError(f"could not commit {source_file}")


def stored_orders_view(warehouse: Warehouse, state_dir: str) -> DataFrame:
    """The stored orders table: seed rows plus the rows of committed files."""
    spark = warehouse.spark
    seed = warehouse.read("orders", ORDERS)
    if not _complete(spark, state_dir):
        return seed
    rows = spark.read.parquet(f"{state_dir}/rows")
    committed = _CommitRecords(spark, state_dir).read().withColumnRenamed("source_file", "load_file")
    return seed.unionByName(rows.join(committed, "load_file", "left_semi").drop("load_file"))


def load_files_in_order(order_feed: DataFrame, warehouse: Warehouse, state_dir: str,
                        max_commits: int | None = None) -> DataFrame:
    """Load the order feed file by file (see module doc); returns the per-file outcome rows.

    ``state_dir`` keeps the plan, the rows and the commit records; rerunning with the same
    ``state_dir`` resumes. ``max_commits`` ends this call after so many files (the rest wait for
    the next call); the result is complete once every loaded file is committed.
    """
    spark = order_feed.sparkSession
    if not _complete(spark, state_dir):
        stored_ids = warehouse.read("orders", ORDERS).select("order_id")
        plan, rows = plan_file_loads(order_feed, stored_ids)
        plan.write.mode("overwrite").parquet(f"{state_dir}/plan")
        # read back, the list of files has a known size, so a short one is sent to the rows and not they to it
        loaded = spark.read.parquet(f"{state_dir}/plan").filter("outcome = 'loaded'").select("source_file")
        stored = rows_to_load(rows, loaded, stored_ids).select(
            F.col("source_file").alias("load_file"), *[F.col(c.name).cast(c.stored_type).alias(c.name) for c in ORDERS.columns])
        stored.repartitionByRange("load_file").write.mode("overwrite").parquet(f"{state_dir}/rows")
        # written last: a plan without it was cut short and is made again
        spark.range(1).write.mode("overwrite").parquet(f"{state_dir}/ready")
    plan = spark.read.schema(FILE_STATS_SCHEMA).parquet(f"{state_dir}/plan")
    records = _CommitRecords(spark, state_dir)
    pending = (plan.filter(F.col("outcome") == "loaded").join(records.read(), "source_file", "left_anti")
               .select("source_file").orderBy("source_file"))
    for row in islice(pending.toLocalIterator(), max_commits):
        records.add(row.source_file)
    return plan
