"""Partitioned Parquet exports of the cleaned tables, and single-month backfills.

Orders are split by purchase month and reviews by creation month (``yyyy-MM``;
a null month goes to Spark's default null partition). Before writing, rows
are range-partitioned on (month, key): each task then holds a contiguous
slice of one or a few months, so a large month is spread over several tasks
and each task keeps few files open, instead of every task writing a small
file into every month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyload.datasets import ORDERS, PAYMENTS, REVIEWS

ORDERS_PARTITION = "purchase_month"
REVIEWS_PARTITION = "creation_month"


def with_month(df: DataFrame, source: str, name: str) -> DataFrame:
    return df.withColumn(name, F.date_format(F.col(source), "yyyy-MM"))


def _schema(spec, partition: str | None) -> T.StructType:
    s = spec.batch_schema()
    if partition:
        s = s.add(T.StructField(partition, T.StringType(), True))
    return s


def write_partitioned(df: DataFrame, path: str, partition: str, key: str, mode: str = "overwrite",
                      dynamic: bool = False) -> None:
    w = df.repartitionByRange(F.col(partition).asc_nulls_first(), F.col(key)).write.mode(mode)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.partitionBy(partition).parquet(path)


def export_clean_tables(orders: DataFrame, payments: DataFrame, reviews: DataFrame, folder: str) -> None:
    """Write the three cleaned tables under ``folder`` (each folder replaced)."""
    write_partitioned(with_month(orders, "order_purchase_timestamp", ORDERS_PARTITION),
                      f"{folder}/orders", ORDERS_PARTITION, "order_id")
    payments.write.mode("overwrite").parquet(f"{folder}/payments")
    write_partitioned(with_month(reviews, "review_creation_date", REVIEWS_PARTITION),
                      f"{folder}/reviews", REVIEWS_PARTITION, "review_id")


def read_export(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The exported tables with their cleaned types and the month column as text."""
    return {
        "orders": spark.read.schema(_schema(ORDERS, ORDERS_PARTITION)).parquet(f"{folder}/orders"),
        "payments": spark.read.schema(_schema(PAYMENTS, None)).parquet(f"{folder}/payments"),
        "reviews": spark.read.schema(_schema(REVIEWS, REVIEWS_PARTITION)).parquet(f"{folder}/reviews"),
    }


def export_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read back per table and partition month (null for payments)."""
    t = read_export(spark, folder)
    return (t["orders"].groupBy(F.lit("orders").alias("table_name"), F.col(ORDERS_PARTITION).alias("partition_month"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .unionByName(t["payments"].groupBy(F.lit("payments").alias("table_name"),
                                               F.lit(None).cast("string").alias("partition_month"))
                         .agg(F.count(F.lit(1)).alias("row_count")))
            .unionByName(t["reviews"].groupBy(F.lit("reviews").alias("table_name"),
                                              F.col(REVIEWS_PARTITION).alias("partition_month"))
                         .agg(F.count(F.lit(1)).alias("row_count"))))


def backfill_order_month(orders: DataFrame, orders_folder: str, month: str) -> DataFrame:
    """Replace only the ``month`` partition of an exported orders folder; return that partition.

    ``orders`` is the cleaned order batch over the whole feed (late rows of a
    month may sit in any file). Only the month's own folder is written, also
    when the month has no rows any more, so other months keep their files.
    """
    part = with_month(orders, "order_purchase_timestamp", ORDERS_PARTITION).filter(
        F.col(ORDERS_PARTITION) == month)
    part.drop(ORDERS_PARTITION).write.mode("overwrite").parquet(f"{orders_folder}/{ORDERS_PARTITION}={month}")
    spark = orders.sparkSession
    back = spark.read.schema(_schema(ORDERS, ORDERS_PARTITION)).parquet(orders_folder)
    return back.filter(F.col(ORDERS_PARTITION) == month).drop(ORDERS_PARTITION)
