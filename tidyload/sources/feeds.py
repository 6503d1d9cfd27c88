"""Raw landed feeds and the stored orders table, read from a folder of Parquet tables.

Feeds are read with their declared text schema, never with inference, so a
numeric-looking column keeps its exact text (leading zeros, ``2.0``) and
column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidyload.datasets import FEED_SCHEMAS, ORDER_STORE_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw feed (``order_feed``, ``order_updates``, ``payment_feed``, ``review_feed``)."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(table_path(folder, name))


def read_order_store(spark: SparkSession, folder: str) -> DataFrame:
    """Orders loaded by earlier runs: typed, one row per order id."""
    return spark.read.schema(ORDER_STORE_SCHEMA).parquet(table_path(folder, "order_store"))


class Tables:
    """The input tables of one folder, each read lazily once per job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def order_feed(self) -> DataFrame:
        return read_feed(self.spark, self.folder, "order_feed")

    @cached_property
    def order_updates(self) -> DataFrame:
        return read_feed(self.spark, self.folder, "order_updates")

    @cached_property
    def payment_feed(self) -> DataFrame:
        return read_feed(self.spark, self.folder, "payment_feed")

    @cached_property
    def review_feed(self) -> DataFrame:
        return read_feed(self.spark, self.folder, "review_feed")

    @cached_property
    def order_store(self) -> DataFrame:
        return read_order_store(self.spark, self.folder)

    def feed(self, name: str) -> DataFrame:
        return getattr(self, name)
