"""Load the cleaned tables into a catalog database, where SQL users find them by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.datasets import ORDERS, PAYMENTS, REVIEWS, STORED
from tidyload.plans import load
from tidyload.sources.feeds import Tables
from tidyload.sources.tables import append_catalog, create_tables


def load_catalog(tables: Tables, database: str, location: str) -> None:
    """Create ``database`` with typed tables and append every valid row, orders before their payments and reviews."""
    spark = tables.spark
    create_tables(spark, database, list(STORED.values()), location)
    orders = f"{database}.orders"
    append_catalog(tables.order_store, orders, ORDERS)

    def valid(outcomes: DataFrame) -> DataFrame:
        return outcomes.filter("outcome = 'loaded'").drop("outcome")

    append_catalog(valid(load.order_outcomes(tables.order_feed, spark.table(orders))), orders, ORDERS)
    parents = {"orders": spark.table(orders)}
    append_catalog(valid(load.payment_outcomes(tables.payment_feed, parents["orders"])), f"{database}.payments",
                   PAYMENTS, parents=parents)
    append_catalog(valid(load.review_outcomes(tables.review_feed, parents["orders"])), f"{database}.reviews",
                   REVIEWS, parents=parents)


def describe(spark: SparkSession, database: str) -> DataFrame:
    """Per table and column: stored type, rows, non-null values and distinct values, one pass per table."""
    out = None
    for name in STORED:
        df = spark.table(f"{database}.{name}")
        figures = df.agg(F.count(F.lit(1)).alias("row_count"), *[
            F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("stored_type"), F.count(c).alias("non_null_count"),
                     F.count_distinct(c).alias("distinct_count")).alias(c) for c, t in df.dtypes])
        rows = figures.select(F.lit(name).alias("table_name"), "row_count", F.explode(F.array(*df.columns)).alias("c")).select(
            "table_name", "c.column_name", "c.stored_type", "row_count", "c.non_null_count", "c.distinct_count")
        out = rows if out is None else out.unionByName(rows)
    return out
