"""Undo faulty landed files: bring the stored tables to what they would hold had the files never landed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.datasets import ORDERS, PAYMENTS, REVIEWS, STORED
from tidyload.plans import load
from tidyload.sources.tables import Warehouse, conform, stage


def valid_tables(order_feed: DataFrame, payment_feed: DataFrame, review_feed: DataFrame,
                 order_store: DataFrame) -> dict[str, DataFrame]:
    """The stored tables that the valid rows of the feeds give, on top of the orders of earlier loads."""
    def valid(outcomes: DataFrame, spec) -> DataFrame:
        return conform(outcomes.filter("outcome = 'loaded'"), spec)

    orders = stage(conform(order_store, ORDERS).unionByName(valid(load.order_outcomes(order_feed, order_store), ORDERS)))
    return {"orders": orders, "payments": valid(load.payment_outcomes(payment_feed, orders), PAYMENTS),
            "reviews": valid(load.review_outcomes(review_feed, orders), REVIEWS)}


def withdraw_landed_month(order_feed: DataFrame, payment_feed: DataFrame, review_feed: DataFrame, order_store: DataFrame,
                          warehouse: Warehouse, month: str = "2022-03") -> DataFrame:
    """Withdraw all rows that landed in ``month`` (yyyy-MM); one row per stored record that this changes.

    The tables are judged anew without these rows, so another copy of a withdrawn record may take its place,
    and payments and reviews go with their order. ``order_store`` holds the orders of earlier loads, which
    stay. All three tables change at once: after a stop they are all old or all new. A second run finds
    nothing to change and writes nothing.
    """
    sound = [df.filter(F.date_format("landed_at", "yyyy-MM") != month) for df in (order_feed, payment_feed, review_feed)]
    after = {name: stage(df) for name, df in valid_tables(*sound, order_store).items()}
    changes = {name: stage(_changes(warehouse.read(name, spec), after[name], spec)) for name, spec in STORED.items()}
    if not all(df.isEmpty() for df in changes.values()):
        warehouse.replace_all(after)
    return reduce(DataFrame.unionByName, changes.values())


def _changes(before: DataFrame, after: DataFrame, spec) -> DataFrame:
    """Keys whose row is only in one of the tables or has other values there.

    Rows are compared by a 64-bit hash of their values, so that only keys and hashes are moved. Hashing
    passes over nulls, hence the mark for each.
    """
    keys = list(spec.primary_key)
    values = F.xxhash64(*[x for c in spec.column_names if c not in keys for x in (F.col(c).isNull(), F.col(c))])
    old, new = (df.select(*keys, values.alias(name)) for df, name in ((before, "old"), (after, "new")))
    change = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("replaced")
    number = F.col("payment_sequential") if spec is PAYMENTS else F.lit(None)
    return (old.join(new, keys, "full_outer").filter(~F.col("old").eqNullSafe(F.col("new")))
            .select(F.lit(spec.name).alias("table_name"), F.col(keys[0]).alias("record_id"),
                    number.cast("bigint").alias("payment_sequential"), change.alias("change")))
