"""Give refused keys a second chance: a load judges only the first copy of a key, and a later one may be valid."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.datasets import FILE_ORDER, ORDERS, PAYMENTS, REVIEWS
from tidyload.operators.dedup import first_per_key
from tidyload.plans import clean, load
from tidyload.sources.tables import Warehouse, conform, stage


def recover_table(copies: DataFrame, judge, spec, warehouse: Warehouse) -> DataFrame:
    """Load the first valid copy of every refused key of one table; return the refused keys with what was found.

    ``copies`` are all typed rows of the feed and ``judge`` gives them an ``outcome``. Keys with a null part
    and keys that were stored already are not looked at. Recovered rows are noted in a table of their own
    before they are appended, and leave quarantine last: a run that was stopped is finished by the next one,
    and no row is loaded twice.
    """
    keys, quarantine, notes = list(spec.primary_key), f"{spec.name}_quarantine", f"{spec.name}_recovered"
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    held = stage(warehouse.read(quarantine))
    refused = stage(held.filter(complete & (F.col("outcome") != "already_stored"))
                    .groupBy(*keys).agg(F.min("outcome").alias("reason")))
    wanted = refused.select(*keys)
    found = judge(copies.join(wanted, keys, "left_semi")).filter(F.col("outcome") == "loaded")
    found = first_per_key(found, keys, FILE_ORDER).select(*spec.column_names, *FILE_ORDER)
    if warehouse.exists(notes):
        noted = warehouse.read(notes).join(wanted, keys, "left_semi")
        found = found.join(noted.select(*keys), keys, "left_anti").select(*found.columns).unionByName(noted)
    found = stage(found)
    warehouse.replace(notes, found)
    stored = warehouse.read(spec.name, spec).select(*keys)
    warehouse.write(spec.name, conform(found.join(stored, keys, "left_anti"), spec))
    warehouse.replace(quarantine, held.join(found.select(*keys), keys, "left_anti").select(*held.columns))
    return refused.join(found.select(*keys, *FILE_ORDER), keys, "left")


def recover_quarantined_rows(order_feed: DataFrame, payment_feed: DataFrame, review_feed: DataFrame,
                             parent_ids: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Recover refused orders, payments and reviews; one row per refused key.

    ``parent_ids`` are the orders that payments and reviews may belong to, as in the loads. The result has
    the first copy's ``reason`` and where the recovered copy came from, null where none is valid.
    """
    stored = warehouse.read("orders", ORDERS)
    tables = [
        (ORDERS, clean.typed_orders(order_feed), lambda df: load.judge_orders(df, stored), "order_id"),
        (PAYMENTS, clean.filled_payments(payment_feed), lambda df: load.judge_payments(df, parent_ids), "order_id"),
        (REVIEWS, clean.typed_reviews(review_feed), lambda df: load.judge_reviews(df, parent_ids), "review_id"),
    ]
    parts = []
    for spec, copies, judge, record in tables:
        rows = recover_table(copies, judge, spec, warehouse)
        number = F.col("payment_sequential") if spec is PAYMENTS else F.lit(None)
        parts.append(rows.select(F.lit(spec.name).alias("table_name"), F.col(record).alias("record_id"),
                                 number.cast("bigint").alias("payment_sequential"), "reason",
                                 F.col("source_file").alias("recovered_file"), F.col("source_row").alias("recovered_row")))
    return reduce(DataFrame.unionByName, parts)
