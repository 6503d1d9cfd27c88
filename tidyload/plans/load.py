"""Loads: validated appends of the cleaned batches to the stored tables.

Each load cleans its feed, checks every constraint on the staged batch and
appends only when all checks pass (:func:`tidyload.sources.tables.append`),
so a failed load leaves its target as it was. Payments and reviews take their
parent ids from the stored orders table after the orders load; orders from
earlier loads are valid parents.

Quarantine loads never fail: every cleaned row gets an ``outcome``, valid rows
are appended and the others go to a quarantine table with their reason.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.functions import without_token
from tidyload.datasets import ORDER_COLUMNS, ORDERS, PAYMENT_COLUMNS, PAYMENTS, REVIEW_COLUMNS, REVIEWS
from tidyload.operators.dedup import duplicate_count, last_per_key
from tidyload.operators.integrity import bound_violation, flag_referenced, keep_referenced, orphans
from tidyload.plans import clean
from tidyload.plans.audits import _raw_keys
from tidyload.sources.tables import AppendResult, Warehouse, append, conform, stage

log = logging.getLogger("tidyload")


@dataclass
class LoadReport:
    """What one table's load did: the append result plus stage metrics."""

    table: str
    result: AppendResult
    metrics: dict[str, int] = field(default_factory=dict)


def seed_table(warehouse: Warehouse, name: str, df: DataFrame, spec) -> None:
    """Create ``name`` in the warehouse from rows of an earlier load (replacing the folder)."""
    warehouse.write(name, conform(df, spec), "overwrite")


def stored_order_ids(warehouse: Warehouse) -> DataFrame:
    """Ids of the stored orders table, staged once so later loads read the same set."""
    return stage(warehouse.read("orders", ORDERS).select("order_id").filter(F.col("order_id").isNotNull()))


def load_orders(order_feed: DataFrame, warehouse: Warehouse) -> LoadReport:
    """Clean, deduplicate, check (against the stored keys too) and append the order feed."""
    result = append(clean.clean_orders(order_feed), warehouse, ORDERS)
    return LoadReport("orders", result, {"referenced_rows": result.rows, "deduplicated_rows": result.rows})


def load_payments(payment_feed: DataFrame, warehouse: Warehouse, parent_ids: DataFrame | None = None) -> LoadReport:
    """Clean, deduplicate and parent-filter payments, then check and append them.

    The deduplicated rows are staged, so counting them does not clean the feed again.
    """
    parents = parent_ids if parent_ids is not None else stored_order_ids(warehouse)
    deduped = stage(clean.dedup_payments(payment_feed).select(*PAYMENT_COLUMNS))
    batch = keep_referenced(deduped, parents, ["order_id"]).select(*PAYMENT_COLUMNS)
    result = append(batch, warehouse, PAYMENTS, parents={"orders": parents}, count_also={"deduplicated": deduped})
    metrics = {"deduplicated_rows": result.metrics["deduplicated"], "referenced_rows": result.rows}
    log.info("payments filtered by parent: %d -> %d", metrics["deduplicated_rows"], result.rows)
    return LoadReport("payments", result, metrics)


def review_audit(review_feed: DataFrame, parent_ids: DataFrame) -> dict[str, int]:
    """Raw orphan reviews and surplus rows among null review ids, in one job."""
    raw = review_feed.select(*[without_token(c).alias(c) for c in ("review_id", "order_id")])
    n_orphans = orphans(raw, parent_ids, ["order_id"]).agg(F.count(F.lit(1)).alias("v")).select(
        F.lit("raw_orphans").alias("k"), "v")
    null_dups = duplicate_count(raw.filter(F.col("review_id").isNull()), ["review_id"]).select(
        F.lit("null_key_surplus").alias("k"), F.col("surplus_rows").alias("v"))
    return {r.k: int(r.v) for r in n_orphans.unionByName(null_dups).collect()}


def load_reviews(review_feed: DataFrame, warehouse: Warehouse, parent_ids: DataFrame | None = None) -> LoadReport:
    """Clean and deduplicate reviews, then parent-filter (after dedup), check and append them."""
    parents = parent_ids if parent_ids is not None else stored_order_ids(warehouse)
    metrics = review_audit(review_feed, parents)
    deduped = stage(clean.dedup_reviews(review_feed).select(*REVIEW_COLUMNS))
    batch = keep_referenced(deduped, parents, ["order_id"]).select(*REVIEW_COLUMNS)
    result = append(batch, warehouse, REVIEWS, parents={"orders": parents}, count_also={"deduplicated": deduped})
    metrics.update({"deduplicated_rows": result.metrics["deduplicated"], "referenced_rows": result.rows})
    return LoadReport("reviews", result, metrics)


def full_load_run(order_feed: DataFrame, payment_feed: DataFrame, review_feed: DataFrame,
                  warehouse: Warehouse) -> DataFrame:
    """Load orders, then payments and reviews against the stored orders; return the stage audit.

    Each table is written in its own commit; a failed table raises and stops
    the run, leaving earlier tables loaded. Parent ids are read once, after the
    orders load. The audit is ``(table_name, metric, value)`` rows.
    """
    spark = order_feed.sparkSession
    raw = {
        "orders": ("order_feed", order_feed, ["order_id"]),
        "payments": ("payment_feed", payment_feed, ["order_id", "payment_sequential"]),
        "reviews": ("review_feed", review_feed, ["review_id"]),
    }
    raw_figures = None
    for table, (feed, df, keys) in raw.items():
        f = duplicate_count(_raw_keys(feed, df), keys).select(
            F.lit(table).alias("table_name"), "row_count", "surplus_rows")
        raw_figures = f if raw_figures is None else raw_figures.unionByName(f)
    raw_stats = {r.table_name: (int(r.row_count), int(r.surplus_rows)) for r in raw_figures.collect()}

    reports = [load_orders(order_feed, warehouse)]
    parents = stored_order_ids(warehouse)
    reports.append(load_payments(payment_feed, warehouse, parents))
    reports.append(load_reviews(review_feed, warehouse, parents))

    specs = {"orders": ORDERS, "payments": PAYMENTS, "reviews": REVIEWS}
    stored = {t: warehouse.read(t, specs[t]).count() for t in specs}
    rows = []
    for rep in reports:
        t = rep.table
        rows += [(t, "raw_rows", raw_stats[t][0]), (t, "raw_surplus", raw_stats[t][1]),
                 (t, "deduplicated_rows", rep.metrics["deduplicated_rows"]),
                 (t, "referenced_rows", rep.metrics["referenced_rows"]),
                 (t, "written_rows", rep.result.rows if rep.result.written else 0),
                 (t, "stored_rows", stored[t])]
        for extra in ("raw_orphans", "null_key_surplus"):
            if extra in rep.metrics:
                rows.append((t, extra, rep.metrics[extra]))
    return spark.createDataFrame(rows, "table_name string, metric string, value bigint")


# Quarantine loads ---------------------------------------------------------------------

def _first_outcome(rules: list[tuple[str, object]]):
    out = F.lit("loaded")
    for name, cond in reversed(rules):
        out = F.when(cond, F.lit(name)).otherwise(out)
    return out


def _any(conds):
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def _split_write(rows: DataFrame, columns: list[str], spec, warehouse: Warehouse, table: str,
                 quarantine: str) -> DataFrame:
    staged = stage(rows.select(*columns, "outcome"))
    loaded = staged.filter(F.col("outcome") == "loaded").select(*columns)
    warehouse.write(table, conform(loaded, spec), "append")
    rejected = staged.filter(F.col("outcome") != "loaded")
    warehouse.write(quarantine, rejected, "append")
    return staged


def _required(spec, alias=None):
    return [F.col(c).isNull() for c in spec.required]


def judge_orders(orders: DataFrame, stored: DataFrame, distinct: bool = False) -> DataFrame:
    """Typed orders with ``outcome``: ``loaded`` for valid new ones, else the reason to set them aside.

    ``distinct`` tells that no order id occurs twice, which saves moving the rows once more.
    """
    rows = flag_referenced(orders, stored, "order_id", "__stored", distinct=distinct)
    outcome = _first_outcome([
        ("missing_required", _any(_required(ORDERS))),
        ("too_long", _any([F.char_length("order_id") > 50, F.char_length("customer_id") > 50,
                           F.char_length("order_status") > 20])),
        ("already_stored", F.col("__stored")),
    ])
    return rows.withColumn("outcome", outcome).drop("__stored")


def order_outcomes(order_feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Cleaned orders, judged."""
    return judge_orders(clean.clean_orders(order_feed), stored, distinct=True).select(*ORDER_COLUMNS, "outcome")


def load_orders_with_quarantine(order_feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append valid cleaned orders; quarantine the rest with a reason. Never fails on data."""
    return _split_write(order_outcomes(order_feed, warehouse.read("orders", ORDERS)), ORDER_COLUMNS, ORDERS,
                        warehouse, "orders", "orders_quarantine")


def judge_payments(payments: DataFrame, parent_ids: DataFrame) -> DataFrame:
    """Typed payments with ``outcome``: ``loaded`` for valid ones of known orders, else the reason."""
    rows = flag_referenced(payments, parent_ids, "order_id", "__known")
    bounds = [bound_violation(F.col(c), PAYMENTS.column(c))
              for c in ("payment_type", "payment_sequential", "payment_installments", "payment_value")]
    outcome = _first_outcome([
        ("missing_required", _any([F.col("order_id").isNull(), F.col("payment_type").isNull()])),
        ("orphan", ~F.col("__known")),
        ("out_of_bounds", _any(bounds)),
    ])
    return rows.withColumn("outcome", outcome).drop("__known")


def payment_outcomes(payment_feed: DataFrame, parent_ids: DataFrame) -> DataFrame:
    """Deduplicated payments, judged."""
    return judge_payments(clean.dedup_payments(payment_feed), parent_ids).select(*PAYMENT_COLUMNS, "outcome")


def load_payments_with_quarantine(payment_feed: DataFrame, parent_ids: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append valid cleaned payments; quarantine orphans and invalid rows. Never fails on data."""
    return _split_write(payment_outcomes(payment_feed, parent_ids), PAYMENT_COLUMNS, PAYMENTS, warehouse,
                        "payments", "payments_quarantine")


def judge_reviews(reviews: DataFrame, parent_ids: DataFrame) -> DataFrame:
    """Typed reviews with ``outcome``: ``loaded`` for valid ones of known orders, else the reason."""
    rows = flag_referenced(reviews, parent_ids, "order_id", "__known")
    bounds = [bound_violation(F.col(c), REVIEWS.column(c))
              for c in ("review_id", "order_id", "review_comment_title", "review_comment_message", "review_score")]
    outcome = _first_outcome([
        ("missing_required", _any([F.col(c).isNull() for c in ("review_id", "order_id", "review_creation_date")])),
        ("orphan", ~F.col("__known")),
        ("out_of_bounds", _any(bounds)),
    ])
    return rows.withColumn("outcome", outcome).drop("__known")


def review_outcomes(review_feed: DataFrame, parent_ids: DataFrame) -> DataFrame:
    """Deduplicated reviews, judged."""
    return judge_reviews(clean.dedup_reviews(review_feed), parent_ids).select(*REVIEW_COLUMNS, "outcome")


def load_reviews_with_quarantine(review_feed: DataFrame, parent_ids: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append valid cleaned reviews; quarantine orphans and invalid rows. Never fails on data."""
    return _split_write(review_outcomes(review_feed, parent_ids), REVIEW_COLUMNS, REVIEWS, warehouse,
                        "reviews", "reviews_quarantine")


# Insert-only and merge -------------------------------------------------------------

def upsert_new_orders_only(order_feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Insert cleaned orders whose id is not stored yet; stored rows are never updated.

    The batch must pass the not-null and bound checks or nothing is written.
    A rerun on the same input finds every id stored and inserts nothing.
    """
    target = warehouse.read("orders", ORDERS).select("order_id")
    batch = (clean.clean_orders(order_feed).filter(F.col("order_id").isNotNull())
             .join(target, "order_id", "left_anti"))
    result = append(batch, warehouse, ORDERS, check_existing=False)
    return result.batch


def latest_updates(order_updates: DataFrame) -> DataFrame:
    """The last update of each order in file order, with the file it came in as ``last_update_file``."""
    known = clean.clean_order_updates(order_updates).filter(F.col("order_id").isNotNull())
    return (last_per_key(known, ["order_id"], ["source_file", "source_row"])
            .select(*ORDER_COLUMNS, F.col("source_file").alias("last_update_file")))


def merged_orders(stored: DataFrame, order_updates: DataFrame) -> DataFrame:
    """Stored orders with the latest update of each applied, and ``last_update_file``.

    A matched order takes each non-null value of its update; an unmatched id is inserted; orders without
    updates are unchanged.
    """
    return _apply(latest_updates(order_updates), stored)


def _apply(updates: DataFrame, stored: DataFrame) -> DataFrame:
    u = updates.select("order_id", *[F.col(c).alias(f"u_{c}") for c in ORDER_COLUMNS[1:]], "last_update_file")
    stored = stored.withColumn("s_present", F.lit(True))
    j = stored.join(u, stored["order_id"] == u["order_id"], "full_outer")
    return j.select(
        F.coalesce(stored["order_id"], u["order_id"]).alias("order_id"),
        *[F.when(F.col("s_present").isNull(), F.col(f"u_{c}"))
          .otherwise(F.coalesce(F.col(f"u_{c}"), stored[c])).alias(c) for c in ORDER_COLUMNS[1:]],
        "last_update_file",
    )


def merge_order_updates(order_updates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the latest update per order id into the stored orders table (see :func:`merged_orders`).

    Stored orders are kept in parts by purchase month. Only months that hold an updated order, or receive
    one, are written anew, together with orders appended since the last merge; of the others no more than
    ids and purchase times are read, to find these months. The new parts become current at once, so a stop
    leaves the old or the new table whole. Re-applying the same updates gives the same table. All merged
    orders are returned, with ``last_update_file``.
    """
    month = F.coalesce(F.date_format("order_purchase_timestamp", "yyyy-MM"), F.lit("none"))
    updates = stage(latest_updates(order_updates))
    settled = set(warehouse.parts("orders")) - {""}

    def months(df: DataFrame) -> set[str]:
        return {r.month for r in df.select(month.alias("month")).distinct().collect()}

    def untouched(parts: set[str]) -> DataFrame:
        return warehouse.read("orders", ORDERS, parts).withColumn("last_update_file", F.lit(None).cast("string"))

    updated = months(warehouse.read("orders", ORDERS, settled).join(updates.select("order_id"), "order_id", "left_semi"))
    merged = stage(_apply(updates, warehouse.read("orders", ORDERS, updated | {""})))
    receiving = months(merged) - updated
    written = merged.unionByName(untouched(settled & receiving))
    whole = merged.unionByName(untouched(settled - updated))
    warehouse.replace_parts("orders", conform(written, ORDERS).withColumn("purchase_month", month), "purchase_month",
                            updated | receiving)
    return whole


def latest_orders(stored: DataFrame, order_feed: DataFrame, order_updates: DataFrame) -> DataFrame:
    """The latest known state of every order, with ``repaired``, true where it differs from the stored row.

    The stored row is the oldest snapshot of an order; those of both feeds follow in landing order, updates
    last on a tie. Each column takes its latest value that is not null. Null order ids are left out.
    """
    landing = ["landed_at", "source_file", "source_row"]
    stored = stored.filter(F.col("order_id").isNotNull())
    feeds = [clean.typed_orders(df).filter(F.col("order_id").isNotNull())
             .select(*ORDER_COLUMNS, F.struct(*landing, F.lit(i).alias("feed")).alias("at"))
             for i, df in enumerate((order_feed, order_updates))]
    landed = feeds[0].unionByName(feeds[1]).groupBy("order_id").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("at"))).alias(f"n_{c}") for c in ORDER_COLUMNS[1:]])
    j = stored.join(landed, stored["order_id"] == landed["order_id"], "full_outer")
    latest = {c: F.coalesce(F.col(f"n_{c}"), stored[c]) for c in ORDER_COLUMNS[1:]}
    changed = reduce(lambda a, b: a | b, [~value.eqNullSafe(stored[c]) for c, value in latest.items()])
    return j.select(F.coalesce(stored["order_id"], landed["order_id"]).alias("order_id"),
                    *[value.alias(c) for c, value in latest.items()], changed.alias("repaired"))


def repair_stale_orders(order_feed: DataFrame, order_updates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Bring stored orders up to their latest known state (see :func:`latest_orders`).

    The repaired orders replace the stored ones and are returned. A second run changes nothing.
    """
    staged = stage(latest_orders(warehouse.read("orders", ORDERS), order_feed, order_updates))
    warehouse.replace("orders", conform(staged, ORDERS))
    return staged
