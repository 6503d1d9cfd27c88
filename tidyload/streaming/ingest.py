"""Stream landed feed files into the stored tables, surviving restarts.

One streaming query reads the landed order files and, optionally, payment
and review files (file sources over folders where each landed file appears
once). Every micro-batch is handled by ``foreachBatch``:

1. orders: typed as in the batch load; per order id only the first row in
   landing order ``(landed_at, source_file, source_row)`` counts. The state
   store keeps the ids already seen and nothing else of their rows, so each
   micro-batch costs work in proportion to its own rows, not to the history.
   A first row whose id is already stored,
   or that fails the not-null or bound rules, goes to quarantine with its
   reason; the rest is appended. Null-id rows always go to quarantine.
2. children (payments, reviews): typed and deduplicated the same way (state
   keyed by the child's key), then held. Held rows are appended as soon as
   their order id is stored (in the seed table or appended by step 1), even
   when they landed before the order;
   rows failing the rules go to quarantine. A review whose first copy names
   an order that never arrives is never appended.

Every table written here is partitioned by ``batch_id`` and written with
dynamic partition overwrite, and every lookup of earlier results reads only
partitions of smaller batch ids. Held children and status counts are carried
from one micro-batch to the next, which reads the last partition alone. A micro-batch replayed after a failure
therefore rewrites exactly the same partitions, and the query's checkpoint
keeps progress across restarts: no row is appended twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.datasets import (
    FEED_SCHEMAS,
    LANDING_ORDER,
    ORDER_COLUMNS,
    ORDERS,
    PAYMENT_COLUMNS,
    PAYMENTS,
    REVIEW_COLUMNS,
    REVIEWS,
)
from tidyload.operators.dedup import first_per_key
from tidyload.operators.integrity import bound_violation
from tidyload.plans import clean
from tidyload.sources.tables import Warehouse

STATUS_COUNTS = "order_status string, status_count bigint"


def read_landed(spark: SparkSession, path: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over landed Parquet files of one feed, with its declared text schema."""
    r = spark.readStream.schema(FEED_SCHEMAS[feed])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def _write(df: DataFrame, warehouse: Warehouse, name: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(warehouse.path(name)))


def _batch_schema(spec) -> str:
    return ", ".join(f"`{c.name}` {c.batch_type}" for c in spec.columns)


def _written(warehouse: Warehouse, name: str, schema: str) -> DataFrame:
    """Everything micro-batches wrote to a table, with its ``batch_id``; no rows if that was nothing."""
    schema, spark = f"{schema}, batch_id bigint", warehouse.spark
    try:
        return spark.read.schema(schema).parquet(warehouse.path(name))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def with_new_keys(stream: DataFrame, key: str) -> DataFrame:
    """Streaming: all rows, and one more for each key that no earlier micro-batch had, marked ``__new``.

    The state holds the keys alone, however long the rows are. Rows with a null key are never deduplicated.
    """
    new = stream.select(key).filter(F.col(key).isNotNull()).dropDuplicates([key]).withColumn("__new", F.lit(True))
    return stream.withColumn("__new", F.lit(False)).unionByName(new, allowMissingColumns=True)


def first_rows(batch: DataFrame, key: str) -> DataFrame:
    """Of one micro-batch of :func:`with_new_keys`, the first row in landing order of each new key, and all with a null key."""
    rows, new = batch.filter(~F.col("__new")), batch.filter("__new").select(key)
    firsts = first_per_key(rows.join(new, key, "left_semi"), [key], LANDING_ORDER)
    return firsts.unionByName(rows.filter(F.col(key).isNull())).drop("__new")


def _rule(rules):
    out = F.lit(None).cast("string")
    for name, cond in reversed(rules):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def _any(conds):
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def _bounds(spec, cols):
    return _any([bound_violation(F.col(c), spec.column(c)) for c in cols])


@dataclass
class ChildFeed:
    name: str                # stored table name, e.g. "payments"
    keys: list[str]
    columns: list[str]
    spec: object
    typed: object            # raw DataFrame -> typed rows with landing lineage
    rules: object            # () -> list of (reason, condition)


PAYMENT_FEED = ChildFeed(
    "payments", ["order_id", "payment_sequential"], PAYMENT_COLUMNS, PAYMENTS, clean.filled_payments,
    lambda: [("missing_required", _any([F.col("order_id").isNull(), F.col("payment_type").isNull()])),
             ("out_of_bounds", _bounds(PAYMENTS, ["payment_type", "payment_sequential", "payment_installments",
                                                  "payment_value"]))])

REVIEW_FEED = ChildFeed(
    "reviews", ["review_id"], REVIEW_COLUMNS, REVIEWS, clean.typed_reviews,
    lambda: [("missing_required", _any([F.col(c).isNull() for c in ("review_id", "order_id",
                                                                     "review_creation_date")])),
             ("out_of_bounds", _bounds(REVIEWS, ["review_id", "order_id", "review_comment_title",
                                                 "review_comment_message", "review_score"]))])


class StoreIngest:
    """The ``foreachBatch`` handler; see the module doc for the rules."""

    def __init__(self, warehouse: Warehouse, children: list[ChildFeed], columns: dict[str, list[str]]):
        self.wh = warehouse
        self.children = children
        self.columns = columns

    def stored_ids(self, batch_id: int) -> DataFrame:
        """Ids of the stored orders, those appended up to this micro-batch included."""
        seed = self.wh.read("orders", ORDERS).select("order_id")
        return seed.unionByName(self.appended_orders().filter(F.col("batch_id") <= batch_id).select("order_id"))

    def appended_orders(self) -> DataFrame:
        return _written(self.wh, "orders_appended", _batch_schema(ORDERS))

    def orders(self, typed: DataFrame, batch_id: int) -> None:
        """``typed``: this batch's first rows of new order ids, plus every null-id row."""
        firsts = typed.filter(F.col("order_id").isNotNull())
        seed = self.wh.read("orders", ORDERS).select("order_id").distinct().withColumn("__seed", F.lit(True))
        firsts = firsts.join(seed, "order_id", "left")
        reason = _rule([
            ("missing_required", _any([F.col(c).isNull() for c in ORDERS.required])),
            ("too_long", _bounds(ORDERS, ["order_id", "customer_id", "order_status"])),
            ("already_stored", F.col("__seed")),
        ])
        decided = firsts.withColumn("reason", reason).select(*ORDER_COLUMNS, "landed_at", "reason")
        decided = decided.unionByName(typed.filter(F.col("order_id").isNull()).select(
            *ORDER_COLUMNS, "landed_at", F.lit("missing_required").alias("reason")))
        decided = decided.persist()
        _write(decided.filter(F.col("reason").isNull()).select(*ORDER_COLUMNS), self.wh, "orders_appended", batch_id)
        _write(decided.filter(F.col("reason").isNotNull()), self.wh, "orders_quarantine", batch_id)
        decided.unpersist()

    def child(self, feed: ChildFeed, typed: DataFrame, batch_id: int) -> None:
        """``typed``: this batch's first rows of new child keys, plus every row with a null key part.

        A valid row is appended when its order is stored by now and held otherwise. Rows held by
        earlier micro-batches wait for an order that was not stored then, so only an order appended
        in this one can release them; the others are held on. Each row is appended exactly once.
        """
        null_key = _any([F.col(k).isNull() for k in feed.keys])
        reason = F.when(null_key, "missing_required").otherwise(_rule(feed.rules()))
        decided = typed.withColumn("reason", reason).select(*feed.columns, "reason").persist()
        _write(decided.filter(F.col("reason").isNotNull()), self.wh, f"{feed.name}_quarantine", batch_id)

        valid = decided.filter(F.col("reason").isNull()).select(*feed.columns)
        stored = self.stored_ids(batch_id)
        ready, waiting = (valid.join(stored, "order_id", how) for how in ("left_semi", "left_anti"))
        held = (_written(self.wh, f"{feed.name}_held", _batch_schema(feed.spec))
                .filter(F.col("batch_id") == batch_id - 1).select(*feed.columns))
        arrived = self.appended_orders().filter(F.col("batch_id") == batch_id).select("order_id")
        ready = ready.unionByName(held.join(arrived, "order_id", "left_semi"))
        waiting = waiting.unionByName(held.join(arrived, "order_id", "left_anti"))
        _write(ready, self.wh, f"{feed.name}_appended", batch_id)
        _write(waiting, self.wh, f"{feed.name}_held", batch_id)
        decided.unpersist()

    def status_counts(self, batch_id: int) -> None:
        """Orders per exact status: the counts of the last micro-batch plus what this one appended."""
        new = self.appended_orders().filter(F.col("batch_id") == batch_id)
        if batch_id == 0:
            new = new.select("order_status").unionByName(self.wh.read("orders", ORDERS).select("order_status"))
        before = _written(self.wh, "status_counts", STATUS_COUNTS).filter(F.col("batch_id") == batch_id - 1)
        counts = (new.groupBy("order_status").agg(F.count(F.lit(1)).alias("status_count"))
                  .unionByName(before.drop("batch_id"))
                  .groupBy("order_status").agg(F.sum("status_count").alias("status_count")))
        _write(counts, self.wh, "status_counts", batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        landed = batch.persist()
        batch = first_rows(landed, "__key").persist()
        self.orders(batch.filter(F.col("feed") == "orders").select(*self.columns["orders"]), batch_id)
        self.status_counts(batch_id)
        for feed in self.children:
            self.child(feed, batch.filter(F.col("feed") == feed.name).select(*self.columns[feed.name]), batch_id)
        batch.unpersist()
        landed.unpersist()


FEED_OF = {"orders": "order_feed", "payments": "payment_feed", "reviews": "review_feed"}


def ingest_stream(spark: SparkSession, landing: dict[str, str], warehouse: Warehouse, checkpoint: str,
                  children: list[ChildFeed] = (), max_files_per_trigger: int | None = None) -> None:
    """Run the ingestion until every file now landed is processed (``availableNow``), then stop.

    ``landing`` maps ``orders`` (and optionally ``payments``, ``reviews``) to
    folders of landed Parquet files. Calling it again later with the same
    ``checkpoint`` picks up only newly landed files.
    """
    typed = {"orders": (clean.typed_orders, ["order_id"])}
    typed.update({c.name: (c.typed, c.keys) for c in children})
    streams, columns = None, {}
    for key, (typing, keys) in typed.items():
        t = typing(read_landed(spark, landing[key], FEED_OF[key], max_files_per_trigger))
        columns[key] = t.columns
        # One state store serves every feed:
        # the state key is the feed name plus that feed's key, null when a key part is null.
        state_key = F.when(~_any([F.col(k).isNull() for k in keys]),
                           F.to_json(F.struct(F.lit(key).alias("feed"), *[F.col(k) for k in keys])))
        s = t.withColumn("feed", F.lit(key)).withColumn("__key", state_key)
        streams = s if streams is None else streams.unionByName(s, allowMissingColumns=True)
    streams = with_new_keys(streams, "__key")
    handler = StoreIngest(warehouse, list(children), columns)
    q = (streams.writeStream.outputMode("update").foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def appended(warehouse: Warehouse, name: str, spec) -> DataFrame:
    """All rows the stream appended to a stored table."""
    return _written(warehouse, f"{name}_appended", _batch_schema(spec)).drop("batch_id")


def latest_status_counts(warehouse: Warehouse) -> DataFrame:
    """The status counts after the latest processed micro-batch."""
    df = _written(warehouse, "status_counts", STATUS_COUNTS)
    last = df.agg(F.max("batch_id").alias("b"))
    return df.filter(F.col("batch_id") == last.scalar()).select("order_status", "status_count")
