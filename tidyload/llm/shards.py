"""Assign documents to shards of bounded size by extendible hashing."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.session import shared_dir


def assign_shards(docs: DataFrame, shard_bytes: int = 64 << 20) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``shard`` and ``shard_bytes`` for every document.

    A shard is a bucket of a directory indexed by the leading bits of a document's hash, and its name
    is those bits. Only buckets above ``shard_bytes`` of text are split on another bit, so most
    documents keep their shard as the corpus grows. Sizes are UTF-8 bytes; a null text has none. Rows
    of one ``doc_id`` (or without any) stay together while they fit, and are then told apart by their
    place in the input. A single document above the limit is a shard of its own. With a single small
    table the only shard is ``''``.
    """
    shared_dir(docs.sparkSession)
    bits = F.concat(*[F.lpad(F.bin(h), 64, "0") for h in (F.xxhash64("doc_id"), F.xxhash64(F.monotonically_increasing_id()))])
    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       bits.alias("bits")).checkpoint()
    left, depth, out = rows, 0, None
    while True:
        total = left.agg(F.sum("n_bytes")).first()[0] or 0
        deeper = min(depth + ceil(log2(max(total / shard_bytes, 1))) + 4, 128)
        cell = F.substring("bits", 1, deeper)
        cells = left.groupBy(cell.alias("cell")).agg(F.sum("n_bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(deeper)))).withColumn(
            "shard", F.expr("substring(cell, 1, depth)"))
        fits = (levels.groupBy("shard", "depth").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("rows"))
                .where((F.col("shard_bytes") <= shard_bytes) | (F.col("rows") == 1) | (F.col("depth") == 128)))
        directory = (levels.select("cell", "shard", "depth").join(fits, ["shard", "depth"], "left")
                     .groupBy("cell").agg(F.min(F.when(F.col("shard_bytes").isNotNull(), F.struct("depth", "shard", "shard_bytes")))
                                          .alias("home")).checkpoint())
        placed = left.withColumn("cell", cell).join(directory, "cell")
        done = placed.where("home IS NOT NULL").select("doc_id", "n_bytes", "home.shard", "home.shard_bytes")
        out = done if out is None else out.unionByName(done)
        if directory.where("home IS NULL").isEmpty():
            return out
        left, depth = placed.where("home IS NULL").select(*rows.columns).checkpoint(), deeper


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(spark.read.parquet(f"{folder}/documents.parquet"))
