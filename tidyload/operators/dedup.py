"""Deduplication on a key, keeping the first row in a stated order.

``dropDuplicates`` keeps an arbitrary row, so it is never used for keyed
dedup. :func:`first_per_key` filters ``row_number() == 1`` over a window on
the key, which Spark plans as a partial ``WindowGroupLimit`` before the
shuffle and a final one after it: a hot key (or the null key group) is cut
down to one row per map task before it is shuffled, so skew does not
concentrate whole groups in one reducer. Null keys compare equal and form one
group, as in a dataframe library's ``drop_duplicates``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key: the first in ``order_by`` order. Null keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*_order(order_by))
    rn = "__first_rank"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the last in ``order_by`` order."""
    return first_per_key(df, keys, [F.col(c).desc_nulls_last() for c in order_by])


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key (null keys grouped together), with partial aggregation."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def duplicate_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: row_count, distinct_keys, surplus_rows and null_key_surplus.

    surplus_rows = rows - distinct keys (all-null keys count as one key);
    null_key_surplus is the same difference among rows whose key has a null part.
    """
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).withColumn("has_null", has_null)
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
        F.coalesce(F.sum(F.when(F.col("has_null"), F.col("rows") - 1)), F.lit(0))
        .cast("bigint").alias("null_key_surplus"),
    )


def join_per_key(df: DataFrame, figures: DataFrame, keys: Sequence[str], shares: int = 64) -> DataFrame:
    """Rows of ``df`` with the ``figures`` of their key (one row per key); nulls match nulls.

    Rows whose key is null throughout, often the largest group, are dealt into ``shares`` parts, each
    with its own copy of their single row of figures, so they are not gathered into one task.
    """
    absent = reduce(lambda a, b: a & b, [F.col(k).isNull() for k in keys])
    part = F.when(absent, F.pmod(F.xxhash64(*df.columns), F.lit(shares)).cast("int")).otherwise(0)
    parts = F.explode(F.when(absent, F.sequence(F.lit(0), F.lit(shares - 1))).otherwise(F.array(F.lit(0))))
    side = figures.select(*[F.col(k).alias(f"__{k}") for k in keys],
                          *[c for c in figures.columns if c not in keys], parts.alias("__share"))
    return (df.withColumn("__part", part)
            .join(side, [F.col("__part") == F.col("__share"), *[F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]])
            .drop("__part", "__share", *[f"__{k}" for k in keys]))


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose key occurs more than once, the first copy included, with ``copies``.

    Counts come from a partially aggregated ``groupBy`` joined back on the key
    rather than a count over a window, so a hot key is never gathered into one task.
    """
    counts = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
              .filter(F.col("copies") > 1))
    return join_per_key(df, counts, keys)


def null_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with a null in any key column."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return df.filter(cond)
