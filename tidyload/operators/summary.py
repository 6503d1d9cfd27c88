"""Counts, averages, profiles, previews and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], alias: str = "count") -> DataFrame:
    """Rows per group; null forms its own group. Partial + final hash aggregate."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def average(df: DataFrame, col: str, alias: str, decimals: int | None = None) -> DataFrame:
    """One row: the mean of ``col`` (null on empty input), optionally rounded half away from zero.

    Rounding goes through a decimal so that halves round away from zero
    exactly, as a SQL engine rounding an exact average would.
    """
    avg = F.avg(F.col(col).cast("decimal(38,10)")) if decimals is not None else F.avg(col)
    if decimals is not None:
        avg = F.round(avg, decimals).cast("double")
    return df.agg(avg.alias(alias))


def top_k(df: DataFrame, by: str, k: int, tie_break: Sequence[str | Column] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``by``; ties broken by ``tie_break`` ascending.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps
    its own top k and only those rows reach the final merge, with no global sort.
    """
    order = [F.col(by).desc()] + [F.col(c).asc() if isinstance(c, str) else c for c in tie_break]
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, order_by: Sequence[str | Column], n: int = 5,
            rank_col: str = "preview_rank") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered from 1 (a top-n, not a global sort)."""
    order = [F.col(c).asc() if isinstance(c, str) else c for c in order_by]
    head = df.orderBy(*order).limit(n)
    # The window runs over at most n rows, after the limit.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: position, declared type, row count and non-null count, from one aggregate pass."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    stack = ", ".join(
        f"'{f.name}', {i + 1}, '{f.dataType.simpleString()}', c{i}" for i, f in enumerate(fields))
    return agg.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(fields)}, {stack}) AS (column_name, ordinal, data_type, non_null_count)",
        "__rows AS row_count",
    ).select("table_name", "column_name", F.col("ordinal").cast("int").alias("ordinal"),
             "data_type", "row_count", "non_null_count")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count."""
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out
