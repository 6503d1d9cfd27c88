"""Foreign-key filters and constraint checks.

Spark file tables accept nulls in NOT NULL columns and have no primary or
foreign keys, so every constraint a relational target would enforce on insert
is a distributed check here. Each check returns rows of
``(table_name, constraint_name, violations)``, zero counts included, so
checks of several tables can be unioned and collected in one job.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyload.spec import TableSpec


def _any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def keep_referenced(child: DataFrame, parent_keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Child rows whose key equals a parent key; never multiplies rows.

    A ``left_semi`` join: null keys never match. No broadcast hint, because the
    parent side grows with the data; adaptive execution switches to a
    broadcast at run time when the parent side turns out small.
    """
    return child.join(parent_keys.select(*on), list(on), "left_semi")


def orphans(child: DataFrame, parent_keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Child rows whose key matches no parent key, null keys included.

    Rows with a null key part can never match, so they bypass the join: a
    large null group is not shuffled into one partition of the anti join.
    """
    null_part = _any_null(on)
    return child.filter(null_part).unionByName(
        child.filter(~null_part).join(parent_keys.select(*on), list(on), "left_anti")
    )


def flag_referenced(child: DataFrame, parent_keys: DataFrame, on: str, flag: str,
                    spread_by: Sequence[str] = (), distinct: bool = False) -> DataFrame:
    """All child rows with a boolean ``flag``: whether the text key ``on`` is a parent key.

    Rows with a null key are dealt over all tasks of the join by a hash of ``spread_by`` (by default
    of all columns) instead of meeting in one. Children that are ``distinct`` in ``on`` have one such row
    at most; they are joined where their deduplication has left them, without being moved again.
    """
    known = parent_keys.select(F.col(on).alias("__parent")).filter(F.col("__parent").isNotNull()).distinct()
    dealt = F.col(on) if distinct else F.coalesce(on, F.concat(F.lit("null "), F.xxhash64(*(spread_by or child.columns)).cast("string")))
    return (child.withColumn("__key", dealt).join(known, F.col("__key") == F.col("__parent"), "left")
            .select(*child.columns, (F.col(on).isNotNull() & F.col("__parent").isNotNull()).alias(flag)))


def _rows(table: str, pairs: list[tuple[str, Column]], df: DataFrame) -> DataFrame:
    """One aggregate pass producing one (table, constraint, violations) row per pair."""
    agg = df.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(f"c{i}") for i, (_, c) in enumerate(pairs)])
    stack = ", ".join(f"'{name}', c{i}" for i, (name, _) in enumerate(pairs))
    return agg.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(pairs)}, {stack}) AS (constraint_name, violations)",
    )


def check_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Nulls per required column: constraint ``not_null_<column>``."""
    pairs = [(f"not_null_{c}", F.count_if(F.col(c).isNull())) for c in spec.required]
    return _rows(spec.name, pairs, df)


def bound_violation(col: Column, spec_col) -> Column | None:
    """True for a non-null value over the column's stored limit (None if unlimited)."""
    conds = []
    if spec_col.max_chars is not None:
        conds.append(F.char_length(col) > spec_col.max_chars)
    if spec_col.max_bytes is not None:
        conds.append(F.octet_length(col) > spec_col.max_bytes)
    if spec_col.min_value is not None:
        conds.append(col < F.lit(spec_col.min_value))
    if spec_col.max_value is not None:
        conds.append(col > F.lit(spec_col.max_value))
    if spec_col.max_abs is not None:
        conds.append(F.abs(col) > F.lit(Decimal(spec_col.max_abs)))
    if not conds:
        return None
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return col.isNotNull() & out


def check_bounds(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Values over the stored limits, per limited column: constraint ``bound_<column>``.

    Runs on the batch types, before narrowing to stored types, so an over-long
    or out-of-range value is counted rather than silently truncated.
    """
    pairs = []
    for c in spec.columns:
        v = bound_violation(F.col(c.name), c)
        if v is not None:
            pairs.append((f"bound_{c.name}", F.count_if(v)))
    return _rows(spec.name, pairs, df)


def row_violations(spec: TableSpec) -> Column:
    """Number of failed not-null and bound checks of one row."""
    failed = [F.col(c).isNull() for c in spec.required]
    failed += [v for c in spec.columns if (v := bound_violation(F.col(c.name), c)) is not None]
    return sum((F.coalesce(v, F.lit(False)).cast("int") for v in failed), F.lit(0))


def row_checks(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Row count, not-null and bound violations of a batch from one aggregate pass.

    Constraint names are ``__rows`` (the row count), ``not_null_<column>`` and
    ``bound_<column>``: the checks that look at one row at a time share a
    single scan of the batch instead of one pass each.
    """
    pairs = [("__rows", F.count(F.lit(1)))]
    pairs += [(f"not_null_{c}", F.count_if(F.col(c).isNull())) for c in spec.required]
    for c in spec.columns:
        v = bound_violation(F.col(c.name), c)
        if v is not None:
            pairs.append((f"bound_{c.name}", F.count_if(v)))
    return _rows(spec.name, pairs, df)


def check_primary_key(df: DataFrame, spec: TableSpec, existing: DataFrame | None = None) -> DataFrame:
    """Rows minus distinct keys (all-null keys as one), plus rows whose key is already stored."""
    keys = list(spec.primary_key)
    within = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
              .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("v")))
    if existing is not None:
        stored = (df.join(existing.select(*keys), keys, "left_semi")
                  .agg(F.count(F.lit(1)).cast("bigint").alias("v")))
        within = within.unionByName(stored).agg(F.sum("v").cast("bigint").alias("v"))
    return within.select(
        F.lit(spec.name).alias("table_name"),
        F.lit("primary_key").alias("constraint_name"),
        F.col("v").alias("violations"),
    )


def check_foreign_key(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """Non-null child keys with no parent: constraint ``foreign_key_<columns>``."""
    out = None
    for fk in spec.foreign_keys:
        parent = parents[fk.parent].select(
            *[F.col(p).alias(c) for c, p in zip(fk.columns, fk.parent_columns)])
        present = df.filter(~_any_null(fk.columns))
        n = (present.join(parent, list(fk.columns), "left_anti")
             .agg(F.count(F.lit(1)).cast("bigint").alias("violations")))
        row = n.select(
            F.lit(spec.name).alias("table_name"),
            F.lit("foreign_key_" + "_".join(fk.columns)).alias("constraint_name"),
            "violations",
        )
        out = row if out is None else out.unionByName(row)
    if out is None:
        raise ValueError(f"{spec.name} has no foreign key")
    return out
