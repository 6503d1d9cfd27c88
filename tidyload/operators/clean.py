"""Frame-level cleaning steps: each takes a DataFrame and column names and returns a DataFrame.

Columns the frame lacks are skipped by the parsing and missing-value steps,
so one list of column names can serve frames of several layouts; the fill
step requires its columns. Each step is a single projection that fuses with
its neighbours in whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.functions import parse_date, parse_timestamp


def _replace(df: DataFrame, exprs: Mapping[str, F.Column]) -> DataFrame:
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(f"`{c}`") for c in df.columns])


def parse_timestamps(df: DataFrame, columns: Iterable[str], fmt: str | None = None) -> DataFrame:
    """Parse text columns to zone-less timestamps; bad values become null."""
    return _replace(df, {c: parse_timestamp(F.col(f"`{c}`"), fmt) for c in columns if c in df.columns})


def parse_dates(df: DataFrame, columns: Iterable[str], fmt: str | None = None) -> DataFrame:
    """Parse text columns as timestamps, then keep only the date."""
    return _replace(df, {c: parse_date(F.col(f"`{c}`"), fmt) for c in columns if c in df.columns})


def normalize_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Make every missing value a true null: NaN in float columns becomes null; strings stay as they are."""
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    exprs = {}
    for c in columns:
        if types.get(c) in ("double", "float"):
            exprs[c] = F.nanvl(F.col(f"`{c}`"), F.lit(None).cast(types[c]))
    return _replace(df, exprs)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls (and NaN in float columns) by a default per column; missing columns fail."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return _replace(normalize_missing(df, defaults),
                    {c: F.coalesce(F.col(f"`{c}`"), F.lit(v).cast(types[c])) for c, v in defaults.items()})
