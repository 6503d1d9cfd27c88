"""Typed CSV ingestion with file order kept.

The dialect is the common dataframe-library default: UTF-8, comma separated,
a header row, doubled quotes inside quoted fields, quoted line breaks, no
trimming, columns bound by header name, short rows padded with nulls and long
rows an error. Spark's defaults differ, so the reader

* parses with ``multiLine`` and ``escape='"'`` so quoted line breaks survive
  (a multi-line file is read by one task; split big free-text inputs into
  several files, and pass ``multiline=False`` for files without them);
* reads every file's first line, so that files which order their columns
  differently, or lack some, are each read by their own header names (a header
  name holds no line break); a row with an extra field fails the read;
* turns null tokens into nulls, then applies the declared types strictly
  (see :mod:`tidyload.functions.numbers`);
* keeps file order as ``(source_file, source_offset, source_seq)`` captured on
  the scan itself, before any shuffle: the file path, the start of the split
  and a per-task increasing id.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyload.functions import (
    NULL_TOKENS,
    is_decimal_text,
    is_integer_text,
    parse_amount,
    parse_timestamp,
    parse_whole,
    without_token,
)
from tidyload.functions.numbers import FLOAT_SHAPE

CSV_ORDER = ["source_file", "source_offset", "source_seq"]
_SPARE = "__spare_field"
_FIELD = "__field_"  # keeps columns of the files apart from the lineage columns


def _typed(c: Column, name: str, type_name: str) -> Column:
    if type_name == "string":
        return c
    if type_name in ("bigint", "int", "smallint", "tinyint"):
        return parse_whole(c, name, to=type_name)
    if type_name.startswith("decimal("):
        p, s = type_name[len("decimal("):-1].split(",")
        return parse_amount(c, name, int(p), int(s))
    if type_name == "double":
        return (F.when(c.isNull(), F.lit(None).cast("double"))
                .when(c.rlike(FLOAT_SHAPE), c.try_cast("double"))
                .otherwise(F.raise_error(F.concat(F.lit(f"not a number in {name}: "), c)).cast("double")))
    if type_name == "timestamp_ntz":
        return parse_timestamp(c)
    if type_name == "date":
        return parse_timestamp(c).cast("date")
    raise ValueError(f"unsupported column type {type_name} for {name}")


def infer_text_type(df: DataFrame, columns: list[str]) -> dict[str, str]:
    """Infer ``bigint``, ``double`` or ``string`` for text columns from one aggregate pass.

    bigint when every non-null value is sign-and-digits fitting 64 bits; double
    when every non-null value is a decimal number (exponent allowed); else
    string. A column without any non-null value is double. Null tokens must
    already be null.
    """
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(f"`{c}`")
        aggs.append(F.count_if(col.isNotNull() & ~is_integer_text(col)).alias(f"i{i}"))
        aggs.append(F.count_if(col.isNotNull() & ~is_decimal_text(col)).alias(f"d{i}"))
    row = df.agg(*aggs).first()
    nonnull = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    out = {}
    for i, c in enumerate(columns):
        if nonnull[f"n{i}"] == 0:
            out[c] = "double"
        elif row[f"i{i}"] == 0:
            out[c] = "bigint"
        elif row[f"d{i}"] == 0:
            out[c] = "double"
        else:
            out[c] = "string"
    return out


def headers(spark: SparkSession, path: str) -> DataFrame:
    """``source_file`` and ``header`` (its first line that is not empty) of every file."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.regexp_replace("value", "^\ufeff", "").alias("header"),
        F.struct(F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("line")).alias("at"))
    return lines.filter("header <> ''").groupBy("source_file").agg(F.min_by("header", "at").alias("header"))


def read_csv(spark: SparkSession, path: str, types: dict[str, str] | None = None, *,
             multiline: bool = True, infer_rest: bool = False, lineage: bool = True,
             tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Read headed CSV files, binding columns by name in every file and typing them by name.

    ``types`` maps column names to type names (``string``, ``bigint``, ``int``,
    ``double``, ``decimal(p,s)``, ``timestamp_ntz``, ``date``). Columns absent
    from it stay text, or are inferred with ``infer_rest=True``. A column that a
    file lacks is null in its rows. Lineage columns ``source_file``,
    ``source_offset`` and ``source_seq`` come first, unless ``lineage=False``.
    """
    types = dict(types or {})
    found = headers(spark, path)
    # The distinct header lines are as few as the layouts in use.
    layouts = {r.header: next(csv.reader([r.header])) for r in found.select("header").distinct().orderBy("header").collect()}
    header = list(dict.fromkeys(name for names in layouts.values() for name in names))
    places = [f"_{i}" for i in range(max(map(len, layouts.values()), default=0))] + [_SPARE]
    raw = (spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in places]))
           .options(header=True, multiLine=multiline, escape='"', enforceSchema=True, mode="PERMISSIVE")
           .csv(path)
           .select(F.col("_metadata.file_path").alias("source_file"),
                   F.col("_metadata.file_block_start").alias("source_offset"),
                   F.monotonically_increasing_id().alias("source_seq"), *places))
    if len(layouts) > 1:
        raw = raw.join(found, "source_file")

    def of_layout(value) -> Column:
        """The column that ``value`` picks from a row, given the column names of its file."""
        if len(layouts) < 2:
            return next((value(names) for names in layouts.values()), F.lit(None).cast("string"))
        return F.coalesce(*[F.when(F.col("header") == line, value(names)) for line, names in layouts.items()])

    def named(name: str) -> Column:
        return of_layout(lambda names: F.col(places[names.index(name)]) if name in names else F.lit(None).cast("string"))

    text = raw.select(
        *CSV_ORDER, *[named(c).alias(f"{_FIELD}{c}") for c in header],
        F.when(of_layout(lambda names: F.coalesce(*places[len(names):])).isNotNull(),
               F.raise_error(F.lit(f"a row has more fields than the header of its file in {path}")))
        .alias(_SPARE),
    ).select(*CSV_ORDER, *[without_token(F.col(f"`{_FIELD}{c}`"), tokens).alias(f"{_FIELD}{c}") for c in header], _SPARE)
    if infer_rest:
        rest = [c for c in header if c not in types]
        types.update(infer_text_type(text.select(*[F.col(f"`{_FIELD}{c}`").alias(c) for c in rest]), rest))
    # The filter keeps the spare column in the plan, so its check runs.
    return text.filter(F.col(_SPARE).isNull()).select(
        *(CSV_ORDER if lineage else []),
        *[_typed(F.col(f"`{_FIELD}{c}`"), c, types.get(c, "string")).alias(c) for c in header])
