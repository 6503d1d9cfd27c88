"""Null tokens: text values that stand for a missing value.

Raw feeds carry missing values either as a real null or as one of the tokens
below. A CSV reader that treats these as missing (the usual default of
dataframe libraries) would see them all as null, so every cleaning step turns
them into SQL NULL before anything else. Matching is exact: no trimming and
no case folding, so ``' NULL'`` and ``'Null'`` stay values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The missing-value tokens, matched exactly (the empty string first).
NULL_TOKENS: tuple[str, ...] = (
    "",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NA",
    "<NA>",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "None",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_list(tokens: Iterable[str]) -> str:
    return "(" + ", ".join("'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in tokens) + ")"


_DEFAULT_LIST = _sql_list(NULL_TOKENS)


def is_null_token(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """True when the text equals a null token; null for a real null."""
    if isinstance(c, str):
        # One parsed expression rather than a literal column per token.
        listed = _DEFAULT_LIST if tokens is NULL_TOKENS else _sql_list(tokens)
        return F.expr(f"`{c}` IN {listed}")
    return c.isin(list(tokens))


def without_token(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """The text with null tokens replaced by NULL."""
    if isinstance(c, str):
        listed = _DEFAULT_LIST if tokens is NULL_TOKENS else _sql_list(tokens)
        return F.expr(f"CASE WHEN `{c}` IN {listed} THEN NULL ELSE `{c}` END")
    return F.when(~c.isin(list(tokens)), c)


def null_tokens(df: DataFrame, columns: Iterable[str] | None = None,
                tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Replace null tokens by NULL in the given string columns (all string columns by default).

    Columns the frame lacks are skipped. One projection, so it fuses with the scan.
    """
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    wanted = set(string_cols if columns is None else columns) & string_cols
    toks = list(tokens)
    return df.select(*[
        without_token(F.col(name), toks).alias(name) if name in wanted else F.col(name)
        for name in df.columns
    ])
