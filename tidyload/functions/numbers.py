"""Strict number parsing for declared numeric columns.

Numbers are strict while dates are lenient: junk in a numeric column must fail
the job rather than turn into null and later into a filled 0. Whole numbers
may carry an all-zero fraction (``2.0`` is 2). Amounts are decimal text and
are rounded to cents half away from zero. Failures raise through
``raise_error``, which does not depend on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional all-zero fraction.
WHOLE_SHAPE = r"^[+-]?[0-9]+(\.0*)?\z"
# Optional sign, digits with an optional fraction (or a bare fraction).
DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Optional sign and digits only.
INTEGER_SHAPE = r"^[+-]?[0-9]+\z"
# Decimal text with an optional exponent.
FLOAT_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: Column | str) -> Column:
    """True for sign-and-digits text that fits a signed 64-bit integer."""
    col = _col(c)
    return col.rlike(INTEGER_SHAPE) & col.try_cast("bigint").isNotNull()


def is_decimal_text(c: Column | str) -> Column:
    """True for decimal number text, an exponent allowed."""
    return _col(c).rlike(FLOAT_SHAPE)


def parse_whole(c: Column | str, name: str, to: str = "bigint") -> Column:
    """Parse whole-number text; a null stays null, anything unparseable fails the job."""
    col = _col(c)
    integral = F.regexp_replace(col, r"\.0*$", "").try_cast(to)
    return (
        F.when(col.isNull(), F.lit(None).cast(to))
        .when(col.rlike(WHOLE_SHAPE) & integral.isNotNull(), integral)
        .otherwise(F.raise_error(F.concat(F.lit(f"not a whole number in {name}: "), col)).cast(to))
    )


def parse_amount(c: Column | str, name: str, precision: int = 18, scale: int = 2) -> Column:
    """Parse decimal text to ``decimal(precision, scale)``, rounding half away from zero.

    A null stays null; junk, or an amount too large for the type, fails the job.
    """
    to = f"decimal({precision},{scale})"
    col = _col(c)
    value = col.try_cast(to)
    return (
        F.when(col.isNull(), F.lit(None).cast(to))
        .when(col.rlike(DECIMAL_SHAPE) & value.isNotNull(), value)
        .otherwise(F.raise_error(F.concat(F.lit(f"not a decimal amount in {name}: "), col)).cast(to))
    )
