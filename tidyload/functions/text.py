"""Text helpers for free-text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a maximal run of Unicode letters (any letter category).
LETTER_RUN = r"\p{L}+"


def letter_terms(c: Column | str) -> Column:
    """Array of the lower-cased letter runs of a text, in order, repeats kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.transform(F.regexp_extract_all(col, F.lit(LETTER_RUN), 0), lambda t: F.lower(t))


def folded(c: Column | str) -> Column:
    """A text without white space at its ends, in lower case, to compare written forms of one word."""
    return F.lower(F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(" \t\n\v\f\r")))
