"""Table-agnostic DataFrame operators."""

from tidyload.operators.clean import fill_defaults, normalize_missing, parse_dates, parse_timestamps
from tidyload.operators.dedup import (
    duplicate_count,
    duplicate_rows,
    first_per_key,
    key_counts,
    null_key_rows,
)
from tidyload.operators.integrity import (
    check_bounds,
    check_foreign_key,
    check_not_null,
    check_primary_key,
    keep_referenced,
    orphans,
)
from tidyload.operators.summary import average, count_by, preview, profile_columns, table_counts, top_k

__all__ = [
    "fill_defaults",
    "normalize_missing",
    "parse_dates",
    "parse_timestamps",
    "duplicate_count",
    "duplicate_rows",
    "first_per_key",
    "key_counts",
    "null_key_rows",
    "check_bounds",
    "check_foreign_key",
    "check_not_null",
    "check_primary_key",
    "keep_referenced",
    "orphans",
    "average",
    "count_by",
    "preview",
    "profile_columns",
    "table_counts",
    "top_k",
]
