"""Column expressions shared by the cleaning steps."""

from tidyload.functions.nulls import NULL_TOKENS, is_null_token, null_tokens, without_token
from tidyload.functions.numbers import parse_amount, parse_whole, is_decimal_text, is_integer_text
from tidyload.functions.timestamps import is_timestamp_text, month_number, month_text, parse_date, parse_timestamp
from tidyload.functions.text import folded, letter_terms

__all__ = [
    "NULL_TOKENS",
    "is_null_token",
    "null_tokens",
    "without_token",
    "parse_amount",
    "parse_whole",
    "is_decimal_text",
    "is_integer_text",
    "is_timestamp_text",
    "parse_date",
    "parse_timestamp",
    "letter_terms",
    "folded",
    "month_number",
    "month_text",
]
