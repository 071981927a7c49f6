"""Column functions: time, text, JSON and typed record access.

All are built-in Spark expressions, so they run inside whole-stage code
generation with no Python worker.
"""

from postlake.functions.json import docs_to_json, row_json
from postlake.functions.text import TOKEN_PATTERN, distinct_tokens, split_words, text_hash, tokenize
from postlake.functions.time import (
    epoch_seconds,
    format_day_us,
    has_usable_time,
    millis_or_null,
    utc_day,
    utc_day_us,
    utc_timestamp,
)

__all__ = [
    "TOKEN_PATTERN",
    "distinct_tokens",
    "docs_to_json",
    "epoch_seconds",
    "format_day_us",
    "has_usable_time",
    "millis_or_null",
    "row_json",
    "split_words",
    "text_hash",
    "tokenize",
    "utc_day",
    "utc_day_us",
    "utc_timestamp",
]
