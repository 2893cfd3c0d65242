"""Column expressions shared by every operator."""

from gradeline.functions.text import (
    NA_TOKENS,
    WHITESPACE_CLASS,
    na_to_null,
    normalise_name,
    null_tokens,
    strip,
    title_words,
)
from gradeline.functions.parse import (
    parse_integral,
    parse_timestamp,
    reads_as_zero,
)
from gradeline.functions.numeric import percent, round_half_even
from gradeline.functions.ordering import first_non_null, latest_non_null

__all__ = [
    "NA_TOKENS",
    "WHITESPACE_CLASS",
    "first_non_null",
    "latest_non_null",
    "na_to_null",
    "normalise_name",
    "null_tokens",
    "parse_integral",
    "parse_timestamp",
    "percent",
    "reads_as_zero",
    "round_half_even",
    "strip",
    "title_words",
]
