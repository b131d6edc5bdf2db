"""Column expressions shared by the operators.  All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from tickwise.functions.dates import (
    date_parts,
    epoch_ms_to_date,
    format_date_key,
    month_key,
    parse_date,
    parse_date_strict,
    utc_date,
)
from tickwise.functions.text import normalize_symbol, pseudonym, trim_space
from tickwise.functions.numeric import null_if_nan, safe_ratio

__all__ = [
    "epoch_ms_to_date",
    "format_date_key",
    "month_key",
    "parse_date",
    "parse_date_strict",
    "date_parts",
    "utc_date",
    "normalize_symbol",
    "pseudonym",
    "trim_space",
    "null_if_nan",
    "safe_ratio",
]
