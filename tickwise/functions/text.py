"""Text expressions: symbol normalisation and keyed pseudonyms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalize_symbol(c: Column | str) -> Column:
    """Ticker as typed by a person: trimmed and upper-cased."""
    return F.upper(trim_space(c))


def pseudonym(secret: str, value: Column | str) -> Column:
    """Lower-case hex SHA-256 of the secret followed by the value; NULL stays NULL."""
    return F.sha2(F.concat(F.lit(secret), _col(value)), 256)
