"""Small helpers shared by the expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Accept a column name or a ``Column``."""
    return F.col(col) if isinstance(col, str) else col


def sha256_hex(col: Column | str) -> Column:
    """Lower-case hex SHA-256 digest of a binary column."""
    return F.sha2(as_column(col), 256)


def byte_length(col: Column | str) -> Column:
    """Number of bytes of a binary column, or UTF-8 bytes of a string column."""
    return F.octet_length(as_column(col)).cast("long")
