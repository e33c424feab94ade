"""Text forms of row keys, as reported by the data-quality checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(columns: tuple[str, ...] | list[str]) -> Column:
    """The primary key as text; composite keys are joined by '/', a null part reads 'null'."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns]
    return parts[0] if len(parts) == 1 else F.concat_ws("/", *parts)
