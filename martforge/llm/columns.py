"""Small helpers for tables whose columns are not known in advance."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores before it if ``table`` has such a column."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
