"""Bounded collects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row


class TooLarge(ValueError):
    """A table meant to be small has more rows than its bound."""


def collect_bounded(df: DataFrame, limit: int, what: str) -> list[Row]:
    """Collect a table that is small by construction, failing loudly when
    it is not (the driver never receives an unbounded result)."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLarge(f"{what} has more than {limit} rows")
    return rows
