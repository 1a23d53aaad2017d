"""Joins of large tables against small per-key state.

Per-key statistics (group means, level encodings, modes) are aggregates whose size
is the number of distinct keys, not the number of rows. They are written to the
checkpoint folder, counted, and broadcast only when that count is within a bound;
beyond it the join falls back to a shuffle join, where adaptive execution splits
skewed partitions. Either way a hot key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.session import materialize

# Largest lookup table (in rows) that is shipped to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


class Lookup:
    """A materialised per-key table with a known row count."""

    def __init__(self, df: DataFrame, rows: int | None = None, materialized: bool = False):
        self.df = df if materialized else materialize(df)
        self.rows = self.df.count() if rows is None else rows

    def side(self, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
        return F.broadcast(self.df) if self.rows <= max_rows else self.df


def lookup_join(big: DataFrame, lookup: Lookup | DataFrame, on, how: str = "left",
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with a small per-key table, broadcasting it if its size allows."""
    if not isinstance(lookup, Lookup):
        lookup = Lookup(lookup)
    return big.join(lookup.side(max_rows), on=on, how=how)
