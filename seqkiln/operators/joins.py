"""Joins against a lookup table whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast to every task; larger ones are
# joined with a shuffle (adaptive execution then splits skewed keys).
DEFAULT_BROADCAST_ROWS = 2_000_000


def join_lookup(
    big: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    lookup_rows: int | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` to ``lookup``, broadcasting ``lookup`` only when its row count is known small.

    ``lookup`` should be materialised (read from a written table or checkpointed) so that
    counting it is cheap.  Pass ``lookup_rows`` when the count is already known.
    """
    n = lookup.count() if lookup_rows is None else lookup_rows
    side = F.broadcast(lookup) if n <= max_broadcast_rows else lookup
    return big.join(side, on, how)
