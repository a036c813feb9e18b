"""Joins against dimension tables whose size is checked before broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def fits_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``small`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check costs a bounded scan.
    """
    return small.limit(max_rows + 1).count() <= max_rows


def join_dimension(facts: DataFrame, dim: DataFrame, on: str | Sequence[str] | Column,
                   how: str = "left", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a fact table with a dimension table.

    The dimension is broadcast only when its size is proven to be within
    ``max_rows``; beyond that the join is left to the planner (a shuffled
    sort-merge join, which adaptive execution may still convert).
    """
    side = F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim
    return facts.join(side, on=on, how=how)
