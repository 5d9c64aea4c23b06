"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_bounded(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    max_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only if its size is checked.

    ``small`` should be a stored table (or otherwise cheap to count): its rows are
    counted first, and it is broadcast only within ``max_rows``. Beyond that the
    join is left to the planner, which shuffles both sides on the keys.
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), list(on), how)
    return big.join(small, list(on), how)
