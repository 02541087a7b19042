"""Join helpers that broadcast only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast by ``join_checked``.
BROADCAST_ROW_LIMIT = 2_000_000


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_rows: int = BROADCAST_ROW_LIMIT, known_rows: int | None = None) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it is proven small.

    ``known_rows`` is a bound already known (a fixed calendar, a counted
    table); otherwise ``small`` is counted.  Beyond ``max_rows`` the join is
    left to the planner (sort-merge, or a runtime broadcast chosen by
    adaptive execution from measured sizes), so the plan holds at any size.
    """
    rows = known_rows if known_rows is not None else small.count()
    if rows <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
