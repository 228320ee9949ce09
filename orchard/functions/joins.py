"""Join helpers that keep broadcasts behind a size check.

A broadcast join ships one side to every executor, which is only safe while
that side is small. :func:`bounded_broadcast` counts the side first and hints
a broadcast only under a row limit; above it the join is left to Spark's
shuffle strategies (sort-merge or shuffled hash, re-planned by AQE).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The shop catalogue is bounded (tens of thousands of products), so this limit
# admits it while refusing fact tables.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    The count is one cheap action on the (already filtered and projected) side.
    """
    if df.isStreaming:  # a stream cannot be counted; let the planner decide
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
