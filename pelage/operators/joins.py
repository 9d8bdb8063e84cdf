"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pelage.session import checkpointed

log = logging.getLogger(__name__)

# Rows of a narrow lookup (a key and a few small columns) that may be shipped
# to every executor; above this the join shuffles both sides instead, with
# AQE splitting skewed keys.
BROADCAST_MAX_ROWS = 200_000


_COMPUTED_NODES = ("Aggregate", "Join", "Window", "Generate", "MapInPandas", "MapInArrow",
                   "FlatMapGroupsInPandas", "Sort", "Expand")


def _is_computed(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return any(node in plan for node in _COMPUTED_NODES)


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` to a lookup table, broadcasting it when it has at most
    ``max_rows`` rows.

    A lookup that is itself computed (an aggregate, a join, a window) is
    checkpointed before it is counted, so it is computed once for the count
    and the join, and its rows sit in the shared checkpoint folder rather
    than in executor memory.
    """
    if _is_computed(small):
        small = checkpointed(small)
    n = small.count()
    if n <= max_rows:
        return big.join(F.broadcast(small), on, how)
    log.info("lookup of %d rows exceeds %d: shuffle join", n, max_rows)
    return big.join(small, on, how)
