"""Joins with a small side whose size is checked before it is broadcast.

Replays and resumed scans join the whole log with a table of one row per
topic partition.  Broadcasting that table lets every scan task filter its
own records with no shuffle of the log (a shuffle on ``partition`` would put
each topic partition, a large share of the log, into one task).  The table
is small by construction, but its size is still checked: it is computed once
and kept, its rows are counted, and only a table within the bound is
broadcast; a larger one goes to Spark's shuffle join.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most rows a join side may have to be broadcast (narrow rows: a few tens
#: of bytes each, so the broadcast stays within a few tens of megabytes).
BROADCAST_MAX_ROWS = 500_000


def join_small(big: DataFrame, small: DataFrame, on: Column | str | list[str],
               how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` only when it holds
    at most ``max_rows`` rows.

    ``small`` must be a batch table.  It is persisted (memory, then local
    disk; a lost executor recomputes its share) and counted in one job, and
    the join reuses the persisted rows, so the check costs no second
    computation of ``small``.
    """
    kept = small.persist(StorageLevel.MEMORY_AND_DISK)
    side = F.broadcast(kept) if kept.count() <= max_rows else kept
    return big.join(side, on, how)
