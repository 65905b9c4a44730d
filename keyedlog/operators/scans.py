"""Ordered per-key scans that stay balanced under hot keys.

An uncached aggregate emits its updated value after every record: a running
count, sum or maximum per key.  In batch that is a window function ordered
within the key.  A plain ``Window.partitionBy(key)`` puts every record of a
key into one task, which does not hold up when one key carries a third of
the log, or when there are only a handful of keys (three colours).

The scans here cut each key's ordered records into *blocks* by a column that
never decreases along the order (a sequence range, an hour, a partition and
offset range).  Each block is scanned by its own task; the totals of the
earlier blocks of the same key come from a small per-block table and are
added back with one join on ``(key, block)``.  This is the classic
two-level prefix sum; all of it is built from windows, aggregates and a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLK = "_blk"

#: Aggregate kinds a scan supports; each is associative, so block totals
#: combine with the in-block running value.
KINDS = ("count", "sum", "max", "min")


def _running(kind: str, c: Column, w) -> Column:
    if kind == "count":
        return F.count(c).over(w)
    if kind == "sum":
        return F.sum(c).over(w)
    if kind == "max":
        return F.max(c).over(w)
    if kind == "min":
        return F.min(c).over(w)
    raise ValueError(kind)


def _combine(kind: str, prior: Column, cur: Column) -> Column:
    if kind in ("count", "sum"):
        return F.coalesce(prior, F.lit(0)) + cur
    if kind == "max":
        return F.greatest(prior, cur)
    return F.least(prior, cur)


def _prior_over_blocks(kind: str, c: Column, w) -> Column:
    # count totals are added, not counted again
    if kind in ("count", "sum"):
        return F.sum(c).over(w)
    return _running(kind, c, w)


def join_per_block(rows: DataFrame, per_block: DataFrame, columns: list[str]) -> DataFrame:
    """Left join on ``columns``, where a null key or block equals itself."""
    names = {c: f"_on_{c}" for c in columns}
    right = per_block.withColumnsRenamed(names)
    same = F.lit(True)
    for c, name in names.items():
        same = same & F.col(c).eqNullSafe(F.col(name))
    return rows.join(right, same, "left").drop(*names.values())


def seq_block(c: str | Column, width: int) -> Column:
    """Block id for an integer order column: ``floor(c / width)``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(c / F.lit(max(1, int(width)))).cast("long")


#: Target number of records per block of a blocked scan.
ROWS_PER_BLOCK = 500_000


def block_width(df: DataFrame, c: str | Column, rows_per_block: int = ROWS_PER_BLOCK) -> int | None:
    """A width for integer order column ``c`` such that a block holds about
    ``rows_per_block`` records (one small aggregate: two percentiles and a
    count), or None when all records fit in one block and no blocking is needed.

    With values spread evenly, a block of this width holds at most that many
    records of any single key, however hot the key is, and the number of
    blocks grows with the data.  The width comes from the middle 98% of the
    values, so a few stray ones do not make all blocks wide.
    """
    c = F.col(c) if isinstance(c, str) else c
    row = df.agg(F.percentile_approx(c, [0.01, 0.99], 1000).alias("ends"), F.count(c).alias("n")).first()
    if row is None or row["ends"] is None or int(row["n"]) <= rows_per_block:
        return None
    span = int(row["ends"][1]) - int(row["ends"][0]) + 1
    return max(1, span * rows_per_block // int(row["n"]))


def time_block_seconds(df: DataFrame, ts: str, rows_per_block: int = ROWS_PER_BLOCK) -> int | None:
    """Block length in whole seconds for a timestamp-ordered scan, sized like
    :func:`block_width` (None when one block holds everything)."""
    micros = block_width(df, F.unix_micros(F.col(ts)), rows_per_block)
    return None if micros is None else max(1, micros // 1_000_000)


def running_aggregate(df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column],
                      aggs: dict[str, tuple[str, Column | str]],
                      block: Column | None = None) -> DataFrame:
    """Add one running aggregate column per entry of ``aggs``.

    ``aggs`` maps an output name to ``(kind, column)`` with kind one of
    ``count``, ``sum``, ``max``, ``min``; each value covers the key's records
    up to and including the current one in ``order_by`` order (which must be
    unique within a key).  With ``block`` the scan is split into blocks as
    described in the module docstring; ``block`` must not decrease along
    ``order_by`` within a key.
    """
    key = list(key)
    cols = {n: (k, F.col(c) if isinstance(c, str) else c) for n, (k, c) in aggs.items()}
    if block is None:
        w = (Window.partitionBy(*key).orderBy(*order_by)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        base = [c for c in df.columns if c not in cols]
        return df.select(*base, *[_running(k, c, w).alias(n) for n, (k, c) in cols.items()])

    d = df.withColumn(_BLK, block)
    w_in = (Window.partitionBy(*key, _BLK).orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = d.select("*", *[_running(k, c, w_in).alias(f"_r_{n}") for n, (k, c) in cols.items()])

    # Block totals are the running values at each block's last record, taken
    # from the scanned rows themselves: the input is computed (and shuffled)
    # once, and the totals need no further exchange on (key, block).
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order_by])
    totals = inner.groupBy(*key, _BLK).agg(
        *[F.max_by(F.col(f"_r_{n}"), order_struct).alias(f"_t_{n}") for n in cols])
    w_prior = (Window.partitionBy(*key).orderBy(_BLK)
               .rowsBetween(Window.unboundedPreceding, -1))
    prior = totals.select(*key, _BLK, *[_prior_over_blocks(k, F.col(f"_t_{n}"), w_prior).alias(f"_p_{n}")
                                        for n, (k, c) in cols.items()])
    joined = join_per_block(inner, prior, [*key, _BLK])
    base = [c for c in df.columns if c not in cols]
    out = joined.select(*base, *[_combine(k, F.col(f"_p_{n}"), F.col(f"_r_{n}")).alias(n)
                                 for n, (k, c) in cols.items()])
    return out


def previous_values(df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column],
                    values: Sequence[str], prefix: str = "prev_",
                    block: Column | None = None) -> DataFrame:
    """Add ``prev_<v>`` = value of ``v`` on the key's previous record.

    The first record of a key gets nulls.  With ``block`` the lag is taken
    within blocks, and each block's first record takes the last record of
    the key's previous non-empty block (a per-block table, lagged, joined
    back), so a hot key is spread over many tasks.
    """
    key = list(key)
    if block is None:
        w = Window.partitionBy(*key).orderBy(*order_by)
        return df.select("*", *[F.lag(v).over(w).alias(f"{prefix}{v}") for v in values])

    d = df.withColumn(_BLK, block)
    w_in = Window.partitionBy(*key, _BLK).orderBy(*order_by)
    inner = d.select("*", F.row_number().over(w_in).alias("_rn"),
                     *[F.lag(v).over(w_in).alias(f"_l_{v}") for v in values])
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order_by])
    # the last record of each block, from the same shuffled rows as the lag
    last = inner.groupBy(*key, _BLK).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), order_struct).alias("_last"))
    w_blk = Window.partitionBy(*key).orderBy(_BLK)
    prev_last = last.select(*key, _BLK, F.lag("_last").over(w_blk).alias("_pl"))
    joined = join_per_block(inner, prev_last, [*key, _BLK])
    return joined.select(*df.columns, *[
        F.when(F.col("_rn") == 1, F.col(f"_pl.{v}")).otherwise(F.col(f"_l_{v}")).alias(f"{prefix}{v}")
        for v in values])
