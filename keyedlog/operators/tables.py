"""Reading a keyed log as a table, and counting keys by their current value.

A log read as a table keeps, per key, the record with the greatest order;
a null value is a delete.  Counting keys by their current value must
*retract*: when a key's value changes, the old group loses the key.  In
batch that is two aggregations (latest per key, then count per value); the
changelog forms replay the same updates one record at a time.

Every aggregation here is partial-then-final (``max_by`` and ``count`` merge
map-side), so a hot key is reduced before it crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedlog.operators import scans

_BEFORE_ALL = -(1 << 62)


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def count_by_key(df: DataFrame, key: str = "key", value: str | None = "value",
                 name: str = "count") -> DataFrame:
    """Records per key over all time; null keys (and null values) skipped."""
    d = df.filter(F.col(key).isNotNull())
    if value is not None:
        d = d.filter(F.col(value).isNotNull())
    return d.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def aggregate_by_key(df: DataFrame, key: str | Sequence[str], *aggs: Column) -> DataFrame:
    """Fold each key's records into one row with the given aggregate columns."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(*aggs)


def latest_by_key(df: DataFrame, key: str, order_by: Sequence[str | Column],
                  values: Sequence[str] = ("value",), keep_deletes: bool = False,
                  delete_col: str | None = None) -> DataFrame:
    """The last record per key wins; a null value deletes the key.

    Null keys are skipped.  ``order_by`` must be unique within a key.  The
    latest record is chosen with ``max_by`` over a struct (partial aggregate,
    safe for hot keys) and deletes are dropped *after* aggregating, so a
    delete hides every earlier value.  Output: key, the value columns and the
    order columns of the winning record.
    """
    values = list(values)
    order_names = [o for o in order_by if isinstance(o, str)]
    delete_col = delete_col or values[0]
    payload = F.struct(*[F.col(c) for c in dict.fromkeys(values + order_names)])
    latest = (df.filter(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max_by(payload, F.struct(*_cols(order_by))).alias("_latest")))
    out = latest.select(key, "_latest.*")
    if not keep_deletes:
        out = out.filter(F.col(delete_col).isNotNull())
    return out


def regroup_count(df: DataFrame, key: str, group: str, order_by: Sequence[str | Column],
                  keep_zero: bool = True, count_name: str = "count",
                  bounded_groups: bool = False) -> DataFrame:
    """Count keys by their current ``group`` value, with retraction.

    A key's current group is the ``group`` of its latest record (null means
    deleted).  With ``keep_zero`` every group that was ever some key's value
    stays in the result, with 0 once emptied.

    Two shuffles: latest per key, then count per group.  The zero rows come
    either from a distinct of the groups over the input (a second read of
    it), or, with ``bounded_groups`` (the caller guarantees few possible
    groups, e.g. an allow-list), from the set of groups each key ever held,
    gathered in the same per-key aggregation (one read).
    """
    orders = [o for o in order_by if isinstance(o, str)]
    if keep_zero and bounded_groups:
        per_key = (df.select(key, group, *orders).filter(F.col(key).isNotNull())
                   .groupBy(key)
                   .agg(F.max_by(F.col(group), F.struct(*_cols(order_by))).alias("_cur"),
                        F.collect_set(group).alias("_seen")))
        marks = F.concat(
            F.array(F.struct(F.col("_cur").alias("g"), F.lit(1).alias("n"))),
            F.transform("_seen", lambda g: F.struct(g.alias("g"), F.lit(0).alias("n"))))
        rows = per_key.select(F.explode(marks).alias("_m")).select("_m.*").filter(F.col("g").isNotNull())
        return rows.groupBy(F.col("g").alias(group)).agg(F.sum("n").cast("long").alias(count_name))
    current = latest_by_key(df.select(key, group, *orders), key, order_by, values=[group])
    counted = current.select(F.col(group), F.lit(1).alias("_n"))
    if keep_zero:
        seen = (df.filter(F.col(key).isNotNull() & F.col(group).isNotNull())
                .select(F.col(group), F.lit(0).alias("_n")))
        counted = counted.unionByName(seen)
    return counted.groupBy(group).agg(F.sum("_n").cast("long").alias(count_name))


def table_changelog(df: DataFrame, key: str, order_by: Sequence[str | Column],
                    value: str = "value", block: Column | None = None) -> DataFrame:
    """Every update of the table: key, order columns, old and new value.

    One row per input record with a non-null key, even when the value does
    not change.  ``old_value`` is the key's value before the record (null if
    absent or deleted).  ``block`` spreads hot keys over tasks (see
    :mod:`keyedlog.operators.scans`).
    """
    d = df.filter(F.col(key).isNotNull())
    out = scans.previous_values(d, [key], order_by, [value], prefix="_old_", block=block)
    return out.withColumnRenamed(f"_old_{value}", "old_value").withColumnRenamed(value, "new_value")


def regroup_changelog(df: DataFrame, key: str, group: str, seq: str,
                      block_width: int | None = None, count_name: str = "count",
                      earlier: DataFrame | None = None, totals: DataFrame | None = None) -> DataFrame:
    """Every intermediate result of :func:`regroup_count`, in order.

    For each record (ordered by the unique integer ``seq``) of a key that had
    a current group, first a row with ``step`` 0 for the old group with its
    count after removing the key, then a row with ``step`` 1 for the new
    group with its count after adding the key; a repeated value therefore
    gives ``n-1`` then ``n``.  A null ``group`` is a delete and emits only
    the subtraction.

    The counts are a running sum of +1/-1 deltas per group ordered by
    ``(seq, step)``.  There are few groups and each is hot, so both the
    per-key lag and the per-group running sum are blocked by ranges of
    ``seq`` of ``block_width`` (computed from the data when not given; no
    blocking when the input fits in one block).

    A log that arrives in parts goes on from ``earlier``, the current
    ``group`` of each key, and ``totals``, the count of each group.
    """
    d = df.filter(F.col(key).isNotNull()).select(key, group, seq)
    width = block_width or scans.block_width(d, seq)
    blk = scans.seq_block(seq, width) if width else None
    if earlier is not None:
        # as a record of its own before all others
        d = d.unionByName(earlier.select(key, group, F.lit(_BEFORE_ALL).alias(seq)))
    with_old = scans.previous_values(d, [key], [seq], [group], prefix="_old_", block=blk)
    if earlier is not None:
        with_old = with_old.filter(F.col(seq) > _BEFORE_ALL)
    old = F.col(f"_old_{group}")
    deltas = with_old.select(
        F.col(seq),
        F.explode(F.array(
            F.when(old.isNotNull(), F.struct(F.lit(0).alias("step"), old.alias("g"), F.lit(-1).alias("d"))),
            F.when(F.col(group).isNotNull(),
                   F.struct(F.lit(1).alias("step"), F.col(group).alias("g"), F.lit(1).alias("d"))),
        )).alias("_e")).filter(F.col("_e").isNotNull()).select(seq, "_e.*")
    scanned = scans.running_aggregate(
        deltas, ["g"], [seq, "step"], {count_name: ("sum", F.col("d"))},
        block=scans.seq_block(seq, width) if width else None)
    count = F.col(count_name)
    if totals is not None:
        scanned = scanned.join(totals.select(F.col(group).alias("_g"), F.col(count_name).alias("_before")),
                               F.col("g") == F.col("_g"), "left")
        count = count + F.coalesce(F.col("_before"), F.lit(0))
    return scanned.select(F.col(seq), F.col("step").cast("int").alias("step"),
                          F.col("g").alias(group), count.cast("long").alias(count_name))
