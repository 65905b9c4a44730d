"""Event-time windows and sessions per key.

Tumbling and sliding windows use Spark's ``window`` (starts at whole
multiples of the slide since the epoch, ``[start, end)``).  Windowed
aggregates merge map-side, so a hot key is reduced before the shuffle.

Sessions in batch are computed with ordered scans rather than
``session_window``: Spark's session merge sorts each key's rows in one task,
which does not survive a key holding a large share of the log.  Here a gap
flag comes from the previous time of the key and the session start is a
running maximum of flagged times, computed within time blocks sized to the
data and stitched across blocks through one small per-block table (see
:mod:`keyedlog.operators.scans` for the same idea on running aggregates).  Streams use ``session_window`` with a
watermark, where state is bounded by the watermark instead.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keyedlog.functions import timeframes
from keyedlog.operators import scans


def window_aggregate(df: DataFrame, key: Sequence[str], ts: str, size: str,
                     aggs: Sequence[Column], slide: str | None = None,
                     watermark: str | None = None) -> DataFrame:
    """Aggregate per key and tumbling (or sliding) event-time window.

    Output: key columns, ``window_start``, ``window_end`` and ``aggs``.  On a
    stream pass ``watermark`` to bound state; batch input has none, so late
    records still count in their window.
    """
    d = df.withWatermark(ts, watermark) if watermark else df
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    g = d.groupBy(*key, w.alias("_w")).agg(*aggs)
    rest = [c for c in g.columns if c not in (*key, "_w")]
    return g.select(*key, F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"), *rest)


def session_aggregate(df: DataFrame, key: Sequence[str], ts: str, gap_seconds: int,
                      aggs: Sequence[Column], tiebreak: Sequence[str] = (),
                      watermark: str | None = None, block_seconds: int | None = None) -> DataFrame:
    """Aggregate per key and session of activity.

    Two consecutive times of a key at most ``gap_seconds`` apart are in the
    same session; a session runs from its first time to ``gap_seconds``
    after its last.  Output: key columns, ``session_start``, ``session_end``
    and ``aggs``.  ``tiebreak`` columns make the order unique when times tie.
    """
    key = list(key)
    if df.isStreaming:
        d = df.withWatermark(ts, watermark) if watermark else df
        g = d.groupBy(*key, F.session_window(ts, f"{gap_seconds} seconds").alias("_s")).agg(*aggs)
        rest = [c for c in g.columns if c not in (*key, "_s")]
        return g.select(*key, F.col("_s.start").alias("session_start"),
                        F.col("_s.end").alias("session_end"), *rest)

    order = [ts, *tiebreak]
    if block_seconds is None:
        block_seconds = scans.time_block_seconds(df.select(ts), ts)
    gap_us = gap_seconds * timeframes.MICROS_PER_SECOND
    if block_seconds:
        starts = _session_starts_blocked(df, key, order, ts, gap_us, block_seconds)
    else:
        w = Window.partitionBy(*key).orderBy(*order)
        prev = F.lag(ts).over(w)
        mark = F.when(prev.isNull() | (timeframes.micros_between(F.col(ts), prev) > F.lit(gap_us)), F.col(ts))
        run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        starts = (df.withColumn("_mark", mark)
                  .withColumn("session_start", F.max("_mark").over(run)).drop("_mark"))
    g = starts.groupBy(*key, "session_start").agg(F.max(ts).alias("_last"), *aggs)
    rest = [c for c in g.columns if c not in (*key, "session_start", "_last")]
    return g.select(*key, "session_start",
                    timeframes.add_seconds("_last", gap_seconds).alias("session_end"), *rest)


def _session_starts_blocked(df: DataFrame, key: list[str], order: list[str], ts: str,
                            gap_us: int, block_seconds: int) -> DataFrame:
    """``session_start`` for every record, in one shuffle of the records.

    Within each (key, time block) a window gives each record its previous
    time and the running maximum of known session starts.  A block's first
    record is compared with the previous block's last time through a small
    per-block table taken from the same windowed rows; the start carried
    into a block is the greatest start of the earlier blocks or of its own
    first record.
    """
    blk = "_sblk"
    d = df.withColumn(blk, timeframes.floor_time(ts, block_seconds))
    w_in = Window.partitionBy(*key, blk).orderBy(*order)
    run = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag(ts).over(w_in)
    known = F.when(prev.isNotNull() & (timeframes.micros_between(F.col(ts), prev) > F.lit(gap_us)),
                   F.col(ts))
    inner = d.withColumn("_known", known).withColumn("_run", F.max("_known").over(run))
    order_struct = F.struct(*[F.col(o) for o in order])
    per_block = inner.groupBy(*key, blk).agg(
        F.min_by(F.col(ts), order_struct).alias("_first"),
        F.max_by(F.col(ts), order_struct).alias("_lastt"),
        F.max("_known").alias("_bmax"))
    w_blk = Window.partitionBy(*key).orderBy(blk)
    prev_last = F.lag("_lastt").over(w_blk)
    first_mark = F.when(prev_last.isNull()
                        | (timeframes.micros_between(F.col("_first"), prev_last) > F.lit(gap_us)),
                        F.col("_first"))
    carry = (per_block.withColumn("_fmark", first_mark)
             .withColumn("_best", F.greatest("_fmark", "_bmax"))
             .withColumn("_prior", F.max("_best").over(w_blk.rowsBetween(Window.unboundedPreceding, -1)))
             .select(*key, blk, F.greatest("_prior", "_fmark").alias("_carry")))
    joined = scans.join_per_block(inner, carry, [*key, blk])
    return joined.withColumn("session_start", F.greatest("_carry", "_run")).drop(
        "_known", "_run", "_carry", blk)


def trailing_counts(df: DataFrame, key: str, order_by: Sequence[str], time: str, seconds: int,
                    wanted: str, chunk_seconds: int = 3600) -> DataFrame:
    """Add ``recent`` to the rows flagged by the column ``wanted``; the others only count.

    It is the number of the key's rows, the row itself included, that do not
    come after it in ``order_by`` order and whose ``time`` is at most its own but
    later than ``seconds`` before it.  Times need not follow the order.  A key's
    rows are cut into chunks of time, each with a copy of what reaches into it, so
    a task holds the times of one key and chunk.
    """
    length, span = max(chunk_seconds, seconds) * timeframes.MICROS_PER_SECOND, seconds * timeframes.MICROS_PER_SECOND
    columns, at = df.columns, F.unix_micros(time)
    chunk = F.floor(at / F.lit(length)).cast("long")
    chunks = F.array_distinct(F.array(chunk, F.floor((at + F.lit(span)) / F.lit(length)).cast("long")))
    spread = (df.withColumns({"_at": at, "_home": chunk}).select("*", F.explode(chunks).alias("_chunk"))
              .repartition(key, "_chunk").sortWithinPartitions(key, "_chunk", *order_by))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, times = None, []
        for rows in batches:
            recent = []
            for name, part, t in zip(*(rows.column(c).to_pylist() for c in (key, "_chunk", "_at"))):
                if (name, part) != current:
                    current, times = (name, part), []
                bisect.insort(times, t)
                recent.append(bisect.bisect_right(times, t) - bisect.bisect_right(times, t - span))
            asked = pc.and_(rows.column(wanted), pc.equal(rows.column("_home"), rows.column("_chunk")))
            counted = rows.select(columns).append_column("recent", pa.array(recent, pa.int64()))
            yield counted.filter(asked)

    return spread.mapInArrow(count, StructType([*df.schema.fields, StructField("recent", LongType())]))
