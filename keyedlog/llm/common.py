"""Helpers shared by the corpus operators.

Words are runs of characters other than the space and the ASCII controls
tab to carriage return.  Documents are identified by their id together with a
hash of their text, so repeated ids with different texts stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keyedlog.session import scratch_path

#: One word, as a regular expression that Java and Python read alike.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows up to which a table of a few narrow columns is broadcast; beyond it the
#: same join runs as a shuffle.
BROADCAST_ROWS = 200_000

#: Most bytes of texts that Spark hands to a Python worker at once.
BATCH_BYTES = "8m"


def _bound_batches(spark: SparkSession) -> None:
    """Use :data:`BATCH_BYTES` unless the session sets a limit of its own."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit) in ("67108864b", "64MB"):
        spark.conf.set(limit, BATCH_BYTES)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    _bound_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    This cuts the lineage: losing an executor afterwards costs no recompute.
    """
    _bound_batches(spark)
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``limit`` rows.

    ``df`` should be a stored table, as its rows are counted.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fold(doc_id: Column) -> Column:
    """crc32 of the id's decimal text, modulo 5; fold 0 is held out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5, F.lit(0)).cast("int")


def text_blocks(texts: pa.Array, target: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of consecutive texts of about ``target`` bytes in total.

    Yields the first row, the byte offset of each text (one more than there
    are texts) and all bytes of the run.  Nulls are empty; a longer text
    forms a run of its own.
    """
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lengths = np.diff(ends)
    if texts.null_count:
        lengths = np.where(texts.is_null().to_numpy(zero_copy_only=False), 0, lengths)
        if (np.diff(ends)[lengths == 0] > 0).any():
            yield from text_blocks(pa.array([t or b"" for t in texts.to_pylist()], pa.large_binary()), target)
            return
    first = 0
    while first < len(lengths):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + target, "right")) - 1)
        yield first, ends[first:last + 1] - ends[first], data[ends[first]:ends[last]]
        first = last
