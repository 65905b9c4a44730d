"""Approximate counting in bounded memory.

- Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``).  A
  sketch is a mergeable value: partial sketches per partition, per batch or
  per source are combined with ``hll_union_agg`` and give the same estimate
  as one pass over everything.
- Frequent items come from a frequency sketch, which names few candidates in
  bounded memory; only these are then counted, exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: DataSketches ignores empty strings; a fixed one-character prefix keeps the
#: empty item countable without changing the number of distinct items.
_ITEM_PREFIX = "\u0001"


def hll_sketch(c: str | Column, lg_k: int = 14) -> Column:
    """Aggregate: an HLL sketch (binary) of the distinct values of ``c``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_agg(F.concat(F.lit(_ITEM_PREFIX), c.cast("string")), lg_k)


def approx_distinct(df: DataFrame, c: str, lg_k: int = 14, name: str = "distinct") -> DataFrame:
    """One row: an estimate of the number of distinct values of ``c``.

    Relative standard error is about ``1.04 / sqrt(2**lg_k)`` (0.8% at 14).
    """
    return df.agg(F.hll_sketch_estimate(hll_sketch(c, lg_k)).cast("double").alias(name))


def merge_sketches(sketch: str | Column) -> Column:
    """Aggregate: union of HLL sketches (e.g. from several sources)."""
    s = F.col(sketch) if isinstance(sketch, str) else sketch
    return F.hll_union_agg(s, True)


def frequent_items(df: DataFrame, c: str, support: float, error: float,
                   total: int | None = None) -> DataFrame:
    """Items that make up at least ``support`` of the non-null values of ``c``.

    ``estimate`` is their exact count.  The sketch may be wrong by half of
    ``error`` times the number of values ``N`` (``total``, counted when not
    given); its size grows with ``1 / error`` and it names at most
    ``1 / (support - error)`` candidates, so none of the items is missed.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    items = df.select(F.col(c).cast("string").alias("item")).filter(F.col("item").isNotNull())
    # a sketch with room for m items is wrong by at most 3.5 / m, and fills three quarters of its room
    tracked = math.ceil(0.75 * 3.5 / (error / 2))
    most = min(tracked, math.ceil(1 / (support - error)))
    n = F.count(F.lit(1)) if total is None else F.lit(total).cast("long")
    top = items.agg(F.expr(f"approx_top_k(item, {most}, {tracked})").alias("top"), n.alias("n"))
    candidates = top.select(F.explode("top.item").alias("item"), "n")
    counts = items.join(F.broadcast(candidates), "item").groupBy("item", "n").agg(F.count(F.lit(1)).alias("estimate"))
    return counts.filter(F.col("estimate") >= F.lit(support) * F.col("n")).select(F.col("item").alias(c), "estimate")
