"""Versioned stored tables that batches are merged into.

A stored table lives in a folder of versions ``v000001-<batch id>``; each
merge writes the next version (copy-on-write) and the current table is the
newest committed version.  The batch id in the folder name records which
batch produced it, so merging a batch that is already applied does nothing,
and a merge interrupted before its commit marker is simply redone.
Plain Parquet has no in-place update; this is the same copy-on-write scheme
table formats use, without their transaction log.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from keyedlog.sinks import files

_VERSION = re.compile(r"^v(\d{6,})-(.+)$")


def _versions(spark: SparkSession, path: str) -> list[tuple[int, str, str]]:
    out = []
    for name in files.list_dirs(spark, path):
        m = _VERSION.match(name)
        full = f"{path.rstrip('/')}/{name}"
        if m and files.committed(spark, full):
            out.append((int(m.group(1)), m.group(2), full))
    return sorted(out)


def applied_batches(spark: SparkSession, path: str) -> set[str]:
    return {b for _, b, _ in _versions(spark, path)}


def current(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The newest committed version, or None for an empty table."""
    vs = _versions(spark, path)
    if not vs:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(vs[-1][2])


def commit(spark: SparkSession, path: str, df: DataFrame, batch_id: str) -> str:
    """Write ``df`` as the next version produced by ``batch_id``."""
    vs = _versions(spark, path)
    n = (vs[-1][0] + 1) if vs else 1
    out = f"{path.rstrip('/')}/v{n:06d}-{batch_id}"
    df.write.mode("overwrite").parquet(out)
    return out
