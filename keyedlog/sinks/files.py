"""Folder listing through the Hadoop FileSystem API.

Writers need to know which output folders are complete.  Listing goes
through the same Hadoop file system Spark writes with, so it works for any
shared store the cluster uses (HDFS, object stores), not only local disks.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (``_SUCCESS`` present)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")
