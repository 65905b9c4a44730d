"""Text files as null-keyed line records.

A line ends at ``\\n``, ``\\r\\n`` or a lone ``\\r``; the terminator is not part
of the line, a final terminator does not start an empty line, an empty file
has no lines, and an empty line between terminators is a line.  U+2028,
no-break spaces and a leading byte-order mark are ordinary characters.

Two readers are offered:

- ``exact`` (default): each file is read whole (``wholetext``) and split with
  a JVM regular expression.  This keeps a leading byte-order mark, which the
  Hadoop line reader strips.  Each file is one task's input, so a single
  file must fit in a task's memory (and below 2 GB).
- ``split``: Spark's line reader, which splits large files across tasks and
  recognises the same terminators, but drops a UTF-8 byte-order mark at the
  start of a file.

Both read every file once, in parallel, with the source path kept for
lineage (``_metadata.file_path``).  Files whose names start with ``_`` or ``.``
are left out, as everywhere in Spark: writers use such names for files that are
not finished or not data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TERMINATOR = r"\r\n|\r|\n"


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the fully qualified URI Spark reports in file metadata."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toString()).rstrip("/")


def split_lines(content) -> F.Column:
    """Array of the lines of a whole-file string (rules in the module doc)."""
    parts = F.split(content, _TERMINATOR, -1)
    ends_with_terminator = content.rlike(r"(\r\n|\r|\n)\z")
    trimmed = F.when(ends_with_terminator, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return F.when(content == F.lit(""), F.array().cast("array<string>")).otherwise(trimmed)


def read_lines(spark: SparkSession, root: str, streaming: bool = False, mode: str = "exact",
               max_files_per_trigger: int | None = None, relative: bool = True) -> DataFrame:
    """One row per line of every file below ``root``: ``file_path``, ``value``.

    ``file_path`` is relative to ``root`` (with a leading ``/``) when
    ``relative``, else the full path (decoded from the file URI).  ``streaming`` picks up new files as
    they appear and never reads a file twice across restarts (the file
    source records processed files in its checkpoint).
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.option("recursiveFileLookup", "true")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # file metadata holds a URI: undo its percent-escapes (keeping '+')
    uri = F.col("_metadata.file_path")
    source = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    if mode == "exact":
        raw = reader.text(root, wholetext=True)
        lines = raw.select(source.alias("_path"),
                           F.explode(split_lines(F.col("value"))).alias("value"))
    elif mode == "split":
        lines = reader.text(root).select(source.alias("_path"), "value")
    else:
        raise ValueError(mode)
    if relative:
        base = qualified(spark, root)
        path = F.when(F.col("_path").startswith(base), F.substring(F.col("_path"), len(base) + 1, 1 << 30)) \
            .otherwise(F.col("_path"))
    else:
        path = F.col("_path")
    return lines.select(path.alias("file_path"), "value")


def as_line_records(lines: DataFrame) -> DataFrame:
    """Line rows as records of the ingest topic: null integer key."""
    return lines.select("file_path", F.lit(None).cast("int").alias("key"), "value")
