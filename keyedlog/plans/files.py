"""File ingest jobs: a folder of text files into one record topic.

Every file is read once, in parallel (one task per file in the exact
reader), split into lines and appended as null-keyed records.  Write and
read errors are raised.  Lines too large to deliver can be diverted to a
dead-letter output instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.plans import words
from keyedlog.sinks import writers
from keyedlog.sources import files

#: Default record size limit in bytes for dead-letter routing.
MAX_RECORD_BYTES = 10000


def ingest(spark: SparkSession, root: str, mode: str = "exact") -> DataFrame:
    """``file_path, key, value`` for every line below ``root``."""
    return files.as_line_records(files.read_lines(spark, root, mode=mode))


def ingest_to(spark: SparkSession, root: str, sink: str, mode: str = "exact") -> DataFrame:
    """Append all lines to the topic folder ``sink`` and return what was read."""
    lines = ingest(spark, root, mode)
    writers.write_records(lines, sink)
    return lines


def line_records_with_source(spark: SparkSession, root: str) -> DataFrame:
    """``key, value, source_path``: line records that keep their file."""
    return files.read_lines(spark, root).select(
        F.lit(None).cast("int").alias("key"), "value", F.col("file_path").alias("source_path"))


def dead_letter_routes(lines: DataFrame, max_bytes: int = MAX_RECORD_BYTES) -> DataFrame:
    """Tag each line delivered, or dead_letter with reason 'too_large' when
    its UTF-8 encoding exceeds ``max_bytes``."""
    tagged = writers.dead_letter_split(lines, [(F.octet_length("value") > F.lit(max_bytes), "too_large")])
    return tagged.select("file_path", "value", "route", "reason")


def ingest_with_dead_letter(spark: SparkSession, root: str, sink: str, dead_letter: str,
                            max_bytes: int = MAX_RECORD_BYTES) -> None:
    """Write deliverable lines to ``sink`` and the rest to ``dead_letter``."""
    lines = files.read_lines(spark, root)
    writers.write_with_dead_letter(
        files.as_line_records(lines), sink, dead_letter,
        [(F.octet_length("value") > F.lit(max_bytes), "too_large")])


def word_count_per_file(lines: DataFrame) -> DataFrame:
    """``file_path, word, count`` with the word rules of the word count."""
    return (words.line_words(lines, keep=("file_path",))
            .groupBy("file_path", "word").agg(F.count(F.lit(1)).alias("count")))
