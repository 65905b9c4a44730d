"""Word-count jobs over a topic of text lines.

Words are the pieces of a lower-cased line split at single U+0020 spaces,
with trailing empty pieces dropped (see :mod:`keyedlog.functions.text`):
punctuation, tabs and other white space stay inside words, and a leading or
doubled space yields the empty word, which is counted like any other.

The plan is scan -> explode -> partial count -> exchange on word -> final
count.  Rows never enter Python, and the partial aggregate means a very
frequent word crosses the shuffle once per task, not once per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.functions import codecs, text, timeframes
from keyedlog.operators import sketches
from keyedlog.sinks import writers
from keyedlog.sources import records as src


def lowercase_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lower-case the value column; other columns are left alone."""
    return lines.withColumn(value, text.lower_text(value))


def tokenize_lines(lines: DataFrame, order: str = "seq", value: str = "value") -> DataFrame:
    """One row per word: the line's order column, 0-based ``pos`` and ``word``."""
    return (lines.filter(F.col(value).isNotNull())
            .select(F.col(order), F.posexplode(text.words(value)).alias("pos", "word"))
            .withColumn("pos", F.col("pos").cast("int")))


def line_words(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Words of every non-null line, with the named columns carried along."""
    return (lines.filter(F.col(value).isNotNull())
            .select(*keep, F.explode(text.words(value)).alias("word")))


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """``word, count`` over all lines (repeated lines count again)."""
    return (line_words(lines, value).groupBy("word")
            .agg(F.count(F.lit(1)).alias("count")))


def hourly_word_counts(lines: DataFrame, ts: str = "ts", value: str = "value") -> DataFrame:
    """``window_start, word, count`` per 1-hour tumbling window of line time."""
    w = line_words(lines.withColumn("window_start", timeframes.floor_time(ts, 3600)),
                   value, keep=("window_start",))
    return w.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))


def word_count_records(counts: DataFrame) -> DataFrame:
    """Encode word counts as records: string key, big-endian long value.

    ``decoded`` reads the value back as a signed 64-bit integer.
    """
    value = codecs.long_to_bytes("count")
    return counts.select(
        F.col("word"),
        codecs.utf8_encode("word").alias("key"),
        value.alias("value"),
        codecs.bytes_to_long(value).alias("decoded"))


def approx_distinct_words(lines: DataFrame, value: str = "value", error: float = 0.01) -> DataFrame:
    """One row ``distinct_words``: an estimate of the distinct words that does
    not depend on how the lines are divided over tasks."""
    return line_words(lines, value).agg(F.approx_count_distinct("word", error).alias("distinct_words"))


def approx_word_frequencies(lines: DataFrame, support: float = 0.001, error: float = 0.0001,
                            value: str = "value") -> DataFrame:
    """Words that make up at least ``support`` of all words, with their counts."""
    words = line_words(lines, value)
    return sketches.frequent_items(words, "word", support, error)


# Entry points over a folder of stored topics -------------------------------------------

def word_count_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Word counts, written to a table with one row per word."""
    return writers.publish(word_count(src.read_table(spark, folder, "text_lines")), "word-counts", output)


def tokenize_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return tokenize_lines(src.read_table(spark, folder, "text_lines"))


def lowercase_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return lowercase_lines(src.read_table(spark, folder, "text_lines")).select("seq", "ts", "value")


def hourly_word_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_word_counts(src.read_table(spark, folder, "text_lines"))


def encode_word_count_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return word_count_records(word_count(src.read_table(spark, folder, "text_lines")))


def approx_distinct_words_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_words(src.read_table(spark, folder, "text_lines"))


def approx_word_frequencies_job(spark: SparkSession, folder: str) -> DataFrame:
    return (approx_word_frequencies(src.read_table(spark, folder, "text_lines"))
            .select("word", F.col("estimate").cast("long").alias("estimate")))
