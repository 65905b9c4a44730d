"""Record-log scans: the envelope schema, topic reads, replays and unions.

A topic is read either from Kafka (``format("kafka")``) or from a Parquet
folder of envelope rows.  Reads always use an explicit schema so nothing is
inferred, and filters on ``partition``/``offset``/``timestamp`` are written as
plain column predicates so Catalyst pushes them into the Parquet scan (row
group statistics skip data that a replay does not need).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedlog.operators.joins import join_small
from keyedlog.sinks import files

#: The record envelope, as Spark's Kafka source produces it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

#: A stored transaction log: envelope fields plus the producer's send id.
TXN_LOG = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("producer_id", T.LongType()),
    T.StructField("producer_seq", T.LongType()),
])

#: A topic of text lines (null key), ordered by ``seq``.
TEXT_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

#: A topic of keyed string records, ordered by ``seq``.
KEYED_RECORDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

_ADDRESS = T.StructType([
    T.StructField("address_line", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("pin_code", T.StringType()),
    T.StructField("contact_number", T.StringType()),
])
_LINE_ITEM = T.StructType([
    T.StructField("item_code", T.StringType()),
    T.StructField("item_price", T.DecimalType(18, 2)),
    T.StructField("item_qty", T.IntegerType()),
    T.StructField("total_value", T.DecimalType(18, 2)),
])

#: Decoded point-of-sale invoices with their log position.
INVOICES = T.StructType([
    T.StructField("invoice_number", T.LongType()),
    T.StructField("created_time", T.TimestampType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("pos_id", T.StringType()),
    T.StructField("customer_type", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("delivery_type", T.StringType()),
    T.StructField("delivery_address", _ADDRESS),
    T.StructField("total_amount", T.DecimalType(18, 2)),
    T.StructField("payment_method", T.StringType()),
    T.StructField("line_items", T.ArrayType(_LINE_ITEM)),
    T.StructField("source_topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

#: Files dropped for ingest, one row per file.
INBOX_FILES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("modified_time", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

#: Known stored tables and their schemas.
SCHEMAS = {
    "txn_log": TXN_LOG,
    "text_lines": TEXT_LINES,
    "vote_lines": TEXT_LINES,
    "keyed_votes": KEYED_RECORDS,
    "pos_invoices": INVOICES,
    "inbox_files": INBOX_FILES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored topic ``<folder>/<name>.parquet`` with its explicit schema.

    With ``streaming=True`` the same location is read as a file stream, which
    starts at the earliest file and resumes from a checkpoint.
    """
    schema = SCHEMAS.get(name)
    path = table_path(folder, name)
    if streaming:
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.schema(schema).parquet(path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_records(spark: SparkSession, source: str | Mapping[str, str],
                 streaming: bool = False, start: str = "earliest",
                 schema: T.StructType = TXN_LOG,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Scan a topic into the record schema.

    ``source`` is either a Parquet location of stored records or a mapping of
    Kafka options (``kafka.bootstrap.servers``, ``subscribe`` ...).  Reads
    start at the earliest record; a streaming query's checkpoint takes
    precedence over ``start`` on restart, as saved progress should.
    """
    if isinstance(source, Mapping):
        reader = spark.readStream if streaming else spark.read
        opts = dict(source)
        opts.setdefault("startingOffsets", start)
        return reader.format("kafka").options(**opts).load()
    reader = spark.readStream if streaming else spark.read
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.schema(schema).parquet(source)


def as_envelope(df: DataFrame, extra: tuple[str, ...] = ("producer_id", "producer_seq")) -> DataFrame:
    """Project a stored log onto the standard envelope column order.

    ``timestamp_type`` becomes ``timestampType``; the named extra columns are
    carried along unchanged.
    """
    cols = [F.col("key"), F.col("value"), F.col("topic"), F.col("partition"),
            F.col("offset"), F.col("timestamp"),
            F.col("timestamp_type").alias("timestampType")]
    return df.select(*cols, *[F.col(c) for c in extra if c in df.columns])


def save_progress(spark: SparkSession, records: DataFrame, location: str) -> None:
    """Save the read position reached: the greatest offset per (topic,
    partition) of ``records`` (one small row per topic partition), replacing
    an earlier save at ``location``."""
    pos = records.groupBy("topic", "partition").agg(F.max("offset").alias("offset"))
    pos.write.mode("overwrite").parquet(location)


def load_progress(spark: SparkSession, location: str) -> DataFrame | None:
    """The saved read position at ``location``, or None when nothing was
    saved yet (reads then start at the earliest record)."""
    if not files.committed(spark, location):
        return None
    return spark.read.schema("topic string, partition int, offset long").parquet(location)


def after_saved_progress(df: DataFrame, progress: DataFrame | None) -> DataFrame:
    """Drop rows at or before a saved read position per (topic, partition).

    ``progress`` holds ``topic, partition, offset`` of the last processed
    record.  It has one row per topic partition, so it is broadcast once its
    size is checked; the join is a left anti join, which keeps unknown
    partitions whole.
    """
    if progress is None:
        return df
    p = progress.select(F.col("topic").alias("_t"), F.col("partition").alias("_p"),
                        F.col("offset").alias("_o"))
    cond = ((df["topic"] == p["_t"]) & (df["partition"] == p["_p"])
            & (df["offset"] <= p["_o"]))
    return join_small(df, p, cond, "left_anti")


def replay_from_offsets(df: DataFrame, start_offsets: Mapping[int, int]) -> DataFrame:
    """Keep records at or after a per-partition starting offset.

    Partitions missing from ``start_offsets`` are read from the earliest
    record.  The predicate is a disjunction over literal partitions, which
    the Parquet scan evaluates against row-group statistics.
    """
    if not start_offsets:
        return df
    known = list(start_offsets)
    cond = ~F.col("partition").isin(known)
    for p, o in start_offsets.items():
        cond = cond | ((F.col("partition") == F.lit(p)) & (F.col("offset") >= F.lit(o)))
    return df.filter(cond)


def replay_from_time(df: DataFrame, start_time: str | Column,
                     partition_cols: tuple[str, ...] = ("topic", "partition")) -> DataFrame:
    """Re-read each partition from its first record whose timestamp reaches T.

    The start offset per partition is the smallest offset with
    ``timestamp >= T`` (a small aggregate, one row per partition, broadcast
    back once its size is checked); later records are returned even when their timestamp is below T,
    as a seek by time does.  A partition with no such record yields nothing.
    """
    t = F.lit(start_time).cast("timestamp") if isinstance(start_time, str) else start_time
    starts = (df.filter(F.col("timestamp") >= t)
              .groupBy(*partition_cols).agg(F.min("offset").alias("_start")))
    joined = join_small(df, starts, list(partition_cols), "inner")
    return joined.filter(F.col("offset") >= F.col("_start")).drop("_start")


def start_offsets_midpoint(df: DataFrame) -> DataFrame:
    """Per partition, (least + greatest offset) / 2 rounded down."""
    return df.groupBy("partition").agg(
        F.floor((F.min("offset") + F.max("offset")) / 2).cast("long").alias("start_offset"))


def replay_from_offset_table(df: DataFrame, starts: DataFrame) -> DataFrame:
    """As :func:`replay_from_offsets`, with starts given as a small table.

    ``starts`` has ``partition, start_offset``; it has one row per partition
    and is broadcast once its size is checked.  Partitions without a start
    are read whole.
    """
    s = starts.select(F.col("partition").alias("_p"), F.col("start_offset").alias("_s"))
    joined = join_small(df, s, df["partition"] == s["_p"], "left")
    return joined.filter(F.col("_s").isNull() | (F.col("offset") >= F.col("_s"))).drop("_p", "_s")


def union_topics(*dfs: DataFrame) -> DataFrame:
    """Read several topics as one stream, keeping duplicates (by name)."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
