"""Sinks: record output, dead letters, staging, idempotent batch output.

Exactly-once effect comes from making every write repeatable: a micro-batch
(or a merge) writes a folder named after its batch id with ``overwrite``, and
readers only use folders whose write finished (``_SUCCESS``).  Replaying a
batch after a failure rewrites the same folder, so the stored result sees
each input once.  Streaming reads resume from their checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyedlog.session import scratch_path
from keyedlog.sinks import files

BATCH_PREFIX = "batch_id="
SNAPSHOT_PREFIX = "snapshot_upto="


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame as Parquet (the stored form of a topic or table)."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_records(df: DataFrame, sink: str | Mapping[str, str], checkpoint: str | None = None,
                  trigger: Mapping[str, object] | None = None, partition_by: Sequence[str] = ()):
    """Append records to a topic: a Parquet folder or Kafka options.

    Batch input is appended and the call returns None.  Streaming input
    starts a query with ``checkpoint`` (required) and returns it.
    """
    if df.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming sink needs a checkpoint location")
        w = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
        if trigger:
            w = w.trigger(**trigger)
        if isinstance(sink, Mapping):
            return w.format("kafka").options(**sink).start()
        if partition_by:
            w = w.partitionBy(*partition_by)
        return w.format("parquet").start(sink)
    if isinstance(sink, Mapping):
        df.write.format("kafka").options(**sink).save()
        return None
    write_table(df, sink, mode="append", partition_by=partition_by)
    return None


def dead_letter_split(df: DataFrame, checks: Sequence[tuple[Column, str]]) -> DataFrame:
    """Tag each row ``route`` = 'delivered' or 'dead_letter' and ``reason``.

    ``checks`` are ``(failing condition, reason)`` pairs; the first failing
    check gives the reason.
    """
    reason = None
    for cond, why in checks:
        c = F.coalesce(cond, F.lit(False))
        reason = F.when(c, F.lit(why)) if reason is None else reason.when(c, F.lit(why))
    reason = F.lit(None).cast("string") if reason is None else reason
    return (df.withColumn("reason", reason)
            .withColumn("route", F.when(F.col("reason").isNull(), F.lit("delivered"))
                        .otherwise(F.lit("dead_letter"))))


def write_with_dead_letter(df: DataFrame, sink: str, dead_letter: str,
                           checks: Sequence[tuple[Column, str]], checkpoint: str | None = None,
                           trigger: Mapping[str, object] | None = None):
    """Write rows that pass ``checks`` to ``sink`` and the rest, with the
    reason, to ``dead_letter``.  Write errors are raised, never swallowed.

    On a stream each micro-batch is written with :func:`write_batch` to both
    outputs, so a replayed batch replaces its own earlier output.
    """
    tagged = dead_letter_split(df, checks)

    def both(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch.filter(F.col("route") == "delivered").drop("route", "reason"),
                        sink, batch_id)
            write_batch(batch.filter(F.col("route") == "dead_letter").drop("route"),
                        dead_letter, batch_id)
        finally:
            batch.unpersist()

    if df.isStreaming:
        w = tagged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(both)
        if trigger:
            w = w.trigger(**trigger)
        return w.start()
    both(tagged, 0)
    return None


def write_batch(batch: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> str:
    """Write one batch to ``<path>/batch_id=N`` (overwrite: repeatable)."""
    out = f"{path.rstrip('/')}/{BATCH_PREFIX}{int(batch_id):012d}"
    write_table(batch, out, partition_by=partition_by)
    return out


def _committed_dirs(spark: SparkSession, path: str, prefix: str) -> list[tuple[int, str]]:
    base = path.rstrip("/")
    out = []
    for n in files.list_dirs(spark, base):
        if n.startswith(prefix) and files.committed(spark, f"{base}/{n}"):
            out.append((int(n[len(prefix):]), f"{base}/{n}"))
    return sorted(out)


def last_batch(spark: SparkSession, path: str) -> int | None:
    """The greatest committed batch id of ``path``, or None."""
    done = _committed_dirs(spark, path, BATCH_PREFIX)
    return done[-1][0] if done else None


def read_batches(spark: SparkSession, path: str, schema=None, after: int | None = None,
                 before: int | None = None, only: Collection[int] | None = None) -> DataFrame | None:
    """Committed batch folders of ``path`` (those after batch ``after``, before
    ``before`` and among ``only``) with a ``batch_id`` column.  Folders whose write did not finish are
    skipped."""
    done = [p for b, p in _committed_dirs(spark, path, BATCH_PREFIX)
            if (after is None or b > after) and (before is None or b < before) and (only is None or b in only)]
    if not done:
        return None
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*done).withColumn("batch_id", F.col("batch_id").cast("long"))


def write_changelog(df: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
                    trigger: Mapping[str, object] | None = None,
                    transform: Callable[[DataFrame], DataFrame] | None = None):
    """Run a streaming aggregate and store each batch's updates repeatably.

    Each micro-batch's updated rows go to ``<path>/batch_id=N``; the current
    table is the latest row per key over batches (:func:`read_changelog`).
    """
    def save(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch) if transform else batch, path, batch_id)

    w = (df.writeStream.outputMode(output_mode)
         .option("checkpointLocation", checkpoint).foreachBatch(save))
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def read_changelog(spark: SparkSession, path: str, key: Sequence[str],
                   before: int | None = None) -> DataFrame | None:
    """The current table of a stored changelog: the row of the latest batch
    per key (a partial-then-final ``max_by``).

    When a snapshot exists (:func:`snapshot_changelog`), it stands for every
    batch up to its id and only later batches are read.  With ``before`` the
    table is read as it stood before that batch.
    """
    snaps = [s for s in _committed_dirs(spark, path, SNAPSHOT_PREFIX) if before is None or s[0] < before]
    upto = snaps[-1][0] if snaps else None
    parts = []
    if snaps:
        parts.append(spark.read.parquet(snaps[-1][1]).withColumn("batch_id", F.lit(upto).cast("long")))
    later = read_batches(spark, path, after=upto, before=before)
    if later is not None:
        parts.append(later)
    if not parts:
        return None
    d = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    cols = [c for c in d.columns if c != "batch_id"]
    latest = d.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
    # the grouped key itself, so that a join on it needs no further shuffle
    return latest.select(*[F.col(c) if c in key else F.col("_r")[c].alias(c) for c in cols])


def snapshot_changelog(spark: SparkSession, path: str, key: Sequence[str]) -> int | None:
    """Fold every committed batch into ``<path>/snapshot_upto=N`` so readers
    no longer scan old batches (they are kept, not deleted).  Returns N."""
    batches = _committed_dirs(spark, path, BATCH_PREFIX)
    if not batches:
        return None
    upto = batches[-1][0]
    current = read_changelog(spark, path, key)
    snaps = _committed_dirs(spark, path, SNAPSHOT_PREFIX)
    if snaps and snaps[-1][0] >= upto:
        return snaps[-1][0]
    current.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{SNAPSHOT_PREFIX}{upto:012d}")
    return upto


def stage(df: DataFrame, location: str) -> DataFrame:
    """Write an intermediate result and read it back as the next input.

    The write replaces the folder, so a retried write leaves exactly one
    copy of each row.
    """
    df.write.mode("overwrite").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def publish(df: DataFrame, name: str, output: str | None = None,
            partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a job's output and return the written rows.

    They go to the new folder ``output``, or to a fresh one called ``name``
    below the shared checkpoint folder.  An existing folder is never replaced.
    """
    spark = df.sparkSession
    location = output or scratch_path(spark, name)
    write_table(df, location, mode="errorifexists", partition_by=partition_by)
    return spark.read.schema(df.schema).parquet(location).select(*df.columns)


def for_each(df: DataFrame, action: Callable, checkpoint: str | None = None):
    """Run a terminal action per record (``foreachPartition`` /
    ``writeStream.foreach``)."""
    if df.isStreaming:
        return df.writeStream.option("checkpointLocation", checkpoint).foreach(action).start()

    def per_partition(rows):
        for r in rows:
            action(r)
    df.foreachPartition(per_partition)
    return None


def deliver(df: DataFrame, action: Callable[[dict], dict], receipt: str, output: str | None = None) -> DataFrame:
    """Run ``action`` on every row and return the receipts it gave.

    ``action`` takes a row as a dictionary and returns one with the fields of
    ``receipt`` (a DDL schema).  What it raises ends the job.  A repeated task
    runs it again for the same rows, so an outside receiver should recognise a
    record that it already holds; of the receipts, only those of the attempt
    that finished are kept.  They are written as by :func:`publish`.
    """
    schema = to_arrow_schema(StructType.fromDDL(receipt))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield pa.RecordBatch.from_pylist([action(row) for row in rows.to_pylist()], schema)

    return publish(df.mapInArrow(run, receipt), "receipts", output)
