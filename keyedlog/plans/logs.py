"""Log maintenance and audit jobs across the transaction and invoice logs."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedlog.functions import codecs, timeframes
from keyedlog.operators import audit, scans
from keyedlog.operators import records as rec
from keyedlog.plans import transactions as txn
from keyedlog.session import scratch_path
from keyedlog.sinks import writers
from keyedlog.sources import records as src

#: Expected fields of a transaction payload and the JSON types accepted.
TRANSACTION_FIELDS = {"name": ("STRING",), "amount": ("BIGINT",), "time": ("STRING",)}


def log_positions(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """``topic, partition, offset`` and ``columns`` of both logs (invoices by source topic)."""
    t = src.read_table(spark, folder, "txn_log").select("topic", "partition", "offset", *columns)
    i = src.read_table(spark, folder, "pos_invoices").select(
        F.col("source_topic").alias("topic"), "partition", "offset", *columns)
    return t.unionByName(i)


def keyed_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct positions of both logs with their key as text (invoices are
    keyed by store)."""
    t = rec.distinct_positions(src.read_table(spark, folder, "txn_log")).select(
        "topic", "partition", codecs.utf8_decode("key").alias("key"))
    i = rec.distinct_positions(src.read_table(spark, folder, "pos_invoices"),
                               ("source_topic", "partition", "offset")).select(
        F.col("source_topic").alias("topic"), "partition", F.col("store_id").alias("key"))
    return t.unionByName(i)


def compact_log(log: DataFrame, location: str) -> DataFrame:
    """Write the compacted log as a new table at ``location`` and read it back."""
    return writers.stage(txn.compact(log), location)


def repartition_log(log: DataFrame, n: int) -> DataFrame:
    """Each record's place in a log of ``n`` partitions: ``new_partition, new_offset``.

    A key's records go to one partition and keep their order; records without
    a key are dealt out in turn.  Offsets run from 0 without gaps.  They are
    counted per range of old offsets, and the counts of earlier ranges added, so
    no partition has to be numbered in one task.
    """
    order = ["partition", "offset"]
    width = scans.block_width(log.select("offset"), "offset")
    block = F.struct("partition", scans.seq_block("offset", width)) if width else None

    def number(records: DataFrame, key: list[str], name: str) -> DataFrame:
        return (scans.running_aggregate(records, key, order, {name: ("count", F.lit(1))}, block=block)
                .withColumn(name, F.col(name) - 1))

    keyed = rec.distinct_positions(log.filter(F.col("key").isNotNull()))
    others = number(rec.distinct_positions(log.filter(F.col("key").isNull())), ["topic"], "_turn")
    placed = (keyed.withColumn("new_partition", F.pmod(F.xxhash64("key"), F.lit(n)).cast("int"))
              .unionByName(others.withColumn("new_partition", (F.col("_turn") % n).cast("int")).drop("_turn")))
    return number(placed, ["topic", "new_partition"], "new_offset").withColumn("new_offset", F.col("new_offset").cast("long"))


def delivery_audit(log: DataFrame) -> DataFrame:
    """Lost, repeated and conflicting sends per producer, from its send numbers.

    Keys and values are compared by their digests, so payloads stay out of the
    shuffle.
    """
    content = F.struct(F.sha2("key", 256), F.sha2("value", 256))
    records = rec.distinct_positions(log.select("topic", "partition", "offset", "producer_id", "producer_seq",
                                                content.alias("content")))
    sends = records.groupBy("producer_id", "producer_seq").agg(
        F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("differ"))
    span = F.max("producer_seq") - F.min("producer_seq") + 1
    return sends.groupBy("producer_id").agg(
        F.min("producer_seq").alias("first_seq"), F.max("producer_seq").alias("last_seq"), F.count(F.lit(1)).alias("sends"),
        (span - F.count(F.lit(1))).alias("missing"), (F.sum("n") - F.count(F.lit(1))).alias("retries"),
        F.count_if("differ").alias("conflicting"))


def erase_deleted(log: DataFrame) -> DataFrame:
    """The log without what was written for a key before its deletion was requested.

    A send with a key and a null value requests the deletion.  It goes too, like
    every earlier send of the key, with all retries wherever they are.  A send
    has the key, value and place of its first record.  Only keys and positions
    are compared; payloads move once.
    """
    order = F.struct("partition", "offset")
    sends = (log.groupBy("producer_id", "producer_seq")
             .agg(F.min_by(F.struct("key", F.col("value").isNull().alias("request"), order.alias("at")), order).alias("s"))
             .select("producer_id", "producer_seq", "s.*").filter(F.col("key").isNotNull()))
    requests = sends.filter("request").groupBy("key").agg(F.max("at").alias("until"))
    erased = sends.join(requests, "key").filter("at <= until").select("producer_id", "producer_seq")
    return rec.distinct_positions(log).join(erased, ["producer_id", "producer_seq"], "left_anti").select(*log.columns)


def reader_backlog(records: DataFrame, capacity: int | None = None) -> DataFrame:
    """What one reader per partition handles each hour, and how far it is behind.

    ``records`` has ``topic, partition, offset, timestamp``.  A reader handles
    up to ``capacity`` records an hour; by default as many as its partition gets
    on average, rounded up.  Records are counted per hour first, hours without
    any included.  The backlog is the running surplus above its lowest point so
    far, so it needs no loop over the hours.
    """
    hour = timeframes.floor_time("timestamp", 3600)
    arrived = (rec.distinct_positions(records).groupBy("topic", "partition", hour.alias("hour_start"))
               .agg(F.count(F.lit(1)).alias("n")))
    of_partition = Window.partitionBy("topic", "partition")
    following = F.lead("hour_start").over(of_partition.orderBy("hour_start"))
    last = F.coalesce(following - F.expr("interval 1 hour"), "hour_start")
    spans = F.timestamp_diff("HOUR", F.min("hour_start").over(of_partition), F.max("hour_start").over(of_partition)) + 1
    average = F.ceil(F.sum("n").over(of_partition) / spans)
    hours = (arrived.withColumns({"_last": last, "_capacity": F.lit(capacity) if capacity is not None else average})
             .select("topic", "partition", "n", "_capacity", F.posexplode(F.sequence("hour_start", "_last", F.expr("interval 1 hour")))
                     .alias("_i", "hour_start"))
             .withColumn("arrived", F.when(F.col("_i") == 0, F.col("n")).otherwise(0).cast("long")))
    so_far = of_partition.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    surplus = hours.withColumn("_surplus", F.sum(F.col("arrived") - F.col("_capacity")).over(so_far))
    backlog = F.col("_surplus") - F.least(F.lit(0), F.min("_surplus").over(so_far))
    behind = surplus.withColumn("backlog", backlog.cast("long"))
    before = F.coalesce(F.lag("backlog").over(of_partition.orderBy("hour_start")), F.lit(0))
    return behind.select("topic", "partition", "hour_start", "arrived",
                         (before + F.col("arrived") - F.col("backlog")).alias("handled"), "backlog")


#: Schema of the transaction records that :func:`avro_records` writes.
TRANSACTION_AVRO = {"type": "record", "name": "Transaction", "fields": [
    {"name": "name", "type": ["null", "string"]},
    {"name": "amount", "type": "long"},
    {"name": "time", "type": ["null", {"type": "long", "logicalType": "timestamp-micros"}]}]}


def avro_records(checked: DataFrame) -> DataFrame:
    """Transactions with a null or valid payload, the payload as one Avro datum.

    ``checked`` comes from :func:`checked_for_avro`.
    """
    micros = F.unix_micros("time")
    datum = F.concat(codecs.avro_optional("name", codecs.avro_text("name")), codecs.avro_long("amount"),
                     codecs.avro_optional("time", codecs.avro_long(micros)))
    return checked.filter(F.col("reason").isNull()).select(
        "topic", "partition", "offset", "key", F.when(F.col("amount").isNotNull(), datum).alias("value"))


def checked_for_avro(log: DataFrame) -> DataFrame:
    """Every position with its key, typed payload fields and, if undecodable, ``reason`` and raw ``value``."""
    return rec.distinct_positions(txn.decode_transactions(log).select(
        "topic", "partition", "offset", "key", "name", "amount", "time", "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")))


ERASE_DELETED_ACCOUNTS_SQL = """
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY producer_id, producer_seq
                                                       ORDER BY "partition", "offset") AS rn FROM txn_log)
           WHERE rn = 1 AND key IS NOT NULL),
gone AS (SELECT producer_id, producer_seq FROM s WHERE EXISTS (
           SELECT 1 FROM s r WHERE r.key = s.key AND r.value IS NULL
                               AND (r."partition", r."offset") >= (s."partition", s."offset")))
SELECT DISTINCT topic, "partition", "offset", "timestamp", timestamp_type, key, value, producer_id, producer_seq
FROM txn_log t ANTI JOIN gone g ON t.producer_id = g.producer_id AND t.producer_seq = g.producer_seq
"""

PRODUCER_DELIVERY_AUDIT_SQL = """
WITH s AS (SELECT producer_id, producer_seq, count(*) AS n,
                  count(DISTINCT (coalesce(hex(key), '-'), coalesce(hex(value), '-'))) > 1 AS differ
           FROM (SELECT DISTINCT * FROM txn_log) GROUP BY ALL)
SELECT producer_id, min(producer_seq) AS first_seq, max(producer_seq) AS last_seq, count(*) AS sends,
       max(producer_seq) - min(producer_seq) + 1 - count(*) AS missing,
       CAST(sum(n) - count(*) AS BIGINT) AS retries, count(*) FILTER (WHERE differ) AS conflicting
FROM s GROUP BY producer_id
"""


def repartition_transaction_log_job(spark: SparkSession, folder: str, n: int = 6, output: str | None = None) -> DataFrame:
    """Write the transaction log to ``n`` partitions; returns where each record went."""
    moved = repartition_log(src.read_table(spark, folder, "txn_log"), n)
    return writers.publish(moved, "repartitioned-log", output, ["topic", "new_partition"]).select(
        "topic", "partition", "offset", "key", "new_partition", "new_offset")


def producer_delivery_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_audit(src.read_table(spark, folder, "txn_log"))


def erase_deleted_accounts_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The transaction log without deleted accounts, written as a new table."""
    return writers.publish(erase_deleted(src.read_table(spark, folder, "txn_log")), "erased-log", output)


def reader_backlog_job(spark: SparkSession, folder: str, capacity: int | None = None) -> DataFrame:
    return reader_backlog(log_positions(spark, folder, "timestamp"), capacity)


def convert_transactions_avro_job(spark: SparkSession, folder: str, output: str | None = None,
                                  rejected: str | None = None) -> DataFrame:
    """The transaction log with Avro payloads, below ``<output>/records``.

    The schema is stored as text in ``<output>/schema``; records that cannot be
    decoded go to ``rejected`` with their reason.
    """
    output = output or scratch_path(spark, "avro-log")
    checked = writers.stage(checked_for_avro(src.read_table(spark, folder, "txn_log")),
                            scratch_path(spark, "checked-transactions"))
    bad = checked.filter(F.col("reason").isNotNull()).select("topic", "partition", "offset", "key", "value", "reason")
    writers.publish(bad, "quarantine", rejected)
    spark.range(1).select(F.lit(json.dumps(TRANSACTION_AVRO)).alias("value")).write.text(f"{output}/schema")
    return writers.publish(avro_records(checked), "avro-records", f"{output}/records")


def end_offsets_job(spark: SparkSession, folder: str) -> DataFrame:
    return audit.end_offsets(log_positions(spark, folder)).select(
        "topic", "partition", "first_offset", "end_offset", "records")


def partition_skew_job(spark: SparkSession, folder: str) -> DataFrame:
    return audit.partition_skew(keyed_positions(spark, folder))


def transaction_schema_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    log = rec.distinct_positions(src.read_table(spark, folder, "txn_log"))
    return audit.schema_drift(log, TRANSACTION_FIELDS)


def compact_transaction_log_job(spark: SparkSession, folder: str) -> DataFrame:
    log = src.read_table(spark, folder, "txn_log")
    return compact_log(log, scratch_path(spark, "compacted-txn-log"))


# Reference SQL (DuckDB, tables as views), used to test the plans above.

END_OFFSETS_SQL = """
WITH pos AS (SELECT topic, "partition", "offset" FROM txn_log
             UNION SELECT source_topic, "partition", "offset" FROM pos_invoices)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset,
       CAST(count(*) AS BIGINT) AS records
FROM pos GROUP BY topic, "partition"
"""

PARTITION_SKEW_SQL = """
WITH pos AS (
  SELECT DISTINCT topic, "partition", "offset", decode(key) AS key FROM txn_log
  UNION ALL
  SELECT DISTINCT source_topic, "partition", "offset", store_id FROM pos_invoices),
per_key AS (SELECT topic, "partition", key, count(*) AS n FROM pos GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY n DESC, key) AS rn
           FROM per_key WHERE key IS NOT NULL),
tot AS (SELECT topic, "partition", sum(n) AS records, count(key) AS keys FROM per_key GROUP BY ALL)
SELECT t.topic, t."partition", CAST(t.records AS BIGINT) AS records, CAST(t.keys AS BIGINT) AS keys,
       r.key AS top_key, CAST(coalesce(r.n, 0) AS BIGINT) AS top_key_records,
       CAST(coalesce(r.n, 0) AS DOUBLE) / t.records AS top_key_share
FROM tot t LEFT JOIN ranked r ON t.topic = r.topic AND t."partition" = r."partition" AND r.rn = 1
"""


def _field_issue_sql(field: str, accepted: str) -> str:
    """``missing`` or ``retyped`` rows for one expected payload field."""
    t = f"json_type(v, '$.{field}')"
    return f"""
SELECT '{field}' AS field, CASE WHEN {t} IS NULL THEN 'missing' ELSE 'retyped' END AS issue, "offset"
FROM objects WHERE {t} IS NULL OR NOT ({accepted})"""


#: A JSON integer counts as an integer field only if it fits a 64-bit long.
_LONG_TYPE = ("json_type(v, '$.amount') IN ('BIGINT', 'UBIGINT') "
              "AND try_cast(json_extract(v, '$.amount') AS BIGINT) IS NOT NULL")

TRANSACTION_SCHEMA_DRIFT_SQL = f"""
WITH c AS (SELECT "offset", v, reason FROM ({txn.checked_payloads_sql(txn.POSITIONS_SQL)}) WHERE value IS NOT NULL),
objects AS (SELECT "offset", v FROM c WHERE reason IS DISTINCT FROM 'malformed'),
issues AS (
  SELECT '*' AS field, 'malformed' AS issue, "offset" FROM c WHERE reason = 'malformed'
  UNION ALL {_field_issue_sql('name', "json_type(v, '$.name') = 'VARCHAR'")}
  UNION ALL {_field_issue_sql('amount', _LONG_TYPE)}
  UNION ALL {_field_issue_sql('time', "json_type(v, '$.time') = 'VARCHAR'")}
  UNION ALL
  SELECT k AS field, 'extra' AS issue, "offset"
  FROM (SELECT "offset", unnest(json_keys(v)) AS k FROM objects)
  WHERE k NOT IN ('name', 'amount', 'time'))
SELECT field, issue, CAST(count(*) AS BIGINT) AS records, CAST(min("offset") AS BIGINT) AS example_offset
FROM issues GROUP BY field, issue
"""
