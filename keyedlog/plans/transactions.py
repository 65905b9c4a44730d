"""Bank-transaction jobs over the ``bank-transactions`` record log.

A record's key is the account (UTF-8 bytes, case-sensitive) and its value a
JSON payload ``{"name", "amount", "time"}`` checked by
:mod:`keyedlog.functions.payloads`.  Producer retries re-send a record
under the same ``(producer_id, producer_seq)`` at a later offset, and log
segments may be read twice (exact copies of a position), so jobs either keep
one row per position or one row per send.

Payloads are decoded *before* de-duplicating, so the shuffle that removes
retries carries a few typed columns instead of whole payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.functions import codecs, payloads, timeframes
from keyedlog.operators import records as rec
from keyedlog.operators import scans, windows
from keyedlog.session import scratch_path
from keyedlog.sinks import files, stored, writers
from keyedlog.sources import records as src

#: Cut time used by the as-of and upsert examples.
DEFAULT_CUT = "2026-03-16T00:00:00Z"
#: Allowed delay of event time behind record time.
LATE_AFTER_SECONDS = 600


def decode_transactions(log: DataFrame) -> DataFrame:
    """Add ``key_text``, ``reason`` (null when valid), ``name``, ``amount``,
    ``time`` decoded from each record (null value: all null)."""
    marked = log.withColumn("_marked", payloads.parse_marked("value"))
    with_j = marked.withColumn("_j", payloads.marked_object("value", "_marked")).drop("_marked")
    f = payloads.transaction_fields(F.col("_j"))
    return (with_j.select(
        "*",
        codecs.utf8_decode("key").alias("key_text"),
        F.when(F.col("value").isNotNull(), f["reason"]).alias("reason"),
        f["name"].alias("name"), f["amount"].alias("amount"), f["time"].alias("time"))
        .drop("_j"))


def checked_records(log: DataFrame) -> DataFrame:
    """What the jobs need of every record, without its payload.

    Columns: log position, ``timestamp``, send id, the account as ``key``,
    ``amount``, ``time``, ``reason``, the validity flag ``_ok`` and, where the
    payload cannot be decoded, its text as ``value``.
    """
    ok = F.col("key").isNotNull() & F.col("value").isNotNull() & F.col("reason").isNull()
    return decode_transactions(log).select(
        "topic", "partition", "offset", "timestamp", "producer_id", "producer_seq", F.col("key_text").alias("key"),
        "amount", "time", "reason", ok.alias("_ok"),
        F.when(F.col("reason").isNotNull(), codecs.utf8_decode("value")).alias("value"))


def sends_once(checked: DataFrame) -> DataFrame:
    """Every producer send once, as its first appearance (least partition,
    offset) says, with a validity flag ``_ok``.

    Columns: ``producer_id``, ``producer_seq``, ``partition``, ``offset``,
    ``_ok``, ``name`` (the account key), ``amount``, ``time``,
    ``timestamp``.  A send is judged by its first appearance, so this
    de-duplicates before anything is dropped; payloads are decoded first so
    only typed columns cross the shuffle.
    """
    firsts = (checked.withColumnRenamed("key", "name").groupBy("producer_id", "producer_seq")
              .agg(F.min(F.struct("partition", "offset", "_ok", "name", "amount", "time",
                                  "timestamp")).alias("_r")))
    return firsts.select("producer_id", "producer_seq", "_r.*")


def sequence_ranges(sends: DataFrame) -> DataFrame:
    """``producer_id, low, high``: the range of each producer's send numbers."""
    return sends.groupBy("producer_id").agg(F.min("producer_seq").alias("low"), F.max("producer_seq").alias("high"))


def first_sends(log: DataFrame) -> DataFrame:
    return sends_once(checked_records(log))


def valid_sends(log: DataFrame) -> DataFrame:
    """Valid transactions, one per producer send at its first position.

    Columns: ``partition``, ``offset``, ``name``, ``amount``, ``time``,
    ``timestamp``.  Null keys, null values and bad payloads are left out.
    """
    return (first_sends(log).filter(F.col("_ok"))
            .drop("_ok", "producer_id", "producer_seq"))


def balances(sends: DataFrame) -> DataFrame:
    """``name, count, balance, time`` per account."""
    return sends.groupBy("name").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("amount").cast("long").alias("balance"),
        F.max("time").alias("time"))


def add_to_balances(change: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """``change`` (``name, count, balance, time`` and any other columns) on
    top of the balances that its accounts had before."""
    if earlier is None:
        return change
    e = earlier.select(F.col("name").alias("_name"), F.col("count").alias("_count"),
                       F.col("balance").alias("_balance"), F.col("time").alias("_time"))
    sums = {c: (F.col(c) + F.coalesce(F.col(f"_{c}"), F.lit(0))).cast("long") for c in ("count", "balance")}
    return (change.join(e, F.col("name") == F.col("_name"), "left")
            .withColumns({**sums, "time": F.greatest("time", "_time")}).select(*change.columns))


def balance_updates(sends: DataFrame, offset_block: int | None = None,
                    earlier: DataFrame | None = None) -> DataFrame:
    """Running count, balance and latest time after every valid transaction.

    Ordered by ``(partition, offset)`` within the account.  The scan is
    blocked by offset ranges so a hot account is spread over many tasks.  It
    starts from the balances ``earlier``, if given.
    """
    width = offset_block or scans.block_width(sends, "offset")
    block = F.struct(F.col("partition"), scans.seq_block("offset", width)) if width else None
    out = scans.running_aggregate(
        sends, ["name"], ["partition", "offset"],
        {"count": ("count", F.lit(1)), "balance": ("sum", F.col("amount")), "time": ("max", F.col("time"))},
        block=block)
    out = out.select("name", "partition", "offset", F.col("count").cast("long").alias("count"),
                     F.col("balance").cast("long").alias("balance"), "time")
    return add_to_balances(out, earlier)


def _decoded_positions(log: DataFrame, *cols) -> DataFrame:
    """Decode every record, then keep one row per log position.

    Filters on decoded fields must come *after* this: the de-duplicating
    aggregate stops Catalyst from pushing such a filter below the decoding
    projection, where it would inline (and repeat) the JSON parse.  Only the
    named typed columns cross the shuffle.
    """
    d = decode_transactions(log).select("topic", "partition", "offset", *cols)
    return rec.distinct_positions(d)


def quarantined(checked: DataFrame) -> DataFrame:
    """The records of :func:`checked_records` that cannot be decoded, one per position."""
    d = rec.distinct_positions(checked.select("topic", "partition", "offset", "key", "value", "reason"))
    return d.filter(F.col("reason").isNotNull())


def quarantine(log: DataFrame) -> DataFrame:
    """Records whose non-null payload cannot be decoded, with the reason.

    The raw text is carried through the shuffle for quarantined records only.
    """
    return quarantined(checked_records(log))


def quarantine_by_hour(log: DataFrame) -> DataFrame:
    """Quarantined records per hour of record time and reason:
    ``hour_start, reason, records``, to watch producer health."""
    q = _decoded_positions(log.filter(F.col("value").isNotNull()), "timestamp", "reason")
    return (q.filter(F.col("reason").isNotNull())
            .groupBy(timeframes.floor_time("timestamp", 3600).alias("hour_start"), "reason")
            .agg(F.count(F.lit(1)).alias("records")))


def decoded_records(log: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text, one row per position."""
    return rec.distinct_positions(log).select(
        "topic", "partition", "offset", "timestamp",
        codecs.utf8_decode("key").alias("key"), codecs.utf8_decode("value").alias("value"))


def decoded_payloads(log: DataFrame) -> DataFrame:
    """Typed payload fields for null or valid values, one row per position."""
    return valid_payloads(checked_payloads(log))


def checked_payloads(log: DataFrame) -> DataFrame:
    """Typed fields of every position, with ``reason`` and the raw ``value`` where it cannot be decoded."""
    return _decoded_positions(
        log, F.col("key_text").alias("key"), "name", "amount", "time", "reason",
        F.when(F.col("reason").isNotNull(), codecs.utf8_decode("value")).alias("value"))


def valid_payloads(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNull()).select(
        "partition", "offset", "key", "name", F.col("amount").try_cast("int").alias("amount"), "time")


def records_per_key(log: DataFrame) -> DataFrame:
    """Records per key (UTF-8 text) over positions with a key and a value."""
    # only whether there is a value matters, so payloads stay out of the shuffle
    d = log.select("topic", "partition", "offset", "key", F.col("value").isNotNull().alias("filled"))
    d = rec.distinct_positions(d).filter(F.col("key").isNotNull() & F.col("filled"))
    return (d.groupBy("key").agg(F.count(F.lit(1)).alias("count"))
            .select(codecs.utf8_decode("key").alias("key"), "count"))


def restamp_event_time(log: DataFrame) -> DataFrame:
    """Re-stamp records with the payload's time where it is valid."""
    use = F.col("reason").isNull() & F.col("time").isNotNull()
    d = _decoded_positions(log, F.when(use, F.col("time")).otherwise(F.col("timestamp")).alias("timestamp"),
                           use.alias("restamped"))
    return d.select("partition", "offset", "timestamp", F.lit(0).alias("timestamp_type"), "restamped")


def stamp_append_time(log: DataFrame) -> DataFrame:
    """Stamp records with the job's clock as log-append time."""
    d = rec.distinct_positions(log.select("topic", "partition", "offset", "timestamp", "timestamp_type"))
    return rec.assign_timestamp(d, mode="append").select("partition", "offset", "timestamp", "timestamp_type")


def late_records(log: DataFrame, allowed_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Valid records whose event time lags the record time by more than the
    allowed delay."""
    lag = timeframes.micros_between("timestamp", "time")
    d = _decoded_positions(log, F.col("key_text").alias("key"), F.col("time").alias("event_time"),
                           "timestamp", F.col("reason").isNull().alias("_valid"), lag.alias("lag_us"))
    return (d.filter(F.col("_valid") & F.col("event_time").isNotNull()
                     & (F.col("lag_us") > F.lit(allowed_seconds * timeframes.MICROS_PER_SECOND)))
            .select("partition", "offset", "key", "event_time", "timestamp", "lag_us"))


def tumbling_windows(sends: DataFrame, size: str = "10 minutes", slide: str | None = None) -> DataFrame:
    d = sends.filter(F.col("time").isNotNull())
    return windows.window_aggregate(
        d, ["name"], "time", size,
        [F.count(F.lit(1)).alias("count"), F.sum("amount").cast("long").alias("amount")], slide=slide)


def sessions(sends: DataFrame, gap_seconds: int = 300, block_seconds: int | None = None) -> DataFrame:
    d = sends.filter(F.col("time").isNotNull())
    return windows.session_aggregate(
        d, ["name"], "time", gap_seconds,
        [F.count(F.lit(1)).alias("count"), F.sum("amount").cast("long").alias("amount")],
        tiebreak=["partition", "offset"], block_seconds=block_seconds)


def statements(sends: DataFrame) -> DataFrame:
    """Each account's UTC days with transactions: ``opening``, ``count``, ``amount``, ``closing``.

    A transaction is booked at its payload time or, without one, at its record
    time.  Transactions are added up per day first, so the running balance
    passes over days, not records.
    """
    booked = timeframes.floor_time(F.coalesce("time", "timestamp"), timeframes.SECONDS_PER_DAY)
    days = sends.groupBy("name", booked.alias("day_start")).agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").cast("long").alias("amount"))
    closing = scans.running_aggregate(days.withColumn("_added", F.col("amount")), ["name"], ["day_start"],
                                      {"closing": ("sum", F.col("_added"))})
    return closing.select("name", "day_start", (F.col("closing") - F.col("amount")).alias("opening"),
                          "count", "amount", "closing")


def encode_balances(bal: DataFrame) -> DataFrame:
    """Balance rows as keyed JSON records: ``name, key, value``.

    The value is ``{"count", "balance", "time"}`` with microsecond UTC
    instants; a null time leaves the field out.
    """
    v = bal.select("name", F.struct("count", "balance", "time").alias("_v"))
    return rec.encode_records(v, key="name", value="_v", value_format="json", keep=("name",))


def compact(log: DataFrame) -> DataFrame:
    """Latest record per (topic, key) by (partition, offset); tombstones and
    null keys dropped.  All record columns kept."""
    d = log.filter(F.col("key").isNotNull())
    latest = (d.groupBy("topic", "key")
              .agg(F.max_by(F.struct(*[F.col(c) for c in log.columns]),
                            F.struct("partition", "offset")).alias("_r"))
              .select("_r.*"))
    return latest.filter(F.col("value").isNotNull()).select(*log.columns)


def key_partitions(log: DataFrame) -> DataFrame:
    """Per topic and key: distinct partitions, records and the first partition."""
    d = rec.distinct_positions(log).filter(F.col("key").isNotNull())
    g = d.groupBy("topic", "key").agg(
        F.countDistinct("partition").alias("partitions"),
        F.count(F.lit(1)).alias("records"),
        F.min("partition").alias("first_partition"))
    return g.select("topic", codecs.utf8_decode("key").alias("key"), "partitions", "records",
                    "first_partition")


def merge_balances(spark: SparkSession, store: str, batch_log: DataFrame, batch_id: str) -> DataFrame:
    """Merge a batch of transaction records into a stored balance table.

    ``store`` holds two things: ``balances/`` (versioned, see
    :mod:`keyedlog.sinks.stored`) and ``sends/<batch id>/``, the producer
    sends first seen in each batch.  A send already seen in an earlier batch
    is not counted again; counts and amounts are added, the latest time
    advances, new accounts are inserted.  A batch id already applied changes
    nothing.  Returns the current stored table.
    """
    bal_path, sends_path = f"{store}/balances", f"{store}/sends"
    if batch_id in stored.applied_batches(spark, bal_path):
        return stored.current(spark, bal_path)
    firsts = first_sends(batch_log)
    earlier = [f"{sends_path}/{b}" for b in files.list_dirs(spark, sends_path)
               if b != batch_id and files.committed(spark, f"{sends_path}/{b}")]
    if earlier:
        # Only stored sends inside the batch's sequence range of their
        # producer can repeat a batch send; pruning the stored ids to those
        # ranges (one row per producer, joined as adaptive execution sees
        # fit) keeps each merge from shuffling every send ever seen.
        ranges = firsts.groupBy("producer_id").agg(F.min("producer_seq").alias("_lo"),
                                                   F.max("producer_seq").alias("_hi"))
        seen = (spark.read.parquet(*earlier).select("producer_id", "producer_seq")
                .join(ranges, "producer_id")
                .filter(F.col("producer_seq").between(F.col("_lo"), F.col("_hi")))
                .select("producer_id", "producer_seq"))
        firsts = firsts.join(seen, ["producer_id", "producer_seq"], "left_anti")
    # the batch's new sends are stored first (repeatable), sorted so that
    # row-group statistics on the sequence numbers can skip old ranges
    (firsts.sortWithinPartitions("producer_id", "producer_seq")
     .write.mode("overwrite").parquet(f"{sends_path}/{batch_id}"))
    new_sends = spark.read.parquet(f"{sends_path}/{batch_id}")
    add = balances(new_sends.filter(F.col("_ok")))
    old = stored.current(spark, bal_path)
    if old is None:
        merged = add
    else:
        o, a = old.alias("o"), add.alias("a")
        merged = o.join(a, F.col("o.name") == F.col("a.name"), "full_outer").select(
            F.coalesce(F.col("o.name"), F.col("a.name")).alias("name"),
            (F.coalesce(F.col("o.count"), F.lit(0)) + F.coalesce(F.col("a.count"), F.lit(0)))
            .cast("long").alias("count"),
            (F.coalesce(F.col("o.balance"), F.lit(0)) + F.coalesce(F.col("a.balance"), F.lit(0)))
            .cast("long").alias("balance"),
            F.greatest(F.col("o.time"), F.col("a.time")).alias("time"))
    stored.commit(spark, bal_path, merged, batch_id)
    return stored.current(spark, bal_path)


# Reference SQL (DuckDB, tables as views) used to test the plans above.

COUNT_RECORDS_BY_KEY_SQL = """
SELECT decode(key) AS key, CAST(count(*) AS BIGINT) AS count
FROM (SELECT DISTINCT topic, "partition", "offset", key, value IS NOT NULL AS has_value FROM txn_log)
WHERE key IS NOT NULL AND has_value
GROUP BY key
"""

KEY_PARTITION_CHECK_SQL = """
SELECT topic, decode(key) AS key, CAST(count(DISTINCT "partition") AS BIGINT) AS partitions,
       CAST(count(*) AS BIGINT) AS records, min("partition") AS first_partition
FROM (SELECT DISTINCT topic, "partition", "offset", key FROM txn_log)
WHERE key IS NOT NULL
GROUP BY topic, key
"""

DROP_TRANSACTION_REDELIVERIES_SQL = """
SELECT topic, "partition", "offset", "timestamp", timestamp_type, key, value, producer_id, producer_seq
FROM (SELECT *, row_number() OVER (PARTITION BY producer_id, producer_seq
                                   ORDER BY "partition", "offset") AS rn FROM txn_log)
WHERE rn = 1
"""

REPLAY_FROM_OFFSETS_SQL = """
WITH s AS (SELECT "partition", (min("offset") + max("offset")) // 2 AS start
           FROM txn_log GROUP BY "partition")
SELECT t.topic, t."partition", t."offset", t."timestamp", t.timestamp_type, t.key, t.value,
       t.producer_id, t.producer_seq
FROM txn_log t JOIN s ON t."partition" = s."partition"
WHERE t."offset" >= s.start
"""

REPLAY_FROM_TIME_SQL = """
WITH s AS (SELECT topic, "partition", min("offset") AS start FROM txn_log
           WHERE "timestamp" >= TIMESTAMPTZ '2026-03-16 00:00:00+00' GROUP BY topic, "partition")
SELECT t.topic, t."partition", t."offset", t."timestamp", t.timestamp_type, t.key, t.value,
       t.producer_id, t.producer_seq
FROM txn_log t JOIN s ON t.topic = s.topic AND t."partition" = s."partition"
WHERE t."offset" >= s.start
"""

COMPACT_TRANSACTION_LOG_SQL = """
SELECT topic, "partition", "offset", "timestamp", timestamp_type, key, value, producer_id, producer_seq
FROM (SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "partition" DESC, "offset" DESC) AS rn
      FROM txn_log WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""

READ_TRANSACTION_LOG_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestamp_type AS "timestampType",
       producer_id, producer_seq
FROM txn_log
"""


def checked_payloads_sql(records: str) -> str:
    """Each row of ``records`` (a query over txn_log) with its payload
    checked: ``reason`` is null for a valid value, else 'malformed',
    'bad_amount' or 'bad_time' (first that applies); ``amount`` and ``time``
    are decoded for valid values.

    A value is valid when it is UTF-8 JSON text of an object whose amount is
    an integer and whose time, when present and not null, is an ISO-8601
    instant.
    """
    return rf"""
WITH r AS (SELECT *, try(decode(value)) AS v FROM ({records})),
c AS (
  SELECT *,
         CASE WHEN value IS NULL THEN NULL
              WHEN v IS NULL OR NOT json_valid(v) THEN 'malformed'
              WHEN json_type(v) <> 'OBJECT' THEN 'malformed'
              WHEN coalesce(json_type(v, '$.amount') NOT IN ('UBIGINT', 'BIGINT'), true) THEN 'bad_amount'
              WHEN json_type(v, '$.time') IS NULL OR json_type(v, '$.time') = 'NULL' THEN NULL
              WHEN json_type(v, '$.time') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(v, '$.time'),
                       '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?(Z|[+-]\d{{2}}:\d{{2}})')
              THEN NULL
              ELSE 'bad_time' END AS reason
  FROM r)
SELECT *,
       CASE WHEN value IS NOT NULL AND reason IS NULL
            THEN CAST(json_extract(v, '$.amount') AS BIGINT) END AS amount,
       CASE WHEN value IS NOT NULL AND reason IS NULL AND json_type(v, '$.time') = 'VARCHAR'
            THEN CAST(json_extract_string(v, '$.time') AS TIMESTAMPTZ) END AS time
FROM c
"""


#: Records at distinct log positions (exact copies once).
POSITIONS_SQL = "SELECT DISTINCT * FROM txn_log"


def _valid_sends_sql(where: str = "") -> str:
    """Valid transactions, once per producer send (first appearance):
    ``name, partition, offset, amount, time, timestamp``.  ``where`` filters the log
    before the de-duplication."""
    sends = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY producer_id, producer_seq
                               ORDER BY "partition", "offset") AS rn
  FROM txn_log {where}) WHERE rn = 1"""
    return f"""
SELECT decode(key) AS name, "partition", "offset", amount, time, "timestamp"
FROM ({checked_payloads_sql(sends)}) WHERE key IS NOT NULL AND value IS NOT NULL AND reason IS NULL
"""


def _balances_sql(where: str = "") -> str:
    return f"""
SELECT name, CAST(count(*) AS BIGINT) AS count, CAST(sum(amount) AS BIGINT) AS balance, max(time) AS time
FROM ({_valid_sends_sql(where)}) GROUP BY name
"""


ACCOUNT_BALANCES_SQL = _balances_sql()

BALANCE_AS_OF_TIME_SQL = _balances_sql(
    """WHERE "timestamp" <= TIMESTAMPTZ '2026-03-16 00:00:00+00'""")

TRANSACTION_WINDOWS_SQL = f"""
SELECT name, time_bucket(INTERVAL 10 MINUTE, time) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, time) + INTERVAL 10 MINUTE AS window_end,
       CAST(count(*) AS BIGINT) AS count, CAST(sum(amount) AS BIGINT) AS amount
FROM ({_valid_sends_sql()}) WHERE time IS NOT NULL GROUP BY 1, 2, 3
"""

TRANSACTION_SLIDING_WINDOWS_SQL = f"""
WITH t AS (SELECT * FROM ({_valid_sends_sql()}) WHERE time IS NOT NULL),
w AS (SELECT name, amount, time_bucket(INTERVAL 5 MINUTE, time) AS window_start FROM t
      UNION ALL
      SELECT name, amount, time_bucket(INTERVAL 5 MINUTE, time) - INTERVAL 5 MINUTE FROM t)
SELECT name, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       CAST(count(*) AS BIGINT) AS count, CAST(sum(amount) AS BIGINT) AS amount
FROM w GROUP BY 1, 2, 3
"""

ACCOUNT_BALANCE_UPDATES_SQL = f"""
SELECT name, "partition", "offset",
       CAST(count(*) OVER w AS BIGINT) AS count, CAST(sum(amount) OVER w AS BIGINT) AS balance,
       max(time) OVER w AS time
FROM ({_valid_sends_sql()})
WINDOW w AS (PARTITION BY name ORDER BY "partition", "offset" ROWS UNBOUNDED PRECEDING)
"""

ACCOUNT_STATEMENTS_SQL = f"""
WITH d AS (SELECT name, date_trunc('day', coalesce(time, "timestamp")) AS day_start,
                  CAST(count(*) AS BIGINT) AS count, CAST(sum(amount) AS BIGINT) AS amount
           FROM ({_valid_sends_sql()}) GROUP BY 1, 2),
c AS (SELECT *, CAST(sum(amount) OVER (PARTITION BY name ORDER BY day_start) AS BIGINT) AS closing FROM d)
SELECT name, day_start, closing - amount AS opening, count, amount, closing FROM c
"""

TRANSACTION_QUARANTINE_SQL = f"""
SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value, reason
FROM ({checked_payloads_sql(POSITIONS_SQL)}) WHERE reason IS NOT NULL
"""

QUARANTINE_BY_REASON_HOURLY_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour_start, reason, CAST(count(*) AS BIGINT) AS records
FROM ({checked_payloads_sql(POSITIONS_SQL)}) WHERE reason IS NOT NULL GROUP BY 1, 2
"""

LATE_TRANSACTIONS_SQL = f"""
SELECT "partition", "offset", decode(key) AS key, time AS event_time, "timestamp",
       CAST(epoch_us("timestamp") - epoch_us(time) AS BIGINT) AS lag_us
FROM ({checked_payloads_sql(POSITIONS_SQL)})
WHERE value IS NOT NULL AND reason IS NULL AND time IS NOT NULL
  AND "timestamp" - time > INTERVAL 10 MINUTE
"""

STAMP_EVENT_TIME_SQL = f"""
SELECT "partition", "offset", coalesce(time, "timestamp") AS "timestamp", 0 AS timestamp_type,
       time IS NOT NULL AS restamped
FROM ({checked_payloads_sql(POSITIONS_SQL)})
"""

ACCOUNT_SESSIONS_SQL = f"""
WITH t AS (SELECT name, amount, time FROM ({_valid_sends_sql()}) WHERE time IS NOT NULL),
g AS (SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY name ORDER BY time) <= INTERVAL 5 MINUTE
                     THEN 0 ELSE 1 END AS opens FROM t),
s AS (SELECT *, sum(opens) OVER (PARTITION BY name ORDER BY time) AS session FROM g)
SELECT name, min(time) AS session_start, max(time) + INTERVAL 5 MINUTE AS session_end,
       CAST(count(*) AS BIGINT) AS count, CAST(sum(amount) AS BIGINT) AS amount
FROM s GROUP BY name, session
"""

DECODE_TRANSACTIONS_JSON_SQL = f"""
SELECT "partition", "offset", decode(key) AS key,
       CASE WHEN reason IS NULL AND value IS NOT NULL AND json_type(v, '$.name') = 'VARCHAR'
            THEN json_extract_string(v, '$.name') END AS name,
       CAST(amount AS INTEGER) AS amount, time
FROM ({checked_payloads_sql(POSITIONS_SQL)}) WHERE reason IS NULL
"""

DECODE_TRANSACTION_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS value
FROM txn_log
"""


# Entry points over a folder of stored topics -------------------------------------------

def _log(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_table(spark, folder, "txn_log")


def account_balances_job(spark: SparkSession, folder: str, output: str | None = None,
                         rejected: str | None = None) -> DataFrame:
    """Balances, written to a table with one row per account.

    Records with bad payloads go to the folder ``rejected`` with their position and reason.
    """
    # decoded once and kept without payloads, for both outputs
    checked = writers.stage(checked_records(_log(spark, folder)), scratch_path(spark, "checked-transactions"))
    writers.publish(quarantined(checked), "quarantine", rejected)
    return writers.publish(balances(sends_once(checked).filter("_ok")), "balances", output)


def account_statements_job(spark: SparkSession, folder: str) -> DataFrame:
    return statements(valid_sends(_log(spark, folder)))


def account_balance_updates_job(spark: SparkSession, folder: str) -> DataFrame:
    log = _log(spark, folder)
    # block width from the raw offsets: one column, no decoding
    width = scans.block_width(log.select("offset"), "offset")
    return balance_updates(valid_sends(log), offset_block=width)


def transaction_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine(_log(spark, folder))


def quarantine_by_reason_hourly_job(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine_by_hour(_log(spark, folder))


def decode_transaction_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return decoded_records(_log(spark, folder))


def decode_transactions_json_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Decoded payloads.  One pass writes them below ``valid=true`` and
    undecodable ones, with their reason and raw text, below ``valid=false``."""
    checked = checked_payloads(_log(spark, folder)).withColumn("valid", F.col("reason").isNull())
    return valid_payloads(writers.publish(checked, "decoded-payloads", output, ["valid"]).where("valid"))


def count_records_by_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return records_per_key(_log(spark, folder))


def balance_as_of_time_job(spark: SparkSession, folder: str, cut: str = DEFAULT_CUT) -> DataFrame:
    log = _log(spark, folder).filter(F.col("timestamp") <= F.lit(cut).cast("timestamp"))
    return balances(valid_sends(log))


def drop_transaction_redeliveries_job(spark: SparkSession, folder: str) -> DataFrame:
    log = _log(spark, folder)
    return rec.first_per_id(log, ["producer_id", "producer_seq"], ["partition", "offset"]) \
        .select(*log.columns)


def stamp_event_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return restamp_event_time(_log(spark, folder))


def stamp_append_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return stamp_append_time(_log(spark, folder))


def transaction_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    return tumbling_windows(valid_sends(_log(spark, folder)))


def transaction_sliding_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    return tumbling_windows(valid_sends(_log(spark, folder)), "10 minutes", "5 minutes")


def account_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    log = _log(spark, folder)
    # block length sized from record times, which track event times closely;
    # it only balances the work, results do not depend on it
    seconds = scans.time_block_seconds(log.select("timestamp"), "timestamp")
    return sessions(valid_sends(log), block_seconds=seconds)


def late_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_records(_log(spark, folder))


def encode_balance_records_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Balances as JSON records, written to an output folder."""
    records = encode_balances(balances(valid_sends(_log(spark, folder))))
    return writers.publish(records, "balance-records", output)


def key_partition_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return key_partitions(_log(spark, folder))


def read_transaction_log_job(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """The log from its earliest record, or after the positions saved in the
    table ``progress`` (``topic, partition, offset`` of the last record read)."""
    saved = spark.read.parquet(progress) if progress else None
    return src.after_saved_progress(src.as_envelope(_log(spark, folder)), saved)


def replay_from_offsets_job(spark: SparkSession, folder: str) -> DataFrame:
    log = _log(spark, folder)
    # one row per topic partition; as literals the offsets reach the scan
    starts = {r["partition"]: r["start_offset"] for r in src.start_offsets_midpoint(log).collect()}
    return src.replay_from_offsets(log, starts)


def replay_from_time_job(spark: SparkSession, folder: str, start: str = DEFAULT_CUT) -> DataFrame:
    log = _log(spark, folder)
    return src.replay_from_time(log, start).select(*log.columns)
