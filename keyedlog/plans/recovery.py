"""Loading, repairing and moving: jobs that go on where an earlier run stopped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.functions import payloads
from keyedlog.operators import records as rec
from keyedlog.plans import transactions
from keyedlog.session import scratch_path
from keyedlog.sinks import writers
from keyedlog.sources import records as src

#: The batch that holds a restored state, before all batches of a stream.
RESTORED = -1


# Successive loads ------------------------------------------------------------------------

def load_new_records(spark: SparkSession, log: DataFrame, store: str) -> DataFrame:
    """Load what ``log`` has beyond the read positions saved in ``store``.

    The rows of a run are written first and its positions last, both in
    folders named by the run.  A run that fails in between leaves no positions,
    so the next one is the same run again and replaces its rows.  Returns the
    loaded table so far, with ``run``; exact copies of a position are loaded
    once.
    """
    positions = f"{store}/positions"
    run = (writers.last_batch(spark, positions) or 0) + 1
    saved = writers.read_changelog(spark, positions, ["topic", "partition"])
    new = rec.distinct_positions(src.after_saved_progress(log, saved))
    written = spark.read.schema(log.schema).parquet(writers.write_batch(new, f"{store}/records", run))
    writers.write_batch(written.groupBy("topic", "partition").agg(F.max("offset").alias("offset")), positions, run)
    return (writers.read_batches(spark, f"{store}/records", before=run + 1)
            .withColumn("run", F.col("batch_id").cast("int")).select("run", *log.columns))


# Moving the balance stream ------------------------------------------------------------------

def back_up_balances(spark: SparkSession, output: str, backup: str) -> None:
    """Copy the state of an account-balance stream: balances, sends seen and read positions.

    ``backup`` is a new folder.  Its tables do not depend on the stream's
    checkpoint or on how the state was spread.
    """
    tables = {"balances": writers.read_changelog(spark, f"{output}/balances", ["name"]),
              "sends": writers.read_batches(spark, f"{output}/sends").select("producer_id", "producer_seq"),
              "positions": writers.read_changelog(spark, f"{output}/positions", ["topic", "partition"])}
    for name, table in tables.items():
        writers.write_table(table, f"{backup}/{name}", mode="errorifexists")


def restore_balances(spark: SparkSession, backup: str, output: str, partitions: int) -> DataFrame:
    """Put a backup under the folder of a stream that has not started, in ``partitions`` parts.

    Returns the read positions from which the stream's source should go on.
    """
    read = lambda name: spark.read.parquet(f"{backup}/{name}")
    sends = read("sends").repartition(partitions, "producer_id", "producer_seq")
    writers.write_batch(sends.sortWithinPartitions("producer_id", "producer_seq"), f"{output}/sends", RESTORED)
    writers.write_batch(transactions.sequence_ranges(sends), f"{output}/ranges", RESTORED)
    writers.write_batch(read("positions"), f"{output}/positions", RESTORED)
    writers.write_batch(read("balances").repartition(partitions, "name"), f"{output}/balances", RESTORED)
    return read("positions")


# Repairing quarantined transactions -------------------------------------------------------------

def repaired_amount(text: str = "value", marked: str = "marked") -> Column:
    """The whole number meant by an amount in the wrong form, or null.

    Strings of digits and numbers like 12.0 or 1e2 can be repaired, if
    nothing else is wrong with the payload.
    """
    j = payloads.marked_object(text, marked)
    kind = payloads.variant_type(j, "$.amount")
    written = F.variant_get(j, "$.amount", "string")
    number = F.try_variant_get(j, "$.amount", "decimal(38,10)")
    amount = (F.when(kind == "STRING", F.when(written.rlike(r"^-?[0-9]+\z"), written.try_cast("long")))
              .when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), F.when(number == F.floor(number), number.try_cast("long"))))
    return F.when(payloads.transaction_fields(j)["time_ok"], amount)


def replay_quarantined(log: DataFrame, checked_at: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Balances with repaired transactions, and what stays in quarantine.

    The first record of a send stands for it.  Balances have ``name, count,
    balance, time, repaired``; the others ``topic, partition, offset, key,
    value, reason``.
    """
    checked = transactions.checked_records(log)
    marked = payloads.parse_marked(F.col("value").cast("binary"))
    # only quarantined payloads are still there, so only they are parsed again
    first = writers.stage(rec.first_per_id(checked, ["producer_id", "producer_seq"], ["partition", "offset"]),
                          checked_at or scratch_path(log.sparkSession, "checked-sends"))
    bad = first.filter(F.col("reason").isNotNull()).withColumn("marked", marked).withColumn("value_", F.col("value").cast("binary"))
    bad = bad.withColumn("whole", F.when(F.col("key").isNotNull() & (F.col("reason") == payloads.BAD_AMOUNT),
                                         repaired_amount("value_")))
    j = payloads.marked_object("value_", "marked")
    mended = bad.filter(F.col("whole").isNotNull()).select(
        F.col("key").alias("name"), F.col("whole").alias("amount"), payloads.transaction_fields(j)["time"].alias("time"),
        F.lit(1).alias("repaired"))
    good = first.filter("_ok").select(F.col("key").alias("name"), "amount", "time", F.lit(0).alias("repaired"))
    totals = good.unionByName(mended).groupBy("name").agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").cast("long").alias("balance"), F.max("time").alias("time"),
        F.sum("repaired").cast("long").alias("repaired"))
    left = bad.filter(F.col("whole").isNull()).select("topic", "partition", "offset", "key", "value", "reason")
    return totals, left


def replay_quarantined_transactions_job(spark: SparkSession, folder: str, output: str | None = None,
                                        rejected: str | None = None) -> DataFrame:
    """Balances that include repaired transactions; the rest of the quarantine is written to ``rejected``."""
    totals, left = replay_quarantined(src.read_table(spark, folder, "txn_log"))
    writers.publish(left, "quarantine", rejected)
    return writers.publish(totals, "repaired-balances", output)
