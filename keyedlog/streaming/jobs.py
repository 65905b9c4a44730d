"""Structured Streaming forms of the jobs.

Each function starts a streaming query over a file-stream source (the stored
form of a topic; a Kafka source works the same way) and returns the running
``StreamingQuery``.  State lives in the checkpoint (RocksDB, or stored tables
where a job has many keys), so a stopped query resumes where it left off.
Outputs are made repeatable per
micro-batch (see :mod:`keyedlog.sinks.writers`): aggregate updates go to
``batch_id=N`` folders and the current table is the latest row per key.

No watermark is used where the jobs count over all time: late records are
counted like any other, and per-key state never expires.
"""

from __future__ import annotations

import decimal
from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.functions import codecs
from keyedlog.operators import state, tables, windows
from keyedlog.plans import colours, invoices, transactions, words
from keyedlog.plans import files as file_jobs
from keyedlog.sinks import writers
from keyedlog.sources import files
from keyedlog.sources import records as src

Trigger = Mapping[str, object] | None


def _stream(spark: SparkSession, path: str, name: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.schema(src.SCHEMAS[name]).parquet(path)


def word_count_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                      trigger: Trigger = None, max_files: int | None = None):
    """Running word counts; each batch's updated counts are stored repeatably."""
    lines = _stream(spark, source, "text_lines", max_files)
    counts = words.word_count(lines)
    return writers.write_changelog(counts, output, checkpoint, "update", trigger)


# colour votes: a stored table of users tells which colour a vote takes from --------

def user_moves(votes: DataFrame, users: DataFrame | None) -> DataFrame:
    """``user, colour, seq, old_colour``: the last of ``votes`` per user and the
    colour that the user leaves, null for a new user.

    ``users`` holds the latest earlier vote of each user; an older vote moves
    nobody.  Both sides come grouped and sorted by user, so they are merged
    where they lie; a broadcast would pass the table of users through the driver.
    """
    last = tables.latest_by_key(votes, "user", ["seq"], ["colour"])
    if users is None:
        return last.withColumn("old_colour", F.lit(None).cast("string"))
    before = users.select("user", F.col("seq").alias("_seq"), F.col("colour").alias("_colour"))
    return (last.join(before.hint("merge"), "user", "left").filter("_seq is null or seq > _seq")
            .select("user", "colour", "seq", F.col("_colour").alias("old_colour")))


def colour_count_stream(kept: DataFrame, output: str, checkpoint: str, trigger: Trigger = None):
    """Colour counts with retraction over a stream of kept votes
    ``seq, user, colour``; zeros are kept because a subtraction updates the
    old colour's row.

    The latest vote of each user is a stored table below the checkpoint.  A
    micro-batch joins its own users to it; a vote older than the stored one
    moves nobody.  A replayed batch reads users and counts as they stood before
    it and writes the same rows again.
    """
    spark, store = kept.sparkSession, f"{checkpoint}/tables/users"

    def save(batch: DataFrame, batch_id: int) -> None:
        users = writers.read_changelog(spark, store, ["user"], before=batch_id)
        moved = spark.read.parquet(writers.write_batch(user_moves(batch, users), store, batch_id))
        left = moved.filter("old_colour is not null").select(F.col("old_colour").alias("colour"), F.lit(-1).alias("n"))
        changes = (moved.select("colour", F.lit(1).alias("n")).unionByName(left)
                   .unionByName(batch.select("colour", F.lit(0).alias("n"))))
        counts = changes.groupBy("colour").agg(F.sum("n").alias("count"))
        earlier = writers.read_changelog(spark, output, ["colour"], before=batch_id)
        if earlier is not None:
            counts = (counts.join(earlier.select("colour", F.col("count").alias("_before")), "colour", "left")
                      .select("colour", (F.col("count") + F.coalesce("_before", F.lit(0))).alias("count")))
        writers.write_batch(counts, output, batch_id)

    return _per_batch(kept, save, checkpoint, trigger)


def favourite_colour_lines_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                                  trigger: Trigger = None, max_files: int | None = None):
    lines = _stream(spark, source, "vote_lines", max_files)
    return colour_count_stream(colours.line_votes(lines).select("seq", "user", "colour"),
                               output, checkpoint, trigger)


def favourite_colour_keyed_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                                  trigger: Trigger = None, max_files: int | None = None):
    votes = _stream(spark, source, "keyed_votes", max_files)
    return colour_count_stream(colours.keyed_votes(votes).select("seq", "user", "colour"),
                               output, checkpoint, trigger)


def _per_batch(df: DataFrame, save: Callable[[DataFrame, int], None], checkpoint: str, trigger: Trigger):
    """Run ``save(batch, batch_id)`` on each micro-batch, whose rows are computed once."""
    def kept(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            save(batch, batch_id)
        finally:
            batch.unpersist()

    w = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(kept)
    return (w.trigger(**trigger) if trigger else w).start()


def favourite_colour_lines_changelog_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                                            trigger: Trigger = None, max_files: int | None = None):
    """Every intermediate colour count, in ``<output>/updates``.

    The colour of each user and the count of each colour are stored tables
    (``<output>/users`` and ``<output>/counts``) that each micro-batch starts
    from and extends.  A replayed batch reads them as they stood before it and
    writes the same rows again.
    """
    votes = colours.line_votes(_stream(spark, source, "vote_lines", max_files)).select("seq", "user", "colour")

    def save(batch: DataFrame, batch_id: int) -> None:
        users = writers.read_changelog(spark, f"{output}/users", ["user"], before=batch_id)
        if users is not None:
            users = users.join(batch.select("user").distinct(), "user", "left_semi")
        counts = writers.read_changelog(spark, f"{output}/counts", ["colour"], before=batch_id)
        updates = tables.regroup_changelog(batch, "user", "colour", "seq", earlier=users, totals=counts)
        written = writers.write_batch(updates, f"{output}/updates", batch_id)
        last = tables.latest_by_key(spark.read.parquet(written), "colour", ["seq", "step"], ["count"])
        writers.write_batch(last.select("colour", "count"), f"{output}/counts", batch_id)
        writers.write_batch(tables.latest_by_key(batch, "user", ["seq"], ["colour"]).select("user", "colour"),
                            f"{output}/users", batch_id)

    return _per_batch(votes, save, checkpoint, trigger)


# transactions --------------------------------------------------------------------

def _new_sends(spark: SparkSession, sends: DataFrame, store: str, batch_id: int) -> DataFrame:
    """The ``sends`` that no earlier batch had, stored as ``<store>/sends``.

    Producers number their sends, so each batch also leaves the range of
    numbers of every producer, and only earlier batches with overlapping ranges
    are read again.
    """
    ranges = spark.read.parquet(writers.write_batch(transactions.sequence_ranges(sends), f"{store}/ranges", batch_id))
    earlier = writers.read_batches(spark, f"{store}/ranges", before=batch_id)
    if earlier is not None:
        now = ranges.select("producer_id", F.col("low").alias("from"), F.col("high").alias("to"))
        near = earlier.join(now, "producer_id").filter("low <= to and high >= from").select("batch_id").distinct()
        seen = writers.read_batches(spark, f"{store}/sends", only={r.batch_id for r in near.collect()})
        if seen is not None:
            sends = sends.join(seen.select("producer_id", "producer_seq"), ["producer_id", "producer_seq"], "left_anti")
    return spark.read.parquet(writers.write_batch(sends, f"{store}/sends", batch_id))


def account_balances_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                            trigger: Trigger = None, max_files: int | None = None, each_update: bool = False):
    """Count, sum and latest time per account, in the changelog ``<output>/balances``.

    Records with bad payloads go to ``<output>/quarantine``, and with
    ``each_update`` the balance after every valid transaction goes to
    ``<output>/updates``.  A send counts once, in the batch that has it first.
    The positions read are kept too, so that
    :mod:`keyedlog.plans.recovery` can move the job elsewhere.
    All outputs and the sends seen are written per micro-batch; a replayed
    batch starts from what earlier ones left and writes the same rows again.
    """
    checked = transactions.checked_records(_stream(spark, source, "txn_log", max_files))

    def save(batch: DataFrame, batch_id: int) -> None:
        writers.write_batch(transactions.quarantined(batch), f"{output}/quarantine", batch_id)
        sends = _new_sends(spark, transactions.sends_once(batch), output, batch_id).filter("_ok")
        writers.write_batch(batch.groupBy("topic", "partition").agg(F.max("offset").alias("offset")),
                            f"{output}/positions", batch_id)
        earlier = writers.read_changelog(spark, f"{output}/balances", ["name"], before=batch_id)
        if each_update:
            writers.write_batch(transactions.balance_updates(sends, earlier=earlier), f"{output}/updates", batch_id)
        writers.write_batch(transactions.add_to_balances(transactions.balances(sends), earlier),
                            f"{output}/balances", batch_id)

    return _per_batch(checked, save, checkpoint, trigger)


def account_balance_updates_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                                   trigger: Trigger = None, max_files: int | None = None):
    """The new balance of an account after every valid transaction, in ``<output>/updates``."""
    return account_balances_stream(spark, source, output, checkpoint, trigger, max_files, each_update=True)


def burst_alerts_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                        trigger: Trigger = None, max_files: int | None = None,
                        span_seconds: int = 600, limit: int = 3):
    """An alert, in ``<output>/alerts``, for every transaction that is at least the
    account's ``limit``-th within ``span_seconds`` of record time.

    ``recent`` counts it and transactions before it in the log, so later records
    never change an alert.  Sends seen are kept for good; of them, a micro-batch
    reads those of its own accounts and times.
    """
    checked = transactions.checked_records(_stream(spark, source, "txn_log", max_files))
    columns = ["name", "partition", "offset", "timestamp"]

    def save(batch: DataFrame, batch_id: int) -> None:
        new = _new_sends(spark, transactions.sends_once(batch), output, batch_id).filter("_ok").select(*columns)
        rows = new.withColumn("new", F.lit(True))
        seen = writers.read_batches(spark, f"{output}/sends", before=batch_id)
        low, high = new.agg(F.min("timestamp") - F.make_dt_interval(secs=F.lit(span_seconds)), F.max("timestamp")).first()
        if seen is not None and low is not None:
            near = seen.filter(F.col("_ok") & F.col("timestamp").between(F.lit(low), F.lit(high))).select(*columns)
            rows = rows.unionByName(near.join(new.select("name").distinct(), "name", "left_semi").withColumn("new", F.lit(False)))
        recent = windows.trailing_counts(rows, "name", ["partition", "offset"], "timestamp", span_seconds, "new")
        alerts = recent.filter(F.col("recent") >= limit).select(codecs.utf8_encode("name").alias("key"), *columns, "recent")
        writers.write_batch(alerts, f"{output}/alerts", batch_id)

    return _per_batch(checked, save, checkpoint, trigger)


def drop_redeliveries_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                             trigger: Trigger = None, max_files: int | None = None,
                             delay: str = "10 minutes"):
    """First record of each send; state kept until the watermark passes."""
    log = _stream(spark, source, "txn_log", max_files)
    d = (log.withWatermark("timestamp", delay)
         .dropDuplicatesWithinWatermark(["producer_id", "producer_seq"])
         .select("producer_id", "producer_seq", "key", "value", "partition", "offset", "timestamp"))
    return writers.write_records(d, output, checkpoint, trigger)


def _valid_timed_sends(log: DataFrame, delay: str) -> DataFrame:
    """Valid transactions with a payload time, first arrival of each send
    within the event-time watermark.

    Each send is judged by its first arrival, and the validity filter stays
    above the de-duplication: pushed below it, the filter would inline (and
    repeat) the JSON parse of every payload.
    """
    d = transactions.decode_transactions(log)
    ok = (F.col("key").isNotNull() & F.col("value").isNotNull() & F.col("reason").isNull()
          & F.col("time").isNotNull())
    return (d.select("producer_id", "producer_seq", F.col("key_text").alias("name"), "amount", "time",
                     ok.alias("_ok"))
            .withWatermark("time", delay)
            .dropDuplicatesWithinWatermark(["producer_id", "producer_seq"])
            .filter(F.col("_ok")).drop("_ok"))


def transaction_windows_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                               trigger: Trigger = None, max_files: int | None = None,
                               size: str = "10 minutes", slide: str | None = None,
                               delay: str = "10 minutes"):
    """Count and amount per account and event-time window; each window is
    appended once, when the watermark (``delay`` behind the latest payload
    time) passes its end.  Records later than the watermark are dropped."""
    log = _stream(spark, source, "txn_log", max_files)
    sends = _valid_timed_sends(log, delay)
    out = windows.window_aggregate(
        sends, ["name"], "time", size,
        [F.count(F.lit(1)).alias("count"), F.sum("amount").cast("long").alias("amount")], slide=slide)
    return writers.write_records(out, output, checkpoint, trigger)


def account_sessions_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                            trigger: Trigger = None, max_files: int | None = None,
                            gap_seconds: int = 300, delay: str = "10 minutes"):
    """Sessions per account (gap ``gap_seconds``) appended once each, when
    the watermark closes them."""
    log = _stream(spark, source, "txn_log", max_files)
    sends = _valid_timed_sends(log, delay)
    out = windows.session_aggregate(
        sends, ["name"], "time", gap_seconds,
        [F.count(F.lit(1)).alias("count"), F.sum("amount").cast("long").alias("amount")])
    return writers.write_records(out, output, checkpoint, trigger)


# invoices ------------------------------------------------------------------------

def _new_invoices(spark: SparkSession, rows: DataFrame, store: str, batch_id: int) -> DataFrame:
    """The first copy, in log order, of every invoice that no earlier batch had.

    They are stored in ``store``.  Of earlier ones, a batch reads the numbers
    between its own least and greatest.
    """
    firsts = invoices.first_invoices(rows)
    seen = writers.read_batches(spark, store, before=batch_id)
    if seen is not None:
        number = F.col("invoice_number")
        low, high = rows.agg(F.min(number), F.max(number)).first()
        near = seen.filter(number.between(F.lit(low), F.lit(high)) | number.isNull()).select(number.alias("_seen"))
        firsts = firsts.join(near, number.eqNullSafe(F.col("_seen")), "left_anti")
    return spark.read.parquet(writers.write_batch(firsts, store, batch_id))


def _fold_customers(spark: SparkSession, new: DataFrame, logic: state.StateFn, state_schema: str, output_schema: str,
                    store: str, batch_id: int, save: Callable[[DataFrame], object]) -> None:
    """Run ``logic`` over each customer's ``new`` invoices from the state that
    earlier batches left in ``store``, ``save`` its rows and store the new states."""
    earlier = writers.read_changelog(spark, store, ["customer_id"], before=batch_id)
    folded = state.stateful_map(new, ["customer_id"], invoices.LOG_ORDER, logic, state_schema, output_schema,
                                earlier=earlier, keep_states=True).persist()
    try:
        save(folded.filter("row is not null").select("row.*"))
        writers.write_batch(folded.filter("state is not null").select("state.*"), store, batch_id)
    finally:
        folded.unpersist()


_REWARDED = ("invoice_number", "customer_type", "customer_id", "total_amount", *invoices.LOG_ORDER)


def _reward_totals(total: tuple | None, rows: pd.DataFrame) -> tuple[tuple, pd.DataFrame]:
    """Per customer: running point total over rewarded invoices in log order."""
    sums = rows["points"].cumsum() + (total[0] if total else decimal.Decimal(0))
    return (sums.iloc[-1],), rows.assign(total_points=sums)


def loyalty_rewards_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                           trigger: Trigger = None, max_files: int | None = None,
                           customer_type: str = "PRIME"):
    """Notifications with running totals, in ``output``.

    Invoice numbers are remembered across batches, so a redelivery earns
    nothing, and so are the totals of customers.  Both are stored tables below
    the checkpoint; a replayed batch reads them as they stood before it and
    writes the same rows again.
    """
    rows = _stream(spark, source, "pos_invoices", max_files).select(*_REWARDED)

    def save(batch: DataFrame, batch_id: int) -> None:
        firsts = _new_invoices(spark, batch, f"{checkpoint}/tables/invoices", batch_id)
        rewarded = invoices.prime_invoices(firsts, customer_type).withColumn("points", invoices.points())
        _fold_customers(spark, rewarded, _reward_totals, "total decimal(38,4)",
                        "invoice_number long, customer_id string, points decimal(38,4), total_points decimal(38,4)",
                        f"{checkpoint}/tables/customers", batch_id,
                        lambda notes: writers.write_batch(notes, output, batch_id))

    return _per_batch(rows, save, checkpoint, trigger)


def customer_logic_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                          logic: state.StateFn, state_schema: str, output_schema: str,
                          trigger: Trigger = None, max_files: int | None = None, customer_type: str = "PRIME"):
    """Run a caller's logic with its own state per customer over prime invoices.

    ``logic(state, invoices) -> (state, notifications)`` gets a customer's next
    invoices in log order, each invoice number once, and the state it returned
    last (None at first); see :func:`keyedlog.operators.state.stateful_map`.
    ``output_schema`` has ``customer_id``, which also becomes the record ``key``
    of the notifications.  :func:`keyedlog.plans.invoices.vouchers` makes such
    a logic.  States and invoice numbers are kept as in :func:`loyalty_rewards_stream`.
    """
    rows = invoices.prime_invoices(_stream(spark, source, "pos_invoices", max_files).select(*_REWARDED), customer_type)

    def save(batch: DataFrame, batch_id: int) -> None:
        firsts = _new_invoices(spark, batch, f"{checkpoint}/tables/invoices", batch_id)
        _fold_customers(spark, firsts, logic, state_schema, output_schema, f"{checkpoint}/tables/customers", batch_id,
                        lambda notes: writers.write_batch(notes.withColumn("key", F.encode("customer_id", "UTF-8")),
                                                          output, batch_id))

    return _per_batch(rows, save, checkpoint, trigger)


def route_invoices_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                          trigger: Trigger = None, max_files: int | None = None):
    """Valid and invalid invoice outputs, keyed by store id with the whole
    payload; exact copies of a position are dropped across batches."""
    inv = _stream(spark, source, "pos_invoices", max_files)
    records = invoices.route_records(invoices.routed_records(inv.dropDuplicates(list(invoices.POSITION))))

    def save(batch: DataFrame, batch_id: int) -> None:
        for route in ("valid", "invalid"):
            writers.write_batch(batch.filter(F.col("route") == route), f"{output}/{route}", batch_id)

    return _per_batch(records, save, checkpoint, trigger)


# files ---------------------------------------------------------------------------

def ingest_files_stream(spark: SparkSession, root: str, output: str, checkpoint: str,
                        trigger: Trigger = None, max_files: int | None = None):
    """Ingest files as they appear; the file source remembers processed files
    in the checkpoint, and the file sink commits each batch once."""
    lines = files.read_lines(spark, root, streaming=True, max_files_per_trigger=max_files)
    return writers.write_records(files.as_line_records(lines), output, checkpoint, trigger)


def dead_letter_stream(spark: SparkSession, root: str, sink: str, dead_letter: str, checkpoint: str,
                       trigger: Trigger = None, max_bytes: int = file_jobs.MAX_RECORD_BYTES):
    lines = files.as_line_records(files.read_lines(spark, root, streaming=True))
    return writers.write_with_dead_letter(
        lines, sink, dead_letter, [(F.octet_length("value") > F.lit(max_bytes), "too_large")],
        checkpoint, trigger)
