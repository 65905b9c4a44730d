"""Streaming jobs equal their batch forms, across batches and a restart.

Each stored topic is cut into ordered files that appear in the source folder
in two rounds; the query runs to the end of the available input, stops, and
resumes from its checkpoint for the second round.
"""

from __future__ import annotations

import collections
import datetime as dt
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

import brute
from keyedlog.operators import windows
from keyedlog.plans import colours, files, invoices, transactions, words
from keyedlog.sinks import writers
from keyedlog.sources import records as src
from keyedlog.streaming import jobs as streams

NOW = {"availableNow": True}


def ordered_parts(spark, folder, table, order, n, out):
    df = src.read_table(spark, folder, table)
    (df.repartitionByRange(n, *order).sortWithinPartitions(*order).write.parquet(out))
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-") and f.endswith(".parquet"))
    for i, f in enumerate(parts):
        os.utime(os.path.join(out, f), (1_700_000_000 + i,) * 2)
    return [os.path.join(out, f) for f in parts]


def two_rounds(parts, source, start):
    half = len(parts) // 2
    for chunk in (parts[:half], parts[half:]):
        os.makedirs(source, exist_ok=True)
        for p in chunk:
            shutil.copy2(p, os.path.join(source, os.path.basename(p)))
        q = start()
        q.awaitTermination()
        assert q.exception() is None


def run(spark, folder, scratch, table, order, fn, n=5):
    parts = ordered_parts(spark, folder, table, order, n, os.path.join(scratch, "parts"))
    source, out, ckpt = (os.path.join(scratch, s) for s in ("src", "out", "ckpt"))
    two_rounds(parts, source, lambda: fn(spark, source, out, ckpt, NOW, max_files=1))
    return out


def same(a, b):
    """Equal as multisets of rows (collected; the inputs are small)."""
    return collections.Counter(map(tuple, a.collect())) == collections.Counter(map(tuple, b.collect()))


def test_word_count_stream(spark, sf001, scratch):
    out = run(spark, sf001, scratch, "text_lines", ["seq"], streams.word_count_stream)
    got = writers.read_changelog(spark, out, ["word"]).select("word", "count")
    assert same(got, words.word_count_job(spark, sf001))
    assert writers.read_batches(spark, out).select("batch_id").distinct().count() > 2


def test_colour_streams(spark, folder, scratch):
    out = run(spark, folder, os.path.join(scratch, "l"), "vote_lines", ["seq"],
              streams.favourite_colour_lines_stream)
    got = writers.read_changelog(spark, out, ["colour"]).select("colour", "count")
    assert same(got, colours.favourite_colour_lines_job(spark, folder))
    out = run(spark, folder, os.path.join(scratch, "k"), "keyed_votes", ["seq"],
              streams.favourite_colour_keyed_stream)
    got = writers.read_changelog(spark, out, ["colour"]).select("colour", "count")
    assert same(got, colours.favourite_colour_keyed_job(spark, folder))


def test_balance_stream(spark, folder, scratch):
    out = run(spark, folder, scratch, "txn_log", ["partition", "offset"], streams.account_balances_stream)
    got = writers.read_changelog(spark, f"{out}/balances", ["name"]).select("name", "count", "balance", "time")
    assert same(got, transactions.account_balances_job(spark, folder))
    bad = writers.read_batches(spark, f"{out}/quarantine").drop("batch_id")
    assert same(bad.distinct(), transactions.transaction_quarantine_job(spark, folder))


def test_balance_updates_stream(spark, folder, scratch):
    out = run(spark, folder, scratch, "txn_log", ["partition", "offset"], streams.account_balance_updates_stream)
    got = writers.read_batches(spark, f"{out}/updates").drop("batch_id")
    assert same(got, transactions.account_balance_updates_job(spark, folder))


def test_colour_changelog_stream(spark, folder, scratch):
    out = run(spark, folder, scratch, "vote_lines", ["seq"], streams.favourite_colour_lines_changelog_stream)
    got = writers.read_batches(spark, f"{out}/updates").select("seq", "step", "colour", "count")
    assert same(got, colours.favourite_colour_lines_changelog_job(spark, folder))


def test_voucher_stream(spark, folder, scratch):
    def start(spark, source, out, ckpt, trigger, max_files):
        return streams.customer_logic_stream(spark, source, out, ckpt, invoices.vouchers(), invoices.VOUCHER_STATE,
                                             invoices.VOUCHERS, trigger, max_files)

    out = run(spark, folder, scratch, "pos_invoices", list(invoices.LOG_ORDER), start)
    rows = src.read_table(spark, folder, "pos_invoices").filter("customer_type = 'PRIME'").collect()
    expected, seen, balances = set(), set(), {}
    for r in sorted(rows, key=lambda r: [r[c] for c in invoices.LOG_ORDER]):
        if r.invoice_number not in seen:
            seen.add(r.invoice_number)
            points = r.total_amount * 2 / 100
            total = balances.get(r.customer_id, 0) + points
            balances[r.customer_id] = 0 if total >= 50 else total
            expected.add((r.invoice_number, r.customer_id, points, total >= 50, balances[r.customer_id]))
    got = spark.read.parquet(out)
    assert {tuple(r)[:5] for r in got.collect()} == expected and got.count() == len(expected)
    assert got.filter("decode(key, 'UTF-8') = customer_id").count() == len(expected)


def voucher_stream(spark, source, out, ckpt, trigger, max_files):
    return streams.customer_logic_stream(spark, source, out, ckpt, invoices.vouchers(), invoices.VOUCHER_STATE,
                                         invoices.VOUCHERS, trigger, max_files)


def made_table(spark, folder, table):
    """Made-up votes of 40 users, or invoices of 11 customers whose last 30 are redeliveries."""
    n, colour = F.col("id") % 270, F.element_at(F.array(*map(F.lit, ("red", "Green", "blue", "grey"))), (F.col("id") % 4 + 1).cast("int"))
    user, at = F.concat(F.lit("user"), F.col("id") * F.col("id") % 40), F.timestamp_seconds(F.col("id") + 1_772_366_400)
    made = {
        "keyed_votes": {"seq": F.col("id"), "ts": at, "key": user, "value": colour},
        "vote_lines": {"seq": F.col("id"), "ts": at, "value": F.concat(user, F.lit(","), colour)},
        "pos_invoices": {"invoice_number": n, "customer_type": F.when(n % 3 > 0, "PRIME").otherwise("NONE"),
                         "customer_id": F.concat(F.lit("C"), n % 11), "total_amount": n * 10, "timestamp": at,
                         "source_topic": F.lit("pos"), "partition": F.lit(0), "offset": F.col("id")},
    }[table]
    columns = [made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in src.SCHEMAS[table]]
    spark.range(300).select(*columns).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("table, order, start", [
    ("pos_invoices", invoices.LOG_ORDER, streams.loyalty_rewards_stream),
    ("pos_invoices", invoices.LOG_ORDER, voucher_stream),
    ("keyed_votes", ["seq"], streams.favourite_colour_keyed_stream),
    ("vote_lines", ["seq"], streams.favourite_colour_lines_stream),
])
def test_keys_are_handled_together_and_replays_leave_no_trace(spark, scratch, monkeypatch, table, order, start):
    """No stream asks a state store key by key, and a batch that failed after
    its writes is replayed with the same result."""
    def outcome(name, fail):
        source, out, ckpt = (os.path.join(scratch, name, s) for s in ("src", "out", "ckpt"))
        shutil.copytree(parts, source)
        write, done = writers.write_batch, []

        def write_then_fail(rows, path, batch_id, *args):
            written = write(rows, path, batch_id, *args)
            done.append(path)
            if batch_id == 1 and done.count(path) == 2 and len(set(done)) == len(done) / 2:
                raise RuntimeError("made up: a failure after all writes of the batch")
            return written

        if fail:
            with monkeypatch.context() as patched:
                patched.setattr(writers, "write_batch", write_then_fail)
                with pytest.raises(Exception, match="made up"):
                    start(spark, source, out, ckpt, NOW, max_files=1).awaitTermination()
        q = start(spark, source, out, ckpt, NOW, max_files=1)
        q.awaitTermination()
        assert q.recentProgress and not any(p["stateOperators"] for p in q.recentProgress)
        return writers.read_batches(spark, out)

    parts = os.path.join(scratch, "parts")
    ordered_parts(spark, made_table(spark, os.path.join(scratch, "made"), table), table, list(order), 3, parts)
    smooth = outcome("smooth", False)
    assert smooth.count() and same(outcome("failed", True), smooth)


def test_a_late_vote_moves_nobody_but_names_its_colour(spark, scratch):
    source, out, ckpt = (os.path.join(scratch, s) for s in ("src", "out", "ckpt"))
    at = dt.datetime(2026, 3, 1)
    for votes in ([(5, at, "ann", "green"), (6, at, "bob", "green")], [(3, at, "ann", "red"), (7, at, "bob", "blue")]):
        spark.createDataFrame(votes, src.SCHEMAS["keyed_votes"]).write.mode("append").parquet(source)
        streams.favourite_colour_keyed_stream(spark, source, out, ckpt, NOW).awaitTermination()
    got = writers.read_changelog(spark, out, ["colour"]).select("colour", "count")
    assert {tuple(r) for r in got.collect()} == {("green", 1), ("red", 0), ("blue", 1)}


def test_votes_are_merged_with_stored_users_in_one_shuffle_of_each(spark, scratch):
    """The table of users is neither broadcast, small as it is here, nor shuffled twice."""
    made = "seq long, user string, colour string"
    earlier = streams.user_moves(spark.createDataFrame([(1, "ann", "red"), (5, "bob", "red")], made), None)
    writers.write_batch(earlier, scratch, 0)
    votes = spark.createDataFrame([(4, "bob", "blue"), (6, "ann", "red"), (7, "ann", "blue"), (8, "eve", "green")], made)
    moves = streams.user_moves(votes, writers.read_changelog(spark, scratch, ["user"]))
    plan = moves._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and plan.count("Exchange hashpartitioning") == 2
    assert {tuple(r) for r in moves.collect()} == {("ann", "blue", 7, "red"), ("eve", "green", 8, None)}


def test_redelivery_stream(spark, sf001, scratch):
    out = run(spark, sf001, scratch, "txn_log", ["timestamp"], streams.drop_redeliveries_stream)
    got = spark.read.parquet(out).select("producer_id", "producer_seq", "key", "value")
    exp = transactions.drop_transaction_redeliveries_job(spark, sf001).select(
        "producer_id", "producer_seq", "key", "value")
    assert same(got, exp)


def test_invoice_streams(spark, folder, scratch):
    order = ["timestamp", "source_topic", "partition", "offset"]
    out = run(spark, folder, os.path.join(scratch, "r"), "pos_invoices", order, streams.loyalty_rewards_stream)
    got = spark.read.parquet(out).select("invoice_number", "customer_id", "points", "total_points")
    assert same(got, invoices.loyalty_rewards_job(spark, folder))
    out = run(spark, folder, os.path.join(scratch, "v"), "pos_invoices", order, streams.route_invoices_stream)
    both = writers.read_batches(spark, f"{out}/valid").unionByName(writers.read_batches(spark, f"{out}/invalid"))
    got = invoices.read_routes(both)
    assert same(got, invoices.route_invoices_job(spark, folder))


def test_replayed_batch_is_written_once(spark, sf001, scratch):
    """Writing the same batch id twice leaves one copy of its rows."""
    counts = words.word_count_job(spark, sf001)
    out = os.path.join(scratch, "log")
    writers.write_batch(counts, out, 0)
    writers.write_batch(counts, out, 0)
    assert writers.read_changelog(spark, out, ["word"]).count() == counts.count()


def test_ingest_stream_reads_each_file_once(spark, scratch):
    contents = {f"d{i % 3}/f{i}.txt": f"line {i}\r\nsecond\n" * (i + 1) for i in range(8)}
    contents["d0/same.txt"] = contents["d1/f1.txt"]
    names = sorted(contents)
    source, out, ckpt = (os.path.join(scratch, s) for s in ("src", "out", "ckpt"))
    for round_ in (names[:4], names[4:]):
        for n in round_:
            p = os.path.join(source, n)
            os.makedirs(os.path.dirname(p), exist_ok=True)
            with open(p, "w", newline="") as fh:
                fh.write(contents[n])
        q = streams.ingest_files_stream(spark, source, out, ckpt, NOW, max_files=2)
        q.awaitTermination()
    got = spark.read.parquet(out)
    batch = files.ingest(spark, source)
    assert same(got.select("file_path", "key", "value"), batch)
    assert got.filter(F.col("key").isNotNull()).count() == 0


def test_dead_letter_stream(spark, scratch):
    source = os.path.join(scratch, "src")
    os.makedirs(source)
    lines = {"a.txt": "short\n" + "x" * 50 + "\nok", "b.txt": "é" * 30}
    for n, text in lines.items():
        with open(os.path.join(source, n), "w", newline="") as fh:
            fh.write(text)
    sink, dead = os.path.join(scratch, "sink"), os.path.join(scratch, "dead")
    q = streams.dead_letter_stream(spark, source, sink, dead, os.path.join(scratch, "ck"), NOW, max_bytes=40)
    q.awaitTermination()
    ok = sorted(r.value for r in writers.read_batches(spark, sink).collect())
    bad = sorted((r.value, r.reason) for r in writers.read_batches(spark, dead).collect())
    assert ok == ["ok", "short"]
    assert bad == [("x" * 50, "too_large"), ("é" * 30, "too_large")]


def test_snapshot_keeps_the_current_table(spark, sf001, scratch):
    out = run(spark, sf001, scratch, "text_lines", ["seq"], streams.word_count_stream)
    before = writers.read_changelog(spark, out, ["word"]).select("word", "count")
    upto = writers.snapshot_changelog(spark, out, ["word"])
    assert upto is not None
    after = writers.read_changelog(spark, out, ["word"]).select("word", "count")
    assert same(before, after)
    assert same(after, words.word_count_job(spark, sf001))


def test_batch_replayed_after_a_failure_changes_nothing(spark, sf001, scratch):
    """A micro-batch fails after writing its output; the restarted query
    replays it from the checkpoint and the stored counts stay exact."""
    parts = ordered_parts(spark, sf001, "text_lines", ["seq"], 4, os.path.join(scratch, "parts"))
    source, out, ckpt = (os.path.join(scratch, s) for s in ("src", "out", "ckpt"))
    marker = os.path.join(scratch, "failed-once")
    os.makedirs(source)
    for p in parts:
        shutil.copy2(p, os.path.join(source, os.path.basename(p)))

    def save(batch, batch_id, out=out, marker=marker):
        writers.write_batch(batch, out, batch_id)
        if batch_id == 1 and not os.path.exists(marker):
            open(marker, "w").close()
            raise RuntimeError("injected failure after the write")

    def start():
        lines = spark.readStream.schema(src.TEXT_LINES).option("maxFilesPerTrigger", 1).parquet(source)
        return (words.word_count(lines).writeStream.outputMode("update")
                .option("checkpointLocation", ckpt).foreachBatch(save).trigger(availableNow=True).start())

    q = start()
    try:
        q.awaitTermination()
    except Exception:
        pass
    assert os.path.exists(marker)
    q = start()
    q.awaitTermination()
    got = writers.read_changelog(spark, out, ["word"]).select("word", "count")
    assert same(got, words.word_count_job(spark, sf001))


def _txn_files(spark, folder, batches):
    """Write each batch of (offset, minute) transactions as one file, in order.

    The account names and amounts are made up for the test.
    """
    t0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    os.makedirs(folder)
    for i, batch in enumerate(batches):
        rows = []
        for off, minute in batch:
            at = t0 + dt.timedelta(minutes=minute)
            value = f'{{"name":"acct","amount":{off},"time":"{at.strftime("%Y-%m-%dT%H:%M:%SZ")}"}}'
            rows.append(("t", 0, off, at, 0, b"acct", value.encode(), 1, off))
        part = os.path.join(folder, f"_p{i}")
        spark.createDataFrame(rows, src.TXN_LOG).coalesce(1).write.parquet(part)
        f = [x for x in os.listdir(part) if x.endswith(".parquet")][0]
        shutil.copyfile(os.path.join(part, f), os.path.join(folder, f"b{i}.parquet"))
        os.utime(os.path.join(folder, f"b{i}.parquet"), (1_700_000_000 + i,) * 2)
    return t0


def test_window_and_session_streams(spark, scratch):
    # offset 1 is retried in the second batch; offset 4 (minute 2) is too late
    batches = [[(0, 0), (1, 5)], [(1, 5), (2, 30)], [(3, 31)], [(4, 2), (5, 59)]]
    source = os.path.join(scratch, "src")
    t0 = _txn_files(spark, source, batches)
    q = streams.transaction_windows_stream(spark, source, os.path.join(scratch, "w"),
                                           os.path.join(scratch, "wck"), NOW, max_files=1)
    q.awaitTermination()
    got = sorted((int((r.window_start.timestamp() - t0.timestamp()) // 60), r["count"], r.amount)
                 for r in spark.read.parquet(os.path.join(scratch, "w")).collect())
    assert got == [(0, 2, 1), (30, 2, 5)]
    q = streams.account_sessions_stream(spark, source, os.path.join(scratch, "s"),
                                        os.path.join(scratch, "sck"), NOW, max_files=1)
    q.awaitTermination()
    got = sorted((int((r.session_start.timestamp() - t0.timestamp()) // 60),
                  int((r.session_end.timestamp() - t0.timestamp()) // 60), r["count"])
                 for r in spark.read.parquet(os.path.join(scratch, "s")).collect())
    assert got == [(0, 10, 2), (30, 36, 2)]


def bursts(sends, span, limit):
    """``(name, partition, offset, recent)`` of every send that raises an alert."""
    times, found = collections.defaultdict(list), set()
    for name, partition, offset, at in sorted(sends, key=lambda s: s[1:3]):
        times[name].append(at)
        recent = sum(at - span < t <= at for t in times[name])
        if recent >= limit:
            found.add((name, partition, offset, recent))
    return found


def test_burst_alerts(spark, folder, scratch):
    source, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    parts = ordered_parts(spark, folder, "txn_log", ["partition", "offset"], 6, os.path.join(scratch, "parts"))
    two_rounds(parts, source, lambda: streams.burst_alerts_stream(spark, source, out, ckpt, NOW, max_files=2, limit=2))
    valid = [(bytes(r["key"]).decode(), r["partition"], r["offset"], r["timestamp"]) for r in brute.sends(folder)
             if r["key"] is not None and r["value"] is not None and not brute.parse_txn(r["value"])[0]]
    got = writers.read_batches(spark, f"{out}/alerts").select("name", "partition", "offset", "recent").collect()
    expected = bursts(valid, dt.timedelta(minutes=10), 2)
    assert expected and {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_trailing_counts_over_unordered_times(spark):
    draw = random.Random(5)
    rows = [(draw.choice("aab"), 0, n, draw.randrange(0, 400)) for n in range(600)]
    df = spark.createDataFrame(rows, "name string, partition int, offset long, s long").withColumns(
        {"at": F.timestamp_seconds("s"), "new": F.col("offset") >= 300})
    got = windows.trailing_counts(df, "name", ["partition", "offset"], "at", 10, "new", chunk_seconds=25)
    assert {(r.name, r.partition, r.offset, r.recent) for r in got.collect()} == \
        {r for r in bursts(rows, 10, 1) if r[2] >= 300}
