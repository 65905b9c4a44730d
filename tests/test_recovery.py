"""Jobs that load, repair, move and complete, against plain Python."""

from __future__ import annotations

import collections
import decimal
import json
import os
import re

import pytest
from pyspark.sql import functions as F

import brute
from keyedlog.plans import colours, invoices, logs, recovery
from keyedlog.sinks import writers
from keyedlog.sources import records as src
from keyedlog.streaming import jobs as streams

POSITION = ("source_topic", "partition", "offset")


def half(log):
    """The records of the first half of the offsets."""
    return log.filter(F.col("offset") <= log.agg(F.percentile("offset", F.lit(0.5))).first()[0])


def test_successive_loads_continue_and_repeat(spark, folder, scratch):
    log = src.read_table(spark, folder, "txn_log")
    store = os.path.join(scratch, "store")
    first = recovery.load_new_records(spark, half(log), store).count()
    # a run that wrote its rows but not its positions is the same run again
    writers.write_batch(log.limit(7), f"{store}/records", 2)
    loaded = recovery.load_new_records(spark, log, store)
    assert loaded.filter("run = 1").count() == first
    assert loaded.count() == loaded.dropDuplicates(["topic", "partition", "offset"]).count() \
        == len(brute.distinct_positions(brute.rows(folder, "txn_log")))
    assert recovery.load_new_records(spark, log, store).filter("run = 3").count() == 0


def test_balances_move_to_a_new_stream(spark, folder, scratch):
    log = src.read_table(spark, folder, "txn_log")
    path = lambda name: os.path.join(scratch, name)

    def process(rows, source, output):
        rows.write.parquet(path(source))
        streams.account_balances_stream(spark, path(source), path(output), path(source + "-ckpt"),
                                        {"availableNow": True}).awaitTermination()

    process(half(log), "a", "first")
    recovery.back_up_balances(spark, path("first"), path("backup"))
    positions = recovery.restore_balances(spark, path("backup"), path("second"), 3)
    process(src.after_saved_progress(log, positions), "b", "second")
    got = writers.read_changelog(spark, path("second/balances"), ["name"])
    assert {r.name: (r["count"], r.balance, r.time and r.time.timestamp()) for r in got.collect()} == \
        {k: (c, b, t and t.timestamp()) for k, (c, b, t) in brute.balances(brute.sends(folder)).items()}


def test_repaired_amounts(spark, folder):
    def repaired(value):
        reason, *_ = brute.parse_txn(value)
        if reason != "bad_amount":
            return None
        payload = json.loads(bytes(value), parse_float=decimal.Decimal)
        amount = payload.get("amount")
        if isinstance(amount, str) and re.fullmatch("-?[0-9]+", amount):
            payload["amount"] = int(amount)
        elif isinstance(amount, decimal.Decimal) and amount == int(amount):
            payload["amount"] = int(amount)
        else:
            return None
        value = json.dumps(payload).encode()
        return None if brute.parse_txn(value)[0] else value

    sends = brute.sends(folder)
    mended = [{**r, "value": repaired(r["value"])} for r in sends if r["key"] and r["value"] and repaired(r["value"])]
    expected = brute.balances([r for r in sends if not (r["key"] and r["value"] and repaired(r["value"]))] + mended)
    times = collections.Counter(bytes(r["key"]).decode() for r in mended)
    totals, left = recovery.replay_quarantined(src.read_table(spark, folder, "txn_log"))
    assert {r.name: (r["count"], r.balance, r.repaired) for r in totals.collect()} == \
        {k: (c, b, times[k]) for k, (c, b, _) in expected.items()}
    bad = [r for r in sends if r["value"] is not None and brute.parse_txn(r["value"])[0]]
    assert mended and left.count() == len(bad) - len(mended)


@pytest.mark.parametrize("rows_per_block", [500_000, 100])
def test_log_moves_to_other_partitions(spark, folder, monkeypatch, rows_per_block):
    monkeypatch.setattr("keyedlog.operators.scans.block_width.__defaults__", (rows_per_block,))
    got = logs.repartition_transaction_log_job(spark, folder, 6).collect()
    assert len(got) == len(brute.distinct_positions(brute.rows(folder, "txn_log")))
    offsets, keys, unkeyed = collections.defaultdict(list), collections.defaultdict(list), collections.Counter()
    for r in sorted(got, key=lambda r: (r.partition, r.offset)):
        offsets[r.topic, r.new_partition].append(r.new_offset)
        if r.key is None:
            unkeyed[r.new_partition] += 1
        else:
            keys[r.topic, bytes(r.key)].append((r.new_partition, r.new_offset))
    assert all(sorted(o) == list(range(len(o))) for o in offsets.values())
    assert all(len({p for p, _ in k}) == 1 and k == sorted(k) for k in keys.values())
    assert max(unkeyed.values()) - min(unkeyed[p] for p in range(6)) <= 1


def test_completed_invoices(spark, folder):
    known, expected = {}, set()
    records = brute.distinct_positions(brute.rows(folder, "pos_invoices"), POSITION)
    for r in sorted(records, key=lambda r: [r[c] for c in invoices.LOG_ORDER]):
        if brute.invoice_route(r) == "invalid":
            found = known.get(r["customer_id"]) if r["delivery_type"] and r["delivery_address"] else None
            expected.add((*(r[c] for c in POSITION), r["invoice_number"], r["store_id"], *(found or (None, None)),
                          "valid" if found else "invalid"))
        number = (r["delivery_address"] or {}).get("contact_number")
        if number:
            known[r["customer_id"]] = (number, r["invoice_number"])
    got = invoices.complete_invalid_invoices_job(spark, folder).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    blocked = invoices.complete_invalid(src.read_table(spark, folder, "pos_invoices"), 3600)
    assert {(*(r[c] for c in POSITION), r.from_invoice) for r in blocked.collect()} == {(*r[:3], r[6]) for r in expected}


def test_colour_switches(spark, folder):
    last, switches, users = {}, collections.Counter(), collections.defaultdict(set)
    for _, user, colour, *_ in brute.line_votes(folder):
        if last.get(user, colour) != colour:
            switches[last[user], colour] += 1
            users[last[user], colour].add(user)
        last[user] = colour
    got = {(r.from_colour, r.to_colour): (r.switches, r.users) for r in colours.colour_switches_job(spark, folder).collect()}
    assert got == {k: (n, len(users[k])) for k, n in switches.items()}
