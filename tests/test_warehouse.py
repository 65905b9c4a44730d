"""Tables that loads extend, reader backlog and Avro payloads, against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import io
import json
import os

import pytest
from pyspark.sql import functions as F

import brute
from keyedlog.functions import codecs
from keyedlog.plans import logs, warehouse
from keyedlog.session import scratch_path
from keyedlog.sources import records as src


def periods(votes):
    """``(user, colour, from_seq, to_seq, votes)`` of every run."""
    runs = collections.defaultdict(list)
    for seq, user, colour, *_ in votes:
        if runs[user] and runs[user][-1][1] == colour:
            runs[user][-1][4] += 1
        else:
            if runs[user]:
                runs[user][-1][3] = seq
            runs[user].append([user, colour, seq, None, 1])
    return sorted(tuple(r) for user in runs.values() for r in user)


@pytest.mark.parametrize("width", [None, 50])
def test_colour_history_grows_by_batches(spark, folder, scratch, width):
    lines = src.read_table(spark, folder, "vote_lines")
    a, b = lines.agg(F.percentile("seq", F.array(F.lit(0.3), F.lit(0.7)))).first()[0]
    batches = [lines.filter(F.col("seq") <= a), lines.filter((F.col("seq") > a) & (F.col("seq") <= b)), lines]
    for batch in [*batches, lines]:  # the last one has been merged before
        warehouse.extend_colour_history(spark, batch, scratch, width)
    got = warehouse.colour_history(spark, scratch).select("user", "colour", "from_seq", "to_seq", "votes")
    assert sorted(tuple(r) for r in got.collect()) == periods(brute.line_votes(folder))


def test_invoices_load_once_into_their_days(spark, folder, scratch):
    inv = src.read_table(spark, folder, "pos_invoices")
    cut = inv.agg(F.percentile(F.unix_micros("timestamp"), F.lit(0.5))).first()[0]
    early = F.unix_micros("timestamp") < cut
    for load in (inv.filter(early), inv.filter(~early), inv):
        warehouse.load_invoices(spark, load, scratch)
    expected = [(r["created_time"].astimezone(dt.timezone.utc).date(), r["invoice_number"], n, r["store_id"], r["customer_id"],
                 *((item or {}).get(f) for f in warehouse.ITEM_FIELDS))
                for r in brute.first_invoices(folder) for n, item in enumerate(r["line_items"] or [])]
    got = [tuple(r) for r in warehouse.loaded_items(spark, scratch).collect()]
    assert collections.Counter(got) == collections.Counter(expected)
    one_day = spark.read.parquet(f"{scratch}/invoices").filter(F.col("day") == str(expected[0][0]))
    assert "PartitionFilters: [isnotnull(day" in one_day._jdf.queryExecution().toString()


def test_null_line_items_keep_their_position(spark):
    rows = spark.sql("""select date'2026-03-01' day, 1L invoice_number, 's' store_id, 'c' customer_id,
        array(null, named_struct('item_code', 'x', 'item_price', 1, 'item_qty', 1, 'total_value', 1)) line_items""")
    assert [(r.line, r.item_code) for r in warehouse.item_rows(rows).orderBy("line").collect()] == [(0, None), (1, "x")]


@pytest.mark.parametrize("capacity", [None, 0, 3])
def test_reader_backlog(spark, folder, capacity):
    seen = {(r["topic"], r["partition"], r["offset"]): r["timestamp"] for r in brute.rows(folder, "txn_log")}
    seen |= {(r["source_topic"], r["partition"], r["offset"]): r["timestamp"] for r in brute.rows(folder, "pos_invoices")}
    arrived = collections.defaultdict(collections.Counter)
    for (topic, partition, _), at in seen.items():
        arrived[topic, partition][int(at.timestamp()) // 3600] += 1
    expected = set()
    for place, hours in arrived.items():
        span = range(min(hours), max(hours) + 1)
        most = -(-sum(hours.values()) // len(span)) if capacity is None else capacity
        behind = 0
        for hour in span:
            handled = min(most, behind + hours[hour])
            behind += hours[hour] - handled
            expected.add((*place, hour * 3600, hours[hour], handled, behind))
    got = logs.reader_backlog_job(spark, folder, capacity).withColumn("hour_start", F.unix_seconds("hour_start")).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def avro_long(stream):
    number = shift = 0
    while True:
        byte = stream.read(1)[0]
        number |= (byte & 127) << shift
        shift += 7
        if byte < 128:
            return (number >> 1) ^ -(number & 1)


def test_avro_numbers(spark):
    numbers = [0, -1, 1, 63, 64, -64, -65, 8191, 8192, 2**31, -2**40, 2**63 - 1, -2**63]
    rows = spark.createDataFrame([(n,) for n in numbers], "n long").select("n", codecs.avro_long("n").alias("b")).collect()
    for r in rows:
        stream = io.BytesIO(bytes(r.b))
        assert avro_long(stream) == r.n and not stream.read()
    assert bytes(rows[1].b) == b"\x01" and bytes(rows[4].b) == b"\x80\x01"


def test_avro_log_reads_back(spark, folder, scratch):
    output, rejected = os.path.join(scratch, "avro"), scratch_path(spark, "rejected")
    got = {(r.partition, r.offset): r for r in
           logs.convert_transactions_avro_job(spark, folder, output, rejected).collect()}
    records, bad = brute.distinct_positions(brute.rows(folder, "txn_log")), 0
    for r in records:
        reason, name, amount, time = (None,) * 4 if r["value"] is None else brute.parse_txn(r["value"])
        if reason:
            bad += 1
            continue
        record = got.pop((r["partition"], r["offset"]))
        assert record.key == r["key"]
        if r["value"] is None:
            assert record.value is None
            continue
        stream = io.BytesIO(bytes(record.value))
        assert (stream.read(avro_long(stream)).decode() if avro_long(stream) else None) == name
        assert avro_long(stream) == amount
        micros = avro_long(stream) if avro_long(stream) else None
        assert micros == (time and (time - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1))
        assert not stream.read()
    assert not got and spark.read.parquet(rejected).count() == bad
    assert json.loads(spark.read.text(f"{output}/schema").first()[0]) == logs.TRANSACTION_AVRO
