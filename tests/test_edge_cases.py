"""Rows that stored topics do not have: null keys, stray values, broken payloads.

All rows and payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keyedlog.functions import codecs, payloads, text
from keyedlog.operators import scans, windows


def test_blocked_scan_keeps_null_keys(spark):
    df = spark.createDataFrame([(None, 1, 5), (None, 12, 7), ("a", 3, 1)], "k string, seq long, v long")
    aggs = {"total": ("sum", "v")}
    plain = scans.running_aggregate(df, ["k"], ["seq"], aggs)
    blocked = scans.running_aggregate(df, ["k"], ["seq"], aggs, block=scans.seq_block("seq", 10))
    assert sorted(plain.collect(), key=str) == sorted(blocked.collect(), key=str)
    assert blocked.count() == 3
    lag = [scans.previous_values(df, ["k"], ["seq"], ["v"], block=b) for b in (None, scans.seq_block("seq", 10))]
    assert sorted(lag[0].collect(), key=str) == sorted(lag[1].collect(), key=str)


def test_blocked_sessions_keep_null_keys(spark):
    at = lambda s: dt.datetime(2026, 3, 1, 0, 0, s)
    df = spark.createDataFrame([(None, at(0)), (None, at(20)), ("a", at(1))], "k string, ts timestamp")
    count = [F.count(F.lit(1)).alias("n")]
    plain = windows.session_aggregate(df, ["k"], "ts", 30, count)
    blocked = windows.session_aggregate(df, ["k"], "ts", 30, count, block_seconds=10)
    assert sorted(plain.collect(), key=str) == sorted(blocked.collect(), key=str)
    assert blocked.where("k is null").first().n == 2


def test_stray_value_leaves_blocks_narrow(spark):
    df = spark.range(10_000).unionAll(spark.createDataFrame([(10 ** 12,)], "id long"))
    assert scans.block_width(df, "id", 1000) < 2000


def test_long_run_of_inner_separators(spark):
    row = spark.createDataFrame([("a" + " " * 300_000 + "b  ",)], "v string")
    assert row.select(F.size(text.split_keep_leading("v", " "))).first()[0] == 300_001


def test_payload_checks(spark):
    good = b'{"amount": 3000000000, "time": "2026-03-01T00:00:00Z"}'
    cases = [(good, None), (b'{"amount":1} garbage', "malformed"), (b'{"amount":1}{"amount":2}', "malformed"),
             (b'{"amount":1},{"amount":2}', "malformed"), (b'\xff{"amount":1}', "malformed"), (b"", "malformed"),
             (b'{"amount":1,"time":"2026-03-01T00:00:00Z\\n"}', "bad_time"), (b'{"amount":1.0}', "bad_amount")]
    df = spark.createDataFrame([(i, bytearray(v)) for i, (v, _) in enumerate(cases)], "i int, v binary")
    fields = payloads.transaction_fields(F.col("j"))
    rows = (df.withColumn("j", payloads.marked_object("v", payloads.parse_marked("v")))
            .select("i", fields["reason"].alias("reason"), fields["amount"].alias("amount")).orderBy("i").collect())
    assert [r.reason for r in rows] == [reason for _, reason in cases]
    assert rows[0].amount == 3_000_000_000


def test_invalid_keys_stay_different(spark):
    df = spark.createDataFrame([(bytearray(b"\xff"),), (bytearray(b"\xfe"),), (bytearray(b"ok"),)], "k binary")
    assert {r[0] for r in df.select(codecs.utf8_decode("k")).collect()} == {"�FF", "�FE", "ok"}
