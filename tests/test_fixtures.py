"""Small hand-made cases with known answers, covering the edge rules."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
import shutil

from pyspark.sql import functions as F

from keyedlog.operators import records as rec
from keyedlog.operators import tables, windows
from keyedlog.plans import colours, invoices, transactions, words
from keyedlog.sources import files as file_src
from keyedlog.sources import records as src

UTC = dt.timezone.utc


# Names, words and votes below are made up for the tests.


def _lines(spark, rows):
    return spark.createDataFrame(
        [(s, dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(seconds=s), v) for s, v in rows],
        src.TEXT_LINES)


def test_word_count_small(spark):
    df = _lines(spark, [(0, "log Log Tables"), (1, "a  b "), (2, ""), (3, "  "), (4, "A, b"),
                        (5, None)])
    got = {r.word: r["count"] for r in words.word_count(df).collect()}
    assert got == {"log": 2, "tables": 1, "a": 1, "a,": 1, "b": 2, "": 2}


def test_word_positions_and_unicode_case(spark):
    df = _lines(spark, [(0, " İ ΟΔΟΣ\tx"), (1, "ΣΑΣ ")])
    got = [(r.seq, r.pos, r.word) for r in words.tokenize_lines(df).orderBy("seq", "pos").collect()]
    assert got == [(0, 0, ""), (0, 1, "i̇"), (0, 2, "οδος\tx"), (1, 0, "σας")]


VOTE_LINES = [(0, "Nadia,Blue"), (1, "Otto,GREEN"), (2, "nadia,red"), (3, "Pia,red,extra"),
              (4, "Otto,purple"), (5, "Pia,red"), (6, "Quinn, red"), (7, "no comma"), (8, "Guest,")]


def test_favourite_colour_lines_small(spark):
    kept = colours.line_votes(_lines(spark, VOTE_LINES))
    counts = {r.colour: r["count"] for r in colours.colour_counts(kept).collect()}
    assert counts == {"blue": 0, "green": 1, "red": 2}
    log = [(r.colour, r["count"]) for r in colours.colour_changelog(kept).orderBy("seq", "step").collect()]
    assert log == [("blue", 1), ("green", 1), ("blue", 0), ("red", 1), ("red", 2), ("red", 1), ("red", 2)]


def _keyed(spark, rows):
    return spark.createDataFrame(
        [(s, dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(seconds=s), k, v) for s, k, v in rows],
        src.KEYED_RECORDS)


def test_favourite_colour_keyed_small(spark):
    df = _keyed(spark, [(0, "Nadia", "Black"), (1, "nadia", "YELLOW"), (2, None, "red"),
                        (3, "Nadia", "blue"), (4, "Quinn", "white")])
    got = {r.colour: r["count"] for r in colours.colour_counts(colours.keyed_votes(df)).collect()}
    assert got == {"black": 0, "blue": 1, "yellow": 1}


def test_table_with_deletes(spark):
    df = _keyed(spark, [(0, "a", "red"), (1, "b", "red"), (2, "a", None), (3, "c", None),
                        (4, "b", None), (5, "b", "blue")])
    table = {r.key: r.value for r in tables.latest_by_key(df, "key", ["seq"]).collect()}
    assert table == {"b": "blue"}
    counts = {r.value: r["count"] for r in tables.regroup_count(df, "key", "value", ["seq"]).collect()}
    assert counts == {"red": 0, "blue": 1}
    log = [(r.key, r.seq, r.old_value, r.new_value)
           for r in tables.table_changelog(df, "key", ["seq"]).orderBy("seq").collect()]
    assert log == [("a", 0, None, "red"), ("b", 1, None, "red"), ("a", 2, "red", None),
                   ("c", 3, None, None), ("b", 4, "red", None), ("b", 5, None, "blue")]


def txn_frame(spark, rows):
    """Transaction records from (offset, key, value) with one send each."""
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    data = [("bank-transactions", 0, o, base + dt.timedelta(seconds=o), 0,
             None if k is None else k.encode(), None if v is None else v.encode(), 1, o)
            for o, k, v in rows]
    return spark.createDataFrame(data, src.TXN_LOG)


def test_transactions_small(spark):
    log = txn_frame(spark, [
        (0, "Nadia", '{"name":"Nadia","amount":10,"time":"2024-01-01T00:00:02Z"}'),
        (1, "Quinn", '{"name":"Quinn","amount":0,"time":"2024-01-01T00:00:03Z"}'),
        (2, "Nadia", '{"name":"Nadia","amount":99,"time":"2024-01-01T00:00:01.123456Z"}'),
        (3, "Guest", "{broken"),
        (4, "Guest", None)])
    got = sorted((r.name, r["count"], r.balance, r.time.replace(tzinfo=None) if r.time else None)
                 for r in transactions.balances(transactions.valid_sends(log)).collect())
    # the session runs in UTC, so collected times are naive UTC
    assert got == [("Nadia", 2, 109, dt.datetime(2024, 1, 1, 0, 0, 2)),
                   ("Quinn", 1, 0, dt.datetime(2024, 1, 1, 0, 0, 3))]
    q = [(r.offset, r.reason) for r in transactions.quarantine(log).collect()]
    assert q == [(3, "malformed")]


def test_payload_reasons(spark):
    values = {
        0: '{"amount":12,"time":"2026-03-01T00:00:00Z"}',
        1: '{"amount":12.0}',
        2: '{"amount":"12"}',
        3: '{"amount":null}',
        4: '{"name":"x"}',
        5: '[1,2]',
        6: '',
        7: '{"amount":1,"time":"yesterday"}',
        8: '{"amount":1,"time":5}',
        9: '{"amount":1,"time":null,"extra":true}',
        10: '{\n  "time": "2026-03-01T00:00:00.5Z",\n  "amount": 7\n}',
        11: '{"amount":3,"time":"2026-03-01T00:00:00+01:00"}',
    }
    log = txn_frame(spark, [(o, "k", v) for o, v in values.items()])
    got = {r.offset: (r.reason, r.amount, r.time) for r in transactions.decode_transactions(log).collect()}
    assert got[0][0] is None and got[0][1] == 12
    assert [got[i][0] for i in (1, 2, 3, 4)] == ["bad_amount"] * 4
    assert [got[i][0] for i in (5, 6)] == ["malformed", "malformed"]
    assert [got[i][0] for i in (7, 8)] == ["bad_time", "bad_time"]
    assert got[9] == (None, 1, None)
    assert got[10][0] is None and got[10][1] == 7
    assert got[11][0] is None and got[11][2] == dt.datetime(2026, 2, 28, 23, 0)


def _invoices(spark, rows):
    data = []
    base = dt.datetime(2026, 3, 1, tzinfo=UTC)
    for n, store, cust, ctype, dtype, addr, total in rows:
        address = None if addr is None else (None, None, None, addr)
        data.append((n, base, store, "P1", ctype, cust, dtype, address, decimal.Decimal(total), "CASH", [],
                     "pos-invoices-east", 0, n, base + dt.timedelta(seconds=n)))
    return spark.createDataFrame(data, src.INVOICES)


def test_invoices_small(spark):
    df = _invoices(spark, [
        (1, "S1", "C1", "PRIME", "HOME-DELIVERY", "555", "100.00"),
        (2, "S2", "C1", "PRIME", "HOME-DELIVERY", "", "50.00"),
        (3, "S1", "C2", "NONPRIME", "TAKEAWAY", None, "70.00"),
        (4, "S1", "C3", "prime", "TAKEAWAY", "", "10.00"),
        (5, "S2", "C2", "NONPRIME", "HOME-DELIVERY", None, "20.00"),
        (6, "S2", "C4", "PRIME", None, "1", "30.00"),
        (7, "S2", "C4", "PRIME", "home-delivery", None, "0.01")])
    routes = {r.invoice_number: r.route for r in invoices.routed(df).collect()}
    assert sorted(k for k, v in routes.items() if v == "valid") == [1, 3, 4, 7]
    assert sorted(k for k, v in routes.items() if v == "invalid") == [2, 5, 6]
    notes = [(r.invoice_number, r.customer_id, r.points, r.total_points)
             for r in invoices.loyalty_notifications(invoices.reward_points(df))
             .orderBy("invoice_number").collect()]
    D = decimal.Decimal
    assert notes == [(1, "C1", D("2.0000"), D("2.0000")), (2, "C1", D("1.0000"), D("3.0000")),
                     (6, "C4", D("0.6000"), D("0.6000")), (7, "C4", D("0.0002"), D("0.6002"))]


def test_file_lines_small(spark, scratch):
    contents = {"a.txt": "one\r\n\ntwo", "b.txt": "one\n", "c.txt": "",
                "d/e.txt": "﻿bom kept\xa0here\r", "f.txt": "\n\n", "g.txt": "x\ry\r\n\r\nz"}
    for name, text in contents.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(text.encode("utf-8"))
    got = sorted((r.file_path, r.value) for r in file_src.read_lines(spark, scratch).collect())
    assert got == sorted([("/a.txt", "one"), ("/a.txt", ""), ("/a.txt", "two"), ("/b.txt", "one"),
                          ("/d/e.txt", "﻿bom kept\xa0here"), ("/f.txt", ""), ("/f.txt", ""),
                          ("/g.txt", "x"), ("/g.txt", "y"), ("/g.txt", ""), ("/g.txt", "z")])


def test_redelivery_windows_and_sessions_on_a_stream(spark, scratch):
    """Micro-batches with a retry and a late record, 10-minute watermark."""
    t0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=UTC)
    batches = [[("a", 0, 0), ("a", 1, 5)], [("a", 1, 5), ("a", 2, 30)], [("a", 3, 31)],
               [("a", 4, 2), ("a", 5, 59)]]
    src_dir = os.path.join(scratch, "src")
    schema = "key string, seq long, ts timestamp"
    for i, b in enumerate(batches):
        part = os.path.join(scratch, f"part{i}")
        spark.createDataFrame([(k, s, t0 + dt.timedelta(minutes=m)) for k, s, m in b], schema) \
            .coalesce(1).write.parquet(part)
        os.makedirs(src_dir, exist_ok=True)
        f = [x for x in os.listdir(part) if x.endswith(".parquet")][0]
        shutil.copyfile(os.path.join(part, f), os.path.join(src_dir, f"b{i}.parquet"))
        os.utime(os.path.join(src_dir, f"b{i}.parquet"), (1_700_000_000 + i,) * 2)

    def run(df, name, mode="append"):
        out = os.path.join(scratch, name)
        q = (df.writeStream.outputMode(mode).format("parquet")
             .option("checkpointLocation", os.path.join(scratch, name + "-ckpt"))
             .trigger(availableNow=True).start(out))
        q.awaitTermination()
        return spark.read.parquet(out)

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src_dir)

    dedup = run(rec.drop_redeliveries(stream(), ["seq"], watermark="10 minutes", event_time="ts"), "dedup")
    assert sorted(r.seq for r in dedup.collect()) == [0, 1, 2, 3, 5]
    tumbling = run(windows.window_aggregate(stream(), ["key"], "ts", "10 minutes",
                                            [F.count(F.lit(1)).alias("n")], watermark="10 minutes"), "tumble")
    got = sorted((int((r.window_start.replace(tzinfo=UTC) - t0).total_seconds() // 60),
                  int((r.window_end.replace(tzinfo=UTC) - t0).total_seconds() // 60), r.n)
                 for r in tumbling.collect())
    assert got == [(0, 10, 3), (30, 40, 2)]
    sessions = run(windows.session_aggregate(stream(), ["key"], "ts", 300,
                                             [F.count(F.lit(1)).alias("n")], watermark="10 minutes"), "sess")
    got = sorted((int((r.session_start.replace(tzinfo=UTC) - t0).total_seconds() // 60),
                  int((r.session_end.replace(tzinfo=UTC) - t0).total_seconds() // 60), r.n)
                 for r in sessions.collect())
    assert got == [(0, 10, 3), (30, 36, 2)]


def test_codecs_round_trip(spark):
    from keyedlog.functions import codecs
    vals = [0, 1, -1, 2 ** 63 - 1, -(2 ** 63), 6134, None]
    df = spark.createDataFrame([(v,) for v in vals], "x long")
    out = df.select("x", codecs.long_to_bytes("x").alias("b")).select(
        "x", "b", codecs.bytes_to_long("b").alias("y")).collect()
    for r in out:
        assert r.y == r.x
        if r.x is not None:
            assert bytes(r.b) == r.x.to_bytes(8, "big", signed=True)
    ints = spark.createDataFrame([(v,) for v in [0, -1, 2 ** 31 - 1, -(2 ** 31), 7]], "x int")
    back = ints.select("x", codecs.bytes_to_int(codecs.int_to_bytes("x")).alias("y")).collect()
    assert all(r.x == r.y for r in back)
    dbl = spark.createDataFrame([(v,) for v in [0.5, -2.25, 1e300, None]], "x double")
    back = dbl.select("x", codecs.bytes_to_double(codecs.double_to_bytes("x")).alias("y")).collect()
    assert all(r.x == r.y for r in back)


def test_balance_records_round_trip(spark):
    bal = spark.createDataFrame(
        [("Ann", 2, 7, dt.datetime(2026, 3, 1, 0, 0, 0, 123456, tzinfo=UTC)), ("Bo", 1, 0, None)],
        "name string, count long, balance long, time timestamp")
    got = {r.name: json.loads(bytes(r.value).decode()) for r in transactions.encode_balances(bal).collect()}
    assert got["Ann"] == {"count": 2, "balance": 7, "time": "2026-03-01T00:00:00.123456Z"}
    assert got["Bo"] == {"count": 1, "balance": 0}


def test_file_names_with_escaped_characters(spark, scratch):
    for name in ("a b.txt", "c+d.txt", "e%20f.txt", "ü.txt"):
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write("x\n")
    got = sorted(r.file_path for r in file_src.read_lines(spark, scratch).collect())
    assert got == sorted(["/a b.txt", "/c+d.txt", "/e%20f.txt", "/ü.txt"])
