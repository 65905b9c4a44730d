"""Generic operators on small frames built here, including odd rows."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyedlog.operators import audit, joins, scans, sketches, state, tables
from keyedlog.operators import records as rec
from keyedlog.sinks import writers
from keyedlog.sources import records as src

UTC = dt.timezone.utc


def test_decode_json_modes(spark):
    df = spark.createDataFrame([('{"a":1,"b":"x","z":0}',), ("{broken",), (None,), ("",)], "value string")
    rows = rec.decode_json(df, "a int, b string").collect()
    assert [(r.a, r.b, r._corrupt) for r in rows] == [(1, "x", None), (None, None, "{broken"),
                                                      (None, None, None), (None, None, None)]
    with pytest.raises(Exception):
        rec.decode_json(df, "a int, b string", on_error="fail").collect()


def test_route_sends_null_conditions_to_default(spark):
    df = spark.createDataFrame([(1, None), (2, "a"), (3, "b")], "id int, t string")
    out = rec.route(df, [(F.col("t") == "a", "first"), (F.col("t") == "b", "second")], "rest")
    assert {r.id: r.route for r in out.collect()} == {1: "rest", 2: "first", 3: "second"}


def test_partition_by_field_is_stable(spark):
    df = spark.createDataFrame([(f"c{i % 7}", i) for i in range(100)] + [(None, 100)], "c string, i int")
    a = {(r.c, r.target_partition) for r in rec.partition_by_field(df, "c", 8).collect()}
    b = {(r.c, r.target_partition) for r in rec.partition_by_field(df.orderBy(F.desc("i")), "c", 8).collect()}
    assert a == b
    assert len({c for c, _ in a}) == len(a)
    ints = rec.partition_by_field(spark.createDataFrame([(-3,), (5,)], "k int"), "k", 4, shuffle=False)
    assert {r.k: r.target_partition for r in ints.collect()} == {-3: 1, 5: 1}


def _log(spark, rows):
    t0 = dt.datetime(2026, 3, 1, tzinfo=UTC)
    return spark.createDataFrame(
        [("t", p, o, t0 + dt.timedelta(minutes=m), 0, b"k", b"v", 1, o) for p, o, m in rows], src.TXN_LOG)


def test_replays_and_saved_progress(spark):
    log = _log(spark, [(0, 1, 0), (0, 2, 50), (0, 3, 10), (1, 5, 5), (1, 6, 70), (2, 1, 1)])
    got = {(r.partition, r.offset) for r in src.replay_from_offsets(log, {0: 2, 1: 6}).collect()}
    assert got == {(0, 2), (0, 3), (1, 6), (2, 1)}
    got = {(r.partition, r.offset) for r in src.replay_from_time(log, "2026-03-01T00:40:00Z").collect()}
    # partition 0 starts at offset 2 and keeps the older offset 3; partition 2 has no start
    assert got == {(0, 2), (0, 3), (1, 6)}
    saved = spark.createDataFrame([("t", 0, 2)], "topic string, partition int, offset long")
    got = {(r.partition, r.offset) for r in src.after_saved_progress(log, saved).collect()}
    assert got == {(0, 3), (1, 5), (1, 6), (2, 1)}


def test_join_small_broadcasts_only_within_its_bound(spark, capsys):
    big = spark.createDataFrame([(p, o) for p in range(4) for o in range(5)], "partition int, offset long")
    small = spark.createDataFrame([(0, 3), (2, 1), (2, 1), (9, 0)], "partition int, start long")
    expected = sorted((p, o, s) for p, o in [(p, o) for p in range(4) for o in range(5)]
                      for q, s in [(0, 3), (2, 1), (2, 1), (9, 0)] if p == q)
    for bound, hinted in ((10, True), (3, False)):
        out = joins.join_small(big, small, "partition", "inner", max_rows=bound)
        assert sorted(tuple(r) for r in out.collect()) == expected
        out.explain("extended")
        assert ("broadcast" in capsys.readouterr().out.lower().split("== optimized")[0]) == hinted


def test_union_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "seq long, value string")
    b = spark.createDataFrame([("k", 1, "x")], "key string, seq long, value string")
    assert src.union_topics(a, b).count() == 3


def test_blocked_scan_equals_plain_window(spark):
    rows = [("hot" if i % 3 else f"k{i % 5}", i, (i * 7) % 11 - 5) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, seq long, v int")
    aggs = {"n": ("count", F.lit(1)), "s": ("sum", F.col("v")), "m": ("max", F.col("v")),
            "lo": ("min", F.col("v"))}
    plain = {tuple(r) for r in scans.running_aggregate(df, ["k"], ["seq"], aggs).collect()}
    blocked = {tuple(r) for r in scans.running_aggregate(df, ["k"], ["seq"], aggs,
                                                         block=scans.seq_block("seq", 13)).collect()}
    assert plain == blocked
    p1 = {tuple(r) for r in scans.previous_values(df, ["k"], ["seq"], ["v"]).collect()}
    p2 = {tuple(r) for r in scans.previous_values(df, ["k"], ["seq"], ["v"],
                                                  block=scans.seq_block("seq", 17)).collect()}
    assert p1 == p2


def test_count_and_aggregate_by_key(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), (None, "y"), ("b", "")], "key string, value string")
    assert {r.key: r["count"] for r in tables.count_by_key(df).collect()} == {"a": 1, "b": 1}
    agg = tables.aggregate_by_key(df, "key", F.count("value").alias("n"))
    assert {r.key: r.n for r in agg.collect()} == {"a": 1, None: 1, "b": 1}


def test_partition_skew_ties_and_null_keys(spark):
    df = spark.createDataFrame([("t", 0, "b"), ("t", 0, "a"), ("t", 0, None), ("t", 1, None)],
                               "topic string, partition int, key string")
    got = {r.partition: (r.records, r["keys"], r.top_key, r.top_key_records)
           for r in audit.partition_skew(df).collect()}
    assert got == {0: (3, 2, "a", 1), 1: (1, 0, None, 0)}


def test_double_codec_through_records(spark):
    df = spark.createDataFrame([(1.5,), (-0.0,), (None,)], "x double")
    enc = rec.encode_records(df, None, "x", value_format="double", keep=("x",))
    back = rec.decode_records(enc.select("key", "value", "x"), key_type="bytes", value_type="double")
    assert all(r.value == r.x for r in back.collect())


def running_total():
    """A user fold: running sum of v per key, skipping already applied seqs.

    Built inside a function so it is shipped to Python workers by value.
    """
    def fold(state_, rows):
        total, last = state_ if state_ is not None else (0, None)
        out = []
        for seq, v in zip(rows["seq"], rows["v"]):
            if last is not None and seq <= last:
                continue
            total += int(v)
            last = int(seq)
            out.append((rows["k"][0], int(seq), total))
        return (total, last), pd.DataFrame(out, columns=["k", "seq", "total"])
    return fold


def test_stateful_map_batch_equals_scan(spark):
    rows = [("hot" if i % 4 else f"k{i % 9}", i, (i * 5) % 7) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, seq long, v int").repartition(5)
    got = {tuple(r) for r in state.stateful_map(
        df, ["k"], ["seq"], running_total(), "total long, last long",
        "k string, seq long, total long").collect()}
    exp = {(r.k, r.seq, r.total) for r in scans.running_aggregate(
        df, ["k"], ["seq"], {"total": ("sum", F.col("v"))}).collect()}
    assert got == exp


def test_stateful_map_keeps_the_state_of_null_keys(spark):
    big = 2 ** 60 + 1
    df = spark.createDataFrame([(k, i, 1) for i, k in enumerate([None, 1, None, big, big + 1, None, big])],
                               "k long, seq long, v int").repartition(3)

    def total(before, rows):
        sums = rows["v"].cumsum() + (before[0] if before else 0)
        return (int(sums.iloc[-1]),), rows.assign(total=sums)

    got = state.stateful_map(df, ["k"], ["seq"], total, "total long", "seq long, total long").collect()
    assert sorted(map(tuple, got)) == [(0, 1), (1, 1), (2, 2), (3, 1), (4, 1), (5, 3), (6, 2)]


def test_stateful_map_goes_on_from_earlier_states(spark):
    """Two parts give what the whole gives; large numbers, times and null keys stay exact."""
    big, at = (1 << 60) + 1, dt.datetime(2026, 3, 1, 12, 0, 0, 7)

    def total(state, rows):
        sums = rows["n"].cumsum() + (state[0] if state else big)
        return (int(sums.iloc[-1]), state[1] if state else at), rows.assign(total=sums)[["seq", "total"]]

    df = spark.range(400).select(F.when(F.col("id") % 7 > 0, F.col("id") % 7 + big).alias("k"), F.col("id").alias("seq"),
                                 (F.col("id") % 5).alias("n"))
    schemas = "total long, since timestamp", "seq long, total long"
    whole = state.stateful_map(df, ["k"], ["seq"], total, *schemas)
    # the first part lacks some keys
    parts = df.filter("seq < 200 and seq % 7 < 5"), df.filter("seq >= 200 or seq % 7 >= 5")
    first = state.stateful_map(parts[0], ["k"], ["seq"], total, *schemas, keep_states=True)
    states = first.filter("state is not null").select("state.*")
    second = state.stateful_map(parts[1], ["k"], ["seq"], total, *schemas, earlier=states, keep_states=True)
    rows = first.unionByName(second).filter("row is not null").select("row.*")
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, whole.collect()))
    kept = second.filter("state is not null").select("state.*").collect()
    sums = {r.k: big + r.s for r in df.groupBy("k").agg(F.sum("n").alias("s")).collect()}
    assert {r.k: r.total for r in kept} == sums and len(kept) == 7
    assert {r.since for r in kept} == {at}


def test_stateful_map_on_a_stream(spark, scratch):
    schema = "k string, seq long, v int"
    src_dir = os.path.join(scratch, "src")
    rows = [(f"k{i % 3}", i, i % 5) for i in range(60)]
    for part in range(3):
        spark.createDataFrame(rows[part * 20:(part + 1) * 20], schema).coalesce(1) \
            .write.mode("append").parquet(src_dir)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src_dir)
    out = state.stateful_map(stream, ["k"], ["seq"], running_total(), "total long, last long",
                             "k string, seq long, total long")
    q = (out.writeStream.format("parquet").option("checkpointLocation", os.path.join(scratch, "ck"))
         .trigger(availableNow=True).start(os.path.join(scratch, "out")))
    q.awaitTermination()
    got = {tuple(r) for r in spark.read.parquet(os.path.join(scratch, "out")).collect()}
    batch = spark.createDataFrame(rows, schema)
    exp = {(r.k, r.seq, r.total) for r in scans.running_aggregate(
        batch, ["k"], ["seq"], {"total": ("sum", F.col("v"))}).collect()}
    assert got == exp


def test_parse_keyed_lines(spark):
    df = spark.createDataFrame([("a,b,c",), ("nokey",), (None,), (",x",)], "value string")
    got = [(r.key, r.value) for r in rec.parse_keyed_lines(df).collect()]
    assert got == [("a", "b,c"), (None, "nokey"), (None, None), ("", "x")]


def test_for_each_runs_on_every_record(spark):
    seen = spark.sparkContext.accumulator(0)
    df = spark.createDataFrame([(i,) for i in range(25)], "x int").repartition(3)

    def action(row, acc=seen):
        acc.add(row.x)
    writers.for_each(df, action)
    assert seen.value == sum(range(25))


def test_create_time_stamping(spark):
    t0 = dt.datetime(2026, 3, 1, tzinfo=UTC)
    df = spark.createDataFrame([(t0, 1, t0 + dt.timedelta(hours=1)), (t0, 1, None)],
                               "timestamp timestamp, timestamp_type int, event timestamp")
    out = rec.assign_timestamp(df, mode="create", col="event").collect()
    assert [r.timestamp.replace(tzinfo=None) for r in out] == [dt.datetime(2026, 3, 1, 1), dt.datetime(2026, 3, 1)]
    assert all(r.timestamp_type == 0 for r in out)


def test_read_records_from_a_stored_topic(spark, sf001):
    log = src.read_records(spark, os.path.join(sf001, "txn_log.parquet"))
    env = src.as_envelope(log)
    assert env.columns[:7] == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    stream = src.read_records(spark, os.path.join(sf001, "txn_log.parquet"), streaming=True)
    assert stream.isStreaming


def test_resume_from_saved_progress(spark, sf001, scratch):
    log = src.read_table(spark, sf001, "txn_log")
    where = os.path.join(scratch, "progress")
    assert src.load_progress(spark, where) is None
    first = log.filter(F.col("offset") < 100000)
    src.save_progress(spark, first, where)
    rest = src.after_saved_progress(log, src.load_progress(spark, where))
    saved = {(r.topic, r.partition): r.offset for r in src.load_progress(spark, where).collect()}
    for r in rest.select("topic", "partition", "offset").collect():
        assert r.offset > saved.get((r.topic, r.partition), -1)
    assert rest.count() == log.count() - sum(
        log.filter((F.col("partition") == p) & (F.col("offset") <= o)).count() for (_t, p), o in saved.items())


def test_schema_drift_issues(spark):
    # made-up payloads, one per kind of drift
    rows = [(1, '{"name":"a","amount":1,"time":"2026-03-01T00:00:00Z"}'),
            (2, '{"name":"a","amount":"1","time":"2026-03-01T00:00:00Z","extra":1}'),
            (3, '{"name":null,"amount":2}'),
            (4, '{"Name":"a","amount":2.5,"time":7}'),
            (5, 'not json'),
            (6, '[1]'),
            (7, None)]
    df = spark.createDataFrame(rows, "offset long, value string")
    got = {(r.field, r.issue): (r.records, r.example_offset)
           for r in audit.schema_drift(df, {"name": ("STRING",), "amount": ("BIGINT",), "time": ("STRING",)})
           .collect()}
    assert got == {("amount", "retyped"): (2, 2), ("extra", "extra"): (1, 2), ("name", "retyped"): (1, 3),
                   ("time", "missing"): (1, 3), ("name", "missing"): (1, 4), ("Name", "extra"): (1, 4),
                   ("time", "retyped"): (1, 4), ("*", "malformed"): (2, 5)}


def test_end_offsets_with_gaps_and_copies(spark):
    df = spark.createDataFrame([("t", 0, 5), ("t", 0, 9), ("t", 0, 9), ("t", 1, 0), ("u", 0, 100)],
                               "topic string, partition int, offset long")
    got = {(r.topic, r.partition): (r.first_offset, r.end_offset, r.records)
           for r in audit.end_offsets(df).collect()}
    assert got == {("t", 0): (5, 10, 2), ("t", 1): (0, 1, 1), ("u", 0): (100, 101, 1)}


def test_stage_is_repeatable(spark, scratch):
    df = spark.createDataFrame([(i, f"u{i % 3}", "red") for i in range(10)], "seq long, user string, colour string")
    where = os.path.join(scratch, "stage")
    writers.stage(df, where)
    back = writers.stage(df, where)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_integer_and_uuid_codecs_through_records(spark):
    df = spark.createDataFrame([(-7, 2 ** 40, "3f0c1d8e-0000-4000-8000-000000000001"), (0, -1, "")],
                               "i int, l long, u string")
    enc = rec.encode_records(df, "i", "l", key_type="int", value_format="long", keep=("i", "l"))
    assert [len(r.key) for r in enc.collect()] == [4, 4] and [len(r.value) for r in enc.collect()] == [8, 8]
    back = rec.decode_records(enc, key_type="int", value_type="long").collect()
    assert [(r.key, r.value) for r in back] == [(r.i, r.l) for r in back]
    u = rec.decode_records(rec.encode_records(df, "u", "u", key_type="uuid", value_format="uuid"),
                           key_type="uuid", value_type="uuid").collect()
    assert [r.key for r in u] == ["3f0c1d8e-0000-4000-8000-000000000001", ""]


def test_frequent_items_bounds_and_empty_input(spark):
    # Skewed items spread over several partitions, plus nulls that are not counted.
    items = ["a"] * 400 + ["b"] * 150 + ["c"] * 40 + [f"x{i}" for i in range(400)] + [None] * 30
    df = spark.createDataFrame([(v,) for v in items], "item string").repartition(5)
    exact = pd.Series([v for v in items if v is not None]).value_counts().to_dict()
    n = sum(exact.values())
    got = {r.item: r.estimate for r in sketches.frequent_items(df, "item", 0.1, 0.02).collect()}
    assert {w for w, c in exact.items() if c >= 0.1 * n} <= set(got)
    for w, e in got.items():
        assert exact[w] >= (0.1 - 0.02) * n
        assert exact[w] - 0.02 * n <= e <= exact[w]
    given = {r.item: r.estimate for r in sketches.frequent_items(df, "item", 0.1, 0.02, total=n).collect()}
    assert given == got
    empty = spark.createDataFrame([], "item string")
    assert sketches.frequent_items(empty, "item", 0.1, 0.02).collect() == []
