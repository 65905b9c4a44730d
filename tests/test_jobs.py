"""Jobs over the stored tables, checked against plain-Python oracles.

Each test runs on sf0.01 and on the odd tables (nulls, repeated rows,
repeated keys).
"""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import brute
from pyspark.sql import functions as F

from keyedlog.plans import colours, invoices, logs, transactions, words
from keyedlog.sources import records as src

UTC = dt.timezone.utc


def aware(t):
    return None if t is None else t.replace(tzinfo=UTC)


def test_word_count(spark, folder):
    got = {r.word: r["count"] for r in words.word_count_job(spark, folder).collect()}
    assert got == brute.word_count(folder)


def test_tokenize_groups_to_word_count(spark, folder):
    tok = words.tokenize_lines_job(spark, folder)
    got = {r.word: r["count"] for r in tok.groupBy("word").count().collect()}
    assert got == brute.word_count(folder)


def test_lowercase_is_idempotent(spark, folder):
    once = words.lowercase_lines_job(spark, folder)
    twice = words.lowercase_lines(once)
    assert [tuple(r) for r in once.orderBy("seq").collect()] == [tuple(r) for r in twice.orderBy("seq").collect()]


def test_hourly_word_counts_sum_to_word_count(spark, sf001):
    hourly = words.hourly_word_counts_job(spark, sf001)
    got = {r.word: r.total for r in hourly.groupBy("word").agg(F.sum("count").alias("total")).collect()}
    assert got == brute.word_count(sf001)
    starts = hourly.select(F.unix_micros("window_start").alias("us")).distinct().collect()
    assert all(r.us % 3_600_000_000 == 0 for r in starts)


def test_word_count_records(spark, sf001):
    rows = words.encode_word_count_records_job(spark, sf001).collect()
    for r in rows:
        assert len(r.value) == 8 and r.decoded == int.from_bytes(r.value, "big", signed=True)
        assert bytes(r.key).decode("utf-8") == r.word


def test_approximate_words(spark, folder):
    exact = brute.word_count(folder)
    est = words.approx_distinct_words_job(spark, folder).first().distinct_words
    assert abs(est - len(exact)) <= 0.05 * len(exact)
    n = sum(exact.values())
    freq = {r.word: r.estimate for r in words.approx_word_frequencies_job(spark, folder).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in freq
    for w, e in freq.items():
        assert exact[w] >= 0.0009 * n
        assert exact[w] - 0.0001 * n <= e <= exact[w]


def test_colour_counts_and_changelogs(spark, folder):
    lines, keyed = brute.line_votes(folder), brute.keyed_votes(folder)
    got = {r.colour: r["count"] for r in colours.favourite_colour_lines_job(spark, folder).collect()}
    assert got == brute.colour_counts(lines)
    got = {r.colour: r["count"] for r in colours.favourite_colour_keyed_job(spark, folder).collect()}
    assert got == brute.colour_counts(keyed)
    log = [tuple(r) for r in colours.favourite_colour_lines_changelog_job(spark, folder)
           .orderBy("seq", "step").collect()]
    assert log == brute.colour_changelog(lines)
    log = [tuple(r) for r in colours.favourite_colour_keyed_changelog_job(spark, folder)
           .orderBy("seq", "step").collect()]
    assert log == brute.colour_changelog(keyed)


def test_colour_counts_as_of(spark, sf001):
    cut = dt.datetime(2026, 3, 16, tzinfo=UTC)
    got = {r.colour: r["count"] for r in colours.colour_counts_as_of_job(spark, sf001).collect()}
    assert got == brute.colour_counts(brute.keyed_votes(sf001, cut=cut))


def test_vote_views(spark, folder):
    rows = brute.rows(folder, "vote_lines")
    comma = {r["seq"] for r in rows if r["value"] is not None and "," in r["value"]}
    assert {r.seq for r in colours.comma_lines_job(spark, folder).collect()} == comma
    fields = {}
    for r in rows:
        if r["seq"] in comma:
            p = brute.split_drop_trailing(r["value"], ",")
            if len(p) >= 2:
                fields[r["seq"]] = (p[0].lower(), p[1].lower())
    assert {r.seq: r.colour for r in colours.vote_colour_field_job(spark, folder).collect()} == \
        {s: f[1] for s, f in fields.items()}
    assert {r.seq: r.key for r in colours.rekey_votes_by_user_job(spark, folder).collect()} == \
        {s: f[0] for s, f in fields.items()}
    trend = colours.vote_hourly_trend_job(spark, folder).agg(F.sum("votes")).first()[0]
    assert trend == len(brute.keyed_votes(folder))


def test_daily_voters_estimate(spark, folder):
    users = collections.defaultdict(set)
    for r in brute.rows(folder, "vote_lines"):
        v = r["value"]
        if v is not None and "," in v:
            p = brute.split_drop_trailing(v, ",")
            if len(p) >= 2:
                users[r["ts"].date()].add(p[0].lower())
    for r in brute.rows(folder, "keyed_votes"):
        if r["key"] is not None:
            users[r["ts"].date()].add(r["key"])
    got = {r.day_start.date(): r.voters for r in colours.approx_distinct_voters_daily_job(spark, folder).collect()}
    assert set(got) == set(users)
    for d, est in got.items():
        assert abs(est - len(users[d])) <= 0.05 * len(users[d])


def test_tap_metrics(spark, folder):
    out, obs = colours.tap_metrics(src.read_table(spark, folder, "vote_lines"))
    n = out.count()
    rows = brute.rows(folder, "vote_lines")
    m = obs.get
    assert n == len(rows) == m["rows"]
    assert m["null_values"] == sum(r["value"] is None for r in rows)
    assert m["comma_values"] == sum(r["value"] is not None and "," in r["value"] for r in rows)


def test_balances(spark, folder):
    got = {r.name: (r["count"], r.balance, aware(r.time))
           for r in transactions.account_balances_job(spark, folder).collect()}
    assert got == brute.balances(brute.sends(folder))
    cut = dt.datetime(2026, 3, 16, tzinfo=UTC)
    got = {r.name: (r["count"], r.balance, aware(r.time))
           for r in transactions.balance_as_of_time_job(spark, folder).collect()}
    assert got == brute.balances(brute.sends(folder, ts_cut=cut))


def test_balance_updates_end_in_balances(spark, folder):
    rows = transactions.account_balance_updates_job(spark, folder).collect()
    last, count = {}, collections.Counter()
    for r in sorted(rows, key=lambda r: (r.partition, r.offset)):
        count[r.name] += 1
        assert r["count"] == count[r.name]
        last[r.name] = (r["count"], r.balance, aware(r.time))
    assert last == brute.balances(brute.sends(folder))


def test_quarantine_and_decoding(spark, folder):
    exp = {}
    for r in brute.distinct_positions(brute.rows(folder, "txn_log")):
        if r["value"] is not None:
            reason = brute.parse_txn(r["value"])[0]
            if reason:
                exp[(r["partition"], r["offset"])] = reason
    got = {(r.partition, r.offset): r.reason for r in transactions.transaction_quarantine_job(spark, folder).collect()}
    assert got == exp
    decoded = transactions.decode_transactions_json_job(spark, folder).count()
    positions = len(brute.distinct_positions(brute.rows(folder, "txn_log")))
    assert decoded + len(exp) == positions


def test_sessions_and_windows(spark, folder):
    per = collections.defaultdict(list)
    for r in brute.sends(folder):
        if r["key"] is None or r["value"] is None:
            continue
        reason, _n, amount, t = brute.parse_txn(r["value"])
        if reason is None and t is not None:
            per[bytes(r["key"]).decode()].append((t, r["partition"], r["offset"], amount))
    exp = set()
    for name, evs in per.items():
        evs.sort()
        cur = None
        for t, _p, _o, a in evs:
            if cur and (t - cur[2]).total_seconds() <= 300:
                cur = [cur[0], cur[1] + 1, t, cur[3] + a]
            else:
                if cur:
                    exp.add((name, cur[0], cur[2] + dt.timedelta(minutes=5), cur[1], cur[3]))
                cur = [t, 1, t, a]
        exp.add((name, cur[0], cur[2] + dt.timedelta(minutes=5), cur[1], cur[3]))
    got = {(r.name, aware(r.session_start), aware(r.session_end), r["count"], r.amount)
           for r in transactions.account_sessions_job(spark, folder).collect()}
    assert got == exp
    n = sum(len(v) for v in per.values())
    tumbling = transactions.transaction_windows_job(spark, folder)
    assert tumbling.agg(F.sum("count")).first()[0] == n
    sliding = transactions.transaction_sliding_windows_job(spark, folder)
    assert sliding.agg(F.sum("count")).first()[0] == 2 * n


def test_late_and_restamped(spark, folder):
    exp = set()
    for r in brute.distinct_positions(brute.rows(folder, "txn_log")):
        if r["value"] is None:
            continue
        reason, _n, _a, t = brute.parse_txn(r["value"])
        if reason is None and t is not None and (r["timestamp"] - t).total_seconds() > 600:
            exp.add((r["partition"], r["offset"]))
    got = {(r.partition, r.offset) for r in transactions.late_transactions_job(spark, folder).collect()}
    assert got == exp


def test_upsert_balances_equals_whole_table(spark, folder, scratch):
    log = src.read_table(spark, folder, "txn_log")
    before = F.col("timestamp") < F.lit("2026-03-16T00:00:00Z").cast("timestamp")
    transactions.merge_balances(spark, scratch, log.filter(before), "initial")
    transactions.merge_balances(spark, scratch, log.filter(~before), "b1")
    final = transactions.merge_balances(spark, scratch, log.filter(~before), "b1")
    got = {r.name: (r["count"], r.balance, aware(r.time)) for r in final.collect()}
    whole = {r.name: (r["count"], r.balance, aware(r.time))
             for r in transactions.account_balances_job(spark, folder).collect()}
    assert got == whole


def test_upsert_votes_equals_whole_table(spark, folder, scratch):
    votes = src.read_table(spark, folder, "keyed_votes")
    seqs = sorted(r["seq"] for r in brute.rows(folder, "keyed_votes"))
    split = seqs[len(seqs) // 2 - 1]
    colours.merge_latest_votes(spark, scratch, votes.filter(F.col("seq") <= split), "initial")
    colours.merge_latest_votes(spark, scratch, votes.filter(F.col("seq") > split), "b1")
    final = colours.merge_latest_votes(spark, scratch, votes.filter(F.col("seq") > split), "b1")
    whole = colours.latest_vote_per_user_job(spark, folder)
    assert collections.Counter(map(tuple, final.collect())) == collections.Counter(map(tuple, whole.collect()))


def test_invoice_jobs(spark, folder):
    rs = brute.rows(folder, "pos_invoices")
    pos = ("source_topic", "partition", "offset")
    exp = {tuple(r[c] for c in pos): brute.invoice_route(r) for r in brute.distinct_positions(rs, pos)}
    got = {(r.source_topic, r.partition, r.offset): r.route
           for r in invoices.route_invoices_job(spark, folder).collect()}
    assert got == exp
    totals = collections.defaultdict(decimal.Decimal)
    notes = {}
    for r in brute.first_invoices(folder):
        if r["customer_type"] == "PRIME":
            pts = r["total_amount"] * decimal.Decimal("0.02")
            totals[r["customer_id"]] += pts
            notes[r["invoice_number"]] = (r["customer_id"], pts, totals[r["customer_id"]])
    got = {r.invoice_number: (r.customer_id, r.points, r.total_points)
           for r in invoices.loyalty_rewards_job(spark, folder).collect()}
    assert got == notes
    got = {r.customer_id: r.total_points for r in invoices.reward_point_totals_job(spark, folder).collect()}
    assert got == dict(totals)


def test_customer_partitions_are_stable(spark, folder):
    a = {(r.customer_id, r.target_partition)
         for r in invoices.partition_invoices_by_customer_job(spark, folder).collect()}
    assert len({c for c, _ in a}) == len(a)
    assert all(0 <= p < 8 for _, p in a)


def test_schema_drift_counts(spark, folder):
    got = {(r.field, r.issue): r.records for r in logs.transaction_schema_drift_job(spark, folder).collect()}
    malformed = 0
    for r in brute.distinct_positions(brute.rows(folder, "txn_log")):
        if r["value"] is not None and brute.parse_txn(r["value"])[0] == "malformed":
            malformed += 1
    assert got.get(("*", "malformed"), 0) == malformed


def test_line_colour_counts_as_of(spark, folder):
    cut = dt.datetime(2026, 3, 16, tzinfo=UTC)
    got = {r.colour: r["count"] for r in colours.favourite_colour_lines_as_of_job(spark, folder).collect()}
    assert got == brute.colour_counts(brute.line_votes(folder, cut=cut))


def test_quarantine_by_hour(spark, folder):
    exp = collections.Counter()
    for r in brute.distinct_positions(brute.rows(folder, "txn_log")):
        if r["value"] is not None:
            reason = brute.parse_txn(r["value"])[0]
            if reason:
                hour = r["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
                exp[(hour, reason)] += 1
    got = {(r.hour_start, r.reason): r.records
           for r in transactions.quarantine_by_reason_hourly_job(spark, folder).collect()}
    assert got == dict(exp)


def test_item_sales(spark, folder):
    exp = {}
    for r in brute.first_invoices(folder):
        for li in r["line_items"]:
            k = (r["store_id"], li["item_code"])
            inv, qty, val = exp.get(k, (set(), 0, decimal.Decimal(0)))
            inv.add(r["invoice_number"])
            exp[k] = (inv, qty + li["item_qty"], val + li["total_value"])
    got = {(r.store_id, r.item_code): (r.invoices, r.quantity, r.value)
           for r in invoices.item_sales_by_store_job(spark, folder).collect()}
    assert got == {k: (len(v[0]), v[1], v[2]) for k, v in exp.items()}


def test_blocked_scans_with_small_blocks(spark, folder):
    """Many small blocks (hot keys split over many tasks) give the same rows."""
    log = src.read_table(spark, folder, "txn_log")
    rows = transactions.balance_updates(transactions.valid_sends(log), offset_block=97).collect()
    last = {}
    for r in sorted(rows, key=lambda r: (r.partition, r.offset)):
        last[r.name] = (r["count"], r.balance, aware(r.time))
    assert last == brute.balances(brute.sends(folder))
    kept = colours.line_votes(src.read_table(spark, folder, "vote_lines"))
    log = [tuple(r) for r in colours.colour_changelog(kept, block_width=7).orderBy("seq", "step").collect()]
    assert log == brute.colour_changelog(brute.line_votes(folder))
    inv = src.read_table(spark, folder, "pos_invoices")
    small = {r.invoice_number: r.total_points
             for r in invoices.loyalty_notifications(invoices.reward_points(inv), block_seconds=600).collect()}
    whole = {r.invoice_number: r.total_points for r in invoices.loyalty_rewards_job(spark, folder).collect()}
    assert small == whole


def test_changelog_with_deletes(spark, folder):
    current, counts, exp = {}, collections.Counter(), []
    for r in sorted(brute.rows(folder, "keyed_votes"), key=lambda r: r["seq"]):
        k, v = r["key"], r["value"]
        if k is None:
            continue
        old = current.get(k)
        if old is not None:
            counts[old] -= 1
            exp.append((r["seq"], 0, old, counts[old]))
        current[k] = v
        if v is not None:
            counts[v] += 1
            exp.append((r["seq"], 1, v, counts[v]))
    got = [tuple(r) for r in colours.colour_changelog_with_deletes_job(spark, folder).orderBy("seq", "step").collect()]
    assert got == exp


def test_sessions_in_small_time_blocks(spark, folder):
    """Sessions spanning many small time blocks equal the unblocked result."""
    log = src.read_table(spark, folder, "txn_log")
    sends = transactions.valid_sends(log)
    for seconds in (60, 301, 3600):
        small = {tuple(r) for r in transactions.sessions(sends, block_seconds=seconds).collect()}
        whole = {tuple(r) for r in transactions.sessions(sends, block_seconds=None).collect()}
        assert small == whole
