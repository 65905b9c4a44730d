"""Physical-plan checks: no Python in batch jobs, pruning and pushdown,
no single-partition exchanges."""

from __future__ import annotations

import pytest

from keyedlog.plans import colours, invoices, transactions, words
from keyedlog.sources import records as src

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "MapInArrow", "PythonUDF")

#: What the batch jobs compute, before they write it: the stored table and the steps over it.
JVM_JOBS = {
    "word_count": ("text_lines", words.word_count),
    "tokenize_lines": ("text_lines", words.tokenize_lines),
    "favourite_colour_lines": ("vote_lines", lambda t: colours.colour_counts(colours.line_votes(t))),
    "favourite_colour_keyed": ("keyed_votes", lambda t: colours.colour_counts(colours.keyed_votes(t))),
    "account_balances": ("txn_log", lambda t: transactions.balances(transactions.valid_sends(t))),
    "decoded_payloads": ("txn_log", transactions.decoded_payloads),
    "transaction_quarantine": ("txn_log", transactions.quarantine),
    "route_invoices": ("pos_invoices", invoices.routed),
    "reward_point_totals": ("pos_invoices", lambda t: invoices.point_totals(invoices.reward_points(t))),
}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JVM_JOBS))
def test_batch_jobs_stay_in_the_jvm(spark, sf001, name):
    table, steps = JVM_JOBS[name]
    p = plan(steps(src.read_table(spark, sf001, table)))
    assert not any(node in p for node in PYTHON_NODES)
    assert "SinglePartition" not in p


def test_word_count_reads_only_the_value_column(spark, sf001):
    p = plan(words.word_count(src.read_table(spark, sf001, "text_lines")))
    assert "ReadSchema: struct<value:string>" in p
    assert "HashAggregate" in p and "partial_count" in p


def test_as_of_filter_reaches_the_scan(spark, sf001):
    p = plan(transactions.balance_as_of_time_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(timestamp), LessThanOrEqual(timestamp" in p


def test_changelog_windows_are_partitioned(spark, sf001):
    votes = colours.line_votes(src.read_table(spark, sf001, "vote_lines"))
    rewarded = invoices.reward_points(src.read_table(spark, sf001, "pos_invoices"))
    for df in (colours.colour_changelog(votes), invoices.loyalty_notifications(rewarded),
               transactions.account_balance_updates_job(spark, sf001)):
        assert "SinglePartition" not in plan(df)


def test_large_inputs_are_scanned_in_blocks(spark, sf001):
    log = src.read_table(spark, sf001, "txn_log")
    inv = src.read_table(spark, sf001, "pos_invoices")
    kept = colours.line_votes(src.read_table(spark, sf001, "vote_lines"))
    for df in (colours.colour_changelog(kept, block_width=100),
               transactions.balance_updates(transactions.valid_sends(log), offset_block=1000),
               invoices.loyalty_notifications(invoices.reward_points(inv), block_seconds=3600)):
        p = plan(df)
        assert "_blk" in p and "SinglePartition" not in p


def test_replay_offsets_reach_the_scan(spark, sf001):
    p = plan(transactions.replay_from_offsets_job(spark, sf001))
    assert "GreaterThanOrEqual(offset" in p and "Join" not in p
