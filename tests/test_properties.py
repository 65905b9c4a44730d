"""Properties of the table operators on random small logs (Hypothesis)."""

from __future__ import annotations

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyedlog.operators import tables

KEYS = st.sampled_from(["a", "b", "c", "A", " a", None])
VALUES = st.sampled_from(["red", "blue", "Red", "", None])
LOGS = st.lists(st.tuples(KEYS, VALUES), min_size=1, max_size=25)


def _frame(spark, log):
    return spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(log)], "seq long, key string, value string")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=LOGS)
def test_counts_are_consistent(spark, log):
    df = _frame(spark, log)
    counts = {r.value: r["count"] for r in tables.regroup_count(df, "key", "value", ["seq"]).collect()}
    latest = {}
    for k, v in log:
        if k is not None:
            latest[k] = v
    live = collections.Counter(v for v in latest.values() if v is not None)
    seen = {v for k, v in log if k is not None and v is not None}
    assert all(c >= 0 for c in counts.values())
    assert sum(counts.values()) == sum(live.values())
    assert counts == {v: live.get(v, 0) for v in seen}
    bounded = {r.value: r["count"] for r in
               tables.regroup_count(df, "key", "value", ["seq"], bounded_groups=True).collect()}
    assert bounded == counts


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=LOGS, width=st.integers(min_value=1, max_value=6))
def test_last_changelog_row_equals_snapshot(spark, log, width):
    df = _frame(spark, log)
    changes = tables.regroup_changelog(df, "key", "value", "seq", block_width=width).collect()
    last = {}
    for r in sorted(changes, key=lambda r: (r.seq, r.step)):
        assert r["count"] >= 0
        last[r.value] = r["count"]
    counts = {r.value: r["count"] for r in tables.regroup_count(df, "key", "value", ["seq"]).collect()}
    assert last == counts
