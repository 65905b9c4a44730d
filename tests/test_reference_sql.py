"""Plans compared with the reference SQL kept beside them, run in DuckDB."""

from __future__ import annotations

import collections
import datetime as dt

import duckdb
import pytest

from keyedlog.plans import baskets, colours, invoices, logs, transactions

TABLES = ("txn_log", "text_lines", "vote_lines", "keyed_votes", "pos_invoices", "inbox_files")

CASES = {
    "comma_lines": (colours.comma_lines_job, colours.COMMA_LINES_SQL),
    "split_vote_lines": (colours.split_vote_lines_job, colours.SPLIT_VOTE_LINES_SQL),
    "latest_vote_per_user": (colours.latest_vote_per_user_job, colours.LATEST_VOTE_PER_USER_SQL),
    "colour_counts_with_deletes": (colours.colour_counts_with_deletes_job,
                                   colours.COLOUR_COUNTS_WITH_DELETES_SQL),
    "vote_table_changelog": (colours.vote_table_changelog_job, colours.VOTE_TABLE_CHANGELOG_SQL),
    "union_vote_sources": (colours.union_vote_sources_job, colours.UNION_VOTE_SOURCES_SQL),
    "allowed_colour_votes": (colours.allowed_colour_votes_job, colours.ALLOWED_COLOUR_VOTES_SQL),
    "favourite_colour_keyed": (colours.favourite_colour_keyed_job, colours.FAVOURITE_COLOUR_KEYED_SQL),
    "colour_counts_as_of": (colours.colour_counts_as_of_job, colours.COLOUR_COUNTS_AS_OF_SQL),
    "vote_hourly_trend": (colours.vote_hourly_trend_job, colours.VOTE_HOURLY_TREND_SQL),
    "favourite_colour_keyed_changelog": (colours.favourite_colour_keyed_changelog_job,
                                         colours.FAVOURITE_COLOUR_KEYED_CHANGELOG_SQL),
    "colour_changelog_with_deletes": (colours.colour_changelog_with_deletes_job,
                                      colours.COLOUR_CHANGELOG_WITH_DELETES_SQL),
    "producer_delivery_audit": (logs.producer_delivery_audit_job, logs.PRODUCER_DELIVERY_AUDIT_SQL),
    "reconcile_invoice_totals": (invoices.reconcile_invoice_totals_job, invoices.RECONCILE_INVOICE_TOTALS_SQL),
    "count_records_by_key": (transactions.count_records_by_key_job, transactions.COUNT_RECORDS_BY_KEY_SQL),
    "key_partition_check": (transactions.key_partition_check_job, transactions.KEY_PARTITION_CHECK_SQL),
    "drop_transaction_redeliveries": (transactions.drop_transaction_redeliveries_job,
                                      transactions.DROP_TRANSACTION_REDELIVERIES_SQL),
    "replay_from_offsets": (transactions.replay_from_offsets_job, transactions.REPLAY_FROM_OFFSETS_SQL),
    "replay_from_time": (transactions.replay_from_time_job, transactions.REPLAY_FROM_TIME_SQL),
    "read_transaction_log": (transactions.read_transaction_log_job, transactions.READ_TRANSACTION_LOG_SQL),
    "account_balances": (transactions.account_balances_job, transactions.ACCOUNT_BALANCES_SQL),
    "account_statements": (transactions.account_statements_job, transactions.ACCOUNT_STATEMENTS_SQL),
    "erase_deleted_accounts": (logs.erase_deleted_accounts_job, logs.ERASE_DELETED_ACCOUNTS_SQL),
    "items_bought_together": (baskets.items_bought_together_job, baskets.ITEMS_BOUGHT_TOGETHER_SQL),
    "balance_as_of_time": (transactions.balance_as_of_time_job, transactions.BALANCE_AS_OF_TIME_SQL),
    "transaction_windows": (transactions.transaction_windows_job, transactions.TRANSACTION_WINDOWS_SQL),
    "transaction_sliding_windows": (transactions.transaction_sliding_windows_job,
                                    transactions.TRANSACTION_SLIDING_WINDOWS_SQL),
    "account_balance_updates": (transactions.account_balance_updates_job,
                                transactions.ACCOUNT_BALANCE_UPDATES_SQL),
    "transaction_quarantine": (transactions.transaction_quarantine_job, transactions.TRANSACTION_QUARANTINE_SQL),
    "late_transactions": (transactions.late_transactions_job, transactions.LATE_TRANSACTIONS_SQL),
    "quarantine_by_reason_hourly": (transactions.quarantine_by_reason_hourly_job,
                                    transactions.QUARANTINE_BY_REASON_HOURLY_SQL),
    "stamp_event_time": (transactions.stamp_event_time_job, transactions.STAMP_EVENT_TIME_SQL),
    "account_sessions": (transactions.account_sessions_job, transactions.ACCOUNT_SESSIONS_SQL),
    "decode_transactions_json": (transactions.decode_transactions_json_job,
                                 transactions.DECODE_TRANSACTIONS_JSON_SQL),
    "decode_transaction_records": (transactions.decode_transaction_records_job,
                                   transactions.DECODE_TRANSACTION_RECORDS_SQL),
    "route_invoices": (invoices.route_invoices_job, invoices.ROUTE_INVOICES_SQL),
    "notify_invoice_routes": (invoices.notify_invoice_routes_job, invoices.NOTIFY_INVOICE_ROUTES_SQL),
    "invoice_validity_by_store": (invoices.invoice_validity_by_store_job,
                                  invoices.INVOICE_VALIDITY_BY_STORE_SQL),
    "prime_invoices": (invoices.prime_invoices_job, invoices.PRIME_INVOICES_SQL),
    "drop_invoice_redeliveries": (invoices.drop_invoice_redeliveries_job,
                                  invoices.DROP_INVOICE_REDELIVERIES_SQL),
    "reward_point_totals": (invoices.reward_point_totals_job, invoices.REWARD_POINT_TOTALS_SQL),
    "loyalty_rewards": (invoices.loyalty_rewards_job, invoices.LOYALTY_REWARDS_SQL),
    "store_hourly_sales": (invoices.store_hourly_sales_job, invoices.STORE_HOURLY_SALES_SQL),
    "item_sales_by_store": (invoices.item_sales_by_store_job, invoices.ITEM_SALES_BY_STORE_SQL),
    "end_offsets": (logs.end_offsets_job, logs.END_OFFSETS_SQL),
    "partition_skew": (logs.partition_skew_job, logs.PARTITION_SKEW_SQL),
    "transaction_schema_drift": (logs.transaction_schema_drift_job, logs.TRANSACTION_SCHEMA_DRIFT_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    return v


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_plan_matches_reference_sql(spark, folder, duck, name):
    job, sql = CASES[name]
    got = collections.Counter(tuple(_norm(v) for v in r) for r in job(spark, folder).collect())
    exp = collections.Counter(tuple(_norm(v) for v in r) for r in duck.execute(sql).fetchall())
    assert got == exp
