"""Run a batch job over a folder of stored topics and write its result.

    python -m keyedlog.cli JOB --input DIR --output DIR [--master URL]
    python -m keyedlog.cli --list

``--input`` holds the stored topics as ``<name>.parquet``; the result is
written as Parquet to ``--output``.  Jobs that keep intermediate tables
write them under ``spark.checkpoint.dir`` (pass ``--conf
spark.checkpoint.dir=...`` on shared storage).
"""

from __future__ import annotations

import argparse

from keyedlog.plans import baskets, colours, invoices, logs, transactions, words
from keyedlog.session import build_session

JOBS = {
    "word_count": words.word_count_job,
    "tokenize_lines": words.tokenize_lines_job,
    "lowercase_lines": words.lowercase_lines_job,
    "hourly_word_counts": words.hourly_word_counts_job,
    "encode_word_count_records": words.encode_word_count_records_job,
    "approx_distinct_words": words.approx_distinct_words_job,
    "approx_word_frequencies": words.approx_word_frequencies_job,
    "comma_lines": colours.comma_lines_job,
    "vote_colour_field": colours.vote_colour_field_job,
    "rekey_votes_by_user": colours.rekey_votes_by_user_job,
    "split_vote_lines": colours.split_vote_lines_job,
    "favourite_colour_lines": colours.favourite_colour_lines_job,
    "favourite_colour_lines_changelog": colours.favourite_colour_lines_changelog_job,
    "allowed_colour_votes": colours.allowed_colour_votes_job,
    "favourite_colour_keyed": colours.favourite_colour_keyed_job,
    "favourite_colour_keyed_changelog": colours.favourite_colour_keyed_changelog_job,
    "latest_vote_per_user": colours.latest_vote_per_user_job,
    "colour_counts_with_deletes": colours.colour_counts_with_deletes_job,
    "vote_table_changelog": colours.vote_table_changelog_job,
    "colour_changelog_with_deletes": colours.colour_changelog_with_deletes_job,
    "colour_counts_as_of": colours.colour_counts_as_of_job,
    "favourite_colour_lines_as_of": colours.favourite_colour_lines_as_of_job,
    "vote_hourly_trend": colours.vote_hourly_trend_job,
    "union_vote_sources": colours.union_vote_sources_job,
    "approx_distinct_voters_daily": colours.approx_distinct_voters_daily_job,
    "stage_user_votes": colours.stage_user_votes_job,
    "account_balances": transactions.account_balances_job,
    "account_statements": transactions.account_statements_job,
    "account_balance_updates": transactions.account_balance_updates_job,
    "transaction_quarantine": transactions.transaction_quarantine_job,
    "quarantine_by_reason_hourly": transactions.quarantine_by_reason_hourly_job,
    "decode_transaction_records": transactions.decode_transaction_records_job,
    "decode_transactions_json": transactions.decode_transactions_json_job,
    "count_records_by_key": transactions.count_records_by_key_job,
    "balance_as_of_time": transactions.balance_as_of_time_job,
    "drop_transaction_redeliveries": transactions.drop_transaction_redeliveries_job,
    "stamp_event_time": transactions.stamp_event_time_job,
    "stamp_append_time": transactions.stamp_append_time_job,
    "transaction_windows": transactions.transaction_windows_job,
    "transaction_sliding_windows": transactions.transaction_sliding_windows_job,
    "account_sessions": transactions.account_sessions_job,
    "late_transactions": transactions.late_transactions_job,
    "encode_balance_records": transactions.encode_balance_records_job,
    "key_partition_check": transactions.key_partition_check_job,
    "read_transaction_log": transactions.read_transaction_log_job,
    "replay_from_offsets": transactions.replay_from_offsets_job,
    "replay_from_time": transactions.replay_from_time_job,
    "compact_transaction_log": logs.compact_transaction_log_job,
    "route_invoices": invoices.route_invoices_job,
    "notify_invoice_routes": invoices.notify_invoice_routes_job,
    "invoice_validity_by_store": invoices.invoice_validity_by_store_job,
    "prime_invoices": invoices.prime_invoices_job,
    "drop_invoice_redeliveries": invoices.drop_invoice_redeliveries_job,
    "loyalty_rewards": invoices.loyalty_rewards_job,
    "reward_point_totals": invoices.reward_point_totals_job,
    "store_hourly_sales": invoices.store_hourly_sales_job,
    "item_sales_by_store": invoices.item_sales_by_store_job,
    "partition_invoices_by_customer": invoices.partition_invoices_by_customer_job,
    "end_offsets": logs.end_offsets_job,
    "partition_skew": logs.partition_skew_job,
    "reader_backlog": logs.reader_backlog_job,
    "erase_deleted_accounts": logs.erase_deleted_accounts_job,
    "convert_transactions_avro": logs.convert_transactions_avro_job,
    "items_bought_together": baskets.items_bought_together_job,
    "transaction_schema_drift": logs.transaction_schema_drift_job,
}


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="keyedlog", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job", nargs="?", choices=sorted(JOBS))
    p.add_argument("--input")
    p.add_argument("--output")
    p.add_argument("--master")
    p.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    p.add_argument("--list", action="store_true")
    a = p.parse_args(argv)
    if a.list or not a.job:
        print("\n".join(sorted(JOBS)))
        return
    conf = dict(kv.split("=", 1) for kv in a.conf)
    spark = build_session(a.master, app_name=f"keyedlog-{a.job}", conf=conf)
    JOBS[a.job](spark, a.input).write.mode("overwrite").parquet(a.output)


if __name__ == "__main__":
    main()
