"""What the batch jobs leave in their output folders."""

from __future__ import annotations

import logging

import pytest
from pyspark.sql import functions as F

from keyedlog.plans import colours, invoices, transactions, words
from keyedlog.sources import records as src


def rows(df):
    return sorted(map(repr, df.collect()))


def test_counts_are_written(spark, folder, tmp_path):
    for job in (words.word_count_job, colours.favourite_colour_lines_job, colours.favourite_colour_keyed_job,
                transactions.encode_balance_records_job, invoices.loyalty_rewards_job):
        path = str(tmp_path / job.__name__)
        result = job(spark, folder, path)
        written = spark.read.parquet(path)
        assert written.count() > 0 and rows(written) == rows(result)


def test_changelog_is_written_in_order(spark, folder, tmp_path):
    path = tmp_path / "changes"
    colours.favourite_colour_lines_changelog_job(spark, folder, str(path))
    written = [(r.seq, r.step) for part in sorted(path.glob("part-*"))
               for r in spark.read.parquet(str(part)).collect()]
    assert written and written == sorted(written)


def test_bad_payloads_are_kept_apart(spark, folder, tmp_path):
    balances, bad, decoded = (str(tmp_path / n) for n in ("balances", "bad", "decoded"))
    transactions.account_balances_job(spark, folder, balances, bad)
    expected = rows(transactions.transaction_quarantine_job(spark, folder))
    assert expected and rows(spark.read.parquet(bad)) == expected
    good = transactions.decode_transactions_json_job(spark, folder, decoded)
    written = spark.read.parquet(decoded)
    assert written.where("valid = 'true'").count() == good.count()
    rejected = written.where("valid = 'false'").select("topic", "partition", "offset", "key", "value", "reason")
    assert rows(rejected) == expected


def test_invoices_are_written_by_route_and_by_customer(spark, folder, tmp_path):
    routes, placed = str(tmp_path / "routes"), str(tmp_path / "placed")
    result = invoices.route_invoices_job(spark, folder, routes)
    written = spark.read.parquet(routes)
    assert {r.route for r in written.select("route").distinct().collect()} == {"valid", "invalid"}
    assert written.count() == result.count()
    store = F.get_json_object(F.col("value").cast("string"), "$.store_id")
    assert written.where(~F.col("key").cast("string").eqNullSafe(store)).isEmpty()
    invoices.partition_invoices_by_customer_job(spark, folder, output=placed)
    places = spark.read.parquet(placed).groupBy("customer_id").agg(F.count_distinct("target_partition").alias("n"))
    assert places.where("n > 1").isEmpty() and places.count() > 0


def test_log_is_read_after_saved_progress(spark, folder, tmp_path):
    log = src.read_table(spark, folder, "txn_log")
    half = src.start_offsets_midpoint(log).select(
        F.lit("bank-transactions").alias("topic"), "partition", F.col("start_offset").alias("offset"))
    half.write.parquet(str(tmp_path / "progress"))
    rest = transactions.read_transaction_log_job(spark, folder, str(tmp_path / "progress"))
    ends = {r.partition: r.offset for r in half.collect()}
    wanted = sum(r.offset > ends[r.partition] for r in log.select("partition", "offset").collect())
    assert 0 < wanted == rest.count()


def test_vote_metrics_are_reported(spark, folder, caplog):
    caplog.set_level(logging.INFO, logger="keyedlog")
    lines = colours.tap_vote_metrics_job(spark, folder)
    nulls = lines.where("value is null").count()
    assert f"'rows': {lines.count()}" in caplog.text and f"'null_values': {nulls}" in caplog.text


def test_every_routed_invoice_reaches_the_receiver_once(spark, folder, tmp_path):
    held = tmp_path / "receiver"
    held.mkdir()

    def send(record):
        name = f"{record['source_topic']}-{record['partition']}-{record['offset']}"
        (held / name).write_text(record["route"])
        return {"name": name}

    for _ in range(2):
        receipts = invoices.notify_invoice_routes_job(spark, folder, send, "name string")
        assert sorted(r.name for r in receipts.collect()) == sorted(p.name for p in held.iterdir())
    routes = invoices.route_invoices_job(spark, folder).collect()
    assert {f"{r.source_topic}-{r.partition}-{r.offset}": r.route for r in routes} == {
        p.name: p.read_text() for p in held.iterdir()}


def test_a_failing_action_ends_the_job(spark, odd):
    def refuse(record):
        if record["route"] == "invalid":
            raise ValueError("receiver is closed")
        return {"name": "sent"}

    with pytest.raises(Exception, match="receiver is closed"):
        invoices.notify_invoice_routes_job(spark, odd, refuse, "name string")
