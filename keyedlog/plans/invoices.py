"""Point-of-sale invoice jobs: routing, loyalty rewards, de-duplication, sales.

Invoices arrive from two source topics that are read as one input.  Each
record has a log position ``(source_topic, partition, offset)``; a segment
read twice repeats a position (exact copies), while a producer redelivery
repeats an invoice at a *later* position with an identical payload.  Jobs
state which of the two they remove.

Log order is ``(timestamp, source_topic, partition, offset)``.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.functions import timeframes
from keyedlog.operators import records as rec
from keyedlog.operators import scans
from keyedlog.session import scratch_path
from keyedlog.sinks import writers
from keyedlog.sources import records as src

POSITION = ("source_topic", "partition", "offset")
LOG_ORDER = ("timestamp", "source_topic", "partition", "offset")
#: Reward points per unit of invoice amount (2%).
POINTS_RATE = "0.02"
HOME_DELIVERY = "HOME-DELIVERY"


def invalid_invoice() -> Column:
    """An invoice that cannot be delivered: no delivery type, or a home
    delivery without an address or contact number (exact, untrimmed)."""
    contact = F.col("delivery_address.contact_number")
    return (F.col("delivery_type").isNull()
            | ((F.col("delivery_type") == F.lit(HOME_DELIVERY))
               & (F.col("delivery_address").isNull() | contact.isNull() | (contact == F.lit("")))))


def routed_records(invoices: DataFrame) -> DataFrame:
    """Every record with a ``route`` of 'valid' or 'invalid'."""
    return rec.route(invoices, [(invalid_invoice(), "invalid")], default="valid")


def routed(invoices: DataFrame) -> DataFrame:
    """Each distinct position with a ``route`` of 'valid' or 'invalid'."""
    return routed_records(rec.distinct_positions(invoices, POSITION))


def route_records(routes: DataFrame) -> DataFrame:
    """Routed invoices as records keyed by store id with the whole payload as JSON."""
    payload = [c for c in routes.columns if c != "route"]
    return routes.select(
        "route", F.encode(F.col("store_id"), "UTF-8").alias("key"),
        F.encode(F.to_json(F.struct(*payload)), "UTF-8").alias("value"),
        F.col("source_topic").alias("topic"), "partition", "offset", "timestamp")


def write_routes(routes: DataFrame, output: str) -> None:
    """Write valid and invalid records to ``<output>/route=valid`` and
    ``<output>/route=invalid``, in one pass."""
    route_records(routes).write.partitionBy("route").parquet(output)


def read_routes(records: DataFrame) -> DataFrame:
    """The route of each written record, with its invoice and store."""
    payload = F.from_json(F.decode("value", "UTF-8"), "invoice_number long, store_id string")
    return (records.withColumn("payload", payload)
            .select(F.col("topic").alias("source_topic"), "partition", "offset",
                    "payload.invoice_number", "payload.store_id", "route"))


#: What a receiver of :func:`route_message` holds of a record.
ROUTE_RECEIPT = "source_topic string, partition int, offset long, store_id string, message string"


def route_message(record: dict) -> dict:
    """The message that tells a store which way its invoice went."""
    return {**record, "message": f"{record['route']} record - {record['invoice_number']}"}


def complete_invalid(invoices: DataFrame, block_seconds: int | None = None) -> DataFrame:
    """Invalid records with the customer's last known contact number filled in.

    The number comes from the customer's latest earlier record, in log order,
    that has one, and ``from_invoice`` names its invoice.  A record for which
    one is found becomes ``valid``; those without a delivery type or address
    stay ``invalid``.  The look-up is a running maximum over positions, which
    is split by time where a customer has very many records.
    """
    d = rec.distinct_positions(invoices, POSITION)
    contact = F.col("delivery_address.contact_number")
    known = F.when(contact != "", F.struct(*LOG_ORDER, contact.alias("number"), "invoice_number"))
    seen = scans.running_aggregate(d, ["customer_id"], list(LOG_ORDER), {"_last": ("max", known)},
                                   block=timeframes.floor_time("timestamp", block_seconds) if block_seconds else None)
    found = F.col("delivery_type").isNotNull() & F.col("delivery_address").isNotNull() & F.col("_last").isNotNull()
    address = F.col("delivery_address").withField("contact_number", F.col("_last.number"))
    return (seen.filter(invalid_invoice()).withColumn("_found", found)
            .withColumn("delivery_address", F.when(F.col("_found"), address).otherwise(F.col("delivery_address")))
            .withColumn("from_invoice", F.when(F.col("_found"), F.col("_last.invoice_number")))
            .withColumn("route", F.when(F.col("_found"), "valid").otherwise("invalid")).drop("_found", "_last"))


def total_differences(invoices: DataFrame) -> DataFrame:
    """Every invoice, once, with its ``difference`` from its line items and
    whether an item is wrong in itself (``wrong_item``)."""
    def wrong(i: Column) -> Column:
        return ~F.coalesce(i["total_value"] == i["item_price"] * i["item_qty"], F.lit(False))

    total = F.aggregate("line_items", F.lit(0).cast("decimal(38,2)"),
                        lambda s, i: (s + F.coalesce(i["total_value"], F.lit(0))).cast("decimal(38,2)"))
    firsts = first_invoices(invoices.select("invoice_number", "store_id", "total_amount", "line_items", *LOG_ORDER))
    return firsts.select("invoice_number", "store_id", "total_amount",
                         (F.col("total_amount") - total).cast("decimal(38,2)").alias("difference"),
                         F.exists("line_items", wrong).alias("wrong_item"))


def first_invoices(invoices: DataFrame) -> DataFrame:
    """One row per invoice number: its first appearance in log order."""
    return rec.first_per_id(invoices, ["invoice_number"], list(LOG_ORDER))


def prime_invoices(invoices: DataFrame, customer_type: str = "PRIME") -> DataFrame:
    """Invoices whose customer type equals ``customer_type`` exactly."""
    return invoices.filter(F.col("customer_type") == F.lit(customer_type))


def points(rate: str = POINTS_RATE) -> Column:
    """Exact reward points of an invoice."""
    return (F.col("total_amount") * F.lit(rate).cast("decimal(3,2)")).cast("decimal(38,4)")


def vouchers(threshold: str = "50", rate: str = POINTS_RATE) -> Callable:
    """Logic that collects a customer's points and issues a voucher when they
    reach ``threshold``; the balance then restarts at 0.

    For :func:`keyedlog.streaming.jobs.customer_logic_stream` with the state
    :data:`VOUCHER_STATE` and the notifications :data:`VOUCHERS`.
    """
    limit, share = Decimal(threshold), Decimal(rate)

    def collect(state: tuple | None, rows: pd.DataFrame) -> tuple[tuple, pd.DataFrame]:
        balance, notes = state[0] if state else Decimal(0), []
        for number, customer, amount in zip(rows["invoice_number"], rows["customer_id"], rows["total_amount"]):
            earned = amount * share
            issued = balance + earned >= limit
            balance = Decimal(0) if issued else balance + earned
            notes.append((number, customer, earned, issued, balance))
        return (balance,), pd.DataFrame(notes, columns=["invoice_number", "customer_id", "points", "voucher", "balance"])
    return collect


VOUCHER_STATE = "balance decimal(38,4)"
VOUCHERS = ("invoice_number long, customer_id string, points decimal(38,4), voucher boolean, "
            "balance decimal(38,4)")


def reward_points(invoices: DataFrame, customer_type: str = "PRIME",
                  rate: str = POINTS_RATE) -> DataFrame:
    """Rewarded invoices with their exact ``points`` (DECIMAL(38,4)).

    Each invoice number counts once, as its first appearance says; then only
    the given customer type earns points.
    """
    firsts = first_invoices(invoices.select("invoice_number", "customer_id", "customer_type",
                                            "total_amount", *LOG_ORDER))
    kept = prime_invoices(firsts, customer_type)
    return kept.withColumn("points", points(rate))


def loyalty_notifications(rewarded: DataFrame, block_seconds: int | None = None) -> DataFrame:
    """One notification per rewarded invoice with the customer's running
    point total in log order.

    The running sum is blocked by ranges of record time sized to the data,
    so a hot customer is spread over many tasks (see
    :mod:`keyedlog.operators.scans`).
    """
    if block_seconds is None:
        block_seconds = scans.time_block_seconds(rewarded.select("timestamp"), "timestamp")
    out = scans.running_aggregate(
        rewarded, ["customer_id"], list(LOG_ORDER),
        {"total_points": ("sum", F.col("points"))},
        block=timeframes.floor_time("timestamp", block_seconds) if block_seconds else None)
    return out.select("invoice_number", "customer_id", "points",
                      F.col("total_points").cast("decimal(38,4)").alias("total_points"))


def point_totals(rewarded: DataFrame) -> DataFrame:
    """Current point balance per customer."""
    return rewarded.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("points").cast("decimal(38,4)").alias("total_points"))


def validity_by_store(routes: DataFrame) -> DataFrame:
    g = routes.groupBy("store_id").agg(
        F.count(F.when(F.col("route") == "valid", 1)).alias("valid"),
        F.count(F.when(F.col("route") == "invalid", 1)).alias("invalid"))
    return g.withColumn("invalid_share",
                        (F.col("invalid") / (F.col("valid") + F.col("invalid"))).cast("double"))


def hourly_sales(invoices: DataFrame) -> DataFrame:
    """Invoices and exact totals per store and hour of creation, each
    invoice counted once."""
    firsts = first_invoices(invoices.select("invoice_number", "store_id", "created_time",
                                            "total_amount", *LOG_ORDER))
    return (firsts.withColumn("hour_start", timeframes.floor_time("created_time", 3600))
            .groupBy("store_id", "hour_start")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum("total_amount").cast("decimal(28,2)").alias("total")))


def item_sales(invoices: DataFrame) -> DataFrame:
    """Line-item sales per store and item code, each invoice counted once:
    ``store_id, item_code, invoices, quantity, value`` (exact decimal)."""
    firsts = first_invoices(invoices.select("invoice_number", "store_id", "line_items", *LOG_ORDER))
    items = firsts.select("invoice_number", "store_id", F.explode("line_items").alias("li"))
    return (items.groupBy("store_id", F.col("li.item_code").alias("item_code"))
            .agg(F.countDistinct("invoice_number").alias("invoices"),
                 F.sum("li.item_qty").cast("long").alias("quantity"),
                 F.sum("li.total_value").cast("decimal(28,2)").alias("value")))


def assign_customer_partitions(invoices: DataFrame, n: int, shuffle: bool = True) -> DataFrame:
    """Give each distinct position a ``target_partition`` from its customer."""
    d = rec.distinct_positions(invoices, POSITION)
    return rec.partition_by_field(d, "customer_id", n, shuffle=shuffle)


# Reference SQL (DuckDB, tables as views), used to test the plans above.

ROUTE_INVOICES_SQL = """
SELECT source_topic, "partition", "offset", invoice_number, store_id,
       CASE WHEN delivery_type IS NULL
              OR (delivery_type = 'HOME-DELIVERY'
                  AND (delivery_address IS NULL OR delivery_address.contact_number IS NULL
                       OR delivery_address.contact_number = ''))
            THEN 'invalid' ELSE 'valid' END AS route
FROM (SELECT *, row_number() OVER (PARTITION BY source_topic, "partition", "offset") AS rn
      FROM pos_invoices)
WHERE rn = 1
"""

NOTIFY_INVOICE_ROUTES_SQL = """
SELECT source_topic, "partition", "offset", store_id, route || ' record - ' || invoice_number AS message
FROM (""" + ROUTE_INVOICES_SQL + """)
"""

INVOICE_VALIDITY_BY_STORE_SQL = """
WITH r AS (""" + ROUTE_INVOICES_SQL + """)
SELECT store_id, CAST(count(*) FILTER (WHERE route = 'valid') AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE route = 'invalid') AS BIGINT) AS invalid,
       CAST(count(*) FILTER (WHERE route = 'invalid') AS DOUBLE) / count(*) AS invalid_share
FROM r GROUP BY store_id
"""

PRIME_INVOICES_SQL = """
SELECT source_topic, "partition", "offset", invoice_number, customer_id, total_amount
FROM pos_invoices WHERE customer_type = 'PRIME'
"""

FIRST_INVOICES_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_number
                 ORDER BY "timestamp", source_topic, "partition", "offset") AS rn FROM pos_invoices)
WHERE rn = 1
"""

DROP_INVOICE_REDELIVERIES_SQL = """
SELECT invoice_number, source_topic, "partition", "offset", store_id, customer_id, total_amount
FROM (""" + FIRST_INVOICES_SQL + """)
"""

REWARD_POINT_TOTALS_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS invoices,
       CAST(sum(CAST(total_amount AS DECIMAL(38,4)) * 0.02) AS DECIMAL(38,4)) AS total_points
FROM (""" + FIRST_INVOICES_SQL + """) WHERE customer_type = 'PRIME'
GROUP BY customer_id
"""

LOYALTY_REWARDS_SQL = """
SELECT invoice_number, customer_id,
       CAST(CAST(total_amount AS DECIMAL(38,4)) * 0.02 AS DECIMAL(38,4)) AS points,
       CAST(sum(CAST(total_amount AS DECIMAL(38,4)) * 0.02) OVER (
         PARTITION BY customer_id ORDER BY "timestamp", source_topic, "partition", "offset"
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS total_points
FROM (""" + FIRST_INVOICES_SQL + """) WHERE customer_type = 'PRIME'
"""

STORE_HOURLY_SALES_SQL = """
SELECT store_id, to_timestamp(floor(epoch(created_time) / 3600) * 3600) AS hour_start,
       CAST(count(*) AS BIGINT) AS invoices, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total
FROM (""" + FIRST_INVOICES_SQL + """)
GROUP BY ALL
"""

ITEM_SALES_BY_STORE_SQL = """
SELECT store_id, li.item_code AS item_code, CAST(count(DISTINCT invoice_number) AS BIGINT) AS invoices,
       CAST(sum(li.item_qty) AS BIGINT) AS quantity, CAST(sum(li.total_value) AS DECIMAL(28,2)) AS value
FROM (SELECT invoice_number, store_id, unnest(line_items) AS li FROM (""" + FIRST_INVOICES_SQL + """))
GROUP BY ALL
"""


RECONCILE_INVOICE_TOTALS_SQL = """
WITH i AS (SELECT store_id, total_amount - coalesce(list_sum([x.total_value FOR x IN line_items]), 0) AS difference,
                  len([x FOR x IN line_items IF NOT coalesce(x.total_value = x.item_price * x.item_qty, false)]) > 0 AS wrong
           FROM (""" + FIRST_INVOICES_SQL + """))
SELECT store_id, count(*) AS invoices, count(*) FILTER (WHERE wrong) AS wrong_items,
       count(*) FILTER (WHERE difference <> 0) AS wrong_totals, CAST(sum(difference) AS DECIMAL(38,2)) AS difference
FROM i GROUP BY store_id
"""


# Entry points over a folder of stored topics -------------------------------------------

def _inv(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_table(spark, folder, "pos_invoices")


def route_invoices_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The route of every invoice record, read back from the valid and invalid outputs."""
    output = output or scratch_path(spark, "invoice-routes")
    write_routes(routed(_inv(spark, folder)), output)
    written = spark.read.schema("value binary, topic string, partition int, offset long, route string").parquet(output)
    return read_routes(written)


def notify_invoice_routes_job(spark: SparkSession, folder: str, action: Callable[[dict], dict] = route_message,
                              receipt: str = ROUTE_RECEIPT, output: str | None = None) -> DataFrame:
    """Run ``action`` on every routed invoice record and return its receipts.

    A record has its position, ``invoice_number``, ``store_id`` and ``route``.
    See :func:`keyedlog.sinks.writers.deliver` for failures and repeated calls.
    """
    records = routed(_inv(spark, folder)).select(*POSITION, "invoice_number", "store_id", "route")
    return writers.deliver(records, action, receipt, output)


def complete_invalid_invoices_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Completed records, written to the valid and invalid outputs and read back."""
    inv = _inv(spark, folder)
    output = output or scratch_path(spark, "completed-invoices")
    write_routes(complete_invalid(inv, scans.time_block_seconds(inv.select("timestamp"), "timestamp")), output)
    payload = F.from_json(F.decode("value", "UTF-8"), "invoice_number long, store_id string, from_invoice long, "
                                                      "delivery_address struct<contact_number string>")
    written = spark.read.schema("value binary, topic string, partition int, offset long, route string").parquet(output)
    return written.withColumn("p", payload).select(
        F.col("topic").alias("source_topic"), "partition", "offset", "p.invoice_number", "p.store_id",
        F.when(F.col("route") == "valid", F.col("p.delivery_address.contact_number")).alias("contact_number"),
        "p.from_invoice", "route")


def reconcile_invoice_totals_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Differences between invoices and their line items per store.

    The invoices that disagree are written to ``output``.
    """
    checked = writers.stage(total_differences(_inv(spark, folder)), scratch_path(spark, "checked-invoices"))
    writers.publish(checked.filter("wrong_item or difference <> 0"), "wrong-invoices", output)
    return checked.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("invoices"), F.count_if("wrong_item").alias("wrong_items"),
        F.count_if(F.col("difference") != 0).alias("wrong_totals"),
        F.sum("difference").cast("decimal(38,2)").alias("difference"))


def invoice_validity_by_store_job(spark: SparkSession, folder: str) -> DataFrame:
    return validity_by_store(routed(_inv(spark, folder)))


def prime_invoices_job(spark: SparkSession, folder: str) -> DataFrame:
    return prime_invoices(_inv(spark, folder)).select(
        *POSITION, "invoice_number", "customer_id", "total_amount")


def drop_invoice_redeliveries_job(spark: SparkSession, folder: str) -> DataFrame:
    inv = _inv(spark, folder).select("invoice_number", "store_id", "customer_id", "total_amount",
                                     *LOG_ORDER)
    return first_invoices(inv).select("invoice_number", *POSITION, "store_id", "customer_id",
                                      "total_amount")


def loyalty_rewards_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Reward notifications, written to an output with the customer as key."""
    inv = _inv(spark, folder)
    # block length from the raw record times: one column, no de-duplication
    seconds = scans.time_block_seconds(inv.select("timestamp"), "timestamp")
    notifications = loyalty_notifications(reward_points(inv), block_seconds=seconds)
    return writers.publish(notifications, "reward-notifications", output)


def reward_point_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return point_totals(reward_points(_inv(spark, folder)))


def store_hourly_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_sales(_inv(spark, folder))


def item_sales_by_store_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_sales(_inv(spark, folder))


def partition_invoices_by_customer_job(spark: SparkSession, folder: str, n: int = 8,
                                       output: str | None = None) -> DataFrame:
    """Write the invoices to ``n`` partitions, each customer to one; any number of tasks may write to each."""
    placed = assign_customer_partitions(_inv(spark, folder), n, shuffle=False)
    return writers.publish(placed, "customer-partitions", output, ["target_partition"]).select(
        *POSITION, "customer_id", "target_partition")
