"""Items that customers buy together, from the line items of invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.plans import invoices
from keyedlog.session import scratch_path
from keyedlog.sinks import writers
from keyedlog.sources import records as src


def baskets(inv: DataFrame) -> DataFrame:
    """``items``: the different item codes of each invoice, in code-point order.

    Redelivered invoices count once; null line items and codes are skipped.
    """
    firsts = invoices.first_invoices(inv.select("invoice_number", "line_items", *invoices.LOG_ORDER))
    codes = F.array_compact(F.transform("line_items", lambda i: i["item_code"]))
    return firsts.select(F.array_sort(F.array_distinct(F.coalesce(codes, F.array().cast("array<string>")))).alias("items"))


def bought_together(found: DataFrame) -> DataFrame:
    """Pairs of items with the invoices that hold both, and the ``lift`` over chance.

    A basket's pairs are made one item at a time and counted before the
    shuffle, so what moves grows with the different pairs.  ``found`` is read
    three times and should be a written table.
    """
    single = found.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    pairs = (found.select("items", F.posexplode("items").alias("i", "item_a"))
             .select("item_a", F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together")))
    a, b = (single.select(F.col("item").alias(f"item_{x}"), F.col("n").alias(f"invoices_{x}")) for x in "ab")
    # as doubles: the products pass 64 bits where there are very many invoices
    chance = F.col("invoices_a").cast("double") * F.col("invoices_b")
    return pairs.join(a, "item_a").join(b, "item_b").select(
        "item_a", "item_b", "together", "invoices_a", "invoices_b",
        (F.col("together") * F.lit(float(found.count())) / chance).alias("lift"))


def items_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    found = baskets(src.read_table(spark, folder, "pos_invoices"))
    return bought_together(writers.stage(found, scratch_path(spark, "baskets")))


# Reference SQL (DuckDB, tables as views), used to test the plan above.

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH f AS (""" + invoices.FIRST_INVOICES_SQL + """),
i AS (SELECT DISTINCT invoice_number, li.item_code AS item
      FROM (SELECT invoice_number, unnest(line_items) AS li FROM f) WHERE li.item_code IS NOT NULL),
n AS (SELECT item, count(*) AS n FROM i GROUP BY item),
p AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS together
      FROM i a JOIN i b ON a.invoice_number = b.invoice_number AND a.item < b.item GROUP BY ALL)
SELECT item_a, item_b, together, a.n AS invoices_a, b.n AS invoices_b,
       CAST(together AS DOUBLE) * (SELECT count(*) FROM f) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM p JOIN n a ON a.item = item_a JOIN n b ON b.item = item_b
"""
