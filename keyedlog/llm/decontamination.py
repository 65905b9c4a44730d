"""Benchmark decontamination: short test items inside long documents.

A document holds an item when it contains at least 80% of the item's distinct
five-word shingles.  Comparing whole documents with items by resemblance is
hopeless, because a short item is a tiny part of a long document, so the
search is for containment: every item is represented by a MinHash sketch, its
shingles with the smallest hashes.  Items are partitioned by size, and the
sketches of a partition are just long enough that a document holding enough of
an item must share at least one shingle with the sketch.  Documents that share
one are candidates, and are verified by counting all of the item's shingles.
An item of fewer than five words is one shingle of its own length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from keyedlog.llm.common import saved, small, table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def words_of(text: Column) -> Column:
    """The lower-cased words of a text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def sequences(width: int) -> Column:
    """Hashes of every ``width`` consecutive entries of the column ``words``, in order and with repeats."""
    starts = F.sequence(F.lit(0), F.size("words") - F.lit(width))
    hashed = F.transform(starts, lambda i: F.xxhash64(*[F.col("words")[i + k] for k in range(width)]))
    return F.when(F.size("words") >= width, hashed).otherwise(F.array().cast("array<bigint>"))


def item_shingles(items: DataFrame, item_id: str = "item_id", text: str = "text",
                  containment: float = CONTAINMENT) -> DataFrame:
    """``item_id, item_hash, width, shingle, item_size, sketched``: the distinct shingles of each item.

    Items are told apart by id and text, and partitioned by the power of two
    below their size.  With n the largest size in a partition, a document may
    lack (1 - containment) * n of an item's shingles, so a sketch of one more
    shingle cannot be missed.
    """
    width = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    hashed = sequences(SHINGLE_WORDS)
    for short in range(1, SHINGLE_WORDS):
        hashed = F.when(width == short, sequences(short)).otherwise(hashed)
    rows = (items.select(F.col(item_id).alias("item_id"), F.xxhash64(F.col(text)).alias("item_hash"), words_of(F.col(text)).alias("words"))
            .select("item_id", "item_hash", width.alias("width"), F.explode(hashed).alias("shingle")).distinct())
    item = Window.partitionBy("item_id", "item_hash")
    sized = rows.withColumn("item_size", F.count(F.lit(1)).over(item))
    partition = F.floor(F.log2(F.col("item_size")))
    largest = F.pow(F.lit(2.0), partition + 1) - 1
    sketch = F.floor(F.lit(1 - containment) * largest + F.lit(1e-9)) + 1
    return (sized.withColumn("sketched", F.row_number().over(item.orderBy("shingle")) <= sketch))


def find_contained(spark: SparkSession, docs: DataFrame, items: DataFrame,
                   containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id, text_hash, item_id, item_hash, matched, item_size`` for each item found in a document.

    ``docs`` needs ``doc_id`` and ``text``; documents and items are told apart
    by id and text, so repeated rows give one result, a null id is an id like
    others, and different texts with one item id are searched one by one.  Null
    texts, texts without words and empty tables match nothing.
    """
    parts = saved(spark, item_shingles(items, containment=containment), "benchmark-shingles")
    widths = sorted(r.width for r in parts.select("width").distinct().collect())
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    item = ["item_id", "item_hash"]

    def hits(some: DataFrame, wanted: DataFrame) -> DataFrame:
        shingles = F.concat(*map(sequences, widths or [SHINGLE_WORDS]))
        return (some.select("doc_id", "text_hash", words_of(F.col("text")).alias("words"))
                .select("doc_id", "text_hash", F.explode(shingles).alias("shingle"))
                .join(small(wanted, 2_000_000), "shingle"))

    candidates = saved(spark, hits(keyed, parts.where("sketched").select("shingle", *item))
                       .select("doc_id", "text_hash", *item).distinct(), "benchmark-candidates")
    found = candidates.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("text_hash") == F.col("__hash"))
    counted = (hits(keyed.join(small(found), same, "left_semi"), parts.select("shingle", *item, "item_size"))
               .groupBy("doc_id", "text_hash", *item, "item_size")
               .agg(F.count_distinct("shingle").alias("matched")))
    pair = (counted["doc_id"].eqNullSafe(candidates["doc_id"])
            & (counted["text_hash"] == candidates["text_hash"])
            & counted["item_id"].eqNullSafe(candidates["item_id"]) & (counted["item_hash"] == candidates["item_hash"]))
    return (counted.join(candidates, pair, "left_semi")
            .where(F.col("matched") >= F.lit(containment) * F.col("item_size") - F.lit(1e-9)))


def drop_contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = saved(spark, find_contained(spark, docs.select("doc_id", "text"), items)
                  .select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct(),
                  "contaminated")
    return docs.join(small(found), docs["doc_id"].eqNullSafe(F.col("__id"))
                     & (F.xxhash64(docs["text"]) == F.col("__hash")), "left_anti")


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document of the corpus.

    Returns ``doc_id, item_id, matched`` (distinct shingles of the item that
    the document has), ``item_size`` (all it could have) and ``containment``.
    """
    found = find_contained(spark, table(spark, folder, "documents").select("doc_id", "text"),
                           table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "matched", "item_size",
                        (F.col("matched") / F.col("item_size")).alias("containment"))
