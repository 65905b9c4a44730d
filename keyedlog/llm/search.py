"""Ranked search turned round: documents stream past an index of the queries.

The queries are few and known, the documents are many.  So the inverted index
is built over the terms of the queries and broadcast, and each document's term
counts run through it once: they add to the scores of the queries that share a
term.  A task keeps a heap of the best documents for each query, and the heaps
are merged in the end.  Documents are never shuffled.

The index is broadcast in blocks of bounded size.  More queries than fit in a
block take further passes over the documents.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from keyedlog.llm.common import saved, table

#: Documents returned for each query.
TOP = 20
#: Most distinct terms, summed over the queries, of a broadcast index.
POSTINGS = 1_000_000
#: Heaps that are merged in one group at first.
_HEAPS = 1000
#: ASCII letters and digits and all other characters make up terms; A-Z count as a-z.
_TERMS = bytes(32 if b < 128 and not chr(b).isalnum() else b + 32 if 65 <= b <= 90 else b for b in range(256))


def term_counts(text: bytes | None) -> Counter[bytes]:
    return Counter((text or b"").translate(_TERMS).split())


def _blocks(items: DataFrame, postings: int) -> Iterator[list[tuple[object, Counter[bytes]]]]:
    """The queries with their term counts, in lists of bounded size."""
    block, size = [], 0
    for row in items.select("item_id", F.encode("text", "UTF-8").alias("text")).toLocalIterator():
        terms = term_counts(row.text)
        if block and size + len(terms) > postings:
            yield block
            block, size = [], 0
        block.append((row.item_id, terms))
        size += len(terms)
    if block:
        yield block


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Counter[bytes]]]:
    for rows in batches:
        for doc_id, text in zip(rows.column(0), rows.column(1).cast(pa.large_binary())):
            yield doc_id.as_py(), term_counts(text.as_py())


def _totals(docs: DataFrame, terms: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms in all documents, and documents holding each of ``terms``."""
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = known.value
        held, filled, total = np.zeros(len(index), np.int64), 0, 0
        for _, counts in _texts(batches):
            filled += bool(counts)
            total += counts.total()
            held[[index[t] for t in counts.keys() & index.keys()]] += 1
        places = np.flatnonzero(held)
        yield pa.record_batch([pa.array(np.concatenate(([-2, -1], places))),
                               pa.array(np.concatenate(([filled, total], held[places])))], ["term", "n"])

    sums = {r.term: r.n for r in docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return sums.get(-2, 0), sums.get(-1, 0), np.array([sums.get(i, 0) for i in range(len(terms))], np.int64)


def _best(docs: DataFrame, block: list[tuple[object, Counter[bytes]]], top: int) -> DataFrame:
    """``query, doc_id, score`` of the best documents for each query of a block, by place in it."""
    terms = {t: i for i, t in enumerate(dict.fromkeys(t for _, counts in block for t in counts))}
    n_docs, n_terms, held = _totals(docs, terms)
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held]
    postings: list[tuple[list[int], list[int]]] = [([], []) for _ in terms]
    for query, (_, counts) in enumerate(block):
        for term, times in counts.items():
            queries, gains = postings[terms[term]]
            queries.append(query)
            gains.append(times * weights[terms[term]])
    index = {t: (np.array(postings[i][0], np.int32), np.array(postings[i][1], np.int64)) for t, i in terms.items()}
    shared = docs.sparkSession.sparkContext.broadcast(index)
    n_queries = len(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        heaps: list[list[tuple]] = [[] for _ in range(n_queries)]
        # the score that gets a document into a full heap
        least = np.ones(n_queries, np.int64)
        for doc_id, counts in _texts(batches):
            found = counts.keys() & index.keys()
            if not found:
                continue
            length = 75 + 25 * counts.total() * n_docs // n_terms
            queries = np.concatenate([index[t][0] for t in found])
            gains = np.concatenate([index[t][1] * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * length)) for t in found])
            scores = np.zeros(n_queries, np.int64)
            np.add.at(scores, queries, gains)
            for query in np.flatnonzero(scores >= least).tolist():
                heap, entry = heaps[query], (int(scores[query]), doc_id is not None, -(doc_id or 0))
                if len(heap) < top:
                    heapq.heappush(heap, entry)
                else:
                    heapq.heappushpop(heap, entry)
                if len(heap) == top:
                    least[query] = heap[0][0]
        rows = [(q, -d if known else None, s) for q, heap in enumerate(heaps) for s, known, d in heap]
        yield pa.record_batch([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["query", "doc_id", "score"])

    found = docs.mapInArrow(search, "query long, doc_id long, score long")
    return found.withColumn("part", F.floor(F.spark_partition_id() / _HEAPS))


def rank_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, top: int = TOP,
                   postings: int = POSTINGS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents for each text of ``items``.

    A term's weight falls with the number of documents that hold it, and its
    gain grows less and less with its occurrences in a document, the more so
    the longer the document is.  Only scores above 0 count, and of equal ones
    the smaller id is first, a null id last.  Repeated rows of ``items`` are
    one query, different texts with one id are queries of their own, and
    repeated rows of ``docs`` are documents of their own.  Null texts have no
    terms.  Empty tables give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    out = spark.createDataFrame([], f"item_id {dict(items.dtypes)['item_id']}, rank int, doc_id long, score long")
    for block in _blocks(items.select("item_id", "text").distinct(), postings):
        best = _best(docs, block, top)
        for group in (["query", "part"], ["query"]):
            order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
            best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        ids = spark.createDataFrame([(q, item_id) for q, (item_id, _) in enumerate(block)],
                                    f"query long, item_id {dict(items.dtypes)['item_id']}")
        out = out.unionAll(saved(spark, best.join(ids, "query").select("item_id", "rank", "doc_id", "score"), "ranks"))
    return out


def benchmark_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the corpus that are most like each benchmark item."""
    return rank_documents(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))
