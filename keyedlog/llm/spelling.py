"""Grouping spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced character turns one
into the other, and a rare word's form is its most frequent near word.  Near
words are found by dynamic programming over sorted lists: the edit matrix of a
word against a list is filled row by row, one row for each character, and
neighbours in the list share the rows of their common prefix.  Only the three
cells around the diagonal can hold a distance of at most one.  When all three
exceed it, every word with that prefix is skipped.

One edit leaves the first or the last half of a word as it is, so the
vocabulary is dealt out by its halves, and each list holds only words that
share one.  The lists are scanned side by side, and none depends on the size
of the whole vocabulary.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from keyedlog.llm.common import saved

#: Words have at least so many letters and occur at least so often.
LETTERS, TIMES = 6, 5
#: A form occurs at least so many times as often as its variant.
RATIO = 5
#: Distinct words that a task counts before it hands them on.
_COUNTED = 500_000
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_LAST = "\U0010FFFF"


def word_counts(docs: DataFrame, letters: int = LETTERS, times: int = TIMES) -> DataFrame:
    """``word, n`` for the words of ``docs.text``: runs of Latin letters, A-Z lower-cased."""
    runs = re.compile("[a-zÀ-ÿ]{%d,}" % letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for rows in batches:
            for text in rows.column(0).cast(pa.large_binary()):
                found.update(runs.findall((text.as_py() or b"").translate(_LOWER).decode()))
                if len(found) > _COUNTED:
                    yield counted()
                    found.clear()
        yield counted()

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= times))


def near_in_list(words: list[str]) -> Iterator[tuple[int, int]]:
    """Positions of all near pairs of a sorted list, each in both orders."""
    shared = [0] + [sum(1 for _ in takewhile(lambda c: c[0] == c[1], zip(a, b))) for a, b in zip(words, words[1:])]
    for q, query in enumerate(words):
        n = len(query)
        # rows[i]: distances of the first i characters to the query's first i - 1, i and i + 1
        rows, at, valid = [(2, 0, 1)], 0, 0
        while at < len(words):
            word = words[at]
            valid = min(valid, shared[at])
            del rows[valid + 1:]
            below, same, above = rows[-1]
            for i in range(valid, len(word)):
                c = word[i]
                left = min(below + (i < 1 or i > n or query[i - 1] != c), same + 1, 2)
                middle = min(same + (i >= n or query[i] != c), left + 1, above + 1, 2)
                right = min(above + (i + 1 >= n or query[i + 1] != c), middle + 1, 2)
                below, same, above = left, middle, right
                if left > 1 and middle > 1 and right > 1:
                    # no word that starts like this one can be near
                    at = bisect_left(words, word[:i + 1] + _LAST, at)
                    valid = i
                    break
                rows.append((left, middle, right))
            else:
                gap = n - len(word)
                if -1 <= gap <= 1 and (below, same, above)[gap + 1] == 1:
                    yield q, at
                valid = len(word)
                at += 1


def _near_words(lists: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, near, near_n`` from rows ``half, size, word, n`` sorted by half and size."""
    def pairs(half: str, size: int, rows: list[tuple[str, int]]) -> pa.RecordBatch:
        backwards = half.startswith("<")
        half = half[1:]
        times = {w[::-1] if backwards else w: (w, n) for w, n in rows}
        words = sorted(times)
        out = []
        for a, b in near_in_list(words) if len(words) > 1 else ():
            (word, _), (near, n) = times[words[a]], times[words[b]]
            # a pair belongs to the list of its shorter length, and to the one of
            # its first half if it shares both
            if min(len(word), len(near)) == size and not (backwards and word[:size // 2] == near[:size // 2]):
                out.append((word, near, n))
        return pa.record_batch([pa.array([r[i] for r in out], t) for i, t in enumerate((pa.string(), pa.string(), pa.int64()))],
                               ["word", "near", "near_n"])

    key, held = None, []
    for rows in lists:
        for half, size, word, n in zip(*(c.to_pylist() for c in rows.columns)):
            if (half, size) != key:
                if len(held) > 1:
                    yield pairs(*key, held)
                key, held = (half, size), []
            held.append((word, n))
    if len(held) > 1:
        yield pairs(*key, held)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every ordered pair of near words of ``word, n``."""
    def halves(size) -> list:
        kept = F.floor(size / 2).cast("int")
        return [F.struct(F.concat(F.lit(">"), F.substr("word", F.lit(1), kept)).alias("half"), size.alias("size")),
                F.struct(F.concat(F.lit("<"), F.reverse(F.right("word", size - kept))).alias("half"), size.alias("size"))]

    length = F.char_length("word")
    placed = (words.select("word", "n", F.explode(F.array(*halves(length), *halves(length - 1))).alias("p"))
              .select("p.half", "p.size", "word", "n"))
    return (placed.repartition("half", "size").sortWithinPartitions("half", "size")
            .mapInArrow(_near_words, "word string, near string, near_n long"))


def spelling_forms(spark: SparkSession, docs: DataFrame, letters: int = LETTERS, times: int = TIMES,
                   ratio: int = RATIO) -> DataFrame:
    """Every frequent enough word of ``docs`` with the word that it is a variant of.

    Returns ``word, form, root, n, n_near, form_n``.  ``form`` is the near
    word that occurs most often (of several, the first in code-point order), if
    it occurs ``ratio`` times as often as the word, else null.  ``root`` is
    where the forms lead to, or the word itself.  ``n_near`` counts the near
    words.  Null and empty texts hold no words, repeated rows count again, and
    an empty table gives no rows.
    """
    words = saved(spark, word_counts(docs, letters, times), "words")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").withColumn("is_variant", F.col("best.near_n") >= ratio * F.col("n"))
    forms = saved(spark, found.select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(F.col("is_variant"), F.col("best.near")).alias("form"),
        F.when(F.col("is_variant"), F.col("best.near_n")).alias("form_n")), "forms")
    # each round doubles the steps taken; frequencies rise along the way, so it ends
    roots = saved(spark, forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = saved(spark, roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = ahead.select("word", "root")
        if ahead.where("moved").isEmpty():
            break
    return (forms.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
