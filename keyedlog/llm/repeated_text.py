"""Removing long repeated passages with a family of suffix arrays.

Every byte covered by a 200-byte string that also starts anywhere else is
removed.  Indexing each suffix would take many times the size of the text, so
suffixes are sampled by content: each 200-byte string marks the suffix in it
whose first 32 bytes have the smallest hash.  Equal strings mark the same
place, and neighbouring strings mostly share their mark, so one sampled
suffix stands for about 70 strings.  Its index entry has a ``seed``, the
fingerprint of the 32 bytes by which the array is ordered, and a ``context``,
the fingerprint of all the strings that it stands for.

The index is a logarithmic family.  Each batch of documents gets an array of
its own, which is scanned against the arrays already stored to find the long
matches: contexts that occur twice repeat as a whole, and where different
contexts share a seed, an exact comparison of their strings shows which of them
repeat.  Arrays made of equally many batches are then merged into one, so a
growing corpus has few arrays and an entry is rewritten seldom.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from keyedlog.llm.common import saved, small, table, text_blocks
from keyedlog.llm.hashing import BASE, INVERSE, mix, powers

#: Bytes of a repeated string, and of the start of a suffix that is its seed.
LENGTH, SEED = 200, 32
#: Batches in which a whole corpus is indexed.
BATCHES = 3
#: Contexts of one seed that are compared in one task; more are compared by a shuffle.
CONTEXTS_PER_TASK = 5000
#: Rows of one or two numbers up to which a side of a join is broadcast.
_NARROW_ROWS = 3_000_000

_PIECE = 1 << 20
_POSITION = np.uint64(_PIECE - 1)
_BYTE = np.random.default_rng(7).integers(0, 2 ** 64, 256, np.uint64)
_SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("stop", LongType())]))
_SAMPLE = "doc_id {0}, tag int, start long, stop long, mark long, seed long, context long"


def _sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def sample_suffixes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
    """``first, last, mark, seed, context`` of the sampled suffixes of some texts.

    Strings starting at ``first`` to ``last`` mark the suffix at ``mark``.
    ``data`` holds less than 1 MiB.
    """
    n, width = len(data), LENGTH - SEED + 1
    none = np.zeros(0, np.int64)
    if n < LENGTH:
        return none, none, none, none, none
    sums, inverse = _sums(data), powers(INVERSE, n)
    seeds = mix((sums[SEED:] - sums[:-SEED]) * inverse[:n - SEED + 1])
    # the smallest hash in each window, from running minima of blocks as wide as
    # a window; the position in the low bits breaks ties to the left
    order = seeds & ~_POSITION | np.arange(len(seeds), dtype=np.uint64)
    order = np.concatenate([order, np.full(-len(order) % width, ~np.uint64(0))]).reshape(-1, width)
    before = np.minimum.accumulate(order, 1).ravel()
    after = np.minimum.accumulate(order[:, ::-1], 1)[:, ::-1].ravel()
    strings = n - LENGTH + 1
    marks = (np.minimum(after[:strings], before[width - 1:width - 1 + strings]) & _POSITION).astype(np.int64)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:strings]
    starts = np.flatnonzero(np.arange(LENGTH, LENGTH + strings) <= ends)
    if not len(starts):
        return none, none, none, none, none
    marks = marks[starts]
    new = np.concatenate(([True], (np.diff(marks) != 0) | (np.diff(starts) != 1)))
    first, last, mark = starts[new], starts[np.concatenate((new[1:], [True]))], marks[new]
    shape = ((mark - first) * LENGTH + last - first).astype(np.uint64)
    context = mix((sums[last + LENGTH] - sums[first]) * inverse[first] + mix(shape))
    return first, last, mark, seeds[mark].view(np.int64), context.view(np.int64)


def _pieces(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts; a long text comes in overlapping pieces with their start."""
    for row, offsets, data in text_blocks(texts, _PIECE - LENGTH):
        for start in range(0, max(1, len(data)), _PIECE - LENGTH):
            piece = data[start:start + _PIECE - 1]
            yield row, start, np.array([0, len(piece)]) if len(offsets) == 2 else offsets, piece


def indexed_suffixes(docs: DataFrame) -> DataFrame:
    """The sampled suffixes of ``doc_id, tag, text``: which strings they stand for."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "tag", "start", "stop", "mark", "seed", "context"]
        for rows in batches:
            for row, begin, offsets, data in _pieces(rows.column(2)):
                first, last, mark, seed, context = sample_suffixes(offsets, data)
                inside = np.searchsorted(offsets, first, "right") - 1
                base = offsets[inside] - begin
                which = pa.array(row + inside)
                yield pa.record_batch([rows.column(0).take(which), rows.column(1).take(which), pa.array(first - base),
                                       pa.array(last + LENGTH - base), pa.array(mark - base), pa.array(seed),
                                       pa.array(context)], names)

    return docs.select("doc_id", "tag", "text").mapInArrow(sample, _SAMPLE.format(dict(docs.dtypes)["doc_id"]))


class SuffixIndex:
    """Suffix arrays of batches, merged so that no two stand for equally many.

    An array is a stored table ``seed, context, times``, sorted by seed within
    its partitions.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.levels: list[tuple[int, DataFrame]] = []
        self._repeated: list[DataFrame] = []
        self._shared: list[DataFrame] = []

    def _array(self, entries: DataFrame) -> DataFrame:
        counted = entries.groupBy("seed", "context").agg(F.sum("times").alias("times"))
        return saved(self.spark, counted.sortWithinPartitions("seed", "context"), "suffix-array")

    def _scan(self, array: DataFrame) -> None:
        """Keep the long matches of a new array with itself and the stored ones.

        Of a stored array, only entries whose seed the new one has are compared.
        """
        entries = array
        if self.levels:
            met = [older.join(array.select("seed"), "seed", "left_semi") for _, older in self.levels]
            met = saved(self.spark, reduce(DataFrame.unionAll, met), "met-suffixes")
            entries = array.unionAll(met).groupBy("seed", "context").agg(F.sum("times").alias("times"))
        self._repeated.append(saved(self.spark, entries.where("times > 1").select("context"), "repeated-contexts"))
        shared = entries.groupBy("seed").agg(F.count(F.lit(1)).alias("contexts")).where("contexts > 1")
        self._shared.append(saved(self.spark, shared, "shared-seeds"))

    def add(self, suffixes: DataFrame) -> None:
        """Find the matches of a batch of sampled suffixes, then index it."""
        batches, array = 1, self._array(suffixes.select("seed", "context", F.lit(1).cast("long").alias("times")))
        self._scan(array)
        while self.levels and self.levels[-1][0] == batches:
            array = self._array(array.unionAll(self.levels.pop()[1]))
            batches *= 2
        self.levels.append((batches, array))

    def matches(self) -> tuple[DataFrame, DataFrame]:
        """Long matches of all batches: contexts that repeat, and seeds with several contexts.

        A seed's last scan has met all of its contexts.
        """
        repeated = reduce(DataFrame.unionAll, self._repeated).distinct()
        shared = reduce(DataFrame.unionAll, self._shared).groupBy("seed").agg(F.max("contexts").alias("contexts"))
        return saved(self.spark, repeated, "repeated-contexts"), saved(self.spark, shared, "shared-seeds")


def _strings(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place relative to the mark, and fingerprint of each string of some contexts."""
    seeds, before = rows.column("seed").to_numpy().view(np.uint64), rows.column("before").to_numpy()
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for first, offsets, data in text_blocks(rows.column("bytes")):
        if len(data) < LENGTH:
            continue
        sums, n = _sums(data), len(data) - LENGTH + 1
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
        starts = np.flatnonzero(np.arange(LENGTH, LENGTH + n) <= offsets[row + 1])
        row = row[starts]
        place = before[first + row] - (starts - offsets[row])
        text = (sums[starts + LENGTH] - sums[starts]) * powers(INVERSE, n)[starts]
        found.append((first + row, place, mix(text + mix(seeds[first + row] + place.astype(np.uint64)))))
    return tuple(np.concatenate(c) for c in zip(*found))


def _extents(rows: pa.RecordBatch) -> pa.RecordBatch:
    """``context, low, high``: the places of strings that repeat among whole groups.

    A repeated row of the corpus brings its context twice; one is used.
    """
    rows = rows.take(pa.array(np.unique(rows.column("context").to_numpy(), return_index=True)[1]))
    row, place, text = _strings(rows)
    _, group, times = np.unique(text, return_inverse=True, return_counts=True)
    twice = times[group] > 1
    row, place = row[twice], place[twice]
    order = np.lexsort((place, row))
    row, place = row[order], place[order]
    edge = np.flatnonzero(np.diff(row)) + 1 if len(row) else np.zeros(0, np.int64)
    first, last = np.concatenate(([0], edge)), np.concatenate((edge, [len(row)])) - 1
    if not len(row):
        first = last = np.zeros(0, np.int64)
    contexts = rows.column("context").to_numpy()[row[first]]
    return pa.record_batch([pa.array(contexts), pa.array(place[first]), pa.array(place[last])], ["context", "low", "high"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare contexts sorted by seed, holding back the last seed of each batch."""
    rest = None
    for rows in batches:
        whole = pa.Table.from_batches([rows] if rest is None else [rest, rows]).combine_chunks()
        seeds = whole.column("seed").to_numpy()
        cut = int(np.searchsorted(seeds, seeds[-1])) if len(seeds) else 0
        if cut:
            yield _extents(whole.slice(0, cut).combine_chunks().to_batches()[0])
        rest = whole.slice(cut).combine_chunks().to_batches()[0] if len(seeds) else None
    if rest is not None:
        yield _extents(rest)


def _with_lists(docs: DataFrame, lists: DataFrame, how: str = "inner") -> DataFrame:
    """``docs`` joined with a stored table that has a row for each of some documents."""
    lists = small(lists.withColumnRenamed("doc_id", "__id").withColumnRenamed("tag", "__tag"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("tag") == F.col("__tag"))
    return docs.join(lists, same, how).drop("__id", "__tag")


def partial_repeats(spark: SparkSession, docs: DataFrame, suffixes: DataFrame, shared: DataFrame) -> DataFrame:
    """``context, low, high`` for contexts some of whose strings are in others.

    Repeated strings start ``high`` to ``low`` bytes before the mark.
    """
    one = F.struct("doc_id", "tag", "start", "stop", "mark", "seed", "contexts")
    chosen = (suffixes.join(small(shared, _NARROW_ROWS), "seed").groupBy("context").agg(F.min(one).alias("one"))
              .select("context", "one.*"))
    wanted = saved(spark, chosen.groupBy("doc_id", "tag").agg(
        F.collect_list(F.struct("start", "stop", "mark", "seed", "context", "contexts")).alias("wanted")), "wanted-contexts")
    cut = (_with_lists(docs, wanted).select(F.encode("text", "UTF-8").alias("text"), F.explode("wanted").alias("w"))
           .select("w.seed", "w.context", "w.contexts", (F.col("w.mark") - F.col("w.start")).alias("before"),
                   F.substring("text", F.col("w.start").cast("int") + 1,
                               (F.col("w.stop") - F.col("w.start")).cast("int")).alias("bytes")))
    cut = saved(spark, cut, "contexts")
    few = (cut.where(F.col("contexts") <= CONTEXTS_PER_TASK).drop("contexts").repartition("seed")
           .sortWithinPartitions("seed").mapInArrow(_compare, "context long, low long, high long"))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for start in range(0, rows.num_rows, 2000):
                part = rows.slice(start, 2000)
                row, place, string = _strings(part)
                yield pa.record_batch([pa.array(part.column("context").to_numpy()[row]), pa.array(place),
                                       pa.array(string.view(np.int64))], ["context", "place", "string"])

    many = cut.where(F.col("contexts") > CONTEXTS_PER_TASK).drop("contexts")
    strings = many.mapInArrow(explode, "context long, place long, string long")
    twice = (strings.groupBy("string").agg(F.min("context").alias("a"), F.max("context").alias("b"))
             .where("a <> b").select("string"))
    spread = (strings.join(twice, "string").groupBy("context")
              .agg(F.min("place").alias("low"), F.max("place").alias("high")))
    return saved(spark, few.unionAll(spread), "partial-repeats")


@F.arrow_udf(_SPANS)
def _merged(lists: pa.Array) -> pa.Array:
    """Sorted spans with overlapping and touching ones joined."""
    out = []
    for spans in lists.to_pylist():
        merged = []
        for start, stop in sorted((s["start"], s["stop"]) for s in spans):
            if merged and start <= merged[-1]["stop"]:
                merged[-1]["stop"] = max(merged[-1]["stop"], stop)
            else:
                merged.append({"start": start, "stop": stop})
        out.append(merged)
    return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))


@F.arrow_udf(BinaryType())
def kept_bytes(texts: pa.Array, lists: pa.Array) -> pa.Array:
    """The bytes of each text outside its spans."""
    out = []
    for text, spans in zip(texts.cast(pa.large_binary()).to_pylist(), lists.to_pylist()):
        at, parts = 0, []
        for span in spans or ():
            parts.append(text[at:span["start"]])
            at = span["stop"]
        out.append(b"".join(parts) + (text or b"")[at:])
    return pa.array(out, pa.binary())


def repeated_spans(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, text``) plus ``tag`` and ``repeats``.

    ``repeats`` lists the byte ranges of the text covered by repeated strings,
    as maximal runs in ascending order; it is null without any.  Documents are
    told apart by id and a hash of their text.  A row that occurs twice
    repeats itself as a whole.  Null texts and texts of under 200 bytes have
    no repeats.
    """
    tagged = docs.select("doc_id", "text").withColumn("tag", F.hash("text"))
    suffixes = saved(spark, indexed_suffixes(tagged), "suffixes")
    index = SuffixIndex(spark)
    for batch in range(BATCHES):
        index.add(suffixes.where(F.pmod(F.hash("doc_id", "tag"), F.lit(BATCHES)) == batch))
    repeated, shared = index.matches()
    whole = repeated.select("context", F.lit(None).cast("long").alias("low"), F.lit(None).cast("long").alias("high"))
    covers = saved(spark, whole.unionAll(partial_repeats(spark, tagged, suffixes, shared)), "covers")
    span = F.struct(F.coalesce(F.col("mark") - F.col("high"), "start").alias("start"),
                    F.coalesce(F.col("mark") - F.col("low") + LENGTH, "stop").alias("stop"))
    lists = (suffixes.join(small(covers, _NARROW_ROWS), "context").groupBy("doc_id", "tag")
             .agg(F.collect_list(span).alias("spans")))
    lists = saved(spark, lists.select("doc_id", "tag", _merged("spans").alias("repeats")), "repeats")
    return _with_lists(tagged, lists, "left")


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, text`` without repeated passages; a character cut in two is dropped."""
    return repeated_spans(spark, docs).select(
        "doc_id", F.when(F.col("repeats").isNull(), F.col("text")).otherwise(
            F.regexp_replace(F.make_valid_utf8(kept_bytes("text", "repeats").cast("string")), "\uFFFD", "")).alias("text"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of the corpus without repeated passages.

    One row per row of ``documents``: ``doc_id, n_bytes`` (of the text in
    UTF-8), ``n_removed`` (bytes), ``n_spans`` (runs removed) and
    ``kept_sha256`` of the remaining bytes.
    """
    found = repeated_spans(spark, table(spark, folder, "documents"))
    lengths = F.transform("repeats", lambda s: s["stop"] - s["start"])
    removed = F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
                        F.coalesce(F.size("repeats"), F.lit(0)).cast("long").alias("n_spans"),
                        F.sha2(kept_bytes("text", "repeats"), 256).alias("kept_sha256"))
