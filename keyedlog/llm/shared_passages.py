"""Removing long passages that an earlier document already has.

The documents with smaller ids are the reference of each document.  Suffix
automata of the reference are streamed over it: an automaton knows every word
sequence of the passages it was built from, and gives for each word the length
of the longest known sequence that ends there.  Where that reaches the
threshold, the words are removed.

One automaton of everything would not fit anywhere, and passing each document
through all parts of it would take time that grows with the square of the
corpus.  So the reference is cut into shards by content.  Each window of words
marks the sequence of a few words in it with the smallest hash, its seed.
Equal windows mark the same seed, so a window can only be known to the shard of
its own seed, and only that shard's automaton is sent to where it is checked.
Neighbouring windows mostly share their seed and are kept together as a
passage.  Passages that are equal as a whole need no automaton; one of them
stands for all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from keyedlog.llm.common import saved, table
from keyedlog.llm.hashing import BASE, INVERSE, hashed_texts, mix, powers

#: Words of a window, and of the seed that it marks.
WINDOW, SEED = 50, 16
#: Different passages of a seed up to which one automaton takes them all.  The
#: windows of more are compared one by one, dealt out by their hashes.
PASSAGES = 2000
_BYTE = np.random.default_rng(11).integers(0, 2 ** 64, 256, np.uint64)
_WORDS_AT_ONCE = 1 << 18
_PLACE = np.uint64((1 << 19) - 1)


class SuffixAutomaton:
    """Every sequence of words that the passages added so far hold."""

    def __init__(self) -> None:
        self.steps: list[dict[int, int]] = [{}]
        self.shorter = [-1]
        self.length = [0]

    def _state(self, steps: dict[int, int], shorter: int, length: int) -> int:
        self.steps.append(steps)
        self.shorter.append(shorter)
        self.length.append(length)
        return len(self.steps) - 1

    def _continued(self, state: int, word: int) -> int:
        """The state for exactly the sequences of ``state`` continued by ``word``."""
        steps, target = self.steps, self.steps[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        split = self._state(dict(steps[target]), self.shorter[target], self.length[state] + 1)
        self.shorter[target] = split
        while state >= 0 and steps[state].get(word) == target:
            steps[state][word] = split
            state = self.shorter[state]
        return split

    def add(self, words: list[int]) -> None:
        steps, last = self.steps, 0
        for word in words:
            if word in steps[last]:
                last = self._continued(last, word)
                continue
            new = self._state({}, 0, self.length[last] + 1)
            while last >= 0 and word not in steps[last]:
                steps[last][word] = new
                last = self.shorter[last]
            if last >= 0:
                self.shorter[new] = self._continued(last, word)
            last = new

    def matches(self, words: list[int]) -> Iterator[int]:
        """For each word, the length of the longest known sequence that ends with it."""
        steps, state, length = self.steps, 0, 0
        for word in words:
            while word not in steps[state] and state:
                state = self.shorter[state]
                length = self.length[state]
            if word in steps[state]:
                state = steps[state][word]
                length += 1
            yield length


def _sums(words: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(BASE, len(words)), out=sums[1:])
    return sums


def _sequences(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words."""
    sums = _sums(words)
    return mix((sums[width:] - sums[:-width]) * powers(INVERSE, len(words))[:len(words) - width + 1])


def passages(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """``first, last, seed, passage`` of runs of windows that mark the same place.

    ``bounds`` tells where the texts in ``words`` start and end.  A run holds the
    windows starting at ``first`` to ``last``, and ``passage`` is its hash.
    """
    count, width = len(words) - WINDOW + 1, WINDOW - SEED + 1
    none = tuple(np.zeros(0, np.int64) for _ in range(4))
    if count < 1:
        return none
    seeds = _sequences(words, SEED)
    # the smallest hash in each window, from running minima of blocks as wide as
    # it; the place in the low bits breaks ties to the left
    order = seeds & ~_PLACE | np.arange(len(seeds), dtype=np.uint64)
    order = np.concatenate([order, np.full(-len(order) % width, ~np.uint64(0))]).reshape(-1, width)
    before = np.minimum.accumulate(order, 1).ravel()
    after = np.minimum.accumulate(order[:, ::-1], 1)[:, ::-1].ravel()
    marks = (np.minimum(after[:count], before[width - 1:width - 1 + count]) & _PLACE).astype(np.int64)
    text_ends = np.repeat(bounds[1:], np.diff(bounds))[:count]
    starts = np.flatnonzero(np.arange(WINDOW, WINDOW + count) <= text_ends)
    if not len(starts):
        return none
    marks = marks[starts]
    new = np.concatenate(([True], (np.diff(marks) != 0) | (np.diff(starts) != 1)))
    first, last, mark = starts[new], starts[np.concatenate((new[1:], [True]))], marks[new]
    shape = ((mark - first) * WINDOW + last - first).astype(np.uint64)
    sums = _sums(words)
    whole = mix((sums[last + WINDOW] - sums[first]) * powers(INVERSE, len(words))[first] + mix(shape))
    return first, last, seeds[mark].view(np.int64), whole.view(np.int64)


def _indexed(docs: DataFrame) -> DataFrame:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row, bounds, words in hashed_texts(rows.column(2), _BYTE):
                for begin in range(0, max(1, len(words)), _WORDS_AT_ONCE):
                    part = words[begin:begin + _WORDS_AT_ONCE + WINDOW - 1]
                    first, last, seed, passage = passages(part, np.clip(bounds - begin, 0, len(part)))
                    text = np.searchsorted(bounds, first + begin, "right") - 1
                    which, base = pa.array(row + text), bounds[text] - begin
                    yield pa.record_batch([rows.column(0).take(which), rows.column(1).take(which), pa.array(first - base),
                                           pa.array(last - base), pa.array(seed), pa.array(passage)],
                                          ["doc_id", "tag", "first", "last", "seed", "passage"])

    return docs.mapInArrow(index, f"doc_id {dict(docs.dtypes)['doc_id']}, tag int, first long, last long, seed long, passage long")


def _cut(docs: DataFrame) -> DataFrame:
    """The word hashes of the passages listed in the column ``wanted``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lists = rows.column(1)
            for row, bounds, words in hashed_texts(rows.column(0), _BYTE):
                found = [(w["seed"], w["passage"], w["place"], words[begin + w["first"]:begin + w["last"] + WINDOW].tobytes())
                         for i, begin in enumerate(bounds[:-1].tolist()) for w in lists[row + i].as_py()]
                yield pa.record_batch([pa.array([f[i] for f in found], t)
                                       for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                      ["seed", "passage", "place", "words"])

    return docs.select("text", "wanted").mapInArrow(cut, "seed long, passage long, place long, words binary")


def _known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``passage, low, high``: the words of each passage that earlier documents have.

    The rows are sorted by seed and by the place of their first document.
    """
    seed = place = None
    automaton, waiting = SuffixAutomaton(), []
    for rows in batches:
        out = []
        for s, passage, p, data in zip(*(rows.column(c).to_pylist() for c in ("seed", "passage", "place", "words"))):
            if s != seed:
                automaton, waiting = SuffixAutomaton(), []
            elif p != place:
                for words in waiting:
                    automaton.add(words)
                waiting = []
            seed, place = s, p
            words = np.frombuffer(data, np.uint64).tolist()
            found = [(i + 1 - n, i + 1) for i, n in enumerate(automaton.matches(words)) if n >= WINDOW]
            if found:
                # all windows of a passage hold its seed, so what they cover is one piece
                out.append((passage, found[0][0], found[-1][1]))
            waiting.append(words)
        yield pa.record_batch([pa.array([r[i] for r in out], pa.int64()) for i in range(3)], ["passage", "low", "high"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for passage, place, data in zip(*(rows.column(c).to_pylist() for c in ("passage", "place", "words"))):
            hashes = _sequences(np.frombuffer(data, np.uint64), WINDOW)
            n = len(hashes)
            yield pa.record_batch([pa.array(np.full(n, passage)), pa.array(np.full(n, place)), pa.array(np.arange(n)),
                                   pa.array(hashes.view(np.int64))], ["passage", "place", "at", "window"])


def known_words(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, tag, spans``: the ranges of words that earlier documents have.

    ``docs`` has ``doc_id, tag, text``.  Ranges may overlap.
    """
    runs = saved(spark, _indexed(docs), "passages")
    shared = saved(spark, runs.groupBy("seed").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest"), F.count_if(F.col("doc_id").isNull()).alias("unnamed"))
        .where("least < greatest or least is not null and unnamed > 0").select("seed"), "shared-seeds")
    # the place of a document in the order of ids; those without an id are last
    unnamed = F.col("doc_id").isNull()
    runs = saved(spark, runs.join(shared, "seed"), "shared-passages")
    firsts = runs.groupBy("seed", "passage").agg(
        F.min(F.struct(unnamed.alias("unnamed"), "doc_id", "tag", "first", "last")).alias("at"))
    firsts = saved(spark, firsts.select("seed", "passage", "at.*"), "distinct-passages")
    several = firsts.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    compared = saved(spark, firsts.join(several, "seed"), "compared-passages")

    place = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    wanted = compared.groupBy(F.col("doc_id").alias("id_"), F.col("tag").alias("tag_")).agg(
        F.collect_list(F.struct("seed", "passage", "first", "last", place.alias("place"))).alias("wanted"))
    cut = saved(spark, _cut(docs.join(saved(spark, wanted, "wanted-passages"),
                                      F.col("doc_id").eqNullSafe(F.col("id_")) & (F.col("tag") == F.col("tag_")))), "cut-passages")
    many = saved(spark, several.where(F.col("n") > PASSAGES).select("seed"), "common-seeds")
    known = (cut.join(many, "seed", "left_anti").repartition("seed").sortWithinPartitions("seed", "place")
             .mapInArrow(_known, "passage long, low long, high long"))
    windows = cut.join(many, "seed", "left_semi").mapInArrow(_windows, "passage long, place long, at long, window long")
    earliest = windows.groupBy("window").agg(F.min("place").alias("least"), F.max("place").alias("greatest")).where("least < greatest")
    repeated = (windows.join(earliest, "window").where("place > least").groupBy("passage")
                .agg(F.min("at").alias("low"), (F.max("at") + WINDOW).alias("high")))
    # a repeated row of the corpus brings its passages twice
    known = known.unionAll(repeated).groupBy("passage").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    covers = saved(spark, firsts.select("passage", F.col("doc_id").alias("first_id")).join(known, "passage", "left"), "covers")

    later = F.col("first_id").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("first_id")))
    span = F.when(later, F.struct(F.col("first").alias("start"), (F.col("last") + WINDOW).alias("stop"))).when(
        F.col("low").isNotNull(), F.struct((F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high")).alias("stop")))
    # a single join, which Spark can split where many documents share a passage
    spans = runs.join(covers, "passage").select("doc_id", "tag", span.alias("span"))
    return saved(spark, spans.where("span is not null").groupBy("doc_id", "tag").agg(F.collect_set("span").alias("spans")), "spans")


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for start in range(0, rows.num_rows, 1000):
            part = rows.slice(start, 1000)
            out = []
            for text, spans in zip(part.column(1).cast(pa.large_binary()).to_pylist(), part.column(2).to_pylist()):
                words = (text or b"").split()
                total = len(words)
                if spans:
                    edges = np.zeros(total + 1, np.int64)
                    np.add.at(edges, [s["start"] for s in spans], 1)
                    np.add.at(edges, [s["stop"] for s in spans], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                out.append((total, total - len(words), b" ".join(words)))
            yield pa.record_batch([part.column(0), *(pa.array([r[i] for r in out], t)
                                                     for i, t in enumerate((pa.int64(), pa.int64(), pa.binary())))],
                                  ["doc_id", "n_words", "n_removed", "kept"])


def drop_known_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each row of ``doc_id, text`` without the passages of earlier documents.

    Returns ``doc_id, n_words, n_removed, kept``; ``kept`` joins the words
    that stay by single spaces, in UTF-8.  A word goes if it lies in 50
    consecutive words that also stand in a document with a smaller id.  Null
    and empty texts have no words.  Rows with the same id never count as
    earlier ones of each other.  Rows without an id are compared with all that
    have one, and with no others.
    """
    tagged = docs.select("doc_id", "text").withColumn("tag", F.hash("text")).select("doc_id", "tag", "text")
    spans = known_words(spark, tagged).withColumnsRenamed({"doc_id": "id_", "tag": "tag_"})
    same = F.col("doc_id").eqNullSafe(F.col("id_")) & (F.col("tag") == F.col("tag_"))
    return tagged.join(spans, same, "left").select("doc_id", "text", "spans").mapInArrow(
        _kept, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_removed long, kept binary")


def known_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of the corpus without passages of earlier ones.

    One row per row of ``documents``: ``doc_id, n_words, n_removed`` (words)
    and ``kept_sha256`` of the words that stay, joined by single spaces.
    """
    found = drop_known_passages(spark, table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
