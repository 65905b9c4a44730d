"""Near-duplicate documents by b-bit MinHash.

A document's set holds its distinct word shingles.  Minima of many
hash functions over the set are cut into bands, and sets that agree on a
whole band are candidates.  Of every minimum only the two lowest bits are
kept besides; packed into four numbers, they estimate the similarity of a
pair by counting equal places, corrected for places that agree by chance.
Pairs whose estimate is clearly too low are dropped, and the others are
confirmed by comparing the full sets.

Only one document of each distinct set takes part.  Within a band's bucket
every set is first compared with one centre, and centres differ between
bands.  Sets that this leaves in different components are then compared
across components, so large groups of copies do not meet in pairs, and no
link that a bucket holds is lost.  Groups whose members are just too different
to link would leave many such pairs, so these sets get longer signatures,
which estimate closely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType

from keyedlog.llm.common import saved, small, table
from keyedlog.llm.components import connected_components
from keyedlog.llm.hashing import hashed_texts, mix

#: Words in a shingle.  Links need 100 * intersection >= SIMILARITY * union.
SHINGLE_WORDS, SIMILARITY = 5, 80
#: At a similarity of 0.8, one pair in 150,000 agrees on no band.
BANDS, BAND_ROWS = 30, 5
#: Sets that the members of a large group are compared with at first.
CENTRES = 8
#: Minima whose lowest two bits are kept, 32 to a number.
PACKED = 128
#: Four standard deviations of the estimate, by which a candidate may miss the threshold.
TOLERANCE = 0.16
#: The same for the longer signatures: at least four standard deviations again.
LONG_PACKED, LONG_TOLERANCE = 2048, 0.045
#: Sets of a bucket that one task compares with others; more are compared in several tasks.
BLOCK = 5000

_RNG = np.random.default_rng(2024)
_BYTE = _RNG.integers(0, 2 ** 64, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_A = _RNG.integers(0, 2 ** 32, BANDS * BAND_ROWS, np.uint64).astype(np.uint32) | np.uint32(1)
_B = _RNG.integers(0, 2 ** 32, BANDS * BAND_ROWS, np.uint64).astype(np.uint32)
_LONG_A = _RNG.integers(0, 2 ** 32, LONG_PACKED, np.uint64).astype(np.uint32) | np.uint32(1)
_LONG_B = _RNG.integers(0, 2 ** 32, LONG_PACKED, np.uint64).astype(np.uint32)


def _in_order(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words."""
    n = len(words) - width + 1
    hashes = words[:max(0, n)]
    for k in range(1, width):
        hashes = mix(hashes * np.uint64(3) + words[k:k + len(hashes)])
    return hashes


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows as ``(first row, set sizes, hashes)``.

    The hashes are the distinct shingles of all the rows, row after row, in
    ascending order within a row.  A text of fewer than ``width`` words is a
    single shingle; one without words has none.
    """
    for first, bounds, words in hashed_texts(texts, _BYTE):
        sets = []
        shingles = _in_order(words, width)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= width:
                found = np.sort(shingles[a:b - width + 1])
                sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
            elif b > a:
                sets.append(mix(_in_order(words[a:b], b - a) + np.uint64(b - a)))
            else:
                sets.append(words[:0])
        yield first, np.array([len(s) for s in sets]), np.concatenate(sets)


def signatures(texts: pa.Array, width: int = SHINGLE_WORDS) -> pa.RecordBatch:
    """``n_shingles, key, bands, bits`` for each text.

    ``key`` is a digest of the whole set; it and the rest are null for empty sets.
    """
    parts = []
    for _, sizes, hashes in shingle_sets(texts, width):
        full = sizes > 0
        keys = np.zeros(len(sizes), np.uint64)
        bands = np.zeros((len(sizes), BANDS), np.uint64)
        bits = np.zeros((len(sizes), PACKED // 32), np.uint64)
        if full.any():
            starts = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
            keys[full] = mix(np.add.reduceat(mix(hashes), starts) + sizes[full].astype(np.uint64))
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            minima = np.stack([np.minimum.reduceat(short * a + b, starts) for a, b in zip(_A, _B)], 1).astype(np.uint64)
            for band in range(BANDS):
                value = np.full(len(starts), band + 1, np.uint64)
                for row in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
                    value = mix(value * np.uint64(31) + minima[:, row])
                bands[full, band] = value
            low = (minima[:, :PACKED] & np.uint64(3)).reshape(len(starts), -1, 32)
            bits[full] = (low << (np.arange(32, dtype=np.uint64) * np.uint64(2))).sum(2)
        parts.append((sizes, keys, bands, bits))
    if not parts:
        return pa.record_batch([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))],
                               ["n_shingles", "key", "bands", "bits"])
    sizes, keys, bands, bits = (np.concatenate(p) for p in zip(*parts))
    empty = sizes == 0

    def lists(values: np.ndarray) -> pa.Array:
        ends = np.concatenate(([0], np.cumsum(np.where(empty, 0, values.shape[1]))))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[~empty].ravel().view(np.int64)))

    return pa.record_batch([pa.array(sizes), pa.array(keys.view(np.int64), mask=empty), lists(bands), lists(bits)],
                           ["n_shingles", "key", "bands", "bits"])


def _signed(docs: DataFrame, width: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = signatures(rows.column(1), width)
            yield pa.record_batch([rows.column(0), *found.columns], ["doc_id", *found.schema.names])

    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, key long, bands array<long>, bits array<long>")


def estimate(a: Column, b: Column) -> Column:
    """Similarity of two sets from their packed bits, less agreement by chance."""
    differing = F.lit(0)
    for i in range(PACKED // 32):
        x = a[i].bitwiseXOR(b[i])
        differing += F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return 1 - differing / F.lit(PACKED * 0.75)


def _similar(similarity: int):
    """Whether two full sets of shingles, as sorted hashes, are similar enough."""
    @F.arrow_udf(BooleanType())
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            both = np.sort(np.concatenate((x, y)), kind="stable")
            both = int((both[1:] == both[:-1]).sum())
            out.append(100 * both >= similarity * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())
    return similar


def _set_key(width: int):
    """The digest of a text's whole set, as in :func:`signatures`; 0 for an empty one."""
    @F.arrow_udf(LongType())
    def key(texts: pa.Array) -> pa.Array:
        keys = [mix(np.array([mix(hashes[e - n:e]).sum() + np.uint64(n)]))[0] if n else np.uint64(0)
                for _, sizes, hashes in shingle_sets(texts, width) for n, e in zip(sizes, np.cumsum(sizes))]
        return pa.array(np.array(keys, np.uint64).view(np.int64))
    return key


@F.arrow_udf(ArrayType(LongType()))
def _long_bits(sets: pa.Array) -> pa.Array:
    """Two bits of each of many minima of a set, packed 32 to a number."""
    places = np.arange(32, dtype=np.uint64) * np.uint64(2)
    out = []
    for hashes in sets:
        short = (np.frombuffer(hashes.as_buffer(), np.uint64) >> np.uint64(32)).astype(np.uint32)
        minima = np.full(LONG_PACKED, ~np.uint32(0))
        for start in range(0, len(short), 1000):
            part = short[start:start + 1000, None] * _LONG_A + _LONG_B
            minima = np.minimum(minima, part.min(0))
        # scrambled first, as the lowest bits of a minimum depend on its shingle alone
        low = ((minima * np.uint32(0x9E3779B1)) >> np.uint32(30)).astype(np.uint64)
        out.append((low.reshape(-1, 32) << places).sum(1).view(np.int64))
    return pa.array(out, pa.list_(pa.int64()))


def _long_estimate(a: Column, b: Column) -> Column:
    """:func:`estimate` for the longer signatures."""
    def differing(x: Column, y: Column) -> Column:
        z = x.bitwiseXOR(y)
        return F.bit_count(z.bitwiseOR(F.shiftrightunsigned(z, 1)).bitwiseAND(F.lit(0x5555555555555555)))

    total = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda n, x: n + x)
    return 1 - total / F.lit(LONG_PACKED * 0.75)


def _full_sets(spark: SparkSession, docs: DataFrame, sets: DataFrame, keys: DataFrame, width: int) -> DataFrame:
    """``key, shingles``: the full set for each of the set ``keys``, as sorted hashes."""
    wanted = saved(spark, keys.join(sets.select("key", "first_id"), "key"), "wanted-sets")
    ids = small(wanted.select("first_id").distinct(), 1_000_000)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for _, sizes, hashes in shingle_sets(rows.column(0), width):
                found = [hashes[e - n:e] for n, e in zip(sizes.tolist(), np.cumsum(sizes).tolist()) if n]
                keys = np.array([mix(np.array([mix(s).sum() + np.uint64(len(s))]))[0] for s in found], np.uint64)
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array([s.tobytes() for s in found], pa.binary())],
                                      ["key", "shingles"])

    full = (docs.join(ids, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi").select("text")
            .mapInArrow(read, "key long, shingles binary"))
    full = saved(spark, full.join(small(wanted.select("key"), 1_000_000), "key", "left_semi"), "full-sets")
    # only repeated rows bring a set twice; otherwise it need not be sorted
    twice = full.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return full if twice.isEmpty() else saved(spark, full.dropDuplicates(["key"]), "full-sets")


def _confirmed(spark: SparkSession, near: DataFrame, full: DataFrame, similarity: int) -> DataFrame:
    """The pairs ``a, b`` of set keys that are similar by their full sets."""
    checked = near.join(full.toDF("a", "a_set"), "a").join(full.toDF("b", "b_set"), "b")
    return saved(spark, checked.where(_similar(similarity)("a_set", "b_set")).select("a", "b"), "links")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, width: int = SHINGLE_WORDS,
                          similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id, key, root`` for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to.  ``root`` names
    the component and ``key`` the document's set; both are null for documents
    without words, which link with nothing.
    """
    signed = saved(spark, _signed(docs, width), "signatures")
    sets = saved(spark, signed.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.first("bits").alias("bits")), "sets")
    places = (sets.select("key", F.posexplode("bands").alias("band", "bucket"))
              .withColumn("turn", F.xxhash64(F.col("band") % CENTRES)).drop("band"))
    # a large group of copies shares every bucket; the turn makes its centres differ
    centres = (places.groupBy("bucket", "turn").agg(F.min(F.col("key").bitwiseXOR(F.col("turn"))).alias("least"),
                                                    F.count(F.lit(1)).alias("n")).where("n > 1")
               .select("bucket", F.col("least").bitwiseXOR(F.col("turn")).alias("centre")))
    places = places.drop("turn")
    members = saved(spark, places.join(centres, "bucket"), "buckets")
    bits = sets.select("key", "bits")
    near = (members.where("key <> centre")
            .select(F.least("key", "centre").alias("a"), F.greatest("key", "centre").alias("b")).distinct()
            .join(bits.toDF("a", "a_bits"), "a").join(bits.toDF("b", "b_bits"), "b")
            .where(estimate(F.col("a_bits"), F.col("b_bits")) >= similarity / 100 - TOLERANCE).select("a", "b"))
    near = saved(spark, near, "near-pairs")
    full = _full_sets(spark, docs, sets, near.select(F.col("a").alias("key")).unionAll(near.select("b")).distinct(), width)
    links = _confirmed(spark, near, full, similarity)
    groups = saved(spark, connected_components(spark, links), "components")

    placed = (members.select("bucket", "key").join(groups.withColumnRenamed("node", "key"), "key", "left")
              .withColumn("root", F.coalesce("root", "key")))
    mixed = (placed.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("bucket").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count(F.lit(1)).alias("roots"),
                                   F.ceil(F.sum("n") / BLOCK).alias("blocks"))
             .where("roots > 1").drop("roots"))
    left = saved(spark, placed.join(mixed, "bucket"), "mixed-buckets")
    full = _full_sets(spark, docs, sets, left.select("key").distinct(), width)
    signed_again = saved(spark, full.select("key", _long_bits("shingles").alias("long_bits"))
                         .join(sets.select("key", "bits", "bands"), "key"), "long-signatures")
    left = left.join(signed_again, "key")
    # the sets of a large bucket are dealt to several tasks, each of which meets the whole bucket
    a = left.where("root <> main").withColumn("block", F.pmod("key", "blocks")).alias("a")
    b = left.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).alias("b")
    first_shared = F.array_min(F.array_intersect("a.bands", "b.bands"))
    across = a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.block") == F.col("b.block"))
                    & ((F.col("b.root") == F.col("b.main")) | (F.col("a.root") < F.col("b.root")))
                    & (estimate(F.col("a.bits"), F.col("b.bits")) >= similarity / 100 - TOLERANCE)
                    & (F.col("a.bucket") == first_shared)
                    & (_long_estimate(F.col("a.long_bits"), F.col("b.long_bits")) >= similarity / 100 - LONG_TOLERANCE))
    across = saved(spark, across.select(F.col("a.key").alias("a"), F.col("b.key").alias("b")), "near-pairs")
    more = _confirmed(spark, across, full, similarity)
    if not more.isEmpty():
        groups = saved(spark, connected_components(spark, links.unionAll(more)), "components")

    rooted = (sets.select("key", "first_id").join(groups.withColumnRenamed("node", "key"), "key", "left")
              .withColumn("root", F.coalesce("root", "key")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.select("key", "root").join(smallest, "root")
    return (signed.select("doc_id", "n_shingles", "key").join(named, "key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("key").isNull(), F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id"), "key", "root"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates.

    The one with the smallest id stays.  If several rows have that id, one
    of them stays.  Documents without words all stay.
    """
    groups = saved(spark, near_duplicate_groups(spark, docs), "duplicate-groups")
    stay = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    repeated = saved(spark, groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        F.col("doc_id").alias("__twice")), "repeated-ids")
    gone = saved(spark, groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
                 .select(F.col("doc_id").alias("__gone")).distinct(), "near-duplicates")
    same = lambda other: F.col("doc_id").eqNullSafe(F.col(other))
    if repeated.isEmpty():
        return docs.join(small(gone, 1_000_000), same("__gone"), "left_anti")
    # ids that occur twice: tell rows apart by their sets and keep one row for each component
    ids = small(repeated, 1_000_000)
    once = docs.join(ids, same("__twice"), "left_anti").join(small(gone, 1_000_000), same("__gone"), "left_anti")
    roots = (stay.where("key is not null").select(F.col("key").alias("__set"), F.col("root").alias("__root"),
                                                  F.col("doc_id").alias("__stay")).distinct())
    twice = docs.join(ids, same("__twice"), "left_semi").withColumn("__key", _set_key(SHINGLE_WORDS)("text"))
    kept = (twice.join(roots, (F.col("__key") == F.col("__set")) & same("__stay")).dropDuplicates(["__root"])
            .select(*docs.columns))
    wordless = twice.where("__key = 0").select(*docs.columns)
    return once.unionAll(kept).unionAll(wordless)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every row of ``documents``.

    Documents are linked from a similarity of 0.85 over three-word shingles.
    Returns ``doc_id, n_shingles`` (distinct shingles), ``component_id`` (the
    smallest id in the group) and ``kept`` (whether that is this document).
    """
    groups = near_duplicate_groups(spark, table(spark, folder, "documents"), width=3, similarity=85)
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
