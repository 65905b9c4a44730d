"""Near-duplicate vectors by search in a robust-pruned flat graph.

Vectors go to the shards of their nearest cluster centres, several each, so
that shards overlap.  Each shard links every vector to near ones, but drops a
neighbour that a nearer neighbour already leads to (robust pruning); a
vector's lists from all its shards are joined into one graph.  Then every
vector searches: greedily from the shard's medoid towards itself, and from
there outwards for as long as vectors in range turn up.  What is found is
verified in double precision and joins vectors into groups.  All links of a
vector lie inside its group, so they are counted by comparing the group's
members, block by block.  A sample compared with all vectors audits the
recall; if it is too low, the graph is built anew with more overlap, and at
last all vectors are compared as one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keyedlog.llm.common import saved, small, table
from keyedlog.llm.components import connected_components

#: Links need a cosine of at least this.
COSINE = 0.9
#: Vectors in a shard on average, in half of a task at most, and centres at most.
SHARD_ROWS, BLOCK_ROWS, MOST_CENTRES = 600, 1500, 8192
#: Shards that share a vector: at first, and at most.
OVERLAP, MOST_OVERLAP = 3, 24
#: A group's blocks have the first number of rows at least and the second at
#: most; in between there are as many blocks as the third says.
LEAST_BLOCK, LARGEST_BLOCK, GROUP_BLOCKS = 256, 20_000, 16
#: Near vectors considered, neighbours kept, and how much nearer a neighbour
#: must be to another one to stand in for it.
CANDIDATES, DEGREE, ALPHA = 48, 24, 1.2
#: The search goes on through vectors a little out of range.
SLACK = 0.05
#: Vectors that audit the recall, and the recall they must find: of all their
#: links, and of each one's links on average.
AUDIT_ROWS, RECALL = 400, 0.98


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: numbers only, and not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _assigned(nodes: DataFrame, centres: np.ndarray, overlap: int) -> DataFrame:
    """``nodes`` with ``shards``, the nearest centres in ascending order."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for start in range(0, rows.num_rows, 1000):
                part = rows.slice(start, 1000)
                near = _matrix(part.column("vector")) @ centres.T
                k = min(overlap, len(centres))
                best = np.sort(np.argpartition(-near, k - 1, 1)[:, :k], 1).astype(np.int32)
                yield pa.record_batch([*part.columns, pa.array(list(best), pa.list_(pa.int32()))],
                                      [*part.schema.names, "shards"])

    kind = dict(nodes.dtypes)["vector"]
    return nodes.select("node", "copies", "vector").mapInArrow(
        assign, f"node long, copies long, vector {kind}, shards array<int>")


def _tasks(placed: DataFrame, block_rows: Column) -> DataFrame:
    """A row for each vector and task.  A large shard is cut into blocks, and
    a task takes each pair of blocks, so tasks stay small and no pair is lost.
    ``block_rows`` is an expression over ``n``, the rows of the shard."""
    blocks = (placed.groupBy("shard").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (placed.join(F.broadcast(blocks), "shard").withColumn("block", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("other", "blocks"))


def prune(near: np.ndarray, candidates: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Mask of the candidates that each row keeps as neighbours.

    ``candidates`` are row numbers of ``x``, nearest first, at cosines ``near``.
    """
    apart = np.sqrt(np.maximum(0, 2 - 2 * near))
    c = x[candidates]
    between = np.sqrt(np.maximum(0, 2 - 2 * (c @ c.transpose(0, 2, 1))))
    left, kept = np.ones(near.shape, bool), np.zeros(near.shape, bool)
    rows = np.arange(len(near))
    for _ in range(DEGREE):
        first = left.argmax(1)
        some = left[rows, first]
        kept[rows[some], first[some]] = True
        left &= ALPHA * between[rows, first] > apart
        left[rows, first] = False
        if not left.any():
            break
    return kept


def _build(table_: pa.Table) -> pa.Table:
    """The pruned neighbours of every vector of one task."""
    nodes, x = table_.column("node").to_numpy(), _matrix(table_.column("vector")).astype(np.float32)
    k = min(CANDIDATES, len(x) - 1)
    lists = []
    for start in range(0, len(x) if k > 0 else 0, 256):
        near = x[start:start + 256] @ x.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -2
        best = np.argpartition(-near, k - 1, 1)[:, :k]
        best = np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, 1), 1), 1)
        kept = prune(np.take_along_axis(near, best, 1), best, x)
        lists += [nodes[b[m]] for b, m in zip(best, kept)]
    return pa.table({"node": nodes, "neighbours": pa.array(lists or [[]] * len(nodes), pa.list_(pa.int64()))})


def range_search(x: np.ndarray, query: int, start: int, neighbours: list[np.ndarray], seen: np.ndarray) -> np.ndarray:
    """Rows of ``x`` within range of row ``query``, searched from ``start``."""
    q, here = x[query], start
    closeness = x[here] @ q
    while len(neighbours[here]):
        near = x[neighbours[here]] @ q
        best = near.argmax()
        if near[best] <= closeness:
            break
        here, closeness = neighbours[here][best], near[best]
    front = np.unique([here, query])  # being in the graph, the query leads to its own neighbours
    seen[front] = True
    touched, found = [front], [front[x[front] @ q >= COSINE - 1e-5]]
    while len(front):
        reached = np.unique(np.concatenate([neighbours[i] for i in front]))
        reached = reached[~seen[reached]]
        seen[reached] = True
        touched.append(reached)
        near = x[reached] @ q
        found.append(reached[near >= COSINE - 1e-5])
        front = reached[near >= COSINE - SLACK]
    seen[np.concatenate(touched)] = False
    return np.concatenate(found)


def _search(table_: pa.Table) -> pa.Table:
    """The component of every vector of one task by the links found there."""
    table_ = table_.sort_by("node")
    nodes, exact = table_.column("node").to_numpy(), _matrix(table_.column("vector"))
    x, n = exact.astype(np.float32), len(nodes)
    lists = table_.column("neighbours").combine_chunks()
    owner = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy()))
    to = lists.flatten().to_numpy()
    place = np.minimum(np.searchsorted(nodes, to), n - 1)
    here = nodes[place] == to
    edges = np.unique(np.concatenate([owner[here] * n + place[here], place[here] * n + owner[here]]))
    neighbours = np.split(edges % n, np.searchsorted(edges // n, np.arange(1, n)))
    medoid, seen = int((x @ x.mean(0)).argmax()), np.zeros(n, bool)

    linked = np.zeros((n, n), bool)
    for i in range(n):
        found = range_search(x, i, medoid, neighbours, seen)
        linked[i, found[exact[found] @ exact[i] >= COSINE]] = True
    linked |= linked.T
    np.fill_diagonal(linked, False)

    root = np.arange(n)
    some = np.flatnonzero(linked.any(1))
    part = linked[np.ix_(some, some)]
    while len(some):
        least = np.minimum(root[some], np.where(part, root[some], n).min(1))
        if (least == root[some]).all():
            break
        root[some] = least
        root[some] = root[root[some]]
    return pa.table({"node": nodes, "root": nodes[root]})


def find_groups(spark: SparkSession, nodes: DataFrame, count: int, overlap: int) -> DataFrame:
    """``node, root`` once per task for a stored table ``node, copies, vector``."""
    wanted = int(np.clip(np.ceil(count * overlap / SHARD_ROWS), 1, MOST_CENTRES))
    chosen = nodes.orderBy(F.xxhash64("node", F.lit("centre")), "node").limit(wanted).select("vector").toArrow()
    placed = _assigned(nodes, _matrix(chosen.column(0)), overlap).withColumn("shard", F.explode("shards")).drop("shards")
    tasks = saved(spark, _tasks(placed, F.lit(BLOCK_ROWS)), "vector-shards")
    task = ["shard", "low", "high"]
    lists = tasks.groupBy(*task).applyInArrow(_build, "node long, neighbours array<long>")
    graph = saved(spark, lists.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")), "vector-graph")
    return saved(spark, tasks.join(graph, "node").groupBy(*task).applyInArrow(
        _search, "node long, root long"), "vector-components")


def _compare(table_: pa.Table) -> pa.Table:
    """Links between the blocks of one task, and the components they form."""
    nodes, x, block = table_.column("node").to_numpy(), _matrix(table_.column("vector")), table_.column("block").to_numpy()
    group, copies = table_.column("root").to_numpy(), table_.column("copies").to_numpy().astype(float)
    low, high = (table_.column(c)[0].as_py() for c in ("low", "high"))
    rows, others = np.flatnonzero(block == low), np.flatnonzero(block == high)
    y, links, root = x[others], np.zeros(len(nodes)), np.arange(len(nodes))
    for start in range(0, len(rows), 256):
        some = rows[start:start + 256]
        linked = (x[some] @ y.T >= COSINE) & (group[some, None] == group[others]) & (some[:, None] != others)
        links[some] += linked @ copies[others]
        if low != high:
            links[others] += copies[some] @ linked
        for i in np.flatnonzero(linked.any(1)):
            near = np.append(root[others[linked[i]]], root[some[i]])
            if (near != near[0]).any():
                root[np.isin(root, near)] = near.min()
    return pa.table({"node": nodes, "links": links.astype(np.int64), "root": nodes[root]})


def count_links(spark: SparkSession, grouped: DataFrame) -> DataFrame:
    """``node, links, root`` once per task for a table ``node, copies, vector, root``.

    Every vector is compared with all others of the same root.  Small groups
    share a task; the work for a large one grows with the square of its size.
    """
    grouped = saved(spark, grouped, "vector-groups")
    packs = F.lit(max(1, grouped.count() // LEAST_BLOCK))
    placed = grouped.select("node", "copies", "vector", "root", F.pmod(F.xxhash64("root"), packs).alias("shard"))
    rows = F.greatest(F.lit(LEAST_BLOCK), F.least(F.col("n") / GROUP_BLOCKS, F.lit(LARGEST_BLOCK)))
    return saved(spark, _tasks(placed, rows).groupBy("shard", "low", "high").applyInArrow(
        _compare, "node long, links long, root long"), "vector-links")


def audit_recall(nodes: DataFrame, found: DataFrame) -> float:
    """Share of the links of a sample of vectors that ``found`` has.

    The sample, of bounded size, is compared with every vector.  The result
    is the lesser of the share of all links and the mean of the vectors' own
    shares, in which those with few links count as much as those with many.
    """
    sample = nodes.orderBy(F.xxhash64("node", F.lit("audit")), "node").limit(AUDIT_ROWS).select("node", "vector").toArrow()
    queries, q = sample.column(0).to_pylist(), _matrix(sample.column(1))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(queries), np.int64)
        for rows in batches:
            copies, names = rows.column("copies").to_numpy(), rows.column("node").to_numpy()
            for start in range(0, rows.num_rows, 1000):
                part = slice(start, start + 1000)
                near = _matrix(rows.column("vector").slice(start, 1000)) @ q.T >= COSINE
                total += ((near & (names[part, None] != queries)) * copies[part, None]).sum(0)
        yield pa.record_batch([pa.array(queries, pa.int64()), pa.array(total)], ["node", "true"])

    true = (nodes.select("node", "copies", "vector").mapInArrow(compare, "node long, true long")
            .groupBy("node").agg(F.sum("true").alias("true")))
    got = found.groupBy("node").agg(F.sum("links").alias("links"))
    have = F.least("true", F.coalesce("links", F.lit(0)))
    shares = (true.join(got, "node", "left").where(F.col("true") > 0)
              .agg(F.sum(have) / F.sum("true"), F.avg(have / F.col("true"))).first())
    return 1.0 if shares[0] is None else min(shares)


def _linked(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """``node, component_id, n_links`` for distinct vectors of one length."""
    count, overlap = nodes.count(), OVERLAP
    while True:
        found = find_groups(spark, nodes, count, overlap)
        groups = saved(spark, connected_components(spark, found.select(F.col("node").alias("a"), F.col("root").alias("b"))),
                       "vector-roots")
        found = count_links(spark, nodes.join(groups, "node"))
        if audit_recall(nodes, found) >= RECALL:
            break
        if overlap >= MOST_OVERLAP:
            found = count_links(spark, nodes.withColumn("root", F.lit(0).cast("long")))
            groups = connected_components(spark, found.select(F.col("node").alias("a"), F.col("root").alias("b")))
            break
        overlap *= 2

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    rooted = saved(spark, nodes.select("node", "first_id", "copies").join(links, "node", "left").join(groups, "node", "left")
                   .withColumn("root", F.coalesce("root", "node")), "linked-vectors")
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(ids, "root").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))

def near_duplicate_vectors(spark: SparkSession, vectors: DataFrame, vec_id: str = "vec_id",
                           vector: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Equal vectors are searched once and counted as often as they occur.
    Vectors that are null, zero or have null or non-finite components link
    with nothing.  Only vectors of the same length can link, so each length
    is searched on its own.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    rows = rows.withColumn("node", F.when(usable(F.col("vector")), F.xxhash64("vector")))
    nodes = saved(spark, rows.where("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")), "vectors")
    lengths = sorted(r.n for r in nodes.select(F.size("vector").alias("n")).distinct().collect())
    parts = [nodes] if len(lengths) == 1 else [
        saved(spark, nodes.where(F.size("vector") == n), "vectors-of-a-length") for n in lengths]
    known = spark.createDataFrame([], f"node long, component_id {dict(rows.dtypes)['vec_id']}, n_links long")
    for part in parts:
        known = known.unionAll(_linked(spark, part).select(*known.columns))
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (rows.select("vec_id", "node").join(small(saved(spark, known, "vector-results")), "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.col("vec_id").eqNullSafe(component).alias("kept")))


def vector_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all rows of ``embeddings``.

    Returns ``vec_id, n_links`` (other vectors at a cosine of 0.9 or more),
    ``component_id`` (the smallest id that links lead to) and ``kept``.
    """
    return near_duplicate_vectors(spark, table(spark, folder, "embeddings"))
