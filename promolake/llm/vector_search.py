"""Exact search for the vectors with the greatest inner product, by KD-trees.

Median splits deal the vectors out in cells of near ones, and each cell's shards have
trees of further splits.  Every node has a box that fits its vectors tightly and bounds
the inner product of a query with anything inside it.  A query first goes to the shard
with the best bound.  It takes its k-th best score from there to the others, and only to
those whose box can reach that score.  In a tree it opens the node with the best bound
next, until none that waits can reach its k-th best score so far.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolake.session import job_dir

LEAF = 256
#: Vectors in one shard: by their bytes, and in any case.
SHARD_BYTES, SHARD = 32 << 20, 1 << 17
#: Fewer vectors are not worth a shard of their own.
LEAST_SHARD = 4096
#: Bytes of the sampled vectors that the cells' splits are fitted on.  They only decide which vectors lie
#: together.  With eight of them to a cell they also bound the size of all cells' boxes.
SAMPLE_BYTES = 16 << 20
#: Bounds held at a time.
BOUNDS = 1 << 22
#: Covers rounding in the bounds.
SLACK = 1e-12


def matrix(vectors: pa.Array) -> np.ndarray:
    """List vectors as rows; shorter ones are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def widen(a: np.ndarray, width: int) -> np.ndarray:
    """Rows with zeros up to ``width``."""
    return np.pad(a, ((0, 0), (0, max(0, width - a.shape[1]))))


class Tree:
    """A KD-tree of median splits, each node with the bounding box of its vectors."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order, nodes, low, high, halves = np.arange(len(ids)), [(0, len(ids))], [], [], []
        for start, end in nodes:  # grows on the way
            part = points[order[start:end]]
            low.append(part.min(0))
            high.append(part.max(0))
            halves.append(len(nodes) if end - start > LEAF else 0)
            if halves[-1]:
                middle = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(part[:, (high[-1] - low[-1]).argmax()], middle)]
                nodes += [(start, start + middle), (start + middle, end)]
        self.ids, self.points, self.nodes, self.halves = ids[order], points[order], nodes, np.array(halves)
        self.low, self.high = np.array(low), np.array(high)
        self.low -= SLACK * np.abs(self.low)
        self.high += SLACK * np.abs(self.high)

    def bound(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """The greatest inner product that each query can have in its node."""
        return np.einsum("ij,ij->i", queries, np.where(queries > 0, self.high[nodes], self.low[nodes]))

    def scores(self, leaf: int, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids in a leaf and their inner products with the queries."""
        start, end = self.nodes[leaf]
        return self.ids[start:end], queries @ self.points[start:end].T

    def search(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row of the query, vector id and score of each query's ``k`` best other vectors that score ``least`` or more, ties to smaller ids."""
        kth = least.copy()
        waiting = np.full((len(ids), len(self.nodes)), -np.inf)
        waiting[:, 0] = self.bound(queries, np.zeros(len(ids), int))
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        while True:
            node = waiting.argmax(1)
            bound = waiting[np.arange(len(ids)), node]
            rows = np.flatnonzero((bound >= kth) & (bound > -np.inf))
            if not len(rows):
                return best
            node = node[rows]
            waiting[rows, node] = -np.inf
            split = self.halves[node] > 0
            for half in (0, 1):
                to = self.halves[node[split]] + half
                waiting[rows[split], to] = self.bound(queries[rows[split]], to)
            found = [best]
            for leaf in np.unique(node[~split]):
                asking = rows[node == leaf]
                own, scores = self.scores(leaf, queries[asking])
                r, c = np.nonzero((scores >= kth[asking, None]) & (own != ids[asking, None]))
                found.append((asking[r], own[c], scores[r, c]))
            if len(found) > 1:
                row, vec, score = (np.concatenate(x) for x in zip(*found, strict=True))
                o = np.lexsort((vec, -score, row))
                row, vec, score = row[o], vec[o], score[o]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                kth[row[place == k - 1]] = score[place == k - 1]
                best = tuple(x[place < k] for x in (row, vec, score))


def top_splits(vectors: DataFrame, n: int, width: int, cells: float) -> tuple[list[int], list[float]]:
    """Axis and value of the median splits into about ``cells`` cells; node 1 is the root, and node i has the halves 2i and 2i + 1."""
    rows = SAMPLE_BYTES // (8 * width) + 1
    sample = vectors.select("vector").sample(min(1.0, rows / max(n, 1)), seed=1).limit(rows).toArrow()["vector"].combine_chunks()
    axes, values = [0], [0.0]
    parts = [widen(matrix(sample), width)] if len(sample) else []
    while parts and len(parts) < min(cells, len(sample) / 8):
        halves = []
        for part in parts:
            axes.append(int(np.ptp(part, axis=0).argmax()) if len(part) else 0)
            values.append(float(np.median(part[:, axes[-1]])) if len(part) else 0.0)
            right = part[:, axes[-1]] >= values[-1]
            halves += [part[~right], part[right]]
        parts = halves
    return axes, values


def cell_of(axes: list[int], values: list[float]) -> Column:
    """The cell that the splits put ``vector`` in."""
    if len(axes) == 1:
        return F.lit(0)
    axis, value = F.lit(axes), F.lit(values)

    def half(node: Column, _: Column) -> Column:
        right = F.coalesce(F.get("vector", F.get(axis, node)), F.lit(0.0)) >= F.get(value, node)
        return node * 2 + right.cast("int")

    return F.aggregate(F.sequence(F.lit(1), F.lit(int(log2(len(axes))))), F.lit(1), half) - len(axes)


@dataclass
class Cells:
    """The boxes of all cells, the number of each one's first shard and how many shards it has."""

    low: np.ndarray
    high: np.ndarray
    first: np.ndarray
    shards: np.ndarray

    def ask(self, queries: DataFrame) -> DataFrame:
        """Send queries without a ``least`` score to their best shard, and others to every further one that can reach it."""
        owner = np.repeat(np.arange(len(self.shards)), self.shards)

        def run(batches):
            for whole in batches:
                for start in range(0, whole.num_rows, 1024):
                    batch = whole.slice(start, 1024)
                    width = self.low.shape[1]
                    x = widen(matrix(batch.column(1)), width)[:, :width]
                    bounds = np.maximum(x, 0) @ self.high.T + np.minimum(x, 0) @ self.low.T
                    cell = bounds.argmax(1)
                    best = self.first[cell] + batch.column(0).to_numpy() % self.shards[cell]
                    least = batch.column(2).to_numpy(zero_copy_only=False)
                    for shard, of in enumerate(owner):
                        rows = np.flatnonzero(np.where(np.isnan(least), best == shard, (best != shard) & (bounds[:, of] >= least)))
                        if len(rows):
                            sent = batch.take(pa.array(rows))
                            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), shard, np.int32)), *sent.columns], names=["shard", "id", "vector", "least"])

        return queries.select("id", "vector", "least").mapInArrow(run, "shard int, id long, vector array<double>, least double")


def deal(vectors: DataFrame) -> tuple[DataFrame, Cells] | None:
    """Each vector with its shard, and the cells; nothing without vectors."""
    n, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n:
        return None
    width = max(width, 1)
    size = max(1, min(SHARD, SHARD_BYTES // (8 * width), max(LEAST_SHARD, ceil(n / vectors.sparkSession.sparkContext.defaultParallelism))))
    axes, values = top_splits(vectors, n, width, n / size)
    entries = [F.coalesce(F.get("vector", F.lit(i)), F.lit(0.0)) for i in range(width)]
    rows = vectors.groupBy(cell_of(axes, values).alias("cell")).agg(F.count("*"), *map(F.min, entries), *map(F.max, entries)).collect()
    # a cell of many equal vectors cannot be split, so its shards share it by their ids
    shards, boxes = np.zeros(len(axes), np.int64), np.zeros((len(axes), 2 * width))
    for cell, count, *box in rows:
        shards[cell], boxes[cell] = ceil(count / (1.5 * size)), box
    first = np.cumsum(shards) - shards
    cell = F.col("cell")
    shard = F.get(F.lit(first.tolist()), cell) + F.pmod(F.xxhash64("id"), F.get(F.lit(shards.tolist()), cell))
    dealt = vectors.withColumn("cell", cell_of(axes, values)).select(shard.cast("int").alias("shard"), "id", "vector")
    used = shards > 0
    low, high = boxes[used, :width], boxes[used, width:]
    return dealt, Cells(low - SLACK * np.abs(low), high + SLACK * np.abs(high), first[used], shards[used])


def search_shards(dealt: DataFrame, asked: DataFrame, shards: int, k: int) -> DataFrame:
    """The ``k`` best vectors of each shard for each query sent there, a batch of queries at a time."""
    everything = dealt.select("shard", F.lit(0).alias("asks"), "id", "vector", F.lit(None).cast("double").alias("least")).unionByName(
        asked.withColumn("asks", F.lit(1)))

    def run(batches):
        shard, parts, tree = None, [], None
        for batch in batches:
            shard_of, asks, ids = (batch.column(i).to_numpy() for i in range(3))
            edges = np.flatnonzero((np.diff(shard_of, prepend=-1) != 0) | (np.diff(asks, prepend=-1) != 0))
            for lo, hi in zip(edges, [*edges[1:], len(ids)], strict=True):
                if shard_of[lo] != shard:
                    shard, parts, tree = shard_of[lo], [], None
                if not asks[lo]:
                    parts.append((ids[lo:hi], matrix(batch.column(3).slice(lo, hi - lo))))
                    continue
                if tree is None:
                    width = max(p.shape[1] for _, p in parts)
                    tree = Tree(np.concatenate([i for i, _ in parts]), np.concatenate([widen(p, width) for _, p in parts]))
                    parts = []
                width, step = tree.low.shape[1], max(1, BOUNDS // len(tree.nodes))
                for start in range(lo, hi, step):
                    some = slice(start, min(start + step, hi))
                    rows = widen(matrix(batch.column(3).slice(start, some.stop - start)), width)[:, :width]
                    least = np.nan_to_num(batch.column(4).slice(start, some.stop - start).to_numpy(zero_copy_only=False).astype(float), nan=-np.inf)
                    row, vec, score = tree.search(ids[some], rows, least, k)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[some][row]), pa.array(vec), pa.array(score)], names=["query_id", "vec_id", "score"])

    return everything.repartitionById(shards, "shard").sortWithinPartitions("shard", "asks", "id").mapInArrow(
        run, "query_id long, vec_id long, score double")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query (``query_id``, ``vector``) the ``k`` vectors (``vec_id``, ``vector``) of greatest inner product.

    A query never finds the vector with its own id; ties go to the smaller id.  Rows
    with a null id or vector take no part, and neither does a vector with a null or
    non-finite component.  Shorter vectors count as filled up with zeros.  A vector that
    occurs twice is found twice; of several queries with one id only the smallest vector
    is searched.  Other columns are left out.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession
    sound = "vector is not null and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('inf'))"
    vectors = vectors.select(F.col("vec_id").alias("id"), F.col("vector").cast("array<double>")).where("id is not null").where(sound)
    queries = queries.select(F.col("query_id").alias("id"), F.col("vector").cast("array<double>")).where("id is not null").where(sound)
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    dealt = deal(vectors)
    if dealt is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dealt, cells = dealt
    shards = int(cells.shards.sum())

    stored = job_dir(spark, "nearest_vectors")
    search_shards(dealt, cells.ask(queries.withColumn("least", F.lit(None).cast("double"))), shards, k).write.parquet(stored)
    found = spark.read.parquet(stored)
    if shards > 1:
        kth = found.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
        further = queries.join(kth, "id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
        found = found.unionByName(search_shards(dealt, cells.ask(further), shards, k))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
