"""Mine hard negatives: vectors of another label that come close to an anchor, but not too close.

Both steps, an anchor's best positives and the negatives in the window below each of them, are
threshold joins.  A shard of vectors has an inverted index of its dimensions, the one with the
greatest values first.  From where the rest of a vector is too short to reach the threshold by
itself, its dimensions are left out.  Partial scores are added up along the index, and a pair is
only finished if the norms of what is left could lift it to the threshold.  Anchors whose
windows are not full try again with a lower one, down to the lowest score their windows allow.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolake.llm.vector_search import matrix, widen
from promolake.session import job_dir

#: Components of the vectors in one shard, dimensions in one list of its index, scores held at a time.
SHARD = 1 << 21
LIST = 4
SCORES = 1 << 21
#: Parts of the highest possible score that are tried as thresholds before the lowest one.
SHARES = (0.5, 0.3, 0.15)
#: Covers rounding in the norms.
SLACK = 1 + 1e-9


def rest_norms(x: np.ndarray) -> np.ndarray:
    """The norm of each row from each list's first dimension on, and zero at the end."""
    squares = np.add.reduceat(x * x, np.arange(0, x.shape[1], LIST), axis=1)
    return np.sqrt(np.pad(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], ((0, 0), (0, 1))))


class Shard:
    """Vectors with an inverted index of their dimensions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.dimensions = np.argsort(-(vectors**2).sum(0), kind="stable")
        self.ids, self.labels, self.vectors = ids, labels, vectors[:, self.dimensions]
        self.rest = rest_norms(self.vectors)

    def build(self, reach: float) -> None:
        """Leave out each vector's dimensions from where their norm is below ``reach``; those with most lists come first in every list."""
        lists = (self.rest[:, :-1] * SLACK >= reach).sum(1)
        order = np.argsort(-lists, kind="stable")
        self.ids, self.labels, self.vectors, self.rest = (x[order] for x in (self.ids, self.labels, self.vectors, self.rest))
        self.lists = lists[order]

    def pairs(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, row and score of all pairs that score ``least`` or more, a threshold for each query."""
        queries = queries[:, self.dimensions]
        norms = rest_norms(queries)
        self.build(np.min(least / np.maximum(norms[:, 0], 1e-300)))
        scores = np.zeros((len(queries), len(self.ids)))
        for i in range(self.lists.max(initial=0)):
            rows, part = np.searchsorted(-self.lists, -i), slice(i * LIST, (i + 1) * LIST)
            scores[:, :rows] += queries[:, part] @ self.vectors[:rows, part].T
        could = norms[:, self.lists] * self.rest[np.arange(len(self.ids)), self.lists]
        query, row = np.nonzero(scores + could * SLACK >= least[:, None])
        score = scores[query, row]
        unfinished = np.flatnonzero(self.lists[row] < self.rest.shape[1] - 1)
        for at in range(0, len(unfinished), SCORES // self.vectors.shape[1] + 1):
            some = unfinished[at : at + SCORES // self.vectors.shape[1] + 1]
            score[some] = np.einsum("ij,ij->i", queries[query[some]], self.vectors[row[some]])
        found = score >= least[query]
        return query[found], row[found], score[found]

    def fill(self, ids: np.ndarray, labels: np.ndarray, queries: np.ndarray, windows: list, k: int, other_label: bool) -> Iterator[tuple]:
        """The best ``k`` vectors in each query's windows: query's id, number of the window, vector's id and score."""
        possible = [[w for w in ws if w["low"] <= w["high"]] for ws in windows]
        lows, highs = (np.array([min((w[side] for w in ws), default=0) for ws in possible]) for side in ("low", "high"))
        top = np.minimum(highs, np.linalg.norm(queries, axis=1) * self.rest[:, 0].max())
        open_ = np.flatnonzero(list(map(bool, possible)))
        for share in (*SHARES, None):
            done = np.zeros(len(ids), bool)
            for at in range(0, len(open_), max(1, SCORES // len(self.ids))):
                some = open_[at : at + max(1, SCORES // len(self.ids))]
                least = np.maximum(lows[some], share * top[some]) if share else lows[some]
                query, row, score = self.pairs(queries[some], least)
                fits = (self.ids[row] != ids[some][query]) & ((self.labels[row] != labels[some][query]) == other_label)
                query, vector, score = query[fits], self.ids[row[fits]], score[fits]
                order = np.lexsort((vector, -score, query))
                query, vector, score = query[order], vector[order], score[order]
                edges = np.searchsorted(query, np.arange(len(some) + 1))
                for i, (lo, hi) in enumerate(zip(edges, edges[1:], strict=False)):
                    falling, own = -score[lo:hi], windows[some[i]]
                    found = [(lo + np.searchsorted(falling, -w["high"]), lo + np.searchsorted(falling, -w["low"], "right")) for w in own]
                    done[some[i]] = all(b - a >= k or least[i] <= w["low"] or w["low"] > w["high"] for (a, b), w in zip(found, own, strict=True))
                    if done[some[i]]:
                        for n, (a, b) in enumerate(found):
                            for j in range(a, min(a + k, b)):
                                yield ids[some[i]], n, vector[j], score[j]
            open_ = open_[~done[open_]]


FOUND = "query_id long, window int, vec_id long, score double"


def fill_windows(vectors: DataFrame, queries: DataFrame, k: int, other_label: bool) -> DataFrame:
    """The best ``k`` vectors for each window of the queries that meet them in a shard, as ``FOUND`` with a ``rank``.

    Both have ``shard``, ``id``, ``label`` and ``vector``, the queries also ``windows``, ranges of scores.
    """
    none = F.lit(None).cast(queries.schema["windows"].dataType)
    rows = vectors.select("shard", F.lit(0).alias("asks"), "id", "label", "vector", none.alias("windows")).unionByName(
        queries.select("shard", F.lit(1).alias("asks"), "id", "label", "vector", "windows"))

    def run(batches):
        at, parts, shard = None, [], None
        for batch in batches:
            shards, asks, ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            edges = np.flatnonzero(np.append(True, (shards[1:] != shards[:-1]) | (asks[1:] != asks[:-1])))
            for lo, hi in zip(edges, [*edges[1:], len(ids)], strict=True):
                if shards[lo] != at:
                    at, parts, shard = shards[lo], [], None
                own = matrix(batch.column(4).slice(lo, hi - lo))
                if not asks[lo]:
                    parts.append((ids[lo:hi], labels[lo:hi], own))
                    continue
                if parts:
                    width = max(p.shape[1] for _, _, p in parts)
                    every, first = np.unique(np.concatenate([p[0] for p in parts]), return_index=True)
                    shard = Shard(every, np.concatenate([p[1] for p in parts])[first], np.concatenate([widen(p[2], width) for p in parts])[first])
                    parts = []
                if shard:
                    width = shard.vectors.shape[1]
                    found = list(shard.fill(ids[lo:hi], labels[lo:hi], widen(own, width)[:, :width],
                                            batch.column(5).slice(lo, hi - lo).to_pylist(), k, other_label))
                    if found:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.float64()), strict=True)],
                            names=[c.split()[0] for c in FOUND.split(", ")])

    found = rows.repartition("shard").sortWithinPartitions("shard", "asks", "id").mapInArrow(run, FOUND)
    best_first = Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least_percent: float = 30, most_percent: float = 90,
) -> DataFrame:
    """For each anchor and each of its best positives the best negatives in a window below the positive's score.

    Both tables have ``vec_id``, ``label`` and ``vector``; the score is the inner product.  An
    anchor's positives are its ``positives`` best others of the same label.  Their negatives, the
    ``negatives`` best of other labels, score between ``least_percent`` and ``most_percent`` of
    the positive.  Ties go to the smaller id, and where there are fewer, all are returned.
    Rows with a null in these columns or in the vector, an empty vector or a non-finite component
    take no part.  Of rows that repeat an id one counts; other columns are ignored.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark = vectors.sparkSession
    stored = job_dir(spark, "hard_negatives")
    sound = "id is not null and label is not null and size(vector) > 0 and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('inf'))"
    vectors, anchors = (x.select(F.col("vec_id").alias("id"), "label", F.col("vector").cast("array<double>")).where(sound) for x in (vectors, anchors))
    anchors = anchors.dropDuplicates(["id"])
    width, = vectors.agg(F.max(F.size("vector"))).first()
    rows = SHARD // max(width or 1, 1) + 1

    # positives lie in the shards of the anchor's own label
    sizes = vectors.groupBy("label").agg(F.ceil(F.count("*") / rows).alias("shards"))
    part = F.pmod(F.xxhash64("id"), F.col("shards"))
    own = vectors.join(sizes, "label").withColumn("shard", F.xxhash64("label", part.cast("long")))
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))
    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    asked = anchors.join(sizes, "label").withColumn("part", each).withColumn("shard", F.xxhash64("label", "part")).withColumn("windows", everything)
    fill_windows(own, asked, positives, other_label=False).write.parquet(f"{stored}/positives")
    best = spark.read.parquet(f"{stored}/positives").select("query_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "rank")

    window = F.struct((F.col("positive_score") * least_percent / 100).alias("low"), (F.col("positive_score") * most_percent / 100).alias("high"))
    ranked = F.sort_array(F.collect_list(F.struct("rank", window.alias("window"))))
    windows = best.groupBy("query_id").agg(F.transform(ranked, lambda x: x["window"]).alias("windows"))
    count = vectors.count()
    shards = max(ceil(count / rows), min(spark.sparkContext.defaultParallelism, ceil(count / 4096)), 1)
    asked = anchors.join(windows, F.col("id") == F.col("query_id")).withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    found = fill_windows(vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))), asked, negatives, other_label=True)
    return found.withColumnsRenamed({"rank": "place", "vec_id": "negative_id", "score": "negative_score"}).join(
        best.withColumn("window", F.col("rank") - 1).drop("rank"), ["query_id", "window"]).select(
        F.col("query_id").alias("anchor_id"), "positive_id", F.col("place").alias("rank"), "negative_id", "positive_score", "negative_score")
