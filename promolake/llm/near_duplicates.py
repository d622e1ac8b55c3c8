"""Find near-duplicate texts with a MinHash LSH forest and exact verification.

Each distinct text gets one MinHash label for every tree of the forest.  Sorted labels
form a prefix trie, in which similar texts share long prefixes.  Starting from whole
labels, the prefixes that have to match are shortened until a pair of texts at the
threshold shares one in some tree with the wanted recall.  Texts below one trie node are
then compared by their shingle sets, each pair at the first node that holds both.

Equal texts are compared once.  A node with much text is split into blocks that are
compared pairwise in tasks of their own, so no task holds more than two blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolake.llm.batches import map_texts, sorted_groups
from promolake.llm.components import connected_components
from promolake.llm.words import U64, mix, numbers, text_shingles
from promolake.session import job_dir

TREES = 16
LABEL = 8
#: Shingles in one block of a trie node.
BLOCK = 1 << 20


def matched_prefix(threshold: float, recall: float) -> int:
    """The longest prefix that two texts of ``threshold`` similarity share in some tree with probability ``recall``."""
    length = LABEL
    while length > 1 and 1 - (1 - threshold**length) ** TREES < recall:
        length -= 1
    return length


def labels(shingles: list[np.ndarray]) -> np.ndarray:
    """MinHash labels, 16 bits for each value: texts by trees by label positions."""
    factors = numbers(TREES * LABEL, 4)
    joined, starts = np.concatenate(shingles), np.cumsum([0, *map(len, shingles[:-1])])
    least = np.stack([np.minimum.reduceat(joined * f, starts) for f in factors], axis=1)
    return (mix(least) >> U64(48)).astype(">u2").reshape(-1, TREES, LABEL)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """The number of distinct shingles, two hashes of their set and the labels; null for texts without words."""

    def make():
        def sketch(texts):
            sets = text_shingles(texts, width)
            full = [s for s in sets if len(s)]
            own = iter(labels(full) if full else [])
            rows = []
            for s in sets:
                if len(s):
                    sums = [int(np.bitwise_xor.reduce(mix(s + U64(k))).view(np.int64)) for k in (1, 2)]
                    rows.append((len(s), *sums, [tree.tobytes() for tree in next(own)]))
                else:
                    rows.append((0, None, None, None))
            types = pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.binary())
            return [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]

        return sketch

    return map_texts(docs, "text", make, [
        T.StructField("shingles", T.LongType()), T.StructField("set_1", T.LongType()), T.StructField("set_2", T.LongType()),
        T.StructField("labels", T.ArrayType(T.BinaryType()))])


def shared_nodes(texts: DataFrame, prefix: int) -> DataFrame:
    """For each text (``id``, ``shingles``, ``labels``) the trie nodes it shares with others, as ``id``, ``nodes``.

    Of several nodes with the same texts only the one in the first tree is returned.
    ``nodes`` holds the tree, the label's prefix and the number of blocks of each.
    """
    forest = texts.select("id", "shingles", F.posexplode("labels").alias("tree", "label"))
    forest = forest.withColumn("prefix", F.expr(f"substring(label, 1, {2 * prefix})")).drop("label")
    nodes = forest.groupBy("tree", "prefix").agg(
        F.count("*").alias("n"), F.sum("shingles").alias("size"),
        F.bit_xor(F.xxhash64("id")).alias("all_1"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("all_2")).where("n > 1")
    first = nodes.groupBy("n", "size", "all_1", "all_2").agg(F.min(F.struct("tree", "prefix")).alias("node"))
    first = first.select("node.*", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    return forest.join(first, ["tree", "prefix"]).groupBy("id").agg(F.collect_list(F.struct("tree", "prefix", "blocks")).alias("nodes"))


def compare(ids: list, weights: np.ndarray, trees: np.ndarray, sets: list[np.ndarray], side: np.ndarray, tree: int, threshold: float):
    """Links among the texts of one node, or between its two blocks (``side`` 0 and 1, or 2 for both).

    Yields each linked text with the weight of its partners and the smallest text that it is connected with here.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    own, links, group = np.zeros(len(values), bool), np.zeros(len(ids), np.int64), np.arange(len(ids))
    for i in range(len(ids) - 1):
        others = slice(i + 1, None)
        own[place[starts[i] : starts[i] + sizes[i]]] = True
        shared = np.add.reduceat(own[place[starts[i + 1] :]], starts[others] - starts[i + 1], dtype=np.int64)
        own[place[starts[i] : starts[i] + sizes[i]]] = False
        alike = shared >= threshold * (sizes[i] + sizes[others] - shared)
        alike &= (side[i] == 2) | (side[others] != side[i])
        alike &= ~(trees[others, :tree] == trees[i, :tree]).any(1)  # else met in an earlier tree
        if len(found := i + 1 + np.flatnonzero(alike)):
            links[i] += weights[found].sum()
            links[found] += weights[i]
            joined = group[[i, *found]]
            group[np.isin(group, joined)] = joined.min()
    for i in np.flatnonzero(links):
        yield ids[i], int(links[i]), ids[group[i]]


def verified_links(texts: DataFrame, width: int, prefix: int, threshold: float) -> DataFrame:
    """Compare the texts (``id``, ``weight``, ``text``, ``labels``, ``nodes``) below each node; ``id``, ``links``, ``least``."""
    shingled = map_texts(texts, "text", lambda: lambda t: [pa.array([s.tobytes() for s in text_shingles(t, width)])],
                         [T.StructField("set", T.BinaryType())])
    prefixes = F.transform("labels", lambda x: F.xxhash64(F.substring(x, 1, 2 * prefix)))
    placed = shingled.select("id", "weight", "set", prefixes.alias("trees"), F.explode("nodes").alias("node"))
    mine = F.pmod(F.xxhash64("id"), F.col("node.blocks")).cast("int")
    placed = placed.withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("node.blocks") - 1)))
    placed = placed.select(
        F.xxhash64("node.tree", "node.prefix").alias("node"), F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"),
        "id", F.when(F.col("mine") == F.col("other"), 2).otherwise((F.col("mine") > F.col("other")).cast("int")).alias("side"),
        F.col("node.tree").alias("tree"), "weight", "trees", "set")

    def run(batches):
        for group in sorted_groups(batches, 3):
            if group.num_rows > 1:
                ids, side, tree, weights = (group.column(i).to_pylist() for i in range(3, 7))
                trees = np.array(group.column(7).to_pylist())
                sets = [np.frombuffer(s, np.uint64) for s in group.column(8).to_pylist()]
                if rows := list(compare(ids, np.array(weights), trees, sets, np.array(side), tree[0], threshold)):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["id", "links", "least"])

    keys = ["node", "low", "high"]
    return placed.repartition(*keys).sortWithinPartitions(*keys, "id").mapInArrow(run, "id long, links long, least long")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, width: int = 5, recall: float = 0.998) -> DataFrame:
    """Link the documents (``doc_id``, ``text``) whose word shingles have a Jaccard similarity of ``threshold`` or more.

    A shingle is a run of ``width`` lower-cased words without punctuation, or all words
    of a shorter text.  Returns for each document ``class_id``, the lowest ``doc_id``
    that it is linked with directly or through others, and ``n_links``, the number of
    other documents that it is linked with directly, copies included.  A text without
    words, empty or null, is alone in its class.  Rows without a ``doc_id`` are left out.
    """
    spark, stored = docs.sparkSession, job_dir(docs.sparkSession, "near_duplicates")
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    sketches(docs, width).write.parquet(f"{stored}/sketches")
    sketched = spark.read.parquet(f"{stored}/sketches")
    sets = sketched.where("shingles > 0").groupBy("set_1", "set_2").agg(F.min("doc_id").alias("id"), F.count("*").alias("weight"))
    distinct = sketched.join(sets.select("id", "weight"), F.col("doc_id") == F.col("id")).select("id", "weight", "shingles", "labels").dropDuplicates(["id"])

    prefix = matched_prefix(threshold, recall)
    nodes = shared_nodes(distinct, prefix)
    candidates = distinct.join(nodes, "id").join(docs.dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "id"), "id").drop("shingles")
    verified_links(candidates, width, prefix, threshold).write.parquet(f"{stored}/links")
    links = spark.read.parquet(f"{stored}/links")

    roots = connected_components(links.select(F.col("id").alias("a"), F.col("least").alias("b"))).withColumnRenamed("node", "id")
    counted = links.groupBy("id").agg(F.sum("links").alias("links")).join(roots, "id", "left")
    classes = sets.join(counted, "id", "left").select(
        "set_1", "set_2", F.coalesce("root", "id").alias("class_id"), (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return sketched.join(classes, ["set_1", "set_2"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
