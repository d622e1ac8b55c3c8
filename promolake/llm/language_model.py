"""Score texts with an interpolated modified Kneser-Ney model of two or three tokens.

Spark counts the pairs or triples of neighbouring tokens, each once for a task's share of
the text before anything is shuffled.  Shards of the counts are written as sorted arrays
of hashes to a shared folder, where the scoring tasks map them into memory and look up all
tokens of a MB of text at a time.  A triple lies in the shard of its last two tokens, which
can so tell how many different tokens stand before them.

Tokens are the words between ASCII white space, A to Z in lower case, and one end after
each text.  The end also stands before the first word.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolake.llm.batches import map_texts, sorted_groups, text_blocks, text_bytes
from promolake.llm.words import NOT_SPACE, U64, hash_words, mix
from promolake.session import job_dir

#: Words are told apart by 48 bits; the highest 20 choose the shard.
WORD_BITS, SHARD_BITS = 48, 20
END = U64((1 << WORD_BITS) - 1)
COUNT_BYTES = 24 << 20
#: Bits of a pair's first word in the choice of its shard; the others are the second word's, so a
#: frequent word's pairs are spread over an eighth of all shards.
FIRST_BITS = 3
#: Bytes of text for each shard.
SHARD_BYTES = 32 << 20


def text_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of the texts, and how many each text has."""
    words, counts = hash_words([t.lower() for t in texts], NOT_SPACE)
    return np.insert(words >> U64(64 - WORD_BITS), np.cumsum(counts), END), counts + 1


def shard_of(words: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each word; it rises with the word's number."""
    return ((words >> U64(WORD_BITS - SHARD_BITS)) * U64(shards) >> U64(SHARD_BITS)).astype(np.int64)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A number for each pair of words; its highest bits choose the shard."""
    place = (first >> U64(WORD_BITS - FIRST_BITS) << U64(SHARD_BITS - FIRST_BITS)) | (mix(second) >> U64(64 - SHARD_BITS + FIRST_BITS))
    return place << U64(64 - SHARD_BITS) | (mix(first * U64(0x9E3779B97F4A7C15) + second) >> U64(SHARD_BITS))


def shard_of_pair(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each pair's number; it rises with the number."""
    return ((keys >> U64(64 - SHARD_BITS)) * U64(shards) >> U64(SHARD_BITS)).astype(np.int64)


def triple_keys(earlier: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """A number for each triple, from its first word and the number of the pair after it, in the shard of that pair."""
    place = U64(64 - SHARD_BITS)
    return pairs >> place << place | mix(mix(earlier + U64(1)) + pairs) >> U64(SHARD_BITS)


def context_numbers(earlier: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number like a word's for the two words before a token."""
    return mix(mix(earlier + U64(1)) + first) >> U64(64 - WORD_BITS)


def words_before(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two tokens before each one; an end stands for all that is before a text."""
    first = np.concatenate([[END], tokens[:-1]])
    return np.where(first == END, END, np.concatenate([[END], first[:-1]])), first


def distinct(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row for each distinct key in order, the sum of its counts and its number of rows."""
    order = np.argsort(keys, kind="stable")
    new = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]) != 0)
    return order[new], np.add.reduceat(counts[order], new, dtype=np.int64), np.diff(np.append(new, len(keys)))


def summed(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Distinct keys in order, with the sums of the columns."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] + U64(1)))
    return [keys[starts], *(np.add.reduceat(c[order], starts) if len(starts) else c[:0] for c in columns)]


def to_bytes(words: np.ndarray) -> bytes:
    """48-bit numbers, six bytes each."""
    return words.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def from_bytes(data: bytes) -> np.ndarray:
    """The numbers that ``to_bytes`` was given."""
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8")[:, 0]


def save(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array whole or not at all, so that a repeated task does no harm."""
    part = f"{folder}/{name}.{uuid4().hex}"
    with open(part, "wb") as f:
        np.save(f, array)
    os.replace(part, f"{folder}/{name}.npy")


PAIRS = "shard int, firsts binary, seconds_each binary, seconds binary, earlier binary, counts binary"
SEEN = [f"{what}_seen_{n}" for what in ("pairs", "triples") for n in (1, 2, 3, 4)]
WORDS = ", ".join(["shard int, words binary, stats binary", *(f"{c} long" for c in SEEN)])
#: Of each word: its count, the distinct pairs it begins with a weight of one, two and more, the distinct words before it and
#: the weight of all pairs it begins.  A pair's weight is its count or, below triples, the number of distinct words before it.
#: Two words before a token have the same of the triples they begin, without the first and the fifth.
STATS = 6


def count_pairs(docs: DataFrame, shards: int, order: int) -> DataFrame:
    """Counts of ``order`` neighbouring tokens in ``text``, packed by the shard of the last two and sorted by the first of these."""

    def packed(tokens):
        earlier, before = words_before(tokens)
        columns = (before, tokens, earlier)[:order]
        rows = np.lexsort(columns[::-1])
        columns = [c[rows] for c in columns]
        new = np.flatnonzero(np.any([np.diff(c, prepend=~c[:1]) != 0 for c in columns], axis=0))
        counts = np.diff(np.append(new, len(tokens))).astype(np.uint32)
        columns = [c[new] for c in columns]
        shard = shard_of_pair(pair_keys(*columns[:2]), shards)
        rows = np.argsort(shard, kind="stable")
        before, tokens, *earlier = (c[rows] for c in columns)
        counts = counts[rows]
        edges = np.searchsorted(shard[rows], np.arange(shards + 1))
        for shard, (lo, hi) in enumerate(zip(edges, edges[1:], strict=False)):
            if lo < hi:
                firsts, each = np.unique(before[lo:hi], return_counts=True)
                others = b"".join(to_bytes(e[lo:hi]) for e in earlier)
                yield shard, to_bytes(firsts), each.astype(np.uint32).tobytes(), to_bytes(tokens[lo:hi]), others, counts[lo:hi].tobytes()

    def run(batches):
        waiting, size = [], 0
        for batch in batches:
            for lo, hi in text_blocks(batch.column(0)):
                texts = text_bytes(batch.column(0).slice(lo, hi - lo))
                waiting.append(text_tokens(texts)[0])
                size += sum(map(len, texts))
                if size >= COUNT_BYTES:
                    yield from as_batch(packed(np.concatenate(waiting)), PAIRS)
                    waiting, size = [], 0
        if waiting:
            yield from as_batch(packed(np.concatenate(waiting)), PAIRS)

    return docs.select("text").mapInArrow(run, PAIRS)


def as_batch(rows, schema: str):
    """One row at a time as a record batch."""
    names = [c.split()[0] for c in schema.split(", ")]
    types = [{"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]] for c in schema.split(", ")]
    for row in rows:
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], names=names)


def begun(weights: np.ndarray) -> np.ndarray:
    """The statistics that pairs or triples of these weights add to what they begin with."""
    stats = np.zeros((STATS, len(weights)), np.int64)
    stats[1:4] = np.minimum(weights, 3) == np.array([[1], [2], [3]])
    stats[5] = weights
    return stats


def write_pairs(counted: DataFrame, folder: str, shards: int, order: int) -> DataFrame:
    """Write each shard's counts and return what they tell about single words and, in shards of their own, about two words before a token."""

    def by_shard(words, stats, shift):
        words, *stats = summed(words, *stats)
        edges = np.searchsorted(shard_of(words, shards), np.arange(shards + 1))
        for to, (lo, hi) in enumerate(zip(edges, edges[1:], strict=False)):
            if lo < hi:  # sums over one shard's text are small
                yield to + shift, to_bytes(words[lo:hi]), np.array([x[lo:hi] for x in stats], np.uint32).tobytes()

    def run(batches):
        for group in sorted_groups(batches, 1):
            shard, *columns = (c.to_pylist() for c in group.columns)
            firsts, each, seconds, earlier, counts = (b"".join(c) for c in columns)
            first, second = np.repeat(from_bytes(firsts), np.frombuffer(each, np.uint32)), from_bytes(seconds)
            keys, counts, seen = pair_keys(first, second), np.frombuffer(counts, np.uint32), []
            if order == 3:
                earlier = from_bytes(earlier)
                triples = triple_keys(earlier, keys)
                rows, counts, _ = distinct(triples, counts)
                save(folder, f"triple-keys-{shard[0]}", triples[rows])
                save(folder, f"triple-counts-{shard[0]}", counts.astype(np.float32))
                first, second, keys = first[rows], second[rows], keys[rows]
                seen = [int((counts == n).sum()) for n in (1, 2, 3, 4)]
                for row in by_shard(context_numbers(earlier[rows], first), begun(counts), shards):
                    yield from as_batch([(*row, *[0] * 8)], WORDS)
            rows, counts, before = distinct(keys, counts)
            first, second, weights = first[rows], second[rows], before if order == 3 else counts
            save(folder, f"pair-keys-{shard[0]}", keys[rows])
            save(folder, f"pair-counts-{shard[0]}", weights.astype(np.float32))

            of_first, of_second = begun(weights), np.zeros((STATS, len(rows)), np.int64)
            of_first[0], of_second[4] = counts, 1
            seen = [int((weights == n).sum()) for n in (1, 2, 3, 4)] + (seen or [0] * 4)
            for row in by_shard(np.concatenate([first, second]), np.concatenate([of_first, of_second], axis=1), 0):
                yield from as_batch([(*row, *seen)], WORDS)
                seen = [0] * 8

    return counted.repartitionById(shards, "shard").sortWithinPartitions("shard").mapInArrow(run, WORDS)


SUMMARY = [*SEEN, *(f"words_after_{n}" for n in (1, 2, 3, 4)), "tokens", "words", "pairs"]


def write_words(partial: DataFrame, folder: str, shards: int, order: int) -> DataFrame:
    """Write each shard's statistics and return the totals of those of words."""

    def run(batches):
        for group in sorted_groups(batches, 1):
            (shard, *_), words, stats, *seen = (c.to_pylist() for c in group.columns)
            stats = np.concatenate([np.frombuffer(x, np.uint32).reshape(STATS, -1) for x in stats], axis=1).astype(np.int64)
            words, *stats = summed(from_bytes(b"".join(words)), *stats)
            if shard >= shards:
                save(folder, f"context-keys-{shard - shards}", words)
                save(folder, f"context-stats-{shard - shards}", np.array([*stats[1:4], stats[5]], np.float32).T)
                continue
            save(folder, f"word-keys-{shard}", words)
            save(folder, f"word-stats-{shard}", np.array(stats, np.float64).T)
            after = [int((stats[4] == n).sum()) for n in (1, 2, 3, 4)]
            row = [*map(sum, seen), *after, int(stats[0].sum()), int((stats[0] > 0).sum()), int(stats[4].sum())]
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in row], names=SUMMARY)

    return partial.repartitionById(shards * (order - 1), "shard").sortWithinPartitions("shard").mapInArrow(run, ", ".join(f"{c} long" for c in SUMMARY))


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many things occur 1, 2, 3 and 4 times."""
    if not (n1 and n2 and n3 and n4):
        return np.array([0, 0.5, 0.75, 0.75])
    y = n1 / (n1 + 2 * n2)
    d = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(d, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


def interpolate(seen: np.ndarray, begins: np.ndarray, off: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Discounted shares of what the words before begin, which leave the rest to the ``lower`` chances."""
    total = np.maximum(begins[:, 3], 1)
    rest = np.where(begins[:, 3] > 0, begins[:, :3] @ off[1:] / total, 1.0)
    return np.maximum(seen - off[np.minimum(seen, 3).astype(int)], 0) / total + rest * lower


class Model:
    """A model's files, opened where and when they are first needed."""

    def __init__(self, folder: str, shards: int, order: int, totals: dict[str, int]):
        self.folder, self.shards, self.order, self.totals = folder, shards, order, totals
        self.pair_discounts, self.triple_discounts, self.word_discounts = (discounts(*(totals[c] for c in SUMMARY[i : i + 4])) for i in (0, 4, 8))
        self.files: dict[str, np.ndarray | None] = {}

    def open(self, name: str) -> np.ndarray | None:
        if name not in self.files:
            path = f"{self.folder}/{name}.npy"
            self.files[name] = np.load(path, mmap_mode="r") if os.path.exists(path) else None
        return self.files[name]

    def look_up(self, kind: str, values: str, keys: np.ndarray, shards: np.ndarray, width: int) -> np.ndarray:
        """The values of sorted keys, zero where a key is unknown."""
        out = np.zeros((len(keys), width))
        edges = np.searchsorted(shards, np.arange(self.shards + 1))
        for shard in np.flatnonzero(np.diff(edges)):
            known, wanted = self.open(f"{kind}-keys-{shard}"), slice(edges[shard], edges[shard + 1])
            if known is not None:
                at = np.minimum(np.searchsorted(known, keys[wanted]), len(known) - 1)
                found = self.open(f"{kind}-{values}-{shard}")[at].reshape(-1, width)
                out[wanted] = np.where((known[at] == keys[wanted])[:, None], found, 0)
        return out

    def find(self, kind: str, keys: np.ndarray) -> np.ndarray:
        """The counts of pairs or triples."""
        keys, key = np.unique(keys, return_inverse=True)
        return self.look_up(kind, "counts", keys, shard_of_pair(keys, self.shards), 1)[:, 0][key]

    def score(self, texts: list[bytes]) -> tuple:
        """Tokens, known tokens, log10 probability by single words and by this model, of each text."""
        tokens, sizes = text_tokens(texts)
        words, word = np.unique(tokens, return_inverse=True)
        stats = self.look_up("word", "stats", words, shard_of(words, self.shards), STATS)
        count, after = stats[:, 0], stats[:, 4]
        total, vocabulary, pairs = (self.totals[c] for c in SUMMARY[12:])

        off = self.word_discounts
        lower = np.maximum(after - off[np.minimum(after, 3).astype(int)], 0) / max(pairs, 1) + self.spare_share() / (vocabulary + 1)
        earlier, first = words_before(tokens)
        before = np.concatenate([np.searchsorted(words, [END]), word[:-1]])
        pair = pair_keys(first, tokens)
        chance = interpolate(self.find("pair", pair), stats[before][:, [1, 2, 3, 5]], self.pair_discounts, lower[word])
        if self.order == 3:
            contexts, context = np.unique(context_numbers(earlier, first), return_inverse=True)
            begins = self.look_up("context", "stats", contexts, shard_of(contexts, self.shards), 4)[context]
            chance = interpolate(self.find("triple", triple_keys(earlier, pair)), begins, self.triple_discounts, chance)
        base = np.log10((count + 0.5) / (total + 0.5 * (vocabulary + 1)))
        starts = np.cumsum(sizes) - sizes
        return (sizes, np.add.reduceat((count > 0)[word].astype(np.int64), starts), np.full(len(texts), total),
                np.add.reduceat(base[word], starts), np.add.reduceat(np.log10(chance), starts))

    def spare_share(self) -> float:
        """The probability that discounting leaves for all words alike; all of it without training text."""
        if not self.totals["pairs"]:
            return 1.0
        once, twice = self.totals["words_after_1"], self.totals["words_after_2"]
        more = self.totals["words"] - once - twice
        return float(self.word_discounts[1:] @ [once, twice, more]) / self.totals["pairs"]


def train(docs: DataFrame, folder: str | None = None, order: int = 2) -> Model:
    """Count the texts and write the model below ``folder``, which every worker must have mounted at the same path.

    The default is a new folder below the session's shared one.  A token's chance depends
    on the ``order`` - 1 tokens before it, one or two.
    """
    if order not in (2, 3):
        raise ValueError(f"the order is 2 or 3, not {order}")
    spark = docs.sparkSession
    place = urlparse(folder or job_dir(spark, "language_model"))
    if place.scheme not in ("", "file"):
        raise ValueError(f"a model is mapped into memory and needs a mounted folder, not {place.geturl()}")
    os.makedirs(place.path, exist_ok=True)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = min(max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // SHARD_BYTES), 1 << SHARD_BITS)
    summary = write_words(write_pairs(count_pairs(docs, shards, order), place.path, shards, order), place.path, shards, order)
    totals = summary.groupBy().sum().first()
    return Model(place.path, shards, order, dict(zip(SUMMARY, (x or 0 for x in totals), strict=True)))


def score_texts(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Replace the text by its numbers of tokens and known tokens, the size of the training text and the scores.

    ``base_score`` is the log10 probability by single words, ``score`` that by the
    model.  An empty or null text is scored by its end alone.  Rows are independent, so
    repeated ones stay; other columns with a result's name are replaced.
    """

    def make():
        return model.score

    return map_texts(df, text, make, [
        T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()), T.StructField("train_tokens", T.LongType()),
        T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])
