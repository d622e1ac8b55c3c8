"""Classify texts with supervised subword embeddings.

A text is the average of the vectors of its n-grams: words, pairs of neighbouring words
and the byte n-grams of each word with the blanks around it, all hashed into a fixed
number of vectors.  Vectors and a softmax output are learned together by stochastic
gradient descent.  With two classes the output depends on one number for each vector,
so scoring looks up and averages single numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolake.llm.batches import map_texts, text_blocks, text_bytes
from promolake.llm.words import BYTE_CODES, NOT_SPACE, SHINGLE_STEPS, U64, hash_words, mix

BUCKETS = 1 << 17
GRAMS = (3, 4)


def ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams, and the number of the text that each belongs to.

    The hash of a pair of words is that of their difference, so that any word said
    twice in a row gives the same n-gram.
    """
    words, counts = hash_words(texts, NOT_SPACE)
    owner = np.repeat(np.arange(len(texts)), counts)
    same_text = owner[1:] == owner[:-1]
    pairs = mix((words[1:] - words[:-1])[same_text] + U64(1))
    hashes, owners = [words, pairs], [owner, owner[1:][same_text]]

    data = np.frombuffer(b" " + b" ".join([*texts, b""]), np.uint8)
    blank = ~NOT_SPACE[data]
    blanks = np.cumsum(blank)
    text_of = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    codes = BYTE_CODES[np.where(blank, 32, data)]
    for n in GRAMS:
        places = max(0, len(data) - n + 1)
        total = sum(codes[j : j + places] * SHINGLE_STEPS[8 + j] for j in range(n))
        whole = blanks[n - 2 : n - 2 + places] == blanks[:places]  # blanks stand at the ends only
        hashes.append(mix(total[whole] + U64(n)))
        owners.append(text_of[:places][whole])
    return (np.concatenate(hashes) >> U64(47)).astype(np.int32), np.concatenate(owners)


def text_features(df: DataFrame) -> DataFrame:
    """Each text's distinct buckets with their shares; (``text``, ``label``) to (``label``, ``buckets``, ``shares``)."""

    def make():
        def features(texts):
            grams, owner = ngrams(texts)
            found, counts = np.unique(owner * BUCKETS + grams, return_counts=True)
            split = np.searchsorted(found, np.arange(1, len(texts)) * BUCKETS)
            buckets = np.split((found % BUCKETS).astype(np.int32), split)
            shares = [(c / max(1, c.sum())).astype(np.float32) for c in np.split(counts, split)]
            return buckets, shares

        return features

    return map_texts(df.select("label", "text"), "text", make, [
        T.StructField("buckets", T.ArrayType(T.IntegerType())), T.StructField("shares", T.ArrayType(T.FloatType()))])


def train(examples: list[tuple], size: int = 8, epochs: int = 5, rate: float = 0.5, seed: int = 7) -> np.ndarray:
    """Learn from (label, buckets, shares) rows; returns each bucket's part of the log-odds of label 1, then the bias."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    output, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    steps = epochs * len(examples)
    for step in range(steps):
        if step % len(examples) == 0:
            order = rng.permutation(len(examples))
        label, buckets, shares = examples[order[step % len(examples)]]
        now = np.float32(rate * (1 - step / steps))
        text = shares @ vectors[buckets]
        odds = np.exp((z := text @ output + bias) - z.max())
        error = odds / odds.sum()
        error[label] -= 1
        vectors[buckets] -= now * len(buckets) ** 0.5 * shares[:, None] * (output @ error)
        output -= now * np.outer(text, error)
        bias -= now * error
    return np.append(vectors @ (output[:, 1] - output[:, 0]), bias[1] - bias[0]).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, most_examples: int = 3000) -> np.ndarray:
    """Train on documents with a label (``doc_id``, ``label`` 0 or 1).

    At most ``most_examples`` labelled documents are used, chosen by a hash of their id.
    Without any example every text scores one half.
    """
    chosen = labels.where("label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples)
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # most_examples rows
    label, buckets, shares = (c.combine_chunks() for c in text_features(examples).toArrow().columns)
    edges = buckets.offsets.to_numpy()[1:-1]
    rows = zip(label.to_numpy(), *(np.split(c.values.to_numpy(), edges) for c in (buckets, shares)), strict=True)
    # in an order of their own, however Spark returned them
    return train(sorted(rows, key=lambda r: (r[0], r[1].tobytes()))) if len(label) else np.zeros(BUCKETS + 1, np.float32)


def score_texts(df: DataFrame, model: np.ndarray, text: str = "text", score: str = "score") -> DataFrame:
    """Add column ``score``, the probability of label 1; a text without words, null or empty, gets that of the bias alone."""
    kept = df.schema.fields
    schema = T.StructType([*kept, T.StructField(score, T.DoubleType())])

    def run(batches):
        for batch in batches:
            for lo, hi in text_blocks(batch.column(text)):
                own = batch.slice(lo, hi - lo)
                grams, owner = ngrams(text_bytes(own.column(text)))
                total = np.bincount(owner, model[grams], hi - lo)
                odds = total / np.maximum(1, np.bincount(owner, minlength=hi - lo)) + model[-1]
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(1 / (1 + np.exp(-odds)))], names=schema.names)

    return df.mapInArrow(run, schema)
