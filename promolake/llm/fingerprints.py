"""Small fingerprints of texts by one-permutation MinHash over word shingles.

Each distinct shingle of a text is hashed once and falls into one of ``BINS`` bins,
which keeps its smallest hash.  An empty bin copies the bin that a fixed sequence of
hashes, the same for every text, finds first among the filled ones (optimal
densification).  The lowest ``BITS`` bits of each bin are stored.
"""

from __future__ import annotations

import base64
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolake.llm.batches import text_blocks, text_bytes
from promolake.llm.words import U64, hash_shingles, hash_words, lower_bytes, mix, numbers

BINS = 512
BITS = 4
WIDTH = 5
PROBE_STEP = numbers(1, 3)
BIN_CODES = numbers(BINS, 5)


@cache
def probe_order(n: int) -> np.ndarray:
    """When an empty bin (column) first probes each of the ``n`` bins (line), as the probe's number times ``n`` plus the line.

    So the smallest entry among the lines of filled bins tells which of them the column
    takes its value from.  A bin comes first in its own column.
    """
    never, places = np.iinfo(np.int32).max, np.arange(n)
    order = np.full((n, n), never, np.int32)
    probes = np.arange(n)[:, None]
    while (order == never).any():
        to = (mix(places.astype(U64) + PROBE_STEP * probes.astype(U64)) % U64(n)).astype(np.int64)
        np.minimum.at(order, (to, places), ((probes + 1) * n + to).astype(np.int32))
        probes = probes + n
    order[places, places] = places
    return order


def densify(bins: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Give each empty bin the value of the first filled bin in its own probe sequence."""
    out, n = bins.copy(), bins.shape[1]
    for i in np.flatnonzero(filled.any(1) & ~filled.all(1)):
        out[i] = bins[i, probe_order(n)[filled[i]].min(0) % n]
    return out


def fingerprint_texts(texts: list[bytes]) -> np.ndarray:
    """The low bits of each text's bins, one row for each text; all zero for a text without words."""
    hashes, counts = hash_shingles(*hash_words([lower_bytes(t) for t in texts]), WIDTH)
    bins = np.full(len(texts) * BINS, ~U64(0))
    slot = np.repeat(np.arange(len(texts)) * BINS, counts) + (hashes % U64(BINS)).astype(np.int64)
    np.minimum.at(bins, slot, hashes // U64(BINS))
    bins = bins.reshape(-1, BINS)
    # with the bin's number, or one shingle in many bins would agree everywhere or nowhere
    low = (mix(densify(bins, bins != ~U64(0)) + BIN_CODES) & U64((1 << BITS) - 1)).astype(np.uint8)
    low[counts == 0] = 0
    return low


def packed(low: np.ndarray) -> str:
    """A fingerprint as a string: its bins' bits side by side, in Base64."""
    bits = np.unpackbits(low[:, None], axis=1)[:, -BITS:]
    return base64.b64encode(np.packbits(bits)).decode()


def unpacked(fingerprints: pd.Series) -> np.ndarray:
    """The stored bits of each bin, one row for each fingerprint."""
    data = np.frombuffer(b"".join(map(base64.b64decode, fingerprints)), np.uint8)
    bits = np.unpackbits(data).reshape(len(fingerprints), BINS, BITS)
    return np.packbits(bits, axis=2)[:, :, 0]


def fingerprint_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints; ``columns`` maps text to fingerprint names.

    Equal texts have equal fingerprints, and so have texts that differ only in case or
    punctuation.  Texts without words, null ones included, share one fingerprint.  Rows are
    independent, so repeated ones stay; other columns with a fingerprint's name are replaced.
    """
    taken = {c.lower() for pair in columns.items() for c in pair}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken]
    schema = T.StructType(kept + [T.StructField(name, T.StringType()) for name in columns.values()])

    def run(batches):
        for batch in batches:
            for lo, hi in text_blocks(*(batch.column(name) for name in columns)):
                texts = [text_bytes(batch.column(name).slice(lo, hi - lo)) for name in columns]
                distinct = list(dict.fromkeys(t for column in texts for t in column))
                made = dict(zip(distinct, map(packed, fingerprint_texts(distinct)), strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(f.name).slice(lo, hi - lo) for f in kept]
                    + [pa.array([made[t] for t in column]) for column in texts], names=schema.names)

    return df.mapInArrow(run, schema)


@F.pandas_udf(T.DoubleType())
def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated Jaccard similarity of two texts from their fingerprints, 0 to 1.

    Bins with different shingles agree in their stored bits once in ``2 ** BITS``
    times by chance; the estimate corrects this bias.
    """
    differ = unpacked(a) != unpacked(b)
    return pd.Series(np.maximum(0.0, 1 - differ.mean(1) / (1 - 1 / (1 << BITS))))
