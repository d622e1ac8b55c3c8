"""Encode texts into byte-level BPE ids and decode them again, by a tree of joins.

A text is encoded half by half, down to short parts.  Two encoded neighbours are joined by
encoding the text around their border again.  That window grows in both directions until
it ends where a non-blank character stands before a blank.  No match of the split pattern
crosses such a place, and what the pattern finds on one side does not depend on the other,
so all ids outside the window stay as they are.  Joining is associative, and decoding
concatenates bytes up the same tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from promolake.llm.batches import map_texts

#: Each match of this pattern is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters, or ids, that are handled in one piece.
LEAF = 512
LONG_BLANK = regex.compile(rf"\s{{{LEAF},}}+")


class BytePairs:
    """The vocabulary of a rank file: one token in Base64 and its rank in each line."""

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.matches = Encoding("matches", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        if len(text) <= LEAF:
            return self.matches.encode_ordinary(text)
        middle = len(text) // 2
        return self.join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def join(self, text: str, middle: int, left: list[int], right: list[int]) -> list[int]:
        """The ids of a text from those of its two parts."""
        start = next((i for i in range(middle, 0, -1) if splits(text, i)), 0)
        if start == middle:
            return left + right
        end = next((i for i in range(middle + 1, len(text)) if splits(text, i)), len(text))
        keep = len(left) - self.count(reversed(left), text[start:middle])
        skip = self.count(right, text[middle:end])
        return left[:keep] + self.window(text[start:end]) + right[skip:]

    def count(self, ids: Iterator[int], text: str) -> int:
        """How many of the ids make up this text."""
        size, n = len(text.encode()), 0
        for n, i in enumerate(ids, 1):
            size -= len(self.tokens[i])
            if size <= 0:
                break
        return n

    def window(self, text: str) -> list[int]:
        """The ids of the text around a border.

        Long runs of blanks are beyond what the pattern can search.  Each is one match, but
        for its last blank if something follows.
        """
        ids, at = [], 0
        for run in LONG_BLANK.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self.matches.encode_ordinary(text[at : run.start()]) + self.whole.encode_ordinary(text[run.start() : end])
            at = end
        return ids + self.matches.encode_ordinary(text[at:])

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        if len(ids) <= LEAF:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def splits(text: str, i: int) -> bool:
    """Whether a non-blank character stands before a blank at this place."""
    return text[i : i + 1] in (" ", "\n") and not text[i - 1].isspace()


_vocabularies: dict[str, BytePairs] = {}


def byte_pairs(path: str | None = None) -> BytePairs:
    """This process's vocabulary for a rank file, by default ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    if path not in _vocabularies:
        _vocabularies[path] = BytePairs(path)
    return _vocabularies[path]


def encode_texts(df: DataFrame, text: str = "text", ranks: str | None = None) -> DataFrame:
    """Replace the text by ``ids``, without special tokens; none for an empty or null text.

    Special tokens' names in a text are ordinary text.  Rows are independent, so repeated
    ones stay, and every other column is kept, but for one named ``ids``.
    """

    def make():
        pairs = byte_pairs(ranks)
        return lambda texts: [pa.array([pairs.encode(t.decode()) for t in texts], pa.list_(pa.int32()))]

    return map_texts(df, text, make, [T.StructField("ids", T.ArrayType(T.IntegerType()))])


def decode_ids(df: DataFrame, ids: str = "ids", ranks: str | None = None) -> DataFrame:
    """Replace the ids by ``text``; bytes that are no UTF-8 become replacement characters, null ids an empty text."""
    schema = T.StructType([f for f in df.schema.fields if f.name not in (ids, "text")] + [T.StructField("text", T.StringType())])

    def run(batches):
        pairs = byte_pairs(ranks)
        for batch in batches:
            texts = [pairs.decode(i.as_py() or []).decode(errors="replace") for i in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in schema.fields[:-1]), pa.array(texts, pa.string())], names=schema.names)

    return df.mapInArrow(run, schema)


def round_trip_digests(df: DataFrame, text: str = "text", ranks: str | None = None) -> DataFrame:
    """Replace the text by the number of its ids and digests of the ids and of the bytes decoded from them.

    ``ids_sha256`` is taken of the ids as little-endian 32-bit numbers.  The ids stay in
    the task, as they take more room than the text.  Columns of the same names are replaced.
    """

    def make():
        pairs = byte_pairs(ranks)

        def digests(texts):
            rows = []
            for text in texts:
                ids = pairs.encode(text.decode())
                rows.append((len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(pairs.decode(ids)).hexdigest()))
            return zip(*rows, strict=True)

        return digests

    return map_texts(df, text, make, [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
    ])
