"""Pack tokenized documents into as few fixed-length training sequences as possible.

Packing only needs to know how many pieces there are of each length, and a piece is
at most one sequence long.  That table of lengths has a fixed size however large the
corpus is, so the packing itself is planned on it: each step fills one sequence and
repeats the same filling as often as the lengths last.  Spark tokenizes the
documents, numbers the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolake.llm.batches import id_texts
from promolake.session import job_dir

#: Words of Latin letters, whose tokens the model gives without the tokenizer's normalizer.
LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
MOST_WORDS = 500_000


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, all others for the characters
    from 256 on, in order.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordTokens(dict):
    """Token ids of each distinct word, as little-endian 32-bit numbers, made when first asked for.

    Tokens never span white space, so a text's ids are those of its words in order.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.characters = byte_characters()

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(".,")
        if LATIN.fullmatch(letters):
            spelled = letters.lower().encode().decode("latin-1").translate(self.characters)
            ids = [t.id for t in self.tokenizer.model.tokenize(spelled)]
            out = np.array(ids, "<u4").tobytes() + (self[word[len(letters):]] if len(letters) < len(word) else b"")
        else:
            out = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = out
        return out

    def encode(self, text: str) -> bytes:
        if len(self) > MOST_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_tables: dict[str, WordTokens] = {}


def word_tokens(path: str) -> WordTokens:
    """This process's table for a tokenizer file, kept between tasks."""
    if path not in _tables:
        _tables[path] = WordTokens(path)
    return _tables[path]


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenize each document and cut those longer than ``capacity`` into pieces.

    ``place`` numbers the pieces of one length within one task, from 0.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        from pyspark import TaskContext

        table, task = word_tokens(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in id_texts(batch):
                ids = table.encode(text.decode()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    n = len(part) // 4
                    rows.append((doc_id, piece, at // 4, n, zlib.crc32(part), task, int(seen[n])))
                    seen[n] += 1
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=[c.split()[0] for c in PIECES.split(", ")])

    return docs.mapInArrow(run, PIECES)


def largest_pair(counts: np.ndarray, room: int) -> tuple[int, int] | None:
    """Two lengths on hand with the greatest sum up to ``room``."""
    have = np.flatnonzero(counts[: max(room, 0)])
    if not len(have):
        return None
    fits = np.searchsorted(have, room - have, side="right") - 1
    fits = np.where((fits >= 0) & (have[fits] == have) & (counts[have] < 2), fits - 1, fits)
    sums = np.where(fits >= 0, have + have[fits], -1)
    best = int(sums.argmax())
    return (int(have[best]), int(have[fits[best]])) if sums[best] > 0 else None


def plan_packing(counts: np.ndarray) -> np.ndarray:
    """Fill sequences by best-two-fit until no length is left.

    ``counts[n]`` is the number of pieces of length ``n``, and the last length is the
    capacity.  A sequence takes the longest piece that fits until none does.  Then its
    smallest piece makes way for two waiting pieces if those fill the sequence better.
    Returns rows of length, first piece number, first sequence, offset and copies: from
    that number on, pieces go ``copies`` at a time into consecutive sequences.
    """
    left, capacity = counts.astype(np.int64).copy(), len(counts) - 1
    taken, plan, sequence = np.zeros_like(left), [], 0
    while left.any():
        filling: list[int] = []
        room = capacity
        while len(have := np.flatnonzero(left[: room + 1])):
            longest = int(have[-1])
            n = int(min(room // longest, left[longest]))
            filling += [longest] * n
            left[longest] -= n
            room -= n * longest
        smallest = filling[-1]
        pair = largest_pair(left, room + smallest) if room else None
        if pair and sum(pair) > smallest:
            filling[-1:] = sorted(pair, reverse=True)
            left[smallest] += 1
            for n in pair:
                left[n] -= 1
        lengths, copies = np.unique(filling, return_counts=True)
        again = int((left[lengths] // copies).min())
        left[lengths] -= again * copies
        offset = 0
        for length, n in zip(lengths.tolist(), copies.tolist(), strict=True):
            plan.append((length, int(taken[length]), sequence, offset, n))
            taken[length] += n * (1 + again)
            offset += n * length
        sequence += 1 + again
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack the documents (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    Every document is its token ids followed by ``end_id``; an empty or null text is
    that id alone.  Only documents longer than a sequence are cut.  Returns one row for
    each piece: its place in the document (``piece``, ``start``, ``length``), the CRC-32
    of its ids, and its place in the packing (``sequence_id``, ``offset``).
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    stored = job_dir(spark, "token_pieces")
    token_pieces(docs.select("doc_id", "text"), tokenizer, capacity, end_id).write.parquet(stored)
    pieces = spark.read.parquet(stored)
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():  # one row for each length up to the capacity
        counts[length] = n
    plan = plan_packing(counts)

    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    numbered = pieces.join(by_task.withColumn("before", before).drop("n"), ["length", "task"])
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"

    def place(batches):
        span = int(plan[:, 1].max(initial=0)) + 1
        keys = plan[:, 0] * span + plan[:, 1]
        for batch in batches:
            length, number = (batch.column(i).to_numpy() for i in (3, 5))
            row = plan[np.searchsorted(keys, length * span + np.minimum(number, span - 1), side="right") - 1]
            nth = number - row[:, 1]
            sequence, offset = row[:, 2] + nth // row[:, 4], row[:, 3] + nth % row[:, 4] * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                             names=[c.split()[0] for c in schema.split(", ")])

    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("n")
                           ).mapInArrow(place, schema)
