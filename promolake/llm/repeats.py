"""Remove every long byte string that occurs more than once in a corpus.

A string of a given length, 400 bytes by default, is assigned to its anchor, the first of
its ``GRAM``-byte parts with the smallest hash.  Equal strings have equal anchors at the same place, so
they can be found anchor by anchor.  Neighbouring strings mostly share an anchor and
form one stretch of text.  A stretch that occurs again as a whole needs no further
search.  All others with an anchor in common are cut into blocks, counted from the
anchor, and a suffix array over the blocks brings together the places from which on the
same blocks follow.  Among these, hashes of the whole strings decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promolake.llm.batches import id_texts, other_columns, sorted_groups, text_blocks, text_bytes
from promolake.llm.suffix_array import suffix_array
from promolake.llm.words import BYTE_CODES, STEP, U64, mix, powers
from promolake.session import job_dir

LENGTH = 400
GRAM = 64
BLOCK = 32
#: Strings looked at together, and bytes of text in one suffix array.
SLICE = 1 << 20
SEARCH_BYTES = 1 << 20
#: Stretches with one anchor that a single task compares.
MOST_STRETCHES = 1 << 14


class Hashes:
    """Hashes of any part of a text, from sums over its beginnings."""

    up, down = powers(0), powers(0)

    def __init__(self, data: np.ndarray):
        if len(data) > len(Hashes.up):
            Hashes.up = powers(len(data) + 4096)
            Hashes.down = powers(len(data) + 4096, U64(pow(int(STEP), -1, 1 << 64)))
        self.sums = np.zeros(len(data) + 1, U64)
        np.cumsum(BYTE_CODES[data] * Hashes.up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hashes of the parts with these starts and lengths."""
        return mix((self.sums[starts + lengths] - self.sums[starts]) * Hashes.down[starts])


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, ~U64(0))
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def stretches(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Stretches of strings with one anchor: its hash and that of the stretch, first start, strings, place of the anchor."""
    for at in range(0, len(text) - length + 1, SLICE):
        data = np.frombuffer(text[at : at + SLICE + length - 1], np.uint8)
        hashes = Hashes(data)
        grams = hashes.of(np.arange(len(data) - GRAM + 1), GRAM)
        ranked = (grams >> U64(32) << U64(32)) | np.arange(len(grams), dtype=U64)
        anchor = (smallest_in_window(ranked, length - GRAM + 1) & U64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        count = np.diff(np.append(first, len(anchor)))
        anchor = anchor[first]
        yield grams[anchor], hashes.of(first, count + length - 1), at + first, count, anchor - first


def runs(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs that these ranges cover."""
    if not len(starts):
        return starts, starts
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate((starts + lengths)[order])
    new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return starts[new], reach[np.append(new[1:], len(starts)) - 1]


FOUND = "anchor long, stretch long, copies int, doc_id long, start long, strings int, lead int"


def find_stretches(docs: DataFrame, length: int) -> DataFrame:
    """One row for each distinct stretch of each document; ``copies`` tells how often it occurs there.

    Ranges covered by stretches that recur within the document follow as rows without
    an anchor, where ``strings`` is the number of strings that start in the range.
    """

    def run(batches):
        for batch in batches:
            out = []
            for doc_id, text in id_texts(batch):
                if len(text) < length:
                    continue
                anchor, stretch, start, count, lead = (np.concatenate(c) for c in zip(*stretches(text, length), strict=True))
                _, first, which, copies = np.unique(anchor ^ mix(stretch), return_index=True, return_inverse=True, return_counts=True)
                again = copies[which] > 1
                ids = np.full(len(first), doc_id)
                out.append((anchor[first].view(np.int64), stretch[first].view(np.int64), copies, ids, start[first], count[first], lead[first]))
                if again.any():
                    a, b = runs(start[again], count[again])
                    none = np.zeros(len(a), np.int64)
                    out.append((none, none, none, np.full(len(a), doc_id), a, b - a, none))
            if out:
                columns = [np.concatenate(c) for c in zip(*out, strict=True)]
                columns = [pa.array(c.astype(np.int32 if i in (2, 5, 6) else np.int64), mask=columns[2] == 0 if i < 2 else None) for i, c in enumerate(columns)]
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in FOUND.split(", ")])

    return docs.mapInArrow(run, FOUND)


def search(stretches_: list[tuple], length: int) -> Iterator[tuple[int, int, int]]:
    """Ranges of strings that recur among stretches of (doc_id, start, strings, lead, known, text)."""
    whole_blocks = (length - BLOCK + 1) // BLOCK  # that any string holds, wherever it starts
    texts = [s[5] for s in stretches_]
    joined = np.frombuffer(b"".join(texts), np.uint8)
    hashes = Hashes(joined)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    base = np.cumsum(sizes) - sizes
    strings, lead = (np.array([s[i] for s in stretches_]) for i in (2, 3))
    skip = lead % BLOCK
    blocks = (sizes - skip) // BLOCK
    owner = np.repeat(np.arange(len(texts)), blocks)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    place = base[owner] + skip[owner] + nth * BLOCK

    # a block that occurs once ends every match, so only longer runs of repeated blocks are sorted
    _, symbol, times = np.unique(hashes.of(place, BLOCK), return_inverse=True, return_counts=True)
    repeated = times[symbol] > 1
    edge = np.flatnonzero(np.diff(repeated, prepend=False) | (np.diff(owner, prepend=-1) != 0))
    span = np.diff(np.append(edge, len(owner)))
    keep = repeated[edge] & (span >= whole_blocks)
    parts = [np.arange(e, e + n) for e, n in zip(edge[keep], span[keep], strict=True)]
    if not parts:
        return
    # each run ends with a symbol of its own
    sequence = np.concatenate([np.append(symbol[p], len(times) + i) for i, p in enumerate(parts)])
    at = np.concatenate([np.append(p, -1) for p in parts])
    order = np.array(suffix_array(sequence.tolist()))
    padded = np.append(sequence, np.arange(-whole_blocks, 0))
    alike = np.ones(len(order) - 1, bool)
    for j in range(whole_blocks):
        alike &= padded[order[1:] + j] == padded[order[:-1] + j]
    group = np.append(0, np.cumsum(~alike))
    shared = np.append(alike, False) | np.append(False, alike)

    block, group = at[order[shared]], group[shared]
    starts = place[block][:, None] - np.arange(BLOCK)
    own = owner[block][:, None]
    inside = (starts >= base[own]) & (starts < base[own] + strings[own])
    starts, own, group = starts[inside], np.broadcast_to(own, inside.shape)[inside], np.broadcast_to(group[:, None], inside.shape)[inside]
    _, which, times = np.unique(hashes.of(starts, length) + mix(group.astype(U64)), return_inverse=True, return_counts=True)
    known = np.array([s[4] for s in stretches_])
    hit = (times[which] > 1) & ~known[own]
    starts, own = starts[hit], own[hit]
    o = np.argsort(starts)
    starts, own = starts[o], own[o]
    edges = np.flatnonzero((np.diff(starts, prepend=-2, append=-2) != 1) | (np.diff(own, prepend=-1, append=-1) != 0))
    for lo, hi in zip(edges, edges[1:], strict=False):
        s = stretches_[own[lo]]
        yield s[0], int(s[1] + starts[lo] - base[own[lo]]), int(hi - lo)


RANGE = "length int, doc_id long, start long, strings int"


def search_stretches(texts: DataFrame) -> DataFrame:
    """Search each anchor's stretches together, several anchors in one suffix array."""

    def run(batches):
        waiting, size, length = [], 0, 0
        for group in sorted_groups(batches, 2):
            own = group.column(0)[0].as_py()
            if waiting and (own != length or size >= SEARCH_BYTES):
                yield from as_ranges(search(waiting, length), length)
                waiting, size = [], 0
            length = own
            rows = list(zip(*(group.column(i).to_pylist() for i in range(2, 8)), strict=True))
            waiting += rows
            size += sum(len(r[5]) for r in rows)
        if waiting:
            yield from as_ranges(search(waiting, length), length)

    return texts.repartition("length", "anchor").sortWithinPartitions("length", "anchor").mapInArrow(run, RANGE)


def as_ranges(rows, length: int):
    """Ranges as a record batch."""
    if rows := list(rows):
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int32()), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), length, np.int32)), *columns], names=["length", "doc_id", "start", "strings"])


def search_strings(texts: DataFrame) -> DataFrame:
    """Find repeated strings by grouping the hash of each one: the way for anchors with too many stretches for a task."""

    def run(batches):
        for batch in batches:
            for length, _, doc_id, start, strings, _, _, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                hashes = Hashes(np.frombuffer(text, np.uint8)).of(np.arange(strings), length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(strings, length, np.int32)), pa.array(np.full(strings, doc_id)), pa.array(start + np.arange(strings)), pa.array(hashes.view(np.int64))],
                    names=["length", "doc_id", "start", "hash"])

    each = texts.mapInArrow(run, "length int, doc_id long, start long, hash long")
    repeated = each.groupBy("length", "hash").count().where("count > 1").select("length", "hash")
    return each.join(repeated, ["length", "hash"]).select("length", "doc_id", "start", F.lit(1).alias("strings"))


def met_stretches(docs: DataFrame, length: int, stored: str) -> tuple[DataFrame, DataFrame]:
    """Ranges found to recur by whole stretches, and the stretches of each document still to be searched."""
    spark = docs.sparkSession
    find_stretches(docs, length).write.parquet(f"{stored}/stretches")
    found = spark.read.parquet(f"{stored}/stretches")
    within = found.where("anchor is null").select("doc_id", "start", "strings")
    found = found.where("anchor is not null")
    # most anchors occur once, so nothing else of their stretches is shuffled
    again = found.groupBy("anchor").agg(F.sum("copies").alias("n")).where("n > 1")
    found.join(again, "anchor", "left_semi").write.parquet(f"{stored}/met")
    found = spark.read.parquet(f"{stored}/met")
    distinct = found.groupBy("anchor", "stretch").agg(F.sum("copies").alias("copies"), F.min("doc_id").alias("first"))
    anchors = distinct.groupBy("anchor").agg(F.count("*").alias("variants"), F.max("copies").alias("most")).where("variants > 1 or most > 1")
    told = distinct.join(anchors, "anchor").select("anchor", "stretch", "first", "variants", (F.col("copies") > 1).alias("known"))
    found.drop("copies").join(told, ["anchor", "stretch"]).where("known or variants > 1").write.parquet(f"{stored}/candidates")
    candidates = spark.read.parquet(f"{stored}/candidates")
    whole = within.unionByName(candidates.where("known").select("doc_id", "start", "strings"))
    one = F.struct(F.lit(length).alias("length"), "anchor", "start", "strings", "lead", "known", "variants")
    return whole.withColumn("length", F.lit(length)), candidates.where("variants > 1 and doc_id = first").select("doc_id", one.alias("one"))


def repeated_ranges(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Ranges of starts of the strings of each length that occur elsewhere: ``length``, ``doc_id``, first ``start``, ``strings``."""
    stored = job_dir(docs.sparkSession, "repeats")
    whole, asked = zip(*(met_stretches(docs, length, f"{stored}/{length}") for length in lengths), strict=True)
    asked = reduce(DataFrame.unionByName, asked).groupBy("doc_id").agg(F.collect_list("one").alias("asked"))
    part = F.expr("substring(bytes, cast(one.start as int) + 1, one.strings + one.length - 1)")
    texts = docs.join(asked, "doc_id").select("doc_id", F.col("text").cast("binary").alias("bytes"), F.explode("asked").alias("one")).select(
        "one.length", "one.anchor", "doc_id", "one.start", "one.strings", "one.lead", "one.known", part.alias("text"), "one.variants")
    few = search_stretches(texts.where(F.col("variants") <= MOST_STRETCHES).drop("variants"))
    many = search_strings(texts.where(F.col("variants") > MOST_STRETCHES).drop("variants"))
    return reduce(DataFrame.unionByName, [*whole, few, many])


def remove_repeats(docs: DataFrame, length: int = LENGTH, also_count: int | None = None) -> DataFrame:
    """Remove every byte of ``text`` that lies in a string of ``length`` bytes which also starts anywhere else.

    Texts are taken as UTF-8 bytes, and all occurrences go, the first one too.  Returns
    ``n_bytes``, ``n_removed``, ``n_spans``, the number of removed runs, ``kept``, the
    remaining bytes, and ``row``, a struct of the columns other than ``text``.  A null
    text is empty; a row without a ``doc_id`` is neither searched nor changed.  The least
    ``length`` is that of two grams.  With ``also_count``, another length, ``n_also`` tells
    how many bytes lie in recurring strings of that length; these stay.
    """
    lengths = [length, *([also_count] if also_count else [])]
    if min(lengths) < 2 * GRAM:
        raise ValueError(f"strings of {min(lengths)} bytes are too short to search; the least length is {2 * GRAM}")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), other_columns(docs).alias("row"))
    found = repeated_ranges(docs.select("doc_id", "text").where("doc_id is not null"), lengths)
    ranges = found.groupBy("doc_id").agg(F.collect_list(F.struct("length", "start", "strings")).alias("ranges"))

    def run(batches):
        for batch, rows in ((b.slice(lo, hi - lo), []) for b in batches for lo, hi in text_blocks(b.column(1))):
            for text, ranges_ in zip(text_bytes(batch.column(1)), batch.column(2), strict=True):
                of, start, strings = (ranges_.values.field(i).to_numpy().astype(np.int64) if ranges_.is_valid else np.zeros(0, np.int64) for i in range(3))
                covered = [runs(start[of == n], (strings + n - 1)[of == n]) for n in lengths]
                a, b = covered[0]
                kept = b"".join(text[lo:hi] for lo, hi in zip(np.append(0, b), np.append(a, len(text)), strict=True)) if len(a) else text
                rows.append((len(text), len(text) - len(kept), len(a), *(int((hi - lo).sum()) for lo, hi in covered[1:]), kept))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in zip(*rows, strict=True))], names=schema.names)

    schema = T.StructType([docs.schema["row"], *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans", "n_also")[: 2 + len(lengths)]), T.StructField("kept", T.BinaryType())])
    return docs.join(ranges, "doc_id", "left").select("row", "text", "ranges").mapInArrow(run, schema)
