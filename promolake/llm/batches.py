"""Walk Arrow record batches inside Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 20


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null is empty."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def other_columns(df: DataFrame, text: str = "text") -> Column:
    """All columns but the text as one struct, which no column of an operator's own can clash with."""
    return F.struct(*(F.col(f"`{c}`") for c in df.columns if c != text))


def text_blocks(*columns: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts take up ``limit`` bytes at most, or one row with more."""
    return blocks(sum(pc.fill_null(pc.binary_length(c), 0).to_numpy(zero_copy_only=False).astype(int) for c in columns), limit)


def blocks(sizes: Iterable[int], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive items whose sizes add up to ``limit`` at most, or one larger item."""
    start, total, i = 0, 0, 0
    for i, size in enumerate(sizes, 1):
        if total and total + size > limit:
            yield start, i - 1
            start, total = i - 1, 0
        total += size
    if i > start:
        yield start, i


def id_texts(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    """The first column's ids with the second column's texts, few of which are held at a time."""
    for lo, hi in text_blocks(batch.column(1)):
        part = batch.slice(lo, hi - lo)
        yield from zip(part.column(0).to_pylist(), text_bytes(part.column(1)), strict=True)


def map_texts(df: DataFrame, text: str, make: Callable, fields: list[T.StructField]) -> DataFrame:
    """Replace column ``text`` by the columns computed from it.

    ``make()`` runs once in each task and returns a function from a list of texts
    (UTF-8 bytes, about a MB at a time) to one list or array for each of ``fields``.
    These take the place of columns with their names, in any case.
    """
    made_names = {f.name.lower() for f in fields}
    at = df.columns.index(text)
    keep = [i for i, c in enumerate(df.columns) if i != at and c.lower() not in made_names]
    schema = T.StructType([df.schema.fields[i] for i in keep] + fields)

    def run(batches):
        function = make()
        for batch in batches:
            kept = [batch.column(i) for i in keep]
            for lo, hi in text_blocks(batch.column(at)):
                made = function(text_bytes(batch.column(at).slice(lo, hi - lo)))
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in made]
                yield pa.RecordBatch.from_arrays([c.slice(lo, hi - lo) for c in kept] + made, names=schema.names)

    return df.mapInArrow(run, schema)


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Consecutive rows that agree in their first ``keys`` columns, one table for each group.

    The rows must arrive sorted by those columns, which hold no nulls.
    """
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
        changed = np.zeros(batch.num_rows, bool)
        for c in columns:
            changed[1:] |= c[1:] != c[:-1]
        first = tuple(c[0] for c in columns)
        if waiting and first != last:
            yield pa.Table.from_batches(waiting)
            waiting = []
        start = 0
        for end in np.flatnonzero(changed):
            yield pa.Table.from_batches([*waiting, batch.slice(start, end - start)])
            waiting, start = [], end
        waiting.append(batch.slice(start))
        last = tuple(c[-1] for c in columns)
    if waiting:
        yield pa.Table.from_batches(waiting)
