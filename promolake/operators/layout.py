"""Lay a table out in files so that filters on any of several columns can skip most of them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows from which the borders between files are chosen.
SAMPLE_ROWS = 100_000


def file_number(sample: np.ndarray, columns: list[str], files: int, spread: Column, first: int = 0, depth: int = 0) -> Column:
    """The file of a row: each half of the files takes the rows on one side of a border, column after column.

    Columns with one value left are passed over, and rows that no column tells apart any
    more go by the hash ``spread``.  A null lies below every border.
    """
    if files == 1:
        return F.lit(first)
    for turn in range(len(columns)):
        at = (depth + turn) % len(columns)
        values = np.sort(sample[:, at])
        if len(values) and values[0] < values[-1]:
            border = values[len(values) * (files // 2) // files]
            border = border if border > values[0] else values[np.searchsorted(values, border, "right")]
            below = sample[:, at] < border
            return F.when(
                F.coalesce(F.col(columns[at]) >= F.lit(int(border)), F.lit(False)),
                file_number(sample[~below], columns, files - files // 2, spread, first + files // 2, at + 1),
            ).otherwise(file_number(sample[below], columns, files // 2, spread, first, at + 1))
    return F.lit(first) + F.pmod(spread, F.lit(files)).cast("int")


def in_files(df: DataFrame, columns: list[str], files: int = 64) -> DataFrame:
    """Deal the rows out to ``files`` partitions, each a small range of every one of the whole-number ``columns``.

    With three columns, a filter on one value reads less than half of the files from about
    16 files on.  Every row goes where its values belong.  Only the borders come from a sample of about
    ``SAMPLE_ROWS`` rows, as in Spark's own range partitioning.
    """
    share = min(1.0, SAMPLE_ROWS / max(1, df.count()))
    rows = df.select(*(F.col(c).cast("double") for c in columns)).dropna().sample(share, seed=7).limit(2 * SAMPLE_ROWS).toArrow()
    sample = np.column_stack([c.to_numpy() for c in rows.columns])
    return df.repartitionById(files, file_number(sample, columns, files, F.xxhash64(*df.columns)))
