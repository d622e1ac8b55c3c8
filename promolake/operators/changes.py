"""Change capture by stamp: rows changed after a mark, marks and their counts.

Marks are compared at full microsecond precision and passed as epoch
microseconds, so no session time zone or float rounding can move them.  The
comparisons are plain column-against-literal predicates, which Spark pushes
into Parquet and JDBC scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolake.functions.columns import from_epoch_micros
from promolake.operators.maintenance import timestamp_literal

STAMP = "last_update"


def mark_literal(value) -> Column | None:
    """A mark given as epoch microseconds (int), a datetime or a Column; None stays None."""
    if value is None:
        return None
    if isinstance(value, int):
        return from_epoch_micros(F.lit(value))
    return timestamp_literal(value)


def changed_between(table: DataFrame, low=None, high=None, stamp: str = STAMP) -> DataFrame:
    """Rows with low < stamp <= high; a missing bound is open; NULL stamps never qualify."""
    cond = F.col(stamp).isNotNull()
    lo, hi = mark_literal(low), mark_literal(high)
    if lo is not None:
        cond = cond & (F.col(stamp) > lo)
    if hi is not None:
        cond = cond & (F.col(stamp) <= hi)
    return table.where(cond)


def high_water_mark(table: DataFrame, name: str, mark=None, stamp: str = STAMP) -> DataFrame:
    """One row: the table's name, rows changed after ``mark`` and the greatest such stamp."""
    return changed_between(table, mark, None, stamp).agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("changed_rows"),
        F.max(stamp).alias("new_mark"),
    )
