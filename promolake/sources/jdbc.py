"""Parallel extraction of a whole table through JDBC, split into key ranges.

Spark opens one connection per predicate.  The predicates cover every row
exactly once: the first range also takes NULL keys and keys below the lower
bound, the last one keys at or above the upper bound.  Several connections
do not share one database snapshot, so an extract that must be consistent
ends at one change stamp, fixed before (see :func:`promolake.plans.loading.read_database`).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def range_predicates(column: str, lower: int, upper: int, partitions: int) -> list[str]:
    """WHERE clauses splitting ``column`` into ``partitions`` ranges over [lower, upper).

    Together they select every row once, NULLs and out-of-range keys included.
    """
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    if partitions == 1 or upper <= lower:
        return ["1 = 1"]
    step = max(1, -(-(upper - lower) // partitions))
    cuts = list(range(lower + step, upper, step))
    preds = []
    prev = None
    for cut in cuts:
        if prev is None:
            preds.append(f"({column} < {cut} OR {column} IS NULL)")
        else:
            preds.append(f"({column} >= {prev} AND {column} < {cut})")
        prev = cut
    preds.append(f"{column} >= {prev}" if prev is not None else "1 = 1")
    return preds


def read_jdbc_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel key ranges of ``column``."""
    return spark.read.jdbc(
        url, table, predicates=range_predicates(column, lower, upper, partitions), properties=dict(properties or {})
    )


def stamp_window(column: str, low_micros: int | None, high_micros: int) -> str:
    """SQL condition ``low < column <= high`` on a timestamp column, bounds in epoch microseconds.

    ``low`` None means no lower bound; NULL stamps never qualify.  The
    literals are written in UTC, so the database session must compare
    timestamps in UTC, as the extract assumes throughout.
    """
    def literal(micros: int) -> str:
        import datetime as dt

        ts = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
        return f"TIMESTAMP '{ts.strftime('%Y-%m-%d %H:%M:%S.%f')}'"

    cond = f"{column} IS NOT NULL AND {column} <= {literal(high_micros)}"
    if low_micros is not None:
        cond = f"{column} > {literal(low_micros)} AND " + cond
    return cond


def change_predicates(
    key_column: str, lower: int, upper: int, partitions: int,
    stamp_column: str, low_micros: int | None, high_micros: int,
) -> list[str]:
    """Range predicates restricted to stamps in (low, high].

    Fixing the upper bound before the parallel read makes every connection
    extract the same window, although they see different database snapshots:
    a row committed during the read with a later stamp waits for the next
    load instead of being taken by some ranges only.
    """
    window = stamp_window(stamp_column, low_micros, high_micros)
    return [f"({p}) AND ({window})" for p in range_predicates(key_column, lower, upper, partitions)]


def read_jdbc_changes(
    spark: SparkSession, url: str, table: str, key_column: str, lower: int, upper: int, partitions: int,
    stamp_column: str, low_micros: int | None, high_micros: int, properties=None,
) -> DataFrame:
    """Read the rows of ``table`` changed in (low, high] in parallel key ranges."""
    preds = change_predicates(key_column, lower, upper, partitions, stamp_column, low_micros, high_micros)
    return spark.read.jdbc(url, table, predicates=preds, properties=dict(properties or {}))


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties=None) -> tuple[int, int]:
    """The least and greatest key, computed by the database (one small query)."""
    bounds = spark.read.jdbc(
        url, f"(SELECT min({column}) AS lo, max({column}) AS hi FROM {table}) bounds",
        properties=dict(properties or {}),
    ).first()
    lo, hi = bounds["lo"], bounds["hi"]
    return (int(lo), int(hi) + 1) if lo is not None else (0, 0)


def greatest_stamp(spark: SparkSession, url: str, table: str, properties=None, column: str = "last_update") -> int | None:
    """The greatest change stamp in epoch microseconds, computed by the database (one small query)."""
    query = f"(SELECT max({column}) AS last FROM {table}) stamps"
    return spark.read.jdbc(url, query, properties=dict(properties or {})).select(F.unix_micros("last")).first()[0]


def snapshot_scan(
    spark: SparkSession, url: str, table: str, column: str, partitions: int, properties=None
) -> DataFrame:
    """Read a whole table in parallel ranges balanced between its least and greatest key."""
    lo, hi = key_bounds(spark, url, table, column, properties)
    return read_jdbc_ranges(spark, url, table, column, lo, hi, partitions, properties)
