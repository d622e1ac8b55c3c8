"""Table maintenance as DataFrame transformations.

Change stamps, edits that restamp only real changes, surrogate keys, inserts
with defaults, deletes and probe lookups.  Each returns a new DataFrame; the
caller writes it where the table lives.  The clock is a parameter so a run is
reproducible.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolake.functions.columns import from_epoch_micros
from promolake.session import shared_root


def timestamp_literal(ts: _dt.datetime | Column | None) -> Column:
    """A timestamp literal independent of the session time zone.

    Naive datetimes are taken as UTC.  None means the current time.
    """
    if ts is None:
        return F.current_timestamp()
    if isinstance(ts, Column):
        return ts
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (ts - epoch) // _dt.timedelta(microseconds=1)
    return from_epoch_micros(F.lit(micros))


def add_change_stamp(table: DataFrame, now=None, column: str = "last_update") -> DataFrame:
    """Every row unchanged plus ``column`` set to ``now``."""
    return table.withColumn(column, timestamp_literal(now))


def consolidate_facts(tables: Iterable[DataFrame], now=None) -> DataFrame:
    """The distinct rows of several fact tables, each stamped with ``now``.

    Duplicates collapse within and across inputs (NULL equals NULL).  The
    de-duplication aggregates map-side first, so a row copied many times is
    merged before the shuffle.
    """
    tables = list(tables)
    union = tables[0]
    for t in tables[1:]:
        union = union.unionByName(t)
    return add_change_stamp(union.distinct(), now)


def update_and_restamp(
    table: DataFrame,
    keys: Iterable,
    assignments: Mapping[str, object],
    now=None,
    key: str = "promotion_id",
    stamp: str = "last_update",
) -> DataFrame:
    """Apply ``assignments`` to rows whose ``key`` is in ``keys``.

    Their ``stamp`` moves to ``now`` only when some assigned column really
    changes value (NULL equals NULL, text compared exactly).  Values are cast
    to the column's type.
    """
    types = {f.name: f.dataType for f in table.schema.fields}
    selected = F.col(key).isin(list(keys))
    new_values = {c: F.lit(v).cast(types[c]) for c, v in assignments.items()}
    changed = None
    for c, v in new_values.items():
        term = ~F.col(c).eqNullSafe(v)
        changed = term if changed is None else changed | term
    out = []
    for c in table.columns:
        if c in new_values:
            out.append(F.when(selected, new_values[c]).otherwise(F.col(c)).alias(c))
        elif c == stamp:
            out.append(F.when(selected & changed, timestamp_literal(now)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return table.select(*out)


def assign_surrogate_keys(existing: DataFrame, new_rows: DataFrame, key: str = "promotion_id") -> DataFrame:
    """Existing rows unchanged plus ``new_rows`` numbered max(key)+1 .. max(key)+n.

    Numbering is distributed: each partition of the new rows is counted, the
    counts (one row per partition) give running offsets, and a row's id is its
    partition's offset plus its position in the partition.  The indexed rows
    are checkpointed so both passes see the same partitioning.
    """
    shared_root(new_rows.sparkSession)
    current_max = existing.agg(F.max(key)).first()[0] or 0
    indexed = new_rows.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias("_pos"),
    ).checkpoint()
    counts = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition of the new rows, so a single-task window is fine
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna({"_offset": 0})
    numbered = indexed.join(F.broadcast(offsets), "_part").withColumn(
        key, (F.lit(current_max) + F.col("_offset") + F.col("_pos") + 1).cast(existing.schema[key].dataType)
    )
    return existing.unionByName(numbered.select(*existing.columns))


def insert_with_defaults(table: DataFrame, new_rows: DataFrame, now=None, stamp: str = "last_update") -> DataFrame:
    """Append rows naming only some columns: ``stamp`` = now, the rest NULL."""
    types = {f.name: f.dataType for f in table.schema.fields}
    filled = new_rows.select(
        *[
            (F.col(c).cast(types[c]) if c in new_rows.columns else F.lit(None).cast(types[c])).alias(c)
            for c in table.columns
            if c != stamp
        ]
    ).withColumn(stamp, timestamp_literal(now))
    return table.unionByName(filled.select(*table.columns))


def match_product_amount(product_id, store_sales) -> Column:
    """product_id = p AND store_sales = s, with the amount as an exact decimal."""
    return (F.col("product_id") == F.lit(product_id)) & (
        F.col("store_sales") == F.lit(str(store_sales)).cast("decimal(12,4)")
    )


def find_rows(table: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` is true; unknown never matches."""
    return table.where(condition)


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` is false or unknown; true rows go, all copies."""
    return table.where(~F.coalesce(condition, F.lit(False)))
