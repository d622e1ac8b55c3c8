"""Promotion versions: the newest version, validity history, upserts, diffs, as-of joins.

The landing log keeps every landed version of a promotion.  These operators
turn that log into the current table or a history, compare it with the
source, and attach to a sale the version that was current when it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolake.schemas import PROMOTION_COLUMNS

VERSION_COLUMNS = PROMOTION_COLUMNS + ("batch_id",)


def version_order(stamp: str = "last_update", batch: str = "batch_id") -> F.Column:
    """Sort key of a landed version: stamped before unstamped, then stamp, then batch."""
    return F.struct(F.col(stamp).isNotNull(), F.col(stamp), F.col(batch))


def latest_version(versions: DataFrame, key: str = "promotion_id") -> DataFrame:
    """One row per key: the version with the greatest stamp, then the greatest batch.

    Rows without a stamp win only when the key has no stamped row.  This is a
    ``max_by`` aggregate, so it combines partially before the shuffle and a key
    with many versions never gathers its rows in one task.
    """
    payload = [c for c in versions.columns if c != key]
    best = versions.groupBy(key).agg(
        F.max_by(F.struct(*payload), version_order()).alias("v")
    )
    return best.select(key, *[F.col(f"v.{c}").alias(c) for c in payload])


def promotion_scd2_history(versions: DataFrame) -> DataFrame:
    """Validity history of each promotion from its landing log.

    A version is a distinct combination of the eight promotion columns; it is
    ordered by stamp (NULL first), then by the greatest batch it appears in.
    ``valid_to`` is the next version's stamp; the last version is current.
    The window runs over distinct versions, which the dimension bounds.
    """
    distinct = versions.groupBy(*PROMOTION_COLUMNS).agg(F.max("batch_id").alias("last_batch"))
    w = Window.partitionBy("promotion_id").orderBy(
        F.col("last_update").asc_nulls_first(), F.col("last_batch").asc()
    )
    nxt = F.lead("last_update").over(w)
    is_last = F.lead(F.lit(1)).over(w).isNull()
    return distinct.select(
        "promotion_id",
        F.row_number().over(w).cast("int").alias("version_no"),
        "promotion_district_id", "promotion_name", "media_type", "cost",
        "start_date", "end_date",
        F.col("last_update").alias("valid_from"),
        nxt.alias("valid_to"),
        is_last.alias("is_current"),
    )


def promotion_upsert(target: DataFrame, source: DataFrame, key: str = "promotion_id") -> DataFrame:
    """Merge source rows into the target state by key, with a ``change`` column.

    New keys are inserted, a source row strictly newer by ``last_update``
    replaces the target row, everything else keeps the target row (deletes are
    not applied).  A NULL source stamp never replaces.
    """
    cols = [c for c in PROMOTION_COLUMNS]
    t = target.select(*cols).alias("t")
    s = source.select(*cols).alias("s")
    joined = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer")
    in_t = F.col(f"t.{key}").isNotNull()
    in_s = F.col(f"s.{key}").isNotNull()
    newer = F.coalesce(F.col("s.last_update") > F.col("t.last_update"), F.lit(False))
    change = F.when(~in_t, F.lit("insert")).when(in_s & newer, F.lit("update")).otherwise(F.lit("keep"))
    take_source = ~in_t | (in_s & newer)
    return joined.select(
        *[F.when(take_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols],
        change.alias("change"),
    )


def promotion_change_diff(landed: DataFrame, source: DataFrame, key: str = "promotion_id") -> DataFrame:
    """Keys inserted, deleted or updated in the source relative to the landed state.

    Values are compared null-safely and text exactly; identical keys give no row.
    """
    cols = list(PROMOTION_COLUMNS)
    lnd = landed.select(*cols).alias("l")
    src = source.select(*cols).alias("s")
    joined = lnd.join(src, F.col(f"l.{key}") == F.col(f"s.{key}"), "full_outer")
    in_l = F.col(f"l.{key}").isNotNull()
    in_s = F.col(f"s.{key}").isNotNull()
    differs = None
    for c in cols:
        term = ~F.col(f"l.{c}").eqNullSafe(F.col(f"s.{c}"))
        differs = term if differs is None else differs | term
    change = (
        F.when(in_s & ~in_l, F.lit("inserted"))
        .when(in_l & ~in_s, F.lit("deleted"))
        .when(differs, F.lit("updated"))
    )
    return joined.select(
        F.coalesce(F.col(f"l.{key}"), F.col(f"s.{key}")).alias(key),
        change.alias("change_type"),
        F.col("l.last_update").alias("landed_last_update"),
        F.col("s.last_update").alias("source_last_update"),
    ).where(F.col("change_type").isNotNull())


def validity_intervals(versions: DataFrame) -> DataFrame:
    """Per promotion, the landed versions as disjoint stamp intervals.

    Among versions sharing a stamp the greatest batch wins; each remaining
    version is current from its stamp until the next one's.
    """
    stamped = versions.where(F.col("last_update").isNotNull())
    per_stamp = stamped.groupBy("promotion_id", "last_update").agg(
        F.max_by(F.struct("batch_id", "cost"), F.col("batch_id")).alias("v")
    )
    w = Window.partitionBy("promotion_id").orderBy("last_update")
    return per_stamp.select(
        "promotion_id",
        F.col("last_update").alias("valid_from"),
        F.lead("last_update").over(w).alias("valid_until"),
        F.col("v.batch_id").alias("version_batch_id"),
        F.col("v.cost").alias("promotion_cost"),
    )


def sales_as_of_promotion(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Each promoted, stamped sale with the promotion version current at its stamp.

    The versions become disjoint intervals, so the join matches at most one
    interval per sale: an equi-join on promotion_id with a range condition,
    never all pairs.  The interval table is bounded by the landing log.
    """
    pid = F.col("promotion_id")
    sale_rows = sales.where(pid.isNotNull() & (pid != 0) & F.col("last_update").isNotNull())
    iv = validity_intervals(versions).alias("iv")
    s = sale_rows.alias("s")
    cond = (
        (F.col("s.promotion_id") == F.col("iv.promotion_id"))
        & (F.col("iv.valid_from") <= F.col("s.last_update"))
        & (F.col("iv.valid_until").isNull() | (F.col("s.last_update") < F.col("iv.valid_until")))
    )
    joined = s.join(iv, cond, "left_outer")
    return joined.select(
        *[F.col(f"s.{c}").alias(c) for c in sales.columns],
        F.col("iv.valid_from").alias("version_last_update"),
        F.col("iv.version_batch_id").alias("version_batch_id"),
        F.col("iv.promotion_cost").alias("promotion_cost"),
    )


def first_landed(versions: DataFrame) -> DataFrame:
    """Per promotion, the earliest stamp of any landed version."""
    return versions.groupBy("promotion_id").agg(F.min("last_update").alias("first_landed"))


def late_dimension_sales(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Promotions with sales stamped before any version of them had landed.

    Each sale meets its promotion's first-landed stamp, one row per promotion.
    """
    pid = F.col("promotion_id")
    stamped = sales.where(pid.isNotNull() & (pid != 0) & F.col("last_update").isNotNull())
    firsts = first_landed(versions)
    joined = stamped.select("promotion_id", "last_update", "store_sales").join(firsts, "promotion_id", "left_outer")
    early = joined.where(F.col("first_landed").isNull() | (F.col("last_update") < F.col("first_landed")))
    return early.groupBy("promotion_id").agg(
        F.max("first_landed").alias("first_landed"),
        F.count(F.lit(1)).alias("early_rows"),
        F.sum("store_sales").alias("early_sales"),
    )
