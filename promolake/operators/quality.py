"""Data quality: row validation with reasons, orphan keys, duplicates and audits.

Dimension lookups are broadcast joins against proven-small key sets, so the
fact is validated in one scan without shuffling it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.functions.columns import is_weekday, is_weekend, utc_day_name, utc_month_name
from promolake.schemas import NO_PROMOTION, SALES_COLUMNS

# Reject codes for a missing value, by column.
NULL_CODES = (
    ("time_id", "null_time_id"),
    ("store_id", "null_store_id"),
    ("promotion_id", "null_promotion_id"),
    ("store_sales", "null_store_sales"),
    ("last_update", "null_last_update"),
)
# Reject codes for a key missing from its dimension: (column, dimension, code).
UNKNOWN_CODES = (
    ("time_id", "time_by_day", "unknown_time_id"),
    ("store_id", "store", "unknown_store_id"),
    ("promotion_id", "promotion", "unknown_promotion_id"),
)


def _known_keys(dimension: DataFrame, key: str, flag: str) -> DataFrame:
    return dimension.select(key).distinct().withColumn(flag, F.lit(True))


def with_dimension_flags(sales: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Sales with a ``_known_<key>`` flag per dimension (NULL when the key is unmatched)."""
    out = sales
    for col, dim, _ in UNKNOWN_CODES:
        out = out.join(_known_keys(dimensions[dim], col, f"_known_{col}"), col, "left_outer")
    return out


def validate_sales(sales: DataFrame, store: DataFrame, time_by_day: DataFrame, promotion: DataFrame) -> DataFrame:
    """Every sale row with ``reject_reasons``: the sorted codes that apply, empty when clean."""
    flagged = with_dimension_flags(
        sales.select(*SALES_COLUMNS),
        {"store": store, "time_by_day": time_by_day, "promotion": promotion},
    )
    codes = [F.when(F.col(c).isNull(), F.lit(code)) for c, code in NULL_CODES]
    codes += [
        F.when(F.col(c).isNotNull() & F.col(f"_known_{c}").isNull(), F.lit(code))
        for c, _, code in UNKNOWN_CODES
    ]
    reasons = F.array_sort(F.filter(F.array(*codes), lambda x: x.isNotNull()))
    return flagged.select(*SALES_COLUMNS, reasons.alias("reject_reasons"))


def orphan_key_report(sales: DataFrame, store: DataFrame, time_by_day: DataFrame, promotion: DataFrame) -> DataFrame:
    """Per dimension: sale rows and distinct key values pointing to no dimension row.

    One scan: only the orphan keys of each sale go on, and are counted first per key,
    then per dimension.
    """
    flagged = with_dimension_flags(
        sales.select("store_id", "time_id", "promotion_id"),
        {"store": store, "time_by_day": time_by_day, "promotion": promotion},
    )
    orphans = F.array_compact(F.array(*[
        F.when(F.col(key).isNotNull() & F.col(f"_known_{key}").isNull(), F.struct(F.lit(dim).alias("dimension"), F.col(key).alias("key")))
        for key, dim, _ in UNKNOWN_CODES
    ]))
    per_key = flagged.select(F.explode(orphans).alias("orphan")).groupBy("orphan").agg(F.count(F.lit(1)).alias("n"))
    counted = per_key.groupBy("orphan.dimension").agg(F.sum("n").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_keys"))
    names = sales.sparkSession.createDataFrame([(dim,) for _, dim, _ in UNKNOWN_CODES], "dimension string")
    return names.join(counted, "dimension", "left").fillna(0)


def duplicate_rows(table: DataFrame) -> DataFrame:
    """Each distinct full row occurring at least twice, with its number of ``copies``.

    Grouping on every column merges copies map-side, so even a row repeated
    across a third of the table reaches the shuffle as one partial row per task.
    """
    return (
        table.groupBy(*table.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def calendar_audit(time_by_day: DataFrame) -> DataFrame:
    """Calendar rows whose day or month name does not exactly match their UTC date."""
    audited = time_by_day.select(
        "time_id", "the_date", "the_day",
        utc_day_name("the_date").alias("expected_day"),
        "the_month",
        utc_month_name("the_date").alias("expected_month"),
    )
    wrong = ~F.col("the_day").eqNullSafe(F.col("expected_day")) | ~F.col("the_month").eqNullSafe(
        F.col("expected_month")
    )
    return audited.where(wrong)


def promotion_window_audit(promotion: DataFrame) -> DataFrame:
    """Promotions (other than 0) with missing or inconsistent dates, cost, stamp or media type."""
    blank_media = F.col("media_type").isNull() | (F.regexp_replace("media_type", r"(?U)^\s+|\s+$", "") == "")
    checks = [
        (F.col("start_date").isNull(), "null_start"),
        (F.col("end_date").isNull(), "null_end"),
        (F.col("end_date") < F.col("start_date"), "end_before_start"),
        (F.col("cost").isNull(), "null_cost"),
        (F.col("last_update").isNull(), "null_last_update"),
        (blank_media, "null_media_type"),
    ]
    codes = F.array(*[F.when(cond, F.lit(code)) for cond, code in checks])
    problems = F.array_sort(F.filter(codes, lambda x: x.isNotNull()))
    return (
        promotion.where(F.col("promotion_id") != 0)
        .select("promotion_id", problems.alias("problems"))
        .where(F.size("problems") > 0)
    )


#: What can become of a sale on its way into the monthly split, in the order in which it is decided.
SALE_OUTCOMES = ("no_promotion", "unknown_store", "unknown_day", "unknown_promotion", "unusable_day_name", "weekday", "weekend")


def sales_reconciliation(sales: DataFrame, store: DataFrame, time_by_day: DataFrame, promotion: DataFrame) -> DataFrame:
    """Rows, rows without an amount and summed sales for each outcome; every sale has exactly one.

    The sales are first summed per store, day and promotion, so the lookups join few rows.
    """
    keys = ("store_id", "time_id", "promotion_id")
    sums = sales.groupBy(*keys).agg(
        F.count("*").alias("rows"), F.count("store_sales").alias("priced"), F.sum("store_sales").alias("sales"))
    found = (
        sums.join(_known_keys(store, "store_id", "store_known"), "store_id", "left")
        .join(time_by_day.select("time_id", "the_day", F.lit(True).alias("day_known")), "time_id", "left")
        .join(_known_keys(promotion, "promotion_id", "promotion_known"), "promotion_id", "left")
    )
    conditions = (
        F.coalesce(F.col("promotion_id") == NO_PROMOTION, F.lit(True)), F.col("store_known").isNull(), F.col("day_known").isNull(),
        F.col("promotion_known").isNull(), ~F.coalesce(is_weekday() | is_weekend(), F.lit(False)), is_weekday(), is_weekend(),
    )
    outcome = F.coalesce(*(F.when(c, F.lit(name)) for name, c in zip(SALE_OUTCOMES, conditions)))
    totals = found.groupBy(outcome.alias("outcome")).agg(
        F.sum("rows").alias("rows"), F.sum(F.col("rows") - F.col("priced")).alias("unpriced"), F.sum("sales").alias("sales"))
    every = sales.sparkSession.createDataFrame([(name,) for name in SALE_OUTCOMES], "outcome string")
    zero = F.lit(0)
    return every.join(totals, "outcome", "left").select(
        "outcome", F.coalesce("rows", zero).cast("long").alias("sale_rows"), F.coalesce("unpriced", zero).cast("long").alias("unpriced_rows"),
        F.coalesce("sales", zero).cast("decimal(22,4)").alias("total_sales"))


def serving_differences(reconciled: DataFrame, split: DataFrame) -> DataFrame:
    """The weekday and weekend totals of a reconciliation that the published ``split`` doesn't match."""
    published = split.agg(*(F.coalesce(F.sum(f"{side}_sales"), F.lit(0)).alias(side) for side in ("weekday", "weekend")))
    sides = published.unpivot([], ["weekday", "weekend"], "outcome", "published_sales")
    return reconciled.join(sides, "outcome").where("total_sales != published_sales").select("outcome", "total_sales", "published_sales")
