"""Weekday and weekend sales per region, promotion, year and month.

One scan and one shuffle: rows are kept when ``the_day`` is one of the seven
exact English day names, grouped by (region_id, promotion_id, the_year,
the_month), and both measures are conditional sums in the same aggregate.
Spark aggregates partially before the shuffle, so a hot store or promotion
sends one partial row per map task, not its raw rows.

Measures stay exact decimals.  A side with no non-null sales is 0 when the
other side has some; both are NULL when the group has no non-null sales at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.functions.columns import is_known_day, is_weekday, is_weekend
from promolake.schemas import MONEY_TYPE, SALES_AGG_COLUMNS, SPLIT_KEY, WEEKDAY_NAMES, WEEKEND_NAMES


def as_money(c) -> F.Column:
    """Money as exact decimal; a double read back from the enriched Parquet is
    turned into the decimal it was converted from."""
    return F.col(c).cast(MONEY_TYPE) if isinstance(c, str) else c.cast(MONEY_TYPE)


# Money has four decimal places, so 10^4 times an amount is a whole number.
MONEY_SCALE = 4


def unscaled(c) -> F.Column:
    """An amount as a whole number of 1/10^4 units (a long), exactly.

    decimal(12,4) times decimal(5,0) fits in 18 digits, so the product stays
    in Spark's fast 64-bit decimal path; summing longs keeps the aggregation
    buffer a plain long instead of a wide decimal.
    """
    return (as_money(c) * F.lit(10 ** MONEY_SCALE).cast("decimal(5,0)")).cast("bigint")


def rescaled(total) -> F.Column:
    """A sum of :func:`unscaled` amounts back as an exact decimal(22,4).

    Exact while a group's total stays below 922 trillion; beyond that Spark's
    ANSI mode (the default) raises an overflow error instead of wrapping.
    """
    return (total.cast("decimal(22,0)") * F.lit("0.0001").cast("decimal(5,4)")).cast("decimal(22,4)")


def split_partials(rows: DataFrame) -> DataFrame:
    """Per split key: the promotion's cost and the nullable weekday and weekend sums.

    ``rows`` needs region_id, promotion_id, the_year, the_month, the_day, cost and
    store_sales (decimal, or double converted from decimal).  Partial sums of
    several inputs can be added up again with :func:`merge_partials`.
    """
    sales = unscaled("store_sales")
    return (
        rows.where(is_known_day("the_day"))
        .groupBy(*SPLIT_KEY)
        .agg(
            F.max(as_money("cost")).alias("cost"),
            rescaled(F.sum(F.when(is_weekday("the_day"), sales))).alias("weekday_sum"),
            rescaled(F.sum(F.when(is_weekend("the_day"), sales))).alias("weekend_sum"),
        )
    )


def split_sums(rows: DataFrame, extra_keys=()) -> DataFrame:
    """Per split key (and ``extra_keys``), the nullable weekday and weekend sums, no cost.

    Used where the promotion is attached later: a stream or an incremental
    refresh whose promotions may arrive after their sales.
    """
    sales = unscaled("store_sales")
    return (
        rows.where(is_known_day("the_day"))
        .groupBy(*extra_keys, *SPLIT_KEY)
        .agg(
            rescaled(F.sum(F.when(is_weekday("the_day"), sales))).alias("weekday_sum"),
            rescaled(F.sum(F.when(is_weekend("the_day"), sales))).alias("weekend_sum"),
        )
    )


def attach_cost(sums: DataFrame, promotion: DataFrame) -> DataFrame:
    """Merge weekday and weekend sums per split key and attach each known promotion's cost.

    Keys whose promotion is unknown drop out, as in the star join.  When
    ``promotion`` holds several rows for an id (every landed version, kept on
    purpose), each matching row counts the key's sales once more, exactly as
    joining the sales to those rows would, and the greatest cost is kept.
    """
    merged = sums.groupBy(*SPLIT_KEY).agg(
        F.sum("weekday_sum").alias("weekday_sum"), F.sum("weekend_sum").alias("weekend_sum")
    )
    costs = promotion.select("promotion_id", as_money("cost").alias("cost"))
    return merged.join(costs, "promotion_id").groupBy(*SPLIT_KEY).agg(
        F.max("cost").alias("cost"),
        F.sum("weekday_sum").alias("weekday_sum"),
        F.sum("weekend_sum").alias("weekend_sum"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Add up partial sums that share a split key (NULL + NULL stays NULL)."""
    return partials.groupBy(*SPLIT_KEY).agg(
        F.max("cost").alias("cost"),
        F.sum("weekday_sum").alias("weekday_sum"),
        F.sum("weekend_sum").alias("weekend_sum"),
    )


def finish_split(partials: DataFrame) -> DataFrame:
    """Apply the zero and NULL rules to partial sums, keeping decimals."""
    none = F.col("weekday_sum").isNull() & F.col("weekend_sum").isNull()
    zero = F.lit(0).cast("decimal(22,4)")
    return partials.select(
        *SPLIT_KEY,
        "cost",
        F.when(none, F.lit(None)).otherwise(F.coalesce("weekday_sum", zero)).alias("weekday_sales"),
        F.when(none, F.lit(None)).otherwise(F.coalesce("weekend_sum", zero)).alias("weekend_sales"),
    )


def monthly_split(rows: DataFrame) -> DataFrame:
    """The monthly split with exact decimal measures (see module docstring)."""
    return finish_split(split_partials(rows))


def published_split(split: DataFrame) -> DataFrame:
    """The split in its published form: int ids, double money, CSV column order."""
    return split.select(
        F.col("region_id").cast("int").alias("region_id"),
        F.col("promotion_id").cast("int").alias("promotion_id"),
        F.col("the_year").cast("int").alias("the_year"),
        F.col("the_month").cast("string").alias("the_month"),
        F.col("cost").cast("double").alias("cost"),
        F.col("weekday_sales").cast("double").alias("weekday_sales"),
        F.col("weekend_sales").cast("double").alias("weekend_sales"),
    ).select(*SALES_AGG_COLUMNS)


def split_from_published(published: DataFrame) -> DataFrame:
    """Exact decimal split from its published double form (lossless for 4-place money)."""
    return published.select(
        F.col("region_id").cast("bigint").alias("region_id"),
        F.col("promotion_id").cast("bigint").alias("promotion_id"),
        "the_year",
        "the_month",
        as_money("cost").alias("cost"),
        F.col("weekday_sales").cast("decimal(22,4)").alias("weekday_sales"),
        F.col("weekend_sales").cast("decimal(22,4)").alias("weekend_sales"),
    )


def day_class_sales(rows: DataFrame, day_names, measure: str) -> DataFrame:
    """Per split key over rows whose ``the_day`` is one of ``day_names``: cost and summed sales."""
    return (
        rows.where(F.col("the_day").isin(*day_names))
        .groupBy(*SPLIT_KEY)
        .agg(F.max(as_money("cost")).alias("cost"), F.sum(as_money("store_sales")).alias(measure))
    )


def weekday_sales(rows: DataFrame) -> DataFrame:
    """Per split key: cost and the sum of sales on Monday to Friday."""
    return day_class_sales(rows, WEEKDAY_NAMES, "weekday_sales")


def weekend_sales(rows: DataFrame) -> DataFrame:
    """Per split key: cost and the sum of sales on Saturday and Sunday."""
    return day_class_sales(rows, WEEKEND_NAMES, "weekend_sales")
