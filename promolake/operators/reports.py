"""Reports over the monthly split.

All of them read the split (one row per region, promotion, year and month), so
their input is bounded by the dimensions, not by the number of sales.  Totals
are compared exactly as decimals and converted to double only for output.
Ranking per region uses ``rank()``, which Spark evaluates with a partial
per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolake.functions.columns import add_or_null


def _ids(*names: str) -> list:
    return [F.col(n).cast("int").alias(n) for n in names]


def _doubles(*names: str) -> list:
    return [F.col(n).cast("double").alias(n) for n in names]


def with_total(split: DataFrame, out: str = "total") -> DataFrame:
    """Add weekday + weekend, NULL when either side is NULL."""
    return split.withColumn(out, add_or_null("weekday_sales", "weekend_sales"))


def promotion_totals(split: DataFrame) -> DataFrame:
    """Report 1, in decimals: all-time weekday and weekend sales per region and promotion.

    Cost is the promotion's single cost, carried along rather than summed.
    """
    return split.groupBy("region_id", "promotion_id").agg(
        F.max("cost").alias("cost"),
        F.sum("weekday_sales").alias("total_weekday_sales"),
        F.sum("weekend_sales").alias("total_weekend_sales"),
    )


def promotion_totals_report(split: DataFrame) -> DataFrame:
    t = promotion_totals(split)
    return t.select(
        *_ids("region_id", "promotion_id"),
        *_doubles("cost", "total_weekday_sales", "total_weekend_sales"),
    )


def promotion_totals_with_top(split: DataFrame) -> DataFrame:
    """Report 1 with each total and whether it is its region's greatest (ties all are; a NULL region has none)."""
    totals = promotion_totals(split).withColumn("total_sales", add_or_null("total_weekday_sales", "total_weekend_sales"))
    best = F.max("total_sales").over(Window.partitionBy("region_id"))
    top = F.col("region_id").isNotNull() & F.coalesce(F.col("total_sales") == best, F.lit(False))
    return totals.withColumn("is_top", top).select(
        *_ids("region_id", "promotion_id"),
        *_doubles("cost", "total_weekday_sales", "total_weekend_sales", "total_sales"), "is_top")


def top_per_region(df: DataFrame, total: str, k: int) -> DataFrame:
    """Rows of ``df`` ranked at most ``k`` by ``total`` within each non-null region.

    The rank is 1 plus the number of rows of the region with a strictly greater
    total, so ties share a rank and all appear.
    """
    w = Window.partitionBy("region_id").orderBy(F.col(total).desc())
    return (
        df.where(F.col("region_id").isNotNull() & F.col(total).isNotNull())
        .withColumn("sales_rank", F.rank().over(w))
        .where(F.col("sales_rank") <= k)
    )


def top_promotion_month(split: DataFrame) -> DataFrame:
    """Report 2 as coded: per region, the promotion-months equal to its best month."""
    top = top_per_region(with_total(split), "total", 1)
    return top.select(
        *_ids("region_id", "promotion_id"),
        F.col("total").cast("double").alias("highest_sales"),
    )


def top_promotion(split: DataFrame) -> DataFrame:
    """Report 2 as described: per region, the promotion(s) with the highest all-time total."""
    totals = promotion_totals(split).withColumn(
        "total_sales", add_or_null("total_weekday_sales", "total_weekend_sales")
    )
    top = top_per_region(totals, "total_sales", 1)
    return top.select(*_ids("region_id", "promotion_id"), *_doubles("cost", "total_sales"))


def top_k_promotions_per_region(split: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling promotions of each region by all-time total, ties kept."""
    totals = promotion_totals(split).withColumn(
        "total_sales", add_or_null("total_weekday_sales", "total_weekend_sales")
    )
    top = top_per_region(totals, "total_sales", k)
    return top.select(
        *_ids("region_id", "promotion_id"),
        F.col("total_sales").cast("double").alias("total_sales"),
        F.col("sales_rank").cast("int").alias("sales_rank"),
    )


def region_peak_sales(split: DataFrame) -> DataFrame:
    """Largest single promotion-month total per region (NULL region is its own row)."""
    return (
        with_total(split)
        .groupBy("region_id")
        .agg(F.max("total").alias("max_sales"))
        .select(*_ids("region_id"), *_doubles("max_sales"))
    )


def promotion_peak_sales(split: DataFrame) -> DataFrame:
    """Each promotion's best single-month total per region, with its cost."""
    return (
        with_total(split)
        .groupBy("region_id", "promotion_id")
        .agg(F.max("cost").alias("cost"), F.max("total").alias("highest_total_sales"))
        .select(*_ids("region_id", "promotion_id"), *_doubles("cost", "highest_total_sales"))
    )


def region_peak_rows(split: DataFrame) -> DataFrame:
    """Full split rows reaching their region's largest total, with that maximum."""
    w = Window.partitionBy("region_id")
    peaks = (
        with_total(split)
        .where(F.col("region_id").isNotNull() & F.col("total").isNotNull())
        .withColumn("max_sales", F.max("total").over(w))
        .where(F.col("total") == F.col("max_sales"))
    )
    return peaks.select(
        *_ids("region_id", "promotion_id", "the_year"),
        "the_month",
        *_doubles("cost", "weekday_sales", "weekend_sales", "max_sales"),
    )


def weekend_share(split: DataFrame) -> DataFrame:
    """Per promotion over all regions: weekday and weekend sales and the weekend share."""
    per_promo = promotion_totals(split).groupBy("promotion_id").agg(
        F.sum("total_weekday_sales").alias("weekday_sales"),
        F.sum("total_weekend_sales").alias("weekend_sales"),
    )
    wd = F.col("weekday_sales").cast("double")
    we = F.col("weekend_sales").cast("double")
    both = add_or_null("weekday_sales", "weekend_sales")
    share = F.when(both != 0, we / both.cast("double"))
    return per_promo.select(
        *_ids("promotion_id"),
        wd.alias("weekday_sales"),
        we.alias("weekend_sales"),
        share.alias("weekend_share"),
    )


def promotion_sales_to_cost(split: DataFrame) -> DataFrame:
    """Per promotion: its cost, total sales over all regions and sales per unit of cost."""
    totals = promotion_totals(split).withColumn(
        "regional_total", add_or_null("total_weekday_sales", "total_weekend_sales")
    )
    per_promo = totals.groupBy("promotion_id").agg(
        F.max("cost").alias("cost"), F.sum("regional_total").alias("total_sales")
    )
    ratio = F.when(
        F.col("cost").isNotNull() & (F.col("cost") != 0),
        F.col("total_sales").cast("double") / F.col("cost").cast("double"),
    )
    return per_promo.select(
        *_ids("promotion_id"), *_doubles("cost", "total_sales"), ratio.alias("sales_to_cost")
    )


def region_month_rollup(split: DataFrame) -> DataFrame:
    """Weekday and weekend totals per month, per region and year, per region and overall.

    ``level`` counts the rolled-up columns (0 = month detail, 3 = grand total),
    which tells a NULL region apart from a subtotal.
    """
    return (
        split.rollup("region_id", "the_year", "the_month")
        .agg(
            F.bit_count(F.grouping_id()).alias("level"),
            F.sum("weekday_sales").alias("weekday_sales"),
            F.sum("weekend_sales").alias("weekend_sales"),
        )
        .select(
            F.col("level").cast("int").alias("level"),
            *_ids("region_id", "the_year"),
            "the_month",
            *_doubles("weekday_sales", "weekend_sales"),
        )
    )
