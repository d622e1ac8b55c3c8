"""Enrichment, the monthly split, its publication and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.functions.columns import is_weekday, is_weekend
from promolake.operators import reports
from promolake.operators import split as split_ops
from promolake.operators.enrich import enrich_sales as enrich_operator
from promolake.operators.enrich import located_sales, promoted_star, read_enriched, write_enriched
from promolake.operators.maintenance import timestamp_literal
from promolake.operators.split import finish_split, monthly_split, published_split, split_partials
from promolake.plans.sql import MONTHLY_SPLIT_CTE, PROMOTED_STAR_CTE, PROMOTION_TOTALS_CTE, PUBLISHED_SPLIT_SELECT
from promolake.schemas import SALES_AGG_COLUMNS, SALES_AGG_DDL
from promolake.session import job_dir
from promolake.sources.csv_files import export_csv, load_csv
from promolake.sources.outputs import fold_sums, replace_table
from promolake.sources.serving import publish_csv_to_table, read_serving
from promolake.sources.tables import read_star


def star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promoted sales joined to their dimensions, read from ``source_dir``."""
    t = read_star(spark, source_dir)
    return promoted_star(t["sales_fact_all"], t["store"], t["time_by_day"], t["promotion"])


def split(spark: SparkSession, source_dir: str, serving: str | None = None) -> DataFrame:
    """The monthly split with exact decimal measures, from the sales or, when given, from the serving table."""
    if serving:
        return split_ops.split_from_published(read_serving(spark, serving))
    return monthly_split(star(spark, source_dir))


# --- enrichment ------------------------------------------------------------

ENRICH_SALES_SQL = "WITH " + PROMOTED_STAR_CTE + """
SELECT CAST(promotion_id AS INT) AS promotion_id, CAST(region_id AS INT) AS region_id,
       CAST(the_year AS INT) AS the_year, the_month, the_day,
       CAST(floor(epoch_us(last_update) / 1000000) AS BIGINT) AS last_update,
       CAST(cost AS DOUBLE) AS cost, CAST(store_sales AS DOUBLE) AS store_sales
FROM star"""


def enrich_sales(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Write the enriched fact as Parquet (replacing the previous one) and read it back."""
    t = read_star(spark, source_dir)
    enriched = enrich_operator(t["sales_fact_all"], t["store"], t["time_by_day"], t["promotion"])
    path = output or f"{job_dir(spark, 'enrich_sales')}/enriched"
    write_enriched(enriched, path)
    return read_enriched(spark, path, enriched.schema)


# --- the monthly split and its publication ----------------------------------

MONTHLY_SALES_SPLIT_SQL = "WITH " + MONTHLY_SPLIT_CTE + PUBLISHED_SPLIT_SELECT


def publish_split(spark: SparkSession, split_df: DataFrame, root: str, table_path: str | None = None) -> DataFrame:
    """Export the split as headerless CSV, bulk-load it and replace the serving table."""
    return publish_csv_to_table(
        spark,
        published_split(split_df),
        csv_path=f"{root}/csv",
        table_path=table_path or f"{root}/serving",
    )


def monthly_sales_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the monthly split, publish it (CSV and serving table) and return the table."""
    return publish_split(spark, split(spark, source_dir), job_dir(spark, "monthly_sales_split"))


def publish_sales_agg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Truncate-and-reload the serving table from a CSV export of the split."""
    return publish_split(spark, split(spark, source_dir), job_dir(spark, "publish_sales_agg"))


def csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the split as headerless CSV and return the files parsed back by position."""
    root = job_dir(spark, "csv_export")
    folder = export_csv(published_split(split(spark, source_dir)), f"{root}/csv")
    return load_csv(spark, folder, f"{root}/parsed", line_end="\n")


def csv_bulk_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bulk-load headerless CSV made from the split into a typed table, failing on bad lines."""
    root = job_dir(spark, "csv_bulk_load")
    folder = export_csv(published_split(split(spark, source_dir)), f"{root}/csv")
    return load_csv(spark, folder, f"{root}/table", line_end="\n")


def backfill_year(spark: SparkSession, source_dir: str, year: int, stored: str) -> DataFrame:
    """Recompute the split of one sale year and replace only that year's partition.

    ``stored`` is the published split as Parquet partitioned by ``the_year``; every
    other year's files stay as they are, and a year without sales becomes empty.  The
    sources are pruned to the year through the calendar join, so only that
    year's sales are aggregated.
    """
    t = read_star(spark, source_dir)
    days = t["time_by_day"].where(F.col("the_year") == year)
    first, last = days.agg(F.min("time_id"), F.max("time_id")).first()  # days are numbered in order
    sales = t["sales_fact_all"].where(F.col("time_id").between(F.lit(first), F.lit(last)))
    rows = promoted_star(sales, t["store"], days, t["promotion"])
    fresh = published_split(monthly_split(rows))
    replace_table(fresh.drop("the_year"), f"{stored}/the_year={year}")
    return read_stored_split(spark, stored)


def write_stored_split(split_df: DataFrame, stored: str) -> None:
    """Store the published split partitioned by sale year."""
    replace_table(published_split(split_df), stored, partition_by="the_year")


def read_stored_split(spark: SparkSession, stored: str) -> DataFrame:
    return spark.read.schema(SALES_AGG_DDL).parquet(stored).select(*SALES_AGG_COLUMNS)


# --- incremental folding ----------------------------------------------------

def incremental_monthly_split(spark: SparkSession, source_dir: str, cutoff) -> DataFrame:
    """Store the sums of rows stamped up to ``cutoff``, then fold in the rest without reading those again.

    The result equals the split over every stamped sale row whatever the cutoff.
    """
    root, t = job_dir(spark, "incremental_monthly_split"), read_star(spark, source_dir)
    rows, mark = located_sales(t["sales_fact_all"], t["store"], t["time_by_day"]), timestamp_literal(cutoff)
    fold_sums(split_ops.split_sums(rows.where(F.col("last_update") <= mark)), f"{root}/sums", 0)
    sums = fold_sums(split_ops.split_sums(rows.where(F.col("last_update") > mark)), f"{root}/sums", 1)
    return published_split(finish_split(split_ops.attach_cost(sums, t["promotion"])))


# --- the split, step by step ---------------------------------------------------

WEEKDAY_SALES_SQL = "WITH " + PROMOTED_STAR_CTE + """
SELECT CAST(region_id AS INT) AS region_id, CAST(promotion_id AS INT) AS promotion_id,
       CAST(the_year AS INT) AS the_year, the_month, CAST(max(cost) AS DOUBLE) AS cost,
       CAST(sum(store_sales) AS DOUBLE) AS weekday_sales
FROM star WHERE the_day IN ('Monday','Tuesday','Wednesday','Thursday','Friday')
GROUP BY region_id, promotion_id, the_year, the_month"""

WEEKEND_SALES_SQL = "WITH " + PROMOTED_STAR_CTE + """
SELECT CAST(region_id AS INT) AS region_id, CAST(promotion_id AS INT) AS promotion_id,
       CAST(the_year AS INT) AS the_year, the_month, CAST(max(cost) AS DOUBLE) AS cost,
       CAST(sum(store_sales) AS DOUBLE) AS weekend_sales
FROM star WHERE the_day IN ('Saturday','Sunday')
GROUP BY region_id, promotion_id, the_year, the_month"""


def _day_class_report(df: DataFrame, measure: str) -> DataFrame:
    return df.select(
        F.col("region_id").cast("int"), F.col("promotion_id").cast("int"), F.col("the_year").cast("int"),
        "the_month", F.col("cost").cast("double"), F.col(measure).cast("double"),
    )


def weekday_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region, promotion, year and month: cost and sales on Monday to Friday."""
    return _day_class_report(split_ops.weekday_sales(star(spark, source_dir)), "weekday_sales")


def weekend_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region, promotion, year and month: cost and sales on Saturday and Sunday."""
    return _day_class_report(split_ops.weekend_sales(star(spark, source_dir)), "weekend_sales")


def merge_partials(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly split from partial sums of weekdays and of weekends, merged per key."""
    rows = star(spark, source_dir)
    weekdays, weekends = (split_partials(rows.where(chosen("the_day"))) for chosen in (is_weekday, is_weekend))
    return published_split(finish_split(split_ops.merge_partials(weekdays.unionByName(weekends))))


# --- reports ----------------------------------------------------------------
# Each reads the published table at ``serving`` when that is given, and the sales otherwise.

PROMOTION_TOTALS_SQL = "WITH " + PROMOTION_TOTALS_CTE + """
SELECT CAST(region_id AS INT) AS region_id, CAST(promotion_id AS INT) AS promotion_id,
       CAST(cost AS DOUBLE) AS cost, CAST(total_weekday_sales AS DOUBLE) AS total_weekday_sales,
       CAST(total_weekend_sales AS DOUBLE) AS total_weekend_sales
FROM totals"""

PUBLISHED_REPORTS_SQL = "WITH " + PROMOTION_TOTALS_CTE + """,
summed AS (SELECT *, total_weekday_sales + total_weekend_sales AS total FROM totals)
SELECT region_id::INT AS region_id, promotion_id::INT AS promotion_id, cost::DOUBLE AS cost,
       total_weekday_sales::DOUBLE AS total_weekday_sales, total_weekend_sales::DOUBLE AS total_weekend_sales,
       total::DOUBLE AS total_sales,
       region_id IS NOT NULL AND coalesce(total = max(total) OVER (PARTITION BY region_id), false) AS is_top
FROM summed"""

PLACED_MONTHS_CTE = MONTHLY_SPLIT_CTE + """,
placed AS (
  SELECT *, weekday_sales + weekend_sales AS total,
         rank() OVER (PARTITION BY region_id ORDER BY weekday_sales + weekend_sales DESC NULLS LAST) AS place
  FROM split WHERE region_id IS NOT NULL
)"""

TOP_PROMOTION_MONTH_SQL = "WITH " + PLACED_MONTHS_CTE + """
SELECT region_id::INT AS region_id, promotion_id::INT AS promotion_id, total::DOUBLE AS highest_sales
FROM placed WHERE place = 1 AND total IS NOT NULL"""

TOP_PROMOTION_SQL = "WITH " + PROMOTION_TOTALS_CTE + """,
ranked AS (SELECT *, total_weekday_sales + total_weekend_sales AS total_sales FROM totals)
SELECT CAST(r.region_id AS INT) AS region_id, CAST(r.promotion_id AS INT) AS promotion_id,
       CAST(r.cost AS DOUBLE) AS cost, CAST(r.total_sales AS DOUBLE) AS total_sales
FROM ranked r
JOIN (SELECT region_id, max(total_sales) AS m FROM ranked GROUP BY region_id) b
  ON r.region_id = b.region_id AND r.total_sales = b.m"""

TOP_K_PROMOTIONS_PER_REGION_SQL = "WITH " + PROMOTION_TOTALS_CTE + """,
ranked AS (
  SELECT region_id, promotion_id, total_weekday_sales + total_weekend_sales AS total_sales
  FROM totals
  WHERE region_id IS NOT NULL AND total_weekday_sales + total_weekend_sales IS NOT NULL
)
SELECT CAST(a.region_id AS INT) AS region_id, CAST(a.promotion_id AS INT) AS promotion_id,
       CAST(a.total_sales AS DOUBLE) AS total_sales,
       CAST(1 + (SELECT count(*) FROM ranked b
                 WHERE b.region_id = a.region_id AND b.total_sales > a.total_sales) AS INT) AS sales_rank
FROM ranked a
WHERE 1 + (SELECT count(*) FROM ranked b
           WHERE b.region_id = a.region_id AND b.total_sales > a.total_sales) <= 5"""

REGION_PEAK_SALES_SQL = "WITH " + MONTHLY_SPLIT_CTE + """
SELECT CAST(region_id AS INT) AS region_id, CAST(max(weekday_sales + weekend_sales) AS DOUBLE) AS max_sales
FROM split GROUP BY region_id"""

PROMOTION_PEAK_SALES_SQL = "WITH " + MONTHLY_SPLIT_CTE + """
SELECT CAST(region_id AS INT) AS region_id, CAST(promotion_id AS INT) AS promotion_id,
       CAST(max(cost) AS DOUBLE) AS cost,
       CAST(max(weekday_sales + weekend_sales) AS DOUBLE) AS highest_total_sales
FROM split GROUP BY region_id, promotion_id"""

REGION_PEAK_ROWS_SQL = "WITH " + PLACED_MONTHS_CTE + """
SELECT region_id::INT AS region_id, promotion_id::INT AS promotion_id, the_year::INT AS the_year, the_month,
       cost::DOUBLE AS cost, weekday_sales::DOUBLE AS weekday_sales, weekend_sales::DOUBLE AS weekend_sales,
       total::DOUBLE AS max_sales
FROM placed WHERE place = 1 AND total IS NOT NULL"""

WEEKEND_SHARE_SQL = "WITH " + PROMOTION_TOTALS_CTE + """,
per_promo AS (
  SELECT promotion_id, sum(total_weekday_sales) AS wd, sum(total_weekend_sales) AS we
  FROM totals GROUP BY promotion_id
)
SELECT CAST(promotion_id AS INT) AS promotion_id, CAST(wd AS DOUBLE) AS weekday_sales,
       CAST(we AS DOUBLE) AS weekend_sales,
       CASE WHEN wd + we <> 0 THEN CAST(we AS DOUBLE) / CAST(wd + we AS DOUBLE) END AS weekend_share
FROM per_promo"""

PROMOTION_SALES_TO_COST_SQL = "WITH " + PROMOTION_TOTALS_CTE + """,
per_promo AS (
  SELECT promotion_id, max(cost) AS cost, sum(total_weekday_sales + total_weekend_sales) AS total_sales
  FROM totals GROUP BY promotion_id
)
SELECT CAST(promotion_id AS INT) AS promotion_id, CAST(cost AS DOUBLE) AS cost,
       CAST(total_sales AS DOUBLE) AS total_sales,
       CASE WHEN cost IS NOT NULL AND cost <> 0
            THEN CAST(total_sales AS DOUBLE) / CAST(cost AS DOUBLE) END AS sales_to_cost
FROM per_promo"""

REGION_MONTH_ROLLUP_SQL = "WITH " + MONTHLY_SPLIT_CTE + """
SELECT 0 AS level, CAST(region_id AS INT) AS region_id, CAST(the_year AS INT) AS the_year, the_month,
       CAST(sum(weekday_sales) AS DOUBLE) AS weekday_sales, CAST(sum(weekend_sales) AS DOUBLE) AS weekend_sales
FROM split GROUP BY region_id, the_year, the_month
UNION ALL
SELECT 1, CAST(region_id AS INT), CAST(the_year AS INT), NULL,
       CAST(sum(weekday_sales) AS DOUBLE), CAST(sum(weekend_sales) AS DOUBLE)
FROM split GROUP BY region_id, the_year
UNION ALL
SELECT 2, CAST(region_id AS INT), NULL, NULL,
       CAST(sum(weekday_sales) AS DOUBLE), CAST(sum(weekend_sales) AS DOUBLE)
FROM split GROUP BY region_id
UNION ALL
SELECT 3, NULL, NULL, NULL, CAST(sum(weekday_sales) AS DOUBLE), CAST(sum(weekend_sales) AS DOUBLE)
FROM split"""


def promotion_totals(spark: SparkSession, source_dir: str, serving: str | None = None) -> DataFrame:
    """Report 1: all-time weekday and weekend sales per region and promotion, with cost."""
    return reports.promotion_totals_report(split(spark, source_dir, serving))


def top_promotion_month(spark: SparkSession, source_dir: str, serving: str | None = None) -> DataFrame:
    """Report 2 as coded: each region's best single promotion-month(s)."""
    return reports.top_promotion_month(split(spark, source_dir, serving))


def top_promotion(spark: SparkSession, source_dir: str, serving: str | None = None) -> DataFrame:
    """Report 2 as described: each region's best-selling promotion(s) over all months."""
    return reports.top_promotion(split(spark, source_dir, serving))


def top_k_promotions_per_region(spark: SparkSession, source_dir: str, k: int = 5, serving: str | None = None) -> DataFrame:
    """The k best-selling promotions of each region, ties kept."""
    return reports.top_k_promotions_per_region(split(spark, source_dir, serving), k)


def region_peak_sales(spark: SparkSession, source_dir: str, serving: str | None = None) -> DataFrame:
    """The largest promotion-month total in each region."""
    return reports.region_peak_sales(split(spark, source_dir, serving))


def promotion_peak_sales(spark: SparkSession, source_dir: str, serving: str | None = None) -> DataFrame:
    """Each promotion's best month per region."""
    return reports.promotion_peak_sales(split(spark, source_dir, serving))


def region_peak_rows(spark: SparkSession, source_dir: str, serving: str | None = None) -> DataFrame:
    """The split rows that reach their region's maximum, with the maximum."""
    return reports.region_peak_rows(split(spark, source_dir, serving))


def weekend_share(spark: SparkSession, source_dir: str, serving: str | None = None) -> DataFrame:
    """Each promotion's weekday and weekend sales and its weekend share."""
    return reports.weekend_share(split(spark, source_dir, serving))


def promotion_sales_to_cost(spark: SparkSession, source_dir: str, serving: str | None = None) -> DataFrame:
    """Each promotion's total sales against its cost."""
    return reports.promotion_sales_to_cost(split(spark, source_dir, serving))


def region_month_rollup(spark: SparkSession, source_dir: str, serving: str | None = None) -> DataFrame:
    """Weekday and weekend totals with region-year, region and grand subtotals."""
    return reports.region_month_rollup(split(spark, source_dir, serving))


def published_reports(spark: SparkSession, source_dir: str, serving: str | None = None) -> DataFrame:
    """Reports 1 and 2 in one table: each promotion's totals per region, and whether it sold best there.

    Answered from the serving table alone; without one, the split is published first.
    """
    if not serving:
        root = job_dir(spark, "published_reports")
        serving = f"{root}/serving"
        publish_split(spark, split(spark, source_dir), root, serving)
    return reports.promotion_totals_with_top(split(spark, source_dir, serving))
