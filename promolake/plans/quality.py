"""Data-quality jobs over the source tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.operators import quality
from promolake.plans import reporting
from promolake.schemas import SALES_COLUMNS
from promolake.session import job_dir
from promolake.sources.outputs import replace_table
from promolake.sources.tables import read_star, read_table

REJECT_REASONS_SQL_EXPR = """
list_sort(list_filter([
  CASE WHEN s.time_id IS NULL THEN 'null_time_id' END,
  CASE WHEN s.store_id IS NULL THEN 'null_store_id' END,
  CASE WHEN s.promotion_id IS NULL THEN 'null_promotion_id' END,
  CASE WHEN s.store_sales IS NULL THEN 'null_store_sales' END,
  CASE WHEN s.last_update IS NULL THEN 'null_last_update' END,
  CASE WHEN s.time_id IS NOT NULL AND t.time_id IS NULL THEN 'unknown_time_id' END,
  CASE WHEN s.store_id IS NOT NULL AND st.store_id IS NULL THEN 'unknown_store_id' END,
  CASE WHEN s.promotion_id IS NOT NULL AND p.promotion_id IS NULL THEN 'unknown_promotion_id' END
], lambda x: x IS NOT NULL))"""

VALIDATE_SALES_FACT_SQL = """
SELECT s.product_id, s.time_id, s.customer_id, s.promotion_id, s.store_id,
       s.store_sales, s.store_cost, s.unit_sales, s.last_update,
""" + REJECT_REASONS_SQL_EXPR + """ AS reject_reasons
FROM sales_fact_all s
LEFT JOIN (SELECT DISTINCT time_id FROM time_by_day) t ON s.time_id = t.time_id
LEFT JOIN (SELECT DISTINCT store_id FROM store) st ON s.store_id = st.store_id
LEFT JOIN (SELECT DISTINCT promotion_id FROM promotion) p ON s.promotion_id = p.promotion_id"""

ORPHAN_KEY_REPORT_SQL = """
SELECT 'store' AS dimension, count(*) AS orphan_rows, count(DISTINCT store_id) AS orphan_keys
FROM sales_fact_all WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store WHERE store_id IS NOT NULL)
UNION ALL
SELECT 'time_by_day', count(*), count(DISTINCT time_id)
FROM sales_fact_all WHERE time_id IS NOT NULL AND time_id NOT IN (SELECT time_id FROM time_by_day WHERE time_id IS NOT NULL)
UNION ALL
SELECT 'promotion', count(*), count(DISTINCT promotion_id)
FROM sales_fact_all WHERE promotion_id IS NOT NULL
  AND promotion_id NOT IN (SELECT promotion_id FROM promotion WHERE promotion_id IS NOT NULL)"""

DUPLICATE_SALES_REPORT_SQL = """
SELECT product_id, time_id, customer_id, promotion_id, store_id, store_sales, store_cost,
       unit_sales, last_update, count(*) AS copies
FROM sales_fact_all
GROUP BY ALL
HAVING count(*) >= 2"""

CALENDAR_AUDIT_SQL = """
SELECT time_id, the_date, the_day, expected_day, the_month, expected_month
FROM (
  SELECT time_id, the_date, the_day, the_month,
         dayname(timezone('UTC', the_date)) AS expected_day,
         monthname(timezone('UTC', the_date)) AS expected_month
  FROM time_by_day
) c
WHERE the_day IS DISTINCT FROM expected_day OR the_month IS DISTINCT FROM expected_month"""

PROMOTION_WINDOW_AUDIT_SQL = """
SELECT promotion_id, problems FROM (
  SELECT promotion_id, list_sort(list_filter([
    CASE WHEN start_date IS NULL THEN 'null_start' END,
    CASE WHEN end_date IS NULL THEN 'null_end' END,
    CASE WHEN end_date < start_date THEN 'end_before_start' END,
    CASE WHEN cost IS NULL THEN 'null_cost' END,
    CASE WHEN last_update IS NULL THEN 'null_last_update' END,
    CASE WHEN media_type IS NULL OR trim(media_type) = '' THEN 'null_media_type' END
  ], lambda x: x IS NOT NULL)) AS problems
  FROM promotion WHERE promotion_id <> 0
) WHERE len(problems) > 0"""


def validate_sales_fact(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Validate every sale row, writing clean rows and quarantined rows with reasons.

    One write, partitioned by ``route``: ``route=clean`` is the validated
    table and ``route=quarantine`` the quarantine table.  Returns both read back.
    """
    validated = quality.validate_sales(
        read_table(spark, source_dir, "sales_fact_all"),
        read_table(spark, source_dir, "store"),
        read_table(spark, source_dir, "time_by_day"),
        read_table(spark, source_dir, "promotion"),
    )
    path = output or f"{job_dir(spark, 'validate_sales_fact')}/validated"
    return write_routed(validated, path).select(*SALES_COLUMNS, "reject_reasons")


def write_routed(validated: DataFrame, path: str) -> DataFrame:
    """Write clean and rejected rows below ``path`` as two partitions in one pass.

    ``route=clean`` is the validated table and ``route=quarantine`` the
    quarantine table; both are replaced together.
    """
    route = F.when(F.size("reject_reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    return replace_table(validated.withColumn("route", route), path, partition_by="route")


def orphan_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale rows and distinct keys pointing to no dimension row, per dimension."""
    return quality.orphan_key_report(
        read_table(spark, source_dir, "sales_fact_all"),
        read_table(spark, source_dir, "store"),
        read_table(spark, source_dir, "time_by_day"),
        read_table(spark, source_dir, "promotion"),
    )


def duplicate_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale rows occurring more than once, with their number of copies."""
    return quality.duplicate_rows(read_table(spark, source_dir, "sales_fact_all").select(*SALES_COLUMNS))


def calendar_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar rows whose names do not match their date."""
    return quality.calendar_audit(read_table(spark, source_dir, "time_by_day"))


def promotion_window_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promotions with missing or inconsistent fields."""
    return quality.promotion_window_audit(read_table(spark, source_dir, "promotion"))


SALES_RECONCILIATION_SQL = """
WITH outcomes AS (
  SELECT unnest(['no_promotion', 'unknown_store', 'unknown_day', 'unknown_promotion', 'unusable_day_name',
                 'weekday', 'weekend']) AS outcome
), decided AS (
  SELECT s.store_sales,
         CASE WHEN s.promotion_id IS NULL OR s.promotion_id = 0 THEN 'no_promotion'
              WHEN st.store_id IS NULL THEN 'unknown_store'
              WHEN t.time_id IS NULL THEN 'unknown_day'
              WHEN p.promotion_id IS NULL THEN 'unknown_promotion'
              WHEN t.the_day IN ('Monday','Tuesday','Wednesday','Thursday','Friday') THEN 'weekday'
              WHEN t.the_day IN ('Saturday','Sunday') THEN 'weekend'
              ELSE 'unusable_day_name' END AS outcome
  FROM sales_fact_all s LEFT JOIN store st ON s.store_id = st.store_id
  LEFT JOIN time_by_day t ON s.time_id = t.time_id LEFT JOIN promotion p ON s.promotion_id = p.promotion_id
)
SELECT outcome, count(d.outcome) AS sale_rows, count(d.outcome) - count(d.store_sales) AS unpriced_rows,
       coalesce(sum(d.store_sales), 0) AS total_sales
FROM outcomes o LEFT JOIN decided d USING (outcome) GROUP BY outcome"""


def sales_reconciliation(spark: SparkSession, source_dir: str, serving: str | None = None) -> DataFrame:
    """What became of every sale on its way into the monthly split, compared with the serving table.

    Logs a warning for each side of the week whose published total differs.  Without
    ``serving``, the split is published first.
    """
    root = job_dir(spark, "sales_reconciliation")
    if not serving:
        serving = f"{root}/serving"
        reporting.publish_split(spark, reporting.split(spark, source_dir), root, serving)
    t = read_star(spark, source_dir)
    quality.sales_reconciliation(t["sales_fact_all"], t["store"], t["time_by_day"], t["promotion"]).write.parquet(f"{root}/outcomes")
    outcomes = spark.read.parquet(f"{root}/outcomes")
    for side, total, published in quality.serving_differences(outcomes, reporting.split(spark, source_dir, serving)).collect():
        logging.getLogger(__name__).warning("%s sales add up to %s, but %s are published", side, total, published)
    return outcomes
