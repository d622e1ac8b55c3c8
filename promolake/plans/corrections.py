"""Jobs over ``sales_versions``, the log of sale lines landed again whenever they are edited."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolake.operators import corrections
from promolake.operators.enrich import promoted_star
from promolake.operators.split import monthly_split
from promolake.plans.reporting import publish_split
from promolake.plans.sql import MONTHLY_SPLIT_CTE, PUBLISHED_SPLIT_SELECT
from promolake.session import job_dir
from promolake.sources.tables import read_table

DIMENSIONS = ("store", "time_by_day", "promotion")

CORRECTED_MONTHLY_SPLIT_SQL = """
WITH sales_fact_all AS (
  SELECT * FROM sales_versions
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY last_update DESC, batch_id DESC) = 1
), """ + MONTHLY_SPLIT_CTE + PUBLISHED_SPLIT_SELECT


def split_of_versions(versions: DataFrame, store: DataFrame, time_by_day: DataFrame, promotion: DataFrame) -> DataFrame:
    """The monthly split of the newest version of each sale."""
    return monthly_split(promoted_star(corrections.current_sales(versions), store, time_by_day, promotion))


def corrected_monthly_split(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish the monthly split with every edited sale counted once, at its newest landed version."""
    split = split_of_versions(*(read_table(spark, source_dir, t) for t in ("sales_versions", *DIMENSIONS)))
    return publish_split(spark, split, root or job_dir(spark, "corrected_monthly_split"))


REPORTED_BATCH = 20

_COUNTED = """
  SELECT v.sale_id, st.region_id, t.the_year, t.the_month, v.store_sales
  FROM (SELECT * FROM sales_versions WHERE batch_id <= {batch}
        QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY last_update DESC, batch_id DESC) = 1) v
  JOIN store st USING (store_id) JOIN time_by_day t USING (time_id) JOIN promotion p USING (promotion_id)
  WHERE promotion_id <> 0
    AND t.the_day IN ('Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday')"""

# Months restated since the default batch.
RESTATED_MONTHS_SQL = f"""
WITH reported AS ({_COUNTED.format(batch=REPORTED_BATCH)}), current AS ({_COUNTED.format(batch="9223372036854775807")}),
amounts AS (
  SELECT region_id, the_year, the_month, store_sales AS before, 0 AS after, 0 AS new FROM reported
  UNION ALL
  SELECT region_id, the_year, the_month, 0, store_sales,
         CASE WHEN sale_id NOT IN (SELECT sale_id FROM sales_versions WHERE batch_id <= {REPORTED_BATCH})
              THEN store_sales ELSE 0 END
  FROM current
), months AS (
  SELECT region_id, the_year, the_month, coalesce(sum(before), 0) AS before, coalesce(sum(after), 0) AS after,
         coalesce(sum(new), 0) AS new
  FROM amounts GROUP BY ALL
)
SELECT region_id::INT AS region_id, the_year::INT AS the_year, the_month, before AS reported_sales,
       after AS current_sales, after - before AS change, new AS from_new_sales, after - before - new AS from_edits
FROM months WHERE before <> after"""


def restated_months(spark: SparkSession, source_dir: str, reported_batch: int = REPORTED_BATCH) -> DataFrame:
    """Monthly totals that changed since batch ``reported_batch`` was reported, by late sales and by edits."""
    tables = (read_table(spark, source_dir, t) for t in ("sales_versions", *DIMENSIONS))
    return corrections.restated_months(*tables, reported_batch)
