"""Jobs over the promotion landing log and the current promotion source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolake.operators import versions
from promolake.schemas import PROMOTION_COLUMNS
from promolake.session import job_dir
from promolake.sources.outputs import replace_table
from promolake.sources.tables import read_table

# Newest landed version per promotion: greatest stamp (stamped rows first), then greatest batch.
LATEST_VERSION_SQL = """
SELECT promotion_id, promotion_district_id, promotion_name, media_type, cost,
       start_date, end_date, last_update, batch_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY promotion_id
                               ORDER BY last_update DESC NULLS LAST, batch_id DESC) AS rn
  FROM promotion_versions
) WHERE rn = 1"""

PROMOTION_SCD2_HISTORY_SQL = """
WITH v AS (
  SELECT promotion_id, promotion_district_id, promotion_name, media_type, cost,
         start_date, end_date, last_update, max(batch_id) AS last_batch
  FROM promotion_versions GROUP BY ALL
)
SELECT promotion_id,
       CAST(row_number() OVER w AS INT) AS version_no,
       promotion_district_id, promotion_name, media_type, cost, start_date, end_date,
       last_update AS valid_from,
       lead(last_update) OVER w AS valid_to,
       lead(1) OVER w IS NULL AS is_current
FROM v
WINDOW w AS (PARTITION BY promotion_id ORDER BY last_update ASC NULLS FIRST, last_batch ASC)"""

PROMOTION_UPSERT_SQL = "WITH target AS (" + LATEST_VERSION_SQL + """),
j AS (
  SELECT t.promotion_id IS NULL AS is_new,
         t.promotion_id IS NULL
           OR (s.promotion_id IS NOT NULL AND coalesce(s.last_update > t.last_update, false)) AS take,
         t.promotion_id AS t_promotion_id, s.promotion_id AS s_promotion_id,
         t.promotion_district_id AS t_promotion_district_id, s.promotion_district_id AS s_promotion_district_id,
         t.promotion_name AS t_promotion_name, s.promotion_name AS s_promotion_name,
         t.media_type AS t_media_type, s.media_type AS s_media_type,
         t.cost AS t_cost, s.cost AS s_cost,
         t.start_date AS t_start_date, s.start_date AS s_start_date,
         t.end_date AS t_end_date, s.end_date AS s_end_date,
         t.last_update AS t_last_update, s.last_update AS s_last_update
  FROM target t FULL OUTER JOIN promotion s ON t.promotion_id = s.promotion_id
)
SELECT CASE WHEN take THEN s_promotion_id ELSE t_promotion_id END AS promotion_id,
       CASE WHEN take THEN s_promotion_district_id ELSE t_promotion_district_id END AS promotion_district_id,
       CASE WHEN take THEN s_promotion_name ELSE t_promotion_name END AS promotion_name,
       CASE WHEN take THEN s_media_type ELSE t_media_type END AS media_type,
       CASE WHEN take THEN s_cost ELSE t_cost END AS cost,
       CASE WHEN take THEN s_start_date ELSE t_start_date END AS start_date,
       CASE WHEN take THEN s_end_date ELSE t_end_date END AS end_date,
       CASE WHEN take THEN s_last_update ELSE t_last_update END AS last_update,
       CASE WHEN is_new THEN 'insert' WHEN take THEN 'update' ELSE 'keep' END AS change
FROM j"""

PROMOTION_CHANGE_DIFF_SQL = "WITH landed AS (" + LATEST_VERSION_SQL + """)
SELECT coalesce(l.promotion_id, s.promotion_id) AS promotion_id,
       CASE WHEN l.promotion_id IS NULL THEN 'inserted'
            WHEN s.promotion_id IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_type,
       l.last_update AS landed_last_update, s.last_update AS source_last_update
FROM landed l FULL OUTER JOIN promotion s ON l.promotion_id = s.promotion_id
WHERE l.promotion_id IS NULL OR s.promotion_id IS NULL
   OR l.promotion_district_id IS DISTINCT FROM s.promotion_district_id
   OR l.promotion_name IS DISTINCT FROM s.promotion_name
   OR l.media_type IS DISTINCT FROM s.media_type
   OR l.cost IS DISTINCT FROM s.cost
   OR l.start_date IS DISTINCT FROM s.start_date
   OR l.end_date IS DISTINCT FROM s.end_date
   OR l.last_update IS DISTINCT FROM s.last_update"""

SALES_AS_OF_PROMOTION_SQL = """
WITH s AS (
  SELECT * FROM sales_fact_all
  WHERE promotion_id IS NOT NULL AND promotion_id <> 0 AND last_update IS NOT NULL
), v AS (
  SELECT promotion_id, last_update, batch_id, cost FROM promotion_versions WHERE last_update IS NOT NULL
)
SELECT s.product_id, s.time_id, s.customer_id, s.promotion_id, s.store_id, s.store_sales,
       s.store_cost, s.unit_sales, s.last_update,
       v.last_update AS version_last_update, v.batch_id AS version_batch_id, v.cost AS promotion_cost
FROM s ASOF LEFT JOIN (
  SELECT promotion_id, last_update, max(batch_id) AS batch_id,
         arg_max(cost, batch_id) AS cost
  FROM v GROUP BY promotion_id, last_update
) v ON s.promotion_id = v.promotion_id AND s.last_update >= v.last_update"""


def _versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "promotion_versions")


def latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest landed version of each promotion."""
    return versions.latest_version(_versions(spark, source_dir))


def promotion_scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct promotion version with its validity interval."""
    return versions.promotion_scd2_history(_versions(spark, source_dir))


def promotion_upsert(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Merge the source promotions into the landed state and write the merged table."""
    target = versions.latest_version(_versions(spark, source_dir)).drop("batch_id")
    merged = versions.promotion_upsert(target, read_table(spark, source_dir, "promotion"))
    path = output or f"{job_dir(spark, 'promotion_upsert')}/promotion"
    return replace_table(merged.select(*PROMOTION_COLUMNS, "change"), path)


def promotion_change_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promotions inserted, updated or deleted in the source since last landed."""
    landed = versions.latest_version(_versions(spark, source_dir))
    return versions.promotion_change_diff(landed, read_table(spark, source_dir, "promotion"))


def sales_as_of_promotion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each promoted sale with the promotion version current at its change stamp."""
    return versions.sales_as_of_promotion(read_table(spark, source_dir, "sales_fact_all"), _versions(spark, source_dir))
