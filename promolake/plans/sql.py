"""Reference SQL for the star join and the monthly split, as plain ANSI SQL.

These texts state what the jobs compute over tables registered under their
source names; the test suite runs them in DuckDB and compares the results with
the Spark jobs.  Job-specific statements live beside each job and build on
these common table expressions.
"""

# Promoted sale rows joined to store, calendar and promotion (inner joins).
PROMOTED_STAR_CTE = """
star AS (
  SELECT s.product_id, s.time_id, s.customer_id, s.promotion_id, s.store_id,
         s.store_sales, s.store_cost, s.unit_sales, s.last_update,
         st.region_id, t.the_date, t.the_year, t.month_of_year, t.the_month, t.the_day,
         p.cost, p.media_type, p.start_date, p.end_date
  FROM sales_fact_all s
  JOIN store st ON s.store_id = st.store_id
  JOIN time_by_day t ON s.time_id = t.time_id
  JOIN promotion p ON s.promotion_id = p.promotion_id
  WHERE s.promotion_id IS NOT NULL AND s.promotion_id <> 0
)"""

# The monthly split with exact decimal measures, as CTEs ``parts`` and ``split``.
MONTHLY_SPLIT_CTE = PROMOTED_STAR_CTE + """,
parts AS (
  SELECT region_id, promotion_id, the_year, the_month, max(cost) AS cost,
         sum(CASE WHEN the_day IN ('Monday','Tuesday','Wednesday','Thursday','Friday')
                  THEN store_sales END) AS wd,
         sum(CASE WHEN the_day IN ('Saturday','Sunday') THEN store_sales END) AS we
  FROM star
  WHERE the_day IN ('Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday')
  GROUP BY region_id, promotion_id, the_year, the_month
),
split AS (
  SELECT region_id, promotion_id, the_year, the_month, cost,
         CASE WHEN wd IS NULL AND we IS NULL THEN NULL ELSE coalesce(wd, 0) END AS weekday_sales,
         CASE WHEN wd IS NULL AND we IS NULL THEN NULL ELSE coalesce(we, 0) END AS weekend_sales
  FROM parts
)"""

# The split in its published form.
PUBLISHED_SPLIT_SELECT = """
SELECT CAST(region_id AS INT) AS region_id, CAST(promotion_id AS INT) AS promotion_id,
       CAST(the_year AS INT) AS the_year, the_month, CAST(cost AS DOUBLE) AS cost,
       CAST(weekday_sales AS DOUBLE) AS weekday_sales, CAST(weekend_sales AS DOUBLE) AS weekend_sales
FROM split"""

# Report 1 in decimals, as CTE ``totals`` after ``split``.
PROMOTION_TOTALS_CTE = MONTHLY_SPLIT_CTE + """,
totals AS (
  SELECT region_id, promotion_id, max(cost) AS cost,
         sum(weekday_sales) AS total_weekday_sales, sum(weekend_sales) AS total_weekend_sales
  FROM split GROUP BY region_id, promotion_id
)"""
