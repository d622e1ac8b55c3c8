"""Analyses of promoted sales, read from the source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolake.operators import analytics, models
from promolake.operators.versions import late_dimension_sales as late_dimension_operator
from promolake.plans.reporting import star
from promolake.plans.sql import PROMOTED_STAR_CTE
from promolake.session import job_dir
from promolake.sources.tables import read_table

MONTH_OVER_MONTH_CHANGE_SQL = "WITH " + PROMOTED_STAR_CTE + """,
monthly AS (
  SELECT region_id, the_year, month_of_year, sum(store_sales) AS total_sales
  FROM star GROUP BY region_id, the_year, month_of_year
)
SELECT CAST(a.region_id AS BIGINT) AS region_id, CAST(a.the_year AS INT) AS the_year,
       CAST(a.month_of_year AS INT) AS month_of_year,
       CAST(a.total_sales AS DECIMAL(22,4)) AS total_sales,
       CAST(b.total_sales AS DECIMAL(22,4)) AS prev_total_sales,
       CAST(a.total_sales - b.total_sales AS DECIMAL(23,4)) AS change
FROM monthly a
LEFT JOIN monthly b
  ON a.region_id IS NOT DISTINCT FROM b.region_id
 AND b.the_year * 12 + b.month_of_year = a.the_year * 12 + a.month_of_year - 1"""

PROMOTION_WINDOW_SALES_SQL = "WITH " + PROMOTED_STAR_CTE + """,
marked AS (
  SELECT *, coalesce(start_date <= the_date AND the_date <= end_date, false) AS inside FROM star
)
SELECT promotion_id,
       count(*) FILTER (WHERE inside) AS in_window_rows,
       count(*) FILTER (WHERE NOT inside) AS out_window_rows,
       CAST(sum(store_sales) FILTER (WHERE inside) AS DECIMAL(22,4)) AS in_window_sales,
       CAST(sum(store_sales) FILTER (WHERE NOT inside) AS DECIMAL(22,4)) AS out_window_sales
FROM marked GROUP BY promotion_id"""

CUSTOMER_PROMOTION_REACH_SQL = "WITH " + PROMOTED_STAR_CTE + """
SELECT CAST(region_id AS BIGINT) AS region_id, CAST(promotion_id AS BIGINT) AS promotion_id,
       count(DISTINCT customer_id) AS customers, count(*) AS sale_rows
FROM star GROUP BY region_id, promotion_id"""

PROMOTION_SHARE_OF_SALES_SQL = """
WITH rows AS (
  SELECT st.region_id, t.the_year, t.month_of_year, s.promotion_id, s.store_sales
  FROM sales_fact_all s
  JOIN store st ON s.store_id = st.store_id
  JOIN time_by_day t ON s.time_id = t.time_id
), agg AS (
  SELECT region_id, the_year, month_of_year,
         CAST(coalesce(sum(store_sales), 0) AS DECIMAL(22,4)) AS total_sales,
         CAST(coalesce(sum(store_sales) FILTER (WHERE promotion_id IS NOT NULL AND promotion_id <> 0), 0)
              AS DECIMAL(22,4)) AS promoted_sales
  FROM rows GROUP BY region_id, the_year, month_of_year
)
SELECT CAST(region_id AS BIGINT) AS region_id, CAST(the_year AS INT) AS the_year,
       CAST(month_of_year AS INT) AS month_of_year, total_sales, promoted_sales,
       CASE WHEN total_sales <> 0 THEN CAST(promoted_sales AS DOUBLE) / CAST(total_sales AS DOUBLE) END
         AS promoted_share
FROM agg"""

LATE_DIMENSION_SALES_SQL = """
WITH firsts AS (
  SELECT promotion_id, min(last_update) AS first_landed FROM promotion_versions GROUP BY promotion_id
), rows AS (
  SELECT s.promotion_id, s.last_update, s.store_sales, f.first_landed
  FROM sales_fact_all s LEFT JOIN firsts f ON s.promotion_id = f.promotion_id
  WHERE s.promotion_id IS NOT NULL AND s.promotion_id <> 0 AND s.last_update IS NOT NULL
)
SELECT promotion_id, max(first_landed) AS first_landed, count(*) AS early_rows,
       CAST(sum(store_sales) AS DECIMAL(22,4)) AS early_sales
FROM rows
WHERE first_landed IS NULL OR last_update < first_landed
GROUP BY promotion_id"""

DAILY_PROMOTION_SALES_SQL = "WITH " + PROMOTED_STAR_CTE + """
SELECT CAST(region_id AS BIGINT) AS region_id, CAST(promotion_id AS BIGINT) AS promotion_id, the_date,
       count(*) AS sale_rows, CAST(sum(store_sales) AS DECIMAL(22,4)) AS total_sales,
       CAST(sum(unit_sales) AS DECIMAL(22,4)) AS total_units
FROM star GROUP BY region_id, promotion_id, the_date"""

SALES_BY_DAY_NAME_SQL = "WITH " + PROMOTED_STAR_CTE + """
SELECT CAST(region_id AS INT) AS region_id, CAST(the_year AS INT) AS the_year, the_month,
       CAST(sum(store_sales) FILTER (WHERE the_day = 'Monday') AS DOUBLE) AS monday_sales,
       CAST(sum(store_sales) FILTER (WHERE the_day = 'Tuesday') AS DOUBLE) AS tuesday_sales,
       CAST(sum(store_sales) FILTER (WHERE the_day = 'Wednesday') AS DOUBLE) AS wednesday_sales,
       CAST(sum(store_sales) FILTER (WHERE the_day = 'Thursday') AS DOUBLE) AS thursday_sales,
       CAST(sum(store_sales) FILTER (WHERE the_day = 'Friday') AS DOUBLE) AS friday_sales,
       CAST(sum(store_sales) FILTER (WHERE the_day = 'Saturday') AS DOUBLE) AS saturday_sales,
       CAST(sum(store_sales) FILTER (WHERE the_day = 'Sunday') AS DOUBLE) AS sunday_sales
FROM star
WHERE the_day IN ('Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday')
GROUP BY region_id, the_year, the_month"""

RUNNING_PROMOTION_SALES_SQL = "WITH " + PROMOTED_STAR_CTE + """,
monthly AS (
  SELECT region_id, promotion_id, the_year, month_of_year, sum(store_sales) AS month_sales
  FROM star GROUP BY region_id, promotion_id, the_year, month_of_year
)
SELECT CAST(region_id AS BIGINT) AS region_id, CAST(promotion_id AS BIGINT) AS promotion_id,
       CAST(the_year AS INT) AS the_year, CAST(month_of_year AS INT) AS month_of_year,
       CAST(month_sales AS DECIMAL(22,4)) AS month_sales,
       CAST(sum(month_sales) OVER (PARTITION BY region_id, promotion_id ORDER BY the_year, month_of_year
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,4))
         AS running_sales
FROM monthly"""

MEDIA_TYPE_SALES_SQL = "WITH " + PROMOTED_STAR_CTE + """,
bridge AS (
  SELECT DISTINCT p.promotion_id,
         nullif(lower(regexp_replace(trim(part), '\\s+', ' ', 'g')), '') AS channel
  FROM promotion p, unnest(string_split(coalesce(p.media_type, ''), ',')) AS u(part)
), named AS (
  SELECT promotion_id, channel FROM bridge WHERE channel IS NOT NULL
), channelled AS (
  SELECT p.promotion_id, n.channel
  FROM promotion p LEFT JOIN named n ON p.promotion_id = n.promotion_id
)
SELECT c.channel, count(DISTINCT s.promotion_id) AS promotions, count(*) AS sale_rows,
       CAST(sum(s.store_sales) AS DOUBLE) AS total_sales
FROM star s JOIN channelled c ON s.promotion_id = c.promotion_id
GROUP BY c.channel"""

CHANNEL_SALES_TO_COST_SQL = "WITH " + PROMOTED_STAR_CTE + """,
bridge AS (
  SELECT DISTINCT p.promotion_id,
         nullif(lower(regexp_replace(trim(part), '\\s+', ' ', 'g')), '') AS channel
  FROM promotion p, unnest(string_split(coalesce(p.media_type, ''), ',')) AS u(part)
), named AS (
  SELECT promotion_id, channel FROM bridge WHERE channel IS NOT NULL
), channelled AS (
  SELECT p.promotion_id, p.cost, n.channel
  FROM promotion p LEFT JOIN named n ON p.promotion_id = n.promotion_id
), per_promo AS (
  SELECT promotion_id, sum(store_sales) AS sales FROM star GROUP BY promotion_id
)
SELECT c.channel, count(*) AS promotions, CAST(sum(s.sales) AS DOUBLE) AS total_sales,
       CAST(sum(c.cost) AS DOUBLE) AS total_cost,
       CASE WHEN sum(c.cost) <> 0 THEN CAST(sum(s.sales) AS DOUBLE) / CAST(sum(c.cost) AS DOUBLE) END
         AS sales_per_cost
FROM per_promo s JOIN channelled c ON s.promotion_id = c.promotion_id
GROUP BY c.channel"""

SALES_ANOMALY_FLAGS_SQL = "WITH " + PROMOTED_STAR_CTE + """,
daily AS (
  SELECT store_id, the_date, CAST(coalesce(sum(store_sales), 0) AS DOUBLE) AS day_sales
  FROM star GROUP BY store_id, the_date
), med AS (
  SELECT store_id, median(day_sales) AS median_sales FROM daily GROUP BY store_id
), dev AS (
  SELECT d.*, m.median_sales, abs(d.day_sales - m.median_sales) AS dev
  FROM daily d JOIN med m USING (store_id)
), mad AS (
  SELECT store_id, median(dev) AS mad FROM dev GROUP BY store_id
)
SELECT CAST(d.store_id AS BIGINT) AS store_id, d.the_date, d.day_sales, d.median_sales,
       d.dev / (1.4826 * m.mad) AS score
FROM dev d JOIN mad m USING (store_id)
WHERE m.mad > 0 AND d.dev / (1.4826 * m.mad) > 3.5"""

PROMOTION_OVERLAP_GROUPS_SQL = """
WITH RECURSIVE p AS (
  SELECT promotion_id, promotion_district_id, start_date, end_date FROM promotion
  WHERE promotion_id <> 0 AND promotion_district_id IS NOT NULL AND start_date IS NOT NULL
    AND end_date IS NOT NULL AND end_date >= start_date
), edges AS (
  SELECT a.promotion_id AS src, b.promotion_id AS dst
  FROM p a JOIN p b ON a.promotion_district_id = b.promotion_district_id
   AND a.start_date <= b.end_date AND b.start_date <= a.end_date
), reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
), groups AS (
  SELECT src AS promotion_id, min(dst) AS group_id FROM reach GROUP BY src
)
SELECT p.promotion_id, p.promotion_district_id, g.group_id,
       count(*) OVER (PARTITION BY g.group_id) AS group_size
FROM p JOIN groups g USING (promotion_id)"""



def month_over_month_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each region's promoted sales per month beside the previous month's, with the change."""
    return analytics.month_over_month_change(star(spark, source_dir))


def promotion_window_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each promotion's sales inside and outside its advertised window."""
    return analytics.promotion_window_sales(star(spark, source_dir))


def customer_promotion_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct customers per region and promotion."""
    return analytics.customer_promotion_reach(star(spark, source_dir))


def approx_customer_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per region and promotion."""
    return analytics.approx_customer_reach(star(spark, source_dir))


def approx_sales_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of promoted sale amounts per region."""
    return analytics.approx_sales_quantiles(star(spark, source_dir))


def frequent_products(spark: SparkSession, source_dir: str, phi: float = 0.01) -> DataFrame:
    """Products appearing in at least ``phi`` of all sale rows."""
    return analytics.frequent_products(read_table(spark, source_dir, "sales_fact_all"), phi)


def stratified_sales_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of the same fraction of sale rows in every region."""
    return analytics.stratified_sales_sample(
        read_table(spark, source_dir, "sales_fact_all"), read_table(spark, source_dir, "store"), fraction, seed
    )


def promotion_share_of_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each region's monthly sales made under a promotion."""
    return analytics.promotion_share_of_sales(
        read_table(spark, source_dir, "sales_fact_all"),
        read_table(spark, source_dir, "store"),
        read_table(spark, source_dir, "time_by_day"),
    )


def late_dimension_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promotions with sales stamped before any version of them had landed."""
    return late_dimension_operator(
        read_table(spark, source_dir, "sales_fact_all"), read_table(spark, source_dir, "promotion_versions")
    )


def daily_promotion_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promoted sales per region, promotion and day."""
    return analytics.daily_promotion_sales(star(spark, source_dir))


def sales_by_day_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promoted sales pivoted by day name per region and month."""
    return analytics.sales_by_day_name(star(spark, source_dir))


def running_promotion_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly and cumulative promoted sales of each promotion per region."""
    return analytics.running_promotion_sales(star(spark, source_dir))


def media_type_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promoted sales per normalised advertising channel."""
    return analytics.media_type_sales(star(spark, source_dir), read_table(spark, source_dir, "promotion"))


def channel_sales_to_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per unit of promotion cost for each advertising channel."""
    return analytics.channel_sales_to_cost(star(spark, source_dir), read_table(spark, source_dir, "promotion"))


def sales_anomaly_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store-days far from the store's typical promoted sales."""
    return analytics.sales_anomaly_flags(star(spark, source_dir))


def promotion_overlap_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of same-district promotions with overlapping windows."""
    return analytics.promotion_overlap_groups(read_table(spark, source_dir, "promotion"))


def store_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store segments by the day-of-week shape of their promoted sales."""
    return models.store_segments_kmeans(star(spark, source_dir))


def forecast_monthly_sales(spark: SparkSession, source_dir: str, horizon: int = 3) -> DataFrame:
    """Forecast of each region's promoted sales for the next months."""
    return models.forecast_monthly_sales(star(spark, source_dir), horizon)


def promotion_lift_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated lift of each promotion over the store's baseline."""
    return models.promotion_lift_model(
        read_table(spark, source_dir, "sales_fact_all"),
        read_table(spark, source_dir, "store"),
        read_table(spark, source_dir, "time_by_day"),
        read_table(spark, source_dir, "promotion"),
    )


PROMOTION_ACQUISITION_SQL = """
WITH dated AS (SELECT s.customer_id, s.promotion_id, s.store_sales, t.the_date FROM sales_fact_all s JOIN time_by_day t USING (time_id)),
firsts AS (SELECT customer_id, min(the_date) AS first_day, max(the_date) AS last_day FROM dated GROUP BY customer_id),
won AS (SELECT DISTINCT promotion_id, customer_id, last_day > first_day AS returned
        FROM dated JOIN firsts USING (customer_id) WHERE the_date = first_day AND promotion_id <> 0),
later AS (SELECT customer_id, sum(store_sales) AS sales FROM dated JOIN firsts USING (customer_id)
          WHERE the_date > first_day GROUP BY customer_id)
SELECT promotion_id, count(*) AS new_customers, count(*) FILTER (returned) AS returning_customers,
       coalesce(sum(sales), 0) AS later_sales, any_value(cost)::DOUBLE / count(*) AS cost_per_customer
FROM won JOIN promotion USING (promotion_id) LEFT JOIN later USING (customer_id) GROUP BY promotion_id"""


def promotion_acquisition(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-time customers each promotion won, whether they came back, and the cost of each."""
    return analytics.promotion_acquisition(*(read_table(spark, source_dir, t) for t in ("sales_fact_all", "time_by_day", "promotion")))


BASKET_PAIRS_SQL = """
WITH items AS (SELECT DISTINCT customer_id, time_id, product_id FROM sales_fact_all WHERE time_id IS NOT NULL),
counts AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
          FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.time_id = b.time_id AND a.product_id < b.product_id
          GROUP BY ALL HAVING count(*) >= 2)
SELECT product_a, product_b, p.n AS pair_baskets, a.n AS a_baskets, b.n AS b_baskets,
       p.n * (SELECT count(*) FROM (SELECT DISTINCT customer_id, time_id FROM items))::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs p JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b"""


def basket_pairs(spark: SparkSession, source_dir: str, least_baskets: int = 2) -> DataFrame:
    """Products that customers buy together more often than chance would have it."""
    folder = job_dir(spark, "basket_pairs")
    analytics.basket_items(read_table(spark, source_dir, "sales_fact_all")).write.parquet(folder)
    return analytics.basket_pairs(spark.read.parquet(folder), least_baskets)
