"""Analyses of customers and stores over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.operators import customers, levels, recommendations
from promolake.operators.enrich import promoted_star
from promolake.session import job_dir
from promolake.sources.outputs import replace_partitions
from promolake.sources.tables import read_star, read_table

SHOPPING_SPELLS_SQL = """
WITH days AS (
  SELECT s.customer_id, t.the_date, sum(s.store_sales) AS sales
  FROM sales_fact_all s JOIN time_by_day t USING (time_id) GROUP BY ALL
), marked AS (
  SELECT *, CASE WHEN the_date <= lag(the_date) OVER c + INTERVAL 30 DAY THEN 0 ELSE 1 END AS starts
  FROM days WINDOW c AS (PARTITION BY customer_id ORDER BY the_date)
), spells AS (
  SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY the_date) AS spell FROM marked
)
SELECT customer_id, min(the_date) AS first_day, max(the_date) AS last_day, count(*) AS shopping_days,
       CAST(coalesce(sum(sales), 0) AS DECIMAL(22,4)) AS total_sales,
       (SELECT max(the_date) FROM days) > max(the_date) + INTERVAL 30 DAY AS ended
FROM spells GROUP BY customer_id, spell"""


PRODUCT_RECOMMENDATIONS_SQL = """
WITH own AS (
  SELECT DISTINCT customer_id, product_id FROM sales_fact_all
), buyers AS (
  SELECT product_id, count(*) AS n FROM own GROUP BY product_id
), both_bought AS (
  SELECT a.product_id AS had, b.product_id AS other, count(*) AS n
  FROM own a JOIN own b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL
), alike AS (
  SELECT had, other, p.n / sqrt(CAST(x.n AS DOUBLE) * y.n) AS likeness
  FROM both_bought p JOIN buyers x ON x.product_id = had JOIN buyers y ON y.product_id = other
), scored AS (
  SELECT customer_id, other AS product_id, round(sum(likeness), 6) AS score
  FROM own JOIN alike ON had = product_id GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS rank
  FROM scored ANTI JOIN own USING (customer_id, product_id) WHERE score > 0
)
SELECT customer_id, product_id, rank, score FROM ranked WHERE rank <= 5"""


def store_reach(spark: SparkSession, sales: DataFrame, source_dir: str, path: str, load: int) -> DataFrame:
    """Add the summaries of the sales of one load to those at ``path``, without reading earlier ones, and return all.

    A load that is repeated replaces its own summaries.
    """
    t = read_star(spark, source_dir)
    star = promoted_star(sales, t["store"], t["time_by_day"], t["promotion"])
    return replace_partitions(customers.reach_summaries(star).withColumn("load", F.lit(load)), path, "load")


def reach_by_period(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Estimated customers reached by each promotion per month, quarter and year, from stored daily summaries alone."""
    path = path or f"{job_dir(spark, 'reach_by_period')}/reach"
    return customers.reach_by_month(store_reach(spark, read_table(spark, source_dir, "sales_fact_all"), source_dir, path, load=0))


def shopping_spells(spark: SparkSession, source_dir: str, gap_days: int = 30) -> DataFrame:
    """Each customer's spells of regular shopping, and whether the customer has stopped coming since."""
    return customers.shopping_spells(read_table(spark, source_dir, "sales_fact_all"), read_table(spark, source_dir, "time_by_day"), gap_days)


def purchase_sequences(spark: SparkSession, source_dir: str, share: float = 0.05) -> DataFrame:
    """Products that at least ``share`` of the customers bought one after another on different days."""
    return customers.purchase_sequences(read_table(spark, source_dir, "sales_fact_all"), read_table(spark, source_dir, "time_by_day"), share)


def sales_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from which a store's unit sales stay on another level."""
    return levels.sales_level_shifts(read_table(spark, source_dir, "sales_fact_all"), read_table(spark, source_dir, "time_by_day"))


def product_recommendations(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` products to offer each customer next, judged by what customers with similar purchases bought."""
    stored = job_dir(spark, "product_recommendations")
    recommendations.owned_products(read_table(spark, source_dir, "sales_fact_all")).write.parquet(f"{stored}/owned")
    owned = spark.read.parquet(f"{stored}/owned")
    recommendations.product_likeness(owned).write.parquet(f"{stored}/alike")
    return recommendations.recommend_products(owned, spark.read.parquet(f"{stored}/alike"), k)
