"""What customers do over time: how many a promotion reaches, when they shop and what they buy in turn."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
#: Sales that one task adds up by customer and day.
SALES = 1 << 19


def reach_summaries(star: DataFrame) -> DataFrame:
    """Of promoted sales: per promotion and day the number of rows and a sketch of the customers.

    Sketches of any days can be united, so a customer counts once in any period.
    """
    return star.groupBy("promotion_id", "the_date", "the_year", "month_of_year").agg(
        F.count("*").alias("sale_rows"), F.hll_sketch_agg("customer_id").alias("customers"))


def reach_between(summaries: DataFrame, first, last) -> DataFrame:
    """Estimated customers whom each promotion reached from day ``first`` to day ``last``."""
    days = summaries.where(F.col("the_date").cast("date").between(F.lit(first), F.lit(last)))
    return days.groupBy("promotion_id").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"))


def reach_by_month(summaries: DataFrame) -> DataFrame:
    """Estimated customers of each promotion's months with sales, and of the quarter and the year that end with them."""
    month = F.col("the_year") * 12 + F.col("month_of_year") - 1
    months = summaries.groupBy("promotion_id", month.alias("month")).agg(
        F.sum("sale_rows").alias("sale_rows"), F.hll_union_agg("customers").alias("customers"))
    periods = months.withColumn("ago", F.explode(F.sequence(F.lit(0), F.lit(11)))).withColumn("month", F.col("month") + F.col("ago"))

    def reached(length: int) -> F.Column:
        return F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < length, F.col("customers"))))

    counted = periods.groupBy("promotion_id", "month").agg(
        F.sum(F.when(F.col("ago") == 0, F.col("sale_rows"))).alias("sale_rows"),
        reached(1).alias("est_month"), reached(3).alias("est_quarter"), reached(12).alias("est_year")).where("sale_rows is not null")
    return counted.select(
        "promotion_id", F.floor(F.col("month") / 12).cast("int").alias("the_year"), (F.col("month") % 12 + 1).cast("int").alias("month_of_year"),
        "sale_rows", "est_month", "est_quarter", "est_year")


def shopping_spells(sales: DataFrame, time_by_day: DataFrame, gap_days: int = 30) -> DataFrame:
    """Each customer's spells of shopping days that follow one another within ``gap_days``.

    Sales are added up by day first, so a customer with very many of them is no more
    than their days.  Few customers buy twice a day, so sales are dealt out before they
    are added up, to more tasks the more there are: each task's memory stays the same.
    A spell has ``ended`` if the last day with any sale is more than ``gap_days`` after it.
    """
    parts = max(sales.sparkSession.sparkContext.defaultParallelism, ceil(sales.count() / SALES))
    dated = sales.join(time_by_day.select("time_id", "the_date"), "time_id").select("customer_id", "the_date", "store_sales")
    days = dated.repartition(parts, "customer_id", "the_date").groupBy("customer_id", "the_date").agg(F.sum("store_sales").alias("sales"))
    # days lie whole days apart, so a second more keeps a pause of exactly gap_days within the spell
    spell = F.session_window("the_date", f"{gap_days * DAY_SECONDS + 1} seconds")
    spells = days.repartition(parts, "customer_id").groupBy("customer_id", spell).agg(
        F.min("the_date").alias("first_day"), F.max("the_date").alias("last_day"), F.count("*").alias("shopping_days"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(22,4)").alias("total_sales"))
    newest = dated.agg(F.max("the_date").alias("newest"))  # one row
    ended = F.col("newest") > F.col("last_day") + F.make_dt_interval(F.lit(gap_days))
    return spells.join(F.broadcast(newest)).select("customer_id", "first_day", "last_day", "shopping_days", "total_sales", ended.alias("ended"))


def purchase_sequences(sales: DataFrame, time_by_day: DataFrame, share: float = 0.05, least: int = 5) -> DataFrame:
    """Sequences of two or more products that ``share`` of all customers, and at least ``least``, bought on successive days.

    Other purchases may lie between.  Found by growing frequent beginnings (PrefixSpan).
    """
    bought = sales.join(time_by_day.select("time_id", "the_date"), "time_id").groupBy("customer_id", "the_date").agg(F.collect_set("product_id").alias("products"))
    baskets = bought.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("the_date", "products"))).alias("days"))
    histories = baskets.select(F.transform("days", lambda d: d["products"]).alias("sequence"))
    customers = histories.count()
    if not customers:
        return histories.select(F.lit(None).cast("array<bigint>").alias("products"), F.lit(0).cast("bigint").alias("customers")).limit(0)
    support = max(share, least / customers)
    finder = PrefixSpan(minSupport=min(1.0, support * (1 - 1e-9)), maxPatternLength=2**31 - 1)
    found = finder.findFrequentSequentialPatterns(histories)
    single = (F.size("sequence") > 1) & F.forall("sequence", lambda day: F.size(day) == 1)
    enough = (F.col("freq") >= least) & (F.col("freq") >= F.lit(share * customers * (1 - 1e-9)))
    return found.where(single & enough).select(F.flatten("sequence").alias("products"), F.col("freq").alias("customers"))
