"""Star join of promoted sales to store, calendar and promotion.

The sales fact is filtered to promoted rows in the scan (promotion neither NULL
nor 0), then joined to the three dimensions.  Each dimension is small and has a
unique key, so the joins broadcast and the fact is never shuffled: a hot store
or promotion costs nothing extra.  Unmatched and NULL keys drop out, repeated
sale rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.functions.columns import epoch_seconds, money_to_double
from promolake.schemas import NO_PROMOTION, SALES_COLUMNS

# Columns each dimension contributes to the star join.
STORE_COLUMNS = ("store_id", "region_id")
CALENDAR_COLUMNS = ("time_id", "the_date", "the_year", "month_of_year", "the_month", "the_day")
PROMOTION_DETAIL_COLUMNS = ("promotion_id", "cost", "media_type", "start_date", "end_date")

ENRICHED_COLUMNS = (
    "promotion_id", "region_id", "the_year", "the_month", "the_day",
    "last_update", "cost", "store_sales",
)


def promoted_only(sales: DataFrame) -> DataFrame:
    """Sale rows sold under a promotion: promotion_id neither NULL nor 0."""
    pid = F.col("promotion_id")
    return sales.where(pid.isNotNull() & (pid != F.lit(NO_PROMOTION)))


def located_sales(sales: DataFrame, store: DataFrame, time_by_day: DataFrame, keep=()) -> DataFrame:
    """Promoted sale rows with their store's region and their calendar attributes.

    ``keep`` names extra sales columns to carry along (a landing batch id).
    """
    fact = promoted_only(sales.select(*SALES_COLUMNS, *keep))
    return fact.join(store.select(*STORE_COLUMNS), "store_id").join(time_by_day.select(*CALENDAR_COLUMNS), "time_id")


def promoted_star(
    sales: DataFrame,
    store: DataFrame,
    time_by_day: DataFrame,
    promotion: DataFrame,
    keep=(),
) -> DataFrame:
    """Promoted sale rows with their store, calendar and promotion attributes.

    Returns every sales column (plus ``keep``) with ``region_id``, the calendar
    columns and the promotion's ``cost``, ``media_type``, ``start_date`` and
    ``end_date``.  Catalyst prunes whatever a caller does not select, down to
    the scans.
    """
    located = located_sales(sales, store, time_by_day, keep)
    return located.join(promotion.select(*PROMOTION_DETAIL_COLUMNS), "promotion_id")


def enriched_rows(star: DataFrame, keep=(), money_type: str = "double") -> DataFrame:
    """The eight-column enriched fact (plus ``keep``) from a :func:`promoted_star` frame.

    ``last_update`` becomes whole epoch seconds; money becomes double, or
    ``money_type="float"`` for the 32-bit amounts of the original pipeline
    (sums and ties over floats are then approximate).
    """
    money = money_to_double if money_type == "double" else (lambda c: F.col(c).cast(money_type))
    return star.select(
        F.col("promotion_id").cast("int").alias("promotion_id"),
        F.col("region_id").cast("int").alias("region_id"),
        F.col("the_year").cast("int").alias("the_year"),
        F.col("the_month"),
        F.col("the_day"),
        epoch_seconds("last_update").alias("last_update"),
        money("cost").alias("cost"),
        money("store_sales").alias("store_sales"),
        *keep,
    )


def enrich_sales(
    sales: DataFrame,
    store: DataFrame,
    time_by_day: DataFrame,
    promotion: DataFrame,
) -> DataFrame:
    """The enriched fact: one row per promoted sale row with known store, day and promotion."""
    return enriched_rows(promoted_star(sales, store, time_by_day, promotion))


def write_enriched(enriched: DataFrame, path: str) -> None:
    """Replace the enriched Parquet dataset at ``path``, partitioned by sale year.

    Partitioning by ``the_year`` lets later reports and backfills prune years.
    """
    enriched.write.partitionBy("the_year").option("partitionOverwriteMode", "static").mode("overwrite").parquet(path)


def read_enriched(spark, path: str, schema=None) -> DataFrame:
    """Read the enriched dataset back with its columns in their published order; an empty one needs the schema."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path).select(*ENRICHED_COLUMNS)
