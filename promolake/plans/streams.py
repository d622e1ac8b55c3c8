"""Streaming jobs run over the sales (or promotion-version) table of a source folder.

Each run streams everything available, publishes, stops and returns the
published result; running it again with the same ``root`` resumes from the
checkpoint and only processes files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StringType

from promolake.schemas import SALES_COLUMNS
from promolake.session import job_dir
from promolake.sources.tables import read_table, stream_source_path
from promolake.streaming import jobs


# Changed sale rows and their sales per whole UTC hour of change time.
HOURLY_CHANGE_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch(last_update) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(last_update) / 3600) * 3600 + 3600) AS window_end,
       count(*) AS change_rows, CAST(sum(store_sales) AS DECIMAL(22,4)) AS total_sales
FROM sales_fact_all WHERE last_update IS NOT NULL
GROUP BY 1, 2"""


def sales_stream(spark: SparkSession, source_dir: str, table: str = "sales_fact_all", max_files_per_trigger=None):
    schema = read_table(spark, source_dir, table).schema
    return jobs.file_stream(spark, stream_source_path(source_dir, table), schema, max_files_per_trigger)


def _dims(spark: SparkSession, source_dir: str):
    return (
        read_table(spark, source_dir, "store"),
        read_table(spark, source_dir, "time_by_day"),
        read_table(spark, source_dir, "promotion"),
    )


def stream_monthly_sales_split(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream the sales table into the published monthly split and return it."""
    root = root or job_dir(spark, "stream_monthly_sales_split")
    jobs.stream_monthly_sales_split(sales_stream(spark, source_dir), *_dims(spark, source_dir),
                                    checkpoint=f"{root}/checkpoint", output=f"{root}/split")
    return spark.read.parquet(f"{root}/split")


def stream_corrected_split(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream the log of landed sale versions into the published monthly split and return it."""
    root = root or job_dir(spark, "stream_corrected_split")
    jobs.stream_corrected_split(sales_stream(spark, source_dir, "sales_versions"), *_dims(spark, source_dir),
                                checkpoint=f"{root}/checkpoint", output=f"{root}/split")
    return spark.read.parquet(f"{root}/split")


def stream_top_promotion(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream the sales table into each region's best-selling promotion and return it."""
    root = root or job_dir(spark, "stream_top_promotion")
    jobs.stream_top_promotion(sales_stream(spark, source_dir), *_dims(spark, source_dir),
                              checkpoint=f"{root}/checkpoint", output=f"{root}/top")
    return spark.read.parquet(f"{root}/top")


def stream_enrich_sales(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream the sales table into the enriched Parquet dataset and return it."""
    from promolake.operators.enrich import ENRICHED_COLUMNS

    root = root or job_dir(spark, "stream_enrich_sales")
    jobs.stream_enrich_sales(sales_stream(spark, source_dir), *_dims(spark, source_dir),
                             checkpoint=f"{root}/checkpoint", output=f"{root}/enriched")
    return spark.read.parquet(f"{root}/enriched").select(*ENRICHED_COLUMNS)


def stream_validate_sales(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream the sales table through validation; return the clean and quarantine sinks together."""
    root = root or job_dir(spark, "stream_validate_sales")
    jobs.stream_validate_sales(sales_stream(spark, source_dir), *_dims(spark, source_dir),
                               checkpoint=f"{root}/checkpoint", clean_output=f"{root}/clean",
                               quarantine_output=f"{root}/quarantine")
    schema = read_table(spark, source_dir, "sales_fact_all").select(*SALES_COLUMNS).schema.add("reject_reasons", ArrayType(StringType()))
    clean, quarantine = (spark.read.schema(schema).parquet(f"{root}/{sink}").select(*schema.names) for sink in ("clean", "quarantine"))
    return clean.unionByName(quarantine)


def stream_hourly_change_counts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream the sales table into hourly change counts and return them."""
    root = root or job_dir(spark, "stream_hourly_change_counts")
    jobs.stream_hourly_change_counts(sales_stream(spark, source_dir), checkpoint=f"{root}/checkpoint",
                                     output=f"{root}/hourly")
    return spark.read.parquet(f"{root}/hourly")


def stream_promotion_latest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream the promotion landing log into the current promotion table and return it."""
    root = root or job_dir(spark, "stream_promotion_latest")
    jobs.stream_promotion_latest(sales_stream(spark, source_dir, "promotion_versions"),
                                 checkpoint=f"{root}/checkpoint", output=f"{root}/promotion")
    return spark.read.parquet(f"{root}/promotion")
