"""Source tables stored as Parquet, one dataset per table below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RETAIL_TABLES = (
    "sales_fact_all", "sales_fact_1997", "sales_fact_1998",
    "promotion", "promotion_versions", "store", "time_by_day",
)


def table_path(source_dir: str, name: str) -> str:
    """Path of the Parquet dataset holding table ``name`` below ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name``; filters and projections push down into the scan."""
    return spark.read.parquet(table_path(source_dir, name))


def read_star(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The sales fact with its three dimensions, keyed by table name."""
    return {
        name: read_table(spark, source_dir, name)
        for name in ("sales_fact_all", "store", "time_by_day", "promotion")
    }


def stream_source_path(source_dir: str, name: str) -> str:
    """A path a file stream source accepts for table ``name``.

    A streaming file source lists a folder, so a table stored as one file is
    named through a one-element glob; a table stored as a folder streams its
    files in arrival order.
    """
    return f"{source_dir.rstrip('/')}/{{{name}.parquet}}"
