"""The serving table that reports read: truncated and reloaded by each publish."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from promolake.schemas import SALES_AGG_COLUMNS, SALES_AGG_DDL
from promolake.sources.csv_files import export_csv, load_csv


def read_serving(spark: SparkSession, table_path: str, ddl: str = SALES_AGG_DDL) -> DataFrame:
    """The serving table's current content (empty before its first load)."""
    try:
        return spark.read.schema(ddl).parquet(table_path).select(*SALES_AGG_COLUMNS)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl).select(*SALES_AGG_COLUMNS)


def publish_csv_to_table(spark: SparkSession, published: DataFrame, csv_path: str, table_path: str) -> DataFrame:
    """Export ``published`` as headerless CSV and truncate-and-reload the serving table.

    The CSV is bulk-loaded by position and replaces the table's content once every
    line parsed; a malformed line fails the publish and leaves the table as it was.
    """
    folder = export_csv(published, csv_path)
    load_csv(spark, folder, table_path, line_end="\n")
    return read_serving(spark, table_path)
