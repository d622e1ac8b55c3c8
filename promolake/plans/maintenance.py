"""Table maintenance jobs over the source folder: consolidation and change stamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.operators import layout, maintenance
from promolake.operators.reconcile import apply_differences, row_differences
from promolake.schemas import SALES_COLUMNS
from promolake.session import job_dir
from promolake.sources.outputs import replace_table
from promolake.sources.tables import read_table


def consolidate_sales_facts(spark: SparkSession, source_dir: str, now=None, output: str | None = None) -> DataFrame:
    """Write the single sales fact: distinct rows of both yearly facts, stamped ``now``."""
    merged = maintenance.consolidate_facts(
        [read_table(spark, source_dir, "sales_fact_1997"), read_table(spark, source_dir, "sales_fact_1998")], now
    )
    path = output or f"{job_dir(spark, 'consolidate_sales_facts')}/sales_fact_all"
    return replace_table(merged.select(*SALES_COLUMNS), path)


def add_change_stamp(spark: SparkSession, source_dir: str, now=None, table: str = "sales_fact_1998") -> DataFrame:
    """A fact table without a change stamp, with ``last_update`` = ``now`` on every row."""
    return maintenance.add_change_stamp(read_table(spark, source_dir, table), now)


def update_and_restamp(spark: SparkSession, source_dir: str, ids, assignments, now=None) -> DataFrame:
    """The promotion table after an edit of the chosen promotions."""
    return maintenance.update_and_restamp(read_table(spark, source_dir, "promotion"), ids, assignments, now)


#: What a plain copy of the sales contains.
CLUSTERED_SALES_SQL = "SELECT * FROM sales_fact_all"


def clustered_sales(spark: SparkSession, source_dir: str, output: str | None = None, files: int = 64) -> DataFrame:
    """Store the sales in ``files`` files, most of which a filter on store, day or product can skip."""
    sales = read_table(spark, source_dir, "sales_fact_all").select(*SALES_COLUMNS)
    path = output or f"{job_dir(spark, 'clustered_sales')}/sales_fact_all"
    return replace_table(layout.in_files(sales, ["store_id", "time_id", "product_id"], files), path)


def correct_landed_sales(spark: SparkSession, landed: DataFrame, source: DataFrame, output: str) -> DataFrame:
    """Report how the landed sales differ from the source and write them corrected to ``output``.

    Both tables hold one row for each ``sale_id``.  ``missed`` tells that no incremental
    load would have brought the difference: the sale is gone, or its stamp is not later
    than all landed ones.
    """
    root = job_dir(spark, "correct_landed_sales")
    differences = replace_table(row_differences(landed, source, "sale_id"), f"{root}/differences")
    replace_table(apply_differences(landed.select(*source.columns), differences, "sale_id"), output)
    mark = landed.agg(F.max("last_update").alias("mark"))  # one row
    late = F.coalesce(F.col("current.last_update") > F.col("mark"), F.lit(False))
    return differences.join(F.broadcast(mark)).select(
        "sale_id", "change", F.col("landed.store_sales").alias("landed_sales"), F.col("current.store_sales").alias("source_sales"), (~late).alias("missed"))
