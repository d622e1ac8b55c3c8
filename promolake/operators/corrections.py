"""Sales whose lines are landed again when they are edited: each counts once, at its newest version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.functions.columns import is_known_day, is_weekday, is_weekend
from promolake.operators.enrich import promoted_star
from promolake.operators.split import rescaled, unscaled
from promolake.operators.versions import latest_version, version_order
from promolake.schemas import SALES_COLUMNS, SPLIT_KEY


def current_sales(versions: DataFrame) -> DataFrame:
    """The newest landed version of each ``sale_id``, whatever it says; copies of it count once."""
    return latest_version(versions, "sale_id")


def restated_months(versions: DataFrame, store: DataFrame, time_by_day: DataFrame, promotion: DataFrame, reported_batch: int) -> DataFrame:
    """Months whose promoted sales differ from those known when batch ``reported_batch`` had landed.

    One aggregation finds both the version of each sale known then and the one known
    now.  Each counts where it belongs, so a sale moved to another month lowers one
    and raises another.
    """
    sale, early = F.struct(*SALES_COLUMNS), F.col("batch_id") <= reported_batch
    states = versions.groupBy("sale_id").agg(
        F.max_by(sale, version_order()).alias("now"),
        F.max_by(F.when(early, sale), F.when(early, version_order())).alias("then"))
    new = F.col("then").isNull()
    rows = states.select(F.inline(F.array(
        F.struct(F.lit(True).alias("current"), new.alias("new"), F.col("now").alias("sale")),
        F.struct(F.lit(False).alias("current"), new.alias("new"), F.col("then").alias("sale")),
    ))).select("current", "new", "sale.*")
    counted = promoted_star(rows, store, time_by_day, promotion, keep=("current", "new")).where(is_known_day("the_day"))

    def total(which) -> F.Column:
        return F.coalesce(F.sum(F.when(which, F.col("store_sales"))), F.lit(0)).cast("decimal(22,4)")

    months = counted.groupBy("region_id", "the_year", "the_month").agg(
        total(~F.col("current")).alias("reported_sales"),
        total(F.col("current")).alias("current_sales"),
        total(F.col("current") & F.col("new")).alias("from_new_sales"))
    change = F.col("current_sales") - F.col("reported_sales")
    return months.where("current_sales != reported_sales").select(
        F.col("region_id").cast("int"), F.col("the_year").cast("int"), "the_month", "reported_sales", "current_sales",
        change.alias("change"), "from_new_sales", (change - F.col("from_new_sales")).alias("from_edits"))


def split_changes(rows: DataFrame) -> DataFrame:
    """What rows added (``sign`` 1) and taken back (-1) change in each split key's sums.

    ``sales`` counts all rows, ``weekday_rows`` and ``weekend_rows`` those with an amount:
    without them a group whose amounts cancel out would look like one without sales.
    """
    changes = [F.sum("sign").alias("sales")]
    for part, days in (("weekday", is_weekday("the_day")), ("weekend", is_weekend("the_day"))):
        counts = days & F.col("store_sales").isNotNull()
        changes += [
            rescaled(F.sum(F.when(counts, unscaled("store_sales") * F.col("sign")).otherwise(0))).alias(f"{part}_sum"),
            F.sum(F.when(counts, F.col("sign")).otherwise(0)).alias(f"{part}_rows"),
        ]
    return rows.where(is_known_day("the_day")).groupBy(*SPLIT_KEY).agg(*changes)


def add_changes(changes: DataFrame) -> DataFrame:
    """Add up :func:`split_changes` that share a split key; keys left without sales disappear."""
    sums = [F.sum(c).cast(t).alias(c) for c, t in changes.dtypes if c not in SPLIT_KEY]
    return changes.groupBy(*SPLIT_KEY).agg(*sums).where("sales > 0")


def sums_of_changes(changes: DataFrame) -> DataFrame:
    """The nullable weekday and weekend sums of added-up changes."""
    return changes.select(*SPLIT_KEY, *(
        F.when(F.col(f"{part}_rows") > 0, F.col(f"{part}_sum")).alias(f"{part}_sum") for part in ("weekday", "weekend")))
