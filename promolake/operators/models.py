"""Models over promoted sales: store segments, monthly forecasts and promotion lift.

Features are built with grouped aggregates over the whole fact.  Iterative
algorithms keep only their small parameters (k centres) on the driver and run
every pass over the data as a Spark job, as MLlib does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolake.functions.columns import is_known_day, utc_date
from promolake.schemas import DAY_NAMES, NO_PROMOTION
from promolake.session import shared_root

SHARE_COLUMNS = tuple(f"{d.lower()}_share" for d in DAY_NAMES)


# --- store segments ---------------------------------------------------------

def day_of_week_profiles(star: DataFrame) -> DataFrame:
    """Per store, the share of its promoted sales on each day name, Monday to Sunday.

    Stores whose seven-day total is NULL or not positive are left out.
    """
    sums = (
        star.where(is_known_day("the_day"))
        .groupBy("store_id")
        .pivot("the_day", list(DAY_NAMES))
        .agg(F.sum("store_sales"))
    )
    total = sum((F.coalesce(F.col(d), F.lit(0)) for d in DAY_NAMES[1:]), F.coalesce(F.col(DAY_NAMES[0]), F.lit(0)))
    any_sales = F.greatest(*[F.col(d).isNotNull().cast("int") for d in DAY_NAMES]) == 1
    with_total = sums.withColumn("_total", F.when(any_sales, total))
    return with_total.where(F.col("_total") > 0).select(
        "store_id",
        *[
            (F.coalesce(F.col(d), F.lit(0)).cast("double") / F.col("_total").cast("double")).alias(s)
            for d, s in zip(DAY_NAMES, SHARE_COLUMNS)
        ],
    )


def _nearest(centres: list[list[float]]) -> F.Column:
    """Index of the nearest centre by squared distance; ties go to the lower index."""
    dists = F.array(*[
        sum(((F.col(s) - F.lit(c[i])) ** 2 for i, s in enumerate(SHARE_COLUMNS)), F.lit(0.0))
        for c in centres
    ])
    # array_position finds the first (lowest) index holding the minimum
    return (F.array_position(dists, F.array_min(dists)) - 1).cast("int")


def store_segments_kmeans(star: DataFrame, k: int = 4, max_rounds: int = 100) -> DataFrame:
    """Deterministic k-means of store day-of-week profiles.

    Initial centres are the profiles of the k smallest store ids.  Each round
    assigns stores to the nearest centre (ties to the lower cluster) and moves
    every centre to its members' mean, an empty cluster keeping its centre.  It
    stops when no assignment changes or after ``max_rounds`` rounds.
    """
    shared_root(star.sparkSession)
    profiles = day_of_week_profiles(star).checkpoint()
    seeds = profiles.orderBy("store_id").limit(k).collect()
    centres = [[float(r[s]) for s in SHARE_COLUMNS] for r in seeds]
    if not centres:
        return profiles.select(F.col("store_id").cast("bigint"), F.lit(0).alias("cluster")).where(F.lit(False))
    previous = None
    for _ in range(max_rounds):
        # one job per round: the members' means under the current centres and
        # how many stores moved since the previous round's assignment
        cluster = _nearest(centres)
        moved = (cluster != _nearest(previous)).cast("int") if previous else F.lit(1)
        stats = (
            profiles.groupBy(cluster.alias("cluster"))
            .agg(*[F.avg(s).alias(s) for s in SHARE_COLUMNS], F.sum(moved).alias("moved"))
            .collect()
        )
        if previous is not None and sum(int(r["moved"]) for r in stats) == 0:
            break
        updated = [list(c) for c in centres]
        for r in stats:
            updated[int(r["cluster"])] = [float(r[s]) for s in SHARE_COLUMNS]
        previous, centres = centres, updated
    return profiles.select(F.col("store_id").cast("bigint"), _nearest(previous or centres).cast("int").alias("cluster"))


# --- forecast ---------------------------------------------------------------

def monthly_region_sales(star: DataFrame) -> DataFrame:
    """Promoted sales per region and calendar month, with a running month index."""
    return star.groupBy("region_id", "the_year", "month_of_year").agg(
        F.sum("store_sales").cast("double").alias("sales")
    ).withColumn("month_index", F.col("the_year") * 12 + F.col("month_of_year") - 1)


def forecast_monthly_sales(star: DataFrame, horizon: int = 3, window: int = 3) -> DataFrame:
    """Forecast each region's promoted sales for the ``horizon`` months after its history.

    The forecast is the region's recent level: the mean of its last ``window``
    months with sales, held flat over the horizon.  On held-out months of the
    sales history this level beats a fitted linear trend and seasonal indices,
    whose month-to-month noise they overfit.  Only per-region monthly totals
    (bounded by regions times months) are windowed.
    """
    hist = monthly_region_sales(star).where(F.col("sales").isNotNull())
    recent = Window.partitionBy("region_id").orderBy(F.col("month_index").desc())
    level = (
        hist.withColumn("_age", F.row_number().over(recent))
        .groupBy("region_id")
        .agg(
            F.avg(F.when(F.col("_age") <= window, F.col("sales"))).alias("level"),
            F.max("month_index").alias("last_index"),
            F.count(F.lit(1)).alias("history_months"),
        )
    )
    steps = level.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    month_index = F.col("last_index") + F.col("step")
    return steps.select(
        F.col("region_id").cast("bigint"),
        (month_index / 12).cast("int").alias("the_year"),
        (month_index % 12 + 1).cast("int").alias("month_of_year"),
        F.col("step").cast("int").alias("months_ahead"),
        "history_months",
        F.col("level").alias("forecast_sales"),
    )


def held_out_error(history: DataFrame, forecast: DataFrame) -> DataFrame:
    """Weighted absolute percentage error of a forecast against held-out actual months."""
    joined = forecast.join(history, ["region_id", "the_year", "month_of_year"])
    return joined.where(F.col("sales").isNotNull()).agg(
        (F.sum(F.abs(F.col("forecast_sales") - F.col("sales"))) / F.sum(F.abs(F.col("sales")))).alias("wape"),
        F.count(F.lit(1)).alias("months"),
    )


# --- promotion lift ---------------------------------------------------------

def store_days(sales: DataFrame, store: DataFrame, time_by_day: DataFrame) -> DataFrame:
    """Sales per store, day and promotion (0 for none or an unknown one), with region and calendar."""
    rows = sales.where(F.col("store_sales").isNotNull()).select(
        "store_id", "time_id", F.coalesce("promotion_id", F.lit(NO_PROMOTION)).alias("promotion_id"), "store_sales")
    summed = rows.groupBy("store_id", "time_id", "promotion_id").agg(F.sum("store_sales").cast("double").alias("sales"))
    days = time_by_day.select("time_id", F.weekday(utc_date("the_date")).alias("weekday"), "month_of_year")
    return summed.join(store.select("store_id", "region_id"), "store_id").join(days, "time_id")


def promotion_lift_model(sales: DataFrame, store: DataFrame, time_by_day: DataFrame, promotion: DataFrame) -> DataFrame:
    """How much more a store sells in all on the days of a promotion than on its other days.

    A day's whole sales are first adjusted for weekday and month by factors of its
    region, taken from days without any promotion where there are such, else from all
    days.  The baseline of a promotion's day is the store's mean adjusted day without
    that promotion, times the day's factors.  ``lift`` is the whole sales over the
    baseline, less one.  Stores that ran a promotion every day tell nothing about it.
    """
    shared_root(sales.sparkSession)
    parts = store_days(sales, store, time_by_day).checkpoint()
    day = ["store_id", "region_id", "time_id", "weekday", "month_of_year"]
    totals = parts.groupBy(*day).agg(
        F.sum("sales").alias("total"), (F.max(F.abs("promotion_id")) == NO_PROMOTION).alias("quiet"))
    means = totals.groupBy("store_id").agg(F.avg("total").alias("mean"), F.avg(F.when(F.col("quiet"), F.col("total"))).alias("quiet_mean"))
    relative = totals.join(means, "store_id").where("mean > 0")

    def factor(unit: str) -> DataFrame:
        quiet = F.avg(F.when(F.col("quiet") & (F.col("quiet_mean") > 0), F.col("total") / F.col("quiet_mean")))
        return relative.groupBy("region_id", unit).agg(F.coalesce(quiet, F.avg(F.col("total") / F.col("mean"))).alias(f"{unit}_factor"))

    adjusted = totals.join(factor("weekday"), ["region_id", "weekday"]).join(factor("month_of_year"), ["region_id", "month_of_year"])
    adjusted = adjusted.withColumn("factor", F.col("weekday_factor") * F.col("month_of_year_factor")).where("factor > 0").select(
        "store_id", "time_id", "total", "factor", (F.col("total") / F.col("factor")).alias("level"))
    overall = adjusted.groupBy("store_id").agg(F.sum("level").alias("all_levels"), F.count(F.lit(1)).alias("all_days"))
    promoted = parts.where(F.col("promotion_id") != NO_PROMOTION).select("store_id", "time_id", "promotion_id")
    per_store = promoted.join(promotion.select("promotion_id"), "promotion_id").join(adjusted, ["store_id", "time_id"]).groupBy(
        "promotion_id", "store_id").agg(
        F.sum("level").alias("levels"), F.count(F.lit(1)).alias("days"), F.sum("total").alias("total"), F.sum("factor").alias("factors"))
    baseline = F.col("factors") * (F.col("all_levels") - F.col("levels")) / (F.col("all_days") - F.col("days"))
    lift = per_store.join(overall, "store_id").where("all_days > days").groupBy("promotion_id").agg(
        F.sum("days").alias("store_days"), F.sum("total").alias("promoted_sales"), F.sum(baseline).alias("baseline_sales"))
    ratio = F.when(F.col("baseline_sales") > 0, F.col("promoted_sales") / F.col("baseline_sales"))
    return lift.select(
        F.col("promotion_id").cast("bigint"), "store_days", "promoted_sales", "baseline_sales",
        ratio.alias("lift_ratio"), (ratio - 1).alias("lift"),
    )
