"""Analyses of promoted sales beyond the two reports.

Most take the promoted star (see :func:`promolake.operators.enrich.promoted_star`)
and aggregate it once; Spark combines partial aggregates before each shuffle,
so hot stores and promotions do not concentrate raw rows in one task.
Windows only ever run over already aggregated, dimension-bounded data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolake.functions.columns import is_known_day
from promolake.schemas import DAY_NAMES, NO_PROMOTION, SALES_COLUMNS
from promolake.session import shared_root

DEC = "decimal(22,4)"


def month_over_month_change(star: DataFrame) -> DataFrame:
    """Each region's promoted sales per calendar month beside the month before.

    ``prev_total_sales`` is the same region's total for the immediately
    preceding calendar month (December before January), NULL when that month
    has no row.
    """
    monthly = star.groupBy("region_id", "the_year", "month_of_year").agg(
        F.sum("store_sales").alias("total_sales")
    )
    idx = F.col("the_year") * 12 + F.col("month_of_year")
    w = Window.partitionBy("region_id").orderBy(idx)
    prev_idx = F.lag(idx).over(w)
    prev = F.when(prev_idx == idx - 1, F.lag("total_sales").over(w))
    out = monthly.select(
        F.col("region_id").cast("bigint").alias("region_id"),
        F.col("the_year").cast("int").alias("the_year"),
        F.col("month_of_year").cast("int").alias("month_of_year"),
        F.col("total_sales").cast(DEC).alias("total_sales"),
        prev.cast(DEC).alias("prev_total_sales"),
    )
    return out.withColumn("change", (F.col("total_sales") - F.col("prev_total_sales")).cast("decimal(23,4)"))


def promotion_window_sales(star: DataFrame) -> DataFrame:
    """Per promotion, rows and sales on days inside and outside its advertised window."""
    inside = F.coalesce(
        (F.col("start_date") <= F.col("the_date")) & (F.col("the_date") <= F.col("end_date")),
        F.lit(False),
    )
    return star.groupBy("promotion_id").agg(
        F.count(F.when(inside, F.lit(1))).alias("in_window_rows"),
        F.count(F.when(~inside, F.lit(1))).alias("out_window_rows"),
        F.sum(F.when(inside, F.col("store_sales"))).cast(DEC).alias("in_window_sales"),
        F.sum(F.when(~inside, F.col("store_sales"))).cast(DEC).alias("out_window_sales"),
    )


def customer_promotion_reach(star: DataFrame) -> DataFrame:
    """Exact distinct customers and sale rows per region and promotion.

    Spark plans the distinct count in two aggregation steps keyed first by
    (group, customer), so a promotion with many customers is spread over tasks.
    """
    return star.groupBy("region_id", "promotion_id").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("sale_rows"),
    ).select(
        F.col("region_id").cast("bigint"), F.col("promotion_id").cast("bigint"), "customers", "sale_rows"
    )


def approx_customer_reach(star: DataFrame, relative_sd: float = 0.04) -> DataFrame:
    """Estimated distinct customers per region and promotion (HyperLogLog++).

    Each group keeps a fixed-size sketch that merges map-side, so the cost does
    not grow with the number of customers.  A relative standard deviation of
    0.04 means 1,024 registers (under 1 KB) per group and about 3.3% standard
    error, so nearly all groups land within 10%; small counts are estimated
    almost exactly by linear counting.
    """
    return star.groupBy("region_id", "promotion_id").agg(
        F.approx_count_distinct("customer_id", relative_sd).alias("est_customers"),
        F.count(F.lit(1)).alias("sale_rows"),
    ).select(
        F.col("region_id").cast("bigint"), F.col("promotion_id").cast("bigint"),
        F.col("est_customers").cast("bigint"), "sale_rows",
    )


def approx_sales_quantiles(star: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of promoted sale amounts per region.

    ``percentile_approx`` keeps a mergeable summary per region; the rank error
    is at most n / accuracy.
    """
    q = F.percentile_approx("store_sales", [0.5, 0.9, 0.99], accuracy)
    return (
        star.where(F.col("store_sales").isNotNull())
        .groupBy("region_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            F.col("region_id").cast("int").alias("region_id"),
            "n",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def frequent_products(sales: DataFrame, phi: float = 0.01) -> DataFrame:
    """Products in at least ``phi`` of all sale rows, with their row counts.

    One pass over the sales: per-product counts combine map-side and are
    checkpointed; the total row count is then the sum of those counts, and the
    threshold filters the checkpointed counts.  Counts are exact, well within
    the allowed error.
    """
    shared_root(sales.sparkSession)
    counts = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_rows")).checkpoint()
    total = counts.agg(F.sum("est_rows")).first()[0] or 0
    return counts.where(F.col("est_rows") >= F.lit(phi * total)).select(
        "product_id", F.col("est_rows").cast("bigint")
    )


def stratified_sales_sample(sales: DataFrame, store: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of sale rows, the same fraction in every region.

    Each row with a known store and region is kept independently with
    probability ``fraction``.  The draw is a hash of the seed and of the row's place
    in its file, so neither splits, joins nor retries change it; ``sales`` must be
    read from files.
    """
    stores = store.where(F.col("region_id").isNotNull()).select("store_id", "region_id")
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1_000_000))
    drawn = sales.select(*SALES_COLUMNS, draw.alias("draw")).where(F.col("draw") < F.lit(fraction * 1_000_000))
    return drawn.join(stores, "store_id").select(*SALES_COLUMNS, "region_id")


def promotion_share_of_sales(sales: DataFrame, store: DataFrame, time_by_day: DataFrame) -> DataFrame:
    """Share of each region's monthly sales made under a promotion (promotion not looked up)."""
    rows = sales.select("store_id", "time_id", "promotion_id", "store_sales").join(store.select("store_id", "region_id"), "store_id")
    rows = rows.join(time_by_day.select("time_id", "the_year", "month_of_year"), "time_id")
    pid = F.col("promotion_id")
    promoted = pid.isNotNull() & (pid != NO_PROMOTION)
    zero = F.lit(0).cast(DEC)
    agg = rows.groupBy("region_id", "the_year", "month_of_year").agg(
        F.coalesce(F.sum("store_sales"), zero).cast(DEC).alias("total_sales"),
        F.coalesce(F.sum(F.when(promoted, F.col("store_sales"))), zero).cast(DEC).alias("promoted_sales"),
    )
    share = F.when(F.col("total_sales") != 0, F.col("promoted_sales").cast("double") / F.col("total_sales").cast("double"))
    return agg.select(
        F.col("region_id").cast("bigint"), F.col("the_year").cast("int"), F.col("month_of_year").cast("int"),
        "total_sales", "promoted_sales", share.alias("promoted_share"),
    )


def daily_promotion_sales(star: DataFrame) -> DataFrame:
    """Promoted sales per region, promotion and calendar day."""
    return star.groupBy("region_id", "promotion_id", "the_date").agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.sum("store_sales").cast(DEC).alias("total_sales"),
        F.sum("unit_sales").cast(DEC).alias("total_units"),
    ).select(F.col("region_id").cast("bigint"), F.col("promotion_id").cast("bigint"), "the_date",
             "sale_rows", "total_sales", "total_units")


def sales_by_day_name(star: DataFrame) -> DataFrame:
    """Promoted sales pivoted by day name: one column per weekday for each region and month.

    The pivot values are listed, so Spark plans one conditional aggregate
    without a pass to discover them.
    """
    pivoted = (
        star.where(is_known_day("the_day"))
        .groupBy("region_id", "the_year", "the_month")
        .pivot("the_day", list(DAY_NAMES))
        .agg(F.sum("store_sales"))
    )
    return pivoted.select(
        F.col("region_id").cast("int").alias("region_id"),
        F.col("the_year").cast("int").alias("the_year"),
        "the_month",
        *[F.col(d).cast("double").alias(f"{d.lower()}_sales") for d in DAY_NAMES],
    )


def running_promotion_sales(star: DataFrame) -> DataFrame:
    """Month-by-month and cumulative promoted sales of each promotion in each region."""
    monthly = star.groupBy("region_id", "promotion_id", "the_year", "month_of_year").agg(
        F.sum("store_sales").alias("month_sales")
    )
    w = (
        Window.partitionBy("region_id", "promotion_id")
        .orderBy("the_year", "month_of_year")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.select(
        F.col("region_id").cast("bigint"), F.col("promotion_id").cast("bigint"),
        F.col("the_year").cast("int"), F.col("month_of_year").cast("int"),
        F.col("month_sales").cast(DEC).alias("month_sales"),
        F.sum("month_sales").over(w).cast(DEC).alias("running_sales"),
    )


def channels(media_type) -> F.Column:
    """Distinct normalised channels of a free-text media type.

    Split at commas, trim, collapse inner white space to one space, lower-case
    (Unicode-aware); empty parts are dropped.
    """
    parts = F.split(F.coalesce(media_type, F.lit("")), ",")
    cleaned = F.transform(
        parts,
        lambda p: F.lower(F.regexp_replace(F.regexp_replace(p, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")),
    )
    return F.array_distinct(F.filter(cleaned, lambda p: p != ""))


def media_type_sales(star: DataFrame, promotion: DataFrame) -> DataFrame:
    """Promoted sales per advertising channel; a promotion without one counts under NULL.

    Sales are first reduced to one row per promotion, then meet a small
    promotion-to-channel bridge, so the channel split never multiplies raw rows.
    """
    per_promo = star.groupBy("promotion_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("store_sales").alias("sales")
    )
    bridge = promotion.select(
        "promotion_id", F.explode_outer(
            F.when(F.size(channels(F.col("media_type"))) > 0, channels(F.col("media_type")))
        ).alias("channel")
    )
    joined = per_promo.join(bridge, "promotion_id")
    return joined.groupBy("channel").agg(
        F.count_distinct("promotion_id").alias("promotions"),
        F.sum("rows").cast("bigint").alias("sale_rows"),
        F.sum("sales").cast("double").alias("total_sales"),
    )


def channel_sales_to_cost(star: DataFrame, promotion: DataFrame) -> DataFrame:
    """Per advertising channel: promoted sales, the cost of its promotions and sales per unit of cost.

    A promotion counts once in each of its channels, for its sales and for its
    cost; promotions without sales add nothing.  Sales are reduced to one row
    per promotion before they meet the small promotion-to-channel bridge.
    """
    per_promo = star.groupBy("promotion_id").agg(F.sum("store_sales").alias("sales"))
    bridge = promotion.select(
        "promotion_id", "cost",
        F.explode_outer(F.when(F.size(channels(F.col("media_type"))) > 0, channels(F.col("media_type")))).alias("channel"),
    )
    joined = per_promo.join(bridge, "promotion_id")
    per_channel = joined.groupBy("channel").agg(
        F.count(F.lit(1)).alias("promotions"),
        F.sum("sales").alias("total_sales"),
        F.sum("cost").alias("total_cost"),
    )
    ratio = F.when(
        F.col("total_cost").isNotNull() & (F.col("total_cost") != 0),
        F.col("total_sales").cast("double") / F.col("total_cost").cast("double"),
    )
    return per_channel.select(
        "channel", "promotions",
        F.col("total_sales").cast("double").alias("total_sales"),
        F.col("total_cost").cast("double").alias("total_cost"),
        ratio.alias("sales_per_cost"),
    )


def sales_anomaly_flags(star: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Store-days whose promoted sales lie far from the store's typical day.

    score = |day_sales - median| / (1.4826 * MAD).  Medians are exact; the
    per-store sets are bounded by the calendar.
    """
    daily = star.groupBy("store_id", "the_date").agg(
        F.coalesce(F.sum("store_sales"), F.lit(0).cast(DEC)).cast("double").alias("day_sales")
    )
    med = daily.groupBy("store_id").agg(F.median("day_sales").alias("median_sales"))
    with_med = daily.join(med, "store_id")
    dev = F.abs(F.col("day_sales") - F.col("median_sales"))
    mad = with_med.groupBy("store_id").agg(F.median(dev).alias("mad"))
    scored = with_med.join(mad, "store_id").where(F.col("mad") > 0).withColumn(
        "score", dev / (F.lit(1.4826) * F.col("mad"))
    )
    return scored.where(F.col("score") > threshold).select(
        F.col("store_id").cast("bigint"), "the_date", "day_sales", "median_sales", "score"
    )


def promotion_overlap_groups(promotion: DataFrame) -> DataFrame:
    """Groups of same-district promotions whose closed windows overlap, directly or by chain.

    Connected components of overlapping intervals are runs of a sweep: sorted
    by start within a district, a promotion opens a new group when it starts
    after every earlier window has ended.  A running maximum and a running sum
    find them without comparing pairs.
    """
    valid = promotion.where(
        (F.col("promotion_id") != 0)
        & F.col("promotion_district_id").isNotNull()
        & F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("end_date") >= F.col("start_date"))
    ).select("promotion_id", "promotion_district_id", "start_date", "end_date")
    order = Window.partitionBy("promotion_district_id").orderBy("start_date", "end_date", "promotion_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max("end_date").over(before)
    starts = valid.withColumn("_new", F.when(reach.isNull() | (F.col("start_date") > reach), 1).otherwise(0))
    grouped = starts.withColumn(
        "_grp", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    g = Window.partitionBy("promotion_district_id", "_grp")
    return grouped.select(
        "promotion_id",
        "promotion_district_id",
        F.min("promotion_id").over(g).alias("group_id"),
        F.count(F.lit(1)).over(g).cast("bigint").alias("group_size"),
    )


def promotion_acquisition(sales: DataFrame, time_by_day: DataFrame, promotion: DataFrame) -> DataFrame:
    """First-time customers each promotion won, how many came back, what they bought later and what each cost.

    Sales are summed per customer and day, then per customer, so a customer with very
    many rows is combined before each shuffle.
    """
    dated = sales.join(time_by_day.select("time_id", "the_date"), "time_id")
    days = dated.groupBy("customer_id", "the_date").agg(
        F.collect_set("promotion_id").alias("promotions"), F.coalesce(F.sum("store_sales"), F.lit(0)).alias("sales"))
    customers = days.groupBy("customer_id").agg(
        F.min_by("promotions", "the_date").alias("promotions"),
        (F.count("*") > 1).cast("long").alias("returned"),
        (F.sum("sales") - F.min_by("sales", "the_date")).alias("later_sales"))
    won = customers.select(F.explode("promotions").alias("promotion_id"), "returned", "later_sales").where(F.col("promotion_id") != NO_PROMOTION)
    totals = won.groupBy("promotion_id").agg(
        F.count("*").alias("new_customers"), F.sum("returned").alias("returning_customers"),
        F.sum("later_sales").cast("decimal(22,4)").alias("later_sales"))
    return totals.join(promotion.select("promotion_id", "cost"), "promotion_id").select(
        "promotion_id", "new_customers", "returning_customers", "later_sales",
        (F.col("cost").cast("double") / F.col("new_customers")).alias("cost_per_customer"))


def basket_items(sales: DataFrame) -> DataFrame:
    """The distinct products of each basket: what one customer bought on one day."""
    return sales.where("time_id is not null").select("customer_id", "time_id", "product_id").distinct()


def basket_pairs(items: DataFrame, least_baskets: int = 2) -> DataFrame:
    """Products found together in at least ``least_baskets`` baskets, with the lift over chance.

    ``items`` (see :func:`basket_items`) is read several times, so pass a stored table.
    A pair can't be in more baskets than either product, so rarer products are left
    out before products meet their basket's others.
    """
    baskets = items.select("customer_id", "time_id").distinct().count()
    counts = items.groupBy("product_id").agg(F.count("*").alias("baskets")).where(F.col("baskets") >= least_baskets)
    common = items.join(counts, "product_id")
    a, b = (common.select("customer_id", "time_id", F.col("product_id").alias(f"product_{x}"), F.col("baskets").alias(f"{x}_baskets")) for x in "ab")
    together = a.join(b, ["customer_id", "time_id"]).where("product_a < product_b")
    pairs = together.groupBy("product_a", "product_b").agg(
        F.count("*").alias("pair_baskets"), F.first("a_baskets").alias("a_baskets"), F.first("b_baskets").alias("b_baskets"))
    lift = F.col("pair_baskets") * F.lit(float(baskets)) / (F.col("a_baskets").cast("double") * F.col("b_baskets"))
    return pairs.where(F.col("pair_baskets") >= least_baskets).withColumn("lift", lift)
