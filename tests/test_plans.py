"""Physical plans: dimensions broadcast, filters pushed into scans, one shuffle for the split."""

from promolake.plans.reporting import split, star
from promolake.sources.jdbc import range_predicates
from promolake.sources.tables import read_table
from pyspark.sql import functions as F


def plan(df) -> str:
    """The physical plan, as ``explain`` prints it."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="simple")
    return out.getvalue()


def test_star_join_broadcasts_dimensions_and_pushes_promotion_filter(spark, sf001):
    p = plan(star(spark, sf001).select("store_sales", "region_id"))
    assert p.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in p
    assert "PushedFilters: [IsNotNull(promotion_id), Not(EqualTo(promotion_id,0))" in p


def test_split_reads_only_needed_columns_and_shuffles_once_per_input(spark, sf001):
    p = plan(split(spark, sf001))
    sales_scan = [line for line in p.splitlines() if "sales_fact_all" in line and "ReadSchema" in line][0]
    assert "customer_id" not in sales_scan and "product_id" not in sales_scan
    assert p.count("Exchange hashpartitioning") == 1


def test_range_predicates_cover_every_row_once(spark, sf001):
    sales = read_table(spark, sf001, "sales_fact_all")
    lo, hi = sales.agg(F.min("time_id"), F.max("time_id")).first()
    preds = range_predicates("time_id", lo + 100, hi - 100, 7)
    hits = sum(F.coalesce(F.expr(p), F.lit(False)).cast("int") for p in preds)
    assert sales.where(hits != 1).count() == 0
    assert len(preds) == 7


def test_change_predicates_take_each_changed_row_once(spark, sf001):
    from promolake.sources.jdbc import change_predicates

    sales = read_table(spark, sf001, "sales_fact_all")
    low = 1_551_665_587_000_000   # 2019-03-04 02:13:07 UTC
    high = 1_565_827_200_000_000  # 2019-08-15 00:00:00 UTC
    preds = change_predicates("time_id", 1000, 1500, 5, "last_update", low, high)
    hits = sum(F.coalesce(F.expr(p), F.lit(False)).cast("int") for p in preds)
    window = (F.unix_micros("last_update") > low) & (F.unix_micros("last_update") <= high)
    expected = F.coalesce(window, F.lit(False)).cast("int")
    assert sales.where(hits != expected).count() == 0
    assert sales.where(hits == 1).count() > 0


def test_change_filter_is_pushed_into_the_scan(spark, sf001):
    from promolake.operators.changes import changed_between

    sales = read_table(spark, sf001, "sales_fact_all")
    p = plan(changed_between(sales, 1_551_665_587_000_000, None))
    scan = [line for line in p.splitlines() if "PushedFilters" in line][0]
    assert "GreaterThan(last_update" in scan and "IsNotNull(last_update)" in scan


def test_latest_version_aggregates_partially_before_its_shuffle(spark, sf001):
    from promolake.operators.versions import latest_version

    p = plan(latest_version(read_table(spark, sf001, "promotion_versions")))
    assert "Window" not in p
    assert p.count("partial_max_by") == 1


def _executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return plan(df)


def test_validation_and_orphans_broadcast_their_lookups(spark, sf001):
    from promolake.plans import quality

    for df in (quality.orphan_key_report(spark, sf001), quality.duplicate_sales_report(spark, sf001)):
        assert "SortMergeJoin" not in _executed(df)
    from promolake.operators.quality import validate_sales

    t = {n: read_table(spark, sf001, n) for n in ("sales_fact_all", "store", "time_by_day", "promotion")}
    p = plan(validate_sales(t["sales_fact_all"], t["store"], t["time_by_day"], t["promotion"]))
    assert p.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in p


def test_as_of_join_matches_within_broadcast_intervals(spark, sf001):
    from promolake.plans import versioning

    p = plan(versioning.sales_as_of_promotion(spark, sf001))
    assert "BroadcastHashJoin" in p and "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p


def test_duplicates_and_reach_aggregate_partially_before_shuffling(spark, sf001):
    from promolake.plans import analysis, quality

    dup = plan(quality.duplicate_sales_report(spark, sf001))
    assert "partial_count" in dup
    reach = plan(analysis.customer_promotion_reach(spark, sf001))
    # distinct customers: partial aggregation keyed by (group, customer) before any exchange
    assert reach.count("HashAggregate") >= 4
