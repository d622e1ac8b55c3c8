"""Properties: any cutoff folds to the same split, partitioning changes nothing, measures add up."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from promolake.operators.enrich import promoted_star
from promolake.operators.split import monthly_split, published_split
from promolake.plans import reporting
from promolake.schemas import DAY_NAMES
from promolake.sources.tables import read_star

UTC = dt.timezone.utc


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "cutoff",
    [dt.datetime(2019, 3, 4, 2, 13, 6, tzinfo=UTC), dt.datetime(2019, 3, 4, 2, 13, 7, tzinfo=UTC),
     dt.datetime(2019, 7, 15, tzinfo=UTC), dt.datetime(2030, 1, 1, tzinfo=UTC)],
)
def test_any_cutoff_folds_to_the_same_split(spark, sf001, cutoff):
    folded = reporting.incremental_monthly_split(spark, sf001, cutoff)
    t = read_star(spark, sf001)
    stamped = t["sales_fact_all"].where(F.col("last_update").isNotNull())
    whole = published_split(monthly_split(promoted_star(stamped, t["store"], t["time_by_day"], t["promotion"])))
    assert bag(folded) == bag(whole)


def test_partitioning_does_not_change_the_split(spark, sf001):
    t = read_star(spark, sf001)
    one = published_split(monthly_split(promoted_star(t["sales_fact_all"].coalesce(1), t["store"], t["time_by_day"], t["promotion"])))
    many = published_split(monthly_split(promoted_star(t["sales_fact_all"].repartition(17), t["store"], t["time_by_day"], t["promotion"])))
    assert bag(one) == bag(many)


def test_split_measures_add_up_to_enriched_sales_on_valid_days(spark, sf001):
    star = reporting.star(spark, sf001)
    expected = star.where(F.col("the_day").isin(*DAY_NAMES)).agg(F.sum("store_sales")).first()[0]
    split = reporting.split(spark, sf001)
    got = split.agg(F.sum(F.coalesce("weekday_sales", F.lit(0)) + F.coalesce("weekend_sales", F.lit(0)))).first()[0]
    assert got == expected


def test_reports_from_the_serving_table_equal_reports_from_sources(spark, sf001):
    from promolake.operators import reports
    from promolake.operators.split import split_from_published

    published = reporting.monthly_sales_split(spark, sf001)  # the serving table read back
    from_serving = split_from_published(published)
    assert bag(reports.top_promotion(from_serving)) == bag(reporting.top_promotion(spark, sf001))
    assert bag(reports.top_promotion_month(from_serving)) == bag(reporting.top_promotion_month(spark, sf001))
    assert bag(reports.promotion_totals_report(from_serving)) == bag(reporting.promotion_totals(spark, sf001))


def test_stored_split_takes_a_lower_cost(spark, sf001, scratch):
    from promolake.operators.enrich import located_sales
    from promolake.operators.split import attach_cost, finish_split, published_split, split_sums
    from promolake.sources.outputs import fold_sums

    t = read_star(spark, sf001)
    rows = located_sales(t["sales_fact_all"], t["store"], t["time_by_day"])
    fold_sums(split_sums(rows), scratch, 0)
    cheaper = t["promotion"].withColumn("cost", F.lit(1).cast("decimal(12,4)"))
    sums = fold_sums(split_sums(rows.limit(0)), scratch, 1)
    assert {r[0] for r in published_split(finish_split(attach_cost(sums, cheaper))).select("cost").distinct().collect()} == {1.0}


def test_reports_accept_the_serving_table(spark, sf001, scratch):
    reporting.publish_split(spark, reporting.split(spark, sf001), scratch, f"{scratch}/serving")
    for report in (reporting.promotion_totals, reporting.top_promotion, reporting.region_month_rollup, reporting.weekend_share):
        # there are no sales to read in the given source folder
        assert bag(report(spark, "nowhere", serving=f"{scratch}/serving")) == bag(report(spark, sf001))
