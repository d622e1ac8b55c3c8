"""Each job against its reference SQL in DuckDB, on regular and on odd tables."""

import pytest

from promolake.plans import analysis, corrections, customers, loading, maintenance, quality, reporting, streams, versioning
from tests.oracle import assert_same

CASES = [
    (reporting.enrich_sales, reporting.ENRICH_SALES_SQL),
    (reporting.monthly_sales_split, reporting.MONTHLY_SALES_SPLIT_SQL),
    (reporting.publish_sales_agg, reporting.MONTHLY_SALES_SPLIT_SQL),
    (reporting.csv_export, reporting.MONTHLY_SALES_SPLIT_SQL),
    (reporting.csv_bulk_load, reporting.MONTHLY_SALES_SPLIT_SQL),
    (reporting.weekday_sales, reporting.WEEKDAY_SALES_SQL),
    (reporting.weekend_sales, reporting.WEEKEND_SALES_SQL),
    (reporting.merge_partials, reporting.MONTHLY_SALES_SPLIT_SQL),
    (reporting.promotion_totals, reporting.PROMOTION_TOTALS_SQL),
    (reporting.top_promotion_month, reporting.TOP_PROMOTION_MONTH_SQL),
    (reporting.top_promotion, reporting.TOP_PROMOTION_SQL),
    (reporting.top_k_promotions_per_region, reporting.TOP_K_PROMOTIONS_PER_REGION_SQL),
    (reporting.region_peak_sales, reporting.REGION_PEAK_SALES_SQL),
    (reporting.promotion_peak_sales, reporting.PROMOTION_PEAK_SALES_SQL),
    (reporting.region_peak_rows, reporting.REGION_PEAK_ROWS_SQL),
    (reporting.weekend_share, reporting.WEEKEND_SHARE_SQL),
    (reporting.promotion_sales_to_cost, reporting.PROMOTION_SALES_TO_COST_SQL),
    (reporting.region_month_rollup, reporting.REGION_MONTH_ROLLUP_SQL),
    (loading.initial_load, loading.INITIAL_LOAD_SQL),
    (analysis.month_over_month_change, analysis.MONTH_OVER_MONTH_CHANGE_SQL),
    (analysis.promotion_window_sales, analysis.PROMOTION_WINDOW_SALES_SQL),
    (analysis.customer_promotion_reach, analysis.CUSTOMER_PROMOTION_REACH_SQL),
    (analysis.promotion_share_of_sales, analysis.PROMOTION_SHARE_OF_SALES_SQL),
    (analysis.late_dimension_sales, analysis.LATE_DIMENSION_SALES_SQL),
    (analysis.daily_promotion_sales, analysis.DAILY_PROMOTION_SALES_SQL),
    (analysis.sales_by_day_name, analysis.SALES_BY_DAY_NAME_SQL),
    (analysis.running_promotion_sales, analysis.RUNNING_PROMOTION_SALES_SQL),
    (analysis.media_type_sales, analysis.MEDIA_TYPE_SALES_SQL),
    (analysis.channel_sales_to_cost, analysis.CHANNEL_SALES_TO_COST_SQL),
    (analysis.sales_anomaly_flags, analysis.SALES_ANOMALY_FLAGS_SQL),
    (analysis.promotion_overlap_groups, analysis.PROMOTION_OVERLAP_GROUPS_SQL),
    (quality.validate_sales_fact, quality.VALIDATE_SALES_FACT_SQL),
    (quality.orphan_key_report, quality.ORPHAN_KEY_REPORT_SQL),
    (quality.duplicate_sales_report, quality.DUPLICATE_SALES_REPORT_SQL),
    (quality.calendar_audit, quality.CALENDAR_AUDIT_SQL),
    (quality.promotion_window_audit, quality.PROMOTION_WINDOW_AUDIT_SQL),
    (versioning.latest_version, versioning.LATEST_VERSION_SQL),
    (versioning.promotion_scd2_history, versioning.PROMOTION_SCD2_HISTORY_SQL),
    (versioning.promotion_upsert, versioning.PROMOTION_UPSERT_SQL),
    (versioning.promotion_change_diff, versioning.PROMOTION_CHANGE_DIFF_SQL),
    (versioning.sales_as_of_promotion, versioning.SALES_AS_OF_PROMOTION_SQL),
    (reporting.published_reports, reporting.PUBLISHED_REPORTS_SQL),
    (corrections.corrected_monthly_split, corrections.CORRECTED_MONTHLY_SPLIT_SQL),
    (corrections.restated_months, corrections.RESTATED_MONTHS_SQL),
    (quality.sales_reconciliation, quality.SALES_RECONCILIATION_SQL),
    (analysis.promotion_acquisition, analysis.PROMOTION_ACQUISITION_SQL),
    (analysis.basket_pairs, analysis.BASKET_PAIRS_SQL),
    (customers.shopping_spells, customers.SHOPPING_SPELLS_SQL),
    (customers.product_recommendations, customers.PRODUCT_RECOMMENDATIONS_SQL),
    (maintenance.clustered_sales, maintenance.CLUSTERED_SALES_SQL),
    (streams.stream_monthly_sales_split, reporting.MONTHLY_SALES_SPLIT_SQL),
    (streams.stream_top_promotion, reporting.TOP_PROMOTION_SQL),
    (streams.stream_corrected_split, corrections.CORRECTED_MONTHLY_SPLIT_SQL),
    (streams.stream_enrich_sales, reporting.ENRICH_SALES_SQL),
    (streams.stream_validate_sales, quality.VALIDATE_SALES_FACT_SQL),
    (streams.stream_hourly_change_counts, streams.HOURLY_CHANGE_COUNTS_SQL),
    (streams.stream_promotion_latest, versioning.LATEST_VERSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, scale, job, sql):
    source = f"{data_root}/{scale}"
    rows = assert_same(job(spark, source), source, sql)
    assert rows > 0
