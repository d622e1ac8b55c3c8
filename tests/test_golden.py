"""A hand-built star schema with NULLs, ties, orphans and odd day names.

The expected answers are worked out by hand: they check the zero and NULL
rules of the monthly split and the two readings of the second report.
"""

import datetime as dt
from decimal import Decimal

import pytest

from promolake.operators import reports
from promolake.operators.enrich import enrich_sales, promoted_star
from promolake.operators.split import monthly_split, published_split

D = Decimal
STAMP = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def tables(spark):
    store = spark.createDataFrame(
        [(14, 1), (15, 1), (20, 2), (30, 3), (40, None)], "store_id bigint, region_id bigint"
    )
    days = [
        (491, 1997, 5, "May", "Monday"), (855, 1998, 5, "May", "Monday"), (859, 1998, 5, "May", "Friday"),
        (860, 1998, 5, "May", "Saturday"), (861, 1998, 5, "May", "Sunday"), (883, 1998, 6, "June", "Monday"),
        (999, 1998, 5, "May", "Mon"), (998, 1998, 5, "May", None),
    ]
    time_by_day = spark.createDataFrame(
        [(t, dt.datetime(y, m, 1, tzinfo=dt.timezone.utc), y, m, mo, d) for t, y, m, mo, d in days],
        "time_id bigint, the_date timestamp, the_year int, month_of_year int, the_month string, the_day string",
    )
    promotion = spark.createDataFrame(
        [(0, D("0")), (2, D("200")), (3, None), (4, D("50")), (1089, D("500"))],
        "promotion_id bigint, cost decimal(12,4)",
    ).selectExpr("*", "'TV' AS media_type", "CAST(NULL AS timestamp) AS start_date", "CAST(NULL AS timestamp) AS end_date")
    sales_rows = [
        (855, 1089, 14, D("60")), (860, 1089, 15, D("40")), (859, 2, 14, D("70")), (883, 2, 14, D("70")),
        (861, 2, 20, D("25")), (491, 3, 20, D("25")), (855, 1089, 20, None), (860, 1089, 20, D("10")),
        (855, 2, 30, None), (855, 0, 14, D("999")), (855, 2, 99, D("5")), (1, 2, 14, D("5")),
        (855, 77, 14, D("5")), (855, None, 14, D("5")), (999, 4, 14, D("8")),
        (998, 4, 14, D("9")), (855, 4, 40, D("3")), (855, 4, 40, D("3")),
    ]
    sales = spark.createDataFrame(
        [(1, t, 1, p, s, v, D("1"), D("1"), STAMP) for t, p, s, v in sales_rows],
        "product_id bigint, time_id bigint, customer_id bigint, promotion_id bigint, store_id bigint, "
        "store_sales decimal(12,4), store_cost decimal(12,4), unit_sales decimal(12,4), last_update timestamp",
    )
    return sales, store, time_by_day, promotion


def _split(tables):
    return monthly_split(promoted_star(*tables))


def test_enrichment_keeps_matched_promoted_rows(tables):
    assert enrich_sales(*tables).count() == 13


def test_monthly_split(tables):
    got = {tuple(r) for r in published_split(_split(tables)).collect()}
    assert got == {
        (1, 1089, 1998, "May", 500.0, 60.0, 40.0),
        (1, 2, 1998, "May", 200.0, 70.0, 0.0),
        (1, 2, 1998, "June", 200.0, 70.0, 0.0),
        (2, 2, 1998, "May", 200.0, 0.0, 25.0),
        (2, 3, 1997, "May", None, 25.0, 0.0),
        (2, 1089, 1998, "May", 500.0, 0.0, 10.0),
        (3, 2, 1998, "May", 200.0, None, None),
        (None, 4, 1998, "May", 50.0, 6.0, 0.0),
    }


def test_promotion_totals(tables):
    got = {tuple(r) for r in reports.promotion_totals_report(_split(tables)).collect()}
    assert got == {
        (1, 1089, 500.0, 60.0, 40.0), (1, 2, 200.0, 140.0, 0.0), (2, 2, 200.0, 0.0, 25.0),
        (2, 3, None, 25.0, 0.0), (2, 1089, 500.0, 0.0, 10.0), (3, 2, 200.0, None, None),
        (None, 4, 50.0, 6.0, 0.0),
    }


def test_report_two_as_coded_keeps_ties_and_drops_null_regions(tables):
    got = sorted(tuple(r) for r in reports.top_promotion_month(_split(tables)).collect())
    assert got == [(1, 1089, 100.0), (2, 2, 25.0), (2, 3, 25.0)]


def test_report_two_as_described(tables):
    got = sorted(tuple(r) for r in reports.top_promotion(_split(tables)).collect())
    assert got == [(1, 2, 200.0, 140.0), (2, 2, 200.0, 25.0), (2, 3, None, 25.0)]


def test_region_peaks(tables):
    got = {tuple(r) for r in reports.region_peak_sales(_split(tables)).collect()}
    assert got == {(1, 100.0), (2, 25.0), (3, None), (None, 6.0)}


def test_top_k_ranks_ties_together(tables):
    got = sorted(tuple(r) for r in reports.top_k_promotions_per_region(_split(tables), k=2).collect())
    assert got == [(1, 2, 140.0, 1), (1, 1089, 100.0, 2), (2, 2, 25.0, 1), (2, 3, 25.0, 1)]


def test_rollup_levels(tables):
    rows = reports.region_month_rollup(_split(tables)).collect()
    grand = [r for r in rows if r["level"] == 3]
    assert len(grand) == 1 and grand[0]["weekday_sales"] == 231.0 and grand[0]["weekend_sales"] == 75.0
    null_region = [r for r in rows if r["region_id"] is None and r["level"] == 2]
    assert len(null_region) == 1 and null_region[0]["weekday_sales"] == 6.0


def test_float_money_on_request(tables):
    from promolake.operators.enrich import enriched_rows

    out = enriched_rows(promoted_star(*tables), money_type="float")
    assert dict(out.dtypes)["store_sales"] == "float" and dict(out.dtypes)["cost"] == "float"
    assert out.count() == 13
