"""Analyses on small made-up rows: month gaps, window bounds and shares."""

import datetime as dt
from decimal import Decimal

from promolake.operators import analytics

UTC = dt.timezone.utc


def star_rows(spark, rows):
    return spark.createDataFrame(
        [(r, p, y, m, Decimal(s) if s is not None else None, dt.datetime(y, m, 1, tzinfo=UTC), st, en, c)
         for r, p, y, m, s, st, en, c in rows],
        "region_id bigint, promotion_id bigint, the_year int, month_of_year int, store_sales decimal(12,4), "
        "the_date timestamp, start_date timestamp, end_date timestamp, customer_id bigint",
    )


def test_month_over_month_crosses_years_and_gaps(spark):
    s = star_rows(spark, [
        (1, 5, 1997, 12, "10", None, None, 1), (1, 5, 1998, 1, "15", None, None, 1),
        (1, 5, 1998, 3, "7", None, None, 1), (None, 5, 1998, 1, "4", None, None, 1),
        (None, 5, 1998, 2, None, None, None, 1),
    ])
    got = {(r["region_id"], r["the_year"], r["month_of_year"]): (r["total_sales"], r["prev_total_sales"], r["change"])
           for r in analytics.month_over_month_change(s).collect()}
    assert got[(1, 1998, 1)] == (Decimal("15"), Decimal("10"), Decimal("5"))
    assert got[(1, 1998, 3)] == (Decimal("7"), None, None)      # February has no row
    assert got[(1, 1997, 12)] == (Decimal("10"), None, None)
    assert got[(None, 1998, 2)] == (None, Decimal("4"), None)   # a NULL region is its own series


def test_window_sales_bounds(spark):
    d = lambda m: dt.datetime(1998, m, 1, tzinfo=UTC)
    s = star_rows(spark, [
        (1, 5, 1998, 2, "1", d(1), d(3), 1), (1, 5, 1998, 3, "2", d(1), d(3), 1),   # inside, end inclusive
        (1, 5, 1998, 4, "4", d(1), d(3), 1),                                       # outside
        (1, 6, 1998, 2, "8", None, d(3), 1), (1, 7, 1998, 2, None, d(3), d(1), 1),  # NULL bound, reversed
    ])
    got = {r["promotion_id"]: tuple(r)[1:] for r in analytics.promotion_window_sales(s).collect()}
    assert got[5] == (2, 1, Decimal("3"), Decimal("4"))
    assert got[6] == (0, 1, None, Decimal("8"))
    assert got[7] == (0, 1, None, None)
