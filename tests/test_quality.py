"""Data-quality operators on small made-up tables with NULLs, orphans and repeats."""

import datetime as dt
from decimal import Decimal

from promolake.operators import quality

UTC = dt.timezone.utc
T0 = dt.datetime(2019, 3, 4, tzinfo=UTC)
SALES_DDL = (
    "product_id bigint, time_id bigint, customer_id bigint, promotion_id bigint, store_id bigint, "
    "store_sales decimal(12,4), store_cost decimal(12,4), unit_sales decimal(12,4), last_update timestamp"
)


def dims(spark):
    store = spark.createDataFrame([(14, 1), (15, None)], "store_id bigint, region_id bigint")
    days = spark.createDataFrame([(855,)], "time_id bigint")
    promo = spark.createDataFrame([(0,), (2,)], "promotion_id bigint")
    return store, days, promo


def sales(spark):
    d = Decimal
    return spark.createDataFrame([
        (1, 855, 1, 2, 14, d("5"), d("1"), d("0"), T0),          # clean (zero units is not a reason)
        (1, 855, 1, 0, 15, d("-5"), d("1"), d("1"), T0),         # clean (promotion 0 known, negative sale)
        (1, None, 1, None, None, None, d("1"), d("1"), None),     # every null code
        (1, 999, 1, 77, 99, d("5"), d("1"), d("1"), T0),          # every unknown code
        (1, 999, 1, 77, 99, d("5"), d("1"), d("1"), T0),          # its repeat
    ], SALES_DDL)


def test_reject_reasons_are_sorted_codes(spark):
    got = [r["reject_reasons"] for r in quality.validate_sales(sales(spark), *dims(spark)).collect()]
    assert got.count([]) == 2
    assert ["null_last_update", "null_promotion_id", "null_store_id", "null_store_sales", "null_time_id"] in got
    assert got.count(["unknown_promotion_id", "unknown_store_id", "unknown_time_id"]) == 2


def test_orphans_count_rows_and_distinct_keys(spark):
    got = {r["dimension"]: (r["orphan_rows"], r["orphan_keys"]) for r in quality.orphan_key_report(sales(spark), *dims(spark)).collect()}
    assert got == {"store": (2, 1), "time_by_day": (2, 1), "promotion": (2, 1)}
    clean = sales(spark).where("time_id = 855")
    zero = {r["dimension"]: (r["orphan_rows"], r["orphan_keys"]) for r in quality.orphan_key_report(clean, *dims(spark)).collect()}
    assert zero == {"store": (0, 0), "time_by_day": (0, 0), "promotion": (0, 0)}


def test_duplicates_treat_null_as_equal(spark):
    doubled = sales(spark).unionByName(sales(spark).where("time_id IS NULL"))
    got = sorted(r["copies"] for r in quality.duplicate_rows(doubled).collect())
    assert got == [2, 2]


def test_promotion_audit_codes(spark):
    rows = [
        (0, None, None, None, None, None),
        (1, dt.datetime(2019, 1, 5, tzinfo=UTC), dt.datetime(2019, 1, 1, tzinfo=UTC), Decimal("1"), T0, "TV"),
        (2, None, None, None, None, "   "),
        (3, dt.datetime(2019, 1, 1, tzinfo=UTC), dt.datetime(2019, 1, 5, tzinfo=UTC), Decimal("1"), T0, "Radio"),
    ]
    promo = spark.createDataFrame(
        rows, "promotion_id bigint, start_date timestamp, end_date timestamp, cost decimal(12,4), last_update timestamp, media_type string"
    )
    got = {r["promotion_id"]: r["problems"] for r in quality.promotion_window_audit(promo).collect()}
    assert got == {
        1: ["end_before_start"],
        2: ["null_cost", "null_end", "null_last_update", "null_media_type", "null_start"],
    }
