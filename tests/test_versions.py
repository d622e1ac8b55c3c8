"""Promotion version operators on small made-up version logs with NULLs, ties and repeats."""

import datetime as dt
from decimal import Decimal

from promolake.operators import versions

UTC = dt.timezone.utc
T = [dt.datetime(2019, 1, d, tzinfo=UTC) for d in range(1, 6)]
DDL = (
    "promotion_id bigint, promotion_district_id bigint, promotion_name string, media_type string, "
    "cost decimal(12,4), start_date timestamp, end_date timestamp, last_update timestamp"
)


def log(spark, rows):
    return spark.createDataFrame(
        [(p, 1, n, "TV", Decimal(c), None, None, lu, b) for p, n, c, lu, b in rows], DDL + ", batch_id bigint"
    )


def test_latest_version_prefers_stamp_then_batch_then_unstamped(spark):
    v = log(spark, [
        (1, "a", "1", T[0], 0), (1, "b", "2", T[1], 1), (1, "b2", "3", T[1], 4), (1, "b2", "3", T[1], 4),
        (2, "x", "1", None, 0), (2, "y", "2", None, 3),
        (3, "s", "1", T[0], 0), (3, "u", "2", None, 9),
    ])
    got = {r["promotion_id"]: (r["promotion_name"], r["batch_id"]) for r in versions.latest_version(v).collect()}
    assert got == {1: ("b2", 4), 2: ("y", 3), 3: ("s", 0)}


def test_scd2_orders_null_stamps_first_and_collapses_repeats(spark):
    v = log(spark, [(1, "a", "1", None, 0), (1, "b", "2", T[1], 1), (1, "b", "2", T[1], 2), (1, "c", "3", T[1], 5)])
    rows = versions.promotion_scd2_history(v).orderBy("version_no").collect()
    assert [(r["promotion_name"], r["version_no"]) for r in rows] == [("a", 1), ("b", 2), ("c", 3)]
    assert rows[0]["valid_from"] is None and rows[0]["valid_to"].replace(tzinfo=UTC) == T[1]
    assert [r["is_current"] for r in rows] == [False, False, True]


def test_upsert_and_diff(spark):
    target = log(spark, [(1, "a", "1", T[1], 0), (2, "b", "1", T[1], 0), (3, "c", "1", T[1], 0)]).drop("batch_id")
    source = spark.createDataFrame(
        [(1, 1, "a", "TV", Decimal("9"), None, None, T[2]),    # newer: update
         (2, 1, "B", "TV", Decimal("1"), None, None, None),    # NULL stamp: never replaces
         (4, 1, "d", "TV", Decimal("1"), None, None, T[0])],   # new id: insert
        DDL,
    )
    up = {r["promotion_id"]: (r["change"], r["promotion_name"], r["cost"]) for r in versions.promotion_upsert(target, source).collect()}
    assert up == {1: ("update", "a", Decimal("9")), 2: ("keep", "b", Decimal("1")), 3: ("keep", "c", Decimal("1")),
                  4: ("insert", "d", Decimal("1"))}
    diff = {r["promotion_id"]: r["change_type"] for r in versions.promotion_change_diff(target, source).collect()}
    # a name differing only in case counts as a change
    assert diff == {1: "updated", 2: "updated", 3: "deleted", 4: "inserted"}


def test_as_of_join_picks_version_current_at_sale_stamp(spark):
    v = log(spark, [(7, "a", "1", T[1], 0), (7, "b", "2", T[3], 1), (7, "c", "3", T[3], 2), (7, "z", "8", None, 5)])
    sales = spark.createDataFrame(
        [(1, 1, 1, 7, 1, Decimal("1"), Decimal("1"), Decimal("1"), t) for t in (T[0], T[1], T[2], T[3], T[4])]
        + [(1, 1, 1, 0, 1, Decimal("1"), Decimal("1"), Decimal("1"), T[4]),
           (1, 1, 1, 7, 1, Decimal("1"), Decimal("1"), Decimal("1"), None)],
        "product_id bigint, time_id bigint, customer_id bigint, promotion_id bigint, store_id bigint, "
        "store_sales decimal(12,4), store_cost decimal(12,4), unit_sales decimal(12,4), last_update timestamp",
    )
    got = sorted(
        (r["last_update"].replace(tzinfo=UTC), r["version_batch_id"], r["promotion_cost"])
        for r in versions.sales_as_of_promotion(sales, v).collect()
    )
    assert got == [(T[0], None, None), (T[1], 0, Decimal("1")), (T[2], 0, Decimal("1")),
                   (T[3], 2, Decimal("3")), (T[4], 2, Decimal("3"))]
