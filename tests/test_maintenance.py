"""Table maintenance operators on small tables built here, NULLs and repeats included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from promolake.operators import maintenance

UTC = dt.timezone.utc
NOW = dt.datetime(2020, 1, 2, 3, 4, 5, 123456, tzinfo=UTC)
PROMO_DDL = (
    "promotion_id bigint, promotion_district_id bigint, promotion_name string, media_type string, "
    "cost decimal(12,4), start_date timestamp, end_date timestamp, last_update timestamp"
)
OLD = dt.datetime(2019, 1, 1, tzinfo=UTC)


def promotions(spark):
    rows = [
        (0, None, "No Promotion", "None", Decimal("0"), None, None, OLD),
        (1, 5, "a", "Radio", Decimal("10"), None, None, OLD),
        (2, 5, "b", None, None, None, None, OLD),
        (7, 6, "c", "TV", Decimal("3"), None, None, None),
    ]
    return spark.createDataFrame(rows, PROMO_DDL)


def test_restamp_only_real_changes(spark):
    out = maintenance.update_and_restamp(promotions(spark), [1, 2, 99], {"media_type": "Radio"}, NOW)
    got = {
        r["promotion_id"]: (r["media_type"], r["last_update"] and r["last_update"].replace(tzinfo=UTC))
        for r in out.collect()
    }
    assert got[1] == ("Radio", OLD)  # unchanged value keeps its stamp
    assert got[2] == ("Radio", NOW)  # NULL -> Radio is a change
    assert got[0][1] == OLD and out.count() == 4


def test_null_assignment_equals_null(spark):
    out = maintenance.update_and_restamp(promotions(spark), [2], {"cost": None}, NOW)
    assert out.where("promotion_id = 2").first()["last_update"].replace(tzinfo=UTC) == OLD


def test_surrogate_keys_are_contiguous_and_unique(spark):
    existing = promotions(spark)
    new = existing.drop("promotion_id").unionByName(existing.drop("promotion_id")).repartition(3)
    out = maintenance.assign_surrogate_keys(existing, new)
    ids = sorted(r[0] for r in out.where("promotion_id > 7").select("promotion_id").collect())
    assert ids == list(range(8, 16))
    assert out.where("promotion_id = 0").count() == 1
    assert out.count() == 12


def test_insert_with_defaults_and_probe_lifecycle(spark):
    sales = spark.createDataFrame(
        [(1, 855, 1, 1089, 14, Decimal("5"), Decimal("1"), Decimal("1"), OLD),
         (1, 855, 1, 1089, 14, None, Decimal("1"), Decimal("1"), OLD)],
        "product_id bigint, time_id bigint, customer_id bigint, promotion_id bigint, store_id bigint, "
        "store_sales decimal(12,4), store_cost decimal(12,4), unit_sales decimal(12,4), last_update timestamp",
    )
    probe = spark.createDataFrame([(1, "10000.0"), (1, "10000.0")], "product_id bigint, store_sales string")
    grown = maintenance.insert_with_defaults(sales, probe, NOW)
    assert grown.count() == 4
    added = grown.where(F.col("last_update") == maintenance.timestamp_literal(NOW))
    assert added.where(F.col("store_id").isNull() & F.col("store_cost").isNull()).count() == 2
    cond = maintenance.match_product_amount(1, "10000.0")
    assert maintenance.find_rows(grown, cond).count() == 2
    kept = maintenance.delete_where(grown, cond)
    assert kept.count() == 2 and kept.where(F.col("store_sales").isNull()).count() == 1


def test_consolidation_removes_repeats_within_and_across(spark):
    ddl = "a bigint, b decimal(12,4)"
    one = spark.createDataFrame([(1, Decimal("1")), (1, Decimal("1")), (None, None)], ddl)
    two = spark.createDataFrame([(1, Decimal("1")), (None, None), (2, None)], ddl)
    out = maintenance.consolidate_facts([one, two], NOW)
    assert out.count() == 3 and out.where(F.col("last_update").isNull()).count() == 0
