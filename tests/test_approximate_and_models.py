"""Approximate, sampling and model queries checked against exact or brute-force answers."""

import math

import numpy as np
from pyspark.sql import functions as F

from promolake.operators import analytics, models
from promolake.plans import analysis
from promolake.plans.reporting import star
from promolake.sources.tables import read_table


def test_approx_reach_within_bounds(spark, sf001):
    est = analysis.approx_customer_reach(spark, sf001)
    exact = analysis.customer_promotion_reach(spark, sf001)
    keys = est["region_id"].eqNullSafe(exact["region_id"]) & (est["promotion_id"] == exact["promotion_id"])
    j = est.join(exact.withColumnRenamed("sale_rows", "exact_rows"), keys, "full_outer").collect()
    assert all(r["sale_rows"] is not None and r["customers"] is not None for r in j)
    errs = [abs(r["est_customers"] - r["customers"]) for r in j]
    within = sum(e <= 0.10 * r["customers"] + 1 for e, r in zip(errs, j))
    assert within >= 0.95 * len(j)
    assert all(e <= 0.25 * r["customers"] + 2 for e, r in zip(errs, j))


def test_quantiles_within_rank_tolerance(spark, sf001):
    got = {r["region_id"]: r for r in analysis.approx_sales_quantiles(spark, sf001).collect()}
    rows = star(spark, sf001).where(F.col("store_sales").isNotNull()).select("region_id", "store_sales").collect()
    by_region = {}
    for r in rows:
        by_region.setdefault(r["region_id"], []).append(float(r["store_sales"]))
    for region, values in by_region.items():
        values.sort()
        n = len(values)
        assert got[region]["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[region][name]
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_frequent_products_exact_threshold(spark, sf001):
    sales = read_table(spark, sf001, "sales_fact_all")
    n = sales.count()
    counts = {r[0]: r[1] for r in sales.groupBy("product_id").count().collect()}
    got = {r["product_id"]: r["est_rows"] for r in analysis.frequent_products(spark, sf001).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    assert all(abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = analysis.stratified_sales_sample(spark, sf001)
    b = analysis.stratified_sales_sample(spark, sf001)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    sales = read_table(spark, sf001, "sales_fact_all")
    store = read_table(spark, sf001, "store").where("region_id IS NOT NULL")
    eligible = dict(sales.join(store, "store_id").groupBy("region_id").count().collect())
    kept = dict(a.groupBy("region_id").count().collect())
    for region, n in eligible.items():
        k = kept.get(region, 0)
        assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 2
    assert a.select(*sales.columns).exceptAll(sales).count() == 0


def brute_kmeans(ids, x, k=4, rounds=100):
    order = np.argsort(ids)
    centres = x[order[:k]].copy()
    assign = None
    for _ in range(rounds):
        d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for c in range(k):
            if (assign == c).any():
                centres[c] = x[assign == c].mean(axis=0)
    return dict(zip(ids, assign))


def test_kmeans_matches_brute_force(spark, sf001):
    s = star(spark, sf001)
    profiles = models.day_of_week_profiles(s).collect()
    ids = np.array([r["store_id"] for r in profiles])
    x = np.array([[r[c] for c in models.SHARE_COLUMNS] for r in profiles])
    expected = brute_kmeans(ids, x)
    got = {r["store_id"]: r["cluster"] for r in models.store_segments_kmeans(s).collect()}
    assert got == expected


def test_forecast_is_recent_level(spark):
    rows = []
    for m in range(24):
        year, month = 1997 + m // 12, m % 12 + 1
        rows.append((1, year, month, 1000.0 + 50.0 * m))
    rows.append((2, 1997, 5, None))
    hist = spark.createDataFrame(rows, "region_id bigint, the_year int, month_of_year int, store_sales double")
    out = models.forecast_monthly_sales(hist, horizon=2).orderBy("the_year", "month_of_year").collect()
    assert [(r["region_id"], r["the_year"], r["month_of_year"]) for r in out] == [(1, 1999, 1), (1, 1999, 2)]
    assert all(abs(r["forecast_sales"] - 2100.0) < 1e-9 for r in out)


def test_forecast_held_out_error_is_small(spark, data_root):
    s = star(spark, f"{data_root}/sf0.1")
    monthly = models.monthly_region_sales(s)
    fc = models.forecast_monthly_sales(s.where(F.col("the_year") < 1999), horizon=3)
    err = models.held_out_error(monthly, fc).first()
    assert err["months"] > 100 and err["wape"] < 0.2


def test_lift_sees_doubled_promoted_sales(spark):
    import datetime as dt
    from decimal import Decimal

    utc = dt.timezone.utc
    days = [(i, dt.datetime(1998, 1, 1, tzinfo=utc) + dt.timedelta(days=i)) for i in range(56)]
    time_by_day = spark.createDataFrame(
        [(i, d, d.month) for i, d in days], "time_id bigint, the_date timestamp, month_of_year int"
    )
    store = spark.createDataFrame([(1, 1), (2, 1)], "store_id bigint, region_id bigint")
    promotion = spark.createDataFrame([(0,), (5,)], "promotion_id bigint")
    sales = []
    for i, _ in days:
        for s in (1, 2):
            promo = 5 if (s == 1 and i % 7 == 3) else 0
            amount = Decimal("200") if promo else Decimal("100")
            sales.append((s, i, promo, amount))
    df = spark.createDataFrame(sales, "store_id bigint, time_id bigint, promotion_id bigint, store_sales decimal(12,4)")
    out = models.promotion_lift_model(df, store, time_by_day, promotion).collect()
    assert len(out) == 1 and abs(out[0]["lift_ratio"] - 2.0) < 1e-9


def test_lift_counts_whole_days(spark):
    time_by_day = spark.sql("select id as time_id, timestamp'1998-01-01' + make_interval(0, 0, 0, int(id)) as the_date, 1 as month_of_year from range(28)")
    store = spark.createDataFrame([(1, 1)], "store_id bigint, region_id bigint")
    promotion = spark.createDataFrame([(0,), (5,)], "promotion_id bigint")
    # 100 every day, and 50 more under the promotion on every third day
    df = spark.sql("""select 1L as store_id, id as time_id, 0L as promotion_id, cast(100 as decimal(12,4)) as store_sales from range(28)
                      union all select 1L, id, 5L, cast(50 as decimal(12,4)) from range(28) where id % 3 = 0""")
    out = models.promotion_lift_model(df, store, time_by_day, promotion).collect()
    assert len(out) == 1 and abs(out[0]["lift"] - 0.5) < 1e-9


def test_sample_does_not_depend_on_splits(spark, sf001):
    rows = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        rows.append(sorted(map(str, analysis.stratified_sales_sample(spark, sf001).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows[0] == rows[1] and rows[0]


def test_overlap_groups_chain_through_intervals(spark):
    import datetime as dt

    d = lambda n: dt.datetime(2019, 1, n, tzinfo=dt.timezone.utc)
    rows = [(1, 7, d(1), d(3)), (2, 7, d(3), d(5)), (3, 7, d(5), d(6)), (4, 7, d(8), d(9)),
            (5, 8, d(1), d(9)), (6, 7, d(2), d(1)), (0, 7, d(1), d(9)), (9, None, d(1), d(2))]
    promo = spark.createDataFrame(rows, "promotion_id bigint, promotion_district_id bigint, start_date timestamp, end_date timestamp")
    got = {r["promotion_id"]: (r["group_id"], r["group_size"]) for r in analytics.promotion_overlap_groups(promo).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}
