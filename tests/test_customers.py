"""Customers, store levels and file layout against brute force and exact counts."""

import itertools
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from promolake.operators import recommendations
from promolake.operators.customers import purchase_sequences, reach_between, shopping_spells
from promolake.operators.enrich import promoted_star
from promolake.operators.levels import level_starts
from promolake.operators.reconcile import row_differences
from promolake.plans import customers, maintenance
from promolake.sources.tables import read_star, read_table


@pytest.fixture(scope="module")
def days(spark):
    return spark.range(1, 101).selectExpr("id as time_id", "timestamp '1998-01-01' + make_dt_interval(cast(id as int)) as the_date")


def test_sequences_equal_brute_force(spark, days):
    rng = np.random.default_rng(5)
    rows = [(int(c), int(t), int(p)) for c, t, p in zip(rng.integers(0, 12, 260), rng.integers(1, 7, 260), rng.integers(0, 4, 260) ** 2)]
    rows += rows[:40] + [(1, None, 1), (2, 999, 1)]
    sales = spark.createDataFrame(rows, "customer_id long, time_id long, product_id long")
    bought = defaultdict(lambda: defaultdict(set))
    for c, t, p in rows:
        if t and t <= 100:
            bought[c][t].add(p)

    def follows(history, wanted):
        left = list(wanted)
        for t in sorted(history):
            if left and left[0] in history[t]:
                left.pop(0)
        return not left

    expected = {}
    for n in range(2, 7):
        for s in itertools.product((0, 1, 4, 9), repeat=n):
            count = sum(follows(h, s) for h in bought.values())
            if count >= max(5, 0.5 * len(bought)):
                expected[s] = count
    got = {tuple(r.products): r.customers for r in purchase_sequences(sales, days, share=0.5).collect()}
    assert got == expected and len(got) > 20
    assert purchase_sequences(sales.limit(0), days).count() == 0


def test_spells_keep_pauses_of_the_gap(spark, days):
    rows = [(1, t, v) for t, v in ((1, 5), (1, 5), (31, None), (62, 1), (100, 2))] + [(2, 90, None), (2, None, 1)]
    sales = spark.createDataFrame(rows, "customer_id long, time_id long, store_sales int")
    got = [(r.customer_id, r.first_day.timetuple().tm_yday - 1, r.shopping_days, float(r.total_sales), r.ended)
           for r in shopping_spells(sales, days).orderBy("customer_id", "first_day").collect()]
    assert got == [(1, 1, 2, 10.0, True), (1, 62, 1, 1.0, True), (1, 100, 1, 2.0, False), (2, 90, 1, 0.0, False)]


def test_more_sales_are_dealt_to_more_tasks(spark, days, monkeypatch):
    monkeypatch.setattr("promolake.operators.customers.SALES", 50)
    sales = spark.range(3000).selectExpr("id % 600 as customer_id", "id % 97 + 1 as time_id", "1 as store_sales")
    tasks = [r["count"] for r in shopping_spells(sales, days).groupBy(F.spark_partition_id()).count().collect()]
    assert len(tasks) > 40 and max(tasks) < 150


def test_products_of_a_customer_lie_together(spark):
    rows = [(c, p * 3) for p in range(9) for c in range(40)] * 2 + [(None, 1), (1, None), (77, None), (None, None)]
    owned = [tuple(r) for r in recommendations.owned_products(spark.createDataFrame(rows, "customer_id long, product_id long").repartition(5)).collect()]
    assert sorted(owned) == sorted({r for r in rows if None not in r})
    assert len(list(itertools.groupby(c for c, _ in owned))) == 40


@pytest.mark.parametrize("size, sparse", [(1 << 20, 4), (40, 4), (1 << 20, 0), (40, 0)])
def test_recommendations_equal_brute_force(spark, monkeypatch, size, sparse):
    for limit in ("LIKENESSES", "PURCHASES", "TERMS", "SCORES"):
        monkeypatch.setattr(recommendations, limit, size)  # small ones make many parts
    monkeypatch.setattr(recommendations, "SPARSE", sparse)  # with 0, no table of all pairs is filled
    rng = np.random.default_rng(6)
    rows = [(int(c), int(p)) for c, p in zip(rng.integers(0, 30, 150) ** 2 // 30, rng.integers(0, 14, 150))]
    rows += [(99, p) for p in range(14)] + [(98, 77), (None, 1), (1, None)] + rows[:20]  # one has everything, one what nobody else has
    owned = recommendations.owned_products(spark.createDataFrame(rows, "customer_id long, product_id long").withColumn("score", F.lit("x")))
    got = {(r.customer_id, r.rank): (r.product_id, r.score) for r in
           recommendations.recommend_products(owned, recommendations.product_likeness(owned), k=3).collect()}
    own, buyers = defaultdict(set), defaultdict(set)
    for c, p in rows:
        if c is not None and p is not None:
            own[c].add(p)
            buyers[p].add(c)
    expected = {}
    for c, has in own.items():
        scores = {p: round(sum(len(buyers[p] & buyers[q]) / (len(buyers[p]) * len(buyers[q])) ** 0.5 for q in has), 6) for p in set(buyers) - has}
        best = sorted((-s, p) for p, s in scores.items() if s > 0)[:3]
        expected |= {(c, n): (p, -s) for n, (s, p) in enumerate(best, 1)}
    assert got == expected and len(got) > 50
    assert recommendations.recommend_products(owned.limit(0), recommendations.product_likeness(owned.limit(0))).count() == 0


def test_each_group_of_customers_gets_a_pair_of_products_once(spark, monkeypatch):
    def received(own, alike, k):
        customers = own["customer_id"].to_pylist()[:1]
        return pa.table({"customer_id": customers, "product_id": customers, "steps": [sum(map(len, alike["likeness"]))] * len(customers)})

    owned = spark.range(200 * 12).selectExpr("id div 12 as customer_id", "id % 12 as product_id")
    single = owned.where("customer_id % 12 = product_id")  # no two products have a customer in common
    assert recommendations.recommend_products(single, recommendations.product_likeness(single)).count() == 0
    monkeypatch.setattr(recommendations, "best_of_part", received)
    got = recommendations.recommend_products(owned, recommendations.product_likeness(owned)).collect()
    assert len(got) > 1 and {round(r.score * recommendations.STEPS) for r in got} == {12 * 11 // 2}


def test_common_customers_are_counted_before_they_are_passed_on():
    customers_of_all = 3000
    owned = pa.table({"customer_id": np.repeat(np.arange(customers_of_all), 12), "product_id": np.tile(np.arange(12) * 5, customers_of_all)})
    batches = list(recommendations.common_customers(owned))
    assert sum(len(b) for b in batches) == 12 * 11 // 2  # one row for each pair, not for each customer's
    assert {n for b in batches for n in b["both"].to_pylist()} == {customers_of_all}


def test_levels_are_the_cheapest_cut():
    rng = np.random.default_rng(6)

    def cost(x, cuts):
        price = np.mean(np.diff(x) ** 2) * np.log(len(x))
        return sum(((x[a:b] - x[a:b].mean()) ** 2).sum() + price for a, b in zip(cuts, [*cuts[1:], len(x)]))

    for trial in range(60):
        x = rng.integers(0, 4, 15).astype(float) + (np.arange(15) > 6) * rng.integers(0, 9)
        cuts = [[0, *c] for k in range(5) for c in itertools.combinations(range(3, 13), k) if min(np.diff([0, *c, 15])) >= 3]
        assert np.isclose(cost(x, level_starts(x, 3)), min(cost(x, c) for c in cuts))
    planted = np.concatenate([rng.normal(10, 1, 200), rng.normal(14, 1, 90), rng.normal(3, 1, 300)])
    planted[50] = 60  # a single unusual day
    assert level_starts(planted) == [0, 200, 290]
    assert level_starts(np.ones(100)) == level_starts(planted[:55]) == [0]


def test_reach_is_estimated_from_summaries_of_several_loads(spark, sf001, scratch):
    t = read_star(spark, sf001)
    early = F.coalesce(F.col("last_update") <= F.lit("2019-06-01").cast("timestamp"), F.lit(True))
    for load, which in ((0, early), (1, ~early), (1, ~early)):
        stored = customers.store_reach(spark, t["sales_fact_all"].where(which), sf001, scratch, load)
    star = promoted_star(t["sales_fact_all"], t["store"], t["time_by_day"], t["promotion"])
    for first, last in (("1997-11-20", "1998-02-03"), ("1998-05-05", "1998-05-05"), ("1990-01-01", "2020-01-01")):
        between = star.where(F.col("the_date").cast("date").between(first, last))
        exact = dict(between.groupBy("promotion_id").agg(F.countDistinct("customer_id")).collect())
        got = dict(reach_between(stored, first, last).collect())
        assert got.keys() == exact.keys() and len(got) > 5
        assert all(abs(got[p] - n) <= 0.1 * n + 1 for p, n in exact.items())
    rows = customers.reach_by_period(spark, sf001, scratch + "/all").collect()
    months = defaultdict(set)
    for p, y, m, c in star.select("promotion_id", "the_year", "month_of_year", "customer_id").collect():
        months[p, y * 12 + m].add(c)
    assert len(rows) == len(months)
    for r in rows:
        for length, got in ((1, r.est_month), (3, r.est_quarter), (12, r.est_year)):
            n = len(set().union(*(months.get((r.promotion_id, r.the_year * 12 + r.month_of_year - i), set()) for i in range(length))))
            assert abs(got - n) <= 0.1 * n + 1


@pytest.mark.parametrize("files", [64, 40])
def test_lookups_skip_most_files(spark, sf001, scratch, files):
    for _ in range(2):
        maintenance.clustered_sales(spark, sf001, scratch, files)
    parts = [pq.read_table(p.removeprefix("file://")) for p in spark.read.parquet(scratch).inputFiles()]
    sales = read_table(spark, sf001, "sales_fact_all")
    assert sum(map(len, parts)) == sales.count() and files - 3 <= len(parts) <= files
    for column in ("store_id", "time_id", "product_id"):
        ranges = [(min(v), max(v)) for p in parts if (v := [x for x in p[column].to_pylist() if x is not None])]
        values = {x for p in parts for x in p[column].to_pylist()} - {None}
        assert np.mean([sum(lo <= v <= hi for lo, hi in ranges) for v in values]) <= 0.5 * len(parts)


def test_corrected_copy_equals_the_source(spark, scratch):
    ddl = "sale_id long, store_sales int, store_id int, last_update timestamp"
    stamps = [f"2019-01-0{d}" for d in (1, 2, 3)]
    rows = [(i, i % 7, None if i % 5 else 3, stamps[0]) for i in range(500)]
    landed = [r for r in rows if r[0] % 100] + [(900, 1, 1, stamps[1])]
    source = [(i, None, v, s) if i == 7 else (i, v, None, s) if i == 10 else (i, v, w, stamps[2]) if i == 11 else (i, v, w, s) for i, v, w, s in rows]
    landed, source = (spark.createDataFrame(x, ddl.replace("timestamp", "string")).withColumn("last_update", F.to_timestamp("last_update")) for x in (landed, source))
    got = {r.sale_id: (r.change, r.missed) for r in maintenance.correct_landed_sales(spark, landed, source, scratch + "/copy").collect()}
    assert got == {0: ("inserted", True), 100: ("inserted", True), 200: ("inserted", True), 300: ("inserted", True), 400: ("inserted", True),
                   7: ("changed", True), 10: ("changed", True), 11: ("changed", False), 900: ("deleted", True)}
    copy = spark.read.parquet(scratch + "/copy")
    assert copy.exceptAll(source).count() == source.exceptAll(copy).count() == 0
    assert row_differences(copy, source, "sale_id").count() == 0
