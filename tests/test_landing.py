"""Landing-zone state: bootstrap, deltas, marks, crashes and the refresh decisions.

All tables here are small made-up stand-ins for the source tables.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from promolake.operators.enrich import located_sales
from promolake.plans import loading
from promolake.sources.landing import AVRO_FORMAT, LandingError, LandingZone

UTC = dt.timezone.utc
T0 = dt.datetime(2019, 3, 4, 2, 13, 7, tzinfo=UTC)
SALES_DDL = (
    "product_id bigint, time_id bigint, customer_id bigint, promotion_id bigint, store_id bigint, "
    "store_sales decimal(12,4), store_cost decimal(12,4), unit_sales decimal(12,4), last_update timestamp"
)
PROMO_DDL = (
    "promotion_id bigint, promotion_district_id bigint, promotion_name string, media_type string, "
    "cost decimal(12,4), start_date timestamp, end_date timestamp, last_update timestamp"
)


def sale(spark, rows):
    return spark.createDataFrame(
        [(p, t, 1, pr, s, Decimal(v) if v is not None else None, Decimal("1"), Decimal("1"), lu)
         for p, t, pr, s, v, lu in rows],
        SALES_DDL,
    )


def promos(spark, rows):
    return spark.createDataFrame([(i, 1, f"p{i}", "TV", Decimal(c), None, None, lu) for i, c, lu in rows], PROMO_DDL)


@pytest.fixture()
def base(spark):
    store = spark.createDataFrame([(14, 1), (15, 1), (20, 2)], "store_id bigint, region_id bigint")
    days = spark.createDataFrame(
        [(855, dt.datetime(1998, 5, 4, tzinfo=UTC), 1998, 5, "May", "Monday"),
         (860, dt.datetime(1998, 5, 9, tzinfo=UTC), 1998, 5, "May", "Saturday")],
        "time_id bigint, the_date timestamp, the_year int, month_of_year int, the_month string, the_day string",
    )
    sales = sale(spark, [(1, 855, 1042, 14, "60", T0), (2, 860, 1042, 15, "40", T0), (3, 855, 2, 20, "70", T0),
                         (4, 855, 2, 20, "5", None)])
    promotion = promos(spark, [(0, "0", T0), (2, "200", T0), (1042, "500", T0)])
    return {"sales_fact_all": sales, "promotion": promotion, "store": store, "time_by_day": days}


def totals(df):
    return {(r["region_id"], r["promotion_id"]): (r["weekday_sales"], r["weekend_sales"]) for r in df.collect()}


def test_incremental_without_bootstrap_fails_and_writes_nothing(spark, base, scratch):
    with pytest.raises(LandingError):
        loading.land_changes(spark, base, f"{scratch}/landing")
    assert LandingZone(spark, f"{scratch}/landing").current_generation() is None


def test_bootstrap_lands_every_row_with_marks(spark, base, scratch):
    root = f"{scratch}/landing"
    result = {r["table_name"]: r for r in loading.land_snapshots(spark, base, root).collect()}
    assert result["sales_fact_all"]["row_count"] == 4
    assert result["sales_fact_all"]["mark"].replace(tzinfo=UTC) == T0
    assert result["store"]["mark"] is None
    zone = LandingZone(spark, root)
    gen = zone.current_generation()
    landed = zone.read(gen, "sales_fact_all").drop("batch_id")
    assert sorted(map(tuple, landed.collect())) == sorted(map(tuple, base["sales_fact_all"].collect()))


def test_no_change_lands_nothing(spark, base, scratch):
    root = f"{scratch}/landing"
    loading.land_snapshots(spark, base, root)
    assert loading.land_changes(spark, base, root).count() == 0
    zone = LandingZone(spark, root)
    assert zone.last_batch_id(zone.current_generation(), "sales_fact_all") == 0


def test_strict_mark_and_sub_second_rows(spark, base, scratch):
    root = f"{scratch}/landing"
    loading.land_snapshots(spark, base, root)
    later = sale(spark, [(5, 855, 2, 14, "7", T0), (6, 855, 2, 14, "8", T0 + dt.timedelta(microseconds=500_000))])
    src = dict(base, sales_fact_all=base["sales_fact_all"].unionByName(later))
    result = {r["table_name"]: r for r in loading.land_changes(spark, src, root).collect()}
    assert result["sales_fact_all"]["row_count"] == 1
    assert result["sales_fact_all"]["batch_id"] == 1
    assert result["sales_fact_all"]["mark"].replace(tzinfo=UTC) == T0 + dt.timedelta(microseconds=500_000)


def test_crash_before_commit_lands_delta_once(spark, base, scratch):
    root = f"{scratch}/landing"
    loading.land_snapshots(spark, base, root)
    zone = LandingZone(spark, root)
    gen = zone.current_generation()
    delta = sale(spark, [(7, 855, 1042, 14, "8000", T0 + dt.timedelta(seconds=1))])
    # a previous attempt wrote batch 1 but crashed before its commit record
    delta.write.format(AVRO_FORMAT).save(f"{zone.table_dir(gen, 'sales_fact_all')}/batch_id=1/attempt=crashed")
    src = dict(base, sales_fact_all=base["sales_fact_all"].unionByName(delta))
    loading.land_changes(spark, src, root)
    loading.land_changes(spark, src, root)
    landed = zone.read(gen, "sales_fact_all")
    assert landed.where(F.col("product_id") == 7).count() == 1


def test_empty_table_at_bootstrap_takes_every_row_next(spark, base, scratch):
    root = f"{scratch}/landing"
    empty = dict(base, promotion=base["promotion"].limit(0))
    result = {r["table_name"]: r for r in loading.land_snapshots(spark, empty, root).collect()}
    assert result["promotion"]["row_count"] == 0 and result["promotion"]["mark"] is None
    got = {r["table_name"]: r["row_count"] for r in loading.land_changes(spark, base, root).collect()}
    assert got == {"promotion": 3}


def test_refresh_bootstraps_skips_and_applies_probe_sale(spark, base, scratch):
    root, serving = f"{scratch}/landing", f"{scratch}/serving"
    first = totals(loading.refresh_from(spark, base, root, serving))
    assert first[(1, 1042)] == (60.0, 40.0)
    publishes = LandingZone(spark, root).publishes()
    loading.refresh_from(spark, base, root, serving)
    assert LandingZone(spark, root).publishes() == publishes
    probe = sale(spark, [(1, 855, 1042, 14, "8000", T0 + dt.timedelta(seconds=1))])
    src = dict(base, sales_fact_all=base["sales_fact_all"].unionByName(probe))
    assert totals(loading.refresh_from(spark, src, root, serving))[(1, 1042)] == (8060.0, 40.0)


def test_edited_promotion_counts_once_with_new_cost(spark, base, scratch):
    root, serving = f"{scratch}/landing", f"{scratch}/serving"
    loading.refresh_from(spark, base, root, serving)
    edited = promos(spark, [(0, "0", T0), (2, "250", T0 + dt.timedelta(seconds=1)), (1042, "500", T0)])
    out = loading.refresh_from(spark, dict(base, promotion=edited), root, serving)
    rows = {r["promotion_id"]: r for r in out.collect()}
    assert rows[2]["cost"] == 250.0 and rows[2]["weekday_sales"] == 75.0


def test_late_promotion_appears_after_refresh(spark, base, scratch):
    root, serving = f"{scratch}/landing", f"{scratch}/serving"
    late_sale = sale(spark, [(9, 855, 77, 14, "5", T0)])
    src = dict(base, sales_fact_all=base["sales_fact_all"].unionByName(late_sale))
    assert (1, 77) not in totals(loading.refresh_from(spark, src, root, serving))
    promo = base["promotion"].unionByName(promos(spark, [(77, "1", T0 + dt.timedelta(seconds=5))]))
    assert totals(loading.refresh_from(spark, dict(src, promotion=promo), root, serving))[(1, 77)] == (5.0, 0.0)


def test_downstream_failure_is_finished_by_next_run(spark, base, scratch):
    root, serving = f"{scratch}/landing", f"{scratch}/serving"
    loading.land_snapshots(spark, base, root)
    # landed, never published (the publish step failed): the next run rebuilds
    assert totals(loading.refresh_from(spark, base, root, serving))[(2, 2)] == (75.0, 0.0)


def test_landing_scan_fails_without_batches(spark, scratch):
    zone = LandingZone(spark, f"{scratch}/landing")
    with pytest.raises(LandingError):
        zone.read("nothing", "promotion_versions")


def test_crash_after_partials_does_not_double_count(spark, base, scratch):
    root, serving = f"{scratch}/landing", f"{scratch}/serving"
    loading.refresh_from(spark, base, root, serving)
    probe = sale(spark, [(1, 855, 1042, 14, "8000", T0 + dt.timedelta(seconds=1))])
    src = dict(base, sales_fact_all=base["sales_fact_all"].unionByName(probe))
    loading.land_changes(spark, src, root)
    zone = LandingZone(spark, root)
    gen = zone.current_generation()
    done = {"sales_fact_all": 0, "promotion": 0}
    # a run that processed the new batch and then died before publishing
    loading.update_published_data(spark, zone, gen, done, f"{root}/published/generation={gen}", turn=1)
    assert totals(loading.refresh_from(spark, src, root, serving))[(1, 1042)] == (8060.0, 40.0)


def test_maintained_enriched_fact_follows_promotion_edits(spark, base, scratch):
    from promolake.operators.enrich import ENRICHED_COLUMNS, enrich_sales

    root, serving = f"{scratch}/landing", f"{scratch}/serving"
    loading.refresh_from(spark, base, root, serving)
    more = sale(spark, [(8, 860, 2, 14, "11", T0 + dt.timedelta(seconds=2))])
    edited = promos(spark, [(0, "0", T0), (2, "250", T0 + dt.timedelta(seconds=1)), (1042, "500", T0)])
    final = dict(base, sales_fact_all=base["sales_fact_all"].unionByName(more), promotion=edited)
    loading.refresh_from(spark, dict(base, sales_fact_all=final["sales_fact_all"]), root, serving)
    loading.refresh_from(spark, final, root, serving)
    got = loading.read_published_enriched(spark, root).select(*ENRICHED_COLUMNS)
    want = enrich_sales(final["sales_fact_all"], final["store"], final["time_by_day"], final["promotion"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_many_refreshes_keep_two_sets_of_sums_and_plain_sales(spark, base, scratch):
    root, serving = f"{scratch}/landing", f"{scratch}/serving"
    src = dict(base)
    loading.refresh_from(spark, src, root, serving)
    for i in range(1, 5):
        more = sale(spark, [(10 + i, 855, 1042, 14, str(i), T0 + dt.timedelta(seconds=i))])
        src = dict(src, sales_fact_all=src["sales_fact_all"].unionByName(more))
        loading.refresh_from(spark, src, root, serving)
    out = f"{root}/published/generation={LandingZone(spark, root).current_generation()}"
    assert sorted(os.listdir(f"{out}/sums")) == ["0", "1"]
    assert totals(read_serving_table(spark, serving))[(1, 1042)] == (70.0, 40.0)
    # any reader of Parquet finds each promoted sale once
    located = located_sales(src["sales_fact_all"], src["store"], src["time_by_day"])
    assert spark.read.parquet(f"{out}/sales").count() == located.count()


def read_serving_table(spark, path):
    from promolake.sources.serving import read_serving

    return read_serving(spark, path)


def test_append_mode_counts_each_landed_promotion_version(spark, base, scratch):
    root, serving = f"{scratch}/landing", f"{scratch}/serving"
    loading.refresh_from(spark, base, root, serving, promotion_mode="append")
    edited = promos(spark, [(0, "0", T0), (2, "250", T0 + dt.timedelta(seconds=1)), (1042, "500", T0)])
    out = loading.refresh_from(spark, dict(base, promotion=edited), root, serving, promotion_mode="append")
    rows = {(r["region_id"], r["promotion_id"]): r for r in out.collect()}
    assert rows[(2, 2)]["weekday_sales"] == 150.0 and rows[(2, 2)]["cost"] == 250.0
    assert rows[(1, 1042)]["weekday_sales"] == 60.0


def test_probe_promotion_moves_only_the_promotion_mark(spark, base, scratch):
    from promolake.operators.maintenance import assign_surrogate_keys

    root, serving = f"{scratch}/landing", f"{scratch}/serving"
    before = totals(loading.refresh_from(spark, base, root, serving))
    # a made-up probe promotion without an id, stamped one second later
    probe = promos(spark, [(None, "100", T0 + dt.timedelta(seconds=1))]).drop("promotion_id")
    with_probe = assign_surrogate_keys(base["promotion"], probe)
    assert with_probe.where("promotion_id = 1043").count() == 1
    landed = {r["table_name"]: r["batch_id"] for r in loading.land_changes(spark, dict(base, promotion=with_probe), root).collect()}
    assert landed == {"promotion": 1}
    assert totals(loading.refresh_from(spark, dict(base, promotion=with_probe), root, serving)) == before


def test_deleted_source_row_stays_until_next_initial_load(spark, base, scratch):
    root, serving = f"{scratch}/landing", f"{scratch}/serving"
    before = totals(loading.refresh_from(spark, base, root, serving))
    fewer = dict(base, sales_fact_all=base["sales_fact_all"].where("product_id <> 1"))
    assert totals(loading.refresh_from(spark, fewer, root, serving)) == before
    loading.land_snapshots(spark, fewer, root)
    assert totals(loading.refresh_from(spark, fewer, root, serving))[(1, 1042)] == (0.0, 40.0)


def test_unreachable_source_raises_and_leaves_landing_untouched(spark, base, scratch):
    root, serving = f"{scratch}/landing", f"{scratch}/serving"
    loading.refresh_from(spark, base, root, serving)
    zone = LandingZone(spark, root)
    gen = zone.current_generation()
    before = zone.landed_batches(gen, loading.SOURCE_TABLES)
    # stands in for a database that cannot be reached: reading it fails
    broken = base["sales_fact_all"].where(F.raise_error("source unreachable (made up for the test)").isNull())
    with pytest.raises(Exception):
        loading.refresh_from(spark, dict(base, sales_fact_all=broken), root, serving)
    fresh_zone = LandingZone(spark, root)
    assert fresh_zone.current_generation() == gen
    assert fresh_zone.landed_batches(gen, loading.SOURCE_TABLES) == before


def test_landing_batches_again_adds_nothing(spark, base, scratch):
    zone = LandingZone(spark, scratch)
    log = base["promotion"].withColumn("batch_id", F.lit(0).cast("bigint"))
    for _ in range(2):
        zone.land_batches(log, "g", "promotion")
    assert zone.read("g", "promotion").count() == log.count()


def test_row_added_during_a_load_lands_once(spark, base, scratch):
    loading.land_snapshots(spark, base, scratch)
    first = sale(spark, [(5, 855, 2, 14, "7", T0 + dt.timedelta(seconds=1))])
    late = sale(spark, [(6, 855, 2, 14, "8", T0 + dt.timedelta(seconds=2))])
    grown = dict(base, sales_fact_all=base["sales_fact_all"].unionByName(first).unionByName(late))
    # the second row arrives after the load has fixed where to end
    loading.land_changes(spark, grown, scratch, upto=T0 + dt.timedelta(seconds=1))
    loading.land_changes(spark, grown, scratch)
    zone = LandingZone(spark, scratch)
    landed = zone.read(zone.require_generation(), "sales_fact_all")
    assert landed.where("product_id = 5").count() == landed.where("product_id = 6").count() == 1 + base["sales_fact_all"].where("product_id = 5").count()


def test_each_load_reads_a_table_once(spark, base, scratch):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def seen(_):
        reads.add(1)
        return True

    rows = base["sales_fact_all"].count()
    counted = dict(base, sales_fact_all=base["sales_fact_all"].where(seen("product_id")))
    loading.land_snapshots(spark, counted, scratch)
    assert reads.value == rows
    loading.land_changes(spark, counted, scratch)
    assert reads.value <= 2 * rows
