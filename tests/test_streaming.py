"""Streaming jobs over many micro-batches, stopped and restarted, equal their batch versions."""

import os

import pytest
from pyspark.sql import functions as F

from promolake.operators.enrich import ENRICHED_COLUMNS
from promolake.operators.split import published_split
from promolake.plans import corrections, reporting, quality, versioning
from promolake.schemas import SALES_COLUMNS
from promolake.sources.tables import read_table
from promolake.streaming import jobs


def split_into_files(df, folder, parts, order_col=None):
    """Write ``df`` as ``parts`` files, one folder per arrival, and return the arrival folders."""
    ranked = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/arrival_{p}")
    return [f"{folder}/arrival_{p}" for p in range(parts)]


def arrive(spark, src_folders, inbox, upto):
    """Move arrivals into the stream folder by copying their files (made-up arrival order)."""
    import shutil

    os.makedirs(inbox, exist_ok=True)
    for i, folder in enumerate(src_folders[:upto]):
        for f in os.listdir(folder):
            if f.endswith(".parquet") and not os.path.exists(f"{inbox}/{i}-{f}"):
                shutil.copy(f"{folder}/{f}", f"{inbox}/{i}-{f}")


def bag(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def parts(spark, data_root):
    import tempfile

    src = f"{data_root}/sf0.01"
    folder = tempfile.mkdtemp(prefix="promolake-stream-src-")
    sales = read_table(spark, src, "sales_fact_all")
    return src, sales.schema, split_into_files(sales, folder, 6)


def dims(spark, src):
    return read_table(spark, src, "store"), read_table(spark, src, "time_by_day"), read_table(spark, src, "promotion")


def test_split_survives_restart(spark, parts, scratch):
    src, schema, folders = parts
    inbox, ck, out = f"{scratch}/inbox", f"{scratch}/ck", f"{scratch}/out"
    arrive(spark, folders, inbox, 3)
    jobs.stream_monthly_sales_split(jobs.file_stream(spark, inbox, schema, 1), *dims(spark, src), ck, out)
    arrive(spark, folders, inbox, 6)
    jobs.stream_monthly_sales_split(jobs.file_stream(spark, inbox, schema, 1), *dims(spark, src), ck, out)
    expected = reporting.monthly_sales_split(spark, src)
    assert bag(spark.read.parquet(out)) == bag(expected)


def test_enrich_appends_exactly_once(spark, parts, scratch):
    src, schema, folders = parts
    inbox, ck, out = f"{scratch}/inbox", f"{scratch}/ck", f"{scratch}/out"
    arrive(spark, folders, inbox, 2)
    jobs.stream_enrich_sales(jobs.file_stream(spark, inbox, schema, 1), *dims(spark, src), ck, out)
    arrive(spark, folders, inbox, 6)
    jobs.stream_enrich_sales(jobs.file_stream(spark, inbox, schema, 2), *dims(spark, src), ck, out)
    jobs.stream_enrich_sales(jobs.file_stream(spark, inbox, schema, 2), *dims(spark, src), ck, out)
    got = spark.read.parquet(out).select(*ENRICHED_COLUMNS)
    assert bag(got) == bag(reporting.enrich_sales(spark, src))


def test_validation_routes_every_row_once(spark, parts, scratch):
    src, schema, folders = parts
    inbox, ck = f"{scratch}/inbox", f"{scratch}/ck"
    arrive(spark, folders, inbox, 4)
    jobs.stream_validate_sales(jobs.file_stream(spark, inbox, schema, 1), *dims(spark, src), ck,
                               f"{scratch}/clean", f"{scratch}/quarantine")
    arrive(spark, folders, inbox, 6)
    jobs.stream_validate_sales(jobs.file_stream(spark, inbox, schema, 1), *dims(spark, src), ck,
                               f"{scratch}/clean", f"{scratch}/quarantine")
    cols = [*SALES_COLUMNS, "reject_reasons"]
    clean = spark.read.parquet(f"{scratch}/clean").select(*cols)
    quarantine = spark.read.parquet(f"{scratch}/quarantine").select(*cols)
    assert clean.where(F.size("reject_reasons") > 0).count() == 0
    assert quarantine.where(F.size("reject_reasons") == 0).count() == 0
    expected = quality.validate_sales_fact(spark, src)
    norm = lambda df: bag(df.withColumn("reject_reasons", F.concat_ws("|", "reject_reasons")))
    assert norm(clean.unionByName(quarantine)) == norm(expected)


def test_latest_promotion_ignores_older_late_versions(spark, data_root, scratch):
    src = f"{data_root}/sf0.01"
    versions = read_table(spark, src, "promotion_versions")
    # newest batches arrive first, the oldest last
    newest_first = [versions.where(F.col("batch_id") >= 3), versions.where(F.col("batch_id") < 3)]
    inbox = f"{scratch}/inbox"
    for i, part in enumerate(newest_first):
        part.coalesce(1).write.parquet(f"{inbox}/a{i}")
    jobs.stream_promotion_latest(jobs.file_stream(spark, f"{inbox}/*", versions.schema, 1), f"{scratch}/ck",
                                 f"{scratch}/out")
    got = spark.read.parquet(f"{scratch}/out").select(*versions.columns)
    assert bag(got) == bag(versioning.latest_version(spark, src).select(*versions.columns))


def test_hourly_counts_count_late_rows(spark, parts, scratch):
    src, schema, folders = parts
    inbox, ck, out = f"{scratch}/inbox", f"{scratch}/ck", f"{scratch}/out"
    arrive(spark, folders, inbox, 6)
    jobs.stream_hourly_change_counts(jobs.file_stream(spark, inbox, schema, 1), ck, out)
    got = spark.read.parquet(out)
    sales = read_table(spark, src, "sales_fact_all")
    assert got.agg(F.sum("change_rows")).first()[0] == sales.where(F.col("last_update").isNotNull()).count()


def test_top_promotion_stream_matches_batch(spark, parts, scratch):
    src, schema, folders = parts
    inbox, ck, out = f"{scratch}/inbox", f"{scratch}/ck", f"{scratch}/out"
    arrive(spark, folders, inbox, 3)
    jobs.stream_top_promotion(jobs.file_stream(spark, inbox, schema, 1), *dims(spark, src), ck, out)
    arrive(spark, folders, inbox, 6)
    jobs.stream_top_promotion(jobs.file_stream(spark, inbox, schema, 1), *dims(spark, src), ck, out)
    assert bag(spark.read.parquet(out)) == bag(reporting.top_promotion(spark, src))


def test_landed_split_stream_reads_only_committed_batches(spark, data_root, scratch):
    import datetime as dt

    from promolake.operators.maintenance import timestamp_literal
    from promolake.plans import loading
    from promolake.sources.landing import AVRO_FORMAT, LandingZone

    src = f"{data_root}/sf0.01"
    full = loading.read_sources(spark, src)
    cutoff = timestamp_literal(dt.datetime(2019, 6, 30, tzinfo=dt.timezone.utc))
    early = {
        name: (df.where(F.col("last_update").isNull() | (F.col("last_update") <= cutoff)) if "last_update" in df.columns else df)
        for name, df in full.items()
    }
    landing, ck, out = f"{scratch}/landing", f"{scratch}/ck", f"{scratch}/split"
    loading.land_snapshots(spark, early, landing)
    zone = LandingZone(spark, landing)
    gen = zone.current_generation()
    # an attempt that crashed before its commit: its rows must never be counted
    full["sales_fact_all"].write.format(AVRO_FORMAT).save(
        f"{zone.table_dir(gen, 'sales_fact_all')}/batch_id=7/attempt=crashed"
    )
    jobs.stream_landed_split(spark, landing, ck, out)
    loading.land_changes(spark, full, landing)
    jobs.stream_landed_split(spark, landing, ck, out)
    assert bag(spark.read.parquet(out)) == bag(reporting.monthly_sales_split(spark, src))


def test_continuous_run_on_a_trigger_interval(spark, parts, scratch):
    src, schema, folders = parts
    inbox, ck, out = f"{scratch}/inbox", f"{scratch}/ck", f"{scratch}/out"
    arrive(spark, folders, inbox, 2)
    query = jobs.stream_hourly_change_counts(
        jobs.file_stream(spark, inbox, schema, 1), ck, out, once=False, interval="1 second"
    )
    try:
        query.processAllAvailable()
        first = spark.read.parquet(out).agg(F.sum("change_rows")).first()[0]
        arrive(spark, folders, inbox, 6)
        query.processAllAvailable()
        total = spark.read.parquet(out).agg(F.sum("change_rows")).first()[0]
    finally:
        query.stop()
    sales = read_table(spark, src, "sales_fact_all")
    assert 0 < first < total == sales.where(F.col("last_update").isNotNull()).count()


def test_promotion_counts_once_it_arrives_and_changes(spark, parts, scratch):
    src, schema, folders = parts
    inbox, ck, out = f"{scratch}/inbox", f"{scratch}/ck", f"{scratch}/out"
    arrive(spark, folders, inbox, 6)
    store, days, promotion = dims(spark, src)
    run = lambda known, checkpoint=ck: jobs.stream_monthly_sales_split(
        jobs.file_stream(spark, inbox, schema), store, days, known, checkpoint, out)
    run(promotion.where("promotion_id % 2 = 0"))
    assert spark.read.parquet(out).where("promotion_id % 2 != 0").count() == 0
    run(promotion)  # no new sales
    expected = bag(reporting.monthly_sales_split(spark, src))
    assert bag(spark.read.parquet(out)) == expected
    run(promotion.withColumn("cost", F.lit(1).cast("decimal(12,4)")))
    assert {r[0] for r in spark.read.parquet(out).select("cost").distinct().collect()} == {1.0}
    run(promotion, f"{scratch}/new_ck")  # a new checkpoint replaces the old output
    assert bag(spark.read.parquet(out)) == expected


def test_landed_split_stream_follows_a_new_initial_load(spark, data_root, scratch):
    from promolake.plans import loading

    sources = loading.read_sources(spark, f"{data_root}/sf0.001")
    landing, ck, out = f"{scratch}/landing", f"{scratch}/ck", f"{scratch}/split"
    total = lambda: spark.read.parquet(out).selectExpr("sum(weekday_sales)").first()[0]
    loading.land_snapshots(spark, sources, landing)
    jobs.stream_landed_split(spark, landing, ck, out)
    first = total()
    loading.land_snapshots(spark, sources, landing)
    jobs.stream_landed_split(spark, landing, ck, out)
    assert total() == pytest.approx(first)
    jobs.stream_landed_split(spark, landing, f"{scratch}/new_ck", out)
    assert total() == pytest.approx(first)


def test_top_promotion_takes_promotions_that_arrive_after_their_sales(spark, parts, scratch):
    src, schema, folders = parts
    inbox, ck, out = f"{scratch}/inbox", f"{scratch}/ck", f"{scratch}/out"
    os.makedirs(inbox)
    store, days, promotion = dims(spark, src)
    run = lambda known: jobs.stream_top_promotion(jobs.file_stream(spark, inbox, schema), store, days, known, ck, out)
    run(promotion)  # no sales at all yet
    assert spark.read.parquet(out).count() == 0
    arrive(spark, folders, inbox, 6)
    run(promotion.limit(0))
    assert spark.read.parquet(out).count() == 0
    run(promotion)  # no new sales
    assert bag(spark.read.parquet(out)) == bag(reporting.top_promotion(spark, src))


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
def test_corrected_split_after_each_run(spark, data_root, scratch, source):
    src = f"{data_root}/{source}"
    versions = read_table(spark, src, "sales_versions")
    # later batches arrive first, and the first arrival comes again at the end
    late = F.col("batch_id") > 15
    arrivals = [versions.where(late), versions.where(~late & (F.col("sale_id") % 2 == 0)), versions.where(~late | late.isNull()), versions.where(late)]
    inbox, seen = f"{scratch}/inbox", None
    for i, rows in enumerate(arrivals):
        rows.repartition(2).write.parquet(f"{inbox}/a{i}")
        jobs.stream_corrected_split(jobs.file_stream(spark, f"{inbox}/*", versions.schema, 1), *dims(spark, src), f"{scratch}/ck", f"{scratch}/out")
        seen = rows if seen is None else seen.unionByName(rows)
        expected = published_split(corrections.split_of_versions(seen, *dims(spark, src)))
        assert bag(spark.read.parquet(f"{scratch}/out")) == bag(expected)
