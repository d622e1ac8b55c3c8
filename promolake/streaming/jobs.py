"""Streaming jobs: the monthly split, enrichment, validation, hourly counts and more.

Each job reads a file stream (a folder the extract appends to), joins static
dimensions and keeps its state in the checkpoint folder, so a stopped job
resumes where it left off without losing or double-counting rows.  No
watermark drops late rows: old sale days arrive with new change stamps, so
every month stays open.  Aggregate state is bounded by the dimensions (one row
per region, promotion and month, or per hour of change time), except for corrected
sales, whose state holds the landed versions of each sale.

Results are published at fixed paths, where each micro-batch replaces them: any
reader of Parquet finds each row once.  Validated rows replace the folder of their
micro-batch.  The monthly splits are published from partial sums kept beside them,
which hold nothing of the promotion, so late and edited promotions count at the next
publication.  The first micro-batch of a new checkpoint starts everything afresh, and
replaying one after a crash replaces what the first attempt wrote.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promolake.functions.columns import add_or_null, is_known_day, is_weekday, is_weekend, null_safe_join_condition
from promolake.operators import reports
from promolake.operators.corrections import add_changes, split_changes, sums_of_changes
from promolake.operators.enrich import enrich_sales, located_sales
from promolake.operators.quality import validate_sales
from promolake.operators.split import attach_cost, finish_split, published_split, split_sums
from promolake.operators.versions import latest_version, version_order
from promolake.schemas import SALES_COLUMNS, SPLIT_KEY
from promolake.sources.landing import COMMIT_DDL, LandingZone
from promolake.sources.outputs import fold_sums, newest_state, state_before, typed_sums, write_turn


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def publish(df: DataFrame, output: str) -> None:
    """Make ``df`` the whole content of the Parquet table at ``output``."""
    df.write.mode("overwrite").parquet(output)


def published(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """The table at ``output``; empty when nothing was published there yet."""
    try:
        return spark.read.parquet(output)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_until_caught_up(stream_writer, checkpoint: str, once: bool = True, interval: str | None = None):
    """Start the query with its checkpoint.

    With ``once`` it processes everything available, stops and returns the
    finished query; otherwise it keeps running, on a processing-time trigger
    of ``interval`` (for example ``"1 minute"``) when given, and the running
    query is returned for the caller to stop.
    """
    writer = stream_writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def found_rows(query) -> bool:
    """Whether a finished query read any rows in this run."""
    return any(p.numInputRows for p in query.recentProgress)


# --- monthly split -----------------------------------------------------------

def stream_monthly_sales_split(
    sales_stream: DataFrame,
    store: DataFrame,
    time_by_day: DataFrame,
    promotion: DataFrame,
    checkpoint: str,
    output: str,
    once: bool = True,
    interval: str | None = None,
):
    """Keep the published monthly split at ``output`` current as sales arrive.

    State is the weekday and weekend partial sums per split key.  In update mode each
    micro-batch hands over only the keys it changed, with their full current sums.
    These take the place of the older ones below ``{output}_sums``.  The split is
    published from all sums and ``promotion``; a run with ``once`` also publishes when no
    sales arrived, as promotions may have.
    """
    sums = typed_sums(split_sums(located_sales(sales_stream, store, time_by_day)))

    def publish_split(stored: DataFrame) -> None:
        publish(published_split(finish_split(attach_cost(stored, promotion))), output)

    def update(batch: DataFrame, batch_id: int) -> None:
        old = state_before(batch.sparkSession, f"{output}_sums", batch_id, sums.schema)
        kept = old.join(batch, null_safe_join_condition(old, batch, SPLIT_KEY), "left_anti")
        publish_split(write_turn(batch.unionByName(kept), f"{output}_sums", batch_id))

    query = run_until_caught_up(sums.writeStream.outputMode("update").foreachBatch(update), checkpoint, once, interval)
    if once and not found_rows(query):
        publish_split(newest_state(sales_stream.sparkSession, f"{output}_sums", sums.schema))
    return query


# --- top promotion -----------------------------------------------------------

def stream_top_promotion(
    sales_stream: DataFrame,
    store: DataFrame,
    time_by_day: DataFrame,
    promotion: DataFrame,
    checkpoint: str,
    output: str,
    once: bool = True,
    interval: str | None = None,
):
    """Keep each region's best-selling promotion(s) at ``output`` current.

    State is one row per (region, promotion): its weekday and weekend sums.
    A promotion's all-time weekday total is 0 when it has other sales and NULL
    when it has no non-null sales at all, as in the monthly reports.  The sums are
    kept at ``{output}_sums`` without the promotion; a run with ``once`` publishes also
    when no sales arrived, as promotions may have.
    """
    rows = located_sales(sales_stream, store, time_by_day)
    sales = F.col("store_sales")
    state = (
        rows.where(is_known_day("the_day"))
        .groupBy("region_id", "promotion_id")
        .agg(
            F.sum(F.when(is_weekday("the_day"), sales)).alias("weekday_sum"),
            F.sum(F.when(is_weekend("the_day"), sales)).alias("weekend_sum"),
        )
    )
    costs = promotion.select("promotion_id", "cost")

    def publish_top() -> None:
        sums = published(sales_stream.sparkSession, f"{output}_sums", state.schema)
        none = F.col("weekday_sum").isNull() & F.col("weekend_sum").isNull()
        zero = F.lit(0).cast("decimal(22,4)")
        totals = sums.join(costs, "promotion_id").select(
            "region_id", "promotion_id", "cost",
            F.when(none, None).otherwise(F.coalesce("weekday_sum", zero)).alias("total_weekday_sales"),
            F.when(none, None).otherwise(F.coalesce("weekend_sum", zero)).alias("total_weekend_sales"),
        ).withColumn("total_sales", add_or_null("total_weekday_sales", "total_weekend_sales"))
        top = reports.top_per_region(totals, "total_sales", 1)
        publish(top.select(
            F.col("region_id").cast("int"), F.col("promotion_id").cast("int"),
            F.col("cost").cast("double"), F.col("total_sales").cast("double"),
        ), output)

    def update(batch: DataFrame, batch_id: int) -> None:
        publish(batch, f"{output}_sums")
        publish_top()

    query = run_until_caught_up(state.writeStream.outputMode("complete").foreachBatch(update), checkpoint, once, interval)
    if once and not found_rows(query):
        publish_top()
    return query


# --- split of corrected sales --------------------------------------------------

COUNTED_COLUMNS = ("store_id", "time_id", "promotion_id", "store_sales")


def sale_changes(versions_stream: DataFrame) -> DataFrame:
    """What each micro-batch changes: the newest version of its sales with ``sign`` 1, the newest before it with -1.

    State is the landed versions of each ``sale_id``, each with the time of its
    micro-batch, which a replay keeps.  Only the columns that decide where and how much a
    sale counts are stored; the other sales columns are null.
    """
    now = F.current_timestamp()  # one value for a whole micro-batch
    version = F.struct(version_order().alias("order"), F.struct(*COUNTED_COLUMNS).alias("sale"), "arrival")
    landed = versions_stream.withColumn("arrival", now).groupBy("sale_id").agg(F.collect_set(version).alias("versions"))
    before = F.array_max(F.filter("versions", lambda v: v["arrival"] != F.col("now")))
    signed = F.array(
        F.struct(F.array_max("versions")["sale"].alias("sale"), F.lit(1).alias("sign")),
        F.struct(before["sale"].alias("sale"), F.lit(-1).alias("sign")))
    unused = [F.lit(None).alias(c) for c in SALES_COLUMNS if c not in COUNTED_COLUMNS]
    return landed.withColumn("now", now).select(F.inline(signed)).where("sale is not null").select("sale.*", "sign", *unused)


def stream_corrected_split(
    versions_stream: DataFrame,
    store: DataFrame,
    time_by_day: DataFrame,
    promotion: DataFrame,
    checkpoint: str,
    output: str,
    once: bool = True,
    interval: str | None = None,
):
    """Keep the monthly split at ``output`` current as new sales and edits of earlier ones arrive in any order.

    Micro-batch n adds its changes to the sums that n - 1 left and writes them to the
    other of two folders, ``{output}_sums/0`` and ``{output}_sums/1``.  A replay of n
    after a crash so starts from the same sums again.  They hold one row per split key,
    as the published split does.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = split_changes(located_sales(batch, store, time_by_day, keep=("sign",)))
        if batch_id:
            changes = changes.unionByName(spark.read.parquet(f"{output}_sums/{(batch_id - 1) % 2}"))
        sums = f"{output}_sums/{batch_id % 2}"
        publish(add_changes(changes), sums)
        publish(published_split(finish_split(attach_cost(sums_of_changes(spark.read.parquet(sums)), promotion))), output)

    return run_until_caught_up(sale_changes(versions_stream).writeStream.outputMode("update").foreachBatch(update), checkpoint, once, interval)


# --- enrichment --------------------------------------------------------------

def stream_enrich_sales(
    sales_stream: DataFrame,
    store: DataFrame,
    time_by_day: DataFrame,
    promotion: DataFrame,
    checkpoint: str,
    output: str,
    once: bool = True,
    interval: str | None = None,
):
    """Append enriched rows to the Parquet dataset at ``output``, exactly once.

    The file sink records committed files in its own log, which readers of
    ``output`` honour, so a batch replayed after a crash is never read twice.
    """
    enriched = enrich_sales(sales_stream, store, time_by_day, promotion)
    writer = enriched.writeStream.format("parquet").outputMode("append").partitionBy("the_year").option("path", output)
    return run_until_caught_up(writer, checkpoint, once, interval)


# --- validation --------------------------------------------------------------

def stream_validate_sales(
    sales_stream: DataFrame,
    store: DataFrame,
    time_by_day: DataFrame,
    promotion: DataFrame,
    checkpoint: str,
    clean_output: str,
    quarantine_output: str,
    once: bool = True,
    interval: str | None = None,
):
    """Route each arriving sale row to the clean or the quarantine sink, with reasons.

    Each sink is a Parquet table partitioned by micro-batch id; a replay of batch n
    after a crash replaces exactly partition n.
    """
    validated = validate_sales(sales_stream, store, time_by_day, promotion)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        clean = F.size("reject_reasons") == 0
        for rows, sink in ((batch.where(clean), clean_output), (batch.where(~clean), quarantine_output)):
            writer = rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").partitionBy("batch_id")
            writer.option("partitionOverwriteMode", "dynamic" if batch_id else "static").parquet(sink)
        batch.unpersist()

    return run_until_caught_up(validated.writeStream.foreachBatch(route), checkpoint, once, interval)


# --- hourly change counts ----------------------------------------------------

def stream_hourly_change_counts(
    sales_stream: DataFrame, checkpoint: str, output: str, once: bool = True, interval: str | None = None
):
    """Changed sale rows and their sales per whole UTC hour of change time.

    Tumbling one-hour windows on ``last_update``; no watermark, so a row
    counts however late it arrives.  State is one row per hour.
    """
    counts = (
        sales_stream.where(F.col("last_update").isNotNull())
        .groupBy(F.window("last_update", "1 hour"))
        .agg(F.count(F.lit(1)).alias("change_rows"), F.sum("store_sales").alias("total_sales"))
    )

    def publish_counts(batch: DataFrame, batch_id: int) -> None:
        publish(batch.select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "change_rows",
            F.col("total_sales").cast("decimal(22,4)").alias("total_sales"),
        ), output)

    return run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(publish_counts), checkpoint, once, interval)


# --- current promotions ------------------------------------------------------

def stream_promotion_latest(
    versions_stream: DataFrame, checkpoint: str, output: str, once: bool = True, interval: str | None = None
):
    """Maintain the current promotion table at ``output`` from landed versions in any order.

    State keeps the newest version per promotion by the landing order (stamp,
    then batch); an older version arriving later never replaces it.
    """
    payload = [c for c in versions_stream.columns if c != "promotion_id"]
    latest = versions_stream.groupBy("promotion_id").agg(
        F.max_by(F.struct(*payload), version_order()).alias("v")
    )

    def publish_latest(batch: DataFrame, batch_id: int) -> None:
        publish(batch.select("promotion_id", *[F.col(f"v.{c}").alias(c) for c in payload]), output)

    return run_until_caught_up(latest.writeStream.outputMode("complete").foreachBatch(publish_latest), checkpoint, once, interval)


# --- split from the landing zone ----------------------------------------------

def stream_landed_split(
    spark: SparkSession, root: str, checkpoint: str, output: str, once: bool = True, interval: str | None = None
):
    """Keep the published monthly split current from sales batches as they are committed.

    The stream reads the commit records of the landed sales, never the data
    folders, so a batch is processed only once it is committed and an
    uncommitted attempt is never seen.  Each micro-batch reads the newly
    committed batches and adds their partial sums to those of the generation below
    ``{output}_sums``.  The split is published from the sums of the
    current generation with the newest landed version of each promotion, also when a
    run with ``once`` finds no new sales.  Store and calendar come from the
    generation's landed snapshots.
    """
    zone = LandingZone(spark, root)
    generation = zone.require_generation()
    commits = spark.readStream.schema(COMMIT_DDL + ", batch_id INT").json(
        f"{zone.table_dir(generation, 'sales_fact_all')}/_commits"
    )
    stored = f"{output}_sums/generation={generation}"
    store = zone.read(generation, "store").drop("batch_id")
    days = zone.read(generation, "time_by_day").drop("batch_id")

    def sums_of(sales: DataFrame) -> DataFrame:
        return typed_sums(split_sums(located_sales(sales, store, days)))

    schema = sums_of(zone.read(generation, "sales_fact_all")).schema

    def publish_split(sums: DataFrame) -> None:
        promotion = latest_version(LandingZone(spark, root).read(generation, "promotion")).drop("batch_id")
        publish(published_split(finish_split(attach_cost(sums, promotion))), output)

    def process(batch: DataFrame, batch_id: int) -> None:
        ids = sorted({int(r["batch_id"]) for r in batch.select("batch_id").distinct().collect()})
        sums = sums_of(LandingZone(spark, root).read(generation, "sales_fact_all", ids)) if ids else spark.createDataFrame([], schema)
        publish_split(fold_sums(sums, stored, batch_id))

    query = run_until_caught_up(commits.writeStream.foreachBatch(process), checkpoint, once, interval)
    if once and not found_rows(query):
        publish_split(newest_state(spark, stored, schema))
    return query
