"""Initial and incremental loads into the Avro landing zone, and the end-to-end refresh.

Sources are DataFrames keyed by table name: a JDBC extract
(:mod:`promolake.sources.jdbc`) in production, Parquet files in tests.  Each
changed table is read once per load; its row count and mark are observed
during the same write.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.functions.columns import from_epoch_micros
from promolake.operators.changes import changed_between, high_water_mark, mark_literal
from promolake.operators.enrich import enriched_rows, located_sales
from promolake.operators.split import attach_cost, finish_split, split_sums
from promolake.operators.versions import latest_version
from promolake.plans.reporting import publish_split
from promolake.session import job_dir
from promolake.sources.jdbc import greatest_stamp, snapshot_scan
from promolake.sources.landing import BatchCommit, LandingError, LandingZone
from promolake.sources.outputs import fold_sums, replace_partitions
from promolake.sources.serving import read_serving
from promolake.sources.tables import read_table

SOURCE_TABLES = ("sales_fact_all", "promotion", "store", "time_by_day")
CHANGING_TABLES = ("sales_fact_all", "promotion")
LOAD_RESULT_DDL = "table_name STRING, batch_id BIGINT, row_count BIGINT, mark_micros BIGINT"


def read_sources(spark: SparkSession, source_dir: str, tables=SOURCE_TABLES) -> dict[str, DataFrame]:
    return {t: read_table(spark, source_dir, t) for t in tables}


#: The whole-number column by which each table is read in ranges.
RANGE_KEYS = {"sales_fact_all": "time_id", "promotion": "promotion_id", "store": "store_id", "time_by_day": "time_id"}


def read_database(spark: SparkSession, url: str, partitions: int, properties: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """The source tables behind a JDBC connection, each read in ``partitions`` parallel ranges.

    The database first tells the greatest stamp of each changing table, where all its
    ranges end, so no range shows a later row that another has missed.
    """

    def table(name: str) -> DataFrame:
        last = greatest_stamp(spark, url, name, properties) if name in CHANGING_TABLES else None
        return stamped_until(snapshot_scan(spark, url, name, RANGE_KEYS[name], partitions, properties), last)

    return {t: table(t) for t in SOURCE_TABLES}


def _result(spark: SparkSession, commits: list[BatchCommit]) -> DataFrame:
    rows = [(c.table, c.batch_id, c.row_count, c.mark_micros) for c in commits]
    df = spark.createDataFrame(rows, LOAD_RESULT_DDL)
    return df.select("table_name", "batch_id", "row_count", from_epoch_micros("mark_micros").alias("mark"))


# --- initial load -----------------------------------------------------------

def stamped_until(table: DataFrame, upto: datetime | int | None) -> DataFrame:
    """Rows stamped up to ``upto`` (epoch microseconds or a time) or not at all; every row without ``upto``."""
    if upto is None or "last_update" not in table.columns:
        return table
    return table.where(F.col("last_update").isNull() | (F.col("last_update") <= mark_literal(upto)))


def land_snapshots(spark: SparkSession, sources: Mapping[str, DataFrame], root: str, upto: datetime | None = None) -> DataFrame:
    """Start a new generation and land each source table whole as batch 0.

    Each table is read once.  Rows stamped after ``upto`` are left to the next load, so
    that parallel reads of a growing table agree where to end; :func:`read_database`
    bounds its tables itself.  The generation is marked complete only after all tables
    landed, so a crash midway leaves the previous generation current.
    """
    zone = LandingZone(spark, root)
    generation = zone.new_generation()
    commits = _in_parallel([
        lambda t=t: zone.land(stamped_until(sources[t], upto), generation, t, 0, commit_empty=True) for t in SOURCE_TABLES])
    zone.complete_generation(generation)
    return _result(spark, commits)


def _in_parallel(tasks):
    """Run independent Spark actions from threads so their jobs share the cluster; keep order."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


# What a bootstrap lands: every source row as batch 0, with each table's greatest stamp.
INITIAL_LOAD_SQL = """
SELECT 'sales_fact_all' AS table_name, CAST(0 AS BIGINT) AS batch_id, count(*) AS row_count,
       max(last_update) AS mark FROM sales_fact_all
UNION ALL SELECT 'promotion', 0, count(*), max(last_update) FROM promotion
UNION ALL SELECT 'store', 0, count(*), CAST(NULL AS TIMESTAMPTZ) FROM store
UNION ALL SELECT 'time_by_day', 0, count(*), CAST(NULL AS TIMESTAMPTZ) FROM time_by_day"""


def initial_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Bootstrap the landing zone at ``root`` (a new folder when not given)."""
    return land_snapshots(spark, read_sources(spark, source_dir), root or job_dir(spark, "initial_load"))


# --- incremental load -------------------------------------------------------

def land_changes(spark: SparkSession, sources: Mapping[str, DataFrame], root: str, upto: datetime | None = None) -> DataFrame:
    """Land rows changed since each table's committed mark as the table's next batch.

    The delta is every row stamped strictly after the mark (every stamped row
    when the mark is NULL), up to ``upto`` where a growing table needs an end (see
    :func:`land_snapshots`).  Each table is read once.  An empty delta commits nothing.
    Data and new mark are committed together, so a rerun after a crash lands the delta once.
    Fails with :class:`LandingError` before writing when no initial load exists.
    """
    zone = LandingZone(spark, root)
    generation = zone.require_generation()
    plans = []
    for table in CHANGING_TABLES:
        mark = zone.mark_micros(generation, table)
        last = zone.last_batch_id(generation, table)
        if last is None:
            raise LandingError(f"table {table!r} was not bootstrapped in generation {generation}")
        plans.append((table, changed_between(sources[table], mark, upto), last + 1))
    commits = _in_parallel([
        lambda p=p: zone.land(p[1], generation, p[0], p[2], commit_empty=False) for p in plans
    ])
    return _result(spark, [c for c in commits if c is not None])


def incremental_load(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Land the sales and promotion changes found in ``source_dir`` below ``root``."""
    return land_changes(spark, read_sources(spark, source_dir, CHANGING_TABLES), root)


# --- marks ------------------------------------------------------------------

def high_water_marks(spark: SparkSession, source_dir: str, marks: Mapping[str, object] | None = None) -> DataFrame:
    """Per changing table: rows stamped after its mark and the greatest such stamp."""
    marks = marks or {}
    out = None
    for table in CHANGING_TABLES:
        one = high_water_mark(read_table(spark, source_dir, table), table, marks.get(table))
        out = one if out is None else out.unionByName(one)
    return out


# --- refresh ----------------------------------------------------------------

def _parse_batches(text: str) -> dict[str, int | None]:
    out = {}
    for item in text.split(","):
        if item:
            table, batch = item.split(":")
            out[table] = None if batch == "None" else int(batch)
    return out


PROMOTION_MODES = ("latest", "append")

#: What the refreshed fact keeps of each promoted sale; the promotion's own columns are joined on reading.
LOCATED_COLUMNS = ("promotion_id", "region_id", "the_year", "the_month", "the_day", "last_update", "store_sales")


def landed_promotions(zone: LandingZone, generation: str, mode: str = "latest") -> DataFrame:
    """The promotion dimension from the landing log.

    ``latest`` keeps the newest landed version of each promotion, so an edited
    promotion counts once with its current cost.  ``append`` keeps every
    landed version, as the original pipeline did: an edited promotion's
    sales then count once per landed version.
    """
    if mode not in PROMOTION_MODES:
        raise ValueError(f"promotion mode must be one of {PROMOTION_MODES}")
    landed = zone.read(generation, "promotion")
    return (latest_version(landed) if mode == "latest" else landed).drop("batch_id")


def update_published_data(
    spark: SparkSession, zone: LandingZone, generation: str, done: dict, out: str, promotion_mode: str = "latest", turn: int = 0
) -> DataFrame:
    """Bring the located sales and the partial sums up to date; return the split.

    Sales batches not yet processed are joined to store and calendar and written once, as
    plain Parquet partitioned by ``batch_id``; their partial sums come from the rows just
    written and are added to those of the publish before, ``turn - 1``.  Processing a
    batch again after a crash replaces it instead of adding it twice.  Neither output
    holds anything of the promotion: its cost is attached on reading, and an edited
    promotion rewrites no sales.
    """
    store = zone.read(generation, "store").drop("batch_id")
    days = zone.read(generation, "time_by_day").drop("batch_id")
    seen = done.get("sales_fact_all")
    fresh = [c.batch_id for c in zone.commits(generation, "sales_fact_all") if seen is None or c.batch_id > seen]

    located = located_sales(zone.read(generation, "sales_fact_all", fresh or None), store, days, ("batch_id",)).select(*LOCATED_COLUMNS, "batch_id")
    if fresh:
        located = replace_partitions(located, f"{out}/sales", "batch_id")
    sums = fold_sums(split_sums(located.where(F.col("batch_id").isin(fresh))), f"{out}/sums", turn)
    return finish_split(attach_cost(sums, landed_promotions(zone, generation, promotion_mode)))


def refresh_from(
    spark: SparkSession, sources: Mapping[str, DataFrame], root: str, serving: str, promotion_mode: str = "latest"
) -> DataFrame:
    """One scheduled run: bootstrap or increment, then bring the published split up to date.

    * No complete initial load below ``root``: run the initial load.
    * Otherwise run the incremental load; any error other than a missing
      bootstrap propagates and leaves landed data untouched.
    * When nothing new landed and the last publish used exactly the landed
      batches, stop and return the serving table as it is.
    * Otherwise process the batches not yet published (see
      :func:`update_published_data`), publish the split (CSV and serving
      table), then record which batches were used.  A run that failed after
      landing is finished by the next run even without new rows.

    Each run costs work in proportion to the new sales batches.
    ``promotion_mode`` chooses the promotion dimension (see
    :func:`landed_promotions`); keep one mode per landing root.
    """
    zone = LandingZone(spark, root)
    if zone.current_generation() is None:
        land_snapshots(spark, sources, root)
    else:
        land_changes(spark, sources, root)
    generation = zone.require_generation()
    batches = zone.landed_batches(generation, SOURCE_TABLES)
    published = zone.publishes()
    last = published[-1] if published else None
    if last == (generation, LandingZone.batches_text(batches)):
        return read_serving(spark, serving)
    done = _parse_batches(last[1]) if last and last[0] == generation else {}
    out = f"{root}/published/generation={generation}"
    turn = sum(g == generation for g, _ in published)
    split_df = update_published_data(spark, zone, generation, done, out, promotion_mode, turn)
    publish_split(spark, split_df, root, table_path=serving)
    zone.record_publish(generation, batches)
    return read_serving(spark, serving)


def read_published_enriched(spark: SparkSession, root: str, promotion_mode: str = "latest") -> DataFrame:
    """The enriched fact of the current generation: the sales :func:`refresh_from` keeps, with their promotion as landed now."""
    zone = LandingZone(spark, root)
    generation = zone.require_generation()
    sales = spark.read.parquet(f"{root}/published/generation={generation}/sales")
    return enriched_rows(sales.join(landed_promotions(zone, generation, promotion_mode), "promotion_id").select(sales["*"], "cost"))


def refresh(spark: SparkSession, source_dir: str, root: str, serving: str, promotion_mode: str = "latest") -> DataFrame:
    """:func:`refresh_from` with the four source tables read from ``source_dir``."""
    return refresh_from(spark, read_sources(spark, source_dir), root, serving, promotion_mode)
