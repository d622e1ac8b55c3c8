"""The Avro landing zone: snapshots and deltas of source tables, with commit records.

Layout below a landing root::

    _generations/generation=<g>/           completion record of an initial load
    generation=<g>/<table>/batch_id=<n>/attempt=<a>/part-*.avro
    generation=<g>/<table>/_commits/batch_id=<n>/part-*.json
    _published/run=<r>/                    which batches a publish used

A batch becomes visible only when its commit record exists.  The record holds
the attempt folder that was written, the row count and the batch's greatest
``last_update`` (its mark, in epoch microseconds), so data and mark appear
together.  A crash before the commit leaves an attempt folder nobody reads, and
the rerun writes the same batch again under a new attempt.  A commit record is
written with ``errorifexists``, so a batch can never be committed twice.

An initial load starts a new generation and writes its completion record only
after all tables have landed; readers use the newest complete generation, so
earlier landed data is discarded without deleting anything.  One writer per
landing root is assumed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from promolake.session import run_id

# Spark's built-in Avro source, named by class: the short name "avro" is only
# registered when the Avro module's service file is on the classpath.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

COMMIT_DDL = "attempt STRING, row_count BIGINT, mark_micros BIGINT"
GENERATION_DDL = "completed_micros BIGINT"
PUBLISH_DDL = "generation STRING, batches STRING"

STAMP_COLUMN = "last_update"


class LandingError(RuntimeError):
    """Raised when the landing zone lacks what a job needs (no load, no batch)."""


@dataclass(frozen=True)
class BatchCommit:
    table: str
    batch_id: int
    attempt: str
    row_count: int
    mark_micros: int | None


def _read_records(spark: SparkSession, path: str, ddl: str) -> list:
    """Small metadata records below ``path``; none when the folder does not exist."""
    try:
        return spark.read.schema(ddl).json(path).collect()
    except AnalysisException as exc:
        if (exc.getCondition() or "").startswith("PATH_NOT_FOUND"):
            return []
        raise


def _write_record(spark: SparkSession, path: str, ddl: str, values: tuple) -> None:
    spark.createDataFrame([values], ddl).coalesce(1).write.mode("errorifexists").json(path)


class LandingZone:
    """Batches of source tables below ``root``, readable once committed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commit_cache: dict[str, dict[str, list[BatchCommit]]] = {}

    # generations -----------------------------------------------------------
    def current_generation(self) -> str | None:
        """The newest generation whose initial load completed, if any."""
        rows = _read_records(self.spark, f"{self.root}/_generations", "generation STRING, " + GENERATION_DDL)
        done = sorted(r["generation"] for r in rows if r["generation"])
        return done[-1] if done else None

    def require_generation(self) -> str:
        gen = self.current_generation()
        if gen is None:
            raise LandingError(f"no complete initial load below {self.root}")
        return gen

    def new_generation(self) -> str:
        return run_id()

    def complete_generation(self, generation: str) -> None:
        import time

        _write_record(
            self.spark,
            f"{self.root}/_generations/generation={generation}",
            GENERATION_DDL,
            (int(time.time() * 1_000_000),),
        )

    # batches ---------------------------------------------------------------
    def table_dir(self, generation: str, table: str) -> str:
        return f"{self.root}/generation={generation}/{table}"

    def _generation_commits(self, generation: str) -> dict[str, list[BatchCommit]]:
        """Commit records of every table of a generation, read in one small job and cached.

        The cache is dropped whenever this zone commits a batch.
        """
        if generation not in self._commit_cache:
            pattern = f"{self.root}/generation={generation}/*/_commits/batch_id=*"
            try:
                df = self.spark.read.schema(COMMIT_DDL).json(pattern).select(
                    "*", F.input_file_name().alias("_file")
                )
                rows = df.collect()
            except AnalysisException as exc:
                if not (exc.getCondition() or "").startswith("PATH_NOT_FOUND"):
                    raise
                rows = []
            by_table: dict[str, list[BatchCommit]] = {}
            for r in rows:
                parts = r["_file"].split("/")
                table = parts[-4]
                batch = int(parts[-2].split("=", 1)[1])
                by_table.setdefault(table, []).append(
                    BatchCommit(table, batch, r["attempt"], int(r["row_count"]), r["mark_micros"])
                )
            self._commit_cache[generation] = {
                t: sorted(cs, key=lambda c: c.batch_id) for t, cs in by_table.items()
            }
        return self._commit_cache[generation]

    def commits(self, generation: str, table: str) -> list[BatchCommit]:
        """Committed batches of ``table``, oldest first."""
        return list(self._generation_commits(generation).get(table, []))

    def mark_micros(self, generation: str, table: str) -> int | None:
        """The table's high-water mark: the greatest mark of its committed batches."""
        marks = [c.mark_micros for c in self.commits(generation, table) if c.mark_micros is not None]
        return max(marks) if marks else None

    def last_batch_id(self, generation: str, table: str) -> int | None:
        ids = [c.batch_id for c in self.commits(generation, table)]
        return max(ids) if ids else None

    def land(
        self,
        df: DataFrame,
        generation: str,
        table: str,
        batch_id: int,
        commit_empty: bool = True,
    ) -> BatchCommit | None:
        """Write ``df`` as batch ``batch_id`` of ``table`` and commit it.

        Row count and mark are observed during the single write, so the source
        is read once and the mark describes exactly the rows written.  An empty
        batch is committed only when ``commit_empty`` is set (a snapshot);
        otherwise nothing becomes visible and None is returned.
        """
        attempt = run_id()
        path = f"{self.table_dir(generation, table)}/batch_id={batch_id}/attempt={attempt}"
        metrics = [F.count(F.lit(1)).alias("row_count")]
        if STAMP_COLUMN in df.columns:
            metrics.append(F.max(F.unix_micros(F.col(STAMP_COLUMN))).alias("mark_micros"))
        observation = Observation(f"land-{table}-{batch_id}-{attempt}")
        df.observe(observation, *metrics).write.format(AVRO_FORMAT).save(path)
        seen = observation.get
        row_count = int(seen.get("row_count", 0))
        mark = seen.get("mark_micros")
        if row_count == 0 and not commit_empty:
            return None
        _write_record(
            self.spark,
            f"{self.table_dir(generation, table)}/_commits/batch_id={batch_id}",
            COMMIT_DDL,
            (attempt, row_count, mark),
        )
        self._commit_cache.pop(generation, None)
        return BatchCommit(table, batch_id, attempt, row_count, mark)

    def land_batches(self, df: DataFrame, generation: str, table: str, batch_column: str = "batch_id") -> list[BatchCommit]:
        """Land a table that already carries its batch ids, all batches in one write.

        Used to import a landing log kept elsewhere; every batch present in
        ``df`` is committed with its own row count and mark.  Batches that are
        already committed are skipped, so a load can be run again.
        """
        known = [c.batch_id for c in self.commits(generation, table)]
        df = df.where(~F.col(batch_column).isin(known)) if known else df
        attempt = run_id()
        tdir = self.table_dir(generation, table)
        data = df.withColumn("attempt", F.lit(attempt))
        data.write.format(AVRO_FORMAT).partitionBy(batch_column, "attempt").mode("append").save(tdir)
        stamp = F.max(F.unix_micros(F.col(STAMP_COLUMN))) if STAMP_COLUMN in df.columns else F.lit(None).cast("bigint")
        records = (
            df.groupBy(batch_column)
            .agg(F.count(F.lit(1)).alias("row_count"), stamp.alias("mark_micros"))
            .select(F.col(batch_column).alias("batch_id"), F.lit(attempt).alias("attempt"), "row_count", "mark_micros")
        )
        records.write.partitionBy("batch_id").mode("append").json(f"{tdir}/_commits")
        self._commit_cache.pop(generation, None)
        return self.commits(generation, table)

    def read(self, generation: str, table: str, batch_ids=None) -> DataFrame:
        """Every committed batch of ``table`` as one table with a ``batch_id`` column.

        Repeated rows and old versions are kept; attempts without a commit
        record are never read.  One scan covers all batches, or only
        ``batch_ids`` when given.
        """
        commits = self.commits(generation, table)
        if batch_ids is not None:
            wanted = set(batch_ids)
            commits = [c for c in commits if c.batch_id in wanted]
        if not commits:
            raise LandingError(f"table {table!r} has no committed batch in generation {generation}")
        tdir = self.table_dir(generation, table)
        paths = [f"{tdir}/batch_id={c.batch_id}/attempt={c.attempt}" for c in commits]
        landed = self.spark.read.format(AVRO_FORMAT).option("basePath", tdir).load(paths)
        data_columns = [c for c in landed.columns if c not in ("batch_id", "attempt")]
        return landed.select(*data_columns, F.col("batch_id").cast("bigint").alias("batch_id"))

    # publishing ------------------------------------------------------------
    def record_publish(self, generation: str, batches: dict[str, int | None]) -> None:
        """Remember which landed batches the published output was built from."""
        text = ",".join(f"{t}:{batches[t]}" for t in sorted(batches))
        _write_record(self.spark, f"{self.root}/_published/run={run_id()}", PUBLISH_DDL, (generation, text))

    def publishes(self) -> list[tuple[str, str]]:
        """Generation and landed batches of every publish, oldest first."""
        rows = _read_records(self.spark, f"{self.root}/_published", "run STRING, " + PUBLISH_DDL)
        return [(r["generation"], r["batches"]) for r in sorted(rows, key=lambda r: r["run"])]

    def landed_batches(self, generation: str, tables) -> dict[str, int | None]:
        return {t: self.last_batch_id(generation, t) for t in tables}

    @staticmethod
    def batches_text(batches: dict[str, int | None]) -> str:
        return ",".join(f"{t}:{batches[t]}" for t in sorted(batches))
