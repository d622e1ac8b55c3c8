"""Tables that jobs write: plain Parquet folders that any reader finds complete, each row once."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from promolake.schemas import SPLIT_KEY

#: Sums keep this type however often they are added up.
SUM_TYPE = "decimal(38,4)"


def replace_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Make ``df`` the whole content of the table at ``path`` and return the table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Replace those partitions of the table at ``path`` that ``df`` has rows of, and return the table."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at ``path``; empty when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# --- state that takes turns -----------------------------------------------------
#
# What a run adds to the result of the one before lies in two folders, 0 and 1.  Turn n
# reads the folder that n - 1 wrote and replaces the other one, so a turn repeated after
# a crash starts from the same state again.

def write_turn(df: DataFrame, path: str, turn: int) -> DataFrame:
    """Store ``df`` as the state after ``turn`` and return it."""
    return replace_table(df.withColumn("turn", F.lit(turn)), f"{path}/{turn % 2}").drop("turn")


def state_before(spark: SparkSession, path: str, turn: int, schema: StructType) -> DataFrame:
    """The state that ``turn`` starts from: none for turn 0."""
    if not turn:
        return spark.createDataFrame([], schema)
    return stored_table(spark, f"{path}/{(turn - 1) % 2}", schema)


def newest_state(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The state after the last turn that was written."""
    with_turn = StructType([*schema.fields, StructField("turn", IntegerType())])
    both = stored_table(spark, f"{path}/0", with_turn).unionByName(stored_table(spark, f"{path}/1", with_turn))
    last = both.agg(F.max("turn")).first()[0]
    return both.where(F.col("turn") == last).drop("turn")


def typed_sums(sums: DataFrame) -> DataFrame:
    """Partial sums of the monthly split in the form in which they are stored."""
    return sums.select(*SPLIT_KEY, *(F.col(c).cast(SUM_TYPE).alias(c) for c in ("weekday_sum", "weekend_sum")))


def fold_sums(sums: DataFrame, path: str, turn: int) -> DataFrame:
    """Add partial sums of the monthly split to those of the turn before, and return all.

    They have one row for each region, promotion and month, and nothing of the promotion,
    whose cost may rise, fall or come later.
    """
    sums = typed_sums(sums)
    every = sums.unionByName(state_before(sums.sparkSession, path, turn, sums.schema))
    return write_turn(typed_sums(every.groupBy(*SPLIT_KEY).agg(F.sum("weekday_sum").alias("weekday_sum"), F.sum("weekend_sum").alias("weekend_sum"))), path, turn)
