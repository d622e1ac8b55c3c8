"""Bring a copy of a table back in line with its source, comparing rows only where checksums differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16


def checksums(table: DataFrame, key: str, columns: list[str], buckets: int) -> DataFrame:
    """Rows and two checksums of each bucket of keys; no row leaves its task for them."""
    nulls = F.array(*(F.col(c).isNull() for c in columns))  # hashing passes nulls over
    return table.groupBy(bucket(key, buckets)).agg(
        F.count("*").alias("n"), *(F.bit_xor(F.xxhash64(F.lit(i), nulls, *columns)).alias(f"sum_{i}") for i in (1, 2)))


def bucket(key: str, buckets: int) -> F.Column:
    """The bucket of a key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")


def row_differences(copy: DataFrame, source: DataFrame, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Rows that differ between two tables with the columns of ``source``, unique in ``key``.

    Returns the key, ``change``: inserted (missing in the copy), deleted or changed, and
    both rows as ``landed`` and ``current``, null where missing.  Only rows in buckets
    whose checksums differ are shuffled and compared.
    """
    columns = source.columns
    sums = [checksums(t, key, columns, buckets) for t in (copy, source)]
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("n", "sum_1", "sum_2")]
    differing = sums[0].alias("a").join(sums[1].alias("b"), F.col("a.bucket") == F.col("b.bucket"), "full").where(
        ~(same[0] & same[1] & same[2])).select(F.coalesce("a.bucket", "b.bucket").alias("bucket"))

    def rows(table: DataFrame, name: str) -> DataFrame:
        some = table.withColumn("bucket", bucket(key, buckets)).join(F.broadcast(differing), "bucket", "left_semi")  # a number for each bucket
        return some.select(key, F.struct(*columns).alias(name))

    both = rows(copy, "landed").join(rows(source, "current"), key, "full")
    change = F.when(F.col("landed").isNull(), "inserted").when(F.col("current").isNull(), "deleted").otherwise("changed")
    return both.where(~F.col("landed").eqNullSafe(F.col("current"))).select(key, change.alias("change"), "landed", "current")


def apply_differences(copy: DataFrame, differences: DataFrame, key: str) -> DataFrame:
    """The copy after all differences: equal to the source."""
    kept = copy.join(differences.select(key), key, "left_anti").select(*copy.columns)
    return kept.unionByName(differences.where("current is not null").select("current.*"))
