"""Headerless CSV hand-off of the monthly split, written and bulk-loaded by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from promolake.schemas import SALES_AGG_COLUMNS, SALES_AGG_DDL
from promolake.session import job_dir

#: Files whose fields may hold line feeds are read whole, so exports keep them short.
FILE_ROWS = 1_000_000
CSV_OPTIONS = {
    "header": "false", "nullValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxRecordsPerFile": FILE_ROWS,
}


def _as_text(df: DataFrame, columns) -> DataFrame:
    """Every column as text; decimals print in plain notation (no exponent)."""
    out = []
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for c in columns:
        t = types[c]
        if isinstance(t, (DoubleType, FloatType)):
            # 4-place money carried as double prints exactly through its decimal form
            expr = F.col(c).cast("decimal(38,4)").cast("string")
        else:
            expr = F.col(c).cast("string")
        out.append(expr.alias(c))
    return df.select(*out)


def export_csv(df: DataFrame, path: str, columns=SALES_AGG_COLUMNS, files: int | None = None, sep: str = ",") -> str:
    """Replace the CSV export at ``path``, one line per row, no header; return the folder.

    Fields follow ``columns``; NULL is an empty field, an empty text a quoted one, and
    numbers are plain decimals.  By default the file count follows the data's
    partitions, so the export scales and a warehouse bulk load reads the whole
    folder; ``files`` merges the output into at most that many files (one, for
    a loader that takes a single file), without a shuffle.
    """
    text = _as_text(df, columns)
    options = CSV_OPTIONS | ({"maxRecordsPerFile": 0} if files else {})
    (text.coalesce(files) if files else text).write.options(**options, sep=sep).mode("overwrite").csv(path)
    return path


def read_csv_strict(spark: SparkSession, path: str, ddl: str = SALES_AGG_DDL, sep: str = ",", line_end: str | None = None) -> DataFrame:
    """Headerless CSV bound to ``ddl`` by position; a malformed line fails the read.

    Files whose lines end in ``line_end`` (a line feed for :func:`export_csv`) may have any
    line breaks in quoted fields.  Each is then read by one task.  Without it lines may
    end in any usual way, fields hold no breaks, and large files are read in pieces.

    Lines with the wrong number of fields or unparsable values raise when the
    rows are materialised.  Column pruning skips parsing, so callers that must
    validate every line materialise all columns (see :func:`load_csv`).
    """
    breaks = {"multiLine": "true", "lineSep": line_end} if line_end else {}
    return (
        spark.read.schema(ddl)
        .option("header", "false")
        .option("mode", "FAILFAST")
        .option("nullValue", "\0")  # what an empty field stands for; a quoted one is an empty text
        .option("sep", sep)
        .options(**breaks)
        .csv(path)
    )


def load_csv(spark: SparkSession, path: str, table: str, ddl: str = SALES_AGG_DDL, sep: str = ",", line_end: str | None = None) -> DataFrame:
    """Parse the whole CSV folder at ``path`` into the Parquet table at ``table``.

    Writing every column forces every field of every line through the parser.
    They are written to a staging folder first and replace the table only when
    all of them parsed, so a malformed line leaves the table as it was.  Returns
    the table.
    """
    staged = job_dir(spark, "csv_staging")
    read_csv_strict(spark, path, ddl, sep, line_end).write.parquet(staged)
    spark.read.schema(ddl).parquet(staged).write.mode("overwrite").parquet(table)
    return spark.read.schema(ddl).parquet(table)
