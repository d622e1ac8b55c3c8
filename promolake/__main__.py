"""Run one job from the command line, for example from a scheduler.

    spark-submit --py-files promolake.zip -m promolake refresh /data/retail \\
        --param root=/shared/landing --param serving=/shared/sales_agg

    python -m promolake promotion_totals /data/retail --show 20

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever ``spark-submit`` or the
environment configures.  ``--param key=value`` passes extra arguments to the
job (integers and ``YYYY-MM-DDTHH:MM:SS`` timestamps in UTC are converted).
``--output PATH`` writes the result as a new version of a Parquet table.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from promolake.plans import analysis, corrections, loading, maintenance, quality, reporting, streams, versioning

MODULES = (reporting, loading, corrections, analysis, quality, versioning, maintenance, streams)


def jobs() -> dict:
    """Every public job function of (spark, source_dir, ...), by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (
                callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                and code is not None and code.co_varnames[:2] == ("spark", "source_dir")
                and getattr(fn, "__annotations__", {}).get("return") == "DataFrame"
            ):
                found[name] = fn
    return found


def parse_value(text: str):
    try:
        return int(text)
    except ValueError:
        pass
    try:
        return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return text


def main(argv=None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="promolake", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("source_dir", help="folder holding one Parquet dataset per source table")
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--show", type=int, default=0, metavar="N", help="print the first N rows")
    parser.add_argument("--output", help="make the result the whole content of this Parquet table")
    args = parser.parse_args(argv)

    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"promolake-{args.job}").getOrCreate()
    result = available[args.job](spark, args.source_dir, **{k: parse_value(v) for k, v in params.items()})
    if args.output:
        from promolake.sources.outputs import replace_table

        replace_table(result, args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
