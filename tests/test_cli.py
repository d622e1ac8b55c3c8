"""The command-line runner finds the jobs, passes parameters and writes results."""

from promolake.__main__ import jobs, main
from promolake.plans import reporting
from promolake.sources.serving import read_serving


def test_every_job_is_listed():
    names = set(jobs())
    assert {"refresh", "promotion_totals", "stream_monthly_sales_split", "backfill_year", "initial_load"} <= names


def test_runs_a_report_into_an_output_table(spark, sf001, scratch):
    for _ in range(2):  # the second run replaces what the first wrote
        assert main(["promotion_totals", sf001, "--output", f"{scratch}/out"]) == 0
    got = spark.read.parquet(f"{scratch}/out")
    assert got.exceptAll(reporting.promotion_totals(spark, sf001)).count() == 0
    assert got.count() == reporting.promotion_totals(spark, sf001).count()


def test_runs_refresh_with_parameters(spark, sf001, scratch):
    args = ["refresh", sf001, "--param", f"root={scratch}/landing", "--param", f"serving={scratch}/serving"]
    assert main(args) == 0
    assert read_serving(spark, f"{scratch}/serving").count() == reporting.monthly_sales_split(spark, sf001).count()
