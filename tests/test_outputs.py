"""Written tables: any reader finds each row once after a rerun, and state survives a repeated turn."""

from pyspark.sql import functions as F

from promolake.operators.split import monthly_split
from promolake.operators.enrich import promoted_star
from promolake.plans import maintenance, quality, reporting, versioning
from promolake.sources.outputs import fold_sums, newest_state, replace_partitions, replace_table, typed_sums
from promolake.sources.tables import read_star, read_table


def test_reruns_replace_for_plain_readers(spark, sf001, scratch):
    sales = read_table(spark, sf001, "sales_fact_all")
    jobs = {
        "validated": lambda path: quality.validate_sales_fact(spark, sf001, output=path),
        "merged": lambda path: versioning.promotion_upsert(spark, sf001, output=path),
        "consolidated": lambda path: maintenance.consolidate_sales_facts(spark, sf001, output=path),
    }
    for name, job in jobs.items():
        first, second = (job(f"{scratch}/{name}").count() for _ in range(2))
        assert spark.read.parquet(f"{scratch}/{name}").count() == first == second
    assert spark.read.parquet(f"{scratch}/validated").count() == sales.count()


def test_backfill_replaces_one_year_only(spark, sf001, scratch):
    t = read_star(spark, sf001)
    split = monthly_split(promoted_star(t["sales_fact_all"], t["store"], t["time_by_day"], t["promotion"]))
    wrong = split.withColumn("weekday_sales", F.lit(1).cast("decimal(22,4)"))
    reporting.write_stored_split(wrong, f"{scratch}/split")
    for _ in range(2):
        reporting.backfill_year(spark, sf001, 1998, f"{scratch}/split")
    got = spark.read.parquet(f"{scratch}/split")
    assert got.count() == split.count()
    assert got.where("the_year = 1998 and weekday_sales != 1").count() > 0 == got.where("the_year != 1998 and weekday_sales != 1").count()
    # a year without sales becomes empty
    replace_table(got.where("the_year = 1999").withColumn("the_year", F.lit(2005)).drop("the_year"), f"{scratch}/split/the_year=2005")
    reporting.backfill_year(spark, sf001, 2005, f"{scratch}/split")
    assert spark.read.parquet(f"{scratch}/split").count() == split.count()


def test_partitions_are_replaced_alone(spark, scratch):
    ddl = "k int, part int"
    replace_partitions(spark.createDataFrame([(1, 1), (2, 2)], ddl), scratch + "/t", "part")
    got = replace_partitions(spark.createDataFrame([(3, 2)], ddl), scratch + "/t", "part")
    assert sorted(map(tuple, got.collect())) == [(1, 1), (3, 2)]


def test_a_repeated_turn_counts_once(spark, scratch):
    ddl = "region_id long, promotion_id long, the_year int, the_month string, weekday_sum decimal(22,4), weekend_sum decimal(22,4)"
    one = spark.createDataFrame([(1, None, 1998, "May", 5, None), (2, 7, 1998, "May", 1, 2)], "region_id long, promotion_id long, the_year int, the_month string, weekday_sum int, weekend_sum int")
    one = one.select(*(F.col(c.split()[0]).cast(c.split()[1]) for c in ddl.split(", ")))
    for turn in (0, 1, 1, 2, 2):
        sums = fold_sums(one, scratch, turn)
    expected = [(1, 15, None), (2, 3, 6)]
    for stored in (sums, newest_state(spark, scratch, typed_sums(one).schema)):
        assert [tuple(r) for r in stored.orderBy("region_id").select("region_id", "weekday_sum", "weekend_sum").collect()] == expected
    assert fold_sums(one, scratch, 0).where("weekday_sum = 5").count() == 1
