"""CSV hand-off: exact round trip, plain numbers and all-or-nothing loads."""

import os
import re
from collections import Counter

import pytest

from promolake.operators.split import published_split
from promolake.plans.reporting import publish_split, split
from promolake.sources.csv_files import export_csv, load_csv
from promolake.sources.serving import publish_csv_to_table, read_serving


def test_round_trip_is_exact_and_plain(spark, sf001, scratch):
    pub = published_split(split(spark, sf001))
    folder = export_csv(pub, f"{scratch}/csv")
    text = "".join(open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.endswith(".csv"))
    plain = re.compile(r"^(-?\d+(\.\d+)?)?$")
    for line in text.splitlines():
        fields = line.split(",")
        assert len(fields) == 7
        assert all(plain.match(f) for f in fields[:3] + fields[4:]), line
    back = load_csv(spark, folder, f"{scratch}/staged")
    assert back.exceptAll(pub).count() == 0 and pub.exceptAll(back).count() == 0


# deliberately malformed lines, made up for the test: a missing field, a
# non-numeric id and an extra field
@pytest.mark.parametrize("bad_line", ["1,2,1998,May,200.5,70", "1,x,1998,May,200.5,70,0", "1,2,1998,May,200.5,70,0,9"])
def test_malformed_line_fails_and_keeps_serving_table(spark, sf001, scratch, bad_line):
    table = f"{scratch}/serving"
    before = publish_split(spark, split(spark, sf001), f"{scratch}/first", table_path=table).count()
    bad = f"{scratch}/bad"
    os.makedirs(bad)
    with open(os.path.join(bad, "part-0.csv"), "w") as f:
        f.write("1,2,1998,May,200.5,70,0\n" + bad_line + "\n")
    with pytest.raises(Exception):
        load_csv(spark, bad, table)
    assert read_serving(spark, table).count() == before


def test_empty_input_empties_serving_table(spark, sf001, scratch):
    table = f"{scratch}/serving"
    pub = published_split(split(spark, sf001))
    publish_csv_to_table(spark, pub, f"{scratch}/a", table)
    publish_csv_to_table(spark, pub.limit(0), f"{scratch}/b", table)
    assert read_serving(spark, table).count() == 0


def test_replacing_leaves_each_row_once_for_any_reader(spark, sf001, scratch):
    table = f"{scratch}/serving"
    pub = published_split(split(spark, sf001))
    publish_csv_to_table(spark, pub, f"{scratch}/a", table)
    publish_csv_to_table(spark, pub.limit(5), f"{scratch}/a", table)
    assert spark.read.parquet(table).count() == 5
    assert spark.read.csv(f"{scratch}/a").count() == 5


def test_odd_month_names_survive(spark, scratch):
    names = ["May ", " May", "May", "", None, "a\nb", "\r\n", "a,b", 'a "b"', '"', "\\", "a\\", "\\n", " ", "#1", "NULL"]
    row = spark.createDataFrame([(1, 2, 1998, m, 1.0, 2.0, 3.0) for m in names],
                                "region_id int, promotion_id int, the_year int, the_month string, cost double, weekday_sales double, weekend_sales double")
    table = publish_csv_to_table(spark, published_split(row), f"{scratch}/csv", f"{scratch}/t")
    assert Counter(r["the_month"] for r in table.collect()) == Counter(names)


def test_single_file_export(spark, sf001, scratch):
    pub = published_split(split(spark, sf001))
    folder = export_csv(pub, f"{scratch}/csv", files=1)
    assert len([f for f in os.listdir(folder) if f.endswith(".csv")]) == 1
    assert load_csv(spark, folder, f"{scratch}/t").count() == pub.count()


def test_other_delimiter_round_trip(spark, sf001, scratch):
    pub = published_split(split(spark, sf001))
    folder = export_csv(pub, f"{scratch}/csv", sep="|")
    back = load_csv(spark, folder, f"{scratch}/t", sep="|")
    assert back.exceptAll(pub).count() == 0 and pub.exceptAll(back).count() == 0
