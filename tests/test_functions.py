"""Column expressions checked against Python's calendar and hand-written cases."""

import datetime as dt

from pyspark.sql import functions as F

from promolake.functions import columns as C
from promolake.operators.analytics import channels

UTC = dt.timezone.utc


def test_utc_names_match_python_calendar(spark):
    days = [dt.datetime(1996, 12, 25, tzinfo=UTC) + dt.timedelta(days=i) for i in range(800)]
    df = spark.createDataFrame([(d,) for d in days], "d timestamp")
    got = df.select(C.utc_day_name("d").alias("day"), C.utc_month_name("d").alias("month")).collect()
    assert [(r["day"], r["month"]) for r in got] == [(d.strftime("%A"), d.strftime("%B")) for d in days]


def test_epoch_round_trip_drops_sub_second_digits(spark):
    ts = dt.datetime(2019, 3, 4, 2, 13, 7, 654321, tzinfo=UTC)
    row = spark.createDataFrame([(ts,)], "t timestamp").select(
        C.epoch_seconds("t").alias("s"), C.from_epoch_seconds(C.epoch_seconds("t")).alias("back"),
        C.from_epoch_micros(C.epoch_micros("t")).alias("exact"),
    ).first()
    assert row["s"] == 1551665587
    assert row["back"].replace(tzinfo=UTC) == ts.replace(microsecond=0)
    assert row["exact"].replace(tzinfo=UTC) == ts


def test_day_classes_are_exact(spark):
    names = ["Monday", "Saturday", "monday", "Monday ", "Mon", None, "Sunday", "Friday"]
    rows = spark.createDataFrame([(n,) for n in names], "d string").select(
        "d", C.is_weekday("d").alias("wd"), C.is_weekend("d").alias("we")
    ).collect()
    got = {r["d"]: (bool(r["wd"]), bool(r["we"])) for r in rows}
    assert got["Monday"] == (True, False) and got["Friday"] == (True, False)
    assert got["Saturday"] == (False, True) and got["Sunday"] == (False, True)
    assert got["monday"] == got["Monday "] == got["Mon"] == got[None] == (False, False)


def test_hour_start(spark):
    ts = dt.datetime(2019, 9, 30, 23, 59, 59, 999999, tzinfo=UTC)
    got = spark.createDataFrame([(ts,)], "t timestamp").select(C.utc_hour_start("t")).first()[0]
    assert got.replace(tzinfo=UTC) == dt.datetime(2019, 9, 30, 23, tzinfo=UTC)


def test_channel_normalisation(spark):
    # made-up media type texts with case, spacing and separator variants
    cases = {
        "Newspaper, TV Spot": ["newspaper", "tv spot"],
        "  TV   Spot ,newspaper,,": ["tv spot", "newspaper"],
        "RADIO, Radio": ["radio"],
        "Cash Register Handout": ["cash register handout"],
        "   ": [],
        None: [],
        "Émission, ÉMISSION": ["émission"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "m string").select("m", channels(F.col("m")).alias("c"))
    got = {r["m"]: r["c"] for r in df.collect()}
    assert got == cases
