import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from roadlens.functions import (
    blank_to_null,
    chi2_sf_1dof,
    erfc,
    label_or_unknown,
    parse_local_datetime,
    percent,
    safe_divide,
    sunday_week,
    surrogate_key,
    yn_flag,
)


def test_parse_local_datetime_keeps_wall_clock(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame(
            [
                ("03/12/2023 02:30:00 AM",),  # inside a daylight-saving gap in that zone
                ("3/5/2021 1:05:00 PM",),
                ("12/31/2020 12:00:00 AM",),
                ("02/30/2021 01:00:00 PM",),
                ("2021-03-05T10:00:00",),
                ("junk",),
                ("",),
                (None,),
            ],
            "s string",
        ).select(parse_local_datetime("s").alias("t")).collect()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    got = [r.t for r in rows]
    assert got[:3] == [dt.datetime(2023, 3, 12, 2, 30), dt.datetime(2021, 3, 5, 13, 5), dt.datetime(2020, 12, 31, 0, 0)]
    assert got[3:] == [None] * 5


def test_text_cleaning(spark):
    df = spark.createDataFrame([(" \t a b ",), ("   ",), (None,), ("x",)], "s string")
    rows = df.select(blank_to_null("s").alias("b"), label_or_unknown("s").alias("l")).collect()
    assert [r.b for r in rows] == ["a b", None, None, "x"]
    assert [r.l for r in rows] == ["a b", "Unknown", "Unknown", "x"]


def test_yn_flag(spark):
    df = spark.createDataFrame([(" y ",), ("n",), (" N",), ("",), ("X",), ("YES",), (None,)], "s string")
    assert [r.f for r in df.select(yn_flag("s").alias("f")).collect()] == [True, False, False, None, None, None, None]


def test_surrogate_key_is_deterministic_and_namespaced(spark):
    df = spark.createDataFrame([("CLEAR",), ("CLEAR",), ("Clear",)], "s string")
    keys = [r.k for r in df.select(surrogate_key("weather", "s").alias("k")).collect()]
    other = df.select(surrogate_key("lighting", "s").alias("k")).first().k
    assert keys[0] == keys[1] != keys[2]
    assert other != keys[0]
    assert 0 <= keys[0] < 2**60


def test_sunday_week_matches_strftime(spark):
    start = dt.date(1999, 12, 20)
    days = [start + dt.timedelta(days=i) for i in range(0, 3 * 366)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.w for r in df.select(sunday_week("d").alias("w")).collect()]
    assert got == [int(d.strftime("%U")) for d in days]


def test_safe_divide_and_percent(spark):
    row = spark.range(1).select(
        safe_divide(F.lit(1), F.lit(0)).alias("a"),
        safe_divide(F.lit(1.0), F.lit(None).cast("double")).alias("b"),
        safe_divide(F.lit(1), F.lit(4)).alias("c"),
        percent(F.lit(1), F.lit(8), 2).alias("d"),
    ).first()
    assert row.a is None and row.b is None and row.c == 0.25 and row.d == 12.5


@pytest.mark.parametrize("x", [0.0, 0.01, 0.5, 1.0, 1.99, 2.0, 3.0, 5.5, 10.0, 20.0])
def test_erfc(spark, x):
    got = spark.range(1).select(erfc(F.lit(x)).alias("v")).first().v
    assert got == pytest.approx(math.erfc(x), rel=1e-12, abs=1e-300)


def test_chi2_upper_tail(spark):
    got = spark.range(1).select(chi2_sf_1dof(F.lit(15.041666666666666)).alias("p")).first().p
    assert got == pytest.approx(1.051636e-4, rel=1e-5)
