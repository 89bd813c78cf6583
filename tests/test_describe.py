import math

import pytest
from pyspark.sql import functions as F

from roadlens.operators import describe as S


def test_box_summary(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 100, None]], "x bigint")
    r = S.box_summary(df, "x").first()
    assert (r.n, r.q1, r.median, r.q3, r.iqr) == (5, 2.0, 3.0, 4.0, 2.0)
    assert (r.lower_whisker, r.upper_whisker, r.outlier_count) == (1.0, 4.0, 1)


def test_central_tendency_example(spark):
    df = spark.createDataFrame([(1,), (1,), (4,), (4,), (None,)], "x bigint")
    r = S.central_tendency(df, ["x"]).first()
    assert (r.mean, r.median, r.mode) == (2.5, 2.5, 1.0)
    assert r.std == pytest.approx(math.sqrt(3))


def test_quantiles_interpolate(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4]], "x bigint")
    got = {r.prob: r.value for r in S.quantiles(df, ["x"], [0.1, 0.5, 0.9]).collect()}
    assert got == pytest.approx({0.1: 1.3, 0.5: 2.5, 0.9: 3.7})


def test_top_categories_ties_and_shares(spark):
    rows = [(10, "b")] * 2 + [(9, "a")] * 2 + [(100, "b")] + [(None, None)] * 5
    df = spark.createDataFrame(rows, "limit bigint, label string")
    out = S.top_categories(df, [("limit", 2, True), ("label", 5, False)]).orderBy("column_name", "rank").collect()
    limits = [(r.value, r.frequency, r.share) for r in out if r.column_name == "limit"]
    assert limits == [("9", 2, 0.2), ("10", 2, 0.2)]  # numeric order breaks the tie
    labels = [(r.rank, r.value) for r in out if r.column_name == "label"]
    assert labels == [(1, "b"), (2, "a")]


def test_frequency_table_with_and_without_nulls(spark):
    df = spark.createDataFrame([(1.0, "x"), (2.0, None), (None, "x"), (1.0, "y")], "n double, s string")
    keep = {r.value: r.frequency for r in S.frequency_table(df, ["s"], keep_null=True).collect()}
    assert keep == {"x": 2, None: 1, "y": 1}
    drop = S.frequency_table(df, ["n"], keep_null=False, integral_double=True).collect()
    assert {r.value: r.relative_frequency for r in drop} == pytest.approx({"1": 2 / 3, "2": 1 / 3})


def test_value_counts_with_scope(spark):
    df = spark.createDataFrame([(1, True), (1, False), (2, True)], "h bigint, keep boolean")
    out = {(r.column_name, r.value): r.crash_count for r in S.value_counts(df, ["h"], {"h": F.col("keep")}).collect()}
    assert out == {("h", "1"): 1, ("h", "2"): 1}


def test_small_helpers(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 2), ("a", 2)], "g string, v bigint")
    assert {r.total_rows for r in S.with_total_count(df).collect()} == {4}
    top = S.top_k_per_group(df, ["g"], [F.desc("v")], 2).collect()
    assert sorted((r.g, r.v) for r in top) == [("a", 2), ("a", 3), ("b", 2)]
    assert [r.v for r in S.sort_by_ordinal(df, "v", 2).collect()] == [1, 2]
    assert S.stack_results(df, df).count() == 8
    long = S.unnest_fields(df, ["g", "v"], keep=["g"]).collect()
    assert len(long) == 8 and {r.field_name for r in long} == {"g", "v"}
