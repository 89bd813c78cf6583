"""Exact quantiles against sorting, on numbers made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.operators.selection import exact_quantiles

PROBS = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]


def test_many_distinct_values(spark):
    n = 1_000_000
    x = F.when(F.col("id") % 3 == 0, 7.25).otherwise(F.exp((F.xxhash64("id") % 1000003) / 40000.0) * F.when(F.col("id") % 2 == 0, -1).otherwise(1))
    table = spark.range(n, numPartitions=4).select(x.alias("x"), (1 + F.rand(3) * 1e-9).alias("y")).cache()
    rows = table.toPandas()
    for r in exact_quantiles(table, ["x", "y"], PROBS).collect():
        assert r.value == pytest.approx(np.quantile(rows[r.column_name], r.prob), rel=1e-12), r


def test_groups_ties_and_missing_values(spark):
    rows = [(g, float(v)) for g, n in (("a", 1), ("b", 2), ("c", 7), (None, 10)) for v in range(n)]
    rows += [("none", None), ("a", None), ("odd", float("inf")), ("odd", -0.0), ("odd", 0.0), ("odd", -5e-324), ("odd", -1e308)] + [("tie", 30.0)] * 500 + [("tie", 31.0)]
    table = spark.createDataFrame(rows, "g string, v double").repartition(3)
    found = {(r.g, r.prob): r.value for r in exact_quantiles(table, ["v"], PROBS, by=["g"]).collect()}
    assert len(found) == 7 * len(PROBS)
    for (group, prob), value in found.items():
        own = sorted(v for g, v in rows if g == group and v is not None)
        if not own:
            assert value is None
            continue
        at = (len(own) - 1) * prob
        low, high = own[math.floor(at)], own[math.ceil(at)]
        assert value == (low if low == high or at == math.floor(at) else pytest.approx(low + (high - low) * (at % 1)))


def test_empty_table(spark):
    table = spark.createDataFrame([], "g string, v double")
    assert [r.value for r in exact_quantiles(table, ["v"], [0.5]).collect()] == [None]
    assert exact_quantiles(table, ["v"], [0.5], by=["g"]).count() == 0
