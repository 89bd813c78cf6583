"""Statistics per group against the same statistics of each group's rows alone."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens import domain as D
from roadlens.operators.analysis import COMPLETE_CASE_COLUMNS, basic_event_flags, descriptive_scope, is_complete_case
from roadlens.operators.staging import complete_cases
from roadlens.plans import analysis, common, statistics


def _values(df):
    out = {(r["query"], r["item"], r["measure"]): r["value"] for r in df.collect()}
    assert len(out) > 300
    return out


def test_a_beats_profile_is_that_of_its_rows_alone(spark, data_dir):
    base = f"{data_dir}/odd"
    found = analysis.beat_profiles(spark, base).cache()
    rows = common.features(spark, base).cache()
    sizes = [r.beat_of_occurrence for r in rows.groupBy("beat_of_occurrence").count().orderBy("count").collect()]
    for beat in (sizes[0], sizes[-1], None):
        same = F.col("beat_of_occurrence").eqNullSafe(F.lit(beat))
        own, alone = _values(found.where(same)), _values(statistics.profiles(rows.where(same), []))
        assert own.keys() == alone.keys()
        assert all((own[k] is None) == (v is None) and (v is None or own[k] == pytest.approx(v, rel=1e-9, nan_ok=True)) for k, v in alone.items())
    assert found.select("beat_of_occurrence").distinct().count() == len(sizes)


def test_box_of_few_values_and_of_none(spark):
    table = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("a", 4), ("a", 100), ("b", None), ("c", 5)], "g string, x bigint")
    boxes = {r.g: r for r in statistics.S.box_summary(table, "x", ["g"]).collect()}
    assert tuple(boxes["a"])[1:] == (5, 2.0, 3.0, 4.0, 2.0, 1.0, 4.0, 1)
    assert tuple(boxes["b"])[1:] == (0, None, None, None, None, None, None, 0)
    assert tuple(boxes["c"])[1:] == (1, 5.0, 5.0, 5.0, 0.0, 5.0, 5.0, 0)


def test_reporting_delays(spark, data_dir):
    base = f"{data_dir}/odd"
    delays = {}
    for r in common.staged(spark, base).where("crash_datetime <= police_notified_datetime").collect():
        delays.setdefault(r.crash_year, []).append((r.police_notified_datetime - r.crash_datetime).total_seconds() / 3600)
    found = analysis.reporting_delay_quantiles(spark, base).collect()
    assert len(found) == 5 * len(delays)
    assert all(r.delay_hours == pytest.approx(np.quantile(delays[r.crash_year], r.prob)) for r in found)


def test_scopes_and_flags(spark, data_dir):
    rows = common.extract(spark, f"{data_dir}/odd").cache()
    kept = descriptive_scope(rows).collect()
    assert kept and not {r.weather_condition for r in kept} & set(D.EXCLUDED_WEATHER)
    complete = complete_cases(rows, COMPLETE_CASE_COLUMNS)
    assert complete.count() == rows.where(is_complete_case()).count() == sum(all(r[c] is not None for c in COMPLETE_CASE_COLUMNS) for r in rows.collect())
    for r in basic_event_flags(complete).limit(300).collect():
        assert r.severe == (r.severity_label == D.INCAPACITATING_LABEL) and r.high_speed == (r.posted_speed_limit > D.HIGH_SPEED_LIMIT)
        assert r.fatal == (r.injuries_fatal > 0) and not math.isnan(r.injuries_total)
