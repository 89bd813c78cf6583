"""Invariants of the curated layer and the data tests, on the small and odd tables."""

import re

import pytest
from pyspark.sql import functions as F

from roadlens.operators.suite import declared_tests, run_suite
from roadlens.plans import common, curated
from roadlens.sources import read_build, write_in_build


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_grain_is_kept_from_raw_to_fact(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    raw = common.raw(spark, base).count()
    assert common.staged(spark, base).count() == raw
    assert curated.crash_fact(spark, base).count() == raw
    assert curated.crash_fact(spark, base).where(F.col("weather_key").isNull()).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_star_is_consistent(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    assert curated.relationship_violations(spark, base).count() == 0
    shares = curated.severity_mart(spark, base).agg(F.sum("crash_share")).first()[0]
    assert shares == pytest.approx(1.0)
    for dim, key in [(curated.weather_dimension, "weather_key"), (curated.severity_dimension, "severity_key"),
                     (curated.lighting_dimension, "lighting_key"), (curated.date_dimension, "date_key")]:
        d = dim(spark, base)
        assert d.count() == d.select(key).distinct().count()


def test_results_do_not_depend_on_partitioning(spark, small):
    from roadlens.operators.star import mart_risk_factors

    stg = common.staged(spark, small)
    a = sorted(mart_risk_factors(stg).collect())
    b = sorted(mart_risk_factors(stg.repartition(7)).collect())
    assert a == b


def test_suite_declares_80_tests():
    tests = declared_tests()
    assert len(tests) == 80
    assert len({t.name for t in tests}) == 80


def test_suite_fails_on_dirty_data_and_passes_key_checks(spark, data_dir):
    out = {r.test_name: r for r in curated.quality_suite(spark, f"{data_dir}/odd").collect()}
    assert len(out) == 80
    # The odd tables hold repeated ids, unparsed dates and bad codes: these must fail.
    for name in ["unique:staged.crash_record_id", "not_null:staged.crash_datetime",
                 "row:staged.temporal_ranges", "row:raw.binary_flags"]:
        assert not out[name].passed, name
    # Keys and grains the build guarantees must pass.
    for name in ["relationships:fact.weather_key", "unique:dim_weather.weather_key",
                 "table:mart_risk.grain", "table:mart_severity.shares_sum_to_1",
                 "accepted_values:fact.crash_count"]:
        assert out[name].passed, name


def test_daily_reconciliation_reports_unparsed_dates(spark, data_dir):
    base = f"{data_dir}/odd"
    undated = curated.crash_fact(spark, base).where(F.col("date_key").isNull()).count()
    rows = curated.daily_mart_reconciliation(spark, base).collect()
    assert (len(rows) == 1) == (undated > 0)


def test_build_star_schema_writes_versions(spark, small):
    first = {r.table_name: r.row_count for r in curated.build_star_schema(spark, small).collect()}
    second = {r.table_name: r.row_count for r in curated.build_star_schema(spark, small).collect()}
    assert first == second
    assert first["fact_crashes"] == first["staged_crashes"]
    assert len(first) == 9


def test_failed_build_leaves_the_previous_one(spark, small, tmp_path, monkeypatch):
    from roadlens.sources import committed_versions

    target = str(tmp_path / "warehouse")
    curated.build_star_schema(spark, small, target)
    before = committed_versions(spark, target)

    def broken(*tables):
        raise RuntimeError("made to fail")

    monkeypatch.setattr(curated, "run_suite", broken)
    with pytest.raises(RuntimeError, match="made to fail"):
        curated.build_star_schema(spark, small, target)
    assert committed_versions(spark, target) == before
    fact, daily = (read_build(spark, target, name) for name in ("fact_crashes", "mart_crashes_daily"))
    assert daily.agg(F.sum("crash_count")).first()[0] == fact.where("date_key IS NOT NULL").count()


def test_relationship_check_reports_missing_parents(spark):
    from roadlens.operators import quality as Q

    child = spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], "crash_record_id string, k bigint")
    parent = spark.createDataFrame([(1,)], "k bigint")
    bad = Q.check_relationships(child, "k", parent, "k").collect()
    assert [(r.crash_record_id, r.k) for r in bad] == [("b", 2)]


def test_relationship_check_counts_rows_per_key(spark):
    """A key that most rows share must not bring these rows together in one task."""
    from roadlens.operators import quality as Q

    child = spark.createDataFrame([(1,)] * 50 + [(2,)] * 3 + [(3,), (None,)], "k bigint")
    parent = spark.createDataFrame([(1,)], "k bigint")
    missing = Q.missing_parents(child, "k", parent, "k").select("missing_key", "child_rows")
    assert sorted(tuple(r) for r in missing.collect()) == [(2, 3), (3, 1)]
    plan = Q.check_relationships(child, "k", parent, "k")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [k" in plan and "LeftSemi" in plan


def test_violations_counted_while_writing_equal_those_of_a_scan(spark, data_dir, tmp_path):
    base, target = f"{data_dir}/odd", str(tmp_path / "warehouse")
    curated.build_star_schema(spark, base, target)
    stored = {r.test_name: r.failing_rows for r in read_build(spark, target, "quality_suite").collect()}
    assert stored == {r.test_name: r.failing_rows for r in curated.quality_suite(spark, base).collect()}
    built = read_build(spark, target, "mart_risk_factors").drop("average_posted_speed_limit", "average_units_per_crash")
    assert sorted(built.collect()) == sorted(curated.risk_factor_mart(spark, base).select(built.columns).collect())


def test_dimensions_and_keys_are_read_in_one_pass(spark, data_dir):
    """Rows with missing dates and labels give the same dimensions; the suite reads the fact's keys once."""
    for folder in ("sf0.001", "odd"):
        staged = common.staged(spark, f"{data_dir}/{folder}")
        staged = staged.unionAll(staged.limit(3).withColumns({c: F.lit(None).cast(staged.schema[c].dataType) for c in ("crash_date", "weather_condition", "most_severe_injury")}))
        plain = curated.curated_tables(staged)
        with curated.dimension_members(staged) as members:
            tables = curated.curated_tables(staged, members)
            for name in ("dim_date", "dim_weather", "dim_lighting", "dim_severity"):
                assert sorted(map(str, tables[name].collect())) == sorted(map(str, plain[name].collect())), name


def test_suite_counts_rows_without_parents_per_key(spark, small):
    tables = curated.curated_tables(common.staged(spark, small)) | {"raw": common.raw(spark, small)}
    labels = [r.weather_key for r in tables["dim_weather"].collect()]
    tables["dim_weather"] = tables["dim_weather"].where(F.col("weather_key") != labels[0])
    lost = tables["fact"].where(F.col("weather_key") == labels[0]).count()
    found = {r.test_name: r.failing_rows for r in run_suite(tables).where("test_name LIKE 'relationships%'").collect()}
    keys = ("date_key", "weather_key", "lighting_key", "severity_key")
    assert found == {f"relationships:fact.{k}": lost if k == "weather_key" else 0 for k in keys}


def test_suite_reads_the_keys_of_the_fact_once(spark, small, tmp_path):
    tables = curated.curated_tables(common.staged(spark, small)) | {"raw": common.raw(spark, small)}
    tables["fact"] = write_in_build(tables["fact"], str(tmp_path), "fact")
    plan = run_suite(tables)._jdf.queryExecution().optimizedPlan().toString()
    # Row tests, unique ids, all relationships, and totals against the daily mart.
    assert len(re.findall(r"Relation \[crash_record_id#\d+,date_key#", plan)) == 4
