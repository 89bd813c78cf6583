"""Curated layer jobs: staged view, dimensions, fact, marts and their checks."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as Q
from ..operators.staging import stage_crashes
from ..operators.star import (
    build_fact,
    dim_date,
    dim_lighting,
    dim_severity,
    dim_weather,
    joined_star,
    mart_crashes_daily,
    mart_risk_factors,
    mart_risk_from_fact,
    mart_severity_summary,
)
from ..operators.suite import row_violations, run_suite
from ..sources import Counted, new_build, publish_build, publish_view, scan_table, work_dir, write_in_build
from . import common

_LOG = logging.getLogger(__name__)


def staged_crashes(spark: SparkSession, base: str) -> DataFrame:
    """Typed, cleaned crash rows, published as the view ``stg_traffic_crashes``."""
    return publish_view(common.staged(spark, base), "stg_traffic_crashes")


def date_dimension(spark: SparkSession, base: str) -> DataFrame:
    return dim_date(common.staged(spark, base))


def weather_dimension(spark: SparkSession, base: str) -> DataFrame:
    return dim_weather(common.staged(spark, base))


def lighting_dimension(spark: SparkSession, base: str) -> DataFrame:
    return dim_lighting(common.staged(spark, base))


def severity_dimension(spark: SparkSession, base: str) -> DataFrame:
    return dim_severity(common.staged(spark, base))


def crash_fact(spark: SparkSession, base: str) -> DataFrame:
    return build_fact(common.staged(spark, base))


def daily_mart(spark: SparkSession, base: str) -> DataFrame:
    return mart_crashes_daily(build_fact(common.staged(spark, base)))


def risk_factor_mart(spark: SparkSession, base: str) -> DataFrame:
    """Injury and fatality rates per weather × lighting label (the flagship query)."""
    return mart_risk_factors(common.staged(spark, base))


def severity_mart(spark: SparkSession, base: str) -> DataFrame:
    return mart_severity_summary(build_fact(common.staged(spark, base)))


# ------------------------------------------------------------------ checks

def duplicate_crash_ids(spark: SparkSession, base: str) -> DataFrame:
    """Trimmed, non-blank crash ids seen on two or more rows (grain test)."""
    return Q.check_unique(common.staged(spark, base).select("crash_record_id"), "crash_record_id")


def coordinate_violations(spark: SparkSession, base: str) -> DataFrame:
    return Q.check_coordinates(common.staged(spark, base)).select("crash_record_id", "latitude", "longitude")


def temporal_range_violations(spark: SparkSession, base: str) -> DataFrame:
    return Q.check_temporal_ranges(common.staged(spark, base)).select(
        "crash_record_id", "crash_hour", "crash_day_of_week", "crash_month"
    )


def fact_measure_violations(spark: SparkSession, base: str) -> DataFrame:
    return Q.check_fact_measures(crash_fact(spark, base)).select(
        "crash_record_id", "injuries_total", "injuries_fatal", "crash_count"
    )


def daily_mart_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    fact = crash_fact(spark, base)
    return Q.check_totals_reconcile(fact, mart_crashes_daily(fact))


def relationship_violations(spark: SparkSession, base: str) -> DataFrame:
    """Fact keys with no dimension row, for each of the four relationships."""
    stg = common.staged(spark, base)
    fact = build_fact(stg)
    rels = [
        ("date_key", dim_date(stg)),
        ("weather_key", dim_weather(stg)),
        ("lighting_key", dim_lighting(stg)),
        ("severity_key", dim_severity(stg)),
    ]
    # The fact's four keys, unpivoted to (key_column, key_value). Its few distinct keys
    # meet the dimensions; fact rows are only looked up for keys that are missing there.
    pairs = F.array(
        *[F.struct(F.lit(k).alias("key_column"), F.col(k).cast("bigint").alias("key_value")) for k, _ in rels]
    )
    child = fact.select("crash_record_id", F.inline(pairs)).where(F.col("key_value").isNotNull())
    parents = None
    for key, dim in rels:
        p = dim.select(F.lit(key).alias("key_column"), F.col(key).cast("bigint").alias("key_value"))
        parents = p if parents is None else parents.unionByName(p)
    missing = child.select("key_column", "key_value").distinct().join(parents, ["key_column", "key_value"], "left_anti")
    return child.join(F.broadcast(missing), ["key_column", "key_value"]).select(
        "crash_record_id", "key_column", "key_value"
    )


def binary_flag_violations(spark: SparkSession, base: str) -> DataFrame:
    return Q.check_binary_flags(common.raw(spark, base))


def raw_ingestion_summary(spark: SparkSession, base: str, expected_rows: int | None = None) -> DataFrame:
    """Fidelity summary against the count that the caller expects.

    Without one the expected count, the difference and the match are NULL.
    """
    return Q.ingestion_summary(common.raw(spark, base), expected_rows)


def raw_null_blank_profile(spark: SparkSession, base: str) -> DataFrame:
    return Q.null_blank_profile(
        common.raw(spark, base),
        ["crash_record_id", "crash_date", "crash_type", "weather_condition", "most_severe_injury", "location"],
        ["num_units", "latitude", "longitude"],
    )


def raw_schema_report(spark: SparkSession, base: str) -> DataFrame:
    return Q.schema_report(scan_table(spark, base, "crash_reports"))  # the stored schema, not the declared one


def approx_distinct_crash_ids(spark: SparkSession, base: str) -> DataFrame:
    """Rows and HyperLogLog++ distinct-id estimate per crash year (1% relative std. error).

    Constant memory per group, so it stays cheap at any scale.
    """
    stg = common.staged(spark, base)
    return stg.groupBy(F.col("crash_year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("crash_record_id", rsd=0.01).cast("bigint").alias("approx_distinct_ids"),
    )


def curated_tables(staged: DataFrame, members: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The staged view and every table built from it, keyed by suite table name.

    ``members`` holds the rows that dimensions are made from, if they are not to read the staged rows.
    """
    fact = build_fact(staged)
    members = members or {}
    return {
        "staged": staged,
        "dim_date": dim_date(members.get("dim_date", staged)),
        "dim_weather": dim_weather(members.get("dim_weather", staged)),
        "dim_lighting": dim_lighting(members.get("dim_lighting", staged)),
        "dim_severity": dim_severity(members.get("dim_severity", staged)),
        "fact": fact,
        "mart_daily": mart_crashes_daily(fact),
        "mart_risk": mart_risk_factors(staged),
        "mart_severity": mart_severity_summary(fact),
    }


def quality_suite(spark: SparkSession, base: str) -> DataFrame:
    """All 80 data tests over the raw, staged and curated tables: failing rows and pass flag."""
    tables = curated_tables(common.staged(spark, base))
    tables["raw"] = common.raw(spark, base)
    return run_suite(tables)


# Output names of the built objects, in build order.
BUILT_NAMES = {
    "staged": "staged_crashes",
    "dim_date": "dim_date",
    "dim_weather": "dim_weather",
    "dim_lighting": "dim_lighting",
    "dim_severity": "dim_severity",
    "fact": "fact_crashes",
    "mart_daily": "mart_crashes_daily",
    "mart_risk": "mart_risk_factors",
    "mart_severity": "mart_severity_summary",
}


def build_star_schema(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Full curated build: staged view, dimensions, fact and marts, then the tests.

    All tables are written into one build under ``target`` (by default the
    session's shared work folder) and published together at the end, so a
    failed step leaves the previous build in place. The daily and severity
    marts are built from the stored fact, which cuts the lineage. The test
    results are stored next to the tables; returns one row per built object
    with its row count.
    """
    build = new_build(target or f"{work_dir(spark)}/roadlens/warehouse")
    staged = common.staged(spark, base)
    stored = write_curated(build, common.raw(spark, base))
    publish_build(spark, build)
    publish_view(staged, "stg_traffic_crashes")
    counts = [(BUILT_NAMES[k], stored[k].count()) for k in BUILT_NAMES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def stored_star(spark: SparkSession, base: str) -> DataFrame:
    """Store the fact and its dimensions as one build, and join the dashboard star from them.

    The fact lies in a folder per crash year. The star's year equals the folder's, so a
    selection of years (:func:`roadlens.operators.measures.apply_slicers`) reads only theirs.
    """
    build = new_build(f"{work_dir(spark)}/roadlens/star")
    tables = curated_tables(common.staged(spark, base))
    tables["fact"] = tables["fact"].withColumn("year", F.year("crash_date").cast("bigint"))
    names = ("fact", "dim_date", "dim_weather", "dim_lighting", "dim_severity")
    fact, dates, *others = [write_in_build(tables[n], build, BUILT_NAMES[n], ["year"] if n == "fact" else []) for n in names]
    publish_build(spark, build)
    return joined_star(fact, dates, *others)


@contextmanager
def dimension_members(staged: DataFrame) -> Iterator[dict[str, DataFrame]]:
    """Per dimension, the distinct staged values that it is made from, all found in one pass and kept meanwhile."""
    sources = {
        "dim_date": "crash_date", "dim_weather": "weather_condition",
        "dim_lighting": "lighting_condition", "dim_severity": "most_severe_injury",
    }
    values = staged.groupingSets([[F.col(c)] for c in sources.values()], *sources.values())
    found = values.agg(*[(F.grouping(c) == 0).alias(f"of_{d}") for d, c in sources.items()]).persist()
    try:
        yield {d: found.where(f"of_{d}").select(c) for d, c in sources.items()}
    finally:
        found.unpersist()


def write_curated(build: str, raw: DataFrame) -> dict[str, DataFrame]:
    """Write dimensions, fact, marts and test results into a build; return the tables as stored.

    Rows that violate a row-level test are counted while the tables are written, those of
    the raw and staged tables in the writing of the fact.
    """
    counts = {"raw": Counted(raw, row_violations("raw"))}
    counts["staged"] = Counted(stage_crashes(counts["raw"].rows), row_violations("staged"))
    staged = stage_crashes(raw)
    stored: dict[str, DataFrame] = {"staged": staged}

    def write(name: str, df: DataFrame) -> None:
        counts[name] = Counted(df, row_violations(name))
        stored[name] = write_in_build(counts[name].rows, build, BUILT_NAMES[name])

    write("fact", build_fact(counts["staged"].rows))
    with dimension_members(staged) as members:
        for name in members:
            write(name, curated_tables(staged, members)[name])
    fact = stored["fact"]
    write("mart_daily", mart_crashes_daily(fact))
    write("mart_risk", mart_risk_from_fact(fact, stored["dim_weather"], stored["dim_lighting"]))
    write("mart_severity", mart_severity_summary(fact))
    counted = {test: n for table in counts.values() for test, n in table.values().items()}
    # The fact holds the staged ids row for row, so both tables' ids are tested in one pass over it.
    results = write_in_build(run_suite(stored | {"raw": raw, "staged": fact}, counted), build, "quality_suite")
    failed = [r["test_name"] for r in results.where(~F.col("passed")).select("test_name").collect()]
    if failed:
        _LOG.warning("quality tests failing after build: %s", ", ".join(sorted(failed)))
    return stored
