"""Dashboard jobs: the data behind the report's cards, charts and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import measures as M
from ..operators import pages
from ..operators.star import crash_star, dim_date
from ..sources import replace_table, scan_table, work_dir
from . import common, curated

STAR_KEYS = ["year", "weather_group", "lighting_group", "severity_group"]


def dashboard_measures(spark: SparkSession, base: str) -> DataFrame:
    """Every simple measure per (year, weather, lighting, severity) cell.

    The cells are additive, so any slicer selection is a sum over cells.
    """
    cols = [
        "total_crashes", "total_injuries", "total_fatal_injuries", "injury_crashes", "fatal_crashes",
        "injury_rate", "fatality_rate", "average_injuries_per_crash", "severe_or_fatal_crashes",
        "severe_or_fatal_rate", "mapped_crashes", "mapped_injury_crashes", "mapped_fatal_crashes",
        "mapped_injury_rate", "mapped_fatality_rate", "coordinate_coverage",
    ]
    return M.measures(common.star(spark, base), STAR_KEYS).select(*STAR_KEYS, *cols)


def overview_kpis(spark: SparkSession, base: str) -> DataFrame:
    return M.measures(common.star(spark, base)).select(
        "total_crashes", "total_injuries", "injury_crashes", "fatal_crashes", "injury_rate", "fatality_rate"
    )


def risk_kpis(spark: SparkSession, base: str) -> DataFrame:
    return M.measures(common.star(spark, base)).select(
        "total_crashes", "injury_rate", "fatality_rate", "average_injuries_per_crash", "severe_or_fatal_rate"
    )


def geo_kpis(spark: SparkSession, base: str) -> DataFrame:
    return M.measures(common.star(spark, base)).select(
        "mapped_crashes", "mapped_injury_rate", "mapped_fatality_rate", "coordinate_coverage"
    )


def monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    star = common.star(spark, base).where(F.col("month_start").isNotNull())
    return M.measures(star, ["month_start"]).select(
        "month_start", "total_crashes", "injury_crashes", "fatal_crashes", "injury_rate", "fatality_rate"
    ).orderBy("month_start")


def _counts_by(star: DataFrame, key: str) -> DataFrame:
    return star.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("total_crashes"))


def crashes_by_year(spark: SparkSession, base: str) -> DataFrame:
    star = common.star(spark, base).where(F.col("year").isNotNull())
    return _counts_by(star, "year").orderBy("year")


def crashes_by_severity(spark: SparkSession, base: str) -> DataFrame:
    return _counts_by(common.star(spark, base), "severity_group").orderBy(F.desc("total_crashes"), "severity_group")


def crashes_by_weather(spark: SparkSession, base: str) -> DataFrame:
    star = common.star(spark, base).where(F.col("weather_group").isin("Clear", "Rain", "Other or unknown"))
    return _counts_by(star, "weather_group").orderBy(F.desc("total_crashes"), "weather_group")


def crashes_by_lighting(spark: SparkSession, base: str) -> DataFrame:
    star = common.star(spark, base).where(F.col("lighting_group").isin("Daylight", "Darkness", "Other or unknown"))
    return _counts_by(star, "lighting_group").orderBy(F.desc("total_crashes"), "lighting_group")


def weather_lighting_matrix(spark: SparkSession, base: str) -> DataFrame:
    return M.weather_lighting_matrix(common.star(spark, base))


def severity_mix_by_weather(spark: SparkSession, base: str) -> DataFrame:
    star = common.star(spark, base).where(~F.col("weather_group").isin("Windy", "Blowing particles"))
    cells = M.measures(star, ["weather_group", "severity_group"])
    cells = M.share_within(cells, "total_crashes", ["weather_group"], "share_in_weather")
    return cells.select(
        "weather_group", "severity_group", "total_crashes", "share_in_weather", "injury_crashes",
        "fatal_crashes", "injury_rate", "fatality_rate", "severe_or_fatal_rate",
    )


def injury_rate_by_weather(spark: SparkSession, base: str) -> DataFrame:
    out = M.rate_vs_overall(
        common.star(spark, base), "weather_group", ["Blowing particles"], True, ["injury_rate", "fatality_rate"]
    )
    return out.select(
        "weather_group", "total_crashes", "injury_crashes", "fatal_crashes", "injury_rate", "fatality_rate",
        "average_injuries_per_crash", "condition_crash_share", "injury_rate_vs_overall", "fatality_rate_vs_overall",
    ).orderBy(F.desc_nulls_last("injury_rate"), "weather_group")


def severe_rate_by_lighting(spark: SparkSession, base: str) -> DataFrame:
    out = M.rate_vs_overall(
        common.star(spark, base), "lighting_group", [], True, ["fatality_rate", "severe_or_fatal_rate"]
    )
    return out.select(
        "lighting_group", "total_crashes", "injury_crashes", "fatal_crashes", "injury_rate", "fatality_rate",
        "severe_or_fatal_rate", "condition_crash_share", "fatality_rate_vs_overall",
        "severe_or_fatal_rate_vs_overall",
    ).orderBy(F.desc_nulls_last("severe_or_fatal_rate"), "lighting_group")


def crashes_yoy(spark: SparkSession, base: str) -> DataFrame:
    stg = common.staged(spark, base)
    return M.crashes_yoy(crash_star(stg), dim_date(stg)).orderBy("year")


def crashes_yoy_by_view(spark: SparkSession, base: str) -> DataFrame:
    """Year-over-year change in crashes of every requested view under its slicer selections."""
    stg = common.staged(spark, base)
    views = scan_table(spark, base, "dashboard_views", ["view_id", "page"])
    filters = scan_table(spark, base, "view_filters", ["view_id", "slicer", "value"])
    return M.crashes_yoy_by_view(crash_star(stg), dim_date(stg), views, filters)


def grid_hotspots(spark: SparkSession, base: str) -> DataFrame:
    return M.grid_hotspots(common.star(spark, base)).select(
        "geo_grid_id", "grid_latitude", "grid_longitude", "mapped_crashes", "mapped_injury_crashes",
        "mapped_fatal_crashes", "mapped_injury_rate", "mapped_fatality_rate",
    )


def top_mapped_streets(spark: SparkSession, base: str) -> DataFrame:
    star = common.star(spark, base).withColumn("street_name", F.upper(F.col("street_name")))
    return M.top_mapped(star, "street_name", 10)


def top_mapped_beats(spark: SparkSession, base: str) -> DataFrame:
    return M.top_mapped(common.star(spark, base), "beat_of_occurrence", 10)


def render_dashboard_views(spark: SparkSession, base: str) -> DataFrame:
    views = scan_table(spark, base, "dashboard_views", ["view_id", "page"])
    filters = scan_table(spark, base, "view_filters", ["view_id", "slicer", "value"])
    out = M.render_views(common.star(spark, base), views, filters)
    return out.select(
        "view_id", "page", "total_crashes", "total_injuries", "injury_crashes", "fatal_crashes", "injury_rate",
        "fatality_rate", "severe_or_fatal_rate", "mapped_crashes", "coordinate_coverage",
    )


def render_dashboard_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every card and chart of every requested view, answered from the stored star."""
    views = scan_table(spark, base, "dashboard_views", ["view_id", "page"])
    filters = scan_table(spark, base, "view_filters", ["view_id", "slicer", "value"])
    cells = pages.visual_cells(pages.measure_cells(curated.stored_star(spark, base)))
    # Stored, because the views and their baselines both read the cells.
    stored = spark.read.parquet(replace_table(cells, f"{work_dir(spark)}/roadlens/visual_cells"))
    return pages.render_pages(stored, views, filters)
