"""Spark jobs against independent DuckDB SQL over the small and the odd tables."""

import pytest

from roadlens.plans import analysis, curated, dashboard
from roadlens.plans.reference_sql import ORACLE_SQL

from .oracle_support import compare

JOBS = {
    "mart_risk_factors": curated.risk_factor_mart,
    "mart_severity_summary": curated.severity_mart,
    "mart_crashes_daily": curated.daily_mart,
    "dim_weather": curated.weather_dimension,
    "dim_severity": curated.severity_dimension,
    "dashboard_measures": dashboard.dashboard_measures,
    "weather_lighting_matrix": dashboard.weather_lighting_matrix,
    "grid_hotspots": dashboard.grid_hotspots,
    "weekday_hour_crosstab": analysis.weekday_hour_crosstab,
    "risk_comparison": analysis.risk_comparison,
    "describe_numeric": analysis.describe_numeric,
    "duplicate_crash_ids": curated.duplicate_crash_ids,
    "top_mapped_streets": dashboard.top_mapped_streets,
    "crashes_by_year": dashboard.crashes_by_year,
    "analysis_flag_counts": analysis.analysis_flag_counts,
    "annual_summary": analysis.annual_summary,
    "street_summary": analysis.street_summary,
    "geo_coverage": analysis.geo_coverage,
    "rain_darkness_joint_probability": analysis.rain_darkness_joint_probability,
    "central_tendency": analysis.central_tendency,
    "crashes_yoy": dashboard.crashes_yoy,
    "injury_rate_by_weather": dashboard.injury_rate_by_weather,
    "event_probabilities": analysis.event_probabilities,
    "severity_mix_by_weather": dashboard.severity_mix_by_weather,
    "monthly_trend": dashboard.monthly_trend,
    "top_categories": analysis.top_categories,
    "coordinate_violations": curated.coordinate_violations,
    "temporal_range_violations": curated.temporal_range_violations,
    "binary_flag_violations": curated.binary_flag_violations,
    "raw_ingestion_summary": curated.raw_ingestion_summary,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    base = f"{data_dir}/{folder}"
    compare(JOBS[name](spark, base), ORACLE_SQL[name], base)
