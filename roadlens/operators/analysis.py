"""The analysis frame: one row per fact crash with dimension labels and features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import domain as D
from ..functions import exact_in
from .star import lighting_label, severity_label, weather_label

EXTRACT_COLUMNS = [
    "crash_record_id", "crash_datetime", "crash_hour", "crash_day_of_week", "crash_month",
    "weather_condition", "lighting_condition", "posted_speed_limit", "trafficway_type",
    "traffic_control_device", "street_name", "beat_of_occurrence", "injuries_total",
    "injuries_fatal", "severity_label", "unit_count", "intersection_related_flag",
    "hit_and_run_flag", "latitude", "longitude",
]

FEATURE_FLAGS = [
    "is_weekend", "is_rush_hour", "is_intersection", "is_hit_and_run", "is_dark",
    "is_bad_weather", "high_speed", "has_injury", "is_fatal", "is_severe",
]


def analysis_extract(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 20-column analysis frame of every crash.

    Labels are those of the weather, lighting and severity dimensions (a
    missing label reads 'Unknown'); since dimension rows are keyed by a hash
    of that same label, reading it off the crash equals the key join.
    """
    return staged.select(
        "crash_record_id", "crash_datetime", "crash_hour", "crash_day_of_week", "crash_month",
        weather_label().alias("weather_condition"),
        lighting_label().alias("lighting_condition"),
        "posted_speed_limit", "trafficway_type", "traffic_control_device", "street_name",
        "beat_of_occurrence",
        F.coalesce(F.col("injuries_total"), F.lit(0.0)).alias("injuries_total"),
        F.coalesce(F.col("injuries_fatal"), F.lit(0.0)).alias("injuries_fatal"),
        severity_label().alias("severity_label"),
        "unit_count", "intersection_related_flag", "hit_and_run_flag", "latitude", "longitude",
        *keep,
    )


def analysis_features(extract: DataFrame) -> DataFrame:
    """Add the twelve analysis features; boolean features are never NULL."""
    hour = F.col("crash_hour")
    rush = F.lit(False)
    for lo, hi in D.RUSH_HOURS:
        rush = rush | hour.between(lo, hi)
    units = F.col("unit_count")

    def never_null(c):
        return F.coalesce(c, F.lit(False))

    return extract.withColumns(
        {
            "year": F.year("crash_datetime").cast("bigint"),
            "is_weekend": exact_in("crash_day_of_week", [1, 7]),
            "is_rush_hour": never_null(rush),
            "is_intersection": never_null(F.col("intersection_related_flag")),
            "is_hit_and_run": never_null(F.col("hit_and_run_flag")),
            "is_dark": exact_in("lighting_condition", D.DARK_LABELS),
            "is_bad_weather": exact_in("weather_condition", D.BAD_WEATHER_LABELS),
            "high_speed": never_null(F.col("posted_speed_limit") > D.HIGH_SPEED_LIMIT),
            "has_injury": never_null(F.col("injuries_total") > 0),
            "is_fatal": never_null(F.col("injuries_fatal") > 0),
            "is_severe": exact_in("severity_label", D.SEVERE_LABELS),
            "injuries_per_unit": F.when(units > 0, F.col("injuries_total") / units),
        }
    )


def in_descriptive_scope() -> Column:
    """True when weather and lighting are not an unknown/other label (NULL stays in)."""
    w = F.coalesce(F.col("weather_condition").isin(D.EXCLUDED_WEATHER), F.lit(False))
    lt = F.coalesce(F.col("lighting_condition").isin(D.EXCLUDED_LIGHTING), F.lit(False))
    return ~w & ~lt


def is_complete_case() -> Column:
    """True when none of the complete-case columns is NULL."""
    cond = F.lit(True)
    for c in COMPLETE_CASE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def descriptive_scope(extract: DataFrame) -> DataFrame:
    """Rows whose weather and lighting are not an unknown/other label (NULL stays)."""
    from .staging import exclude_categories

    return exclude_categories(
        extract,
        {"weather_condition": D.EXCLUDED_WEATHER, "lighting_condition": D.EXCLUDED_LIGHTING},
    )


COMPLETE_CASE_COLUMNS = [
    "weather_condition", "lighting_condition", "posted_speed_limit", "injuries_total",
    "injuries_fatal", "severity_label", "crash_hour",
]


def basic_event_flags(extract: DataFrame) -> DataFrame:
    """Add the basic event flags (severe = incapacitating only)."""
    return extract.withColumns(
        {
            "is_rain": F.col("weather_condition") == D.RAIN_LABEL,
            "is_night": F.col("lighting_condition").isin(D.DARK_LABELS),
            "high_speed": F.col("posted_speed_limit") > D.HIGH_SPEED_LIMIT,
            "injury": F.col("injuries_total") > 0,
            "fatal": F.col("injuries_fatal") > 0,
            "severe": F.col("severity_label") == D.INCAPACITATING_LABEL,
        }
    )


def geo_rows(features: DataFrame) -> DataFrame:
    """Rows inside the wide plausibility box (inclusive)."""
    from .staging import within_bbox

    return within_bbox(features, D.WIDE_LAT, D.WIDE_LON)
