"""Staging: type and clean every raw row without dropping or merging any."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import blank_to_null, day_name, month_name, parse_local_datetime, yn_flag
from ..schema import RAW_COLUMNS


def _staged_expr(raw: str, kind: str, rule: str) -> Column:
    c = F.col(raw)
    if rule == "text":
        return blank_to_null(c)
    if rule == "flag":
        return yn_flag(c)
    if rule == "datetime":
        return parse_local_datetime(c)
    return c.cast(kind)


def null_zero_coordinates(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Both coordinates become NULL only when both are exactly 0; a lone 0 stays."""
    both_zero = (F.col(lat) == 0) & (F.col(lon) == 0)
    both_zero = F.coalesce(both_zero, F.lit(False))
    return df.withColumns(
        {
            lat: F.when(both_zero, F.lit(None).cast("double")).otherwise(F.col(lat)),
            lon: F.when(both_zero, F.lit(None).cast("double")).otherwise(F.col(lon)),
        }
    )


def enrich_crashes(typed: DataFrame) -> DataFrame:
    """Add the calendar, coordinate and outcome columns of the staged form."""
    d = F.to_date(F.col("crash_datetime"))
    return typed.withColumns(
        {
            "crash_date": d,
            "crash_year": F.year(d).cast("bigint"),
            "crash_month_name": month_name(d),
            "crash_day_name": day_name(d),
            "has_coordinates": F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
            "is_injury_crash": F.coalesce(F.col("injuries_total"), F.lit(0.0)) > 0,
            "is_fatal_crash": F.coalesce(F.col("injuries_fatal"), F.lit(0.0)) > 0,
        }
    )


def stage_crashes(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename and type all 49 raw columns, then add the derived staged columns.

    One projection: no row is dropped, deduplicated or reordered, so it
    pipelines with the scan inside one whole-stage-codegen span, and Catalyst
    prunes every column a downstream query does not use. ``keep`` columns
    (such as a row identity) are passed through unchanged at the end.
    """
    typed = raw.select(
        *[_staged_expr(raw_name, kind, rule).alias(staged) for raw_name, kind, staged, rule in RAW_COLUMNS],
        *keep,
    )
    return enrich_crashes(null_zero_coordinates(typed))


def zero_fill_measures(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL measures become 0 and a constant crash_count = 1 is added."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in cols}).withColumn(
        "crash_count", F.lit(1).cast("bigint")
    )


def exclude_categories(df: DataFrame, exclusions: dict[str, Sequence[str]]) -> DataFrame:
    """Drop rows whose column exactly matches an excluded value; NULL values are kept."""
    cond = F.lit(True)
    for c, values in exclusions.items():
        cond = cond & ~F.coalesce(F.col(c).isin(list(values)), F.lit(False))
    return df.filter(cond)


def complete_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with no NULL in any listed column."""
    return df.dropna(subset=list(cols))


def within_bbox(
    df: DataFrame,
    lat: tuple[float, float],
    lon: tuple[float, float],
    lat_col: str = "latitude",
    lon_col: str = "longitude",
) -> DataFrame:
    """Inclusive bounding-box filter; rows without coordinates drop out."""
    return df.filter(F.col(lat_col).between(*lat) & F.col(lon_col).between(*lon))
