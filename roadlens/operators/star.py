"""Star schema: dimensions, the crash fact and the aggregate marts.

Dimension keys are deterministic hashes of the dimension label and groups are
rules over the label, so the fact derives every key and group with a
projection: building the fact or the dashboard star needs no join and no
shuffle. The dimensions themselves are a distinct over one low-cardinality
column, which Spark partially aggregates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import domain as D
from ..functions import (
    calendar_parts,
    classify_keywords,
    count_true,
    date_key,
    label_or_unknown,
    month_start,
    safe_divide,
    surrogate_key,
)
from ..schema import INJURY_MEASURES
from .staging import zero_fill_measures

# Staged columns kept by the fact, in output order (labels of weather and
# lighting are replaced by their keys).
FACT_COLUMNS = [
    "crash_record_id", "date_key", "weather_key", "lighting_key", "severity_key",
    "crash_date_estimated_flag", "crash_datetime", "posted_speed_limit", "traffic_control_device",
    "device_condition", "first_crash_type", "trafficway_type", "lane_count", "alignment",
    "roadway_surface_condition", "road_defect", "report_type", "crash_type",
    "intersection_related_flag", "not_right_of_way_flag", "hit_and_run_flag", "damage",
    "police_notified_datetime", "primary_contributory_cause", "secondary_contributory_cause",
    "street_number", "street_direction", "street_name", "beat_of_occurrence", "photos_taken_flag",
    "statements_taken_flag", "dooring_flag", "work_zone_flag", "work_zone_type",
    "workers_present_flag", "unit_count", "crash_month", "most_severe_injury", "injuries_total",
    "injuries_fatal", "injuries_incapacitating", "injuries_non_incapacitating",
    "injuries_reported_not_evident", "injuries_no_indication", "injuries_unknown", "crash_hour",
    "crash_day_of_week", "idot_control_number", "latitude", "longitude", "location_wkt",
    "crash_date", "crash_year", "crash_month_name", "crash_day_name", "has_coordinates",
    "is_injury_crash", "is_fatal_crash", "crash_count",
]


# ---------------------------------------------------------------- label rules

# Dimension labels of a staged column: staging has already trimmed the text and
# turned blanks into NULL, so only the missing label needs replacing.
def weather_label(c: Column | str = "weather_condition") -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(D.UNKNOWN_LABEL))


def lighting_label(c: Column | str = "lighting_condition") -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(D.UNKNOWN_LABEL))


def severity_label(c: Column | str = "most_severe_injury") -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(D.UNKNOWN_LABEL))


def weather_key(label: Column | str) -> Column:
    return surrogate_key(D.WEATHER_NAMESPACE, label)


def lighting_key(label: Column | str) -> Column:
    return surrogate_key(D.LIGHTING_NAMESPACE, label)


def severity_key(label: Column | str) -> Column:
    return surrogate_key(D.SEVERITY_NAMESPACE, label)


def weather_group(label: Column | str) -> Column:
    return classify_keywords(label, D.WEATHER_GROUP_RULES, D.WEATHER_GROUP_DEFAULT)


def lighting_group(label: Column | str) -> Column:
    return classify_keywords(label, D.LIGHTING_GROUP_RULES, D.LIGHTING_GROUP_DEFAULT)


def severity_group(label: Column | str) -> Column:
    rules = [(k, g) for k, (g, _) in D.SEVERITY_GROUP_RULES]
    return classify_keywords(label, rules, D.SEVERITY_GROUP_DEFAULT[0])


def severity_rank(label: Column | str) -> Column:
    rules = [(k, r) for k, (_, r) in D.SEVERITY_GROUP_RULES]
    return classify_keywords(label, rules, D.SEVERITY_GROUP_DEFAULT[1]).cast("bigint")


# ---------------------------------------------------------------- dimensions

def dim_date(staged: DataFrame) -> DataFrame:
    """Distinct observed crash dates with calendar attributes; gaps stay gaps."""
    dates = staged.select("crash_date").where(F.col("crash_date").isNotNull()).distinct()
    parts = calendar_parts("crash_date")
    return dates.select(*[c.alias(n) for n, c in parts.items()])


def dim_weather(staged: DataFrame) -> DataFrame:
    labels = staged.select(weather_label().alias("weather_condition")).distinct()
    return labels.select(
        weather_key("weather_condition").alias("weather_key"),
        "weather_condition",
        weather_group("weather_condition").alias("weather_group"),
    )


def dim_lighting(staged: DataFrame) -> DataFrame:
    labels = staged.select(lighting_label().alias("lighting_condition")).distinct()
    return labels.select(
        lighting_key("lighting_condition").alias("lighting_key"),
        "lighting_condition",
        lighting_group("lighting_condition").alias("lighting_group"),
    )


def severity_attributes(label: str = "severity_label") -> list[Column]:
    lowered = F.lower(F.col(label))
    return [
        severity_key(label).alias("severity_key"),
        F.col(label),
        severity_group(label).alias("severity_group"),
        severity_rank(label).alias("severity_rank"),
        lowered.contains("fatal").alias("is_fatal_severity"),
        (~lowered.contains("no indication") & ~lowered.contains("unknown")).alias("is_injury_severity"),
    ]


def dim_severity(staged: DataFrame) -> DataFrame:
    labels = staged.select(severity_label().alias("severity_label")).distinct()
    return labels.select(*severity_attributes("severity_label"))


# ---------------------------------------------------------------- fact and star

def build_fact(staged: DataFrame) -> DataFrame:
    """Every staged crash with its four dimension keys and zero-filled measures.

    Keys are computed from the same normalised labels the dimensions hash, so
    they equal the dimension rows' keys without a join; the grain is kept.
    """
    keyed = staged.withColumns(
        {
            "date_key": date_key("crash_date"),
            "weather_key": weather_key(weather_label()),
            "lighting_key": lighting_key(lighting_label()),
            "severity_key": severity_key(severity_label()),
        }
    )
    return zero_fill_measures(keyed, INJURY_MEASURES).select(*FACT_COLUMNS)


def is_mapped(lat: str = "latitude", lon: str = "longitude") -> Column:
    """Inside the map box (inclusive); false when a coordinate is NULL."""
    inside = F.col(lat).between(*D.MAP_LAT) & F.col(lon).between(*D.MAP_LON)
    return F.coalesce(inside, F.lit(False))


def geo_grid(df: DataFrame, decimals: int = D.GRID_DECIMALS) -> DataFrame:
    """Grid cell of mapped rows: rounded coordinates and 'lat|lon' id; NULL otherwise."""
    mapped = is_mapped()
    glat = F.when(mapped, F.round(F.col("latitude"), decimals))
    glon = F.when(mapped, F.round(F.col("longitude"), decimals))
    dec = f"decimal(6,{decimals})"
    gid = F.concat(glat.cast(dec).cast("string"), F.lit("|"), glon.cast(dec).cast("string"))
    return df.withColumns({"grid_latitude": glat, "grid_longitude": glon, "geo_grid_id": gid})


def crash_star(staged: DataFrame) -> DataFrame:
    """The dashboard star: fact measures plus date and dimension attributes.

    Equivalent to the fact left-joined to its four dimensions (undated facts
    keep NULL date attributes), derived by projection instead of joins.
    """
    w = weather_label()
    lt = lighting_label()
    s = severity_label()
    d = F.col("crash_date")
    star = zero_fill_measures(staged, INJURY_MEASURES).withColumns(
        {
            "date_key": date_key(d),
            "year": F.year(d).cast("bigint"),
            "quarter": F.quarter(d).cast("bigint"),
            "month_start": month_start(d),
            "weather_label": w,
            "lighting_label": lt,
            "severity_label": s,
            "weather_group": weather_group(w),
            "lighting_group": lighting_group(lt),
            "severity_group": severity_group(s),
            "mapped": is_mapped(),
        }
    )
    return geo_grid(star)


def star_join(fact: DataFrame, *dims: tuple[DataFrame, str | Sequence[str]], how: str = "inner") -> DataFrame:
    """Equi-join a fact to stored dimensions on their keys.

    Dimensions read from stored tables carry file-size statistics, so the
    planner (and AQE at run time) broadcasts them only when they are under the
    broadcast threshold, and falls back to a shuffle join otherwise.
    """
    out = fact
    for dim, key in dims:
        out = out.join(dim, on=key, how=how)
    return out


def joined_star(fact: DataFrame, dates: DataFrame, weather: DataFrame, lighting: DataFrame, severity: DataFrame) -> DataFrame:
    """The dashboard star from stored tables; undated facts keep NULL date attributes.

    A fact that is stored by ``year`` meets the dates on it too, which lets a selection of years reach its folders.
    """
    by_date = ["date_key", "year"] if "year" in fact.columns else ["date_key"]
    joined = star_join(
        fact,
        (dates.select("date_key", "year", "quarter"), by_date),
        (weather.select("weather_key", "weather_group"), "weather_key"),
        (lighting.select("lighting_key", "lighting_group"), "lighting_key"),
        (severity.select("severity_key", "severity_group"), "severity_key"),
        how="left",
    )
    return geo_grid(joined.withColumns({"month_start": month_start("crash_date"), "mapped": is_mapped()}))


# ---------------------------------------------------------------- marts

def _crash_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).cast("bigint").alias("crash_count"),
        count_true(F.col("is_injury_crash")).alias("injury_crash_count"),
        count_true(F.col("is_fatal_crash")).alias("fatal_crash_count"),
        F.sum("injuries_total").alias("total_injuries"),
        F.sum("injuries_fatal").alias("total_fatal_injuries"),
        F.avg("posted_speed_limit").alias("average_posted_speed_limit"),
        F.avg("unit_count").alias("average_units_per_crash"),
    ]


def mart_crashes_daily(fact: DataFrame) -> DataFrame:
    """Daily totals; calendar attributes are computed on the aggregated dates."""
    daily = fact.where(F.col("date_key").isNotNull()).groupBy("crash_date").agg(*_crash_measures())
    parts = calendar_parts("crash_date")
    keep = [c.alias(n) for n, c in parts.items() if n != "day_of_month"]
    measures = [m for m in daily.columns if m != "crash_date"]
    return daily.select(*keep, *measures)


def _with_rates(labelled: DataFrame) -> DataFrame:
    return labelled.select(
        "weather_key", "weather_condition", "weather_group", "lighting_key", "lighting_condition", "lighting_group",
        "crash_count", "injury_crash_count", "fatal_crash_count", "total_injuries",
        "total_fatal_injuries", "average_posted_speed_limit", "average_units_per_crash",
        safe_divide("injury_crash_count", "crash_count").alias("injury_crash_rate"),
        safe_divide("fatal_crash_count", "crash_count").alias("fatal_crash_rate"),
    )


def mart_risk_factors(staged: DataFrame) -> DataFrame:
    """Measures and rates per observed weather label × lighting label."""
    rows = zero_fill_measures(staged, INJURY_MEASURES).withColumns(
        {"weather_condition": weather_label(), "lighting_condition": lighting_label()}
    )
    agg = rows.groupBy("weather_condition", "lighting_condition").agg(*_crash_measures())
    return _with_rates(agg.withColumns({
        "weather_key": weather_key("weather_condition"), "weather_group": weather_group("weather_condition"),
        "lighting_key": lighting_key("lighting_condition"), "lighting_group": lighting_group("lighting_condition"),
    }))


def mart_risk_from_fact(fact: DataFrame, weather: DataFrame, lighting: DataFrame) -> DataFrame:
    """The same table from a stored fact; only its few sums meet the dimensions."""
    agg = fact.groupBy("weather_key", "lighting_key").agg(*_crash_measures())
    return _with_rates(agg.join(weather, "weather_key").join(lighting, "lighting_key"))


def mart_severity_summary(fact: DataFrame) -> DataFrame:
    """Crashes, share of all crashes and injury totals per worst-injury label."""
    agg = fact.groupBy(severity_label().alias("severity_label")).agg(
        F.count(F.lit(1)).cast("bigint").alias("crash_count"),
        F.sum("injuries_total").alias("total_injuries"),
        F.sum("injuries_fatal").alias("total_fatal_injuries"),
    )
    # The window runs over the aggregate (one row per label), never over facts.
    total = F.sum("crash_count").over(Window.partitionBy())
    return agg.select(
        *severity_attributes("severity_label"),
        "crash_count",
        safe_divide(F.col("crash_count"), total).alias("crash_share"),
        "total_injuries",
        "total_fatal_injuries",
    )
