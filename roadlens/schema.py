"""Declared schemas of the crash data.

The raw crash table is never type-inferred: every load and every scan uses the
49-column schema below, in source order, with all columns nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 49 source columns in source (CSV) order: raw name, raw type, staged name
# and the cleaning rule staging applies ("text": trim + blank to NULL,
# "flag": Y/N to boolean, "datetime": local wall-clock parse, "number": kept).
RAW_COLUMNS: list[tuple[str, str, str, str]] = [
    ("crash_record_id", "string", "crash_record_id", "text"),
    ("crash_date_est_i", "string", "crash_date_estimated_flag", "flag"),
    ("crash_date", "string", "crash_datetime", "datetime"),
    ("posted_speed_limit", "bigint", "posted_speed_limit", "number"),
    ("traffic_control_device", "string", "traffic_control_device", "text"),
    ("device_condition", "string", "device_condition", "text"),
    ("weather_condition", "string", "weather_condition", "text"),
    ("lighting_condition", "string", "lighting_condition", "text"),
    ("first_crash_type", "string", "first_crash_type", "text"),
    ("trafficway_type", "string", "trafficway_type", "text"),
    ("lane_cnt", "bigint", "lane_count", "number"),
    ("alignment", "string", "alignment", "text"),
    ("roadway_surface_cond", "string", "roadway_surface_condition", "text"),
    ("road_defect", "string", "road_defect", "text"),
    ("report_type", "string", "report_type", "text"),
    ("crash_type", "string", "crash_type", "text"),
    ("intersection_related_i", "string", "intersection_related_flag", "flag"),
    ("not_right_of_way_i", "string", "not_right_of_way_flag", "flag"),
    ("hit_and_run_i", "string", "hit_and_run_flag", "flag"),
    ("damage", "string", "damage", "text"),
    ("date_police_notified", "string", "police_notified_datetime", "datetime"),
    ("prim_contributory_cause", "string", "primary_contributory_cause", "text"),
    ("sec_contributory_cause", "string", "secondary_contributory_cause", "text"),
    ("street_no", "bigint", "street_number", "number"),
    ("street_direction", "string", "street_direction", "text"),
    ("street_name", "string", "street_name", "text"),
    ("beat_of_occurrence", "bigint", "beat_of_occurrence", "number"),
    ("photos_taken_i", "string", "photos_taken_flag", "flag"),
    ("statements_taken_i", "string", "statements_taken_flag", "flag"),
    ("dooring_i", "string", "dooring_flag", "flag"),
    ("work_zone_i", "string", "work_zone_flag", "flag"),
    ("work_zone_type", "string", "work_zone_type", "text"),
    ("workers_present_i", "string", "workers_present_flag", "flag"),
    ("num_units", "bigint", "unit_count", "number"),
    ("crash_month", "bigint", "crash_month", "number"),
    ("most_severe_injury", "string", "most_severe_injury", "text"),
    ("injuries_total", "double", "injuries_total", "number"),
    ("injuries_fatal", "double", "injuries_fatal", "number"),
    ("injuries_incapacitating", "double", "injuries_incapacitating", "number"),
    ("injuries_non_incapacitating", "double", "injuries_non_incapacitating", "number"),
    ("injuries_reported_not_evident", "double", "injuries_reported_not_evident", "number"),
    ("injuries_no_indication", "double", "injuries_no_indication", "number"),
    ("injuries_unknown", "double", "injuries_unknown", "number"),
    ("crash_hour", "bigint", "crash_hour", "number"),
    ("crash_day_of_week", "bigint", "crash_day_of_week", "number"),
    ("idot_control_no", "string", "idot_control_number", "text"),
    ("latitude", "double", "latitude", "number"),
    ("longitude", "double", "longitude", "number"),
    ("location", "string", "location_wkt", "text"),
]

_SPARK_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType()}

# Type names the warehouse schema declares for the three raw types.
DECLARED_TYPE_NAMES = {"string": "STRING", "bigint": "INT64", "double": "FLOAT64"}

RAW_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind, _, _ in RAW_COLUMNS]
)

RAW_NAMES = [name for name, _, _, _ in RAW_COLUMNS]

# Raw Y/N indicator columns, in source order.
FLAG_COLUMNS = [name for name, _, _, rule in RAW_COLUMNS if rule == "flag"]

# The seven person-count measures that the fact zero-fills.
INJURY_MEASURES = [
    "injuries_total",
    "injuries_fatal",
    "injuries_incapacitating",
    "injuries_non_incapacitating",
    "injuries_reported_not_evident",
    "injuries_no_indication",
    "injuries_unknown",
]
