"""Crash-domain vocabularies and thresholds, stated once.

Everything here is data the operators are parameterised with; the operators
themselves are generic.
"""

from __future__ import annotations

# Weather label -> group: ordered, case-insensitive substring rules, first match wins.
WEATHER_GROUP_RULES = [
    (("clear",), "Clear"),
    (("rain", "drizzle"), "Rain"),
    (("snow", "sleet"), "Snow or ice"),
    (("fog", "haze", "smoke"), "Reduced visibility"),
    (("cloud", "overcast"), "Cloudy or overcast"),
    (("wind",), "Windy"),
    (("blowing",), "Blowing particles"),
]
WEATHER_GROUP_DEFAULT = "Other or unknown"

# Lighting label -> group, same rule form.
LIGHTING_GROUP_RULES = [
    (("daylight",), "Daylight"),
    (("dawn", "dusk"), "Dawn or dusk"),
    (("dark",), "Darkness"),
]
LIGHTING_GROUP_DEFAULT = "Other or unknown"

# Worst-injury label -> (group, rank), same rule form. "nonincapacitating" must
# be tested before "incapacitating", which it contains.
SEVERITY_GROUP_RULES = [
    (("fatal",), ("Fatal injury", 1)),
    (("nonincapacitating",), ("Non-incapacitating injury", 3)),
    (("incapacitating",), ("Incapacitating injury", 2)),
    (("reported", "evident"), ("Reported injury", 4)),
    (("no indication",), ("No injury indicated", 5)),
]
SEVERITY_GROUP_DEFAULT = ("Other or unknown", 99)

# Severity groups counted as "severe or fatal" by the dashboard.
SEVERE_OR_FATAL_GROUPS = ["Fatal injury", "Incapacitating injury"]

# Namespaces of the dimension surrogate keys.
WEATHER_NAMESPACE = "weather"
LIGHTING_NAMESPACE = "lighting"
SEVERITY_NAMESPACE = "severity"

# Label used for a missing dimension label.
UNKNOWN_LABEL = "Unknown"

# Map (dashboard) bounding box, inclusive, and the grid precision.
MAP_LAT = (41.60, 42.10)
MAP_LON = (-88.00, -87.40)
GRID_DECIMALS = 2

# Wide plausibility box used by the analysis and the coordinate test, inclusive.
WIDE_LAT = (41.0, 43.0)
WIDE_LON = (-88.0, -87.0)

# Exact source labels used by the analysis features.
DARK_LABELS = ["DARKNESS", "DARKNESS, LIGHTED ROAD"]
BAD_WEATHER_LABELS = ["RAIN", "SNOW", "FREEZING RAIN/DRIZZLE", "SLEET/HAIL", "BLOWING SNOW"]
RAIN_LABEL = "RAIN"
INCAPACITATING_LABEL = "INCAPACITATING INJURY"
SEVERE_LABELS = ["INCAPACITATING INJURY", "FATAL"]
HIGH_SPEED_LIMIT = 40

# Labels excluded from the descriptive scope (exact, case-sensitive).
EXCLUDED_WEATHER = ["UNKNOWN", "Unknown", "OTHER", "Other"]
EXCLUDED_LIGHTING = ["UNKNOWN", "Unknown"]

# Street names that do not identify a street.
NON_STREETS = ["UNKNOWN", "NOT REPORTED", "NOT APPLICABLE"]

# Rush hours (inclusive ranges) and the afternoon peak used by the probabilities.
RUSH_HOURS = [(7, 9), (16, 18)]
PEAK_HOURS = (14, 18)
