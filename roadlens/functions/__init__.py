"""Column-level building blocks: every function returns a Spark ``Column``."""

from .numeric import (
    chi2_sf_1dof,
    clipped_exp,
    count_true,
    erfc,
    log_factorial,
    percent,
    safe_divide,
    safe_number,
)
from .temporal import (
    calendar_parts,
    date_key,
    day_name,
    month_name,
    month_start,
    parse_local_datetime,
    shift_months,
    sunday_week,
)
from .text import (
    blank_to_null,
    classify_keywords,
    decode_labels,
    exact_in,
    label_or_unknown,
    surrogate_key,
    unicode_trim,
    yn_flag,
)

__all__ = [
    "blank_to_null",
    "calendar_parts",
    "chi2_sf_1dof",
    "classify_keywords",
    "clipped_exp",
    "count_true",
    "date_key",
    "day_name",
    "decode_labels",
    "erfc",
    "exact_in",
    "label_or_unknown",
    "log_factorial",
    "month_name",
    "month_start",
    "parse_local_datetime",
    "percent",
    "safe_divide",
    "safe_number",
    "shift_months",
    "sunday_week",
    "surrogate_key",
    "unicode_trim",
    "yn_flag",
]
