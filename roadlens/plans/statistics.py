"""Statistics of crash rows, over all of them or for every group of ``by``.

Each function takes the analysis frame (with its features where they are named) and gives
a group exactly the rows it would have if the frame held nothing else.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import domain as D
from ..functions import count_true, exact_in, safe_divide
from ..operators import describe as S
from ..operators import inference as I
from ..operators.analysis import FEATURE_FLAGS, basic_event_flags, in_descriptive_scope, is_complete_case

# The four standard (factor, outcome) pairs of the risk comparisons.
STANDARD_PAIRS = [
    ("is_bad_weather", "has_injury"),
    ("is_dark", "is_severe"),
    ("high_speed", "is_fatal"),
    ("is_weekend", "has_injury"),
]

QUANTILE_PROBS = [0.10, 0.25, 0.50, 0.75, 0.90]


def describe_numeric(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return S.describe_numeric(rows, ["crash_hour", "crash_day_of_week", "crash_month", "injuries_total", "injuries_fatal"], by)


def central_tendency(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return S.central_tendency(rows, ["crash_hour", "posted_speed_limit", "injuries_total", "injuries_fatal"], by)


def numeric_quantiles(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return S.quantiles(rows, ["crash_hour", "injuries_total", "posted_speed_limit"], QUANTILE_PROBS, by)


def hour_box_summary(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return S.box_summary(rows, "crash_hour", by, in_descriptive_scope())


def category_value_counts(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Counts per value; calendar and condition columns over the descriptive scope only."""
    scoped = ["crash_hour", "crash_day_of_week", "crash_month", "weather_condition", "lighting_condition"]
    scope = in_descriptive_scope()
    return S.value_counts(rows, scoped + ["posted_speed_limit"], {c: scope for c in scoped}, by)


def analysis_flag_counts(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return S.flag_counts(features, FEATURE_FLAGS, by)


def event_probabilities(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Shares of basic conditions and outcomes, all from one scan."""
    scope = in_descriptive_scope()
    hour = F.col("crash_hour")
    events = {
        "rain": (F.col("weather_condition") == D.RAIN_LABEL, scope),
        "darkness": (F.col("lighting_condition").isin(D.DARK_LABELS), scope),
        # Rows with a NULL hour leave the peak-hours denominator.
        "peak_hours": (hour.between(*D.PEAK_HOURS), scope & hour.isNotNull()),
        "speed_over_40": F.col("posted_speed_limit") > 40,
        "speed_over_50": F.col("posted_speed_limit") > 50,
        "any_injury": F.col("injuries_total") > 0,
        "any_death": F.col("injuries_fatal") > 0,
        "incapacitating": F.col("severity_label") == D.INCAPACITATING_LABEL,
    }
    return I.event_probabilities(rows, events, by)


def rain_darkness_joint_probability(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    scope = in_descriptive_scope()
    both = exact_in("weather_condition", [D.RAIN_LABEL]) & exact_in("lighting_condition", D.DARK_LABELS)
    one = rows.groupBy(*by).agg(count_true(scope).alias("rows"), count_true(scope & both).alias("both_rows"))
    return one.withColumn("probability", safe_divide("both_rows", "rows"))


def conditional_probabilities(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Conditional shares over the descriptive scope and the complete-case rows, in one scan."""
    scope, complete = in_descriptive_scope(), is_complete_case()
    rain = F.col("weather_condition") == D.RAIN_LABEL
    night = F.col("lighting_condition").isin(D.DARK_LABELS)
    high_speed = F.col("posted_speed_limit") > D.HIGH_SPEED_LIMIT
    severe = F.col("severity_label") == D.INCAPACITATING_LABEL
    both = [True, False]
    specs = [
        ("rain", "darkness", rain, night, [True], scope),
        ("injury", "is_rain", F.col("injuries_total") > 0, rain, both, complete),
        ("fatal", "high_speed", F.col("injuries_fatal") > 0, high_speed, both, complete),
        ("severe", "is_night", severe, night, both, complete),
    ]
    return I.conditional_rows(rows, specs, by)


def category_probability(rows: DataFrame, by: Sequence[str] = (), value: str = "STREET") -> DataFrame:
    """Share of one road type; falls back to the most common type if it never occurs."""
    counts = rows.groupBy(*by, "trafficway_type").agg(F.count(F.lit(1)).cast("bigint").alias("matching_rows"))
    group = Window.partitionBy(*by)  # windows over a row per road type
    chosen = group.orderBy(F.desc(F.col("trafficway_type").eqNullSafe(value)), F.desc(F.col("trafficway_type").isNotNull()), F.desc("matching_rows"), "trafficway_type")
    ranked = counts.withColumns({"total_rows": F.sum("matching_rows").over(group), "place": F.row_number().over(chosen)})
    return ranked.where("place = 1 AND trafficway_type IS NOT NULL").select(
        *by, "trafficway_type", (F.col("trafficway_type") != value).alias("used_fallback"), "matching_rows", "total_rows",
        safe_divide("matching_rows", "total_rows").alias("probability"),
    )


def risk_lift_table(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """How much likelier an event is with a risk factor, among rows that lack nothing (severe: incapacitating only)."""
    counts = I.two_by_two(basic_event_flags(rows), [("high_speed", "fatal"), ("is_night", "severe"), ("is_rain", "injury")], by, is_complete_case())
    a, b, c, d = (F.col(x) for x in "abcd")
    return counts.select(
        *by, "factor", F.col("outcome").alias("event"), safe_divide(a, a + b).alias("p_with"), safe_divide(c, c + d).alias("p_without"),
        safe_divide(safe_divide(a, a + b), safe_divide(c, c + d)).alias("relative_increase"),
    )


def poisson_injury_fit(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return I.poisson_fit(rows, "injuries_total", 9, by)


def binomial_injury_fit(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return I.binomial_fit(features, "has_injury", 10, by)


def speed_limit_normal_fit(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    v = F.col("posted_speed_limit").cast("double")
    one = rows.groupBy(*by).agg(F.count(v).cast("bigint").alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"))
    return one.withColumn("std", F.when(F.col("n") >= 2, F.col("std")))


def risk_comparison(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return I.risk_measures(I.two_by_two(features, STANDARD_PAIRS, by))


def chi_square_tests(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    # Every analysis feature is NULL-free, so no row is dropped for a NULL factor.
    return I.chi_square(I.two_by_two(features, STANDARD_PAIRS, by))


def wilson_intervals(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return I.wilson_intervals(I.two_by_two(features, STANDARD_PAIRS, by))


#: Every statistic of a profile with the columns that tell its rows apart.
PROFILE: dict[Callable[[DataFrame, Sequence[str]], DataFrame], Sequence[str]] = {
    describe_numeric: ["column_name"], central_tendency: ["column_name"], numeric_quantiles: ["column_name", "prob"], hour_box_summary: [],
    category_value_counts: ["column_name", "value"], analysis_flag_counts: ["flag"], event_probabilities: ["event"], rain_darkness_joint_probability: [],
    conditional_probabilities: ["event", "condition", "condition_holds"], category_probability: [], risk_lift_table: ["factor"], poisson_injury_fit: ["k"],
    binomial_injury_fit: ["k"], speed_limit_normal_fit: [], risk_comparison: ["factor", "outcome"], chi_square_tests: ["factor", "outcome"],
    wilson_intervals: ["factor", "outcome", "factor_present"],
}


def profiles(features: DataFrame, by: Sequence[str]) -> DataFrame:
    """All statistics of every group as rows (``by``, query, item, measure, value).

    ``item`` joins the key values of a statistic's row with '|'; ``value`` is a number, or 1
    and 0 for true and false. What is missing in a group keeps its row with a NULL.
    """
    parts = []
    for statistic, keys in PROFILE.items():
        found = statistic(features, by)
        measures = [f.name for f in found.schema if f.name not in (*by, *keys) and f.dataType.typeName() != "string"]
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        item = F.concat_ws("|", *[F.col(k).cast("string") for k in keys]) if keys else F.lit("")
        parts.append(found.select(*by, F.lit(statistic.__name__).alias("query"), item.alias("item"), F.inline(values)))
    return S.stack_results(*parts)
