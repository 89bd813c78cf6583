"""Analysis-frame jobs: descriptive statistics, probabilities and inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import count_true, safe_divide
from ..operators import describe as S
from ..operators import geo as G
from ..operators import inference as I
from ..operators.analysis import EXTRACT_COLUMNS, geo_rows
from ..operators.selection import exact_quantiles
from ..sources import replace_table, work_dir
from . import common, statistics


def analysis_extract(spark: SparkSession, base: str) -> DataFrame:
    return common.extract(spark, base)


def analysis_features(spark: SparkSession, base: str) -> DataFrame:
    return common.features(spark, base)


def missing_value_profile(spark: SparkSession, base: str) -> DataFrame:
    return S.missing_profile(common.extract(spark, base), EXTRACT_COLUMNS)


def extract_quality_report(spark: SparkSession, base: str) -> DataFrame:
    ex = common.extract(spark, base)
    rid = F.col("crash_record_id")

    def out_of(c, lo, hi):
        return count_true(~F.coalesce(F.col(c).between(lo, hi), F.lit(False)))

    one = ex.agg(
        F.count(F.lit(1)).alias("rows_received"),
        # Distinct ids with NULL counted as one value of its own.
        (F.count(F.lit(1)) - F.count_distinct(rid) - F.coalesce(F.max(rid.isNull().cast("int")), F.lit(0))).alias("duplicate_ids"),
        count_true(F.col("crash_datetime").isNull()).alias("null_dates"),
        out_of("crash_hour", 0, 23).alias("hours_out_of_range"),
        out_of("crash_day_of_week", 1, 7).alias("days_out_of_range"),
        out_of("crash_month", 1, 12).alias("months_out_of_range"),
        count_true(F.col("weather_condition").isNull()).alias("null_weather"),
        count_true(F.col("lighting_condition").isNull()).alias("null_lighting"),
        count_true(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("rows_with_coordinates"),
    )
    metrics = ["rows_received", "duplicate_ids", "null_dates", "hours_out_of_range", "days_out_of_range",
               "months_out_of_range", "null_weather", "null_lighting", "rows_with_coordinates"]
    return S.metric_rows(one, metrics)


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    return statistics.describe_numeric(common.extract(spark, base))


def central_tendency(spark: SparkSession, base: str) -> DataFrame:
    return statistics.central_tendency(common.extract(spark, base))


def numeric_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return statistics.numeric_quantiles(common.extract(spark, base))


def approx_numeric_quantiles(spark: SparkSession, base: str) -> DataFrame:
    cols = ["crash_hour", "posted_speed_limit", "injuries_total", "unit_count"]
    return S.approx_quantiles(common.extract(spark, base), cols, statistics.QUANTILE_PROBS, accuracy=10000)


def hour_box_summary(spark: SparkSession, base: str) -> DataFrame:
    return statistics.hour_box_summary(common.extract(spark, base))


def category_value_counts(spark: SparkSession, base: str) -> DataFrame:
    return statistics.category_value_counts(common.extract(spark, base))


def frequency_tables(spark: SparkSession, base: str) -> DataFrame:
    ex = common.extract(spark, base)
    labels = S.frequency_table(ex, ["trafficway_type", "traffic_control_device"], keep_null=True)
    counts = S.frequency_table(ex, ["injuries_total", "injuries_fatal"], keep_null=False, integral_double=True)
    return labels.unionByName(counts)


def top_categories(spark: SparkSession, base: str) -> DataFrame:
    specs = [("posted_speed_limit", 12, True), ("trafficway_type", 5, False), ("traffic_control_device", 5, False)]
    return S.top_categories(common.extract(spark, base), specs)


def analysis_flag_counts(spark: SparkSession, base: str) -> DataFrame:
    return statistics.analysis_flag_counts(common.features(spark, base))


def weekday_hour_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """7 × 24 counts, empty cells 0: a 168-row spine left-joined to the aggregate."""
    ex = common.extract(spark, base)
    counts = (
        ex.where(F.col("crash_day_of_week").between(1, 7) & F.col("crash_hour").between(0, 23))
        .groupBy("crash_day_of_week", "crash_hour")
        .agg(F.count(F.lit(1)).cast("bigint").alias("crash_count"))
    )
    spine = spark.range(0, 7 * 24).select(
        (F.floor(F.col("id") / 24) + 1).cast("bigint").alias("crash_day_of_week"),
        (F.col("id") % 24).cast("bigint").alias("crash_hour"),
    )
    return spine.join(counts, ["crash_day_of_week", "crash_hour"], "left").select(
        "crash_day_of_week", "crash_hour", F.coalesce("crash_count", F.lit(0)).cast("bigint").alias("crash_count")
    )


def temporal_coverage(spark: SparkSession, base: str) -> DataFrame:
    ts = F.col("crash_datetime")
    return common.extract(spark, base).agg(
        F.to_date(F.min(ts)).alias("first_date"),
        F.to_date(F.max(ts)).alias("last_date"),
        F.count_distinct(F.year(ts)).cast("bigint").alias("distinct_years"),
    )


# ------------------------------------------------------------ probabilities

def event_probabilities(spark: SparkSession, base: str) -> DataFrame:
    return statistics.event_probabilities(common.extract(spark, base))


def rain_darkness_joint_probability(spark: SparkSession, base: str) -> DataFrame:
    return statistics.rain_darkness_joint_probability(common.extract(spark, base))


def conditional_probabilities(spark: SparkSession, base: str) -> DataFrame:
    return statistics.conditional_probabilities(common.extract(spark, base))


def category_probability(spark: SparkSession, base: str, value: str = "STREET") -> DataFrame:
    return statistics.category_probability(common.extract(spark, base), value=value)


def risk_lift_table(spark: SparkSession, base: str) -> DataFrame:
    return statistics.risk_lift_table(common.extract(spark, base))


def poisson_injury_fit(spark: SparkSession, base: str) -> DataFrame:
    return statistics.poisson_injury_fit(common.extract(spark, base))


def binomial_injury_fit(spark: SparkSession, base: str) -> DataFrame:
    return statistics.binomial_injury_fit(common.features(spark, base))


def speed_limit_normal_fit(spark: SparkSession, base: str) -> DataFrame:
    return statistics.speed_limit_normal_fit(common.extract(spark, base))


def risk_comparison(spark: SparkSession, base: str) -> DataFrame:
    return statistics.risk_comparison(common.features(spark, base))


def risk_comparison_by_year(spark: SparkSession, base: str) -> DataFrame:
    feats = common.features(spark, base).where(F.col("crash_datetime").isNotNull())
    return I.risk_measures(I.two_by_two(feats, statistics.STANDARD_PAIRS, by=["year"]))


def chi_square_tests(spark: SparkSession, base: str) -> DataFrame:
    return statistics.chi_square_tests(common.features(spark, base))


def wilson_intervals(spark: SparkSession, base: str) -> DataFrame:
    return statistics.wilson_intervals(common.features(spark, base))


def beat_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Every police beat's own statistics: one row for each number or verdict of each statistic.

    The analysis frame is stored once, narrowed to what the statistics read.
    """
    rows = common.features(spark, base).drop("crash_record_id", "street_name", "latitude", "longitude")
    stored = spark.read.parquet(replace_table(rows, f"{work_dir(spark)}/roadlens/beat_rows"))
    return statistics.profiles(stored, ["beat_of_occurrence"])


def reporting_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact quartiles and outer deciles, per crash year, of the hours from a crash until the police heard of it."""
    seconds = F.unix_timestamp("police_notified_datetime") - F.unix_timestamp("crash_datetime")
    delays = common.staged(spark, base).where(seconds >= 0).select("crash_year", (seconds / 3600.0).alias("delay_hours"))
    found = exact_quantiles(delays, ["delay_hours"], statistics.QUANTILE_PROBS, by=["crash_year"])
    return found.select("crash_year", "prob", F.col("value").alias("delay_hours"))


# ------------------------------------------------------------ time and place

def _outcome_summary(df: DataFrame, by: str) -> DataFrame:
    return df.groupBy(by).agg(
        F.count("crash_record_id").cast("bigint").alias("crashes"),
        count_true(F.col("has_injury")).alias("injury_crashes"),
        count_true(F.col("is_severe")).alias("severe_crashes"),
        count_true(F.col("is_fatal")).alias("fatal_crashes"),
    )


def _with_pcts(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            f"{k}_pct": safe_divide(F.col(f"{k}_crashes"), F.col("crashes")) * 100.0
            for k in ("injury", "severe", "fatal")
        }
    )


def annual_summary(spark: SparkSession, base: str) -> DataFrame:
    feats = common.features(spark, base).where(F.col("crash_datetime").isNotNull())
    return _with_pcts(_outcome_summary(feats, "year"))


def monthly_seasonality(spark: SparkSession, base: str) -> DataFrame:
    feats = common.features(spark, base).where(F.col("crash_datetime").isNotNull())
    by_month = _outcome_summary(feats.withColumn("month", F.month("crash_datetime").cast("bigint")), "month")
    months = spark.range(1, 13).select(F.col("id").cast("bigint").alias("month"))
    filled = months.join(by_month, "month", "left").select(
        "month",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("crashes", "injury_crashes", "severe_crashes", "fatal_crashes")],
    )
    return _with_pcts(filled)


def geo_coverage(spark: SparkSession, base: str) -> DataFrame:
    return G.geo_coverage(common.features(spark, base))


def street_summary(spark: SparkSession, base: str) -> DataFrame:
    return G.street_summary(geo_rows(common.features(spark, base)))


def top_streets(spark: SparkSession, base: str, min_count: int = 500) -> DataFrame:
    return G.top_streets(street_summary(spark, base), min_count, 15)


def hexbin_density(spark: SparkSession, base: str) -> DataFrame:
    return G.hexbin_density(geo_rows(common.features(spark, base)), gridsize=70)


def density_sample(spark: SparkSession, base: str, n: int = 250000, seed: int = 42) -> DataFrame:
    geo = geo_rows(common.features(spark, base, with_row_id=True))
    drawn = G.sample_rows(geo, n, seed, ["row_id"])
    return drawn.select("crash_record_id", "latitude", "longitude")
