"""Dashboard measures and the result tables behind the report visuals.

All measures are additive counts and sums plus ratios of them, so any filtered
or grouped view is one partially aggregated ``groupBy``. Shares divide by a
window total over the (small) aggregate; "versus overall" baselines are
one-row aggregates read as scalar subqueries. No fact row is ever joined to a
view, a total, or another fact row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import domain as D
from ..functions import count_true, safe_divide, shift_months

# Additive base measures: name -> aggregate over star rows.
def base_measures() -> dict[str, Column]:
    severe = F.col("severity_group").isin(D.SEVERE_OR_FATAL_GROUPS)
    mapped = F.col("mapped")
    return {
        "total_crashes": F.count(F.lit(1)).cast("bigint"),
        "total_injuries": F.coalesce(F.sum("injuries_total"), F.lit(0.0)),
        "total_fatal_injuries": F.coalesce(F.sum("injuries_fatal"), F.lit(0.0)),
        "injury_crashes": count_true(F.col("is_injury_crash")),
        "fatal_crashes": count_true(F.col("is_fatal_crash")),
        "severe_or_fatal_crashes": count_true(severe),
        "mapped_crashes": count_true(mapped),
        "mapped_injury_crashes": count_true(mapped & F.col("is_injury_crash")),
        "mapped_fatal_crashes": count_true(mapped & F.col("is_fatal_crash")),
    }


BASE_MEASURES = [
    "total_crashes", "total_injuries", "total_fatal_injuries", "injury_crashes", "fatal_crashes",
    "severe_or_fatal_crashes", "mapped_crashes", "mapped_injury_crashes", "mapped_fatal_crashes",
]


def ratio_measures() -> dict[str, Column]:
    """Ratio measures over the additive ones (NULL only for a zero denominator)."""
    return {
        "injury_rate": safe_divide("injury_crashes", "total_crashes"),
        "fatality_rate": safe_divide("fatal_crashes", "total_crashes"),
        "average_injuries_per_crash": safe_divide("total_injuries", "total_crashes"),
        "severe_or_fatal_rate": safe_divide("severe_or_fatal_crashes", "total_crashes"),
        "mapped_injury_rate": safe_divide("mapped_injury_crashes", "mapped_crashes"),
        "mapped_fatality_rate": safe_divide("mapped_fatal_crashes", "mapped_crashes"),
        "coordinate_coverage": safe_divide("mapped_crashes", "total_crashes"),
    }


def measures(star: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """All simple measures, overall or per ``by`` group (groups with no rows are omitted)."""
    aggs = [c.alias(n) for n, c in base_measures().items()]
    base = star.groupBy(*by).agg(*aggs) if by else star.agg(*aggs)
    return with_ratios(base)


def with_ratios(base: DataFrame) -> DataFrame:
    return base.withColumns(ratio_measures())


def sum_measures(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Re-aggregate pre-aggregated measure cells (sums of the additive measures)."""
    aggs = [F.coalesce(F.sum(m), F.lit(0)).cast(cells.schema[m].dataType).alias(m) for m in BASE_MEASURES]
    base = cells.groupBy(*by).agg(*aggs) if by else cells.agg(*aggs)
    return with_ratios(base)


def apply_slicers(star: DataFrame, selections: dict[str, Sequence]) -> DataFrame:
    """OR within a slicer, AND across slicers; a NULL member never passes."""
    out = star
    for col, values in selections.items():
        out = out.where(F.coalesce(F.col(col).isin(list(values)), F.lit(False)))
    return out


def share_within(agg: DataFrame, value: str, partition: Sequence[str], name: str) -> DataFrame:
    """value / total of value within ``partition`` groups of an aggregate."""
    total = F.sum(value).over(Window.partitionBy(*partition))
    return agg.withColumn(name, safe_divide(F.col(value), total))


def severity_share(star: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each severity group's crashes over the crashes of all (selected) severity groups.

    The denominator keeps every other grouping and filter, and drops only the
    severity group: a window over the grouped measures, partitioned by ``by``.
    """
    grouped = measures(star, [*by, "severity_group"])
    return share_within(grouped, "total_crashes", list(by), "severity_share")


def condition_crash_share(star: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Crashes of each weather × lighting cell over all (selected) weather and lighting."""
    grouped = measures(star, [*by, "weather_group", "lighting_group"])
    return share_within(grouped, "total_crashes", list(by), "condition_crash_share")


def weather_lighting_matrix(star: DataFrame) -> DataFrame:
    """Crash counts by weather × lighting group with row, column and grand totals."""
    cube = star.cube("weather_group", "lighting_group").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_crashes"),
        F.grouping("weather_group").cast("boolean").alias("is_total_weather"),
        F.grouping("lighting_group").cast("boolean").alias("is_total_lighting"),
    )
    return cube.select("weather_group", "lighting_group", "is_total_weather", "is_total_lighting", "total_crashes")


def rate_vs_overall(
    star: DataFrame,
    group: str,
    exclude: Sequence[str],
    share_over_visible: bool,
    rate_names: Sequence[str],
) -> DataFrame:
    """Per-group measures, share of crashes and rates minus the overall rates.

    ``exclude`` groups are hidden by the visual: they leave the share's
    denominator but stay in the overall baseline, which ignores the grouping.
    """
    grouped = measures(star, [group])
    # The overall rates follow from the sums over the few groups, so the table is read once.
    every = Window.partitionBy()
    totals = grouped.select(F.struct(*grouped.columns).alias("own"), *[F.sum(m).over(every).alias(m) for m in BASE_MEASURES])
    gaps = [(F.col("own")[r] - F.col(r)).alias(f"{r}_vs_overall") for r in rate_names]
    compared = with_ratios(totals).select("own.*", *gaps)
    visible = compared.where(~F.col(group).isin(list(exclude))) if exclude else compared
    return share_within(visible, "total_crashes", [], "condition_crash_share")


def crashes_yoy(star: DataFrame, dates: DataFrame) -> DataFrame:
    """Year-over-year change per year over observed dates.

    ``dates`` is the date dimension (one row per observed date). The prior set
    of a year is its visible dates moved back 12 months (clamped to month end),
    each distinct date once, kept only if it is itself an observed date. Only
    date-level tables are joined: daily counts are aggregated first.
    """
    daily = star.where(F.col("crash_date").isNotNull()).groupBy("crash_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )
    visible = dates.select(F.col("full_date").alias("d"), F.col("year"))
    current = visible.join(daily, visible.d == daily.crash_date, "left").groupBy("year").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("current_crashes")
    )
    prior_dates = visible.select("year", shift_months(F.col("d"), -12).alias("pd")).distinct()
    observed = dates.select(F.col("full_date").alias("pd"))
    prior_dates = prior_dates.join(observed, "pd", "left_semi")
    prior = prior_dates.join(daily, prior_dates.pd == daily.crash_date, "left").groupBy("year").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("prior_crashes")
    )
    years = visible.select("year").distinct()
    out = years.join(current, "year", "left").join(prior, "year", "left").select(
        "year",
        F.coalesce("current_crashes", F.lit(0)).cast("bigint").alias("current_crashes"),
        F.coalesce("prior_crashes", F.lit(0)).cast("bigint").alias("prior_crashes"),
    )
    return out.withColumn(
        "crashes_yoy",
        safe_divide(F.col("current_crashes") - F.col("prior_crashes"), F.col("prior_crashes")),
    )


def top_n_filter(star: DataFrame, key: str, n: int = 10) -> DataFrame:
    """Keys in the top n by row count, with every key tied at the cut.

    The per-key counts are ranked with a distributed top-n: the n-th largest
    count is found with ``orderBy().limit(n)`` and every key at or above it is
    kept. NULL is a key like any other.
    """
    counts = star.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("total_crashes"))
    cut = counts.orderBy(F.desc("total_crashes")).limit(n).agg(F.min("total_crashes").alias("c"))
    return counts.where(F.col("total_crashes") >= cut.select("c").scalar())


def top_mapped(star: DataFrame, key: str, n: int = 10) -> DataFrame:
    """Map measures for the top-n keys by all crashes, ordered by mapped crashes."""
    chosen = top_n_filter(star, key, n)
    m = measures(star, [key]).select(
        key, "mapped_crashes", "mapped_injury_crashes", "mapped_fatal_crashes",
        "mapped_injury_rate", "mapped_fatality_rate",
    )
    # Both sides hold one row per key, and only top-n keys survive the join.
    out = chosen.join(m, chosen[key].eqNullSafe(m[key]), "inner").select(
        chosen[key], "total_crashes", "mapped_crashes", "mapped_injury_crashes", "mapped_fatal_crashes",
        "mapped_injury_rate", "mapped_fatality_rate",
    )
    return out.orderBy(F.desc("mapped_crashes"), F.asc_nulls_first(key))


def grid_hotspots(star: DataFrame) -> DataFrame:
    """Per map cell: rounded coordinates and mapped crash measures."""
    cells = star.where(F.col("mapped")).groupBy("geo_grid_id", "grid_latitude", "grid_longitude").agg(
        F.count(F.lit(1)).cast("bigint").alias("mapped_crashes"),
        count_true(F.col("is_injury_crash")).alias("mapped_injury_crashes"),
        count_true(F.col("is_fatal_crash")).alias("mapped_fatal_crashes"),
    )
    return cells.withColumns(
        {
            "mapped_injury_rate": safe_divide("mapped_injury_crashes", "mapped_crashes"),
            "mapped_fatality_rate": safe_divide("mapped_fatal_crashes", "mapped_crashes"),
        }
    )


# Slicers and the star column each one selects on; members are compared as text.
SLICERS = ["year", "quarter", "weather_group", "lighting_group", "severity_group"]


def slicer_member(slicer: str) -> Column:
    """The star's member of a slicer as text (years and quarters as decimal digits)."""
    return F.col(slicer).cast("string")


# Stands for "any member" of a slicer that a view does not use. Members carry a
# prefix, so no selected value can read like it.
ANY_MEMBER, MEMBER_PREFIX = "*", "="


def view_selections(views: DataFrame, filters: DataFrame) -> DataFrame:
    """Add to every view, per slicer, the members it selects; an unused slicer selects any member.

    Filters of unknown views or slicers are ignored, and repeated ones count once.
    """
    selected = filters.select("view_id", "slicer", "value").distinct().join(views, "view_id", "left_semi")
    chosen = selected.groupBy("view_id").pivot("slicer", SLICERS).agg(F.collect_set("value"))
    # An unused slicer pivots to NULL or an empty list.
    members = {
        s: F.when(F.size(s) > 0, F.transform(s, lambda v: F.concat(F.lit(MEMBER_PREFIX), v))).otherwise(F.array(F.lit(ANY_MEMBER)))
        for s in SLICERS
    }
    return views.join(chosen, "view_id", "left").withColumns(members)


def roll_up(cells: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Sums of the cells for every combination of slicer members, ANY_MEMBER standing for a slicer that is summed over.

    A NULL member (no date) stays NULL and never matches a selection. The number of rows
    is bounded by the member domains, not by the data.
    """
    cube = cells.cube(*SLICERS).agg(*[F.sum(m).alias(m) for m in sums], *[F.grouping(s).alias(f"__g_{s}") for s in SLICERS])
    members = [F.when(F.col(f"__g_{s}") == 1, F.lit(ANY_MEMBER)).otherwise(F.concat(F.lit(MEMBER_PREFIX), s)).alias(s) for s in SLICERS]
    return cube.select(*members, *sums)


def pick_for_views(cube: DataFrame, views: DataFrame, filters: DataFrame) -> DataFrame:
    """The rolled-up rows that each view needs: one for every combination of its selected members."""
    keys = view_selections(views.select("view_id"), filters)
    for s in SLICERS:
        keys = keys.withColumn(s, F.explode(s))
    return keys.join(cube, SLICERS)


def render_views(star: DataFrame, views: DataFrame, filters: DataFrame) -> DataFrame:
    """Measures of every view under its own slicer selections.

    1. The star is reduced to additive measure cells, one per combination of
       slicer members: bounded by the member domains, not by the data.
    2. A cube over those cells adds every roll-up.
    3. Each view's selection becomes the product of its selected values per
       slicer, with ANY_MEMBER for unused slicers: one key per combination.
    4. An equi-join of those keys with the cube picks exactly the rows the
       view needs; summing them per view gives its measures.
    Only the view's own combinations are produced, never a view × cell product,
    and fact rows are aggregated once for all views.
    """
    cells = star.groupBy(*[slicer_member(s).alias(s) for s in SLICERS]).agg(
        *[c.alias(n) for n, c in base_measures().items()]
    )
    per_view = sum_measures(pick_for_views(roll_up(cells, BASE_MEASURES), views, filters), ["view_id"])
    out = views.select("view_id", "page").join(per_view, "view_id", "left")
    zero = {m: F.coalesce(F.col(m), F.lit(0)).cast(per_view.schema[m].dataType) for m in BASE_MEASURES}
    return with_ratios(out.withColumns(zero))


def crashes_yoy_by_view(star: DataFrame, dates: DataFrame, views: DataFrame, filters: DataFrame) -> DataFrame:
    """Year-over-year change of every view's crashes, under all of its slicer selections.

    The dates that a view shows are moved back 12 months, each date once, and only observed
    dates count. Moving a date back keeps its quarter and lowers its year by one, so the
    earlier dates of two quarters never overlap. Crashes on earlier dates are therefore
    additive over the quarters that show them, and answer every selection like other
    measures: one more sum per cell, instead of a set of dates per view.
    """
    conditions = SLICERS[2:]
    daily = star.groupBy("crash_date", *[slicer_member(s).alias(s) for s in SLICERS]).agg(F.count("*").alias("n"))
    shown = dates.select(F.col("year").cast("string").alias("year"), F.col("quarter").cast("string").alias("quarter"), shift_months("full_date", -12).alias("crash_date"))
    earlier = shown.distinct().join(dates.select(F.col("full_date").alias("crash_date")), "crash_date", "left_semi")
    before = earlier.join(daily.select("crash_date", *conditions, "n"), "crash_date")
    none = F.lit(0).cast("bigint")
    cells = daily.select(*SLICERS, F.col("n").alias("current_crashes"), none.alias("prior_crashes")).unionByName(
        before.select(*SLICERS, none.alias("current_crashes"), F.col("n").alias("prior_crashes"))
    )
    counts = ["current_crashes", "prior_crashes"]
    per_view = pick_for_views(roll_up(cells, counts), views, filters).groupBy("view_id").agg(*[F.sum(c).alias(c) for c in counts])
    out = views.select("view_id", "page").join(per_view, "view_id", "left").fillna(0, counts)
    return out.withColumn("crashes_yoy", safe_divide(F.col("current_crashes") - F.col("prior_crashes"), F.col("prior_crashes")))
