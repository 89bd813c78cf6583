"""The data of every card and chart on the dashboard pages, for many views at once.

The star is aggregated once, to measure cells per combination of slicer members and
chart detail (month, street, beat or map cell). Every visual groups these cells by its
own categories and adds the roll-ups over unused slicers, so that each selection finds
its rows by an equi-join. Views of a page that select the same share one answer, which is
worked out once. No crash row ever meets a view.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import safe_divide
from .measures import ANY_MEMBER, BASE_MEASURES, MEMBER_PREFIX, SLICERS, base_measures, slicer_member, view_selections, with_ratios

COUNTS = ("total_crashes", "injury_crashes", "fatal_crashes", "injury_rate", "fatality_rate")
MAPPED = ("mapped_crashes", "mapped_injury_crashes", "mapped_fatal_crashes", "mapped_injury_rate", "mapped_fatality_rate")
#: Result columns after the view, the visual and its categories.
MEASURES = (
    "total_crashes", "total_injuries", "injury_crashes", "fatal_crashes", "injury_rate", "fatality_rate", "average_injuries_per_crash",
    "severe_or_fatal_rate", "share_in_weather", "condition_crash_share", "injury_rate_vs_overall", "fatality_rate_vs_overall",
    "severe_or_fatal_rate_vs_overall", *MAPPED, "coordinate_coverage", "grid_latitude", "grid_longitude",
)


class Visual(NamedTuple):
    page: str
    name: str
    measures: Sequence[str]
    category: str | None = None
    series: str | None = None
    detail: str = "month"  # the cells that it is made from
    only: str = "true"  # the cells that it shows
    top: int | None = None
    totals: bool = False  # adds totals over category, series and both


VISUALS = (
    Visual("Overview", "overview_kpis", (*COUNTS, "total_injuries")),
    Visual("Overview", "monthly_trend", COUNTS, "key", only="key IS NOT NULL"),
    Visual("Overview", "crashes_by_year", COUNTS[:1], "year", only="year IS NOT NULL"),
    Visual("Overview", "crashes_by_severity", COUNTS[:1], "severity_group"),
    Visual("Overview", "crashes_by_weather", COUNTS[:1], "weather_group", only="weather_group IN ('Clear', 'Rain', 'Other or unknown')"),
    Visual("Overview", "crashes_by_lighting", COUNTS[:1], "lighting_group", only="lighting_group IN ('Daylight', 'Darkness', 'Other or unknown')"),
    Visual("Risk Factors", "risk_kpis", ("total_crashes", "injury_rate", "fatality_rate", "average_injuries_per_crash", "severe_or_fatal_rate")),
    Visual("Risk Factors", "weather_lighting_matrix", COUNTS[:1], "weather_group", "lighting_group", totals=True),
    Visual(
        "Risk Factors", "severity_mix_by_weather", (*COUNTS, "severe_or_fatal_rate", "share_in_weather"), "weather_group", "severity_group",
        only="weather_group NOT IN ('Windy', 'Blowing particles')",
    ),
    Visual(
        "Risk Factors", "injury_rate_by_weather",
        (*COUNTS, "average_injuries_per_crash", "condition_crash_share", "injury_rate_vs_overall", "fatality_rate_vs_overall"),
        "weather_group", only="weather_group <> 'Blowing particles'",
    ),
    Visual(
        "Risk Factors", "severe_rate_by_lighting",
        (*COUNTS, "severe_or_fatal_rate", "condition_crash_share", "fatality_rate_vs_overall", "severe_or_fatal_rate_vs_overall"), "lighting_group",
    ),
    Visual("Geography", "geo_kpis", ("mapped_crashes", "mapped_injury_rate", "mapped_fatality_rate", "coordinate_coverage")),
    Visual("Geography", "grid_hotspots", (*MAPPED, "grid_latitude", "grid_longitude"), "key", detail="grid", only="key IS NOT NULL"),
    Visual("Geography", "top_mapped_streets", ("total_crashes", *MAPPED), "key", detail="street", top=10),
    Visual("Geography", "top_mapped_beats", ("total_crashes", *MAPPED), "key", detail="beat", top=10),
)
KPIS = {v.page: v.name for v in VISUALS if v.category is None}
#: Place of a map cell; the same for all of its rows.
_PLACE = ("grid_latitude", "grid_longitude")
_KEYS = ("visual", "category", "series")
#: So many views at most receive their common answer together; more are dealt over several tasks.
VIEWS_AT_ONCE = 200


def _sums() -> list[Column]:
    return [*(F.sum(m).alias(m) for m in BASE_MEASURES), *(F.min(p).alias(p) for p in _PLACE)]


def measure_cells(star: DataFrame) -> DataFrame:
    """Additive measures per slicer members, ``detail`` and its ``key``."""
    keys = {"month": F.col("month_start"), "street": F.upper("street_name"), "beat": F.col("beat_of_occurrence"), "grid": F.col("geo_grid_id")}
    details = F.array(*[F.struct(F.lit(d).alias("detail"), k.cast("string").alias("key")) for d, k in keys.items()])
    place = [F.when(F.col("detail") == "grid", F.col(p)).alias(p) for p in _PLACE]
    rows = star.select("*", F.inline(details)).select(
        "detail", "key", *place, *[slicer_member(s).alias(s) for s in SLICERS],
        "mapped", "is_injury_crash", "is_fatal_crash", "injuries_total", "injuries_fatal",
    )
    aggregates = [c.alias(n) for n, c in base_measures().items()]
    return rows.groupBy("detail", "key", *SLICERS).agg(*aggregates, *[F.min(p).alias(p) for p in _PLACE])


def visual_cells(cells: DataFrame) -> DataFrame:
    """The cells of every visual by category and series, with all roll-ups over slicers."""
    entries = []
    for v in VISUALS:
        category, series = (F.col(c) if c else F.lit(None) for c in (v.category, v.series))
        for c, s in [(category, series), *([(category, F.lit(None)), (F.lit(None), series), (F.lit(None), F.lit(None))] if v.totals else [])]:
            entry = F.struct(F.lit(v.page).alias("page"), F.lit(v.name).alias("visual"), c.cast("string").alias("category"), s.cast("string").alias("series"))
            entries.append(F.when((F.col("detail") == v.detail) & F.expr(v.only), entry))
    members = [F.concat(F.lit(MEMBER_PREFIX), s).alias(s) for s in SLICERS]
    keys = ("page", *_KEYS)
    rows = cells.select(F.inline(F.array_compact(F.array(*entries))), *members, *BASE_MEASURES, *_PLACE)
    # The cells of a category meet in one task before they are multiplied, so their sums need no further
    # shuffle. There are many times more sums than cells, so each task takes fewer cells than usual.
    rows = rows.repartition(4 * int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
    for s in SLICERS:  # each step sums over one more slicer; a NULL member is in the sums alone
        rows = rows.withColumn(s, F.explode(F.array_compact(F.array(F.col(s), F.lit(ANY_MEMBER)))))
    return rows.groupBy(*keys, *SLICERS).agg(*_sums())


def selected_rows(selections: DataFrame, rolled: DataFrame) -> DataFrame:
    """The visual cells of each selection."""
    for s in SLICERS:
        selections = selections.withColumn(s, F.explode(s))
    return selections.join(rolled, ["page", *SLICERS]).select("selection", *_KEYS, *BASE_MEASURES, *_PLACE)


def render_pages(rolled: DataFrame, views: DataFrame, filters: DataFrame) -> DataFrame:
    """A row per view, visual of its page and row of that visual; columns that a visual lacks are NULL.

    ``rolled`` comes from :func:`visual_cells`. Shares refer to the selected rows. Rates
    against the overall rate drop the view's weather and lighting selections from the
    latter and keep the others. A view that selects nothing keeps the row of its cards.
    """
    members = {s: F.sort_array(s) for s in SLICERS}  # equal selections read alike
    asked = view_selections(views.select("view_id", "page"), filters).withColumns(members)
    asked = asked.withColumn("selection", F.md5(F.to_json(F.struct("page", *SLICERS)).cast("binary")))
    answers = _answers(rolled, asked.select("selection", "page", *SLICERS).distinct())
    place = F.row_number().over(Window.partitionBy("selection").orderBy("view_id"))
    receivers = asked.select("view_id", "selection", F.floor(place / VIEWS_AT_ONCE).alias("part"))
    copies = answers.join(receivers.select("selection", "part").distinct(), "selection")
    return copies.join(receivers, ["selection", "part"]).select("view_id", *_KEYS, *MEASURES)


def _answers(rolled: DataFrame, selections: DataFrame) -> DataFrame:
    """The rows of every visual for each selection of a page's slicer members."""
    cards = F.element_at(F.create_map(*[F.lit(x) for pair in KPIS.items() for x in pair]), F.col("page"))
    nothing = selections.select(
        "selection", cards.alias("visual"), *[F.lit(None).cast("string").alias(c) for c in _KEYS[1:]],
        *[F.lit(0).cast(rolled.schema[m].dataType).alias(m) for m in BASE_MEASURES], *[F.lit(None).cast("double").alias(p) for p in _PLACE],
    ).where("visual IS NOT NULL")
    found = with_ratios(selected_rows(selections, rolled).unionAll(nothing).groupBy("selection", *_KEYS).agg(*_sums()))

    anywhere = {s: F.array(F.lit(ANY_MEMBER)) for s in ("weather_group", "lighting_group")}
    every = selected_rows(selections.withColumns(anywhere), rolled.where(F.col("visual") == KPIS["Risk Factors"]))
    rates = ("injury_rate", "fatality_rate", "severe_or_fatal_rate")
    overall = with_ratios(every.groupBy("selection").agg(*_sums())).select("selection", *[F.col(r).alias(f"overall_{r}") for r in rates])

    def share(*within: str) -> Column:
        return safe_divide("total_crashes", F.sum("total_crashes").over(Window.partitionBy("selection", "visual", *within)))

    # Shares and ranks are needed for few rows; map cells, the most numerous, stay out of the windows.
    small = found.where(F.col("visual") != "grid_hotspots").withColumns(
        {
            "share_in_weather": share("category"),
            "condition_crash_share": share(),
            "place": F.rank().over(Window.partitionBy("selection", "visual").orderBy(F.desc("total_crashes"))),
        }
    )
    for v in VISUALS:
        if v.top:
            small = small.where((F.col("visual") != v.name) | (F.col("place") <= v.top))
    compared = small.join(overall, "selection", "left").withColumns({f"{r}_vs_overall": F.col(r) - F.col(f"overall_{r}") for r in rates})
    rows = compared.unionByName(found.where(F.col("visual") == "grid_hotspots"), allowMissingColumns=True)
    shown = [F.when(F.col("visual").isin([v.name for v in VISUALS if m in v.measures]), F.col(m)).alias(m) for m in MEASURES]
    return rows.select("selection", *_KEYS, *shown)
