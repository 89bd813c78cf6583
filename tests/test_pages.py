"""Dashboard pages against the single charts, each computed over the rows that a view selects."""

import pytest
from pyspark.sql import functions as F

from roadlens.operators import measures as M
from roadlens.operators import pages
from roadlens.plans import common, curated, dashboard

# Made-up view requests: no filter, several slicers, weather only, and a year without crashes.
SELECTIONS = {
    1: {},
    2: {"year": ["2021", "2022"], "weather_group": ["Clear", "Rain"]},
    3: {"weather_group": ["Clear"], "severity_group": ["No injury indicated", "*"]},
    4: {"year": ["1999"]},
}


@pytest.fixture(scope="module")
def star(spark, small):
    return curated.stored_star(spark, small).cache()


@pytest.fixture(scope="module")
def rendered(spark, star):
    asked = [(10 * v + i, page) for v in SELECTIONS for i, page in enumerate(["Overview", "Risk Factors", "Geography", "Notes"])]
    views = spark.createDataFrame(asked, "view_id bigint, page string")
    chosen = [(10 * v + i, s, x) for v, sel in SELECTIONS.items() for i in range(4) for s, values in sel.items() for x in values]
    filters = spark.createDataFrame([*chosen, *chosen[:2], (999, "year", "2021")], "view_id bigint, slicer string, value string")
    return pages.render_pages(pages.visual_cells(pages.measure_cells(star)), views, filters).collect()


def _selected(star, selection):
    for column, values in selection.items():
        star = star.where(F.coalesce(F.col(column).cast("string").isin(values), F.lit(False)))
    return star


def _close(value):
    return pytest.approx(value) if isinstance(value, float) else value


@pytest.mark.parametrize("view", SELECTIONS)
def test_every_visual_equals_its_own_job(spark, small, star, rendered, monkeypatch, view):
    rows = _selected(star, SELECTIONS[view])
    monkeypatch.setattr(common, "star", lambda *_: rows)
    without_conditions = {s: v for s, v in SELECTIONS[view].items() if s not in ("weather_group", "lighting_group")}
    overall = M.measures(_selected(star, without_conditions)).first()
    for visual in pages.VISUALS:
        page = ["Overview", "Risk Factors", "Geography"].index(visual.page)
        found = {(r.category, r.series): r for r in rendered if r.view_id == 10 * view + page and r.visual == visual.name}
        expected = getattr(dashboard, visual.name)(spark, small).collect()
        if not rows.head(1) and visual.category:
            expected = []
        assert len(found) == len(expected), visual.name
        for e in expected:
            key = {"grid_hotspots": "geo_grid_id", "monthly_trend": "month_start", "top_mapped_streets": "street_name", "top_mapped_beats": "beat_of_occurrence"}
            names = [key.get(visual.name, visual.category), visual.series]
            got = found[tuple(None if n is None or e[n] is None else str(e[n]) for n in names)]
            for m in pages.MEASURES:
                if m not in visual.measures:
                    assert got[m] is None, (visual.name, m)
                elif m.endswith("_vs_overall"):
                    rate = m.removesuffix("_vs_overall")
                    assert got[m] == _close(e[rate] - overall[rate]), (visual.name, m)
                else:
                    assert got[m] == _close(e[m]), (visual.name, m)


def test_other_pages_and_unknown_views_have_no_rows(rendered):
    assert not [r for r in rendered if r.view_id % 10 == 3 or r.view_id == 999]


def test_sums_over_slicers_are_not_shuffled(spark, star):
    """Only the cells are dealt out, not the many sums that they enter; rows without a street or beat are summed as well."""
    cells = spark.createDataFrame(pages.measure_cells(star).collect(), pages.measure_cells(star).schema)
    rolled = pages.visual_cells(cells)
    assert rolled._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    everything = rolled.where(" AND ".join(f"{s} = '{M.ANY_MEMBER}'" for s in M.SLICERS))
    unnamed = everything.where("visual = 'top_mapped_streets' AND category IS NULL").agg(F.sum("total_crashes")).first()[0]
    assert (unnamed or 0) == star.where("street_name IS NULL").count()
    assert everything.where("visual = 'overview_kpis'").first().total_crashes == star.count()


def test_equal_selections_are_answered_once(spark, star, monkeypatch):
    """Many made-up views of one page that select the same."""
    seen, rows = [], pages.selected_rows
    monkeypatch.setattr(pages, "selected_rows", lambda selections, rolled: seen.append(selections) or rows(selections, rolled))
    views = spark.range(500).selectExpr("id AS view_id", "'Risk Factors' AS page")
    filters = views.selectExpr("view_id", "'year' AS slicer", "explode(IF(view_id % 2 = 0, array('2021', '2022'), array('2022', '2021'))) AS value")
    out = pages.render_pages(pages.visual_cells(pages.measure_cells(star)), views, filters)
    assert [s.count() for s in seen] == [1, 1]
    shown = out.groupBy("visual", "category", "series").agg(F.count_distinct("view_id").alias("views"), F.count("*").alias("rows")).collect()
    assert shown and all(r.views == r.rows == 500 for r in shown)


def test_stored_star_equals_the_projected_one(spark, small, star):
    columns = ["crash_record_id", "year", "quarter", "month_start", "weather_group", "lighting_group", "severity_group", "mapped", "geo_grid_id", "injuries_total"]
    assert sorted(map(str, star.select(*columns).collect())) == sorted(map(str, common.star(spark, small).select(*columns).collect()))
