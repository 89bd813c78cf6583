"""Dashboard views against a brute-force evaluation (filter the star per view)."""

import datetime
import re

import pytest
from pyspark.sql import functions as F

from roadlens.operators import measures as M
from roadlens.operators.measures import apply_slicers, crashes_yoy_by_view
from roadlens.plans import common, dashboard
from roadlens.plans.curated import stored_star
from roadlens.sources import scan_table


def test_render_views_matches_filtering_each_view(spark, small):
    star = common.star(spark, small)
    # Made-up view requests and selections, including an unknown slicer value,
    # a repeated row, a view without filters and filters of an unknown view.
    views = spark.createDataFrame(
        [(1, "Overview"), (2, "Risk Factors"), (3, "Geography"), (4, "Overview"), (5, "Overview")],
        "view_id bigint, page string",
    )
    filters = spark.createDataFrame(
        [(1, "year", "2021"), (1, "year", "2022"), (1, "weather_group", "Rain"), (1, "weather_group", "Rain"),
         (2, "lighting_group", "Darkness"), (2, "severity_group", "Fatal injury"),
         (2, "severity_group", "Hail"), (4, "year", "1999"), (5, "quarter", "3"), (99, "year", "2021")],
        "view_id bigint, slicer string, value string",
    )
    got = {r.view_id: r for r in M.render_views(star, views, filters).collect()}
    selections = {
        1: {"year": ["2021", "2022"], "weather_group": ["Rain"]},
        2: {"lighting_group": ["Darkness"], "severity_group": ["Fatal injury", "Hail"]},
        3: {},
        4: {"year": ["1999"]},
        5: {"quarter": ["3"]},
    }
    for vid, sel in selections.items():
        rows = star
        for col, values in sel.items():
            rows = rows.where(F.coalesce(F.col(col).cast("string").isin(values), F.lit(False)))
        want = M.measures(rows).first()
        for m in ["total_crashes", "injury_crashes", "fatal_crashes", "mapped_crashes", "total_injuries"]:
            assert got[vid][m] == want[m], (vid, m)
        for m in ["injury_rate", "coordinate_coverage", "severe_or_fatal_rate"]:
            assert got[vid][m] == (pytest.approx(want[m]) if want[m] is not None else None), (vid, m)
    assert got[4].total_crashes == 0 and got[4].injury_rate is None
    assert 99 not in got


def test_matrix_totals_add_up(spark, small):
    m = dashboard.weather_lighting_matrix(spark, small)
    detail = m.where(~F.col("is_total_weather") & ~F.col("is_total_lighting")).agg(F.sum("total_crashes")).first()[0]
    grand = m.where(F.col("is_total_weather") & F.col("is_total_lighting")).first().total_crashes
    assert detail == grand == common.raw(spark, small).count()


def test_top_mapped_keeps_ties_and_null_keys(spark):
    rows = [("A",)] * 3 + [("B",)] * 2 + [("C",)] * 2 + [(None,)] * 2 + [("D",)]
    star = spark.createDataFrame(rows, "street_name string").withColumns(
        {"mapped": F.lit(True), "is_injury_crash": F.lit(False), "is_fatal_crash": F.lit(False),
         "injuries_total": F.lit(0.0), "injuries_fatal": F.lit(0.0), "severity_group": F.lit("x")}
    )
    keys = {r.street_name for r in M.top_mapped(star, "street_name", 2).collect()}
    assert keys == {"A", "B", "C", None}


def test_yoy_counts_each_prior_date_once(spark):
    import datetime as dt

    dates = [dt.date(2020, 2, 28), dt.date(2020, 2, 29), dt.date(2021, 2, 28), dt.date(2019, 2, 28)]
    dim = spark.createDataFrame([(d, d.year) for d in dates], "full_date date, year bigint")
    star = spark.createDataFrame(
        [(dt.date(2019, 2, 28),)] * 2 + [(dt.date(2020, 2, 28),)] * 3 + [(dt.date(2020, 2, 29),)] + [(dt.date(2021, 2, 28),)],
        "crash_date date",
    )
    out = {r.year: r for r in M.crashes_yoy(star, dim).collect()}
    # 2020's visible dates (Feb 28 and 29) both move to 2019-02-28, counted once.
    assert (out[2020].current_crashes, out[2020].prior_crashes) == (4, 2)
    assert out[2020].crashes_yoy == pytest.approx(1.0)
    # 2021's Feb 28 moves to 2020-02-28; Feb 29 2020 is never reached.
    assert (out[2021].current_crashes, out[2021].prior_crashes) == (1, 3)
    assert out[2019].prior_crashes == 0 and out[2019].crashes_yoy is None


def test_shares_sum_to_one_per_group(spark, small):
    star = common.star(spark, small)
    shares = M.severity_share(star, ["year"]).groupBy("year").agg(F.sum("severity_share").alias("s")).collect()
    assert all(r.s == pytest.approx(1.0) for r in shares)
    cells = M.condition_crash_share(star).agg(F.sum("condition_crash_share")).first()[0]
    assert cells == pytest.approx(1.0)


def test_yoy_by_view_moves_leap_days_back_once(spark):
    """2020-02-29 and 2020-02-28 both move to 2019-02-28, which counts once."""
    day = datetime.date
    rows = [(day(2019, 2, 28), "Rain")] * 3 + [(day(2019, 7, 1), "Clear")] * 2 + [(day(2019, 8, 1), "Clear")]
    rows += [(day(2020, 2, 28), "Rain"), (day(2020, 2, 29), "Clear"), (day(2020, 7, 1), "Clear"), (None, "Rain")]
    star = spark.createDataFrame([(d, d and d.year, d and (d.month + 2) // 3, w, "Daylight", "No injury") for d, w in rows],
                                 "crash_date date, year bigint, quarter bigint, weather_group string, lighting_group string, severity_group string")
    dates = star.where("year is not null").select(F.col("crash_date").alias("full_date"), "year", "quarter").distinct()
    filters = [(1, "year", "2020"), (2, "year", "2020"), (2, "quarter", "1"), (3, "year", "2020"), (3, "weather_group", "Rain"), (3, "weather_group", "Rain"),
               (5, "quarter", "1"), (6, "year", "2019"), (7, "year", "1999"), (8, "year", "2019"), (8, "year", "2020"), (9, "year", "2020")]
    views = spark.createDataFrame([(i, "Overview") for i in range(1, 9)], "view_id bigint, page string")
    found = {r.view_id: (r.current_crashes, r.prior_crashes, r.crashes_yoy)
             for r in crashes_yoy_by_view(star, dates, views, spark.createDataFrame(filters, "view_id bigint, slicer string, value string")).collect()}
    assert found == {1: (3, 5, -0.4), 2: (2, 3, -1 / 3), 3: (1, 3, -2 / 3), 4: (10, 5, 1.0), 5: (5, 3, 2 / 3), 6: (6, 0, None), 7: (0, 0, None), 8: (9, 5, 0.8)}


def test_yoy_of_one_year_agrees_with_the_yearly_table(spark, data_dir):
    base = f"{data_dir}/odd"
    years = {str(r.year): (r.current_crashes, r.prior_crashes, r.crashes_yoy) for r in dashboard.crashes_yoy(spark, base).collect()}
    filters = {}
    for r in scan_table(spark, base, "view_filters").collect():
        filters.setdefault(r.view_id, set()).add((r.slicer, r.value))
    alone = {i: next(iter(f))[1] for i, f in filters.items() if len(f) == 1 and next(iter(f))[0] == "year"}
    found = {r.view_id: (r.current_crashes, r.prior_crashes, r.crashes_yoy) for r in dashboard.crashes_yoy_by_view(spark, base).collect()}
    totals = {r.view_id: r.total_crashes for r in dashboard.render_dashboard_views(spark, base).collect()}
    assert {i: current for i, (current, _, _) in found.items()} == totals
    checked = [i for i, year in alone.items() if i in found and year in years]
    assert checked and all(found[i] == years[alone[i]] for i in checked)


def test_a_selection_of_years_reads_only_their_folders(spark, small):
    star = apply_slicers(stored_star(spark, small), {"year": [2021]})
    plan = star.groupBy("weather_group").count()._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*year#\d+L? = 2021", plan), plan
    assert star.count() == common.star(spark, small).where("year = 2021").count() > 0
