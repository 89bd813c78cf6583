"""Results must follow the rows, not how or when they were stored."""

import pytest
from pyspark.sql import functions as F

from roadlens.functions import parse_local_datetime
from roadlens.operators import geo as G
from roadlens.operators import measures as M
from roadlens.operators import modeling as ML
from roadlens.plans import analysis, common, curated, models


@pytest.fixture(scope="module")
def restored(spark, small, tmp_path_factory):
    """The crash table once as it is and once dealt over five files."""
    base = str(tmp_path_factory.mktemp("restored"))
    spark.read.parquet(f"{small}/crash_reports.parquet").repartition(5).write.parquet(f"{base}/crash_reports.parquet")
    return base


def test_split_and_sample_follow_the_rows(spark, small, restored):
    def split(base):
        frame = ML.stratified_test_flag(ML.model_frame(common.features(spark, base, with_row_id=True)), "has_injury")
        return sorted(tuple(r) for r in frame.select("row_id", "test_has_injury").collect())

    def sample(base):
        return sorted(map(str, analysis.density_sample(spark, base, n=200).collect()))

    assert split(small) == split(restored)
    assert sample(small) == sample(restored)
    assert len(sample(small)) == 200


def test_sample_has_no_single_task_top_n(spark):
    drawn = G.sample_rows(spark.range(5000).toDF("v"), 300, 1, ["v"])
    assert drawn.count() == 300
    assert "TakeOrdered" not in drawn._jdf.queryExecution().executedPlan().toString()


def test_models_see_a_replaced_table(spark, small, tmp_path):
    table = f"{tmp_path}/crash_reports.parquet"
    rows = spark.read.parquet(f"{small}/crash_reports.parquet")
    rows.write.parquet(table)

    def size():
        row = models.train_outcome_models(spark, str(tmp_path)).where("outcome = 'has_injury'").first()
        return row.train_rows + row.test_rows

    assert size() == rows.count()
    rows.limit(600).write.mode("overwrite").parquet(table)
    assert size() == 600


def test_unfinished_fit_is_an_error(spark):
    rows = spark.createDataFrame([([1.0, float(i)], float(i % 3 == 0), 1.0) for i in range(20)], "x array<double>, y double, w double")
    with pytest.raises(RuntimeError, match="converge"):
        ML.newton_logistic(rows, 2, max_iter=1)


def test_schema_report_shows_the_stored_table(spark, tmp_path):
    spark.createDataFrame([("a", "two")], "crash_record_id string, num_units string").write.parquet(f"{tmp_path}/crash_reports.parquet")
    rows = curated.raw_schema_report(spark, str(tmp_path)).collect()
    assert [(r.ordinal_position, r.column_name, r.data_type, r.loaded_column_count) for r in rows] == [(1, "crash_record_id", "STRING", 2), (2, "num_units", "STRING", 2)]


def test_ingestion_summary_without_an_expected_count(spark, small):
    row = curated.raw_ingestion_summary(spark, small).first()
    assert row.loaded_row_count > 0
    assert row.expected_row_count is None and row.row_count_difference is None and row.row_count_matches_expected is None
    assert curated.raw_ingestion_summary(spark, small, row.loaded_row_count).first().row_count_matches_expected


def test_an_asterisk_is_a_value_like_others(spark, small):
    views = spark.createDataFrame([(1, "Overview"), (2, "Overview")], "view_id long, page string")
    filters = spark.createDataFrame([(1, "weather_group", "*")], "view_id long, slicer string, value string")
    shown = {r.view_id: r.total_crashes for r in M.render_views(common.star(spark, small), views, filters).collect()}
    assert shown[1] == 0 and shown[2] > 0


def test_unpadded_times(spark):
    row = spark.range(1).select(parse_local_datetime(F.lit("3/5/2021 1:5:07 PM")).cast("string").alias("t")).first()
    assert row.t == "2021-03-05 13:05:07"
