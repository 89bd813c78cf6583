import pytest
from pyspark.sql import functions as F

from roadlens.operators import inference as I
from roadlens.operators import modeling as ML


def _counts(spark, a, b, c, d):
    return spark.createDataFrame([("f", "o", a, b, c, d)], "factor string, outcome string, a bigint, b bigint, c bigint, d bigint")


def test_risk_measures_example(spark):
    r = I.risk_measures(_counts(spark, 20, 80, 10, 190)).first()
    assert (r.risk_exposed, r.risk_unexposed) == pytest.approx((0.20, 0.05))
    assert r.risk_difference == pytest.approx(0.15)
    assert r.relative_risk == pytest.approx(4.0)
    assert r.odds_ratio == pytest.approx(4.75)


def test_risk_measures_zero_cells(spark):
    r = I.risk_measures(_counts(spark, 3, 0, 0, 5)).first()
    assert r.relative_risk is None and r.odds_ratio is None


def test_chi_square_example(spark):
    r = I.chi_square(_counts(spark, 20, 80, 10, 190)).first()
    assert r.chi2 == pytest.approx(15.041667, rel=1e-6)
    assert r.p_value == pytest.approx(1.051636e-4, rel=1e-5)
    assert r.cramers_v == pytest.approx(0.223917, rel=1e-5)
    assert r.significant and r.dof == 1 and r.n == 300


def test_chi_square_zero_margin_is_null(spark):
    r = I.chi_square(_counts(spark, 0, 0, 10, 190)).first()
    assert r.chi2 is None and r.p_value is None and r.significant is None


def test_wilson_examples(spark):
    rows = I.wilson_intervals(_counts(spark, 20, 80, 0, 10)).orderBy("factor_present").collect()
    absent, present = rows
    assert (present.lower, present.upper) == pytest.approx((0.133367, 0.288829), abs=1e-6)
    assert (absent.lower, absent.upper) == pytest.approx((0.0, 0.277533), abs=1e-6)
    empty = I.wilson_intervals(_counts(spark, 0, 0, 1, 1)).where("factor_present").first()
    assert empty.n == 0 and empty.proportion is None and empty.lower is None


def test_two_by_two_null_factor_is_absent(spark):
    df = spark.createDataFrame([(True, True), (None, True), (False, False), (True, None)], "f boolean, o boolean")
    r = I.two_by_two(df, [("f", "o")]).first()
    assert (r.a, r.b, r.c, r.d) == (1, 1, 1, 1)


def test_poisson_and_binomial_examples(spark):
    df = spark.createDataFrame([(0.0,), (0.4,)] * 5, "x double")
    pmf = [r.pmf for r in I.poisson_fit(df, "x", 9).orderBy("k").collect()]
    assert pmf[:3] == pytest.approx([0.818731, 0.163746, 0.016375], abs=1e-6)
    flags = spark.createDataFrame([(True,)] * 1441 + [(False,)] * 8559, "h boolean")
    b = [r.pmf for r in I.binomial_fit(flags, "h", 10).orderBy("k").collect()]
    assert b[:2] == pytest.approx([0.210975, 0.355199], abs=1e-6)
    assert sum(b) == pytest.approx(1.0)


def _scores(spark):
    return spark.createDataFrame(
        [("m", 0, 0.1), ("m", 0, 0.4), ("m", 1, 0.35), ("m", 1, 0.8)], "outcome string, label int, probability double"
    ).withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))


def test_auc_and_average_precision_examples(spark):
    s = _scores(spark)
    assert ML.roc_auc(s).first().roc_auc == pytest.approx(0.75)
    assert ML.average_precision(s).first().average_precision == pytest.approx(0.833333, abs=1e-6)


def test_roc_and_pr_points(spark):
    s = _scores(spark)
    roc = [(r.threshold, r.fpr, r.tpr) for r in ML.roc_curve(s).orderBy("point").collect()]
    assert roc == [(None, 0.0, 0.0), (0.8, 0.0, 0.5), (0.4, 0.5, 0.5), (0.35, 0.5, 1.0), (0.1, 1.0, 1.0)]
    pr = [(r.threshold, r.precision, r.recall) for r in ML.pr_curve(s).orderBy("point").collect()]
    assert pr[-1] == (None, 1.0, 0.0)
    assert pr[0] == (0.8, 1.0, 0.5)


def test_auc_ties_count_half(spark):
    s = spark.createDataFrame([("m", 0, 0.5), ("m", 1, 0.5)], "outcome string, label int, probability double")
    assert ML.roc_auc(s).first().roc_auc == pytest.approx(0.5)


def test_classification_metrics_zero_denominators(spark):
    s = spark.createDataFrame([("m", 0, 0.1), ("m", 0, 0.2)], "outcome string, label int, probability double")
    s = s.withColumn("prediction", F.lit(0))
    r = ML.classification_metrics(s).first()
    assert (r.precision, r.recall, r.f1, r.accuracy) == (0.0, 0.0, 0.0, 1.0)
    cells = {(c.actual, c.predicted): c.rows for c in ML.confusion(s).collect()}
    assert cells == {(0, 0): 2, (0, 1): 0, (1, 0): 0, (1, 1): 0}
