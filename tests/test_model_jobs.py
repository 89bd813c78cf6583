"""Model jobs over whole tables, measured again with NumPy."""

import numpy as np
import pytest

from roadlens.plans import common, models


def test_quality_by_year(spark, small):
    rows = models.model_quality_by_year(spark, small, last_training_year=2020).collect()
    crashes = common.features(spark, small).where("year IS NOT NULL").select("year", "has_injury", "is_severe", "is_fatal").toPandas()
    later = crashes[crashes.year > 2020]
    assert {(r.outcome, r.test_year) for r in rows} >= {("has_injury", y) for y in later.year}
    stored = spark.read.parquet(_newest(spark, "scores_by_year")).toPandas()
    for r in rows:
        labels = later[later.year == r.test_year][r.outcome]
        assert (r.training_rows, r.test_rows, r.positives) == (len(crashes) - len(later), len(labels), labels.sum())
        own = stored[(stored.outcome == r.outcome) & (stored.test_year == r.test_year)]
        p, y = own.probability.to_numpy(), own.label.to_numpy()
        assert r.observed_rate == pytest.approx(y.mean()) and r.mean_probability == pytest.approx(p.mean())
        assert r.brier_score == pytest.approx(((p - y) ** 2).mean())
        if 0 < y.sum() < len(y):
            above = p[y == 1][:, None] - p[y == 0]
            assert r.roc_auc == pytest.approx(((above > 0) + (above == 0) / 2).mean())
        else:
            assert r.roc_auc is None
    # Calibrated: the predicted share of injury crashes is near the observed one, not near one half.
    injury = [r for r in rows if r.outcome == "has_injury"]
    assert np.mean([abs(r.mean_probability - r.observed_rate) for r in injury]) < 0.1


def test_an_outcome_needs_both_classes(spark, small):
    assert models.model_quality_by_year(spark, small, last_training_year=1900).count() == 0


def test_training_report_agrees_with_its_scores(spark, small):
    report = {r.outcome: r for r in models.train_outcome_models(spark, small).collect()}
    scores = models.model_test_scores(spark, small).toPandas()
    total = common.raw(spark, small).count()
    for outcome, r in report.items():
        own = scores[scores.outcome == outcome]
        assert r.test_rows == len(own) and r.train_rows + r.test_rows == total
        assert r.accuracy == pytest.approx((own.label == own.prediction).mean())
        assert ((own.probability >= 0.5) == (own.prediction == 1)).all()


def _newest(spark, name):
    from roadlens.sources import work_dir
    from roadlens.sources.sinks import committed_versions

    return committed_versions(spark, f"{work_dir(spark)}/roadlens/models/{name}")[-1]
