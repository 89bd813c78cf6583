"""Split exactness, feature learning and the penalised fit against a Newton solve."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.operators import modeling as ML


def _frame(spark, n=400, seed=3):
    # Made-up model rows: random features with an outcome drawn from a known logistic score.
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        hour = str(int(rng.integers(0, 24)))
        month = str(int(rng.integers(1, 13)))
        road = "RARE LANE" if i == 7 else str(rng.choice(["NOT DIVIDED", "ONE-WAY", "FOUR WAY"], p=[0.5, 0.3, 0.2]))
        dev = str(rng.choice(["NO CONTROLS", "TRAFFIC SIGNAL", "STOP SIGN"]))
        speed = None if i % 37 == 0 else float(rng.choice([25, 30, 35, 45]))
        units = float(rng.integers(1, 4))
        flags = [int(rng.random() < 0.3) for _ in range(5)]
        z = -1.5 + 0.04 * (speed or 30) - 1.0 + 0.6 * flags[1] + (0.5 if road == "ONE-WAY" else 0.0)
        y = int(rng.random() < 1 / (1 + np.exp(-z)))
        rows.append((f"id{i}", speed, units, *flags, hour, month, road, dev, y, int(rng.random() < 0.1), y,
                     i))
    schema = ("crash_record_id string, posted_speed_limit double, unit_count double, is_weekend int, is_dark int, "
              "is_bad_weather int, is_intersection int, is_hit_and_run int, crash_hour string, crash_month string, "
              "trafficway_type string, traffic_control_device string, has_injury int, is_severe int, is_fatal int, "
              "row_id bigint")
    return spark.createDataFrame(rows, schema)


def test_split_sizes_are_exact_and_repeatable(spark):
    frame = _frame(spark)
    a = ML.stratified_test_flag(frame, "has_injury")
    b = ML.stratified_test_flag(frame.repartition(5), "has_injury")
    for cls in (0, 1):
        size = frame.where(F.col("has_injury") == cls).count()
        test = a.where((F.col("has_injury") == cls) & F.col("test_has_injury")).count()
        assert test == (2 * size + 5) // 10
    key = ["row_id", "test_has_injury"]
    assert sorted(a.select(*key).collect()) == sorted(b.select(*key).collect())


def test_one_pass_splits_all_outcomes_as_single_ones_do(spark):
    frame = _frame(spark, 3000)
    frame = frame.unionAll(frame.where("row_id < 900")).withColumn("is_fatal", F.when(F.col("row_id") != 5, F.col("is_fatal")))
    together = ML.stratified_test_flag(frame, ML.OUTCOMES)
    assert together.columns == [*frame.columns, *[f"test_{o}" for o in ML.OUTCOMES]]
    assert together.count() == frame.where("is_fatal IS NOT NULL").count()  # a row without a label has no class
    frame = frame.where("is_fatal IS NOT NULL")
    for o in ML.OUTCOMES:
        key = ["row_id", o, f"test_{o}"]
        assert sorted(together.select(*key).collect()) == sorted(ML.stratified_test_flag(frame, o).select(*key).collect())
        tests = {r[o]: (r["n"], r["t"]) for r in together.groupBy(o).agg(F.count("*").alias("n"), F.count_if(f"test_{o}").alias("t")).collect()}
        assert all(t == (2 * n + 5) // 10 for n, t in tests.values()) and len(tests) == 2
    assert ML.stratified_test_flag(frame.limit(0), ML.OUTCOMES).count() == 0


def test_counted_rows_give_the_model_of_single_rows(spark):
    frame = _frame(spark, 300)
    split = ML.stratified_test_flag(frame.unionAll(frame).unionAll(frame.where("row_id % 3 = 0")), ML.OUTCOMES)
    alike = ML.count_alike(split)
    assert alike.count() <= 300
    for o in ("has_injury", "is_severe"):
        found = []
        for train, times in ((split.where(~F.col(f"test_{o}")), None), (ML.counted_training_rows(alike, o), "times")):
            weights = ML.class_weights(train, o, times)
            spec = ML.learn_features(train, times=times)
            weighted = train.join(weights.select(F.col("class").alias(o), "weight"), o)
            coefs, intercept = ML.fit_penalised_logistic(weighted, spec, o, "weight", times=times)
            found.append((sorted(weights.collect()), spec, np.array([*coefs, intercept])))
        assert found[0][:2] == found[1][:2]
        assert np.allclose(found[0][2], found[1][2], atol=1e-10)


def test_features_merge_rare_levels_and_drop_first(spark):
    frame = _frame(spark)
    spec = ML.learn_features(frame, min_frequency=0.005)
    assert spec.levels["trafficway_type"] == ["NOT DIVIDED", "ONE-WAY", "infrequent"]
    assert "crash_hour=infrequent" not in spec.names()
    assert spec.frequent["crash_hour"] == sorted(spec.frequent["crash_hour"])  # text order: "10" before "2"


def _newton(X, y, w):
    beta = np.zeros(X.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(X @ beta)))
        g = X.T @ (w * (p - y)) + beta
        H = (X * (w * p * (1 - p))[:, None]).T @ X + np.eye(X.shape[1])
        step = np.linalg.solve(H, g)
        beta -= step
        if np.abs(step).max() < 1e-13:
            break
    return beta


def test_fit_matches_newton_solve_with_penalised_intercept(spark):
    frame = _frame(spark)
    spec = ML.learn_features(frame)
    weights = ML.class_weights(frame, "has_injury").select(F.col("class").alias("has_injury"), "weight")
    train = frame.join(weights, "has_injury")
    coefs, intercept = ML.fit_penalised_logistic(train, spec, "has_injury", "weight")
    pdf = train.select(*[c.alias(f"f{i}") for i, c in enumerate(spec.columns())], "has_injury", "weight").toPandas()
    X = np.hstack([pdf[[f"f{i}" for i in range(len(spec.names()))]].to_numpy(float), np.ones((len(pdf), 1))])
    beta = _newton(X, pdf["has_injury"].to_numpy(float), pdf["weight"].to_numpy(float))
    assert np.allclose(np.array(coefs + [intercept]), beta, atol=1e-8)


def test_class_weights_sum_to_n(spark):
    frame = _frame(spark)
    w = ML.class_weights(frame, "is_severe").collect()
    assert sum(r.weight * r.class_rows for r in w) == pytest.approx(frame.count())


def test_extreme_coefficients(spark):
    rows = [("o", f"f{i}", float(c)) for i, c in enumerate([3, -2, 1, 0.5, -0.1, 2, -3, 0.2, 0.0, -1])]
    coefs = ML.with_odds(spark.createDataFrame(rows, "outcome string, feature string, coefficient double"))
    out = ML.extreme_coefficients(coefs, 4).collect()
    assert [r.coefficient for r in out] == [3.0, 2.0, 1.0, 0.5, -0.1, -1.0, -2.0, -3.0]
    big = ML.with_odds(spark.createDataFrame([("o", "x", 50.0)], "outcome string, feature string, coefficient double"))
    assert big.first().odds_ratio == pytest.approx(np.exp(20))


def test_lbfgs_solver_reaches_the_same_minimiser(spark):
    frame = _frame(spark, n=300)
    spec = ML.learn_features(frame)
    weights = ML.class_weights(frame, "has_injury").select(F.col("class").alias("has_injury"), "weight")
    train = frame.join(weights, "has_injury")
    newton = ML.fit_penalised_logistic(train, spec, "has_injury", "weight")
    lbfgs = ML.fit_penalised_logistic(train, spec, "has_injury", "weight", solver="lbfgs")
    assert np.allclose(newton[0] + [newton[1]], lbfgs[0] + [lbfgs[1]], atol=1e-3)


def test_rows_alike_are_fitted_as_one(spark):
    row = (30.0, 2.0, *[0] * len(ML.BINARY), *["a"] * len(ML.CATEGORICAL))
    names = [*ML.NUMERIC, *ML.BINARY, *ML.CATEGORICAL, "label"]
    frame = spark.createDataFrame([(*row, i % 2) for i in range(100)], names)
    with ML.model_rows(frame, ML.learn_features(frame), F.col("label"), F.lit(0.5)) as rows:
        assert sorted((r.y, r.w) for r in rows.collect()) == [(0.0, 25.0), (1.0, 25.0)]
