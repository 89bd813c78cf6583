"""Count regressions against their formulas, on counts drawn for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.operators import count_models as C
from roadlens.operators import modeling as ML


def _draw(n=4000, seed=2):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(size=n), rng.integers(0, 2, n), np.ones(n)])
    mean = np.exp(x @ [0.4, -0.5, 0.2])
    return rng, x, mean


def _rows(spark, x, y, parts=3):
    return spark.createDataFrame([(a.tolist(), float(b), 1.0) for a, b in zip(x, y)], "x array<double>, y double, w double").repartition(parts)


def _log_probability(model, y, mean, extra):
    """Written out from the definition of each distribution."""
    if model == "negative_binomial":
        r = 1 / extra
        return math.lgamma(y + r) - math.lgamma(r) - math.lgamma(y + 1) + r * math.log(r / (r + mean)) + y * math.log(mean / (r + mean))
    poisson = y * math.log(mean) - mean - math.lgamma(y + 1)
    if model == "poisson":
        return poisson
    return math.log(extra + (1 - extra) * math.exp(-mean)) if y == 0 else math.log(1 - extra) + poisson


@pytest.mark.parametrize("name, terms", [("poisson", C.poisson_terms), ("negative_binomial", C.negative_binomial_terms), ("zero_inflated_poisson", C.zero_inflated_terms)])
def test_terms_are_the_negative_log_likelihood_and_its_derivatives(name, terms):
    _, x, _ = _draw(40)
    y, w = np.arange(40.0) % 7, np.ones(40)
    theta = np.array([0.3, -0.2, 0.1] + [0.35] * (name != "poisson"))
    loss, gradient, hessian = terms(x, y, w, theta)
    means = np.exp(x @ theta[:3])
    assert loss == pytest.approx(-sum(_log_probability(name, b, m, theta[-1]) for b, m in zip(y, means)))
    for i in range(len(theta)):
        step = np.eye(len(theta))[i] * 1e-5
        up, down = terms(x, y, w, theta + step), terms(x, y, w, theta - step)
        assert gradient[i] == pytest.approx((up[0] - down[0]) / 2e-5, rel=1e-5, abs=1e-5)
        assert hessian[i] == pytest.approx((up[1] - down[1]) / 2e-5, rel=1e-4, abs=1e-4)


def test_the_model_that_made_the_counts_wins(spark):
    rng, x, mean = _draw()
    made = {
        "negative_binomial": rng.poisson(mean * rng.gamma(1 / 0.8, 0.8, len(mean))),
        "zero_inflated_poisson": np.where(rng.random(len(mean)) < 0.4, 0, rng.poisson(mean)),
    }
    for name, y in made.items():
        found = {r[0]: r for r in C.compare_count_models(_rows(spark, x, y), 3)}
        assert min(found, key=lambda m: found[m][5]) == name
        assert (found[name][2] or found[name][3]) == pytest.approx(0.8 if name == "negative_binomial" else 0.4, abs=0.1)
        assert found[name][7] == pytest.approx(found[name][6], abs=0.01)
        assert found["poisson"][7] < found["poisson"][6] - 0.05
    assert C.compare_count_models(_rows(spark, x, made["negative_binomial"]).limit(0), 3) == []


def test_even_counts_need_no_extra_parameter(spark):
    _, x, mean = _draw(1000)
    found = {r[0]: r for r in C.compare_count_models(_rows(spark, x, np.round(mean)), 3)}
    assert found["negative_binomial"][2] == 0 and found["zero_inflated_poisson"][3] == 0
    assert found["negative_binomial"][4] == pytest.approx(found["poisson"][4])


def test_fit_does_not_depend_on_partitions(spark):
    rng, x, mean = _draw(3000)
    y = rng.random(len(mean)) < mean / (1 + mean)
    (one, hessian), (many, _) = (ML.newton_logistic(_rows(spark, x, y, parts), 3) for parts in (1, 60))
    assert one == pytest.approx(many, rel=1e-9)
    p = 1 / (1 + np.exp(-x @ one))
    assert x.T @ (p - y) + one == pytest.approx(0, abs=1e-7)
    assert hessian == pytest.approx((x * (p * (1 - p))[:, None]).T @ x + np.eye(3))
