"""Regressions of a count: Poisson, negative binomial and zero-inflated Poisson.

All three have the mean e^(linear score). Each is fitted by distributed Newton passes, its
extra parameter together with the coefficients.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .modeling import newton_minimise

#: Highest share of extra zeros, and highest dispersion, that a fit may reach.
MOST_INFLATED, MOST_DISPERSED = 1 - 1e-9, 1e6
_SMALL = 1e-5  # below this dispersion, series replace differences of nearly equal numbers


def _by_count(y, value):
    """``value`` of each count, worked out once for every distinct one."""
    counts, place = np.unique(y, return_inverse=True)
    return np.array([value(int(c)) for c in counts])[place]


def _sums(x, w, loss, score, curve):
    """Loss, gradient and Hessian from each row's loss and its derivatives by the linear score."""
    return float(w @ loss), x.T @ (w * score), (x * (w * curve)[:, None]).T @ x


def _with_extra(sums, by_extra, cross, second):
    """Add the extra parameter's derivatives as the last row and column."""
    loss, gradient, hessian = sums
    return loss, np.append(gradient, by_extra), np.block([[hessian, cross[:, None]], [cross[None, :], np.array([[second]])]])


def poisson_terms(x, y, w, theta):
    eta = x @ theta
    mean = np.exp(np.minimum(eta, 50.0))
    loss = mean - y * eta + _by_count(y, lambda c: math.lgamma(c + 1))
    return _sums(x, w, loss, mean - y, mean)


def negative_binomial_terms(x, y, w, theta):
    """Variance: mean + dispersion * mean²."""
    beta, a = theta[:-1], theta[-1]
    eta = x @ beta
    mean = np.exp(np.minimum(eta, 50.0))
    grown = 1 + a * mean
    log_grown = np.log1p(a * mean)
    if a > _SMALL:
        tail, tail_by_a = log_grown / a, mean / (a * grown) - log_grown / a**2
        tail_twice = 2 * log_grown / a**3 - 2 * mean / (a**2 * grown) - mean**2 / (a * grown**2)
    else:  # the first terms of the series in a
        tail, tail_by_a, tail_twice = mean - a * mean**2 / 2, -(mean**2) / 2 + 2 * a * mean**3 / 3, 2 * mean**3 / 3
    steps = lambda power: _by_count(y, lambda c: float(np.sum((np.arange(c) / (1 + a * np.arange(c))) ** power)))
    rising = _by_count(y, lambda c: float(np.sum(np.log1p(a * np.arange(c)))))
    loss = tail + y * log_grown - y * eta - rising + _by_count(y, lambda c: math.lgamma(c + 1))
    sums = _sums(x, w, loss, (mean - y) / grown, mean * (1 + a * y) / grown**2)
    by_a = tail_by_a + y * mean / grown - steps(1)
    twice = tail_twice - y * (mean / grown) ** 2 + steps(2)
    return _with_extra(sums, float(w @ by_a), x.T @ (w * (y - mean) * mean / grown**2), float(w @ twice))


def zero_inflated_terms(x, y, w, theta):
    """Zero with a constant probability, else Poisson."""
    beta, share = theta[:-1], theta[-1]
    eta = x @ beta
    mean = np.exp(np.minimum(eta, 50.0))
    none = np.exp(-mean)
    zero, is_zero = share + (1 - share) * none, y == 0
    own = (1 - share) * none / zero  # how likely a zero is one of the Poisson part
    loss = np.where(is_zero, -np.log(zero), mean - y * eta - np.log1p(-share) + _by_count(y, lambda c: math.lgamma(c + 1)))
    score = np.where(is_zero, mean * own, mean - y)
    curve = np.where(is_zero, mean * own - mean**2 * own * (1 - own), mean)
    by_share = np.where(is_zero, -(1 - none) / zero, 1 / (1 - share))
    cross = np.where(is_zero, -mean * none / zero**2, 0.0)
    return _with_extra(_sums(x, w, loss, score, curve), float(w @ by_share), x.T @ (w * cross), float(w @ by_share**2))


def compare_count_models(rows: DataFrame, n_features: int) -> list[tuple]:
    """Fit the three models to ``rows`` (``x``, whole ``y`` from 0 on, and how often they occur, ``w``).

    Each minimises half the squared length of its coefficients less the log-likelihood.
    Returns tuples of model, rows, dispersion, zero inflation, log-likelihood without the
    penalty, AIC, and the shares of zeros observed and expected. Without rows there are no
    models.
    """
    n, zeros, total = rows.agg(F.sum("w"), F.sum(F.when(F.col("y") == 0, F.col("w")).otherwise(0.0)), F.sum(F.col("w") * F.col("y"))).first()
    if not n:
        return []
    n, mean = round(n), total / n
    start = np.zeros(n_features)
    start[-1] = math.log(max(mean, 1e-3))  # the intercept
    poisson, *_ = newton_minimise(rows, poisson_terms, start)
    fits = {
        "poisson": (poisson_terms, poisson),
        "negative_binomial": (negative_binomial_terms, newton_minimise(rows, negative_binomial_terms, [*poisson, 0.1], (0.0, MOST_DISPERSED))[0]),
        "zero_inflated_poisson": (zero_inflated_terms, newton_minimise(rows, zero_inflated_terms, [*poisson, 0.1], (0.0, MOST_INFLATED))[0]),
    }
    found = []
    for name, (terms, theta) in fits.items():
        measures = rows.mapInPandas(_fit_measures(name, terms, theta.tolist(), n_features), "loss double, none double")
        loss, none = measures.agg(F.sum("loss"), F.sum("none")).first()
        extra = float(theta[-1]) if len(theta) > n_features else None
        dispersion, inflation = (extra, None) if name == "negative_binomial" else (None, extra)
        found.append((name, n, dispersion, inflation, -loss, 2.0 * len(theta) + 2.0 * loss, zeros / n, none / n))
    return found


def zero_probability(model: str, mean, extra: float):
    """The fitted probability of a count of 0."""
    if model == "negative_binomial" and extra > _SMALL:
        return np.exp(-np.log1p(extra * mean) / extra)
    none = np.exp(-mean)
    return extra + (1 - extra) * none if model == "zero_inflated_poisson" else none


def _fit_measures(model: str, terms, theta: list[float], n_features: int):
    """The loss and the expected number of zeros of some rows under a fitted model."""

    def run(batches):
        at = np.asarray(theta)
        for pdf in batches:
            if len(pdf):
                x, y, w = np.vstack(pdf["x"].to_numpy()), pdf["y"].to_numpy(dtype=float), pdf["w"].to_numpy(dtype=float)
                none = zero_probability(model, np.exp(np.minimum(x @ at[:n_features], 50.0)), at[-1])
                yield pd.DataFrame({"loss": [terms(x, y, w, at)[0]], "none": [float(w @ none)]})

    return run
