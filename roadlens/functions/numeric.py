"""Arithmetic expressions with NULL-safe semantics."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col


def safe_number(c: Column | str, dtype: str = "bigint") -> Column:
    """Cast to ``dtype``; NULL when the value does not convert."""
    return _col(c).try_cast(dtype)


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """a / b as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def percent(part: Column | str, whole: Column | str, digits: int | None = None) -> Column:
    """100 × part / whole, optionally rounded half-to-even; NULL on a zero whole."""
    p = safe_divide(part, whole) * 100.0
    return p if digits is None else F.bround(p, digits)


def clipped_exp(c: Column | str, bound: float = 20.0) -> Column:
    """exp of a value clamped to ±bound (NULL stays NULL)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.exp(F.least(F.greatest(c, F.lit(-bound)), F.lit(bound))))


def count_true(cond: Column) -> Column:
    """Rows where the condition is true, as a bigint (0 for no rows)."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def erfc(x: Column | str, terms: int = 60) -> Column:
    """Complementary error function for x ≥ 0, evaluated in the JVM.

    Below 2 it uses the power series of erf in nested (Horner) form; above, the
    continued fraction of erfc. Both are folded over a fixed number of terms
    with ``aggregate``, which keeps the relative error far below 1e-12.
    """
    x = _col(x).cast("double")
    ks = F.sequence(F.lit(terms), F.lit(1), F.lit(-1))
    series = F.aggregate(ks, F.lit(1.0), lambda s, k: 1.0 + 2.0 * x * x * s / (2 * k + 1))
    small = 1.0 - 2.0 * x * F.exp(-x * x) * series / math.sqrt(math.pi)
    fraction = F.aggregate(ks, x, lambda s, k: x + k / (2.0 * s))
    large = F.exp(-x * x) / (fraction * math.sqrt(math.pi))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x < 2.0, small).otherwise(large)


def chi2_sf_1dof(chi2: Column | str) -> Column:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return erfc(F.sqrt(_col(chi2) / 2.0))


def log_factorial(k: Column | str) -> Column:
    """ln(k!) for integer k ≥ 0, exact summation of logs (no overflow past 20!)."""
    k = _col(k)
    return F.when(k <= 1, F.lit(0.0)).otherwise(
        F.aggregate(F.sequence(F.lit(2), k.cast("int")), F.lit(0.0), lambda s, i: s + F.log(i))
    )
