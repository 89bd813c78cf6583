"""Probabilities, risk comparisons and significance tests.

One distributed pass produces the 2 × 2 counts of every (factor, outcome)
pair (four conditional counts per pair in a single ``agg``, optionally per
``by`` group); the statistics are then closed-form column arithmetic on those
counts, evaluated on a handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import chi2_sf_1dof, count_true, log_factorial, safe_divide

# Two-sided 95% standard normal quantile, the inverse CDF at 0.975.
Z_95 = 1.959963984540054


def event_probabilities(df: DataFrame, events: dict[str, Column | tuple[Column, Column]], by: Sequence[str] = ()) -> DataFrame:
    """Share of rows where each predicate holds (NULL counts as false), in one scan.

    An event is a predicate, or (predicate, population) to count it among the
    rows where the population predicate holds only.
    Rows: (event, numerator, denominator, probability, percent).
    """
    aggs = []
    for i, (name, spec) in enumerate(events.items()):
        pred, pop = spec if isinstance(spec, tuple) else (spec, F.lit(True))
        pop = F.coalesce(pop, F.lit(False))
        aggs += [count_true(pop & F.coalesce(pred, F.lit(False))).alias(f"n{i}"), count_true(pop).alias(f"d{i}")]
    one = df.groupBy(*by).agg(*aggs)
    structs = [
        F.struct(
            F.lit(name).alias("event"),
            F.col(f"n{i}").alias("numerator"),
            F.col(f"d{i}").alias("denominator"),
            safe_divide(F.col(f"n{i}"), F.col(f"d{i}")).alias("probability"),
            (safe_divide(F.col(f"n{i}"), F.col(f"d{i}")) * 100.0).alias("percent"),
        )
        for i, name in enumerate(events)
    ]
    return one.select(*by, F.inline(F.array(*structs)))


def two_by_two(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = (), population: Column | None = None
) -> DataFrame:
    """a, b, c, d counts per (factor, outcome) pair, optionally per ``by`` group.

    a, b: factor true with / without the outcome; c, d: factor false or NULL.
    ``population`` restricts the counts to the rows where it holds; a group without any has zeros.
    """
    counted = F.lit(True) if population is None else F.coalesce(population, F.lit(False))
    aggs = []
    for i, (f, o) in enumerate(pairs):
        fac = F.coalesce(F.col(f), F.lit(False))
        out = F.coalesce(F.col(o), F.lit(False))
        aggs += [
            count_true(counted & fac & out).alias(f"a{i}"),
            count_true(counted & fac & ~out).alias(f"b{i}"),
            count_true(counted & ~fac & out).alias(f"c{i}"),
            count_true(counted & ~fac & ~out).alias(f"d{i}"),
        ]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(f).alias("factor"),
            F.lit(o).alias("outcome"),
            F.col(f"a{i}").alias("a"),
            F.col(f"b{i}").alias("b"),
            F.col(f"c{i}").alias("c"),
            F.col(f"d{i}").alias("d"),
        )
        for i, (f, o) in enumerate(pairs)
    ]
    return grouped.select(*by, F.inline(F.array(*structs)))


def _group_columns(counts: DataFrame) -> list[str]:
    """The columns by which :func:`two_by_two` grouped."""
    return [c for c in counts.columns if c not in ("factor", "outcome", "a", "b", "c", "d")]


def risk_measures(counts: DataFrame) -> DataFrame:
    """Risks, risk difference, relative risk and odds ratio from a, b, c, d."""
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    exposed = safe_divide(a, a + b)
    unexposed = safe_divide(c, c + d)
    return counts.withColumns(
        {
            "risk_exposed": exposed,
            "risk_unexposed": unexposed,
            "risk_difference": exposed - unexposed,
            "relative_risk": safe_divide(exposed, unexposed),
            "odds_ratio": safe_divide(a * d, b * c),
        }
    )


def chi_square(counts: DataFrame, alpha: float = 0.05) -> DataFrame:
    """2 × 2 independence test with Yates' continuity correction and Cramér's V.

    NULL statistic when any margin is 0. Products are taken in doubles, since
    they overflow a long at a few million rows.
    """
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    n = a + b + c + d
    margins = (a + b) * (c + d) * (a + c) * (b + d)
    corrected = F.greatest(F.abs(a * d - b * c) - n / 2.0, F.lit(0.0))
    chi2 = F.when(margins > 0, n * corrected * corrected / margins)
    p = chi2_sf_1dof(chi2)
    return counts.select(
        *_group_columns(counts),
        "factor",
        "outcome",
        n.cast("bigint").alias("n"),
        chi2.alias("chi2"),
        p.alias("p_value"),
        F.lit(1).cast("bigint").alias("dof"),
        F.sqrt(chi2 / n).alias("cramers_v"),
        (p < alpha).alias("significant"),
    )


def wilson_bounds(n: Column, cases: Column, z: float = Z_95) -> tuple[Column, Column, Column]:
    """Proportion and Wilson score bounds; NULL for an empty group."""
    n = n.cast("double")
    p = safe_divide(cases, n)
    z2 = z * z
    centre = p + safe_divide(F.lit(z2), 2.0 * n)
    half = z * F.sqrt(safe_divide(p * (1.0 - p), n) + safe_divide(F.lit(z2), 4.0 * n * n))
    denom = 1.0 + safe_divide(F.lit(z2), n)
    return p, safe_divide(centre - half, denom), safe_divide(centre + half, denom)


def wilson_intervals(counts: DataFrame, z: float = Z_95) -> DataFrame:
    """Two rows per pair (factor absent, present) with n, cases and bounds."""
    groups = F.array(
        F.struct(F.lit(False).alias("factor_present"), (F.col("c") + F.col("d")).alias("n"), F.col("c").alias("cases")),
        F.struct(F.lit(True).alias("factor_present"), (F.col("a") + F.col("b")).alias("n"), F.col("a").alias("cases")),
    )
    by = _group_columns(counts)
    long = counts.select(*by, "factor", "outcome", F.inline(groups))
    p, lo, hi = wilson_bounds(F.col("n"), F.col("cases"), z)
    return long.select(
        *by, "factor", "outcome", "factor_present", F.col("n").cast("bigint").alias("n"),
        F.col("cases").cast("bigint").alias("cases"), p.alias("proportion"), lo.alias("lower"), hi.alias("upper"),
    )


def conditional_rows(
    df: DataFrame, specs: Sequence[tuple[str, str, Column, Column, Sequence[bool], Column]], by: Sequence[str] = ()
) -> DataFrame:
    """P(event | condition = holds) rows from one aggregate.

    ``specs``: (event name, condition name, event predicate, condition
    predicate, which condition values to report, population predicate).
    NULL predicates count false.
    """
    aggs, structs = [], []
    for i, (en, cn, ev, cond, holds, pop) in enumerate(specs):
        e = F.coalesce(ev, F.lit(False))
        c = F.coalesce(cond, F.lit(False))
        pop = F.coalesce(pop, F.lit(False))
        for h in holds:
            g = pop & (c if h else ~c)
            aggs += [count_true(g).alias(f"g{i}{int(h)}"), count_true(g & e).alias(f"e{i}{int(h)}")]
            structs.append(
                F.struct(
                    F.lit(en).alias("event"),
                    F.lit(cn).alias("condition"),
                    F.lit(h).alias("condition_holds"),
                    F.col(f"g{i}{int(h)}").alias("group_rows"),
                    F.col(f"e{i}{int(h)}").alias("event_rows"),
                    safe_divide(F.col(f"e{i}{int(h)}"), F.col(f"g{i}{int(h)}")).alias("probability"),
                )
            )
    return df.groupBy(*by).agg(*aggs).select(*by, F.inline(F.array(*structs)))


def poisson_fit(df: DataFrame, col: str, k_max: int = 9, by: Sequence[str] = ()) -> DataFrame:
    """λ = mean of ``col``; mass e^-λ λ^k / k! for k = 0..k_max (log-space for large k)."""
    lam = df.groupBy(*by).agg(F.avg(F.col(col).cast("double")).alias("lam"))
    k = F.col("k")
    pmf = F.exp(-F.col("lam") + k * F.log(F.col("lam")) - log_factorial(k))
    pmf = F.when(F.col("lam") == 0, F.when(k == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(pmf)
    ks = lam.select(*by, F.explode(F.sequence(F.lit(0), F.lit(k_max))).alias("k"), "lam")
    return ks.select(*by, k.cast("bigint").alias("k"), F.col("lam").alias("lambda"), pmf.alias("pmf"))


def binomial_fit(df: DataFrame, flag: str, trials: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """p = share of rows where ``flag`` is true; mass C(n,k) p^k (1-p)^(n-k), k = 0..n."""
    share = df.groupBy(*by).agg(
        safe_divide(count_true(F.coalesce(F.col(flag), F.lit(False))), F.count(F.lit(1))).alias("p")
    )
    k = F.col("k")
    choose = F.exp(log_factorial(F.lit(trials)) - log_factorial(k) - log_factorial(F.lit(trials) - k))
    p = F.col("p")
    pmf = choose * F.pow(p, k) * F.pow(1.0 - p, F.lit(trials) - k)
    ks = share.select(*by, F.explode(F.sequence(F.lit(0), F.lit(trials))).alias("k"), "p")
    return ks.select(*by, k.cast("bigint").alias("k"), "p", pmf.alias("pmf"))
