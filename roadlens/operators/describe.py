"""Descriptive statistics as single-pass aggregates.

Every operator computes all of its columns in one ``agg`` (one scan, partial
aggregation before the shuffle) and unpivots the one-row result into rows with
``inline``. ``by`` gives the same rows for every group. Exact quantiles use
``percentile``, whose buffer grows with the number of distinct values, which
suits the small code domains used here; for columns with many values there are
:func:`roadlens.operators.selection.exact_quantiles` and the approximate variant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import count_true, percent, safe_divide


def _inline(df: DataFrame, structs: list[Column], by: Sequence[str] = ()) -> DataFrame:
    return df.select(*by, F.inline(F.array(*structs)))


def describe_numeric(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per numeric column."""
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"),
            F.percentile(v, [0.25, 0.5, 0.75]).alias(f"{c}__q"),
            F.max(v).alias(f"{c}__max"),
        ]
    one = df.groupBy(*by).agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").cast("bigint").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__std")).alias("std"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__q")[0].alias("p25"),
            F.col(f"{c}__q")[1].alias("p50"),
            F.col(f"{c}__q")[2].alias("p75"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ]
    return _inline(one, structs, by)


def central_tendency(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Mean, exact median, mode (smallest on a tie) and sample std per column."""
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [
            F.avg(v).alias(f"{c}__mean"),
            F.median(v).alias(f"{c}__median"),
            F.mode(v, deterministic=True).alias(f"{c}__mode"),
            F.stddev_samp(v).alias(f"{c}__std"),
        ]
    one = df.groupBy(*by).agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__median").cast("double").alias("median"),
            F.col(f"{c}__mode").alias("mode"),
            F.col(f"{c}__std").alias("std"),
        )
        for c in cols
    ]
    return _inline(one, structs, by)


def quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact, linearly interpolated quantiles: rows (column_name, prob, value)."""
    one = df.groupBy(*by).agg(*[F.percentile(F.col(c).cast("double"), list(probs)).alias(c) for c in cols])
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("prob"), F.col(c)[i].alias("value"))
        for c in cols
        for i, p in enumerate(probs)
    ]
    return _inline(one, structs, by)


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Greenwald-Khanna quantiles with rank error at most n / accuracy; constant memory."""
    one = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(c) for c in cols]
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"), F.lit(float(p)).alias("prob"), F.col(c)[i].alias("approx_value")
        )
        for c in cols
        for i, p in enumerate(probs)
    ]
    return _inline(one, structs)


def box_summary(df: DataFrame, col: str, by: Sequence[str] = (), scope: Column | None = None) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count of one column (NULLs ignored).

    ``scope`` restricts it to the rows where a predicate holds. The table is read once:
    everything follows from how often each value occurs.
    """
    v = F.col(col).cast("double")
    v = v if scope is None else F.when(scope, v)
    counted = df.groupBy(*by, v.alias("__v")).agg(F.count("*").alias("__n"))
    present = F.when(F.col("__v").isNotNull(), F.struct(F.col("__v").alias("v"), F.col("__n").alias("n")))
    one = counted.groupBy(*by).agg(
        F.sum(F.when(F.col("__v").isNotNull(), F.col("__n"))).alias("n"),
        F.percentile("__v", [0.25, 0.5, 0.75], F.col("__n")).alias("__q"),
        F.collect_list(present).alias("__values"),
    )
    q1, median, q3 = (F.col("__q")[i] for i in range(3))
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    values = F.transform("__values", lambda x: x["v"])
    # Values outside [lo, hi] are exactly those outside the whiskers.
    outliers = F.aggregate("__values", F.lit(0).cast("bigint"), lambda s, x: s + F.when((x["v"] < lo) | (x["v"] > hi), x["n"]).otherwise(0))
    return one.select(
        *by, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), q1.alias("q1"), median.alias("median"), q3.alias("q3"), (q3 - q1).alias("iqr"),
        F.array_min(F.filter(values, lambda x: x >= lo)).alias("lower_whisker"),
        F.array_max(F.filter(values, lambda x: x <= hi)).alias("upper_whisker"),
        outliers.alias("outlier_count"),
    )


def _as_text(c: Column, integral_double: bool = False) -> Column:
    if integral_double:
        return F.when(c == F.floor(c), c.cast("bigint").cast("string")).otherwise(c.cast("string"))
    return c.cast("string")


def value_counts(df: DataFrame, cols: Sequence[str], scopes: dict[str, Column] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Count per non-NULL value of each column: (column_name, value, crash_count).

    All columns are unpivoted first, so a single shuffle counts them all.
    ``scopes`` optionally restricts a column to the rows where a predicate holds.
    """
    scopes = scopes or {}

    def member(c: str) -> Column:
        v = F.col(c).cast("string")
        return F.when(scopes[c], v) if c in scopes else v

    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), member(c).alias("value")) for c in cols])
    long = df.select(*by, F.inline(pairs)).where(F.col("value").isNotNull())
    return long.groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("crash_count"))


def frequency_table(
    df: DataFrame,
    cols: Sequence[str],
    keep_null: bool = True,
    integral_double: bool = False,
) -> DataFrame:
    """Absolute, relative and percent frequency per value of each column."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), _as_text(F.col(c), integral_double).alias("value"))
            for c in cols
        ]
    )
    long = df.select(F.inline(pairs))
    if not keep_null:
        long = long.where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("frequency"))
    # The window runs over the per-value aggregate, partitioned by column.
    total = F.sum("frequency").over(Window.partitionBy("column_name"))
    rel = safe_divide(F.col("frequency"), total)
    return counts.select("column_name", "value", "frequency", rel.alias("relative_frequency"),
                         (rel * 100.0).alias("percent"))


def top_categories(df: DataFrame, specs: Sequence[tuple[str, int, bool]]) -> DataFrame:
    """The k most frequent non-NULL values of each column, with their share of ALL rows.

    ``specs``: (column, k, numeric). Ties break by value: numeric order for
    numeric columns, text order otherwise. One scan unpivots every column and
    one partially aggregated shuffle counts the values; ranking then runs on
    the per-value counts only (one small window partition per column).
    """
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("value"),
                (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("num"),
            )
            for c, _, numeric in specs
        ]
    )
    counts = df.select(F.inline(pairs)).groupBy("column_name", "value", "num").agg(
        F.count(F.lit(1)).cast("bigint").alias("frequency")
    )
    by_col = Window.partitionBy("column_name")
    order = by_col.orderBy(F.desc("frequency"), F.asc("num"), F.asc("value"))
    ranked = counts.withColumn("share", safe_divide(F.col("frequency"), F.sum("frequency").over(by_col)))
    ranked = ranked.where(F.col("value").isNotNull()).withColumn("rank", F.row_number().over(order).cast("bigint"))
    limit = F.lit(0)
    for c, k, _ in specs:
        limit = F.when(F.col("column_name") == c, F.lit(k)).otherwise(limit)
    return ranked.where(F.col("rank") <= limit).select("column_name", "rank", "value", "frequency", "share")


def flag_counts(df: DataFrame, flags: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Number of rows where each boolean flag is true: (flag, true_count)."""
    one = df.groupBy(*by).agg(*[count_true(F.col(f)).alias(f) for f in flags])
    return _inline(one, [F.struct(F.lit(f).alias("flag"), F.col(f).alias("true_count")) for f in flags], by)


def missing_profile(df: DataFrame, cols: Sequence[str], digits: int = 2) -> DataFrame:
    """NULL count and rounded percentage per column (blank text is not missing)."""
    one = df.agg(F.count(F.lit(1)).alias("__rows"), *[count_true(F.col(c).isNull()).alias(c) for c in cols])
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).alias("missing_count"),
            percent(F.col(c), F.col("__rows"), digits).alias("missing_pct"),
        )
        for c in cols
    ]
    return _inline(one, structs)


def metric_rows(one_row: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot a one-row table of bigint metrics into (metric, value) rows."""
    return _inline(
        one_row,
        [F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value")) for m in metrics],
    )


def with_total_count(df: DataFrame, name: str = "total_rows") -> DataFrame:
    """Every row with the table's row count, read from a one-row scalar subquery."""
    return df.withColumn(name, df.agg(F.count(F.lit(1))).scalar())


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The k first rows of each group under ``order`` (which should end in a unique tie-break).

    Spark plans the rank filter as a window group limit, so each task keeps at
    most k rows per group before the window runs.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("__rank", rank).where(F.col("__rank") <= k).drop("__rank")


def sort_by_ordinal(df: DataFrame, ordinal: str | Column, limit: int | None = None) -> DataFrame:
    """Order labels by a companion ordinal (month number, weekday, severity rank)."""
    out = df.orderBy(ordinal)
    return out.limit(limit) if limit is not None else out


def stack_results(*frames: DataFrame) -> DataFrame:
    """Union-all of result frames with the same columns, matched by name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def unnest_fields(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), as_text: bool = True) -> DataFrame:
    """One (field_name, field_value) row per listed column of each row, plus ``keep`` columns."""
    def value(c: str) -> Column:
        return F.col(c).cast("string") if as_text else F.col(c)

    pairs = F.array(*[F.struct(F.lit(c).alias("field_name"), value(c).alias("field_value")) for c in cols])
    return df.select(*keep, F.inline(pairs))
