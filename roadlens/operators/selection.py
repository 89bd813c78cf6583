"""Exact quantiles of columns with any number of distinct values, per group.

Each wanted rank is found by distributed selection. Numbers become 64-bit keys of the same
order. A first pass counts the values by the top 16 bits of their key; the counts up to each
range show in which one a wanted rank lies. Only that range is counted again, by the next
16 bits, and after four passes the key is known. A task never holds more than 65,536
counters for a rank, however many values there are, and nothing is sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from ..sources import replace_table, work_dir

DIGIT_BITS = 16
_SIGN = np.uint64(1 << 63)


@F.arrow_udf(LongType())
def _sortable(value: pa.Array) -> pa.Array:
    """Keys whose order as unsigned integers is that of the numbers; NaN is the greatest, -0.0 equals 0.0."""
    numbers = value.to_numpy(zero_copy_only=False).astype(np.float64) + 0.0
    numbers[np.isnan(numbers)] = np.nan  # one bit pattern for all
    bits = numbers.view(np.uint64)
    return pa.array(np.where(bits & _SIGN, ~bits, bits | _SIGN).view(np.int64))


@F.arrow_udf(DoubleType())
def _number(key: pa.Array) -> pa.Array:
    """The number of a key."""
    keys = key.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return pa.array(np.where(keys & _SIGN, keys ^ _SIGN, ~keys).view(np.float64))


def _upto(bits: int) -> Column:
    """The leading ``bits`` bits of a key."""
    return F.shiftrightunsigned("key", 64 - bits)


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolated quantiles: rows (``by``, column_name, prob, value).

    The p-quantile of n values lies at the 0-based place (n - 1) * p among them. NULLs are
    ignored; a group without values has NULL quantiles. NULL is a group like any other.
    Without ``by`` an empty table gives NULLs too. The distinct values and how often each
    occurs are stored once, in the session's work folder, so frequent values cost no more
    than rare ones in the passes after that.
    """
    spark = df.sparkSession
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])
    long = df.select(F.struct(F.lit(0).alias("_"), *by).alias("g"), F.inline(pairs))
    counted = long.groupBy("g", "column_name", "v").agg(F.count("*").alias("n"))
    keyed = counted.select("g", "column_name", F.when(F.col("v").isNotNull(), _sortable(F.coalesce("v", F.lit(0.0)))).alias("key"), "n")
    values = spark.read.parquet(replace_table(keyed, f"{work_dir(spark)}/roadlens/distinct_values"))

    # Two wanted ranks per quantile: the values on either side of its place.
    place = [(F.col("total") - 1) * F.lit(float(p)) for p in probs]
    wanted = F.array(*[F.struct(F.lit(i).alias("q"), s.alias("upper"), r.cast("bigint").alias("rank")) for i, at in enumerate(place) for s, r in ((F.lit(False), F.floor(at)), (F.lit(True), F.ceil(at)))])
    group = ["g", "column_name"]
    before = lambda keys: F.coalesce(F.sum("n").over(Window.partitionBy(*keys).orderBy("digits").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = (F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("n"))

    present = values.where(F.col("key").isNotNull())
    ranges = present.groupBy(*group, _upto(DIGIT_BITS).alias("digits")).agg(F.sum("n").alias("n"))
    ranges = ranges.withColumns({"before": before(group), "total": F.sum("n").over(Window.partitionBy(*group))})
    found = ranges.select(*group, "digits", "before", "n", "total", F.inline(wanted)).where(inside)
    for bits in range(2 * DIGIT_BITS, 65, DIGIT_BITS):
        one = [*group, "total", "q", "upper", "rank"]
        narrowed = found.select(*group, "total", "q", "upper", (F.col("rank") - F.col("before")).alias("rank"), F.col("digits").alias("range"))
        within = present.withColumn("range", _upto(bits - DIGIT_BITS)).join(narrowed, [*group, "range"])
        counts = within.groupBy(*one, _upto(bits).alias("digits")).agg(F.sum("n").alias("n"))
        found = counts.withColumn("before", before(one)).where(inside)

    at = F.element_at(F.array(*place), F.col("q") + 1)
    sides = found.withColumn("value", _number("digits")).groupBy(*group, "q", "total").agg(
        F.max(F.when(~F.col("upper"), F.col("value"))).alias("low"), F.max(F.when(F.col("upper"), F.col("value"))).alias("high")
    )
    share = at - F.floor(at)
    solved = sides.select(*group, "q", F.when(share == 0, F.col("low")).otherwise(F.col("low") + (F.col("high") - F.col("low")) * share).alias("value"))

    every = values.select("g").distinct() if by else spark.range(1).select(F.struct(F.lit(0).alias("_")).alias("g"))
    asked = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("q"), F.lit(float(p)).alias("prob")) for c in cols for i, p in enumerate(probs)])
    rows = every.select("g", F.inline(asked)).join(solved, [*group, "q"], "left")
    return rows.select(*[F.col("g")[c].alias(c) for c in by], "column_name", "prob", "value")
