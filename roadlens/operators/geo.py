"""Spatial summaries: street tables, hexagonal density and a repeatable sample."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import domain as D
from ..functions import count_true, safe_divide


def clean_street_names(df: DataFrame, col: str = "street_name") -> DataFrame:
    """Trim + upper-case street names and drop those that name no street."""
    from ..functions import unicode_trim

    cleaned = F.upper(unicode_trim(F.col(col)))
    out = df.withColumn(col, cleaned)
    keep = out[col].isNotNull() & (out[col] != "") & ~out[col].isin(D.NON_STREETS)
    return out.filter(keep)


def _pct_true(c: str) -> Column:
    return F.avg(F.coalesce(F.col(c), F.lit(False)).cast("double")) * 100.0


def street_summary(geo: DataFrame) -> DataFrame:
    """Per cleaned street: crashes (non-NULL ids) and injury/severe/fatal percentages."""
    streets = clean_street_names(geo)
    return streets.groupBy("street_name").agg(
        F.count("crash_record_id").cast("bigint").alias("crashes"),
        _pct_true("has_injury").alias("injury_pct"),
        _pct_true("is_severe").alias("severe_pct"),
        _pct_true("is_fatal").alias("fatal_pct"),
    )


def top_streets(summary: DataFrame, min_count: int = 500, k: int = 15) -> DataFrame:
    """The k streets with most crashes among those with at least ``min_count``."""
    top = summary.where(F.col("crashes") >= min_count).orderBy(F.desc("crashes"), F.asc("street_name")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("crashes"), F.asc("street_name")))
    return top.select(rank.cast("bigint").alias("rank"), *summary.columns)


def geo_coverage(features: DataFrame) -> DataFrame:
    """Rows, rows in the wide box, their share, and those with a street or beat."""
    inside = F.coalesce(
        F.col("latitude").between(*D.WIDE_LAT) & F.col("longitude").between(*D.WIDE_LON), F.lit(False)
    )
    one = features.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        count_true(inside).alias("geo_rows"),
        count_true(inside & F.col("street_name").isNotNull()).alias("geo_rows_with_street"),
        count_true(inside & F.col("beat_of_occurrence").isNotNull()).alias("geo_rows_with_beat"),
    )
    return one.select(
        "total_rows", "geo_rows",
        (safe_divide("geo_rows", "total_rows") * 100.0).alias("coverage_pct"),
        "geo_rows_with_street", "geo_rows_with_beat",
    )


def hexbin_density(
    points: DataFrame, x: str = "longitude", y: str = "latitude", gridsize: int = 70
) -> DataFrame:
    """Counts per hexagonal cell over the points' extent.

    x is scaled to 0..gridsize and y to 0..⌊gridsize/√3⌋. A point belongs to
    its nearest lattice-A centre (integers) when (dx² + 3dy²) is strictly
    smaller there than at its nearest lattice-B centre (half-integers). The
    extent is a one-row aggregate read as scalar subqueries, so binning is a
    projection followed by one partially aggregated shuffle on the cell.
    """
    ny = math.floor(gridsize / math.sqrt(3))
    ext = points.agg(F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"), F.max(y).alias("y1"))
    x0, x1 = ext.select("x0").scalar(), ext.select("x1").scalar()
    y0, y1 = ext.select("y0").scalar(), ext.select("y1").scalar()
    # A zero extent puts every point at the origin cell.
    sx = F.when(x1 > x0, (F.col(x) - x0) / (x1 - x0) * gridsize).otherwise(F.lit(0.0))
    sy = F.when(y1 > y0, (F.col(y) - y0) / (y1 - y0) * ny).otherwise(F.lit(0.0))
    scaled = points.select(sx.alias("sx"), sy.alias("sy"))
    ax, ay = F.round("sx"), F.round("sy")
    bx, by = F.floor("sx") + 0.5, F.floor("sy") + 0.5
    da = (F.col("sx") - ax) ** 2 + 3 * (F.col("sy") - ay) ** 2
    db = (F.col("sx") - bx) ** 2 + 3 * (F.col("sy") - by) ** 2
    use_a = da < db
    cells = scaled.select(
        F.when(use_a, F.lit("A")).otherwise(F.lit("B")).alias("lattice"),
        F.when(use_a, ax).otherwise(bx).cast("double").alias("cx"),
        F.when(use_a, ay).otherwise(by).cast("double").alias("cy"),
    )
    return cells.groupBy("lattice", "cx", "cy").agg(F.count(F.lit(1)).cast("bigint").alias("crash_count"))


def sample_rows(df: DataFrame, n: int, seed: int, key_cols: list[str]) -> DataFrame:
    """Repeatable uniform sample of min(n, rows) rows without replacement.

    Each row gets a seeded 64-bit hash of its content and the n smallest are
    kept; rows that tie are equal, so the drawn rows never depend on
    partitioning. Counts per range of hashes show in which range the n-th row
    lies: lower ranges are kept by a filter and only that one is ranked.
    """
    hashed = df.withColumn("__h", F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])).withColumn("__range", F.shiftright("__h", 48))
    upto = F.sum("count").over(Window.orderBy("__range"))  # at most 65,536 ranges
    counts = hashed.groupBy("__range").count().withColumn("upto", upto)
    cut = counts.where(F.col("upto") > n).agg(F.min_by(F.struct("__range", (F.col("upto") - F.col("count")).alias("before")), "__range")).first()[0]
    if cut is None:
        return df
    rank = F.row_number().over(Window.partitionBy("__range").orderBy("__h", *key_cols))
    last = hashed.where(F.col("__range") == cut["__range"]).withColumn("__rank", rank).where(F.col("__rank") <= n - cut["before"])
    return hashed.where(F.col("__range") < cut["__range"]).unionByName(last.drop("__rank")).drop("__h", "__range")
