"""Data-quality checks.

Row checks return the violating rows (no rows means pass). Profiles fuse all
their metrics into one aggregate, so each is a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import domain as D
from ..functions import blank_to_null, count_true, unicode_trim
from ..schema import DECLARED_TYPE_NAMES, FLAG_COLUMNS, RAW_COLUMNS


# ------------------------------------------------------------ generic checks

def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values seen more than once, with their counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside the accepted list, with counts."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
    )


def check_relationships(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent row.

    The missing keys, few beside the rows, go to every task: rows that share a key aren't brought together.
    """
    missing = missing_parents(child, fk, parent, pk)
    return child.join(F.broadcast(missing), F.col(fk) == F.col("missing_key"), "left_semi")


def missing_parents(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Non-NULL foreign keys that have no parent row, with the number of child rows that hold them.

    Rows are counted per key before they meet the parent, so a key that most rows share is no burden.
    """
    keys = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("missing_key")).agg(F.count(F.lit(1)).alias("child_rows"))
    return keys.join(parent.select(F.col(pk).alias("__pk")), F.col("missing_key") == F.col("__pk"), "left_anti")


def check_grain(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Composite keys seen more than once."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_rate_bounds(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce((F.col(c) < 0) | (F.col(c) > 1), F.lit(False))
    return df.where(cond)


def check_shares_sum(df: DataFrame, col: str, tol: float = 1e-4) -> DataFrame:
    """One row when the shares miss 1 by more than ``tol``."""
    return df.agg(F.sum(col).alias("share_total")).where(F.abs(F.col("share_total") - 1.0) > tol)


def check_coordinates(staged: DataFrame) -> DataFrame:
    """Rows with coordinates outside the wide box (bounds inclusive)."""
    lat, lon = F.col("latitude"), F.col("longitude")
    outside = ~lat.between(*D.WIDE_LAT) | ~lon.between(*D.WIDE_LON)
    return staged.where(F.col("has_coordinates") & outside)


def check_temporal_ranges(staged: DataFrame) -> DataFrame:
    """Hour, weekday or month code outside its range; NULL passes."""
    bad = (
        F.coalesce(~F.col("crash_hour").between(0, 23), F.lit(False))
        | F.coalesce(~F.col("crash_day_of_week").between(1, 7), F.lit(False))
        | F.coalesce(~F.col("crash_month").between(1, 12), F.lit(False))
    )
    return staged.where(bad)


def check_fact_measures(fact: DataFrame) -> DataFrame:
    bad = (
        (F.col("injuries_total") < 0)
        | (F.col("injuries_fatal") < 0)
        | (F.col("injuries_fatal") > F.col("injuries_total"))
        | (F.col("crash_count") != 1)
    )
    return fact.where(F.coalesce(bad, F.lit(False)))


def check_totals_reconcile(fact: DataFrame, mart: DataFrame, col: str = "crash_count") -> DataFrame:
    """One row (both sums) when the mart does not account for every fact row.

    An empty mart sums to NULL and the comparison is then unknown, so it passes.
    """
    f = fact.agg(F.sum(col).cast("bigint").alias("fact_crash_count"))
    m = mart.agg(F.sum(col).cast("bigint").alias("daily_crash_count"))
    both = f.select("fact_crash_count", m.select("daily_crash_count").scalar().alias("daily_crash_count"))
    return both.where(F.col("fact_crash_count") != F.col("daily_crash_count"))


# ------------------------------------------------------------ raw-table checks

def unpivot_flags(raw: DataFrame, cols: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """(crash_record_id, field_name, field_value) for each flag column of each row."""
    pairs = F.array(
        *[F.struct(F.lit(c.upper()).alias("field_name"), F.col(c).alias("field_value")) for c in cols]
    )
    return raw.select("crash_record_id", F.inline(pairs))


def check_binary_flags(raw: DataFrame) -> DataFrame:
    """Flag values that are neither blank nor Y / N in either case."""
    v = F.upper(unicode_trim(F.col("field_value")))
    return unpivot_flags(raw).where(F.col("field_value").isNotNull() & (v != "") & ~v.isin("Y", "N"))


def loaded_row_counts() -> list[Column]:
    """Aggregates over raw rows from which :func:`fidelity_columns` follow."""
    rid = F.col("crash_record_id")
    trimmed = blank_to_null(rid)
    lat, lon = F.col("latitude"), F.col("longitude")
    complete = lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))
    return [
        F.count(F.lit(1)).cast("bigint").alias("loaded_row_count"),
        F.count_distinct(rid).cast("bigint").alias("distinct_crash_record_ids"),
        count_true(trimmed.isNull()).alias("null_or_blank_crash_record_ids"),
        F.count_distinct(trimmed).cast("bigint").alias("__distinct_trimmed"),
        count_true(~F.col("crash_hour").between(0, 23)).alias("invalid_crash_hours"),
        count_true(~F.col("crash_day_of_week").between(1, 7)).alias("invalid_days_of_week"),
        count_true(~F.col("crash_month").between(1, 12)).alias("invalid_months"),
        count_true((lat == 0) & (lon == 0)).alias("zero_coordinate_pairs"),
        count_true(complete & ((lat < 41) | (lat > 43))).alias("latitude_outside_expected_area"),
        count_true(complete & ((lon < -88) | (lon > -87))).alias("longitude_outside_expected_area"),
    ]


def fidelity_columns(expected_rows: Column) -> list[Column | str]:
    """Loaded rows against the announced number, and how plausible they are."""
    e = expected_rows.cast("bigint")
    rows = F.col("loaded_row_count")
    return [
        "loaded_row_count",
        e.alias("expected_row_count"),
        (rows - e).alias("row_count_difference"),
        (rows == e).alias("row_count_matches_expected"),
        "distinct_crash_record_ids",
        "null_or_blank_crash_record_ids",
        (rows - F.col("null_or_blank_crash_record_ids") - F.col("__distinct_trimmed"))
        .alias("duplicate_id_rows_excluding_missing_ids"),
        "invalid_crash_hours", "invalid_days_of_week", "invalid_months", "zero_coordinate_pairs",
        "latitude_outside_expected_area", "longitude_outside_expected_area",
    ]


def ingestion_summary(raw: DataFrame, expected_rows: int | Column | None) -> DataFrame:
    """One-row fidelity and plausibility summary of the loaded raw table."""
    return raw.agg(*loaded_row_counts()).select(*fidelity_columns(F.lit(expected_rows)))


def null_blank_profile(raw: DataFrame, text_cols: Sequence[str], number_cols: Sequence[str]) -> DataFrame:
    """NULL-or-blank counts for text columns and NULL counts for numbers, most first."""
    aggs: list[Column] = [count_true(blank_to_null(F.col(c)).isNull()).alias(c) for c in text_cols]
    aggs += [count_true(F.col(c).isNull()).alias(c) for c in number_cols]
    one = raw.agg(*aggs)
    cols = list(text_cols) + list(number_cols)
    structs = [F.struct(F.lit(c.upper()).alias("column_name"), F.col(c).alias("null_or_blank_count")) for c in cols]
    return one.select(F.inline(F.array(*structs))).orderBy(F.desc("null_or_blank_count"), "column_name")


def schema_report(df: DataFrame) -> DataFrame:
    """Position, name, type and nullability of each column, plus the count.

    Built from the DataFrame's schema (metadata only; no rows are read).
    """
    kinds = {"StringType()": "string", "LongType()": "bigint", "DoubleType()": "double"}
    rows = []
    for i, f in enumerate(df.schema.fields, start=1):
        kind = kinds.get(str(f.dataType))
        type_name = DECLARED_TYPE_NAMES.get(kind, f.dataType.simpleString().upper())
        rows.append((i, f.name, type_name, "YES" if f.nullable else "NO", len(df.schema.fields)))
    spark = df.sparkSession
    return spark.createDataFrame(
        rows, "ordinal_position bigint, column_name string, data_type string, is_nullable string, loaded_column_count bigint"
    )
