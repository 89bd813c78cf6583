"""Reading stored layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..schema import RAW_SCHEMA


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def scan_table(
    spark: SparkSession, base: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a stored Parquet layer, whole or narrowed to some columns.

    Narrowing is a projection on the scan, so only those column chunks are read.
    """
    df = spark.read.parquet(table_path(base, name))
    return df if columns is None else df.select(*columns)


def crash_reports(spark: SparkSession, base: str) -> DataFrame:
    """The raw crash table, always read under the declared 49-column schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(base, "crash_reports"))
