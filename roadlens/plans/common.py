"""Shared lazy inputs of the named jobs.

Every job starts from the raw crash table at ``base`` and derives its input
with projections only (staging, star, analysis frame), so Catalyst prunes the
scan to the columns each job uses and pushes its filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.analysis import analysis_extract, analysis_features
from ..operators.staging import stage_crashes
from ..operators.star import crash_star
from ..sources import crash_reports


def raw(spark: SparkSession, base: str, with_row_id: bool = False) -> DataFrame:
    """Raw crash rows; optionally with ``row_id``, a hash of the row's whole content.

    It does not depend on how the rows are stored or partitioned. Equal rows share
    it; they are interchangeable.
    """
    df = crash_reports(spark, base)
    if with_row_id:
        # xxhash64 skips NULLs, so which columns are NULL is hashed as well.
        missing = F.array(*[F.col(c).isNull() for c in df.columns])
        df = df.withColumn("row_id", F.xxhash64(*df.columns, missing))
    return df


def staged(spark: SparkSession, base: str, with_row_id: bool = False) -> DataFrame:
    keep = ["row_id"] if with_row_id else []
    return stage_crashes(raw(spark, base, with_row_id), keep=keep)


def star(spark: SparkSession, base: str) -> DataFrame:
    return crash_star(staged(spark, base))


def extract(spark: SparkSession, base: str, with_row_id: bool = False) -> DataFrame:
    keep = ["row_id"] if with_row_id else []
    return analysis_extract(staged(spark, base, with_row_id), keep=keep)


def features(spark: SparkSession, base: str, with_row_id: bool = False) -> DataFrame:
    return analysis_features(extract(spark, base, with_row_id))
