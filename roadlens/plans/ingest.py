"""Ingestion jobs: strict batch load of export files and the streaming loaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import new_build, parse_export_lines, publish_build, scan_table, work_dir, write_in_build
from ..streaming import (
    current_daily_counts,
    loaded_records,
    start_daily_stream,
    start_export_stream,
)


def load_raw_snapshot(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load the delivered export lines into the raw table, all or nothing per file.

    The accepted records and the per-file verdicts (accepted, first bad line)
    become the current ``crash_reports`` and ``load_report`` under ``target``
    together, once both are written. Returns the stored raw table.
    """
    build = new_build(target or f"{work_dir(spark)}/roadlens/raw")
    lines = scan_table(spark, base, "crash_csv_lines", ["file_name", "line_no", "line"])
    records, files = parse_export_lines(lines)
    write_in_build(files, build, "load_report")
    raw = write_in_build(records, build, "crash_reports")
    publish_build(spark, build)
    return raw


def run_export_stream(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Load every export file now in ``source_dir`` and return the loaded records.

    Progress is checkpointed under ``target``; rerunning resumes where the
    previous run stopped and never loads a file twice.
    """
    query = start_export_stream(spark, source_dir, target, f"{target}/_checkpoint")
    query.awaitTermination()
    return loaded_records(spark, target)


def run_daily_stream(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Fold every raw record now in ``source_dir`` into the daily counts and return them."""
    query = start_daily_stream(spark, source_dir, f"{target}/updates", f"{target}/_checkpoint")
    query.awaitTermination()
    return current_daily_counts(spark, f"{target}/updates")


def load_report(spark: SparkSession, base: str) -> DataFrame:
    """Per delivered export file: accepted or rejected, its first bad line and record count.

    The same verdicts the strict load stores beside the raw table, so a data
    team can see which deliveries to ask the publisher to resend.
    """
    lines = scan_table(spark, base, "crash_csv_lines", ["file_name", "line_no", "line"])
    _, files = parse_export_lines(lines)
    return files
