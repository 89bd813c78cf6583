"""Deliveries of export files: checks after loading, and merging them into the raw table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import blank_to_null, parse_local_datetime
from ..operators import quality as Q
from ..schema import RAW_NAMES
from ..sources import (
    committed_versions,
    crash_reports,
    new_build,
    parse_export_lines,
    publish_build,
    read_build,
    scan_table,
    work_dir,
    write_in_build,
)
from .curated import write_curated


def _loaded(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return parse_export_lines(scan_table(spark, base, "crash_csv_lines", ["file_name", "line_no", "line"]))


def validate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Per delivery: its file's loaded rows against the announced number, their plausibility and latest crash.

    A rejected file or one without lines has no loaded rows. Without an announced number
    the comparison is NULL.
    """
    records, _ = _loaded(spark, base)
    counts = records.groupBy("file_name").agg(
        *Q.loaded_row_counts(), F.max(parse_local_datetime("crash_date")).alias("latest_crash_datetime")
    )
    numbers = [c for c in counts.columns if c not in ("file_name", "latest_crash_datetime")]
    batches = scan_table(spark, base, "load_batches", ["batch_id", "file_name", "delivered_at", "expected_rows"])
    checked = batches.join(counts, "file_name", "left").fillna(0, numbers)
    return checked.select(
        "batch_id", "file_name", "delivered_at", *Q.fidelity_columns(F.col("expected_rows")), "latest_crash_datetime"
    )


def merge_deliveries(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Bring the raw crash table up to date from the delivered export files.

    A delivered row replaces all earlier rows with its trimmed id; in one file the last
    line wins. Rows without an id replace nothing and stay. Rejected files and repeated
    deliveries bring nothing, but a rejected file counts when it is delivered again corrected. Returns the raw columns and ``batch_id``, the delivery that
    brought a row (NULL: it was in ``crash_reports``).

    The merged rows, the curated tables made from them and ``deliveries`` (every delivery
    with its file's verdict) are published under ``target`` together. A later run with the
    same ``target`` goes on from there and applies new deliveries only, which must be
    later than the applied ones. Without a ``target`` a run starts from ``crash_reports``.
    """
    target = target or f"{work_dir(spark)}/roadlens/merged/{uuid.uuid4().hex}"
    batches = scan_table(spark, base, "load_batches", ["batch_id", "file_name", "delivered_at"])
    new = batches
    if committed_versions(spark, target):
        current, applied = read_build(spark, target, "crash_reports"), read_build(spark, target, "deliveries")
        batches = batches.join(applied, "batch_id", "left_anti")
        if batches.isEmpty():
            return current
        if batches.agg(F.min("delivered_at")).first()[0] < applied.agg(F.max("delivered_at")).first()[0]:
            raise ValueError("a new delivery is older than one already applied; merge again into a new target")
        new = batches.join(applied.where("accepted"), "file_name", "left_anti")  # a rejected file may have been corrected
    else:
        current, applied = crash_reports(spark, base).withColumn("batch_id", F.lit(None).cast("bigint")), None

    records, files = _loaded(spark, base)
    first = new.groupBy("file_name").agg(F.min(F.struct("delivered_at", "batch_id")).alias("delivery"))
    crash_id = blank_to_null("crash_record_id")
    # Rows without an id get a key of their own: no trimmed id starts with a space.
    own_key = F.concat(F.lit(" "), "file_name", F.lit(":"), "line_no")
    latest_first = Window.partitionBy("key").orderBy(F.desc("delivery"), F.desc("line_no"))
    delivered = (
        records.join(first, "file_name")
        .withColumn("key", F.coalesce(crash_id, own_key))
        .withColumn("place", F.row_number().over(latest_first))
        .where("place = 1")
        .select(*RAW_NAMES, F.col("delivery.batch_id").alias("batch_id"), "key")
    )
    spread = F.concat(F.lit(" "), F.xxhash64(*RAW_NAMES).cast("string"))
    replaced = delivered.where(~F.startswith("key", F.lit(" "))).select("key")
    kept = current.withColumn("key", F.coalesce(crash_id, spread)).join(replaced, "key", "left_anti")

    build = new_build(target)
    merged = write_in_build(kept.unionByName(delivered).drop("key"), build, "crash_reports")
    write_curated(build, merged)
    report = batches.join(files, "file_name", "left").select("batch_id", "file_name", "delivered_at", "accepted", "first_bad_line")
    write_in_build(report if applied is None else applied.unionByName(report), build, "deliveries")
    publish_build(spark, build)
    return merged
