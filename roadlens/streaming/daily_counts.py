"""Daily crash counts kept current while raw records arrive as a stream.

Records may arrive for any past day, so there is no watermark: the state is
one row per calendar date (bounded by the calendar, not by the data). The
aggregation runs in update mode; each micro-batch writes the days it changed
to a folder named by its batch id (overwrite, so a replayed batch does not
double count), and the current table takes each day's row from its latest
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import count_true
from ..operators.staging import stage_crashes
from ..schema import RAW_SCHEMA

DAILY_COLUMNS = ["crash_count", "injury_crash_count", "fatal_crash_count", "total_injuries", "total_fatal_injuries"]


def daily_counts(staged: DataFrame) -> DataFrame:
    """Per crash date: records, injury and fatal crashes, and injury sums (NULL as 0)."""
    return staged.where(F.col("crash_date").isNotNull()).groupBy("crash_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("crash_count"),
        count_true(F.col("is_injury_crash")).alias("injury_crash_count"),
        count_true(F.col("is_fatal_crash")).alias("fatal_crash_count"),
        F.coalesce(F.sum(F.coalesce("injuries_total", F.lit(0.0))), F.lit(0.0)).alias("total_injuries"),
        F.coalesce(F.sum(F.coalesce("injuries_fatal", F.lit(0.0))), F.lit(0.0)).alias("total_fatal_injuries"),
    )


def start_daily_stream(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, files_per_batch: int = 8
) -> StreamingQuery:
    """Stage raw Parquet records arriving in ``source_dir`` and keep daily counts in ``target``."""
    raw = (
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .parquet(source_dir)
    )
    counts = daily_counts(stage_crashes(raw))

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_daily_counts(spark: SparkSession, target: str) -> DataFrame:
    """Each day's latest totals across all committed batches."""
    updates = spark.read.parquet(target)
    latest = F.row_number().over(Window.partitionBy("crash_date").orderBy(F.desc("batch_id")))
    return updates.withColumn("__r", latest).where(F.col("__r") == 1).select("crash_date", *DAILY_COLUMNS)
