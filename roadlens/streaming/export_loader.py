"""Streaming load of CSV export files dropped into a folder.

Every micro-batch numbers the lines of its files and applies the same strict,
all-or-nothing-per-file rules as the batch loader. Accepted records and the
per-file verdicts are written to folders named by the batch id, with
overwrite, so a batch replayed after a failure rewrites the same output
instead of appending twice; the stream checkpoint records progress. A file
whose name was already loaded by an earlier batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.csv_export import LINE_COLUMNS, LINE_OPTIONS, number_lines, parse_export_lines
from ..sources.sinks import path_exists


def _committed(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def start_export_stream(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint: str,
    bytes_per_batch: int = 1 << 30,
) -> StreamingQuery:
    """Start loading export files from ``source_dir`` into ``target``.

    ``target/records`` receives accepted records, ``target/files`` one verdict
    row per file (accepted, first bad line, records). A batch takes files up to
    ``bytes_per_batch``, so many small ones don't make many batches.
    """
    stream = (
        spark.readStream.format("text")
        .options(**LINE_OPTIONS)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .load(source_dir)
        .selectExpr(*LINE_COLUMNS)
    )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        seen = _committed(session, f"{target}/files")
        arriving = number_lines(batch)
        if seen is not None:
            # Files of earlier batches only: a replayed batch must see its own files again.
            earlier = seen.where(F.col("batch_id") < batch_id).select("file_name")
            arriving = arriving.join(earlier, "file_name", "left_anti")
        records, files = parse_export_lines(arriving)
        records.write.mode("overwrite").parquet(f"{target}/records/batch_id={batch_id}")
        files.write.mode("overwrite").parquet(f"{target}/files/batch_id={batch_id}")

    return (
        stream.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def loaded_records(spark: SparkSession, target: str) -> DataFrame:
    """All records appended by the stream so far."""
    return spark.read.parquet(f"{target}/records").drop("batch_id")


def file_verdicts(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/files")
