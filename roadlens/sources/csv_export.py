"""Strict, all-or-nothing-per-file loading of delivered CSV export files.

Input is the files' physical lines as rows ``(file_name, line_no, line)``.
Records are split and type-checked once with JVM regular expressions, after one
shuffle by (file, line) that drops repeated deliveries of a line, and stored with
their verdict. One partial aggregate then gives each file's verdict, which is
semi-joined back to the stored records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schema import RAW_COLUMNS
from .sinks import replace_table, work_dir

# One CSV field: a double-quoted field (a doubled quote is a literal quote) or
# an unquoted run without commas or quotes. Unrolled, possessive loops keep
# the JVM matcher from backtracking on very long fields.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_RECORD = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+$"
# Each field preceded by a comma (one is prepended to the line), so no match is empty.
_FIELD_AFTER_COMMA = rf",({_FIELD})"

_BIGINT = r"^[+-]?[0-9]+$"
_DOUBLE = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def _unquote(f: Column) -> Column:
    """Quoted field -> its text; unquoted empty field -> NULL; else as written."""
    quoted = F.startswith(f, F.lit('"'))
    body = F.substring(f, F.lit(2), F.length(f) - 2)
    return (
        F.when(quoted, F.replace(body, F.lit('""'), F.lit('"')))
        .when(f == "", F.lit(None).cast("string"))
        .otherwise(f)
    )


def _stored(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    return spark.read.parquet(replace_table(df, f"{work_dir(spark)}/roadlens/{name}"))


def parse_export_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate and parse export lines.

    Returns ``(records, files)``: ``records`` holds one typed row per record of
    every accepted file (the 49 raw columns, ``file_name``, ``line_no``);
    ``files`` holds one row per file with ``accepted``, ``first_bad_line`` and
    ``records``. Both read the lines as parsed once into the shared work folder.
    """
    # A trailing carriage return and a leading byte-order mark are not content.
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^﻿", "")).otherwise(text)
    # Repeated deliveries of the same line count once; two different texts for
    # one line number make the file unreadable.
    dedup = lines.select("file_name", "line_no", text.alias("text")).groupBy("file_name", "line_no").agg(
        F.min("text").alias("text"), (F.count_distinct("text") > 1).alias("conflict")
    )
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("text")), F.lit(_FIELD_AFTER_COMMA), 1)
    shaped = dedup.withColumns(
        {
            "is_record": F.col("line_no") > 1,  # the first line is the header
            "well_formed": F.col("text").rlike(_RECORD),
            # Field texts, unquoted once as an array so later steps only index it.
            "fields": F.transform(fields, _unquote),
        }
    )
    n = len(RAW_COLUMNS)
    values = {}
    typed_ok = F.col("well_formed") & (F.size("fields") == n)
    for i, (name, kind, _, _) in enumerate(RAW_COLUMNS):
        v = F.get(F.col("fields"), i)  # NULL past the end of a short record
        values[name] = v
        if kind == "bigint":
            typed_ok = typed_ok & (v.isNull() | (v.rlike(_BIGINT) & v.try_cast("bigint").isNotNull()))
        elif kind == "double":
            typed_ok = typed_ok & (v.isNull() | (v.rlike(_DOUBLE) & v.try_cast("double").isNotNull()))
    good = (~F.col("is_record") | F.coalesce(typed_ok, F.lit(False))) & ~F.col("conflict")
    parsed = _stored(
        shaped.select(
            *[values[name].try_cast(kind).alias(name) for name, kind, _, _ in RAW_COLUMNS],
            "file_name",
            F.col("line_no").cast("bigint").alias("line_no"),
            "is_record",
            good.alias("good"),
        ),
        "parsed-export-lines",
    )
    files = parsed.groupBy("file_name").agg(
        F.min(F.when(~F.col("good"), F.col("line_no"))).alias("first_bad_line"),
        F.count_if("is_record").alias("records"),
    ).withColumn("accepted", F.col("first_bad_line").isNull())
    records = parsed.where("is_record").join(files.where("accepted").select("file_name"), "file_name", "left_semi")
    cols = [name for name, _, _, _ in RAW_COLUMNS] + ["file_name", "line_no"]
    return records.select(*cols), files.select("file_name", "accepted", "first_bad_line", "records")


#: Reader options and columns from which :func:`number_lines` numbers the lines of text files.
LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
LINE_COLUMNS = (
    "_metadata.file_path AS path", "_metadata.file_name AS file_name", "_metadata.file_block_start AS block", "value AS line",
)


def number_lines(read: DataFrame) -> DataFrame:
    """Number the lines of text files, however many tasks read a file.

    Takes rows of ``LINE_COLUMNS`` as the text reader gives them. A task reads a block of
    a file from its start to its end, so a line's number is its place in the block after
    the lines of all earlier blocks.
    """
    placed = _stored(read.withColumn("place", F.monotonically_increasing_id()), "export-lines")
    blocks = placed.groupBy("path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1
    return placed.join(blocks.select("path", "block", shift.alias("shift")), ["path", "block"]).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line"
    )


def read_export_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Strictly load CSV export files stored under ``path`` (all or nothing per file).

    Lines are read by as many tasks as a file has blocks, then parsed like delivered
    lines: the declared 49-column schema, never inferred. Returns ``(records, files)`` as
    :func:`parse_export_lines` does; a file without any line has no verdict.
    """
    return parse_export_lines(number_lines(spark.read.options(**LINE_OPTIONS).text(path).selectExpr(*LINE_COLUMNS)))
