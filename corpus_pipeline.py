"""From raw documents to packed training windows, in five stages.

Each stage is a function of (spark, docs, folder) that works on all documents its
predecessor kept and returns a DataFrame; ``run`` writes every result before the next
stage reads it. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.jobs import ACCEPTED, END_ID, tokenizer_file
from roadlens.llm.mixing import mixed_documents
from roadlens.llm.packing import pack_documents
from roadlens.llm.quality_model import learning_rows, score_quality, train_quality_model
from roadlens.llm.quality_rules import passing_documents
from roadlens.llm.simhash import one_of_each_group
from roadlens.llm.storage import stored
from roadlens.sources.tables import scan_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality classifier scores below its threshold."""
    model = train_quality_model(docs, scan_table(spark, base, "labels").where(learning_rows()))
    return score_quality(docs, model, "_score").where(F.col("_score") >= ACCEPTED).drop("_score")


def keep_by_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return passing_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_group(docs, shingle=4, distance=4)


def mix_by_source(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat and cut documents so that sources have their target weights."""
    return mixed_documents(docs, weights=(5, 2, 1), most=3).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token windows for training, a row per piece of a document."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_ID)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_by_rules),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = scan_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
