"""The operators applied to the tables of a data folder.

Each job takes (spark, folder) and covers its whole table. Tokenizer files are looked up
in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import scan_table
from .html_text import render_pages
from .lexical_search import search_documents
from .mixing import mix_sources
from .neighbours import nearest_neighbours
from .packing import pack_documents
from .quality_model import learning_rows, score_quality, train_quality_model
from .quality_rules import apply_quality_rules
from .sharding import shard_documents
from .simhash import simhash_groups
from .storage import new_folder
from .token_alignment import align_tokenizers
from .token_counts import count_tokens
from .token_files import read_documents, write_token_files

#: Token id that ends a document, and the longest document that fits a training context.
END_ID, LONGEST = 2, 2048
#: The lowest score of a document that counts as good.
ACCEPTED = 0.7


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens per document, and whether it is longer than a training context."""
    counts = count_tokens(scan_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LONGEST)


def packed_windows(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in the packed training windows, with a checksum of its ids."""
    pieces = pack_documents(scan_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Eight shards of equal size; equal texts stay together."""
    placed = shard_documents(scan_table(spark, base, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(scan_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(scan_table(spark, base, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    judged = apply_quality_rules(scan_table(spark, base, "documents", ["doc_id", "text"]))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix with sources weighted 5, 2, 1 takes of every document."""
    return mix_sources(scan_table(spark, base, "documents"), weights=(5, 2, 1), most=3)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document by a model that never saw the held-out labels."""
    docs = scan_table(spark, base, "documents", ["doc_id", "text"])
    model = train_quality_model(docs, scan_table(spark, base, "labels").where(learning_rows()))
    scored = score_quality(docs, model)
    predicted = (F.col("score") >= ACCEPTED).cast("int")
    return scored.select("doc_id", (~learning_rows()).alias("held_out"), "score", predicted.alias("predicted"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Visible text of every web page."""
    return render_pages(scan_table(spark, base, "pages"))


def token_file_index(spark: SparkSession, base: str) -> DataFrame:
    """Write the corpus as Arrow token files and report each document as read back from them."""
    docs = scan_table(spark, base, "documents")
    return read_documents(write_token_files(docs, new_folder(spark, "token-files"), tokenizer_file("byte_bpe_50k.json"), END_ID))


def benchmark_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item, to see where a corpus holds its text."""
    return search_documents(scan_table(spark, base, "documents"), scan_table(spark, base, "benchmark"), n=20)


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, with a digest of the groups."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    docs = scan_table(spark, base, "documents")
    aligned = align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), digest)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
