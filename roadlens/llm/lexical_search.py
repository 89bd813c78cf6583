"""Ranked lexical search the other way round: few items look for their documents in a large corpus.

The items' terms form an inverted index that every task holds. Documents stream past it:
each one's term counts are looked up once and add to the scores of the items that have
these terms. A task keeps a bounded heap of the best documents for each item, and the
heaps of all tasks are merged. No document is ever compared with an item that shares no
term with it, and no index over the documents is built.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Terms of items, repeats included, in one index; more items take further passes over the counts.
INDEX_TERMS = 2_000_000
#: Letters, digits and everything beyond ASCII make terms; A to Z are read as a to z.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_COUNTS = {"id": pa.int64(), "n": pa.int64(), "terms": pa.list_(pa.int32()), "times": pa.list_(pa.int32())}


def terms(text: str | None) -> list[bytes]:
    """All terms of a text in order, in UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split() if text else []


class CorpusStatistics(NamedTuple):
    documents: int  # with at least one term
    length: int  # terms of all documents, repeats included

    def weight(self, holding: np.ndarray) -> np.ndarray:
        """Weights of terms by the number of documents that hold them."""
        return np.floor(1000 * np.log((2 * self.documents + 2) / (2 * holding + 1))).astype(np.int64)

    def norm(self, n: int) -> int:
        """How much longer than usual a document is, in hundredths; a quarter of it counts."""
        return 75 + 25 * n * self.documents // self.length


class InvertedIndex(NamedTuple):
    """Postings of all terms side by side: those of term t lie from ``starts[t]`` to ``starts[t + 1]``."""

    starts: np.ndarray
    items: np.ndarray
    times: np.ndarray
    n_items: int

    @classmethod
    def of(cls, items: list[list[int]], n_terms: int) -> InvertedIndex:
        """The index of items given as term numbers."""
        postings = sorted((t, i, k) for i, item in enumerate(items) for t, k in Counter(item).items())
        term, item, times = np.array(postings, np.int64).reshape(-1, 3).T
        return cls(np.searchsorted(term, np.arange(n_terms + 1)), item, times, len(items))

    def scores(self, found: np.ndarray, gains: np.ndarray) -> np.ndarray:
        """Every item's score for a document, from its terms and what each occurrence in an item gains."""
        first, n = self.starts[found], self.starts[found + 1] - self.starts[found]
        at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        scores = np.zeros(self.n_items, np.int64)
        np.add.at(scores, self.items[at], np.repeat(gains, n) * self.times[at])
        return scores


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Rows ``id``, ``n`` (all terms), and ``terms`` and ``times`` of those in the vocabulary, for documents with a term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.keys()
        for batch in batches:
            rows = []
            for id_, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if found := terms(text.as_py()):
                    held = Counter(filter(known.__contains__, found))
                    rows.append((id_, len(found), [vocabulary[t] for t in held], list(held.values())))
            columns = zip(*rows) if rows else [[]] * len(_COUNTS)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _COUNTS.values())], list(_COUNTS))

    read = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return read.mapInArrow(count, "id bigint, n bigint, terms array<int>, times array<int>")


def best_documents(counts: DataFrame, index: InvertedIndex, weights: np.ndarray, corpus: CorpusStatistics, n: int) -> DataFrame:
    """The best documents of each task for each item, as rows ``item``, ``id``, ``score``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[list[tuple]] = [[] for _ in range(index.n_items)]
        enough = np.ones(index.n_items, np.int64)  # the score that a document needs to enter each heap
        for batch in batches:
            for id_, size, held, times in zip(*(batch.column(i).to_pylist() for i in (0, 1)), *(batch.column(i) for i in (2, 3))):
                found, tf = held.values.to_numpy(), times.values.to_numpy().astype(np.int64)
                gains = weights[found] * (1_000_000_000 * tf // (1000 * tf + 12 * corpus.norm(size)))
                scores = index.scores(found, gains)
                for item in np.flatnonzero(scores >= enough).tolist():
                    entry = (int(scores[item]), id_ is not None, -(id_ or 0))  # of equal scores, the smaller id; no id comes last
                    if len(heaps[item]) < n:
                        heapq.heappush(heaps[item], entry)
                    else:
                        heapq.heappushpop(heaps[item], entry)
                    if len(heaps[item]) == n:
                        enough[item] = heaps[item][0][0]
        best = [(item, -id_ if has_id else None, score) for item, heap in enumerate(heaps) for score, has_id, id_ in heap]
        columns = zip(*best) if best else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "id", "score"])

    return counts.mapInArrow(search, "item bigint, id bigint, score bigint")


def _blocks(items: list[list[int]], most: int) -> Iterator[tuple[int, list[list[int]]]]:
    """Runs of items with at most ``most`` terms together (or a single item), each with its first item's place."""
    first, held = 0, 0
    for i, item in enumerate(items):
        if i > first and held + len(item) > most:
            yield first, items[first:i]
            first, held = i, 0
        held += len(item)
    if items:
        yield first, items[first:]


def search_documents(
    docs: DataFrame, items: DataFrame, n: int = 20, index_terms: int = INDEX_TERMS, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The ``n`` documents that score highest for each item: its id, ``rank`` from 1, the document's id and ``score``.

    Scores are whole numbers: the sum, over the item's terms with repeats, of the term's
    weight times a share of 1000 that grows with its occurrences in the document and falls
    with the document's length. Equal scores go by ascending id, a NULL id last. Documents
    that share no term with an item, or only terms of weight 0, are not returned. Texts
    that are NULL or without terms have no rows and count nowhere. Repeated ids, of items
    as of documents, stand for rows of their own. The items are read by the driver, as a
    set of queries is; the documents' ids must be integers. Empty tables give no rows.
    """
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).orderBy("item", "text").collect()
    vocabulary: dict[bytes, int] = {}
    queries = [[vocabulary.setdefault(t, len(vocabulary)) for t in terms(r["text"])] for r in asked]
    counts = stored(count_terms(docs, vocabulary, id_col, text_col), "term-counts")
    corpus = CorpusStatistics(*(x or 0 for x in counts.agg(F.count("*"), F.sum("n")).first()))
    holding = np.zeros(len(vocabulary), np.int64)
    for term, documents in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row per term of the items
        holding[term] = documents

    spark, kind = docs.sparkSession, items.schema[item_col].dataType.simpleString()
    names = spark.createDataFrame([(i, r["item"]) for i, r in enumerate(asked)], f"item bigint, name {kind}")
    found = None
    for first, block in _blocks(queries, index_terms):
        best = best_documents(counts, InvertedIndex.of(block, len(vocabulary)), corpus.weight(holding), corpus, n)
        best = best.withColumn("item", F.col("item") + first)
        found = best if found is None else found.unionAll(best)
    if found is None:
        found = spark.createDataFrame([], "item bigint, id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    ranked = found.withColumn("rank", place).where(F.col("rank") <= n)
    return ranked.join(F.broadcast(names), "item").select(F.col("name").alias(item_col), "rank", F.col("id").alias(id_col), "score")
