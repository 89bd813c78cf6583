"""A quality classifier: a generalised additive model with pairwise interactions.

Every feature is cut into bins and has a lookup table; so has each chosen pair of
features. Cyclic boosting learns the tables: round after round, each one in turn gets a
small step of a shallow tree fitted to what the others have left unexplained. A score is
the sum of one table entry per feature and pair, for all rows of a batch at once.

The model is fitted on a bounded sample of labelled rows; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .storage import stored

#: The most labelled rows that a fit uses, chosen by a hash of their id.
SAMPLE_ROWS = 20_000
BINS, PAIR_BINS, PAIRS, ROUNDS, PAIR_ROUNDS, STEP = 32, 8, 6, 150, 60, 0.15

FEATURES = (
    "words", "word_length", "capitals", "digits", "stops", "marks", "shouts", "symbols", "bars",
    "non_ascii", "distinct_words", "distinct_lines", "words_per_line", "repeated_neighbours",
)


def text_features(text: str | None) -> list[float]:
    """Shares and lengths that describe how a text is written; an empty text is all zeros."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(raw)
    among = lambda characters: size - len(raw.translate(None, characters))
    lines = [line for line in raw.split(b"\n") if line]
    letters = size - n + 1
    return [
        np.log1p(n), letters / n, among(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") / n, among(b"0123456789") / n, among(b".") / n,
        among(b",;:-'\"()") / n, among(b"!?") / n, among(b"#*$%&<>@^~=+_{}[]\\/") / n, among(b"|") / n,
        (size - len(raw.translate(None, bytes(range(128, 256)))) ) / size,
        len(set(words)) / n**0.8, len(set(lines)) / max(1, len(lines)), np.log1p(n / max(1, len(lines))),
        sum(map(bytes.__eq__, words, words[1:])) / n,
    ]


class QualityModel(NamedTuple):
    edges: list[np.ndarray]  # by feature, the upper bounds of its bins
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]
    base: float

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, i]) for i, e in enumerate(self.edges)], axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of the positive label."""
        bins = self.bins(features)
        total = np.full(len(features), self.base)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[_coarse(bins[:, i]), _coarse(bins[:, j])]
        return 1 / (1 + np.exp(-total))


def _coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of an ordered histogram in two."""
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gain = g**2 / (w + 1) + (gradient.sum() - g) ** 2 / (weight.sum() - w + 1)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of depth two over the bins, as the value it gives to each."""
    value = np.zeros(len(gradient))
    _, middle = _best_cut(gradient, weight)
    for part in (slice(0, middle), slice(middle, None)):
        _, cut = _best_cut(gradient[part], weight[part])
        for leaf in (slice(0, cut), slice(cut, None)):
            value[part][leaf] = gradient[part][leaf].sum() / (weight[part][leaf].sum() + 1)
    return value


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Cut one feature, then the other on either side; the better order of the two, with its gain."""
    best = (-1.0, np.zeros_like(gradient))
    for turned in (False, True):
        g, w = (gradient.T, weight.T) if turned else (gradient, weight)
        _, middle = _best_cut(g.sum(1), w.sum(1))
        value, gain = np.zeros_like(g), 0.0
        for rows in (slice(0, middle), slice(middle, None)):
            part, cut = _best_cut(g[rows].sum(0), w[rows].sum(0))
            gain += part
            for columns in (slice(0, cut), slice(cut, None)):
                value[rows, columns] = g[rows, columns].sum() / (w[rows, columns].sum() + 1)
        if gain > best[0]:
            best = (gain, value.T if turned else value)
    return best


def fit_quality_model(features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Learn the lookup tables. Without rows, or with one label only, every score is that label's smoothed share."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.quantile(x, quantiles) if len(x) else np.zeros(BINS - 1) for x in features.T]
    model = QualityModel(edges, [np.zeros(BINS) for _ in edges], [], [], base)
    if not 0 < labels.sum() < len(labels):
        return model
    bins = model.bins(features)
    total = np.full(len(labels), base)

    def left(index: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(index, labels - p, size), np.bincount(index, p * (1 - p), size)

    for _ in range(ROUNDS):
        for i, table in enumerate(model.tables):
            step = STEP * _shallow_tree(*left(bins[:, i], BINS))
            table += step
            total += step[bins[:, i]]
    coarse = _coarse(bins)
    places = {(i, j): coarse[:, i] * PAIR_BINS + coarse[:, j] for i in range(len(edges)) for j in range(i)}
    squares = lambda place: [x.reshape(PAIR_BINS, PAIR_BINS) for x in left(place, PAIR_BINS**2)]
    gains = {pair: _pair_tree(*squares(place))[0] for pair, place in places.items()}
    for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
        model.pairs.append(pair)
        model.pair_tables.append(np.zeros((PAIR_BINS, PAIR_BINS)))
    for _ in range(PAIR_ROUNDS):
        for pair, table in zip(model.pairs, model.pair_tables):
            step = STEP * _pair_tree(*squares(places[pair]))[1]
            table += step
            total += step.ravel()[places[pair]]
    return model


def _features(batch: pa.RecordBatch, column: int) -> np.ndarray:
    return np.array([text_features(t.as_py()) for t in batch.column(column)], float).reshape(-1, len(FEATURES))


def train_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit on the labelled documents, at most ``SAMPLE_ROWS`` of them.

    Rows with a NULL id or label teach nothing.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(_features(batch, 1)), pa.list_(pa.float64()))], ["label", "features"])

    usable = labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label).cast("int").alias("label"))
    sample = stored(usable.orderBy(F.xxhash64("_id"), "_id", "label").limit(SAMPLE_ROWS), "labelled-sample")
    joined = docs.select(id_col, text_col).join(F.broadcast(sample), F.col(id_col) == F.col("_id")).select("label", text_col)  # at most SAMPLE_ROWS ids
    rows = joined.mapInArrow(describe, "label int, features array<double>").toPandas()
    rows = rows.iloc[np.lexsort([*np.array(rows["features"].tolist()).reshape(-1, len(FEATURES)).T, rows["label"]])]  # the same fit for any order of rows
    return fit_quality_model(np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES)), rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: QualityModel, score_col: str = "score", text_col: str = "text") -> DataFrame:
    """Add the probability of good quality to every row, from its whole text; a NULL text counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(score_col, pa.array(model.score(_features(batch, batch.schema.get_field_index(text_col)))))

    rows = docs.drop(score_col)
    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField(score_col, DoubleType())]))


def learning_rows(id_col: str = "doc_id") -> Column:
    """False for the quarter of ids that is held out to measure a model."""
    return F.crc32(F.col(id_col).cast("string")) % 4 != 2
