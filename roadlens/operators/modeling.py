"""Class-balanced logistic models: frame, split, features, fit, scores, metrics.

Scale notes:
- The split ranks rows by a seeded hash of their stable identity. Exact
  per-class cut-offs come from a two-level count: rows are bucketed by the top
  16 bits of the hash, bucket totals (at most 2 × 65,536 rows) give each
  bucket's offset, and only the single bucket that straddles a class's cut is
  ranked row by row.
- Feature vocabularies are bounded by construction: a level is kept only if
  it holds at least ``min_frequency`` of the training rows, so at most
  1 / min_frequency levels per column reach the driver.
- Curves and areas use the same two-level cumulative sum over score buckets,
  so no window ever holds all scores of an outcome in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import clipped_exp, count_true, safe_divide

ID_COLS = ["row_id"]
NUMERIC = ["posted_speed_limit", "unit_count"]
BINARY = ["is_weekend", "is_dark", "is_bad_weather", "is_intersection", "is_hit_and_run"]
CATEGORICAL = ["crash_hour", "crash_month", "trafficway_type", "traffic_control_device"]
FEATURES = [*NUMERIC, *BINARY, *CATEGORICAL]
OUTCOMES = ["has_injury", "is_severe", "is_fatal"]
INFREQUENT = "infrequent"
BUCKET_BITS = 16


def model_frame(features: DataFrame, keep: Sequence[str] = ID_COLS) -> DataFrame:
    """Numeric, 0/1 and text features plus the three 0/1 outcome labels."""
    def flag(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(False)).cast("int")

    def text(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("UNKNOWN"))

    return features.select(
        "crash_record_id",
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
        *[flag(c).alias(c) for c in BINARY],
        *[text(c).alias(c) for c in CATEGORICAL],
        *[flag(c).alias(c) for c in OUTCOMES],
        *keep,
    )


def _row_hash(seed: int, salt: str, ids: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(c) for c in ids])


def _split_cuts(frame: DataFrame, label: str, bucket: Column, test_fraction: float) -> DataFrame:
    """Per class with test rows: the bucket that holds the last of them, the rows before that bucket and the number of test rows."""
    per_bucket = frame.groupBy(F.col(label).alias("y"), bucket.alias("b")).agg(F.count(F.lit(1)).alias("rows"))
    # The bucket table is bounded (2 classes × 2^16 buckets), so windows over it are small.
    by_class = Window.partitionBy("y")
    earlier = by_class.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    tenths = int(round(test_fraction * 10))
    buckets = per_bucket.select(
        "y",
        "b",
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"),
        # round(fraction × n) with halves up, in integers when the fraction is in tenths.
        (
            F.floor((F.sum("rows").over(by_class) * tenths + 5) / 10)
            if abs(test_fraction * 10 - tenths) < 1e-12
            else F.floor(F.sum("rows").over(by_class) * test_fraction + 0.5)
        ).alias("test_rows"),
    )
    last = (F.col("before") < F.col("test_rows")) & (F.col("before") + F.col("rows") >= F.col("test_rows"))
    return buckets.where(last).select(F.col("y").alias(label), F.struct(F.col("b").alias("cut"), "before", "test_rows").alias(f"__{label}"))


def stratified_test_flag(
    frame: DataFrame, label: str | Sequence[str], test_fraction: float = 0.2, seed: int = 42, ids: Sequence[str] = ID_COLS
) -> DataFrame:
    """Add ``test_<label>``, for one label or several: exactly round(test_fraction × class size) test rows per class.

    Halves round up. Rows are ordered by a seeded hash of their identity, so
    the split is repeatable on any partitioning. Every label has a split of its own;
    several together cost one pass over whole rows.
    """
    labels = [label] if isinstance(label, str) else list(label)
    tagged, ranked_too, by_bucket, by_rank = frame, F.lit(False), {}, {}
    for o in labels:
        h = _row_hash(seed, o, ids)
        bucket = F.shiftright(h, 64 - BUCKET_BITS)
        # Two rows at most: a bounded broadcast.
        cuts = _split_cuts(frame, o, bucket, test_fraction)
        tagged = tagged.where(F.col(o).isNotNull()).join(F.broadcast(cuts), o, "left")
        cut = F.col(f"__{o}.cut")
        at_cut = F.coalesce(bucket == cut, F.lit(False))
        ranked_too = ranked_too | at_cut
        by_bucket[f"test_{o}"] = F.coalesce(bucket < cut, F.lit(False))
        place = F.col(f"__{o}.before") + F.row_number().over(Window.partitionBy(o, bucket).orderBy(h, *ids))
        by_rank[f"test_{o}"] = F.when(at_cut, place <= F.col(f"__{o}.test_rows")).otherwise(by_bucket[f"test_{o}"])
    # Only the rows of the buckets with a cut are ranked.
    out = tagged.where(~ranked_too).withColumns(by_bucket).unionByName(tagged.where(ranked_too).withColumns(by_rank))
    return out.select(*frame.columns, *by_bucket)


def split_counts(split_frame: DataFrame, outcomes: Sequence[str] = OUTCOMES) -> DataFrame:
    """Rows per (outcome, class, split), zeros included."""
    aggs = []
    structs = []
    for o in outcomes:
        for cls in (0, 1):
            for name, is_test in (("train", False), ("test", True)):
                alias = f"{o}_{cls}_{name}"
                aggs.append(count_true((F.col(o) == cls) & (F.col(f"test_{o}") == is_test)).alias(alias))
                structs.append(
                    F.struct(
                        F.lit(o).alias("outcome"), F.lit(cls).alias("class"), F.lit(name).alias("split"),
                        F.col(alias).alias("rows"),
                    )
                )
    return split_frame.agg(*aggs).select(F.inline(F.array(*structs)))


def count_alike(split_frame: DataFrame, outcomes: Sequence[str] = OUTCOMES) -> DataFrame:
    """Rows alike in all features as one, with the training rows of each outcome's classes among them."""
    counts = [count_true((F.col(o) == y) & ~F.col(f"test_{o}")).alias(f"{o}_{y}") for o in outcomes for y in (0, 1)]
    return split_frame.groupBy(*FEATURES).agg(*counts)


def counted_training_rows(alike: DataFrame, outcome: str) -> DataFrame:
    """An outcome's training rows from :func:`count_alike`: features, label and how many ``times`` a row occurs."""
    classes = F.array(*[F.struct(F.lit(y).alias(outcome), F.col(f"{outcome}_{y}").alias("times")) for y in (0, 1)])
    return alike.select(*FEATURES, F.inline(classes)).where("times > 0")


def _times(times: str | None) -> Column:
    return F.lit(1) if times is None else F.col(times)


def class_weights(train: DataFrame, label: str, times: str | None = None) -> DataFrame:
    """(class, class_rows, weight = n / (2 × class_rows)) over training rows, each counted ``times`` (once by default)."""
    counts = train.groupBy(F.col(label).alias("class")).agg(F.sum(_times(times)).cast("bigint").alias("class_rows"))
    n = F.sum("class_rows").over(Window.partitionBy())  # over at most two rows
    return counts.select("class", "class_rows", (n / (2.0 * F.col("class_rows"))).alias("weight"))


@dataclass
class FeatureSpec:
    """What a model learned from its training rows about its inputs."""

    medians: dict[str, float | None]
    levels: dict[str, list[str]]  # kept indicator levels per column, in output order
    has_infrequent: dict[str, bool]
    frequent: dict[str, list[str]]  # all frequent levels per column, sorted as text

    def names(self) -> list[str]:
        out = list(NUMERIC) + list(BINARY)
        for c in CATEGORICAL:
            out += [f"{c}={lv}" for lv in self.levels[c]]
        return out

    def columns(self) -> list[Column]:
        """Feature expressions (doubles) in ``names()`` order."""
        cols = []
        for c in NUMERIC:
            m = self.medians[c]
            cols.append(F.coalesce(F.col(c), F.lit(m).cast("double")) if m is not None else F.col(c))
        cols += [F.col(c).cast("double") for c in BINARY]
        for c in CATEGORICAL:
            freq = self.frequent[c]
            for lv in self.levels[c]:
                if lv == INFREQUENT:
                    # Infrequent and unseen levels share the merged indicator.
                    hit = ~F.col(c).isin(freq) if freq else F.lit(True)
                else:
                    hit = F.col(c) == lv
                cols.append(hit.cast("double"))
        return cols


def learn_features(train: DataFrame, min_frequency: float = 0.005, times: str | None = None) -> FeatureSpec:
    """Training medians and one-hot vocabularies (bounded by 1 / min_frequency levels); a row counts ``times``, once by default."""
    stats = train.agg(
        F.coalesce(F.sum(_times(times)), F.lit(0)).alias("n"),
        *[F.percentile(F.col(c), 0.5, _times(times)).alias(c) for c in NUMERIC],
    ).first()
    n = stats["n"]
    medians = {c: stats[c] for c in NUMERIC}
    pairs = F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).alias("level")) for c in CATEGORICAL])
    counts = train.select(_times(times).alias("times"), F.inline(pairs)).groupBy("col", "level").agg(F.sum("times").alias("cnt"))
    frequent_mask = F.col("cnt") >= F.lit(min_frequency * n)
    summary = counts.groupBy("col").agg(
        F.sort_array(F.collect_list(F.when(frequent_mask, F.col("level")))).alias("frequent"),
        count_true(~frequent_mask).alias("rare"),
    ).collect()
    frequent = {c: [] for c in CATEGORICAL}
    has_rare = {c: False for c in CATEGORICAL}
    for row in summary:
        frequent[row["col"]] = list(row["frequent"])
        has_rare[row["col"]] = row["rare"] > 0
    levels = {}
    for c in CATEGORICAL:
        kept = frequent[c][1:]
        levels[c] = kept + ([INFREQUENT] if has_rare[c] else [])
    return FeatureSpec(medians, levels, has_rare, frequent)


def _logistic_terms():
    """Weighted log-loss of some rows with its gradient and Hessian; made here, so that it ships by value to Python workers."""

    def terms(x, y, w, beta):
        z = x @ beta
        prob = 0.5 * (1.0 + np.tanh(0.5 * z))
        hessian = (x * (w * prob * (1.0 - prob))[:, None]).T @ x
        return float(np.sum(w * (np.logaddexp(0.0, z) - y * z))), x.T @ (w * (prob - y)), hessian

    return terms


def _partial_terms(terms, at: list[float]):
    """Sums of ``terms`` over the rows of each partition."""

    def run(batches):
        theta = np.asarray(at, dtype=float)
        p = len(theta)
        loss, g, h = 0.0, np.zeros(p), np.zeros((p, p))
        for batch in batches:
            if batch.num_rows:
                x, y, w = (batch.column(c) for c in ("x", "y", "w"))
                x = x.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                parts = terms(x, y.to_numpy(zero_copy_only=False), w.to_numpy(zero_copy_only=False), theta)
                loss, g, h = loss + parts[0], g + parts[1], h + parts[2]
        yield pa.RecordBatch.from_pydict({"g": [g.tolist()], "h": [h.ravel().tolist()], "loss": [loss]})

    return run


def _summer():
    """Partial-sum reducer; built by a factory so it ships by value to Python workers."""

    def run(batches):
        g = h = None
        loss = 0.0
        for pdf in batches:
            for gi, hi, li in zip(pdf["g"], pdf["h"], pdf["loss"]):
                g = np.asarray(gi) if g is None else g + np.asarray(gi)
                h = np.asarray(hi) if h is None else h + np.asarray(hi)
                loss += li
        if g is not None:
            yield pd.DataFrame({"g": [g.tolist()], "h": [h.tolist()], "loss": [loss]})

    return run


def newton_minimise(
    rows: DataFrame, terms, start: Sequence[float], extra: tuple[float, float] | None = None,
    max_iter: int = 60, tol: float = 1e-14, combine_width: int = 32,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Minimise ½‖β‖² + Σ terms(x, y, w, β) by damped Newton steps.

    ``rows`` holds ``x`` (array of doubles), ``y`` and ``w``; ``terms`` gives the loss of
    some rows with its gradient and Hessian. With ``extra``, the last parameter isn't
    penalised and stays within these bounds. Returns the parameters, the objective and its
    Hessian there. Each evaluation is one distributed pass: every task reduces its rows to
    a gradient, a Hessian (size fixed by the feature count, not the data) and a loss; the
    partials are summed in a second small stage of at most ``combine_width``
    tasks before the driver solves the p × p system. It ends when a step would lower the
    objective by less than the share ``tol`` of it: that last step squares what is left of
    the error, and rounding in sums over very many rows can't hold it up. Raises an error
    if it does not converge.
    """
    p = len(start)
    penalised = np.ones(p)
    if extra:
        penalised[-1] = 0.0
    schema = "g array<double>, h array<double>, loss double"

    def evaluate(theta):
        partials = rows.mapInArrow(_partial_terms(terms, theta.tolist()), schema)
        total = partials.repartition(combine_width).mapInPandas(_summer(), schema).collect()
        g = np.sum([np.asarray(r["g"]) for r in total], axis=0) + penalised * theta
        h = np.sum([np.asarray(r["h"]) for r in total], axis=0).reshape(p, p) + np.diag(penalised)
        return sum(r["loss"] for r in total) + 0.5 * float(penalised @ theta**2), g, h

    def bounded(theta):
        if extra:
            theta[-1] = min(max(theta[-1], extra[0]), extra[1])
        return theta

    theta = np.asarray(start, dtype=float)
    obj, g, h = evaluate(theta)
    for _ in range(max_iter):
        # At a bound that the objective pushes against, the extra parameter stays.
        held = extra is not None and ((theta[-1] <= extra[0] and g[-1] >= 0) or (theta[-1] >= extra[1] and g[-1] <= 0))
        n, step, damping = p - held, np.zeros(p), 0.0
        while damping or np.linalg.eigvalsh(h[:n, :n])[0] <= 0:  # not convex here
            damping = max(4 * damping, 1e-6 * np.abs(np.diag(h)).max())
            if np.linalg.eigvalsh(h[:n, :n] + damping * np.eye(n))[0] > 0:
                break
        step[:n] = np.linalg.solve(h[:n, :n] + damping * np.eye(n), g[:n])
        decrease = float(g @ step)  # twice what the objective can still fall by
        if decrease <= tol * max(1.0, abs(obj)):
            theta = bounded(theta - step)
            obj, _, h = evaluate(theta)
            return theta, obj, h
        t = 1.0
        while True:
            cand = bounded(theta - t * step)
            c_obj, c_g, c_h = evaluate(cand)
            if c_obj <= obj + 1e-12 * abs(obj) or t < 1e-8:
                break
            t *= 0.5
        if t < 1e-8 and decrease > 1e-8 * max(1.0, abs(obj)):
            raise RuntimeError(f"the fit found no descent although the objective can fall by {decrease / 2:.3g}")
        theta, obj, g, h = cand, c_obj, c_g, c_h
    raise RuntimeError(f"the fit did not converge in {max_iter} iterations")


def newton_logistic(rows: DataFrame, n_features: int, max_iter: int = 60) -> tuple[list[float], np.ndarray]:
    """Coefficients that minimise ½‖β‖² + Σ w · logloss(y, x·β), and the Hessian there.

    The objective is strongly convex, so a handful of passes reaches machine precision.
    """
    beta, _, hessian = newton_minimise(rows, _logistic_terms(), np.zeros(n_features), max_iter=max_iter)
    return beta.tolist(), hessian


@contextmanager
def model_rows(
    frame: DataFrame, spec: FeatureSpec, label: Column, weight: Column, times: str | None = None
) -> Iterator[DataFrame]:
    """Features with a one for the intercept, label and weight, as the solvers read them.

    Rows alike in all of these count as one with their weights added up; ``times`` names the
    column that says how many each row stands for, if that is done. They are kept as
    they are in ``frame`` while the solver runs; indicators, many times larger, are made in
    every pass.
    """
    keys = [*FEATURES, label.cast("double").alias("y"), weight.cast("double").alias("each")]
    alike = frame.select(*keys, F.col(times).alias("times")) if times else frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("times"))
    alike.persist()
    try:
        yield alike.select(F.array(*spec.columns(), F.lit(1.0)).alias("x"), "y", (F.col("each") * F.col("times")).alias("w"))
    finally:
        alike.unpersist()


def fit_penalised_logistic(
    train: DataFrame, spec: FeatureSpec, label: str, weight: str, ids: Sequence[str] = ID_COLS,
    solver: str = "newton", max_iter: int = 1000, tol: float = 1e-10, times: str | None = None,
) -> tuple[list[float], float]:
    """Weighted logistic regression with an L2 penalty on all coefficients, intercept included.

    Minimises ½‖w‖² + ½b² + Σ weight · logloss. The default solver is
    :func:`newton_logistic`, exact to machine precision in a few passes; the
    feature count is bounded by the vocabulary rule, so its Hessian is small.
    ``solver="lbfgs"`` uses MLlib instead, for feature spaces too wide for a
    Hessian; it takes every row once. ``times`` is as in :func:`model_rows`.
    """
    if solver == "newton":
        with model_rows(train, spec, F.col(label), F.col(weight), times) as rows:
            beta, _ = newton_logistic(rows, len(spec.names()) + 1)
        return beta[:-1], beta[-1]
    if times:
        raise ValueError("this solver takes every row once")
    return _fit_mllib(train, spec, label, weight, ids, max_iter, tol)


def _fit_mllib(
    train: DataFrame, spec: FeatureSpec, label: str, weight: str, ids: Sequence[str], max_iter: int, tol: float
) -> tuple[list[float], float]:
    """The same objective with MLlib's L-BFGS. MLlib leaves its own intercept
    unpenalised, so the intercept is a feature of ones. MLlib also ignores a
    constant feature, so about half the rows are reflected to (−x, 1 − y),
    which leaves every row's loss unchanged while the ones-column varies.
    With weights summing to n, the penalty is ``regParam = 1 / n``.
    """
    flip = (F.xxhash64(F.lit(7), *[F.col(c) for c in ids]) % 2) == 0
    sign = F.when(flip, F.lit(-1.0)).otherwise(F.lit(1.0))
    feats = spec.columns()
    names = [f"f{i}" for i in range(len(feats))]
    rows = train.select(
        *[(f * sign).alias(n) for f, n in zip(feats, names)],
        sign.alias("bias"),
        F.when(flip, 1.0 - F.col(label)).otherwise(F.col(label).cast("double")).alias("y"),
        F.col(weight).alias("w"),
    )
    total_weight = rows.agg(F.sum("w")).first()[0]
    assembled = VectorAssembler(inputCols=names + ["bias"], outputCol="features", handleInvalid="keep").transform(rows)
    lr = LogisticRegression(
        featuresCol="features", labelCol="y", weightCol="w", regParam=1.0 / total_weight,
        elasticNetParam=0.0, standardization=False, fitIntercept=False, maxIter=max_iter, tol=tol,
    )
    model = lr.fit(assembled)
    coef = list(model.coefficients.toArray())
    return coef[:-1], coef[-1]


def linear_score(spec: FeatureSpec, coefs: Sequence[float], intercept: float) -> Column:
    z = F.lit(float(intercept))
    for f, w in zip(spec.columns(), coefs):
        z = z + f * float(w)
    return z


def probability(z: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-z))


# ------------------------------------------------------------------ evaluation

def _score_buckets(scores: DataFrame, part: Sequence[str], score: str = "probability") -> DataFrame:
    """Distinct scores per partition with their positives and negatives, the counts
    strictly above each score and the number of distinct scores above it.

    Two levels: per-bucket totals (at most 2^16 buckets per partition) give
    each bucket's offset, and a window inside each bucket adds the rest.
    """
    n_buckets = 1 << BUCKET_BITS
    per_score = scores.groupBy(*part, score).agg(
        count_true(F.col("label") == 1).alias("pos"), count_true(F.col("label") == 0).alias("neg")
    )
    per_score = per_score.withColumn(
        "__b", F.least(F.floor(F.col(score) * n_buckets), F.lit(n_buckets - 1)).cast("int")
    )
    buckets = per_score.groupBy(*part, "__b").agg(
        F.sum("pos").alias("bp"), F.sum("neg").alias("bn"), F.count(F.lit(1)).alias("bd")
    )
    higher = Window.partitionBy(*part).orderBy(F.desc("__b")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        *part, "__b",
        F.coalesce(F.sum("bp").over(higher), F.lit(0)).alias("pos_before_bucket"),
        F.coalesce(F.sum("bn").over(higher), F.lit(0)).alias("neg_before_bucket"),
        F.coalesce(F.sum("bd").over(higher), F.lit(0)).alias("scores_before_bucket"),
    )
    in_bucket = Window.partitionBy(*part, "__b").orderBy(F.desc(score))
    inner = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
    withinb = per_score.select(
        *part, score, "pos", "neg", "__b",
        F.coalesce(F.sum("pos").over(inner), F.lit(0)).alias("pos_in"),
        F.coalesce(F.sum("neg").over(inner), F.lit(0)).alias("neg_in"),
        (F.row_number().over(in_bucket) - 1).alias("scores_in"),
    )
    out = withinb.join(buckets, [*part, "__b"])
    totals = scores.groupBy(*part).agg(
        count_true(F.col("label") == 1).alias("P"),
        count_true(F.col("label") == 0).alias("N"),
        F.count_distinct(score).alias("D"),
    )
    return out.select(
        *part, score, "pos", "neg",
        (F.col("pos_before_bucket") + F.col("pos_in")).alias("pos_above"),
        (F.col("neg_before_bucket") + F.col("neg_in")).alias("neg_above"),
        (F.col("scores_before_bucket") + F.col("scores_in")).cast("bigint").alias("scores_above"),
    ).join(totals, list(part))


def roc_curve(scores: DataFrame, part: Sequence[str] = ("outcome",)) -> DataFrame:
    """(threshold, fpr, tpr) per distinct score descending, after a (0, 0) start point."""
    s = _score_buckets(scores, part)
    tp = F.col("pos_above") + F.col("pos")
    fp = F.col("neg_above") + F.col("neg")
    pts = s.select(*part, (F.col("scores_above") + 1).alias("point"), F.col("probability").alias("threshold"),
                   safe_divide(fp, "N").alias("fpr"), safe_divide(tp, "P").alias("tpr"))
    start = scores.select(*part).distinct().select(
        *part, F.lit(0).cast("bigint").alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
    )
    return start.unionByName(pts)


def pr_curve(scores: DataFrame, part: Sequence[str] = ("outcome",)) -> DataFrame:
    """(threshold, precision, recall) per distinct score descending, then (recall 0, precision 1)."""
    s = _score_buckets(scores, part)
    tp = F.col("pos_above") + F.col("pos")
    allr = tp + F.col("neg_above") + F.col("neg")
    pts = s.select(*part, F.col("scores_above").alias("point"), F.col("probability").alias("threshold"),
                   safe_divide(tp, allr).alias("precision"), safe_divide(tp, "P").alias("recall"))
    end = scores.groupBy(*part).agg(F.count_distinct("probability").cast("bigint").alias("point")).select(
        *part, "point", F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
    )
    return pts.unionByName(end)


def roc_auc(scores: DataFrame, part: Sequence[str] = ("outcome",)) -> DataFrame:
    """P(random positive outscores random negative), ties half; NULL if a class is empty."""
    s = _score_buckets(scores, part)
    pairs = F.col("neg") * (F.col("pos_above") + F.col("pos") / 2.0)
    agg = s.groupBy(*part).agg(F.sum(pairs).alias("u"), F.first("P").alias("P"), F.first("N").alias("N"))
    return agg.select(*part, safe_divide(F.col("u"), F.col("P") * F.col("N")).alias("roc_auc"))


def average_precision(scores: DataFrame, part: Sequence[str] = ("outcome",)) -> DataFrame:
    """Σ over distinct scores of recall gain × precision; NULL with no positives."""
    s = _score_buckets(scores, part)
    tp = F.col("pos_above") + F.col("pos")
    allr = tp + F.col("neg_above") + F.col("neg")
    term = safe_divide(F.col("pos"), F.col("P")) * safe_divide(tp, allr)
    agg = s.groupBy(*part).agg(F.sum(term).alias("ap"), F.first("P").alias("P"))
    return agg.select(*part, F.when(F.col("P") > 0, F.col("ap")).alias("average_precision"))


def confusion(scores: DataFrame, part: Sequence[str] = ("outcome",)) -> DataFrame:
    """All four actual × predicted cells per partition, zeros included."""
    cells = []
    aggs = []
    for a in (0, 1):
        for p in (0, 1):
            name = f"c{a}{p}"
            aggs.append(count_true((F.col("label") == a) & (F.col("prediction") == p)).alias(name))
            cells.append(F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(name).alias("rows")))
    return scores.groupBy(*part).agg(*aggs).select(*part, F.inline(F.array(*cells)))


def classification_metrics(scores: DataFrame, part: Sequence[str] = ("outcome",)) -> DataFrame:
    c = scores.groupBy(*part).agg(
        count_true((F.col("label") == 1) & (F.col("prediction") == 1)).alias("tp"),
        count_true((F.col("label") == 0) & (F.col("prediction") == 1)).alias("fp"),
        count_true((F.col("label") == 0) & (F.col("prediction") == 0)).alias("tn"),
        count_true((F.col("label") == 1) & (F.col("prediction") == 0)).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(x).cast("double") for x in ("tp", "fp", "tn", "fn"))
    precision = F.coalesce(safe_divide(tp, tp + fp), F.lit(0.0))
    recall = F.coalesce(safe_divide(tp, tp + fn), F.lit(0.0))
    f1 = F.coalesce(safe_divide(2.0 * precision * recall, precision + recall), F.lit(0.0))
    return c.select(
        *part,
        safe_divide(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        ((recall + safe_divide(tn, tn + fp)) / 2.0).alias("balanced_accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
    )


def coefficient_rows(outcome: str, spec: FeatureSpec, coefs: Sequence[float]) -> list[tuple]:
    return [(outcome, n, float(w)) for n, w in zip(spec.names(), coefs)]


def with_odds(coefs: DataFrame) -> DataFrame:
    return coefs.withColumns(
        {
            "odds_ratio": clipped_exp(F.col("coefficient")),
            "direction": F.when(F.col("coefficient") > 0, F.lit("raises")).otherwise(F.lit("lowers")),
        }
    )


def extreme_coefficients(coefs: DataFrame, k: int = 4) -> DataFrame:
    """Top and bottom k per outcome (ties by feature), deduplicated, ordered."""
    hi = F.row_number().over(Window.partitionBy("outcome").orderBy(F.desc("coefficient"), "feature"))
    lo = F.row_number().over(Window.partitionBy("outcome").orderBy(F.asc("coefficient"), "feature"))
    top = coefs.where(F.lit(True)).withColumn("__r", hi).where(F.col("__r") <= k).drop("__r")
    bottom = coefs.withColumn("__r", lo).where(F.col("__r") <= k).drop("__r")
    return top.unionByName(bottom).dropDuplicates(["outcome", "feature"]).orderBy("outcome", F.desc("coefficient"))
