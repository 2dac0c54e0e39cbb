"""Train and apply a calibrated quality classifier using labelled documents.

Each text is reduced to language-independent statistics. Random Fourier features (Rahimi and
Recht, 2007) approximate a Gaussian kernel over them with a fixed number of columns, so kernel ridge
regression needs only one small system of normal equations, summed over all partitions. Isotonic
regression on the leave-one-out scores then maps a ridge score to a probability.

Far from the training data, a kernel model reverts to the base rate of good documents. To counter
this, the probability decays to 0 for texts with out-of-distribution spelling, such as hex dumps.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm import jobs, ragged
from wardbook.llm.text_measures import CharKind, TextMeasures, share
from wardbook.workspace import scratch_folder

# Bin width for ridge scores during calibration. Binning limits the data collected to the driver.
CALIBRATION_STEP = 0.002

# Floor on standard deviations, so that a near-constant training statistic cannot blow up distances.
MIN_STD_DEV = 0.05

# Indices of the spelling statistics: mean word length and the fraction of each character class.
SPELLING_FEATURE_INDICES = [1, *range(3, 11)]

# Scores decay once a spelling statistic is this many standard deviations from the positive-class mean.
MAX_INLIER_STD_DEVS = 10


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of statistics per UTF-8 text. A text without words gets all zeros."""
    measures = TextMeasures(texts)

    def sum_over_words(values: np.ndarray) -> np.ndarray:
        return ragged.row_sums(values, measures.word_offsets)

    def sum_over_lines(values: np.ndarray) -> np.ndarray:
        return ragged.row_sums(values, measures.line_offsets)

    char_counts = sum_over_lines(measures.line_kinds)
    n_chars = char_counts.sum(axis=1)
    n_words = np.diff(measures.word_offsets)
    n_lines = sum_over_lines(measures.line_has_words)
    term_counts, vocab_offsets = measures.word_uses
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(share(n_chars, n_words)),
            np.log1p(share(n_words, n_lines)),
            np.sqrt(
                share(
                    char_counts[:, CharKind.LETTER : CharKind.FURTHER_BYTE],
                    n_chars[:, None],
                )
            ),
            share(np.diff(vocab_offsets), n_words),
            np.sqrt(
                share(
                    ragged.row_sums(term_counts * (term_counts - 1), vocab_offsets),
                    n_words * n_words,
                )
            ),
            share(sum_over_words(~ragged.run_start_mask(measures.word_codes)), n_words),
            share(sum_over_words(measures.in_repeated_window), n_words),
            share(sum_over_lines(measures.line_is_repeat), n_lines),
            share(sum_over_lines(measures.line_ends_sentence), n_lines),
        ]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose dot products approximate a Gaussian kernel of given bandwidths."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        normal_samples = np.random.default_rng(seed).standard_normal(
            (len(bandwidths), n_features // 2)
        )
        return cls(normal_samples / bandwidths[:, None])

    def __len__(self) -> int:
        return 2 * self.frequencies.shape[1]

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = statistics @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(angles.shape[1])


@dataclass(frozen=True)
class InlierEnvelope:
    """Positive-class means and standard deviations of the ``SPELLING_FEATURE_INDICES`` statistics."""

    means: np.ndarray
    spreads: np.ndarray

    def familiarity(self, statistics: np.ndarray) -> np.ndarray:
        """Return an inlier weight: 1 inside the envelope, with Gaussian decay outside it."""
        excess_z = (
            np.abs(statistics[:, SPELLING_FEATURE_INDICES] - self.means) / self.spreads
            - MAX_INLIER_STD_DEVS
        )
        return np.exp(-(np.maximum(excess_z, 0) ** 2).sum(axis=1) / 2)


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with the base rate as its intercept, and a piecewise linear calibration curve.

    ``envelope`` is None unless the training data contains both classes.
    """

    features: FourierFeatures
    weights: np.ndarray
    base_rate: float
    knots: np.ndarray
    probabilities: np.ndarray
    envelope: InlierEnvelope | None = None

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        ridge_scores = self.base_rate + self.features(statistics) @ self.weights
        calibrated = np.interp(ridge_scores, self.knots, self.probabilities)
        return (
            calibrated * self.envelope.familiarity(statistics)
            if self.envelope
            else calibrated
        )


def fit_isotonic_regression(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit non-decreasing values to ``totals / counts`` with the pool adjacent violators algorithm."""
    pools: list[tuple[float, float, int]] = []
    for total, count in zip(totals.tolist(), counts.tolist()):
        size = 1
        while pools and pools[-1][0] * count >= total * pools[-1][1]:
            total, count, size = (
                sum(pair) for pair in zip(pools.pop(), (total, count, size))
            )
        pools.append((total, count, size))
    return np.repeat(
        [total / count for total, count, _ in pools], [pool[2] for pool in pools]
    )


def _fit_calibration_curve(scored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    clipped_score = F.least(F.greatest("ridge", F.lit(-1.0)), F.lit(2.0))
    bins = scored.groupBy(F.round(clipped_score / CALIBRATION_STEP).alias("step"))
    bin_totals = bins.agg(F.sum("label").alias("good"), F.count("*").alias("all"))
    bin_totals = bin_totals.toArrow().sort_by("step")
    probabilities = fit_isotonic_regression(
        bin_totals["good"].to_numpy(), bin_totals["all"].to_numpy()
    )
    return bin_totals["step"].to_numpy() * CALIBRATION_STEP, probabilities


def _fit_envelope(positives: DataFrame) -> InlierEnvelope:
    columns = [F.col("statistics")[index] for index in SPELLING_FEATURE_INDICES]
    means, std_devs = positives.agg(
        *(F.array(*map(f, columns)) for f in (F.avg, F.stddev_pop))
    ).first()
    return InlierEnvelope(np.array(means), np.maximum(std_devs, MIN_STD_DEV))


def _fit_model(
    examples: DataFrame, n_features: int, penalty: float, seed: int
) -> QualityModel:
    n_statistics = compute_text_statistics(pa.array([b""])).shape[1]
    std_devs = [
        F.stddev_pop(F.col("statistics")[index]) for index in range(n_statistics)
    ]
    base_rate, *std_devs = examples.agg(F.avg("label"), *std_devs).first()
    bandwidths = math.sqrt(n_statistics) * np.array(
        [max(s or 0, MIN_STD_DEV) for s in std_devs]
    )
    feature_map = FourierFeatures.draw(bandwidths, n_features, seed)
    if base_rate is None:
        return QualityModel(
            feature_map, np.zeros(len(feature_map)), 0.5, np.zeros(1), np.full(1, 0.5)
        )

    def accumulate_equations(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        features = feature_map(jobs.list_column_to_matrix(batch["statistics"]))
        acc += features.T @ np.column_stack(
            [features, batch["label"].to_numpy() - base_rate]
        )

    equations = jobs.aggregate_matrix(
        examples, (len(feature_map), len(feature_map) + 1), accumulate_equations
    )
    # Avoid ``inv``: OpenBLAS's threaded LU can hang in a process that has forked, as PySpark's has.
    inverse = np.linalg.pinv(
        equations[:, :-1] + penalty * np.eye(len(feature_map)), hermitian=True
    )
    weights = inverse @ equations[:, -1]

    def predict_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.RecordBatch:
        features = feature_map(jobs.list_column_to_matrix(statistics))
        leverage = ((features @ inverse) * features).sum(axis=1)
        score_without_self = features @ weights - leverage * (
            labels.to_numpy() - base_rate
        )
        return pa.record_batch(
            {"ridge": base_rate + score_without_self / (1 - leverage)}
        )

    scored = jobs.with_computed_columns(
        examples, predict_leave_one_out, "ridge double", "statistics", "label"
    )
    envelope = (
        _fit_envelope(examples.filter("label > 0")) if 0 < base_rate < 1 else None
    )
    return QualityModel(
        feature_map, weights, base_rate, *_fit_calibration_curve(scored), envelope
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on every document whose ``doc_id`` is in ``labels`` with a ``quality`` of 0 or 1.

    Features come from the text only. Null or invalid labels are ignored, and multiple labels for
    one id are averaged. With a single class, the model always predicts that class. With no labelled
    documents, every score is 0.5.
    """

    def compute_statistics(texts: pa.Array) -> pa.RecordBatch:
        return pa.record_batch(
            {"statistics": jobs.matrix_to_list_column(compute_text_statistics(texts))}
        )

    quality = F.col("quality").cast("double")
    mean_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(quality).alias("label"))
    )
    # Compute statistics before the join to avoid shuffling the texts.
    with_statistics = jobs.with_text_metrics(
        docs, compute_statistics, "statistics array<double>"
    )
    examples = (
        with_statistics.select("doc_id", "statistics")
        .join(mean_labels, "doc_id")
        .drop("doc_id")
    )
    with scratch_folder(docs.sparkSession, "quality") as scratch_dir:
        return _fit_model(
            jobs.materialize(examples, scratch_dir), n_features, penalty, seed
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that the whole text is of good quality.

    Null and empty texts are treated as having no words and score 0, unless the positive examples
    were similar. Long texts are not truncated; prose needs about seven times its size in memory.
    Identical texts and duplicate rows get the same score, and empty input returns no rows. No
    shuffle is needed. Other columns are preserved, but an existing ``score`` is replaced.
    """

    def score_batch(texts: pa.Array) -> pa.RecordBatch:
        return pa.record_batch(
            {"score": model.probability(compute_text_statistics(texts)).round(9)}
        )

    return jobs.with_text_metrics(docs, score_batch, "score double")


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged."""
    scored = score_quality(jobs.nest_document(docs), model)
    return jobs.unnest_document(scored.filter(F.col("score") >= threshold))
