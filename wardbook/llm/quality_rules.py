"""Filter documents, keeping those that are mostly content rather than boilerplate.

Two base rules reject texts that are too short or too repetitive. For the rest, a conditional
random field (CRF) labels each line based on its surface features, whether it recurs across the
corpus, and its neighbours. The fraction of characters in content lines determines whether a
document is kept. The CRF can be trained on hand-labelled lines or with weak supervision, where
heuristics label the unambiguous lines of the corpus and leave the rest unlabelled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.llm import crf, jobs, ragged
from wardbook.llm.jobs import CHUNK_BYTES, Batches
from wardbook.llm.notices import find_boilerplate_lines, with_boilerplate_lines
from wardbook.llm.text_measures import CharKind, TextMeasures, share

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

CONTENT, BOILERPLATE = 0, 1

# Prior weight of each line feature before training, as log-odds of boilerplate.
PRIOR_WEIGHTS = {
    "constant": 1.0,
    "log_words": -0.8,
    "ends_sentence": -1.5,
    "at_edge": 0.5,
    "is_repeat": 8.0,
    "is_notice": 20.0,
    "few_letters": 30.0,
    "symbol_share": 50.0,
    "capital_share": 8.0,
    "digit_share": 4.0,
    "exclamation_share": 10.0,
    "repeated_share": 1.0,
}
PRIOR_MODEL = crf.LinearChainCRF(
    np.array([*PRIOR_WEIGHTS.values()]), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

LINES_PER_EXAMPLE = 16

_VERDICT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, content_share double, boilerplate_lines array<long>
"""


class _LineFeatures:
    """CRF input features for the lines that contain at least one word."""

    def __init__(self, measures: TextMeasures, is_notice: np.ndarray) -> None:
        self.among_all = line_idx = np.flatnonzero(measures.line_has_words)
        self.offsets = np.searchsorted(line_idx, measures.line_offsets)
        self.owners = ragged.owners(self.offsets)
        self.numbers = line_idx - measures.line_offsets[self.owners]

        char_counts = measures.line_kinds[line_idx]
        n_words = np.diff(measures.line_word_offsets)[line_idx]
        self.n_chars = char_counts.sum(axis=1)
        n_repeat_words = ragged.row_sums(
            measures.in_repeated_window, measures.line_word_offsets
        )[line_idx]
        is_first_line = ragged.run_start_mask(self.owners)
        features = {
            "constant": np.ones(len(line_idx)),
            "log_words": np.log(n_words),
            "ends_sentence": measures.line_ends_sentence[line_idx],
            "at_edge": is_first_line | np.roll(is_first_line, -1),
            "is_repeat": measures.line_is_repeat[line_idx],
            "is_notice": is_notice[line_idx],
            "few_letters": 2
            * (char_counts[:, CharKind.LETTER] + char_counts[:, CharKind.CAPITAL])
            < self.n_chars,
            "symbol_share": share(char_counts[:, CharKind.SYMBOL], self.n_chars),
            "capital_share": share(char_counts[:, CharKind.CAPITAL], self.n_chars),
            "digit_share": share(char_counts[:, CharKind.DIGIT], self.n_chars),
            "exclamation_share": share(
                char_counts[:, CharKind.EXCLAMATION], self.n_chars
            ),
            "repeated_share": n_repeat_words / n_words,
        }
        self.features = np.column_stack([features[name] for name in PRIOR_WEIGHTS])


def extract_line_features(docs: DataFrame, known_boilerplate: DataFrame) -> DataFrame:
    """Return ``doc_id``, 0-based ``line_no``, ``line`` and ``features`` for each line with words."""
    docs, match_boilerplate = with_boilerplate_lines(
        docs.select("doc_id", "text"), known_boilerplate
    )

    def explode_lines(batches: Batches) -> Batches:
        for batch in ragged.split_batches_by_size(batches, "text", CHUNK_BYTES):
            measures = TextMeasures(batch["text"])
            lines = _LineFeatures(
                measures, match_boilerplate(measures.lines, batch["notices"])
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(lines.owners),
                    "line_no": lines.numbers,
                    "line": measures.lines.take(lines.among_all),
                    "features": jobs.matrix_to_list_column(lines.features),
                }
            )

    schema = "doc_id long, line_no long, line binary, features array<double>"
    typed_docs = docs.withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "text": jobs.text_bytes()}
    )
    lines = jobs.map_batches(typed_docs, explode_lines, schema)
    return lines.withColumn("line", F.rtrim(F.col("line").cast("string"), F.lit("\n")))


def add_weak_labels(lines: DataFrame) -> DataFrame:
    """Add a heuristic ``label`` to ``extract_line_features`` output, null where no rule matches."""
    features = {
        name: F.col("features")[index] for index, name in enumerate(PRIOR_WEIGHTS)
    }
    is_boilerplate = (
        (features["is_notice"] == 1)
        | (features["few_letters"] == 1)
        | (features["is_repeat"] == 1)
        | (features["symbol_share"] > 0.1)
        | (features["capital_share"] > 0.5)
    )
    is_prose = (features["ends_sentence"] == 1) | (features["log_words"] > math.log(20))
    label = F.when(is_boilerplate, BOILERPLATE).when(is_prose, CONTENT)
    return lines.withColumn("label", label)


def fit_line_model(
    labelled_lines: DataFrame, max_examples: int = 4000
) -> crf.LinearChainCRF:
    """Fit the CRF on ``extract_line_features`` output with an added ``label`` column.

    A label is CONTENT, BOILERPLATE, or null if unknown. Each example is a sequence of up to 16
    consecutive lines. At most ``max_examples`` are sampled by hash and collected to the driver for
    training. Return the prior model if there are no examples.
    """
    label = F.coalesce(F.col("label").cast("int"), F.lit(crf.UNKNOWN_LABEL)).alias(
        "label"
    )
    lines = F.sort_array(F.collect_set(F.struct("line_no", "features", label))).alias(
        "lines"
    )
    chunk_index = F.floor(F.col("line_no") / LINES_PER_EXAMPLE)
    examples = (
        labelled_lines.filter(F.isnotnull("doc_id"))
        .groupBy("doc_id", chunk_index)
        .agg(lines)
    )
    sample = (
        examples.select("lines")
        .orderBy(F.xxhash64("lines"))
        .limit(max_examples)
        .toArrow()
    )
    if sample.num_rows == 0:
        return PRIOR_MODEL
    sample = ragged.whole(sample["lines"])
    features, labels = (sample.flatten().field(name) for name in ("features", "label"))
    offsets = ragged.lengths_to_offsets(sample.value_lengths().to_numpy())
    return crf.fit(
        jobs.list_column_to_matrix(features), offsets, labels.to_numpy(), PRIOR_MODEL
    )


def fit_weakly_supervised_line_model(
    docs: DataFrame, known_boilerplate: DataFrame | None = None, sample_size: int = 2000
) -> crf.LinearChainCRF:
    """Fit the CRF on weakly labelled lines from about ``sample_size`` documents.

    If ``known_boilerplate`` is not provided, it is computed from all of ``docs``.
    """
    n_buckets = 1 << 40
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets))
    sample = docs.filter(hash_bucket < n_buckets * sample_size / max(docs.count(), 1))
    labelled_lines = add_weak_labels(
        extract_line_features(sample, known_boilerplate or find_boilerplate_lines(docs))
    )
    return fit_line_model(labelled_lines, max_examples=2 * sample_size)


def _evaluate_rules(
    measures: TextMeasures,
    lines: _LineFeatures,
    model: crf.LinearChainCRF,
    min_content_share: float,
) -> pa.RecordBatch:
    char_counts = ragged.row_sums(measures.line_kinds, measures.line_offsets)
    n_words = np.diff(measures.word_offsets)
    word_chars = char_counts.sum(axis=1)
    n_repeat_words = ragged.row_sums(measures.in_repeated_window, measures.word_offsets)
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )

    is_boilerplate = crf.viterbi(model, lines.features, lines.offsets)
    content_share = share(
        ragged.row_sums(lines.n_chars * ~is_boilerplate, lines.offsets), word_chars
    )
    boilerplate_lines = ragged.lists(
        lines.numbers[is_boilerplate],
        ragged.lengths_to_offsets(is_boilerplate)[lines.offsets],
    )
    return pa.record_batch(
        {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": char_counts[:, CharKind.SYMBOL],
            "n_dup_lines": ragged.row_sums(
                measures.line_is_repeat, measures.line_offsets
            ),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= min_content_share),
            "content_share": content_share,
            "boilerplate_lines": boilerplate_lines,
        }
    )


def _compute_nested_verdicts(
    docs: DataFrame,
    model: crf.LinearChainCRF,
    known_boilerplate: DataFrame | None,
    min_content_share: float,
) -> DataFrame:
    nested_docs, match_boilerplate = with_boilerplate_lines(
        jobs.nest_document(docs), known_boilerplate or find_boilerplate_lines(docs)
    )

    def evaluate_batch(texts: pa.Array, doc_boilerplate: pa.Array) -> pa.RecordBatch:
        measures = TextMeasures(texts)
        lines = _LineFeatures(
            measures, match_boilerplate(measures.lines, doc_boilerplate)
        )
        return _evaluate_rules(measures, lines, model, min_content_share)

    return jobs.with_text_metrics(
        nested_docs, evaluate_batch, _VERDICT_SCHEMA, "notices"
    )


def apply_quality_rules(
    docs: DataFrame,
    model: crf.LinearChainCRF,
    known_boilerplate: DataFrame | None = None,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add document-level text metrics, ``boilerplate_lines``, and the ``kept`` flag.

    The metrics count words (``n_words``), characters in words (``word_chars``), symbols
    (``n_symbols``), duplicates of earlier lines (``n_dup_lines``), and words in repeated trigrams
    (``n_repeat_words``). ``base_failed`` flags texts with too few words or too many repeated ones.
    The rest are kept if their ``content_share`` is at least ``min_content_share``. If
    ``known_boilerplate`` is not provided, it is computed from ``docs``.

    Null and empty texts have all-zero metrics and fail. A line whose label scores tie is content.
    Long texts are not truncated; prose needs about seven times its size in memory, and very short
    lines need more. Duplicate rows get the same verdict and do not make a line count as recurring
    boilerplate. Empty input returns no rows. Other columns are preserved, unless an output column
    has the same name.
    """
    verdicts = _compute_nested_verdicts(
        docs, model, known_boilerplate, min_content_share
    )
    return jobs.unnest_document(verdicts, *StructType.fromDDL(_VERDICT_SCHEMA).names)


def filter_by_quality_rules(
    docs: DataFrame,
    model: crf.LinearChainCRF,
    known_boilerplate: DataFrame | None = None,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with all columns unchanged."""
    return jobs.unnest_document(
        _compute_nested_verdicts(
            docs, model, known_boilerplate, min_content_share
        ).filter("kept")
    )
