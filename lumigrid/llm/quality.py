"""Quality filtering: fixed length and repetition rules, followed by isolation forests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.distribution import lookup_wide
from lumigrid.llm.corpus import (
    materialize_narrow,
    make_text_udf,
    read_table,
    small_arrow_batches,
)
from lumigrid.llm.isolation_forest import IsolationForest
from lumigrid.llm.words import (
    NEWLINE,
    TokenizedTexts,
    binary_array,
    mix64,
    run_start_mask,
)
from lumigrid.session import materialize

Counts = dict[str, np.ndarray]

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_symbol_words",
    "n_letterless_words",
)
# (numerator, denominator) features for each forest. Ratios do not grow with text length, so length
# alone is never anomalous. Groups are scored separately because rare but harmless values in one
# would add noise to the other's scores.
FEATURE_GROUPS = {
    "wording": [
        ("word_chars", "n_words"),
        ("n_symbols", "word_chars"),
        ("n_symbol_words", "n_words"),
        ("n_letterless_words", "n_words"),
    ],
    "repetition": [("n_repeat_words", "n_words"), ("n_dup_lines", "n_lines")],
}
# Thresholds are multiples of 1 / SCORE_STEPS.
SCORE_STEPS = 1000

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_IS_LETTER = bytes(byte > 127 or chr(byte).isalpha() for byte in range(256))


def _count_lines(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    offsets = np.concatenate([[0], np.flatnonzero(words.data == NEWLINE) + 1])
    has_words = np.diff(np.searchsorted(words.starts, offsets)) > 0
    codes = (
        binary_array(words.data, offsets)
        .dictionary_encode()
        .indices.to_numpy()[has_words]
    )
    text_indices = (
        np.searchsorted(words.text_offsets, offsets[:-1][has_words], "right") - 1
    )
    line_counts = np.bincount(text_indices, minlength=len(words.counts))
    distinct_line_texts = np.unique(text_indices * len(offsets) + codes) // len(offsets)
    return line_counts, line_counts - np.bincount(
        distinct_line_texts, minlength=len(line_counts)
    )


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words inside a window that occurs more than once in its text."""
    text_indices, window_starts, hashes = words.windows(REPEAT_WINDOW)
    keys = hashes + mix64(text_indices)
    order = np.argsort(keys)
    duplicates = np.flatnonzero(~run_start_mask(keys[order]))
    repeated_starts = window_starts[order[np.concatenate([duplicates - 1, duplicates])]]
    covered = np.zeros(len(words.starts), dtype=bool)
    covered[np.add.outer(repeated_starts, np.arange(REPEAT_WINDOW))] = True
    return covered


def _compute_statistics(texts: pa.Array) -> Counts:
    words = TokenizedTexts.of(texts)
    data = words.data.tobytes()
    symbol_offsets = np.flatnonzero(np.frombuffer(data.translate(_IS_SYMBOL), bool))
    word_indices = np.searchsorted(words.starts, symbol_offsets, "right") - 1
    symbols_per_word = np.bincount(word_indices, minlength=len(words.starts))
    is_letter = np.frombuffer(data.translate(_IS_LETTER), bool)
    space_counts = (
        np.diff(words.text_offsets) - 1 - words.sum_per_text(words.ends - words.starts)
    )
    line_counts, duplicate_line_counts = _count_lines(words)
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).fill_null(0).to_numpy() - space_counts,
        "n_symbols": words.sum_per_text(symbols_per_word),
        "n_dup_lines": duplicate_line_counts,
        "n_repeat_words": words.sum_per_text(_in_repeated_window(words)),
        "n_lines": line_counts,
        "n_symbol_words": words.sum_per_text(symbols_per_word > 0),
        "n_letterless_words": words.sum_per_text(
            ~np.logical_or.reduceat(is_letter, words.starts)
        ),
    }


def _compute_statistics_struct(texts: pa.Array) -> pa.Array:
    counts = _compute_statistics(texts)
    return pa.StructArray.from_arrays([counts[name] for name in STATISTICS], STATISTICS)


def rule_statistics(text: Column | str) -> Column:
    """Return a struct of the ``STATISTICS`` for a text, all 0 if it is null or blank.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines
    are ignored. ``n_repeat_words`` counts the words in three-word windows that occur more than
    once in the text, including the first occurrence.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return make_text_udf(_compute_statistics_struct, schema)(text)


def fails_base_rules(stats: Column | Counts) -> Column | np.ndarray:
    """Return whether a text is too short or too repetitive, using corpus-independent limits."""
    is_repetitive = (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
    )
    return (stats["n_words"] < MIN_WORDS) | is_repetitive


def _struct_to_counts(stats: pa.StructArray) -> Counts:
    return {name: stats.field(name).to_numpy() for name in STATISTICS}


def _build_features(counts: Counts, feature_group: str) -> np.ndarray:
    ratios = [
        counts[num] / np.maximum(counts[denom], 1)
        for num, denom in FEATURE_GROUPS[feature_group]
    ]
    return np.column_stack(ratios)


@dataclass(frozen=True)
class AnomalyDetector:
    """An isolation forest for one of the ``FEATURE_GROUPS``, with its rejection threshold."""

    aspect: str
    forest: IsolationForest
    threshold: float = np.inf

    def score(self, stats: Column, upstream: Sequence[AnomalyDetector] = ()) -> Column:
        """Return the anomaly score, from 0 to 1, for a ``rule_statistics`` column.

        The score is null for rows rejected by any ``upstream`` detector. Filtering between two
        scoring UDFs instead would require a second Python worker per task.
        """

        def anomaly_score(batch: pa.Array) -> pa.Array:
            counts = _struct_to_counts(batch)
            passed = np.ones(len(batch), bool)
            for detector in upstream:
                passed &= detector.passes(counts)
            return pa.array(
                self.forest.scores(_build_features(counts, self.aspect)), mask=~passed
            )

        return F.arrow_udf(anomaly_score, "double")(stats)

    def passes(self, counts: Counts) -> np.ndarray:
        """Return whether each text's score is below the threshold."""
        return self.forest.scores(_build_features(counts, self.aspect)) < self.threshold


def calibrate_threshold(scored_df: DataFrame, max_good_loss: float) -> float:
    """Return the threshold that misclassifies the fewest rows with a ``score`` and ``good`` label.

    The fraction of good rows rejected is capped at ``max_good_loss``, and ties resolve to the
    middle threshold. Returns infinity if no threshold improves accuracy, e.g. with no bad rows.
    """
    score_bin = F.floor(F.col("score") * SCORE_STEPS)
    histogram = np.zeros((2, SCORE_STEPS + 2))
    for is_good, bin_index, row_count in (
        scored_df.groupBy("good", score_bin).count().collect()
    ):
        if bin_index is not None:
            histogram[int(is_good), bin_index] = row_count
    bad_rejected, good_rejected = histogram[:, ::-1].cumsum(axis=1)[:, ::-1]
    gain = (bad_rejected - good_rejected) * (
        good_rejected <= max_good_loss * good_rejected[0]
    )
    if gain.max() <= 0 or not good_rejected[0]:
        return np.inf
    best_bins = np.flatnonzero(gain == gain.max())
    return float(best_bins[len(best_bins) // 2] / SCORE_STEPS)


@dataclass(frozen=True)
class TrainingConfig:
    """Forest size and the maximum fraction of good rows that each detector may reject.

    Small trees prevent a cluster of similar low-quality texts from scoring as normal.
    """

    trees: int = 150
    rows_per_tree: int = 64
    max_good_loss: float = 0.005
    seed: int = 0

    @property
    def sample_rows(self) -> int:
        """The maximum number of rows in the training sample."""
        return self.trees * self.rows_per_tree


def _add_labels_and_sample_key(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Add the label as ``good`` and, for training sample candidates, a sampling key as ``draw``.

    The key is a deterministic hash of the row. If an id has several labels, the lowest is used.
    """
    row_count = docs.count()
    sample_key = F.xxhash64("doc_id", "text")
    is_candidate = F.pmod(sample_key, F.lit(max(row_count, 1))) < 2 * config.sample_rows
    keyed_df = docs.select(
        "doc_id", "text", F.when(is_candidate, sample_key).alias("draw")
    )
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    return lookup_wide(
        keyed_df, materialize_narrow(doc_labels, row_count), "doc_id", "left"
    )


def _materialize_statistics(df: DataFrame) -> DataFrame:
    with small_arrow_batches(df.sparkSession):
        return materialize(df.withColumn("stats", rule_statistics("text")).drop("text"))


def _fit_detectors_from_stats(
    stats_df: DataFrame, config: TrainingConfig
) -> list[AnomalyDetector]:
    stats = F.col("stats")
    eligible_df = stats_df.filter(~fails_base_rules(stats))
    candidates_df = (
        eligible_df.filter(F.col("draw").isNotNull()).select("draw", stats).distinct()
    )
    sample = candidates_df.orderBy("draw").limit(config.sample_rows).toArrow()
    sample = _struct_to_counts(sample["stats"].combine_chunks())

    detectors = []
    labelled_df = eligible_df.filter(F.col("good").isNotNull())
    for group in FEATURE_GROUPS:
        features = _build_features(sample, group)
        forest = IsolationForest.grow(
            features, config.trees, config.rows_per_tree, config.seed
        )
        scored_df = labelled_df.withColumn(
            "score", AnomalyDetector(group, forest).score(stats, tuple(detectors))
        )
        detectors.append(
            AnomalyDetector(
                group, forest, calibrate_threshold(scored_df, config.max_good_loss)
            )
        )
    return detectors


def fit_detectors(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> list[AnomalyDetector]:
    """Fit one detector per feature group on the rows that pass the base rules.

    Statistics are computed only for sample candidates and labelled rows. The forests are trained
    unsupervised, on a sample that is independent of partitioning. Each threshold is calibrated on
    all rows that pass the preceding detectors and have a ``quality`` (1 good, 0 bad) in ``labels``.
    """
    training_df = _add_labels_and_sample_key(docs, labels, config).dropna(
        "all", subset=["draw", "good"]
    )
    return _fit_detectors_from_stats(_materialize_statistics(training_df), config)


def score_quality(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``kept`` and anomaly scores per row.

    Null and empty texts have no words, so they fail the base rules. Identical texts get identical
    results. Only the base rules apply unless the labels include both good and bad rows. Other
    columns are ignored, and empty input returns no rows.
    """
    stats_df = _materialize_statistics(_add_labels_and_sample_key(docs, labels, config))
    stats = F.col("stats")
    detectors = {
        f"{detector.aspect}_anomaly": detector
        for detector in _fit_detectors_from_stats(stats_df, config)
    }
    scored_df = stats_df.withColumns(
        {name: detector.score(stats) for name, detector in detectors.items()}
    )
    pass_conditions = [
        F.col(name) < detector.threshold for name, detector in detectors.items()
    ]
    base_failed = fails_base_rules(stats)
    is_kept = reduce(and_, pass_conditions, ~base_failed).alias("kept")
    return scored_df.select(
        "doc_id", "stats.*", base_failed.alias("base_failed"), is_kept, *detectors
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return the rows that ``score_quality`` keeps, with all columns and without shuffling text."""
    detectors = fit_detectors(docs, labels, config)

    def passes_quality_checks(texts: pa.Array) -> pa.Array:
        counts = _compute_statistics(texts)
        pass_masks = [detector.passes(counts) for detector in detectors]
        return pa.array(reduce(and_, pass_masks, ~fails_base_rules(counts)))

    return docs.filter(make_text_udf(passes_quality_checks, "boolean")("text"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rule statistics and filtering decision for every document."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    return score_quality(docs, labels).drop(
        "n_lines", "n_symbol_words", "n_letterless_words"
    )
