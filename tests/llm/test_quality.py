"""Tests for rule statistics against a Python baseline, and isolation forests on held-out labels."""

from collections import Counter

import numpy as np
import pytest

from lumigrid.llm.corpus import read_table
from lumigrid.llm.isolation_forest import IsolationForest, mean_path_length
from lumigrid.llm.quality import (
    TrainingConfig,
    calibrate_threshold,
    score_quality,
    drop_low_quality,
    quality_rules,
)
from tests.llm.helpers import (
    assert_rows_preserved,
    row_multiset,
    documents,
    labels,
    edge_case_rows,
    generate_text,
    stored,
    split_words,
)

BASELINE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def apply_baseline_rules(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_scoring_without_labels_matches_baseline_rules(spark):
    unique_words = [f"w{i}" for i in range(100)]
    texts = [
        "a a a a",
        "x\n\n \n \nx\nx \nx\r\nx",
        "<b> 5% & #1 | *$",
        " ".join(unique_words[:49]),
        " ".join(unique_words[:50]),
        " ".join(unique_words[:75] + unique_words[:25]),
        " ".join(unique_words[:74] + unique_words[:25]),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    expected = [
        (doc_id, *apply_baseline_rules(text), not apply_baseline_rules(text)[-1])
        for doc_id, text in rows
    ]
    result = score_quality(documents(spark, rows), labels(spark, []))
    assert row_multiset(result, "doc_id", *BASELINE_COLUMNS, "kept") == Counter(
        expected
    )


def test_predictions_match_held_out_labels(spark, small_dir):
    texts = dict(stored(small_dir, "documents", "doc_id", "text"))
    label_rows = stored(small_dir, "labels", "doc_id", "quality", "toxic")
    result = score_quality(
        documents(spark, list(texts.items())), labels(spark, label_rows[::2])
    )
    rows = {row.doc_id: row for row in result.collect()}
    assert all(
        tuple(rows[key][name] for name in BASELINE_COLUMNS)
        == apply_baseline_rules(texts[key])
        for key in texts
    )
    held_out = [
        (rows[key].kept, is_good)
        for key, is_good, _ in label_rows[1::2]
        if not rows[key].base_failed
    ]
    assert np.mean([kept for kept, is_good in held_out if is_good]) >= 0.99
    assert np.mean([kept for kept, is_good in held_out if not is_good]) <= 0.1


def test_filter_drops_low_quality_and_preserves_long_texts_and_extra_columns(spark):
    good_rows = [(i, generate_text(i, 80 + i)) for i in range(150)]
    bad_rows = [(200 + i, generate_text(-i, 90).replace(" ", " | ")) for i in range(8)]
    label_rows = [(i, 1, None) for i in range(100)] + [
        (200, 0, 0),
        (201, 0, 0),
        (201, 1, 0),
    ]
    label_rows += [(None, 0, 0), (3, None, None), (3, 1, 0)]
    result = drop_low_quality(
        documents(spark, good_rows + bad_rows + edge_case_rows()),
        labels(spark, label_rows),
    )
    assert_rows_preserved(
        result,
        good_rows
        + [row for row in edge_case_rows() if not apply_baseline_rules(row[1])[-1]],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        score_quality(documents(spark, []), labels(spark, [(1, 1, 0)])).collect() == []
    )


def test_threshold_separates_classes_unless_false_positive_rate_is_too_high(spark):
    def calibrate(rows):
        return calibrate_threshold(
            spark.createDataFrame(rows, "score double, good boolean"), 0.1
        )

    assert calibrate([(0.4, True), (0.5, True), (0.7, False)]) == pytest.approx(
        0.6, abs=0.002
    )
    assert calibrate([(0.4, True), (0.9, True), (0.7, False), (0.7, False)]) == np.inf


def test_forest_scores_outlier_highest_and_identical_points_equally():
    points = np.vstack([np.random.default_rng(0).normal(size=(200, 3)), [[8, 8, 8]]])
    scores = IsolationForest.grow(points, 100, 64, 0).scores(points)
    assert scores.argmax() == 200 and np.median(scores) < 0.5 < scores[200]
    identical = np.ones((10, 2))
    assert IsolationForest.grow(identical, 5, 64, 0).scores(identical) == pytest.approx(
        0.5
    )


def test_scores_match_reference_tree_traversal():
    points = np.random.default_rng(1).integers(0, 9, (40, 3)).astype(float)
    forest = IsolationForest.grow(points, 7, len(points), 0)

    def path_length(point, tree):
        node, depth, node_points = 1, 0, points
        while depth < forest.depth and (node_points != node_points[0]).any():
            feature = forest.features[tree, node]
            split = forest.splits[tree, node]
            go_right = point[feature] > split
            node_points = node_points[(node_points[:, feature] > split) == go_right]
            node, depth = 2 * node + go_right, depth + 1
        return depth + mean_path_length(len(node_points))

    means = np.array(
        [np.mean([path_length(point, t) for t in range(7)]) for point in points]
    )
    assert forest.scores(points) == pytest.approx(
        2 ** (-means / mean_path_length(len(points)))
    )


def test_filter_matches_report_with_small_training_sample(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    labels_df = read_table(spark, small_dir, "labels")
    config = TrainingConfig(trees=4, rows_per_tree=32)
    expected_df = score_quality(docs, labels_df, config).filter("kept")
    assert row_multiset(
        drop_low_quality(docs, labels_df, config), "doc_id"
    ) == row_multiset(expected_df, "doc_id")


def test_job_scores_every_document(spark, tiny_dir):
    result = quality_rules(spark, tiny_dir)
    types = [(name, "bigint") for name in ("doc_id", *BASELINE_COLUMNS[:-1])]
    assert result.dtypes[:8] == [
        *types,
        ("base_failed", "boolean"),
        ("kept", "boolean"),
    ]
    assert row_multiset(result, "doc_id") == Counter(
        stored(tiny_dir, "documents", "doc_id")
    )
