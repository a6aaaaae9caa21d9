"""Test ordinal regression against known parameters and held-out labels. Insults are synthetic."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lumigrid.llm import toxicity
from lumigrid.llm.ordinal import fit_ordinal
from lumigrid.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.helpers import (
    row_multiset,
    documents,
    labels,
    edge_case_rows,
    generate_text,
    stored,
)

INSULTS = [f"grok{letter}" for letter in "abcdefghijkl"]


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0, 3.0])
    thresholds = np.array([0.5, 2.0, 4.0])
    design = rng.random((8000, 4)) < 0.4
    grades = np.searchsorted(
        thresholds, design @ weights + rng.logistic(size=len(design))
    )
    model = fit_ordinal(*np.nonzero(design), 2 * grades, 4)
    assert model.weights == pytest.approx(weights, abs=0.2)
    assert model.thresholds == pytest.approx(thresholds, abs=0.2)
    expected = model.expected_grade(model.exceedance(*np.nonzero(design), len(design)))
    assert expected.mean() == pytest.approx(2 * grades.mean(), abs=0.05)


def test_model_trained_on_binary_labels_ranks_held_out_texts_by_severity(spark):
    rng = np.random.default_rng(0)
    counts = rng.choice([0, 0, 0, 3, 6, 10], 900).tolist()
    rows = [
        (
            doc_id,
            " ".join(
                [generate_text(doc_id, 60), *rng.choice(INSULTS, count, replace=False)]
            ),
        )
        for doc_id, count in enumerate(counts)
    ]
    label_rows = [
        (doc_id, None, int(count > 0)) for doc_id, count in enumerate(counts[:600])
    ]
    docs = documents(spark, rows + edge_case_rows())
    labels_df = labels(
        spark, [*label_rows, label_rows[0], (None, 1, 1), (700, 1, None), (9000, 1, 0)]
    )
    result = score_toxicity(
        docs, fit_toxicity_model(docs, labels_df, max_examples=500)
    ).collect()

    held_out = [
        (counts[row.doc_id], row) for row in result if 600 <= (row.doc_id or 0) < 900
    ]
    assert np.mean([row.toxic == (count > 0) for count, row in held_out]) >= 0.98
    means = [
        np.mean([row.expected_severity for count, row in held_out if count == level])
        for level in (0, 3, 6, 10)
    ]
    assert means == pytest.approx([0, 1, 2, 3], abs=0.25)
    edge_cases = [row for row in result if row.doc_id is None or row.doc_id >= 9000]
    assert len(edge_cases) == len(edge_case_rows()) and not any(
        row.toxic for row in edge_cases
    )


def test_all_discriminative_terms_are_selected_as_features(spark):
    insults = [" ".join(f"grok{kind}x{n}" for n in range(100)) for kind in range(25)]
    rows = [
        (n, f"{generate_text(n, 150)} {insults[n % 25] if n < 100 else ''}")
        for n in range(700)
    ]
    labels_df = labels(spark, [(n, 1, int(n < 100)) for n in range(700)])
    model = fit_toxicity_model(documents(spark, rows), labels_df)
    assert len(model.vocabulary) >= 2500
    unseen = documents(
        spark, [(n, f"{generate_text(n + 0.5, 150)} {insults[n]}") for n in range(25)]
    )
    assert all(row.toxic for row in score_toxicity(unseen, model).collect())


def test_toxic_near_duplicates_count_as_one_example(spark):
    rng = np.random.default_rng(0)
    rows = [
        (
            n,
            " ".join(
                [
                    generate_text(n, 60),
                    *rng.choice(INSULTS, 0 if n % 4 else 5, replace=False),
                ]
            ),
        )
        for n in range(900)
    ]
    words = f"{generate_text('tirade', 6000)} {INSULTS[0]}".split()
    for n in range(1000, 1200):
        rows.append(
            (n, " ".join(np.where(rng.random(len(words)) < 0.02, f"edit{n}", words)))
        )
    docs = documents(spark, rows)
    label_rows = [(n, 1, int(n % 4 == 0)) for n in range(600)]
    baseline, with_duplicates = (
        fit_toxicity_model(
            docs, labels(spark, label_rows + [(1000 + n, 1, 1) for n in range(copies)])
        )
        for copies in (1, 200)
    )
    assert len(with_duplicates.vocabulary) == pytest.approx(
        len(baseline.vocabulary), rel=0.1
    )
    scores = score_toxicity(documents(spark, rows[600:900]), with_duplicates).collect()
    assert np.mean([row.toxic == (row.doc_id % 4 == 0) for row in scores]) >= 0.98


def test_model_learns_explicit_ordinal_labels(spark):
    words = ["fine", "meh", "grokk", "GROKKEST"]
    docs = documents(
        spark, [(n, f"{generate_text(n, 20)} {words[n % 4]}!") for n in range(400)]
    )
    model = fit_toxicity_model(docs, labels(spark, [(n, 1, n % 4) for n in range(300)]))
    assert all(
        row.grade == row.doc_id % 4 for row in score_toxicity(docs, model).collect()
    )


def test_empty_labels_or_documents_yield_no_toxic_predictions(spark):
    docs = documents(spark, edge_case_rows())
    empty_docs = documents(spark, [])
    scores = score_toxicity(docs, fit_toxicity_model(docs, labels(spark, [])))
    assert set(row_multiset(scores.drop("doc_id"))) == {(False, 0.0, 0, 0.0)}
    model = fit_toxicity_model(empty_docs, labels(spark, [(1, 1, 1)]))
    assert score_toxicity(empty_docs, model).collect() == []


def test_features_and_scores_match_reference(spark):
    rng = np.random.default_rng(2)
    grades = rng.choice([0, 0, 1, 3], 300).tolist()
    texts = [
        " ".join([generate_text(n, 15), *rng.choice(INSULTS, 2 * g)])
        for n, g in enumerate(grades)
    ]
    docs = documents(spark, list(enumerate(texts)))
    model = fit_toxicity_model(
        docs, labels(spark, [(n, 1, g) for n, g in enumerate(grades)])
    )

    def is_discriminative(word):
        cells = Counter(
            (word in text.split(), grade > 0) for text, grade in zip(texts, grades)
        )
        a, b, c, d = (
            cells[present, toxic]
            for present in (True, False)
            for toxic in (True, False)
        )
        margins = (a + b) * (c + d) * (a + c) * (b + d)
        return (
            a + b >= 3
            and a * d > b * c
            and len(texts) * (a * d - b * c) ** 2 > 10.83 * margins
        )

    words = sorted({word for text in texts for word in text.split()})
    word_indices, feature_indices = model.vocabulary.find(
        toxicity._distinct_terms(pa.array(words))[1]
    )
    weights = {
        words[i]: model.ordinal.weights[j]
        for i, j in zip(word_indices, feature_indices)
    }
    assert weights.keys() == set(filter(is_discriminative, words)) >= set(INSULTS)
    for row in score_toxicity(docs, model).collect():
        score = sum(weights.get(word, 0) for word in set(texts[row.doc_id].split()))
        mild, severe = (
            1 / (1 + math.exp(cutoff - score)) for cutoff in model.ordinal.thresholds
        )
        assert row.expected_severity == pytest.approx((mild - severe) + 3 * severe)


def test_model_size_is_bounded_with_many_discriminative_terms(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SLOT_BITS", 3)
    rows = [
        (n, f"{generate_text(n, 6)} {INSULTS[n % 12] if n < 120 else ''}")
        for n in range(400)
    ]
    docs = documents(spark, rows)
    labels_df = labels(spark, [(n, 1, int(n < 120)) for n in range(400)])
    model = fit_toxicity_model(docs, labels_df)
    insults = toxicity._distinct_terms(pa.array(INSULTS))[1]
    assert (
        len(model.ordinal.weights) <= 8 and len(model.vocabulary.find(insults)[0]) == 12
    )
    scores = score_toxicity(docs, model).collect()
    assert np.mean([row.toxic == (row.doc_id < 120) for row in scores]) >= 0.97


def test_job_scores_every_document(spark, tiny_dir):
    result = toxicity.toxicity_severity(spark, tiny_dir)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,toxic:boolean,expected_severity:double,grade:int,p_toxic:double>"
    )
    assert row_multiset(result, "doc_id") == Counter(
        stored(tiny_dir, "documents", "doc_id")
    )
