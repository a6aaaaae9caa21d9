"""Test spelling variant detection against brute force. All misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lumigrid.llm import spelling
from lumigrid.llm.acceptor import Acceptor
from lumigrid.llm.spelling import group_variants, find_one_edit_pairs, word_occurrences
from tests.llm.helpers import row_multiset, documents, edge_case_rows

WORD_LISTS = st.sets(st.text("abé", max_size=6), max_size=40).map(sorted)


def is_one_edit_apart(first, second):
    short, long = sorted((first, second), key=len)
    pos = next((i for i, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    return short != long and long[pos + 1 :] == short[pos + (len(short) == len(long)) :]


def extract_tokens(text):
    tokens = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [re.sub("[A-Z]", lambda match: match[0].lower(), token) for token in tokens]


def reference_variants(occurrences, min_length=7):
    counts = {
        w: n for w, n in Counter(occurrences).items() if len(w) >= min_length and n >= 2
    }
    neighbours = {word: [] for word in counts}
    for first, second in combinations(counts, 2):
        if abs(len(first) - len(second)) <= 1 and is_one_edit_apart(first, second):
            neighbours[first].append(second)
            neighbours[second].append(first)
    best = {
        w: min(neighbours[w], key=lambda x: (-counts[x], x))
        for w in counts
        if neighbours[w]
    }
    forms = {
        word: form for word, form in best.items() if counts[form] >= 10 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return Counter(
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    )


@settings(deadline=None)
@given(WORD_LISTS)
def test_acceptor_has_one_state_per_distinct_suffix_set(words):
    prefixes = {word[:size] for word in words for size in range(len(word) + 1)} | {""}
    suffix_sets = {
        frozenset(w[len(p) :] for w in words if w.startswith(p)) for p in prefixes
    }
    assert len(Acceptor(words).arcs) == len(suffix_sets) + 1


@settings(deadline=None, max_examples=300)
@given(WORD_LISTS)
def test_acceptor_yields_each_one_edit_pair_once(words):
    paths = list(Acceptor(words).one_edit_pairs())
    actual = sorted(tuple(sorted((words[a], words[b]))) for a, b, _ in paths)
    assert actual == [
        pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    ]
    for a, b, edit_pos in paths:
        assert words[a][:edit_pos] == words[b][:edit_pos] and len(words[a]) <= len(
            words[b]
        )
        assert words[a][: edit_pos + 1] != words[b][: edit_pos + 1]


@pytest.mark.parametrize("partition_words", [1, 25, 20_000])
def test_splitting_skewed_partitions_yields_each_pair_once(spark, partition_words):
    rng = random.Random(5)
    infixes = {"".join(rng.choices("ab😀", k=rng.randrange(7))) for _ in range(500)}
    words = sorted(
        {*infixes, *(f"stem{m}" for m in infixes), *(f"{m}ab" for m in infixes)}
    )
    vocabulary = spark.createDataFrame(
        [(word, 1) for word in words], "word string, n long"
    )
    pairs = find_one_edit_pairs(vocabulary.coalesce(2), partition_words).collect()
    actual = sorted(tuple(sorted((row.word, row.near))) for row in pairs)
    assert actual == [
        pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    ]


def test_partition_size_is_bounded_with_common_prefix_and_suffix(spark):
    word = F.format_string("counter%05dmeasure", "id").alias("word")
    members = spelling._partition_vocabulary(
        spark.range(30_000).select(word, F.lit(2).alias("n")), 500
    )
    assert members.groupBy("partition").count().agg(F.max("count")).first()[0] <= 500


def test_partition_size_is_bounded_with_few_long_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PARTITION_LETTERS", 1500)
    rng = random.Random(8)
    sequences = ["".join(rng.choices("acgt", k=1000)) for _ in range(12)]
    edits = [(i, char, 1) for i in (0, 249, 250, 499, 500, 999) for char in ("", "n")]
    edits += [(i, "n", 0) for i in (0, 500, 1000)]
    variants = (
        s[:i] + char + s[i + skip :] for s in sequences[:2] for i, char, skip in edits
    )
    words = sorted({*sequences, *variants})
    vocabulary = spark.createDataFrame(
        [(w, 1) for w in words], "word string, n long"
    ).coalesce(2)

    members = spelling._partition_vocabulary(vocabulary, 20_000).groupBy("partition")
    sizes = members.agg(
        F.count("*"), F.expr("sum(length(word) - length(head || tail))")
    ).collect()
    assert max(num_chars for _, count, num_chars in sizes if count > 1) <= 1500
    actual = sorted(
        tuple(sorted((row.word, row.near)))
        for row in find_one_edit_pairs(vocabulary).collect()
    )
    assert actual == [
        pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    ]


def test_group_variants_breaks_ties_and_resolves_chains(spark):
    counts = {
        "necessary": 20_000,
        "neccessary": 2000,
        "neccesary": 200,
        "neccesery": 20,
        "nneccesery": 2,
        "separate": 30,
        "seperate": 30,
        "sepárate": 3,
        "sepirate": 4,
        "sepurate": 1,
        "separa": 90,
    }
    rows = [(n, f"{word.title()}," * n) for word, n in counts.items()]
    result = group_variants(word_occurrences(documents(spark, rows)))
    assert result.schema.simpleString() == (
        "struct<word:string,form:string,root:string,n:bigint,n_near:bigint,form_n:bigint>"
    )
    assert set(row_multiset(result)) == {
        ("necessary", None, "necessary", 20_000, 1, None),
        ("neccessary", "necessary", "necessary", 2000, 2, 20_000),
        ("neccesary", "neccessary", "necessary", 200, 2, 2000),
        ("neccesery", "neccesary", "necessary", 20, 2, 200),
        ("nneccesery", "neccesery", "necessary", 2, 1, 20),
        ("separate", None, "separate", 30, 3, None),
        ("seperate", None, "seperate", 30, 3, None),
        ("sepárate", "separate", "separate", 3, 3, 30),
        ("sepirate", None, "sepirate", 4, 3, None),
    }


def test_edge_case_rows_match_reference(spark):
    rows = [
        *edge_case_rows(),
        (1, "ÉCLAIRS Éclairs éclairs éclairs ab×cd÷e ab×cd÷e nonĀlatins " * 2),
    ]
    rows += [(2, f"{'x' * 20_000} " * 19), (None, f"{'x' * 9000}y{'x' * 11_000} " * 2)]
    expected = reference_variants(
        token for _, text in rows for token in extract_tokens(text)
    )
    assert (
        row_multiset(group_variants(word_occurrences(documents(spark, rows))))
        == expected
    )
    assert any(form == "x" * 20_000 for _, form, *_ in expected)


def test_empty_input_returns_no_rows_and_invalid_dominance_raises(spark):
    occurrences = word_occurrences(documents(spark, []))
    assert group_variants(occurrences).collect() == []
    with pytest.raises(ValueError, match="commoner"):
        group_variants(occurrences, dominance=1)
