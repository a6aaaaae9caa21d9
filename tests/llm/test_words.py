"""Test word tokenization and hashing, using regular expressions as the reference tokenizer."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lumigrid.llm.words import TokenizedTexts, slices
from tests.llm.helpers import split_words

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\x0b\x00\x1c,É😀\u00a0", max_size=40), max_size=6
)


def decode_words(tokens):
    words = [
        tokens.data[a:b].tobytes().decode() for a, b in zip(tokens.starts, tokens.ends)
    ]
    return [words[start:end] for start, end in zip(tokens.bounds, tokens.bounds[1:])]


@given(TEXTS)
@settings(deadline=None)
def test_words_and_terms_match_regex_tokenization(texts):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    assert decode_words(TokenizedTexts.of(array)) == [
        split_words(text) for text in texts
    ]
    assert decode_words(TokenizedTexts.terms_of(array)) == [
        re.findall(r"\w+", (t or "").lower()) for t in texts
    ]
    joined = "".join(f"{word} " for text in texts for word in split_words(text))
    assert TokenizedTexts.of(array).joined()[0].tobytes().decode() == joined


@given(st.lists(st.text("a\x00", min_size=1, max_size=30), max_size=40))
@settings(deadline=None)
def test_hashes_are_equal_only_for_equal_words_and_windows(words):
    tokens = TokenizedTexts.of(pa.array([" ".join(words)]))
    assert (
        len(set(tokens.hashes()))
        == len(set(words))
        == len(set(zip(tokens.hashes(), words)))
    )
    assert len(set(tokens.windows(3)[2])) == len(set(zip(words, words[1:], words[2:])))


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["ab", None, "c" * 50, "", "d"])
    assert list(slices(texts, 10)) == [slice(0, 3), slice(3, 5)]
    assert list(slices(texts[:0])) == []
