"""Spelling normalisation: replace each variant with its group's canonical spelling (the root).

Word frequencies alone cannot distinguish a typo from a valid rare word that is one edit away from a
common one. If meaning must be preserved, remove dictionary words from the variants first.
"""

import re
from collections.abc import Iterator, Mapping
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumigrid.distribution import lookup, lookup_wide
from lumigrid.llm.corpus import row_key, unique_column_name
from lumigrid.llm.spelling import LETTER_REGEX, MIN_WORD_LENGTH, word_occurrences
from lumigrid.session import materialize

_WORD_REGEX = re.compile(f"{LETTER_REGEX}+")
_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_TO_UPPER = str.maketrans(ascii_lowercase, ascii_uppercase)


def _replace_variants(text: str, root_by_word: Mapping[str, str]) -> str:
    def replace_match(match: re.Match) -> str:
        word = match[0]
        if (root := root_by_word.get(word.translate(_TO_LOWER))) is None:
            return word
        upper_count = len(root) if word.isupper() else int(word[0].isupper())
        return root[:upper_count].translate(_TO_UPPER) + root[upper_count:]

    return _WORD_REGEX.sub(replace_match, text)


def _replace_variants_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, replacements in batches:
        edited_texts = [
            text
            and _replace_variants(text, {pair["word"]: pair["root"] for pair in pairs})
            for text, pairs in zip(
                texts.to_pylist(), replacements.to_pylist(), strict=True
            )
        ]
        yield pa.array(edited_texts, pa.string())


def normalise_spelling(
    docs: DataFrame, variants: DataFrame, min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Replace each ``word`` with its ``root`` from ``group_variants``, keeping all rows and columns.

    Only whole words of at least ``min_length`` letters are replaced. Initial capitals and all-caps
    are preserved for A-Z. Each text is joined only to the variants it contains, so the variants
    table can be any size, and texts with no variants never leave the JVM.

    Texts with no variants, including null and empty ones, are unchanged. Texts are rewritten in
    full regardless of length, and ``n_chars`` is updated if present. Duplicate rows and rows with a
    null id are kept. A word with several roots uses the first in code point order. Other columns
    pass through, and empty input returns no rows.
    """
    non_root_variants = variants.filter(F.col("word") != F.col("root"))
    roots = materialize(
        non_root_variants.groupBy("word").agg(F.min("root").alias("root"))
    )
    words = word_occurrences(docs.select(row_key().alias("doc_id"), "text"), min_length)
    key_col = unique_column_name(docs, "row")
    edits_col = unique_column_name(docs, "edits")
    edits_by_row = lookup(words, roots, "word").groupBy(F.col("doc_id").alias(key_col))
    edits_by_row = materialize(
        edits_by_row.agg(F.collect_set(F.struct("word", "root")).alias(edits_col))
    )

    df = lookup_wide(docs.withColumn(key_col, row_key()), edits_by_row, key_col, "left")
    edits, text = F.col(edits_col), F.col("text")
    edited_text = F.arrow_udf(_replace_variants_in_batches, "string")(
        F.when(edits.isNotNull(), text), edits
    )
    df = df.withColumn("text", F.coalesce(edited_text, text))
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        df = df.withColumn("n_chars", F.nvl2(edits, length, F.col("n_chars")))
    return df.drop(key_col, edits_col)
