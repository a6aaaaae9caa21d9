"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_FUNCTION_WORDS = "the of and to a in is that it was".split()
_SYLLABLES = "ba re mi lo tu ka shé nor vil pe dra qui on ñu sto gel".split()
# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = [
    "row",
    "stats",
    "edits",
    "points",
    "item",
    "score",
    "kind",
    "start",
    "spans",
    "a.b",
]


def split_words(text):
    return WORD_PATTERN.findall(text or "")


def generate_text(seed, num_words):
    """Generate synthetic text in which about a third of the words are function words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.33
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    )


def edge_case_rows(first_id=9000):
    """Return rows with null, empty, blank, long and duplicate texts, and null and duplicate IDs."""
    duplicate_text = generate_text("twice", 70)
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "😀 Ünï\u00a0cödé\u2003İ \x00",
        generate_text("long", 30_000),
    ]
    return [
        *enumerate([*texts, "x" * 20_000], first_id),
        (first_id + 10, duplicate_text),
        (first_id + 10, duplicate_text),
        (first_id + 11, generate_text("one text", 60)),
        (first_id + 11, generate_text("another text", 60)),
        (None, generate_text("unnamed", 60)),
        (None, None),
    ]


def documents(spark, rows, parts=3):
    """Create a DataFrame of (ID, text) rows, plus columns that collide with internal names."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in COLLIDING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(parts)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int").coalesce(
        1
    )


def stored(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def row_multiset(df, *columns):
    """Collect a DataFrame's rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def assert_rows_preserved(result, expected_rows):
    """Assert that a filter returned exactly these rows, with the extra columns unchanged."""
    assert result.columns == ["doc_id", "text", *COLLIDING_COLUMNS]
    assert row_multiset(result) == Counter(
        (*row, *COLLIDING_COLUMNS) for row in expected_rows
    )
