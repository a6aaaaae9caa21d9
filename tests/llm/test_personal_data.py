"""Tests for PII redaction against pure-Python references. All personal data is fictitious."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lumigrid.llm import personal_data
from lumigrid.llm.personal_data import (
    SanitisationPolicy,
    find_personal_data,
    report_personal_data,
    redact_personal_data,
)
from tests.llm.helpers import (
    assert_rows_preserved,
    row_multiset,
    documents,
    edge_case_rows,
    stored,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(text)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


BASELINE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def baseline_report(text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(BASELINE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialised = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = Counter(kind for _, _, kind, _ in spans)
    return (
        *(counts[kind] for kind in BASELINE_RULES),
        hashlib.sha256(serialised.encode()).hexdigest(),
    )


FILLER_ROWS = [(100 + i, f"write to or call the zone at once {i}") for i in range(60)]


def test_base_spans_match_regex_baseline(spark, small_dir):
    rng = random.Random(0)
    fragments = [
        *"a_@@....+ -(😀\n",
        "1",
        "255",
        "256",
        "0000",
        "4242" * 2,
        "+1 555",
        "b.c",
        "1.2.",
    ]
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(300)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "1.2.3.99999999999",
        "1.2.3.00000000000004",
    ]
    texts += ["1 " * 50_000, "a@" + "b." * 50_000, "é 10.0.0.1 " * 3000]
    rows = stored(small_dir, "documents", "doc_id", "text") + list(
        enumerate(texts, 2000)
    )
    rows += [
        *edge_case_rows(),
        (5, "a@b.example"),
        (5, "a@b.example"),
        (None, "a@b.example"),
    ]
    report = report_personal_data(documents(spark, rows))
    actual = row_multiset(
        report, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"
    )
    assert actual == Counter((doc_id, *baseline_report(text)) for doc_id, text in rows)


def test_identifying_terms_are_generalised_or_removed(spark):
    cases = [
        ("Write to Zorblat Xq at z@b.example", "Write to zo* [REMOVED] at [EMAIL]"),
        (
            f"😀 Call xq zorblat, Z@B.example{' the' * 30} ZORBLAT zorblats",
            f"😀 Call [REMOVED] zo*, [EMAIL]{' the' * 30} zo* zorblats",
        ),
        ("Chance meeting 10.0.0.1", "Chance meeting [IP]"),
        ("Chance meeting 10.0.0.1", "Chance meeting [IP]"),
    ]
    clean_rows = FILLER_ROWS + edge_case_rows()
    result = redact_personal_data(
        documents(spark, [(n, case[0]) for n, case in enumerate(cases)] + clean_rows)
    )
    assert_rows_preserved(
        result, [(n, case[1]) for n, case in enumerate(cases)] + clean_rows
    )


def test_disclosure_is_mutual_information_over_information_content(spark, monkeypatch):
    monkeypatch.setattr("lumigrid.distribution.MAX_BROADCAST_ROWS", -1)
    duplicate = (1, "call vex +1 555 000 0000")
    rows = [
        duplicate,
        duplicate,
        (2, "write vex +1 (555) 000-0000"),
        (3, "+15550000000"),
        (4, "vex"),
    ]
    spans = find_personal_data(
        documents(spark, rows + FILLER_ROWS), SanitisationPolicy(max_disclosure=0.5)
    )
    actual = spans.filter("kind = 'removed'").select("row.id", "disclosure").collect()
    expected = math.log((3 / 65) / (4 / 65 * 4 / 65)) / -math.log(4 / 65)
    assert dict(actual) == {1: pytest.approx(expected), 2: pytest.approx(expected)}


@pytest.mark.parametrize("close", [0, 2])
def test_redacts_name_far_from_associated_address(spark, close):
    def make_rows(name, address):
        gaps = [" the" * (1 if i < close else 100) for i in range(10)]
        return [
            (n, f"{name} {n}{gap} write to {address}") for n, gap in enumerate(gaps)
        ]

    docs = documents(spark, make_rows("Zorblat", "z@b.example") + FILLER_ROWS)
    assert_rows_preserved(
        redact_personal_data(docs), make_rows("zo*", "[EMAIL]") + FILLER_ROWS
    )


def test_cooccurrence_is_counted_across_intervening_mention(spark):
    rows = [(i, f"vex 10.0.0.{i} a@b.example") for i in range(3)]
    spans = find_personal_data(documents(spark, rows + FILLER_ROWS)).filter(
        "kind = 'removed'"
    )
    assert row_multiset(spans, "start", "end", "disclosure") == {(0, 3, 1.0): 3}


@pytest.mark.parametrize("count", [0, 2])
def test_no_disclosure_for_empty_corpus_or_entity_in_every_document(spark, count):
    rows = [(i, f"a@b.example vex {i}") for i in range(count)]
    assert row_multiset(
        report_personal_data(documents(spark, rows)), "spans"
    ) == Counter([("email:0:11",)] * count)


def reference_spans(rows, max_disclosure, min_contexts):
    """Yield the spans of terms to sanitise, using an inverted index of addresses and terms."""

    def generalise(term):
        return f"{term[:2]}*" if len(term) >= 4 else None

    terms = [tuple(dict.fromkeys(re.findall(r"\w+", text))) for _, text in rows]
    addresses = [
        list(re.finditer(BASELINE_RULES["email"][0], text)) for _, text in rows
    ]
    postings = defaultdict(set)
    for i, (doc_terms, mentions) in enumerate(zip(terms, addresses)):
        for key in filter(
            None, (*doc_terms, *map(generalise, doc_terms), *(m[0] for m in mentions))
        ):
            postings[key].add(i)

    def discloses(term, address):
        shared_docs = postings[term] & postings[address]
        inverse_freq = len(rows) / len(postings[address])
        if len({terms[i] for i in shared_docs}) < min_contexts:
            return False
        return (
            math.log(
                inverse_freq * len(shared_docs) / len(postings[term]), inverse_freq
            )
            > max_disclosure
        )

    for (doc_id, text), mentions in zip(rows, addresses):
        for word in re.finditer(r"\w+", text):
            disclosed = [m[0] for m in mentions if discloses(word[0], m[0])]
            if disclosed and not any(
                m.start() <= word.start() < m.end() for m in mentions
            ):
                is_safe = generalise(word[0]) and not any(
                    discloses(generalise(word[0]), a) for a in disclosed
                )
                yield doc_id, "generalised" if is_safe else "removed", *word.span()


@pytest.mark.parametrize("min_contexts", [1, 2, 3])
def test_sanitised_terms_match_reference(spark, monkeypatch, min_contexts):
    monkeypatch.setattr(personal_data, "PAIRS_PER_TILE", 40)
    rng = random.Random(4)
    names = ["".join(rng.choices("abcdefg", k=rng.randint(2, 6))) for _ in range(60)]

    def make_text():
        people = rng.sample(range(20), rng.choice([0, 1, 1, 2, 6]))
        words = [names[3 * person + rng.randrange(3)] for person in people * 2]
        words += [f"p{person}@x.example" for person in people if rng.random() < 0.9]
        words += rng.choices(["to", "dear", *names[:9]], k=2)
        return " ".join(rng.sample(words, len(words)))

    rows = [(doc_id, make_text()) for doc_id in range(150)]
    rows += [*rows[:10], *((500 + doc_id, text) for doc_id, text in rows[5:30])]
    expected = set(reference_spans(rows, 0.83, min_contexts))
    policy = SanitisationPolicy(max_disclosure=0.83, min_contexts=min_contexts)
    spans = find_personal_data(documents(spark, rows), policy).filter("kind != 'email'")
    assert row_multiset(spans, "row.id", "kind", "start", "end") == Counter(expected)
    assert {kind for _, kind, *_ in expected} == {"generalised", "removed"}


@pytest.mark.parametrize("size, pages", [(20_000, 1), (1_500, 2)])
def test_large_address_lists_do_not_cause_partition_skew(
    spark, monkeypatch, size, pages
):
    original_fn = personal_data._meetings
    partition_sizes = []

    def record_partition_sizes(*args):
        pairs_df = original_fn(*args)
        partition_sizes.extend(
            row[1] for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return pairs_df

    monkeypatch.setattr(personal_data, "_meetings", record_partition_sizes)
    rows = [(n, f"p{n} is at p{n}@x.example") for n in range(size)]
    addresses = " ".join(f"p{n}@x.example" for n in range(size))
    rows += [(-1 - page, f"page{page} {addresses}") for page in range(pages)]
    spans = find_personal_data(documents(spark, rows))
    names = row_multiset(spans.filter("kind != 'email'"), "row.id", "start")
    assert names == Counter((n, 0) for n in range(size))
    assert max(partition_sizes) < sum(partition_sizes) / 3 and (
        pages > 1 or sum(partition_sizes) < 20 * size
    )


def test_job_reports_every_document_and_redaction_handles_empty_input(spark, tiny_dir):
    report = personal_data.pii_sanitisation(spark, tiny_dir)
    assert report.schema.simpleString().startswith(
        "struct<doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
        "base_sha256:string,spans:string"
    )
    assert row_multiset(report, "doc_id") == Counter(
        stored(tiny_dir, "documents", "doc_id")
    )
    assert_rows_preserved(redact_personal_data(documents(spark, [])), [])
