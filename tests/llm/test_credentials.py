"""Test secret detection against a Python regex baseline. All credentials here are fake."""

import hashlib
import random
import re
from collections import Counter

from lumigrid.llm.credentials import (
    find_credentials,
    redact_secrets,
    report_secrets,
    secret_scan,
)
from tests.llm.helpers import (
    assert_rows_preserved,
    row_multiset,
    documents,
    edge_case_rows,
    generate_text,
    stored,
)

ASSIGNMENT_PATTERN = (
    "(?ai)(password|passwd|secret|token|api_?key)"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
BASELINE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, lambda match: len(match[2]) >= 6),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
# Fake credentials for these tests; they grant no access.
ACCESS = "AKIA" + "EXAMPLE0" * 2
RANDOM = "madeUp0123456789/notARealSecretKeyAtAll+"


def baseline_report(text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(BASELINE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = Counter(kind for _, _, kind, _ in spans)
    return (
        *(counts[kind] for kind in BASELINE_RULES),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_base_spans_match_regex_baseline(spark, small_dir):
    rng = random.Random(0)
    fragments = ["Token", "API_KEY", "ſecret", "passwd", *"=:\"' \n😀"]
    fragments += ["abc", "0f" * 6, "AKIA", "Z9" * 4]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        "token=short",
        "a" * 23,
        ACCESS[:-1],
        f"😀 {ACCESS} " * 3000,
        "token" + " " * 50_000,
    ]
    rows = stored(small_dir, "documents", "doc_id", "text") + list(
        enumerate(texts, 2000)
    )
    rows += [*edge_case_rows(), (5, ACCESS), (5, ACCESS), (None, ACCESS)]
    report = report_secrets(documents(spark, rows))
    actual = row_multiset(
        report, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
    )
    assert actual == Counter((doc_id, *baseline_report(text)) for doc_id, text in rows)


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    expected_kinds = {
        RANDOM: [],
        "user=alice host=db.example": [],
        f"{RANDOM} pwd=abcd": [],
        f"{ACCESS} {RANDOM}": ["access", "random"],
        f"{RANDOM}{' ' * 300}{ACCESS}": ["random", "access"],
        f"{RANDOM}{' ' * 301}{ACCESS}": ["access"],
        f"{'. ' * 140}{ACCESS}{' ' * 300}{RANDOM * 20}": ["access", "random"],
        f"{ACCESS}\n\n{RANDOM}": ["access"],
        "[one]\nuser=alice\n[two]\npwd=abcd": [],
        "[one]\nuser=alice\npwd=abcd\nhost=db.example": ["account", "passcode", "host"],
        "password=hunter22 at https://db.example:8080/x": ["assign", "url_host"],
        "see postgres://alice:abcd@db.example/x": ["url_login", "login_host"],
        "see https://example.org/docs or mail a@example.org": [],
    }
    rows = (
        report_secrets(documents(spark, list(enumerate(expected_kinds))))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        dict(zip(expected_kinds, (re.findall("[a-z_]+", row.spans) for row in rows)))
        == expected_kinds
    )
    assert (rows[3].spans, rows[3].n_linked) == ("access:0:20,random:21:61", 2)


def test_redaction_replaces_only_secrets(spark):
    raw_text = f"\ufeff😀 token = \"{'ab' * 20}\" é\n\n{ACCESS}\ufeff {RANDOM}."
    redacted = '\ufeff😀 [SECRET]" é\n\n[IDENTIFIER]\ufeff [SECRET].'
    clean_rows = [(2, generate_text(0, 100)), *edge_case_rows()]
    result = redact_secrets(
        documents(spark, [(1, raw_text), (1, raw_text), (None, raw_text), *clean_rows])
    )
    assert_rows_preserved(
        result, [(1, redacted), (1, redacted), (None, redacted), *clean_rows]
    )


def test_links_match_brute_force_pairwise_comparison(spark):
    rng, max_distance = random.Random(1), 25
    roles = {
        ACCESS: "identifier",
        "user=alice": "identifier",
        "host=db.example": "endpoint",
    }
    roles |= {RANDOM: "secret", "pwd=abcd": "secret", "token=hunter22": "secret"}
    rows, expected = [], set()
    for doc_id in range(150):
        text, spans = "", []
        for token in rng.choices([*roles, "\n\n", "and", "." * 12, "." * 23], k=12):
            if token in roles:
                spans.append(
                    (len(text), len(text) + len(token), text.count("\n\n"), token)
                )
            text += f"{token} "
        rows.append((doc_id, text))
        for start, end, scope, token in spans:
            candidates = [
                (max(other_start - end, start - other_end), other_start)
                for other_start, other_end, other_scope, other_token in spans
                if other_scope == scope
                and (roles[token] == "secret") != (roles[other_token] == "secret")
            ]
            _, partner_start = min(
                (pair for pair in candidates if pair[0] <= max_distance),
                default=(None, None),
            )
            if partner_start is not None or token in (ACCESS, "token=hunter22"):
                expected.add((doc_id, start, end, roles[token], partner_start))
    result = find_credentials(documents(spark, rows), max_distance)
    assert (
        row_multiset(result, "row.id", "start", "end", "role", "partner_start").keys()
        == expected
    )


def test_partner_distance_tie_resolves_to_earlier_span(spark):
    result = find_credentials(
        documents(spark, [(1, "user=alice pwd=abcd host=db.example")])
    )
    assert row_multiset(result.filter("role = 'secret'"), "start", "partner_start") == {
        (11, 0): 1
    }


def test_redaction_covers_entire_password(spark):
    cases = {
        "password=hunter22!Xy#9 next": "[SECRET] next",
        'secret: "correct horse battery staple", x': '[SECRET]", x',
        r"""{"token":"abcdef\"g h","note":"x y"}""": '{"[SECRET]","note":"x y"}',
        "passwd = 'hunter22 isn''t it' next": "[SECRET]' next",
        'api_key="abcdef never closed\nnext': "[SECRET]\nnext",
        'key=a,password="hunter22 and more" next': "key=a,[SECRET] next",
        'user=alice pwd="abcd; é f" next': '[IDENTIFIER] [SECRET]" next',
    }
    result = redact_secrets(documents(spark, list(enumerate(cases))))
    assert_rows_preserved(result, list(enumerate(cases.values())))


def test_secret_scan_reports_every_document(spark, tiny_dir):
    report = secret_scan(spark, tiny_dir)
    assert report.schema.simpleString().startswith(
        "struct<doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,"
        "base_sha256:string,spans:string"
    )
    assert row_multiset(report, "doc_id") == Counter(
        stored(tiny_dir, "documents", "doc_id")
    )


def test_empty_input_returns_no_rows(spark):
    assert report_secrets(documents(spark, [])).collect() == []
