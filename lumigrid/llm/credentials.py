"""Secret scanning that links the parts of a credential, using only built-in Spark functions.

A credential consists of an identifier, a secret and an endpoint. Strong matches are reported on
their own. Weak matches, such as a user name, a host or a random-looking string, are common in
harmless text, so they are reported only when a complementary part is nearby in the same scope.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumigrid.llm.corpus import read_table
from lumigrid.llm.spans import (
    SpanPattern,
    find_spans,
    select_keyed_texts,
    replace_spans,
    span_report,
)
from lumigrid.session import materialize

_ASSIGN_OPERATOR_REGEX = r"""["']?\x20*+[:=]\x20*+["']?"""
_ASSIGNMENT_REGEX = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGN_OPERATOR_REGEX}([A-Za-z0-9+/_.=-]+)"
_NAME_START_REGEX = r"(?i)(?<![a-z0-9])"
_VALUE_CHAR_REGEX = r"""[^\s"',;&]"""
_URL_SCHEME_REGEX = r"(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]*+://"


def _has_min_value_length(match: Column) -> Column:
    return F.length(F.regexp_extract(match, _ASSIGNMENT_REGEX, 2)) >= 6


def _has_mixed_case_and_digit(match: Column) -> Column:
    return match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]")


# Reported regardless of context.
STRONG_PATTERNS = [
    SpanPattern("assign", _ASSIGNMENT_REGEX, ":=", _has_min_value_length),
    SpanPattern("access", "AKIA[A-Z0-9]{16,}", ["AKIA"]),
    SpanPattern("hex", "[0-9a-f]{24,}"),
]
# Reported only when paired with a complementary part of a credential.
WEAK_PATTERNS = [
    SpanPattern(
        "key_id", r"\b(?:ASIA|ABIA|ACCA)[A-Z0-9]{16}\b", ["ASIA", "ABIA", "ACCA"]
    ),
    SpanPattern(
        "account",
        rf"{_NAME_START_REGEX}(?:user(?:_?name)?|login|uid|(?:client|app|key|account|user)_?s?id)"
        rf"{_ASSIGN_OPERATOR_REGEX}{_VALUE_CHAR_REGEX}{{3,}}",
        ":=",
    ),
    SpanPattern(
        "passcode",
        rf"{_NAME_START_REGEX}(?:pass(?:word|wd|phrase)?|pwd|pin|secret|key|auth){_ASSIGN_OPERATOR_REGEX}{_VALUE_CHAR_REGEX}{{4,}}",
        ":=",
    ),
    SpanPattern("url_login", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", ["://"]),
    SpanPattern(
        "random", r"(?<![\w+/.-])[\w+/-]{20,}+={0,2}", valid=_has_mixed_case_and_digit
    ),
    SpanPattern(
        "url_host", rf"{_URL_SCHEME_REGEX}(?![^\s/@]*+@)[\w.-]++(?::[0-9]+)?", ["://"]
    ),
    SpanPattern(
        "login_host", r"(?<=@)(?<=://[^\s/@]{1,256}@)[\w.-]++(?::[0-9]+)?", ["://"]
    ),
    SpanPattern(
        "host",
        rf"{_NAME_START_REGEX}(?:host(?:name)?|server|endpoint){_ASSIGN_OPERATOR_REGEX}[\w.-]++(?!://)",
        ":=",
    ),
]
KINDS_BY_ROLE = {
    "identifier": ["access", "key_id", "account"],
    "secret": ["assign", "hex", "passcode", "url_login", "random"],
    "endpoint": ["url_host", "login_host", "host"],
}
# A scope ends at a blank line, a section heading such as "[default]", or a line of dashes.
SCOPE_BREAK_PATTERN = SpanPattern(
    "break", r"\n[\t\r\x20]*+(?:\n|\[[\w .-]++\]|-{3,}+)", ["\n"]
)
# Match a setting with its full value: up to the closing quote or, if unquoted, the next whitespace.
_QUOTED_VALUE_REGEX = r""""(?:[^"\\\n]++|\\.)*+|'(?:[^'\\\n]++|\\.|'')*+"""
SECRET_SETTING_PATTERN = SpanPattern(
    "setting",
    r"""(?i)(?:pass(?:word|wd|phrase)?|pwd|pin|secret|token|(?:api_?)?key|auth)["']?\x20*+[:=]"""
    rf"\x20*+(?:{_QUOTED_VALUE_REGEX}|(?:[:=]\x20*+(?:{_QUOTED_VALUE_REGEX})|\S)++)",
    ":=",
)

_STRONG_KINDS = [pattern.kind for pattern in STRONG_PATTERNS]


def _find_scoped_matches(docs: DataFrame) -> DataFrame:
    """Find all matches with their ``role`` and ``scope``, excluding weak ones inside a strong one.

    Endpoints, identifiers and scope breaks are common, and matter only in texts with a possible
    secret. ``value_end`` is the end of a secret's value, which may extend past the match.
    """
    secret_patterns = [
        pattern for pattern in WEAK_PATTERNS if pattern.kind in KINDS_BY_ROLE["secret"]
    ]
    context_patterns = [
        pattern
        for pattern in WEAK_PATTERNS
        if pattern.kind not in KINDS_BY_ROLE["secret"]
    ]
    spans = find_spans(
        select_keyed_texts(docs),
        STRONG_PATTERNS + secret_patterns,
        [*context_patterns, SCOPE_BREAK_PATTERN, SECRET_SETTING_PATTERN],
    )
    kind = F.col("kind")
    is_strong = F.col("kind").isin(_STRONG_KINDS)
    role = F.coalesce(
        *(F.when(kind.isin(kinds), name) for name, kinds in KINDS_BY_ROLE.items())
    )
    running_window = Window.partitionBy("row").orderBy("start")
    setting_end = F.max(F.when(kind == SECRET_SETTING_PATTERN.kind, F.col("end"))).over(
        running_window
    )
    matches = spans.drop("value").withColumns(
        {
            "role": role,
            "value_end": F.greatest("end", F.when(role == "secret", setting_end)),
            "scope": F.count_if(kind == SCOPE_BREAK_PATTERN.kind).over(running_window),
            "covered": F.max(F.when(is_strong, F.col("end")).otherwise(0)).over(
                running_window
            ),
        }
    )
    is_strong_or_uncovered = is_strong | (F.col("end") > F.col("covered"))
    return matches.filter(F.col("role").isNotNull() & is_strong_or_uncovered).drop(
        "covered"
    )


def _filter_paired_matches(matches: DataFrame, max_distance: int) -> DataFrame:
    """Return the matches that have a complementary match within ``max_distance`` in the same scope.

    The interval join runs as an equi-join on bins of ``max_distance`` code points, so each match is
    compared only with its few neighbours, however many matches the document has.
    """
    start = F.col("start")
    end = F.col("end")
    is_secret = F.col("role") == "secret"

    def explode_bins(*positions: Column) -> Column:
        bin_ids = F.array(*(F.floor(position / max_distance) for position in positions))
        return F.explode(F.array_distinct(bin_ids)).alias("stretch")

    binned = matches.select(
        "*",
        is_secret.alias("side"),
        explode_bins(start - max_distance, start, end, end + max_distance),
    )
    partners = matches.select(
        "row",
        "scope",
        (~is_secret).alias("side"),
        explode_bins(start, end),
        F.struct(start, end).alias("other"),
    )
    distance = F.greatest(F.col("other.start") - end, start - F.col("other.end"))
    pairs = binned.join(partners, ["row", "scope", "side", "stretch"]).filter(
        distance.between(0, max_distance)
    )
    return pairs.groupBy("row", "kind", "start").agg(
        F.min(F.struct(distance, "other.start")).start.alias("partner_start")
    )


def find_credentials(docs: DataFrame, max_distance: int = 300) -> DataFrame:
    """Find credential spans, with ``row``, ``kind``, ``start``, ``end``, ``role`` and ``scope``.

    Secrets pair with identifiers and endpoints, and vice versa. ``partner_start`` is the start of
    the nearest partner, with ties going to the earlier one. It is null for a strong match with no
    partner within ``max_distance`` code points in its scope; unpaired weak matches are dropped.
    """
    matches = materialize(_find_scoped_matches(docs))
    linked = matches.join(
        _filter_paired_matches(matches, max_distance), ["row", "kind", "start"], "left"
    )
    should_report = (
        F.col("kind").isin(_STRONG_KINDS) | F.col("partner_start").isNotNull()
    )
    return materialize(linked.filter(should_report))


def report_secrets(docs: DataFrame, max_distance: int = 300) -> DataFrame:
    """Return the ``span_report`` of ``find_credentials``, with ``n_linked`` counting paired spans.

    A null or empty text has no spans. Duplicate rows and rows without an id each get a row with the
    spans of their own text. Other columns are ignored, and an empty table returns no rows.
    """
    is_linked = F.col("partner_start").isNotNull()
    return span_report(
        docs, find_credentials(docs, max_distance), _STRONG_KINDS, n_linked=is_linked
    )


def redact_secrets(docs: DataFrame, max_distance: int = 300) -> DataFrame:
    """Replace each credential span with ``[SECRET]``, ``[IDENTIFIER]`` or ``[ENDPOINT]``.

    An assigned secret is redacted in full, whatever its characters: up to its closing quote, to the
    end of the line if the quote is unclosed, or to the next whitespace if it is unquoted. All rows
    and columns are kept. Null, empty and clean texts are unchanged, and duplicate rows are redacted
    identically.
    """
    placeholder = F.concat(F.lit("["), F.upper("role"), F.lit("]"))
    redaction_columns = {"end": F.col("value_end"), "replacement": placeholder}
    return replace_spans(
        docs, find_credentials(docs, max_distance).withColumns(redaction_columns)
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the secrets and linked credential parts in every document."""
    return report_secrets(read_table(spark, sf_dir, "documents"))
