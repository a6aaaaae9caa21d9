"""Tests for known-licence detection. All copyright holders are fictitious."""

import random
import re
import textwrap
from collections import Counter
from pathlib import Path

import pytest

from lumigrid.llm.licence_texts import known_licences
from lumigrid.llm.licences import license_scan, scan_licences
from tests.llm.helpers import documents, edge_case_rows, generate_text, stored

RESERVED = "LicenseRef-All-Rights-Reserved"
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": RESERVED,
}
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
GNU_HEADER = """This {0} is free software; you can redistribute it and/or modify
it under the terms of the {1} General Public License as published by
the Free Software Foundation; either version {2} of the License, or
(at your option) any later version.

This {0} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
{1} General Public License for more details.

You should have received a copy of the {1} General Public License
along with this {0}; if not, {3}."""


def wording(licence):
    return next(
        text for key, _, text in known_licences() if key == licence and text[0] == "\n"
    )


def collect_findings(result):
    return Counter(
        (doc_id, tuple(licences), *rest) for doc_id, licences, *rest in result.collect()
    )


def test_only_entire_texts_paragraphs_and_lines_match(spark):
    mit, bsd = wording("MIT"), wording("BSD-3-Clause")
    commented = textwrap.indent(textwrap.fill(mit.upper(), 50), " * ").replace(
        "\n", "\r\n"
    )
    respelled = (
        mit.replace("sublicense", "sub-\nlicence")
        .replace('"', "”")
        .replace(" and ", " & ")
    )
    bulleted = (
        bsd.replace("1.", "*").replace("2.", "(b)").replace("HOLDER OR", "OWNER OR")
    )
    no_match = ((), None, False)
    cases = {
        f"MIT Licence\n\nCopyright (c) 2031 A. Person\n{mit}": (
            ("MIT",),
            "permissive",
            True,
        ),
        f"/* © Nobody Ltd\r\n{commented} */": (("MIT",), "permissive", True),
        respelled: (("MIT",), "permissive", True),
        f"Copyright 2030 B\nAll rights reserved.\n{bulleted}": (
            ("BSD-3-Clause",),
            "permissive",
            True,
        ),
        f"{generate_text(1, 50)}\n{mit}\n{generate_text(2, 50)}": (
            ("MIT",),
            "permissive",
            False,
        ),
        "(c) 2030 Nobody. All Rights Reserved!": ((RESERVED,), "proprietary", True),
        "x\n# SPDX-License-Identifier: MIT\nlicenced under the GPLv3": (
            ("GPL-3.0", "MIT"),
            "copyleft",
            False,
        ),
        mit.replace("free of charge", "for a fee"): no_match,
        "It was never released under the MIT License.": no_match,
        "Copyright 2030 Nobody": no_match,
    }
    rows = [*enumerate(cases), (None, respelled), (2, respelled), *edge_case_rows()]
    expected = Counter((doc_id, *cases.get(text, no_match)) for doc_id, text in rows)
    assert collect_findings(scan_licences(documents(spark, rows))) == expected


def test_complete_headers_match_with_and_without_blank_lines(spark):
    url_notice = "see <https://www.gnu.org/licenses/>"
    postal_notice = """write to the Free Software Foundation, Inc.,
    51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"""
    headers = {
        "Apache-2.0": APACHE_HEADER,
        "GPL-2.0": GNU_HEADER.format("program", "GNU", 2, postal_notice),
        "GPL-3.0": GNU_HEADER.format("program", "GNU", 3, url_notice),
        "LGPL-2.1": GNU_HEADER.format("library", "GNU Lesser", 2.1, postal_notice),
        "LGPL-3.0": GNU_HEADER.format("program", "GNU Lesser", 3, url_notice),
        "AGPL-3.0": GNU_HEADER.format("program", "GNU Affero", 3, url_notice),
    }
    cases = {}
    for licence, header in headers.items():
        expected = (licence,), "copyleft" if "GPL" in licence else "permissive"
        for text in (header, header.replace("\n\n", "\n")):
            commented = textwrap.indent(f"Copyright 2030 Nobody\n{text}", "# ")
            cases[commented] = (*expected, True)
            cases[f"{commented}\n\n{generate_text(1, 50)}"] = (*expected, False)
    result = scan_licences(documents(spark, list(enumerate(cases))))
    assert collect_findings(result) == Counter(
        (doc_id, *case) for doc_id, case in enumerate(cases.values())
    )


def test_matching_ignores_copyright_holder_name(spark):
    regents = (
        wording("BSD-3-Clause")
        .replace("the copyright holder", "the University")
        .replace("COPYRIGHT HOLDERS", "REGENTS")
        .replace("COPYRIGHT\nHOLDER", "REGENTS")
    )
    texts = [
        f"Copyright (c) The Regents of a University.\nAll rights reserved.\n{regents}",
        wording("ISC")
        .replace("THE AUTHOR", "NOBODY, LTD.")
        .replace("THE\nAUTHOR", "NOBODY"),
        regents.replace("NO EVENT", "EVERY EVENT"),
    ]
    assert collect_findings(
        scan_licences(documents(spark, list(enumerate(texts))))
    ).keys() == {
        (0, ("BSD-3-Clause",), "permissive", True),
        (1, ("ISC",), "permissive", True),
        (2, (), None, False),
    }


def test_system_licence_files_match_as_entire_texts(spark):
    licence_dir = Path("/usr/share/common-licenses")
    files = {
        "BSD": "BSD-3-Clause",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-3": "LGPL-3.0",
    }
    files |= {name: name for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-2.0")}
    if not all((licence_dir / name).exists() for name in files):
        pytest.skip("this system does not ship the common licences")
    rows = list(enumerate((licence_dir / name).read_text().upper() for name in files))
    actual = scan_licences(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.licences for row in actual if row.entire_text] == [
        [licence] for licence in files.values()
    ]


def test_digest_lookup_matches_brute_force_comparison(spark):
    def tokenize(text):
        return re.findall("[a-z]+", text.lower().replace("licence", "license"))

    def generate_phrase():
        return " ".join(
            rng.choices(["Use", "use,", "it", "IT!", "licence", "license", "-"], k=3)
        )

    def find_matches(segment):
        return {
            name
            for name, _, text in licences
            if tokenize(segment) and tokenize(text) == tokenize(segment)
        }

    rng = random.Random(0)
    licences = [
        (f"L{n}", "own", " ".join(generate_phrase() for _ in range(1 + n % 2)))
        for n in range(40)
    ]
    separators = [" ", "\n", "\n\n"]
    texts = [
        "".join(generate_phrase() + rng.choice(separators) for _ in range(n % 5))
        for n in range(400)
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        lines = "\n".join(" ".join(tokenize(line)) for line in text.split("\n"))
        segment_matches = set().union(
            *map(find_matches, lines.split("\n") + lines.split("\n\n"))
        )
        expected[doc_id] = sorted(find_matches(text) or segment_matches)
    catalogue = spark.createDataFrame(
        licences, "licence string, category string, text string"
    )
    result = scan_licences(documents(spark, list(enumerate(texts))), catalogue)
    assert dict(result.select("doc_id", "licences").collect()) == expected
    assert sum(map(bool, expected.values())) > 50


def test_custom_catalogue_handles_nulls_duplicates_and_ties(spark):
    licences = [("A", "own", "Ask us first."), ("B", "permissive", "ask us, FIRST")] * 2
    licences += [("C", "own", None), (None, "own", "x"), ("D", "own", " ")]
    catalogue = spark.createDataFrame(
        licences, "licence string, category string, text string"
    )
    result = scan_licences(
        documents(spark, [(1, "Ask us first"), (2, ""), (3, "x")]), catalogue
    )
    expected = [
        (1, ("A", "B"), "own", True),
        (2, (), None, False),
        (3, (), None, False),
    ]
    assert collect_findings(result) == Counter(expected)


def test_job_finds_every_notice_line(spark, small_dir):
    expected = {
        doc_id: sorted({NOTICES[line] for line in text.split("\n") if line in NOTICES})
        for doc_id, text in stored(small_dir, "documents", "doc_id", "text")
    }
    actual = {
        row.doc_id: row.licences for row in license_scan(spark, small_dir).collect()
    }
    assert any(expected.values()) and actual == expected


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(documents(spark, [])).collect() == []
