"""Built-in licence texts and the spelling variants treated as equivalent when matching them."""

from itertools import accumulate, product

# Maps variant spellings to their canonical form, based on the SPDX matching guidelines.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "organisation": "organization",
    "per cent": "percent",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}
# (prefix, suffix) pairs around the copyright holder's name in BSD, ISC and MIT licence clauses.
HOLDER_CLAUSES = [
    ("neither the name of", "nor the names of"),
    ("this software is provided by", "as is and any"),
    ("software is provided as is and", "disclaims all warranties"),
    ("in no event shall", "be liable for any"),
]
# Precomputed ``canonical_digests`` of the official full texts of long licences.
_FULL_TEXT_DIGESTS = {
    "f213b407df637bc294997de205aecfc82e06a5e4ef6d75893ec348ca26dd13c2": "Apache-2.0",
    "adf75bc38a3fbbdcbadda90b262623acbb176db40d4de0538e4bddaa4c7f8d2a": "CC0-1.0",
    "c015dc0a33d4b0c9904c69fb6954d48550fa3a94f315fa7f95f494ff6b782e11": "GFDL-1.2",
    "5bbcc2e4821491c735cc7e3fc53bb96ac511afd3e66939b7eb31de75ccb4ef78": "GFDL-1.3",
    "ac910954c3184907f3947de0193b0169b8c69656ff2de7f3330438f6ba4fb746": "GPL-1.0",
    "2e8e378a3d24393c0f3fd1439ffbe84e750886c09715e622426a6a0e54fa1bee": "GPL-2.0",
    "3695e90f7fe4b461853cec533de5675ab2b6b1fcafcb504d6c64ded76f675d64": "GPL-3.0",
    "4a1b1cb15d45262f049457ae26945909d0e5af93e2e3fb5de82c9f72ac6bebe2": "LGPL-2.0",
    "f2755dc4b609b314faab32d30ca6d0466b60adc931cece2ea4f0b61f483bfc98": "LGPL-2.1",
    "cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45": "LGPL-3.0",
    "dc2511bb84baf9160094db1977bc6fb6cab06a1da45df03092cf5c847ae1dfe5": "MPL-1.1",
    "8dce888cb942d93cebeb8e0fea8afac43e084f54254ac4d9b99cfde68a62468b": "MPL-2.0",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""
_ISC_DISCLAIMER = """.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE.
"""
_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.
3. This notice may not be removed or altered from any source distribution.
"""
_APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
"""
_APACHE_URL = "http://www.apache.org/licenses/LICENSE-2.0\n"
_APACHE_DISCLAIMER = """Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License.
"""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/.
"""
_GNU_GRANT = """This {work} is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.
"""
_GNU_DISCLAIMER = """This {work} is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
See the {name} for more details.
"""
_GNU_COPY_NOTICE = "You should have received a copy of the {name} along with this {work}. If not, {source}"
_GNU_SOURCES = [
    "see <https://www.gnu.org/licenses/>.",
    *(
        f"write to the Free Software Foundation, Inc., {address}, USA."
        for address in (
            "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301",
            "51 Franklin St, Fifth Floor, Boston, MA 02110-1301",
            "59 Temple Place, Suite 330, Boston, MA 02111-1307",
            "675 Mass Ave, Cambridge, MA 02139",
        )
    ),
]

# Standard licence texts or file headers, keyed by SPDX identifier.
_LICENCE_TEXTS = {
    "0BSD": [_ISC_GRANT + _ISC_DISCLAIMER],
    "Apache-2.0": list(accumulate([_APACHE_GRANT, _APACHE_URL, _APACHE_DISCLAIMER])),
    "BSD-2-Clause": [_BSD_CONDITIONS + _BSD_DISCLAIMER],
    "BSD-3-Clause": [_BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER],
    "ISC": [_ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER],
    "MIT": [_MIT],
    "MPL-2.0": [_MPL_HEADER],
    "Zlib": [_ZLIB],
}
# Each licence's category and the names used for it in notices.
_LICENCE_METADATA = {
    "0BSD": ("permissive", ["BSD Zero Clause License"]),
    "Apache-2.0": ("permissive", ["Apache License, Version 2.0", "Apache License 2.0"]),
    "BSD-2-Clause": ("permissive", ["BSD 2-Clause License", "Simplified BSD License"]),
    "BSD-3-Clause": ("permissive", ["BSD 3-Clause License", "New BSD License"]),
    "CC0-1.0": ("permissive", ["CC0", "CC0 1.0 Universal"]),
    "ISC": ("permissive", ["ISC License"]),
    "MIT": ("permissive", ["MIT License", "MIT License (MIT)"]),
    "MPL-2.0": (
        "copyleft",
        ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    ),
    "Zlib": ("permissive", ["zlib License"]),
}
_GNU_FAMILIES = {
    "AGPL": ("GNU Affero General Public License", ["3"]),
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
}
_CREATIVE_COMMONS_FAMILIES = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}
# One-line notices are the Cartesian product of these lists, followed by a licence name.
_NOTICE_PREFIX_PARTS = (
    ["", "This work is", "This project is", "This software is", "This file is"],
    ["licensed", "released", "distributed", "available"],
    ["under", "under a", "under the", "under the terms of the"],
)


def _build_gnu_headers(name: str, version: str) -> list[str]:
    """Build all distinct variants of a GNU licence header, truncated after each paragraph."""
    templates = accumulate([_GNU_GRANT, _GNU_DISCLAIMER, _GNU_COPY_NOTICE])
    headers = (
        template.format(name=name, version=version, work=work, source=source)
        for template, work, source in product(
            templates, ["program", "library"], _GNU_SOURCES
        )
    )
    return list(dict.fromkeys(headers))


def _build_licence_definitions() -> list[tuple[str, str, list[str], list[str]]]:
    """Build an ``(identifier, category, names, standard texts)`` tuple for each licence."""
    definitions = [
        (key, *metadata, _LICENCE_TEXTS.get(key, []))
        for key, metadata in _LICENCE_METADATA.items()
    ]
    for family, (name, versions) in _GNU_FAMILIES.items():
        for version in versions:
            suffixes = [f", version {version}", f" v{version}", f" v{float(version)}"]
            names = [
                f"{family}v{version}",
                *map("".join, product([name, f"GNU {family}"], suffixes)),
            ]
            headers = _build_gnu_headers(name, version)
            definitions.append(
                (f"{family}-{float(version)}", "copyleft", names, headers)
            )
    for (family, (category, name)), version in product(
        _CREATIVE_COMMONS_FAMILIES.items(), ["3.0", "4.0"]
    ):
        titles = [
            f"Creative Commons {name} {version}{suffix}"
            for suffix in ("", " International")
        ]
        names = [*titles, *(f"{title} License" for title in titles)]
        definitions.append((f"CC-{family}-{version}", category, names, []))
    return definitions


def known_licences() -> list[tuple[str, str, str]]:
    """Return ``(identifier, category, text)`` for each standard text and one-line notice."""
    rows = [("LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved.")]
    for licence, category, names, standard_texts in _build_licence_definitions():
        aliases = [*names, licence, f"{licence} License"]
        texts = [
            f"SPDX-License-Identifier: {licence}{suffix}"
            for suffix in ("", "-only", "-or-later")
        ]
        texts += map(" ".join, product(*_NOTICE_PREFIX_PARTS, aliases))
        for body in standard_texts:
            titles = ["", *names, *(f"The {name}" for name in names)]
            texts += [f"{title}\n{body}" for title in titles]
        rows += [(licence, category, text) for text in texts]
    return rows


def known_digests() -> list[tuple[str, str, str]]:
    """Return ``(identifier, category, hex digest)`` for the full text of each long licence."""
    return [
        (
            licence,
            (
                _LICENCE_METADATA[licence][0]
                if licence in _LICENCE_METADATA
                else "copyleft"
            ),
            digest,
        )
        for digest, licence in _FULL_TEXT_DIGESTS.items()
    ]
