"""Catalog of license texts and notices by SPDX identifier. Extend it by union, e.g. with the SPDX License List."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from brookmill.session import create_small_df

# Published texts of short licenses, and the standard header notices of longer ones.
_MIT_TEMPLATE = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so{conditions}.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
MIT_NO_ATTRIBUTION = _MIT_TEMPLATE.format(conditions="")
MIT = _MIT_TEMPLATE.format(conditions=""", subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software""")

_ISC_TEMPLATE = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
ZERO_CLAUSE_BSD = _ISC_TEMPLATE.format(condition="")
ISC = _ISC_TEMPLATE.format(
    condition=", provided that the above copyright notice and this permission notice appear in all copies"
)

_BSD_TEMPLATE = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_2_CLAUSE = _BSD_TEMPLATE.format(third_clause="")
BSD_3_CLAUSE = _BSD_TEMPLATE.format(third_clause="""
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
""")

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.

3. This notice may not be removed or altered from any source distribution."""

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# The paragraphs of the GNU notice. Many files quote only the first, or the first two.
_GNU_PARAGRAPHS = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} {grant}.",
    "This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.",
    "You should have received a copy of the {name} along with this {work}. "
    "If not, see <https://www.gnu.org/licenses/>.",
)
_SINGLE_VERSION_CLAUSES = (
    "version {} as published by the Free Software Foundation",
    "as published by the Free Software Foundation, version {}",
    "as published by the Free Software Foundation, version {} of the License",
)
_OR_LATER_CLAUSE = (
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
    "version"
)

_GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
)
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS_CODES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# Fragments used to generate one-line statements such as "This work is released under the MIT License".
_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
    "Content is",
    "Text is",
)
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "the", "the terms of the")


def build_license_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in license texts as a DataFrame with `license`, `category` and `text` columns.

    The category is `permissive`, `copyleft` or `restricted` (non-commercial, no derivatives or all rights reserved).
    """
    records = [
        {
            "license": "LicenseRef-All-Rights-Reserved",
            "category": "restricted",
            "text": "All rights reserved.",
        }
    ]
    for spdx_id, category, names, bodies in _iter_licenses():
        titles = [
            "",
            *names,
            *(f"The {name}" for name in names),
            *(f"The {name} ({spdx_id})" for name in names),
        ]
        texts = [
            f"SPDX-License-Identifier: {spdx_id}",
            *map("\n".join, product(titles, bodies)),
            *map(" ".join, product(_SUBJECTS, _VERBS, _ARTICLES, [spdx_id, *names])),
        ]
        records += [
            {"license": spdx_id, "category": category, "text": text} for text in texts
        ]
    return create_small_df(
        spark, records, "license STRING, category STRING, text STRING"
    )


def _iter_licenses() -> Iterator[tuple[str, str, list[str], list[str]]]:
    """Yield the SPDX identifier, category, common names and full texts of each license."""
    yield "MIT", "permissive", ["MIT License"], [MIT]
    yield "MIT-0", "permissive", ["MIT No Attribution"], [MIT_NO_ATTRIBUTION]
    yield "Zlib", "permissive", ["zlib License"], [ZLIB]
    yield "ISC", "permissive", ["ISC License"], [ISC]
    yield "0BSD", "permissive", ["BSD Zero Clause License"], [ZERO_CLAUSE_BSD]
    yield "BSD-2-Clause", "permissive", ["BSD 2-Clause License"], [BSD_2_CLAUSE]
    yield "BSD-3-Clause", "permissive", ["BSD 3-Clause License"], [BSD_3_CLAUSE]
    apache_names = [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ]
    yield "Apache-2.0", "permissive", apache_names, [APACHE_NOTICE]
    yield "CC0-1.0", "permissive", ["CC0", "CC0 1.0 Universal"], []
    yield "MPL-2.0", "copyleft", [
        "Mozilla Public License 2.0",
        "Mozilla Public License, version 2.0",
    ], [MOZILLA_NOTICE]
    for short_name, name, versions in _GNU_LICENSES:
        for version in versions:
            names = [
                f"{name}, version {version}",
                f"{name} v{float(version)}",
                f"{short_name}v{version}",
            ]
            single_version_notices = [
                notice
                for grant in _SINGLE_VERSION_CLAUSES
                for notice in _build_gnu_notices(name, grant.format(version))
            ]
            yield f"{short_name}-{float(version)}-only", "copyleft", names, single_version_notices
            or_later_notices = _build_gnu_notices(
                name, _OR_LATER_CLAUSE.format(version)
            )
            yield f"{short_name}-{float(version)}-or-later", "copyleft", [
                f"{alias} or later" for alias in names
            ], or_later_notices
    for code in _CREATIVE_COMMONS_CODES:
        name = f"Creative Commons {'-'.join(_CREATIVE_COMMONS_TERMS[term] for term in code.split('-'))} 4.0"
        category = {"BY": "permissive", "BY-SA": "copyleft"}.get(code, "restricted")
        names = [
            f"{name} License",
            f"{name} International License",
            f"CC {code} 4.0 License",
        ]
        yield f"CC-{code}-4.0", category, [
            *names,
            *(f"a {alias}" for alias in names),
        ], []


def _build_gnu_notices(name: str, grant: str) -> list[str]:
    """Build the program and library variants of a GNU notice, truncated after each paragraph in turn."""
    templates = [
        "\n\n".join(_GNU_PARAGRAPHS[: i + 1]) for i in range(len(_GNU_PARAGRAPHS))
    ]
    return [
        template.format(work=work, name=name, grant=grant)
        for template, work in product(templates, ("program", "library"))
    ]
