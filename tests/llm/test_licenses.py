"""Test license detection. The copyright holders and modified license texts are fictional."""

import textwrap

import pytest

from brookmill.llm import licenses
from brookmill.llm.license_catalog import (
    APACHE_NOTICE,
    BSD_2_CLAUSE,
    BSD_3_CLAUSE,
    MIT,
    MOZILLA_NOTICE,
    ZLIB,
)
from brookmill.llm.licenses import build_license_catalog, scan_licenses
from tests.compare import assert_rows

SCHEMA = "doc_id INT, text STRING"
NO_LICENSE = (None, None, None)
GPL_HEADER = """/*
 * Copyright (C) 2021 Mill Ltd.
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License version 2 as
 * published by the Free Software Foundation.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 *
 * You should have received a copy of the GNU General Public License
 * along with this program.  If not, see <http://www.gnu.org/licenses/>.
 */"""
LGPL_HEADER = """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version."""


def test_matching_ignores_formatting_but_rejects_modified_terms(frame):
    mit_variant = (
        MIT.replace("sublicense", "sub-licence")
        .replace("HOLDERS", "OWNERS")
        .replace(" and ", " & ")
    )
    full_mit_match = ("MIT", "MIT", "permissive")
    full_bsd_match = ("BSD-3-Clause", "BSD-3-Clause", "permissive")
    cases = {
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2019-2024 Åse Ward\r\n\r\n{MIT}": full_mit_match,
        textwrap.fill(mit_variant.upper(), 20): full_mit_match,
        textwrap.indent(
            f"© 2001 Mill Ltd.\nAll rights reserved.\n\n{BSD_3_CLAUSE}", " * "
        ): full_bsd_match,
        BSD_3_CLAUSE.replace("1. ", "- ")
        .replace("2. ", "(b) ")
        .replace("3. ", ""): full_bsd_match,
        BSD_2_CLAUSE: ("BSD-2-Clause", "BSD-2-Clause", "permissive"),
        "Copyright [yyyy]\n"
        + APACHE_NOTICE.replace("http", "https"): (
            "Apache-2.0",
            "Apache-2.0",
            "permissive",
        ),
        MIT.replace("free of charge", "for a fee"): NO_LICENSE,
        f"{MIT}\nThe Software shall not be used on Sundays.": NO_LICENSE,
        "This is not released under the MIT License.": NO_LICENSE,
        f"A poem.\n\n{MOZILLA_NOTICE}\n\nMore.\nreleased under the MIT licence": (
            None,
            "MIT,MPL-2.0",
            "copyleft",
        ),
        "text " * 200_000
        + "\n# SPDX-License-Identifier: CC-BY-ND-4.0": (
            None,
            "CC-BY-ND-4.0",
            "restricted",
        ),
        "Copyright 2020 Nobody": NO_LICENSE,
        "": NO_LICENSE,
        None: NO_LICENSE,
    }
    result_df = scan_licenses(frame(SCHEMA, list(enumerate(cases)))).drop(
        "canonical_sha256"
    )
    assert_rows(
        result_df,
        [(doc_id, *expected) for doc_id, expected in enumerate(cases.values())],
    )


def test_distinguishes_similar_licenses(frame):
    grant, _, disclaimer = MIT.split("\n\n")
    cases = {
        GPL_HEADER: ("GPL-2.0-only", "GPL-2.0-only"),
        f"{GPL_HEADER}\n\nint main(void);": (None, "GPL-2.0-only"),
        GPL_HEADER.replace("version 2", "version 3"): ("GPL-3.0-only", "GPL-3.0-only"),
        LGPL_HEADER: ("LGPL-2.1-or-later", "LGPL-2.1-or-later"),
        f"{grant.partition(', subject')[0]}.\n\n{disclaimer}": ("MIT-0", "MIT-0"),
        f"(C) 1995 Åse Ward\n\n{ZLIB.replace('acknowledgment', 'acknowledgement')}": (
            "Zlib",
            "Zlib",
        ),
        ZLIB.replace("including commercial", "excluding commercial"): (None, None),
    }
    result_df = scan_licenses(frame(SCHEMA, list(enumerate(cases)))).select(
        "doc_id", "whole_text_license", "licenses"
    )
    assert_rows(
        result_df,
        [(doc_id, *expected) for doc_id, expected in enumerate(cases.values())],
    )


def test_each_catalog_entry_matches_its_own_license(spark):
    result_df = scan_licenses(
        build_license_catalog(spark).selectExpr("license AS doc_id", "text")
    )
    assert (
        result_df.filter(
            "NOT (doc_id <=> whole_text_license AND doc_id <=> licenses)"
        ).count()
        == 0
    )


@pytest.mark.parametrize("broadcast_digests", [0, 100])
def test_custom_catalog_with_duplicates_and_ties(
    frame, monkeypatch, as_if_large, broadcast_digests
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_DIGESTS", broadcast_digests)
    catalog_rows = [
        *[("B", "permissive", "Take it.")] * 2,
        ("A", "house", "TAKE IT"),
        ("C", None, None),
        (None, None, "x"),
    ]
    catalog = frame("license STRING, category STRING, text STRING", catalog_rows)
    docs = frame(SCHEMA, [*[(1, "take it")] * 2, (None, "x"), (2, "")])
    result_df = scan_licenses(docs, catalog).drop("canonical_sha256")
    assert_rows(
        result_df, [(1, "A", "A,B", "house"), (None, *NO_LICENSE), (2, *NO_LICENSE)]
    )
