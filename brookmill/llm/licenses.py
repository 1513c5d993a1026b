"""Licence scans by canonical digest lookup. Only SQL functions are used.

Documents and known licences are brought into one canonical form, along the lines of the SPDX matching guidelines, and
joined on its SHA-256. A match is always of an entire text: the whole document, or a paragraph or line that is a notice
by itself. A changed word or a passing mention therefore never matches. Only digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brookmill.llm.license_catalog import build_license_catalog
from brookmill.session import materialize_with_count
from brookmill.skew import repartition_small_input, lookup_join

# Spellings that licence texts use interchangeably, each with the form that stands for both.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
    "wilful": "willful",
}
# From the fewest duties to the most. A category that is not listed counts as stricter than these.
CATEGORIES = ("permissive", "copyleft", "restricted")
MAX_BROADCAST_DIGESTS = 200_000

_DECORATION = r"[^\p{L}\p{N}\n©(]*+"
# "Copyright" must be followed by a sign, a year or a placeholder, since wrapped sentences can start with it too.
_COPYRIGHT = rf"(?:copyright\h*+(?:\(c\)|[©\d<\[])|©|\(c\)\h*+\d).*+(?:\n{_DECORATION}all rights reserved)?"
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-z])[.)]\h"
_IGNORED_LINE_START = rf"(?md)^{_DECORATION}(?:{_COPYRIGHT}|{_LIST_MARKER})"


def normalize_license_text(text: Column) -> Column:
    """`text` as lower-case letters, digits and line feeds, without copyright lines, list marks or variant spellings."""
    canonical = F.regexp_replace(
        F.lower(F.coalesce(text, F.lit(""))), _IGNORED_LINE_START, ""
    )
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        canonical = F.replace(canonical, F.lit(variant), F.lit(standard))
    return F.regexp_replace(
        F.replace(canonical, F.lit(" ")), r"[^a-z\n\p{L}\p{N}]+", ""
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """The licences that the `text` of each `doc_id` states. `catalog` has the columns of `known_licenses`.

    Returns `doc_id`, the `canonical_sha256` of the whole text, `whole_text_license` if the document is nothing but a
    licence, all `licenses` found, sorted and separated by commas, and their strictest `category`. The last three are
    null without a match. If one wording is listed under several licences, all are found and the first by name is the
    `whole_text_license`. Null counts as the empty text, which matches nothing. Rows equal in id, null or not, and in
    canonical text give one row. Other columns are ignored, and an empty table gives no rows.
    """
    catalog = build_license_catalog(docs.sparkSession) if catalog is None else catalog
    digests, count = materialize_with_count(
        catalog.select(
            "license",
            "category",
            F.replace(normalize_license_text(F.col("text")), F.lit("\n")).alias("unit"),
        )
        .filter("unit <> '' AND license IS NOT NULL")
        .selectExpr("sha2(unit, 256) AS digest", "license", "category")
        .distinct()
    )
    parts = r"split(canonical, '\n') || split(replace(replace(canonical, '\n\n', ' '), '\n'), ' ')"
    units = (
        repartition_small_input(docs.select("doc_id", "text"))
        .select("doc_id", normalize_license_text(F.col("text")).alias("canonical"))
        .selectExpr(
            "doc_id",
            r"sha2(replace(canonical, '\n'), 256) AS canonical_sha256",
            f"{parts} AS parts",
        )
        .selectExpr(
            "doc_id",
            "canonical_sha256",
            "explode(array(canonical_sha256) || transform(array_remove(parts, ''), part -> sha2(part, 256))) AS digest",
        )
    )
    if count <= MAX_BROADCAST_DIGESTS:
        matches = units.join(F.broadcast(digests), "digest", "left")
    else:
        matches = lookup_join(units, digests, ["digest"])
    strictness = f"nvl(nullif(array_position(array{CATEGORIES}, category), 0), {len(CATEGORIES) + 1})"
    return (
        matches.filter("license IS NOT NULL OR digest = canonical_sha256")
        .groupBy("doc_id", "canonical_sha256")
        .agg(
            F.expr(
                "min(license) FILTER (WHERE digest = canonical_sha256) AS whole_text_license"
            ),
            F.expr(
                "nullif(array_join(sort_array(collect_set(license)), ','), '') AS licenses"
            ),
            F.expr(
                f"max_by(category, ({strictness}, category)) FILTER (WHERE category IS NOT NULL) AS category"
            ),
        )
    )
