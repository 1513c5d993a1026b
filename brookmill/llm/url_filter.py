"""Filter URLs with rules, falling back to a character language model likelihood ratio. Uses only SQL functions.

Two variable-order Markov models with Witten-Bell smoothing are trained, one on URLs the rules allow and one on URLs
they block. A URL's score is the difference between its per-character log-likelihoods. The decision threshold is
calibrated on held-out, rule-labeled URLs. The models are DataFrames and are never collected to the driver.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.session import materialize, materialize_with_count
from brookmill.skew import lookup_join
from brookmill.sqltext import join_quoted_names

# One in every N URLs is held out from training to calibrate the threshold.
CALIBRATION_SHARE = 5
# Uniform character probability that the order-0 model backs off to.
_BASE_PROBABILITY = "(1D / 256)"
# Log-ratios are summed as fixed-point integers so the result does not depend on summation order.
_UNITS_PER_NAT = 1_000_000
_BINS_PER_NAT = 200
_VERDICTS = ("allow", "block")
_ADDED_COLUMNS = ("host", "path", "rule", "verdict", "score")
_HOST_PATH_PATTERN = "'://([^/?#]*)([^?#]*)'"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    order: int = 4,
    broadcast_grams: int = 100_000,
) -> DataFrame:
    """Classify each `url` in `pages`, adding its `host`, `path`, matching `rule`, `verdict` and model `score`.

    `rules` has `host`, `path` and a `verdict` of `allow` or `block`; other rows are ignored. A rule matches its host
    and all subdomains by path prefix, and its name is its host followed by its path. The longest rule wins, with ties
    broken by the longer host, then by `block`. `order` is the maximum context length in characters. The most frequent
    `broadcast_grams` n-grams use a broadcast join and the rest use a regular join; this does not affect the result.

    A URL without `://` has an empty host and path, and null is treated as an empty URL. A score equal to the threshold
    is allowed. If either verdict has no training examples, every score is 0 and only rules block. Every row gets a
    verdict, but URLs are deduplicated for training. Input columns that share a name with an added column are replaced.
    """
    if order < 0:
        raise ValueError("The order of a Markov model cannot be negative.")
    input_df = pages.drop(*_ADDED_COLUMNS)
    keyed_pages = input_df.selectExpr(
        "nvl(url, '') AS url", f"struct({join_quoted_names(input_df.columns)}) AS page"
    )
    urls = materialize(
        _match_rules(keyed_pages.select("url").distinct(), rules).selectExpr(
            "*",
            "monotonically_increasing_id() AS url_no",
            f"pmod(xxhash64(url), {CALIBRATION_SHARE}) = 0 AS held_out",
        )
    )
    scored = materialize(urls.join(_score_urls(urls, order, broadcast_grams), "url_no"))
    prediction = F.when(
        F.col("score") >= _calibrate_threshold(scored.filter("held_out")), "allow"
    ).otherwise("block")
    classified = scored.withColumn("verdict", F.coalesce("verdict", prediction)).select(
        "url", *_ADDED_COLUMNS
    )
    return lookup_join(keyed_pages, classified, ["url"], "inner").select(
        "page.*", *_ADDED_COLUMNS
    )


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{_UPPER_CASE}', '{_UPPER_CASE.lower()}')"


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `host`, `path`, `rule` and the rule's `verdict` to distinct URLs."""
    rules = materialize(
        rules.filter(f"host <> '' AND verdict IN {_VERDICTS}")
        .selectExpr(
            f"{_ascii_lower('host')} AS domain", "nvl(path, '') AS prefix", "verdict"
        )
        .distinct()
    )
    # Generate join keys only for the domain depths and prefix lengths in use, so one equi-join matches all rules.
    depths, lengths = rules.selectExpr(
        "array_sort(collect_set(cardinality(split(domain, '[.]'))))",
        "array_sort(collect_set(length(prefix)))",
    ).first()
    depths, lengths = (
        f"array({', '.join(map(str, values or [1]))})" for values in (depths, lengths)
    )
    domains = f"transform(filter({depths}, n -> n <= cardinality(labels)), n -> array_join(slice(labels, -n, n), '.'))"
    candidates = (
        urls.selectExpr(
            "url",
            f"{_ascii_lower(f'regexp_extract(url, {_HOST_PATH_PATTERN}, 1)')} AS host",
            f"regexp_extract(url, {_HOST_PATH_PATTERN}, 2) AS path",
        )
        .selectExpr("*", r"split(host, r'\.') AS labels")
        .selectExpr("*", f"explode_outer({domains}) AS domain")
        .selectExpr(
            "url",
            "host",
            "path",
            "domain",
            f"explode(transform({lengths}, n -> left(path, n))) AS prefix",
        )
    )
    precedence = "struct(length(domain || prefix), length(domain), verdict, domain || prefix AS rule)"
    return (
        lookup_join(candidates, rules, ["domain", "prefix"])
        .groupBy("url", "host", "path")
        .agg(F.expr(f"max({precedence}) FILTER (WHERE verdict IS NOT NULL) AS best"))
        .select("url", "host", "path", "best.rule", "best.verdict")
    )


def _score_urls(urls: DataFrame, order: int, broadcast_grams: int) -> DataFrame:
    """Return the `score` for each `url_no`: the mean log-ratio over its characters and end marker."""
    if urls.filter("NOT held_out").select(F.count_distinct("verdict")).first()[0] < len(
        _VERDICTS
    ):
        return urls.selectExpr("url_no", "0D AS score")
    # An n-gram is a character plus its preceding context. Control characters mark the start and end of a URL.
    padded = f"concat(repeat(chr(2), {order}), url, chr(3))"
    ngrams = urls.selectExpr(
        "url_no",
        "IF(held_out, NULL, verdict) AS example",
        f"explode(regexp_extract_all({padded}, '(?s)(?=(.{{{order + 1}}})).', 1)) AS gram",
    )
    verdict_counts = [
        F.expr(f"count_if(example = '{verdict}') AS {verdict}") for verdict in _VERDICTS
    ]
    counts = materialize(
        ngrams.groupBy("gram").agg(F.expr("count(1) AS uses"), *verdict_counts)
    )
    log_ratios, ngram_count = materialize_with_count(
        _with_smoothed_probabilities(counts, order).selectExpr(
            "gram",
            "uses",
            f"CAST(rint({_UNITS_PER_NAT} * ln(p_allow / p_block)) AS BIGINT) AS ratio",
        )
    )
    # Broadcast the most frequent n-grams to keep most rows, and all hot keys, out of the shuffle.
    top_ngrams = F.broadcast(
        log_ratios.orderBy(F.desc("uses"), "gram").limit(broadcast_grams)
    )
    scored = ngrams.join(top_ngrams, "gram")
    if ngram_count > broadcast_grams:
        scored = scored.unionByName(
            ngrams.join(top_ngrams, "gram", "left_anti").join(log_ratios, "gram")
        )
    return scored.groupBy("url_no").agg(
        F.expr(f"sum(ratio) / count(1) / {_UNITS_PER_NAT} AS score")
    )


def _with_smoothed_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Add `p_allow` and `p_block`, the probability of an n-gram's last character given its first `order` characters.

    Witten-Bell smoothing gives the lower-order model more weight as more distinct characters follow a context, and
    backs off entirely for an unseen context. Rows per window partition or join key are bounded by the alphabet size.
    """
    if order == 0:
        df = counts.selectExpr(
            "*", *(f"{_BASE_PROBABILITY} AS shorter_{verdict}" for verdict in _VERDICTS)
        )
    else:
        ngrams = counts.selectExpr("*", "substring(gram, 2) AS tail")
        totals = ngrams.groupBy(F.col("tail").alias("gram")).agg(
            *(F.sum(name).alias(name) for name in _VERDICTS)
        )
        backoffs = (f"p_{verdict} AS shorter_{verdict}" for verdict in _VERDICTS)
        df = ngrams.join(
            _with_smoothed_probabilities(totals, order - 1).selectExpr(
                "gram AS tail", *backoffs
            ),
            "tail",
        )

    def build_prob_sql(verdict: str) -> str:
        window = f"OVER (PARTITION BY left(gram, {order}))"
        total = f"sum({verdict}) {window}"
        distinct = f"count_if({verdict} > 0) {window}"
        return f"nvl(try_divide({verdict} + {distinct} * shorter_{verdict}, {total} + {distinct}), shorter_{verdict})"

    return df.selectExpr(
        *counts.columns,
        *(f"{build_prob_sql(verdict)} AS p_{verdict}" for verdict in _VERDICTS),
    )


def _calibrate_threshold(held_out: DataFrame) -> float:
    """Return the score threshold that minimizes the balanced error rate, or 0 if either verdict is missing.

    Scores are mean log-ratios of smoothed probabilities, so the collected histogram stays small for any number of URLs.
    """
    bins = sorted(
        held_out.filter("verdict IS NOT NULL")
        .groupBy(F.expr(f"floor(score * {_BINS_PER_NAT}) AS bin"))
        .agg(
            *(
                F.expr(f"count_if(verdict = '{verdict}') AS {verdict}")
                for verdict in _VERDICTS
            )
        )
        .collect()
    )
    allow_count = sum(row.allow for row in bins)
    block_count = sum(row.block for row in bins)
    error_delta, candidates = 0, [(0, 0.0, 0.0)]
    for lower, upper in pairwise(bins):
        error_delta += lower.allow * block_count - lower.block * allow_count
        threshold = (lower.bin + 1 + upper.bin) / 2 / _BINS_PER_NAT
        candidates.append((error_delta, abs(threshold), threshold))
    return min(candidates)[-1]
