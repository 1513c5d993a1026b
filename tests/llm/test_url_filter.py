"""All hosts and URLs in this module are synthetic test data."""

import math
import random
from collections import Counter, defaultdict

import pytest
import xxhash

from brookmill.llm.url_filter import CALIBRATION_SHARE, classify_urls
from tests.compare import assert_rows, rows_of

RULE_SCHEMA = "host STRING, path STRING, verdict STRING"
_PATH_WORDS = {
    "allow": ["news", "river", "study", "é🙂"],
    "block": ["casino", "pills", "win", "777"],
}


def is_held_out(url):
    digest = xxhash.xxh64(url.encode(), seed=42).digest()
    return int.from_bytes(digest, signed=True) % CALIBRATION_SHARE == 0


def fit_markov_model(urls, order):
    def get_ngrams(url):
        padded = "\2" * order + url + "\3"
        return [
            (padded[end - order : end], padded[end])
            for end in range(order, len(padded))
        ]

    transition_counts = defaultdict(Counter)
    for context, char in (ngram for url in urls for ngram in get_ngrams(url)):
        for start in range(order + 1):
            transition_counts[context[start:]][char] += 1

    def probability(context, char):
        backoff_prob = probability(context[1:], char) if context else 1 / 256
        counts = transition_counts[context]
        return (
            (counts[char] + len(counts) * backoff_prob) / (counts.total() + len(counts))
            if counts
            else backoff_prob
        )

    return lambda url: sum(
        math.log(probability(*ngram)) for ngram in get_ngrams(url)
    ) / (len(url) + 1)


@pytest.mark.parametrize("broadcast_grams", [20, 100_000])
def test_scores_match_reference_markov_models_and_generalize_to_unseen_hosts(
    frame, broadcast_grams
):
    rng, labels = random.Random(1), {}
    for i in range(400):
        verdict = ("allow", "block")[i % 2]
        host = "new.test" if i >= 300 else f"{verdict[0]}.test"
        labels[f"http://{host}/{'-'.join(rng.choices(_PATH_WORDS[verdict], k=8))}"] = (
            verdict
        )
    pages = frame(
        "url STRING", [(url,) for url in [*labels, *list(labels)[:1] * 200, ""]]
    )
    rules = frame(RULE_SCHEMA, [("a.test", "/", "allow"), ("b.test", "", "block")])
    actual = rows_of(
        classify_urls(pages, rules, order=2, broadcast_grams=broadcast_grams).drop(
            "host", "path", "rule"
        )
    )

    allow_model, block_model = (
        fit_markov_model(
            [url for url in labels if f"//{host}." in url and not is_held_out(url)], 2
        )
        for host in "ab"
    )
    assert len(actual) == len(labels) + 201
    for url, verdict, score in actual:
        assert score == pytest.approx(
            allow_model(url) - block_model(url), abs=1e-6
        ) and verdict == labels.get(url, verdict)


def test_longest_rule_wins_and_only_rules_block_without_training_data(
    frame, as_if_large
):
    rules = [
        ("test", "/", "block"),
        ("Shop.test", "/en/", "block"),
        ("test", "/en/long/", "block"),
    ]
    rules += [
        ("test", "/en/longer", "block"),
        ("tie", None, "allow"),
        ("tie", "", "block"),
        (None, "/", "block"),
    ]
    long_host = "a." * 20_000 + "test"
    long_path = "/é" * 50_000
    cases = {
        "HTTPS://A.SHOP.Test/en/X?a=/#b": ("a.shop.test", "/en/X", "shop.test/en/"),
        "x://myshop.test/en/": ("myshop.test", "/en/", "test/"),
        "x://shop.test/EN/": ("shop.test", "/EN/", "test/"),
        "x://shop.test/en/long/": ("shop.test", "/en/long/", "shop.test/en/"),
        "x://shop.test/en/longer#://y": ("shop.test", "/en/longer", "test/en/longer"),
        "x://É.test?/en/": ("É.test", "", None),
        "x://test:80/\n": ("test:80", "/\n", None),
        "x://tie": ("tie", "", "tie"),
        f"x://{long_host}{long_path}": (long_host, long_path, "test/"),
        "shop.test/en/": ("", "", None),
        None: ("", "", None),
    }
    pages = frame("Rule INT, url STRING, page INT", [(0, url, None) for url in cases])
    expected = [
        (url, None, *fields, "block" if fields[-1] else "allow", 0.0)
        for url, fields in cases.items()
    ]
    assert_rows(classify_urls(pages, frame(RULE_SCHEMA, rules)), expected)
