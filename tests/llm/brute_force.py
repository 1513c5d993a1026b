"""Brute-force reference implementations of the operators, and invariant checks for their results."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import xxhash
from tokenizers import Tokenizer

from brookmill.llm.segments import resolve_tokenizer_path


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(fingerprints, max_distance=3):
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            fingerprints[left] ^ fingerprints[right]
        ).bit_count() <= max_distance and right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}


def compute_target_sizes(sizes, weights, budget, max_epochs):
    targets, remaining, uncapped = (
        dict.fromkeys(sizes, 0),
        budget * sum(sizes.values()),
        set(weights),
    )
    while uncapped:
        scale = remaining / sum(weights[source] for source in uncapped)
        targets |= {
            source: min(scale * weights[source], max_epochs * sizes[source])
            for source in uncapped
        }
        if not (
            capped := {
                source
                for source in uncapped
                if scale * weights[source] > targets[source]
            }
        ):
            break
        remaining, uncapped = (
            remaining - sum(targets[source] for source in capped),
            uncapped - capped,
        )
    return targets


def assert_valid_packing(segments, docs, window, end_id=1):
    """Assert that each token of each input row is in exactly one segment and that sequences have no gaps.

    Return the segments grouped by sequence id.
    """
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    token_ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for doc_id, text in set(docs)
    }
    coverage = {
        doc_id: np.zeros(len(tokens), int) for doc_id, tokens in token_ids.items()
    }
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        span = slice(segment.start, segment.start + segment.length)
        assert (
            np.frombuffer(segment.ids, "<u4").tolist()
            == token_ids[segment.doc_id][span]
            and segment.length > 0
        )
        assert segment.doc_tokens == len(token_ids[segment.doc_id])
        assert (
            segment.offset
            == sum(prev.length for prev in sequences[segment.sequence_id])
            <= window - segment.length
        )
        coverage[segment.doc_id][span] += 1
        sequences[segment.sequence_id].append(segment)
    assert all(
        (coverage[doc_id] == copies).all()
        for doc_id, copies in Counter(doc_id for doc_id, _ in docs).items()
    )
    underfilled_partitions = [
        seq_id >> 32
        for seq_id, seq in sequences.items()
        if seq[-1].offset + seq[-1].length < window
    ]
    assert len(underfilled_partitions) == len(set(underfilled_partitions))
    return sequences
