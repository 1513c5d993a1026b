"""BM25 inverted index over a single shard of tokenized documents."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from tokenizers import Tokenizer

from brookmill.llm.arrays import concat_ranges, find_run_boundaries

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75


@dataclass(frozen=True)
class TermExtractor:
    """Extracts search terms from token IDs, so the raw text does not need to be shuffled with the tokens.

    For each token ID, stores a hash of its alphanumeric characters and whether it can form a word with the
    previous or next token.
    """

    hashes: np.ndarray
    joins_left: np.ndarray
    joins_right: np.ndarray

    @classmethod
    def of(cls, tokenizer: Tokenizer, vocab_size: int) -> TermExtractor:
        decoded = tokenizer.decode_batch([[token_id] for token_id in range(vocab_size)])
        # A partial character decodes to the Unicode replacement character. Treat it as a distinct letter per token.
        normalized = [
            text.replace("�", str(token_id)).lower()
            for token_id, text in enumerate(decoded)
        ]
        return cls(
            np.array(
                [
                    zlib.crc32("".join(filter(str.isalnum, text)).encode())
                    for text in normalized
                ],
                np.uint32,
            ),
            np.array([text[:1].isalnum() for text in normalized]),
            np.array([text[-1:].isalnum() for text in normalized]),
        )

    def terms(
        self, token_ids: np.ndarray, doc_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash each word of the documents delimited by `doc_offsets`; return the hashes and their document offsets."""
        is_boundary = np.ones(len(token_ids) + 1, bool)
        is_boundary[1:-1] = ~(
            self.joins_right[token_ids[:-1]] & self.joins_left[token_ids[1:]]
        )
        is_boundary[doc_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        hashes = self.hashes[token_ids]
        prefix_sums = np.cumulative_sum(hashes, dtype=np.uint32, include_initial=True)
        # Count the first token twice to avoid most collisions between words made of the same tokens.
        terms = np.diff(prefix_sums[word_offsets]) + hashes[word_offsets[:-1]]
        is_word = terms != 0
        return terms[is_word], np.searchsorted(word_offsets[:-1][is_word], doc_offsets)


class InvertedIndex:
    """BM25-weighted posting lists for documents whose concatenated `terms` are delimited by `doc_offsets`."""

    def __init__(self, terms: np.ndarray, doc_offsets: np.ndarray):
        doc_lengths = np.diff(doc_offsets)
        self._count = num_docs = len(doc_lengths)
        occurrences = terms.astype(np.int64) << 31 | np.repeat(
            np.arange(num_docs), doc_lengths
        )
        occurrences.sort()
        posting_offsets = find_run_boundaries(occurrences)
        keys = occurrences[posting_offsets[:-1]]
        term_freq = np.diff(posting_offsets)
        self._documents = keys & (2**31 - 1)

        list_offsets = find_run_boundaries(keys >> 31)
        doc_freq = np.diff(list_offsets)
        idf = np.log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (1 - B + B * doc_lengths / max(doc_lengths.mean(), 1))
        self._weights = (
            np.repeat(idf * (K1 + 1), doc_freq)
            * term_freq
            / (term_freq + length_norm[self._documents])
        )
        self._list_start = np.repeat(list_offsets[:-1], doc_freq)
        self._list_length = np.repeat(doc_freq, doc_freq)

        # Forward index: each document's postings, limited to terms that occur in more than one document.
        shared_postings = np.flatnonzero(self._list_length > 1)
        by_document = np.sort(self._documents[shared_postings] << 32 | shared_postings)
        self._own = by_document & (2**32 - 1)
        self._own_bounds = np.searchsorted(by_document, np.arange(num_docs + 1) << 32)

    def neighbours(
        self, seed_doc: int, unused_mask: np.ndarray, num_query_terms: int
    ) -> Iterator[int]:
        """Yield unused documents that share a term with `seed_doc`, by descending BM25 score and then by index.

        The query starts with the seed document's `num_query_terms` highest-weighted terms. If the caller exhausts
        those results, the query is expanded until it covers all of the seed document's terms.
        """
        seed_postings = self._own[
            self._own_bounds[seed_doc] : self._own_bounds[seed_doc + 1]
        ]
        seed_postings = seed_postings[
            np.argsort(-self._weights[seed_postings], kind="stable")
        ]
        available, num_queried = unused_mask.copy(), 0
        while num_queried < len(seed_postings):
            query_postings = seed_postings[
                num_queried : max(2 * num_queried, num_query_terms)
            ]
            postings = concat_ranges(
                self._list_start[query_postings], self._list_length[query_postings]
            )
            scores = np.bincount(
                self._documents[postings], self._weights[postings], self._count
            )
            matches = np.flatnonzero(available & (scores > 0))
            yield from matches[np.argsort(-scores[matches], kind="stable")].tolist()
            available[matches] = False
            num_queried += len(query_postings)
