"""Encoding, extraction and shard assignment for word n-grams.

N-grams are stored as matrices with one column of word ids per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tallywire.llm.arrays import count_pairs, find_sorted, hash_columns, factorize_keys
from tallywire.llm.text import hash_byte_strings, split_words

# Sentinel hash for the end-of-text token, which also serves as the context of the first word.
END_HASH = 0


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct token hashes and each token's index into them, appending an end token to every text."""
    words = split_words(texts)
    hashes = np.append(END_HASH, hash_byte_strings(words.vocabulary).view(np.int64))
    return hashes, np.insert(words.codes + 1, words.bounds[1:], 0)


@dataclass(frozen=True)
class ShardLayout:
    """Maps words to ids and n-grams to shards.

    All tasks share a bounded list of common words, whose ids are their frequency ranks and compress well.
    Any other word's id is its hash with the sign bit set. An n-gram is sharded by its last two words if the
    last is common, and by the last word alone otherwise. This spreads a frequent word's n-grams across all
    shards while keeping each n-gram's suffix count either in the same shard or in the common word list.
    """

    shards: int
    common_counts: np.ndarray  # indexed by word id
    sorted_hashes: np.ndarray
    sorted_ids: np.ndarray

    @classmethod
    def of(cls, shards: int, hashes: np.ndarray, counts: np.ndarray) -> ShardLayout:
        """Build a layout from the hashes and counts of common words, which need not be sorted."""
        rank_order = np.lexsort((hashes, -counts))
        ids = np.argsort(hashes[rank_order])
        return cls(shards, counts[rank_order], hashes[rank_order][ids], ids)

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to ids, searching in sorted order for better cache locality."""
        order = np.argsort(hashes)
        positions = find_sorted(self.sorted_hashes, hashes[order])
        ids = hashes | np.int64(-(2**63))
        ids[order[positions >= 0]] = self.sorted_ids[positions[positions >= 0]]
        return ids

    def shards_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the shard id of each n-gram."""
        salt = (
            np.where(ngrams[-1] >= 0, ngrams[-2], 0)
            if len(ngrams) > 1
            else np.zeros_like(ngrams[-1])
        )
        return (hash_columns([salt, ngrams[-1]]) % np.uint64(self.shards)).view(
            np.int64
        )


@dataclass(frozen=True)
class TokenBlock:
    """Concatenated tokens of a batch of texts, with a leading end token as context for the first text."""

    vocabulary: np.ndarray  # sorted word ids
    codes: np.ndarray  # indices into the vocabulary

    @classmethod
    def of(cls, texts: pa.Array, layout: ShardLayout) -> TokenBlock:
        """Tokenize ``texts`` into a block, treating null texts as empty."""
        hashes, tokens = hash_tokens(texts)
        vocabulary, inverse = np.unique(layout.ids(hashes), return_inverse=True)
        return cls(vocabulary, inverse[np.append(0, tokens)])

    def ends(self) -> np.ndarray:
        """Return the positions of all end tokens, including the leading one."""
        return np.flatnonzero(self.codes == self.codes[0])

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted distinct n-grams and the index of the one ending at each position, for lengths 1 to ``order``.

        The index is -1 where the n-gram would start before the end token that precedes its text.
        """
        ngrams = self.vocabulary[None]
        ngram_ids = self.codes
        vocab_size = len(self.vocabulary)
        yield ngrams, ngram_ids
        for length in range(2, order + 1):
            positions = self._fitting(length)
            keys, inverse = factorize_keys(
                ngram_ids[:-1][positions] * vocab_size + self.codes[1:][positions]
            )
            ngrams = self._extended(ngrams, *np.divmod(keys, vocab_size))
            ngram_ids = np.full(len(self.codes), -1)
            ngram_ids[1:][positions] = inverse
            yield ngrams, ngram_ids

    def counted(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-grams of :meth:`ngrams` with counts. The highest order needs no per-position indices."""
        for ngrams, ngram_ids in self.ngrams(order - 1):
            yield ngrams, np.bincount(ngram_ids[1:] + 1)[1:]
        if order > 1:
            positions = self._fitting(order)
            contexts, words, counts = count_pairs(
                ngram_ids[:-1][positions], self.codes[1:][positions]
            )
            yield self._extended(ngrams, contexts, words), counts

    def _fitting(self, length: int) -> np.ndarray | slice:
        """Return the positions in ``codes[1:]`` where an n-gram of ``length`` (at least 2) can end."""
        if length == 2:
            return slice(None)
        positions = np.arange(len(self.codes) - 1)
        for lag in range(length - 2):
            positions = positions[self.codes[positions - lag] != self.codes[0]]
        return positions

    def _extended(
        self, ngrams: np.ndarray, contexts: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        return np.vstack((ngrams.take(contexts, axis=1), self.vocabulary.take(words)))


def argsort_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return the indices that sort distinct n-grams lexicographically by word id."""
    ranks = factorize_keys(ngrams[0])[1]
    for words in ngrams[1:]:
        unique_words, codes = factorize_keys(words)
        ranks = factorize_keys(ranks * len(unique_words) + codes)[1]
    order = np.empty_like(ranks)
    order[ranks] = np.arange(len(ranks))
    return order


def sum_by_ngram(ngrams: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group by n-gram and return the distinct n-grams followed by the sums of each value column."""
    codes, hashes = pd.factorize(hash_columns(ngrams))
    unique_ngrams = np.empty((len(ngrams), len(hashes)), np.int64)
    unique_ngrams[:, codes] = ngrams
    return unique_ngrams, *(
        np.bincount(codes, column, len(hashes)).astype(column.dtype)
        for column in values
    )


class NgramIndex:
    """A hash index over the distinct n-grams of a shard."""

    def __init__(self, ngrams: np.ndarray) -> None:
        self._hashes = pd.Index(hash_columns(ngrams))

    def find(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the position of each n-gram, or -1 if it is not found."""
        return self._hashes.get_indexer(hash_columns(ngrams))
