"""Interpolated Kneser-Ney character language models, stored as sorted arrays of hashes."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallywire.llm.arrays import sizes_to_offsets, find_sorted, hash_columns

ALPHABET_SIZE = sys.maxunicode + 1

_SPACE = ord(" ")


@dataclass(frozen=True)
class CharacterNgrams:
    """Dictionary-encoded n-grams for a batch of texts, with one n-gram ending at each character.

    Letters are lowercased and each run of non-letters is collapsed to one space. Each text is left-padded
    with spaces and ends with a space. A text without letters normalizes to an empty sequence.
    """

    distinct: np.ndarray  # code points, one column per distinct n-gram
    codes: np.ndarray  # column index into distinct for each character
    bounds: np.ndarray  # offsets: text i spans characters bounds[i]:bounds[i + 1]

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> CharacterNgrams:
        """Extract n-grams of ``order`` characters, treating null texts as empty."""
        strings = texts.fill_null("").to_pylist()
        code_points = np.frombuffer(
            " ".join([*strings, ""]).encode("utf-32-le"), np.uint32
        )
        normalized = _build_normalization_table(code_points)[code_points]
        keep_mask = normalized != _SPACE
        keep_mask[1:] |= keep_mask[:-1]
        starts = sizes_to_offsets([len(text) + 1 for text in strings])[:-1]
        bounds = sizes_to_offsets(np.add.reduceat(keep_mask, starts, dtype=np.int64))
        characters = normalized[keep_mask]

        columns = [characters]
        for _ in range(order - 1):
            prev_chars = np.roll(columns[0], 1)
            prev_chars[bounds[bounds < len(prev_chars)]] = _SPACE
            columns.insert(0, prev_chars)
        encoded = pa.array(hash_columns(columns)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        unique_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        return cls(
            np.array([column[unique_indices] for column in columns]), codes, bounds
        )


def _build_normalization_table(code_points: np.ndarray) -> np.ndarray:
    table = np.full(max(int(code_points.max()) + 1, 128), _SPACE, np.uint32)
    for code_point in [
        *range(128),
        *np.unique(code_points[code_points >= 128]).tolist(),
    ]:
        if chr(code_point).isalpha():
            table[code_point] = ord(chr(code_point).lower()[0])
    return table


@dataclass(frozen=True)
class _NgramLevel:
    """Lookup tables for one n-gram order. Both value arrays end with the default for unseen hashes."""

    grams: np.ndarray
    shares: np.ndarray  # discounted probability of each n-gram given its context
    contexts: np.ndarray
    leftovers: np.ndarray  # backoff weight of each context


class KneserNeyModel:
    """A Kneser-Ney model built from distinct n-grams (one column of code points each) and their counts.

    The highest order uses raw counts. Lower orders use continuation counts, the number of distinct
    preceding characters. Unigrams are interpolated with a uniform distribution over Unicode.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        self._levels: list[_NgramLevel] = []
        while len(ngrams):
            hashes, unique_indices, inverse = np.unique(
                hash_columns(ngrams), return_index=True, return_inverse=True
            )
            ngrams = ngrams[:, unique_indices]
            counts = np.bincount(inverse, counts)
            n_singletons = np.sum(counts == 1)
            n_doubletons = np.sum(counts == 2)
            discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
            contexts, context_ids = np.unique(
                _context_hashes(ngrams), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            probs = (counts - discount) / totals[context_ids]
            backoffs = discount * np.bincount(context_ids) / totals
            self._levels.insert(
                0,
                _NgramLevel(
                    hashes, np.append(probs, 0.0), contexts, np.append(backoffs, 1.0)
                ),
            )
            ngrams, counts = ngrams[1:], np.ones(len(hashes))

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        probs = np.full(ngrams.shape[1], 1 / ALPHABET_SIZE)
        for length, level in enumerate(self._levels, 1):
            probs *= level.leftovers[
                find_sorted(level.contexts, _context_hashes(ngrams[-length:]))
            ]
            probs += level.shares[
                find_sorted(level.grams, hash_columns(ngrams[-length:]))
            ]
        return probs


def _context_hashes(ngrams: np.ndarray) -> np.ndarray:
    return np.broadcast_to(hash_columns(ngrams[:-1]), ngrams.shape[1])
